"""Column expressions for cleaning, parsing and scoring, using only built-in Spark functions."""
