"""Data profiling, validation rules, integrity checks and quality KPIs for every layer."""
