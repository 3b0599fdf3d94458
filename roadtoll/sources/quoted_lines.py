"""Reassemble multiline CSV records whose quoted values contain line breaks, in parallel within a file.

A file is parsed from its start. A record is the shortest run of lines, starting at the current one, that has the
expected number of well-formed fields with every line break inside quotes. If there is no such run, the current line
is kept as is and parsing resumes at the next. An unbalanced quote thus affects one line, not the rest of the file.

This sequential rule reduces to two prefix scans. A stop line is one where a quoted value open at its start cannot
leave the line open at its end. A multiline record can only end at the next stop line, so a backward scan counting the
separators up to there determines whether a line could start one. Whether it does depends on one state bit: whether it
is already inside a record. Each line sets, clears, flips or keeps that bit, so the bit is the parity of a forward scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    lit,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from roadtoll.operators.scans import with_prefix_sums
from roadtoll.schemas import EXPORT
from roadtoll.sources.deliveries import CSV_FIELD, CSV_OPEN_FIELD, CSV_SEPARATOR
from roadtoll.sources.scratch import materialize

_LINE_KEY = ["source_file", "line_no"]
_COMPLETE_FIELDS_PATTERN = f"(?:{CSV_FIELD}{CSV_SEPARATOR})*+"
# Sentinel added to the separator count by a stop line that ends a record correctly. It exceeds any real count.
_CLOSED = 1 << 48


def join_quoted_lines(
    lines_df: DataFrame, n_fields: int = len(EXPORT.columns)
) -> DataFrame:
    """Concatenate each multiline record's lines with line feeds, keeping its first `line_no` and adding `nb_lines`.

    All other lines pass through unchanged, even if malformed. A null line within a record is treated as empty.

    Args:
        lines_df: `source_file`, `line_no` and `line_text`; read twice. Line numbers must be unique within a file.
    """
    tagged_df = lines_df.select(*_LINE_KEY, "line_text").join(
        materialize(_find_record_ends(lines_df, n_fields)), _LINE_KEY, "left"
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    multiline_records = tagged_df.filter("last_line IS NOT NULL").groupBy(
        "source_file", "last_line"
    )
    multiline_records = multiline_records.agg(
        F.min("line_no"), array_join(sorted_lines, "\n", ""), count("*")
    ).drop("last_line")
    return (
        tagged_df.filter("last_line IS NULL")
        .selectExpr(*_LINE_KEY, "line_text", "1L AS nb_lines")
        .union(multiline_records)
    )


def _parse_quote_state(text: Column) -> Column:
    """Parse the start of a record into its `separators` count and whether its last field `is_open` (null if malformed)."""
    remainder = regexp_replace(text, f"^{_COMPLETE_FIELDS_PATTERN}", "")
    is_open = when(remainder.rlike(rf"^{CSV_FIELD}\z"), False).when(
        remainder.rlike(rf"^{CSV_OPEN_FIELD}\z"), True
    )
    separator_count = regexp_count(text, lit(rf"\G{CSV_FIELD}{CSV_SEPARATOR}"))
    return struct(
        separator_count.cast("long").alias("separators"), is_open.alias("is_open")
    )


def _find_record_ends(lines_df: DataFrame, n_fields: int) -> DataFrame:
    """Return the lines that belong to multiline records, each with its record's `last_line`."""
    text = col("line_text")
    # Skip lines without quotes: they cannot open a quoted value, and inside one they are plain text.
    parse_inputs = {"fresh": text, "continued": concat(lit('"'), text)}
    state_df = lines_df.withColumns(
        {
            name: when(text.contains('"'), _parse_quote_state(expr))
            for name, expr in parse_inputs.items()
        }
    )
    state_df = state_df.selectExpr(
        *_LINE_KEY,
        "IF(fresh.is_open, fresh.separators, NULL) AS opening_separators",
        "continued IS NOT NULL AND continued.is_open IS NOT TRUE AS is_stop",
        f"zeroifnull(continued.separators) + IF(continued.is_open IS FALSE, {_CLOSED}, 0) AS added_separators",
    )

    line_no = col("line_no").cast("long")
    is_stop = col("is_stop")
    lookahead_exprs = {
        "later_separators": col("added_separators"),
        "next_stop": when(is_stop, line_no).otherwise(0),
    }
    state_df = with_prefix_sums(
        materialize(state_df),
        lookahead_exprs,
        is_stop,
        sequence="source_file",
        position=-line_no,
    )
    would_open = f"(opening_separators + later_separators) <=> {n_fields - 1 + _CLOSED} AS would_open"
    state_df = materialize(
        state_df.selectExpr(*_LINE_KEY, "is_stop", "next_stop", would_open)
    )

    flips = {"flips": col("would_open").cast("long")}
    is_reset = is_stop != col("would_open")
    state_df = with_prefix_sums(
        state_df, flips, is_reset, sequence="source_file", position=line_no
    )
    record_lines_df = state_df.withColumn("is_inside", col("flips") % 2 == 1).filter(
        "is_inside OR would_open"
    )
    return record_lines_df.selectExpr(
        *_LINE_KEY, "IF(is_inside AND is_stop, line_no, next_stop) AS last_line"
    )
