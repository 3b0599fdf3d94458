"""Cleaning and parsing of raw strings. Malformed input yields null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    get,
    length,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    split,
    translate,
    when,
)

from roadtoll.functions.values import sql_string_literal

# Space, tab, line breaks and the non-breaking space.
PADDING_CHARS = " \t\r\n\xa0"
# Placeholders for missing values in the source data (case-insensitive).
NULL_MARKERS = ("", "nan", "none")
# Typographic spaces, apostrophes and dashes, and their ASCII replacements.
_TYPOGRAPHIC, _PLAIN = "\xa0’–", " '-"
_INTEGER_PATTERN = r"(-?\d{1,9})(?:\.0++)?"


def trim_padding(text: Column | str) -> Column:
    return btrim(text, lit(PADDING_CHARS))


def clean(text: Column | str) -> Column:
    """Trim surrounding whitespace and convert `NULL_MARKERS` to null."""
    trimmed = trim_padding(text)
    # The length check short-circuits the lowercase conversion for nearly all values.
    exceeds_marker_length = octet_length(trimmed) > max(map(len, NULL_MARKERS))
    return when(exceeds_marker_length | ~lower(trimmed).isin(*NULL_MARKERS), trimmed)


def padded_pattern(pattern: str) -> str:
    """Return a regex that matches `pattern` with optional surrounding whitespace."""
    optional_padding = f"[{PADDING_CHARS.encode('unicode_escape').decode()}]*+"
    return optional_padding + pattern + optional_padding


def _full_match_pattern(pattern: str) -> str:
    return rf"^{padded_pattern(pattern)}\z"


def extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of a full match, ignoring surrounding whitespace, or null if none."""
    return nullif(regexp_extract(text, _full_match_pattern(pattern), 1), lit(""))


def number(text: Column | str) -> Column:
    """Parse a double from an optional minus sign, one to nine digits and an optional fractional part."""
    return extract_full_match(text, r"(-?\d{1,9}(?:\.\d++)?)").cast("double")


def whole_number(text: Column | str) -> Column:
    """Parse an integer such as `3`, `03`, `3.0` or `-1`."""
    return extract_full_match(text, _INTEGER_PATTERN).cast("int")


def fold_case(text: Column | str) -> Column:
    """Trim and lowercase the text, replacing non-breaking spaces with regular spaces."""
    return replace(lower(trim_padding(text)), lit("\xa0"), lit(" "))


def fold_wording(text: Column | str) -> Column:
    """Normalize text like `fold_case`, also converting typographic apostrophes and dashes to ASCII."""
    return translate(lower(trim_padding(text)), _TYPOGRAPHIC, _PLAIN)


def normalize_label_sql(text: str) -> str:
    """Return the SQL equivalent of `fold_wording` for the SQL expression `text`."""
    return f"translate(lower(btrim({text}, {sql_string_literal(PADDING_CHARS)})), {sql_string_literal(_TYPOGRAPHIC)}, {sql_string_literal(_PLAIN)})"


def parse_integer_sql(text: str) -> str:
    """Return the SQL equivalent of `whole_number` for the SQL expression `text`."""
    return f"int(nullif(regexp_extract({text}, {sql_string_literal(_full_match_pattern(_INTEGER_PATTERN))}, 1), ''))"


def piece(text: Column | str, separator: str, index: int) -> Column:
    """Split on `separator` and return the untrimmed part at zero-based `index`, or null if out of bounds."""
    return get(split(text, separator), index)


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad with zeros to `width`. Unlike `lpad`, longer strings are not truncated."""
    return when(length(text) < width, lpad(text, width, "0")).otherwise(text)
