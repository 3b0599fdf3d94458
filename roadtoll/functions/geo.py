"""Column expressions for coordinates, commune codes and zone types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    replace,
    when,
)

from roadtoll.functions.text import extract_full_match

COMMUNE_CODE_LENGTH = 5
URBAN_POPULATION_THRESHOLD = 10_000
SUBURBAN_POPULATION_THRESHOLD = 2_000
POSITION_STATUSES = ("missing", "incomplete", "out_of_range", "valid")


def _parse_decimal(text: Column) -> Column:
    return replace(text, lit(","), lit(".")).cast("double")


def coordinate(text: Column | str) -> Column:
    """Parse degrees with a decimal point, a decimal comma or no separator, returning null if malformed.

    A missing separator is inferred from the length: `4872760` is 48.7276, `23522190` is
    2.352219 and `-247876` is -2.47876. Other lengths are parsed as is.
    """
    numeric_text = extract_full_match(text, r"(-?(?:\d++[.,]?\d*+|[.,]\d++))")
    return _parse_decimal(
        regexp_replace(
            numeric_text, r"^(\d\d(?=\d{5}$)|\d(?=\d{7}$)|-\d(?=\d{5,6}$))", "$1."
        )
    )


def two_digit_coordinate(text: Column | str) -> Column:
    """Parse degrees with a decimal comma, or with an implied decimal point after the first two characters."""
    numeric_text = extract_full_match(text, r"(-?\d++,\d*+|[-\d]\d++)")
    return _parse_decimal(regexp_replace(numeric_text, r"^([-\d]\d)(?=\d*$)", "$1."))


def _is_in_bounds(latitude: Column | str, longitude: Column | str) -> Column:
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def position_status(latitude: Column | str, longitude: Column | str) -> Column:
    """Classify a coordinate pair with the first matching status in `POSITION_STATUSES`."""
    is_latitude_null = isnull(latitude)
    is_longitude_null = isnull(longitude)
    return (
        when(is_latitude_null & is_longitude_null, "missing")
        .when(is_latitude_null | is_longitude_null, "incomplete")
        .when(_is_in_bounds(latitude, longitude), "valid")
        .otherwise("out_of_range")
    )


def validate_coordinates(latitude: str, longitude: str) -> dict[str, Column]:
    """Return `latitude` and `longitude` columns, set to null unless both are in range."""
    is_valid = _is_in_bounds(latitude, longitude)
    return {
        "latitude": when(is_valid, col(latitude)),
        "longitude": when(is_valid, col(longitude)),
    }


def is_strictly_in_bounds(latitude: Column | str, longitude: Column | str) -> Column:
    """Check that coordinates are in range, excluding the poles and antimeridian. Return null if either is null."""
    is_complete = isnotnull(latitude) & isnotnull(longitude)
    return when(is_complete, (F.abs(latitude) < 90) & (F.abs(longitude) < 180))


def has_valid_location(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that coordinates are in range and are not the (0, 0) placeholder."""
    return _is_in_bounds(latitude, longitude) & (
        (col(latitude) != 0) | (col(longitude) != 0)
    )


def full_commune_code(department: Column, commune: Column) -> Column:
    """Build the national commune code. Short codes are local to a department, so they are prefixed with its code."""
    length = F.length(commune)
    return (
        when(length == 2, concat(department, lit("0"), commune))
        .when(length < COMMUNE_CODE_LENGTH, concat(department, commune))
        .when(isnotnull(department), commune)
    )


def zone_type(population: Column) -> Column:
    return (
        when(population > URBAN_POPULATION_THRESHOLD, "Urbain")
        .when(population >= SUBURBAN_POPULATION_THRESHOLD, "Périurbain")
        .when(isnotnull(population), "Rural")
    )
