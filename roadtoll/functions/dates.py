"""Date and time parsing for raw strings, and French calendar expressions."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    date_add,
    datediff,
    dayofmonth,
    floor,
    isnotnull,
    lit,
    make_date,
    next_day,
    nullif,
    regexp_replace,
    weekday,
    when,
)

from roadtoll.functions.text import extract_full_match, padded_pattern
from roadtoll.functions.values import null_as_false, lookup, null_if_out_of_range

DAY_NAMES = tuple("Lundi Mardi Mercredi Jeudi Vendredi Samedi Dimanche".split())
MONTH_NAMES = tuple(
    "Janvier Février Mars Avril Mai Juin Juillet Août Septembre Octobre Novembre Décembre".split()
)
SEASON_MONTHS = {
    "Hiver": (12, 1, 2),
    "Printemps": (3, 4, 5),
    "Été": (6, 7, 8),
    "Automne": (9, 10, 11),
}

# French public holidays, keyed by (month, day) or by offset in days from Easter Sunday.
FIXED_HOLIDAYS = {
    (1, 1): "Jour de l'an",
    (5, 1): "Fête du Travail",
    (5, 8): "Victoire 1945",
    (7, 14): "Fête nationale",
    (8, 15): "Assomption",
    (11, 1): "Toussaint",
    (11, 11): "Armistice 1918",
    (12, 25): "Noël",
}
EASTER_HOLIDAYS = {1: "Lundi de Pâques", 39: "Ascension", 50: "Lundi de Pentecôte"}

# Typical French school holidays as (month, day, duration in weeks), starting the first Saturday after that date.
# Winter and spring cover the weeks in which at least one of the three school zones is on holiday.
USUAL_SCHOOL_HOLIDAYS = {
    "Hiver": (2, 5, 4),
    "Printemps": (4, 5, 4),
    "Été": (7, 1, 8),
    "Toussaint": (10, 16, 2),
    "Noël": (12, 16, 2),
}

# Integers have at most nine digits, including leading zeros.
_YEAR_DIGITS = r"0{0,5}([1-9]\d{3})"
_TWO_DIGITS = r"0{0,7}(\d\d?)"


def iso_day(text: Column | str) -> Column:
    """Parse a yyyy-mm-dd date in the years 1000-9999, returning null if invalid."""
    return extract_full_match(text, r"([1-9]\d{3}-\d\d-\d\d)").try_cast("date")


def day_from_parts(
    year: Column | str, month: Column | str, day: Column | str
) -> Column:
    """Build a date in the years 1000-9999 from three integer strings, returning null if invalid."""
    # Use a single regex: calling `whole_number` on each part would take three passes and much more generated code.
    date_pattern = "/".join(
        padded_pattern(rf"{digits}(?:\.0++)?")
        for digits in (_YEAR_DIGITS, _TWO_DIGITS, _TWO_DIGITS)
    )
    raw_date = concat(year, lit("/"), month, lit("/"), day)
    normalized_date = regexp_replace(
        raw_date, rf"(?s)^(?:{date_pattern}|.*)\z", "$1-$2-$3"
    )
    return nullif(normalized_date, lit("--")).try_cast("date")


def parse_hour(time_text: Column | str) -> Column:
    """Parse the hour from `14:05`, `1405` or `14`. Return null for other formats or values above 23."""
    return null_if_out_of_range(
        extract_full_match(time_text, r"(\d\d?)(?::\d\d?|(?<=\d\d)\d\d)?").cast("int"),
        0,
        23,
    )


def parse_minute(time_text: Column | str) -> Column:
    """Parse the minute from `14:05` or `1405`. Return null for other formats or values above 59."""
    return null_if_out_of_range(
        extract_full_match(time_text, r"(?:\d\d?:|\d\d(?=\d\d))(\d\d?)").cast("int"),
        0,
        59,
    )


def is_before(timestamp_col: str, cutoff: datetime) -> Column:
    """Check whether a timestamp is before `cutoff`, regardless of the session time zone. Nulls return false."""
    return null_as_false(col(timestamp_col) < lit(str(cutoff)).cast("timestamp_ntz"))


def is_after(timestamp_col: str, cutoff: datetime | str | None) -> Column:
    """Build a pushdown predicate for non-null timestamps after `cutoff`. A None cutoff means no lower bound."""
    return (
        col(timestamp_col) > lit(str(cutoff)).cast("timestamp_ntz")
        if cutoff
        else isnotnull(timestamp_col)
    )


def date_key(day: Column | str) -> Column:
    """Return the date as a yyyymmdd integer key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day)


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def is_weekend(day: Column | str) -> Column:
    return weekday(day) >= 5


def day_name(day: Column | str) -> Column:
    return lookup(iso_weekday(day), dict(enumerate(DAY_NAMES, 1)), "string")


def month_name(day: Column | str) -> Column:
    return lookup(F.month(day), dict(enumerate(MONTH_NAMES, 1)), "string")


def season(day: Column | str) -> Column:
    season_by_month = {
        month: name for name, months in SEASON_MONTHS.items() for month in months
    }
    return lookup(F.month(day), season_by_month, "string")


def easter_sunday(year: Column) -> Column:
    """Compute Gregorian Easter, the first Sunday after the paschal full moon, using Gauss's algorithm."""
    century = floor(year / 100)
    metonic_year = year % 19
    lunar_correction = (
        15 + floor((3 * century + 3) / 4) - floor((8 * century + 13) / 25)
    )
    full_moon_offset = (19 * metonic_year + lunar_correction) % 30
    days_to_full_moon = full_moon_offset - floor(
        (full_moon_offset + floor(metonic_year / 11)) / 29
    )
    equinox = make_date(year, lit(3), lit(21))
    return next_day(date_add(equinox, days_to_full_moon.cast("int")), "Sunday")


def public_holiday(day: Column | str) -> Column:
    """Return the name of the French public holiday on the given date, or null."""
    fixed_holidays = {
        month * 100 + day_of_month: name
        for (month, day_of_month), name in FIXED_HOLIDAYS.items()
    }
    return coalesce(
        lookup(F.month(day) * 100 + dayofmonth(day), fixed_holidays, "string"),
        lookup(datediff(day, easter_sunday(F.year(day))), EASTER_HOLIDAYS, "string"),
    )


def school_holiday_year(day: Column | str) -> Column:
    """Return the start year of a school holiday on the given date. January maps to the previous year's Christmas."""
    return F.year(add_months(day, -1))


def school_holiday(day: Column | str) -> Column:
    """Return the name of the school holiday that typically covers the date, or null. Official dates may differ."""
    year, holiday_exprs = school_holiday_year(day), []
    for name, (month, day_of_month, weeks) in USUAL_SCHOOL_HOLIDAYS.items():
        start_date = next_day(
            make_date(year, lit(month), lit(day_of_month)), "Saturday"
        )
        holiday_exprs.append(
            when(datediff(day, start_date).between(0, 7 * weeks + 1), name)
        )
    return coalesce(*holiday_exprs)
