"""Codes and column expressions for road users' injury severity, role, age and safety equipment."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import substring, when

from roadtoll.functions.values import as_column, null_if_out_of_range

# `gravite` (injury severity) codes and their weights in the severity score.
UNHURT = 1
KILLED = 2
HOSPITALISED = 3
SLIGHTLY_INJURED = 4
SEVERITY_POINTS = {UNHURT: 0, KILLED: 100, HOSPITALISED: 10, SLIGHTLY_INJURED: 1}
SEVERITY_SCORE = "CASE gravite {} ELSE 0 END".format(
    " ".join(f"WHEN {code} THEN {points}" for code, points in SEVERITY_POINTS.items())
)
SEVERE_INJURY_CODES = (KILLED, HOSPITALISED)
INJURED_CODES = (HOSPITALISED, SLIGHTLY_INJURED)
VICTIM_CODES = (KILLED, HOSPITALISED, SLIGHTLY_INJURED)

# `categorie_usager` (road user category) codes.
AT_THE_WHEEL = 1
PASSENGER = 2
ON_FOOT = 3
ON_SKATES = 4
OCCUPANT_CODES = (AT_THE_WHEEL, PASSENGER)
PEDESTRIAN_CODES = (ON_FOOT, ON_SKATES)

MAX_PLAUSIBLE_AGE = 120
# Inclusive lower bound of each age band.
DETAILED_AGE_BANDS = (0, 15, 25, 35, 45, 55, 65, 75)
BROAD_AGE_BANDS = (0, 15, 25, 65)


def age_in(year: Column | str, birth_year: Column | str) -> Column:
    """Return the age reached in `year`, or null if it is outside the plausible range."""
    age = as_column(year).cast("bigint") - as_column(birth_year)
    return null_if_out_of_range(age, 0, MAX_PLAUSIBLE_AGE).cast("int")


def age_band(age: Column | str, starts: Sequence[int] = DETAILED_AGE_BANDS) -> Column:
    """Return an age band label such as '15-24' or '75+', or null if the age is null."""
    age = as_column(age)
    band = when(age >= starts[-1], f"{starts[-1]}+")
    for start, next_start in pairwise(starts):
        band = band.when(age < next_start, f"{start}-{next_start - 1}")
    return band


def has_equipment(equipment_code: Column) -> Column:
    """Check for safety equipment using the code's first digit: 0 is none, 1-9 are equipment types."""
    equipment_type = substring(equipment_code, 1, 1)
    return when(equipment_type.between("0", "9"), equipment_type != "0")


def used_equipment(equipment_code: Column) -> Column:
    """Check equipment usage from the code's second digit: 1 is used, 2 is not. Return null without equipment."""
    usage_code = substring(equipment_code, 2, 1)
    return when(
        has_equipment(equipment_code) & usage_code.isin("1", "2"), usage_code == "1"
    )
