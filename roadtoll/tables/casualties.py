"""Aggregate person rows to the vehicle or accident level."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from roadtoll.functions import people
from roadtoll.operators.joins import ParentJoin


class Measure(NamedTuple):
    """An SQL aggregate over person rows, and the severity codes that can affect it (all codes if None)."""

    aggregate: str
    injuries: tuple[int, ...] | None = None


def _count_by_severity(*severity_codes: int) -> Measure:
    return Measure(
        f"count_if(gravite IN ({', '.join(map(str, severity_codes))}))", severity_codes
    )


PERSONS = Measure("count(*)")
UNHURT = _count_by_severity(people.UNHURT)
KILLED = _count_by_severity(people.KILLED)
HOSPITALISED = _count_by_severity(people.HOSPITALISED)
SLIGHTLY_INJURED = _count_by_severity(people.SLIGHTLY_INJURED)
INJURED = _count_by_severity(*people.INJURED_CODES)
SEVERELY_HURT = _count_by_severity(*people.SEVERE_INJURY_CODES)
VICTIMS = _count_by_severity(*people.VICTIM_CODES)
SCORE = Measure(f"sum({people.SEVERITY_SCORE})", people.VICTIM_CODES)
# 1 if anyone was killed or hospitalised, so summing it counts severe accidents.
IS_SEVERE = Measure(f"least({SEVERELY_HURT.aggregate}, 1)", people.SEVERE_INJURY_CODES)


def totals(**measures: Measure) -> list[Column]:
    """Build aggregate expressions over person rows, aliased to their keyword names."""
    return [
        expr(f"{measure.aggregate} AS {name}") for name, measure in measures.items()
    ]


def with_casualties(
    parents: DataFrame,
    persons: DataFrame,
    on: Sequence[str] = ("num_acc",),
    join_fn: ParentJoin = DataFrame.join,
    **measures: Measure,
) -> DataFrame:
    """Add the measures aggregated over each parent's persons, defaulting to 0 for parents with none.

    Persons that affect no measure are filtered out at the scan, and the rest are partially aggregated before
    the shuffle. The join therefore has one row per key on both sides, regardless of key skew.
    """
    if all(measure.injuries for measure in measures.values()):
        severity_codes = sorted(
            {code for measure in measures.values() for code in measure.injuries}
        )
        persons = persons.filter(col("gravite").isin(severity_codes))
    totals_df = persons.groupBy(*on).agg(*totals(**measures))
    return join_fn(parents, totals_df, list(on), "left").fillna(0, list(measures))


def aggregate_accident_totals(
    accidents: DataFrame,
    persons: DataFrame,
    group_cols: Sequence[Column | str],
    **measures: Measure,
) -> DataFrame:
    """Return `nb_accidents` and the sum of each measure for each group of accidents."""
    sum_exprs = (expr(f"sum({name}) AS {name}") for name in measures)
    per_accident_df = with_casualties(accidents, persons, **measures)
    return per_accident_df.groupBy(*group_cols).agg(
        count("*").alias("nb_accidents"), *sum_exprs
    )
