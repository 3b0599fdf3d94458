"""Streaming reports, updated incrementally as records arrive.

No report sets a watermark, so late records are never dropped. Batches are partially aggregated before the
shuffle, so a skewed key contributes only one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from roadtoll.functions import people
from roadtoll.functions.text import clean
from roadtoll.functions.values import percent, sum_columns
from roadtoll.operators.membership import split_candidates_by_keys
from roadtoll.quality.indicators import MIN_PCT_LOCATED
from roadtoll.schemas import Table
from roadtoll.session import is_broadcastable
from roadtoll.sources.layer import Layer
from roadtoll.sources.scratch import materialize
from roadtoll.streaming.runner import accumulate_each_batch, upsert_each_batch
from roadtoll.tables.casualties import (
    HOSPITALISED,
    IS_SEVERE,
    KILLED,
    SCORE,
    SLIGHTLY_INJURED,
    totals,
)
from roadtoll.tables.silver import with_coordinates
from roadtoll.tables.triage import parse_accident_date

LOAD_MONITOR = Table(
    "load_monitor",
    """load_day date, nb_rows bigint, nb_no_num_acc bigint, nb_no_date bigint, nb_located bigint,
    pct_located double, is_alert boolean""",
    key=("load_day",),
)
DEPARTMENT_WEEKS = Table(
    "department_weeks",
    """departement_code string, week_start date, nb_accidents bigint, nb_accidents_graves bigint,
    nb_tues bigint, score_total bigint""",
    key=("departement_code", "week_start"),
)
SEVERE_ACCIDENTS = Table(
    "severe_accidents",
    """num_acc string, date_accident date, departement_code string, nb_tues bigint, nb_blesses_hosp bigint,
    nb_blesses_legers bigint, score_gravite_total bigint""",
    key=("num_acc",),
)
_WEEKLY_MEASURES = {
    "nb_accidents_graves": IS_SEVERE,
    "nb_tues": KILLED,
    "score_total": SCORE,
}


def _filter_victims(persons: DataFrame) -> DataFrame:
    return persons.filter(
        isnotnull("num_acc") & col("gravite").isin(*people.VICTIM_CODES)
    )


def monitor_loads(
    bronze: DataFrame, layer: Layer, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain `LOAD_MONITOR`: daily counts of rows missing an accident ID or date, and a low coordinate coverage alert."""
    flags_df = with_coordinates(bronze).select(
        col("load_timestamp").cast("date").alias("load_day"),
        lit(1).alias("nb_rows"),
        isnull(clean("num_acc")).cast("int").alias("nb_no_num_acc"),
        isnull(parse_accident_date()).cast("int").alias("nb_no_date"),
        isnotnull("latitude").cast("int").alias("nb_located"),
    )

    def aggregate_by_day(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("load_day").agg(*sum_columns(*batch_df.columns[1:]))

    pct_located = percent("nb_located", "nb_rows")
    derived_cols = {
        "pct_located": pct_located,
        "is_alert": pct_located < MIN_PCT_LOCATED,
    }
    return accumulate_each_batch(
        flags_df,
        aggregate_by_day,
        LOAD_MONITOR,
        layer,
        trigger_interval,
        **derived_cols
    )


def count_department_weeks(
    accidents: DataFrame,
    persons: DataFrame,
    layer: Layer,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain `DEPARTMENT_WEEKS` from a stream of accidents and a static table of persons.

    Persons are aggregated per accident once. Each batch then shuffles only the totals for its own accidents.
    """
    casualties = materialize(
        _filter_victims(persons).groupBy("num_acc").agg(*totals(**_WEEKLY_MEASURES))
    )
    stream_df = accidents.select("num_acc", "departement_code", "date_accident")
    return accumulate_each_batch(
        stream_df,
        lambda batch_df: department_weeks(batch_df, casualties),
        DEPARTMENT_WEEKS,
        layer,
        trigger_interval,
    )


def department_weeks(accidents: DataFrame, casualties: DataFrame) -> DataFrame:
    if not is_broadcastable(casualties):
        casualties = split_candidates_by_keys(casualties, accidents, "num_acc")[0].hint(
            "merge"
        )
    return (
        accidents.join(casualties, "num_acc", "left")
        .fillna(0, list(_WEEKLY_MEASURES))
        .groupBy("departement_code", trunc("date_accident", "week").alias("week_start"))
        .agg(count("*").alias("nb_accidents"), *sum_columns(*_WEEKLY_MEASURES))
    )


def list_severe_accidents(
    accidents: DataFrame,
    persons: DataFrame,
    layer: Layer,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain `SEVERE_ACCIDENTS` from streams of accidents and persons, regardless of arrival order.

    Both streams are aggregated into one small state row per accident, whereas a join would keep every person in state.
    Read the table with `read_latest_rows`.
    """
    combined_df = accidents.select(
        "num_acc", "date_accident", "departement_code"
    ).unionByName(
        _filter_victims(persons).select("num_acc", "gravite"), allowMissingColumns=True
    )
    casualty_aggs = totals(
        nb_tues=KILLED,
        nb_blesses_hosp=HOSPITALISED,
        nb_blesses_legers=SLIGHTLY_INJURED,
        score_gravite_total=SCORE,
    )
    severe_df = (
        combined_df.groupBy("num_acc")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("date_accident", "departement_code")
            ),
            *casualty_aggs
        )
        .filter("date_accident IS NOT NULL AND nb_tues + nb_blesses_hosp > 0")
    )
    return upsert_each_batch(severe_df, SEVERE_ACCIDENTS, layer, trigger_interval)
