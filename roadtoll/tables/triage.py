"""Deduplicate and validate Bronze rows. Silver accepts the first row delivered per accident, if its date is valid.

Deduplication comes first: if the first row is rejected, later duplicates don't replace it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    year,
)

from roadtoll.functions.dates import day_from_parts, iso_day
from roadtoll.functions.text import clean
from roadtoll.operators.bitmaps import ORIGIN, flag_rows, origin
from roadtoll.operators.dedup import deduplicate_by_key
from roadtoll.operators.joins import join_to_parents
from roadtoll.operators.membership import prefilter_by_keys
from roadtoll.operators.meters import MetricObserver, unmetered
from roadtoll.session import run_concurrently, get_shuffle_partitions

FIRST_YEAR, LAST_YEAR = 2005, 2030
ACCEPTED = "accepted"
NO_NUMBER = "no_num_acc"
REPEAT = "repeat"
NO_DATE = "no_date"
YEAR_OUT_OF_RANGE = "year_out_of_range"
# Name of the metrics step that observes all input rows.
DELIVERED = "delivered"
# Sentinel row ID for previously delivered accidents. It sorts before every row in the current batch.
MIN_ROW_ID = -(2**63)
MIN_ROWS_PER_FILE = 20_000


def build_date_from_parts() -> Column:
    return day_from_parts("an", "mois", "jour")


def parse_accident_date() -> Column:
    """Parse the Bronze `date` column, falling back to the year, month and day columns if it isn't a valid date."""
    return coalesce(iso_day("date"), build_date_from_parts())


def _is_year_in_range() -> Column:
    return year("date_accident").between(FIRST_YEAR, LAST_YEAR)


def _with_accident_key_and_date(bronze: DataFrame) -> DataFrame:
    return bronze.withColumns(
        {"num_acc": clean("num_acc"), "date_accident": parse_accident_date()}
    )


def filter_valid_rows(bronze: DataFrame) -> DataFrame:
    """Return the valid Bronze rows with a cleaned `num_acc` and parsed `date_accident`, without deduplicating."""
    return _with_accident_key_and_date(bronze).filter(
        isnotnull("num_acc") & _is_year_in_range()
    )


def get_accepted_rows(bronze: DataFrame) -> DataFrame:
    """Return the accepted Bronze rows with a cleaned `num_acc` and parsed `date_accident`. Requires one shuffle."""
    deduplicated_df = deduplicate_by_key(
        _with_accident_key_and_date(bronze), ["num_acc"], ["row_id"]
    )
    return deduplicated_df.filter(isnotnull("num_acc") & _is_year_in_range())


def find_duplicate_accidents(bronze: DataFrame) -> DataFrame:
    """Return `clean_num_acc` and `first_row_id` for each accident that appears more than once."""
    return (
        bronze.groupBy(clean("num_acc").alias("clean_num_acc"))
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("nb_rows"))
        .filter("nb_rows > 1 AND clean_num_acc IS NOT NULL")
        .drop("nb_rows")
    )


def _status(accident_key: Column, is_duplicate: Column) -> Column:
    return (
        when(isnull(accident_key), NO_NUMBER)
        .when(is_duplicate, REPEAT)
        .when(isnull("date_accident"), NO_DATE)
        .when(~_is_year_in_range(), YEAR_OUT_OF_RANGE)
        .otherwise(ACCEPTED)
    )


def _with_triage_status(df: DataFrame, delivered_before: DataFrame | None) -> DataFrame:
    """Add the accident's `first_row_id` and the `status`. Expects `row_id`, cleaned `num_acc` and `date_accident`."""
    keys_df = df.select("num_acc", "row_id")
    if delivered_before is not None:
        keys_df = keys_df.union(delivered_before.select("num_acc", lit(MIN_ROW_ID)))
    duplicates_df = find_duplicate_accidents(keys_df).withColumnRenamed(
        "clean_num_acc", "num_acc"
    )
    return (
        join_to_parents(
            df, duplicates_df, ["num_acc"], "left", spread_by="row_id", by_hash=True
        )
        .withColumn(
            "first_row_id",
            when(isnotnull("num_acc"), coalesce("first_row_id", "row_id")),
        )
        .withColumn("status", _status(col("num_acc"), expr("row_id != first_row_id")))
    )


class TriageSplit:
    """Split Bronze into accepted and rejected rows without shuffling the full rows.

    The status is computed from three narrow columns, then applied to the full rows using row ID bitmaps.

    Args:
        keep: `materialize`, or a compatible function.
        delivered_before: `num_acc` values that always count as duplicates. Nearly all that are absent from `bronze`
            are filtered out before the shuffle.
        meter: observes all rows as `DELIVERED`, with their `latest_load`, and the accepted rows as `ACCEPTED`.
    """

    def __init__(
        self,
        bronze: DataFrame,
        keep: Callable[..., DataFrame],
        delivered_before: DataFrame | None = None,
        meter: MetricObserver = unmetered,
    ):
        self._keep = keep
        self._meter = meter
        self._columns = bronze.columns
        parsed_df = _with_accident_key_and_date(
            bronze.select("*", origin(bronze, "row_id"))
        )
        parsed_df = meter(
            parsed_df, DELIVERED, latest_load=F.max("load_timestamp").cast("string")
        )
        self._deciding = keep(
            parsed_df.select(ORIGIN, "row_id", "num_acc", "date_accident")
        )
        if delivered_before is not None:
            delivered_before = prefilter_by_keys(
                delivered_before, self._deciding, "num_acc"
            )
        status_df = _with_triage_status(self._deciding, delivered_before)
        self.verdicts = status_df.select(
            "row_id", "num_acc", "first_row_id", "date_accident", "status"
        )

        flags = {"is_rejected": lit(True), "is_repeat": col("status") == REPEAT}
        rejected_df = status_df.filter(col("status") != ACCEPTED).withColumns(flags)
        self._parts = flag_rows(bronze, rejected_df, "row_id", list(flags), keep)

    def rejected(self) -> DataFrame:
        """Return the rejected rows, unchanged, with their `status`."""
        status = _status(clean("num_acc"), col("is_repeat")).alias("status")
        rejected_parts = (
            part.filter("is_rejected").withColumn(
                "date_accident", parse_accident_date()
            )
            for part in self._parts
        )
        return self._keep(
            [part.select(*self._columns, status) for part in rejected_parts]
        )

    def accepted_and_rejected(
        self, columns: Sequence[str], **metrics: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Materialize and return the accepted rows (only `columns`, observed with `metrics`) and the rejected rows."""
        spark = self._deciding.sparkSession

        def materialize_accepted() -> DataFrame:
            # Cap the rows per file so that a small number of Bronze files doesn't limit decoding parallelism.
            rows_per_file = max(
                self._deciding.count() // get_shuffle_partitions(spark) + 1,
                MIN_ROWS_PER_FILE,
            )
            accepted_parts = (
                _with_accident_key_and_date(part.filter("NOT is_rejected")).select(
                    *columns
                )
                for part in self._parts
            )
            return self._keep(
                [self._meter(part, ACCEPTED, **metrics) for part in accepted_parts],
                rows_per_file,
            )

        return tuple(run_concurrently(spark, [materialize_accepted, self.rejected]))
