"""Bronze data profiling: missing and malformed values, duplicates, mismatched list lengths and unknown labels.

Each profile scans Bronze once, regardless of how many columns it covers.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    size,
    transform,
    when,
    year,
)

from roadtoll.functions.dates import iso_day
from roadtoll.functions.geo import POSITION_STATUSES, position_status
from roadtoll.functions.text import clean, number, piece, whole_number
from roadtoll.functions.values import null_as_false, percent, sum_columns
from roadtoll.operators.codebook import Codebook
from roadtoll.operators.joins import join_to_parents
from roadtoll.operators.packed import item_count, items
from roadtoll.schemas import (
    BRONZE,
    BRONZE_TEXT_COLUMNS,
    PERSON_LIST_COLUMNS,
    VEHICLE_LIST_COLUMNS,
)
from roadtoll.sources.constants import create_literal_df
from roadtoll.sources.scratch import materialize
from roadtoll.tables import silver
from roadtoll.tables.triage import find_duplicate_accidents

# Expected types of Bronze's scalar columns under a strict schema.
INTEGER_COLUMNS = ("jour", "mois", "an", "nbv", "pr1", "env1", "year_georef")
DECIMAL_COLUMNS = ("lartpc", "larrout")
DECIMAL_UPPER_BOUND = 1_000
MAX_TEXT_LENGTHS = {
    "num_acc": 20,
    **dict.fromkeys(("voie", "v1", "v2", "pr", "epci_code"), 10),
    **dict.fromkeys(("hrmn", "com", "com_code"), 5),
    **dict.fromkeys(("dep", "dep_code"), 3),
    "reg_code": 2,
    "gps": 1,
    **dict.fromkeys(
        ("com_name", "com_arm_name", "dep_name", "epci_name", "reg_name"), 100
    ),
}
STRICT_TYPES = {
    **dict.fromkeys(INTEGER_COLUMNS, "integer"),
    **dict.fromkeys(DECIMAL_COLUMNS, "decimal"),
    "date": "date",
    **dict.fromkeys(MAX_TEXT_LENGTHS, "text"),
}

LABEL_COLUMNS = (
    "agg",
    *silver.CIRCUMSTANCE_FIELDS.values(),
    *silver.ROAD_FIELDS.values(),
)
LABEL_LIST_COLUMNS = (*silver.VEHICLE_FIELDS.values(), *silver.PERSON_FIELDS.values())


def _unpivot_by_position(columns: Iterable[str]) -> Column:
    """Unpivot to one `position, value` row per column. Grouping by position is much faster than by name."""
    return F.expr(f"posexplode(array({', '.join(columns)})) AS (position, value)")


def column_profile(
    df: DataFrame, columns: Sequence[str] = BRONZE_TEXT_COLUMNS
) -> DataFrame:
    """Profile each text column: nulls, blanks or placeholders, exact distinct count after cleaning, and max length."""
    profile = (
        df.select(_unpivot_by_position(columns))
        .groupBy("position", "value")
        .count()
        .groupBy(
            "position",
            clean("value").alias("clean_value"),
            isnull("value").alias("is_null"),
        )
        .agg(*sum_columns("count"), F.max(length("value")).alias("length"))
        .groupBy("position")
        .agg(
            F.expr("sum(count) AS nb_rows"),
            F.expr("sum(IF(is_null, count, 0)) AS nb_null"),
            F.expr(
                "sum(IF(clean_value IS NULL AND NOT is_null, count, 0)) AS nb_blank"
            ),
            F.expr("count(clean_value) AS nb_distinct"),
            F.expr("max(length) AS max_length"),
        )
    )
    pct_missing = percent(F.expr("nb_null + nb_blank"), "nb_rows").alias("pct_missing")
    return (
        create_literal_df(
            df.sparkSession, enumerate(columns), "position int, column_name string"
        )
        .join(profile, "position", "left")
        .fillna(0, ["nb_rows", "nb_null", "nb_blank", "nb_distinct"])
        .select(
            "column_name",
            "nb_rows",
            "nb_null",
            "nb_blank",
            pct_missing,
            "nb_distinct",
            "max_length",
        )
    )


def schema_conformance(bronze: DataFrame) -> DataFrame:
    """Count how many values of each scalar column conform to its strict type.

    Raises:
        SchemaError: if `bronze` has missing or unexpected columns.
    """
    BRONZE.verify(bronze)
    column_specs = create_literal_df(
        bronze.sparkSession,
        (
            (position, name, dtype, MAX_TEXT_LENGTHS.get(name))
            for position, (name, dtype) in enumerate(STRICT_TYPES.items())
        ),
        "position int, column_name string, declared_type string, max_length int",
    )
    declared_type = col("declared_type")
    is_valid = (
        when(declared_type == "text", length("value") <= col("max_length"))
        .when(declared_type == "integer", isnotnull(whole_number("value")))
        .when(
            declared_type == "decimal",
            null_as_false(F.abs(number("value")) < DECIMAL_UPPER_BOUND),
        )
        .otherwise(isnotnull(iso_day("value")))
    )
    counts = (
        bronze.select("row_id", _unpivot_by_position(STRICT_TYPES))
        .withColumn("value", clean("value"))
        .join(broadcast(column_specs), "position")
        .withColumn("fits", when(isnotnull("value"), is_valid))
        .groupBy("position")
        .agg(
            F.expr("count_if(fits IS NULL) AS nb_missing"),
            F.expr("count_if(fits) AS nb_fitting"),
            F.expr("count_if(NOT fits) AS nb_failing"),
            F.expr("min(IF(NOT fits, row_id, NULL)) AS first_failing_row_id"),
        )
    )
    report = column_specs.join(counts, "position", "left").drop(
        "position", "max_length"
    )
    return report.fillna(0, ["nb_missing", "nb_fitting", "nb_failing"])


def time_fields() -> dict[str, Column]:
    """Return expressions for the raw year, month, day, hour and minute of a Bronze row."""
    date_parts = {name: col(name) for name in ("an", "mois", "jour")}
    return {
        **date_parts,
        "heure": piece("hrmn", ":", 0),
        "minute": piece("hrmn", ":", 1),
    }


def value_frequencies(df: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Return the frequency of each text value per field, and its percentage of the field's non-null values."""
    counts = (
        df.select(*(expr.alias(name) for name, expr in fields.items()))
        .unpivot([], list(fields), "field_name", "raw_value")
        .filter("raw_value IS NOT NULL")
        .groupBy("field_name", "raw_value")
        .agg(count("*").alias("nb_rows"))
    )
    # Use a join rather than a window, because a field with malformed values can have unbounded cardinality.
    field_totals = counts.groupBy("field_name").agg(F.sum("nb_rows").alias("nb_values"))
    pct_df = counts.join(field_totals, "field_name").withColumn(
        "pct_rows", percent("nb_rows", "nb_values")
    )
    return pct_df.drop("nb_values")


def duplicate_deliveries(bronze: DataFrame) -> DataFrame:
    """Return the accidents delivered more than once, with their version count and the columns that differ.

    A first pass on a narrow projection finds the duplicate keys, so only their rows are compared column by column.
    """
    compare_columns = sorted(set(BRONZE_TEXT_COLUMNS) - {"num_acc"})
    duplicate_keys = materialize(
        find_duplicate_accidents(bronze).selectExpr("clean_num_acc AS num_acc")
    )
    cleaned_df = bronze.withColumn("num_acc", clean("num_acc"))
    versions = (
        join_to_parents(
            cleaned_df, duplicate_keys, ["num_acc"], "left_semi", spread_by="row_id"
        )
        .groupBy("num_acc", *compare_columns)
        .agg(
            count("*").alias("nb_rows"),
            F.min("row_id").alias("first"),
            F.max("row_id").alias("last"),
        )
    )
    diff_template = (
        "IF(min(`{0}`) != max(`{0}`) OR count(`{0}`) NOT IN (0, count(*)), '{0}', NULL)"
    )
    return versions.groupBy("num_acc").agg(
        *sum_columns("nb_rows"),
        F.min("first").alias("first_row_id"),
        F.max("last").alias("last_row_id"),
        count("*").alias("nb_versions"),
        F.expr(
            f"concat_ws(',', {', '.join(map(diff_template.format, compare_columns))}) AS changed_columns"
        ),
    )


def list_alignment(bronze: DataFrame) -> DataFrame:
    """Compare each list column's length with its lead column's, and count the items that exploding pads or drops."""
    groups = (VEHICLE_LIST_COLUMNS, PERSON_LIST_COLUMNS)
    pairs = [
        (lead, column) for lead, *list_columns in groups for column in list_columns
    ]
    stack_args = ", ".join(
        f"'{lead}', '{column}', {lead}_size, {column}" for lead, column in pairs
    )
    excess_items = F.slice(items("packed"), col("lead_size") + 1, col("excess"))
    counts = (
        bronze.withColumns({f"{lead}_size": item_count(lead) for lead, *_ in groups})
        .selectExpr(
            f"stack({len(pairs)}, {stack_args}) AS (lead_column, list_column, lead_size, packed)"
        )
        .groupBy("lead_column", "list_column", "lead_size", "packed")
        .count()
        .withColumn(
            "excess",
            when(isnotnull(clean("packed")), item_count("packed") - col("lead_size")),
        )
        .withColumn(
            "lost",
            when(
                col("excess") > 0, size(array_compact(transform(excess_items, clean)))
            ),
        )
        .groupBy("lead_column", "list_column")
        .agg(
            F.expr("sum(count) FILTER (WHERE excess IS NULL) AS nb_missing"),
            F.expr("sum(count) FILTER (WHERE excess < 0) AS nb_shorter"),
            F.expr("sum(count) FILTER (WHERE excess = 0) AS nb_equal"),
            F.expr("sum(count) FILTER (WHERE excess > 0) AS nb_longer"),
            F.expr("sum(count * greatest(-excess, 0)) AS nb_items_padded"),
            F.expr("sum(count * lost) AS nb_items_lost"),
        )
    )
    pairs_df = create_literal_df(
        bronze.sparkSession, pairs, "lead_column string, list_column string"
    )
    return pairs_df.join(counts, ["lead_column", "list_column"], "left").fillna(0)


def label_resolution(bronze: DataFrame, codebook: Codebook) -> DataFrame:
    """Return each label in Bronze with its occurrence count, its code and how that code was resolved."""
    is_list = col("field_name").isin(*LABEL_LIST_COLUMNS)
    label_counts = (
        bronze.unpivot([], [*LABEL_COLUMNS, *LABEL_LIST_COLUMNS], "field_name", "value")
        .groupBy("field_name", "value")
        .count()
        .withColumn(
            "item", explode(when(is_list, items("value")).otherwise(array("value")))
        )
        .groupBy("field_name", clean("item").alias("wording"))
        .agg(F.sum("count").alias("nb_occurrences"))
        .filter("wording IS NOT NULL")
    )
    resolved = codebook.resolve(label_counts, col("field_name"), "wording")
    return resolved.select(
        "field_name", "wording", "code", "resolved_by", "nb_occurrences"
    )


def coordinate_validity(accepted: DataFrame) -> DataFrame:
    """Count the accepted accidents with parseable, complete and plausible coordinates per year."""
    yearly_counts = (
        silver.with_coordinates(accepted)
        .withColumn("status", position_status("lat_parsed", "long_parsed"))
        .groupBy(year("date_accident").alias("annee"))
        .agg(
            count("*").alias("nb_accidents"),
            count("lat_parsed").alias("nb_lat_readable"),
            count("long_parsed").alias("nb_long_readable"),
            *(
                F.expr(f"count_if(status = '{status}') AS nb_{status}")
                for status in POSITION_STATUSES
            ),
        )
    )
    metrics = ("lat_readable", "long_readable", "valid")
    return yearly_counts.withColumns(
        {f"pct_{metric}": percent(f"nb_{metric}", "nb_accidents") for metric in metrics}
    )
