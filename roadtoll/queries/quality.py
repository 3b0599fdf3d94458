"""Data quality reports for Bronze, Silver and Gold."""

from pyspark.sql import DataFrame, SparkSession

from roadtoll import schemas
from roadtoll.plans.gold import build_gold
from roadtoll.quality import indicators, integrity, profiles, rules, sketches
from roadtoll.queries import gold
from roadtoll.sources.inputs import Inputs
from roadtoll.sources.scratch import new_layer
from roadtoll.tables import facts
from roadtoll.tables.triage import get_accepted_rows


def _read_stored_tables(
    spark: SparkSession, data_dir: str
) -> dict[schemas.Table, DataFrame]:
    return {
        schemas.SILVER_TO_STORED[table]: df
        for table, df in Inputs(spark, data_dir).silver.by_table().items()
    }


def bronze_schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each single-valued Bronze column that conform to a strictly typed schema."""
    return profiles.schema_conformance(
        Inputs(spark, data_dir).as_written(schemas.BRONZE)
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each Bronze string column: nulls, null placeholders, distinct values and maximum length."""
    return profiles.column_profile(Inputs(spark, data_dir).bronze)


def bronze_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw year, month, day, hour and minute value in Bronze."""
    return profiles.value_frequencies(
        Inputs(spark, data_dir).bronze, profiles.time_fields()
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accidents delivered more than once, and the columns that differ between their duplicates."""
    return profiles.duplicate_deliveries(Inputs(spark, data_dir).bronze)


def packed_list_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report length mismatches between delimited lists, and how many values are padded or dropped when exploded."""
    return profiles.list_alignment(Inputs(spark, data_dir).bronze)


def label_resolution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each Bronze label resolves to a code, to find missing codebook entries."""
    inputs = Inputs(spark, data_dir)
    return profiles.label_resolution(inputs.bronze, inputs.codebook)


def coordinate_validity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accidents with parseable, complete and plausible coordinates per year."""
    return profiles.coordinate_validity(
        get_accepted_rows(Inputs(spark, data_dir).bronze)
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yearly sketches of accidents, communes and addresses, and estimate their distinct counts."""
    with new_layer(spark, "sketches").update() as update:
        update.replace(
            sketches.DISTINCT_SKETCHES,
            sketches.distinct_sketches(Inputs(spark, data_dir).bronze),
        )
    return sketches.estimate_distinct_counts(update.read(sketches.DISTINCT_SKETCHES))


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the Silver load delay, in days, per department."""
    return sketches.load_delay_quantiles(Inputs(spark, data_dir).silver.accidents)


def check_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the out-of-range Silver values per column, under both the original and the relaxed bounds."""
    return rules.count_rule_violations(
        _read_stored_tables(spark, data_dir), rules.SILVER_RANGE_RULES
    )


def out_of_range_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the row and column of each Silver value outside the relaxed bounds, so it can be corrected."""
    return rules.find_violating_values(
        _read_stored_tables(spark, data_dir), rules.SILVER_RANGE_RULES
    )


def missing_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Silver rows that are missing a value required by Gold or have an incomplete coordinate pair."""
    report = rules.count_rule_violations(
        _read_stored_tables(spark, data_dir), rules.SILVER_NOT_NULL_RULES
    )
    return report.selectExpr(
        "table_name", "column_name", "nb_rows", "nb_violations_base AS nb_violations"
    )


def silver_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct keys of each Silver table, and the unmatched foreign keys that reference it."""
    return integrity.key_report(
        Inputs(spark, data_dir).silver.by_table(), integrity.SILVER_FOREIGN_KEYS
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Silver rows with no parent, and the accidents missing road, vehicle or person rows."""
    return integrity.orphan_rows(Inputs(spark, data_dir).silver)


def rejected_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Silver persons excluded from the person fact, with the rejection reason."""
    return schemas.REJECTED_USAGERS.conform(
        facts.rejected_persons(Inputs(spark, data_dir).silver)
    )


def gold_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold and count the range and not-null rule violations in its eight tables."""
    inputs = Inputs(spark, data_dir, verify=True)
    layer = new_layer(spark, "gold")
    build_gold(inputs.silver, inputs, layer)
    return rules.count_rule_violations(
        layer.snapshot().read_all(rules.GOLD_RULES), rules.GOLD_RULES
    )


def quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four data quality KPIs of the accident fact, with their alerts."""
    return indicators.accident_fact_kpis(gold.fait_accidents(spark, data_dir))


def department_victims_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare victim counts per department across the three fact tables to find discrepancies."""
    return indicators.victims_by_grain(Inputs(spark, data_dir).silver)
