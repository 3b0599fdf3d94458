"""Reports on the persisted Gold layer. Each report first writes the Gold tables it reads."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadtoll.analyses import gold as analyses
from roadtoll.plans import gold as jobs
from roadtoll.plans import reports
from roadtoll.plans.reclustering import recluster_facts
from roadtoll.sources.inputs import Inputs
from roadtoll.sources.layer import Layer, Snapshot
from roadtoll.sources.scratch import new_layer
from roadtoll.tables import facts
from roadtoll.tables.layout import AccidentFilter
from roadtoll.tables.loads import split_by_load_time


def _build_accident_fact_layer(inputs: Inputs) -> Layer:
    layer = new_layer(inputs.spark, "gold")
    jobs.store_accident_fact(
        inputs.silver,
        facts.AccidentDimensions.derived(inputs.silver, inputs.communes),
        layer,
    )
    return layer


def _build_gold_snapshot(inputs: Inputs) -> Snapshot:
    layer = new_layer(inputs.spark, "gold")
    jobs.build_gold(inputs.silver, inputs, layer)
    return layer.snapshot()


def gold_period_severity(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2019, 7, 1),
    last: date = date(2021, 6, 30),
) -> DataFrame:
    """Write the accident fact and return severity by year and department for a date range, pruning other years."""
    gold = _build_accident_fact_layer(Inputs(spark, data_dir, verify=True))
    return analyses.severity_in_date_range(gold.snapshot(), first, last)


def gold_epci_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the geography dimension with commune groupings (EPCIs) from Bronze and return severity by EPCI."""
    inputs = Inputs(spark, data_dir, verify=True)
    gold = _build_accident_fact_layer(inputs)
    jobs.backfill_commune_groupings(inputs.bronze, gold)
    return analyses.severity_by_epci(gold.snapshot())


def gold_headline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold and publish the highest-risk conditions, departments and road users with readable labels."""
    inputs = Inputs(spark, data_dir, verify=True)
    return reports.publish_headlines(
        _build_gold_snapshot(inputs), inputs.codebook, new_layer(spark, "reports")
    )


def gold_link_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold and check that each person references the same accident directly and through their vehicle."""
    return reports.audit_foreign_keys(
        _build_gold_snapshot(Inputs(spark, data_dir, verify=True)),
        new_layer(spark, "reports"),
    )


def gold_selective_reads(
    spark: SparkSession, data_dir: str, **requests: AccidentFilter
) -> DataFrame:
    """Build Gold and fetch accidents filtered by commune, week or both, plus the most severe accident per year."""
    inputs = Inputs(spark, data_dir, verify=True)
    layer = new_layer(spark, "gold")
    jobs.build_gold(inputs.silver, inputs, layer, inputs.bronze)
    return _run_read_requests(layer.snapshot(), requests)


def gold_reclustered_reads(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = (datetime(2015, 1, 1),),
    **requests: AccidentFilter
) -> DataFrame:
    """Build Gold incrementally, recluster the fact tables, and fetch accidents by commune, period and number."""
    inputs = Inputs(spark, data_dir, verify=True)
    layer = new_layer(spark, "gold")
    initial_load, *incremental_loads = split_by_load_time(inputs.silver, cuts)
    jobs.build_gold(initial_load, inputs, layer, inputs.bronze)
    for load in incremental_loads:
        jobs.extend_gold(load, inputs.codebook, layer, are_absent=True)
    recluster_facts(layer)
    return _run_read_requests(layer.snapshot(), requests)


def _run_read_requests(
    gold: Snapshot, requests: dict[str, AccidentFilter]
) -> DataFrame:
    requests = requests or {
        "commune": AccidentFilter(com_code="79001"),
        "period": AccidentFilter(period=(date(2020, 12, 28), date(2021, 1, 3))),
        "commune_period": AccidentFilter(
            com_code="58001", period=(date(2021, 6, 1), date(2021, 6, 30))
        ),
        "accident": AccidentFilter(numbers=analyses.get_worst_accident_per_year(gold)),
    }
    results = {
        name: analyses.fetch_accidents(gold, accident_filter)
        for name, accident_filter in requests.items()
    }
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias("request"), "*") for name, df in results.items()),
    )
