"""Post-load quality metrics: accident fact KPIs, reconciliation across grains and mart summaries."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    raise_error,
    when,
)

from roadtoll.functions import people
from roadtoll.functions.values import null_as_false, percent, sum_columns
from roadtoll.schemas import Table
from roadtoll.sources.inputs import Silver
from roadtoll.tables import facts
from roadtoll.tables.casualties import VICTIMS, Measure, totals

QUALITY_KPIS = Table(
    "quality_kpis",
    "kpi string, nb_rows bigint, nb_matching bigint, pct double, is_alert boolean",
    key=("kpi",),
)

MIN_PCT_LOCATED = 80
MAX_PCT_GEO_ORPHANS = 5


def accident_fact_kpis(fact_df: DataFrame) -> DataFrame:
    """Compute the geolocation, score consistency, accident uniqueness and unknown commune KPIs, with alert flags."""
    points = people.SEVERITY_POINTS
    expected_score = (
        points[people.KILLED] * col("nb_tues_total")
        + points[people.HOSPITALISED] * col("nb_blesses_hosp_total")
        + points[people.SLIGHTLY_INJURED] * col("nb_blesses_legers_total")
    )
    kpi_exprs = {
        "geolocation": count("latitude"),
        "score_coherence": count_if(col("score_gravite_total") == expected_score),
        "accident_uniqueness": count_distinct("num_acc"),
        "geo_orphans": count_if(isnull("geo_id")),
    }
    counts = fact_df.agg(
        count("*").alias("nb_rows"),
        *(expr.alias(kpi) for kpi, expr in kpi_exprs.items()),
    )
    return _with_pct_and_alert(
        counts.unpivot("nb_rows", list(kpi_exprs), "kpi", "nb_matching")
    )


def update_kpis(kpis: DataFrame, gained: DataFrame, lost: DataFrame) -> DataFrame:
    """Update the KPIs for added and removed fact rows. Added rows must not share a `num_acc` with retained rows."""
    negated_kpis = accident_fact_kpis(lost).withColumns(
        {name: -col(name) for name in ("nb_rows", "nb_matching")}
    )
    combined_df = kpis.union(accident_fact_kpis(gained)).union(negated_kpis)
    return _with_pct_and_alert(
        combined_df.groupBy("kpi").agg(*sum_columns("nb_rows", "nb_matching"))
    )


def _with_pct_and_alert(counts: DataFrame) -> DataFrame:
    is_alert = (
        when(col("kpi") == "geolocation", col("pct") < MIN_PCT_LOCATED)
        .when(col("kpi") == "geo_orphans", col("pct") >= MAX_PCT_GEO_ORPHANS)
        .otherwise(F.expr("nb_matching < nb_rows"))
    )
    pct_df = counts.select(
        "kpi", "nb_rows", "nb_matching", percent("nb_matching", "nb_rows").alias("pct")
    )
    return pct_df.withColumn("is_alert", null_as_false(is_alert))


def victims_by_grain(silver: Silver) -> DataFrame:
    """Count victims per department at each fact grain. Finer grains exclude persons that cannot be joined.

    Persons are counted along both join paths: directly to their accident, and through their vehicle. The
    query fails if the two counts differ, which happens when a vehicle row is duplicated.
    """
    join_key = facts.VEHICLE_KEY
    valid_count = Measure(f"count_if({facts.HAS_VALID_CODES})")
    victims = silver.usagers.filter(col("gravite").isin(*people.VICTIM_CODES))
    by_vehicle = victims.groupBy(*join_key).agg(
        *totals(victims=VICTIMS, valid=valid_count)
    )

    by_accident = (
        by_vehicle.join(
            silver.vehicules.selectExpr(*join_key, "true AS has_vehicle").distinct(),
            join_key,
            "left",
        )
        .groupBy("num_acc")
        .agg(
            F.expr("sum(victims) AS nb_accident_grain"),
            F.expr("sum(IF(has_vehicle, valid, 0)) AS nb_direct"),
        )
    )
    direct = silver.accidents.select("num_acc", "departement_code").join(
        by_accident, "num_acc", "left"
    )
    through_vehicles = (
        facts.join_vehicles_to_accidents(
            silver.vehicules, silver.accidents, "departement_code"
        )
        .join(by_vehicle, join_key)
        .selectExpr(
            "departement_code",
            "victims AS nb_vehicle_grain",
            "valid AS nb_through_vehicles",
        )
    )

    verified_count = when(
        F.expr("nb_direct = nb_through_vehicles"), col("nb_direct")
    ).otherwise(
        raise_error(
            "The persons linked directly and those linked through vehicles differ in number."
        )
    )
    return (
        direct.unionByName(through_vehicles, allowMissingColumns=True)
        .groupBy("departement_code")
        .agg(
            *sum_columns(
                "nb_accident_grain",
                "nb_vehicle_grain",
                "nb_direct",
                "nb_through_vehicles",
            )
        )
        .fillna(0)
        .select(
            "departement_code",
            "nb_accident_grain",
            "nb_vehicle_grain",
            verified_count.alias("nb_person_grain"),
        )
        .withColumn("nb_lost", F.expr("nb_accident_grain - nb_person_grain"))
    )


def marts_summary(
    weekly: DataFrame, zones: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Return the row counts and totals of three marts in one row, for comparison across refreshes."""
    summaries = [
        weekly.selectExpr(
            "count(*) AS nb_semaines",
            "min(annee) AS annee_min",
            "max(annee) AS annee_max",
        ),
        zones.selectExpr(
            "count(*) AS nb_communes",
            "count(DISTINCT departement_code) AS nb_departements",
            "count(DISTINCT region_code) AS nb_regions",
            "sum(nb_accidents_total) AS zones_total_accidents",
            "sum(nb_tues_total) AS zones_total_tues",
        ),
        conditions.selectExpr(
            "count(*) AS nb_combinaisons",
            "sum(nb_accidents) AS conditions_total_accidents",
            "sum(nb_tues) AS conditions_total_tues",
            "avg(gravite_moyenne) AS gravite_moyenne_globale",
            "max(score_risque_composite) AS score_risque_max",
        ),
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return combined_df.selectExpr(
        *(f"max({column}) AS {column}" for column in combined_df.columns)
    )
