"""Accident volume and severity by commune, department and region.

Accidents are aggregated by commune before the join to the commune reference table, to avoid join skew.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, desc_nulls_last, expr, when

from roadtoll.functions.values import percent, rate, sum_columns
from roadtoll.operators.ranking import top_n
from roadtoll.sources.inputs import Silver
from roadtoll.tables.casualties import (
    IS_SEVERE,
    KILLED,
    PERSONS,
    SCORE,
    VICTIMS,
    aggregate_accident_totals,
    totals,
)
from roadtoll.tables.dimensions import enrich_communes
from roadtoll.tables.facts import VEHICLE_KEY
from roadtoll.tables.marts import MIN_ZONE_ACCIDENTS


def rank_riskiest_communes(
    silver: Silver, communes: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top `n` communes in each department by accidents per capita."""
    rate_column = "taux_accidents_pour_10k_hab"
    commune_rates = (
        aggregate_accident_totals(
            silver.accidents,
            silver.usagers,
            ["com_code"],
            nb_accidents_graves=IS_SEVERE,
        )
        .filter(col("nb_accidents") >= MIN_ZONE_ACCIDENTS)
        .join(communes, "com_code")
        .withColumn(rate_column, rate("nb_accidents", "population", per=10_000))
    )
    order_by = [desc_nulls_last(rate_column), desc("nb_accidents_graves"), "com_code"]
    output_columns = [
        "com_code",
        "com_name",
        "population",
        "nb_accidents",
        "nb_accidents_graves",
        rate_column,
    ]
    return top_n(commune_rates, n, order_by, per=["departement_code"]).select(
        "departement_code", "rang", *output_columns
    )


def build_department_typology(
    silver: Silver, volume_quantile: float = 0.5, severity_quantile: float = 0.75
) -> DataFrame:
    """Classify each department by its accident count and its share of severe accidents."""
    accidents_with_department = silver.accidents.filter("departement_code IS NOT NULL")
    department_totals = aggregate_accident_totals(
        accidents_with_department,
        silver.usagers,
        ["departement_code"],
        nb_accidents_graves=IS_SEVERE,
    )
    return classify_departments(department_totals, volume_quantile, severity_quantile)


def classify_departments(
    department_totals: DataFrame,
    volume_quantile: float = 0.5,
    severity_quantile: float = 0.75,
) -> DataFrame:
    """Compute `build_department_typology` from each department's `nb_accidents` and `nb_accidents_graves`."""
    is_high_volume = expr("nb_accidents >= seuil_volume")
    is_high_severity = expr("taux_graves >= seuil_gravite")
    typology = (
        when(is_high_volume & is_high_severity, "TRÈS PRIORITAIRE")
        .when(is_high_severity, "DANGEREUSE")
        .when(is_high_volume, "FRÉQUENTÉE")
        .otherwise("SOUS SURVEILLANCE")
    )
    return (
        department_totals.withColumn(
            "taux_graves", percent("nb_accidents_graves", "nb_accidents")
        )
        .withColumn(
            "seuil_volume", expr(f"percentile(nb_accidents, {volume_quantile}) OVER ()")
        )
        .withColumn(
            "seuil_gravite",
            expr(f"percentile(taux_graves, {severity_quantile}) OVER ()"),
        )
        .withColumn("typologie", typology)
        .withColumn("rang_volume", expr("rank() OVER (ORDER BY nb_accidents DESC)"))
        .withColumn("rang_gravite", expr("rank() OVER (ORDER BY taux_graves DESC)"))
    )


def compute_mean_severity(
    silver: Silver, communes: DataFrame, *group_columns: str
) -> DataFrame:
    """Compute the accident count and the total and mean severity score, grouped by columns of `communes`."""
    return (
        aggregate_accident_totals(
            silver.accidents, silver.usagers, ["com_code"], gravite_cumul=SCORE
        )
        .join(communes, "com_code")
        .groupBy(*group_columns)
        .agg(*sum_columns("nb_accidents", "gravite_cumul"))
        .withColumn(
            "gravite_moyenne_par_accident", rate("gravite_cumul", "nb_accidents")
        )
    )


def rollup_by_geography(silver: Silver, communes: DataFrame) -> DataFrame:
    """Roll up accident totals to the commune, department, region and national levels."""
    measures = {
        "nb_accidents_graves": IS_SEVERE,
        "nb_tues": KILLED,
        "score_total": SCORE,
    }
    hierarchy = ["region_code", "departement_code", "com_code"]
    level = expr(
        "elt(bit_count(grouping_id()) + 1, 'commune', 'departement', 'region', 'total') AS niveau"
    )
    return (
        aggregate_accident_totals(
            silver.accidents, silver.usagers, ["com_code"], **measures
        )
        .join(communes, "com_code")
        .rollup(*hierarchy)
        .agg(level, *sum_columns("nb_accidents", *measures))
        .select("niveau", *hierarchy, "nb_accidents", *measures)
        .withColumn("gravite_moyenne", rate("score_total", "nb_accidents"))
    )


def compute_zone_type_rates(silver: Silver, communes: DataFrame) -> DataFrame:
    """Compute accidents and deaths per capita by region and zone type, including communes without accidents."""
    commune_totals = aggregate_accident_totals(
        silver.accidents, silver.usagers, ["com_code"], nb_tues=KILLED
    )
    return (
        enrich_communes(communes)
        .join(commune_totals, "com_code", "left")
        .fillna(0, ["nb_accidents", "nb_tues"])
        .groupBy("region_code", "type_zone")
        .agg(
            count("*").alias("nb_communes"),
            *sum_columns("population", "nb_accidents", "nb_tues"),
        )
        .withColumn(
            "taux_accidents_pour_10k_hab",
            rate("nb_accidents", "population", per=10_000),
        )
        .withColumn(
            "taux_tues_pour_100k_hab", rate("nb_tues", "population", per=100_000)
        )
    )


def commune_severity_in_date_range(
    silver: Silver, communes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate deaths, victims and severity by commune in a date range. Unmatched communes share one null-key row."""
    measures = {"nb_tues": KILLED, "nb_victimes": VICTIMS, "score_total": SCORE}
    accidents_in_range = silver.accidents.filter(
        col("date_accident").between(start_date, end_date)
    )
    return (
        aggregate_accident_totals(
            accidents_in_range,
            silver.usagers,
            [col("com_code").alias("stated_code")],
            **measures,
        )
        .join(communes, expr("stated_code = com_code"), "left")
        .groupBy("com_code")
        .agg(*sum_columns("nb_accidents", *measures))
    )


def count_deaths_by_department(silver: Silver) -> DataFrame:
    """Count persons, vehicles, accidents and deaths per department by joining the normalised tables.

    Aggregating to each grain before joining keeps every join one-to-one and avoids distinct counts.
    """
    return (
        silver.usagers.groupBy(*VEHICLE_KEY)
        .agg(*totals(nb_lignes=PERSONS, nb_tues=KILLED))
        .join(silver.vehicules.select(*VEHICLE_KEY), VEHICLE_KEY)
        .groupBy("num_acc")
        .agg(count("*").alias("nb_vehicules"), *sum_columns("nb_lignes", "nb_tues"))
        .join(silver.accidents, "num_acc")
        .groupBy("departement_code")
        .agg(
            *sum_columns("nb_lignes", "nb_vehicules"),
            count("*").alias("nb_accidents"),
            *sum_columns("nb_tues"),
        )
    )
