"""Accidents near schools and during school holidays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    sqrt,
    stddev_samp,
    when,
    year,
    zeroifnull,
)

from roadtoll.functions import people
from roadtoll.functions.dates import date_key
from roadtoll.functions.geo import has_valid_location
from roadtoll.functions.values import null_as_false, percent, rate, sum_columns
from roadtoll.operators.joins import join_to_parents
from roadtoll.operators.proximity import find_sites_within
from roadtoll.sources.inputs import Silver
from roadtoll.tables.casualties import (
    IS_SEVERE,
    KILLED,
    SCORE,
    Measure,
    aggregate_accident_totals,
)

MAX_CHILD_AGE = 14


def compute_school_proximity(
    accidents: DataFrame, schools: DataFrame, radius_m: float = 500
) -> DataFrame:
    """Enrich each accident with the number of schools less than `radius_m` away and the nearest of them.

    Accidents without a valid location are kept and match no schools.

    Args:
        schools: a DataFrame with `school_id`, `latitude` and `longitude`.
    """
    probes = accidents.filter(has_valid_location()).withColumnRenamed(
        "num_acc", "probe_id"
    )
    nearby_schools = find_sites_within(
        probes,
        schools.filter(has_valid_location()).withColumnRenamed("school_id", "site_id"),
        radius_m,
    )
    return accidents.join(
        nearby_schools.withColumnRenamed("probe_id", "num_acc"), "num_acc", "left"
    ).select(
        *accidents.columns,
        null_as_false(has_valid_location()).alias("est_localise"),
        isnotnull("nb_sites").alias("proximite_ecole"),
        zeroifnull("nb_sites").alias("nb_ecoles"),
        col("nearest_id").alias("nearest_school_id"),
        "nearest_m",
    )


def severity_near_schools(silver: Silver, schools: DataFrame) -> DataFrame:
    """Compare severity and child victims near schools and elsewhere, by `recorded` flag and by `measured` distance.

    `nb_agreeing` counts the accidents for which both sources are non-null and equal.
    """
    proximity_flags = (
        compute_school_proximity(silver.accidents, schools)
        .selectExpr("num_acc", "IF(est_localise, proximite_ecole, NULL) AS measured")
        .join(
            silver.lieux.selectExpr("num_acc", "proximite_ecole AS recorded"),
            "num_acc",
            "left",
        )
    )

    victims = silver.usagers.filter(col("gravite").isin(*people.VICTIM_CODES))
    accident_years = silver.accidents.select(
        "num_acc", year("date_accident").alias("annee")
    )
    child_victim_count = Measure(
        f"count_if(annee_naissance BETWEEN annee - {MAX_CHILD_AGE} AND annee)",
        people.VICTIM_CODES,
    )
    measures = {
        "nb_accidents_graves": IS_SEVERE,
        "nb_tues": KILLED,
        "nb_enfants_victimes": child_victim_count,
        "score": SCORE,
    }
    victims_with_year = join_to_parents(
        victims, accident_years, ["num_acc"], spread_by="id_usager"
    )

    measure_columns = ["nb_accidents", "nb_agreeing", *measures]
    return (
        aggregate_accident_totals(
            proximity_flags, victims_with_year, ["recorded", "measured"], **measures
        )
        .withColumn("nb_agreeing", expr("IF(recorded = measured, nb_accidents, 0)"))
        .unpivot(measure_columns, ["recorded", "measured"], "source", "proximite_ecole")
        .groupBy("source", "proximite_ecole")
        .agg(*sum_columns(*measure_columns))
        .withColumn(
            "pct_accidents_graves", percent("nb_accidents_graves", "nb_accidents")
        )
        .withColumn("gravite_moyenne", rate("score", "nb_accidents"))
        .drop("score")
    )


def count_accidents_by_zone_and_day(
    periods: DataFrame, zones: DataFrame, accidents: DataFrame
) -> DataFrame:
    """Add `nb_accidents` to each (`zone`, `date_id`) row, counting that day's accidents in the zone's departments."""
    department_counts = accidents.groupBy(
        "departement_code", date_key("date_accident").alias("date_id")
    ).count()
    by_zone = department_counts.join(zones, "departement_code").groupBy(
        "zone", "date_id"
    )
    zone_counts = by_zone.agg(F.sum("count").alias("nb_accidents"))
    return periods.join(zone_counts, ["zone", "date_id"], "left").fillna(
        0, "nb_accidents"
    )


def detect_holiday_anomalies(
    silver: Silver, periods: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compare daily accident counts in each zone's school holidays with its term-time baseline.

    A day is anomalous if it exceeds the baseline mean plus two standard deviations. A holiday is flagged `est_anormale`
    if its mean is more than two standard errors from the baseline mean, in either direction.

    Args:
        periods: the output of `build_school_periods` for the days to analyse, including days without accidents.
    """
    date_id = date_key("date_accident").alias("date_id")
    department_totals = aggregate_accident_totals(
        silver.accidents, silver.usagers, ["departement_code", date_id], nb_tues=KILLED
    )
    by_zone = department_totals.join(zones, "departement_code").groupBy(
        "zone", "date_id"
    )
    daily_totals = periods.join(
        by_zone.agg(*sum_columns("nb_accidents", "nb_tues")),
        ["zone", "date_id"],
        "left",
    )

    term_time_count = when(isnull("periode_id"), col("nb_accidents"))
    zone_window = Window.partitionBy("zone")
    baseline_stats = {
        "moyenne_hors_vacances": avg(term_time_count),
        "ecart_type_hors_vacances": stddev_samp(term_time_count),
    }
    baseline_mean, baseline_stddev = map(col, baseline_stats)
    is_anomalous = F.abs(
        col("accidents_par_jour") - baseline_mean
    ) > 2 * baseline_stddev / sqrt("nb_jours")
    return (
        daily_totals.fillna(0, ["nb_accidents", "nb_tues"])
        .withColumns(
            {
                name: statistic.over(zone_window)
                for name, statistic in baseline_stats.items()
            }
        )
        .filter("periode_id IS NOT NULL")
        .groupBy("zone", "periode_id", "periode_vacances", *baseline_stats)
        .agg(
            count("*").alias("nb_jours"),
            count_if(col("nb_accidents") > baseline_mean + 2 * baseline_stddev).alias(
                "nb_jours_anormaux"
            ),
            *sum_columns("nb_accidents", "nb_tues"),
        )
        .withColumn("accidents_par_jour", rate("nb_accidents", "nb_jours"))
        .select(
            *(
                "zone",
                "periode_id",
                "periode_vacances",
                "nb_jours",
                "nb_accidents",
                "nb_tues",
                "accidents_par_jour",
            ),
            *baseline_stats,
            rate("accidents_par_jour", baseline_mean).alias("ratio"),
            "nb_jours_anormaux",
            null_as_false(is_anomalous).alias("est_anormale"),
        )
    )
