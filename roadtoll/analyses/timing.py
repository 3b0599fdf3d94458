"""Temporal analysis of accidents by hour, day, week, month and holiday.

Window functions run on data already aggregated by calendar period, so window partitions stay small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lag,
    row_number,
    sequence,
    sqrt,
    stddev,
    trunc,
    when,
)

from roadtoll.functions.dates import is_weekend, school_holiday_year
from roadtoll.functions.risk import is_night
from roadtoll.functions.values import (
    null_as_false,
    grand_total,
    percent,
    rate,
    classify_significance,
    sum_columns,
)
from roadtoll.sources.inputs import Silver
from roadtoll.tables.casualties import (
    IS_SEVERE,
    KILLED,
    VICTIMS,
    aggregate_accident_totals,
    with_casualties,
)
from roadtoll.tables.dimensions import build_date_dimension
from roadtoll.tables.marts import year_week_columns


def victims_by_hour(silver: Silver) -> DataFrame:
    """Count accidents and victims by hour, split by weekday and weekend."""
    group_cols = ["heure", is_weekend("date_accident").alias("est_weekend")]
    hourly_df = aggregate_accident_totals(
        silver.accidents, silver.usagers, group_cols, nb_victimes=VICTIMS
    )
    return hourly_df.withColumn(
        "victimes_par_accident", rate("nb_victimes", "nb_accidents")
    )


def severe_accidents_by_flags(silver: Silver) -> DataFrame:
    """Count severe accidents by night, weekend, fatality and built-up area flags."""
    casualties_df = with_casualties(
        silver.accidents, silver.usagers, is_severe=IS_SEVERE, nb_tues=KILLED
    )
    flags = (
        is_night(col("luminosite")).alias("est_nuit"),
        is_weekend("date_accident").alias("est_weekend"),
        (col("nb_tues") > 0).alias("est_accident_mortel"),
        null_as_false("en_agglomeration").alias("en_agglomeration"),
    )
    counts_df = (
        casualties_df.filter("is_severe = 1")
        .groupBy(*flags)
        .agg(count("*").alias("nb_accidents"))
    )
    return counts_df.withColumn(
        "pct_accidents", percent("nb_accidents", grand_total("nb_accidents"))
    )


def detect_anomalous_weeks(
    silver: Silver, z_threshold: float = 2, *, per_year: bool = False
) -> DataFrame:
    """Return weeks whose accident or death count is more than `z_threshold` standard deviations above the mean.

    With `per_year`, full ISO weeks are compared within their own year to control for the long-term trend.
    """
    weekly_df = aggregate_accident_totals(
        silver.accidents,
        silver.usagers,
        year_week_columns(iso_year=per_year),
        nb_tues=KILLED,
    )
    window = (
        Window.partitionBy("mesure", "annee")
        if per_year
        else Window.partitionBy("mesure")
    )
    return (
        weekly_df.unpivot(
            ["annee", "semaine_annee"], ["nb_accidents", "nb_tues"], "mesure", "valeur"
        )
        .select("mesure", "annee", "semaine_annee", "valeur")
        .withColumns(
            {
                "moyenne": avg("valeur").over(window),
                "ecart_type": stddev("valeur").over(window),
            }
        )
        .filter(f"ecart_type > 0 AND valeur > moyenne + {z_threshold} * ecart_type")
        .withColumn("z_score", expr("(valeur - moyenne) / ecart_type"))
    )


def _dense_monthly_counts(accidents_df: DataFrame) -> DataFrame:
    """Count accidents per department and month over the dataset's date range, zero-filling missing months."""
    month = trunc("date_accident", "month").alias("month_start")
    by_department = (
        accidents_df.groupBy("departement_code", month)
        .count()
        .groupBy("departement_code")
    )
    month_range_sql = (
        "sequence(min(earliest) OVER (), max(latest) OVER (), INTERVAL 1 MONTH)"
    )
    return (
        by_department.agg(
            expr("map_from_entries(collect_list((month_start, count))) AS by_month"),
            F.min("month_start").alias("earliest"),
            F.max("month_start").alias("latest"),
        )
        .withColumn("months", expr(month_range_sql))
        .filter("departement_code IS NOT NULL")
        .withColumn("month_start", explode("months"))
        .selectExpr(
            "departement_code",
            "month_start",
            "coalesce(by_month[month_start], 0) AS nb_accidents",
        )
    )


def department_monthly_trend(accidents_df: DataFrame) -> DataFrame:
    """Return monthly accident counts per department, with a rolling 12-month total and year-over-year change."""
    window = Window.partitionBy("departement_code").orderBy("month_start")
    rolling_total = F.sum("nb_accidents").over(window.rowsBetween(-11, 0))
    return (
        _dense_monthly_counts(accidents_df)
        .withColumn(
            "nb_last_12_months", when(row_number().over(window) >= 12, rolling_total)
        )
        .withColumn("nb_year_before", lag("nb_accidents", 12).over(window))
        .withColumn(
            "pct_change",
            percent(expr("nb_accidents - nb_year_before"), "nb_year_before"),
        )
    )


def build_accident_calendar(accidents_df: DataFrame) -> DataFrame:
    """Build the date dimension from the earliest to the latest accident date."""
    date_range_df = accidents_df.agg(
        sequence(F.min("date_accident"), F.max("date_accident")).alias("days")
    )
    return build_date_dimension(
        date_range_df.select(explode("days").alias("date_complete"))
    )


def _aggregate_by_day(silver: Silver, calendar_df: DataFrame) -> DataFrame:
    day = col("date_accident").alias("date_complete")
    daily_df = aggregate_accident_totals(
        silver.accidents, silver.usagers, [day], nb_tues=KILLED
    )
    return calendar_df.join(daily_df, "date_complete", "left").fillna(
        0, ["nb_accidents", "nb_tues"]
    )


def compute_daily_rates(silver: Silver, calendar_df: DataFrame) -> DataFrame:
    """Average daily accidents and deaths by season, weekday and public holiday, including zero-accident days."""
    return (
        _aggregate_by_day(silver, calendar_df)
        .groupBy("saison", "jour_semaine", "est_jour_ferie")
        .agg(count("*").alias("nb_jours"), *sum_columns("nb_accidents", "nb_tues"))
        .withColumn("accidents_par_jour", rate("nb_accidents", "nb_jours"))
        .withColumn("tues_par_jour", rate("nb_tues", "nb_jours"))
    )


def compute_school_holiday_effect(silver: Silver, calendar_df: DataFrame) -> DataFrame:
    """Test whether each school holiday in `calendar_df` had significantly more or fewer accidents than expected.

    A day's expected accident and death counts are the means over term-time days with the same year and weekday.
    The z-score assumes Poisson counts and accounts for the sampling variance of that baseline.
    """
    term_agg_template = "{}(IF(periode_vacances IS NULL, {}, NULL)) OVER (PARTITION BY annee, jour_semaine)"
    return (
        _aggregate_by_day(silver, calendar_df)
        .withColumn(
            "nb_accidents_expected",
            expr(term_agg_template.format("avg", "nb_accidents")),
        )
        .withColumn(
            "nb_tues_expected", expr(term_agg_template.format("avg", "nb_tues"))
        )
        .withColumn("term_weeks", expr(term_agg_template.format("count", "1")))
        .filter("periode_vacances IS NOT NULL AND term_weeks > 0")
        .groupBy(
            school_holiday_year("date_complete").alias("annee"), "periode_vacances"
        )
        .agg(
            F.min("date_complete").alias("first_day"),
            F.max("date_complete").alias("last_day"),
            count("*").alias("nb_jours"),
            *sum_columns(
                "nb_accidents", "nb_accidents_expected", "nb_tues", "nb_tues_expected"
            ),
            expr(
                "sum(nb_accidents_expected) * (1 + count(*) / (7 * avg(term_weeks))) AS variance"
            ),
        )
        .withColumn("ratio", rate("nb_accidents", "nb_accidents_expected"))
        .withColumn(
            "z_score",
            rate(expr("nb_accidents - nb_accidents_expected"), sqrt("variance")),
        )
        .withColumn("verdict", classify_significance("z_score"))
        .drop("variance")
    )
