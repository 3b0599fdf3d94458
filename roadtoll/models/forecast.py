"""Forecast monthly accident counts per department, as a baseline for the latest year.

The forecast is the product of an annual level, a linear-trend growth factor and a monthly seasonal share. All three
are fitted on all earlier years with linearly increasing weights (1, 2, 3, ...). For departments with little history,
growth and seasonality are shrunk towards the national estimates.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, month

from roadtoll.functions.values import lookup
from roadtoll.sources.scratch import materialize

# Prior strength, as a pseudo-count of accidents. It has little effect when the history is much larger.
PRIOR_ACCIDENTS = 1_000


def forecast_monthly_accidents(accidents: DataFrame) -> DataFrame:
    """Return observed and expected accident counts for each department and month of the latest year."""
    year_month_cols = (
        F.year("date_accident").alias("annee"),
        month("date_accident").alias("mois"),
    )
    counts = materialize(
        accidents.groupBy("departement_code", *year_month_cols).count()
    )
    *past_years, target_year = sorted(
        year for (year,) in counts.select("annee").distinct().collect()
    ) or [0]
    weights = {year: year - past_years[0] + 1 for year in past_years}

    # Integer weights keep the sums, and therefore the forecast, independent of row order.
    weighted_count = col("count") * lookup("annee", weights, "int")
    history = counts.groupBy("departement_code", "mois").agg(
        expr(f"sum(IF(annee = {target_year}, count, 0)) AS nb_accidents"),
        F.sum(weighted_count).alias("past"),
        F.sum(weighted_count * col("annee")).alias("past_by_year"),
    )
    departments = counts.select("departement_code").dropna().distinct()
    department_months = departments.withColumn("mois", expr("explode(sequence(1, 12))"))
    return (
        department_months.join(history, ["departement_code", "mois"], "left")
        .fillna(0)
        .withColumn("annee", lit(target_year))
        .select(
            "departement_code",
            "annee",
            "mois",
            "nb_accidents",
            _expected_accidents(weights, target_year),
        )
    )


def _smoothed_ratio(
    numerator: Column, denominator: Column, prior: Column | float
) -> Column:
    """Return the ratio with additive smoothing, which shrinks it towards `prior` when the denominator is small."""
    return (numerator + PRIOR_ACCIDENTS * prior) / (denominator + PRIOR_ACCIDENTS)


def _expected_accidents(weights: dict[int, int], target_year: int) -> Column:
    total_weight = sum(weights.values()) or 1
    mean_year = sum(weight * year for year, weight in weights.items()) / total_weight
    sum_of_squares = sum(
        weight * (year - mean_year) ** 2 for year, weight in weights.items()
    )
    trend_factor = (target_year - mean_year) / sum_of_squares if sum_of_squares else 0

    def level(window: WindowSpec) -> Column:
        return F.sum("past").over(window) / total_weight

    def project_trend(window: WindowSpec) -> Column:
        """Evaluate the weighted least-squares trend line at the target year."""
        return level(window) + trend_factor * (
            F.sum("past_by_year").over(window) - mean_year * F.sum("past").over(window)
        )

    national = Window.partitionBy()
    by_month = Window.partitionBy("mois")
    by_department = Window.partitionBy("departement_code")
    growth = _smoothed_ratio(
        project_trend(by_department),
        level(by_department),
        _smoothed_ratio(project_trend(national), level(national), 1),
    )
    share = _smoothed_ratio(
        col("past") / total_weight,
        level(by_department),
        _smoothed_ratio(level(by_month), level(national), 1 / 12),
    )
    return greatest(level(by_department) * growth * share, lit(0.0)).alias(
        "nb_expected"
    )
