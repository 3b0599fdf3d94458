"""Accident severity by lighting, weather and road conditions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_count,
    col,
    concat,
    concat_ws,
    desc,
    expr,
    forall,
    grouping_id,
    isnotnull,
    lit,
)

from roadtoll.functions.values import (
    percent,
    rate,
    relative_rate,
    classify_significance,
    sum_columns,
    assign_tier,
)
from roadtoll.operators.ranking import top_n
from roadtoll.schemas import CONDITION_MART
from roadtoll.session import get_shuffle_partitions
from roadtoll.sources.inputs import Silver
from roadtoll.sources.scratch import materialize
from roadtoll.tables.casualties import (
    IS_SEVERE,
    KILLED,
    SCORE,
    aggregate_accident_totals,
)
from roadtoll.tables.dimensions import CONDITION_CODES
from roadtoll.tables.facts import with_condition_and_road_codes

RISK_TIERS = {3: "TRÈS DANGEREUX", 2: "DANGEREUX", 1.5: "RISQUE ÉLEVÉ"}
RANKING_COLUMNS = [
    "conditions_atmospheriques",
    "luminosite",
    "categorie_route",
    "etat_surface",
]

# Maps each risk factor's short name to its Silver column.
FACTORS = {
    "agg": "en_agglomeration",
    "atm": "conditions_atmospheriques",
    "catr": "categorie_route",
    "col": "type_collision",
    "lum": "luminosite",
    "plan": "trace_plan",
    "prof": "profil_route",
    "surf": "etat_surface",
}


def _join_road_attributes(silver: Silver) -> DataFrame:
    return silver.accidents.join(silver.lieux, "num_acc", "left")


def rank_by_composite_risk(condition_mart: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` combinations in the conditions mart by composite risk score."""
    score_column = "score_risque_composite"
    # Round so that scores differing only by floating-point noise tie, then break ties on the key columns.
    order_by = [
        F.round(score_column, 10).desc(),
        *map(asc_nulls_last, CONDITION_MART.key),
    ]
    label_columns = (
        f"{prefix}_libelle"
        for prefix in ("luminosite", "atm", "categorie_route", "etat_surface")
    )
    return top_n(condition_mart.dropna(subset=score_column), n, order_by).select(
        "rang",
        *CONDITION_MART.key,
        *label_columns,
        "nb_accidents",
        "pct_accidents_graves",
        score_column,
    )


def rank_deadliest_conditions(
    silver: Silver, min_accidents: int = 50, n: int = 20
) -> DataFrame:
    """Rank weather, lighting, road class and surface combinations by deaths per accident, against the national rate."""
    condition_totals = aggregate_accident_totals(
        _join_road_attributes(silver), silver.usagers, RANKING_COLUMNS, nb_tues=KILLED
    )
    return rank_conditions(condition_totals, min_accidents, n)


def rank_conditions(
    condition_totals: DataFrame, min_accidents: int = 50, n: int = 20
) -> DataFrame:
    """Compute `rank_deadliest_conditions` from pre-aggregated `nb_accidents` and `nb_tues`.

    The input must cover all accidents, grouped by `RANKING_COLUMNS` or a finer grain. The national total row sorts
    first in the top-N, so the window that attaches it only has to process that row and the top `n`.
    """
    code_columns = RANKING_COLUMNS
    is_national_total = col("is_nation")
    totals = condition_totals.groupingSets([code_columns, []], *code_columns).agg(
        *sum_columns("nb_accidents", "nb_tues"), (grouping_id() > 0).alias("is_nation")
    )
    is_eligible = (col("nb_accidents") >= min_accidents) & forall(
        array(*code_columns), isnotnull
    )
    mortality_rates = totals.filter(is_national_total | is_eligible).withColumn(
        "taux_mortalite", percent("nb_tues", "nb_accidents")
    )
    national_totals = {
        f"all_{measure}": expr(f"max(nb_{measure}) OVER ()")
        for measure in ("accidents", "tues")
    }
    return (
        top_n(
            mortality_rates,
            n + 1,
            [
                is_national_total.desc(),
                desc("taux_mortalite"),
                desc("nb_accidents"),
                *code_columns,
            ],
        )
        .withColumns(national_totals)
        .filter(~is_national_total)
        .select(
            (col("rang") - 1).alias("rang"),
            *(*code_columns, "nb_accidents", "nb_tues", "taux_mortalite"),
            percent("all_tues", "all_accidents").alias("taux_national"),
            relative_rate("nb_tues", "nb_accidents", "all_tues", "all_accidents").alias(
                "ratio_surmortalite"
            ),
        )
        .withColumn(
            "classement", assign_tier("ratio_surmortalite", RISK_TIERS, "NORMAL")
        )
    )


def mean_score_by_conditions_and_road(
    silver: Silver, accident_threshold: int = 100
) -> DataFrame:
    """Compute the mean severity score per lighting, weather and road combination above `accident_threshold`."""
    coded_accidents = with_condition_and_road_codes(silver.accidents, silver.lieux)
    condition_totals = aggregate_accident_totals(
        coded_accidents, silver.usagers, CONDITION_MART.key, score=SCORE
    )
    return condition_totals.filter(col("nb_accidents") > accident_threshold).select(
        *CONDITION_MART.key,
        "nb_accidents",
        rate("score", "nb_accidents").alias("gravite_moyenne"),
    )


def compute_severe_share_significance(
    silver: Silver, min_accidents: int = 50
) -> DataFrame:
    """Z-test the severe accident share of each lighting, weather and road class group against the national share."""
    code_columns = ["luminosite", "conditions_atmospheriques", "categorie_route"]
    standard_error = expr("sqrt(national_share * (1 - national_share) / nb_accidents)")
    condition_totals = materialize(
        aggregate_accident_totals(
            _join_road_attributes(silver),
            silver.usagers,
            code_columns,
            nb_accidents_graves=IS_SEVERE,
        )
    )
    return (
        condition_totals.withColumn(
            "severe_share", rate("nb_accidents_graves", "nb_accidents")
        )
        .withColumn(
            "national_share",
            condition_totals.selectExpr(
                "sum(nb_accidents_graves) / sum(nb_accidents)"
            ).scalar(),
        )
        .dropna(subset=code_columns)
        .filter(col("nb_accidents") >= min_accidents)
        .withColumn(
            "z_score", rate(expr("severe_share - national_share"), standard_error)
        )
        .withColumn("verdict", classify_significance("z_score"))
    )


def find_frequent_factor_sets(
    silver: Silver, min_accidents: int = 50, min_percent: float = 1
) -> DataFrame:
    """Find the frequent itemsets of risk factors and their lift on the share of severe accidents.

    Accidents are first aggregated by their combination of codes, so only distinct combinations are exploded into
    subsets. The empty subset holds the national totals.
    """
    factor_columns = [
        col(column).cast("int").alias(name) for name, column in FACTORS.items()
    ]
    combinations = aggregate_accident_totals(
        _join_road_attributes(silver),
        silver.usagers,
        factor_columns,
        nb_accidents_graves=IS_SEVERE,
    )

    factor_bits = {name: 1 << position for position, name in enumerate(FACTORS)}
    null_mask = " + ".join(
        f"IF({name} IS NULL, {bit}, 0)" for name, bit in factor_bits.items()
    )
    subset_exprs = (
        f"IF(subset & {bit} != 0, {name}, NULL) AS {name}"
        for name, bit in factor_bits.items()
    )
    subsets = (
        combinations.repartition(get_shuffle_partitions(combinations.sparkSession))
        .withColumn(
            "subset", expr(f"explode(sequence(0, {sum(factor_bits.values())}))")
        )
        .filter(f"subset & ({null_mask}) = 0")
        .groupBy("subset", *map(expr, subset_exprs))
        .agg(
            *(
                F.sum(measure).alias(measure)
                for measure in ("nb_accidents", "nb_accidents_graves")
            )
        )
        .filter(col("nb_accidents") >= min_accidents)
    )
    subsets = materialize(subsets)

    national_totals = subsets.filter("subset = 0")
    factor_labels = (concat(lit(f"{name}="), name) for name in sorted(FACTORS))
    return (
        subsets.withColumn(
            "all_accidents", national_totals.select("nb_accidents").scalar()
        )
        .withColumn(
            "all_graves", national_totals.select("nb_accidents_graves").scalar()
        )
        .filter(f"subset != 0 AND nb_accidents * 100 >= all_accidents * {min_percent}")
        .select(
            concat_ws(",", *factor_labels).alias("factors"),
            bit_count("subset").alias("nb_factors"),
            "nb_accidents",
            "nb_accidents_graves",
            relative_rate(
                "nb_accidents_graves", "nb_accidents", "all_graves", "all_accidents"
            ).alias("lift"),
        )
    )


def count_accidents_by_conditions(
    conditions: DataFrame, accidents: DataFrame
) -> DataFrame:
    """Add `nb_accidents` to each row of a conditions dimension, using 0 for rows without accidents."""
    counts = accidents.groupBy("luminosite", "conditions_atmospheriques").count()
    joined = conditions.join(
        counts.toDF(*CONDITION_CODES, "nb_accidents"), list(CONDITION_CODES), "left"
    )
    return joined.fillna(0, "nb_accidents").select(*conditions.columns, "nb_accidents")
