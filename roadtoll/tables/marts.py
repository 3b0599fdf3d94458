"""Build the four data marts: by week, by commune, by conditions and road, and by vehicle category.

Each aggregates a fact by its keys first, then adds dimension attributes to the small result. The input can be the
stored fact table, with surrogate keys, or the measures computed from Silver, with natural keys. With custom `totals`
expressions, it can also be a table of partial aggregates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    extract,
    lit,
    weekofyear,
)

from roadtoll.functions.values import percent, rate
from roadtoll.operators.codebook import Codebook
from roadtoll.schemas import CONDITION_MART, VEHICLE_MART, WEEKLY_MART, ZONE_MART
from roadtoll.tables import dimensions, facts

# Minimum sample sizes for a meaningful risk estimate.
MIN_ZONE_ACCIDENTS = 3
MIN_CONDITION_ACCIDENTS = 10
MIN_CATEGORY_VEHICLES = 5

# Weights in the composite risk score.
MEAN_SCORE_WEIGHT = 0.005
SEVERE_SHARE_WEIGHT = 0.3
LETHALITY_WEIGHT = 0.2

# Accident measure columns required by the marts.
ACCIDENT_COLUMNS = """num_acc date_accident com_code luminosite conditions_atmospheriques est_accident_mortel
    est_accident_grave est_weekend est_nuit en_agglomeration nb_vehicules nb_tues_total nb_blesses_hosp_total
    nb_blesses_legers_total nb_victimes_total nb_indemnes_total score_gravite_total""".split()

# Aggregates over accident facts. There is one row per accident, so no distinct counts are needed.
ACCIDENT_TOTALS = {
    "nb_accidents": "count(*)",
    "nb_accidents_mortels": "count_if(est_accident_mortel)",
    "nb_accidents_graves": "count_if(est_accident_grave)",
    "nb_accidents_weekend": "count_if(est_weekend)",
    "nb_accidents_nuit": "count_if(est_nuit)",
    "nb_accidents_agglomeration": "count_if(en_agglomeration)",
    "nb_accidents_hors_agglomeration": "count_if(NOT en_agglomeration)",
    "nb_vehicules": "sum(nb_vehicules)",
    "nb_tues": "sum(nb_tues_total)",
    "nb_blesses_hosp": "sum(nb_blesses_hosp_total)",
    "nb_blesses_legers": "sum(nb_blesses_legers_total)",
    "nb_victimes": "sum(nb_victimes_total)",
    "nb_indemnes": "sum(nb_indemnes_total)",
    "gravite_moyenne": "avg(score_gravite_total)",
    "ecart_type_gravite": "stddev_samp(score_gravite_total)",
    "gravite_min": "min(score_gravite_total)",
    "gravite_max": "max(score_gravite_total)",
}
VEHICLE_TOTALS = {
    "nb_vehicules_impliques": "count(*)",
    "nb_occupants_total": "sum(nb_occupants)",
    "nb_tues_total": "sum(nb_tues_vehicule)",
    "nb_blesses_total": "sum(nb_blesses_vehicule)",
    "nb_indemnes_total": "sum(nb_indemnes_vehicule)",
    "nb_vehicules_avec_tues": "count_if(est_vehicule_implique_mortel)",
    "nb_avec_obstacle_fixe": "count_if(a_heurte_obstacle_fixe)",
    "nb_ayant_heurte_pieton": "count_if(a_heurte_pieton)",
}
# Expects vehicle counts pre-aggregated by manoeuvre.
COMMONEST_MANOEUVRE = {
    "manoeuvre_la_plus_frequente": (
        "min_by(manoeuvre, (-nb_vehicules_impliques, manoeuvre)) FILTER (WHERE manoeuvre IS NOT NULL)"
    )
}


def build_agg_columns(agg_exprs: Mapping[str, str]) -> list[Column]:
    return [F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]


def _percent_or_zero(numerator: str, denominator: str) -> Column:
    return coalesce(percent(numerator, denominator), lit(0.0))


def year_week_columns(
    date_col: str = "date_accident", *, iso_year: bool = False
) -> list[Column]:
    """Return the calendar year as `annee` and the ISO week number as `semaine_annee`.

    By default, 1 January 2016 maps to (2016, 53). With `iso_year` it maps to (2015, 53), so no week is split.
    """
    year = extract(lit("YEAROFWEEK"), date_col) if iso_year else F.year(date_col)
    return [year.alias("annee"), weekofyear(date_col).alias("semaine_annee")]


def compute_weekly_stats(
    accidents: DataFrame,
    *,
    iso_year: bool = False,
    totals: Mapping[str, str] = ACCIDENT_TOTALS,
) -> DataFrame:
    """Compute weekly accident, casualty, severity and mortality metrics from facts with `date_accident`."""
    weekly_totals = accidents.groupBy(*year_week_columns(iso_year=iso_year)).agg(
        F.min("date_accident").alias("date_debut_semaine"),
        F.max("date_accident").alias("date_fin_semaine"),
        *build_agg_columns(totals),
    )
    mart = weekly_totals.withColumns(
        {
            "nb_vehicules_moyen_par_accident": rate("nb_vehicules", "nb_accidents"),
            "nb_victimes_moyen_par_accident": rate("nb_victimes", "nb_accidents"),
            "taux_mortalite_par_accident": percent("nb_tues", "nb_accidents"),
            "taux_mortalite_par_victime": _percent_or_zero("nb_tues", "nb_victimes"),
        }
    ).withColumnsRenamed(
        {
            "nb_blesses_hosp": "nb_blesses_hospitalises",
            "nb_victimes": "nb_victimes_total",
        }
    )
    return WEEKLY_MART.conform(mart)


def risk_zones(
    accidents: DataFrame,
    geography: DataFrame,
    on: str = "com_code",
    totals: Mapping[str, str] = ACCIDENT_TOTALS,
) -> DataFrame:
    """Compute accident counts and per capita rates for communes with at least `MIN_ZONE_ACCIDENTS` accidents."""
    zone_totals = accidents.groupBy(on).agg(
        F.min("date_accident").alias("premiere_date"),
        F.max("date_accident").alias("derniere_date"),
        count_distinct(F.year("date_accident")).alias("nb_annees_observees"),
        *build_agg_columns(totals),
    )
    total_cols = (
        "nb_accidents",
        "nb_tues",
        "nb_blesses_hosp",
        "nb_blesses_legers",
        "nb_victimes",
    )
    mart = (
        zone_totals.filter(col("nb_accidents") >= MIN_ZONE_ACCIDENTS)
        .join(geography, on)
        .withColumns(
            {
                "taux_accidents_pour_10k_hab": rate(
                    "nb_accidents", "population", per=10_000
                ),
                "taux_tues_pour_100k_hab": rate("nb_tues", "population", per=100_000),
                "taux_victimes_pour_10k_hab": rate(
                    "nb_victimes", "population", per=10_000
                ),
                "pct_accidents_graves": percent("nb_accidents_graves", "nb_accidents"),
                "nb_tues_moyen_par_accident": rate("nb_tues", "nb_accidents"),
            }
        )
        .withColumnsRenamed({name: f"{name}_total" for name in total_cols})
    )
    return ZONE_MART.conform(mart)


def _compute_condition_profiles(
    accidents: DataFrame, key: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    composite_score = (
        MEAN_SCORE_WEIGHT * col("gravite_moyenne")
        + SEVERE_SHARE_WEIGHT * rate("nb_accidents_graves", "nb_accidents")
        + LETHALITY_WEIGHT * rate("nb_tues", "nb_victimes")
    )
    condition_totals = accidents.groupBy(*key).agg(*build_agg_columns(totals))
    return condition_totals.filter(
        col("nb_accidents") >= MIN_CONDITION_ACCIDENTS
    ).withColumns(
        {
            "pct_accidents_graves": percent("nb_accidents_graves", "nb_accidents"),
            "pct_accidents_mortels": percent("nb_accidents_mortels", "nb_accidents"),
            "taux_mortalite_par_victime": _percent_or_zero("nb_tues", "nb_victimes"),
            "nb_tues_moyen_par_accident": rate("nb_tues", "nb_accidents"),
            "score_risque_composite": composite_score,
        }
    )


def _to_condition_mart(enriched: DataFrame) -> DataFrame:
    return CONDITION_MART.conform(
        enriched.withColumnRenamed("niveau_risque", "niveau_risque_conditions")
    )


def compute_condition_risk(
    accidents: DataFrame, lieux: DataFrame, codebook: Codebook
) -> DataFrame:
    """Compute the risk profile of each light, weather and road combination that meets `MIN_CONDITION_ACCIDENTS`."""
    return compute_condition_risk_from_codes(
        facts.with_condition_and_road_codes(accidents, lieux), codebook, ACCIDENT_TOTALS
    )


def compute_condition_risk_from_codes(
    accidents: DataFrame, codebook: Codebook, totals: Mapping[str, str]
) -> DataFrame:
    """Build the same mart as `compute_condition_risk` from rows that already have the six code columns."""
    profiles = _compute_condition_profiles(accidents, CONDITION_MART.key, totals)
    return _to_condition_mart(
        dimensions.enrich_roads(
            dimensions.enrich_conditions(profiles, codebook), codebook
        )
    )


def compute_condition_risk_from_fact(
    fact: DataFrame, conditions: DataFrame, roads: DataFrame
) -> DataFrame:
    """Build the same mart as `compute_condition_risk` from the stored fact and the conditions and road dimensions."""
    profiles = _compute_condition_profiles(
        fact, ["condition_id", "route_id"], ACCIDENT_TOTALS
    )
    return _to_condition_mart(
        profiles.join(conditions, "condition_id").join(roads, "route_id")
    )


def compute_vehicle_risk(
    vehicles: DataFrame, categories: DataFrame, on: str = "categorie_vehicule"
) -> DataFrame:
    """Compute casualties, obstacles hit and the most frequent manoeuvre for categories meeting `MIN_CATEGORY_VEHICLES`.

    Two grouping sets are aggregated in a single pass: (category, accident) for totals and distinct accident counts,
    and (category, manoeuvre) for the mode. Both reduce skew by spreading the dominant category across tasks.
    """
    grouped = vehicles.groupingSets(
        [[on, "num_acc"], [on, "manoeuvre"]], on, "num_acc", "manoeuvre"
    )
    final_aggs = {
        **{
            name: f"sum({name}) FILTER (WHERE num_acc IS NOT NULL)"
            for name in VEHICLE_TOTALS
        },
        "nb_accidents_impliques": "count(num_acc)",
        **COMMONEST_MANOEUVRE,
    }
    category_totals = (
        grouped.agg(*build_agg_columns(VEHICLE_TOTALS))
        .groupBy(on)
        .agg(*build_agg_columns(final_aggs))
    )
    return compute_category_risk(category_totals, categories, on)


def compute_category_risk(
    category_totals: DataFrame, categories: DataFrame, on: str = "categorie_vehicule"
) -> DataFrame:
    """Build the same mart as `compute_vehicle_risk` from per-category totals, accident counts and manoeuvre modes."""
    mart = (
        category_totals.filter(col("nb_vehicules_impliques") >= MIN_CATEGORY_VEHICLES)
        .join(categories, on)
        .withColumns(
            {
                "taux_mortalite_occupants": _percent_or_zero(
                    "nb_tues_total", "nb_occupants_total"
                ),
                "nb_tues_moyen_par_vehicule": rate(
                    "nb_tues_total", "nb_vehicules_impliques"
                ),
                "pct_vehicules_avec_tues": percent(
                    "nb_vehicules_avec_tues", "nb_vehicules_impliques"
                ),
            }
        )
    )
    return VEHICLE_MART.conform(mart)
