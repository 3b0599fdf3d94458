"""Casualties by road user category, age, sex and safety equipment.

Every analysis takes the person fact, either stored or built directly from Silver by `build_person_rows`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, grouping_id

from roadtoll.functions.people import BROAD_AGE_BANDS, age_band
from roadtoll.functions.values import (
    grand_total,
    percent,
    rate,
    relative_rate,
    sum_columns,
    assign_tier,
)
from roadtoll.sources.inputs import Silver
from roadtoll.tables import facts
from roadtoll.tables.casualties import (
    HOSPITALISED,
    KILLED,
    PERSONS,
    SCORE,
    SEVERELY_HURT,
    SLIGHTLY_INJURED,
    UNHURT,
    totals,
)

VULNERABILITY_TIERS = {3: "TRÈS VULNÉRABLE", 2: "VULNÉRABLE", 1.5: "À RISQUE"}

_INJURY_MEASURES = {
    "nb_usagers": PERSONS,
    "nb_tues": KILLED,
    "nb_blesses_hosp": HOSPITALISED,
    "nb_blesses_legers": SLIGHTLY_INJURED,
}


def build_person_rows(silver: Silver) -> DataFrame:
    """Build the person fact rows from Silver, without surrogate keys."""
    vehicles = facts.join_vehicles_to_accidents(silver.vehicules, silver.accidents)
    return facts.compute_person_measures(
        facts.join_persons_to_vehicles(silver.usagers, vehicles)
    )


def rank_by_vulnerability(persons: DataFrame, min_persons: int = 100) -> DataFrame:
    """Rank road user categories by mortality rate and assign each a tier relative to the overall rate."""
    return (
        persons.groupBy("categorie_usager")
        .agg(*totals(**_INJURY_MEASURES, nb_indemnes=UNHURT))
        .withColumns(
            {
                "all_usagers": grand_total("nb_usagers"),
                "all_tues": grand_total("nb_tues"),
            }
        )
        .filter(col("nb_usagers") >= min_persons)
        .withColumns(
            {
                "taux_mortalite": percent("nb_tues", "nb_usagers"),
                "taux_gravite": percent(
                    expr("nb_tues + nb_blesses_hosp"), "nb_usagers"
                ),
                "taux_global": percent("all_tues", "all_usagers"),
                "ratio_vulnerabilite": relative_rate(
                    "nb_tues", "nb_usagers", "all_tues", "all_usagers"
                ),
            }
        )
        .withColumn(
            "classement",
            assign_tier("ratio_vulnerabilite", VULNERABILITY_TIERS, "NORMAL"),
        )
        .withColumn("rang", expr("rank() OVER (ORDER BY taux_mortalite DESC)"))
        .drop("all_usagers", "all_tues")
    )


def mortality_at_the_wheel(persons: DataFrame) -> DataFrame:
    """Compute the driver mortality rate in four age bands."""
    return (
        persons.filter("est_conducteur")
        .groupBy(age_band("age", BROAD_AGE_BANDS).alias("tranche_age"))
        .agg(*totals(nb_usagers=PERSONS, nb_tues=KILLED))
        .withColumn("taux_mortalite_pct", percent("nb_tues", "nb_usagers"))
    )


def death_rate_by_age_and_sex(persons: DataFrame) -> DataFrame:
    counts = persons.groupBy("tranche_age", "sexe").agg(
        *totals(nb_usagers=PERSONS, nb_tues=KILLED)
    )
    return counts.withColumn("taux_deces", rate("nb_tues", "nb_usagers"))


def aggregate_casualties_by_profile(persons: DataFrame) -> DataFrame:
    """Build a casualty cube by user category, sex and age band. `totalled` is a bitmask of the rolled-up columns.

    The cube runs on pre-aggregated groups to avoid expanding each person row eight times.
    """
    profile_columns = ["categorie_usager", "sexe", "tranche_age"]
    return (
        persons.groupBy(*profile_columns)
        .agg(*totals(**_INJURY_MEASURES, score=SCORE))
        .cube(*profile_columns)
        .agg(
            grouping_id().cast("int").alias("totalled"),
            *sum_columns(*_INJURY_MEASURES, "score")
        )
        .select(
            "totalled",
            *profile_columns,
            *_INJURY_MEASURES,
            rate("score", "nb_usagers").alias("score_moyen")
        )
    )


def compute_equipment_effect(persons: DataFrame) -> DataFrame:
    """Compute driver deaths and mean severity, grouped by whether safety equipment was used."""
    by_equipment_use = persons.filter("est_conducteur").groupBy("equipement_utilise")
    mean_score = avg("score_gravite_usager").alias("score_moyen")
    return by_equipment_use.agg(
        *totals(nb_conducteurs=PERSONS, nb_tues=KILLED), mean_score
    )


def build_pedestrian_profile(persons: DataFrame) -> DataFrame:
    """Count pedestrians, deaths and severe injuries by pedestrian location and action."""
    return (
        persons.filter("est_pieton")
        .groupBy("localisation_pieton", "action_pieton")
        .agg(
            *totals(nb_pietons=PERSONS, nb_tues=KILLED, nb_blesses_graves=SEVERELY_HURT)
        )
        .withColumn("pct_blesses_graves", percent("nb_blesses_graves", "nb_pietons"))
    )
