"""Foreign key joins and aggregations across the person, vehicle and accident grains of the normalised tables.

Each output row depends on a single accident, so the functions that take Silver work with `ColocatedSilver.per_accident`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from roadtoll.functions.values import sum_columns
from roadtoll.operators.joins import ParentJoin, join_to_parents
from roadtoll.schemas import (
    DIM_GEOGRAPHIE,
    FAIT_ACCIDENTS,
    FAIT_USAGERS,
    FAIT_VEHICULES,
)
from roadtoll.sources.inputs import Silver
from roadtoll.sources.layer import Snapshot
from roadtoll.tables.casualties import KILLED, PERSONS, SCORE, totals
from roadtoll.tables.facts import VEHICLE_KEY, compute_accident_measures


def persons_in_context(silver: Silver, join: ParentJoin = join_to_parents) -> DataFrame:
    """Enrich persons with vehicle, date, location and road attributes, dropping those with no vehicle or accident."""
    persons_with_vehicles = join(
        silver.usagers, silver.vehicules, VEHICLE_KEY, spread_by="id_usager"
    )
    accidents = silver.accidents.join(silver.lieux, "num_acc", "left")
    return join(
        persons_with_vehicles,
        accidents,
        ["num_acc"],
        spread_by="id_usager",
        sample_from=silver.usagers,
    ).select(
        *(
            "id_usager",
            *VEHICLE_KEY,
            "categorie_usager",
            "gravite",
            "categorie_vehicule",
            "manoeuvre",
        ),
        *("date_accident", "departement_code", "luminosite", "categorie_route"),
    )


def join_persons_on_surrogate_keys(gold: Snapshot) -> DataFrame:
    """Join each person in the stored Gold layer to their vehicle, accident and commune using only surrogate keys."""
    persons = gold.read(FAIT_USAGERS).select(
        "usager_id", "vehicule_fk", "age", "score_gravite_usager"
    )
    vehicles = gold.read(FAIT_VEHICULES).selectExpr(
        "vehicule_id AS vehicule_fk",
        "accident_fk AS accident_id",
        "num_veh",
        "nb_occupants",
        "nb_tues_vehicule",
    )
    joined = join_to_parents(persons, vehicles, ["vehicule_fk"], spread_by="usager_id")
    joined = join_to_parents(
        joined, gold.read(FAIT_ACCIDENTS), ["accident_id"], spread_by="usager_id"
    )
    communes = gold.read(DIM_GEOGRAPHIE).select("geo_id", "com_code")
    return join_to_parents(
        joined, communes, ["geo_id"], "left", spread_by="usager_id"
    ).select(
        *(
            "usager_id",
            "age",
            "score_gravite_usager",
            "num_veh",
            "nb_occupants",
            "nb_tues_vehicule",
        ),
        *(
            "num_acc",
            "date_id",
            "nb_vehicules",
            "nb_usagers_total",
            "score_gravite_total",
            "com_code",
        ),
    )


def accident_totals_by_link(
    silver: Silver, join: ParentJoin = join_to_parents
) -> DataFrame:
    """Return each accident's overall vehicle and person totals, alongside the person totals rolled up via vehicles.

    The `_lies` columns count only persons with a matching vehicle, and `score_pire_vehicule` is the highest
    per-vehicle severity score. All default to 0 when no rows match.
    """
    measures = totals(nb_usagers_lies=PERSONS, nb_tues_lies=KILLED, score=SCORE)
    vehicle_totals = silver.usagers.groupBy(*VEHICLE_KEY).agg(*measures)
    occupied_vehicles = join(
        silver.vehicules.select(*VEHICLE_KEY),
        vehicle_totals,
        VEHICLE_KEY,
        spread_by="num_veh",
    )
    linked_totals = occupied_vehicles.groupBy("num_acc").agg(
        count("*").alias("nb_vehicules_occupes"),
        *sum_columns("nb_usagers_lies", "nb_tues_lies"),
        F.max("score").alias("score_pire_vehicule"),
    )
    accident_columns = [
        "num_acc",
        "departement_code",
        "nb_vehicules",
        "nb_usagers_total",
        "nb_tues_total",
        "score_gravite_total",
    ]
    return (
        compute_accident_measures(silver)
        .select(*accident_columns)
        .join(linked_totals, "num_acc", "left")
        .fillna(0)
    )


def linked_totals_by_department(accident_totals: DataFrame) -> DataFrame:
    """Aggregate `accident_totals_by_link` rows into linked persons, vehicles, accidents and deaths per department."""
    return (
        accident_totals.filter("nb_usagers_lies > 0")
        .groupBy("departement_code")
        .agg(
            F.sum("nb_usagers_lies"),
            F.sum("nb_vehicules_occupes"),
            count("*"),
            F.sum("nb_tues_lies"),
        )
        .toDF(
            "departement_code", "nb_lignes", "nb_vehicules", "nb_accidents", "nb_tues"
        )
    )
