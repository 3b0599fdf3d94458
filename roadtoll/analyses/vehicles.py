"""Vehicle analyses: mortality by type, manoeuvres, obstacles and two-vehicle collision outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from roadtoll.functions.people import OCCUPANT_CODES
from roadtoll.functions.values import percent, rate, sum_columns
from roadtoll.sources.inputs import Silver
from roadtoll.tables.casualties import KILLED, PERSONS, SEVERELY_HURT, with_casualties
from roadtoll.tables.dimensions import build_category_lookup
from roadtoll.tables.facts import VEHICLE_KEY, join_vehicles_to_accidents


def _get_vehicle_types(categories_df: DataFrame) -> DataFrame:
    return build_category_lookup(categories_df).select(
        "categorie_vehicule", "type_vehicule"
    )


def mortality_by_type(silver: Silver, categories_df: DataFrame) -> DataFrame:
    """Compute deaths per vehicle and the share of vehicles with a fatality, by vehicle type."""
    vehicles_df = join_vehicles_to_accidents(silver.vehicules, silver.accidents)
    return (
        with_casualties(vehicles_df, silver.usagers, VEHICLE_KEY, total_tues=KILLED)
        .groupBy("categorie_vehicule")
        .agg(
            count("*").alias("nb_vehicules_total"),
            *sum_columns("total_tues"),
            expr("count_if(total_tues > 0) AS nb_vehicules_avec_tues"),
        )
        .join(_get_vehicle_types(categories_df), "categorie_vehicule")
        .groupBy("type_vehicule")
        .agg(*sum_columns("nb_vehicules_total", "total_tues", "nb_vehicules_avec_tues"))
        .withColumn("taux_mortalite", rate("total_tues", "nb_vehicules_total"))
        .withColumn(
            "part_vehicules_mortels",
            rate("nb_vehicules_avec_tues", "nb_vehicules_total"),
        )
    )


def count_manoeuvres_and_obstacles(silver: Silver) -> DataFrame:
    """Count vehicles by manoeuvre and by obstacle hit in a single pass."""
    unpivot_sql = """stack(2,
        IF(manoeuvre IS NOT NULL, 'manoeuvre', NULL), manoeuvre, NULL, NULL,
        IF(obstacle_fixe > 0 OR obstacle_mobile > 0, 'obstacle', NULL), NULL, obstacle_fixe, obstacle_mobile
    ) AS (axe, manoeuvre, obstacle_fixe, obstacle_mobile)"""
    unpivoted_df = (
        join_vehicles_to_accidents(silver.vehicules, silver.accidents)
        .selectExpr(unpivot_sql)
        .filter("axe IS NOT NULL")
    )
    counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        count("*").alias("nb_vehicules")
    )
    axis_total = F.sum("nb_vehicules").over(Window.partitionBy("axe"))
    return counts_df.withColumn("pct_vehicules", percent("nb_vehicules", axis_total))


def outcomes_by_opponent(silver: Silver, categories_df: DataFrame) -> DataFrame:
    """Aggregate occupant outcomes in two-vehicle accidents by vehicle type and opposing vehicle type.

    Taking the min and max vehicle per accident avoids a self-join. Partial aggregation also reduces
    accidents with more vehicles to one row before they are shuffled and filtered out.
    """
    measures = {
        "nb_occupants": PERSONS,
        "nb_tues": KILLED,
        "nb_blesses_graves": SEVERELY_HURT,
    }
    vehicle = struct("num_veh", "categorie_vehicule")
    unpivot_sql = """stack(2,
        one.num_veh, one.categorie_vehicule, other.categorie_vehicule,
        other.num_veh, other.categorie_vehicule, one.categorie_vehicule
    ) AS (num_veh, categorie_vehicule, categorie_adverse)"""
    vehicle_pairs_df = (
        silver.vehicules.filter("num_veh IS NOT NULL")
        .groupBy("num_acc")
        .agg(
            count("*").alias("nb_vehicules"),
            F.min(vehicle).alias("one"),
            F.max(vehicle).alias("other"),
        )
        .filter("nb_vehicules = 2")
        .join(silver.accidents.select("num_acc"), "num_acc")
        .selectExpr("num_acc", unpivot_sql)
    )
    occupants_df = silver.usagers.filter(col("categorie_usager").isin(*OCCUPANT_CODES))
    types_df = _get_vehicle_types(categories_df)
    return (
        with_casualties(vehicle_pairs_df, occupants_df, VEHICLE_KEY, **measures)
        .groupBy("categorie_vehicule", "categorie_adverse")
        .agg(count("*").alias("nb_vehicules"), *sum_columns(*measures))
        .join(types_df, "categorie_vehicule", "left")
        .join(
            types_df.toDF("categorie_adverse", "type_adverse"),
            "categorie_adverse",
            "left",
        )
        .groupBy("type_vehicule", "type_adverse")
        .agg(*sum_columns("nb_vehicules", *measures))
        .withColumn("pct_blesses_graves", percent("nb_blesses_graves", "nb_occupants"))
    )
