"""Silver: four typed, decoded and normalised tables, each built from the accepted Bronze rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    dayofmonth,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    month,
    year,
)

from roadtoll.functions.dates import parse_hour, iso_weekday, parse_minute
from roadtoll.functions.geo import coordinate, full_commune_code, validate_coordinates
from roadtoll.functions.people import age_in
from roadtoll.functions.text import clean, number, whole_number
from roadtoll.functions.values import lookup
from roadtoll.operators.codebook import Codebook
from roadtoll.operators.joins import join_to_parents
from roadtoll.operators.meters import MetricObserver, unmetered
from roadtoll.operators.packed import explode_lists, explode_with_duplicate_flag
from roadtoll.schemas import PERSON_LIST_COLUMNS, VEHICLE_LIST_COLUMNS
from roadtoll.sources.inputs import Silver

CENTIMETRES_PER_METRE = 100
BUILT_UP_BY_CODE = {1: False, 2: True}
# The code for "none": the default for infrastructure, situation and moving obstacle when they can't be decoded.
NONE = 0
# Name of the metrics step that observes vehicles before deduplication.
UNPACKED_VEHICLES = "unpacked vehicles"

# Code columns and the Bronze fields they are decoded from.
CIRCUMSTANCE_FIELDS = {
    "luminosite": "lum",
    "conditions_atmospheriques": "atm",
    "type_intersection": "intsect",
    "type_collision": "col",
}
ROAD_FIELDS = {
    "categorie_route": "catr",
    "regime_circulation": "circ",
    "voie_reservee": "vosp",
    "profil_route": "prof",
    "trace_plan": "plan",
    "etat_surface": "surf",
    "infrastructure": "infra",
    "situation": "situ",
}
VEHICLE_FIELDS = {
    "categorie_vehicule": "catv",
    "obstacle_fixe": "obs",
    "obstacle_mobile": "obsm",
    "point_choc": "choc",
    "manoeuvre": "manv",
}
PERSON_FIELDS = {
    "categorie_usager": "catu",
    "gravite": "grav",
    "sexe": "sexe",
    "equipment_kind": "secu",
    "equipment_use": "secu_utl",
}

# Source columns required by the accident table and by all four tables, respectively.
ACCIDENT_SOURCE_COLUMNS = sorted(
    {
        *"row_id num_acc date_accident hrmn dep com agg adr lat long".split(),
        *CIRCUMSTANCE_FIELDS.values(),
    }
)
SOURCE_COLUMNS = sorted(
    {
        *ACCIDENT_SOURCE_COLUMNS,
        *"voie nbv lartpc larrout env1".split(),
        *ROAD_FIELDS.values(),
        *VEHICLE_LIST_COLUMNS,
        *PERSON_LIST_COLUMNS,
    }
)


def with_circumstances(bronze: DataFrame, codebook: Codebook) -> DataFrame:
    """Add the codes for light, weather, junction and collision, and `en_agglomeration`."""
    decoded_df = codebook.decode(
        bronze, {**CIRCUMSTANCE_FIELDS, "built_up_code": "agg"}
    )
    return decoded_df.withColumn(
        "en_agglomeration", lookup("built_up_code", BUILT_UP_BY_CODE, "boolean")
    )


def with_coordinates(bronze: DataFrame) -> DataFrame:
    """Add `lat_parsed` and `long_parsed`, plus `latitude` and `longitude` where they form a valid pair."""
    parsed_df = bronze.withColumns(
        {"lat_parsed": coordinate("lat"), "long_parsed": coordinate("long")}
    )
    return parsed_df.withColumns(validate_coordinates("lat_parsed", "long_parsed"))


def _date_parts() -> list[Column]:
    return [
        year("date_accident").alias("annee"),
        month("date_accident").alias("mois"),
        dayofmonth("date_accident").alias("jour"),
        iso_weekday("date_accident").alias("jour_semaine"),
    ]


def _age() -> Column:
    return age_in(year("date_accident"), "annee_naissance").alias(
        "age_au_moment_accident"
    )


def _coalesce_to_none_code(code: str) -> Column:
    return coalesce(code, lit(NONE)).alias(code)


def accidents(accepted: DataFrame, codebook: Codebook) -> DataFrame:
    """Build the accident table with the time, location and circumstances of each accident."""
    cleaned_df = accepted.withColumns({"dep": clean("dep"), "com": clean("com")})
    return with_coordinates(with_circumstances(cleaned_df, codebook)).select(
        "num_acc",
        "date_accident",
        parse_hour("hrmn").alias("heure"),
        parse_minute("hrmn").alias("minute"),
        *_date_parts(),
        full_commune_code(col("dep"), col("com")).alias("com_code"),
        col("dep").alias("departement_code"),
        "en_agglomeration",
        "latitude",
        "longitude",
        clean("adr").alias("adresse"),
        *CIRCUMSTANCE_FIELDS,
        col("row_id").alias("source_row_id"),
        current_timestamp().alias("date_chargement"),
    )


def lieux(accepted: DataFrame, codebook: Codebook) -> DataFrame:
    """Build the road attributes of each accident. Implausible values are kept for the rule checks to report."""
    return codebook.decode(accepted, ROAD_FIELDS).select(
        "num_acc",
        "categorie_route",
        clean("voie").alias("numero_route"),
        "regime_circulation",
        whole_number("nbv").alias("nombre_voies"),
        "voie_reservee",
        "profil_route",
        "trace_plan",
        (number("lartpc") / CENTIMETRES_PER_METRE).alias("largeur_terre_plein"),
        (number("larrout") / CENTIMETRES_PER_METRE).alias("largeur_chaussee"),
        "etat_surface",
        _coalesce_to_none_code("infrastructure"),
        _coalesce_to_none_code("situation"),
        isnotnull(number("env1")).alias("proximite_ecole"),
    )


def vehicules(
    accepted: DataFrame, codebook: Codebook, meter: MetricObserver = unmetered
) -> DataFrame:
    """Build one row per vehicle without a shuffle, keeping the first occurrence of each `num_veh` per accident."""
    exploded_df = meter(
        explode_with_duplicate_flag(
            accepted, VEHICLE_LIST_COLUMNS, keep=["num_acc"], key=clean
        ),
        UNPACKED_VEHICLES,
    )
    deduplicated_df = exploded_df.filter("NOT is_repeat").withColumn(
        "num_veh", clean("num_veh")
    )
    return codebook.decode(deduplicated_df, VEHICLE_FIELDS).select(
        "num_acc",
        "list_position",
        "num_veh",
        whole_number("senc").alias("sens_circulation"),
        "categorie_vehicule",
        "obstacle_fixe",
        _coalesce_to_none_code("obstacle_mobile"),
        "point_choc",
        "manoeuvre",
        whole_number("occutc").alias("nb_occupants_tc"),
    )


def usagers(accepted: DataFrame, codebook: Codebook, first_id: int = 1) -> DataFrame:
    """Build one row per person, with a unique, non-consecutive `id_usager` of at least `first_id`.

    Each partition assigns IDs from its own range, so task retries can't cause collisions.
    The source doesn't link persons to vehicles, so each person gets the `num_veh` at the same list position.
    """
    exploded_df = explode_lists(
        accepted, PERSON_LIST_COLUMNS, keep=["num_acc", "date_accident"]
    )
    decoded_df = codebook.decode(exploded_df, PERSON_FIELDS).withColumn(
        "annee_naissance", whole_number("an_nais")
    )
    return decoded_df.select(
        (monotonically_increasing_id() + first_id).alias("id_usager"),
        "num_acc",
        "list_position",
        clean("num_veh").alias("num_veh"),
        whole_number("place").alias("place_vehicule"),
        "categorie_usager",
        "gravite",
        "sexe",
        "annee_naissance",
        _age(),
        whole_number("trajet").alias("motif_deplacement"),
        expr(
            "string(equipment_kind) || coalesce(string(equipment_use), '') AS equipement_securite"
        ),
        whole_number("locp").alias("localisation_pieton"),
        whole_number("actp").alias("action_pieton"),
        whole_number("etatp").alias("etat_pieton"),
    )


def normalise(
    accepted: DataFrame,
    codebook: Codebook,
    first_person_id: int = 1,
    meter: MetricObserver = unmetered,
) -> Silver:
    """Build all four tables. Each reads only its own Bronze columns, so together they scan Bronze about once."""
    return Silver.of(
        accidents(accepted, codebook),
        lieux(accepted, codebook),
        vehicules(accepted, codebook, meter),
        usagers(accepted, codebook, first_person_id),
    )


def with_derived_columns(silver: Silver) -> Silver:
    """Add date parts and ages to externally loaded tables. Their Bronze lineage columns are set to null."""
    if "source_row_id" in silver.accidents.columns:
        return silver
    null_column = lit(None)
    accident_dates_df = silver.accidents.select("num_acc", "date_accident")
    dated_persons_df = join_to_parents(
        silver.usagers, accident_dates_df, ["num_acc"], "left", spread_by="id_usager"
    )
    return Silver.of(
        silver.accidents.select(
            "*", *_date_parts(), null_column.alias("source_row_id")
        ),
        silver.lieux,
        silver.vehicules.withColumn("list_position", null_column),
        dated_persons_df.select("*", _age(), null_column.alias("list_position")),
    )
