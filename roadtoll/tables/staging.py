"""Row-level staging views that show how Bronze values are parsed, before any rows are rejected."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, posexplode, size, when

from roadtoll.functions import geo
from roadtoll.functions.dates import (
    date_key,
    parse_hour,
    iso_day,
    iso_weekday,
    parse_minute,
)
from roadtoll.functions.text import clean, piece, zero_pad
from roadtoll.functions.values import null_as_false
from roadtoll.operators.codebook import Codebook
from roadtoll.operators.packed import item_count, items, explode_lists
from roadtoll.schemas import VEHICLE_LIST_COLUMNS
from roadtoll.session import get_shuffle_partitions
from roadtoll.tables.silver import (
    CIRCUMSTANCE_FIELDS,
    with_circumstances,
    with_coordinates,
)
from roadtoll.tables.triage import build_date_from_parts


def parse_dates_and_times(bronze: DataFrame) -> DataFrame:
    """Parse each row's date, hour and minute, and record the source of the date."""
    date_source = when(isnotnull("written"), "date").when(
        isnotnull("date_accident"), "rebuilt"
    )
    return (
        bronze.withColumn("written", iso_day("date"))
        .withColumn("date_accident", coalesce("written", build_date_from_parts()))
        .select(
            "row_id",
            "date_accident",
            date_source.otherwise("none").alias("date_source"),
            date_key("date_accident").alias("date_id"),
            iso_weekday("date_accident").alias("jour_semaine"),
            parse_hour("hrmn").alias("heure"),
            parse_minute("hrmn").alias("minute"),
        )
    )


def coordinates(bronze: DataFrame) -> DataFrame:
    """Return each row's parsed coordinates, their validation status, and the validated pair stored in Silver."""
    status = geo.position_status("lat_parsed", "long_parsed").alias("status")
    return with_coordinates(bronze).select(
        "row_id", "lat_parsed", "long_parsed", status, "latitude", "longitude"
    )


def resolve_commune_codes(bronze: DataFrame, communes_df: DataFrame) -> DataFrame:
    """Return each row's full commune code, whether it is in the register, and its name from either name column."""
    cleaned_df = bronze.select(
        "row_id", *(clean(c).alias(c) for c in ("com", "dep", "com_name", "nom_com"))
    )
    has_com_name = isnotnull("com_name")
    has_nom_com = isnotnull("nom_com")
    name_source = (
        when(has_com_name & has_nom_com, "both")
        .when(has_com_name, "com_name")
        .when(has_nom_com, "nom_com")
        .otherwise("neither")
    )
    return (
        cleaned_df.withColumn("com_code", geo.full_commune_code(col("dep"), col("com")))
        .join(
            communes_df.selectExpr("com_code", "true AS in_register"),
            "com_code",
            "left",
        )
        .select(
            "row_id",
            zero_pad(col("com"), geo.COMMUNE_CODE_LENGTH).alias("com_padded"),
            "com_code",
            null_as_false("in_register").alias("in_register"),
            coalesce("com_name", "nom_com").alias("commune_name"),
            name_source.alias("name_source"),
        )
    )


def accidents(bronze: DataFrame, codebook: Codebook) -> DataFrame:
    """Decode every Bronze row and map it to the Gold column names, using the simpler coordinate parsing rule."""
    parsed_df = with_circumstances(bronze, codebook).withColumns(
        {
            "date_accident": build_date_from_parts(),
            "clean_dep": clean("dep"),
            "clean_com": clean("com"),
            "latitude": geo.two_digit_coordinate("lat"),
            "longitude": geo.two_digit_coordinate("long"),
        }
    )
    return parsed_df.select(
        "row_id",
        "num_acc",
        "date_accident",
        piece("hrmn", ":", 0).alias("heure"),
        piece("hrmn", ":", 1).alias("minute"),
        col("an").alias("annee"),
        "mois",
        "jour",
        iso_weekday("date_accident").alias("jour_semaine"),
        geo.full_commune_code(col("clean_dep"), col("clean_com")).alias("com_code"),
        col("dep").alias("departement_code"),
        "en_agglomeration",
        "latitude",
        "longitude",
        geo.is_strictly_in_bounds("latitude", "longitude").alias("in_bounds"),
        col("adr").alias("adresse"),
        *CIRCUMSTANCE_FIELDS,
    )


def vehicules(bronze: DataFrame) -> DataFrame:
    """Explode the vehicle lists of every Bronze row into rows of cleaned strings, without decoding or filtering."""
    exploded_df = explode_lists(
        bronze, VEHICLE_LIST_COLUMNS, keep=["row_id", "num_acc"]
    )
    return exploded_df.select(
        "row_id",
        "list_position",
        "num_acc",
        *(clean(c).alias(c) for c in VEHICLE_LIST_COLUMNS),
    )


def build_person_vehicle_candidates(
    accepted_df: DataFrame, pile_up_above: int = 100_000
) -> DataFrame:
    """Return every candidate vehicle for each person, flagging the one that Silver assigns.

    Candidates come from the lists in the person's own Bronze row, so no join is needed. To avoid skew, persons in
    accidents with more than `pile_up_above` person-vehicle pairs are repartitioned first.
    """

    def explode_persons(accidents_df: DataFrame) -> DataFrame:
        return explode_lists(
            accidents_df.withColumn("marks", items("num_veh")),
            ["an_nais", "place"],
            keep=["num_acc", "marks"],
        )

    is_skewed = (
        item_count("an_nais").cast("bigint") * item_count("num_veh") > pile_up_above
    )
    num_partitions = get_shuffle_partitions(accepted_df.sparkSession)
    repartitioned_df = explode_persons(accepted_df.filter(is_skewed)).repartition(
        num_partitions, "num_acc", "list_position"
    )
    persons_df = explode_persons(accepted_df.filter(~is_skewed)).union(repartitioned_df)
    return persons_df.select(
        "*", posexplode("marks").alias("vehicle_position", "mark")
    ).select(
        "num_acc",
        col("list_position").alias("person_position"),
        "vehicle_position",
        clean("place").alias("place"),
        clean("mark").alias("num_veh"),
        size("marks").alias("nb_candidates"),
        expr("list_position = vehicle_position AS same_position"),
    )
