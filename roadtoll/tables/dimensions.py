"""Build the five Gold dimensions: date, geography, conditions, road and vehicle.

Each can be built from the values observed in Bronze (`*_observed_*`), or in full from a calendar or reference table.
The observed variants deduplicate the raw Bronze values first, so that only distinct values are cleaned and decoded.
"""

from collections.abc import Callable
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_add,
    dayofmonth,
    dayofyear,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    month,
    quarter,
    struct,
    weekofyear,
    when,
    year,
)

from roadtoll.functions import dates, risk
from roadtoll.functions.geo import zone_type
from roadtoll.functions.text import clean, fold_case, whole_number, zero_pad
from roadtoll.functions.values import null_as_false, lookup, rate, fallback_label
from roadtoll.operators.codebook import Codebook
from roadtoll.operators.dedup import deduplicate_by_key
from roadtoll.operators.keys import highest, with_dense_id, with_lookup_id
from roadtoll.operators.packed import items
from roadtoll.schemas import DIM_CONDITIONS, DIM_GEOGRAPHIE, DIM_ROUTE, SCHOOL_PERIODS
from roadtoll.sources.constants import create_literal_df
from roadtoll.sources.documents import parse_light_entries, parse_weather_entries
from roadtoll.tables.silver import ROAD_FIELDS
from roadtoll.tables.triage import build_date_from_parts

CALENDAR_START = date(2005, 1, 1)
CALENDAR_END = date(2025, 12, 31)

CONDITION_CODES = ("luminosite_code", "atm_code")
ROAD_ATTRIBUTES = ("categorie_route", "profil_route", "trace_plan", "etat_surface")
ROAD_CODES = tuple(f"{attribute}_code" for attribute in ROAD_ATTRIBUTES)

# Maps Bronze commune columns to their names in the dimension.
COMMUNE_COLUMNS = {
    "com_code": "com_code",
    "com_name": "com_name",
    "nom_com": "other_name",
    "com_arm_name": "com_arm_name",
    "dep_code": "departement_code",
    "dep_name": "departement_name",
    "reg_code": "region_code",
    "reg_name": "region_name",
    "epci_code": "epci_code",
    "epci_name": "epci_name",
}
# District and intermunicipal authority (EPCI) columns, available only in Bronze.
UNREGISTERED_COLUMNS = ("com_arm_name", "epci_code", "epci_name")

BICYCLE = 1
# Occupant protection levels, keyed by the label variants used in the category reference data.
PROTECTION_LEVELS = {"Faible": 1, "Intermédiaire": 2, "Élevée": 3, "Elevée": 3}

RoadRisk = Callable[[Column, Column, Column], Column]


def _select_non_null(value: Column) -> Column:
    """Return an expression that selects the value and drops rows where it is null.

    A filter would be pushed below the preceding `distinct` and evaluate the value for every Bronze row.
    """
    return explode(array_compact(array(value)))


def generate_calendar_dates(
    spark: SparkSession, first: date = CALENDAR_START, last: date = CALENDAR_END
) -> DataFrame:
    """Return every date in the inclusive range as `date_complete`."""
    offsets = spark.range(0, (last - first).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(first), col("id").cast("int")).alias("date_complete")
    )


def extract_observed_dates(bronze: DataFrame) -> DataFrame:
    """Return the distinct valid dates built from Bronze year, month and day values as `date_complete`."""
    date_parts = bronze.select("an", "mois", "jour").distinct()
    return date_parts.select(
        _select_non_null(build_date_from_parts()).alias("date_complete")
    ).distinct()


def accident_days(accidents: DataFrame) -> DataFrame:
    """Return the distinct Silver accident dates as `date_complete`."""
    return accidents.selectExpr("date_accident AS date_complete").distinct()


def build_dimension_dates(accidents: DataFrame) -> DataFrame:
    """Return the distinct union of standard calendar dates and Silver accident dates as `date_complete`."""
    return (
        generate_calendar_dates(accidents.sparkSession)
        .union(accident_days(accidents))
        .distinct()
    )


def build_school_periods(
    dim_date: DataFrame, zones: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Match each zone and date to its school holiday, if any, keeping the lowest ID when periods overlap."""
    all_zones = zones.agg(collect_set("zone")).scalar()
    zone_dates = dim_date.select(
        "date_id", "date_complete", explode(all_zones).alias("zone")
    )
    periods = calendar.withColumnRenamed("zone", "period_zone")
    join_condition = expr(
        "zone = period_zone AND date_complete BETWEEN date_debut AND date_fin"
    )
    deduplicated = deduplicate_by_key(
        zone_dates.join(periods, join_condition, "left"),
        SCHOOL_PERIODS.key,
        ["periode_id"],
    )
    return SCHOOL_PERIODS.conform(
        deduplicated.withColumn("est_vacances", isnotnull("periode_id"))
    )


def build_date_dimension(dates_df: DataFrame) -> DataFrame:
    """Build the date dimension for the dates in `date_complete`."""
    date_col = "date_complete"
    return dates_df.withColumn("nom_jour_ferie", dates.public_holiday(date_col)).select(
        dates.date_key(date_col).alias("date_id"),
        date_col,
        year(date_col).alias("annee"),
        month(date_col).alias("mois"),
        dayofmonth(date_col).alias("jour"),
        quarter(date_col).alias("trimestre"),
        when(month(date_col) <= 6, 1).otherwise(2).alias("semestre"),
        dates.iso_weekday(date_col).alias("jour_semaine"),
        dates.day_name(date_col).alias("nom_jour"),
        dates.month_name(date_col).alias("nom_mois"),
        weekofyear(date_col).alias("semaine_annee"),
        dayofyear(date_col).alias("jour_annee"),
        dates.is_weekend(date_col).alias("est_weekend"),
        isnotnull("nom_jour_ferie").alias("est_jour_ferie"),
        "nom_jour_ferie",
        dates.season(date_col).alias("saison"),
        dates.school_holiday(date_col).alias("periode_vacances"),
    )


def get_first_commune_mentions(bronze: DataFrame) -> DataFrame:
    """Return each commune's attributes from its first Bronze row with a department, identified by `source_row_id`."""
    raw_variants = bronze.groupBy(*COMMUNE_COLUMNS).agg(
        F.min("row_id").alias("source_row_id")
    )
    mentions = (
        raw_variants.select(
            "source_row_id",
            *(
                clean(source).alias(target)
                for source, target in COMMUNE_COLUMNS.items()
            ),
        )
        .dropna(subset=["com_code", "departement_code"])
        .withColumn("com_name", coalesce("com_name", "other_name"))
    )
    return deduplicate_by_key(
        mentions.drop("other_name"), ["com_code"], ["source_row_id"]
    )


def enrich_communes(communes: DataFrame) -> DataFrame:
    """Add the zone type and population density."""
    return communes.withColumns(
        {
            "type_zone": zone_type(col("population")),
            "densite_population": rate("population", "superficie_km2"),
        }
    )


def _geography(communes: DataFrame) -> DataFrame:
    return DIM_GEOGRAPHIE.conform(
        with_dense_id(enrich_communes(communes), "geo_id", ["com_code"])
    )


def build_observed_geography(mentions: DataFrame, communes: DataFrame) -> DataFrame:
    """Build the geography dimension from `get_first_commune_mentions`, adding reference population and area."""
    commune_stats = communes.select("com_code", "population", "superficie_km2")
    return _geography(mentions.join(commune_stats, "com_code", "left"))


def build_reference_geography(communes: DataFrame) -> DataFrame:
    """Build the geography dimension from the commune reference table, which has no district or EPCI data."""
    null_columns = dict.fromkeys(UNREGISTERED_COLUMNS, lit(None).cast("string"))
    return _geography(communes.withColumns(null_columns))


def with_epci_attributes(geography: DataFrame, mentions: DataFrame) -> DataFrame:
    """Replace the district and EPCI columns with values from `get_first_commune_mentions`, preserving IDs."""
    epci_attributes = mentions.select("com_code", *UNREGISTERED_COLUMNS)
    return geography.drop(*UNREGISTERED_COLUMNS).join(
        epci_attributes, "com_code", "left"
    )


def _resolve_entries(df: DataFrame, source_col: str, entries: DataFrame) -> DataFrame:
    """Join lookup entries by code or label. Unmatched codes get a fallback label and a false flag."""
    code_col, label_col, flag_col = entries.columns
    label_lookup = entries.groupBy(fold_case(clean(label_col)).alias("wording")).agg(
        F.min(code_col).alias("worded_code")
    )
    return (
        df.join(label_lookup, fold_case(source_col) == col("wording"), "left")
        .withColumn(code_col, coalesce(whole_number(source_col), "worded_code"))
        .drop(source_col, "wording", "worded_code")
        .join(entries.withColumn("has_entry", lit(True)), code_col, "left")
        .withColumn(
            label_col,
            when(col("has_entry"), col(label_col)).otherwise(fallback_label(code_col)),
        )
        .withColumn(flag_col, when(col("has_entry"), col(flag_col)).otherwise(False))
        .drop("has_entry")
    )


def build_observed_conditions(bronze: DataFrame, documents: DataFrame) -> DataFrame:
    """Build the conditions dimension from Bronze light and weather codes or labels, rating risk by document flags."""
    pairs = (
        bronze.select("lum", "atm")
        .filter("lum IS NOT NULL AND atm IS NOT NULL")
        .distinct()
    )
    pairs = _resolve_entries(pairs, "lum", parse_light_entries(documents))
    pairs = _resolve_entries(pairs, "atm", parse_weather_entries(documents))
    risk_level = risk.conditions_risk_from_flags(
        null_as_false("est_nuit"), null_as_false("est_intemperie")
    )
    conditions = (
        pairs.dropna(subset=list(CONDITION_CODES))
        .distinct()
        .withColumn("niveau_risque", risk_level)
    )
    return DIM_CONDITIONS.conform(
        with_dense_id(conditions, "condition_id", CONDITION_CODES)
    )


def _with_condition_risk(pairs: DataFrame) -> DataFrame:
    light, weather = map(col, CONDITION_CODES)
    return pairs.withColumns(
        {
            "est_nuit": risk.is_night(light),
            "est_intemperie": risk.is_bad_weather(weather),
            "niveau_risque": risk.conditions_risk_from_codes(light, weather),
        }
    )


def enrich_conditions(pairs: DataFrame, codebook: Codebook) -> DataFrame:
    """Add labels, flags and the risk level based on the two condition codes."""
    return _with_condition_risk(
        codebook.describe(pairs, {"luminosite": "lum", "atm": "atm"})
    )


def build_reference_conditions(documents: DataFrame) -> DataFrame:
    """Build the conditions dimension from the Cartesian product of the documents' light and weather codes."""
    entries = parse_light_entries(documents).selectExpr(
        "struct(*) AS light", "NULL AS weather"
    )
    entries = entries.union(
        parse_weather_entries(documents).selectExpr("NULL", "struct(*)")
    )
    pairs = (
        entries.agg(
            collect_list("light").alias("lights"),
            collect_list("weather").alias("weathers"),
        )
        .selectExpr("inline(lights)", "weathers")
        .selectExpr("*", "inline(weathers)")
    )
    return DIM_CONDITIONS.conform(
        with_lookup_id(_with_condition_risk(pairs), "condition_id", CONDITION_CODES)
    )


def build_standard_conditions(spark: SparkSession) -> DataFrame:
    """Return the 45 standard light and weather code pairs, each with its `condition_id`."""
    pairs = enumerate(product(risk.LIGHT_CODES, risk.WEATHER_CODES), start=1)
    rows = ((condition_id, *codes) for condition_id, codes in pairs)
    return create_literal_df(
        spark, rows, "condition_id int, luminosite_code int, atm_code int"
    )


def select_road_codes(lieux: DataFrame) -> DataFrame:
    """Select `num_acc` and the four road codes from Silver locations with a non-null road category."""
    code_exprs = (
        f"{attribute} AS {code}" for attribute, code in zip(ROAD_ATTRIBUTES, ROAD_CODES)
    )
    return lieux.filter("categorie_route IS NOT NULL").selectExpr(
        "num_acc", *code_exprs
    )


def enrich_roads(
    roads: DataFrame, codebook: Codebook, risk_fn: RoadRisk = risk.three_level_road_risk
) -> DataFrame:
    """Add labels and the risk level based on the four road codes."""
    labeled = codebook.describe(
        roads, {attribute: ROAD_FIELDS[attribute] for attribute in ROAD_ATTRIBUTES}
    )
    risk_level = risk_fn(
        col("etat_surface_code"), col("profil_route_code"), col("trace_plan_code")
    )
    return labeled.withColumn("niveau_risque_route", risk_level)


def build_observed_roads(bronze: DataFrame, codebook: Codebook) -> DataFrame:
    """Build the road dimension from Bronze category, profile, curvature and surface values, with five risk levels."""
    fields = {
        code: ROAD_FIELDS[attribute]
        for attribute, code in zip(ROAD_ATTRIBUTES, ROAD_CODES)
    }
    decoded = codebook.decode(bronze.select(*fields.values()).distinct(), fields)
    codes = _select_non_null(
        when(isnotnull("categorie_route_code"), struct(*ROAD_CODES))
    ).alias("codes")
    roads = with_lookup_id(
        decoded.select(codes).select("codes.*").distinct(), "route_id", ROAD_CODES
    )
    return DIM_ROUTE.conform(enrich_roads(roads, codebook, risk.five_level_road_risk))


def build_silver_roads(lieux: DataFrame) -> DataFrame:
    """Return the distinct Silver road code combinations, each with the `route_id` that the facts reference."""
    return with_dense_id(
        select_road_codes(lieux).select(*ROAD_CODES).distinct(), "route_id", ROAD_CODES
    )


def build_new_roads(lieux: DataFrame, existing_roads: DataFrame) -> DataFrame:
    """Return road code combinations missing from the stored dimension, with IDs starting after its maximum."""
    new_roads = (
        select_road_codes(lieux)
        .select(*ROAD_CODES)
        .distinct()
        .subtract(existing_roads.select(*ROAD_CODES))
    )
    return with_dense_id(
        new_roads, "route_id", ROAD_CODES, after=highest(existing_roads, "route_id")
    )


def enrich_categories(categories: DataFrame) -> DataFrame:
    """Derive the vehicle dimension attributes for each category."""
    return categories.withColumn("categorie_code", whole_number("code")).select(
        "code",
        "categorie_code",
        col("libelle").alias("categorie_libelle"),
        "type_vehicule",
        (~col("categorie_code").eqNullSafe(BICYCLE)).alias("est_motorise"),
        lookup("niveau_protection", PROTECTION_LEVELS, "int").alias(
            "niveau_protection"
        ),
    )


def key_by_silver_category(categories: DataFrame) -> DataFrame:
    """Keep enriched categories with a canonical code ('07', not '7') and add the `categorie_vehicule` join key."""
    is_canonical = col("code") == zero_pad(col("categorie_code").cast("string"), 2)
    return categories.filter(is_canonical).withColumn(
        "categorie_vehicule", col("categorie_code")
    )


def build_category_lookup(categories: DataFrame) -> DataFrame:
    """Build the enriched category lookup table for joins with Silver vehicles."""
    return key_by_silver_category(enrich_categories(categories))


def build_reference_vehicles(categories: DataFrame) -> DataFrame:
    """Build the vehicle dimension from all reference categories."""
    return with_lookup_id(enrich_categories(categories), "vehicule_id", ["code"])


def build_observed_vehicles(bronze: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the categories observed in Bronze with `nb_mentions`, keeping the lowest code for duplicate names."""
    category_lookup = enrich_categories(categories).dropna(subset="categorie_code")
    category_lookup = category_lookup.withColumn(
        "name", lower(clean("categorie_libelle"))
    )
    mention_counts = (
        bronze.select(explode(items("catv")).alias("item"))
        .groupBy("item")
        .count()
        .groupBy(lower(clean("item")).alias("name"))
        .agg(F.sum("count").alias("nb_mentions"))
    )
    matched = (
        deduplicate_by_key(category_lookup, ["name"], ["code"])
        .join(mention_counts, "name")
        .drop("name")
    )
    return with_lookup_id(matched, "vehicule_id", ["code"])
