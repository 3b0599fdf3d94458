"""Build the three Gold fact tables, at accident, vehicle and person grain.

The `compute_*_measures` functions return measures by natural key. Marts and analyses that read from Silver
use them to avoid the cost of surrogate keys, which the `fait_*` functions add.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from roadtoll.functions import people
from roadtoll.functions.dates import date_key, is_weekend
from roadtoll.functions.risk import LIGHT_CODES, WEATHER_CODES, is_night
from roadtoll.functions.values import null_as_false
from roadtoll.operators.joins import (
    KEY_HASH,
    ParentJoin,
    join_in_buckets,
    join_to_parents,
    with_key_hash,
)
from roadtoll.operators.keys import with_dense_id, with_id_ranges
from roadtoll.schemas import (
    DIM_CONDITIONS,
    DIM_GEOGRAPHIE,
    DIM_ROUTE,
    FAIT_ACCIDENTS,
    FAIT_USAGERS,
    FAIT_VEHICULES,
    Table,
)
from roadtoll.sources.inputs import Silver
from roadtoll.sources.layer import Snapshot
from roadtoll.sources.scratch import materialize
from roadtoll.tables import casualties, dimensions
from roadtoll.tables.casualties import with_casualties
from roadtoll.tables.dimensions import (
    CONDITION_CODES,
    ROAD_CODES,
    key_by_silver_category,
    select_road_codes,
)

VEHICLE_KEY = ["num_acc", "num_veh"]
PLACE_KEYS = ["date_id", "geo_id"]
NO_JUNCTION = 1
PEDESTRIAN_OBSTACLE = 2

# Years with a dedicated partition in the accident fact table.
PARTITIONED_YEARS = range(2005, 2021)
DEFAULT_PARTITION = "default"

_CONDITION_COLUMNS = ["luminosite", "conditions_atmospheriques"]
# Silver accident columns required by the fact tables.
ACCIDENT_COLUMNS = [
    *"num_acc date_accident heure com_code en_agglomeration latitude longitude".split(),
    *("type_intersection", "type_collision", *_CONDITION_COLUMNS),
]
HAS_VALID_CODES = "categorie_usager BETWEEN 1 AND 4 AND gravite BETWEEN 1 AND 4"
_IS_KEPT = f"is_linked AND {HAS_VALID_CODES}"


def compute_accident_measures(
    silver: Silver, key: Sequence[str] = ("num_acc",)
) -> DataFrame:
    """Add context flags, vehicle and casualty counts and a severity score to each accident."""
    vehicle_counts = silver.vehicules.groupBy(*key).agg(
        count("num_veh").alias("nb_vehicules")
    )
    measures = with_casualties(
        silver.accidents.join(vehicle_counts, list(key), "left"),
        silver.usagers,
        key,
        nb_usagers_total=casualties.PERSONS,
        nb_tues_total=casualties.KILLED,
        nb_blesses_hosp_total=casualties.HOSPITALISED,
        nb_blesses_legers_total=casualties.SLIGHTLY_INJURED,
        nb_indemnes_total=casualties.UNHURT,
        nb_victimes_total=casualties.VICTIMS,
        score_gravite_total=casualties.SCORE,
    )
    return measures.withColumns(
        {
            "nb_vehicules": coalesce("nb_vehicules", lit(0)),
            "est_weekend": is_weekend("date_accident"),
            "est_nuit": is_night(col("luminosite")),
            "en_agglomeration": null_as_false("en_agglomeration"),
            "est_intersection": null_as_false(col("type_intersection") > NO_JUNCTION),
            "est_accident_mortel": expr("nb_tues_total > 0"),
            "est_accident_grave": expr("nb_tues_total + nb_blesses_hosp_total > 0"),
        }
    )


def with_condition_and_road_codes(accidents: DataFrame, lieux: DataFrame) -> DataFrame:
    """Return the accidents covered by both the conditions and road dimensions, with their six code columns."""
    renamed = accidents.withColumnsRenamed(
        dict(zip(_CONDITION_COLUMNS, CONDITION_CODES))
    )
    is_standard = col("luminosite_code").isin(*LIGHT_CODES) & col("atm_code").isin(
        *WEATHER_CODES
    )
    return renamed.filter(is_standard).join(select_road_codes(lieux), "num_acc")


def join_vehicles_to_accidents(
    vehicules: DataFrame, accidents: DataFrame, *extra_cols: str
) -> DataFrame:
    """Inner join vehicles with a non-null `num_veh` to accidents, adding `date_accident` and any `extra_cols`."""
    parents = accidents.select("num_acc", "date_accident", *extra_cols)
    return join_to_parents(
        vehicules.filter("num_veh IS NOT NULL"),
        parents,
        ["num_acc"],
        spread_by="num_veh",
    )


def compute_vehicle_measures(
    vehicles: DataFrame,
    usagers: DataFrame,
    join: ParentJoin = DataFrame.join,
    key: Sequence[str] = VEHICLE_KEY,
) -> DataFrame:
    """Add flags and casualty counts to each vehicle. The counts include pedestrians it hit."""
    measures = with_casualties(
        vehicles,
        usagers,
        key,
        join,
        nb_occupants=casualties.PERSONS,
        nb_tues_vehicule=casualties.KILLED,
        nb_blesses_vehicule=casualties.INJURED,
        nb_indemnes_vehicule=casualties.UNHURT,
    )
    return measures.withColumns(
        {
            "est_vehicule_implique_mortel": col("nb_tues_vehicule") > 0,
            "a_heurte_obstacle_fixe": null_as_false(col("obstacle_fixe") > 0),
            "a_heurte_pieton": null_as_false(
                col("obstacle_mobile") == PEDESTRIAN_OBSTACLE
            ),
        }
    )


def join_persons_to_vehicles(usagers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Inner join persons with valid role and severity codes to the linked `vehicles` and add `age`."""
    return _with_age(
        join_to_parents(
            usagers.filter(HAS_VALID_CODES),
            vehicles,
            VEHICLE_KEY,
            spread_by="id_usager",
        )
    )


def _with_age(persons: DataFrame) -> DataFrame:
    return persons.withColumn(
        "age", people.age_in(F.year("date_accident"), "annee_naissance")
    )


def compute_person_measures(persons: DataFrame) -> DataFrame:
    """Add the age band, decoded safety equipment, severity score and flags to linked persons."""
    role = col("categorie_usager")
    severity = col("gravite")
    equipment = col("equipement_securite")
    return persons.withColumns(
        {
            "tranche_age": people.age_band("age"),
            "equipement_present": people.has_equipment(equipment),
            "equipement_utilise": people.used_equipment(equipment),
            "score_gravite_usager": expr(people.SEVERITY_SCORE),
            "est_conducteur": role == people.AT_THE_WHEEL,
            "est_pieton": role.isin(*people.PEDESTRIAN_CODES),
            "est_victime": severity.isin(*people.VICTIM_CODES),
            "est_tue": severity == people.KILLED,
            "est_blesse_grave": severity.isin(*people.SEVERE_INJURY_CODES),
        }
    )


class AccidentDimensions(NamedTuple):
    """The dimensions that the accident fact table references by surrogate key."""

    geography: DataFrame
    conditions: DataFrame
    roads: DataFrame

    @classmethod
    def stored(cls, gold: Snapshot) -> "AccidentDimensions":
        return cls(*map(gold.read, (DIM_GEOGRAPHIE, DIM_CONDITIONS, DIM_ROUTE)))

    @classmethod
    def derived(cls, silver: Silver, communes: DataFrame) -> "AccidentDimensions":
        """Build the dimensions without Gold. Roads are materialized, or Spark would estimate them at Silver's size."""
        roads = materialize(dimensions.build_silver_roads(silver.lieux))
        return cls(
            dimensions.build_reference_geography(communes),
            dimensions.build_standard_conditions(roads.sparkSession),
            roads,
        )


class LinkResult(NamedTuple):
    """Valid Silver rows with their parent keys, and rejected rows with a `reason`."""

    kept: DataFrame
    rejected: DataFrame


def assign_accident_ids(
    silver: Silver, after: int = 0, existing_ids: DataFrame | None = None
) -> DataFrame:
    """Assign each accident an `accident_id` that is deterministic across evaluations.

    Args:
        existing_ids: `num_acc` to `accident_id` mappings to preserve.
    """
    if existing_ids is None:
        return with_dense_id(silver.accidents, "accident_id", ["num_acc"], after=after)
    unassigned = silver.with_accidents(
        silver.accidents.join(existing_ids, "num_acc", "left_anti")
    )
    return assign_accident_ids(unassigned, after).unionByName(
        silver.accidents.join(existing_ids, "num_acc")
    )


def select_accident_keys(accidents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the `assign_accident_ids` columns needed by the vehicle and person facts, plus any `extra_cols`."""
    return accidents.selectExpr(
        "num_acc", "accident_id AS accident_fk", "date_accident", *extra_cols
    )


def link_vehicles(
    vehicules: DataFrame, accidents: DataFrame, after: int = 0
) -> LinkResult:
    """Join vehicles to the output of `select_accident_keys` once and assign a `vehicule_id` to valid rows."""
    joined = materialize(_validate_vehicles(vehicules, accidents))
    valid = with_dense_id(
        joined.filter("reason IS NULL").drop("reason"),
        "vehicule_id",
        VEHICLE_KEY,
        after=after,
    )
    return LinkResult(valid, joined.filter("reason IS NOT NULL"))


def link_persons(
    usagers: DataFrame, vehicles: DataFrame, accidents: DataFrame, *extra_cols: str
) -> LinkResult:
    """Join persons to valid vehicles once. Only rejected rows are then looked up in `accidents`."""
    joined = materialize(
        _join_vehicle_keys(usagers, _select_vehicle_keys(vehicles, *extra_cols))
    )
    return LinkResult(
        _with_age(joined.filter(_IS_KEPT)),
        _get_rejected_persons(joined, accidents, usagers),
    )


def build_accident_layout_keys(
    accidents: DataFrame, geography: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the `select_accident_keys` columns plus `PLACE_KEYS`, the clustering keys of all three fact tables."""
    geo_ids = geography.select("com_code", "geo_id")
    joined = join_to_parents(
        accidents, geo_ids, ["com_code"], "left", spread_by="num_acc"
    )
    return select_accident_keys(
        joined.withColumn("date_id", date_key("date_accident")),
        *PLACE_KEYS,
        *extra_cols,
    )


def with_accident_date(fact: DataFrame) -> DataFrame:
    """Derive `date_accident` from `date_id`."""
    date_expr = "make_date(floor(date_id / 10000), pmod(date_id, 10000) DIV 100, pmod(date_id, 100))"
    return fact.withColumn("date_accident", expr(date_expr))


def reserve_surrogate_keys(
    silver: Silver, geography: DataFrame, last_accident_id: int, last_vehicle_id: int
) -> DataFrame:
    """Return `build_accident_layout_keys` rows, each reserving `n_vehicles` vehicle IDs after `vehicles_before`."""
    vehicle_counts = silver.vehicules.groupBy("num_acc").agg(
        count("num_veh").alias("n_vehicles")
    )
    accidents = (
        silver.accidents.select("num_acc", "date_accident", "com_code")
        .join(vehicle_counts, "num_acc", "left")
        .fillna(0)
    )
    id_ranges = with_id_ranges(
        accidents,
        ["num_acc"],
        accidents_before=lit(1),
        vehicles_before=col("n_vehicles"),
    )
    id_columns = {
        "accident_id": col("accidents_before") + last_accident_id + 1,
        "vehicles_before": col("vehicles_before") + last_vehicle_id,
    }
    return build_accident_layout_keys(
        id_ranges.withColumns(id_columns), geography, "vehicles_before", "n_vehicles"
    )


def link_in_buckets(
    silver: Silver, reserved: DataFrame
) -> tuple[DataFrame, LinkResult, LinkResult]:
    """Return the equivalent of `assign_accident_ids`, `link_vehicles` and `link_persons` for co-bucketed tables.

    Only the output of `reserve_surrogate_keys` is shuffled. Each accident's few vehicles get IDs within their bucket.
    """
    accident_ids = reserved.selectExpr("num_acc", "accident_fk AS accident_id")
    validated = _validate_vehicles(silver.vehicules, reserved, join_in_buckets)
    vehicle_id = col("vehicles_before") + row_number().over(
        Window.partitionBy("num_acc").orderBy("num_veh")
    )
    vehicles = (
        validated.filter("reason IS NULL")
        .drop("reason")
        .withColumn("vehicule_id", vehicle_id)
    )
    persons = _join_vehicle_keys(
        silver.usagers, _select_vehicle_keys(vehicles, *PLACE_KEYS), join_in_buckets
    )
    rejected = _get_rejected_persons(
        persons, silver.accidents, silver.usagers, join_in_buckets
    )
    return (
        join_in_buckets(silver.accidents, accident_ids, ["num_acc"], "left"),
        LinkResult(vehicles, validated.filter("reason IS NOT NULL")),
        LinkResult(_with_age(persons.filter(_IS_KEPT)), rejected),
    )


def fait_accidents(
    accidents: DataFrame,
    silver: Silver,
    keyed: AccidentDimensions,
    by_hash: bool = False,
) -> DataFrame:
    """Build the accident fact table from `assign_accident_ids`. Rows with no dimension match get a null foreign key.

    Args:
        by_hash: whether to join using `with_key_hash`, which is faster unless the tables are bucketed.
    """
    road_key = struct(*ROAD_CODES).alias("road")
    route_ids = (
        select_road_codes(silver.lieux)
        .select("num_acc", road_key)
        .join(keyed.roads.select(road_key, "route_id"), "road")
    )
    condition_ids = keyed.conditions.select("condition_id", *CONDITION_CODES).toDF(
        "condition_id", *_CONDITION_COLUMNS
    )
    tables, key = silver.with_accidents(accidents), ["num_acc"]
    if by_hash:
        tables = Silver.of(
            *(with_key_hash(df, key) for df in tables.by_table().values())
        )
        route_ids, key = with_key_hash(route_ids, key), [KEY_HASH, *key]
    fact = (
        compute_accident_measures(tables, key)
        .join(route_ids.drop("road"), key, "left")
        .join(keyed.geography.select("com_code", "geo_id"), "com_code", "left")
        .join(condition_ids, _CONDITION_COLUMNS, "left")
        .withColumns(
            {
                "date_id": date_key("date_accident"),
                "partition_name": partition_name("date_accident"),
            }
        )
    )
    return FAIT_ACCIDENTS.conform(fact)


def partition_name(date_col: str) -> Column:
    return when(
        F.year(date_col).isin(*PARTITIONED_YEARS), F.year(date_col).cast("string")
    ).otherwise(DEFAULT_PARTITION)


def get_year_partition(year: int) -> str:
    return str(year) if year in PARTITIONED_YEARS else DEFAULT_PARTITION


def read_accidents_between(
    fact: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter the stored accident fact table to an inclusive date range, pruning partitions by year."""
    partitions = sorted(
        {get_year_partition(year) for year in range(start_date.year, end_date.year + 1)}
    )
    in_range = col("date_id").between(
        date_key(lit(start_date)), date_key(lit(end_date))
    )
    return fact.filter(col("partition_name").isin(partitions) & in_range)


def fait_vehicules(
    vehicles: DataFrame,
    usagers: DataFrame,
    dim_vehicule: DataFrame,
    table: Table = FAIT_VEHICULES,
    join: ParentJoin = DataFrame.join,
    by_hash: bool = False,
) -> DataFrame:
    """Build the vehicle fact table from valid `link_vehicles` rows. A wider `table` schema retains more columns."""
    vehicle_types = key_by_silver_category(dim_vehicule).selectExpr(
        "categorie_vehicule", "categorie_code", "vehicule_id AS vehicule_type_id"
    )
    key = VEHICLE_KEY
    if by_hash:
        vehicles = with_key_hash(vehicles, key)
        usagers = with_key_hash(usagers, key)
        key = [KEY_HASH, *key]
    return table.conform(
        compute_vehicle_measures(vehicles, usagers, join, key).join(
            vehicle_types, "categorie_vehicule", "left"
        )
    )


def fait_usagers(persons: DataFrame, table: Table = FAIT_USAGERS) -> DataFrame:
    """Build the person fact table from valid `link_persons` rows. A wider `table` schema retains more columns."""
    key_renames = {"id_usager": "usager_id", "vehicule_id": "vehicule_fk"}
    return table.conform(
        compute_person_measures(persons).withColumnsRenamed(key_renames)
    )


def rejected_vehicles(silver: Silver) -> DataFrame:
    """Return rejected vehicles with their `reason`, without building the vehicle fact table."""
    return _validate_vehicles(
        silver.vehicules, silver.accidents.select("num_acc")
    ).filter("reason IS NOT NULL")


def rejected_persons(silver: Silver) -> DataFrame:
    """Return rejected persons with the first applicable `reason`, without building the person fact table."""
    vehicle_keys = join_vehicles_to_accidents(
        silver.vehicules, silver.accidents
    ).select(*VEHICLE_KEY)
    return _get_rejected_persons(
        _join_vehicle_keys(silver.usagers, vehicle_keys),
        silver.accidents,
        silver.usagers,
    )


def _validate_vehicles(
    vehicules: DataFrame, accidents: DataFrame, join: ParentJoin = join_to_parents
) -> DataFrame:
    flagged_accidents = accidents.withColumn("has_accident", lit(True))
    joined = join(
        vehicules,
        flagged_accidents,
        ["num_acc"],
        "left",
        spread_by="num_veh",
        by_hash=True,
    )
    reason = when(isnull("has_accident"), "no_accident").when(
        isnull("num_veh"), "no_num_veh"
    )
    return joined.withColumn("reason", reason).drop("has_accident")


def _select_vehicle_keys(vehicles: DataFrame, *extra_cols: str) -> DataFrame:
    return vehicles.select(
        *VEHICLE_KEY, "vehicule_id", "accident_fk", "date_accident", *extra_cols
    )


def _join_vehicle_keys(
    usagers: DataFrame, vehicles: DataFrame, join: ParentJoin = join_to_parents
) -> DataFrame:
    flagged_vehicles = vehicles.withColumn("is_linked", lit(True))
    return join(
        usagers,
        flagged_vehicles,
        VEHICLE_KEY,
        "left",
        spread_by="id_usager",
        by_hash=True,
    )


def _get_rejected_persons(
    joined: DataFrame,
    accidents: DataFrame,
    usagers: DataFrame,
    join: ParentJoin = join_to_parents,
) -> DataFrame:
    reason = (
        when(isnull("has_accident"), "no_accident")
        .when(isnull("is_linked"), "no_vehicule")
        .when(col("gravite").isin(*people.SEVERITY_POINTS), "invalid_categorie_usager")
        .otherwise("invalid_gravite")
    )
    rejected = joined.filter(f"({_IS_KEPT}) IS NOT TRUE")
    flagged_accidents = accidents.selectExpr("num_acc", "true AS has_accident")
    flagged_rejects = join(
        rejected,
        flagged_accidents,
        ["num_acc"],
        "left",
        spread_by="id_usager",
        sample_from=usagers,
        by_hash=True,
    )
    return flagged_rejects.withColumn("reason", reason).drop(
        "has_accident", "is_linked"
    )
