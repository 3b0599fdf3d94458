"""Build the Gold layer: three fact tables and their five conformed dimensions."""

from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadtoll import schemas
from roadtoll.errors import IntegrityError
from roadtoll.operators.codebook import Codebook
from roadtoll.operators.dedup import deduplicate_by_key
from roadtoll.operators.joins import join_in_buckets
from roadtoll.operators.keys import highest
from roadtoll.operators.membership import prefilter_by_keys
from roadtoll.plans.colocation import ColocatedSilver
from roadtoll.plans.removal import remove_accidents, filter_by_accidents
from roadtoll.quality.integrity import GOLD_FOREIGN_KEYS, row_counts, verify_keys
from roadtoll.schemas import (
    COMMUNE_MENTIONS,
    DIM_DATE,
    DIM_GEOGRAPHIE,
    DIM_ROUTE,
    FAIT_ACCIDENTS,
    FAIT_USAGERS,
    FAIT_VEHICULES,
    REJECTED_USAGERS,
    REJECTED_VEHICULES,
    Table,
)
from roadtoll.session import run_concurrently
from roadtoll.sources.constants import create_literal_df
from roadtoll.sources.inputs import Inputs, Silver
from roadtoll.sources.layer import Layer, Transaction
from roadtoll.sources.scratch import materialize
from roadtoll.tables import dimensions, facts
from roadtoll.tables.facts import AccidentDimensions
from roadtoll.tables.layout import CLUSTERED, FACTS_CONSISTENT_KEY, clustered

GOLD_TABLES = (*schemas.DIMENSIONS, *schemas.FACTS)
REJECTED_TABLE_BY_FACT = {
    FAIT_VEHICULES: REJECTED_VEHICULES,
    FAIT_USAGERS: REJECTED_USAGERS,
}
# Layer metadata key: the high-water mark of each fact table's surrogate key.
LAST_IDS = "last_ids"


def build_dimensions(silver: Silver, lookups: Inputs) -> dict[Table, DataFrame]:
    """Build the conformed dimensions from the full calendar, commune register, code lists and Silver's roads."""
    conditions = dimensions.build_standard_conditions(lookups.spark)
    roads = dimensions.build_silver_roads(silver.lieux)
    return {
        DIM_DATE: dimensions.build_date_dimension(
            dimensions.build_dimension_dates(silver.accidents)
        ),
        DIM_GEOGRAPHIE: dimensions.build_reference_geography(lookups.communes),
        schemas.DIM_CONDITIONS: dimensions.enrich_conditions(
            conditions, lookups.codebook
        ),
        DIM_ROUTE: dimensions.enrich_roads(roads, lookups.codebook),
        schemas.DIM_VEHICULE: dimensions.build_reference_vehicles(
            lookups.vehicle_categories
        ),
    }


def build_gold(
    silver: Silver,
    lookups: Inputs,
    layer: Layer,
    bronze: DataFrame | None = None,
    *,
    colocated: ColocatedSilver | None = None,
    **notes: Any,
) -> DataFrame:
    """Overwrite the dimensions, facts and rejected rows, and commit them atomically after validation.

    Each commune's EPCI and district come from `bronze`; if it is omitted, the existing values are kept. Returns, per
    table, the row count read back and the number of Silver source rows rejected.

    Args:
        colocated: an up-to-date bucketed copy of `silver`. If given, joins, aggregations and key assignment run
            within its buckets, and fact rows are shuffled only once, to cluster them for writing.

    Raises:
        IntegrityError: on a duplicate key, a foreign key violation, or a Silver row neither loaded nor rejected.
    """
    with layer.update() as txn:

        def write_dimensions() -> dict[Table, int]:
            if bronze is not None:
                txn.replace(
                    COMMUNE_MENTIONS, dimensions.get_first_commune_mentions(bronze)
                )
            dim_dfs = build_dimensions(silver, lookups)
            geography = dimensions.with_epci_attributes(
                dim_dfs[DIM_GEOGRAPHIE], txn.read(COMMUNE_MENTIONS)
            )
            return txn.replace_all(dim_dfs | {DIM_GEOGRAPHIE: geography})

        txn.notes = {
            LAST_IDS: {fact.name: 0 for fact in schemas.FACTS},
            FACTS_CONSISTENT_KEY: True,
            **notes,
        }
        if colocated is None:
            counts = _write_facts(silver, txn, txn.replace, write_dimensions)
        else:
            counts = write_dimensions() | _write_colocated_facts(colocated, txn)
        _verify_and_record_last_ids(txn.read_all(schemas.FACTS), counts, silver, txn)
    report = (
        (table.name, counts[table], counts.get(REJECTED_TABLE_BY_FACT.get(table), 0))
        for table in GOLD_TABLES
    )
    return create_literal_df(
        layer.spark, report, "table_name string, nb_lignes bigint, nb_rejected bigint"
    )


def extend_gold(
    added: Silver,
    codebook: Codebook,
    layer: Layer,
    *,
    retracted: DataFrame | None = None,
    bronze: DataFrame | None = None,
    are_absent: bool = False,
    **notes: Any,
) -> int:
    """Delete the facts of retracted accidents, and append those of added ones along with any new dates and roads.

    An accident that is both retracted and added keeps its id. All other new ids continue from the high-water mark,
    and the keys of other rows are unchanged. Returns the number of accidents written.

    Args:
        retracted: `num_acc` values of the accidents to delete. Only the files containing them are rewritten.
        bronze: Bronze rows not yet processed by Gold, used to backfill a commune's EPCI or district.
        are_absent: whether Silver guarantees that the added accidents are new, which avoids scanning existing facts.

    Raises:
        IntegrityError: as for `build_gold`, or if an added accident or person id already exists in Gold.
    """
    with layer.update() as txn:

        def write_dimensions() -> dict[Table, int]:
            if bronze is not None:
                _backfill_commune_groupings(bronze, txn)
            dates = dimensions.accident_days(added.accidents).join(
                txn.read(DIM_DATE), "date_complete", "left_anti"
            )
            roads = dimensions.enrich_roads(
                dimensions.build_new_roads(added.lieux, txn.read(DIM_ROUTE)), codebook
            )
            return txn.append_all(
                {DIM_DATE: dimensions.build_date_dimension(dates), DIM_ROUTE: roads}
            )

        last_person_id = _last_ids(txn)[FAIT_USAGERS.name]
        existing_ids = None if retracted is None else _retract_accidents(retracted, txn)
        counts = _write_facts(added, txn, txn.append, write_dimensions, existing_ids)

        written = {
            fact: txn.read_changes(fact, txn.version - 1)[1] for fact in schemas.FACTS
        }
        if retracted is not None:
            affected_keys = retracted.union(added.accidents.select("num_acc"))
            written = {
                fact: filter_by_accidents(fact, df, affected_keys)
                for fact, df in written.items()
            }
        _verify_and_record_last_ids(written, counts, added, txn)
        if not (are_absent and txn.notes.get(FACTS_CONSISTENT_KEY)):
            _verify_new_keys(FAIT_ACCIDENTS, "num_acc", written[FAIT_ACCIDENTS], txn)
        if not (
            reused := written[FAIT_USAGERS].filter(col("usager_id") <= last_person_id)
        ).isEmpty():
            _verify_new_keys(FAIT_USAGERS, "usager_id", reused, txn)
        txn.notes.update(notes)
    return counts[FAIT_ACCIDENTS]


def _last_ids(txn: Transaction) -> dict[str, int]:
    if LAST_IDS not in txn.notes:
        txn.notes[LAST_IDS] = {
            fact.name: highest(txn.read(fact), *fact.key) for fact in schemas.FACTS
        }
    return txn.notes[LAST_IDS]


def _make_clusterer(geography: DataFrame) -> Callable[..., DataFrame]:
    max_geo_id = highest(geography, "geo_id")
    return lambda table, df, keys_df=None: (
        clustered(table, df, max_geo_id, keys_df) if table.searched_by else df
    )


def _retract_accidents(accident_numbers: DataFrame, txn: Transaction) -> DataFrame:
    """Delete the given accidents from the fact and rejected-row tables, and return their surrogate keys."""
    ids = filter_by_accidents(
        FAIT_ACCIDENTS, txn.read(FAIT_ACCIDENTS), accident_numbers
    ).select("num_acc", "accident_id")
    tables = [*CLUSTERED.values(), *REJECTED_TABLE_BY_FACT.values()]
    remove = partial(remove_accidents, accident_numbers, tables, txn)
    return run_concurrently(txn.spark, [partial(materialize, ids), remove])[0]


def _write_facts(
    silver: Silver,
    txn: Transaction,
    write: Callable[[Table, DataFrame], int],
    write_dimensions: Callable[[], dict[Table, int]],
    existing_ids: DataFrame | None = None,
) -> dict[Table, int]:
    """Write the dimensions, facts and rejected rows, and return the row count per table.

    Accident ids are assigned once, concurrently with the dimension writes. Persons get their foreign keys from the
    vehicle fact.
    """
    last_ids = txn.notes[LAST_IDS]
    with_ids = facts.assign_accident_ids(
        silver, last_ids[FAIT_ACCIDENTS.name], existing_ids
    )
    with_ids = with_ids.select("accident_id", *facts.ACCIDENT_COLUMNS)
    counts, accidents = run_concurrently(
        txn.spark, [write_dimensions, partial(materialize, with_ids)]
    )
    dims = AccidentDimensions.stored(txn)
    cluster = _make_clusterer(dims.geography)
    layout_keys = facts.build_accident_layout_keys(accidents, dims.geography)

    def make_writer(
        table: Table, build: Callable[[], DataFrame], keys_df: DataFrame | None = None
    ) -> Callable[[], None]:
        target = CLUSTERED.get(table, table)
        return lambda: counts.update(
            {table: write(target, cluster(target, build(), keys_df))}
        )

    def write_child_facts() -> None:
        valid, rejected = facts.link_vehicles(
            silver.vehicules, layout_keys, last_ids[FAIT_VEHICULES.name]
        )
        categories = txn.read(schemas.DIM_VEHICULE)
        build = partial(
            facts.fait_vehicules,
            valid,
            silver.usagers,
            categories,
            CLUSTERED[FAIT_VEHICULES],
            by_hash=True,
        )
        run_concurrently(
            txn.spark,
            [
                make_writer(FAIT_VEHICULES, build, valid),
                make_writer(REJECTED_VEHICULES, lambda: rejected),
            ],
        )
        write_person_fact(
            facts.with_accident_date(txn.read_last_written(CLUSTERED[FAIT_VEHICULES]))
        )

    def write_person_fact(vehicles: DataFrame) -> None:
        valid, rejected = facts.link_persons(
            silver.usagers, vehicles, accidents, *facts.PLACE_KEYS
        )
        build = partial(facts.fait_usagers, valid, CLUSTERED[FAIT_USAGERS])
        run_concurrently(
            txn.spark,
            [
                make_writer(FAIT_USAGERS, build, valid),
                make_writer(REJECTED_USAGERS, lambda: rejected),
            ],
        )

    build_accident_fact = partial(
        facts.fait_accidents, accidents, silver, dims, by_hash=True
    )
    run_concurrently(
        txn.spark,
        [
            write_child_facts,
            make_writer(FAIT_ACCIDENTS, build_accident_fact, layout_keys),
        ],
    )
    return counts


def _write_colocated_facts(
    colocated: ColocatedSilver, txn: Transaction
) -> dict[Table, int]:
    """Write all bucketed generations as one load, then append the skewed accidents using skew-aware joins."""
    dims = AccidentDimensions.stored(txn)
    last_ids = txn.notes[LAST_IDS]
    parts = []
    for generation in colocated.bucketed:
        id_offsets = last_ids[FAIT_ACCIDENTS.name], last_ids[FAIT_VEHICULES.name]
        reserved_keys = materialize(
            facts.reserve_surrogate_keys(generation, dims.geography, *id_offsets)
        )
        parts.append(
            build_bucketed_facts(
                generation, reserved_keys, dims, txn.read(schemas.DIM_VEHICULE)
            )
        )
        n_accidents, n_vehicles = reserved_keys.selectExpr(
            "count(*)", "zeroifnull(sum(n_vehicles))"
        ).first()
        last_ids[FAIT_ACCIDENTS.name] += n_accidents
        last_ids[FAIT_VEHICULES.name] += n_vehicles
    cluster = _make_clusterer(dims.geography)

    def write_table(table: Table) -> int:
        target = CLUSTERED.get(table, table)
        df = reduce(DataFrame.unionByName, (part[table] for part in parts))
        return txn.replace(target, cluster(target, df))

    counts = run_concurrently(
        txn.spark, (partial(write_table, table) for table in parts[0])
    )
    skewed_counts = _write_facts(
        colocated.crowded, txn, txn.append, write_dimensions=dict
    )
    return {
        table: count + skewed_counts[table] for table, count in zip(parts[0], counts)
    }


def build_bucketed_facts(
    generation: Silver,
    reserved_keys: DataFrame,
    dims: AccidentDimensions,
    categories: DataFrame,
) -> dict[Table, DataFrame]:
    """Build the three facts and the rejected rows from co-bucketed tables, using keys from `reserve_surrogate_keys`."""
    accidents, vehicles, persons = facts.link_in_buckets(generation, reserved_keys)
    return {
        FAIT_ACCIDENTS: facts.fait_accidents(accidents, generation, dims),
        FAIT_VEHICULES: facts.fait_vehicules(
            vehicles.kept,
            generation.usagers,
            categories,
            CLUSTERED[FAIT_VEHICULES],
            join_in_buckets,
        ),
        FAIT_USAGERS: facts.fait_usagers(persons.kept, CLUSTERED[FAIT_USAGERS]),
        REJECTED_VEHICULES: REJECTED_VEHICULES.conform(vehicles.rejected),
        REJECTED_USAGERS: REJECTED_USAGERS.conform(persons.rejected),
    }


def _verify_and_record_last_ids(
    written: dict[Table, DataFrame],
    counts: dict[Table, int],
    silver: Silver,
    txn: Transaction,
) -> None:
    """Validate the fact rows written for `silver`, and update the surrogate key high-water marks."""

    def record_last_id(fact: Table) -> None:
        txn.notes[LAST_IDS][fact.name] = max(
            txn.notes[LAST_IDS][fact.name], highest(written[fact], *fact.key)
        )

    accounted_for = {
        fact: counts[fact] + counts.get(REJECTED_TABLE_BY_FACT.get(fact), 0)
        for fact in schemas.FACTS
    }
    tasks = [
        partial(
            verify_keys, txn.read_all(schemas.DIMENSIONS) | written, GOLD_FOREIGN_KEYS
        ),
        partial(_verify_row_counts, accounted_for, silver),
        *(partial(record_last_id, fact) for fact in written),
    ]
    run_concurrently(txn.spark, tasks)


def _verify_new_keys(
    fact: Table, column: str, written: DataFrame, txn: Transaction
) -> None:
    matching_rows = prefilter_by_keys(txn.read(fact), written, column).join(
        written, column, "left_semi"
    )
    if matching_rows.count() > written.count():
        raise IntegrityError(f"{fact.name}: an added {column} is stored already")


def _verify_row_counts(accounted_for: dict[Table, int], silver: Silver) -> None:
    sources = {
        FAIT_ACCIDENTS: silver.accidents,
        FAIT_VEHICULES: silver.vehicules,
        FAIT_USAGERS: silver.usagers,
    }
    for fact, count in row_counts(sources).items():
        if accounted_for[fact] != count:
            raise IntegrityError(
                f"{fact.name}: kept or rejected {accounted_for[fact]} rows, but Silver has {count}"
            )


def store_accident_fact(silver: Silver, dims: AccidentDimensions, layer: Layer) -> None:
    """Initialise a layer with only the accident fact, partitioned by year, and its geography dimension."""
    fact_df = facts.fait_accidents(facts.assign_accident_ids(silver), silver, dims)
    with layer.update() as txn:
        table = CLUSTERED[FAIT_ACCIDENTS]
        txn.replace_all(
            {
                table: _make_clusterer(dims.geography)(table, fact_df),
                DIM_GEOGRAPHIE: dims.geography,
            }
        )
        txn.notes = {}


def backfill_commune_groupings(bronze: DataFrame, layer: Layer) -> None:
    """Backfill the geography dimension with each commune's first EPCI (union of communes) and district in Bronze."""
    with layer.update() as txn:
        _backfill_commune_groupings(bronze, txn)
        verify_keys(txn.read_all([DIM_GEOGRAPHIE]))


def _backfill_commune_groupings(bronze: DataFrame, txn: Transaction) -> None:
    mentions = txn.read(COMMUNE_MENTIONS).union(
        COMMUNE_MENTIONS.conform(dimensions.get_first_commune_mentions(bronze))
    )
    txn.replace(
        COMMUNE_MENTIONS,
        deduplicate_by_key(mentions, COMMUNE_MENTIONS.key, ["source_row_id"]),
    )
    txn.replace(
        DIM_GEOGRAPHIE,
        dimensions.with_epci_attributes(
            txn.read(DIM_GEOGRAPHIE), txn.read(COMMUNE_MENTIONS)
        ),
    )


def reload_year_partitions(
    silver: Silver, dims: AccidentDimensions, years: Iterable[int], layer: Layer
) -> int:
    """Overwrite the accident fact partitions that cover `years`, leaving all other files untouched.

    Existing accidents keep their ids because the other facts reference them. New accidents get the next ids. The
    dimensions and other facts are not updated until the next `build_gold`, so a road combination added since the
    last build gets a null key. Returns the row count of the reloaded partitions.

    Raises:
        IntegrityError: if an accident would end up in two years (reload both together), or if vehicles or persons
            would reference a deleted accident (rebuild Gold).
    """
    partitions = {facts.get_year_partition(year) for year in years}
    accidents = silver.accidents.filter(
        facts.partition_name("date_accident").isin(*partitions)
    )
    with layer.update() as txn:
        last_ids = _last_ids(txn)
        table = CLUSTERED[FAIT_ACCIDENTS]
        ids = (
            txn.read(FAIT_ACCIDENTS)
            .select("num_acc", "accident_id")
            .join(accidents, "num_acc", "left_semi")
        )
        with_ids = facts.assign_accident_ids(
            silver.with_accidents(accidents), last_ids[table.name], materialize(ids)
        )
        fact_df = _make_clusterer(dims.geography)(
            table, facts.fait_accidents(with_ids, silver, dims)
        )
        count = txn.replace_partitions(table, partitions, fact_df)
        reloaded = txn.read_partitions(table, partitions.__contains__)
        last_ids[table.name] = max(
            last_ids[table.name], highest(reloaded, "accident_id")
        )
        txn.notes.pop(FACTS_CONSISTENT_KEY, None)

        if count != (expected := accidents.count()):
            raise IntegrityError(
                f"{FAIT_ACCIDENTS.name}: reloaded {count} accidents, but Silver has {expected}"
            )
        foreign_keys = [fk for fk in GOLD_FOREIGN_KEYS if fk.parent == FAIT_ACCIDENTS]
        checks = [
            lambda: verify_keys(
                {replace(FAIT_ACCIDENTS, key=("num_acc",)): txn.read(FAIT_ACCIDENTS)}
            ),
            lambda: verify_keys(txn.read_all(schemas.FACTS), foreign_keys),
        ]
        run_concurrently(layer.spark, checks)
    return count


def partition_report(fact_df: DataFrame) -> DataFrame:
    """Return the accident count, date range and total severity score for each partition of the accident fact."""
    return fact_df.groupBy("partition_name").agg(
        F.count("*").alias("nb_accidents"),
        F.min("date_id").alias("min_date_id"),
        F.max("date_id").alias("max_date_id"),
        F.sum("score_gravite_total").alias("score_total"),
    )
