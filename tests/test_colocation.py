"""Tests for the bucketed copy of Silver across loads, corrections and withdrawals. All accidents are synthetic."""

import random
from pathlib import Path

import pytest

from roadtoll.analyses.grains import accident_totals_by_link, persons_in_context
from roadtoll.errors import RebuildNeededError
from roadtoll.plans import colocation
from roadtoll.plans.colocation import (
    ColocatedSilver,
    colocate,
    update_colocated,
    sync_from_silver,
    join_in_buckets,
)
from roadtoll.plans.corrections import apply_corrections, redeliveries
from roadtoll.plans.silver import load_deliveries, refresh_silver
from roadtoll.schemas import ACCIDENTS
from roadtoll.sources.inputs import Silver
from roadtoll.tables.layout import count_loads_to_skip
from tests.comparison import collect_sorted_rows
from tests.datasets import make_silver, unreadable
from tests.test_plans import NO_BROADCAST_CONF, get_physical_plan


def load(spark, person_counts: dict[int, int]) -> Silver:
    """Build Silver tables from a mapping of accident number to person count, with one vehicle per accident."""
    accidents = [{"num_acc": str(number)} for number in person_counts]
    persons = [
        {
            "id_usager": 1000 * number + person_index,
            "num_acc": str(number),
            "num_veh": "A01",
            "gravite": 2,
        }
        for number, count in person_counts.items()
        for person_index in range(count)
    ]
    return make_silver(
        spark,
        accidents,
        accidents,
        [row | {"num_veh": "A01"} for row in accidents],
        persons,
    )


def numbers(spark, values):
    return spark.createDataFrame(
        [(value and str(value),) for value in values], "num_acc string"
    )


def get_person_counts(colocated: ColocatedSilver) -> list[tuple[int, int]]:
    return collect_sorted_rows(
        colocated.per_accident(accident_totals_by_link).selectExpr(
            "int(num_acc)", "nb_usagers_lies"
        )
    )


def test_correction_skips_existing_person_files_and_keeps_reads_shuffle_free(
    spark, layer, tmp_path, configure
):
    person_counts = dict.fromkeys(range(1, 41), 2) | {41: 300, 42: 300}
    before = colocate(load(spark, person_counts), layer, n_buckets=6)
    changes = {1: 3, 2: 250, 41: 1, 50: 1}
    with unreadable(Path(tmp_path).glob("layer/generation-*/usagers/*.parquet")):
        update_colocated(
            load(spark, changes), layer, numbers(spark, [1, 1, 2, 3, 41, 42, 999, None])
        )

    for table in spark.catalog.listTables(pattern="bucketed_*"):
        spark.sql(f"DROP TABLE {table.name}")
    after = ColocatedSilver(layer.snapshot())
    assert get_person_counts(after) == [
        row
        for row in sorted((person_counts | changes).items())
        if row[0] not in (3, 42)
    ]
    assert get_person_counts(before) == sorted(person_counts.items())
    assert [
        (generation.n_buckets, generation.n_standing)
        for generation in after.generations
    ] == [(6, 37), (1, 3)]
    configure(NO_BROADCAST_CONF)
    persons_df = persons_in_context(after.bucketed[0], join_in_buckets)
    assert (
        len(persons_df.collect()) == 74
        and "LeftAnti" in get_physical_plan(persons_df)
        and "Exchange" not in get_physical_plan(persons_df)
    )


def test_compacts_small_and_mostly_deleted_generations(spark, layer):
    (initial_generation,) = colocate(
        load(spark, dict.fromkeys(range(1, 21), 1)), layer, n_buckets=2
    ).generations
    update_colocated(load(spark, {1: 2, 30: 2}), layer, numbers(spark, [1]))
    colocated = update_colocated(
        load(spark, {1: 3, 31: 2}), layer, numbers(spark, [1, 2])
    )
    assert [generation.n_standing for generation in colocated.generations] == [
        18,
        3,
    ] and colocated.generations[0].folder == initial_generation.folder

    colocated = update_colocated(
        make_silver(spark), layer, numbers(spark, range(3, 15))
    )
    assert [
        (generation.n_accidents, generation.retractions)
        for generation in colocated.generations
    ] == [(9, None)]
    assert get_person_counts(colocated) == [
        (1, 3),
        *((number, 1) for number in range(15, 21)),
        (30, 2),
        (31, 2),
    ]


def test_sync_matches_silver_and_resumes_after_interruption(
    spark, odd, layer, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    silver = colocation.Layer(spark, str(tmp_path / "silver"))
    (cutoff,) = odd.bronze.approxQuantile("row_id", [0.8], 0)
    refresh_silver(odd.bronze.filter(f"row_id <= {cutoff}"), odd.codebook, silver)
    sync_from_silver(silver.snapshot(), layer)
    load_deliveries(odd.bronze.filter(f"row_id > {cutoff}"), odd.codebook, silver)
    withdrawn_df = numbers(
        spark, [row.num_acc for row in silver.read(ACCIDENTS).take(3)]
    )
    assert (
        apply_corrections(
            redeliveries(silver.snapshot()), withdrawn_df, odd.codebook, silver
        )
        > 3
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(colocation, "_store", raise_interrupted)
        sync_from_silver(silver.snapshot(), layer)
    *_, colocated = (sync_from_silver(silver.snapshot(), layer) for _ in range(2))
    assert layer.snapshot().version == 2
    for transform in (persons_in_context, accident_totals_by_link):
        assert collect_sorted_rows(
            colocated.per_accident(transform)
        ) == collect_sorted_rows(transform(Silver(silver.read)))


def test_update_requires_existing_colocated_copy(spark, layer):
    with pytest.raises(RebuildNeededError):
        update_colocated(make_silver(spark), layer)


@pytest.mark.parametrize("seed", range(3))
def test_compaction_bounds_load_count_and_write_amplification(seed):
    rng = random.Random(seed)
    load_sizes = []
    n_written = 0
    for _ in range(3000):
        load_sizes.append(rng.choice([0, 1, 90, 100, 110, 5000]))
        n_skipped = count_loads_to_skip(load_sizes)
        load_sizes[n_skipped:] = [sum(load_sizes[n_skipped:])]
        n_written += load_sizes[-1]
        assert len(load_sizes) <= sum(load_sizes).bit_length() + 1
    assert n_written < 12 * sum(load_sizes)
