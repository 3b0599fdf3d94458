"""Check that incrementally maintained marts match a full rebuild."""

from datetime import date

import pytest

from roadtoll.plans import marts as mart_jobs
from roadtoll.plans import upkeep
from roadtoll.schemas import MARTS, VEHICLE_MART, WEEKLY_MART, ZONE_MART
from roadtoll.sources.inputs import Silver
from roadtoll.sources.layer import Transaction
from roadtoll.tables import tallies
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.datasets import make_df, make_silver, unreadable


def build_silver_accidents(spark, *accident_specs: tuple[str, date, int]) -> Silver:
    """Build silver tables from (accident ID, date, manoeuvre) tuples.

    All accidents are in the same commune. Each has one fatality and two cars making the given manoeuvre.
    """
    return make_silver(
        spark,
        accidents=[
            {"num_acc": acc_id, "date_accident": day, "com_code": "01001"}
            for acc_id, day, _ in accident_specs
        ],
        vehicules=[
            {
                "num_acc": acc_id,
                "num_veh": vehicle_id,
                "categorie_vehicule": 7,
                "manoeuvre": manoeuvre,
            }
            for acc_id, _, manoeuvre in accident_specs
            for vehicle_id in "AB"
        ],
        usagers=[
            {"num_acc": acc_id, "num_veh": "A", "gravite": 2}
            for acc_id, *_ in accident_specs
        ],
    )


def test_thresholds_apply_across_loads_and_retries_are_idempotent(
    spark, odd, layer, tmp_path, monkeypatch
):
    def fail_publish(_):
        raise InterruptedError

    first_load = [("1", date(2016, 3, 1), 9), ("2", date(2016, 3, 2), 9)]
    second_load = [("3", date(2016, 3, 3), 4), ("4", date(2012, 1, 5), 4)]
    first_snapshot = upkeep.apply_load(
        build_silver_accidents(spark, *first_load), "first", odd, layer
    )
    assert (
        first_snapshot.read(ZONE_MART).isEmpty()
        and first_snapshot.read(VEHICLE_MART).isEmpty()
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "publish", fail_publish)
        upkeep.apply_load(
            build_silver_accidents(spark, *second_load), "second", odd, layer
        )
    with unreadable(
        tmp_path.glob(f"layer/{tallies.BY_COMMUNE_AND_DAY.name}/*/*.parquet")
    ):
        assert [
            upkeep.apply_load(
                build_silver_accidents(spark, *second_load), "second", odd, layer
            ).version
            for _ in range(2)
        ] == [2, 2]

    zone_rows = collect_sorted_rows(
        layer.read(ZONE_MART),
        "nb_accidents_total",
        "nb_annees_observees",
        "premiere_date",
    )
    assert zone_rows == [(4, 2, date(2012, 1, 5))]
    assert collect_sorted_rows(
        layer.read(VEHICLE_MART),
        "nb_accidents_impliques",
        "manoeuvre_la_plus_frequente",
    ) == [(4, 4)]
    assert collect_sorted_rows(
        layer.read(WEEKLY_MART), "nb_accidents", "ecart_type_gravite"
    ) == [(1, None), (3, 0.0)]
    for mart, rebuild in mart_jobs.mart_builders_from_silver(
        build_silver_accidents(spark, *first_load, *second_load), odd
    ).items():
        assert_same_rows(
            collect_sorted_rows(layer.read(mart)), collect_sorted_rows(rebuild())
        )
    assert set(layer.snapshot().notes["nb_rows"]) == {mart.name for mart in MARTS}


def test_stddev_is_numerically_stable_for_billions_of_large_similar_scores(
    spark, odd, layer
):
    counts = [
        {
            "date_accident": date(2016, 3, 1),
            tallies.SCORE_COLUMN: 10**7 + n,
            "nb_accidents": 10**9,
        }
        for n in (0, 2)
    ]
    with layer.update() as transaction:
        transaction.replace(tallies.BY_DAY, make_df(spark, tallies.BY_DAY, counts))
    weekly_df = tallies.build_marts_from_aggregates(transaction, odd)[WEEKLY_MART]
    assert collect_sorted_rows(weekly_df, "gravite_moyenne", "ecart_type_gravite") == [
        (10**7 + 1, pytest.approx(1, abs=1e-9))
    ]
