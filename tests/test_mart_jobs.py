from datetime import date

import pytest

from roadtoll import schemas
from roadtoll.errors import RefreshError
from roadtoll.plans import marts as jobs
from roadtoll.plans import medallion
from roadtoll.quality.indicators import QUALITY_KPIS
from roadtoll.queries.marts_sql import MEDALLION_END_TO_END
from roadtoll.schemas import WEEKLY_MART, Table
from roadtoll.sources.layer import Layer
from roadtoll.tables import facts, marts
from roadtoll.tables.dimensions import build_category_lookup
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.datasets import make_df, make_silver

FIRST, SECOND, THIRD = (
    Table(name, "key int", key=("key",)) for name in ("first", "second", "third")
)


def test_refresh_stops_at_first_failure_and_leaves_failed_mart_unchanged(spark, layer):
    def make_builder(*keys: int):
        return lambda: make_df(spark, "key int", zip(keys))

    jobs.refresh_marts(dict.fromkeys((FIRST, SECOND, THIRD), make_builder(1)), layer)
    succeeded, failed = jobs.refresh_marts(
        {FIRST: make_builder(2, 3), SECOND: make_builder(2, 2), THIRD: make_builder(2)},
        layer,
    )

    assert succeeded[:4] == ("first", 1, "OK", 2) and succeeded.duree_secondes >= 0
    assert failed == (
        "second",
        2,
        "ERREUR: second: 1 repeated keys, 0 links to missing rows",
        None,
        None,
    )
    assert [
        collect_sorted_rows(layer.read(mart)) for mart in (FIRST, SECOND, THIRD)
    ] == [[(2,), (3,)], [(1,)], [(1,)]]
    with pytest.raises(RefreshError, match="second"):
        jobs.raise_on_failure([succeeded, failed])


def test_late_arriving_accidents_upsert_only_affected_weeks_idempotently(spark, layer):
    with layer.update() as txn:
        existing_rows = [
            {"annee": 2016, "semaine_annee": week, "nb_accidents": 1, "nb_tues": 99}
            for week in (1, 53)
        ]
        txn.replace(WEEKLY_MART, make_df(spark, WEEKLY_MART, existing_rows))
    accident_dates = {
        "old": date(2016, 1, 1),
        "old too": date(2016, 1, 4),
        "late": date(2016, 1, 2),
        "new": date(2021, 6, 7),
    }
    silver = make_silver(spark, accidents=accident_dates.items())
    for _ in range(2):
        refreshed_df = jobs.refresh_weekly_mart(
            silver, silver.accidents.filter("num_acc IN ('late', 'new')"), layer
        )
        columns = (
            "semaine_annee",
            "nb_accidents_before",
            "nb_accidents",
            "nb_tues",
            "refresh_action",
        )
        assert collect_sorted_rows(refreshed_df, *columns) == [
            (1, 1, 1, 99, "unchanged"),
            (23, 0, 1, 0, "inserted"),
            (53, 1, 2, 0, "updated"),
        ]


def test_composite_score_requires_ten_accidents_and_a_victim(spark, codebook):
    lighting_by_accident = {
        **dict.fromkeys(range(10), 1),
        **dict.fromkeys(range(10, 19), 2),
        **dict.fromkeys(range(20, 30), 3),
    }
    injuries_by_accident = {
        0: [2, 3, 3, 3, 3, 3, 3],
        1: [3],
        2: [3],
        3: [3],
        4: [3, 4],
        10: [2],
    }
    silver = make_silver(
        spark,
        accidents=[
            {
                "num_acc": str(n),
                "date_accident": date(2016, 1, 1),
                "luminosite": lighting,
                "conditions_atmospheriques": 1,
            }
            for n, lighting in lighting_by_accident.items()
        ],
        lieux=[(str(n), 1) for n in lighting_by_accident],
        usagers=[
            {"num_acc": str(n), "gravite": injury}
            for n, injuries in injuries_by_accident.items()
            for injury in injuries
        ],
    )
    mart_df = marts.compute_condition_risk(
        facts.compute_accident_measures(silver), silver.lieux, codebook
    )
    expected_score = 0.005 * 20.1 + 0.3 * 5 / 10 + 0.2 * 1 / 12
    assert collect_sorted_rows(
        mart_df, "luminosite_code", "score_risque_composite"
    ) == [(1, pytest.approx(expected_score)), (3, None)]


def test_most_frequent_manoeuvre_ignores_nulls_and_breaks_ties_by_lowest_code(
    spark, odd
):
    manoeuvres_by_category = {
        7: [3, 3, 1, 1, None, None, None],
        1: 5 * [None],
        3: 4 * [2],
    }
    vehicle_rows = [
        {
            "num_acc": "1",
            "num_veh": f"{category}-{position}",
            "categorie_vehicule": category,
            "manoeuvre": manoeuvre,
        }
        for category, manoeuvres in manoeuvres_by_category.items()
        for position, manoeuvre in enumerate(manoeuvres)
    ]
    silver = make_silver(spark, vehicules=vehicle_rows)
    vehicles_df = facts.compute_vehicle_measures(silver.vehicules, silver.usagers)
    mart_df = marts.compute_vehicle_risk(
        vehicles_df, build_category_lookup(odd.vehicle_categories)
    )
    categories = collect_sorted_rows(
        mart_df,
        "categorie_code",
        "nb_accidents_impliques",
        "manoeuvre_la_plus_frequente",
    )
    assert categories == [(1, 1, None), (7, 1, 1)]


def test_interrupted_run_resumes_without_rebuilding_completed_layers(
    spark, odd_dir, tmp_path, monkeypatch
):
    def get_layer_versions() -> list[int]:
        return [
            Layer(spark, f"{tmp_path}/{name}").snapshot().version
            for name in ("silver", "gold", "marts")
        ]

    def interrupt(*_, **__):
        raise InterruptedError

    for module, step, expected_versions in [
        (medallion, "build_gold", [1, 0, 0]),
        (marts, "risk_zones", [1, 1, 1]),
    ]:
        with monkeypatch.context() as patch, pytest.raises(
            (InterruptedError, RefreshError)
        ):
            patch.setattr(module, step, interrupt)
            medallion.run_medallion(spark, odd_dir, str(tmp_path))
        assert get_layer_versions() == expected_versions

    for _ in range(2):
        warehouse = medallion.run_medallion(spark, odd_dir, str(tmp_path))
        assert get_layer_versions() == [1, 1, 6]

    assert_matches_sql(warehouse.marts.read(WEEKLY_MART), MEDALLION_END_TO_END, odd_dir)
    alerts = dict(
        collect_sorted_rows(warehouse.marts.read(QUALITY_KPIS), "kpi", "is_alert")
    )
    assert alerts == {
        "accident_uniqueness": False,
        "geo_orphans": True,
        "geolocation": True,
        "score_coherence": False,
    }
    person_ids_df = (
        warehouse.silver.read(schemas.USAGERS).select("id_usager").dropna().distinct()
    )
    assert (
        person_ids_df.count()
        == warehouse.silver.snapshot().run_log["usagers"]["nb_rows"]
    )
