from datetime import date
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from roadtoll import schemas
from roadtoll.errors import IntegrityError
from roadtoll.plans import dimensions as dimension_jobs
from roadtoll.plans import marts
from roadtoll.plans.gold import (
    build_gold,
    backfill_commune_groupings,
    reload_year_partitions,
)
from roadtoll.plans.reports import audit_foreign_keys, publish_headlines
from roadtoll.quality.links import BROKEN_LINKS
from roadtoll.quality.rules import GOLD_RULES
from roadtoll.queries import gold as queries
from roadtoll.queries import marts_sql
from roadtoll.queries.quality import gold_rule_violations
from roadtoll.schemas import BRONZE, FAIT_ACCIDENTS, FAIT_USAGERS, FAIT_VEHICULES
from roadtoll.sources.layer import Layer, Snapshot
from roadtoll.tables import dimensions, facts
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.datasets import make_df, make_silver


@pytest.fixture(scope="module")
def gold(spark, odd, tmp_path_factory) -> Snapshot:
    layer = Layer(spark, str(tmp_path_factory.mktemp("gold")))
    build_gold(odd.silver, odd, layer)
    return layer.snapshot()


def has_sequential_ids(df: DataFrame) -> bool:
    ids = [row_id for (row_id,) in collect_sorted_rows(df, df.columns[0])]
    return ids == list(range(1, max(len(ids), 1) + 1))


@pytest.mark.parametrize(
    "table",
    [*schemas.DIMENSIONS[1:], FAIT_ACCIDENTS, FAIT_VEHICULES],
    ids=lambda t: t.name,
)
def test_ids_have_no_gaps(gold, table):
    assert has_sequential_ids(gold.read(table))


def test_dimension_keys_resolve_to_source_accident_codes(gold, odd_dir):
    joined_df = gold.read(FAIT_ACCIDENTS)
    for dimension in schemas.DIMENSIONS[:-1]:
        joined_df = joined_df.join(gold.read(dimension), list(dimension.key), "left")
    expected_sql = """
        SELECT num_acc, date_accident AS date_complete, c.com_code,
            IF(is_standard, luminosite, NULL) AS luminosite_code,
            IF(is_standard, conditions_atmospheriques, NULL) AS atm_code,
            categorie_route AS categorie_route_code, profil_route AS profil_route_code,
            trace_plan AS trace_plan_code, etat_surface AS etat_surface_code
        FROM (
            SELECT *, luminosite BETWEEN 1 AND 5 AND conditions_atmospheriques BETWEEN 1 AND 9 AS is_standard
            FROM stored_accidents
        ) a
        LEFT JOIN communes c ON c.com_code = a.com_code
        LEFT JOIN (FROM stored_lieux WHERE categorie_route IS NOT NULL) USING (num_acc)"""
    codes_df = joined_df.select(
        "num_acc",
        "date_complete",
        "com_code",
        *dimensions.CONDITION_CODES,
        *dimensions.ROAD_CODES,
    )
    assert_matches_sql(codes_df, expected_sql, odd_dir)


def test_foreign_keys_reference_correct_parent_rows(gold):
    accidents, vehicles, persons = map(gold.read, schemas.FACTS)
    vehicle_types = set(
        collect_sorted_rows(
            gold.read(schemas.DIM_VEHICULE), "vehicule_id", "categorie_code"
        )
    )
    assert set(
        collect_sorted_rows(vehicles, "vehicule_type_id", "categorie_code")
    ) <= vehicle_types | {(None, None)}
    assert set(collect_sorted_rows(vehicles, "accident_fk", "num_acc")) <= set(
        collect_sorted_rows(accidents, "accident_id", "num_acc")
    )
    assert set(
        collect_sorted_rows(persons, "vehicule_fk", "accident_fk", *facts.VEHICLE_KEY)
    ) <= set(
        collect_sorted_rows(vehicles, "vehicule_id", "accident_fk", *facts.VEHICLE_KEY)
    )


@pytest.mark.parametrize("table", schemas.FACTS, ids=lambda table: table.name)
def test_standalone_fact_query_matches_stored_keys(spark, odd_dir, gold, table):
    keys = [
        column for column in table.columns if column.endswith(("_id", "_fk", "num_acc"))
    ]
    assert collect_sorted_rows(
        getattr(queries, table.name)(spark, odd_dir), *keys
    ) == collect_sorted_rows(gold.read(table), *keys)


@pytest.mark.parametrize(
    ("mart", "statement"),
    [
        pytest.param(schemas.WEEKLY_MART, marts_sql.MART_WEEKLY_STATS, id="weeks"),
        pytest.param(schemas.ZONE_MART, marts_sql.MART_RISK_ZONES, id="zones"),
        pytest.param(
            schemas.CONDITION_MART, marts_sql.MART_CONDITION_RISK, id="conditions"
        ),
        pytest.param(schemas.VEHICLE_MART, marts_sql.MART_VEHICLE_RISK, id="vehicles"),
    ],
)
def test_marts_from_gold_match_marts_from_silver(gold, odd_dir, mart, statement):
    assert_matches_sql(marts.mart_builders_from_gold(gold)[mart](), statement, odd_dir)


def test_rule_violations_match_per_rule_duckdb_counts(spark, odd_dir, gold):
    expected = []
    for table, rules in GOLD_RULES.items():
        files = [
            f"{folder.removeprefix('file:')}/*.parquet"
            for folder in gold.locations(table)
        ]
        relation = duckdb.read_parquet(files)
        for column, condition, relaxed_condition in rules:
            filters = (
                "true",
                f"{column} IS NULL",
                f"NOT ({condition})",
                f"NOT ({relaxed_condition or condition})",
            )
            expected.append(
                (
                    table.name,
                    column,
                    *(
                        len(relation.filter(predicate).fetchall())
                        for predicate in filters
                    ),
                )
            )
    assert any(violations for *_, violations in expected)
    assert collect_sorted_rows(gold_rule_violations(spark, odd_dir)) == sorted(expected)


def test_vehicle_is_rejected_with_first_matching_reason(spark):
    silver = make_silver(
        spark, accidents=[("1",)], vehicules=[("1", "A01"), ("1", None), ("2", None)]
    )
    assert collect_sorted_rows(
        facts.rejected_vehicles(silver), "num_acc", "reason"
    ) == [("1", "no_num_veh"), ("2", "no_accident")]


def test_gold_with_dangling_foreign_key_is_not_published(
    spark, odd, layer, monkeypatch
):
    monkeypatch.setattr(
        dimensions, "accident_days", lambda _: dimensions.generate_calendar_dates(spark)
    )
    with pytest.raises(
        IntegrityError, match="dim_date: 0 repeated keys, 1 links to missing rows"
    ):
        build_gold(make_silver(spark, accidents=[("1", date(1999, 1, 1))]), odd, layer)
    assert layer.snapshot().version == 0


def test_year_reload_preserves_ids_and_other_partitions(spark, odd, layer):
    years = {"kept": 2016, "gone": 2016, "earlier": 2015, "far later": 2031}
    initial_rows = [(num_acc, date(year, 1, 1)) for num_acc, year in years.items()]
    silver = make_silver(spark, accidents=initial_rows)
    accident_dims = facts.AccidentDimensions.derived(silver, odd.communes)
    with layer.update() as update:
        update.replace(
            FAIT_ACCIDENTS,
            facts.fait_accidents(
                facts.assign_accident_ids(silver), silver, accident_dims
            ),
        )
    original_df = layer.read(FAIT_ACCIDENTS)
    ids = dict(collect_sorted_rows(original_df, "num_acc", "accident_id"))
    files_before = original_df.inputFiles()

    corrected_silver = make_silver(
        spark,
        accidents=[
            ("added", date(2016, 3, 1)),
            initial_rows[0],
            ("other year", date(2015, 2, 1)),
        ],
    )
    assert reload_year_partitions(corrected_silver, accident_dims, [2016], layer) == 2

    reloaded_df = layer.read(FAIT_ACCIDENTS)
    del ids["gone"]
    assert dict(collect_sorted_rows(reloaded_df, "num_acc", "accident_id")) == ids | {
        "added": 5
    }
    unchanged_partitions = {
        Path(file).parent.name
        for file in set(files_before) & set(reloaded_df.inputFiles())
    }
    assert unchanged_partitions == {"partition_name=2015", "partition_name=default"}


def test_reload_rejects_duplicate_accidents_and_dangling_foreign_keys(
    spark, odd, layer
):
    referenced_row = ("crashed", date(2016, 6, 1))
    other_row = ("other", date(2014, 1, 1))
    silver = make_silver(
        spark,
        accidents=[("moved", date(2015, 12, 31)), referenced_row, other_row],
        vehicules=[("crashed", "A01")],
    )
    build_gold(silver, odd, layer)
    accident_dims = facts.AccidentDimensions.stored(layer.snapshot())
    original_df = layer.read(FAIT_ACCIDENTS)
    corrected_silver = make_silver(
        spark, accidents=[("moved", date(2016, 1, 1)), referenced_row, other_row]
    )

    with pytest.raises(IntegrityError, match="1 repeated keys"):
        reload_year_partitions(corrected_silver, accident_dims, [2016], layer)
    with pytest.raises(IntegrityError, match="1 links to missing rows"):
        reload_year_partitions(
            make_silver(spark, accidents=[other_row]), accident_dims, [2016], layer
        )
    assert layer.snapshot().version == 1

    assert (
        reload_year_partitions(corrected_silver, accident_dims, [2015, 2016], layer)
        == 2
    )
    reloaded_df = layer.read(FAIT_ACCIDENTS)
    assert collect_sorted_rows(
        reloaded_df, "num_acc", "accident_id"
    ) == collect_sorted_rows(original_df, "num_acc", "accident_id")
    assert [
        Path(file).parent.name
        for file in {*original_df.inputFiles()} & {*reloaded_df.inputFiles()}
    ] == ["partition_name=2014"]


def test_audit_stores_and_reports_each_invalid_foreign_key(spark, layer, tmp_path):
    vehicles = [(1, 1, "a"), (2, 2, "b"), (3, 1, "b")]
    persons = [(10, 1, 1, "a"), (11, 2, 1, "a"), (12, 1, 9, "a"), (13, None, 2, "b")]
    with layer.update() as update:
        rows_by_table = {
            FAIT_ACCIDENTS: [(1, "a"), (2, "b")],
            FAIT_VEHICULES: vehicles,
            FAIT_USAGERS: persons,
        }
        update.replace_all(
            {fact: make_df(spark, fact, rows) for fact, rows in rows_by_table.items()}
        )
    target = Layer(spark, str(tmp_path / "audit"))
    with pytest.raises(
        IntegrityError,
        match="fait_usagers.vehicule_fk: 1 disagreeing; fait_vehicules.accident_fk",
    ):
        audit_foreign_keys(layer.snapshot(), target)
    assert collect_sorted_rows(
        target.read(BROKEN_LINKS), "row_key", "link", "problem"
    ) == [
        (3, "fait_vehicules.accident_fk", "disagreeing"),
        (11, "fait_usagers.vehicule_fk", "disagreeing"),
        (12, "fait_usagers.accident_fk", "dangling"),
        (13, "fait_usagers.vehicule_fk", "dangling"),
    ]


def test_headline_report_logs_duration_of_each_analysis(gold, codebook, layer):
    publish_headlines(gold, codebook, layer)
    run_log = layer.snapshot().run_log
    assert len(run_log) == 3 and all(
        entry["seconds"] > 0 and entry["nb_rows"] for entry in run_log.values()
    )


def test_commune_grouping_backfill_preserves_geo_ids(gold, odd, layer):
    geography_df = gold.read(schemas.DIM_GEOGRAPHIE)
    with layer.update() as update:
        update.replace(schemas.DIM_GEOGRAPHIE, geography_df)
    backfill_commune_groupings(odd.bronze, layer)
    backfilled_df = layer.read(schemas.DIM_GEOGRAPHIE)
    assert collect_sorted_rows(
        backfilled_df, "geo_id", "com_code"
    ) == collect_sorted_rows(geography_df, "geo_id", "com_code")
    assert not backfilled_df.dropna(subset="epci_code").isEmpty()


def test_date_range_read_prunes_year_partitions(spark, layer, tmp_path):
    partition_by_date_id = {
        20151231: "2015",
        20201230: "2020",
        20201231: "2020",
        20210101: "default",
        20210102: "default",
    }
    with layer.update() as update:
        rows = (
            {"date_id": date_id, "partition_name": partition}
            for date_id, partition in partition_by_date_id.items()
        )
        update.replace(FAIT_ACCIDENTS, make_df(spark, FAIT_ACCIDENTS, rows))
    (file_2015,) = tmp_path.rglob("partition_name=2015/*.parquet")
    # Corrupt this partition so the read fails unless it is pruned.
    file_2015.write_text("not Parquet")
    in_range_df = facts.read_accidents_between(
        layer.read(FAIT_ACCIDENTS), date(2020, 12, 31), date(2021, 1, 1)
    )
    assert collect_sorted_rows(in_range_df, "date_id") == [(20201231,), (20210101,)]


def test_dimension_reload_overwrites_rows_and_restarts_ids_at_one(spark, odd, layer):
    dimension_jobs.reload_observed_dimensions(odd.bronze, odd, layer)
    assert all(
        has_sequential_ids(layer.read(table)) for table in schemas.DIMENSIONS[1:]
    )

    label_fields = dict.fromkeys(
        ("lum", "atm", "catr", "catv", "com_code", "dep_code"), "Alpha"
    )
    single_row_df = make_df(
        spark,
        BRONZE,
        [{"row_id": 1, "an": "2019", "mois": "7", "jour": "14", **label_fields}],
    )
    dimension_jobs.reload_observed_dimensions(single_row_df, odd, layer)
    assert [
        collect_sorted_rows(layer.read(table), *table.key)
        for table in schemas.DIMENSIONS
    ] == [[(20190714,)]] + 4 * [[(1,)]]


def test_insert_missing_dates_is_idempotent(spark, layer):
    dimension_jobs.load_calendar(layer)
    dates_df = make_df(
        spark,
        "date_complete date",
        [(date(2016, 1, 1),), (date(2030, 1, 1),), (date(2030, 1, 1),)],
    )
    assert [
        dimension_jobs.insert_missing_dates(dates_df, "observed", layer)
        for _ in range(2)
    ] == [1, 0]
    stored_df = layer.read(dimension_jobs.INCREMENTAL_DIM_DATE)
    assert collect_sorted_rows(stored_df.groupBy("origin").count()) == [
        ("calendar", 7670),
        ("observed", 1),
    ]
    assert stored_df.filter("est_jour_ferie != (nom_jour_ferie IS NOT NULL)").isEmpty()


def test_renamed_commune_keeps_original_row_and_surrogate_key(spark, layer):
    def load_communes(load_no: int, *records: tuple) -> int:
        rows = (
            {"row_id": row_id, "com_code": code, "dep_code": "1", "com_name": name}
            for row_id, code, name in records
        )
        return dimension_jobs.insert_missing_communes(
            make_df(spark, BRONZE, rows), load_no, layer
        )

    second_batch = [(3, "b", "Renamed"), (4, "a", "New")]
    assert [
        load_communes(1, (9, "b", "First")),
        load_communes(2, *second_batch),
        load_communes(2, *second_batch),
    ] == [1, 1, 0]
    stored_df = layer.read(dimension_jobs.INCREMENTAL_DIM_GEOGRAPHIE)
    assert collect_sorted_rows(stored_df, "geo_id", "com_name", "load_no") == [
        (1, "First", 1),
        (2, "New", 2),
    ]
