import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from roadtoll.errors import IntegrityError, SchemaError
from roadtoll.quality import integrity, profiles, sketches
from roadtoll.quality.indicators import accident_fact_kpis, victims_by_grain
from roadtoll.queries import quality as queries
from roadtoll.queries.sql_parts import clean
from roadtoll.schemas import BRONZE, FAIT_ACCIDENTS, STORED_ACCIDENTS, Table
from tests.comparison import connect_duckdb, collect_sorted_rows
from tests.datasets import make_df, make_silver

PARENT_TABLE = Table("parents", "id int", key=("id",))
CHILD_TABLE = Table("children", "id bigint, parent int", key=("id",))


def test_counts_duplicate_keys_and_foreign_key_violations(spark):
    tables = {
        PARENT_TABLE: make_df(spark, PARENT_TABLE, [(1,), (1,), (2,)]),
        CHILD_TABLE: make_df(spark, CHILD_TABLE, [(1, 1), (2, None), (3, 9), (4, 9)]),
    }
    foreign_keys = [integrity.ForeignKey(CHILD_TABLE, ("parent",), PARENT_TABLE)]
    assert collect_sorted_rows(integrity.key_report(tables, foreign_keys)) == [
        ("children", 4, 4, 0),
        ("parents", 3, 2, 2),
    ]
    with pytest.raises(
        IntegrityError, match="^parents: 1 repeated keys, 2 links to missing rows$"
    ):
        integrity.verify_keys(tables, foreign_keys)


def test_kpis_detect_invalid_fact_rows_and_respect_alert_thresholds(spark):
    valid_totals = {
        "nb_tues_total": 1,
        "nb_blesses_hosp_total": 2,
        "nb_blesses_legers_total": 3,
        "score_gravite_total": 123,
    }
    rows = [
        {
            **valid_totals,
            "num_acc": str(n),
            "geo_id": n or None,
            "latitude": 1.0 if n < 16 else None,
        }
        for n in range(20)
    ]
    rows[1] |= {"num_acc": "2", "score_gravite_total": 122}
    assert collect_sorted_rows(
        accident_fact_kpis(make_df(spark, FAIT_ACCIDENTS, rows)),
        "kpi",
        "pct",
        "is_alert",
    ) == [
        ("accident_uniqueness", 95.0, True),
        ("geo_orphans", 5.0, True),
        ("geolocation", 80.0, False),
        ("score_coherence", 95.0, True),
    ]


def test_victims_by_grain_raises_on_count_mismatch_from_duplicate_vehicle(spark):
    victim = {"num_acc": "1", "num_veh": "A01", "categorie_usager": 1, "gravite": 2}
    silver = make_silver(
        spark, accidents=[("1",)], vehicules=2 * [("1", "A01")], usagers=[victim]
    )
    with pytest.raises(SparkRuntimeException, match="differ in number"):
        victims_by_grain(silver).collect()


def test_schema_conformance_raises_on_column_mismatch(spark):
    with pytest.raises(
        SchemaError, match="missing columns intsect; undeclared columns int"
    ):
        profiles.schema_conformance(
            BRONZE.empty(spark).withColumnRenamed("intsect", "int")
        )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_approx_distinct_counts_are_close_to_exact_counts(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    exact_counts = connect_duckdb(input_dir).sql(
        f"""SELECT name, year, count({clean("value")}), count(DISTINCT {clean("value")})
        FROM raw_accidents,
            LATERAL (VALUES ('num_acc', num_acc), ('com_code', com_code), ('adr', adr)) columns(name, value),
            LATERAL (VALUES ('all'), (coalesce(year(load_timestamp)::VARCHAR, 'unknown'))) years(year)
        GROUP BY ALL ORDER BY ALL"""
    )
    estimates = collect_sorted_rows(queries.approx_distinct_profile(spark, input_dir))
    for (*group, estimate), (*exact_group, count) in zip(
        estimates, exact_counts.fetchall(), strict=True
    ):
        assert group == exact_group
        assert abs(estimate - count) <= max(2, 0.05 * count)


def test_approx_distinct_totals_are_zero_for_empty_table(spark, empty_dir):
    estimates = collect_sorted_rows(queries.approx_distinct_profile(spark, empty_dir))
    assert estimates == [
        (column, "all", 0, 0) for column in ("adr", "com_code", "num_acc")
    ]


def test_merges_sketches_from_separate_batches(spark):
    batches = [
        make_df(spark, BRONZE, ({"num_acc": str(n)} for n in ids))
        for ids in (range(60), range(30, 90))
    ]
    first_df, second_df = map(sketches.distinct_sketches, batches)
    overall_df = (
        sketches.estimate_distinct_counts(first_df.union(second_df))
        .filter("load_year = 'all'")
        .drop("load_year")
    )
    assert collect_sorted_rows(overall_df) == [
        ("adr", 0, 0),
        ("com_code", 0, 0),
        ("num_acc", 120, 90),
    ]


def assert_within_rank_error(report: list[tuple], delays: dict) -> None:
    assert {group: (count, max_delay) for group, count, *_, max_delay in report} == {
        group: (len(group_delays), max(group_delays))
        for group, group_delays in delays.items()
    }
    for group, count, *quantiles, _ in report:
        for probability, quantile in zip((0.5, 0.75, 0.95), quantiles, strict=True):
            assert quantile in delays[group]
            assert (
                sum(delay < quantile for delay in delays[group]) / count
                <= probability + 0.01
            )
            assert (
                sum(delay <= quantile for delay in delays[group]) / count
                >= probability - 0.01
            )


def test_delay_quantiles_are_within_rank_error_for_large_and_small_groups(spark):
    rng = random.Random(2)
    accident_date = date(2016, 1, 1)
    delays = {
        "large": [int(rng.expovariate(0.01)) - 5 for _ in range(20_000)],
        None: [3],
        "pair": [-2, 7],
    }
    accidents = [
        {
            "departement_code": group,
            "date_accident": accident_date,
            "date_chargement": datetime(2016, 1, 1, 23) + timedelta(delay),
        }
        for group, group_delays in delays.items()
        for delay in group_delays
    ]
    accidents.append(
        {"departement_code": "never loaded", "date_accident": accident_date}
    )
    report_df = sketches.load_delay_quantiles(
        make_df(spark, STORED_ACCIDENTS, accidents).repartition(7)
    )
    assert_within_rank_error(collect_sorted_rows(report_df), delays)


def test_delay_quantiles_are_within_rank_error_for_sample_tables(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    delays = connect_duckdb(input_dir).sql(
        """SELECT departement_code, list(date_chargement::DATE - date_accident)
        FROM stored_accidents WHERE date_chargement IS NOT NULL GROUP BY ALL"""
    )
    assert_within_rank_error(
        collect_sorted_rows(queries.approx_load_delay_quantiles(spark, input_dir)),
        dict(delays.fetchall()),
    )
