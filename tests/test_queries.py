"""Compare each query with its reference SQL on sample, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from roadtoll.queries import catalogue
from tests.comparison import assert_matches_sql

QUERIES = catalogue()

# The reference SQL does not specify these columns' values. Each layer's tests check their properties.
COLUMNS_NOT_IN_SQL = {
    "bronze_ingest_export": ("load_timestamp", "source_file"),
    "silver_accidents": ("date_chargement",),
    "silver_usagers": ("id_usager",),
    "dim_date_observed": ("nom_jour_ferie",),
    "dim_date_calendar_upsert": ("nom_jour_ferie",),
    "dim_geographie": ("geo_id",),
    "dim_conditions_observed": ("condition_id",),
    "dim_conditions_grid": ("condition_id",),
    "dim_route_observed": ("route_id",),
    "dim_route_from_lieux": ("route_id",),
    "dim_vehicule_observed": ("vehicule_id",),
    "fait_accidents": ("accident_id", "geo_id", "condition_id", "route_id"),
    "fait_vehicules": ("vehicule_id", "accident_fk", "vehicule_type_id"),
    "fait_usagers": ("vehicule_fk", "accident_fk"),
    "marts_refresh": ("duree_secondes",),
    "medallion_corrections": ("accident_id_before", "accident_id"),
}

# Other test modules validate these against plain Python implementations, exact values or held-out data.
QUERIES_WITHOUT_SQL = {
    "bronze_ingest_csv",
    "bronze_ingest_api",
    "api_records",
    "api_field_discovery",
    "unreadable_deliveries",
    "medallion_nightly_load",
    "usual_holiday_effect",
    "approx_distinct_profile",
    "approx_load_delay_quantiles",
    "gold_rule_violations",
    "commune_risk_segments",
    "injury_severity_model",
    "monthly_accident_forecast",
}


def assert_query_matches_its_statement(spark, name: str, folder: str) -> None:
    query = QUERIES[name]
    reference_sql = getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper()
    )
    assert_matches_sql(
        query(spark, folder), reference_sql, folder, COLUMNS_NOT_IN_SQL.get(name, ())
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since query planning dominates Spark's runtime on small tables."""
    compare = partial(assert_query_matches_its_statement, spark)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
