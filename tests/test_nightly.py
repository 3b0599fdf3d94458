"""Compare the nightly incremental load with a full rebuild, using synthetic CSV lines."""

import random

import pytest

from roadtoll import schemas
from roadtoll.errors import RebuildNeededError
from roadtoll.plans import medallion
from roadtoll.plans.medallion import (
    Warehouse,
    accident_lineage,
    run_medallion,
    run_nightly,
)
from roadtoll.quality.indicators import QUALITY_KPIS
from roadtoll.queries import marts as queries
from roadtoll.queries import silver_sql
from roadtoll.schemas import BRONZE, CSV_LINES, EXPORT
from roadtoll.sources import deliveries
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.datasets import (
    generate_bronze_rows,
    make_df,
    generate_edge_case_tables,
    unreadable,
    write_inputs,
)

NONDETERMINISTIC_COLUMNS = [
    "id_usager",
    "date_chargement",
    "accident_id",
    "accident_fk",
    "vehicule_id",
    "vehicule_fk",
]
NONDETERMINISTIC_COLUMNS += ["usager_id", "route_id"]


def make_csv_delivery(spark, rows: list[dict]) -> deliveries.IngestBatch:
    records = [
        EXPORT.columns,
        *(map((row | {"int": row["intsect"]}).get, EXPORT.columns) for row in rows),
    ]
    lines = (
        ";".join("" if value is None else f'"{value}"' for value in record)
        for record in records
    )
    return deliveries.csv_lines(
        make_df(
            spark, CSV_LINES, (("night.csv", *line) for line in enumerate(lines, 1))
        )
    )


def snapshot_warehouse(warehouse: Warehouse) -> dict[str, list[tuple]]:
    tables_by_layer = {
        warehouse.silver: (*schemas.SILVER_TABLES, schemas.QUARANTINE),
        warehouse.gold: (
            *schemas.DIMENSIONS,
            *schemas.FACTS,
            schemas.REJECTED_VEHICULES,
            schemas.REJECTED_USAGERS,
        ),
        warehouse.marts: (*schemas.MARTS, QUALITY_KPIS),
    }
    dfs = {
        table.name: layer.read(table)
        for layer, tables in tables_by_layer.items()
        for table in tables
    }
    dfs["fait_accidents"] = dfs["fait_accidents"].join(
        dfs["dim_route"], "route_id", "left"
    )
    return {
        name: collect_sorted_rows(df.drop(*NONDETERMINISTIC_COLUMNS))
        for name, df in dfs.items()
    }


def test_nightly_load_matches_rebuild_skips_existing_facts_preserves_keys_and_resumes(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_, **__):
        raise InterruptedError

    base_dir = write_inputs(tmp_path / "home", generate_edge_case_tables())
    warehouse = run_medallion(spark, base_dir, base_dir)
    initial_rows = {
        table: set(collect_sorted_rows(warehouse.gold.read(table)))
        for table in (schemas.DIM_ROUTE, *schemas.FACTS)
    }
    batch = make_csv_delivery(spark, generate_bronze_rows(random.Random(5), 600))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(medallion, "extend_gold", interrupt)
        run_nightly(batch, "monday", base_dir, base_dir)
    with unreadable(tmp_path.glob("home/gold/fait_*/**/*.parquet")):
        runs = (run_nightly(batch, "monday", base_dir, base_dir) for _ in range(2))
        versions = [[layer.snapshot().version for layer in layers] for layers in runs]
    assert versions[0] == versions[1]

    assert all(
        rows < set(collect_sorted_rows(warehouse.gold.read(table)))
        for table, rows in initial_rows.items()
    )
    nightly = snapshot_warehouse(warehouse)
    rebuilt = snapshot_warehouse(
        run_medallion(spark, base_dir, str(tmp_path / "rebuilt"))
    )
    for name, rows in rebuilt.items():
        assert_same_rows(nightly[name], rows)
    load_numbers = [
        load_no
        for _, load_no in collect_sorted_rows(
            accident_lineage(warehouse), "accident_id", "load_no"
        )
    ]
    assert load_numbers == sorted(load_numbers) and load_numbers.count(0) == len(
        initial_rows[schemas.FAIT_ACCIDENTS]
    ) < len(load_numbers)

    with warehouse.bronze.update() as txn:
        txn.replace(BRONZE, txn.read(BRONZE))
    with pytest.raises(RebuildNeededError, match="raw_accidents"):
        run_nightly(batch, "monday", base_dir, base_dir)


def test_nightly_load_query_matches_sql_over_all_ingested_rows(
    spark, data_root, tmp_path, monkeypatch
):
    input_dir = data_root / "sf0.001"
    monkeypatch.setattr(
        queries, "new_workspace", lambda *_: str(tmp_path / "warehouse")
    )
    lineage_df = queries.medallion_nightly_load(spark, str(input_dir))

    bronze_df = medallion.Layer(spark, str(tmp_path / "warehouse" / "bronze")).read(
        schemas.LANDED
    )
    bronze_df.write.parquet(str(tmp_path / "raw_accidents.parquet"))
    (tmp_path / "code_labels.parquet").symlink_to(input_dir / "code_labels.parquet")
    expected_sql = f"""
        WITH v AS (FROM ({silver_sql.SILVER_VEHICULES}) WHERE num_veh IS NOT NULL), u AS ({silver_sql.SILVER_USAGERS})
        SELECT a.num_acc, CASE WHEN source_file IS NULL THEN 0 WHEN source_file LIKE 'page %' THEN 2 ELSE 1 END load_no,
            source_row_id, strftime(date_accident, '%Y%m%d')::INT AS date_id,
            (SELECT count(*) FROM v WHERE v.num_acc = a.num_acc) AS nb_vehicules, persons.* EXCLUDE (num_acc),
            count(*) OVER (PARTITION BY year(date_accident), week(date_accident)) AS nb_accidents_semaine
        FROM ({silver_sql.SILVER_ACCIDENTS}) a JOIN raw_accidents ON row_id = source_row_id
        JOIN (
            SELECT num_acc, count(*) AS nb_usagers_total, count(*) FILTER (gravite = 2) AS nb_tues_total,
                sum(CASE gravite WHEN 2 THEN 100 WHEN 3 THEN 10 WHEN 4 THEN 1 ELSE 0 END)::BIGINT score_gravite_total,
                count(v.num_veh) FILTER (gravite BETWEEN 1 AND 4 AND categorie_usager BETWEEN 1 AND 4) nb_usagers_lies
            FROM u LEFT JOIN v USING (num_acc, num_veh) GROUP BY 1
        ) persons ON persons.num_acc = a.num_acc"""
    assert_matches_sql(lineage_df, expected_sql, tmp_path, unstated=("accident_id",))
