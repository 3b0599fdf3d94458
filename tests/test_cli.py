import json

from roadtoll import schemas
from roadtoll.cli import main
from roadtoll.queries import catalogue
from roadtoll.sources.layer import Layer
from tests.comparison import collect_sorted_rows
from tests.datasets import generate_edge_case_tables, write_file, write_inputs


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalogue()
    )


def test_end_to_end_from_ingestion_to_analysis(spark, tmp_path):
    """Run the CLI pipeline end to end on synthetic records."""
    warehouse_dir = tmp_path / "warehouse"
    tables = generate_edge_case_tables()
    for lookup in (schemas.CODE_LABELS, schemas.COMMUNES, schemas.VEHICLE_CATEGORIES):
        write_file(warehouse_dir / f"{lookup.name}.parquet", lookup, tables[lookup])

    def run_cli(*args) -> None:
        main([*map(str, args), "--source", str(warehouse_dir)])

    record = {
        "num_acc": "1",
        "date": "2016-01-04",
        "hrmn": "08:15",
        "an_nais": "1990,1991",
        "grav": "2,3",
    }
    lines = [
        schemas.EXPORT.columns,
        [record.get(column, "") for column in schemas.EXPORT.columns],
    ]
    (tmp_path / "monday.csv").write_text("\n".join(map(";".join, lines)))
    run_cli("land", "csv", tmp_path / "monday.csv")
    run_cli("run")
    run_cli("nightly", "csv", tmp_path / "monday.csv")
    run_cli("report")
    run_cli(
        "fetch",
        "--period",
        "2016-01-01",
        "2016-01-31",
        "--number",
        "1",
        "9",
        "--output",
        tmp_path / "fetched",
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "fetched")), "num_acc", "score_gravite_total"
    ) == [("1", 110)]

    body = json.dumps(
        {
            "records": [
                {"fields": record},
                {"fields": record | {"num_acc": "2", "hrmn": "2300"}},
            ]
        }
    )
    write_file(
        tmp_path / "tuesday.parquet",
        schemas.API_PAGES,
        [{"page_id": 1, "http_status": 200, "body": body}],
    )
    run_cli("land", "api", tmp_path / "tuesday.parquet")
    run_cli("silver", "--incremental")
    run_cli("gold", "--year", 2016, "--unions")
    run_cli("marts")
    run_cli("query", "victims_by_hour", "--output", tmp_path / "hours")
    star_join_sql = """SELECT d.nom_jour, count(*), sum(f.score_gravite_total) AS score
        FROM fait_accidents f JOIN dim_date d ON d.date_id = f.date_id GROUP BY d.nom_jour"""
    run_cli("sql", star_join_sql, "--output", tmp_path / "weekdays")

    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "weekdays"))) == [
        ("Lundi", 2, 220)
    ]
    weekly_df = Layer(spark, str(warehouse_dir / "marts")).read(schemas.WEEKLY_MART)
    assert collect_sorted_rows(
        weekly_df, "annee", "semaine_annee", "nb_accidents", "nb_tues"
    ) == [(2016, 1, 2, 2)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "hours")), "heure", "nb_victimes"
    ) == [(8, 2), (23, 2)]


def test_multiline_csv_record_can_be_ingested_and_withdrawn(spark, tmp_path):
    """Ingest a synthetic record with an embedded newline, then withdraw it."""
    warehouse_dir = write_inputs(tmp_path / "warehouse", {})
    record = {"num_acc": "1", "date": "2016-01-04", "adr": '"first line\nsecond line"'}
    lines = [
        schemas.EXPORT.columns,
        [record.get(column, "") for column in schemas.EXPORT.columns],
    ]
    (tmp_path / "monday.csv").write_text("\n".join(map(";".join, lines)))
    (tmp_path / "withdrawn.txt").write_text("1\n")
    main(
        [
            "land",
            "multiline-csv",
            str(tmp_path / "monday.csv"),
            "--source",
            warehouse_dir,
        ]
    )
    main(
        [
            "correct",
            "--withdraw",
            str(tmp_path / "withdrawn.txt"),
            "--source",
            warehouse_dir,
        ]
    )

    silver = Layer(spark, f"{warehouse_dir}/silver")
    assert collect_sorted_rows(
        silver.snapshot(1).read(schemas.ACCIDENTS), "adresse"
    ) == [("first line\nsecond line",)]
    assert silver.read(schemas.ACCIDENTS).isEmpty()
    assert Layer(spark, f"{warehouse_dir}/marts").read(schemas.WEEKLY_MART).isEmpty()
