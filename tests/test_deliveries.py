"""Compare delivery parsing with Python's built-in CSV and JSON readers. Inline test data is synthetic."""

import csv
import json
from datetime import datetime
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from roadtoll.errors import SchemaError
from roadtoll.plans.ingest import (
    import_bronze,
    ingest,
    land,
    read_loaded_after,
    open_bronze,
)
from roadtoll.queries import bronze as queries
from roadtoll.schemas import (
    API_PAGES,
    BRONZE,
    CSV_LINES,
    EXPORT,
    LANDED,
    CORRUPT_RECORDS,
    Table,
)
from roadtoll.sources import deliveries
from roadtoll.sources.documents import parse_light_entries, read_documents
from roadtoll.sources.inputs import Inputs
from roadtoll.tables.bronze import build_landed_rows
from tests.comparison import collect_sorted_rows
from tests.datasets import make_df, write_file, write_inputs

HEADER = ";".join(EXPORT.columns)
DELIVERED_COLUMNS = EXPORT.columns[:-1]
BRONZE_COLUMNS = [
    "intsect" if column == "int" else column for column in DELIVERED_COLUMNS
]


def to_csv_line(**values: str) -> str:
    return ";".join(values.get(column, "") for column in EXPORT.columns)


def page(*records: dict) -> str:
    return json.dumps({"parameters": {}, "records": records})


def readable_lines(folder: str) -> tuple[list[tuple], set]:
    records = []
    corrupt_lines = set()
    files_with_header = set()
    lines = pq.read_table(f"{folder}/csv_lines.parquet").to_pylist()
    for row in sorted(lines, key=itemgetter("source_file", "line_no")):
        text = (row["line_text"] or "").removeprefix(deliveries.BYTE_ORDER_MARK)
        try:
            fields = next(
                csv.reader(
                    [text], delimiter=";", quoting=csv.QUOTE_NOTNULL, strict=True
                )
            )
        except csv.Error:
            fields = []
        if row["line_no"] == 1 and fields == EXPORT.columns:
            files_with_header.add(row["source_file"])
        elif row["source_file"] in files_with_header and len(fields) == len(
            EXPORT.columns
        ):
            records.append(tuple(fields[:-1]))
        else:
            corrupt_lines.add((row["source_file"], row["line_no"]))
    return records, corrupt_lines


def readable_pages(folder: str) -> tuple[list[tuple], set]:
    records, corrupt_pages = {}, set()
    for row in (
        pq.read_table(f"{folder}/api_pages.parquet").sort_by("page_id").to_pylist()
    ):
        try:
            page_records = json.loads(row["body"], parse_int=str)["records"]
        except (TypeError, ValueError, KeyError):
            corrupt_pages.add((f"page {row['page_id']}", row["page_id"]))
            continue
        for record in page_records:
            records.setdefault(
                record["recordid"],
                tuple(record["fields"].get(column) for column in DELIVERED_COLUMNS),
            )
    return list(records.values()), corrupt_pages


@pytest.mark.parametrize(
    ("query", "brute_force"),
    [
        (queries.bronze_ingest_csv, readable_lines),
        (queries.bronze_ingest_api, readable_pages),
    ],
)
def test_ingestion_appends_records_unchanged_and_in_order(
    spark, sample_dir, query, brute_force
):
    max_row_id = max(
        pq.read_table(f"{sample_dir}/raw_accidents.parquet")["row_id"].to_pylist()
    )
    expected = [
        (row_id, *record)
        for row_id, record in enumerate(brute_force(sample_dir)[0], max_row_id + 1)
    ]
    assert (
        collect_sorted_rows(query(spark, sample_dir), "row_id", *BRONZE_COLUMNS)
        == expected
    )


def test_flattening_preserves_record_order_and_values(spark, sample_dir):
    records = collect_sorted_rows(
        queries.api_records(spark, sample_dir),
        "page_id",
        "position",
        *DELIVERED_COLUMNS,
    )
    assert [record[2:] for record in records] == readable_pages(sample_dir)[0]


def test_all_corrupt_lines_and_pages_are_reported(spark, sample_dir):
    reported = collect_sorted_rows(
        queries.unreadable_deliveries(spark, sample_dir), "source_file", "position"
    )
    assert reported == sorted(
        readable_lines(sample_dir)[1] | readable_pages(sample_dir)[1]
    )


def test_csv_parsing_edge_cases(spark):
    lines = [
        deliveries.BYTE_ORDER_MARK
        + ";".join(f'"{column}"' for column in EXPORT.columns),
        to_csv_line(num_acc="#1", adr='" 8; rue ""Haute"" "'),
        to_csv_line(num_acc=" 2 ", adr='le "Pont"'),
        "",
        None,
        to_csv_line(num_acc="cut off")[:30],
        to_csv_line(num_acc="too long") + ";more",
        '"' + to_csv_line(num_acc="open quote"),
        to_csv_line(num_acc='""stray quote"'),
    ]
    rows = [("good.csv", line_no, text) for line_no, text in enumerate(lines, 1)]
    rows += [
        ("swapped.csv", 1, ";".join(reversed(EXPORT.columns))),
        ("swapped.csv", 2, to_csv_line(num_acc="3")),
    ]
    delivery = deliveries.csv_lines(make_df(spark, CSV_LINES, rows))

    assert collect_sorted_rows(delivery.records, "position", "num_acc", "adr") == [
        (2, "#1", ' 8; rue "Haute" '),
        (3, " 2 ", 'le "Pont"'),
    ]
    reasons = [
        reason
        for *_, reason in collect_sorted_rows(
            delivery.unreadable, "source_file", "position", "reason"
        )
    ]
    assert reasons == 2 * ["empty_line"] + 4 * ["malformed_line"] + 2 * [
        "unexpected_header"
    ]


def test_csv_without_valid_header_is_rejected(spark):
    rows = [
        ("null.csv", 1, None),
        ("null.csv", 2, to_csv_line(num_acc="1")),
        ("absent.csv", 2, to_csv_line(num_acc="2")),
    ]
    delivery = deliveries.csv_lines(make_df(spark, CSV_LINES, rows))
    assert delivery.records.isEmpty()
    assert collect_sorted_rows(delivery.unreadable) == sorted(
        (*location, "unexpected_header", text) for *location, text in rows
    )


def test_quoted_empty_field_parses_as_empty_string(spark):
    lines_df = make_df(
        spark, CSV_LINES, [("a.csv", 1, HEADER), ("a.csv", 2, to_csv_line(adr='""'))]
    )
    assert collect_sorted_rows(
        deliveries.csv_lines(lines_df).records, "num_acc", "adr", "gps"
    ) == [(None, "", None)]


def test_malformed_record_does_not_invalidate_its_page(spark):
    geometries = [
        {"coordinates": ["2.5", "north"]},
        "nowhere",
        {"coordinates": [[1, 2]]},
    ]
    valid_records = [
        {"fields": {"num_acc": str(i)}, "geometry": geometry}
        for i, geometry in enumerate(geometries)
    ]
    delivery = deliveries.api_pages(
        make_df(
            spark, API_PAGES, [(7, 200, page({"fields": [1]}, *valid_records, None, 5))]
        )
    )
    assert collect_sorted_rows(
        delivery.records, "num_acc", "geometry_longitude", "geometry_latitude"
    ) == [
        ("0", 2.5, None),
        ("1", None, None),
        ("2", None, None),
    ]
    corrupt_records = collect_sorted_rows(
        delivery.unreadable, "source_file", "position", "reason"
    )
    assert corrupt_records == [
        ("page 7", position, "malformed_record") for position in (0, 4, 5)
    ]


def test_second_ingestion_returns_only_new_rows(spark, tmp_path):
    input_dir = write_inputs(tmp_path, {EXPORT: [{"num_acc": "second"}]})
    first_delivery = deliveries.csv_lines(
        make_df(
            spark,
            CSV_LINES,
            [("a.csv", 1, HEADER), ("a.csv", 2, to_csv_line(num_acc="first"))],
        )
    )
    land(
        first_delivery,
        "monday",
        open_bronze(Inputs(spark, input_dir), f"{input_dir}/bronze"),
    )
    assert collect_sorted_rows(
        queries.bronze_ingest_export(spark, input_dir), "row_id", "num_acc"
    ) == [(2, "second")]


def test_watermark_read_prunes_earlier_months_and_load_is_append_only(
    spark, layer, tmp_path
):
    timestamps = [
        None,
        datetime(2021, 5, 31, 23),
        datetime(2021, 6, 1),
        datetime(2021, 6, 15),
        datetime(2021, 6, 16),
    ]
    import_bronze(
        make_df(
            spark,
            BRONZE,
            ({"row_id": i, "load_timestamp": ts} for i, ts in enumerate(timestamps)),
        ),
        layer,
    )
    files_before = set(layer.read(LANDED).inputFiles())
    land(
        deliveries.csv_lines(
            make_df(
                spark, CSV_LINES, [("a.csv", 1, HEADER), ("a.csv", 2, to_csv_line())]
            )
        ),
        "today",
        layer,
    )
    assert files_before < set(layer.read(LANDED).inputFiles())
    for month in ("2021-05", "unknown"):
        # Corrupt this partition so the read fails unless it is pruned.
        next(tmp_path.rglob(f"load_month={month}/*.parquet")).write_text("not Parquet")
    assert collect_sorted_rows(
        read_loaded_after(layer.snapshot(), timestamps[3]), "row_id"
    ) == [(4,), (5,)]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\r\n" for line_no in range(1, 1001))
        )
    lines = collect_sorted_rows(
        deliveries.read_lines(spark, str(tmp_path)), "line_no", "line_text"
    )
    assert lines == [
        (line_no, str(line_no)) for line_no in range(1, 1001) for _ in range(2)
    ]


def test_api_page_parsing_edge_cases(spark):
    fields = {"num_acc": "1", "nbv": 2, "unknown": "x"}
    first_record = {
        "recordid": "r1",
        "fields": fields,
        "geometry": {"coordinates": [2, 48.5]},
    }
    record_without_id = {"fields": {"num_acc": "2"}}
    pages = [
        (
            2,
            200,
            page({"recordid": "r1", "fields": {"num_acc": "again"}}, record_without_id),
        ),
        (1, 200, page(first_record, record_without_id)),
        (3, 200, page()),
        (4, 200, page({"recordid": "r4"}, {"recordid": "r5"})[:-9]),
        (5, 429, page({"recordid": "r6"})),
        (6, 200, None),
    ]
    delivery = deliveries.api_pages(make_df(spark, API_PAGES, pages))
    assert collect_sorted_rows(
        delivery.records, "page_id", "num_acc", "nbv", "geometry_latitude"
    ) == [
        (1, "1", "2", 48.5),
        (1, "2", None, None),
        (2, "2", None, None),
    ]
    reasons = collect_sorted_rows(delivery.unreadable, "position", "reason")
    assert reasons == [(4, "malformed_page"), (5, "http_429"), (6, "no_body")]


def test_export_with_missing_column_raises_schema_error(spark, tmp_path):
    write_file(tmp_path / "export.parquet", Table("export", "num_acc string"), [])
    with pytest.raises(SchemaError, match="hrmn"):
        deliveries.parquet_export(spark, str(tmp_path / "export.parquet"))


def test_typed_export_with_bronze_column_names_is_cast_to_string(spark, tmp_path):
    export = Table(
        "export",
        ", ".join(
            f"{column} {'int' if column == 'an' else 'string'}"
            for column in BRONZE_COLUMNS
        ),
    )
    write_file(tmp_path / "export.parquet", export, [{"intsect": "x", "an": 2016}])
    landed_df = build_landed_rows(
        deliveries.parquet_export(spark, str(tmp_path / "export.parquet")),
        after_row_id=0,
    )
    assert collect_sorted_rows(landed_df, "row_id", "intsect", "an", "trace_plan") == [
        (1, "x", "2016", None)
    ]


def test_delivery_and_its_corrupt_lines_are_written_once(spark, tmp_path):
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path / "inputs", {BRONZE: [{"row_id": 41, "num_acc": "stored"}]}
        ),
    )
    bronze = open_bronze(inputs, str(tmp_path / "bronze"))
    lines = [
        ("a.csv", 1, HEADER),
        ("a.csv", 2, to_csv_line(num_acc="new")),
        ("a.csv", 3, "junk"),
    ]
    delivery = deliveries.csv_lines(make_df(spark, CSV_LINES, lines))

    assert [land(delivery, "monday", bronze), land(delivery, "monday", bronze)] == [
        1,
        0,
    ]
    landed_df = bronze.read(LANDED).selectExpr(
        "row_id", "num_acc", "source_file", "load_timestamp IS NOT NULL"
    )
    assert collect_sorted_rows(landed_df) == [
        (41, "stored", None, False),
        (42, "new", "a.csv", True),
    ]
    assert collect_sorted_rows(bronze.read(CORRUPT_RECORDS)) == [
        ("a.csv", 3, "malformed_line", "junk")
    ]


def test_rerunning_ingestion_leaves_counts_unchanged(spark, odd_dir, tmp_path):
    assert collect_sorted_rows(
        ingest(spark, odd_dir, str(tmp_path))
    ) == collect_sorted_rows(ingest(spark, odd_dir, str(tmp_path)))


def test_multi_line_documents_are_read_from_files(spark, tmp_path):
    entries = [
        {"code": "03", "libelle": "Dark", "est_nuit": True},
        {"code": "3", "libelle": "Later"},
    ]
    (tmp_path / "light.json").write_text(
        json.dumps({"conditions_luminosite": entries}, indent=2)
    )
    (tmp_path / "broken.json").write_text('{"conditions_luminosite": [{"code": "1"}')
    assert collect_sorted_rows(
        parse_light_entries(read_documents(spark, str(tmp_path)))
    ) == [(3, "Dark", True)]
