"""Readers for the publisher's three accident data formats: Parquet exports, CSV files and paginated API responses."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    expr,
    from_csv,
    from_json,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    translate,
    trim,
    when,
)

from roadtoll.operators.dedup import deduplicate_by_key
from roadtoll.schemas import EXPORT, SOURCE_COLUMN_NAMES, CORRUPT_RECORDS
from roadtoll.sources.scratch import materialize

CSV_SEPARATOR = ";"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
HTTP_OK = 200

# Records and geometries are first read as JSON strings so that a malformed one doesn't affect the rest.
PAGE_SCHEMA = "records array<string>, _corrupt_record string"
RECORD_SCHEMA = f"""
    recordid string, fields struct<{EXPORT.ddl}>, record_timestamp string, geometry string, _corrupt_record string"""
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record"}
_MALFORMED_RECORD = "malformed_record"

# `nullValue` is a sentinel no line can contain, so only unquoted empty fields become null and quoted ones stay empty.
_CSV_OPTIONS = {"sep": CSV_SEPARATOR, "escape": '"', "nullValue": "\n\0"}
# Validate lines with a regex, since Spark's CSV parser tolerates stray quotes and would ingest altered values.
CSV_OPEN_FIELD = '"(?:[^"]++|"")*+'
CSV_FIELD = f'(?:{CSV_OPEN_FIELD}"|(?!")[^{CSV_SEPARATOR}]*+)'
_WELL_FORMED_LINE_PATTERN = (
    rf"^{CSV_FIELD}(?:{CSV_SEPARATOR}{CSV_FIELD}){{{len(EXPORT.columns) - 1}}}\z"
)


class IngestBatch(NamedTuple):
    """Records in the source schema, ready for ingestion into Bronze.

    Attributes:
        records: string columns named as in the export, plus `source_file` and the `order` columns.
        order: the columns that uniquely identify a record and define the source order.
        block: an expression that splits that order into contiguous ranges small enough for one task.
        unreadable: the lines or pages that couldn't be parsed, with the rejection reason.
    """

    records: DataFrame
    order: tuple[str, ...]
    block: Column
    unreadable: DataFrame


def _build_file_ordered_batch(
    records: DataFrame, corrupt_records: DataFrame
) -> IngestBatch:
    block = struct("source_file", shiftright("position", 20))
    return IngestBatch(records, ("source_file", "position"), block, corrupt_records)


def parquet_export(spark: SparkSession, path: str) -> IngestBatch:
    """Read a Parquet export with either source or Bronze column names. Deduplication is left to Silver."""
    export = spark.read.parquet(path).withColumnsRenamed(SOURCE_COLUMN_NAMES)
    EXPORT.require(
        export, (column for column in EXPORT.columns if column != "datetime")
    )
    records = export.selectExpr(
        "*", "_metadata.file_path AS source_file", "_metadata.row_index AS position"
    )
    return _build_file_ordered_batch(records, CORRUPT_RECORDS.empty(spark))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `source_file, line_no, line_text` rows. Large files are numbered using per-split offsets."""
    split_key = ["source_file", "split_start"]
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS split_start",
        "value",
    )
    offset_expr = "sum(count) OVER (PARTITION BY source_file ORDER BY split_start) - count AS earlier_lines"
    offsets = lines.groupBy(*split_key).count().selectExpr(*split_key, offset_expr)
    return (
        lines.withColumn("read_order", monotonically_increasing_id())
        .withColumn(
            "in_split",
            row_number().over(Window.partitionBy(*split_key).orderBy("read_order")),
        )
        .join(offsets, split_key)
        .selectExpr(
            "source_file",
            "CAST(earlier_lines + in_split AS int) AS line_no",
            "value AS line_text",
        )
    )


def csv_lines(lines: DataFrame) -> IngestBatch:
    """Parse lines from semicolon-separated files that start with a header.

    Lines that are empty, truncated, or have extra fields or a stray quote are rejected. If a file's header is missing,
    null or doesn't match the expected columns, all its lines are rejected, since values could map to the wrong columns.
    """
    text = col("line_text")
    is_header = col("line_no") == 1
    matches_header = translate(text, f'{BYTE_ORDER_MARK}"\r', "").eqNullSafe(
        CSV_SEPARATOR.join(EXPORT.columns)
    )
    files = lines.groupBy("source_file").agg(
        bool_and(when(is_header, matches_header)).alias("has_header")
    )
    # Materialize so that Spark knows this side of the join is small and doesn't shuffle all lines by file.
    invalid_files = materialize(
        files.filter("has_header IS NOT TRUE").selectExpr(
            "source_file", "true AS is_foreign"
        )
    )
    data_lines = lines.join(invalid_files, "source_file", "left").filter(
        ~is_header | col("is_foreign")
    )
    return _parse_csv_batch(data_lines, col("is_foreign"))


def parse_headerless_csv_lines(
    lines: DataFrame, keep: Sequence[str] = ()
) -> IngestBatch:
    """Like `csv_lines`, for headerless files in the export schema. Columns in `keep` pass through to the records."""
    return _parse_csv_batch(lines, lit(False), keep)


def _parse_csv_batch(
    lines: DataFrame, has_invalid_header: Column, keep: Sequence[str] = ()
) -> IngestBatch:
    text = col("line_text")
    reason = (
        when(has_invalid_header, "unexpected_header")
        .when(coalesce(trim(text), lit("")) == "", "empty_line")
        .when(~text.rlike(_WELL_FORMED_LINE_PATTERN), "malformed_line")
    )
    validated = lines.withColumn("reason", reason).withColumnsRenamed(
        {"line_no": "position", "line_text": "content"}
    )
    parsed = validated.filter("reason IS NULL").withColumn(
        "record", from_csv("content", EXPORT.ddl, _CSV_OPTIONS)
    )
    records = parsed.select("source_file", "position", *keep, "record.*")
    return _build_file_ordered_batch(
        records, CORRUPT_RECORDS.conform(validated.filter("reason IS NOT NULL"))
    )


def parse_api_pages(pages: DataFrame) -> DataFrame:
    """Parse saved API responses into JSON strings in `page.records`, setting `reason` for failed or malformed pages."""
    reason = (
        when(col("http_status") != HTTP_OK, concat(lit("http_"), "http_status"))
        .when(isnull("body"), "no_body")
        .when(
            isnotnull("page._corrupt_record") | isnull("page.records"), "malformed_page"
        )
    )
    return pages.withColumn(
        "page", from_json("body", PAGE_SCHEMA, _JSON_OPTIONS)
    ).withColumn("reason", reason)


def api_pages(pages: DataFrame) -> IngestBatch:
    """Flatten saved responses from the paginated API to one row per record.

    Paginating over a changing dataset produces duplicates, so only the first occurrence of each `recordid` is kept.
    Failed requests and truncated bodies are rejected so they can be refetched. A record is also rejected if it or its
    `fields` value isn't a JSON object, without affecting the rest of its page. Unparseable coordinates become null.

    Pages are parsed eagerly, once, and both records and rejects are read from the materialized result.
    """
    validated = parse_api_pages(pages).withColumn(
        "source_file", concat(lit("page "), "page_id")
    )
    explode_expr = "posexplode(IF(reason IS NULL, page.records, array(body))) AS (position, content)"
    exploded = validated.selectExpr("source_file", "page_id", "reason", explode_expr)
    # Expanded through a generator below so that Spark doesn't re-parse the record for every reference to it.
    record = from_json(
        when(isnull("reason"), col("content")), RECORD_SCHEMA, _JSON_OPTIONS
    )
    is_valid = "fields IS NOT NULL AND _corrupt_record IS NULL"
    parsed = exploded.select("*", inline_outer(array(record))).selectExpr(
        f"IF({is_valid}, NULL, coalesce(reason, '{_MALFORMED_RECORD}')) AS reason",
        f"IF({is_valid}, NULL, content) AS content",
        "source_file",
        "page_id",
        "position",
        "recordid",
        "record_timestamp",
        "try_cast(get_json_object(geometry, '$.coordinates[1]') AS double) AS geometry_latitude",
        "try_cast(get_json_object(geometry, '$.coordinates[0]') AS double) AS geometry_longitude",
        "fields.*",
    )
    entries = materialize(parsed)
    order_columns = ("page_id", "position")
    records = entries.filter("reason IS NULL").drop("reason", "content")
    records = records.withColumn(
        "_if_unidentified", when(isnull("recordid"), struct(*order_columns))
    )
    deduplicated = deduplicate_by_key(
        records, ["recordid", "_if_unidentified"], order_columns
    ).drop("_if_unidentified")
    position = expr(f"IF(reason = '{_MALFORMED_RECORD}', position, page_id)")
    rejected = entries.filter("reason IS NOT NULL").withColumn("position", position)
    return IngestBatch(
        deduplicated,
        order_columns,
        shiftright("page_id", 10),
        CORRUPT_RECORDS.conform(rejected),
    )
