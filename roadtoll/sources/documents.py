"""Parsers for the JSON reference documents that list the lighting and weather codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, posexplode

from roadtoll.functions.text import whole_number
from roadtoll.operators.dedup import deduplicate_by_key

DOCUMENT_SCHEMA = """
    conditions_luminosite array<struct<code string, libelle string, est_nuit boolean>>,
    conditions_meteo array<struct<code string, libelle string, est_intemperie boolean>>"""


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each multi-line JSON file as one `file_name, json_text` row."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_name", "value AS json_text"
    )


def parse_light_entries(documents: DataFrame) -> DataFrame:
    """Return one `luminosite_code, luminosite_libelle, est_nuit` row per lighting code."""
    return _entries(documents, "conditions_luminosite", "luminosite", "est_nuit")


def parse_weather_entries(documents: DataFrame) -> DataFrame:
    """Return one `atm_code, atm_libelle, est_intemperie` row per weather code."""
    return _entries(documents, "conditions_meteo", "atm", "est_intemperie")


def _entries(
    documents: DataFrame, array_field: str, prefix: str, flag_field: str
) -> DataFrame:
    """Explode `array_field` and keep the first entry per code, by file name and position. Invalid JSON is skipped."""
    code_column = f"{prefix}_code"
    entry_array = from_json(
        "json_text", DOCUMENT_SCHEMA, {"allowSingleQuotes": "false"}
    )[array_field]
    entries = (
        documents.filter("json_object_keys(json_text) IS NOT NULL")
        .select("file_name", posexplode(entry_array).alias("position", "entry"))
        .withColumn(code_column, whole_number("entry.code"))
        .dropna(subset=code_column)
    )
    deduplicated = deduplicate_by_key(entries, [code_column], ["file_name", "position"])
    return deduplicated.selectExpr(
        code_column, f"entry.libelle AS {prefix}_libelle", f"entry.{flag_field}"
    )
