"""Flatten API records with an unknown schema, so that undeclared fields are not lost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, length, parse_json, when

from roadtoll.schemas import EXPORT, Table
from roadtoll.sources.deliveries import parse_api_pages
from roadtoll.sources.scratch import materialize

# One row per leaf of each entry. `value` is plain text for strings and JSON for all other types.
ENTRY_VALUES = Table(
    "api_entry_values",
    "page_id bigint, position int, path string, json_type string, value string",
)
LEAF_TYPES = ("string", "number", "boolean", "array", "null")
# The JSON paths read during ingestion.
DECLARED_PATHS = (
    *("recordid", "record_timestamp", "geometry.type", "geometry.coordinates"),
    *(f"fields.{column}" for column in EXPORT.columns),
)
LEVELS_PER_PASS = 3

_JSON_TYPE = """CASE substring_index(schema_of_variant(node), '<', 1)
    WHEN 'STRING' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number' END"""


def flatten_entries(pages_df: DataFrame) -> DataFrame:
    """Flatten every object in the `records` of each parseable page into `ENTRY_VALUES` rows, keeping duplicates.

    A leaf is a field whose value is not an object; an array is a single leaf. Its `path` is the dot-separated field
    names from the entry's root. An empty object has no leaves and is kept as a value of type `object`. So is a whole
    entry that is ambiguous, such as one with duplicate keys. No shuffle is required.
    """
    strict_parse_expr = (
        "try_variant_get(try_parse_json(body), '$.records', 'array<variant>')"
    )
    records_df = parse_api_pages(pages_df).selectExpr(
        "page_id",
        "IF(reason IS NULL, page.records, NULL) AS value",
        f"coalesce({strict_parse_expr}, transform(page.records, entry -> try_parse_json(entry))) AS node",
    )
    entries_df = records_df.selectExpr(
        "page_id", "posexplode(arrays_zip(value, node)) AS (position, entry)"
    )
    entries_df = entries_df.selectExpr(
        "page_id", "position", "string(NULL) AS path", "entry.*"
    )
    nodes_df = entries_df.filter(
        f"startswith(value, '{{') AND (node IS NULL OR {_JSON_TYPE} = 'object')"
    )

    needs_expansion = "json_type = 'object' AND path IS NOT NULL AND value != '{}'"
    values_df = ENTRY_VALUES.empty(pages_df.sparkSession)
    while True:
        expanded_df = materialize(
            _expand_objects(
                nodes_df.withColumn("value", expr("IF(node IS NULL, value, NULL)"))
            )
        )
        values_df = values_df.union(expanded_df.filter(f"NOT ({needs_expansion})"))
        nested_df = expanded_df.filter(needs_expansion)
        if nested_df.isEmpty():
            return values_df
        nodes_df = nested_df.withColumn("node", parse_json("value"))


def _expand_objects(nodes_df: DataFrame) -> DataFrame:
    """Explode each object in the `node` variant column into its fields, up to `LEVELS_PER_PASS` levels deep."""
    passthrough_cols = ["page_id", "position", "value"]
    explode_expr = "explode_outer(try_variant_get(node, '$', 'map<string, variant>')) AS (name, member)"
    child_exprs = (
        "IF(name IS NULL, path, concat_ws('.', path, name)) AS path",
        "IF(name IS NULL, node, member) AS node",
    )
    for _ in range(LEVELS_PER_PASS):
        nodes_df = nodes_df.selectExpr(
            *passthrough_cols, "path", "node", explode_expr
        ).selectExpr(*passthrough_cols, *child_exprs)
    typed_df = nodes_df.withColumn(
        "json_type", expr(f"IF(value IS NULL, {_JSON_TYPE}, 'object')")
    )
    serialized_value = expr(
        "coalesce(value, IF(json_type = 'string', string(node), to_json(node)))"
    )
    return ENTRY_VALUES.conform(typed_df.withColumn("value", serialized_value))


def profile_fields(values_df: DataFrame) -> DataFrame:
    """Profile each leaf path: whether it is declared, value counts by type, maximum string length and page range."""
    json_type = col("json_type")
    return (
        values_df.filter(json_type.isin(*LEAF_TYPES))
        .groupBy("path", col("path").isin(*DECLARED_PATHS).alias("is_declared"))
        .agg(
            count("*").alias("nb_values"),
            *(
                count_if(json_type == leaf_type).alias(f"nb_{leaf_type}s")
                for leaf_type in LEAF_TYPES
            ),
            F.max(when(json_type == "string", length("value"))).alias("max_length"),
            F.min("page_id").alias("first_page_id"),
            F.max("page_id").alias("last_page_id"),
        )
    )


def pivot_paths(values_df: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Pivot to one row per entry, with a string column for each `name: path`."""
    pivot_cols = (
        F.max(when(col("path") == path, col("value"))).alias(name)
        for name, path in paths.items()
    )
    return values_df.groupBy("page_id", "position").agg(*pivot_cols)
