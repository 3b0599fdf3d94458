"""Mapping between the labels in source data and the codes stored in tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, min_by, when

from roadtoll.functions.text import (
    clean,
    fold_wording,
    normalize_label_sql,
    whole_number,
    parse_integer_sql,
)
from roadtoll.functions.values import lookup, lookup_sql, apply_without_codegen

INLINE_LIMIT = 2_000


class Codebook:
    """Maps labels to codes and back, using a lookup table of `label_id, field_name, libelle, code`.

    Values are matched to labels after normalizing case and typography; ties go to the lowest `label_id`.
    If no label matches, an integer that is a valid code for the field is used as is.

    A codebook with at most `inline_limit` rows is inlined in the plan as map literals, so any number of
    columns can be decoded without a join. A larger one is joined as a table, with the same results.
    """

    def __init__(self, labels: DataFrame, inline_limit: int = INLINE_LIMIT):
        self._labels = labels.withColumn("folded", fold_wording(clean("libelle")))
        head = self._labels.take(inline_limit + 1)
        self._inlined = (
            sorted(head, key=lambda entry: entry.label_id)
            if len(head) <= inline_limit
            else None
        )

    def decode(self, df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
        """Add code columns. `fields` maps each output column to a text column named after its codebook field."""
        if self._inlined is not None:
            return df.withColumns(
                {name: self._inline_code(field) for name, field in fields.items()}
            )
        for name, field in fields.items():
            resolved = self.resolve(df, lit(field), field)
            df = resolved.withColumn(name, col("code")).drop("code", "resolved_by")
        return df

    def describe(self, df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
        """For each `prefix: field`, add the canonical label of `<prefix>_code` as `<prefix>_libelle`."""
        for prefix, field in fields.items():
            code_col = f"{prefix}_code"
            label_col = f"{prefix}_libelle"
            if self._inlined is not None:
                label_by_code = {
                    entry.code: entry.libelle
                    for entry in reversed(self._entries(field))
                }
                df = df.withColumn(label_col, lookup(code_col, label_by_code, "string"))
            else:
                by_code = self._labels.filter(col("field_name") == field).groupBy(
                    col("code").alias(code_col)
                )
                df = df.join(
                    by_code.agg(min_by("libelle", "label_id").alias(label_col)),
                    code_col,
                    "left",
                )
        return df

    def resolve(self, df: DataFrame, field: Column, text_col: str) -> DataFrame:
        """Add `code` and `resolved_by` ('label', 'number' or 'none'). Rows may belong to different fields."""
        labels = (
            self._labels.groupBy("field_name", "folded")
            .agg(min_by("code", "label_id"))
            .toDF("_wording_field", "_wording", "_label_code")
        )
        codes = (
            self._labels.select("field_name", "code")
            .distinct()
            .toDF("_number_field", "_number")
        )
        matches_label = (field == col("_wording_field")) & (
            fold_wording(text_col) == col("_wording")
        )
        matches_code = (field == col("_number_field")) & (
            whole_number(text_col) == col("_number")
        )
        resolved_by = when(isnotnull("_label_code"), "label").when(
            isnotnull("_number"), "number"
        )
        return (
            df.join(labels, matches_label, "left")
            .join(codes, matches_code, "left")
            .withColumn("code", coalesce("_label_code", "_number"))
            .withColumn("resolved_by", resolved_by.otherwise("none"))
            .drop(*labels.columns, *codes.columns)
        )

    def _entries(self, field: str) -> list[Row]:
        return [entry for entry in self._inlined if entry.field_name == field]

    def _inline_code(self, field: str) -> Column:
        entries = self._entries(field)
        labelled = [entry for entry in entries if entry.folded is not None]
        by_normalized_label = {entry.folded: entry.code for entry in reversed(labelled)}
        by_raw_label = {
            entry.libelle: by_normalized_label[entry.folded] for entry in labelled
        }
        by_number = {entry.code: entry.code for entry in entries}

        label_sql = lookup_sql(normalize_label_sql("_text"), by_normalized_label, "int")
        numeric_sql = lookup_sql(parse_integer_sql("_text"), by_number, "int")
        fallback_sql = apply_without_codegen(
            f"`{field}`", f"_text -> coalesce({label_sql}, {numeric_sql})"
        )

        # Fast path: nearly all values match a label or code exactly and need no normalization.
        exact_map = by_raw_label | {
            str(code): by_normalized_label.get(str(code), code) for code in by_number
        }
        exact_sql = lookup_sql(f"`{field}`", exact_map, "int")
        return expr(
            f"coalesce({exact_sql}, CASE WHEN `{field}` IS NOT NULL THEN {fallback_sql} END)"
        )
