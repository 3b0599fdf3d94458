"""General-purpose column expressions: constant lookups, flags, rates and tiers."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    try_element_at,
    when,
)

CRITICAL_Z = 1.96


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def lookup(key: Column | str, mapping: Mapping, value_type: str) -> Column:
    """Look up `key` in a small constant mapping, returning null if it is missing.

    The mapping is passed as a single JSON literal, which the optimiser constant-folds into a map.
    """
    map_expr = from_json(lit(json.dumps(dict(mapping))), f"map<string,{value_type}>")
    return try_element_at(map_expr, as_column(key).cast("string"))


def lookup_sql(key: str, mapping: Mapping, value_type: str) -> str:
    """Return the SQL equivalent of `lookup`. Large expressions build much faster as SQL than via the Column API."""
    map_sql = f"from_json({sql_string_literal(json.dumps(dict(mapping)))}, 'map<string,{value_type}>')"
    return f"try_element_at({map_sql}, string({key}))"


def sql_string_literal(text: str) -> str:
    """Encode text as a SQL string constant, using hex so that parser settings cannot affect it."""
    return f"string(X'{text.encode().hex()}')"


def apply_without_codegen(value_sql: str, lambda_sql: str) -> str:
    """Return SQL that applies a lambda to a value in interpreted mode. Use for large, rarely taken branches.

    Whole-stage codegen emits one Java method per stage, and the JVM does not JIT-compile methods over 8,000 bytes.
    A projection containing this wrapper is split into its own small methods instead.
    """
    return f"get(transform(array({value_sql}), {lambda_sql}), 0)"


def null_as_false(condition: Column | str) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def fallback_label(code: Column | str) -> Column:
    """Return the default label for an unmapped code."""
    return concat(lit("Code "), code)


def null_if_out_of_range(value: Column, low: int, high: int) -> Column:
    """Return the value if it is between `low` and `high` inclusive, otherwise null."""
    return when(value.between(low, high), value)


def rate(amount: Column | str, base: Column | str, per: int = 1) -> Column:
    """Return `amount * per / base`, or null unless `base` is positive.

    Scaling before the single division ensures that equal fractions produce identical doubles.
    """
    base = as_column(base)
    return when(base > 0, as_column(amount) * float(per) / base)


def percent(amount: Column | str, base: Column | str) -> Column:
    return rate(amount, base, per=100)


def relative_rate(
    amount: str, base: str, overall_amount: str, overall_base: str
) -> Column:
    """Return the ratio of a group's rate to the overall rate, or null if the overall rate is 0.

    Dividing only once prevents floating-point error from pushing a ratio of exactly 2 or 3 across a threshold.
    """
    return rate(
        col(amount).cast("double") * col(overall_base),
        col(base).cast("double") * col(overall_amount),
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [expr(f"sum(`{column}`) AS `{column}`") for column in columns]


def grand_total(column: str) -> Column:
    """Sum the column over an unpartitioned window.

    This moves all rows to one partition, so use it only on data aggregated by low-cardinality codes or dates.
    """
    return expr(f"sum(`{column}`) OVER ()")


def classify_significance(z_score: str) -> Column:
    """Classify a z-score as 'higher', 'lower' or 'not_significant' using a two-sided test at the 5% level."""
    z = col(z_score)
    return (
        when(z > CRITICAL_Z, "higher")
        .when(z < -CRITICAL_Z, "lower")
        .otherwise("not_significant")
    )


def assign_tier(
    value: Column | str, tiers: Mapping[float, str], default: str
) -> Column:
    """Return the label of the highest threshold that the value exceeds, or `default` if there is none."""
    value = as_column(value)
    tier_exprs = (
        when(value > threshold, tiers[threshold])
        for threshold in sorted(tiers, reverse=True)
    )
    return coalesce(*tier_exprs, lit(default))
