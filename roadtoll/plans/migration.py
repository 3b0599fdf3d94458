"""Schema evolution: alter a stored table between loads and append rows that still use its original schema."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit, struct, to_json

from roadtoll.errors import SchemaError
from roadtoll.schemas import Table
from roadtoll.sources.alterations import (
    MIGRATIONS_KEY,
    Alteration,
    SchemaChange,
    Retype,
    get_migration_history,
)
from roadtoll.sources.layer import Layer

# String values that became null during a type conversion, each with its row key as a JSON object.
LOST_VALUES = Table(
    "lost_values", "table_name string, row_key string, column_name string, value string"
)


def alter_table(layer: Layer, table: Table, changes: Sequence[SchemaChange]) -> Table:
    """Rename, retype and add columns without rewriting data files, and return the new table definition.

    Old and new loads are then read as one table. Reads with an incompatible definition, and writes with anything
    but the new one, fail with an error naming the columns. Stored values that become null are saved to
    `LOST_VALUES`. Reapplying the same changes is a no-op.

    Raises:
        SchemaError: if a change would narrow a column or break the table's key or layout. The table is left unchanged.
    """
    snapshot = layer.snapshot()
    if any(
        list(applied.changes) == list(changes)
        for applied in get_migration_history(table, snapshot.notes)
    ):
        return snapshot.declaration(table)
    with layer.update() as txn:
        migration = Alteration(txn.version, txn.declaration(table), changes)
        layout = " ".join(
            filter(None, [table.partition_by, table.partition_value, table.searched_by])
        )
        if changed_layout_cols := sorted(
            {change.column for change in changes}.intersection(
                re.findall(r"\w+", layout)
            )
        ):
            raise SchemaError(
                f"{', '.join(changed_layout_cols)} decides where the rows of {table.name} are stored"
            )
        migrated_table, (_, lost_values) = migration.after, _apply_alterations(
            txn.read(migration.before), [migration]
        )
        txn.append_all(lost_values)
        txn.notes.setdefault(MIGRATIONS_KEY, {}).setdefault(table.name, []).append(
            migration.noted()
        )
    return migrated_table


def append_converted(
    layer: Layer, loads: dict[Table, DataFrame], **added_columns: Column
) -> None:
    """Append rows that use their table's original schema, applying the same migrations as for stored rows.

    Args:
        added_columns: values for columns added by migrations; any that are omitted default to null.
    """
    with layer.update() as txn:
        converted_loads, lost_dfs = {}, [LOST_VALUES.empty(layer.spark)]
        for table, df in loads.items():
            migrations = get_migration_history(table, txn.notes)
            df, lost_values = _apply_alterations(
                (migrations[0].before if migrations else table).conform(df), migrations
            )
            converted_loads[txn.declaration(table)] = df.withColumns(added_columns)
            lost_dfs += lost_values.values()
        txn.append_all(
            {**converted_loads, LOST_VALUES: reduce(DataFrame.union, lost_dfs)}
        )


def _apply_alterations(
    df: DataFrame, migrations: Sequence[Alteration]
) -> tuple[DataFrame, dict[Table, DataFrame]]:
    """Return the migrated DataFrame, plus the `LOST_VALUES` rows if any conversion is potentially lossy."""
    lost_dfs = []
    for migration in migrations:
        for index, change in enumerate(migration.changes):
            if isinstance(change, Retype) and change.can_lose_values(df):
                table = migration._replace(changes=migration.changes[:index]).after
                if change.column in table.key:
                    raise SchemaError(
                        f"{change.column} is in the key of {table.name}, and could lose values"
                    )
                failed_casts_df = df.filter(
                    isnotnull(change.column) & isnull(change.value(df))
                )
                row_key = to_json(struct(*table.key))
                lost_dfs.append(
                    failed_casts_df.select(
                        lit(table.name), row_key, lit(change.column), change.column
                    )
                )
            df = change.convert(df)
    return df, (
        {LOST_VALUES: reduce(DataFrame.union, lost_dfs).toDF(*LOST_VALUES.columns)}
        if lost_dfs
        else {}
    )
