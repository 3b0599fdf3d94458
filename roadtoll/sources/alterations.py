"""Schema evolution for stored tables, including reads of files written with an older schema.

Schema changes never rewrite files. A layer records each migration with the version that applied it. Older files are
read with their original schema, and later migrations are applied as a projection, so predicate pushdown still works.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from roadtoll.errors import SchemaError
from roadtoll.functions.dates import iso_day
from roadtoll.functions.text import number, whole_number
from roadtoll.schemas import Table

# Layer metadata key that holds each table's migrations, as serialized by `Alteration.noted`.
MIGRATIONS_KEY = "alterations"

# Lossless widening casts for each type. Any type can also be cast to string.
_WIDENING_CASTS = {
    "tinyint": ("smallint", "int", "bigint", "float", "double"),
    "smallint": ("int", "bigint", "float", "double"),
    "int": ("bigint", "double"),
    "bigint": (),
    "float": ("double",),
    "double": (),
    "boolean": (),
    "date": ("timestamp_ntz",),
    "timestamp_ntz": (),
    "string": (),
}
# Strings are parsed with the same rules as source values. Unparseable values become null.
_STRING_PARSERS = {
    "int": whole_number,
    "bigint": whole_number,
    "double": number,
    "date": iso_day,
}


@dataclass(frozen=True)
class Rename:
    column: str
    to: str

    def declare(self, types: dict[str, str]) -> dict[str, str]:
        _require(self.column in types, self.column, "is no column")
        _require_unused_name(self.to, types)
        return {
            self.to if column == self.column else column: dtype
            for column, dtype in types.items()
        }

    def convert(self, df: DataFrame) -> DataFrame:
        return df.withColumnRenamed(self.column, self.to)


@dataclass(frozen=True)
class Retype:
    """Widen a column's type, cast it to string, or parse a string column as a number or date."""

    column: str
    to: str

    def declare(self, types: dict[str, str]) -> dict[str, str]:
        _require(self.column in types, self.column, "is no column")
        old_type = types[self.column]
        allowed = {
            old_type,
            "string",
            *_WIDENING_CASTS[old_type],
            *(_STRING_PARSERS if old_type == "string" else ()),
        }
        _require(
            self.to in allowed,
            self.column,
            f"can't be narrowed from {old_type} to {self.to}",
        )
        return types | {self.column: self.to}

    def can_lose_values(self, df: DataFrame) -> bool:
        return dict(df.dtypes)[self.column] == "string" != self.to

    def value(self, df: DataFrame) -> Column:
        parser = _STRING_PARSERS[self.to] if self.can_lose_values(df) else col
        return parser(self.column).cast(self.to)

    def convert(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, self.value(df))


@dataclass(frozen=True)
class Add:
    """Append a column that is null for existing rows."""

    column: str
    kind: str

    def declare(self, types: dict[str, str]) -> dict[str, str]:
        _require_unused_name(self.column, types)
        _require(
            self.kind in _WIDENING_CASTS,
            self.column,
            f"can't have the type {self.kind}",
        )
        return types | {self.column: self.kind}

    def convert(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, lit(None).cast(self.kind))


SchemaChange = Rename | Retype | Add
SCHEMA_CHANGE_TYPES = {
    change_type.__name__.lower(): change_type for change_type in (Rename, Retype, Add)
}


def _require(condition: bool, column: str, message: str) -> None:
    if not condition:
        raise SchemaError(f"{column} {message}")


def _require_unused_name(name: str, types: dict[str, str]) -> None:
    _require(
        bool(re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII)),
        name,
        "is no valid column name",
    )
    _require(name.lower() not in map(str.lower, types), name, "is a column already")


class Alteration(NamedTuple):
    """The ordered schema changes that one layer version applied to the table definition `before`."""

    version: int
    before: Table
    changes: Sequence[SchemaChange]

    @property
    def after(self) -> Table:
        """The migrated table definition. Raises a SchemaError naming the column if a change is invalid."""
        types, key = self.before.types, self.before.key
        for change in self.changes:
            types = change.declare(types)
            if isinstance(change, Rename):
                key = tuple(
                    change.to if column == change.column else column for column in key
                )
        return replace(
            self.before, ddl=", ".join(map(" ".join, types.items())), key=key
        )

    def noted(self) -> dict:
        changes = [
            [type(change).__name__.lower(), asdict(change)] for change in self.changes
        ]
        return {
            "version": self.version,
            "ddl": self.before.ddl,
            "key": self.before.key,
            "changes": changes,
        }


def get_migration_history(table: Table, metadata: dict) -> list[Alteration]:
    """Return the table's migrations from the layer metadata, oldest first."""
    return [
        Alteration(
            entry["version"],
            replace(table, ddl=entry["ddl"], key=tuple(entry["key"])),
            [
                SCHEMA_CHANGE_TYPES[change_type](**fields)
                for change_type, fields in entry["changes"]
            ],
        )
        for entry in metadata.get(MIGRATIONS_KEY, {}).get(table.name, [])
    ]


def read_with_migrations(
    migrations: Sequence[Alteration],
    versions: dict[str, int],
    read: Callable[[Table, list[str]], DataFrame],
) -> DataFrame:
    """Read folders into one DataFrame with the latest schema.

    `versions` maps each folder to the layer version that wrote it.
    """
    remaining, df = versions, None
    for migration in migrations:
        older_folders = [
            folder
            for folder, version in remaining.items()
            if version < migration.version
        ]
        remaining = {
            folder: version
            for folder, version in remaining.items()
            if version >= migration.version
        }
        older_df = read(migration.before, older_folders)
        df = older_df if df is None else df.unionByName(older_df)
        for change in migration.changes:
            df = change.convert(df)
    return df.unionByName(read(migrations[-1].after, list(remaining)))
