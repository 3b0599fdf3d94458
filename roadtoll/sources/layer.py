"""Atomic publishing of Parquet tables: write to new folders, verify, then commit a version manifest.

    <layer>/<table>/load=<id>/[<partition>=<value>/]part-*.parquet
    <layer>/versions/<number>.json

The latest manifest lists the folders or files of each table. Published files are never modified or deleted,
so readers see a consistent snapshot even if a job fails, and a job can read the table it is overwriting.
A layer supports only one writer at a time.
"""

import bisect
import json
import logging
import time
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from roadtoll.errors import ConcurrentUpdateError, RebuildNeededError, SchemaError
from roadtoll.schemas import Table
from roadtoll.session import run_concurrently
from roadtoll.sources.alterations import get_migration_history, read_with_migrations
from roadtoll.sources.files import Folder

log = logging.getLogger(__name__)

MAX_FOLDERS = 32
SEARCHED_ROW_GROUP_ROWS = 250_000


class Snapshot:
    """A read-only view of one version of a layer. Version 0 means nothing has been published yet.

    Attributes:
        notes: job metadata committed with the tables, such as load progress.
        run_log: `nb_rows` and `seconds` for each table written in this version.
    """

    def __init__(self, spark: SparkSession, folder: Folder, version: int | None = None):
        self.spark = spark
        self._folder = folder
        self.version = _find_latest_version(folder) if version is None else version
        manifest = (
            json.loads(folder.read_text(_version_file_path(self.version)))
            if self.version
            else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self.run_log: dict[str, dict[str, float]] = manifest.get("run_log", {})
        self._folders: dict[str, list[str]] = manifest.get("tables", {})

    def __contains__(self, table: Table) -> bool:
        return table.name in self._folders

    def read(self, table: Table) -> DataFrame:
        """Read a table, with partition pruning. Return an empty DataFrame if it was never written."""
        return self._read(table, self._folders.get(table.name, []))

    def read_all(self, tables: Iterable[Table]) -> dict[Table, DataFrame]:
        return {table: self.read(table) for table in tables}

    def read_partitions(
        self, table: Table, predicate: Callable[[str], bool]
    ) -> DataFrame:
        """Read the partitions matching `predicate`, plus any attached files, which are unpartitioned."""
        folder_partitions = (
            (folder, _parse_partition_value(table, folder))
            for folder in self._folders.get(table.name, [])
        )
        return self._read(
            table,
            [
                folder
                for folder, partition in folder_partitions
                if partition is None or predicate(partition)
            ],
        )

    def read_added(self, table: Table, since_version: int) -> DataFrame:
        """Read the rows appended after `since_version`, without opening older files.

        Raises:
            RebuildNeededError: if rows from that version have since been overwritten.
        """
        previous = set(
            Snapshot(self.spark, self._folder, since_version)._folders.get(
                table.name, []
            )
        )
        current = self._folders.get(table.name, [])
        if not previous.issubset(current):
            raise RebuildNeededError(
                f"{table.name} was rewritten after version {since_version}"
            )
        return self._read(
            table, [folder for folder in current if folder not in previous]
        )

    def read_changes(
        self, table: Table, since_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the files removed since `since_version`, and the rows of the files added."""
        previous = Snapshot(self.spark, self._folder, since_version)
        before, after = (
            set(snapshot._folders.get(table.name, [])) for snapshot in (previous, self)
        )
        removed, added = before - after, after - before
        if removed:
            removed, added = (
                {file for name in names for file in self._files(table, name)}
                for names in (removed, added)
            )
        return self._read(table, sorted(removed - added)), self._read(
            table, sorted(added - removed)
        )

    def locations(self, table: Table) -> list[str]:
        """Return the paths of the table's Parquet folders, for external readers."""
        return self._paths(table, self._folders.get(table.name, []))

    def declaration(self, table: Table) -> Table:
        """Return the table definition with all schema migrations applied."""
        migrations = get_migration_history(table, self.notes)
        return migrations[-1].after if migrations else table

    def _read(self, table: Table, folders: list[str]) -> DataFrame:
        if not (migrations := get_migration_history(table, self.notes)):
            return self._read_as_written(table, folders)
        df = read_with_migrations(
            migrations,
            {folder: _parse_folder_version(folder) for folder in folders},
            self._read_as_written,
        )
        table.verify(df, allow_undeclared=True)
        return df.select(*table.columns)

    def _read_as_written(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.ddl)
        if table.partition_by not in table.columns:
            return reader.parquet(*self._paths(table, folders))
        reader = reader.option("basePath", f"{self._folder.path}/{table.name}")
        return reader.parquet(*self._paths(table, folders)).selectExpr(*table.columns)

    def _files(self, table: Table, folder: str) -> list[str]:
        file_names = (
            []
            if folder.endswith(".parquet")
            else self._folder.names(f"{table.name}/{folder}")
        )
        return [f"{folder}/{name}" for name in file_names] or [folder]

    def _paths(self, table: Table, folders: list[str]) -> list[str]:
        """Resolve full paths. Managed folders are stored as relative paths so that the layer can be moved."""
        return [
            (
                f"{self._folder.path}/{table.name}/{name}"
                if name.startswith("load=")
                else name
            )
            for name in folders
        ]


class Transaction(Snapshot):
    """The uncommitted next version of a layer. Its writes are visible only to its own reads until published.

    Every write is verified by reading it back, and returns the row count.
    """

    def __init__(self, spark: SparkSession, folder: Folder):
        super().__init__(spark, folder)
        self.version += 1
        self.run_log = {}
        self._last_written: dict[str, list[str]] = {}

    def read_last_written(self, table: Table) -> DataFrame:
        """Read the rows from this transaction's latest write to the table."""
        return self._read(table, self._last_written[table.name])

    def attach(self, table: Table, paths: Iterable[str]) -> None:
        """Register existing Parquet files in an unpartitioned table without copying them."""
        self._folders.setdefault(table.name, []).extend(
            Folder(self.spark, path).path for path in paths
        )

    def replace(self, table: Table, df: DataFrame) -> int:
        self._folders[table.name], count = self._write(table, df)
        return count

    def append(self, table: Table, df: DataFrame) -> int:
        new_folders, count = self._write(table, df)
        self._folders.setdefault(table.name, []).extend(new_folders)
        return count

    def replace_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> dict[Table, int]:
        """Overwrite several tables concurrently."""
        return self._for_all(self.replace, dfs_by_table)

    def append_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> dict[Table, int]:
        """Append to several tables concurrently."""
        return self._for_all(self.append, dfs_by_table)

    def insert_absent(self, table: Table, df: DataFrame) -> int:
        """Append the rows whose key is not already in the table. Keys must be unique in `df`."""
        return self.append(table, _null_safe_anti_join(df, self.read(table), table.key))

    def upsert(self, table: Table, df: DataFrame) -> int:
        """Upsert `df` by key, rewriting the whole table. `df` is read twice."""
        return self.replace(
            table, _null_safe_anti_join(self.read(table), df, table.key).unionByName(df)
        )

    def replace_partitions(
        self, table: Table, partitions: Collection[str], df: DataFrame
    ) -> int:
        """Overwrite the given partitions with the matching rows of `df`. Other partitions are untouched."""
        new_folders, count = self._write(
            table, df.filter(col(table.partition_by).isin(*partitions))
        )
        existing = self._folders.get(table.name, [])
        self._folders[table.name] = [
            name
            for name in existing
            if _parse_partition_value(table, name) not in partitions
        ] + new_folders
        return count

    def rewrite_files(
        self,
        table: Table,
        file_names: Collection[str],
        transform: Callable[[DataFrame], DataFrame | list[DataFrame]],
    ) -> None:
        """Rewrite the named files by applying `transform` to their rows, with one job per returned DataFrame."""
        result_paths, files_to_rewrite = [], []
        for folder in self._folders[table.name]:
            files = self._files(table, folder)
            unchanged_files = [
                file for file in files if file.rpartition("/")[2] not in file_names
            ]
            result_paths += [folder] if unchanged_files == files else unchanged_files
            files_to_rewrite += sorted(set(files) - set(unchanged_files))
        transformed = transform(self._read(table, files_to_rewrite))
        for df in [transformed] if isinstance(transformed, DataFrame) else transformed:
            result_paths += self._write(table, df)[0]
        self._folders[table.name] = result_paths

    def compact(self, table: Table) -> None:
        """If an unpartitioned table has more than `MAX_FOLDERS` folders, compact the smaller half into one."""
        existing = self._folders.get(table.name, [])
        folders = [name for name in existing if not name.endswith(".parquet")]
        if len(folders) > MAX_FOLDERS:
            by_size = sorted(
                folders,
                key=lambda folder: self._folder.summary(f"{table.name}/{folder}")[1],
            )
            small_folders = by_size[: -(MAX_FOLDERS // 2)]
            compacted, _ = self._write(
                table, self._read(table, small_folders).hint("rebalance")
            )
            self._folders[table.name] = [
                name for name in existing if name not in small_folders
            ] + compacted

    def publish(self) -> None:
        manifest = dict(
            version=self.version,
            tables=self._folders,
            notes=self.notes,
            run_log=self.run_log,
        )
        try:
            self._folder.create_text(
                _version_file_path(self.version), json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"{self._folder.path} changed while this job ran"
            ) from error

    def _for_all(
        self, write: Callable, dfs_by_table: Mapping[Table, DataFrame]
    ) -> dict[Table, int]:
        counts = run_concurrently(
            self.spark,
            (partial(write, table, df) for table, df in dfs_by_table.items()),
        )
        return dict(zip(dfs_by_table, counts))

    def _write(self, table: Table, df: DataFrame) -> tuple[list[str], int]:
        if self.declaration(table).types != table.types:
            raise SchemaError(
                f"{table.name} was altered, and is now declared as: {self.declaration(table).ddl}"
            )
        start_time = time.monotonic()
        load_folder = f"load=v{self.version}-{uuid.uuid4().hex[:12]}"
        df = table.conform(df)
        if table.partition_value:
            df = df.withColumn(table.partition_by, expr(table.partition_value))
        if table.partition_by and not table.searched_by:
            # Rebalance to avoid small files and to split a skewed partition across tasks.
            df = df.hint("rebalance", table.partition_by)
        writer = df.write.options(
            **_lookup_write_options(table.searched_by) if table.searched_by else {}
        )
        writer.parquet(
            f"{self._folder.path}/{table.name}/{load_folder}",
            partitionBy=table.partition_by,
        )
        folders = [load_folder]
        if table.partition_by:
            folders = [
                f"{load_folder}/{partition}"
                for partition in self._folder.names(f"{table.name}/{load_folder}")
            ]

        self._last_written[table.name] = folders
        count = self._read(table, folders).count()
        seconds = time.monotonic() - start_time
        self.run_log[table.name] = {"nb_rows": count, "seconds": seconds}
        log.info("%s: wrote %d rows in %.1f s", table.name, count, seconds)
        return folders if count else [], count


class Layer:
    """A folder of tables that are versioned together, such as Silver or Gold."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of `version`, by default the latest. Use one snapshot for consistent multi-table reads."""
        return Snapshot(self.spark, self._folder, version)

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction that commits its writes and metadata atomically on exit, unless the block raises."""
        transaction = Transaction(self.spark, self._folder)
        yield transaction
        transaction.publish()


def _lookup_write_options(column: str) -> dict[str, Any]:
    return {
        "parquet.block.row.count.limit": SEARCHED_ROW_GROUP_ROWS,
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.fpp#{column}": 0.001,
        "parquet.bloom.filter.adaptive.enabled": True,
    }


def _version_file_path(version: int) -> str:
    return f"versions/{version:012d}.json"


def _find_latest_version(folder: Folder) -> int:
    """Find the latest version by exponential search over the contiguous numbers, to avoid listing a stream's many manifests."""
    upper_bound = 1
    while folder.has(_version_file_path(upper_bound)):
        upper_bound *= 2
    versions = range(upper_bound // 2 + 1, upper_bound)
    return upper_bound // 2 + bisect.bisect(
        versions, False, key=lambda version: not folder.has(_version_file_path(version))
    )


def _parse_folder_version(folder: str) -> int:
    """Return the version that wrote a folder. Attached files get 0, so they predate every version."""
    return (
        int(folder.removeprefix("load=v").partition("-")[0])
        if folder.startswith("load=")
        else 0
    )


def _parse_partition_value(table: Table, folder: str) -> str | None:
    return folder.partition(f"/{table.partition_by}=")[2].partition("/")[0] or None


def _null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Return the rows of `left_df` whose key is not in `right_df`, using null-safe equality."""
    right_keys_df = right_df.selectExpr(
        *(f"`{column}` AS `_taken_{column}`" for column in key)
    )
    return left_df.join(
        right_keys_df,
        [expr(f"`{column}` <=> `_taken_{column}`") for column in key],
        "left_anti",
    )
