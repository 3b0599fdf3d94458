"""Access to the input tables used by jobs and queries."""

import hashlib
from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from roadtoll import schemas
from roadtoll.operators.codebook import Codebook
from roadtoll.schemas import Table
from roadtoll.sources.files import Folder
from roadtoll.sources.layer import Layer, Snapshot


class Silver:
    """The four normalized Silver tables, backed by any reader. For example, `Silver(snapshot.read)` reads a layer.

    Tables are loaded lazily, since even listing the files of a large table is slow.
    """

    def __init__(self, read_table: Callable[[Table], DataFrame]):
        self._open = cache(read_table)

    @classmethod
    def of(
        cls,
        accidents: DataFrame,
        lieux: DataFrame,
        vehicules: DataFrame,
        usagers: DataFrame,
    ) -> "Silver":
        return cls(
            dict(zip(schemas.SILVER_TABLES, (accidents, lieux, vehicules, usagers))).get
        )

    @property
    def accidents(self) -> DataFrame:
        return self._open(schemas.ACCIDENTS)

    @property
    def lieux(self) -> DataFrame:
        return self._open(schemas.LIEUX)

    @property
    def vehicules(self) -> DataFrame:
        return self._open(schemas.VEHICULES)

    @property
    def usagers(self) -> DataFrame:
        return self._open(schemas.USAGERS)

    def by_table(self) -> dict[Table, DataFrame]:
        return {table: self._open(table) for table in schemas.SILVER_TABLES}

    def with_accidents(self, accidents: DataFrame) -> "Silver":
        """Return a copy with the accidents table replaced and the other tables unchanged."""
        return Silver(
            lambda table: accidents if table == schemas.ACCIDENTS else self._open(table)
        )


class Inputs:
    """A folder that holds each input table as a file or folder named `<name>.parquet`.

    If the folder also contains a `bronze` or `silver` layer, that layer takes precedence over the plain Parquet tables.

    Tables are loaded lazily. By default they are read with their declared schema, which doesn't trigger a
    Spark job. Jobs that write pass `verify=True` to validate the file schema against the declared one
    first, since Parquet would otherwise read a missing column as nulls.
    """

    def __init__(self, spark: SparkSession, folder: str, *, verify: bool = False):
        self.spark = spark
        self._folder = Folder(spark, folder)
        self._verify = verify

    def path(self, table: Table) -> str:
        return f"{self._folder.path}/{table.name}.parquet"

    def as_written(self, table: Table) -> DataFrame:
        """Read the table with the schema inferred from its files, including any undeclared columns."""
        return self.spark.read.parquet(self.path(table))

    def read(self, table: Table) -> DataFrame:
        if self._verify:
            table.verify(self.as_written(table), allow_undeclared=True)
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def fingerprint(self, *tables: Table) -> str:
        """Return a fingerprint of the tables' file metadata that changes when they are overwritten or appended to."""
        summaries = [self._folder.summary(f"{table.name}.parquet") for table in tables]
        digest = hashlib.sha256(
            repr((self._folder.path, summaries)).encode()
        ).hexdigest()
        return f"{'+'.join(table.name for table in tables)}@{digest[:16]}"

    def bronze_locations(self) -> list[str]:
        """Return the paths of this folder's Bronze data, or an empty list if nothing has been ingested yet."""
        snapshot = self._layer("bronze")
        if snapshot.version or not self._folder.has(f"{schemas.BRONZE.name}.parquet"):
            return snapshot.locations(schemas.BRONZE)
        schemas.BRONZE.verify(self.as_written(schemas.BRONZE), allow_undeclared=True)
        return [self.path(schemas.BRONZE)]

    def _layer(self, name: str) -> Snapshot:
        return Layer(self.spark, f"{self._folder.path}/{name}").snapshot()

    @cached_property
    def bronze(self) -> DataFrame:
        snapshot = self._layer("bronze")
        return (
            snapshot.read(schemas.BRONZE)
            if snapshot.version
            else self.read(schemas.BRONZE)
        )

    @cached_property
    def silver(self) -> Silver:
        snapshot = self._layer("silver")
        return Silver(
            snapshot.read
            if snapshot.version
            else lambda table: self.read(schemas.SILVER_TO_STORED[table])
        )

    @cached_property
    def communes(self) -> DataFrame:
        return self.read(schemas.COMMUNES)

    @cached_property
    def codebook(self) -> Codebook:
        return Codebook(self.read(schemas.CODE_LABELS))

    @cached_property
    def vehicle_categories(self) -> DataFrame:
        return self.read(schemas.VEHICLE_CATEGORIES)

    @cached_property
    def code_documents(self) -> DataFrame:
        return self.read(schemas.CODE_DOCUMENTS)
