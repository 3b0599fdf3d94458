"""Helpers for running NumPy code over a DataFrame in batches of bounded text size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, sha2, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadtoll.llm.arrays import run_offsets, run_start_mask
from roadtoll.sources.scratch import write_scratch_file

# Sized so that a slice's working arrays roughly fit in the CPU cache.
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 64

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()


def select_id_and_text(docs: DataFrame, *extra_cols) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols`, so other input columns cannot collide with an operator's own."""
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )


def select_docs_with_id(docs: DataFrame, *extra_cols) -> DataFrame:
    """Apply `select_id_and_text` and drop rows with a null id, which cannot be linked to other rows."""
    return select_id_and_text(docs, *extra_cols).where(col("doc_id").isNotNull())


def derive_corpus_hash_key(docs: DataFrame) -> int:
    """Derive a deterministic key for hashing words. It depends on every text, so no document author can predict it."""
    text_hash = conv(substring(sha2("text", 256), 1, 16), 16, 10).cast("decimal(28, 0)")
    return int(docs.agg(F.sum(text_hash)).first()[0] or 0) % 2**64


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors. If it was loaded from an archive, they already have it."""
    sc = spark.sparkContext
    if sc.applicationId not in _shipped_app_ids and _PACKAGE.is_dir():
        sc.addPyFile(
            write_scratch_file(spark, f"{_PACKAGE.name}-sources.zip", _zip_package())
        )
        _shipped_app_ids.add(sc.applicationId)


@cache
def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                path.relative_to(_PACKAGE.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()


class OutputSchema:
    """The output schema of a Python task, with helpers for building matching Arrow data."""

    def __init__(self, spark: SparkSession, schema: str | StructType):
        ship_package(spark)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._arrow_schema = to_arrow_schema(self.schema)

    def batch(self, columns: Sequence) -> pa.RecordBatch:
        """Build a record batch from Arrow arrays, NumPy arrays or lists, given in schema order."""
        arrow_types = self._arrow_schema.types
        arrays = [
            _as_array(column, arrow_type)
            for column, arrow_type in zip(columns, arrow_types, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=self._arrow_schema)

    def table(self, columns: Sequence) -> pa.Table:
        return pa.Table.from_batches([self.batch(columns)])


def _as_array(column, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return (
        column.cast(arrow_type)
        if isinstance(column, pa.Array)
        else pa.array(column, arrow_type)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `slice_bytes` in the `text` column. Individual texts are never split."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        boundaries = run_offsets(
            run_start_mask(np.cumsum(row_sizes, dtype=np.int64) // slice_bytes)
        )
        for start, end in zip(boundaries[:-1], boundaries[1:]):
            yield batch.slice(start, end - start)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of `df`. It must return columns matching `schema`."""
    output = OutputSchema(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: (
            output.batch(func(batch)) for batch in slice_batches(batches, slice_bytes)
        ),
        output.schema,
    )
