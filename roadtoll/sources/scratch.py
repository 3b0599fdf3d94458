"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadtoll.session import run_concurrently, setting
from roadtoll.sources.files import Folder
from roadtoll.sources.layer import Layer

WIDE_TABLE_MIN_COLUMNS = 32
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_active_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "open_steps", default=None
)


def _shared_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadtoll-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A new folder under `spark.checkpoint.dir`, for the output of a job that was given no target."""
    return _shared_folder(spark).new_subfolder(f"roadtoll-{purpose}")


def new_layer(spark: SparkSession, purpose: str) -> Layer:
    return Layer(spark, new_workspace(spark, purpose))


def materialize(
    rows: DataFrame | Sequence[DataFrame], rows_per_file: int = 0
) -> DataFrame:
    """Compute `rows` once, into Parquet under `spark.checkpoint.dir`, and read them back.

    This cuts the lineage as a checkpoint does. In addition later reads prune columns, and Spark knows the
    true size when it chooses between a broadcast and a shuffle. The files go when the application ends.
    Each task writes one file, unless `rows_per_file` is given. Rows that come in parts get a job for each part.
    """
    dfs = [rows] if isinstance(rows, DataFrame) else rows
    folder = _shared_folder(dfs[0].sparkSession).new_subfolder(
        "roadtoll-scratch", until_exit=True
    )
    return _write_and_read(dfs, folder, rows_per_file)


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and delete the upstream shuffle files. Intended for jobs with many large steps."""
    cleanup_stack = _active_cleanup_stack.get()
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return (
            cleanup_stack.enter_context(materialized(rows))
            if cleanup_stack
            else materialize(rows)
        )


@contextmanager
def settled(rows: DataFrame, rows_per_file: int = 0) -> Iterator[DataFrame]:
    """Like `materialize_and_clean_shuffle`, but delete the scratch files when the block exits."""
    with ExitStack() as cleanup_stack:
        with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
            materialized_df = cleanup_stack.enter_context(
                materialized(rows, rows_per_file)
            )
        yield materialized_df


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete the files `materialize_and_clean_shuffle` wrote in the block. Use `materialize` to keep a result."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(
            _active_cleanup_stack.reset, _active_cleanup_stack.set(cleanup_stack)
        )
        yield


def write_scratch_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file under `spark.checkpoint.dir` and return its path. It goes when the application ends."""
    folder = Folder(
        spark, _shared_folder(spark).new_subfolder("roadtoll-scratch", until_exit=True)
    )
    folder.create_file(name, content)
    return f"{folder.path}/{name}"


@contextmanager
def materialized(
    rows: DataFrame | Sequence[DataFrame], rows_per_file: int = 0
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the block exits. Intended for long-running jobs such as streams."""
    dfs = [rows] if isinstance(rows, DataFrame) else rows
    with _shared_folder(dfs[0].sparkSession).temporary_subfolder(
        "roadtoll-scratch"
    ) as folder:
        yield _write_and_read(dfs, folder, rows_per_file)


def _parquet_statistics_options(rows: DataFrame) -> dict[str, bool]:
    """Return options that disable Parquet statistics for wide scratch tables, where they slow writes and reads are full scans."""
    options = ("parquet.column.statistics.enabled", "parquet.size.statistics.enabled")
    return (
        dict.fromkeys(options, False)
        if len(rows.columns) >= WIDE_TABLE_MIN_COLUMNS
        else {}
    )


def _write_and_read(
    dfs: Sequence[DataFrame], folder: str, rows_per_file: int
) -> DataFrame:
    spark = dfs[0].sparkSession
    paths = [f"{folder}/rows-{index}" for index in range(len(dfs))]
    writers = (
        df.write.options(
            maxRecordsPerFile=rows_per_file, **_parquet_statistics_options(df)
        )
        for df in dfs
    )
    write_jobs = [partial(writer.parquet, path) for writer, path in zip(writers, paths)]
    if len(write_jobs) > 1:
        run_concurrently(spark, write_jobs)
    else:
        write_jobs[0]()
    return spark.read.schema(dfs[0].schema).parquet(*paths)
