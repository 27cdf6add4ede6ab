"""Materialize intermediate results on shared storage so that they survive executor loss."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from saleday.sources.folders import TemporaryFolder
from saleday.sources.sizes import is_plain_scan

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")
_table_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the session names in spark.checkpoint.dir.

    Only a session in a single JVM may leave it unset. It then works in the folder that Spark
    keeps for the application's files and removes when the application stops.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return (root or SparkFiles.getRootDirectory()).rstrip("/")


def resolve_job_folder(
    spark: SparkSession, job: str, out_dir: str | None = None
) -> str:
    """Return a job's output folder: `out_dir` if given, else a new path under the shared root."""
    return (
        str(out_dir)
        if out_dir
        else f"{get_shared_root(spark)}/{job}-{uuid.uuid4().hex}"
    )


def _create_temp_folder(
    spark: SparkSession, scope: list[TemporaryFolder]
) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_shared_root(spark))
    scope.append(folder)
    return folder


def _write(rows: DataFrame, scope: list[TemporaryFolder]) -> DataFrame:
    folder = _create_temp_folder(rows.sparkSession, scope)
    rows.write.parquet(f"{folder.path}/rows")
    table = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _table_folders[table] = folder
    return table


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new path under the shared root, deleted on `scratch_scope` or application exit."""
    return f"{_create_temp_folder(spark, _scoped_folders.get([])).path}/rows"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table, unless it is already a plain scan.

    This truncates the lineage like a checkpoint. It also enables column pruning for readers and
    gives Spark accurate size statistics before it picks a join strategy.
    """
    return rows if is_plain_scan(rows) else write_scratch_table(rows)


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but always write a new table, which `drop_scratch_tables` can delete."""
    return _write(rows, _scoped_folders.get([]))


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables, such as those from a loop's previous iteration.

    The tables must come from `write_scratch_table` or the function yielded by `scratch_scope`.
    """
    for table in tables:
        _table_folders.pop(table).remove()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete scratch tables created in a block when it exits, rather than on application exit.

    Yields a function that materializes a result in the parent scope so that it outlives the block.
    """
    parent_scope = _scoped_folders.get([])
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield lambda rows: _write(rows, parent_scope)
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
