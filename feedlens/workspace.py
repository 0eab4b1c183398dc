"""Materialize intermediate tables on the cluster's shared storage.

A result read by several steps is written once as Parquet under ``spark.checkpoint.dir``. Unlike
a cached DataFrame, the table survives executor loss, truncates the lineage of iterative jobs
and gives the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from feedlens.filesystem import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Names of the tables to delete when the innermost :func:`released_afterwards` block exits.
_TO_RELEASE: ContextVar[list[str] | None] = ContextVar(
    "tables to release", default=None
)


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="feedlens-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return _local_temp_dir().name


@cache
def _create_scratch_dir(spark: SparkSession, shared: str) -> Folder:
    return Folder(spark, shared).make_temporary_child(f"feedlens-{uuid.uuid4().hex}")


def _session_scratch_dir(spark: SparkSession) -> Folder:
    return _create_scratch_dir(spark, get_checkpoint_dir(spark))


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory.

    The path is deleted when the enclosing :func:`released_afterwards` block or the application exits.
    """
    name = f"{label}-{uuid.uuid4().hex}"
    if (pending_cleanup := _TO_RELEASE.get()) is not None:
        pending_cleanup.append(name)
    return f"{_session_scratch_dir(spark).path}/{name}"


@contextmanager
def released_afterwards(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside this block on exit."""
    table_names: list[str] = []
    token = _TO_RELEASE.set(table_names)
    try:
        yield
    finally:
        _TO_RELEASE.reset(token)
        for name in table_names:
            _session_scratch_dir(spark).remove_child(name)


def _write_and_read_back(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Eagerly write ``rows`` to the shared scratch directory and read them back.

    ``compression`` overrides the session's Parquet codec.
    """
    return _write_and_read_back(
        rows, scratch_path(rows.sparkSession, label), compression
    )


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """:func:`materialize` the result of ``build``, then delete the intermediate tables it wrote."""
    path = scratch_path(spark, label)
    with released_afterwards(spark):
        return _write_and_read_back(build(), path)


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """:func:`materialize` ``rows`` and collect the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs), label), observation.get


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        make_inheritable = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, make_inheritable(step)) for step in steps
        ]
        return [future.result() for future in futures]
