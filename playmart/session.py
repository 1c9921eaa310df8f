"""Spark session configuration, concurrent jobs, and shared scratch space for truncating lineage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from playmart.sources.files import Location

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when AQE finds all partitions of one side small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Record skewed block sizes accurately; shuffles with many partitions otherwise report averages.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Write the accepted and rejected partitions concurrently to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Iterative jobs and micro-batches reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site per expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("playmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def map_concurrently(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Map ``func`` over ``items`` in a thread pool so that the Spark jobs run concurrently.

    Waits for all calls to finish before raising the first exception, if any.
    """
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a new path in the shared folder that ``spark.checkpoint.dir`` points to."""
    return f"{_temporary_folder.get() or _get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch data to a temporary directory that is deleted on exit.

    Write or collect results inside the block, since lazy DataFrames may still depend on that data.
    """
    with Location(spark, _get_checkpoint_dir(spark)).temporary("run") as temp_dir:
        token = _temporary_folder.set(temp_dir.path)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def materialize(rows: DataFrame, purpose: str = "rows") -> DataFrame:
    """Write ``rows`` to shared scratch space as Parquet and read it back to truncate lineage.

    The result survives executor loss, and its file sizes give the optimizer size statistics for
    choosing downstream join strategies.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame], purpose: str = "rows"
) -> DataFrame:
    """Materialize ``build_df()``, then clean up its intermediate tables and shuffle files."""
    path = scratch_path(spark, purpose)
    with temporary_scratch(spark), default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")
