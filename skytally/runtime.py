"""Utilities for Spark session setup, shared scratch storage, caching and materialization."""

import os
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

T = TypeVar("T")

# Spark's maximum file split size, and the minimum input size that justifies a separate task.
_FILE_SPLIT_BYTES = 128 * 1024 * 1024
_MIN_TASK_BYTES = 64 * 1024

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every Column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs repeat plans. These two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Reference counts, across all threads, for each setting applied by `session_defaults`.
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("skytally")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not explicitly configured on the session."""
    with _conf_ref_counts_lock:
        keys = [
            k
            for k in settings
            if _conf_ref_counts[spark, k] or spark.conf.get(k, None) is None
        ]
        for key in keys:
            _conf_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _conf_ref_counts_lock:
            for key in keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this checkout to the workers' PYTHONPATH. The directory must be accessible to them."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder that every executor can reach, under `spark.checkpoint.dir`."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/skytally/{prefix}-{uuid.uuid4().hex}"


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skytally-"))
    return sc.getCheckpointDir()


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to shared scratch storage and read it back.

    The result has no lineage, survives executor loss, and has size statistics that let Spark
    choose between a broadcast join and a shuffle join.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, or a huge value if unknown."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_if_small(frame: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small DataFrame with few input files to parallelize expensive per-row work."""
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(frame)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    needs_repartition = (
        size_bytes < num_cores * _FILE_SPLIT_BYTES
        and len(frame.inputFiles()) < num_partitions
    )
    return frame.repartition(num_partitions, unique_key) if needs_repartition else frame


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer prune joins and unions involving it."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` within a `with` block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
