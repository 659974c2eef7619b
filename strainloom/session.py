"""SparkSession helpers and the configuration that the jobs are tuned for."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

TASK_ROWS_SETTING = "spark.strainloom.rowsPerTask"
DEFAULT_TASK_ROWS = 1_000_000

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rendering links multiplies a partition's size, so even small partitions benefit from a separate task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Beyond 2,000 shuffle partitions Spark averages block sizes, which would hide hot keys from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state has an entry per strain or change, so store it on disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A rebuilt link list can reach 100 kB, so the default batch of 4,096 rows is too large.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Push longer IN lists down to Parquet as individual values, so lookups of thousands of keys still skip pages.
    "spark.sql.parquet.pushdown.inFilterThreshold": "100",
    # Iterative and batched jobs reuse more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; `settings` overrides them."""
    builder = SparkSession.builder.appName("strainloom").config(
        map=RECOMMENDED_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def copy_session(spark: SparkSession) -> SparkSession:
    """Create a session with a copy of the configuration, which can be changed without affecting the original."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single process with a fixed number of cores)."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which is also the number of salt buckets for a hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the target rows per task for steps whose parallelism scales with row count."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def map_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to the items concurrently, so small, independent Spark jobs do not leave the cluster idle."""
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently using `map_in_parallel`."""
    return map_in_parallel(spark, lambda step: step(), steps)
