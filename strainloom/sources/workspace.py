"""Intermediate tables stored in the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from strainloom.session import copy_session, map_in_parallel, is_local, rows_per_task
from strainloom.sources.storage import Storage

# A scratch table is read only after its write has returned, so it needs no _SUCCESS marker.
NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without that setting."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="strainloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Jobs use one as their default output path."""
    return f"{_scope.get() or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block on exit. Results must be consumed within the block."""
    with Storage(spark).own_folder(get_checkpoint_dir(spark), "scope") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet to truncate their lineage, and read them back in `spark` (default: their own session).

    Unlike a checkpoint, a Parquet table gives downstream plans accurate size statistics and supports column pruning.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_in_small_partitions(rows: DataFrame, growth: int = 1) -> DataFrame:
    """Materialize `rows` for operations whose memory use scales with partition size, e.g. high-cardinality grouping.

    The data is read back in a copied session whose scan and shuffle parallelism scales with the row count, assuming
    `growth` intermediate rows per input row. To switch back, `materialize` the result in the original session.
    """
    spark = rows.sparkSession
    path = scratch_path(rows.sparkSession, "table")
    rows_per_partition = max(rows_per_task(spark) // growth, 1)
    tuned_session = copy_session(spark)
    rows.write.options(
        **NO_SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=rows_per_partition
    ).parquet(path)
    materialized_df = tuned_session.read.schema(rows.schema).parquet(path)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        materialized_df.count() // rows_per_partition + 1,
    )
    tuned_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    tuned_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    # Set the open cost to the maximum partition size so that Spark never packs multiple files into one task.
    tuned_session.conf.set(
        "spark.sql.files.openCostInBytes",
        tuned_session.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    return materialized_df


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return map_in_parallel(dfs[0].sparkSession, materialize, dfs)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage like `materialize`, but preserve partitioning and ordering."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame, int], DataFrame | None],
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Apply `step(state, iteration)`, counting from 1, until it returns None, and return the final state.

    Each new state is persisted with `store`. An iteration's scratch data is deleted once the next iteration
    completes, so storage use does not grow with the number of iterations.
    """
    spark = state.sparkSession
    with ExitStack() as previous_stack:
        for iteration in count(1):
            with ExitStack() as current_stack:
                token = _scope.set(
                    current_stack.enter_context(
                        Storage(spark).own_folder(get_checkpoint_dir(spark), "pass")
                    )
                )
                try:
                    next_state = step(state, iteration)
                    state = state if next_state is None else store(next_state)
                finally:
                    _scope.reset(token)
                if next_state is None:
                    return materialize(state)
                previous_stack.close()
                previous_stack.enter_context(current_stack.pop_all())
