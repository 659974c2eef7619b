"""Utilities for distributing texts and models to Spark tasks."""

from __future__ import annotations

import os
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.llm.arrays import lengths_to_offsets
from strainloom.sources.tables import write_table
from strainloom.sources.workspace import materialize, scratch_path, scratch_scope

Model = TypeVar("Model")

BLOCK_BYTES = 2 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def tokenizer_file(name: str) -> str:
    """Return the path of a tokenizer file under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, the sanitized `text`, and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_cols,
    )


def stage(
    df: DataFrame, write: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Write a DataFrame to shared storage so it survives executor loss, and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return write(df)
    finally:
        if previous_value != "true":
            conf.set(SHUFFLE_CLEANUP, previous_value)


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` with `stage`, then delete its intermediate scratch tables."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return stage(compute(), lambda df: write_table(df, path))


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a bounded-size model with its class definition. Return a loader that tasks call to get a copy."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(broadcast.value)


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most `max_bytes` in `column`, or a single oversized row, to bound task memory."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def map_blocks(
    df: DataFrame,
    model: Model,
    compute: Callable[[Model, pa.RecordBatch], dict],
    schema: str,
    column: str = "text",
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply a model to each block from `iter_blocks`, without a shuffle. `compute` returns the columns of `schema`."""
    load_model = broadcast_model(df.sparkSession, model)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = load_model()
        for block in iter_blocks(batches, column, max_bytes):
            yield pa.record_batch(compute(local_model, block))

    return df.mapInArrow(process_partition, schema)
