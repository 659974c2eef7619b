"""Distributed element-wise summation of fixed-shape arrays computed per partition."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strainloom.llm.arrays import pack_sequences, unpack_sequences
from strainloom.llm.corpus import Model, iter_blocks, broadcast_model

Shape = tuple[int, ...]

SLICE_VALUES = 1 << 14
SLICES_SCHEMA = "part long, numbers binary"


def sum_over_tasks(
    df: DataFrame,
    model: Model,
    compute: Callable[[Model, Iterable[pa.RecordBatch]], np.ndarray],
    shape: Shape,
) -> np.ndarray:
    """Apply `compute` to each partition and return the element-wise sum of the results.

    The arrays are split into slices, and each slice is summed incrementally by one task. Only the final sum is
    collected, so memory usage does not grow with the number of partitions.
    """
    load_model = broadcast_model(df.sparkSession, model)
    size = math.prod(shape)
    bounds = np.append(np.arange(0, size, SLICE_VALUES), size)

    def compute_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if np.any(values := compute(load_model(), batches)):
            slices = pack_sequences(np.ravel(values).astype("<f8"), bounds)
            yield pa.record_batch({"part": np.arange(len(slices)), "numbers": slices})

    def sum_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            values, offsets = unpack_sequences(batch["numbers"], "<f8")
            for slice_id, partial_sum in zip(
                batch["part"].to_pylist(), np.split(values, offsets[1:-1])
            ):
                totals[slice_id] = totals.get(slice_id, 0) + partial_sum
        for slice_id, values in totals.items():
            yield pa.record_batch({"part": [slice_id], "numbers": [values.tobytes()]})

    result = np.zeros(size)
    for slice_id, packed in (
        df.mapInArrow(compute_slices, SLICES_SCHEMA)
        .repartition("part")
        .mapInArrow(sum_slices, SLICES_SCHEMA)
        .collect()
    ):
        result[bounds[slice_id] : bounds[slice_id + 1]] = np.frombuffer(packed, "<f8")
    return result.reshape(shape)


def sum_over_blocks(
    df: DataFrame,
    model: Model,
    compute: Callable[[Model, pa.RecordBatch], np.ndarray],
    shape: Shape,
    column: str,
) -> np.ndarray:
    """Apply `compute` to each block of `column` and return the element-wise sum of the results."""

    def sum_partition(
        loaded_model: Model, batches: Iterable[pa.RecordBatch]
    ) -> np.ndarray:
        return sum(
            (compute(loaded_model, block) for block in iter_blocks(batches, column)),
            np.zeros(shape),
        )

    return sum_over_tasks(df.select(column), model, sum_partition, shape)
