"""Summing per-batch NumPy partials with Spark.

Iterative fits need a handful of sums over every row at each step. Each task
computes the partial sums of its Arrow batches with NumPy and emits one packed
vector for its partition. A fixed number of tasks then add those vectors
whole, and the driver adds the few results. The function and its parameters
travel in the task closure, so the physical plan is identical on every step
and no code is generated again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


# Tasks that add the per-partition vectors. Each reads its share one vector at a
# time, so the Spark driver always receives this many vectors, whatever the
# number of partitions.
MERGE_TASKS = 8


def _added(per_batch: Callable[[pa.RecordBatch], np.ndarray]):
    """A mapInArrow function that adds ``per_batch`` over a partition and emits one packed vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            part = np.asarray(per_batch(batch), dtype=np.float64)
            total = part.copy() if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"v": pa.array([total.tobytes()], pa.binary())})

    return run


def _unpacked(batch: pa.RecordBatch) -> np.ndarray:
    return np.sum([np.frombuffer(v.as_py(), dtype=np.float64) for v in batch.column(0)], axis=0)


def sum_partials(df: DataFrame, per_batch: Callable[[pa.RecordBatch], np.ndarray], length: int) -> np.ndarray:
    """Element-wise sum over all Arrow batches of ``per_batch(batch)``, a vector of ``length`` numbers.

    Every partition is summed in its task, a fixed number of tasks add those
    vectors, and the Spark driver adds their results. An input without rows
    gives zeros.
    """
    merged = (df.mapInArrow(_added(per_batch), "v binary").repartition(MERGE_TASKS)
              .mapInArrow(_added(_unpacked), "v binary"))
    out = np.zeros(length)
    for row in merged.collect():
        out += np.frombuffer(row["v"], dtype=np.float64)
    if not np.all(np.isfinite(out)):
        raise ValueError("the rows hold missing or non-finite values; select complete rows before fitting")
    return out


def stack_vectors(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    """(rows × width) float matrix over the flat values of an array column, without a Python object per row."""
    values = batch.column(column).flatten()
    return values.to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(batch.num_rows, width)


def column_values(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A numeric column of an Arrow batch as a NumPy array."""
    return batch.column(column).to_numpy(zero_copy_only=False)


def spread(df: DataFrame) -> DataFrame:
    """Give a DataFrame at least one partition per core before it is cached for many passes.

    Large inputs already have many partitions and pass through unchanged; a
    small input (one file) is spread once so that every iterative pass runs
    in parallel.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def collect_bounded(df: DataFrame, bound: int, what: str) -> list:
    """Collect a model-sized result, failing instead of pulling more than ``bound`` rows to the driver."""
    rows = df.limit(bound + 1).collect()
    if len(rows) > bound:
        raise ValueError(f"{what} has more than {bound} rows; it is not a model-sized table")
    return rows
