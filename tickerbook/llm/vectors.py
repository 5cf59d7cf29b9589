"""Sums of fixed-length count vectors and fixed-size membership filters over a whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MERGERS = 8


def summed_vector(df: DataFrame, count: Callable[[pa.RecordBatch, np.ndarray], None], size: int) -> np.ndarray:
    """Sum over all rows of a vector of ``size`` counts that ``count(batch, vector)`` adds to.

    Each task keeps one vector; eight tasks add those up, one at a time, so no memory
    and no transfer to the driver grows with the data.
    """

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            count(batch, total)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.frombuffer(value.as_buffer(), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    parts = df.mapInArrow(per_task, "counts binary").repartition(MERGERS).mapInArrow(merge, "counts binary")
    total = np.zeros(size, dtype=np.int64)
    for row in parts.toLocalIterator():
        total += np.frombuffer(row.counts, dtype=np.int64)
    return total


def membership_filter(df: DataFrame, key: Column, bits: int = 25) -> np.ndarray:
    """A bitmap of 2**bits bits with the low bits of every ``key`` set.

    It never misses a key. Its size is fixed: with very many keys it only passes more
    rows on to the join that follows it.
    """
    place = key.bitwiseAND(F.lit((1 << bits) - 1))
    rows = (
        df.select(place.alias("place"))
        .groupBy(F.shiftright("place", 15).alias("part"))
        .agg(F.bitmap_construct_agg(F.col("place").bitwiseAND(F.lit(32767))).alias("bitmap"))
    )
    out = np.zeros((1 << bits) // 8, dtype=np.uint8)
    for row in rows.toLocalIterator():
        out[row.part * 4096 : (row.part + 1) * 4096] = np.frombuffer(row.bitmap, dtype=np.uint8)
    return out


def may_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be in the filter."""
    place = keys.astype(np.uint64) & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
