"""Exact top-k search by inner product over all vectors, with the MaxScore rule.

The components are the terms of a query. Once a query has k results, its terms split in two:
the non-essential ones are too small to lift a row over the k-th best score by themselves.
Essential terms are scored for every row, the others only for rows that can still compete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerbook.llm.storage import stored

SHARD_ROWS = 1 << 16
LEAST_ROWS = 1 << 11
BLOCK = 1 << 12
QUERIES = 1 << 9
EXACT = float(1 << 50)


def whole_units(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if the vector is null or has a null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array) -> np.ndarray:
    """One row per list; shorter lists are filled up with zeros."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), int(sizes.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _tails(rows: np.ndarray) -> np.ndarray:
    """Length of each row's components from every place on; the last is 0."""
    out = np.zeros((len(rows), rows.shape[1] + 1))
    out[:, :-1] = np.sqrt(np.cumsum(rows[:, ::-1] ** 2, axis=1))[:, ::-1]
    return out


class Shard:
    """Some of the vectors, in order of their ids, and the search for the best of them."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids, self.whole = ids, rows
        # strong terms first, so that the rest is soon too weak to matter
        self.order = np.argsort(-(rows.astype(float) ** 2).sum(axis=0), kind="stable")
        self.rows = rows[:, self.order].astype(float)
        self.tails = _tails(self.rows)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, id and score of each query's ``k`` best vectors, its own id left out."""
        width = max(queries.shape[1], self.whole.shape[1])
        if float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(self.whole.astype(float)).max(initial=0)) * width >= EXACT:
            return self._best_of_large(query_ids, queries, k)
        terms = np.zeros((len(queries), len(self.order)))
        shared = self.order < queries.shape[1]
        terms[:, shared] = queries[:, self.order[shared]]
        query_tails = _tails(terms)
        least = np.full(len(queries), -np.inf)
        found = (np.zeros(0, dtype=np.int64),) * 3
        for low in range(0, len(self.ids), BLOCK):
            rows, tails = self.rows[low : low + BLOCK], self.tails[low : low + BLOCK]
            weak = (query_tails * tails.max(axis=0) + 1 < least[:, None]).all(axis=0)
            split = int(np.argmax(weak)) if weak.any() else len(self.order)
            scores = terms[:, :split] @ rows[:, :split].T
            if split < len(self.order):
                q, c = np.nonzero(scores + np.outer(query_tails[:, split], tails[:, split]) + 1 >= least[:, None])
                score = scores[q, c]
                for at in range(0, len(q), 1 << 16):
                    part = slice(at, at + (1 << 16))
                    score[part] += np.einsum("ij,ij->i", terms[q[part], split:], rows[c[part], split:])
                score = score.astype(np.int64)
            else:
                # of equal scores the smaller id, which comes first, counts more
                keys = scores.astype(np.int64) * BLOCK + np.arange(BLOCK - 1, BLOCK - 1 - len(rows), -1)
                most = min(k + 1, len(rows))
                c = np.argpartition(keys, len(rows) - most, axis=1)[:, len(rows) - most :].ravel()
                q = np.repeat(np.arange(len(queries)), most)
                score = scores[q, c].astype(np.int64)
            other = self.ids[low + c] != query_ids[q]
            new = (q[other], self.ids[low + c[other]], score[other])
            q, c, score = (np.concatenate(x) for x in zip(found, new, strict=True))
            order = np.lexsort((c, -score, q))
            place = np.arange(len(q)) - np.searchsorted(q[order], q[order])
            found = tuple(x[order][place < k] for x in (q, c, score))
            last = found[0][np.flatnonzero(place[place < k] == k - 1)]
            least[last] = found[2][np.flatnonzero(place[place < k] == k - 1)]
        return found

    def _best_of_large(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same in integers of any size; scores that a long can't hold become the nearest that it can."""
        width, most = min(queries.shape[1], self.whole.shape[1]), (1 << 63) - 1
        rows = self.whole[:, :width].astype(object)
        out = []
        for i, query in enumerate(queries[:, :width].astype(object)):
            scores = np.array([max(-most, min(most, int(x))) for x in rows @ query], dtype=np.int64)
            order = np.lexsort((self.ids, -scores))
            order = order[self.ids[order] != query_ids[i]][:k]
            out += [(i, self.ids[j], scores[j]) for j in order]
        return tuple(np.array(x, dtype=np.int64) for x in zip(*out, strict=True)) if out else (np.zeros(0, dtype=np.int64),) * 3


def nearest(vectors: DataFrame, asks: Column, k: int = 5) -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: the ``k`` highest inner products of each vector that ``asks`` holds for.

    ``vectors`` has a bigint ``vec_id`` and ``units``, a list of whole numbers. Every other
    vector is a candidate, and of equal scores the smaller id comes first. Rows with a null id
    or null units take no part; of rows that repeat an id, the smallest vector does. A shorter
    vector is filled up with zeros. Other columns are ignored, and an empty table gives none.

    The vectors lie in shards of at most about 65,536. Queries pass through each shard in small
    blocks; each shard returns its k best, of which the best are taken.
    """
    table = stored(vectors.where("vec_id is not null and units is not null").groupBy("vec_id").agg(F.min("units").alias("units")))
    count, cores = table.count(), table.sparkSession.sparkContext.defaultParallelism
    shards = max(-(-count // SHARD_ROWS), min(3 * cores, -(-count // LEAST_ROWS)), 1)
    rows = table.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.lit(0).alias("asks"), "vec_id", "units")
    each = F.explode(F.sequence(*(F.lit(x).cast("bigint") for x in (0, shards - 1))))
    queries = table.where(asks).select(each.alias("shard"), F.lit(1).alias("asks"), "vec_id", "units")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, held = None, -1, []
        for batch in batches:
            keys = batch.column("shard").to_numpy() * 2 + batch.column("asks").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for low, high in zip(edges, edges[1:], strict=False):
                if low == high:
                    continue
                if keys[low] // 2 != number:
                    number, shard, held = keys[low] // 2, None, []
                if keys[low] % 2 == 0:
                    held.append(batch.slice(low, high - low))
                    continue
                if held:
                    whole = pa.Table.from_batches(held).combine_chunks()
                    shard, held = Shard(whole.column("vec_id").to_numpy(), _matrix(whole.column("units").chunk(0))), []
                if shard is None:  # no vector lies here
                    continue
                for at in range(low, high, QUERIES):
                    part = batch.slice(at, min(QUERIES, high - at))
                    ids = part.column("vec_id").to_numpy()
                    q, c, score = shard.best(ids, _matrix(part.column("units")), k)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[q], c, score)], ["query_id", "vec_id", "score"])

    found = (
        rows.unionByName(queries)
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", "asks", "vec_id")
        .mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
