"""Exact top-k search against a brute-force version on small made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerbook.llm import max_score


def brute(vectors, asks, k):
    out = set()
    for q in filter(asks, vectors):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=False)), i) for i, v in vectors.items() if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("large", [1, 10**12])
def test_search_matches_brute_force(spark, monkeypatch, large):
    rng = random.Random(large)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(5)]
    rows = [(i, [large * (c + rng.gauss(0, 0.2)) for c in rng.choice(centres)]) for i in range(400)]
    rows += [(1000 + i, rows[i % 3][1]) for i in range(40)]  # ties
    rows += [(2000, None), (2001, [1.0, None]), (2002, [math.nan]), (2003, [math.inf]), (None, [1.0]), (2004, []), (2005, [2.0]), rows[0]]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    units = table.select("vec_id", max_score.whole_units(F.col("embedding")).alias("units"), F.lit(1).alias("rank"))
    vectors = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v is not None and None not in v and all(map(math.isfinite, v))}
    got = {tuple(r) for r in max_score.nearest(units, F.col("vec_id") % 10 == 0, 5).collect()}
    want = brute(vectors, lambda i: i % 10 == 0, 5)
    most = (1 << 63) - 1
    if large > 1:  # scores beyond a long are cut, so ties among them go by id
        assert {(q, r, max(-most, min(most, s))) for q, r, _, s in want} == {(q, r, s) for q, r, _, s in got}
    else:
        assert got == want


def test_blocks_that_cannot_compete_change_nothing(monkeypatch):
    monkeypatch.setattr(max_score, "BLOCK", 16)
    rng = np.random.default_rng(1)
    rows = np.floor(rng.normal(size=(300, 24)) * 40 * 0.7 ** np.arange(24)).astype(np.int64)
    rows[100:] //= 3
    shard = max_score.Shard(np.arange(300), rows)
    q, c, score = shard.best(np.arange(0, 300, 7), rows[::7], 5)
    got = set(zip((q * 7).tolist(), c.tolist(), score.tolist(), strict=True))
    assert got == {(i, j, s) for i, _, j, s in brute(dict(enumerate(rows.tolist())), lambda i: i % 7 == 0, 5)}


def test_few_vectors(spark):
    one = spark.createDataFrame([(0, [1])], "vec_id bigint, units array<bigint>")
    assert max_score.nearest(one, F.lit(True)).count() == 0
    assert max_score.nearest(one.limit(0), F.lit(True)).count() == 0
