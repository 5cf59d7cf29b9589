"""Periodic runs against a brute-force search on small made-up texts."""

import hashlib
import random
import re

from tickerbook.llm.runs import periodic_runs, run_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_runs(words, least=12):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(least, 2 * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def made_up_texts():
    rng = random.Random(4)
    texts = [None, "", " \n ", "one", "a " * 11, "a " * 12, "a\tb\n" * 6, " é ü" * 9 + "é", "x y z " * 400 + "x"]
    for _ in range(60):
        kinds = rng.choice([1, 2, 3, 500])
        words = [f"w{rng.randrange(kinds)}" for _ in range(rng.choice([8, 30, 150, 900]))]
        for _ in range(rng.randrange(3)):  # repeat a passage from some word on
            a = rng.randrange(len(words))
            passage = words[a : a + rng.randrange(1, 1 + len(words) // 3)]
            words[a:] = (passage * len(words))[: len(words) - a + rng.randrange(5)]
        texts.append(" ".join(words))
    return texts


def test_runs_match_brute_force(spark):
    texts = made_up_texts()
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(None, "a b " * 7, "extra"), (3, "b " * 13, "extra")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = {(r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs(docs).collect()}
    want = set()
    for doc_id, text, _ in rows:
        words = WORD.findall(text or "")
        runs = brute_runs(words)
        gone = {i for start, length, p in runs for i in range(start + p, start + length)}
        want.add((doc_id, tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert got == want


def test_report(spark):
    docs = spark.createDataFrame([(1, "q " + "a b " * 8 + "r " + "c " * 16), (2, None)], "doc_id bigint, text string")
    first, second = sorted(run_report(docs).collect())
    digest = hashlib.sha256(b"1,16,2\n18,16,1\n").hexdigest()
    assert tuple(first) == (1, 2, 1, 16, 2, 8000, digest, hashlib.sha256(b"q a b r c").hexdigest())
    assert tuple(second) == (2, 0, None, None, None, None, *[hashlib.sha256(b"").hexdigest()] * 2)
    assert run_report(docs.limit(0)).count() == 0
