"""Counts against brute force, and held-out accuracy of the classifiers, on made-up rows."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tickerbook.llm import nb_svm, quality_rules, toxicity

KIND = "doc_id long, text string, score string, label int"


@pytest.fixture(scope="module")
def tables(spark):
    """Invented prose; some has made-up slurs in it, some is shouted or repeats itself."""
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(900):
        words = ["".join(rng.choice(["ba", "lo", "ti", "re", "mu"]) for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(20, 200))]
        toxic, good = rng.random() < 0.3, rng.random() < 0.7
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["zorgface", "vilewort", "grubbling"])
        if not good:
            words = [w.upper() + "!!" for w in words]
        docs.append((i, " ".join(words), "x", 1))
        labels.append((i, int(good), int(toxic)))
    docs += [(None, "zorgface", "x", 1), (5, None, "x", 1), (6, "", None, None)]
    return spark.createDataFrame(docs, KIND), spark.createDataFrame([*labels, (None, 1, 1), (7, None, None)], "doc_id long, quality int, toxic int"), labels


@pytest.mark.parametrize(("score", "column"), [(toxicity.score_toxicity, 2), (nb_svm.score_quality, 1)])
def test_held_out_accuracy(tables, score, column):
    docs, labels, truth = tables
    rows = score(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    truth = {t[0]: t[column] for t in truth if t[0] > 7}
    held = [(r.predicted, truth[r.doc_id]) for r in rows if r.held_out and r.doc_id in truth]
    assert len(held) > 200 and np.mean([a == b for a, b in held]) > 0.95


@pytest.mark.parametrize("score", [toxicity.score_toxicity, nb_svm.score_quality, quality_rules.judge_quality])
def test_without_labels_or_rows(tables, score):
    docs, labels, _ = tables
    assert score(docs, labels.limit(0)).count() == docs.count()
    assert score(docs.limit(0), labels).count() == 0


def brute_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_brute_force():
    rng = random.Random(9)
    texts = [None, "", "\n\n", " a\n a\na\n\u00a0", "é # é", "a b c d e " * 3, "A b c d e a b c d e", "x"]
    texts += ["".join(rng.choice(["a", "b ", "é", "\n", " ", "|", "a b a b c\n"]) for _ in range(rng.randrange(200))) for _ in range(300)]
    counts, features = quality_rules.statistics(pa.array(texts))
    assert list(zip(*(counts[k].tolist() for k in quality_rules.COUNTS), strict=True)) == [brute_counts(t) for t in texts]
    assert np.isfinite(features).all()


def test_rules_keep_good_rows(tables):
    docs, labels, truth = tables
    rows = {r.doc_id: r for r in quality_rules.judge_quality(docs, labels).collect()}
    good = {t[0]: bool(t[1]) for t in truth if t[0] > 7}
    assert np.mean([rows[i].kept == g for i, g in good.items()]) > 0.95
    assert rows[None].base_failed and not rows[None].kept


def test_trees_follow_their_directions():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    y = ((x[:, 0] + 0.5 * np.sin(9 * x[:, 1]) + 0.4 * rng.standard_normal(3000)) > 0.6).astype(float)
    trees = quality_rules.fit_trees(x, y, np.array([1, 0, -1]))
    assert ((trees.score(x) > 0.5) == y).mean() > 0.8
    for j, way in ((0, 1), (2, -1)):
        moved = x[:200].copy()
        last = None
        for value in np.linspace(0, 1, 30):
            moved[:, j] = value
            score = trees.score(moved)
            assert last is None or (way * (score - last) >= -1e-12).all()
            last = score


def test_label_model_is_as_good_as_its_best_voter():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.3
    votes = np.stack([np.where(rng.random(4000) < right, truth, ~truth) * 2 - 1 for right in (0.95, 0.9, 0.9, 0.6, 0.55)], 1)
    found = toxicity.posterior_labels(votes, votes.mean(1) > 0, 0.3) > 0.5
    assert (found == truth).mean() >= max((v == truth).mean() for v in votes.T > 0)
