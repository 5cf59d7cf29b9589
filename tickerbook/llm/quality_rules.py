"""Quality rules: gradient-boosted trees over statistics of a document.

The statistics are counts that a reader can check. A few fixed base rules reject documents
outright; the trees, fitted to labelled documents, judge the rest. On chosen statistics the
trees are monotonic: more repetition or more symbols never raise a document's score. For
scoring, all trees lie in flat numpy arrays of nodes that a whole batch descends at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.llm import textkit
from tickerbook.llm.learning import filtered, learning_rows, sigmoid

WINDOW = 5
LEARNING_ROWS = 8_000
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Direction in which the score may move with each feature: -1 never up, 0 free.
DIRECTIONS = {
    "log_words": 0,
    "chars_per_word": 0,
    "symbols_per_word": -1,
    "duplicate_lines": -1,
    "repeated_words": -1,
    "doubled_words": -1,
    "capitals": -1,
    "marks_per_word": -1,
    "digits": 0,
    "distinct_words": 0,
    "words_per_line": 0,
}


def _kind(characters: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(characters)] = True
    return out


_CHARACTER = np.arange(256) & 0xC0 != 0x80  # every byte but the continuation bytes of UTF-8
_SYMBOL, _MARK = _kind(SYMBOLS), _kind(b"!\"'()*+,-./:;=?@[\\]^_`{}~")
_CAPITAL, _LETTER, _DIGIT = _kind(bytes(range(65, 91))), _kind(bytes([*range(65, 91), *range(97, 123)])), _kind(b"0123456789")


def _repeats(text: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more within their text."""
    order = np.lexsort((keys, text))
    same = (keys[order][1:] == keys[order][:-1]) & (text[order][1:] == text[order][:-1])
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def _n_distinct(text: np.ndarray, keys: np.ndarray, n: int) -> np.ndarray:
    order = np.lexsort((keys, text))
    new = np.append(True, (keys[order][1:] != keys[order][:-1]) | (text[order][1:] != text[order][:-1]))[: len(keys)]
    return np.bincount(text[order][new], minlength=n)


def statistics(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The integer counts of each text, and its row of features in the order of ``DIRECTIONS``."""
    w = textkit.words(texts, fold=False)
    n = w.n_texts

    def per_text(kind: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(kind[w.data], dtype=np.int64))
        return sums[w.offsets[1:]] - sums[w.offsets[:-1]]

    n_words = np.bincount(w.text, minlength=n)
    characters = np.append(0, np.cumsum(_CHARACTER[w.data], dtype=np.int64))
    word_chars = np.bincount(w.text, weights=characters[w.end] - characters[w.start], minlength=n).astype(np.int64)

    lines = textkit.words(texts, fold=False, lines=True)
    worded = np.searchsorted(w.start, lines.end) > np.searchsorted(w.start, lines.start)
    n_lines = np.bincount(lines.text[worded], minlength=n)
    dup_lines = n_lines - _n_distinct(lines.text[worded], lines.hash[worded], n)

    hashes, whole = textkit.ngrams(w, WINDOW)
    twice = np.zeros(len(hashes), dtype=bool)
    twice[whole] = _repeats(w.text[whole], hashes[whole])
    covers = np.zeros(len(hashes) + WINDOW, dtype=np.int64)
    covers[:-WINDOW] += twice
    covers[WINDOW:] -= twice
    n_repeat = np.bincount(w.text[np.cumsum(covers)[: len(hashes)] > 0], minlength=n)

    doubled = np.zeros(len(w.hash), dtype=bool)
    doubled[1:] = (w.hash[1:] == w.hash[:-1]) & (w.text[1:] == w.text[:-1])
    counts = dict(zip(COUNTS, (n_words, word_chars, per_text(_SYMBOL), dup_lines, n_repeat), strict=True))
    some = np.maximum(n_words, 1)
    features = [
        np.log1p(n_words),
        word_chars / some,
        counts["n_symbols"] / some,
        dup_lines / np.maximum(n_lines, 1),
        n_repeat / some,
        np.bincount(w.text[doubled], minlength=n) / some,
        per_text(_CAPITAL) / np.maximum(per_text(_LETTER), 1),
        per_text(_MARK) / some,
        per_text(_DIGIT) / some,
        _n_distinct(w.text, w.hash, n) / np.sqrt(some),
        n_words / np.maximum(n_lines, 1),
    ]
    return counts, np.stack(features, 1)


@dataclass
class Trees:
    """All trees in flat arrays; a leaf points to itself. ``roots`` has the first node of each tree."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        node = np.repeat(self.roots[None, :], len(x), axis=0)
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return sigmoid(self.start + self.value[node].sum(axis=1))


def fit_trees(
    x: np.ndarray, y: np.ndarray, directions: np.ndarray, *, n_trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 48, ridge: float = 5.0
) -> Trees:
    """Boost trees on the logistic loss, with splits at quantiles of each feature.

    A split on a feature with a direction counts only if its two sides differ that way. The
    midpoint of their values then bounds everything below either side, so the whole score is
    monotonic in that feature.
    """
    share = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
    start = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots: list[int] = []
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T] if len(y) else []
    codes = [np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T, strict=False)]
    total = np.full(len(y), start)

    def grow(rows: np.ndarray, g: np.ndarray, h: np.ndarray, level: int, low: float, high: float) -> int:
        value = lambda a, b: np.clip(-a / (b + ridge), low, high)
        gain = lambda a, b, v: -(a * v + 0.5 * (b + ridge) * v * v)
        at, best = len(nodes), (1e-3, None)
        own = value(g[rows].sum(), h[rows].sum())
        nodes.append([0, np.inf, at, at, rate * own])
        if level:
            for j, code in enumerate(codes):
                a, b, n = (np.cumsum(np.bincount(code[rows], weights=v, minlength=len(cuts[j]) + 1)) for v in (g[rows], h[rows], np.ones(len(rows))))
                one, two = value(a[:-1], b[:-1]), value(a[-1] - a[:-1], b[-1] - b[:-1])
                better = gain(a[:-1], b[:-1], one) + gain(a[-1] - a[:-1], b[-1] - b[:-1], two) - gain(a[-1], b[-1], own)
                allowed = ((two - one) * directions[j] >= 0) & (n[:-1] >= 5) & (n[-1] - n[:-1] >= 5)
                better = np.where(allowed, better, 0)
                if len(better) and better.max() > best[0]:
                    k = int(better.argmax())
                    best = (better[k], (j, k, one[k], two[k]))
        if best[1] is None:
            total[rows] += rate * own
            return at
        j, k, one, two = best[1]
        limits = [(low, high), (low, high)]
        if directions[j]:
            middle = (one + two) / 2
            limits = [(middle, high), (low, middle)] if directions[j] < 0 else [(low, middle), (middle, high)]
        below = codes[j][rows] <= k
        left, right = (grow(r, g, h, level - 1, *lim) for r, lim in zip((rows[below], rows[~below]), limits, strict=True))
        nodes[at] = [j, cuts[j][k], left, right, 0.0]
        return at

    for _ in range(n_trees if 0 < y.sum() < len(y) else 0):
        p = sigmoid(total)
        roots.append(len(nodes))
        grow(np.arange(len(y)), p - y, p * (1 - p), depth, -np.inf, np.inf)
    flat = np.array(nodes, dtype=float).reshape(-1, 5)
    whole = [flat[:, k].astype(np.int64) for k in (0, 2, 3)]
    return Trees(whole[0], flat[:, 1], whole[1], whole[2], flat[:, 4], np.array(roots, dtype=np.int64), depth, start)


def fit(texts: pa.Array, labels: np.ndarray) -> Trees:
    return fit_trees(np.concatenate([statistics(part)[1] for part in textkit.parts(texts)]), labels, np.array(list(DIRECTIONS.values())))


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than ten words, or over a fifth of the words in repeated five-word windows."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def learned(docs: DataFrame, labels: DataFrame) -> Trees:
    """Fit on at most ``LEARNING_ROWS`` labelled documents; held-out ones are never looked at."""
    rows = learning_rows(docs, labels, "quality", LEARNING_ROWS).orderBy("text", "label").toArrow().combine_chunks()
    texts = rows.column("text").combine_chunks() if len(rows) else pa.array([], pa.string())
    return fit(texts, rows.column("label").to_numpy().astype(float))


def _verdict(trees: Trees, texts: pa.Array, threshold: float) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    counts, x = statistics(texts)
    score, failed = trees.score(x), base_failed(counts)
    return counts, failed, ~failed & ((score >= threshold) | (not len(trees.roots))), score


def kept(docs: DataFrame, trees: Trees, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    return filtered(docs, lambda texts: _verdict(trees, texts, threshold)[2])


def judge_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``doc_id``, the five counts, ``base_failed``, ``kept`` and ``score`` for every row of ``docs``.

    ``kept`` is false where a base rule fails or the trees score below ``threshold``. A null
    text has no words and fails. Rows that repeat an id are judged by their own texts; other
    columns are ignored; without labels of both kinds only the base rules reject.
    """
    trees = learned(docs, labels)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in textkit.slices(batches, "text"):
            counts, failed, keep, score = _verdict(trees, part.column("text"), threshold)
            columns = [*(counts[k].astype(np.int64) for k in COUNTS), failed, keep, score]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)], ["doc_id", *COUNTS, "base_failed", "kept", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{k} bigint" for k in COUNTS)
    return docs.select("doc_id", F.col("text")).mapInArrow(judge, f"doc_id {kind}, {counts}, base_failed boolean, kept boolean, score double")
