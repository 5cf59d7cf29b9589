"""Text quality by a linear model on naive Bayes features.

The features are indicators of n-grams of words and of word forms (how a word is cased and
punctuated, and whether it repeats one of the two before it). Each is scaled by the log
ratio of its frequencies in the two classes, and dual coordinate descent fits a hinge-loss
model to the scaled indicators.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerbook.llm import textkit
from tickerbook.llm.learning import fit_logistic, judged, learning_rows, sigmoid

BUCKETS = 1 << 18
LEARNING_ROWS = 4_000
THRESHOLD = 0.5
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[33:48] = _MARK[58:65] = _MARK[91:97] = _MARK[123:127] = True


def _forms(w: textkit.Words) -> np.ndarray:
    """A small number for the form of each word."""

    def inside(kind: np.ndarray, most: int) -> np.ndarray:
        sums = np.zeros(len(w.data) + 1, dtype=np.int32)
        np.cumsum(kind[w.data], out=sums[1:])
        return np.minimum(sums[w.end] - sums[w.start], most)

    form = inside(_UPPER, 2) + 3 * inside(_LETTER, 1) + 6 * inside(_MARK, 3)
    for back in (1, 2):
        same = np.zeros(len(form), dtype=bool)
        same[back:] = (w.hash[back:] == w.hash[:-back]) & (w.text[back:] == w.text[:-back])
        form = form * 2 + same
    return form.astype(np.uint64) + np.uint64(1)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of all texts, text after text, and the n+1 places where those of each begin."""
    w = textkit.words(texts)
    forms = textkit.Words(w.n_texts, w.text, w.start, w.end, textkit.mix(_forms(w)), w.data, w.offsets, {})
    keys, kind = [], np.int32 if w.n_texts * BUCKETS < 1 << 31 else np.int64  # the smaller sorts faster
    for grams, sizes in ((w, (1, 2)), (forms, (1, 2, 3))):
        for n in sizes:
            hashes, whole = textkit.ngrams(grams, n)
            keys.append(w.text[whole].astype(kind) * kind(BUCKETS) + (hashes[whole] >> np.uint64(46)).astype(kind))
    found = np.sort(np.concatenate(keys))
    found = found[np.append(True, found[1:] != found[:-1])[: len(found)]]
    return (found % BUCKETS).astype(np.int32), np.searchsorted(found, np.arange(w.n_texts + 1, dtype=np.int64) * BUCKETS)


@dataclass
class QualityModel:
    """Weight of each feature, log ratio included, and the line that turns a margin into a score."""

    weights: np.ndarray
    slope: float
    intercept: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        found, begin = features(texts)
        sums = np.append(0.0, np.cumsum(self.weights[found]))
        return (sums[begin[1:]] - sums[begin[:-1]]) / np.sqrt(np.maximum(np.diff(begin), 1))

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.slope * self.margins(texts) + self.intercept)


def descend(rows: list[np.ndarray], scale: np.ndarray, y: np.ndarray, cost: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Hinge-loss weights for ``sign(w . x)`` by dual coordinate descent; x has ``scale`` at a row's features, at unit length."""
    w, alpha = np.zeros(len(scale)), np.zeros(len(rows))
    length = [max(np.linalg.norm(scale[r]), 1e-9) for r in rows]
    shuffled = np.random.default_rng(0)
    for _ in range(rounds):
        changed = 0
        for i in shuffled.permutation(len(rows)):
            values = scale[rows[i]] / length[i]
            gradient = y[i] * (w[rows[i]] @ values) - 1
            new = min(max(alpha[i] - gradient, 0.0), cost)
            if new != alpha[i]:
                w[rows[i]] += (new - alpha[i]) * y[i] * values
                changed += abs(new - alpha[i]) > 1e-3
                alpha[i] = new
        if changed < len(rows) / 100:
            break
    return w


def fit(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    """Learn from texts with labels 0 and 1; a fifth of them only sets the scores' scale.

    Without rows of both kinds every score is the share of ones.
    """
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    own = np.arange(len(labels)) % 5 > 0
    if len(set(labels[own].tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS), 0.0, float(np.log(share / (1 - share))))
    rows = [r for part in textkit.parts(texts.filter(pa.array(own))) for found, begin in [features(part)] for r in np.split(found, begin[1:-1])]
    good = labels[own] == 1
    counts = [1.0 + np.bincount(np.concatenate([r for r, g in zip(rows, good, strict=True) if g == kind]), minlength=BUCKETS) for kind in (True, False)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    model = QualityModel(descend(rows, ratio, np.where(good, 1.0, -1.0)) * ratio, 1.0, 0.0)
    rest = ~own if len(set(labels[~own].tolist())) == 2 else np.ones(len(labels), bool)
    margins = np.concatenate([model.margins(part) for part in textkit.parts(texts.filter(pa.array(rest)))])
    model.slope, model.intercept = fit_logistic(margins[:, None], labels[rest], ridge=1e-3)
    return model


def learned(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on at most ``LEARNING_ROWS`` labelled documents; held-out ones are never looked at."""
    rows = learning_rows(docs, labels, "quality", LEARNING_ROWS).orderBy("text", "label").toArrow().combine_chunks()
    order = np.random.default_rng(0).permutation(len(rows))
    texts = rows.column("text").combine_chunks() if len(rows) else pa.array([], pa.string())
    return fit(texts.take(pa.array(order)), rows.column("label").to_numpy()[order].astype(float))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id, held_out, score, predicted`` for every row of ``docs(doc_id, text)``.

    ``labels(doc_id, quality)`` marks some documents with 0 or 1. A null or empty text has no
    feature and gets the score of a zero margin. Rows that repeat an id are scored by their
    own texts; other columns are ignored; without labels every score is 0.5.
    """
    return judged(docs, learned(docs, labels), THRESHOLD)
