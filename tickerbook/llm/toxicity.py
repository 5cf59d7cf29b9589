"""Toxicity by weak supervision.

Lexicons of telling words and word beginnings are read off one part of the labelled
documents. Each lexicon is a voter, and so is each of two patterns of its use (it hits
several times; its hits are dense). On the other part, the given label is one more voter,
which may err. There a generative model estimates by expectation maximisation how often each
voter speaks up for either class and how the votes correlate, and turns the votes of a
document into a posterior label. A logistic regression on the lexicons' hit counts learns
those posteriors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerbook.llm import textkit
from tickerbook.llm.learning import filtered, fit_logistic, judged, learning_rows, sigmoid

BEGINNINGS = (0, 4, 5, 6, 7, 8, 9, 10)  # bytes of a word that a lexicon looks at; 0: all
LEARNING_ROWS = 8_000
THRESHOLD = 0.7


@dataclass
class ToxicityModel:
    """One sorted array of term hashes per lexicon, and the weights of the linear classifier."""

    lexicons: list[np.ndarray]
    weights: np.ndarray

    def __call__(self, texts: pa.Array) -> np.ndarray:
        x = _hits(texts, self.lexicons)[0]
        return sigmoid(np.column_stack([x, np.ones(len(x))]) @ self.weights)


def _lexicon(texts: pa.Array, toxic: np.ndarray, size: int) -> np.ndarray:
    """Terms that at least three toxic documents have, eight times as often as others do."""
    seen, before = [], 0
    for part in textkit.parts(texts):
        w = textkit.words(part, prefix_bytes=(size,) if size else ())
        terms = w.prefixes[size] if size else w.hash
        order = np.lexsort((w.text, terms))
        term, text = terms[order], w.text[order]
        new = np.append(True, (term[1:] != term[:-1]) | (text[1:] != text[:-1]))[: len(term)] & (term != 0)
        seen.append((term[new], toxic[text[new] + before]))
        before += len(part)
    found, which = np.unique(np.concatenate([s[0] for s in seen]), return_inverse=True)
    hits = np.bincount(which, weights=np.concatenate([s[1] for s in seen]), minlength=len(found))
    others = np.bincount(which, minlength=len(found)) - hits
    lift = np.log((hits + 0.1) / (toxic.sum() + 0.2)) - np.log((others + 0.1) / ((1 - toxic).sum() + 0.2))
    sure = lift / np.sqrt(1 / (hits + 0.1) + 1 / (others + 0.1))
    return found[(hits >= 3) & (lift > np.log(8)) & (sure > 1.5)]


def _hits(texts: pa.Array, lexicons: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Features (log hits, log hits per 100 words) and votes (-1, 0, 1) of each text."""
    features, votes = [], []
    w = textkit.words(texts, prefix_bytes=tuple(b for b in BEGINNINGS if b))
    n_words = np.maximum(np.bincount(w.text, minlength=w.n_texts), 1)
    for size, lexicon in zip(BEGINNINGS, lexicons, strict=True):
        terms = w.prefixes[size] if size else w.hash
        at = np.searchsorted(lexicon, terms)
        hit = np.append(lexicon, np.uint64(0))[at] == terms if len(lexicon) else np.zeros(len(terms), bool)
        hits = np.bincount(w.text[hit & (terms != 0)], minlength=w.n_texts)
        rate = 100 * hits / n_words
        features += [np.log1p(hits), np.log1p(rate)]
        votes += [np.where(hits > 0, 1, -1), np.where(hits > 2, 1, np.where(hits > 0, 0, -1)), np.where(rate > 1, 1, np.where(hits > 0, 0, -1))]
    return np.stack(features, 1), np.stack(votes, 1)


def posterior_labels(votes: np.ndarray, start: np.ndarray, share: float) -> np.ndarray:
    """Probability of the positive class given votes of -1, 0 and 1 (one column per voter).

    The model has a mean vote per voter and class, which says how accurate the voter is,
    and one covariance of the votes, which keeps correlated voters from counting twice.
    ``start`` has the first guesses and ``share`` is the expected share of positives.
    """
    votes = votes.astype(float)
    p = np.clip(start.astype(float), 0.02, 0.98)
    for _ in range(10):
        one, none = (np.average(votes, axis=0, weights=q + 1e-9) for q in (p, 1 - p))
        a, b = (votes - one) * np.sqrt(p)[:, None], (votes - none) * np.sqrt(1 - p)[:, None]
        covariance = (a.T @ a + b.T @ b) / len(votes) + 0.05 * np.eye(votes.shape[1])
        slope = np.linalg.solve(covariance, one - none)
        p = sigmoid((votes - (one + none) / 2) @ slope + np.log(share / (1 - share)))
    return p


def fit(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Learn from texts with labels 0 and 1; without rows of both kinds every score is the share of ones."""
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.01
    width = 2 * len(BEGINNINGS)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel([np.zeros(0, np.uint64)] * len(BEGINNINGS), np.append(np.zeros(width), np.log(share / (1 - share))))
    mined = np.arange(len(labels)) % 5 < 3
    lexicons = [_lexicon(texts.filter(pa.array(mined)), labels[mined], size) for size in BEGINNINGS]
    x, votes = map(np.concatenate, zip(*(_hits(part, lexicons) for part in textkit.parts(texts.filter(pa.array(~mined)))), strict=True))
    given = labels[~mined]
    votes = np.column_stack([votes, 2 * given - 1])
    return ToxicityModel(lexicons, fit_logistic(x, posterior_labels(votes, given, share)))


def learned(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most ``LEARNING_ROWS`` labelled documents; held-out ones are never looked at."""
    rows = learning_rows(docs, labels, "toxic", LEARNING_ROWS).orderBy("text", "label").toArrow().combine_chunks()
    order = np.random.default_rng(0).permutation(len(rows))
    texts = rows.column("text").combine_chunks() if len(rows) else pa.array([], pa.string())
    return fit(texts.take(pa.array(order)), rows.column("label").to_numpy()[order].astype(float))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id, held_out, score, predicted`` for every row of ``docs(doc_id, text)``.

    ``labels(doc_id, toxic)`` marks some documents with 0 or 1. A null or empty text scores as
    one without any hit. Rows that repeat an id are scored by their own texts; other columns
    are ignored; without labels nothing is predicted toxic.
    """
    return judged(docs, learned(docs, labels), THRESHOLD)


def below(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that score under the threshold, with all their columns."""
    return filtered(docs, lambda texts: model(texts) < THRESHOLD)
