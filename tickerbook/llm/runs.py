"""Stretches of words that repeat with a fixed period, found with a grammar of the texts.

The words of a batch of texts are compressed in rounds: a round joins equal neighbours into
one symbol, the next joins chosen pairs of different ones (recompression). Equal passages get
equal symbols but for a few at their ends. So how far two places agree is read off by going up
the rounds while their symbols are equal, and down again to the first difference.

A run of period p holds, for some multiple of a step that depends on p alone, that place and the
one p words on. Those pairs are the candidates, and the grammar tells how far each extends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.llm import textkit

LEAST = 12
AT_ONCE = 1 << 20
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@dataclass
class Round:
    """The symbols of one round, and the group that each is joined into by the next."""

    symbol: np.ndarray
    group: np.ndarray
    edges: np.ndarray  # first symbol of each group, and one past the last
    equal: bool  # groups are equal neighbours, not pairs


class Grammar:
    """The rounds over a sequence whose first and last symbol occur nowhere else."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.rounds: list[Round] = []
        number = 0
        while len(symbols) > 64 and number < 400:
            number += 1
            if equal := number % 2 == 1:
                begins = np.concatenate([[True], symbols[1:] != symbols[:-1]])
            else:
                # a pair is joined if the left symbol falls into one half of all symbols and the right into the other
                left = textkit.mix(symbols + np.uint64(number)) & np.uint64(1) == 0
                begins = np.concatenate([[True], ~(left[:-1] & ~left[1:])])
            edges = np.append(np.flatnonzero(begins), len(symbols))
            sizes = np.diff(edges)
            self.rounds.append(Round(symbols, (np.cumsum(begins) - 1).astype(np.int32), edges, equal))
            joined = symbols[edges[:-1]]
            many = sizes > 1
            more = sizes[many].astype(np.uint64) if equal else textkit.mix(symbols[edges[:-1][many] + 1])
            joined[many] = textkit.mix(joined[many] * np.uint64(3) + textkit.mix(more + np.uint64(number)))
            symbols = joined
        self.rounds.append(Round(symbols, np.arange(len(symbols), dtype=np.int32), np.arange(len(symbols) + 1), False))

    def agree(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many symbols agree from each pair of places on, to the right (``step`` 1) or left (-1)."""
        origin, a, b = a, a.copy(), b.copy()
        top = len(self.rounds) - 1
        height = np.zeros(len(a), dtype=np.int64)
        going = np.arange(len(a))
        for k in range(top):
            at = self.rounds[k]
            x, y = a[going], b[going]
            inside = ~(self._outer(at, x, step) & self._outer(at, y, step))
            same = at.symbol[x] == at.symbol[y]
            moves = inside & same
            x[moves], y[moves] = self._moved(at, x[moves], y[moves], step)
            aligned = ~inside | (same & self._outer(at, x, step) & self._outer(at, y, step))
            a[going], b[going] = np.where(aligned, at.group[x], x), np.where(aligned, at.group[y], y)
            height[going] = k + aligned
            going = going[aligned]
            if not len(going):
                break
        while len(going):  # the last round is short
            going = going[self.rounds[top].symbol[a[going]] == self.rounds[top].symbol[b[going]]]
            a[going] += step
            b[going] += step
        for k in range(int(height.max(initial=0)) - 1, -1, -1):
            at = self.rounds[k]
            down = np.flatnonzero(height > k)
            x, y = ((at.edges[i[down]] if step > 0 else at.edges[i[down] + 1] - 1) for i in (a, b))
            same = at.symbol[x] == at.symbol[y]
            x[same], y[same] = self._moved(at, x[same], y[same], step)
            a[down], b[down] = x, y
        return (a - origin) * step

    @staticmethod
    def _outer(at: Round, x: np.ndarray, step: int) -> np.ndarray:
        """Whether a symbol is the first of its group in the direction of reading."""
        return at.edges[at.group[x]] == x if step > 0 else at.edges[at.group[x] + 1] - 1 == x

    @staticmethod
    def _moved(at: Round, x: np.ndarray, y: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Both places past the equal symbols there: one, or as many as the shorter of two groups of equal ones has left."""
        if not at.equal:
            return x + step, y + step
        if step > 0:
            left = [at.edges[at.group[i] + 1] - i for i in (x, y)]
        else:
            left = [i - at.edges[at.group[i]] + 1 for i in (x, y)]
        n = np.minimum(*left) * step
        return x + n, y + n


def _candidates(words: np.ndarray, text: np.ndarray, sizes: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which a run may lie; longer texts come first in ``words``."""
    periods = np.arange(1, int(sizes.max(initial=0)) // 2 + 1)
    steps = np.maximum(periods, least - periods)
    ends = np.concatenate([[0], np.cumsum(sizes + 1)])
    reach = 1 + ends[np.searchsorted(-sizes, -np.maximum(least, 2 * periods), side="right")]
    counts = reach // steps + 1
    totals = np.cumsum(counts)
    low = 0
    while low < len(periods):
        high = max(low + 1, int(np.searchsorted(totals, (totals[low - 1] if low else 0) + AT_ONCE, side="right")))
        n = counts[low:high]
        period = np.repeat(periods[low:high], n)
        place = (np.arange(len(period)) - np.repeat(np.cumsum(n) - n, n)) * np.repeat(steps[low:high], n)
        fits = place + period < len(words) - 1
        place, period = place[fits], period[fits]
        fits = (words[place] == words[place + period]) & (text[place] == text[place + period]) & (text[place] >= 0)
        place, period = place[fits], period[fits]
        # an equal word alone is no run
        beside = (words[place - 1] == words[place + period - 1]) | (words[place + 1] == words[place + period + 1])
        yield place[beside], period[beside]
        low = high


def find_runs(words: np.ndarray, first: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and smallest period of every run, in this order.

    ``words`` are the word hashes of all texts and ``first`` the place of each text's first, and
    one past the last. A run is at least ``least`` words and two periods long, and no
    neighbouring word extends it.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    begins = 1 + np.concatenate([[0], np.cumsum(sizes + 1)])  # a unique symbol stands before and after each text
    text = np.full(begins[-1], -1, dtype=np.int64)
    inside = np.repeat(begins[:-1] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    text[inside] = np.repeat(order, sizes)
    line = textkit.mix(np.arange(len(text), dtype=np.uint64) + np.uint64(1 << 62))
    line[inside] = words[np.repeat(first[:-1][order] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
    grammar = None
    found = [np.zeros((4, 0), dtype=np.int64)]
    for place, period in _candidates(line, text, sizes, least):
        if not len(place):
            continue
        grammar = grammar or Grammar(line)
        start = place - grammar.agree(place - 1, place + period - 1, -1)
        length = place + period + grammar.agree(place, place + period, 1) - start
        long = length >= np.maximum(least, 2 * period)
        start, length, period = start[long], length[long], period[long]
        found.append(np.unique(np.stack([text[start], start, length, period]), axis=1))
    runs = np.unique(np.concatenate(found, axis=1), axis=1)
    # multiples of a run's period give the same stretch again
    new = np.ones(runs.shape[1], dtype=bool)
    new[1:] = (runs[:3, 1:] != runs[:3, :-1]).any(axis=0)
    owner, start, length, period = runs[:, new]
    where = np.empty(len(order), dtype=np.int64)
    where[order] = begins[:-1]
    sort = np.lexsort((period, start, owner))
    return owner[sort], (start - where[owner])[sort], length[sort], period[sort]


def _joined(w: textkit.Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, with a space between them."""
    text, start = w.text[kept], w.start[kept]
    sizes = w.end[kept] - start + 1
    ends = np.cumsum(sizes)
    data = np.append(w.data, np.uint8(32))[np.minimum(np.repeat(start - (ends - sizes), sizes) + np.arange(sizes.sum()), len(w.data))]
    data[ends - 1] = 32
    last = np.ones(len(text), dtype=bool)
    last[:-1] = text[1:] != text[:-1]
    data = np.delete(data, ends[last] - 1)
    lengths = np.zeros(w.n_texts, dtype=np.int64)
    np.add.at(lengths, text, sizes)
    lengths[text[last]] -= 1
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.LargeStringArray.from_buffers(w.n_texts, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def periodic_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Return ``doc_id, runs, collapsed`` for every row of ``docs(doc_id, text)``.

    ``runs`` lists ``start``, ``length`` and ``period`` of every run in words, by start and then
    period: stretches of at least ``least`` words and two periods in which words a period apart
    are equal, taken with their smallest period and as far as they go. ``collapsed`` is the text
    with one period left of each run, its words joined by single spaces.

    Words are compared as written, by 64-bit hashes. A null, empty or short text has no runs; a
    null one collapses to an empty text. Rows that repeat an id are judged each by itself, other
    columns are ignored, and no rows give none.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in textkit.slices(batches, "text", 1 << 20):
            w = textkit.words(part.column("text"), fold=False)
            first = w.first()
            owner, start, length, period = find_runs(w.hash, first, least)
            change = np.zeros(len(w.hash) + 1, dtype=np.int64)
            np.add.at(change, first[owner] + start + period, 1)
            np.add.at(change, first[owner] + start + length, -1)
            items = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], fields=list(_RUN))
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)), pa.int32()), items)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), runs, _joined(w, np.cumsum(change[:-1]) == 0)], ["doc_id", "runs", "collapsed"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    )


def run_report(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """One row per document: its runs counted, the longest of them, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period; without runs
    ``start``, ``length``, ``period`` and ``exponent_milli`` (periods in the run, in thousandths) are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs, least).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.col3")
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
