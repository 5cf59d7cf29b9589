"""Search for benchmark items inside documents.

An item is short and a document may be long, so their similarity as whole sets says nothing.
Items are therefore partitioned by size, in powers of two, and for each partition documents
are read in overlapping windows half as long again as its largest item. Any item that a
document repeats lies whole in one window, and their MinHash signatures then agree in at
least one of 40 places but for about one case in a hundred thousand. Windows that agree
with an item anywhere are verified by the exact share of the item's word 5-grams they hold.
Documents without a single n-gram of any item need no signatures.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.llm import textkit
from tickerbook.llm.storage import stored
from tickerbook.llm.vectors import may_contain, membership_filter

WORDS = 5
PERCENT = 80
HASHES = 40
SMALLEST = 2
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _keys(lows: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit key for each minimum, its place in the signature and the size partition."""
    return textkit.mix(lows + np.arange(HASHES, dtype=np.uint64) * _FACTORS[0] + np.uint64(size))


def _signed_items(items: DataFrame) -> DataFrame:
    """``item_id, size, keys, grams`` of each item, with one key for each place of its signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in textkit.slices(batches, "text"):
            sets = list(textkit.shingle_sets(textkit.words(part.column("text")), WORDS))
            rows = [i for i, s in enumerate(sets) if len(s)]
            sizes = [max(SMALLEST, 1 << (len(sets[i]) - 1).bit_length()) for i in rows]
            keys = [_keys((sets[i][:, None] * _FACTORS).min(axis=0), n).view(np.int64).tolist() for i, n in zip(rows, sizes, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("item_id").take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array([sets[i].view(np.int64) for i in rows], pa.list_(pa.int64()))],
                ["item_id", "size", "keys", "grams"],
            )

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", F.lower("text").alias("text")).mapInArrow(sign, f"item_id {kind}, size bigint, keys array<bigint>, grams array<bigint>")


def _windows(docs: DataFrame, sizes: list[int], item_keys: np.ndarray, item_grams: np.ndarray) -> DataFrame:
    """``doc_id, keys, window`` of the windows that share a signature place with some item.

    ``window`` holds the n-gram hashes. Minima are taken over blocks of half the smallest
    item size once, and joined in pairs for each larger size. ``item_keys`` and ``item_grams``
    are the membership filters of what the items have.
    """
    filters = docs.sparkSession.sparkContext.broadcast((item_keys, item_grams))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in textkit.slices(batches, "text", 1 << 20):
            w = textkit.words(part.column("text"))
            grams, whole = textkit.ngrams(w, WORDS)
            first = w.first()
            n = np.diff(first)
            short = np.flatnonzero((n > 0) & (n < WORDS))  # their whole sequence is their only n-gram
            for i in short:
                a, b = first[i], first[i + 1]
                grams[a] = textkit.sequence_hash(w.hash[a:b])
                whole[a] = True
            grams, text = grams[whole], w.text[whole]
            shares = np.zeros(part.num_rows, dtype=bool)
            shares[text[may_contain(filters.value[1], grams)]] = True
            grams, text = grams[shares[text]], text[shares[text]]
            if not len(grams):
                continue
            begin = np.searchsorted(text, np.arange(part.num_rows))
            place = np.arange(len(text)) - begin[text]
            step = sizes[0] // 2
            starts = np.flatnonzero(place % step == 0)
            owner = text[starts]
            lows = np.empty((len(starts), HASHES), dtype=np.uint64)
            for k, factor in enumerate(_FACTORS):
                lows[:, k] = np.minimum.reduceat(grams * factor, starts)
            while True:
                if 2 * step in sizes:
                    # a window is a block and the next two of its text
                    joined = lows.copy()
                    for ahead in (1, 2):
                        same = np.flatnonzero(owner[ahead:] == owner[:-ahead])
                        joined[same] = np.minimum(joined[same], lows[same + ahead])
                    keys = _keys(joined, 2 * step)
                    seen = may_contain(filters.value[0], keys)
                    hits = np.flatnonzero(seen.any(axis=1))
                    limit = np.append(begin[1:], len(grams))[owner[hits]]
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("doc_id").take(pa.array(owner[hits])),
                            pa.array([keys[i][seen[i]].view(np.int64).tolist() for i in hits], pa.list_(pa.int64())),
                            pa.array([grams[starts[i] : min(starts[i] + 3 * step, end)].view(np.int64) for i, end in zip(hits, limit, strict=True)], pa.list_(pa.int64())),
                        ],
                        ["doc_id", "keys", "window"],
                    )
                if 2 * step >= sizes[-1]:
                    break
                block = (place[starts] // step) % 2 == 0
                pair = np.flatnonzero(block[:-1] & (owner[1:] == owner[:-1]))
                lows[pair] = np.minimum(lows[pair], lows[pair + 1])
                starts, owner, lows = starts[block], owner[block], lows[block]
                step *= 2

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(find, f"doc_id {kind}, keys array<bigint>, window array<bigint>")


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``doc_id, item_id, containment`` for each item a document holds at least 80 % of.

    ``containment`` is the largest share of the item's distinct 5-grams within one window of
    the document. A text of fewer than five words has its whole sequence as its only n-gram;
    null and wordless texts hold nothing and are in nothing. Documents or items that repeat
    an id are merged into one result. Other columns are ignored; without items or documents
    the result is empty.
    """
    signed = stored(_signed_items(items))
    sizes = sorted(r.size for r in signed.select("size").distinct().collect())  # at most one for each power of two
    keyed = signed.select(F.explode("keys").alias("key"), "item_id", "grams")
    grams = signed.select(F.explode("grams").alias("gram"))
    windows = _windows(docs, sizes or [SMALLEST], membership_filter(keyed, F.col("key"), 26), membership_filter(grams, F.col("gram"), 26))
    found = windows.withColumn("key", F.explode("keys")).drop("keys").join(keyed, "key")
    # Compared outside Python, as a task would need a second worker for it.
    held, size = F.size(F.array_intersect("grams", "window")), F.size("grams")
    return (
        found.select("doc_id", "item_id", held.alias("held"), size.alias("size"))
        .where(F.col("held") * 100 >= F.col("size") * PERCENT)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.col("held") / F.col("size")).alias("containment"))
    )
