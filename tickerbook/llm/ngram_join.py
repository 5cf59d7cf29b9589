"""Groups of documents whose sets of word 5-grams overlap by a Jaccard similarity of 0.8 or more.

The join is exact. N-grams are ordered rare first, so two similar sets must share one of
the first few n-grams of each (prefix filter). Pairs that meet there are dropped where their
set sizes (length filter), the place of the shared n-gram (positional filter) or their
n-gram counts by hash range (suffix filter: the summed differences bound the symmetric
difference from below) rule the similarity out; the rest are verified once on the whole sets.

Documents with equal sets form one class and are joined as one. Within the classes that
share an n-gram, a first pass compares each with one pivot, chosen anew for every n-gram,
which takes as many pairs as rows. A second pass compares, in blocks, only classes that the
first left in different components. So a large group of copies is never expanded into all
its pairs, and still no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.llm import textkit
from tickerbook.llm.components import components
from tickerbook.llm.storage import stored
from tickerbook.llm.vectors import may_contain, membership_filter, summed_vector

WORDS = 5
PERCENT = 80
LEAST_RANGES = 64
BLOCK = 512


def _rarity(texts: DataFrame) -> np.ndarray:
    """Rank of each of 65,536 n-gram buckets by its number of occurrences in all texts."""

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for part in textkit.slices(iter([batch]), "text"):
            hashes, whole = textkit.ngrams(textkit.words(part.column("text")), WORDS)
            total += np.bincount((hashes[whole] & np.uint64(0xFFFF)).astype(np.int64), minlength=1 << 16)

    order = np.argsort(summed_vector(texts, count, 1 << 16), kind="stable")
    rank = np.empty(1 << 16, dtype=np.uint64)
    rank[order] = np.arange(1 << 16, dtype=np.uint64)
    return rank


def _sets(batches: Iterator[pa.RecordBatch], rank: np.ndarray) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """Batches with the n-gram set and the class of each row. Class: a hash of the whole set."""
    for part in textkit.slices(batches, "text"):
        sets = [np.sort(textkit.sort_by_rarity(s, rank)) for s in textkit.shingle_sets(textkit.words(part.column("text")), WORDS)]
        sums = np.array([textkit.mix(s).sum() + np.uint64(len(s)) for s in sets], dtype=np.uint64)
        yield part, sets, textkit.mix(sums).view(np.int64)


def _counts(grams: np.ndarray) -> bytes:
    """How many n-grams fall in each hash range, 3 standing for more, four to a byte.

    There are about as many ranges as n-grams, a power of two.
    """
    ranges = max(LEAST_RANGES, 1 << len(grams).bit_length())
    counts = np.minimum(np.bincount((grams & np.uint64(ranges - 1)).astype(np.int64), minlength=ranges), 3).astype(np.uint8)
    quarter = ranges // 4
    return (counts[:quarter] | counts[quarter : 2 * quarter] << 2 | counts[2 * quarter : 3 * quarter] << 4 | counts[3 * quarter :] << 6).tobytes()


def _unpacked(counts: pa.Scalar) -> np.ndarray:
    packed = np.frombuffer(counts.as_buffer(), dtype=np.uint8)
    return np.concatenate([packed >> shift & 3 for shift in (0, 2, 4, 6)]).astype(np.int8)


def _apart(counts: np.ndarray, others: np.ndarray) -> np.ndarray:
    """At least how many n-grams two sets don't share. The one with more ranges folds to the other's.

    Folded counts stop at 3 like those of a set that had the fewer ranges from the start.
    """
    while counts.shape[-1] > others.shape[-1]:
        counts = np.minimum(counts[..., : counts.shape[-1] // 2] + counts[..., counts.shape[-1] // 2 :], 3)
    while others.shape[-1] > counts.shape[-1]:
        others = np.minimum(others[..., : others.shape[-1] // 2] + others[..., others.shape[-1] // 2 :], 3)
    return np.abs(counts - others).sum(axis=-1, dtype=np.int64)


def _signatures(docs: DataFrame, rank: np.ndarray) -> DataFrame:
    """Per row: its class, set size, the n-grams of its prefix, its counts in the hash ranges and its text's hash."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets, classes in _sets(batches, rank):
            # sets of at least PERCENT similarity share one of the first n - ceil(n * PERCENT / 100) + 1
            prefixes = [s[: len(s) + (-len(s) * PERCENT) // 100 + 1] if len(s) else s for s in sets]
            ends = np.cumsum([0, *map(len, prefixes)])
            values = np.concatenate(prefixes) if prefixes else np.zeros(0, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(classes),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64))),
                    pa.array([_counts(s) for s in sets], pa.binary()),
                    part.column("digest"),
                ],
                ["doc_id", "class", "n", "prefix", "counts", "digest"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, class bigint, n bigint, prefix array<bigint>, counts binary, digest bigint"
    return docs.select("doc_id", "text", F.xxhash64("text").alias("digest")).mapInArrow(sign, columns)


def _shared_postings(signatures: DataFrame) -> DataFrame:
    """``gram, class, n, place, pivot`` for the prefix n-grams that more than one class has."""
    first = signatures.where("n > 0")
    grams = first.select("class", F.explode("prefix").alias("gram"))
    turned = F.col("class").bitwiseXOR(F.xxhash64("gram"))
    shared = stored(
        grams.groupBy("gram")
        .agg(F.min(turned).alias("low"), F.max(turned).alias("high"))
        .where("low <> high")
        .select("gram", F.col("low").bitwiseXOR(F.xxhash64("gram")).alias("pivot"))
    )
    bitmap = shared.sparkSession.sparkContext.broadcast(membership_filter(shared, F.col("gram")))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("prefix")
            ends = lists.offsets.to_numpy().astype(np.int64)
            grams = lists.values.to_numpy()[ends[0] : ends[-1]]
            sizes = np.diff(ends)
            keep = may_contain(bitmap.value, grams.view(np.uint64))
            row = np.repeat(np.arange(len(sizes)), sizes)[keep]
            place = (np.arange(len(grams)) - np.repeat(ends[:-1] - ends[0], sizes))[keep]
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[keep]), *(batch.column(k).take(pa.array(row)) for k in ("class", "n")), pa.array(place)],
                ["gram", "class", "n", "place"],
            )

    rows = first.select("class", "n", "prefix").mapInArrow(likely, "gram bigint, class bigint, n bigint, place bigint").distinct()
    return stored(rows.join(shared, "gram"))


def _verified(pairs: DataFrame, about: DataFrame, docs: DataFrame, rank: np.ndarray) -> DataFrame:
    """The pairs of classes ``a, b`` whose whole sets are similar enough.

    ``about`` names one text of each class by its hash, so that no other text is cut into n-grams again.
    """
    ends = pairs.select(F.explode(F.array("a", "b")).alias("class")).join(about.select("class", "digest"), "class")
    bitmap = docs.sparkSession.sparkContext.broadcast(membership_filter(ends, F.col("digest")))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        chosen = (b.filter(pa.array(may_contain(bitmap.value, b.column("digest").to_numpy()))) for b in batches)
        for _, sets, classes in _sets(chosen, rank):
            keep = [i for i, c in enumerate(classes.tolist()) if not (c in seen or seen.add(c))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(classes[keep]), pa.array([sets[i].tobytes() for i in keep], pa.binary())], ["class", "grams"]
            )

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, dtype=bool)
            for i, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"), strict=True)):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep[i] = 100 * both >= PERCENT * (len(x) + len(y) - both)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    sets = docs.select("text", F.xxhash64("text").alias("digest")).mapInArrow(wanted, "class bigint, grams binary").dropDuplicates(["class"])
    both = pairs.join(sets.select(F.col("class").alias("a"), F.col("grams").alias("x")), "a").join(
        sets.select(F.col("class").alias("b"), F.col("grams").alias("y")), "b"
    )
    return stored(both.select("a", "b", "x", "y").mapInArrow(similar, "a bigint, b bigint"))


def _may_link(n: np.ndarray, m: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Suffix filter: False where sets of sizes n and m that are so far apart can't be similar enough."""
    return apart * (100 + PERCENT) <= (100 - PERCENT) * (n + m)


def _pivot_pairs(postings: DataFrame, about: DataFrame) -> DataFrame:
    """Each class with the pivot of each of its shared n-grams, where the filters let the pair pass."""
    pivots = postings.where("class = pivot").select("gram", F.col("place").alias("pivot_place"), F.col("n").alias("pivot_n"))
    before, after = F.least("place", "pivot_place"), F.least(F.col("n") - F.col("place"), F.col("pivot_n") - F.col("pivot_place"))
    pairs = (
        postings.where("class <> pivot")
        .join(pivots, "gram")
        .where(F.least("n", "pivot_n") * 100 >= F.greatest("n", "pivot_n") * PERCENT)
        .where((before + after) * (100 + PERCENT) >= (F.col("n") + F.col("pivot_n")) * PERCENT)
        .select(F.least("class", "pivot").alias("a"), F.greatest("class", "pivot").alias("b"))
        .distinct()
    )
    sides = [about.select(F.col("class").alias(k), F.col("n").alias(f"n_{k}"), F.col("counts").alias(f"counts_{k}")) for k in "ab"]

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n = [batch.column(k).to_numpy() for k in ("n_a", "n_b")]
                sides = zip(batch.column("counts_a"), batch.column("counts_b"), strict=True)
                keep = _may_link(*n, np.array([_apart(_unpacked(x), _unpacked(y)) for x, y in sides]))
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    return stored(
        pairs.join(sides[0], "a")
        .join(sides[1], "b")
        .select("a", "b", "n_a", "n_b", "counts_a", "counts_b")
        .mapInArrow(passing, "a bigint, b bigint")
    )


def _rest_pairs(postings: DataFrame, about: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of classes that share an n-gram, lie in different components and pass the filters."""
    label = F.coalesce("component", "class")
    rows = postings.join(labels.withColumnRenamed("node", "class"), "class", "left").select("gram", "class", label.alias("label"))
    members = [F.bit_xor(F.xxhash64("class", F.lit(k))).alias(f"members{k}") for k in (0, 1)]
    open_ = rows.groupBy("gram").agg(F.count("*").alias("size"), F.min("label").alias("low"), F.max("label").alias("high"), *members)
    # a passage has many n-grams that the same classes share; one of them stands for all
    open_ = open_.where("size > 2 and low <> high").groupBy("size", "members0", "members1").agg(F.min("gram").alias("gram"))
    open_ = stored(open_.select("gram", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    # in groups of several blocks, a pair is reported only by the smallest such n-gram that both have
    hot = rows.join(open_.where("blocks > 1"), "gram").groupBy("class").agg(F.sort_array(F.collect_set("gram")).alias("hot"))
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    rows = (
        rows.join(open_, "gram")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .join(hot, "class", "left")
        .withColumn("hot", F.when(F.col("blocks") > 1, F.col("hot")))
        .select("gram", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "own", "class", "label", "hot")
        .join(about.select("class", "n", "counts"), "class")
        .repartition("gram", "one", "two")
        .sortWithinPartitions("gram", "one", "two")
    )

    def compare(block: pa.Table) -> pa.RecordBatch:
        own, node, group, n = (block.column(k).to_numpy() for k in ("own", "class", "label", "n"))
        counts = [_unpacked(x) for x in block.column("counts")]
        ranges = np.array([len(x) for x in counts])
        alike = {size: (np.flatnonzero(ranges == size), np.stack([x for x in counts if len(x) == size])) for size in set(ranges.tolist())}
        one, two, gram = (block.column(k)[0].as_py() for k in ("one", "two", "gram"))
        hot = [frozenset(x or ()) for x in block.column("hot").to_pylist()]
        a, b = [], []
        for i in np.flatnonzero(own == one):
            open_ = (own == two) & (group != group[i]) & ((node > node[i]) | (one != two))
            open_ &= np.minimum(n, n[i]) * 100 >= np.maximum(n, n[i]) * PERCENT
            for others, matrix in alike.values():
                picked = open_[others]
                if picked.any():
                    others = others[picked]
                    others = others[_may_link(n[i], n[others], _apart(counts[i], matrix[picked]))]
                    found = node[[j for j in others if not hot[i] or min(hot[i] & hot[j]) == gram]]
                    a.append(np.minimum(found, node[i]))
                    b.append(np.maximum(found, node[i]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) if x else pa.array([], pa.int64()) for x in (a, b)], ["a", "b"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*rest, batch])
            keys = [table.column(k).to_numpy() for k in ("gram", "one", "two")]
            starts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
            for low, high in zip([0, *starts[:-1]], starts, strict=False):
                yield compare(table.slice(low, high - low))
            rest = table.slice(starts[-1] if len(starts) else 0).to_batches()
        if rest:
            yield compare(pa.Table.from_batches(rest))

    return rows.mapInArrow(blocks, "a bigint, b bigint").distinct()


def similar_groups(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches, the row's own
    included. A text of fewer than five words has its whole sequence as its only n-gram.
    A null or wordless text has none and stays alone. Rows that repeat a ``doc_id`` are
    judged by their own texts; null ids count as larger than all others. Other columns are
    ignored, and an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    rank = _rarity(docs.select("text"))
    signatures = stored(_signatures(docs, rank))
    postings = _shared_postings(signatures)
    linked = postings.select("class").distinct()
    about = stored(signatures.select("class", "n", "counts", "digest").join(linked, "class", "left_semi").dropDuplicates(["class"]))
    pairs = _pivot_pairs(postings, about)
    links = _verified(pairs, about, docs, rank)
    rest = stored(_rest_pairs(postings, about, components(links)).join(pairs, ["a", "b"], "left_anti"))
    labels = components(links.union(_verified(rest, about, docs, rank)))
    classes = signatures.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("least"))
    classes = classes.join(labels.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    groups = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = classes.join(groups, "component").select("class", "component_id")
    return (
        signatures.select("doc_id", "class", "n")
        .join(classes, "class", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )
