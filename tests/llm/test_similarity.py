"""N-gram join and benchmark search against brute-force versions on small made-up texts."""

import random
import re

import pytest

from tickerbook.llm.components import components
from tickerbook.llm.decontamination import contained_items
from tickerbook.llm.ngram_join import similar_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def made_up_texts(seed):
    """Groups of edited copies, exact copies, short and empty texts, all of invented words."""
    rng = random.Random(seed)
    texts = []
    for _ in range(25):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 6, 40, 120, 400]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    return texts + texts[:5] + [None, "", " \n\t ", "One", "one", "a b\tc d\ne", "A b c d e", "é É", "é\u00a0É"]


def brute_groups(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                group[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows))


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_brute_force(spark, seed):
    texts = made_up_texts(seed)
    ids = random.Random(seed).sample(range(1000), len(texts))
    ids[3] = ids[4]  # two texts with one id
    rows = list(zip(ids, texts, strict=True))
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, class int, gram string")
    assert sorted(map(tuple, similar_groups(docs).collect())) == brute_groups(rows)


def test_texts_and_their_longer_versions_are_linked(spark):
    # made-up texts; each pair's set sizes lie on two sides of a power of two
    rng = random.Random(3)
    texts = []
    for size in (60, 120, 240, 500, 1000, 4000):
        for percent in (20, 22, 24, 25, 26):
            longer = [f"w{rng.randrange(10**6)}" for _ in range(size * (100 + percent) // 100 + 4)]
            texts += [" ".join(longer[: size + 4]), " ".join(longer)]
    rows = list(enumerate(texts))
    assert sorted(map(tuple, similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == brute_groups(rows)


def test_no_rows_and_null_ids(spark):
    kind = "doc_id long, text string"
    assert similar_groups(spark.createDataFrame([], kind)).collect() == []
    found = similar_groups(spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (None, None)], kind)).collect()
    assert sorted(map(str, map(tuple, found))) == ["(4, 2, 4)", "(None, 0, None)", "(None, 2, 4)"]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 4)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_short_items_inside_long_documents(spark):
    rng = random.Random(9)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    items = [(i, words(5 + i % 4)) for i in range(200)]
    docs = [(i, " ".join(words(100 + i) + item + words(200))) for i, item in items]
    found = contained_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(i, " ".join(q)) for i, q in items], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found.collect()) == [(i, i, 1.0) for i in range(200)]


def test_items_inside_long_documents(spark):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [(i, " ".join(words(rng.choice([6, 12, 20, 37, 59, 200])))) for i in range(60)] + [(60, "too short"), (61, None), (62, "")]
    docs = []
    for i in range(120):
        text, item = words(rng.choice([0, 30, 900])), items[rng.randrange(60)][1].split()
        if i % 3 == 0:
            item[rng.randrange(len(item))] = "changed"
        at = rng.randrange(len(text) + 1)
        docs.append((i, " ".join(text[:at] + (item if i % 4 else []) + text[at:])))
    docs += [(500, None), (501, "Too  short"), (502, "it is too short here")]
    found = contained_items(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    expected = {(d, i) for d, t in docs for i, q in items if shingles(q) and len(shingles(q) & shingles(t)) >= 0.8 * len(shingles(q))}
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert (501, 60) in expected and all(0.8 <= r.containment <= 1 for r in found)
    empty = spark.createDataFrame([], "item_id long, text string")
    assert contained_items(spark.createDataFrame(docs, "doc_id long, text string"), empty).count() == 0
