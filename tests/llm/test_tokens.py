"""Token ids, the count cache and packing, against the tokenizer library itself."""

import os
import random
import zlib
from array import array
from collections import defaultdict

import pytest

from tickerbook.llm import jobs, packing, token_counts
from tickerbook.llm.storage import lasting_folder
from tickerbook.llm.tokens import Encoder, default_tokenizer, encoder

#: Made-up texts with odd white space, special strings and characters of several scripts.
TEXTS = [
    "", " ", "a", " a b ", "a  b", "a \n b\n\nc", "don't  \t x", "x <|endoftext|> y<|endoftext|>z", "\u00a0x \u00a0 y", "naïve café 漢字 🙂🙂", "!!! ... 12345 1 2",
    "word " * 3000, "\n" * 50, "x" * 5000, None,
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_the_library_s(name):
    from tokenizers import Tokenizer

    tokenizer, own = Tokenizer.from_file(default_tokenizer(name)), encoder(default_tokenizer(name))
    texts = [t for t in TEXTS if t is not None]
    for _ in range(2):  # the second time from the words it keeps
        assert [array("I", x).tolist() for x in own.ids(texts)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_new_words_share_a_call():
    """A call of the library for each word costs more than encoding the word."""
    own, given = Encoder(default_tokenizer("byte_bpe_50k.json")), []
    encode = own.encode
    own.encode = lambda texts: given.extend(texts) or encode(texts)
    text = " ".join(f"w{i}é,\n{i}<|endoftext|>" for i in range(3000))
    assert own.ids([text, "", "a b "]) == encode([text, "", "a b "])
    assert len(given) < 1100


def test_sentencepiece_model():
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=default_tokenizer("piece_bpe_32k.model"))
    assert array("I", encoder(default_tokenizer("piece_bpe_32k.model")).ids(["two words"])[0]).tolist() == model.encode("two words")


def test_counts_and_cache(spark, tmp_path, library):
    docs = spark.createDataFrame([(i % 12, t, 5) for i, t in enumerate([*TEXTS, "a", "a"])], "doc_id long, text string, digest int")
    cache = str(tmp_path / "counts")
    for _ in range(2):
        found = token_counts.count_tokens(docs, default_tokenizer("byte_bpe_50k.json"), cache).collect()
        expected = [(r.doc_id, len((r.text or "").encode()), len(library(r.text))) for r in docs.collect()]
        assert sorted(map(tuple, found)) == sorted((*e, e[2] > 512) for e in expected)
    assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})  # each text was encoded once
    empty = docs.limit(0)
    assert token_counts.count_tokens(empty, default_tokenizer("byte_bpe_50k.json"), str(tmp_path / "none")).count() == 0


def test_later_runs_find_the_counts(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    first, second = (sorted(map(tuple, jobs.document_tokens(spark, str(tmp_path)).collect())) for _ in range(2))
    assert first == second and len(first) == len(TEXTS)
    assert spark.read.parquet(lasting_folder(spark, "token-counts")).count() == len({t or "" for t in TEXTS})


def test_packing_round_trip(spark, library):
    rng = random.Random(2)
    texts = [*TEXTS, *(" ".join(rng.choice(["the", "of", "packing", "zebra"]) for _ in range(rng.randrange(4000))) for _ in range(60))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack(docs, default_tokenizer("byte_bpe_50k.json")).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, own = [*library(text), 0], sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert all(r.length == 2048 for r in own[1:]) and own[0].length <= 2048
        for r in own:
            assert r.ids_crc32 == zlib.crc32(array("I", ids[r.start : r.start + r.length]).tobytes())
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert packing.pack(docs.limit(0), default_tokenizer("byte_bpe_50k.json")).count() == 0


def test_packer_keeps_its_bound_and_wastes_little():
    rng = random.Random(3)
    sizes = [rng.randrange(1, 2049) for _ in range(20_000)]
    packer, room = packing.Packer(2048, 64), defaultdict(int)
    for size in sizes:
        number, offset = packer.place(size)
        assert offset == room[number]
        room[number] += size
        assert room[number] <= 2048 and packer.open <= 64
    assert len(room) <= 1.1 * sum(sizes) / 2048
