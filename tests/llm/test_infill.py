"""Fill-in-the-middle examples against the same cuts made on plain strings."""

import hashlib
import random
import re

import pytest

from tickerbook.llm import infill

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def made_up_texts():
    rng = random.Random(2)
    letters = ["abc", "x", "Ende", " ", "\n", "é", "漢", "😀", "7", "<", "P", ">", "."]
    texts = ["".join(rng.choices(letters, k=rng.choice([1, 3, 40, 600]))).replace("<P>", "<p") for _ in range(150)]
    return [None, "", "a", "a <S> b", "long" * 5000, *texts]


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_bytes", [1, 50, infill.FRAME_BYTES])
def test_examples_match_plain_strings(spark, monkeypatch, frame_bytes):
    made = infill.frames
    monkeypatch.setattr(infill, "frames", lambda docs: made(docs, frame_bytes))
    rows = [(i, t, 1) for i, t in enumerate(made_up_texts())] + [(None, "no id", 1), (7, "an id again", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, frames int")
    found = infill.infill(docs).collect()
    assert len(found) == len(rows)
    got = {tuple(r[c] for c in ("doc_id", "units", "form", "prefix_chars", "middle_chars", "example")) for r in found}
    assert got == {expected(i, t) for i, t, _ in rows}
    originals = {hashlib.sha256((t or "").encode()).hexdigest() for _, t, _ in rows}
    assert {r.restored_sha256 for r in found} == originals
    assert all(r.example_sha256 == hashlib.sha256(r.example.encode()).hexdigest() for r in found)


def test_no_documents_give_no_examples(spark):
    assert infill.infill(spark.createDataFrame([], "doc_id bigint, text string"), texts=False).count() == 0
