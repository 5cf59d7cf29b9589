"""Exact token ids from public tokenizer files, fast for text that repeats words."""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KEPT_WORDS = 400_000
AT_ONCE = 1_000
_GAPS = re.compile(r"\s\s")


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def file_version(path: str) -> str:
    """A digest of the tokenizer file, so that counts of another version are never mixed up."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


class Encoder:
    """Turns texts into little-endian unsigned 32-bit ids, as the file's own library does.

    A byte-level tokenizer never joins a character to a space after it, so its words can be
    encoded one by one and kept; texts with two white-space characters in a row, where that
    doesn't hold, and other tokenizers are encoded whole.

    Words are kept in two generations of at most ``KEPT_WORDS`` each, about 120 MB in all: a
    word that no batch needs while a generation fills is dropped with the older one.
    """

    def __init__(self, path: str) -> None:
        self.kept: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda texts: [array("I", x).tobytes() for x in model.encode(texts, num_threads=1)]
            self.by_word = False
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.encode = lambda texts: [array("I", x.ids).tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        with open(path, encoding="utf-8") as f:
            parts = json.load(f)
        split = parts.get("pre_tokenizer") or {}
        self.by_word = (
            parts.get("normalizer") is None
            and split.get("type") == "ByteLevel"
            and not split.get("add_prefix_space")
            and split.get("use_regex", True)
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in parts.get("added_tokens", []))
        )
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self.after_space = np.zeros(max([*vocabulary.values(), *tokenizer.get_added_tokens_decoder()], default=0) + 1, dtype=bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # byte-level files write a space so

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as bytes; an empty text has none."""
        if not self.by_word:
            return self.encode(texts)
        if not texts:
            return []
        apart = [_GAPS.search(t) is not None for t in texts]
        split = pc.split_pattern(pa.array(["" if a else t for a, t in zip(apart, texts, strict=True)], pa.large_string()), " ")
        words = split.values.dictionary_encode()
        found = pa.array(self._after_space(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(words.indices)
        ends, data = np.frombuffer(found.buffers()[1], np.int64), memoryview(found.buffers()[2] or b"")
        # every word but a text's first comes with the space before it
        begins = self.encode([t if a else t.partition(" ")[0] for a, t in zip(apart, texts, strict=True)])
        bounds = pairwise(split.offsets.to_pylist())
        return [begin + data[ends[first + 1] : ends[end]] for begin, (first, end) in zip(begins, bounds, strict=True)]

    def _after_space(self, words: list[str]) -> list[bytes]:
        """Ids of each of some distinct words with a space before it."""
        if len(self.kept) > KEPT_WORDS:
            self.older, self.kept = self.kept, {}
        need = [w for w in words if w not in self.kept]
        self.kept.update((w, self.older[w]) for w in need if w in self.older)
        new = [w for w in need if w not in self.kept]
        for at in range(0, len(new), AT_ONCE):
            part = new[at : at + AT_ONCE]
            self.kept.update(zip(part, self._encode_words(part), strict=True))
        return [self.kept[w] for w in words]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words as one text, which costs less than a call's overhead for each, and cut its ids before each space."""
        if all(words):
            data = self.encode([" " + " ".join(words)])[0]
            cuts = np.flatnonzero(self.after_space[np.frombuffer(data, np.uint32)]) * 4
            if len(cuts) == len(words) and cuts[0] == 0:
                return [data[a:b] for a, b in pairwise([*cuts.tolist(), len(data)])]
        return self.encode([f" {w}" for w in words])

    def rest(self) -> None:
        """Drop the older words at the end of a task, as others may need the memory before the next."""
        self.older = {}


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per file and worker process."""
    return Encoder(path)
