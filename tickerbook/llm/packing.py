"""Packing of tokenised documents into training sequences of a fixed length.

Documents are encoded where they are read, and only the lengths of their pieces move on.
Each task then packs its share of the pieces online: a piece goes to the open sequence with
the least room that still fits it. The open sequences are found through a bitset with one
bit per amount of free space. Their number is fixed; when one too many would be open, the
fullest closes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.llm import textkit
from tickerbook.llm.tokens import encoder

LENGTH = 2048
OPEN = 4096
RUN = 4096
END = b"\0\0\0\0"


def pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Cut the ids of each document, followed by id 0, into pieces of ``length``; a longer one's first takes the rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in textkit.slices(batches, "text", 1 << 20):
            texts = [t or "" for t in part.column("text").to_pylist()]
            rows: list[tuple[int, int, int, int, int]] = []
            for i, ids in enumerate(encoder(tokenizer).ids(texts)):
                data = memoryview(ids + END)
                n = len(data) // 4
                ends = range((n - 1) % length + 1, n + 1, length)
                for k, end in enumerate(ends):
                    start = ends[k - 1] if k else 0
                    rows.append((i, k, start, end - start, zlib.crc32(data[4 * start : 4 * end])))
            at, *columns = zip(*rows, strict=True)
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(at)), *map(pa.array, columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )
        encoder(tokenizer).rest()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


class Packer:
    """Open sequences, by free space. ``free`` has bit f set if one with room for f more ids is open."""

    def __init__(self, length: int = LENGTH, most: int = OPEN) -> None:
        self.length, self.most = length, most
        self.free, self.open, self.begun = 0, 0, 0
        self.by_free: dict[int, list[int]] = {}

    def place(self, size: int) -> tuple[int, int]:
        """Number of the sequence that takes ``size`` ids, and their offset in it."""
        fits = self.free >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            number = self._take(room)
        else:
            if self.open == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            room, number = self.length, self.begun
            self.begun += 1
        if room > size:
            self.by_free.setdefault(room - size, []).append(number)
            self.free |= 1 << (room - size)
            self.open += 1
        return number, self.length - room

    def _take(self, room: int) -> int:
        numbers = self.by_free[room]
        number = numbers.pop()
        self.open -= 1
        if not numbers:
            self.free ^= 1 << room
        return number


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Return ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for every piece.

    A null or empty text is one piece that holds only the closing id 0. Rows that repeat an id
    are packed each by itself; other columns are ignored; no rows give no pieces. A sequence
    is filled by one task, from offset 0 without gaps.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        packer, first = Packer(length), TaskContext.get().partitionId() << 40
        for batch in batches:
            for low in range(0, batch.num_rows, RUN):
                run = batch.slice(low, RUN)
                run = run.sort_by([("length", "descending")])  # few gaps stay when long pieces come first
                places = [packer.place(size) for size in run.column("length").to_pylist()]
                numbers, offsets = zip(*places, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*run.columns, pa.array([first + n for n in numbers], pa.int64()), pa.array(offsets, pa.int64())],
                    [*run.schema.names, "sequence_id", "offset"],
                )

    cut = pieces(docs, tokenizer, length)
    spread = cut.hint("rebalance").sortWithinPartitions(F.xxhash64("ids_crc32", "piece"), "doc_id", "piece", "ids_crc32")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cut.schema)
    return spread.mapInArrow(fill, f"{columns}, sequence_id bigint, offset bigint")
