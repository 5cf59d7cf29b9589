"""Fill-in-the-middle examples, cut from texts that are stored as seekable compressed frames.

A text counts as units: a run of letters A-Z and a-z is one, and so is any other character. It
is stored as zstandard frames that can each be read alone, with the number of units and
characters before each. To cut a text after some unit, one frame is decompressed; to write an
example or its digest, the frames pass by one at a time in the example's order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerbook.llm import textkit
from tickerbook.llm.storage import stored

FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
PLAIN, PSM, SPM = "plain", "psm", "spm"
ORDERS = {PSM: (0, 2, 1), SPM: (2, 0, 1)}

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_FRAME = pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("bytes", pa.int64()), ("data", pa.binary())])


def _begins(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a character, and whether a unit, begins at each byte of UTF-8 text."""
    chars = (data & 0xC0) != 0x80
    letters = _LETTER[data]
    units = chars.copy()
    units[1:] &= ~(letters[1:] & letters[:-1])
    return chars, units


def frames(docs: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """``docs`` with ``text`` replaced by ``frames`` (of about ``frame_bytes``), ``units`` and ``marked``.

    Each frame holds the numbers of units, characters and bytes before it and its compressed
    text. A null text is stored as an empty one, which has no frames. ``marked`` tells whether
    the text contains one of the ``MARKS``.
    """

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1, write_content_size=True)
        for part in textkit.slices(batches, "text", 1 << 20):
            data, offsets = textkit.column_bytes(part.column("text"))
            chars, units = _begins(data)
            units[offsets[:-1][offsets[:-1] < len(data)]] = True  # a text begins a unit, whatever stands before it
            unit_sums, char_sums = (np.concatenate([[0], np.cumsum(x, dtype=np.int64)]) for x in (units, chars))
            starts, firsts = [0], []
            for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                at = low
                while at < high:
                    end = at + frame_bytes
                    if end < high:  # frames end where a unit does; a longer unit stays whole
                        later = np.flatnonzero(units[end : min(high, end + frame_bytes)])
                        if not len(later):
                            later = np.flatnonzero(units[end:high])
                        end = end + int(later[0]) if len(later) else high
                    firsts.append((low, at, min(end, high)))
                    at = min(end, high)
                starts.append(len(firsts))
            low, at, end = np.array(firsts, dtype=np.int64).reshape(-1, 3).T
            view = memoryview(data)
            packed = [packer.compress(view[a:b]) for a, b in zip(at.tolist(), end.tolist(), strict=True)]
            columns = [unit_sums[at] - unit_sums[low], char_sums[at] - char_sums[low], at - low]
            items = pa.StructArray.from_arrays([*map(pa.array, columns), pa.array(packed, pa.binary())], fields=list(_FRAME))
            total = unit_sums[offsets[1:]] - unit_sums[offsets[:-1]]
            made = [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), items), pa.array(total)]
            rest = part.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, *made], [*rest.schema.names, "frames", "units"])

    rest = docs.drop("text")
    clash = {"frames", "units", "marked"} & set(rest.columns)
    if clash:
        raise ValueError(f"the documents have the columns {sorted(clash)}")
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | F.coalesce(F.contains("text", F.lit(mark)), F.lit(False))
    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rest.schema)
    kind = "array<struct<units: bigint, chars: bigint, bytes: bigint, data: binary>>"
    return docs.withColumn("marked", marked).mapInArrow(store, f"{columns}marked boolean, frames {kind}, units bigint")


@dataclass
class Text:
    """A text in frames: parallel lists of what lies before each frame, and the frames themselves."""

    units: list[int]
    bytes: list[int]
    chars: list[int]
    data: list[bytes]

    def cut(self, unit: int) -> tuple[int, int]:
        """Number of bytes and characters before the unit of that number, from the one frame that holds it."""
        if not self.data:
            return 0, 0
        k = int(np.searchsorted(self.units, unit, side="right")) - 1
        data = np.frombuffer(zstandard.decompress(self.data[k]), dtype=np.uint8)
        chars, units = _begins(data)
        places = np.flatnonzero(units)
        at = int(places[unit - self.units[k]]) if unit - self.units[k] < len(places) else len(data)
        return self.bytes[k] + at, self.chars[k] + int(chars[:at].sum())

    def stream(self, low: int, high: int | None = None) -> Iterator[memoryview]:
        """The text from byte ``low`` to ``high``, a frame at a time."""
        for k in range(max(0, int(np.searchsorted(self.bytes, low, side="right")) - 1), len(self.data)):
            first = self.bytes[k]
            if high is not None and first >= high:
                break
            part = memoryview(zstandard.decompress(self.data[k]))
            yield part[max(0, low - first) : len(part) if high is None else high - first]


def restored(example: Iterator[bytes | memoryview], form: str) -> Iterator[bytes | memoryview]:
    """The original text from the pieces of an example; its parts are held until the last has come."""
    if form == PLAIN:
        yield from example
        return
    names = {mark.encode(): i for i, mark in enumerate(MARKS)}
    held: dict[int, list[bytes]] = {0: [], 1: [], 2: []}
    tail, part = b"", -1
    for piece in example:
        text = tail + bytes(piece)
        at = 0
        while True:
            found = [(p, m) for m, i in names.items() if (p := text.find(m, at)) >= 0]
            if not found:
                break
            place, mark = min(found)
            if part >= 0:
                held[part].append(text[at:place])
            part, at = names[mark], place + len(mark)
        keep = max(at, len(text) - 2)  # a mark may go on in the next piece
        if part >= 0:
            held[part].append(text[at:keep])
        tail = text[keep:]
    held[part].append(tail)
    for i in (0, 2, 1):
        yield from held[i]


def example(text: Text, form: str, first: int, second: int) -> Iterator[bytes | memoryview]:
    """The pieces of an example whose middle lies between two bytes of the text."""
    if form == PLAIN:
        yield from text.stream(0)
        return
    spans = ((0, first), (first, second), (second, None))
    for k in ORDERS[form]:
        yield (PREFIX, MIDDLE, SUFFIX)[k].encode()
        yield from text.stream(*spans[k])


def drawn(seed: int) -> tuple[list[Column], Column]:
    """Two cuts, as units of ``units``, and a form for each document, drawn from a digest of its id.

    Of the documents without a mark, nine in ten are transformed, a fifth of these with the suffix first.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    one, two, three, four = (F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4))
    cuts = [x % (F.col("units") + 1) for x in (one, two)]
    form = F.when((F.col("units") == 0) | F.col("marked") | (three % 100 >= 90), PLAIN).when(four % 100 < 20, SPM).otherwise(PSM)
    return [F.least(*cuts), F.greatest(*cuts)], form


def infill(docs: DataFrame, seed: int = 1, texts: bool = True) -> DataFrame:
    """Return an example of every row of ``docs(doc_id, text)``.

    Columns: ``doc_id``, ``units`` of the text, ``form`` (``plain``, ``psm`` or ``spm``), the
    characters of prefix and middle (null if plain), SHA-256 of the example and of the text
    that is rebuilt from it, and with ``texts`` the ``example`` itself.

    A null or empty text gives an empty plain example, and texts with a mark stay plain. Rows
    that repeat an id get the same draws, a null id those of an empty one. Other columns are
    ignored, and no rows give none.
    """
    (first, second), form = drawn(seed)
    cut = stored(frames(docs.select("doc_id", "text"))).select("doc_id", "units", form.alias("form"), first.alias("first"), second.alias("second"), "frames")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, starts = batch.column("frames").flatten(), [0, *np.cumsum(batch.column("frames").value_lengths().to_numpy()).tolist()]
            parts = {name: items.field(name).to_pylist() for name in ("units", "bytes", "chars")}
            data = items.field("data")
            rows = []
            shapes = zip(*(batch.column(k).to_pylist() for k in ("form", "first", "second")), strict=True)
            for i, (shape, *units) in enumerate(shapes):
                low, high = starts[i], starts[i + 1]
                text = Text(*(parts[k][low:high] for k in ("units", "bytes", "chars")), [x.as_py() for x in data[low:high]])
                cuts = [text.cut(u) for u in units] if shape != PLAIN else [(0, 0), (0, 0)]
                made, back = hashlib.sha256(), hashlib.sha256()
                whole: list[bytes] = []

                def seen(pieces: Iterator[bytes | memoryview], made=made, whole=whole) -> Iterator[bytes | memoryview]:
                    for piece in pieces:
                        made.update(piece)
                        if texts:
                            whole.append(bytes(piece))
                        yield piece

                for piece in restored(seen(example(text, shape, cuts[0][0], cuts[1][0])), shape):
                    back.update(piece)
                sizes = (None, None) if shape == PLAIN else (cuts[0][1], cuts[1][1] - cuts[0][1])
                rows.append((*sizes, made.hexdigest(), back.hexdigest(), *([b"".join(whole).decode()] if texts else [])))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
            names = ("prefix_chars", "middle_chars", "example_sha256", "restored_sha256", "example")
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=False)] if rows else []
            if columns:
                kept = [batch.column(k) for k in ("doc_id", "units", "form")]
                yield pa.RecordBatch.from_arrays([*kept, *columns], ["doc_id", "units", "form", *names[: len(columns)]])

    kind = docs.schema["doc_id"].dataType.simpleString()
    more = ", example string" if texts else ""
    return cut.mapInArrow(
        write, f"doc_id {kind}, units bigint, form string, prefix_chars bigint, middle_chars bigint, example_sha256 string, restored_sha256 string{more}"
    )
