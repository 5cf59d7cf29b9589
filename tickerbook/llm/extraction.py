"""Main text of web pages by wrapper induction.

The element trees of a host's pages are aligned by simple tree matching: each distinct layout is
matched once with the host's usual one. A text that stays the same on most pages that have its
element belongs to the host's template; elements whose text varies hold content, and the one with
most of it is where the host puts its articles. Every page counts, so that rare layouts of a large
host are learned like its usual one. Headings within an article stay, even if all articles have them. The wrapper so learned,
together with what HTML itself says about articles, menus, footers, forms and the like, picks
the blocks of every page of the host.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.llm import textkit
from tickerbook.llm.dom import Node, parse
from tickerbook.llm.layout import layout, slots
from tickerbook.llm.storage import stored
from tickerbook.llm.urls import host_of

LEAST_PAGES = 3
_HEADING = re.compile(r"/h[1-6](\.[^/]*)?$")


def _candidates(tree: Node) -> tuple[bool, list[Node]]:
    """The blocks of the page's article or main element and True, or if it has none, all blocks and False."""
    blocks = [b for b in tree.blocks() if not b.aside]
    inside = [b for b in blocks if b.main and not b.marks]
    # an article may lie in an element with a surrounding's name, unless the page has another outside
    least = min((b.outer for b in inside), default=0)
    inside = [b for b in inside if b.outer == least]
    return bool(inside), inside or blocks


def _chosen(blocks: list[Node], place: str | None) -> list[Node]:
    """The blocks in the element at ``place``; without it, those that are not mostly links."""
    inside = [b for b in blocks if place is not None and f"{b.path}/".startswith(f"{place}/")]
    if inside:
        least = min(b.marks for b in inside)
        return [b for b in inside if b.marks == least]
    return [b for b in blocks if not b.marks and 2 * b.linked <= len(b.text)]


def main_text(page: str, place: str | None = None) -> str:
    """The article's blocks, joined by blank lines; empty if there is none."""
    sure, blocks = _candidates(parse(page))
    return "\n\n".join(b.text for b in (blocks if sure else _chosen(blocks, place)))


def _around(blocks: list[Node]) -> list[int]:
    """Digests of the paths of the blocks and of all elements around them, as ``F.xxhash64`` has them."""
    found = set()
    for b in blocks:
        end = len(b.path)
        while end >= 0:
            digest = xxhash.xxh64_intdigest(b.path[:end], seed=42)
            if digest in found:
                break
            found.add(digest)
            end = b.path.rfind("/", 0, end)
    return [d - (1 << 64) if d >> 63 else d for d in found]


def _wrappers(read: DataFrame) -> DataFrame:
    """``host, page, template, place``: which of a page's blocks belong to the template of its host, and where its article lies.

    Pages that have over half of their text in common with others are copies and prove nothing.
    A page gets only what concerns its own elements, however many its host has.
    """
    rows = read.select("host", "page", "size", "sure", F.explode(F.arrays_zip("key", "slot", "path", "length", "linked", "marks")).alias("b"))
    rows = rows.select("host", "page", "size", "sure", "b.*").withColumnRenamed("slot", "element")
    pages = F.count_distinct("page")
    usual = rows.groupBy("host", "element", "key").agg(pages.alias("n")).where(F.col("n") >= LEAST_PAGES)
    usual = usual.join(rows.groupBy("host", "element").agg(pages.alias("pages")), ["host", "element"])
    common = stored(usual.where("2 * n >= pages").select("host", "key"))
    shared = stored(rows.join(common, ["host", "key"]).select("host", "page", "size", "key", "length").distinct())
    own = shared.groupBy("host", "page", "size").agg(F.sum("length").alias("shared"), F.collect_list("key").alias("keys")).where("2 * shared <= size")
    template = own.select("host", F.explode("keys").alias("key")).groupBy("host", "key").count().where(F.col("count") >= LEAST_PAGES)
    template = stored(template.select("host", "key"))
    varying = rows.where("not sure").join(template, ["host", "key"], "left_anti").withColumn("place", F.regexp_replace("path", "/[^/]*$", ""))
    varying = varying.select("host", "page", "key", "place", "marks", (F.col("length") - F.col("linked")).alias("length")).distinct()
    places = varying.groupBy("host", "place").agg(F.min("marks").alias("marks"), F.sum("length").alias("length"), pages.alias("pages")).where("pages > 1")
    rank = F.struct("marks", (-F.col("length") / F.col("pages")).alias("less"), "place")
    places = stored(places.select("host", F.xxhash64("place").alias("around"), rank.alias("rank")))
    around = read.where("not sure").select("host", "page", F.explode("around").alias("around")).distinct()
    found = around.join(places, ["host", "around"]).groupBy("host", "page").agg(F.min("rank").getField("place").alias("place"))
    marked = shared.join(template, ["host", "key"]).groupBy("host", "page").agg(F.collect_list("key").alias("template"))
    return stored(marked.join(found, ["host", "page"], "full"))


def _aligned(blocks: DataFrame) -> DataFrame:
    """``blocks`` with ``slot``, the matched element of each block, and ``key``, that element with the block's text."""
    layouts = blocks.groupBy("host", "layout").agg(F.count("*").alias("n"))
    usual = layouts.groupBy("host").agg(F.max_by("layout", F.struct("n", "layout")).alias("usual"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [slots(*pair) for pair in zip(batch.column("layout").to_pylist(), batch.column("usual").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("layout"), pa.array(found, pa.list_(pa.int64()))], ["host", "layout", "slots"])

    pairs = layouts.join(usual, "host").select("host", "layout", "usual").repartition("host", "layout")
    matched = stored(pairs.mapInArrow(compare, "host string, layout string, slots array<bigint>"))
    key = F.transform(F.arrays_zip("slot", "digest"), lambda b: F.xxhash64(b["slot"], b["digest"]))
    found = blocks.join(matched, ["host", "layout"]).withColumn("slot", F.transform("node", lambda i: F.get("slots", i)))
    return found.withColumn("key", key).drop("slots", "layout", "node", "digest")


def extract(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    The wrapper of a host comes from all of its pages. A host with fewer than three different
    pages has no template. Null or empty html gives an empty text. Rows that repeat an id are
    read each by itself; other columns are ignored.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), host_of(F.col("url")).alias("host"), F.xxhash64(html).alias("page"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in textkit.slices(batches, "html"):
            trees = [parse(page) for page in part.column("html").to_pylist()]
            found = [_candidates(tree) for tree in trees]
            shapes = [layout(tree) for tree in trees]
            lists = lambda value, kind: pa.array([[value(b) for b in blocks] for _, blocks in found], pa.list_(kind))
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(k) for k in ("page_id", "url", "host", "page")),
                    pa.array([sum(len(b.text) for b in blocks) for _, blocks in found], pa.int64()),
                    pa.array([sure for sure, _ in found], pa.bool_()),
                    pa.array([lines for lines, _ in shapes], pa.string()),
                    pa.array([[at[id(b)] for b in blocks] for (_, blocks), (_, at) in zip(found, shapes, strict=True)], pa.list_(pa.int32())),
                    pa.array([[] if sure else _around(blocks) for sure, blocks in found], pa.list_(pa.int64())),
                    lists(lambda b: xxhash.xxh64_intdigest(b.text) - (1 << 63), pa.int64()),
                    lists(lambda b: b.path, pa.string()),
                    lists(lambda b: b.text, pa.string()),
                    lists(lambda b: len(b.text), pa.int64()),
                    lists(lambda b: b.linked, pa.int64()),
                    lists(lambda b: b.marks, pa.int64()),
                ],
                ["page_id", "url", "host", "page", "size", "sure", "layout", "node", "around", "digest", "path", "text", "length", "linked", "marks"],
            )

    columns = "layout string, node array<int>, around array<bigint>, digest array<bigint>, path array<string>, text array<string>, length array<bigint>, linked array<bigint>, marks array<bigint>"
    # written, so that each page is parsed once
    blocks = _aligned(stored(pages.mapInArrow(read, f"page_id {kind}, url string, host string, page bigint, size bigint, sure boolean, {columns}")))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            names = ("sure", "template", "place", "key", "path", "text", "linked", "marks")
            for sure, template, place, keys, *about in zip(*(batch.column(k).to_pylist() for k in names), strict=True):
                nodes = [Node("#", path, text=text, linked=linked, marks=marks) for path, text, linked, marks in zip(*about, strict=True)]
                known = set(template or ())
                placed = sure or place is not None
                drop = {(n.path, n.text) for n, key in zip(nodes, keys, strict=True) if key in known and not (placed and _HEADING.search(n.path))}
                texts.append("\n\n".join(n.text for n in (nodes if sure else _chosen(nodes, place)) if (n.path, n.text) not in drop))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    joined = blocks.join(_wrappers(blocks), ["host", "page"], "left").select("page_id", "url", "sure", "template", "place", "key", "path", "text", "linked", "marks")
    return joined.mapInArrow(pick, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("bigint"))
