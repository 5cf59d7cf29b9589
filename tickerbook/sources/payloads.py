"""Extraction of landed payloads into rows.

A payload is one fetched page or file: ``payload_id, source, fetched_at,
req_year, req_quarter, req_date, req_code, body``. HTML is parsed on executors
by Arrow-batched pandas UDFs that only turn markup into arrays of cell text;
every later rule (headers, positions, types, filters) is a Spark expression.
CSV market reports and JSON company lists need no Python at all.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from tickerbook import schemas
from tickerbook.functions import columns as C
from tickerbook.functions import html

STATEMENT_SOURCES = ("balance_sheet_page", "cashflow_page", "income_page")

# Position of the data table on a quarterly statement page (0-based): three
# filler tables come first.
STATEMENT_TABLE_INDEX = 3


# UDF result types are declared as objects: executors import this module
# without a session, where type strings cannot be parsed.
_TEXT_ARRAY = ArrayType(StringType())
_TEXT_GRID = ArrayType(_TEXT_ARRAY)
_TABLE = StructType(
    [
        StructField("tables", IntegerType()),
        StructField("found", BooleanType()),
        StructField("rows", _TEXT_GRID),
    ]
)


def _strip_rows(rows):
    return [[cell.strip() for cell in row] for row in rows]


@pandas_udf(_TABLE)
def _html_table(body: pd.Series, index: pd.Series, css_class: pd.Series) -> pd.DataFrame:
    counts, found, out = [], [], []
    for text, i, cls in zip(body, index, css_class):
        tables = html.read_tables(text)
        if cls:
            chosen = next((t for t in tables if cls in t["classes"]), None)
        else:
            chosen = tables[int(i)] if 0 <= int(i) < len(tables) else None
        counts.append(len(tables))
        found.append(chosen is not None)
        out.append(_strip_rows(chosen["rows"]) if chosen is not None else None)
    return pd.DataFrame({"tables": counts, "found": found, "rows": out})


@pandas_udf(_TEXT_ARRAY)
def _html_select(body: pd.Series, name: pd.Series) -> pd.Series:
    return pd.Series([html.read_select_options(text, n) for text, n in zip(body, name)])


@pandas_udf(_TEXT_GRID)
def _html_list(body: pd.Series, container: pd.Series, item: pd.Series) -> pd.Series:
    out = []
    for text, c, i in zip(body, container, item):
        items = html.read_list_items(text, c, i)
        out.append(None if items is None else [[d.strip() for d in divs] for divs in items])
    return pd.Series(out)


_PROFILE = StructType(
    [
        StructField("tables", IntegerType()),
        StructField("header", _TEXT_ARRAY),
        StructField("first_table", BooleanType()),
        StructField("h4_table", BooleanType()),
        StructField("industry_select", BooleanType()),
    ]
)


@pandas_udf(_PROFILE)
def _html_profile(body: pd.Series) -> pd.DataFrame:
    tables_n, headers, first, h4, select = [], [], [], [], []
    for text in body:
        if text is None:
            tables_n.append(None)
            headers.append(None)
            first.append(None)
            h4.append(None)
            select.append(None)
            continue
        tables = html.read_tables(text)
        tables_n.append(len(tables))
        data = tables[STATEMENT_TABLE_INDEX] if len(tables) > STATEMENT_TABLE_INDEX else None
        headers.append([c.strip() for c in data["rows"][0]] if data and data["rows"] else ([] if data else None))
        first.append(len(tables) > 0)
        h4.append(any("h4" in t["classes"] for t in tables))
        select.append(html.read_select_options(text, "industry_code") is not None)
    return pd.DataFrame(
        {"tables": tables_n, "header": headers, "first_table": first, "h4_table": h4, "industry_select": select}
    )


# Marked non-deterministic so the optimizer never copies a parsing call into a
# pushed-down filter or a collapsed projection: each page is parsed once.
_html_table = _html_table.asNondeterministic()
_html_select = _html_select.asNondeterministic()
_html_list = _html_list.asNondeterministic()
_html_profile = _html_profile.asNondeterministic()

HTML_SOURCES = (
    "balance_sheet_page",
    "cashflow_page",
    "income_page",
    "exdividend_report",
    "industry_page",
    "code_list_page",
    "dividend_history_page",
)


def html_profile(body: Column, source: Column) -> Column:
    """Struct of what a page's loader needs to find, in one parse of an HTML payload.

    ``tables`` (count), ``header`` (header of the statement data table),
    ``first_table``, ``h4_table`` and ``industry_select`` (presence flags).
    Bodies of non-HTML sources are not sent to Python; their fields are NULL.
    """
    return _html_profile(F.when(source.isin(list(HTML_SOURCES)), body))


def html_table(body: Column, index: int = 0, css_class: str = "") -> Column:
    """Struct ``(tables, found, rows)``: the table at ``index``, or the first with ``css_class``.

    ``rows`` holds every row of that table, header first, as trimmed cell text.
    """
    return _html_table(body, F.lit(index), F.lit(css_class))


def html_select_options(body: Column, name: str) -> Column:
    """Raw option texts of the named select, NULL when the page has none."""
    return _html_select(body, F.lit(name))


def html_list_items(body: Column, container_class: str, item_class: str) -> Column:
    """Per list item, the trimmed texts of its descendant divs; NULL without a container."""
    return _html_list(body, F.lit(container_class), F.lit(item_class))


def decode_bodies(payloads: DataFrame, charset: str = "Big5") -> DataFrame:
    """Payloads landed with a binary ``body`` (as fetched, e.g. Big5 market reports) as text.

    Decoding runs in the JVM; charsets beyond the UTF and ISO-8859 families
    need ``spark.sql.legacy.javaCharsets=true`` in the session.
    """
    return payloads.withColumn("body", F.decode(F.col("body"), charset))


def of_source(payloads: DataFrame, *sources: str) -> DataFrame:
    """Payloads of the given sources."""
    return payloads.where(F.col("source").isin(list(sources)))


def latest_payload(payloads: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The payload with the latest ``fetched_at`` (ties: larger id), per ``by`` group.

    Groups are small (fetches of one request), and the pick is a partial
    aggregate, so only one row per group crosses the shuffle.
    """
    by = by or []
    order = F.struct("fetched_at", "payload_id")
    winners = payloads.groupBy(*by).agg(F.max(order).alias("_w")).select(
        *by, F.col("_w.payload_id").alias("payload_id")
    )
    # one id per request, such as a source's quarters: small, so page bodies stay where they are
    return payloads.join(F.broadcast(winners.select("payload_id")), "payload_id", "left_semi")


def latest_request_date(payloads: DataFrame, source: str) -> DataFrame:
    """All payloads of the source landed for its latest ``req_date``."""
    of = of_source(payloads, source)
    latest = of.agg(F.max("req_date").alias("req_date"))
    return of.join(F.broadcast(latest), "req_date", "left_semi")


# ---------------------------------------------------------------- statements


def statement_pages(payloads: DataFrame, sources=STATEMENT_SOURCES, keep=()) -> DataFrame:
    """Statement payloads with the page's table count, data-table header and rows.

    Adds ``n_tables int``, ``header array<string>`` and ``data
    array<array<string>>`` (rows below the header); both are NULL for pages
    with fewer than four tables. ``keep`` names payload columns to carry along.
    """
    t = html_table(F.col("body"), STATEMENT_TABLE_INDEX)
    return (
        of_source(payloads, *sources)
        .withColumn("_t", t)
        .select(
            "payload_id",
            "source",
            "fetched_at",
            F.col("req_year").alias("year"),
            F.col("req_quarter").alias("quarter"),
            *keep,
            F.col("_t.tables").alias("n_tables"),
            F.when(F.col("_t.found"), F.coalesce(F.get(F.col("_t.rows"), 0), F.array().cast("array<string>"))).alias(
                "header"
            ),
            F.when(F.col("_t.found"), F.slice(F.col("_t.rows"), 2, F.greatest(F.size("_t.rows") - 1, F.lit(0)))).alias(
                "data"
            ),
        )
    )


# Generators over parsed payloads use the ``_outer`` forms plus an explicit
# filter: for a plain (pos)explode the optimizer infers a size filter on the
# array and evaluates the parsing expression (a UDF or from_json) twice.


def statement_rows(pages: DataFrame) -> DataFrame:
    """One row per data row of each page's table: ``row_no`` (1-based) and ``cells``."""
    return (
        pages.select("*", F.posexplode_outer("data").alias("_pos", "cells"))
        .where(F.col("_pos").isNotNull())
        .withColumn("row_no", (F.col("_pos") + 1).cast("int"))
        .drop("_pos", "data")
    )


def cell_under(header: str | Column, header_col="header", cells_col="cells") -> Column:
    """The cell under the first header equal to ``header``; NULL if absent."""
    h = F.lit(header) if isinstance(header, str) else header
    pos = F.array_position(F.col(header_col), h)
    return F.when(pos > 0, F.get(F.col(cells_col), (pos - 1).cast("int")))


def has_header(header: str, header_col="header") -> Column:
    """True when the header row contains the text."""
    return F.array_contains(F.col(header_col), header)


# ---------------------------------------------------------------- ex-dividend


def exdividend_pages(payloads: DataFrame) -> DataFrame:
    """Ex-dividend reports with ``has_table`` and the first table's rows below its header."""
    t = html_table(F.col("body"), 0)
    return (
        of_source(payloads, "exdividend_report")
        .withColumn("_t", t)
        .select(
            "payload_id",
            "fetched_at",
            "req_date",
            F.col("_t.found").alias("has_table"),
            F.when(F.col("_t.found"), F.slice(F.col("_t.rows"), 2, F.greatest(F.size("_t.rows") - 1, F.lit(0)))).alias(
                "data"
            ),
        )
    )


def exdividend_rows(pages: DataFrame, with_source: bool = False) -> DataFrame:
    """15 text columns per report row with exactly 15 cells; values stay uncleaned text."""
    rows = pages.select("payload_id", F.posexplode_outer("data").alias("row_no", "cells")).where(F.size("cells") == 15)
    cols = [F.get(F.col("cells"), i).alias(name) for i, name in enumerate(schemas.EXDIVIDEND_COLUMNS)]
    keep = [F.col("payload_id"), (F.col("row_no") + 1).cast("int").alias("row_no")] if with_source else []
    return rows.select(*keep, *cols)


# ---------------------------------------------------------------- dimensions


def industry_options(payloads: DataFrame) -> DataFrame:
    """Options of each industry page's ``industry_code`` select, the first ("all") skipped.

    Yields ``payload_id, option_no, option`` with the option text exactly as it stands.
    """
    pages = of_source(payloads, "industry_page").withColumn("_o", html_select_options(F.col("body"), "industry_code"))
    return (
        pages.select("payload_id", F.posexplode_outer("_o").alias("option_no", "option"))
        .where(F.col("option_no") > 0)
        .select("payload_id", F.col("option_no").cast("int"), "option")
    )


def security_codes(payloads: DataFrame) -> DataFrame:
    """Four-digit stock codes and names from the code-list table of class ``h4``."""
    t = html_table(F.col("body"), 0, "h4")
    rows = (
        of_source(payloads, "code_list_page")
        .withColumn("_t", t)
        .select("payload_id", F.posexplode_outer(F.col("_t.rows")).alias("row_no", "cells"))
        .where((F.col("row_no") > 0) & (F.size("cells") >= 2))
    )
    first = F.get(F.col("cells"), 0)
    code, name = C.split_code_name(first)
    return (
        rows.select("payload_id", "row_no", code.alias("stock_code"), name.alias("stock_name"))
        .where(F.col("stock_code").rlike("^[0-9]{4}$"))
    )


def company_records(payloads: DataFrame) -> DataFrame:
    """One row per JSON object of each company payload, as ``record map<string,string>``.

    Also yields ``record_no`` (1-based position in the array). Bodies that are
    not a JSON array of objects yield no rows; see :func:`is_json_object_array`.
    """
    parsed = F.from_json(F.col("body"), "array<map<string,string>>")
    return payloads.select(
        "payload_id", "fetched_at", "req_date", F.posexplode_outer(parsed).alias("_pos", "record")
    ).where(F.col("_pos").isNotNull()).select("payload_id", "fetched_at", "req_date", (F.col("_pos") + 1).cast("int").alias("record_no"), "record")


def is_json_object_array(body: Column) -> Column:
    """True when the body is a JSON array whose elements are all objects."""
    parsed = F.from_json(body, "array<map<string,string>>")
    starts = F.regexp_replace(body, r"(?U)^\s+", "").startswith("[")
    return F.coalesce(starts & parsed.isNotNull() & ~F.exists(parsed, lambda m: m.isNull()), F.lit(False))


def dividend_history_rows(payloads: DataFrame) -> DataFrame:
    """12 text fields per dividend event of each history page; items with under 13 divs skipped."""
    items = html_list_items(F.col("body"), "table-body", "List(n)")
    rows = (
        of_source(payloads, "dividend_history_page")
        .select("payload_id", "req_code", F.posexplode_outer(items).alias("item_no", "divs"))
        .where(F.size("divs") >= 13)
    )
    fields = [F.get(F.col("divs"), pos).alias(name) for name, pos in schemas.DIVIDEND_HISTORY_FIELDS]
    return rows.select("payload_id", "item_no", F.col("req_code").alias("stock_code"), *fields)


# ---------------------------------------------------------------- market reports


def _line_kept(line: Column) -> Column:
    return (F.size(F.split(line, '",', -1)) == 17) & ~line.startswith("=")


def _line_bad(pieces: Column) -> Column:
    """True when a numeric field of a split quote line is neither a number, ``--`` nor empty."""
    bad = F.lit(False)
    for i, name in enumerate(schemas.QUOTE_FIELDS):
        if name in schemas.QUOTE_NUMERIC:
            bad = bad | _bad_number(_field(pieces, i))
    return bad


def empty_report_message(day: Column) -> Column:
    """What the error log says about a market report without text."""
    return F.concat(F.lit("No market report text for "), day)


def rejected_report_message(day: Column) -> Column:
    """What the error log says about a market report with a value that should be a number."""
    return F.concat(F.lit("Report has a value that is not a number, date: "), day)


def no_table_message(day: Column) -> Column:
    """What the error log says about an ex-dividend report without a table."""
    return F.concat(F.lit("No table in the ex-dividend report of "), day)


def quote_reports(payloads: DataFrame) -> DataFrame:
    """Market reports with their quote lines, one row per report.

    Adds ``_data`` (the quote lines after the header: 1-based ``no`` among all lines and
    ``text`` with ASCII spaces removed), ``empty`` (blank body) and ``rejected`` (a junk
    number in a quote line). Each line travels with its number, so no step looks a line up
    in the whole report and the time grows with the report's length.
    """
    lines = F.transform(
        F.split(F.col("body"), "\r?\n", -1), lambda s, i: F.struct((i + 1).alias("no"), C.remove_spaces(s).alias("text"))
    )
    kept = F.filter(lines, lambda x: _line_kept(x["text"]))
    pieces = F.transform("_data", lambda x: F.split(x["text"], '",', -1))
    return (
        of_source(payloads, "quote_report")
        .withColumn("_data", F.slice(kept, 2, 1 << 30))
        .withColumn("empty", C.is_blank("body"))
        .withColumn("rejected", F.coalesce(F.exists(pieces, _line_bad), F.lit(False)))
    )


def _report_lines(payloads: DataFrame) -> DataFrame:
    # explode_outer: a plain explode makes the optimizer infer a size filter on
    # the array and inline the whole line-array expression into it.
    rows = quote_reports(payloads).select(
        "payload_id", "fetched_at", "req_date", "empty", "rejected", F.explode_outer("_data").alias("_line")
    )
    rows = rows.where(F.col("_line").isNotNull())
    return rows.withColumns({"line_no": F.col("_line.no"), "line": F.col("_line.text")}).drop("_line")


def quote_report_lines(payloads: DataFrame) -> DataFrame:
    """Quote lines of each market report, spaces removed, header line dropped.

    Yields ``payload_id, line_no`` (1-based position among all lines of the
    body), ``line`` and the report's ``rejected`` flag.
    """
    return _report_lines(payloads).select("payload_id", "fetched_at", "req_date", "rejected", "line_no", "line")


def _field(pieces: Column, i: int) -> Column:
    return F.regexp_replace(F.get(pieces, i), '^"', "")


def _quote_number(text: Column) -> Column:
    t = F.replace(text, F.lit(","), F.lit(""))
    return F.when((t == "--") | (t == ""), F.lit(None).cast("double")).otherwise(
        F.when(C.is_plain_number(t), t.try_cast("double"))
    )


def _bad_number(text: Column) -> Column:
    t = F.replace(text, F.lit(","), F.lit(""))
    return t.isNotNull() & (t != "--") & (t != "") & ~C.is_plain_number(t)


def quote_rows(lines: DataFrame) -> DataFrame:
    """Typed quotes from report lines, carrying the report's ``rejected`` flag.

    ``record_date`` is the report's requested date; numbers lose commas and
    ``--`` or empty become NULL; the sign symbol becomes ``plus``/``minus``.
    """
    pieces = F.col("_pieces")
    raw = {name: _field(pieces, i) for i, name in enumerate(schemas.QUOTE_FIELDS)}
    extra = F.regexp_replace(F.get(pieces, 16), '^"|"$', "")
    out = []
    for name in schemas.QUOTE_FIELDS:
        if name in schemas.QUOTE_NUMERIC:
            out.append(_quote_number(raw[name]).alias(name))
        elif name == "price_change_symbol":
            out.append(C.change_sign(raw[name]).alias(name))
        else:
            out.append(raw[name].alias(name))
    return lines.withColumn("_pieces", F.split("line", '",', -1)).select(
        "payload_id",
        "fetched_at",
        "line_no",
        F.col("req_date").alias("record_date"),
        *out,
        F.when(extra != "", extra).alias("additional_info"),
        "rejected",
    )


def quote_payload_status(payloads: DataFrame) -> DataFrame:
    """Per market report: ``empty`` (blank body) and ``rejected`` (a junk number in a quote line)."""
    return quote_reports(payloads).select("payload_id", "fetched_at", "req_date", "empty", "rejected")


def pick_latest(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns.

    ``max_by`` aggregates partially before the shuffle, so a key loaded many
    times (a catch-up run) costs one row per task, not one per copy.
    """
    value_cols = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in value_cols])
    agg = df.groupBy(*key).agg(F.max_by(packed, F.struct(*[F.col(c) for c in order])).alias("_m"))
    return agg.select(*key, *[F.col(f"_m.{c}").alias(c) for c in value_cols])
