"""Quarterly statement loads from landed statement pages.

A statement page holds three filler tables and then the data table: a header
row (Chinese column titles) and one row per company. Columns are found by
header text, so a page may order them freely; values are cleaned with the
column helpers and typed to the stored tables' decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerbook import schemas
from tickerbook.functions import columns as C
from tickerbook.operators.maintenance import upsert
from tickerbook.sources import payloads as P

KEY = schemas.KEY
CODE_HEADER = "公司 代號"
NAME_HEADER = "公司名稱"

# Balance-sheet columns and the page headers they come from; where two headers
# are listed, the first present one is used.
BALANCE_HEADERS = [
    ("current_assets", ["流動資產"]),
    ("non_current_assets", ["非流動資產"]),
    ("total_assets", ["資產總計"]),
    ("current_liabilities", ["流動負債"]),
    ("non_current_liabilities", ["非流動負債"]),
    ("total_liabilities", ["負債總計", "負債總額"]),
    ("treasury_stock", ["庫藏股票"]),
    ("parent_equity", ["歸屬於母公司業主之權益合計"]),
    ("joint_control_equity", ["共同控制下前手權益"]),
    ("non_control_equity", ["非控制權益"]),
    ("total_equity", ["權益總計", "權益總額"]),
    ("reference_net_value", ["每股參考淨值"]),
]

# Cash-flow page headers that must all be present, in this order, and the
# columns they fill.
CASHFLOW_HEADERS = [
    ("stock_code", "公司 代號"),
    ("company_name", "公司名稱"),
    ("operating_cashflow", "營業活動之淨現金流入（流出）"),
    ("investing_cashflow", "投資活動之淨現金流入（流出）"),
    ("financing_cashflow", "籌資活動之淨現金流入（流出）"),
    ("exchange_rate_effect", "匯率變動對現金及約當現金之影響"),
    ("net_cash_increase", "本期現金及約當現金增加（減少）數"),
    ("cash_end_of_period", "期末現金及約當現金餘額"),
    ("cash_beginning_of_period", "期初現金及約當現金餘額"),
]
CASHFLOW_REQUIRED = [h for _, h in CASHFLOW_HEADERS]

# Width of the income-statement data table: code, name and 28 amounts.
INCOME_WIDTH = 30

ROW_ORDER = ["fetched_at", "payload_id", "row_no"]


def _first_present(headers: list[str]) -> Column:
    expr = None
    for h in headers:
        expr = F.when(P.has_header(h), P.cell_under(h)) if expr is None else expr.when(P.has_header(h), P.cell_under(h))
    return expr


def _text_or_na(header: str) -> Column:
    return F.when(P.has_header(header), P.cell_under(header)).otherwise(F.lit("N/A"))


def data_rows(payloads: DataFrame, source: str) -> DataFrame:
    """Data rows of every page of ``source`` that has a data table."""
    pages = P.statement_pages(P.of_source(payloads, source))
    return P.statement_rows(pages.where(F.col("n_tables") > P.STATEMENT_TABLE_INDEX))


# ---------------------------------------------------------------- balance sheet


def balance_sheet_rows(payloads: DataFrame) -> DataFrame:
    """Typed balance-sheet rows of every landed page, with their fetch order columns."""
    rows = data_rows(payloads, "balance_sheet_page")
    amounts = []
    for name, headers in BALANCE_HEADERS:
        p, s = (10, 2) if name == "reference_net_value" else (20, 2)
        amounts.append(C.number_or_zero(_first_present(headers), p, s).alias(name))
    return rows.select(
        _text_or_na(CODE_HEADER).alias("stock_code"),
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        _text_or_na(NAME_HEADER).alias("company_name"),
        *amounts,
        *ROW_ORDER,
    )


def balance_sheet_batch(payloads: DataFrame) -> DataFrame:
    """One row per key: the row of the latest fetch (then larger id, then later row)."""
    rows = balance_sheet_rows(payloads)
    return P.pick_latest(rows, KEY, ROW_ORDER).select(*schemas.BALANCE_COLUMNS[:-1])


def balance_sheet_load(stored: DataFrame, payloads: DataFrame, run_ts) -> DataFrame:
    """The stored balance sheet after upserting every landed page (whole table)."""
    return upsert(stored.select(*schemas.BALANCE_COLUMNS), balance_sheet_batch(payloads), KEY, "created_at", run_ts)


def balance_sheet_rebuild(payloads: DataFrame) -> DataFrame:
    """The balance sheet from pages alone: latest values per key, created at its first fetch."""
    rows = balance_sheet_rows(payloads)
    values = [c for c in schemas.BALANCE_COLUMNS if c not in KEY and c != "created_at"]
    packed = F.struct(*[F.col(c) for c in ROW_ORDER], *[F.col(c).alias(f"_v_{c}") for c in values])
    agg = rows.groupBy(*KEY).agg(F.max(packed).alias("_m"), F.min("fetched_at").alias("created_at"))
    return agg.select(*KEY, *[F.col(f"_m._v_{c}").alias(c) for c in values], F.col("created_at").cast("timestamp_ntz"))


def balance_sheet_versions(payloads: DataFrame) -> DataFrame:
    """Every published version of each company's balance sheet, with the time it was current.

    A version begins at the first page that holds the company, and at each later fetch whose
    name or amounts differ from the fetch before. It ends where the next one begins; the
    current one has no end. Pages that repeat the values or lack the company change nothing,
    so the versions current at any time are the balance sheet rebuilt from the pages fetched by then.
    """
    values = [c for c in schemas.BALANCE_COLUMNS if c not in KEY and c != "created_at"]
    # A key has one row per fetch of its quarter.
    fetches = Window.partitionBy(*KEY).orderBy("fetched_at")
    rows = P.pick_latest(balance_sheet_rows(payloads), [*KEY, "fetched_at"], ["payload_id", "row_no"])
    rows = rows.withColumn("_values", F.struct(*values)).withColumn("_before", F.lag("_values").over(fetches))
    begun = rows.where(~F.col("_values").eqNullSafe(F.col("_before")))
    since = F.col("fetched_at").cast("timestamp_ntz")
    return begun.select(
        *KEY,
        F.row_number().over(fetches).cast("int").alias("version_no"),
        since.alias("valid_from"),
        F.lead(since).over(fetches).alias("valid_to"),
        *values,
    )


def quarter_status(spark: SparkSession, payloads: DataFrame, first=(103, 1), last=(113, 2)) -> DataFrame:
    """Per quarter of the range: 'success' if some balance-sheet page delivered a data row."""
    status = statement_load_status(spark, payloads, first, last, sources=("balance_sheet_page",))
    return status.select("year", "quarter", "status")


def statement_load_status(
    spark: SparkSession, payloads: DataFrame, first=(103, 1), last=(113, 3), sources=P.STATEMENT_SOURCES
) -> DataFrame:
    """Per statement kind and quarter of the range: pages landed, data rows of the best page,
    and 'success' when some page delivered a data row, else 'failed'."""
    pages = P.statement_pages(P.of_source(payloads, *sources))
    per = pages.groupBy("source", "year", "quarter").agg(
        F.count("*").alias("pages"), F.max(F.coalesce(F.size("data"), F.lit(0))).alias("rows")
    )
    kinds = F.array(*[F.lit(s) for s in sources])
    grid = period_range(spark, first, last).select("year", "quarter", F.explode(kinds).alias("source"))
    return grid.join(per, ["source", "year", "quarter"], "left").select(
        "source",
        "year",
        "quarter",
        F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("data_rows"),
        F.when(F.col("rows") > 0, "success").otherwise("failed").alias("status"),
    )


# ---------------------------------------------------------------- cash flow


def cashflow_pages(payloads: DataFrame) -> DataFrame:
    """Cash-flow pages with a data table, and the required headers each one lacks."""
    pages = P.statement_pages(P.of_source(payloads, "cashflow_page")).where(
        F.col("n_tables") > P.STATEMENT_TABLE_INDEX
    )
    required = F.array(*[F.lit(h) for h in CASHFLOW_REQUIRED])
    return pages.withColumn("missing_headers", F.filter(required, lambda h: ~F.array_contains(F.col("header"), h)))


def cashflow_header_check(payloads: DataFrame) -> DataFrame:
    """Cash-flow pages with a data table that lack required headers, naming them in order."""
    return cashflow_pages(payloads).where(F.size("missing_headers") > 0).select(
        "payload_id", "year", "quarter", "missing_headers"
    )


def cashflow_rows(payloads: DataFrame) -> DataFrame:
    """Typed cash-flow rows of every valid landed page, with their fetch order columns."""
    pages = cashflow_pages(payloads).where(F.size("missing_headers") == 0)
    rows = P.statement_rows(pages)
    cols = []
    for name, header in CASHFLOW_HEADERS:
        cell = P.cell_under(header)
        cols.append((cell if name in ("stock_code", "company_name") else C.number_or_zero(cell)).alias(name))
    return rows.select(
        *cols, F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter"), *ROW_ORDER
    )


def cashflow_batch(payloads: DataFrame) -> DataFrame:
    """One cash-flow row per key: the row of the latest fetch (then larger id, then later row)."""
    return P.pick_latest(cashflow_rows(payloads), KEY, ROW_ORDER).select(*schemas.CASHFLOW_COLUMNS[:-1])


def cashflow_statement_load(stored: DataFrame, payloads: DataFrame, run_ts) -> DataFrame:
    """The stored cash-flow statement after upserting every valid landed page."""
    return upsert(stored.select(*schemas.CASHFLOW_COLUMNS), cashflow_batch(payloads), KEY, "created_at", run_ts)


# ---------------------------------------------------------------- income


def income_pages(payloads: DataFrame, latest_only: bool = True) -> DataFrame:
    """Income pages with a data table and their width (widest row, header included)."""
    of = P.of_source(payloads, "income_page")
    if latest_only:
        of = P.latest_payload(of, ["req_year", "req_quarter"])
    pages = P.statement_pages(of).where(F.col("n_tables") > P.STATEMENT_TABLE_INDEX)
    width = F.array_max(F.transform(F.concat(F.array(F.col("header")), F.col("data")), lambda r: F.size(r)))
    return pages.withColumn("width", width)


def income_rows(pages: DataFrame) -> DataFrame:
    """Income rows named by position: cell 1 code, cell 2 name, cells 3-30 the 28 amounts."""
    rows = P.statement_rows(pages.where(F.col("width") == INCOME_WIDTH))

    def cell(i):
        t = F.replace(F.get(F.col("cells"), i), F.lit(","), F.lit(""))
        return F.when(t != "", t)

    return rows.select(
        cell(0).alias("stock_code"),
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        cell(1).alias("company_name"),
        *[cell(i + 2).alias(name) for i, name in enumerate(schemas.INCOME_AMOUNTS)],
        *ROW_ORDER,
    )


def income_statement_load(payloads: DataFrame) -> DataFrame:
    """The latest income page of every quarter stacked under the 32 fixed names."""
    return income_rows(income_pages(payloads)).select(*schemas.INCOME_COLUMNS)


def income_rejects(payloads: DataFrame) -> DataFrame:
    """Latest income pages whose data table is not 30 columns wide."""
    return income_pages(payloads).where(F.col("width") != INCOME_WIDTH).select("payload_id", "year", "quarter", "width")


# ---------------------------------------------------------------- raw stacks and cells


def raw_statement_load(payloads: DataFrame, source: str) -> DataFrame:
    """Every quarter's latest page of ``source`` stacked with its own headers, uncleaned.

    Each row keeps its cells as ``fields map<header, text>`` so quarters with
    different columns stack without a fixed schema. No cell is lost: a repeated
    header gets its column's number, and a cell without a header is named by it.
    """
    of = P.latest_payload(P.of_source(payloads, source), ["req_year", "req_quarter"])
    pages = P.statement_pages(of).where(F.col("n_tables") > P.STATEMENT_TABLE_INDEX)
    rows = P.statement_rows(pages)
    pairs = F.arrays_zip(F.col("header").alias("h"), F.col("cells").alias("c"))

    def name(header, i):
        number = F.concat(F.lit("#"), (i + 1).cast("string"))
        repeated = F.array_position(F.col("header"), header) != i + 1
        return F.when(header.isNull(), number).when(repeated, F.concat(header, F.lit(" "), number)).otherwise(header)

    fields = F.map_from_entries(F.transform(pairs, lambda x, i: F.struct(name(x["h"], i).alias("k"), x["c"].alias("v"))))
    return rows.select(
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        "payload_id",
        "row_no",
        fields.alias("fields"),
    )


def statement_page_cells(payloads: DataFrame) -> DataFrame:
    """One row per data cell of every statement page, with its header."""
    rows = P.statement_rows(P.statement_pages(payloads).where(F.col("n_tables") > P.STATEMENT_TABLE_INDEX))
    cells = rows.select(
        "payload_id", "source", "fetched_at", "year", "quarter", "row_no", "header",
        F.posexplode("cells").alias("_c", "cell"),
    )
    return cells.select(
        "payload_id",
        "source",
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        "row_no",
        (F.col("_c") + 1).cast("int").alias("col_no"),
        F.get(F.col("header"), F.col("_c")).alias("header"),
        "cell",
    )


def statement_restatements(payloads: DataFrame) -> DataFrame:
    """Cells whose cleaned text changed between successive fetches of a statement quarter.

    For each stock, each page listing it is compared with the previous page
    (by fetch time, then id) of the same source and quarter that listed it.
    """
    rows = P.statement_rows(P.statement_pages(payloads).where(F.col("n_tables") > P.STATEMENT_TABLE_INDEX))
    rows = rows.withColumn("stock_code", P.cell_under(CODE_HEADER)).where(F.col("stock_code").isNotNull())
    # A stock listed twice on one page is represented by its last row.
    last_row = P.pick_latest(
        rows.select("source", "year", "quarter", "payload_id", "fetched_at", "stock_code", "row_no", "header", "cells"),
        ["source", "year", "quarter", "payload_id", "stock_code"],
        ["row_no"],
    )
    w = Window.partitionBy("source", "year", "quarter", "stock_code").orderBy("fetched_at", "payload_id")
    paired = last_row.select(
        "*",
        F.lag("payload_id").over(w).alias("earlier_payload_id"),
        F.lag("header").over(w).alias("old_header"),
        F.lag("cells").over(w).alias("old_cells"),
    ).where(F.col("earlier_payload_id").isNotNull())
    cells = paired.select(
        "source", "year", "quarter", "stock_code", "earlier_payload_id",
        F.col("payload_id").alias("later_payload_id"), "header", "cells", "old_header", "old_cells",
        F.posexplode("header").alias("_i", "h"),
    ).where(F.col("h").isNotNull() & (F.array_position(F.col("header"), F.col("h")) == F.col("_i") + 1))

    def clean(x):
        return C.strip(F.replace(x, F.lit(","), F.lit("")))

    old_pos = F.array_position(F.col("old_header"), F.col("h"))
    compared = cells.where(old_pos > 0).select(
        "source",
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        "stock_code",
        F.col("h").alias("header"),
        "earlier_payload_id",
        "later_payload_id",
        clean(F.get(F.col("old_cells"), (old_pos - 1).cast("int"))).alias("old_value"),
        clean(F.get(F.col("cells"), F.col("_i"))).alias("new_value"),
    )
    return compared.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def statement_row_counts(payloads: DataFrame) -> DataFrame:
    """Rows loaded per statement kind, counting each quarter's latest page."""
    latest = P.latest_payload(P.of_source(payloads, *P.STATEMENT_SOURCES), ["source", "req_year", "req_quarter"])
    pages = P.statement_pages(latest)
    counts = pages.groupBy("source").agg(F.sum(F.coalesce(F.size("data"), F.lit(0))).alias("row_count"))
    kinds = payloads.sparkSession.createDataFrame([(s,) for s in P.STATEMENT_SOURCES], "source string")
    return kinds.join(counts, "source", "left").select(
        "source", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


# ---------------------------------------------------------------- periods


def _quarters_between(start_ord: Column, end_ord: Column) -> Column:
    return F.when(end_ord >= start_ord, F.sequence(start_ord, end_ord)).otherwise(F.array().cast("array<int>"))


def period_range(spark: SparkSession, start=(103, 1), end=(113, 3)) -> DataFrame:
    """Every (year, quarter) from ``start`` to ``end`` inclusive; none when end precedes start."""
    s = start[0] * 4 + start[1] - 1
    e = end[0] * 4 + end[1] - 1
    one = spark.range(1)
    return _explode_quarters(one, F.lit(s), F.lit(e))


def _explode_quarters(one_row: DataFrame, start_ord: Column, end_ord: Column) -> DataFrame:
    q = one_row.select(F.explode(_quarters_between(start_ord.cast("int"), end_ord.cast("int"))).alias("_o"))
    return q.select(
        F.floor(F.col("_o") / 4).cast("int").alias("year"), (F.col("_o") % 4 + 1).cast("int").alias("quarter")
    )


def _page_counts(pages: DataFrame) -> DataFrame:
    return pages.groupBy(F.col("req_year").alias("year"), F.col("req_quarter").alias("quarter")).agg(
        F.count("*").alias("pages")
    )


def period_list(spark: SparkSession, payloads: DataFrame, start=(103, 1), end=(113, 3)) -> DataFrame:
    """Quarters of the range with the number of statement pages landed for each."""
    counts = _page_counts(P.of_source(payloads, *P.STATEMENT_SOURCES))
    return period_range(spark, start, end).join(counts, ["year", "quarter"], "left").select(
        "year", "quarter", F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages")
    )


def crawl_period_range(payloads: DataFrame, run_date=None, first=(103, 1)) -> DataFrame:
    """Quarters a daily crawl requests on ``run_date`` (up to its filing season), with that day's pages.

    Without ``run_date`` the day of the latest statement-page fetch is used.
    """
    statements = P.of_source(payloads, *P.STATEMENT_SOURCES)
    if run_date is None:
        run = statements.agg(F.to_date(F.max("fetched_at")).alias("run_date"))
    else:
        run = payloads.sparkSession.range(1).select(F.lit(run_date).cast("date").alias("run_date"))
    end = C.quarter_ordinal(F.year("run_date") - 1911, C.filing_season("run_date"))
    quarters = _explode_quarters(run, F.lit(first[0] * 4 + first[1] - 1), end)
    day = run.select("run_date")
    todays = statements.join(F.broadcast(day), F.to_date("fetched_at") == F.col("run_date"), "left_semi")
    return quarters.join(_page_counts(todays), ["year", "quarter"], "left").select(
        "year", "quarter", F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages")
    )
