"""Exact round trips: stored rows rendered as landed pages, extracted, and compared.

The pages are rendered here from the stored tables; their layout mimics the
landed pages (filler tables, header variants, thousands separators).
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from tickerbook import schemas
from tickerbook.plans import quotes as QT
from tickerbook.plans import statements as S
from tickerbook.sources.tables import read_table

FILLER = "<table><tr><td>x</td></tr></table>" * 3


def _money(v):
    return f"{v:,.2f}" if v is not None else "--"


def _payloads(spark, rows):
    return spark.createDataFrame(rows, schemas.PAYLOAD_SCHEMA)


def test_balance_sheet_round_trip(spark, mid_dir):
    rng = random.Random(11)
    stored = read_table(spark, mid_dir, "balance_sheets").collect()
    by_quarter = {}
    for r in stored:
        by_quarter.setdefault((r.year, r.quarter), []).append(r)
    pages = []
    for n, ((year, quarter), rows) in enumerate(sorted(by_quarter.items())):
        columns = [(name, headers[rng.randrange(len(headers))]) for name, headers in S.BALANCE_HEADERS]
        rng.shuffle(columns)
        header = ["公司 代號", "公司名稱"] + [h for _, h in columns] + ["股本"]
        body = "".join(
            "<tr>" + "".join(f"<td> {c} </td>" for c in [r.stock_code, r.company_name]
                             + [_money(float(r[name])) for name, _ in columns] + ["1,000"]) + "</tr>"
            for r in rows
        )
        html = FILLER + "<table><tr>" + "".join(f"<th>{h}</th>" for h in header) + "</tr>" + body + "</table>"
        pages.append((n + 1, "balance_sheet_page", dt.datetime(2024, 11, 1) + dt.timedelta(minutes=n), year, quarter, None, None, html))
    rebuilt = S.balance_sheet_rebuild(_payloads(spark, pages)).drop("created_at")
    original = spark.createDataFrame(stored).drop("created_at").select(*rebuilt.columns)
    assert rebuilt.exceptAll(original).count() == 0 and original.exceptAll(rebuilt).count() == 0


def _number(v, decimals=2):
    if v is None:
        return "--"
    text = f"{v:,.{decimals}f}"
    return text


def test_quote_report_round_trip(spark, mid_dir):
    quotes = read_table(spark, mid_dir, "quotes_daily")
    # One version per (date, stock) so the stored rows are the expected parse.
    once = quotes.dropDuplicates(["record_date", "stock_code"]).where(F.col("additional_info").isNull())
    days = sorted(r[0] for r in once.select("record_date").distinct().collect())[:5]
    rows = once.where(F.col("record_date").isin(days)).collect()
    header = '"證券代號","證券名稱","成交股數","成交筆數","成交金額","開盤價","最高價","最低價","收盤價","漲跌(+/-)","漲跌價差","最後揭示買價","最後揭示買量","最後揭示賣價","最後揭示賣量","本益比",'
    sign = {"plus": "+", "minus": "-"}
    pages = []
    for n, day in enumerate(days):
        lines = ['"113年12月16日 價格指數"', '"指數","收盤指數"', header]
        for r in rows:
            if r.record_date != day:
                continue
            fields = [r.stock_code, r.stock_name.replace(" ", "")]
            for name in schemas.QUOTE_FIELDS[2:]:
                v = r[name]
                if name == "price_change_symbol":
                    fields.append(sign.get(v, v or ""))
                elif name == "pe_ratio":
                    fields.append(v)
                else:
                    fields.append(_number(v, 0 if "volume" in name or "count" in name else 2))
            prefix = "=" if r.stock_code.endswith("R") else ""
            line = prefix + ",".join(f'"{f}"' for f in fields) + ","
            lines.append(line)
        lines.append("footnote")
        pages.append((n + 1, "quote_report", dt.datetime(2024, 12, 1) + dt.timedelta(hours=n), None, None, day, None, "\r\n".join(lines)))
    empty = spark.createDataFrame([], quotes.schema)
    loaded = QT.daily_quotes_load(empty, _payloads(spark, pages))
    kept = [r for r in rows if not r.stock_code.endswith("R")]
    expected = spark.createDataFrame(kept, quotes.schema).withColumn(
        "stock_name", F.regexp_replace("stock_name", " ", "")
    ).withColumn("price_change_symbol", F.when(F.col("price_change_symbol") == "", None).otherwise(F.col("price_change_symbol")))
    got = loaded.withColumn("price_change_symbol", F.when(F.col("price_change_symbol") == "", None).otherwise(F.col("price_change_symbol")))
    cols = [c for c in schemas.QUOTE_COLUMNS if c not in ("additional_info",)]
    assert got.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    assert expected.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_cashflow_round_trip(spark, mid_dir):
    rng = random.Random(5)
    stored = read_table(spark, mid_dir, "cashflow_statements").collect()
    by_quarter = {}
    for r in stored:
        by_quarter.setdefault((r.year, r.quarter), []).append(r)
    amounts = S.CASHFLOW_HEADERS[2:]
    pages = []
    for n, ((year, quarter), rows) in enumerate(sorted(by_quarter.items())):
        columns = list(amounts)
        rng.shuffle(columns)
        header = ["公司 代號", "公司名稱"] + [h for _, h in columns] + ["其他"]
        body = "".join(
            "<tr>" + "".join(f"<td>{c}</td>" for c in [r.stock_code, r.company_name]
                             + [_money(float(r[name])) for name, _ in columns] + ["--"]) + "</tr>"
            for r in rows
        )
        html = FILLER + "<table><tr>" + "".join(f"<th>{h}</th>" for h in header) + "</tr>" + body + "</table>"
        pages.append((n + 1, "cashflow_page", dt.datetime(2024, 11, 1) + dt.timedelta(minutes=n), year, quarter, None, None, html))
    batch = S.cashflow_batch(_payloads(spark, pages))
    original = spark.createDataFrame(stored).drop("created_at").select(*batch.columns)
    assert batch.exceptAll(original).count() == 0 and original.exceptAll(batch).count() == 0


def test_income_round_trip(spark, mid_dir):
    stored = read_table(spark, mid_dir, "income_statements").collect()
    by_quarter = {}
    for r in stored:
        by_quarter.setdefault((r.year, r.quarter), []).append(r)
    pages = []
    for n, ((year, quarter), rows) in enumerate(sorted(by_quarter.items())):
        header = ["公司 代號", "公司名稱"] + [f"h{i}" for i in range(28)]

        def show(v):
            if v is None or v == "--":
                return "" if v is None else "--"
            whole, _, frac = v.partition(".")
            sign = "-" if whole.startswith("-") else ""
            digits = whole.lstrip("-")
            grouped = f"{int(digits):,}" if digits.isdigit() else digits
            return sign + grouped + ("." + frac if frac else "")

        body = "".join(
            "<tr>" + "".join(f"<td> {c} </td>" for c in [r.stock_code, r.company_name]
                             + [show(r[name]) for name in schemas.INCOME_AMOUNTS]) + "</tr>"
            for r in rows
        )
        html = FILLER + "<table><tr>" + "".join(f"<th>{h}</th>" for h in header) + "</tr>" + body + "</table>"
        pages.append((n + 1, "income_page", dt.datetime(2024, 11, 1) + dt.timedelta(minutes=n), year, quarter, None, None, html))
    loaded = S.income_statement_load(_payloads(spark, pages))
    original = spark.createDataFrame(stored).select(*loaded.columns)
    assert loaded.exceptAll(original).count() == 0 and original.exceptAll(loaded).count() == 0


def test_big5_reports_decode_like_utf8(spark, mid_dir):
    from tickerbook.sources import payloads as P
    from tickerbook.sources.tables import read_payloads

    reports = read_payloads(spark, mid_dir).where("source = 'quote_report'")
    empty = spark.createDataFrame([], read_table(spark, mid_dir, "quotes_daily").schema)
    want = QT.daily_quotes_load(empty, reports).collect()
    before = spark.conf.get("spark.sql.legacy.javaCharsets", "false")
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    try:
        # The reports re-encoded as Big5 bytes, as they are fetched.
        as_bytes = reports.withColumn("body", F.encode("body", "Big5"))
        got = QT.daily_quotes_load(empty, P.decode_bodies(as_bytes, "Big5")).collect()
    finally:
        spark.conf.set("spark.sql.legacy.javaCharsets", before)
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr) and got
