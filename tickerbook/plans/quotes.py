"""Daily market quotes: loading landed reports and checking the stored quote table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerbook import schemas
from tickerbook.operators.maintenance import error_rows, new_rows
from tickerbook.sources import payloads as P

QUOTE_KEY = ["record_date", "stock_code"]


def parsed_quotes(payloads: DataFrame) -> DataFrame:
    """Typed quotes of every market report that has no junk number in any kept line."""
    rows = P.quote_rows(P.quote_report_lines(payloads))
    return rows.where(~F.col("rejected")).drop("rejected")


def latest_quotes(rows: DataFrame) -> DataFrame:
    """One quote per (date, stock): the latest fetch, then larger payload id, then later line."""
    return P.pick_latest(rows, QUOTE_KEY, ["fetched_at", "payload_id", "line_no"]).select(*schemas.QUOTE_COLUMNS)


def daily_quotes_load(stored: DataFrame, payloads: DataFrame) -> DataFrame:
    """Quotes of the landed reports whose (date, stock) the stored table lacks."""
    batch = latest_quotes(parsed_quotes(payloads))
    # The dates a load touches are the reports' requested dates: read without the bodies.
    dates = P.of_source(payloads, "quote_report").select(F.col("req_date").alias("record_date"))
    return new_rows(batch, stored, QUOTE_KEY, restrict_on="record_date", touched=dates)


def quote_load_status(stored: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per requested report date: payloads, new rows and loaded / empty / rejected / known."""
    status = P.quote_payload_status(payloads)
    per_date = status.groupBy("req_date").agg(
        F.count("*").alias("payloads"),
        F.bool_and("empty").alias("all_empty"),
        F.bool_and(F.col("empty") | F.col("rejected")).alias("all_rejected"),
    )
    loaded = daily_quotes_load(stored, payloads).groupBy(F.col("record_date").alias("req_date")).agg(
        F.count("*").alias("new_rows")
    )
    out = per_date.join(loaded, "req_date", "left").withColumn("new_rows", F.coalesce("new_rows", F.lit(0)))
    return out.select(
        "req_date",
        "payloads",
        F.col("new_rows").cast("bigint").alias("new_rows"),
        F.when(F.col("new_rows") > 0, "loaded")
        .when(F.col("all_empty"), "empty")
        .when(F.col("all_rejected"), "rejected")
        .otherwise("known")
        .alias("status"),
    )


def quote_load_errors(stored: DataFrame, payloads: DataFrame, run_ts) -> DataFrame:
    """Error rows for market reports that are empty, rejected or bring nothing new."""
    status = P.quote_payload_status(payloads)
    added = (
        parsed_quotes(payloads)
        .join(new_rows(parsed_quotes(payloads).select(*QUOTE_KEY).distinct(), stored, QUOTE_KEY, "record_date"), QUOTE_KEY, "left_semi")
        .select("payload_id")
        .distinct()
        .withColumn("_new", F.lit(True))
    )
    s = status.join(added, "payload_id", "left")
    day = F.date_format("req_date", "yyyy-MM-dd")
    message = (
        F.when(F.col("empty"), P.empty_report_message(day))
        .when(F.col("rejected"), P.rejected_report_message(day))
        .when(F.col("_new").isNull(), F.concat(F.lit("Data already exists for date: "), day))
    )
    return error_rows(s.where(message.isNotNull()), "stock_prices_rawdata", message, run_ts)


# ---------------------------------------------------------------- checks of the stored table


def quote_duplicate_report(quotes: DataFrame) -> DataFrame:
    """(date, stock) pairs stored more than once, with copies and distinct versions.

    The repeated keys are found first from a two-column count that combines
    map-side; only rows of those keys are then grouped over all 18 columns,
    so the full-width shuffle carries the duplicates, not the whole table.
    """
    repeated = quotes.groupBy(*QUOTE_KEY).agg(F.count("*").alias("_c")).where(F.col("_c") > 1).select(*QUOTE_KEY)
    rows = quotes.join(repeated, QUOTE_KEY, "left_semi")
    versions = rows.groupBy(*schemas.QUOTE_COLUMNS).agg(F.count("*").alias("_n"))
    return versions.groupBy(*QUOTE_KEY).agg(
        F.sum("_n").cast("bigint").alias("copies"), F.count("*").alias("versions")
    )


def quote_gaps(quotes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per security: its span, the market days in it, its quoted days and the days it misses.

    ``calendar`` is the numbered market calendar (one row per market day), so
    the market days of a span are a difference of day numbers, not a range join.
    """
    spans = quotes.groupBy("stock_code").agg(
        F.min("record_date").alias("first_date"),
        F.max("record_date").alias("last_date"),
        F.countDistinct("record_date").alias("quoted_days"),
    )
    cal = F.broadcast(calendar)
    first = cal.select(F.col("record_date").alias("first_date"), F.col("day_no").alias("_d0"))
    last = cal.select(F.col("record_date").alias("last_date"), F.col("day_no").alias("_d1"))
    out = spans.join(first, "first_date").join(last, "last_date")
    market = (F.col("_d1") - F.col("_d0") + 1).cast("bigint")
    return out.select(
        "stock_code",
        "first_date",
        "last_date",
        market.alias("market_days"),
        F.col("quoted_days").cast("bigint").alias("quoted_days"),
        (market - F.col("quoted_days")).cast("bigint").alias("missing_days"),
    )


def _once_per_stock_day(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy(*QUOTE_KEY).agg(
        F.max("transaction_amount").alias("amount"), F.max("transaction_volume").alias("volume")
    )


def market_daily_turnover(quotes: DataFrame) -> DataFrame:
    """Per market day: securities with volume above 0 and the total amount, repeats counted once."""
    return _once_per_stock_day(quotes).groupBy("record_date").agg(
        F.count(F.when(F.col("volume") > 0, 1)).alias("securities"),
        F.sum(F.coalesce("amount", F.lit(0.0))).alias("total_amount"),
    )


def distinct_traded_approx(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct traded securities per day (HyperLogLog++, about 1% error)."""
    traded = F.when(F.col("transaction_volume") > 0, F.col("stock_code"))
    return quotes.groupBy("record_date").agg(F.approx_count_distinct(traded, rsd).alias("traded_securities"))


def top_traded_securities(quotes: DataFrame, k: int = 20) -> DataFrame:
    """The k securities with the largest total traded amount, repeated loads counted once.

    Totals are exact sums over a partial aggregate; the final top-k is a
    per-partition bounded heap (``TakeOrderedAndProject``), so no task holds
    more than k rows of another.
    """
    totals = _once_per_stock_day(quotes).groupBy("stock_code").agg(
        F.sum(F.coalesce("amount", F.lit(0.0))).alias("estimated_amount")
    )
    return totals.orderBy(F.col("estimated_amount").desc(), F.col("stock_code")).limit(k)


def price_change_check(quotes: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Stored quotes whose signed price change disagrees with the previous market day's close.

    The change is signed by ``price_change_symbol`` (``plus`` / ``minus``);
    quotes with another symbol, no close, or no close of the stock on the
    previous market day are not checked. Repeated loads count once: per stock
    and day the version with the greatest close, then change, then symbol
    (missing values lowest) is used. The previous market day comes
    from a broadcast index with one row per market day, and the two days meet
    in an equi-join on (stock, date), so no stock's history sits in one task.
    """
    low = F.lit(float("-inf"))
    version = F.struct(
        F.coalesce("closing_price", low), F.coalesce("price_change", low), F.coalesce("price_change_symbol", F.lit(""))
    )
    picked = quotes.groupBy(*QUOTE_KEY).agg(
        F.max_by(F.struct("closing_price", "price_change_symbol", "price_change"), version).alias("_c")
    )
    daily = picked.select(*QUOTE_KEY, F.col("_c.closing_price").alias("close"), "_c")
    dates = daily.select("record_date").distinct()
    before = Window.orderBy("record_date").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.broadcast(dates.select("record_date", F.max("record_date").over(before).alias("prior_date")))
    sign = F.when(F.col("_c.price_change_symbol") == "plus", 1.0).when(F.col("_c.price_change_symbol") == "minus", -1.0)
    today = daily.join(prior, "record_date").where(F.col("close").isNotNull() & sign.isNotNull()).select(
        *QUOTE_KEY, "prior_date", "close", (sign * F.col("_c.price_change")).alias("stated_change")
    )
    previous = daily.select("stock_code", F.col("record_date").alias("prior_date"), F.col("close").alias("prior_close"))
    checked = today.join(previous, ["stock_code", "prior_date"]).where(F.col("prior_close").isNotNull())
    computed = F.col("close") - F.col("prior_close")
    return checked.where(
        F.col("stated_change").isNull() | (F.abs(computed - F.col("stated_change")) > tolerance)
    ).select(
        "record_date",
        "stock_code",
        "prior_date",
        "prior_close",
        "close",
        "stated_change",
        computed.alias("computed_change"),
    )


# ---------------------------------------------------------------- reports and lists


def exdividend_report_load(payloads: DataFrame) -> DataFrame:
    """Rows of every landed ex-dividend report as 15 uncleaned text columns."""
    return P.exdividend_rows(P.exdividend_pages(payloads))


def exdividend_errors(payloads: DataFrame, run_ts) -> DataFrame:
    """Error rows for ex-dividend reports without a table."""
    pages = P.exdividend_pages(payloads).where(~F.col("has_table"))
    message = P.no_table_message(F.date_format("req_date", "yyyy-MM-dd"))
    return error_rows(pages, "dividend_rawdata", message, run_ts)


def security_code_list(payloads: DataFrame) -> DataFrame:
    """Four-digit stock codes and names from the landed code-list pages."""
    return P.security_codes(payloads).select("stock_code", "stock_name")


def dividend_history_export(payloads: DataFrame) -> DataFrame:
    """The 12 text fields of every event on the landed dividend-history pages."""
    return P.dividend_history_rows(payloads).select(*schemas.DIVIDEND_HISTORY_COLUMNS)
