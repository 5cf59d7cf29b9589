"""Dividend measures: event yields, yearly means, and price recovery after the ex-date.

Inputs are the hand-loaded dividend history (all text columns) and the stored
daily quotes. Every operator is a DataFrame-to-DataFrame function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerbook.functions import columns as C


# ---------------------------------------------------------------- yields


def valid_dividends(history: DataFrame) -> DataFrame:
    """History rows with a usable dividend, a stated price and both marker columns."""
    rdv = F.col("rights_dividend_value")
    price = F.col("pre_ex_dividend_close_price")
    is_zero = F.coalesce(C.number_or_null(C.strip(rdv)) == 0, F.lit(False))
    return history.where(
        rdv.isNotNull()
        & (rdv != "-")
        & ~is_zero
        & price.isNotNull()
        & (price != "-")
        & F.col("dropa").isNotNull()
        & F.col("dropb").isNotNull()
    )


def dividend_yield(history: DataFrame, *more: str) -> DataFrame:
    """Cash dividend / pre-ex close * 100, to 3 places, per valid event (repeats kept).

    The price is read as decimal(10,2) and the dividend as decimal(10,4); a
    zero or unreadable price keeps the row with a NULL yield, while an
    unreadable ex-date drops it. ``more`` names history columns to keep as they are.
    """
    price = C.to_decimal("pre_ex_dividend_close_price", 10, 2).cast("double")
    dividend = C.to_decimal("rights_dividend_value", 10, 4).cast("double")
    raw = F.when((price != 0) & price.isNotNull(), dividend / price * 100)
    return (
        valid_dividends(history)
        .select(
            C.slash_date("ex_dividend_date").alias("ex_dividend_date"),
            F.col("stock_code"),
            price.alias("pre_ex_dividend_close_price"),
            dividend.alias("rights_dividend_value"),
            C.round_half_even(C.finite(raw), 3).alias("dividend_yield"),
            *more,
        )
        .where(F.col("ex_dividend_date").isNotNull())
    )


def yield_percent_check(history: DataFrame, tolerance: str = "0.005") -> DataFrame:
    """Events whose computed yield differs from the percentage that the history states.

    A difference of up to ``tolerance``, taken exactly in decimals, is rounding. Events whose
    percentage is missing or no plain decimal number are left out; repeated ones appear once.
    """
    text = C.strip(F.regexp_replace(C.strip("yield_percent"), "%$", ""))
    stated = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.try_cast("decimal(30,10)"))
    events = dividend_yield(history, "yield_percent").withColumn("_stated", stated).where(F.col("_stated").isNotNull())
    apart = F.abs(F.col("dividend_yield").cast("decimal(30,10)") - F.col("_stated")) > F.lit(tolerance).cast("decimal(10,6)")
    return events.where(F.col("dividend_yield").isNull() | apart).select(
        "stock_code",
        "ex_dividend_date",
        "pre_ex_dividend_close_price",
        "rights_dividend_value",
        "dividend_yield",
        F.col("_stated").cast("double").alias("stated_yield"),
    ).distinct()


def _in_years(yields: DataFrame, first: int, last: int) -> DataFrame:
    # Bounds on the date itself, so a stored, date-partitioned table prunes files.
    lo = F.make_date(F.lit(first), F.lit(1), F.lit(1))
    hi = F.make_date(F.lit(last), F.lit(12), F.lit(31))
    return yields.where(F.col("ex_dividend_date").between(lo, hi))


def yearly_dividend_yield(yields: DataFrame, first: int = 2020, last: int = 2024) -> DataFrame:
    """Mean event yield per (year, stock), only for stocks with events in every year of the range."""
    per_year = (
        _in_years(yields, first, last)
        .groupBy("stock_code", F.year("ex_dividend_date").alias("year"))
        .agg(F.avg("dividend_yield").alias("avg_dividend_yield"))
    )
    years = Window.partitionBy("stock_code")
    return (
        per_year.withColumn("_years", F.count("*").over(years))
        .where(F.col("_years") == last - first + 1)
        .select(
            F.make_date("year", F.lit(1), F.lit(1)).alias("format_year"),
            "stock_code",
            "avg_dividend_yield",
        )
    )


def full_coverage_stocks(yields: DataFrame, first: int = 2020, last: int = 2024) -> DataFrame:
    """Stocks with at least one valid event in every year of the range."""
    per_year = (
        _in_years(yields, first, last)
        .groupBy("stock_code", F.year("ex_dividend_date").alias("year"))
        .agg(F.count("*").alias("events"))
    )
    return (
        per_year.groupBy("stock_code")
        .agg(F.count("*").cast("int").alias("years_paid"), F.sum("events").cast("bigint").alias("events"))
        .where(F.col("years_paid") == last - first + 1)
    )


def top_yield_stocks(yields: DataFrame, k: int = 10) -> DataFrame:
    """The k highest mean yields of each year; ties share a rank and all are kept."""
    means = (
        yields.groupBy(F.year("ex_dividend_date").alias("year"), "stock_code")
        .agg(F.avg("dividend_yield").alias("avg_dividend_yield"))
        .where(F.col("avg_dividend_yield").isNotNull())
    )
    w = Window.partitionBy("year").orderBy(F.col("avg_dividend_yield").desc())
    return (
        means.withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(F.col("year").cast("int"), "stock_code", "avg_dividend_yield", "rank")
    )


def yield_quantiles(yields: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of event yields per calendar year."""
    q = F.percentile_approx("dividend_yield", [0.25, 0.5, 0.75], accuracy)
    return (
        yields.where(F.col("dividend_yield").isNotNull())
        .groupBy(F.year("ex_dividend_date").cast("int").alias("year"))
        .agg(q.alias("_q"))
        .select("year", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])])
    )


def industry_dividend_yield(yields: DataFrame, company_industry: DataFrame) -> DataFrame:
    """Mean event yield per industry and year; events of stocks without an industry drop."""
    joined = yields.join(company_industry.select("stock_code", "industry_code", "industry_name"), "stock_code")
    return joined.groupBy("industry_code", F.year("ex_dividend_date").cast("int").alias("year")).agg(
        F.max("industry_name").alias("industry_name"),
        F.count("*").alias("events"),
        F.avg("dividend_yield").alias("avg_dividend_yield"),
    ).select("industry_code", "industry_name", "year", "events", "avg_dividend_yield")


# ---------------------------------------------------------------- market calendar


def market_dates(quotes: DataFrame) -> DataFrame:
    """Distinct quote dates of the market."""
    return quotes.select("record_date").distinct()


def trading_calendar(quotes: DataFrame) -> DataFrame:
    """Distinct quote dates numbered 1..n in date order.

    The numbering window has no partition key: its input is one row per
    market day (about 250 a year), so it stays small at any data volume.
    """
    w = Window.orderBy("record_date")
    return market_dates(quotes).select("record_date", F.row_number().over(w).cast("int").alias("day_no"))


def last_market_date(quotes: DataFrame) -> DataFrame:
    """One row: the latest quote date of the market, NULL when there are no quotes."""
    return quotes.agg(F.max("record_date").alias("last_date"))


def _date_index(market: DataFrame, extra_dates: DataFrame) -> DataFrame:
    """Market days and extra dates, with the count of market days up to each and the prior one.

    ``market`` holds the market's dates (repeats allowed). One row per date
    (bounded by calendar days, not by data volume), so it may be broadcast.
    """
    dates = market.select("record_date").withColumn("_m", F.lit(1)).unionByName(
        extra_dates.select(F.col("ex_dividend_date").alias("record_date")).withColumn("_m", F.lit(0))
    )
    dates = dates.groupBy("record_date").agg(F.max("_m").alias("_m"))
    upto = Window.orderBy("record_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("record_date").rowsBetween(Window.unboundedPreceding, -1)
    return dates.select(
        "record_date",
        (F.col("_m") == 1).alias("is_market"),
        F.sum("_m").over(upto).cast("int").alias("days_through"),
        F.max(F.when(F.col("_m") == 1, F.col("record_date"))).over(before).alias("prior_market_date"),
    )


def price_by_day(quotes: DataFrame, column: str = "highest_price") -> DataFrame:
    """A stock's price on a date: the greatest value among its rows that day.

    The market dates, last date and quoted stocks are read from the quote
    table directly instead: those scans read one or two columns and aggregate
    map-side, which costs far less than re-running this per-(stock, day)
    shuffle for each of them.
    """
    return quotes.groupBy("stock_code", "record_date").agg(F.max(column).alias("price"))


def next_exdividend_date(yields: DataFrame) -> DataFrame:
    """Each stock's next strictly later ex-date, over distinct (stock, ex-date)."""
    w = Window.partitionBy("stock_code").orderBy("ex_dividend_date")
    return (
        yields.select("stock_code", "ex_dividend_date")
        .distinct()
        .withColumn("next_ex_dividend_date", F.lead("ex_dividend_date").over(w))
    )


# ---------------------------------------------------------------- recovery


def dividend_fill(
    yields: DataFrame,
    quotes: DataFrame,
    epsilon: float = 0.01,
    include_last_date: bool = False,
    keep_price: bool = False,
) -> DataFrame:
    """Whether and after how many market days each event's price regained its pre-dividend close.

    With ``keep_price`` the event's pre-ex price is kept as ``pre_price``, so
    results can be matched back to events.

    Rules: the daily high is tested; a stock without quotes gives (NULL, NULL);
    a hit is ``high >= pre-ex price - epsilon`` in doubles; a hit on the
    ex-date gives (true, 1); otherwise dates strictly between the ex-date and
    ``end`` are searched, where ``end`` is the stock's next later ex-date or,
    for its latest one, the market's last date (never searched itself unless
    ``include_last_date``). Days count on the market calendar. No hit gives
    (false, NULL). One row per input event, repeats included.

    Plan: a stock's search intervals are disjoint, so each interval is cut
    into calendar months and equi-joined with the daily prices on (stock,
    month). That bounds the work per key by one month of one stock, even when
    a single stock holds much of the data, and the first hit is a partial
    ``min`` aggregate. Day counts come from a date index of one row per
    calendar date.
    """
    events = yields.select("stock_code", "ex_dividend_date", F.col("pre_ex_dividend_close_price").alias("pre_price"))
    # Most securities never pay a dividend; their prices stay out of the shuffles below.
    paying = quotes.join(events.select("stock_code").distinct(), "stock_code", "left_semi")
    daily = price_by_day(paying)
    last_date = last_market_date(quotes).scalar()
    if include_last_date:
        last_date = F.date_add(last_date, 1)

    ends = next_exdividend_date(events).select(
        "stock_code", "ex_dividend_date", F.coalesce("next_ex_dividend_date", last_date).alias("end_date")
    )
    searches = (
        events.where(F.col("pre_price").isNotNull())
        .select("stock_code", "ex_dividend_date", "pre_price")
        .distinct()
        .join(ends, ["stock_code", "ex_dividend_date"])
    )
    months = F.sequence(
        F.trunc("ex_dividend_date", "MM"),
        F.trunc(F.greatest("ex_dividend_date", "end_date"), "MM"),
        F.expr("INTERVAL 1 MONTH"),
    )
    buckets = searches.select("*", F.explode(months).alias("month"))
    prices = (
        daily.where(F.col("price").isNotNull())
        .select(
            F.col("stock_code").alias("_p_stock"),
            F.trunc("record_date", "MM").alias("_p_month"),
            F.col("record_date").alias("_p_date"),
            F.col("price").alias("_p_price"),
        )
    )
    day = F.col("_p_date")
    cond = (
        (F.col("stock_code") == F.col("_p_stock"))
        & (F.col("month") == F.col("_p_month"))
        & (day >= F.col("ex_dividend_date"))
        & ((day == F.col("ex_dividend_date")) | (day < F.col("end_date")))
        & (F.col("_p_price") >= F.col("pre_price") - F.lit(epsilon))
    )
    hits = (
        buckets.join(prices, cond)
        .groupBy("stock_code", "ex_dividend_date", "pre_price")
        .agg(F.min(day).alias("hit_date"))
    )
    index = F.broadcast(_date_index(quotes, events.select("ex_dividend_date")))
    at_hit = index.select(F.col("record_date").alias("hit_date"), F.col("days_through").alias("hit_day"))
    at_ex = index.select(F.col("record_date").alias("ex_dividend_date"), F.col("days_through").alias("base_day"))
    hits = hits.join(at_hit, "hit_date").join(at_ex, "ex_dividend_date").select(
        "stock_code",
        "ex_dividend_date",
        "pre_price",
        (F.col("hit_day") - F.col("base_day") + 1).cast("int").alias("hit_days"),
    )
    quoted = paying.select("stock_code").distinct().withColumn("_quoted", F.lit(True))
    out = events.join(hits, ["stock_code", "ex_dividend_date", "pre_price"], "left").join(quoted, "stock_code", "left")
    return out.select(
        "stock_code",
        "ex_dividend_date",
        *(["pre_price"] if keep_price else []),
        F.when(F.col("_quoted"), F.col("hit_days").isNotNull()).alias("fill_result"),
        F.when(F.col("_quoted"), F.col("hit_days")).cast("int").alias("trading_days"),
    )


def fill_history_check(history: DataFrame, quotes: DataFrame, epsilon: float = 0.01) -> DataFrame:
    """Events whose recovery days stated in the history disagree with the computed ones.

    The history's ``fill_days`` is the source site's own count (``-`` when it
    reports no recovery). One row per distinct (stock, ex-date, pre-ex price,
    stated days) where the stated count is missing but the price recovered, or
    present but the price did not recover or took another number of days.
    """
    rows = valid_dividends(history).select(
        C.slash_date("ex_dividend_date").alias("ex_dividend_date"),
        "stock_code",
        C.to_decimal("pre_ex_dividend_close_price", 10, 2).cast("double").alias("pre_price"),
        C.integer_value("fill_days").cast("int").alias("stated_days"),
    ).where(F.col("ex_dividend_date").isNotNull())
    yields = rows.select("ex_dividend_date", "stock_code", F.col("pre_price").alias("pre_ex_dividend_close_price"))
    fill = dividend_fill(yields, quotes, epsilon, keep_price=True).distinct()
    joined = rows.distinct().join(fill, ["stock_code", "ex_dividend_date", "pre_price"], "left")
    stated = F.col("stated_days")
    differs = (stated.isNull() & F.coalesce(F.col("fill_result"), F.lit(False))) | (
        stated.isNotNull() & ~F.coalesce(F.col("trading_days") == stated, F.lit(False))
    )
    return joined.where(differs).select(
        "stock_code",
        "ex_dividend_date",
        F.col("pre_price").alias("pre_ex_dividend_close_price"),
        "stated_days",
        "fill_result",
        "trading_days",
    )


def fill_by_year(fill: DataFrame) -> DataFrame:
    """Per year of ex-date: events, recovered events, recovery rate and mean days taken."""
    decided = F.col("fill_result").isNotNull()
    return fill.groupBy(F.year("ex_dividend_date").cast("int").alias("year")).agg(
        F.count("*").alias("events"),
        F.count(F.when(F.col("fill_result"), 1)).alias("filled"),
        (F.count(F.when(F.col("fill_result"), 1)) / F.nullif(F.count(F.when(decided, 1)), F.lit(0))).alias(
            "fill_rate"
        ),
        F.avg("trading_days").alias("avg_trading_days"),
    )


def fill_summary(fill: DataFrame) -> DataFrame:
    """Per stock: events, recovered, not recovered, unknown, mean and longest recovery."""
    return fill.groupBy("stock_code").agg(
        F.count("*").alias("events"),
        F.count(F.when(F.col("fill_result"), 1)).alias("filled"),
        F.count(F.when(~F.col("fill_result"), 1)).alias("not_filled"),
        F.count(F.when(F.col("fill_result").isNull(), 1)).alias("unknown"),
        F.avg("trading_days").alias("avg_trading_days"),
        F.max("trading_days").cast("int").alias("max_trading_days"),
    )


def fill_days_quantiles(fill: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of recovery days per year (recovered events)."""
    q = F.percentile_approx("trading_days", [0.5, 0.9], accuracy)
    return (
        fill.where(F.col("fill_result"))
        .groupBy(F.year("ex_dividend_date").cast("int").alias("year"))
        .agg(F.count("*").alias("filled"), q.alias("_q"))
        .select("year", "filled", F.col("_q")[0].cast("int").alias("p50_days"), F.col("_q")[1].cast("int").alias("p90_days"))
    )


def pre_ex_price_check(yields: DataFrame, quotes: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Events whose stated pre-ex close disagrees with the stock's close on the prior market day."""
    daily = price_by_day(quotes, "closing_price")
    quoted = quotes.select("stock_code").distinct()
    events = yields.join(quoted, "stock_code", "left_semi").select(
        "stock_code", "ex_dividend_date", "pre_ex_dividend_close_price"
    ).distinct()
    index = F.broadcast(_date_index(quotes, events.select("ex_dividend_date")))
    prior = index.select(F.col("record_date").alias("ex_dividend_date"), F.col("prior_market_date").alias("prior_date"))
    closes = daily.select(
        "stock_code", F.col("record_date").alias("prior_date"), F.col("price").alias("prior_close")
    )
    checked = events.join(prior, "ex_dividend_date").where(F.col("prior_date").isNotNull()).join(
        closes, ["stock_code", "prior_date"], "left"
    )
    price = F.col("pre_ex_dividend_close_price")
    bad = F.col("prior_close").isNull() | price.isNull() | (F.abs(price - F.col("prior_close")) > tolerance)
    return checked.where(bad).select("stock_code", "ex_dividend_date", "pre_ex_dividend_close_price", "prior_date", "prior_close")


def daily_high_matrix(quotes: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Daily highs pivoted to one row per date and one column per stock code.

    Pass ``codes`` to fix the columns; otherwise the distinct codes are listed
    first (one value per security, as any pivot needs its column names).

    The quotes are dealt by date first, so that a task holds the wide rows of its
    own dates only, not a partial row for every date.
    """
    if codes is None:
        codes = [r[0] for r in quotes.select("stock_code").distinct().orderBy("stock_code").collect()]
    by_date = quotes.select("record_date", "stock_code", "highest_price").repartition("record_date")
    return by_date.groupBy("record_date").pivot("stock_code", codes).agg(F.max("highest_price"))


# ---------------------------------------------------------------- reconciliation


def exdividend_reconcile(report_rows: DataFrame, report_pages: DataFrame, yields: DataFrame) -> DataFrame:
    """(stock, ex-date) pairs found in the daily reports or the history, but not both.

    The history is limited to the span of requested report dates.
    """
    report = (
        report_rows.select("stock_code", C.roc_text_date("ex_dividend_date").alias("ex_dividend_date"))
        .where(F.col("ex_dividend_date").isNotNull())
        .distinct()
        .withColumn("in_report", F.lit(True))
    )
    lo = report_pages.agg(F.min("req_date")).scalar()
    hi = report_pages.agg(F.max("req_date")).scalar()
    history = (
        yields.where(F.col("ex_dividend_date").between(lo, hi))
        .select("stock_code", "ex_dividend_date")
        .distinct()
        .withColumn("in_history", F.lit(True))
    )
    both = report.join(history, ["stock_code", "ex_dividend_date"], "full")
    return both.select(
        "stock_code",
        "ex_dividend_date",
        F.coalesce("in_report", F.lit(False)).alias("in_report"),
        F.coalesce("in_history", F.lit(False)).alias("in_history"),
    ).where(~(F.col("in_report") & F.col("in_history")))


def history_new_events(page_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Crawled history rows whose (stock, stripped ex-date, dividend text) the stored history lacks."""
    def keyed(df):
        return df.withColumn("_ex", C.strip("ex_dividend_date"))

    stored = keyed(history).select("stock_code", "_ex", "rights_dividend_value").distinct()
    fresh = keyed(page_rows).join(stored, ["stock_code", "_ex", "rights_dividend_value"], "left_anti")
    return fresh.dropDuplicates(["stock_code", "_ex", "rights_dividend_value"]).select(*page_rows.columns)
