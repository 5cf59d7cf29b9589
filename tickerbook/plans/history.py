"""Histories that stay comparable over time: adjusted prices, trailing results, valuations.

Prices drop on ex-dividend dates and statement amounts run from the start of the year, so
neither can be compared across dates as stored. These plans put them on one footing, and
:func:`valuation_history` combines them without letting a day see a later statement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerbook.functions import columns as C
from tickerbook.operators.asof import latest_before
from tickerbook.plans.ratios import income_ratio

KEY = ["stock_code", "year", "quarter"]
MONEY = "decimal(20,2)"
DIVIDEND_DAYS = 365


# ---------------------------------------------------------------- prices


def daily_closes(quotes: DataFrame) -> DataFrame:
    """One row per (date, stock): its greatest finite closing price above 0, NULL if there is none."""
    price = C.finite("closing_price")
    return quotes.groupBy("record_date", "stock_code").agg(F.max(F.when(price > 0, price)).alias("close"))


def dividends_by_date(yields: DataFrame) -> DataFrame:
    """The dividends of each stock and ex-date added up, an event recorded several times counted once."""
    amount = F.col("rights_dividend_value")
    return (
        yields.where(amount > 0)
        .select("stock_code", "ex_dividend_date", amount.cast("decimal(20,4)").alias("dividend"))
        .distinct()
        .groupBy("stock_code", "ex_dividend_date")
        .agg(F.sum("dividend").alias("dividend"))
    )


def price_factors(closes: DataFrame, dividends: DataFrame) -> DataFrame:
    """``stock_code, record_date, factor``: what closes after ``record_date`` are multiplied by.

    The factor holds until the next row of the stock. It is the product of
    ``1 - dividend / last close before the ex-date`` over all later ex-dates. Ex-dates without
    an earlier close, after the stock's last close or with a factor of 0 or less have no effect.
    """
    priced = closes.where(F.col("close").isNotNull()).join(dividends.select("stock_code").distinct(), "stock_code", "left_semi")
    last = priced.groupBy("stock_code").agg(F.max("record_date").alias("_last"))
    events = dividends.join(last, "stock_code").where(F.col("ex_dividend_date") <= F.col("_last"))
    events = events.select("stock_code", F.col("ex_dividend_date").alias("record_date"), "dividend")
    factor = 1 - F.col("dividend").cast("double") / F.col("close")
    factors = latest_before(events, priced, ["stock_code"], "record_date", ["close"]).withColumn("_factor", factor).where("_factor > 0")
    # One row per ex-date of a stock, a few a year.
    later = Window.partitionBy("stock_code").orderBy(F.desc("record_date"))
    product = F.product("_factor").over(later.rowsBetween(Window.unboundedPreceding, -1))
    first = F.lead("record_date").over(later).isNull()
    since = F.struct(F.date_sub("record_date", 1).alias("record_date"), F.coalesce("_product", F.lit(1.0)).alias("factor"))
    before = F.struct(F.lit("0001-01-01").cast("date").alias("record_date"), (F.coalesce("_product", F.lit(1.0)) * F.col("_factor")).alias("factor"))
    steps = factors.withColumns({"_product": product, "_first": first})
    return steps.select("stock_code", F.inline(F.when(F.col("_first"), F.array(before, since)).otherwise(F.array(since))))


def adjusted_price_history(quotes: DataFrame, yields: DataFrame) -> DataFrame:
    """Daily closes, and the closes less the effect of all later cash dividends.

    The adjusted prices of two dates give the return of a holder who reinvests dividends.
    A stock's last close stays as it is.
    """
    closes = daily_closes(quotes)
    found = latest_before(closes, price_factors(closes, dividends_by_date(yields)), ["stock_code"], "record_date", ["factor"])
    return found.select(
        "record_date", "stock_code", "close", (F.col("close") * F.coalesce("factor", F.lit(1.0))).alias("adjusted_close")
    )


# ---------------------------------------------------------------- statements


def _stated(amount: Column) -> Column:
    """The amount that the rows of a key agree on; NULL where they differ or state none."""
    return F.when(F.min(amount) == F.max(amount), F.max(amount))


def trailing_year_results(income: DataFrame, cashflow: DataFrame) -> DataFrame:
    """Single-quarter and trailing four-quarter results from amounts that run from the start of the year.

    One row per key of either table. A result is NULL exactly where one of the amounts that it
    is made of is missing, or stated differently by rows of one key.
    """
    sources = {"revenue": "operating_revenue", "net_profit": "net_profit", "eps": "basic_eps"}
    read = {name: C.finite(C.number_or_null(column)).try_cast(MONEY) for name, column in sources.items()}
    names = [*read, "operating_cashflow"]
    stated = income.select(*KEY, *[c.alias(name) for name, c in read.items()]).unionByName(
        cashflow.select(*KEY, F.col("operating_cashflow").cast(MONEY).alias("operating_cashflow")), allowMissingColumns=True
    )
    amounts = stated.groupBy(*KEY).agg(*[_stated(F.col(name)).alias(name) for name in names])

    # One row per quarter of a stock, so a stock's window is bounded by the calendar.
    quarters = Window.partitionBy("stock_code").orderBy("_no")

    def earlier(n: int) -> Column:
        return F.max(F.struct(*names)).over(quarters.rangeBetween(-n, -n))

    q = F.col("quarter")
    back = amounts.withColumn("_no", C.quarter_ordinal("year", "quarter")).withColumns({f"_{n}": earlier(n) for n in (1, 2, 3, 4)})

    def results(name: str) -> tuple[Column, Column]:
        now = F.col(name)
        year_end = F.when(q == 1, F.col(f"_1.{name}")).when(q == 2, F.col(f"_2.{name}")).when(q == 3, F.col(f"_3.{name}"))
        single = F.when(q == 1, now).otherwise(now - F.col(f"_1.{name}"))
        return single, F.when(q == 4, now).otherwise(now + year_end - F.col(f"_4.{name}"))

    both = {name: results(name) for name in names}
    return back.select(
        *KEY,
        *[both[name][0].cast(MONEY).alias(f"quarter_{name}") for name in names],
        *[both[name][1].cast(MONEY).alias(f"trailing_{name}") for name in names],
    )


def financial_health_score(balance: DataFrame, income: DataFrame, cashflow: DataFrame) -> DataFrame:
    """Nine yes-or-no signs of financial health per company and quarter, and how many are true.

    Amounts are trailing four-quarter ones, compared with the same quarter a year earlier. A
    sign that lacks a number, or would divide by 0, is NULL and counts neither for nor against.
    """
    sheet = ["total_assets", "current_assets", "current_liabilities", "non_current_liabilities", "parent_equity", "reference_net_value"]
    results = trailing_year_results(income, cashflow).select(
        *KEY, *[F.col(f"trailing_{c}").cast("double").alias(c) for c in ("revenue", "net_profit", "operating_cashflow")]
    )
    margins = income_ratio(income).select(*KEY, F.col("gross_profit_margin").alias("margin"))
    sheets = balance.select(*KEY, *[F.col(c).cast("double").alias(c) for c in sheet], F.lit(True).alias("_filed"))
    parts = sheets.unionByName(results, allowMissingColumns=True).unionByName(margins, allowMissingColumns=True)
    known = parts.groupBy(*KEY).agg(*[F.max(c).alias(c) for c in parts.columns if c not in KEY])

    def ratio(n: str, d: str) -> Column:
        return F.try_divide(n, d)

    compared = {
        "return": ratio("net_profit", "total_assets"),
        "debt": ratio("non_current_liabilities", "total_assets"),
        "liquidity": ratio("current_assets", "current_liabilities"),
        "margin": F.col("margin"),
        "turnover": ratio("revenue", "total_assets"),
        "shares": ratio("parent_equity", "reference_net_value"),
    }
    # One row per quarter of a stock, so a stock's window is bounded by the calendar.
    year_before = Window.partitionBy("stock_code").orderBy("_no").rangeBetween(-4, -4)
    now = known.withColumns({"_no": C.quarter_ordinal("year", "quarter"), "_now": F.struct(*[c.alias(k) for k, c in compared.items()])})
    both = now.withColumn("_then", F.max("_now").over(year_before)).where("_filed")
    change = {k: (F.col(f"_now.{k}"), F.col(f"_then.{k}")) for k in compared}
    up = lambda k: change[k][0] > change[k][1]
    signs = {
        "profit_positive": F.col("net_profit") > 0,
        "cash_positive": F.col("operating_cashflow") > 0,
        "cash_above_profit": F.col("operating_cashflow") > F.col("net_profit"),
        "return_up": up("return"),
        "debt_down": change["debt"][0] < change["debt"][1],
        "liquidity_up": up("liquidity"),
        "margin_up": up("margin"),
        "turnover_up": up("turnover"),
        "no_dilution": change["shares"][0] <= 1.01 * change["shares"][1],
    }
    count = lambda test: sum((F.when(test(F.col(c)), 1).otherwise(0) for c in signs), F.lit(0))
    return both.select(*KEY, *[c.alias(k) for k, c in signs.items()]).withColumns(
        {"score": count(lambda c: c), "known": count(lambda c: c.isNotNull())}
    )


def due_date() -> Column:
    """The day by which a quarter's statement must be filed: 15 May, 14 August, 14 November or 31 March of the next year."""
    year, q = F.col("year") + 1911, F.col("quarter")
    return (
        F.when(q == 1, F.make_date(year, F.lit(5), F.lit(15)))
        .when(q == 2, F.make_date(year, F.lit(8), F.lit(14)))
        .when(q == 3, F.make_date(year, F.lit(11), F.lit(14)))
        .when(q == 4, F.make_date(year + 1, F.lit(3), F.lit(31)))
    )


# ---------------------------------------------------------------- valuation


def dividend_sums(dividends: DataFrame, days: int = DIVIDEND_DAYS) -> DataFrame:
    """``stock_code, record_date, dividends``: the sum of the last ``days`` days, from the day after ``record_date`` on.

    The sum changes only on an ex-date and when a dividend leaves the span, so the table has
    two rows a dividend, not one a day.
    """
    change = F.col("dividend")
    steps = dividends.select(
        "stock_code",
        F.inline(
            F.array(
                F.struct(F.date_sub("ex_dividend_date", 1).alias("record_date"), change.alias("change")),
                F.struct(F.date_add("ex_dividend_date", days - 1).alias("record_date"), (-change).alias("change")),
            )
        ),
    ).groupBy("stock_code", "record_date").agg(F.sum("change").alias("change"))
    upto = Window.partitionBy("stock_code").orderBy("record_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select("stock_code", "record_date", F.sum("change").over(upto).cast("double").alias("dividends"))


def valuation_history(quotes: DataFrame, balance: DataFrame, income: DataFrame, cashflow: DataFrame, yields: DataFrame) -> DataFrame:
    """Price-to-earnings, price-to-book and trailing dividend yield per company and quoted day.

    A day sees only statements that were due before it. Earnings come from the latest such
    quarter with known trailing earnings per share, the book value from the latest one in the
    balance sheets. A ratio is NULL without such a quarter or with a divisor of 0 or less.
    """
    closes = daily_closes(quotes.join(balance.select("stock_code").distinct(), "stock_code", "left_semi"))
    due = due_date().alias("record_date")
    books = balance.select("stock_code", due, F.struct(F.col("reference_net_value").cast("double").alias("value")).alias("book"))
    earnings = trailing_year_results(income, cashflow).select("stock_code", due, F.col("trailing_eps").cast("double").alias("eps"))
    known = (
        books.unionByName(earnings, allowMissingColumns=True)
        .unionByName(dividend_sums(dividends_by_date(yields)), allowMissingColumns=True)
        .groupBy("stock_code", "record_date")
        .agg(*[F.max(v).alias(v) for v in ("book", "eps", "dividends")])
    )
    found = latest_before(closes, known, ["stock_code"], "record_date", ["book", "eps", "dividends"])
    close = F.col("close")
    return found.select(
        "record_date",
        "stock_code",
        "close",
        F.when(F.col("eps") > 0, close / F.col("eps")).alias("price_to_earnings"),
        F.when(F.col("book.value") > 0, close / F.col("book.value")).alias("price_to_book"),
        (100 * F.coalesce("dividends", F.lit(0.0)) / close).alias("dividend_yield"),
    )


# ---------------------------------------------------------------- backtest


def greater_count(rows: DataFrame, by: str, value: str) -> DataFrame:
    """Adds ``greater``: how many rows of the same ``by`` have a strictly greater ``value``.

    Counts are made per distinct value first and then within whole units of the value, so no
    task holds all rows of one ``by``. NULL values are dropped.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(by, value).agg(F.count("*").alias("_n")).withColumn("_unit", F.floor(value))
    units = counts.groupBy(by, "_unit").agg(F.sum("_n").alias("_n"))
    before = Window.partitionBy(by).orderBy(F.desc("_unit")).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(by, "_unit").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    above = units.select(by, "_unit", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_above"))
    greater = counts.withColumn("_inside", F.coalesce(F.sum("_n").over(inside), F.lit(0))).join(above, [by, "_unit"])
    return rows.join(greater.select(by, value, (F.col("_above") + F.col("_inside")).alias("greater")), [by, value])


def dividend_yield_backtest(quotes: DataFrame, yields: DataFrame, groups: int = 5) -> DataFrame:
    """Total return of stocks in the year after they are sorted into groups by dividend yield.

    Group 1 yields most; equal yields share a group, so a year with few stocks may leave
    groups empty. ``growth`` compounds the group's mean returns up to the year.
    """
    year_end = (
        adjusted_price_history(quotes, yields)
        .where(F.col("adjusted_close").isNotNull())
        .groupBy("stock_code", F.year("record_date").alias("year"))
        .agg(F.max_by("adjusted_close", "record_date").alias("price"))
    )
    paid = (
        yields.groupBy("stock_code", (F.year("ex_dividend_date") + 1).alias("year"))
        .agg(F.round(F.avg("dividend_yield"), 6).alias("dividend_yield"))
        .where(F.col("dividend_yield").isNotNull())
    )
    start = year_end.select("stock_code", (F.col("year") + 1).alias("year"), F.col("price").alias("start_price"))
    held = paid.join(start, ["stock_code", "year"]).join(year_end, ["stock_code", "year"])
    held = held.select("stock_code", "year", "dividend_yield", (F.col("price") / F.col("start_price") - 1).alias("return"))
    # One row per year.
    sizes = F.broadcast(held.groupBy("year").agg(F.count("*").alias("_size")))
    group = (1 + F.floor(F.lit(groups) * F.col("greater") / F.col("_size"))).cast("int")
    sorted_ = greater_count(held, "year", "dividend_yield").join(sizes, "year").withColumn("yield_group", group)
    results = sorted_.groupBy("year", "yield_group").agg(
        F.count("*").alias("stocks"), F.avg("dividend_yield").alias("avg_dividend_yield"), F.avg("return").alias("mean_return")
    )
    upto = Window.partitionBy("yield_group").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return results.withColumn("growth", F.product(1 + F.col("mean_return")).over(upto))


# ---------------------------------------------------------------- forecast


def _level(amount: Column, whole: Column, bounds: tuple[str, ...]) -> Column:
    """How many of the ``bounds`` ``amount`` exceeds as a multiple of ``whole``, in exact decimals."""
    return sum(((amount > F.lit(b).cast("decimal(4,2)") * whole).cast("int") for b in bounds), F.lit(0))


def dividend_cut_forecast(income: DataFrame, cashflow: DataFrame, yields: DataFrame, least_past: int = 200, weight: int = 20) -> DataFrame:
    """How likely each company was, at the end of each year, to pay a lower dividend in the next one.

    Companies are compared with earlier cases like theirs: those whose dividend stood alike to
    their own average of earlier years, and to the trailing earnings per share of the latest
    statement due by the end of the year. The probability is the share of cuts among these
    cases, with ``weight`` cases added that were cut as often as all earlier ones. With fewer
    than ``least_past`` earlier cases, it is the share of all of them. So what happens later
    never changes it. ``was_cut`` is NULL in the last year, whose next year isn't over.
    """
    paid = dividends_by_date(yields).groupBy("stock_code", F.year("ex_dividend_date").alias("year")).agg(F.sum("dividend").cast("decimal(20,4)").alias("dividend"))
    latest = paid.agg(F.max("year")).scalar()
    # One row per year of a stock.
    years = Window.partitionBy("stock_code").orderBy("year")
    before = years.rowsBetween(Window.unboundedPreceding, -1)
    following = F.when(F.lead("year").over(years) == F.col("year") + 1, F.lead("dividend").over(years)).otherwise(F.lit(0))
    cases = paid.withColumns({"_next": following, "_n": F.count("*").over(before).cast("decimal(10,0)"), "_sum": F.sum("dividend").over(before)})
    cases = cases.where(F.col("year") < latest).select(
        "stock_code",
        "year",
        "dividend",
        F.when(F.col("year") < latest - 1, F.col("_next") < F.col("dividend")).alias("was_cut"),
        F.when(F.col("_n") > 0, _level(F.col("dividend") * F.col("_n"), F.col("_sum"), ("0.8", "1", "1.25"))).otherwise(-1).alias("_to_mean"),
        F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)).alias("record_date"),
    )
    earned = trailing_year_results(income, cashflow).select("stock_code", due_date().alias("record_date"), F.col("trailing_eps").alias("eps"))
    to_earnings = F.when(F.col("eps") > 0, _level(F.col("dividend"), F.col("eps"), ("0.4", "0.7", "1"))).when(F.col("eps") <= 0, 4).otherwise(-1)
    cases = latest_before(cases, earned, ["stock_code"], "record_date", ["eps"]).withColumn("_to_earnings", to_earnings)

    # At most 30 kinds of cases a year.
    kind = ["_to_mean", "_to_earnings"]
    counts = cases.groupBy(*kind, "year").agg(F.count("*").alias("_n"), F.count_if("was_cut").alias("_cuts"))
    earlier = lambda w: w.orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    past = lambda c, w: F.coalesce(F.sum(c).over(earlier(w)), F.lit(0))
    alike, everyone = Window.partitionBy(*kind), Window.partitionBy()
    share = F.try_divide("_all_cuts", "_all")
    known = counts.select(
        *kind, "year", past("_n", alike).alias("_n"), past("_cuts", alike).alias("_cuts"), past("_n", everyone).alias("_all"), past("_cuts", everyone).alias("_all_cuts")
    ).select(*kind, "year", F.when(F.col("_all") < least_past, share).otherwise((F.col("_cuts") + weight * share) / (F.col("_n") + weight)).alias("cut_probability"))
    return cases.join(F.broadcast(known), [*kind, "year"]).select("stock_code", "year", "dividend", "was_cut", "cut_probability")
