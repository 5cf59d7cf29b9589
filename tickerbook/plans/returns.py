"""Daily returns with dividends reinvested, and what they say about industries, events and pairs of stocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerbook.plans.dividends import trading_calendar
from tickerbook.plans.history import adjusted_price_history

LISTED = "^[0-9]{4}$"


def daily_returns(quotes: DataFrame, yields: DataFrame) -> DataFrame:
    """``stock_code, record_date, return``: an adjusted close by the stock's latest earlier one, less 1.

    Days without a trade are bridged. The window of a stock holds one row a trading day, so the
    calendar bounds it.
    """
    days = Window.partitionBy("stock_code").orderBy("record_date")
    priced = adjusted_price_history(quotes, yields).where(F.col("adjusted_close").isNotNull())
    change = F.col("adjusted_close") / F.lag("adjusted_close").over(days) - 1
    return priced.select("stock_code", "record_date", change.alias("return")).where(F.col("return").isNotNull())


def industry_return_index(quotes: DataFrame, yields: DataFrame, company_industry: DataFrame) -> DataFrame:
    """Per industry and day, the mean return of its companies compounded from 100.

    Companies count in their latest industry on all days. A day on which none of them has a
    return has no row.
    """
    members = company_industry.select("stock_code", "industry_code").distinct()
    means = (
        daily_returns(quotes, yields)
        .join(members, "stock_code")
        .groupBy("industry_code", "record_date")
        .agg(F.count("*").alias("companies"), F.avg("return").alias("_mean"))
    )
    upto = Window.partitionBy("industry_code").orderBy("record_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return means.select("industry_code", "record_date", "companies", (100 * F.product(1 + F.col("_mean")).over(upto)).alias("index_level"))


def dividend_event_study(quotes: DataFrame, yields: DataFrame, first: int = -10, last: int = 20) -> DataFrame:
    """Mean return in excess of the market's, by trading day around the ex-dividend date.

    Day 0 is the first market day on or after the ex-date. Every day from ``first`` to ``last``
    has a row; without events its mean is NULL and adds nothing to the cumulative return.
    """
    calendar = trading_calendar(quotes)
    returns = daily_returns(quotes.where(F.col("stock_code").rlike(LISTED)), yields)
    market = returns.groupBy("record_date").agg(F.avg("return").alias("_market"))
    excess = returns.join(market, "record_date").join(calendar, "record_date").select("stock_code", "day_no", (F.col("return") - F.col("_market")).alias("_excess"))

    # Every date of the calendar's span with the market day that it leads to.
    since = F.coalesce(F.date_add(F.lag("record_date").over(Window.orderBy("record_date")), 1), F.col("record_date"))
    leads = calendar.select("day_no", since.alias("_since"), "record_date").select("day_no", F.explode(F.sequence("_since", "record_date")).alias("ex_dividend_date"))
    events = yields.select("stock_code", "ex_dividend_date").distinct().join(leads, "ex_dividend_date")
    around = events.select("stock_code", "day_no", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    around = around.select("stock_code", "day", (F.col("day_no") + F.col("day")).alias("day_no"))

    value = F.col("_excess")
    stats = around.join(excess, ["stock_code", "day_no"]).groupBy("day").agg(
        F.count("*").alias("events"),
        F.avg(value).alias("_mean"),
        F.when(F.min(value) < F.max(value), F.stddev_samp(value)).alias("_deviation"),
    )
    days = quotes.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("day"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(stats, "day", "left").select(
        "day",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.round("_mean", 8).alias("mean_abnormal_return"),
        F.round(F.sum(F.coalesce("_mean", F.lit(0.0))).over(upto), 8).alias("cumulative_abnormal_return"),
        F.round(F.col("_mean") / (F.col("_deviation") / F.sqrt("events")), 8).alias("t_value"),
    )


# ---------------------------------------------------------------- pairs of stocks


def correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation and number of common days of each row of ``a`` with each row of ``b``.

    NaN marks a day without a return. The correlation is NaN where one side is constant over
    the common days.
    """
    has_a, has_b = ~np.isnan(a), ~np.isnan(b)
    x, y, u, v = np.where(has_a, a, 0.0), np.where(has_b, b, 0.0), has_a.astype(float), has_b.astype(float)
    n = u @ v.T
    with np.errstate(invalid="ignore", divide="ignore"):
        sum_x, sum_y = x @ v.T, u @ y.T
        spread_x, spread_y = (x * x) @ v.T - sum_x**2 / n, u @ (y * y).T - sum_y**2 / n
        found = (x @ y.T - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
    # Rounding leaves a tiny spread where all values are equal, so doubtful pairs are looked at one by one.
    doubtful = ~(spread_x > 1e-9 * ((x * x) @ v.T)) | ~(spread_y > 1e-9 * (u @ (y * y).T))
    for i, j in np.argwhere(doubtful & (n > 0)):
        both = has_a[i] & has_b[j]
        p, q = a[i, both], b[j, both]
        moving = np.ptp(p) > 0 and np.ptp(q) > 0
        found[i, j] = np.corrcoef(p, q)[0, 1] if moving else np.nan
    return np.clip(found, -1, 1), n.astype(np.int64)


def comoving_stocks(quotes: DataFrame, yields: DataFrame, peers: int = 10, days: int = 365, least_days: int = 60, block: int = 256) -> DataFrame:
    """For every listed stock, the ``peers`` stocks whose returns correlate most with its own over the last ``days`` days.

    Ties are kept. Every stock is compared with every other: stocks are dealt into blocks of about
    ``block``, a task compares two blocks by matrix products and passes on only each stock's best
    peers, so neither a task nor the result holds all pairs.
    """
    last = quotes.agg(F.max("record_date")).scalar()
    recent = daily_returns(quotes.where(F.col("stock_code").rlike(LISTED)), yields).where(F.col("record_date") > F.date_sub(last, days))
    offset = F.datediff(last, "record_date").cast("int")
    series = recent.groupBy("stock_code").agg(F.collect_list(F.struct(offset.alias("day"), "return")).alias("returns"))
    n_blocks = quotes.select("stock_code").where(F.col("stock_code").rlike(LISTED)).agg(F.ceil(F.count_distinct("stock_code") / block)).scalar()
    n_blocks = F.greatest(n_blocks, F.lit(1)).cast("int")
    # Each stock meets every block: once as the one that looks for peers, once as a peer.
    own = F.pmod(F.xxhash64("stock_code"), n_blocks).cast("int")
    dealt = series.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    roles = F.array(
        F.struct(F.col("_own").alias("a"), F.col("_other").alias("b"), F.lit(False).alias("is_peer")),
        F.struct(F.col("_other").alias("a"), F.col("_own").alias("b"), F.lit(True).alias("is_peer")),
    )
    met = dealt.select("stock_code", "returns", F.inline(roles))

    def matrix(rows: pd.DataFrame) -> np.ndarray:
        out = np.full((len(rows), days), np.nan)
        for i, returns in enumerate(rows["returns"]):
            for r in returns:
                out[i, r["day"]] = r["return"]
        return out

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        one, other = rows[~rows["is_peer"]], rows[rows["is_peer"]]
        found, common = correlations(matrix(one), matrix(other))
        codes, others = one["stock_code"].to_numpy(), other["stock_code"].to_numpy()
        found = np.round(found, 6)
        found[(common < least_days) | (codes[:, None] == others[None, :])] = np.nan
        ranked = -np.sort(-np.where(np.isnan(found), -np.inf, found), axis=1)
        enough = ranked[:, min(peers, ranked.shape[1]) - 1] if ranked.size else np.zeros(len(codes))
        i, j = np.nonzero(found >= enough[:, None])
        return pd.DataFrame({"stock_code": codes[i], "peer_code": others[j], "correlation": found[i, j] + 0.0, "days": common[i, j]})

    pairs = met.groupBy("a", "b").applyInPandas(best, "stock_code string, peer_code string, correlation double, days bigint")
    rank = F.rank().over(Window.partitionBy("stock_code").orderBy(F.desc("correlation")))
    return pairs.withColumn("peer_rank", rank).where(F.col("peer_rank") <= peers).select("stock_code", "peer_code", "peer_rank", "correlation", "days")
