"""Refreshes: all loads of an area in order, with a report of what they changed.

Each takes the data folder and the warehouse folder that keeps the tables between runs; without
one, a new folder under the session's shared root is used, so nothing earlier is known but the
stored tables. A second run over the same payloads reports nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerbook import loads, schemas
from tickerbook.operators.partitions import staged
from tickerbook.operators.store import Warehouse, new_run_folder
from tickerbook.plans import dividends as D
from tickerbook.plans import ratios as R
from tickerbook.sources.tables import read_payloads

CHANGE = 0.00005
MARGINS = ("gross_profit_margin", "operating_profit_margin", "net_profit_margin")


def _run(spark, data_dir, warehouse, run_ts, name: str):
    """The warehouse folder and the run time: the latest fetch unless one is given."""
    if run_ts is None:
        run_ts = read_payloads(spark, data_dir).agg(F.max("fetched_at")).first()[0]
    return warehouse or new_run_folder(spark, name), run_ts


def changed_quarters_refresh(spark, data_dir, warehouse=None, run_ts=None) -> DataFrame:
    """Added, changed and unchanged companies per statement and quarter after loading all landed pages."""
    return loads.load_changed_quarters(spark, data_dir, *_run(spark, data_dir, warehouse, run_ts, "changed_quarters_refresh"))


# ---------------------------------------------------------------- statements


def ratio_measures(balance: DataFrame, cashflow: DataFrame, income: DataFrame) -> DataFrame:
    """Every company ratio as one row: ``stock_code, year, quarter, measure, value``."""

    def long(df: DataFrame, *names: str) -> DataFrame:
        pairs = [F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in names]
        return df.select(*schemas.KEY, F.inline(F.array(*pairs)))

    return (
        long(R.debt_ratio_history(balance, None), "debt_to_assets_ratio", "current_ratio")
        .unionByName(long(R.cashflow_ratio(cashflow, balance, min_year=None), "cashflow_ratio"))
        .unionByName(long(R.income_ratio(income), *MARGINS))
        .where(F.col("stock_code").isNotNull())
    )


def changed_measures(before: DataFrame, after: DataFrame, tolerance: float = CHANGE) -> DataFrame:
    """Measures that differ by more than ``tolerance`` or exist on one side only; of repeated keys the greatest value counts."""
    both = before.withColumnRenamed("value", "old_value").unionByName(after.withColumnRenamed("value", "new_value"), allowMissingColumns=True)
    values = both.groupBy(*schemas.KEY, "measure").agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value"))
    old, new = F.col("old_value"), F.col("new_value")
    return values.where(old.isNull() | new.isNull() | (F.abs(new - old) > tolerance))


def nightly_statement_refresh(spark, data_dir, warehouse=None, run_ts=None) -> DataFrame:
    """Every company ratio that tonight's statement pages changed, added or removed.

    Loads balance sheets, cash-flow and income statements, then writes the income, debt and
    cash-flow ratio tables from them. Rejected pages are logged once. The ratios before the load
    are kept in a side table first, so a run that stops halfway can simply be repeated.
    """
    root, run_ts = _run(spark, data_dir, warehouse, run_ts, "nightly_statement_refresh")
    wh = Warehouse(spark, root)

    def measures() -> DataFrame:
        return ratio_measures(*(loads.current_table(wh, data_dir, t) for t in ("balance_sheets", "cashflow_statements", "income_statements")))

    before = staged(measures(), "measures")
    loads.load_changed_quarters(spark, data_dir, root, run_ts)
    loads.load_income_statement(spark, data_dir, root, run_ts)
    loads.load_income_ratio(spark, data_dir, root)
    loads.load_debt_ratios(spark, data_dir, root, last=None, history=True)
    loads.load_cashflow_ratio(spark, data_dir, root, run_ts, min_year=None)
    return staged(changed_measures(before, measures()), "changes")


# ---------------------------------------------------------------- dividends


def changed_recoveries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Dividend events that are new or whose recovery result differs.

    An event is a stock, ex-date and pre-dividend price, as parsed values: dates that are
    written differently are one event, and so are two missing prices.
    """
    key = ["stock_code", "ex_dividend_date", "pre_price"]

    def result(side: str) -> Column:
        return F.struct("fill_result", "trading_days").alias(side)

    both = before.select(*key, result("old")).unionByName(after.select(*key, result("new")), allowMissingColumns=True)
    events = both.groupBy(*key).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return events.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "stock_code",
        "ex_dividend_date",
        F.col("pre_price").alias("pre_ex_dividend_close_price"),
        F.col("old").isNull().alias("is_new"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("old", "new") for c in ("fill_result", "trading_days")],
    )


def nightly_dividend_refresh(spark, data_dir, warehouse=None, run_ts=None) -> DataFrame:
    """Every dividend event that is new tonight or whose price recovery turned out differently.

    Appends new events and unseen quotes to the stored tables, exports the whole history as CSV,
    and replaces the yield and recovery tables. Reports that bring nothing are logged once.
    """
    root, run_ts = _run(spark, data_dir, warehouse, run_ts, "nightly_dividend_refresh")
    wh = Warehouse(spark, root)

    def recoveries() -> tuple[DataFrame, DataFrame]:
        yields = D.dividend_yield(loads.stored_history(wh, data_dir))
        return yields, staged(D.dividend_fill(yields, loads.stored_quotes(wh, data_dir), keep_price=True), "recoveries")

    _, before = recoveries()
    loads.append_dividend_history(spark, data_dir, root)
    loads.load_quotes(spark, data_dir, root, run_ts)
    loads.export_stored_history(spark, data_dir, root)
    yields, after = recoveries()
    loads.publish_dividend_tables(wh, yields, after.drop("pre_price"), run_ts)
    return staged(changed_recoveries(before, after), "changes")
