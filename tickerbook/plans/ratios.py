"""Financial ratios from the stored quarterly statements.

Each ratio keeps the loader's meaning of a missing value: an undefined income
margin drops the row, an undefined debt or cash-flow ratio is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerbook.functions import columns as C

KEY = ["stock_code", "year", "quarter"]


# ---------------------------------------------------------------- income


def _income_measures(income: DataFrame) -> DataFrame:
    rev = C.finite(C.number_or_null("operating_revenue"))
    cost = C.finite(C.number_or_null("operating_cost"))
    op = C.finite(C.number_or_null("operating_profit"))
    net = C.finite(C.number_or_null("net_profit"))
    eps = C.finite(C.number_or_null("basic_eps"))
    gross = rev - cost

    def margin(x):
        return C.finite(F.when(rev != 0, x / rev * 100))

    return income.select(
        *KEY,
        gross.alias("gross_profit"),
        margin(gross).alias("gross_profit_margin"),
        margin(op).alias("operating_profit_margin"),
        margin(net).alias("net_profit_margin"),
        eps.alias("earnings_per_share"),
    )


INCOME_MEASURES = [
    "gross_profit",
    "gross_profit_margin",
    "operating_profit_margin",
    "net_profit_margin",
    "earnings_per_share",
]


def income_ratio(income: DataFrame) -> DataFrame:
    """Gross profit and gross, operating and net margins per income row; undefined rows drop."""
    return _income_measures(income).dropna(subset=INCOME_MEASURES)


def income_dropped(income: DataFrame) -> DataFrame:
    """Income rows that :func:`income_ratio` drops."""
    m = _income_measures(income)
    missing = F.lit(False)
    for c in INCOME_MEASURES:
        missing = missing | F.col(c).isNull()
    return m.where(missing)


# ---------------------------------------------------------------- debt


def debt_ratios(balance: DataFrame) -> DataFrame:
    """Debt-to-assets and current ratio, to 2 places (ties to even), 0 when undefined."""

    def ratio(n, d):
        return C.round_half_even(C.safe_percent(n, d, on_zero=0.0), 2).cast("decimal(20,2)")

    return balance.select(
        *KEY,
        ratio("total_liabilities", "total_assets").alias("debt_to_assets_ratio"),
        ratio("current_assets", "current_liabilities").alias("current_ratio"),
    )


def debt_ratio_history(balance: DataFrame, last: tuple[int, int] | None = (113, 2)) -> DataFrame:
    """Debt ratios of every stored quarter at or before ``last`` (None: all quarters)."""
    rows = balance
    if last is not None:
        y, q = last
        rows = rows.where((F.col("year") < y) | ((F.col("year") == y) & (F.col("quarter") <= q)))
    return debt_ratios(rows)


def quarter_before(run_date) -> tuple:
    """(ROC year, quarter) columns of the last finished quarter before ``run_date``."""
    return C.previous_quarter(F.lit(run_date).cast("date") if not hasattr(run_date, "_jc") else run_date)


def debt_ratio_latest(balance: DataFrame, run_date) -> DataFrame:
    """Debt ratios of the last finished quarter before ``run_date`` (a date or date column)."""
    year, quarter = quarter_before(run_date)
    return debt_ratios(balance.where((F.col("year") == year) & (F.col("quarter") == quarter)))


# ---------------------------------------------------------------- cash flow


def cashflow_ratio(cashflow: DataFrame, balance: DataFrame, min_year: int | None = 103, run_ts=None) -> DataFrame:
    """Operating cash flow / current liabilities * 100 as decimal(20,4), per cash-flow row from ``min_year`` on (None: all).

    The quotient is exact decimal arithmetic rounded half away from zero; no
    balance-sheet match or a zero divisor gives 0, with ``current_liabilities``
    NULL when unmatched.
    """
    rows = cashflow if min_year is None else cashflow.where(F.col("year") >= min_year)
    cf = rows.select(*KEY, "company_name", "operating_cashflow")
    bs = balance.select(*KEY, "current_liabilities")
    joined = cf.join(bs, KEY, "left")
    cl = F.col("current_liabilities")
    quotient = F.try_divide(F.col("operating_cashflow"), cl)
    ratio = F.when(cl.isNotNull() & (cl != 0), F.round(quotient, 6) * 100)
    return joined.select(
        *KEY,
        "company_name",
        "operating_cashflow",
        "current_liabilities",
        F.coalesce(ratio, F.lit(0)).cast("decimal(20,4)").alias("cashflow_ratio"),
        F.lit(run_ts).cast("timestamp_ntz").alias("created_at"),
    )


# ---------------------------------------------------------------- panels


def one_per_stock(company_industry: DataFrame) -> DataFrame:
    """One industry per stock (the smallest code when a stock matched several rows)."""
    return company_industry.groupBy("stock_code").agg(
        F.min(F.struct("industry_code", "industry_name")).alias("_i")
    ).select("stock_code", "_i.industry_code", "_i.industry_name")


def company_ratio_panel(
    income: DataFrame, balance: DataFrame, cashflow: DataFrame, company_industry: DataFrame
) -> DataFrame:
    """One row per (stock, year, quarter) of any statement, with margins, debt, cash-flow ratio and industry."""
    keys = (
        balance.select(*KEY)
        .unionByName(cashflow.select(*KEY))
        .unionByName(income.select(*KEY))
        .distinct()
    )
    # Repeated income rows of a key are expected to agree; the smallest pair is
    # taken so the choice does not depend on partitioning.
    margins = income_ratio(income).groupBy(*KEY).agg(
        F.min(F.struct("net_profit_margin", "earnings_per_share")).alias("_m")
    ).select(*KEY, "_m.net_profit_margin", "_m.earnings_per_share")
    debt = debt_ratios(balance).groupBy(*KEY).agg(
        F.first(F.col("debt_to_assets_ratio").cast("double")).alias("debt_to_assets_ratio"),
        F.first(F.col("current_ratio").cast("double")).alias("current_ratio"),
    )
    cash = cashflow_ratio(cashflow, balance, min_year=0).groupBy(*KEY).agg(
        F.first(F.col("cashflow_ratio").cast("double")).alias("cashflow_ratio")
    )
    return (
        keys.join(margins, KEY, "left")
        .join(debt, KEY, "left")
        .join(cash, KEY, "left")
        .join(one_per_stock(company_industry), "stock_code", "left")
        .select(
            *KEY,
            "industry_code",
            "industry_name",
            "net_profit_margin",
            "earnings_per_share",
            "debt_to_assets_ratio",
            "current_ratio",
            "cashflow_ratio",
        )
    )


def industry_ratio_summary(panel: DataFrame) -> DataFrame:
    """Per industry and quarter: companies and mean margin, debt and cash-flow ratios."""
    return (
        panel.where(F.col("industry_code").isNotNull())
        .groupBy("industry_code", "year", "quarter")
        .agg(
            F.countDistinct("stock_code").alias("companies"),
            F.avg("net_profit_margin").alias("avg_net_profit_margin"),
            F.avg("debt_to_assets_ratio").alias("avg_debt_to_assets_ratio"),
            F.avg("cashflow_ratio").alias("avg_cashflow_ratio"),
        )
    )


def debt_ratio_industry_rank(balance: DataFrame, company_industry: DataFrame) -> DataFrame:
    """Rank within (industry, year, quarter) by debt-to-assets ratio ascending; ties share a rank."""
    rows = debt_ratios(balance).join(one_per_stock(company_industry), "stock_code")
    w = Window.partitionBy("industry_code", "year", "quarter").orderBy("debt_to_assets_ratio")
    return rows.select(
        "industry_code",
        "year",
        "quarter",
        "stock_code",
        "debt_to_assets_ratio",
        F.rank().over(w).cast("int").alias("rank_in_industry"),
    )


def margin_quantiles_by_industry(income: DataFrame, company_industry: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per industry and quarter: companies and approximate median net margin."""
    rows = income_ratio(income).join(company_industry.select("stock_code", "industry_code"), "stock_code")
    return rows.groupBy("industry_code", "year", "quarter").agg(
        F.count("*").alias("companies"),
        F.percentile_approx("net_profit_margin", 0.5, accuracy).alias("median_net_profit_margin"),
    )


def statement_coverage(balance: DataFrame, cashflow: DataFrame, income: DataFrame) -> DataFrame:
    """Per quarter: companies per statement, cash-flow rows without a balance sheet,
    zero current liabilities and income rows the margin job drops."""
    q = ["year", "quarter"]
    b = balance.groupBy(*q).agg(
        F.countDistinct("stock_code").alias("balance_companies"),
        F.count(F.when(F.col("current_liabilities") == 0, 1)).alias("zero_current_liabilities"),
    )
    c = cashflow.groupBy(*q).agg(F.countDistinct("stock_code").alias("cashflow_companies"))
    i = income.groupBy(*q).agg(F.countDistinct("stock_code").alias("income_companies"))
    orphan = (
        cashflow.select(*KEY)
        .join(balance.select(*KEY).distinct(), KEY, "left_anti")
        .groupBy(*q)
        .agg(F.count("*").alias("cashflow_without_balance"))
    )
    dropped = income_dropped(income).groupBy(*q).agg(F.count("*").alias("income_dropped"))
    quarters = (
        balance.select(*q).unionByName(cashflow.select(*q)).unionByName(income.select(*q)).distinct()
    )
    out = quarters
    for part in (b, c, i, orphan, dropped):
        out = out.join(part, q, "left")
    counts = [
        "balance_companies",
        "cashflow_companies",
        "income_companies",
        "cashflow_without_balance",
        "zero_current_liabilities",
        "income_dropped",
    ]
    return out.select(*q, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def loaded_periods(cashflow: DataFrame, min_year: int = 103) -> DataFrame:
    """Distinct (year, quarter) of the cash-flow table from ``min_year``, newest first."""
    return (
        cashflow.where(F.col("year") >= min_year)
        .select("year", "quarter")
        .distinct()
        .orderBy(F.col("year").desc(), F.col("quarter").desc())
    )


def missing_filers(company: DataFrame, balance: DataFrame, year: int = 113, quarter: int = 3) -> DataFrame:
    """Companies of the snapshot, one without a code included, with no balance sheet for the quarter."""
    filed = balance.where((F.col("year") == year) & (F.col("quarter") == quarter)).select("stock_code")
    return (
        company.groupBy("stock_code")
        .agg(F.min("company_abbreviation").alias("company_abbreviation"))
        .join(filed, "stock_code", "left_anti")
    )
