"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job reads whole tables (``<data_dir>/<name>.parquet``), composes the plan
operators and returns the result DataFrame without collecting it. Parameters
keep the loaders' defaults; run dates and run times default to values derived
from the data (the latest load or fetch), never to the clock, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.plans import companies as CO
from tickerbook.plans import dividends as D
from tickerbook.plans import history as H
from tickerbook.plans import quality as Q
from tickerbook.plans import quotes as QT
from tickerbook.plans import ratios as R
from tickerbook.plans import returns as RT
from tickerbook.plans import statements as S
from tickerbook.sources import payloads as P
from tickerbook.sources.tables import read_payloads, read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _latest_fetch(payloads: DataFrame) -> Column:
    """Run time of a load over these payloads: the latest fetch (a scalar subquery)."""
    return payloads.agg(F.max("fetched_at")).scalar()


def _latest_created(table: DataFrame) -> Column:
    return table.agg(F.max("created_at")).scalar()


# ---------------------------------------------------------------- dividends


def dividend_yield(spark, data_dir):
    """Cash dividend yield per valid event of the hand-loaded dividend history."""
    return D.dividend_yield(_t(spark, data_dir, "dividend_events"))


def _yields(spark, data_dir):
    return dividend_yield(spark, data_dir)


def dividend_yield_yearly_avg(spark, data_dir, first: int = 2020, last: int = 2024):
    """Mean event yield per stock and year, for stocks paying in every year of the range."""
    return D.yearly_dividend_yield(_yields(spark, data_dir), first, last)


def dividend_full_coverage_stocks(spark, data_dir, first: int = 2020, last: int = 2024):
    """Stocks with a valid dividend event in every year of the range."""
    return D.full_coverage_stocks(_yields(spark, data_dir), first, last)


def top_yield_stocks(spark, data_dir, k: int = 10):
    """The k highest mean yields of each year, ties kept."""
    return D.top_yield_stocks(_yields(spark, data_dir), k)


def dividend_yield_quantiles(spark, data_dir):
    """Approximate quartiles of event yields per year."""
    return D.yield_quantiles(_yields(spark, data_dir))


def trading_calendar(spark, data_dir):
    """Market quote dates numbered in order, so trading days count by subtraction."""
    return D.trading_calendar(_t(spark, data_dir, "quotes_daily"))


def last_market_date(spark, data_dir):
    """The latest quote date across the market."""
    return D.last_market_date(_t(spark, data_dir, "quotes_daily"))


def next_exdividend_date(spark, data_dir):
    """Each stock's next later ex-dividend date."""
    return D.next_exdividend_date(_yields(spark, data_dir))


def dividend_fill(spark, data_dir, epsilon: float = 0.01):
    """Whether each event's price regained its pre-dividend close, and after how many market days."""
    return D.dividend_fill(_yields(spark, data_dir), _t(spark, data_dir, "quotes_daily"), epsilon)


def dividend_fill_by_year(spark, data_dir):
    """Share of recovered events and mean days taken, per year of ex-date."""
    return D.fill_by_year(dividend_fill(spark, data_dir))


def dividend_fill_summary(spark, data_dir):
    """How often and how fast each stock's price recovered after dividends."""
    return D.fill_summary(dividend_fill(spark, data_dir))


def fill_days_quantiles(spark, data_dir):
    """Approximate median and 90th percentile of recovery days, per year."""
    return D.fill_days_quantiles(dividend_fill(spark, data_dir))


def pre_ex_price_check(spark, data_dir):
    """Events whose stated pre-dividend close disagrees with the prior market day's close."""
    return D.pre_ex_price_check(_yields(spark, data_dir), _t(spark, data_dir, "quotes_daily"))


def fill_history_check(spark, data_dir):
    """Events whose recovery days stated in the history disagree with the computed ones."""
    return D.fill_history_check(_t(spark, data_dir, "dividend_events"), _t(spark, data_dir, "quotes_daily"))


def daily_high_matrix(spark, data_dir):
    """Daily highs pivoted to one row per date and one column per stock."""
    return D.daily_high_matrix(_t(spark, data_dir, "quotes_daily"))


def exdividend_reconcile(spark, data_dir):
    """Ex-dividend events found in the daily reports or the history, but not both."""
    payloads = read_payloads(spark, data_dir)
    rows = QT.exdividend_report_load(payloads)
    return D.exdividend_reconcile(rows, P.of_source(payloads, "exdividend_report"), _yields(spark, data_dir))


def dividend_history_new_events(spark, data_dir):
    """Crawled history events the hand-loaded history lacks."""
    pages = QT.dividend_history_export(read_payloads(spark, data_dir))
    return D.history_new_events(pages, _t(spark, data_dir, "dividend_events"))


def industry_dividend_yield(spark, data_dir):
    """Mean dividend yield per industry and year."""
    return D.industry_dividend_yield(_yields(spark, data_dir), company_industry_join(spark, data_dir))


def yield_percent_check(spark, data_dir):
    """Events whose computed yield differs from the percentage the history states."""
    return D.yield_percent_check(_t(spark, data_dir, "dividend_events"))


# ---------------------------------------------------------------- histories


def adjusted_price_history(spark, data_dir):
    """Daily closes of every security, as quoted and adjusted for later cash dividends."""
    return H.adjusted_price_history(_t(spark, data_dir, "quotes_daily"), _yields(spark, data_dir))


def trailing_year_results(spark, data_dir):
    """Single-quarter and trailing four-quarter results of every company."""
    return H.trailing_year_results(_t(spark, data_dir, "income_statements"), _t(spark, data_dir, "cashflow_statements"))


def valuation_history(spark, data_dir):
    """Price-to-earnings, price-to-book and dividend yield per company and day, from what was known then."""
    return H.valuation_history(
        _t(spark, data_dir, "quotes_daily"),
        _t(spark, data_dir, "balance_sheets"),
        _t(spark, data_dir, "income_statements"),
        _t(spark, data_dir, "cashflow_statements"),
        _yields(spark, data_dir),
    )


def dividend_yield_backtest(spark, data_dir, groups: int = 5):
    """Total return of stocks grouped by the dividend yield of the year before."""
    return H.dividend_yield_backtest(_t(spark, data_dir, "quotes_daily"), _yields(spark, data_dir), groups)


def financial_health_score(spark, data_dir):
    """Nine signs of financial health per company and quarter, against the year before."""
    return H.financial_health_score(*[_t(spark, data_dir, t) for t in ("balance_sheets", "income_statements", "cashflow_statements")])


def dividend_cut_forecast(spark, data_dir):
    """How likely each company was, at the end of each year, to cut its dividend in the next one."""
    return H.dividend_cut_forecast(_t(spark, data_dir, "income_statements"), _t(spark, data_dir, "cashflow_statements"), _yields(spark, data_dir))


def industry_return_index(spark, data_dir):
    """Daily total-return index of every industry, from 100."""
    return RT.industry_return_index(_t(spark, data_dir, "quotes_daily"), _yields(spark, data_dir), company_industry_join(spark, data_dir))


def dividend_event_study(spark, data_dir, first: int = -10, last: int = 20):
    """Mean returns against the market on the trading days around ex-dividend dates."""
    return RT.dividend_event_study(_t(spark, data_dir, "quotes_daily"), _yields(spark, data_dir), first, last)


def comoving_stocks(spark, data_dir, peers: int = 10):
    """For every listed stock, those whose daily returns moved most like its own over the last year."""
    return RT.comoving_stocks(_t(spark, data_dir, "quotes_daily"), _yields(spark, data_dir), peers)


# ---------------------------------------------------------------- companies


def company_info_load(spark, data_dir):
    """Typed company snapshot from the latest company JSON, excluded stocks removed."""
    return CO.company_info(CO.latest_company_records(read_payloads(spark, data_dir)))


def industry_list_load(spark, data_dir):
    """Industry dimension from the latest industry page, excluded industry removed."""
    page = CO.latest_industry_page(read_payloads(spark, data_dir))
    return CO.industry(P.industry_options(page))


def company_industry_join(spark, data_dir):
    """Companies of the latest snapshot with their industry name."""
    return CO.company_industry(company_info_load(spark, data_dir), industry_list_load(spark, data_dir))


def company_info_changes(spark, data_dir):
    """Field-level differences between the two latest company snapshots."""
    return CO.company_info_changes(read_payloads(spark, data_dir))


def missing_filers(spark, data_dir, year: int = 113, quarter: int = 3):
    """Companies of the snapshot without a stored balance sheet for the quarter."""
    return R.missing_filers(company_info_load(spark, data_dir), _t(spark, data_dir, "balance_sheets"), year, quarter)


# ---------------------------------------------------------------- ratios


def income_ratio(spark, data_dir):
    """Gross profit and gross, operating and net margins per stored income row."""
    return R.income_ratio(_t(spark, data_dir, "income_statements"))


def debt_ratio_latest(spark, data_dir, run_date=None):
    """Debt-to-assets and current ratios for the last finished quarter before the run date."""
    balance = _t(spark, data_dir, "balance_sheets")
    when = F.to_date(_latest_created(balance)) if run_date is None else F.lit(run_date).cast("date")
    return R.debt_ratio_latest(balance, when)


def debt_ratio_history(spark, data_dir, last=(113, 2)):
    """Debt-to-assets and current ratios for every stored quarter up to a cut-off."""
    return R.debt_ratio_history(_t(spark, data_dir, "balance_sheets"), last)


def cashflow_ratio(spark, data_dir, min_year: int = 103, run_ts=None):
    """Operating cash flow as a percentage of current liabilities per stock and quarter."""
    cashflow = _t(spark, data_dir, "cashflow_statements")
    ts = _latest_created(cashflow) if run_ts is None else run_ts
    return R.cashflow_ratio(cashflow, _t(spark, data_dir, "balance_sheets"), min_year, ts)


def company_ratio_panel(spark, data_dir):
    """One row per stock and quarter with margins, debt ratios, cash-flow ratio and industry."""
    return R.company_ratio_panel(
        _t(spark, data_dir, "income_statements"),
        _t(spark, data_dir, "balance_sheets"),
        _t(spark, data_dir, "cashflow_statements"),
        company_industry_join(spark, data_dir),
    )


def industry_ratio_summary(spark, data_dir):
    """Companies and mean ratios per industry and quarter."""
    return R.industry_ratio_summary(company_ratio_panel(spark, data_dir))


def debt_ratio_industry_rank(spark, data_dir):
    """Rank of each company's debt-to-assets ratio within its industry and quarter."""
    return R.debt_ratio_industry_rank(_t(spark, data_dir, "balance_sheets"), company_industry_join(spark, data_dir))


def margin_quantiles_by_industry(spark, data_dir):
    """Approximate median net margin per industry and quarter."""
    return R.margin_quantiles_by_industry(_t(spark, data_dir, "income_statements"), company_industry_join(spark, data_dir))


def statement_coverage(spark, data_dir):
    """Per quarter, companies covered by each statement and unusable ratio inputs."""
    return R.statement_coverage(
        _t(spark, data_dir, "balance_sheets"),
        _t(spark, data_dir, "cashflow_statements"),
        _t(spark, data_dir, "income_statements"),
    )


def loaded_periods(spark, data_dir, min_year: int = 103):
    """Distinct quarters of the stored cash-flow statement from a minimum year."""
    return R.loaded_periods(_t(spark, data_dir, "cashflow_statements"), min_year)


# ---------------------------------------------------------------- statements


def balance_sheet_load(spark, data_dir, run_ts=None):
    """The stored balance sheet after upserting every landed balance-sheet page."""
    payloads = read_payloads(spark, data_dir)
    ts = _latest_fetch(payloads) if run_ts is None else run_ts
    return S.balance_sheet_load(_t(spark, data_dir, "balance_sheets"), payloads, ts)


def balance_sheet_rebuild(spark, data_dir):
    """The balance sheet rebuilt from landed pages alone, in fetch order."""
    return S.balance_sheet_rebuild(read_payloads(spark, data_dir))


def balance_sheet_versions(spark, data_dir):
    """Every published version of each balance sheet, with the time it was current."""
    return S.balance_sheet_versions(read_payloads(spark, data_dir))


def balance_sheet_backfill_status(spark, data_dir, first=(103, 1), last=(113, 2)):
    """Per quarter of the backfill range, whether balance-sheet pages delivered data."""
    return S.quarter_status(spark, read_payloads(spark, data_dir), first, last)


def statement_load_status(spark, data_dir, first=(103, 1), last=(113, 3)):
    """Per statement kind and quarter: pages landed, data rows and success or failed."""
    return S.statement_load_status(spark, read_payloads(spark, data_dir), first, last)


def cashflow_statement_load(spark, data_dir, run_ts=None):
    """The stored cash-flow statement after upserting every valid landed page."""
    payloads = read_payloads(spark, data_dir)
    ts = _latest_fetch(payloads) if run_ts is None else run_ts
    return S.cashflow_statement_load(_t(spark, data_dir, "cashflow_statements"), payloads, ts)


def cashflow_header_check(spark, data_dir):
    """Cash-flow pages lacking required headers, with the missing ones."""
    return S.cashflow_header_check(read_payloads(spark, data_dir))


def income_statement_load(spark, data_dir):
    """The latest income page of every quarter stacked under the 32 fixed names."""
    return S.income_statement_load(read_payloads(spark, data_dir))


def raw_balance_sheet_load(spark, data_dir):
    """Every balance-sheet quarter stacked with its own headers, uncleaned."""
    return S.raw_statement_load(read_payloads(spark, data_dir), "balance_sheet_page")


def raw_cashflow_load(spark, data_dir):
    """Every cash-flow quarter stacked with its own headers, uncleaned."""
    return S.raw_statement_load(read_payloads(spark, data_dir), "cashflow_page")


def statement_page_cells(spark, data_dir):
    """Every statement page's data table in long form, one row per cell."""
    return S.statement_page_cells(read_payloads(spark, data_dir))


def statement_restatements(spark, data_dir):
    """Cells whose value changed between successive fetches of a statement quarter."""
    return S.statement_restatements(read_payloads(spark, data_dir))


def statement_row_counts(spark, data_dir):
    """Rows loaded per statement kind, counting each quarter's latest page."""
    return S.statement_row_counts(read_payloads(spark, data_dir))


def period_list(spark, data_dir, start=(103, 1), end=(113, 3)):
    """Every quarter between two quarters with the statement pages landed for it."""
    return S.period_list(spark, read_payloads(spark, data_dir), start, end)


def crawl_period_range(spark, data_dir, run_date=None, first=(103, 1)):
    """Quarters a daily crawl requests on the run date, with that day's pages."""
    return S.crawl_period_range(read_payloads(spark, data_dir), run_date, first)


# ---------------------------------------------------------------- quotes and reports


def daily_quotes_load(spark, data_dir):
    """Quotes of the landed market reports whose (date, stock) the stored table lacks."""
    return QT.daily_quotes_load(_t(spark, data_dir, "quotes_daily"), read_payloads(spark, data_dir))


def quote_load_status(spark, data_dir):
    """Per report date: reports, new rows and loaded, empty, rejected or known."""
    return QT.quote_load_status(_t(spark, data_dir, "quotes_daily"), read_payloads(spark, data_dir))


def quote_report_lines(spark, data_dir):
    """Quote lines of every landed market report, as text."""
    lines = P.quote_report_lines(read_payloads(spark, data_dir))
    return lines.select("payload_id", F.col("line_no").cast("int"), "line")


def quote_duplicate_report(spark, data_dir):
    """Stored (date, stock) pairs loaded more than once, with distinct versions."""
    return QT.quote_duplicate_report(_t(spark, data_dir, "quotes_daily"))


def quote_gaps(spark, data_dir):
    """Per security, market days inside its quoted span without a quote."""
    quotes = _t(spark, data_dir, "quotes_daily")
    return QT.quote_gaps(quotes, D.trading_calendar(quotes))


def price_change_check(spark, data_dir):
    """Stored quotes whose price change disagrees with the previous market day's close."""
    return QT.price_change_check(_t(spark, data_dir, "quotes_daily"))


def market_daily_turnover(spark, data_dir):
    """Per market day, securities traded and total amount, repeats counted once."""
    return QT.market_daily_turnover(_t(spark, data_dir, "quotes_daily"))


def distinct_traded_approx(spark, data_dir):
    """Approximate distinct securities traded per market day."""
    return QT.distinct_traded_approx(_t(spark, data_dir, "quotes_daily"))


def top_traded_securities_approx(spark, data_dir, k: int = 20):
    """The securities with the largest total traded amount."""
    return QT.top_traded_securities(_t(spark, data_dir, "quotes_daily"), k)


def exdividend_report_load(spark, data_dir):
    """Rows of the landed daily ex-dividend reports as 15 text columns."""
    return QT.exdividend_report_load(read_payloads(spark, data_dir))


def security_code_list(spark, data_dir):
    """Four-digit listed stock codes and names from the code-list pages."""
    return QT.security_code_list(read_payloads(spark, data_dir))


def dividend_history_export(spark, data_dir):
    """Landed per-stock dividend history pages flattened to 12-field rows."""
    return QT.dividend_history_export(read_payloads(spark, data_dir))


# ---------------------------------------------------------------- quality


def payload_quarantine(spark, data_dir):
    """Landed payloads no loader can use, with one reason each."""
    return Q.payload_quarantine(read_payloads(spark, data_dir))


def load_error_log(spark, data_dir, run_ts=None):
    """One error row per landed payload a loader rejects or finds empty."""
    payloads = read_payloads(spark, data_dir)
    ts = _latest_fetch(payloads) if run_ts is None else run_ts
    return Q.load_error_log(payloads, ts)
