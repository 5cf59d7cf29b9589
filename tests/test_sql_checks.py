"""Each job against a plain SQL statement (DuckDB) of what it returns, over the stored tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from tickerbook import jobs, refresh
from tickerbook.plans import history_sql as H
from tickerbook.plans import returns_sql as RT
from tickerbook.plans import sql_checks as R
from tickerbook.streaming import jobs as streams

TABLES = ["payloads", "quotes_daily", "balance_sheets", "cashflow_statements", "income_statements", "dividend_events"]

CASES = {
    "dividend_yield": R.DIVIDEND_YIELD_SQL,
    "dividend_yield_yearly_avg": R.DIVIDEND_YIELD_YEARLY_AVG_SQL,
    "dividend_full_coverage_stocks": R.DIVIDEND_FULL_COVERAGE_SQL,
    "top_yield_stocks": R.TOP_YIELD_STOCKS_SQL,
    "trading_calendar": R.TRADING_CALENDAR_SQL,
    "last_market_date": R.LAST_MARKET_DATE_SQL,
    "next_exdividend_date": R.NEXT_EXDIVIDEND_DATE_SQL,
    "dividend_fill": R.DIVIDEND_FILL_SQL,
    "dividend_fill_by_year": R.DIVIDEND_FILL_BY_YEAR_SQL,
    "dividend_fill_summary": R.DIVIDEND_FILL_SUMMARY_SQL,
    "pre_ex_price_check": R.PRE_EX_PRICE_CHECK_SQL,
    "quote_duplicate_report": R.QUOTE_DUPLICATE_REPORT_SQL,
    "quote_gaps": R.QUOTE_GAPS_SQL,
    "market_daily_turnover": R.MARKET_DAILY_TURNOVER_SQL,
    "quote_report_lines": R.QUOTE_REPORT_LINES_SQL,
    "income_ratio": R.INCOME_RATIO_SQL,
    "debt_ratio_history": R.DEBT_RATIO_HISTORY_SQL,
    "debt_ratio_latest": R.DEBT_RATIO_LATEST_SQL,
    "cashflow_ratio": R.CASHFLOW_RATIO_SQL,
    "statement_coverage": R.STATEMENT_COVERAGE_SQL,
    "loaded_periods": R.LOADED_PERIODS_SQL,
    "period_list": R.PERIOD_LIST_SQL,
    "top_traded_securities_approx": R.TOP_TRADED_SECURITIES_SQL,
    "company_info_load": R.COMPANY_INFO_LOAD_SQL,
    "industry_list_load": R.INDUSTRY_LIST_LOAD_SQL,
    "company_industry_join": R.COMPANY_INDUSTRY_JOIN_SQL,
    "missing_filers": R.MISSING_FILERS_SQL,
    "industry_dividend_yield": R.INDUSTRY_DIVIDEND_YIELD_SQL,
    "debt_ratio_industry_rank": R.DEBT_RATIO_INDUSTRY_RANK_SQL,
    "company_ratio_panel": R.COMPANY_RATIO_PANEL_SQL,
    "industry_ratio_summary": R.INDUSTRY_RATIO_SUMMARY_SQL,
    "daily_quotes_load": R.DAILY_QUOTES_LOAD_SQL,
    "quote_load_status": R.QUOTE_LOAD_STATUS_SQL,
    "statement_page_cells": R.STATEMENT_PAGE_CELLS_SQL,
    "statement_row_counts": R.STATEMENT_ROW_COUNTS_SQL,
    "exdividend_report_load": R.EXDIVIDEND_REPORT_LOAD_SQL,
    "cashflow_header_check": R.CASHFLOW_HEADER_CHECK_SQL,
    "balance_sheet_backfill_status": R.BALANCE_SHEET_BACKFILL_STATUS_SQL,
    "income_statement_load": R.INCOME_STATEMENT_LOAD_SQL,
    "balance_sheet_rebuild": R.BALANCE_SHEET_REBUILD_SQL,
    "security_code_list": R.SECURITY_CODE_LIST_SQL,
    "crawl_period_range": R.CRAWL_PERIOD_RANGE_SQL,
    "balance_sheet_load": R.BALANCE_SHEET_LOAD_SQL,
    "cashflow_statement_load": R.CASHFLOW_STATEMENT_LOAD_SQL,
    "statement_load_status": R.STATEMENT_LOAD_STATUS_SQL,
    "exdividend_reconcile": R.EXDIVIDEND_RECONCILE_SQL,
    "payload_quarantine": R.PAYLOAD_QUARANTINE_SQL,
    "quotes_stream_load": R.QUOTES_STREAM_LOAD_SQL,
    "exdividend_stream_append": R.EXDIVIDEND_STREAM_APPEND_SQL,
    "income_statement_stream_replace": R.INCOME_STATEMENT_STREAM_REPLACE_SQL,
    "dividend_fill_stream": R.DIVIDEND_FILL_STREAM_SQL,
    "load_error_log": R.LOAD_ERROR_LOG_SQL,
    "price_change_check": R.PRICE_CHANGE_CHECK_SQL,
    "company_info_changes": R.COMPANY_INFO_CHANGES_SQL,
    "statement_restatements": R.STATEMENT_RESTATEMENTS_SQL,
    "fill_history_check": R.FILL_HISTORY_CHECK_SQL,
    "adjusted_price_history": H.ADJUSTED_PRICE_HISTORY_SQL,
    "trailing_year_results": H.TRAILING_YEAR_RESULTS_SQL,
    "valuation_history": H.VALUATION_HISTORY_SQL,
    "dividend_yield_backtest": H.DIVIDEND_YIELD_BACKTEST_SQL,
    "nightly_statement_refresh": H.NIGHTLY_STATEMENT_REFRESH_SQL,
    "changed_quarters_refresh": H.CHANGED_QUARTERS_REFRESH_SQL,
    "yield_percent_check": H.YIELD_PERCENT_CHECK_SQL,
    "industry_return_index": RT.INDUSTRY_RETURN_INDEX_SQL,
    "dividend_event_study": RT.DIVIDEND_EVENT_STUDY_SQL,
    "dividend_cut_forecast": RT.DIVIDEND_CUT_FORECAST_SQL,
    "comoving_stocks": RT.COMOVING_STOCKS_SQL,
    "financial_health_score": RT.FINANCIAL_HEALTH_SCORE_SQL,
    "balance_sheet_versions": RT.BALANCE_SHEET_VERSIONS_SQL,
}


def _norm(value):
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    """The sf0.01 tables and the copy with nulls and repeats."""
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_statement(spark, duck, folder, name):
    df = next(getattr(m, name) for m in (jobs, streams, refresh) if hasattr(m, name))
    df = df(spark, folder)
    want = duck.execute(CASES[name])
    columns = [d[0] for d in want.description]
    expected = _rows(want.fetchall())
    assert columns == df.columns
    assert _rows(df.collect()) == expected
