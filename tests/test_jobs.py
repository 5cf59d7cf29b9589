"""Every job runs over whole tables, including the copy with nulls and repeats."""

import inspect

import pytest

from tickerbook import jobs

NAMES = [n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_")]

# Declared output columns of a sample of jobs.
COLUMNS = {
    "dividend_fill": ["stock_code", "ex_dividend_date", "fill_result", "trading_days"],
    "quote_gaps": ["stock_code", "first_date", "last_date", "market_days", "quoted_days", "missing_days"],
    "payload_quarantine": ["payload_id", "source", "reason"],
    "load_error_log": ["payload_id", "table_name", "error_message", "logged_at"],
    "statement_page_cells": ["payload_id", "source", "year", "quarter", "row_no", "col_no", "header", "cell"],
    "company_industry_join": ["report_date", "stock_code", "company_abbreviation", "industry_name", "industry_code"],
    "cashflow_header_check": ["payload_id", "year", "quarter", "missing_headers"],
    "statement_restatements": [
        "source", "year", "quarter", "stock_code", "header", "earlier_payload_id", "later_payload_id", "old_value", "new_value",
    ],
}


@pytest.mark.parametrize("name", NAMES)
def test_job_runs_on_odd_tables(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    df.collect()
    if name in COLUMNS:
        assert df.columns == COLUMNS[name]


def test_quarantine_reasons_on_odd_tables(spark, odd_dir):
    reasons = {r.reason for r in jobs.payload_quarantine(spark, odd_dir).collect()}
    assert {"empty_body", "no_data_table", "missing_headers"} <= reasons


def test_keys_are_unique(spark, mid_dir):
    keyed = {
        "balance_sheet_load": ["stock_code", "year", "quarter"],
        "cashflow_statement_load": ["stock_code", "year", "quarter"],
        "daily_quotes_load": ["record_date", "stock_code"],
        "statement_restatements": ["source", "stock_code", "year", "quarter", "header", "later_payload_id"],
        "quote_report_lines": ["payload_id", "line_no"],
        "company_info_changes": ["stock_code", "field"],
    }
    for name, key in keyed.items():
        df = getattr(jobs, name)(spark, mid_dir)
        assert df.count() == df.select(*key).distinct().count(), name
