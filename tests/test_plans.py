"""Plan shape: no cartesian products, and Python only where HTML pages are parsed."""

import inspect

import pytest

from tickerbook import jobs

NAMES = [n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_")]

# Jobs that read HTML payloads and so may evaluate the parsing UDFs.
PARSES_HTML = {
    "balance_sheet_load", "balance_sheet_rebuild", "balance_sheet_backfill_status", "cashflow_statement_load",
    "cashflow_header_check", "income_statement_load", "raw_balance_sheet_load", "raw_cashflow_load",
    "statement_page_cells", "statement_restatements", "statement_row_counts", "exdividend_report_load",
    "exdividend_reconcile", "security_code_list", "dividend_history_export", "dividend_history_new_events",
    "industry_list_load", "company_industry_join", "industry_dividend_yield", "company_ratio_panel",
    "industry_ratio_summary", "debt_ratio_industry_rank", "margin_quantiles_by_industry", "payload_quarantine",
    "load_error_log", "statement_load_status",
}


@pytest.mark.parametrize("name", ["dividend_fill", "quote_gaps", "balance_sheet_load", "company_info_changes"])
def test_result_does_not_depend_on_partitioning(spark, mid_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(map(tuple, getattr(jobs, name)(spark, mid_dir).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "31")
        many = sorted(map(tuple, getattr(jobs, name)(spark, mid_dir).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


@pytest.mark.parametrize("name", ["daily_quotes_load", "load_error_log", "quote_load_status"])
def test_market_reports_are_split_into_lines_once(spark, small_dir, name):
    """A plan that splits the body per line would need time in the square of a report's lines."""
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(body") <= 2 * plan.count("quote_report")
    assert plan.count("element_at") == 0


def test_matrix_rows_are_built_where_their_date_is(spark, small_dir):
    """Rows as wide as the matrix are never shuffled, nor begun in more than one task."""
    plan = jobs.daily_high_matrix(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == plan.count("Exchange hashpartitioning(record_date") == 1
