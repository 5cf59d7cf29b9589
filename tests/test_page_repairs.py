"""Odd markup and repeated headers must not lose table data. All pages here are made up."""

from tickerbook.functions.html import read_tables
from tickerbook.plans.statements import raw_statement_load


def test_unknown_sections_are_skipped():
    page = "<table><tr><td>1</td></tr><![foo[x]><tr><td>2</td></tr><![if y]><tr><td>3<br>4</td></tr></table>"
    assert read_tables(page)[0]["rows"] == [["1"], ["2"], ["3 4"]]


def test_raw_pages_keep_every_cell(spark):
    table = "<table><tr><th>a</th><th>b</th><th>a</th></tr><tr><td>1</td><td>2</td><td>3</td><td>4</td></tr></table>"
    rows = [(1, "balance_sheet_page", "2024-11-01 00:00:00", 113, 1, "<table></table>" * 3 + table)]
    pages = spark.createDataFrame(rows, "payload_id long, source string, fetched_at string, req_year int, req_quarter int, body string")
    assert [r.fields for r in raw_statement_load(pages, "balance_sheet_page").collect()] == [{"a": "1", "b": "2", "a #3": "3", "#4": "4"}]
