"""Ratio and coverage jobs on small rows."""

from tickerbook.plans import ratios


def test_missing_filers_keep_a_company_without_a_code(spark):
    company = spark.createDataFrame([("1101", "A"), ("1102", "B"), (None, "C")], "stock_code string, company_abbreviation string")
    balance = spark.createDataFrame([("1101", 113, 3), ("1102", 113, 2), (None, 113, 3)], "stock_code string, year int, quarter int")
    assert {tuple(r) for r in ratios.missing_filers(company, balance).collect()} == {("1102", "B"), (None, "C")}
