"""Adjusted prices, trailing results and valuations on small made-up tables."""

import datetime as dt
import random
from decimal import Decimal

from tickerbook import schemas
from tickerbook.operators.asof import latest_before
from tickerbook.plans import history as H

D = dt.date
YIELDS = "stock_code string, ex_dividend_date date, rights_dividend_value double, dividend_yield double"


def quotes(spark, rows):
    return spark.createDataFrame(rows, "stock_code string, record_date date, closing_price double")


def test_latest_before_matches_brute_force(spark):
    rng = random.Random(3)

    def day():
        return D(2019, 12, 1) + dt.timedelta(days=rng.randrange(900))

    left = [(rng.choice("ab"), day(), i) for i in range(60)] + [("c", day(), 60), (None, day(), 61), ("a", None, 62)]
    right = {(rng.choice("ab"), day()): (rng.choice([None, 1, 2]), rng.choice([None, 5, 6])) for _ in range(40)}
    rows = [(k, d, x, y) for (k, d), (x, y) in right.items()]
    found = latest_before(
        spark.createDataFrame(left, "k string, d date, i int"), spark.createDataFrame(rows, "k string, d date, x int, y int"), ["k"], "d", ["x", "y"]
    )

    def latest(k, d, at):
        seen = [(r[1], r[at]) for r in rows if r[0] == k and d is not None and r[1] < d and r[at] is not None]
        return max(seen)[1] if seen else None

    assert {r.i: (r.x, r.y) for r in found.collect()} == {i: (latest(k, d, 2), latest(k, d, 3)) for k, d, i in left}


def test_prices_are_adjusted_for_later_dividends(spark):
    closes = quotes(spark, [
        ("1101", D(2024, 7, 1), 100.0), ("1101", D(2024, 7, 2), 98.0), ("1101", D(2024, 7, 2), 97.0),
        ("1102", D(2023, 12, 29), 50.0), ("1102", D(2024, 1, 2), None), ("1102", D(2024, 1, 3), 40.0), ("1102", D(2024, 1, 4), 41.0),
        ("1103", D(2024, 7, 1), 10.0),
    ])
    paid = spark.createDataFrame([
        ("1101", D(2024, 7, 2), 5.0, 1.0), ("1101", D(2024, 7, 2), 5.0, 2.0),  # one event recorded twice
        ("1101", D(2024, 7, 3), 5.0, 1.0),  # after the last close
        ("1102", D(2024, 1, 3), 2.0, 1.0), ("1102", D(2024, 1, 3), 3.0, 1.0),  # two dividends on one day
        ("1102", D(2024, 1, 4), 50.0, 1.0),  # more than the price
        ("1102", D(2023, 12, 29), 1.0, 1.0),  # no close before it
    ], YIELDS)
    got = {(r.stock_code, r.record_date.day): r.adjusted_close for r in H.adjusted_price_history(closes, paid).collect()}
    assert got == {("1101", 1): 95.0, ("1101", 2): 98.0, ("1102", 29): 45.0, ("1102", 2): None, ("1102", 3): 40.0, ("1102", 4): 41.0, ("1103", 1): 10.0}


def income(spark, rows):
    filled = [{"stock_code": s, "year": y, "quarter": q, "operating_revenue": r, "net_profit": "1", "basic_eps": e} for s, y, q, r, e in rows]
    kinds = {"stock_code": "string", "year": "int", "quarter": "int"}
    return spark.createDataFrame(filled, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in schemas.INCOME_COLUMNS))


def cashflows(spark, rows=()):
    return spark.createDataFrame(list(rows), "stock_code string, year int, quarter int, operating_cashflow decimal(20,2)")


def test_trailing_results(spark):
    rows = [("1101", 112, q, r, "1") for q, r in ((1, "10"), (2, "25"), (3, "45"), (4, "70"))] + [("1101", 113, 1, "20", "1")]
    rows += [("1102", 112, 1, "10", "1"), ("1102", 112, 2, "--", "1"), ("1102", 112, 3, "30", "1"), ("1102", 112, 4, "50", "1")]
    rows += [("1102", 113, q, r, "1") for q, r in ((1, "11"), (2, "22"), (2, "23"), (3, "33"))]
    found = H.trailing_year_results(income(spark, rows), cashflows(spark, [("1103", 113, 1, Decimal(7))])).collect()
    single = {(r.stock_code, r.year, r.quarter): r.quarter_revenue and int(r.quarter_revenue) for r in found}
    trailing = {(r.stock_code, r.year, r.quarter): r.trailing_revenue and int(r.trailing_revenue) for r in found}
    assert [single["1101", 112, q] for q in (1, 2, 3, 4)] + [single["1101", 113, 1]] == [10, 15, 20, 25, 20]
    assert trailing["1101", 112, 4] == 70 and trailing["1101", 113, 1] == 80 and trailing["1101", 112, 1] is None
    # An unknown second quarter leaves only the results unknown that need it.
    assert [single["1102", 112, q] for q in (1, 2, 3, 4)] == [10, None, None, 20]
    assert [trailing["1102", 113, q] for q in (1, 2, 3)] == [51, None, 53]
    assert [single["1102", 113, q] for q in (1, 2, 3)] == [11, None, None]
    assert [r.quarter_operating_cashflow for r in found if r.stock_code == "1103"] == [Decimal(7)]


def test_valuation_sees_no_statement_before_it_is_due(spark):
    # The first quarter of ROC year 113 is due on 15 May 2024.
    closes = quotes(spark, [("1101", D(2024, 5, 15), 100.0), ("1101", D(2024, 5, 16), 100.0), ("9999", D(2024, 5, 16), 1.0)])
    balance = spark.createDataFrame([("1101", 112, 4, Decimal(10)), ("1101", 113, 1, Decimal(20))], "stock_code string, year int, quarter int, reference_net_value decimal(10,2)")
    earned = income(spark, [("1101", 112, 1, "1", "1"), ("1101", 112, 4, "1", "4"), ("1101", 113, 1, "1", "2")])
    paid = spark.createDataFrame([("1101", D(2023, 5, 17), 3.0, 1.0), ("1101", D(2024, 5, 16), 2.0, 1.0), ("1101", D(2023, 5, 16), 9.0, 1.0)], YIELDS)
    got = {r.record_date.day: (r.price_to_book, r.price_to_earnings, r.dividend_yield) for r in H.valuation_history(closes, balance, earned, cashflows(spark), paid).collect()}
    assert got == {15: (10.0, 25.0, 3.0), 16: (5.0, 20.0, 2.0)}
    assert H.valuation_history(closes.limit(0), balance, earned, cashflows(spark), paid).count() == 0


def test_ties_share_a_yield_group(spark):
    codes = ["a", "b", "c", "d"]
    closes = quotes(spark, [(c, D(y, 12, 30), 10.0 * (1 + i) ** (y - 2020)) for i, c in enumerate(codes) for y in (2020, 2021, 2022)])
    paid = spark.createDataFrame([(c, D(2020 + n, 1, 5), 0.0, y) for n in (0, 1) for c, y in zip(codes, (5.5, 5.5, 5.25, 1.0), strict=True)], YIELDS)
    got = sorted((r.year, r.yield_group, r.stocks, round(r.mean_return, 6), round(r.growth, 6)) for r in H.dividend_yield_backtest(closes, paid).collect())
    assert got == [(2021, 1, 2, 0.5, 1.5), (2021, 3, 1, 2.0, 3.0), (2021, 4, 1, 3.0, 4.0), (2022, 1, 2, 0.5, 2.25), (2022, 3, 1, 2.0, 9.0), (2022, 4, 1, 3.0, 16.0)]
