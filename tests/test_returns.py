"""Returns, health signs and balance-sheet versions on small made-up tables."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from tickerbook import schemas
from tickerbook.plans import history as H
from tickerbook.plans import returns as R
from tickerbook.plans import statements as S
from tickerbook.sources.tables import read_payloads

D = dt.date
QUOTES = "stock_code string, record_date date, closing_price double"
YIELDS = "stock_code string, ex_dividend_date date, rights_dividend_value double, dividend_yield double"


def days(n, first=D(2024, 1, 1)):
    return [first + dt.timedelta(days=i) for i in range(n)]


def test_index_bridges_days_without_trades(spark):
    closes = [("1101", d, c) for d, c in zip(days(4), (50.0, None, 55.0, 44.0), strict=True)] + [("9999", d, 1.0) for d in days(4)]
    members = spark.createDataFrame([("1101", "01"), ("1101", "01"), ("1102", "02")], "stock_code string, industry_code string")
    found = R.industry_return_index(spark.createDataFrame(closes * 2, QUOTES), spark.createDataFrame([], YIELDS), members).collect()
    assert [(r.industry_code, r.record_date.day, r.companies, round(r.index_level, 9)) for r in sorted(found)] == [("01", 3, 1, 110.0), ("01", 4, 1, 88.0)]


def test_event_study_counts_from_the_next_market_day(spark):
    # The ex-date is a Saturday without quotes; the stock gains 10 % on the market day after it.
    dates = [D(2024, 3, 7), D(2024, 3, 8), D(2024, 3, 11), D(2024, 3, 12)]
    closes = [("1101", d, c) for d, c in zip(dates, (100.0, 100.0, 110.0, 110.0), strict=True)]
    closes += [("1102", d, 10.0) for d in dates] + [("00501", d, 10.0 + i) for i, d in enumerate(dates)]
    events = spark.createDataFrame([("1101", D(2024, 3, 9), 0.0, 1.0), ("1101", D(2024, 3, 9), 0.0, 2.0), ("1101", D(2024, 3, 13), 0.0, 1.0)], YIELDS)
    found = {r.day: r for r in R.dividend_event_study(spark.createDataFrame(closes, QUOTES), events).collect()}
    assert sorted(found) == list(range(-10, 21))
    assert {d: (r.events, r.mean_abnormal_return) for d, r in found.items() if r.events} == {-1: (1, 0.0), 0: (1, 0.05), 1: (1, 0.0)}
    assert found[-10].cumulative_abnormal_return == 0 and found[20].cumulative_abnormal_return == 0.05
    assert all(r.t_value is None for r in found.values())


@pytest.mark.parametrize("block", [3, 256])
def test_comoving_stocks_match_all_pairs(spark, block):
    rng = random.Random(5)
    dates = days(80)
    moves = {f"{1000 + i}": [rng.choice((0.99, 1.0, 1.01, 1.02)) for _ in dates] for i in range(16)}
    moves["1001"] = moves["1000"]  # moves exactly alike
    moves["1002"] = [1.0] * 80  # never moves
    closes = []
    for code, steps in moves.items():
        price = 100.0
        for i, (d, step) in enumerate(zip(dates, steps, strict=True)):
            price *= step
            if not (code == "1003" and i < 30) and not (code == "1004" and i % 9 == 0):
                closes.append((code, d, price))
    quotes = spark.createDataFrame(closes, QUOTES)
    none = spark.createDataFrame([], YIELDS)
    returns = {}
    for r in R.daily_returns(quotes, none).collect():
        returns.setdefault(r.stock_code, {})[r.record_date] = r["return"]
    want = set()
    for a, x in returns.items():
        peers = []
        for b, y in returns.items():
            both = sorted(x.keys() & y.keys())
            p, q = [x[d] for d in both], [y[d] for d in both]
            if a != b and len(both) >= 60 and len({*p}) > 1 and len({*q}) > 1:
                peers.append((round(np.corrcoef(p, q)[0, 1], 6), b, len(both)))
        for c, b, n in peers:
            rank = 1 + sum(other > c for other, *_ in peers)
            if rank <= 4:
                want.add((a, b, rank, round(float(c), 5), n))
    found = R.comoving_stocks(quotes, none, peers=4, block=block).collect()
    assert {(r.stock_code, r.peer_code, r.peer_rank, round(r.correlation, 5), r.days) for r in found} == want
    assert ("1000", "1001", 1, 1.0, 79) in want and not {"1002", "1003"} & {r.stock_code for r in found}
    assert R.comoving_stocks(quotes.limit(0), none).count() == 0


def test_health_signs_are_unknown_without_their_numbers(spark):
    sheet = "stock_code string, year int, quarter int, total_assets decimal(20,2), current_assets decimal(20,2), current_liabilities decimal(20,2), non_current_liabilities decimal(20,2), parent_equity decimal(20,2), reference_net_value decimal(10,2)"
    rows = [("1101", 111, 4, 100, 50, 25, 40, 1000, 10), ("1101", 112, 4, 100, 60, 25, 30, 1010, 10), ("1102", 112, 4, 0, 1, 0, 1, 1, 0)]
    balance = spark.createDataFrame([(*r[:3], *map(Decimal, r[3:])) for r in rows], sheet)
    earned = [("1101", 111, "100", "60", "10"), ("1101", 112, "90", "45", "12")]
    filled = [{"stock_code": s, "year": y, "quarter": 4, "operating_revenue": r, "operating_cost": c, "operating_profit": "1", "net_profit": p, "basic_eps": "1"} for s, y, r, c, p in earned]
    kinds = {"year": "int", "quarter": "int"}
    income = spark.createDataFrame(filled, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in schemas.INCOME_COLUMNS))
    cash = spark.createDataFrame([("1101", 112, 4, Decimal(11)), ("1102", 112, 4, Decimal(-1))], "stock_code string, year int, quarter int, operating_cashflow decimal(20,2)")
    found = {(r.stock_code, r.year): tuple(r)[3:] for r in H.financial_health_score(balance, income, cash).collect()}
    assert found["1101", 112] == (True, True, False, True, True, True, True, False, True, 7, 9)
    assert found["1101", 111] == (True, None, None, None, None, None, None, None, None, 1, 1)
    assert found["1102", 112] == (None, False, None, None, None, None, None, None, None, 0, 1)


def test_versions_give_back_the_balance_sheet_of_any_time(spark, mid_dir):
    payloads = read_payloads(spark, mid_dir).where("source = 'balance_sheet_page'").cache()
    versions = S.balance_sheet_versions(payloads)
    rows = versions.collect()
    assert max(r.version_no for r in rows) > 1
    columns = [c for c in schemas.BALANCE_COLUMNS if c != "created_at"]
    fetched = sorted({r.fetched_at for r in payloads.select("fetched_at").collect()})
    for at in (fetched[len(fetched) // 3], fetched[len(fetched) // 2], fetched[-1]):
        then = {tuple(r[c] for c in columns) for r in rows if r.valid_from <= at and (r.valid_to is None or r.valid_to > at)}
        assert then == {tuple(r) for r in S.balance_sheet_rebuild(payloads.where(payloads.fetched_at <= at)).select(*columns).collect()}
    # The versions of the earlier pages stay as they were when later pages land.
    early = S.balance_sheet_versions(payloads.where(payloads.fetched_at <= fetched[len(fetched) // 2])).drop("valid_to").collect()
    assert {tuple(r) for r in early} <= {tuple(r) for r in versions.drop("valid_to").collect()}


def test_forecast_beats_the_share_of_cuts_and_ignores_the_future(spark):
    rng = random.Random(9)
    usual = {f"{1000 + i}": rng.randrange(2, 9) for i in range(70)}
    paid = [(s, D(y, 7, 1), usual[s] + rng.choice((-1.0, -0.5, 0.0, 0.5, 1.0)), 1.0) for y in range(2010, 2022) for s in usual]
    none = income(spark), spark.createDataFrame([], "stock_code string, year int, quarter int, operating_cashflow decimal(20,2)")

    def forecast(last):
        return H.dividend_cut_forecast(*none, spark.createDataFrame([p for p in paid if p[1].year <= last], YIELDS)).collect()

    found = forecast(2021)
    assert {r.year for r in found if r.was_cut is None} == {2020} and {r.year for r in found if r.cut_probability is None} == {2010}
    error, plain, judged = 0.0, 0.0, 0
    for r in found:
        past = [o.was_cut for o in found if o.year < r.year]
        share = sum(past) / len(past) if past else None
        if len(past) < 200:
            assert r.cut_probability == pytest.approx(share)
        elif r.was_cut is not None:
            judged += 1
            error += (r.was_cut - r.cut_probability) ** 2
            plain += (r.was_cut - share) ** 2
    assert judged >= 200 and error < 0.9 * plain
    known = {(r.stock_code, r.year): r.cut_probability for r in found}
    assert all(known[r.stock_code, r.year] == r.cut_probability for r in forecast(2017))


def income(spark):
    kinds = {"year": "int", "quarter": "int"}
    return spark.createDataFrame([], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in schemas.INCOME_COLUMNS))
