"""Data checks against direct statements of their rules, on made-up rows."""

import datetime as dt
import random

from tickerbook.plans import dividends as D
from tickerbook.plans import quotes as QT
from tickerbook import schemas

QUOTE_DDL = ", ".join(
    f"{c} {'date' if c == 'record_date' else 'double' if c in schemas.QUOTE_NUMERIC else 'string'}"
    for c in schemas.QUOTE_COLUMNS
)


def quote(day, code, close, symbol, change):
    values = {c: None for c in schemas.QUOTE_COLUMNS}
    values.update(record_date=day, stock_code=code, closing_price=close, price_change_symbol=symbol, price_change=change)
    return tuple(values[c] for c in schemas.QUOTE_COLUMNS)


def test_price_change_check_matches_direct_rule(spark):
    rng = random.Random(3)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40) if i % 7 not in (5, 6)]
    rows = []
    for code in ["A", "B", "C"]:
        close = 50.0
        for d in days:
            if rng.random() < 0.15:
                continue
            new = round(close + rng.choice([-1, 0.5, 1, -0.5]), 2)
            delta = round(new - close, 2)
            symbol = "plus" if delta > 0 else "minus" if delta < 0 else " "
            stated = abs(delta) if rng.random() > 0.2 else abs(delta) + 1
            rows.append(quote(d, code, None if rng.random() < 0.05 else new, symbol, stated))
            close = new
    got = {(r.record_date, r.stock_code) for r in QT.price_change_check(spark.createDataFrame(rows, QUOTE_DDL)).collect()}
    market = sorted({r[0] for r in rows})
    by_key = {(r[0], r[1]): r for r in rows}
    want = set()
    for (d, code), r in by_key.items():
        i = market.index(d)
        if i == 0:
            continue
        prev = by_key.get((market[i - 1], code))
        close = r[schemas.QUOTE_COLUMNS.index("closing_price")]
        symbol = r[schemas.QUOTE_COLUMNS.index("price_change_symbol")]
        change = r[schemas.QUOTE_COLUMNS.index("price_change")]
        if prev is None or close is None or symbol not in ("plus", "minus"):
            continue
        prev_close = prev[schemas.QUOTE_COLUMNS.index("closing_price")]
        if prev_close is None:
            continue
        signed = change if symbol == "plus" else -change
        if abs((close - prev_close) - signed) > 0.005:
            want.add((d, code))
    assert got == want and want


def test_fill_history_check(spark):
    history = [
        ("1101", "2024", "2023", "1", "元", "1%", "100", "2024/07/01", "-", "-", "-", "1"),
        ("1101", "2024", "2023", "1", "元", "1%", "103", "2024/07/02", "-", "-", "-", "-"),
        ("1102", "2024", "2023", "1", "元", "1%", "50", "2024/07/01", "-", "-", "-", "3"),
        ("1102", "2024", "2023", "1", "元", "1%", "50", "2024/07/01", "-", "-", "-", "3"),
    ]
    ddl = ", ".join(f"{c} string" for c in schemas.DIVIDEND_HISTORY_COLUMNS)
    quotes = spark.createDataFrame(
        [
            (dt.date(2024, 7, 1), "1101", 100.0, None),
            (dt.date(2024, 7, 2), "1101", 98.0, None),
            (dt.date(2024, 7, 1), "1102", 48.0, None),
            (dt.date(2024, 7, 2), "1102", 49.0, None),
            (dt.date(2024, 7, 3), "1102", 50.0, None),
            (dt.date(2024, 7, 4), "1102", 51.0, None),
        ],
        "record_date date, stock_code string, highest_price double, closing_price double",
    )
    out = D.fill_history_check(spark.createDataFrame(history, ddl), quotes).collect()
    # 1101 on 07-01 recovers on day 1 as stated; 07-02 never recovers and says so;
    # 1102 recovers on 07-03, day 3, as stated: nothing differs.
    assert out == []
    history[2] = history[2][:-1] + ("5",)
    out = D.fill_history_check(spark.createDataFrame(history, ddl), quotes).collect()
    assert [(r.stock_code, r.stated_days, r.trading_days) for r in out] == [("1102", 5, 3)]
