import datetime as dt
import random

from tickerbook.plans import dividends as D
from tickerbook.sources.tables import read_table

HISTORY = (
    "stock_code string, payout_year string, dividend_period string, rights_dividend_value string, "
    "dropa string, yield_percent string, pre_ex_dividend_close_price string, ex_dividend_date string, "
    "dropb string, fill_end_date string, fill_marker string, fill_days string"
)
QUOTES = "record_date date, stock_code string, highest_price double, closing_price double"


def history_row(code, dividend, price, date, dropa="元", dropb="-"):
    return (code, "2024", "2023", dividend, dropa, "1%", price, date, dropb, "-", "-", "-")


def test_dividend_yield_rules(spark):
    # Made-up history rows covering each rule.
    rows = [
        history_row("1101", "1", "30", " 2024/07/01 "),
        history_row("1102", "1", "0", "2024/07/02"),
        history_row("1103", "-", "30", "2024/07/03"),
        history_row("1104", "0.00000000", "30", "2024/07/03"),
        history_row("1105", "1", "-", "2024/07/03"),
        history_row("1106", "1", "30", "2024/02/30"),
        history_row("1107", "1", "30", "2024/07/03", dropa=None),
        history_row("1101", "1", "30", " 2024/07/01 "),
    ]
    out = D.dividend_yield(spark.createDataFrame(rows, HISTORY)).orderBy("stock_code").collect()
    assert [(r.stock_code, r.ex_dividend_date, r.dividend_yield) for r in out] == [
        ("1101", dt.date(2024, 7, 1), 3.333),
        ("1101", dt.date(2024, 7, 1), 3.333),
        ("1102", dt.date(2024, 7, 2), None),
    ]


def test_yearly_mean_needs_every_year(spark):
    rows = [history_row("A", "1", "50", f"{y}/07/01") for y in range(2020, 2024)]
    rows += [history_row("A", "1", "50", "2024/07/01"), history_row("A", "2", "50", "2024/09/01")]
    rows += [history_row("B", "1", "50", f"{y}/07/01") for y in (2020, 2021, 2023, 2024)]
    yields = D.dividend_yield(spark.createDataFrame(rows, HISTORY))
    out = D.yearly_dividend_yield(yields).collect()
    assert {r.stock_code for r in out} == {"A"} and len(out) == 5
    assert [r.avg_dividend_yield for r in out if r.format_year == dt.date(2024, 1, 1)] == [3.0]
    cover = D.full_coverage_stocks(yields).collect()
    assert [(r.stock_code, r.years_paid, r.events) for r in cover] == [("A", 5, 6)]


def _fixture_quotes():
    july = {1: "01", 2: "02", 3: "03", 4: "04", 5: "05", 8: "08", 9: "09"}
    highs = {
        "1101": [100, 98, 99, 101, 97, 103, 110],
        "1102": [48, "", None, 50, 49, 49, 60],
        "1103": [10.04, "", "", "", "", "", ""],
    }
    rows = []
    for code, values in highs.items():
        for day, value in zip(july, values):
            if value != "":
                rows.append((dt.date(2024, 7, day), code, None if value is None else float(value), None))
    return rows


def test_fill_hand_worked_events(spark):
    quotes = spark.createDataFrame(_fixture_quotes(), QUOTES)
    events = spark.createDataFrame(
        [
            ("1101", dt.date(2024, 7, 1), 100.0),
            ("1101", dt.date(2024, 7, 2), 103.0),
            ("1101", dt.date(2024, 7, 6), 102.0),
            ("1102", dt.date(2024, 7, 1), 50.0),
            ("1102", dt.date(2024, 7, 5), 55.0),
            ("1103", dt.date(2024, 7, 1), 10.05),
            ("9999", dt.date(2024, 7, 1), 10.0),
        ],
        "stock_code string, ex_dividend_date date, pre_ex_dividend_close_price double",
    )
    got = {(r.stock_code, r.ex_dividend_date.day): (r.fill_result, r.trading_days) for r in D.dividend_fill(events, quotes).collect()}
    assert got == {
        ("1101", 1): (True, 1),
        ("1101", 2): (False, None),
        ("1101", 6): (True, 2),
        ("1102", 1): (True, 4),
        ("1102", 5): (False, None),
        ("1103", 1): (False, None),
        ("9999", 1): (None, None),
    }


def brute_force_fill(events, quotes, epsilon=0.01):
    """The recovery rules stated directly, one event at a time."""
    calendar = sorted({q[0] for q in quotes})
    last = calendar[-1]
    highs = {}
    for date, code, high, _ in quotes:
        key = (code, date)
        known = highs.get(key)
        highs[key] = high if known is None else (known if high is None else max(known, high))
    quoted = {q[1] for q in quotes}
    ex_dates = {}
    for code, ex, _ in events:
        ex_dates.setdefault(code, set()).add(ex)
    out = []
    for code, ex, price in events:
        if code not in quoted:
            out.append((code, ex, None, None))
            continue
        later = sorted(d for d in ex_dates[code] if d > ex)
        end = later[0] if later else last

        def hit(date):
            h = highs.get((code, date))
            return h is not None and price is not None and h >= price - epsilon

        if hit(ex):
            out.append((code, ex, True, 1))
            continue
        result = (code, ex, False, None)
        for date in calendar:
            if ex < date < end and hit(date):
                result = (code, ex, True, 1 + sum(1 for d in calendar if ex < d <= date))
                break
        out.append(result)
    return sorted(out, key=repr)


def test_fill_matches_brute_force_on_random_data(spark):
    rng = random.Random(7)
    start = dt.date(2023, 1, 1)
    market = sorted(rng.sample(range(200), 120))
    quotes = []
    for code in ["A", "B", "C", "D"]:
        for offset in market:
            if rng.random() < 0.8:
                high = None if rng.random() < 0.05 else round(rng.uniform(90, 110), 2)
                quotes.append((start + dt.timedelta(days=offset), code, high, None))
                if rng.random() < 0.05:  # a repeated load with another high
                    quotes.append((start + dt.timedelta(days=offset), code, round(rng.uniform(90, 110), 2), None))
    events = []
    for _ in range(60):
        code = rng.choice(["A", "B", "C", "D", "E"])
        events.append((code, start + dt.timedelta(days=rng.randrange(-5, 210)), rng.choice([None, round(rng.uniform(95, 112), 2)])))
    events += events[:5]
    got = D.dividend_fill(
        spark.createDataFrame(events, "stock_code string, ex_dividend_date date, pre_ex_dividend_close_price double"),
        spark.createDataFrame(quotes, QUOTES),
    ).collect()
    assert sorted([tuple(r) for r in got], key=repr) == brute_force_fill(events, quotes)


def test_fill_matches_brute_force_on_stored_tables(spark, mid_dir):
    yields = D.dividend_yield(read_table(spark, mid_dir, "dividend_events"))
    quotes_df = read_table(spark, mid_dir, "quotes_daily").select("record_date", "stock_code", "highest_price", "closing_price")
    events = [tuple(r) for r in yields.select("stock_code", "ex_dividend_date", "pre_ex_dividend_close_price").collect()]
    quotes = [tuple(r) for r in quotes_df.collect()]
    got = D.dividend_fill(yields, quotes_df).collect()
    assert sorted([tuple(r) for r in got], key=repr) == brute_force_fill(events, quotes)


def test_calendar_next_date_and_top_ranks(spark):
    quotes = spark.createDataFrame(_fixture_quotes(), QUOTES)
    cal = D.trading_calendar(quotes).orderBy("record_date").collect()
    assert [r.day_no for r in cal] == list(range(1, 8))
    assert D.last_market_date(quotes).first()[0] == dt.date(2024, 7, 9)
    yields = spark.createDataFrame(
        [("S%d" % i, dt.date(2024, 7, 1), 10.0, 1.0, float(v)) for i, v in enumerate([5, 5, 4, 3, 3, 3, 2, 2, 2, 2, 1, 1])],
        "stock_code string, ex_dividend_date date, pre_ex_dividend_close_price double, rights_dividend_value double, dividend_yield double",
    )
    top = D.top_yield_stocks(yields).collect()
    assert sorted(r.rank for r in top) == [1, 1, 3, 4, 4, 4, 7, 7, 7, 7]
