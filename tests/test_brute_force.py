"""Queries checked against plain-Python statements of their rules, on sf0.01 and on the odd tables."""

import collections
import math
import os

import pytest

from tickerbook import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def mid_dir(request, data_root):
    """Each check runs on the sf0.01 tables and on the copy with nulls and repeats."""
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def quotes(spark, mid_dir):
    return [r.asDict() for r in jobs._t(spark, mid_dir, "quotes_daily").collect()]


def test_distinct_traded_within_five_percent(spark, mid_dir, quotes):
    exact = collections.defaultdict(set)
    dates = set()
    for q in quotes:
        dates.add(q["record_date"])
        if q["transaction_volume"] is not None and q["transaction_volume"] > 0:
            exact[q["record_date"]].add(q["stock_code"])
    got = {r.record_date: r.traded_securities for r in jobs.distinct_traded_approx(spark, mid_dir).collect()}
    assert set(got) == dates
    for d in dates:
        n = len(exact[d])
        assert abs(got[d] - n) <= 0.05 * n, d


def test_top_traded_within_one_percent(spark, mid_dir, quotes):
    per_day = {}
    for q in quotes:
        key = (q["record_date"], q["stock_code"])
        a = q["transaction_amount"]
        if key not in per_day or (a is not None and (per_day[key] is None or a > per_day[key])):
            per_day[key] = a
    totals = collections.defaultdict(float)
    for (_, code), a in per_day.items():
        totals[code] += a or 0.0
    got = {r.stock_code: r.estimated_amount for r in jobs.top_traded_securities_approx(spark, mid_dir).collect()}
    assert len(got) == min(20, len(totals))
    twentieth = sorted(totals.values(), reverse=True)[min(20, len(totals)) - 1]
    for code, est in got.items():
        assert abs(est - totals[code]) <= 0.01 * abs(totals[code])
    assert {c for c, t in totals.items() if t > 1.01 * twentieth} <= set(got)


def _rank_ok(values, value, q):
    values = sorted(values)
    n = len(values)
    target = q * n
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_yield_quartiles_rank_error(spark, mid_dir):
    yields = jobs.dividend_yield(spark, mid_dir).collect()
    by_year = collections.defaultdict(list)
    for y in yields:
        if y.dividend_yield is not None:
            by_year[y.ex_dividend_date.year].append(y.dividend_yield)
    got = jobs.dividend_yield_quantiles(spark, mid_dir).collect()
    assert {r.year for r in got} == set(by_year)
    for r in got:
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(by_year[r.year], v, q)


def test_debt_rank_and_panel(spark, mid_dir):
    industry = {r.stock_code: (r.industry_code, r.industry_name) for r in jobs.company_industry_join(spark, mid_dir).collect()}
    debt = jobs.debt_ratio_history(spark, mid_dir, last=None).collect()
    ranked = {(r.stock_code, r.year, r.quarter): r for r in jobs.debt_ratio_industry_rank(spark, mid_dir).collect()}
    groups = collections.defaultdict(list)
    for d in debt:
        if d.stock_code in industry:
            groups[(industry[d.stock_code][0], d.year, d.quarter)].append(d)
    expected = {}
    for (code, y, q), rows in groups.items():
        for d in rows:
            expected[(d.stock_code, y, q)] = 1 + sum(1 for o in rows if o.debt_to_assets_ratio < d.debt_to_assets_ratio)
    assert {k: r.rank_in_industry for k, r in ranked.items()} == expected
    panel = {(r.stock_code, r.year, r.quarter): r for r in jobs.company_ratio_panel(spark, mid_dir).collect()}
    for d in debt:
        row = panel[(d.stock_code, d.year, d.quarter)]
        assert math.isclose(row.debt_to_assets_ratio, float(d.debt_to_assets_ratio))
        assert row.industry_code == industry.get(d.stock_code, (None, None))[0]


def test_missing_filers_and_reconcile(spark, mid_dir):
    companies = {r.stock_code: r.company_abbreviation for r in jobs.company_info_load(spark, mid_dir).collect()}
    filed = {r.stock_code for r in jobs._t(spark, mid_dir, "balance_sheets").where("year = 113 AND quarter = 3").collect()}
    got = {r.stock_code for r in jobs.missing_filers(spark, mid_dir).collect()}
    assert got == {c for c in companies if c is not None and c not in filed}
    report = set()
    for r in jobs.exdividend_report_load(spark, mid_dir).collect():
        y, rest = r.ex_dividend_date.split("年")
        m, d = rest.rstrip("日").split("月")
        import datetime as dt

        report.add((r.stock_code, dt.date(int(y) + 1911, int(m), int(d))))
    payloads = jobs.read_payloads(spark, mid_dir).where("source = 'exdividend_report'").collect()
    lo, hi = min(p.req_date for p in payloads), max(p.req_date for p in payloads)
    history = {(y.stock_code, y.ex_dividend_date) for y in jobs.dividend_yield(spark, mid_dir).collect() if lo <= y.ex_dividend_date <= hi}
    got = {(r.stock_code, r.ex_dividend_date, r.in_report, r.in_history) for r in jobs.exdividend_reconcile(spark, mid_dir).collect()}
    want = {(c, d, True, False) for c, d in report - history} | {(c, d, False, True) for c, d in history - report}
    assert got == want


def test_company_info_changes_from_raw_json(spark, mid_dir):
    import json

    pages = jobs.read_payloads(spark, mid_dir).where("source = 'company_json'").collect()
    dates = sorted({p.req_date for p in pages})
    if len(dates) < 2:
        pytest.skip("needs two snapshots")
    new_d, old_d = dates[-1], dates[-2]

    def snapshot(day):
        out = {}
        for p in sorted((p for p in pages if p.req_date == day), key=lambda p: (p.fetched_at, p.payload_id)):
            try:
                records = json.loads(p.body)
            except ValueError:
                continue
            for rec in records if isinstance(records, list) else []:
                out[rec.get("公司代號")] = {k: (None if v is None else str(v)) for k, v in rec.items()}
        return out

    old, new = snapshot(old_d), snapshot(new_d)
    want = set()
    for code in set(old) | set(new):
        if code not in old:
            want.add((code, "*added*", None, None))
        elif code not in new:
            want.add((code, "*removed*", None, None))
        else:
            for key in set(old[code]) | set(new[code]):
                if key != "出表日期" and old[code].get(key) != new[code].get(key):
                    want.add((code, key, old[code].get(key), new[code].get(key)))
    got = {tuple(r) for r in jobs.company_info_changes(spark, mid_dir).collect()}
    assert got == want


def test_restatements_from_raw_pages(spark, mid_dir):
    from tickerbook.functions.html import read_tables

    pages = jobs.read_payloads(spark, mid_dir).where(
        "source IN ('balance_sheet_page', 'cashflow_page', 'income_page')"
    ).collect()
    listed = collections.defaultdict(list)
    for p in sorted(pages, key=lambda p: (p.fetched_at, p.payload_id)):
        tables = read_tables(p.body)
        if len(tables) < 4 or not tables[3]["rows"]:
            continue
        header = [h.strip() for h in tables[3]["rows"][0]]
        if "公司 代號" not in header:
            continue
        rows = {}
        for row in tables[3]["rows"][1:]:
            cells = [c.strip() for c in row]
            i = header.index("公司 代號")
            if i < len(cells):
                rows[cells[i]] = cells
        for code, cells in rows.items():
            values = {}
            for j, h in enumerate(header):
                if h not in values:
                    values[h] = cells[j].replace(",", "").strip() if j < len(cells) else None
            listed[(p.source, p.req_year, p.req_quarter, code)].append((p.payload_id, values))
    want = set()
    for (source, y, q, code), seq in listed.items():
        for (prev_id, prev), (cur_id, cur) in zip(seq, seq[1:]):
            for h, v in cur.items():
                if h in prev and prev[h] != v:
                    want.add((source, y, q, code, h, prev_id, cur_id, prev[h], v))
    got = {tuple(r) for r in jobs.statement_restatements(spark, mid_dir).collect()}
    assert got == want and want


def _num_or_zero(text):
    import decimal

    t = (text or "").replace(",", "").strip()
    try:
        value = decimal.Decimal(t)
    except decimal.InvalidOperation:
        return decimal.Decimal(0)
    return value if value.is_finite() else decimal.Decimal(0)


def test_balance_rebuild_from_raw_pages(spark, mid_dir):
    import decimal

    from tickerbook.functions.html import read_tables
    from tickerbook.plans.statements import BALANCE_HEADERS

    pages = jobs.read_payloads(spark, mid_dir).where("source = 'balance_sheet_page'").collect()
    best, first_seen = {}, {}
    for p in pages:
        tables = read_tables(p.body)
        if len(tables) < 4 or not tables[3]["rows"]:
            continue
        header = [h.strip() for h in tables[3]["rows"][0]]
        for row_no, row in enumerate(tables[3]["rows"][1:], start=1):
            cells = [c.strip() for c in row]

            def cell(h):
                return cells[header.index(h)] if h in header and header.index(h) < len(cells) else None

            code = cell("公司 代號") if "公司 代號" in header else "N/A"
            key = (code, p.req_year, p.req_quarter)
            values = []
            for name, headers in BALANCE_HEADERS:
                present = next((h for h in headers if h in header), None)
                v = _num_or_zero(cell(present) if present else None)
                values.append(v.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP))
            order = (p.fetched_at, p.payload_id, row_no)
            if key not in best or order > best[key][0]:
                best[key] = (order, values)
            first_seen[key] = min(first_seen.get(key, p.fetched_at), p.fetched_at)
    got = {(r.stock_code, r.year, r.quarter): r for r in jobs.balance_sheet_rebuild(spark, mid_dir).collect()}
    assert set(got) == set(best)
    for key, (_, values) in best.items():
        r = got[key]
        assert [r[name] for name, _ in BALANCE_HEADERS] == values
        assert r.created_at == first_seen[key]


def test_income_stack_from_raw_pages(spark, mid_dir):
    from tickerbook.functions.html import read_tables

    pages = jobs.read_payloads(spark, mid_dir).where("source = 'income_page'").collect()
    latest = {}
    for p in pages:
        key = (p.req_year, p.req_quarter)
        if key not in latest or (p.fetched_at, p.payload_id) > (latest[key].fetched_at, latest[key].payload_id):
            latest[key] = p
    want = []
    for (y, q), p in latest.items():
        tables = read_tables(p.body)
        if len(tables) < 4:
            continue
        rows = [[c.strip() for c in r] for r in tables[3]["rows"]]
        if max(len(r) for r in rows) != 30:
            continue
        for r in rows[1:]:
            cells = [(c.replace(",", "") or None) for c in r] + [None] * (30 - len(r))
            want.append((cells[0], y, q, cells[1], *cells[2:30]))
    got = [tuple(r) for r in jobs.income_statement_load(spark, mid_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_quote_load_from_raw_reports(spark, mid_dir, quotes):
    import re

    stored = {(q["record_date"], q["stock_code"]) for q in quotes}
    reports = jobs.read_payloads(spark, mid_dir).where("source = 'quote_report'").collect()
    numeric = {2, 3, 4, 5, 6, 7, 8, 10, 11, 12, 13, 14}
    plain = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    best = {}
    for p in reports:
        lines = [l.replace(" ", "") for l in re.split(r"\r?\n", p.body)]
        kept = [(i + 1, l) for i, l in enumerate(lines) if len(l.split('",')) == 17 and not l.startswith("=")][1:]
        parsed, bad = [], False
        for line_no, line in kept:
            fields = [x[1:] if x.startswith('"') else x for x in line.split('",')][:16]
            for i in numeric:
                t = fields[i].replace(",", "")
                if t not in ("", "--") and not plain.fullmatch(t):
                    bad = True
            parsed.append((line_no, fields))
        if bad:
            continue
        for line_no, fields in parsed:
            key = (p.req_date, fields[0])
            order = (p.fetched_at, p.payload_id, line_no)
            if key not in best or order > best[key][0]:
                best[key] = (order, fields)
    want = {k: v[1] for k, v in best.items() if k not in stored}
    got = {(r.record_date, r.stock_code): r for r in jobs.daily_quotes_load(spark, mid_dir).collect()}
    assert set(got) == set(want)
    for key, fields in want.items():
        high = fields[6].replace(",", "")
        assert got[key].highest_price == (None if high in ("", "--") else float(high))
        assert got[key].stock_name == fields[1]


def test_statement_load_status_counts(spark, mid_dir):
    from tickerbook.functions.html import read_tables

    pages = jobs.read_payloads(spark, mid_dir).where(
        "source IN ('balance_sheet_page', 'cashflow_page', 'income_page')"
    ).collect()
    count, rows = collections.Counter(), collections.defaultdict(int)
    for p in pages:
        key = (p.source, p.req_year, p.req_quarter)
        count[key] += 1
        tables = read_tables(p.body)
        n = len(tables[3]["rows"]) - 1 if len(tables) > 3 and tables[3]["rows"] else 0
        rows[key] = max(rows[key], n)
    got = {(r.source, r.year, r.quarter): r for r in jobs.statement_load_status(spark, mid_dir).collect()}
    assert len(got) == 3 * 43
    for key, r in got.items():
        assert (r.pages, r.data_rows, r.status) == (count[key], rows[key], "success" if rows[key] > 0 else "failed")
    backfill = {(r.year, r.quarter): r.status for r in jobs.balance_sheet_backfill_status(spark, mid_dir).collect()}
    assert all(backfill[(y, q)] == got[("balance_sheet_page", y, q)].status for (y, q) in backfill)


def test_margin_and_fill_day_quantiles_rank_error(spark, mid_dir):
    ratios = jobs.income_ratio(spark, mid_dir).collect()
    industry = {}
    for r in jobs.company_industry_join(spark, mid_dir).collect():
        industry.setdefault(r.stock_code, []).append(r.industry_code)
    groups = collections.defaultdict(list)
    for r in ratios:
        for code in industry.get(r.stock_code, []):
            groups[(code, r.year, r.quarter)].append(r.net_profit_margin)
    got = jobs.margin_quantiles_by_industry(spark, mid_dir).collect()
    assert {(r.industry_code, r.year, r.quarter) for r in got} == set(groups)
    for r in got:
        values = groups[(r.industry_code, r.year, r.quarter)]
        assert r.companies == len(values) and _rank_ok(values, r.median_net_profit_margin, 0.5)
    fill = [f for f in jobs.dividend_fill(spark, mid_dir).collect() if f.fill_result]
    days = collections.defaultdict(list)
    for f in fill:
        days[f.ex_dividend_date.year].append(f.trading_days)
    for r in jobs.fill_days_quantiles(spark, mid_dir).collect():
        assert r.filled == len(days[r.year])
        assert _rank_ok(days[r.year], r.p50_days, 0.5) and _rank_ok(days[r.year], r.p90_days, 0.9)


def test_daily_high_matrix_and_raw_stacks(spark, mid_dir, quotes):
    highs = {}
    for q in quotes:
        key = (q["record_date"], q["stock_code"])
        h = q["highest_price"]
        highs[key] = h if highs.get(key) is None else (highs[key] if h is None else max(highs[key], h))
    matrix = jobs.daily_high_matrix(spark, mid_dir)
    rows = matrix.collect()
    assert len(rows) == len({d for d, _ in highs})
    for r in rows:
        for code in matrix.columns[1:]:
            assert r[code] == highs.get((r.record_date, code))
    from tickerbook.functions.html import read_tables

    pages = jobs.read_payloads(spark, mid_dir).where("source = 'balance_sheet_page'").collect()
    latest = {}
    for p in pages:
        k = (p.req_year, p.req_quarter)
        if k not in latest or (p.fetched_at, p.payload_id) > (latest[k].fetched_at, latest[k].payload_id):
            latest[k] = p
    want = 0
    for p in latest.values():
        tables = read_tables(p.body)
        if len(tables) > 3 and tables[3]["rows"]:
            want += len(tables[3]["rows"]) - 1
    raw = jobs.raw_balance_sheet_load(spark, mid_dir).collect()
    assert len(raw) == want
    assert all("公司 代號" in r.fields for r in raw)


def test_dividend_history_with_an_xml_parser(spark, mid_dir):
    import xml.etree.ElementTree as ET

    pages = jobs.read_payloads(spark, mid_dir).where("source = 'dividend_history_page'").collect()
    want = []
    for p in pages:
        try:
            root = ET.fromstring(p.body)
        except ET.ParseError:
            pytest.skip("page is not well-formed XML")
        for body in root.iter("div"):
            if "table-body" not in (body.get("class") or "").split():
                continue
            for li in body.iter("li"):
                if "List(n)" not in (li.get("class") or "").split():
                    continue
                divs = [("".join(d.itertext())).strip() for d in li.iter("div")]
                if len(divs) >= 13:
                    want.append((p.req_code, *[divs[i] for i in (1, 2, 4, 5, 6, 7, 8, 9, 10, 11, 12)]))
    got = [tuple(r) for r in jobs.dividend_history_export(spark, mid_dir).collect()]
    assert sorted(got) == sorted(want) and want
