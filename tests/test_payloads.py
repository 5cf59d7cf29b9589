"""Extraction of landed payloads, on pages rendered here from known rows.

All page contents below are made up for the tests.
"""

import datetime as dt
import json

from tickerbook import schemas
from tickerbook.plans import companies as CO
from tickerbook.plans import quotes as QT
from tickerbook.plans import statements as S
from tickerbook.sources import payloads as P

FILLER = "<table><tr><td>x</td></tr></table>" * 3


def payloads(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {"payload_id": i + 1, "source": None, "fetched_at": dt.datetime(2024, 11, 1, 8) + dt.timedelta(hours=i),
                "req_year": None, "req_quarter": None, "req_date": None, "req_code": None, "body": ""}
        base.update(r)
        full.append(tuple(base[c.split()[0]] for c in schemas.PAYLOAD_SCHEMA.split(", ")))
    return spark.createDataFrame(full, schemas.PAYLOAD_SCHEMA)


def table(rows, header_tag="th", attrs=""):
    head = "".join(f"<{header_tag}>{h}</{header_tag}>" for h in rows[0])
    body = "".join("<tr>" + "".join(f"<td> {c} </td>" for c in r) + "</tr>" for r in rows[1:])
    return f"<table {attrs}><tr>{head}</tr>{body}</table>"


BAL_HEAD = ["公司 代號", "公司名稱", "流動資產", "非流動資產", "資產總計", "流動負債", "非流動負債", "負債總額",
            "庫藏股票", "歸屬於母公司業主之權益合計", "共同控制下前手權益", "非控制權益", "權益總額", "每股參考淨值"]


def test_balance_sheet_pages_by_header_and_fetch_order(spark):
    old = table([BAL_HEAD, ["1101", "A", "1,000", "2,000", "3,000", "500", "--", "600", "0", "2,400", "0", "0", "2,400", "10.5"]])
    new = table([BAL_HEAD, ["1101", "A", "1,100", "", "3,100", "x", "--", "700", "0", "2,400", "0", "0", "2,400", "11.25"]])
    no_code = table([BAL_HEAD[1:], ["B", "1", "1", "1", "1", "1", "1", "1", "1", "1", "1", "1", "1"]])
    df = payloads(spark, [
        {"source": "balance_sheet_page", "req_year": 113, "req_quarter": 2, "body": FILLER + new},
        {"source": "balance_sheet_page", "req_year": 113, "req_quarter": 2, "body": FILLER + old,
         "fetched_at": dt.datetime(2024, 10, 1)},
        {"source": "balance_sheet_page", "req_year": 113, "req_quarter": 3, "body": FILLER},
        {"source": "balance_sheet_page", "req_year": 113, "req_quarter": 1, "body": FILLER + no_code},
    ])
    rows = {(r.stock_code, r.quarter): r for r in S.balance_sheet_batch(df).collect()}
    a = rows[("1101", 2)]
    assert (float(a.current_assets), float(a.non_current_assets), float(a.current_liabilities)) == (1100, 0, 0)
    assert float(a.total_liabilities) == 700 and float(a.reference_net_value) == 11.25
    assert ("N/A", 1) in rows
    status = {(r.year, r.quarter): r.status for r in S.quarter_status(spark, df, (113, 1), (113, 3)).collect()}
    assert status == {(113, 1): "success", (113, 2): "success", (113, 3): "failed"}
    rebuilt = {r.quarter: r.created_at for r in S.balance_sheet_rebuild(df).where("stock_code = '1101'").collect()}
    assert rebuilt == {2: dt.datetime(2024, 10, 1)}


def test_cashflow_header_check_and_rows(spark):
    head = [h for _, h in S.CASHFLOW_HEADERS]
    good = table([head, ["1101", "A", "-1,000", "2", "3", "4", "5", "6", "7"]])
    bad = table([head[:5] + head[6:], ["1101", "A", "1", "2", "3", "5", "6", "7"]])
    df = payloads(spark, [
        {"source": "cashflow_page", "req_year": 113, "req_quarter": 1, "body": FILLER + good},
        {"source": "cashflow_page", "req_year": 113, "req_quarter": 2, "body": FILLER + bad},
    ])
    missing = S.cashflow_header_check(df).collect()
    assert [(r.payload_id, r.missing_headers) for r in missing] == [(2, [head[5]])]
    rows = S.cashflow_batch(df).collect()
    assert [(r.quarter, float(r.operating_cashflow)) for r in rows] == [(1, -1000.0)]


def test_income_pages_named_by_position(spark):
    head = ["公司 代號", "公司名稱"] + [f"h{i}" for i in range(28)]
    row = ["1101", "A", "1,000"] + ["--"] * 26 + [""]
    wide = table([head + ["extra"], row + ["1"]])
    df = payloads(spark, [
        {"source": "income_page", "req_year": 113, "req_quarter": 1, "body": FILLER + table([head, row, row])},
        {"source": "income_page", "req_year": 113, "req_quarter": 2, "body": FILLER + wide},
    ])
    out = S.income_statement_load(df).collect()
    assert len(out) == 2 and out[0].operating_revenue == "1000" and out[0].operating_cost == "--"
    assert out[0].bio_assets_fair_value_changes is None and out[0].company_name == "A"
    assert [r.width for r in S.income_rejects(df).collect()] == [31]


REPORT_HEAD = '"證券代號","證券名稱","成交股數","成交筆數","成交金額","開盤價","最高價","最低價","收盤價","漲跌(+/-)","漲跌價差","最後揭示買價","最後揭示買量","最後揭示賣價","最後揭示賣量","本益比",'


def quote_line(code, volume="1,000", high="10.5", sign="+", prefix=""):
    fields = [code, "Name X", volume, "3", "10,500", "10.0", high, "9.9", "10.2", sign, "0.1", "10.1", "5", "10.2", "6", "0.00"]
    return prefix + ",".join(f'"{f}"' for f in fields) + ","


def test_quote_reports(spark):
    report = "\r\n".join([
        '"113年12月16日 價格指數"', '"指數","收盤指數"', REPORT_HEAD,
        quote_line("1101"), quote_line("100000R", prefix="="), quote_line("1102", high="--", sign="-"), "footnote",
    ])
    newer = "\n".join([REPORT_HEAD, quote_line("1101", volume="2,000")])
    junk = "\n".join([REPORT_HEAD, quote_line("1103", volume="abc")])
    day = dt.date(2024, 12, 16)
    df = payloads(spark, [
        {"source": "quote_report", "req_date": day, "body": report},
        {"source": "quote_report", "req_date": day, "body": newer},
        {"source": "quote_report", "req_date": day, "body": junk},
        {"source": "quote_report", "req_date": dt.date(2024, 12, 17), "body": "  "},
    ])
    lines = P.quote_report_lines(df).collect()
    assert [(r.payload_id, r.line_no) for r in lines] == [(1, 4), (1, 6), (2, 2), (3, 2)]
    stored = spark.createDataFrame([], ", ".join(f"{c} {'date' if c == 'record_date' else 'double' if c in schemas.QUOTE_NUMERIC else 'string'}" for c in schemas.QUOTE_COLUMNS))
    loaded = {r.stock_code: r for r in QT.daily_quotes_load(stored, df).collect()}
    assert set(loaded) == {"1101", "1102"}
    assert loaded["1101"].transaction_volume == 2000 and loaded["1102"].highest_price is None
    assert loaded["1102"].price_change_symbol == "minus" and loaded["1101"].additional_info is None
    status = {r.req_date: r.status for r in QT.quote_load_status(stored, df).collect()}
    assert status == {day: "loaded", dt.date(2024, 12, 17): "empty"}
    again = QT.daily_quotes_load(QT.daily_quotes_load(stored, df), df)
    assert again.count() == 0


def test_exdividend_industry_codes_history_and_companies(spark):
    ex_head = [f"c{i}" for i in range(15)]
    ex_row = ["113年07月19日", "1101", "A"] + [str(i) for i in range(12)]
    industry = ('<select name="industry_code"><option>all</option><option>01.Cement</option>'
                '<option> 05.Electric</option><option>17.Banks</option></select>')
    codes = table([["有價證券代號及名稱", "x"], ["股票"], ["1101　台泥", "x"], ["1102 亞泥", "x"], ["100000R　ETF", "x"]],
                  header_tag="td", attrs="class='h4'")
    item = ("<li class='List(n)'><div><div>2024</div><div>2023</div><div class='c'><div>1.5</div></div>"
            "<div>元</div><div>3%</div><div>50</div><div>2024/7/1</div><div>-</div><div>2024/08/01</div>"
            "<div>-</div><div><span>20</span></div></div></li>")
    history = f"<div class='table-body'><ul>{item}<li class='List(n)'><div>short</div></li></ul></div>"
    company = json.dumps([
        {"出表日期": "1131104", "公司代號": "1101", "公司名稱": "A", "公司簡稱": "a", "外國企業註冊地國": "　－ ",
         "產業別": "01", "營利事業統一編號": "1", "成立日期": "19690124", "上市日期": ""},
        {"出表日期": "1131104", "公司代號": "1409", "公司名稱": "B", "公司簡稱": "b", "外國企業註冊地國": "Japan",
         "產業別": "17", "營利事業統一編號": "2", "成立日期": "x", "上市日期": "19920331"},
    ], ensure_ascii=False)
    df = payloads(spark, [
        {"source": "exdividend_report", "req_date": dt.date(2024, 7, 19), "body": table([ex_head, ex_row, ex_row, ex_row[:5]])},
        {"source": "exdividend_report", "req_date": dt.date(2024, 7, 20), "body": "<html>none</html>"},
        {"source": "industry_page", "body": industry},
        {"source": "code_list_page", "body": codes},
        {"source": "dividend_history_page", "req_code": "1101", "body": history},
        {"source": "company_json", "req_date": dt.date(2024, 11, 4), "body": company},
    ])
    ex = QT.exdividend_report_load(df).collect()
    assert len(ex) == 2 and ex[0].ex_dividend_date == "113年07月19日" and ex[0].latest_report_earnings == "11"
    assert [r.payload_id for r in QT.exdividend_errors(df, dt.datetime(2024, 1, 1)).collect()] == [2]
    ind = CO.industry(P.industry_options(df)).collect()
    assert [(r.industry_code, r.industry_name) for r in ind] == [("01", "Cement"), (" 0", ".Electric")]
    assert [(r.stock_code, r.stock_name) for r in QT.security_code_list(df).collect()] == [("1101", "台泥")]
    hist = QT.dividend_history_export(df).collect()
    assert [(h.stock_code, h.rights_dividend_value, h.ex_dividend_date, h.fill_days) for h in hist] == [("1101", "1.5", "2024/7/1", "20")]
    comp = CO.company_info(CO.latest_company_records(df)).collect()
    assert len(comp) == 1 and comp[0].foreign_registration is None and comp[0].report_date == dt.date(2024, 11, 4)
    assert comp[0].founded_date == dt.date(1969, 1, 24) and comp[0].listed_date is None
