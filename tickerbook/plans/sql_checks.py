"""Plain SQL statements (DuckDB dialect) of what the jobs return.

Each constant is a self-contained query over the stored tables registered as
views under their own names. The tests run them next to the Spark jobs and
compare the results, which checks the Spark plans against a second, plain
statement of the same rules.
"""

# Text helpers shared by the statements below: strip Unicode white space,
# recognise a plain number, read year/month/day with slashes.
_STRIP = r"regexp_replace({x}, '^[\s\p{{Zs}}]+|[\s\p{{Zs}}]+$', '', 'g')"
_PLAIN = r"regexp_full_match({x}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"


def _strip(x: str) -> str:
    return _STRIP.format(x=x)


def _plain(x: str) -> str:
    return _PLAIN.format(x=x)


_DATE = (
    "try_cast(regexp_extract({s}, '^([0-9]{{4}})/([0-9]{{1,2}})/([0-9]{{1,2}})$', 1) || '-' || "
    "lpad(regexp_extract({s}, '^([0-9]{{4}})/([0-9]{{1,2}})/([0-9]{{1,2}})$', 2), 2, '0') || '-' || "
    "lpad(regexp_extract({s}, '^([0-9]{{4}})/([0-9]{{1,2}})/([0-9]{{1,2}})$', 3), 2, '0') AS DATE)"
)


def dividend_yields(more: str = "") -> str:
    """The event yields; ``more`` names history columns to keep, each with a comma before it."""
    return f"""
WITH kept AS (
  SELECT *,
    {_strip('pre_ex_dividend_close_price')} AS p_txt,
    {_strip('rights_dividend_value')} AS d_txt,
    {_strip('ex_dividend_date')} AS e_txt
  FROM dividend_events
  WHERE rights_dividend_value IS NOT NULL AND rights_dividend_value <> '-'
    AND NOT coalesce({_plain(_strip('rights_dividend_value'))}
                     AND try_cast({_strip('rights_dividend_value')} AS DOUBLE) = 0, false)
    AND pre_ex_dividend_close_price IS NOT NULL AND pre_ex_dividend_close_price <> '-'
    AND dropa IS NOT NULL AND dropb IS NOT NULL
), typed AS (
  SELECT {_DATE.format(s='e_txt')} AS ex_dividend_date, stock_code{more},
    CAST(CASE WHEN {_plain('p_txt')} THEN try_cast(p_txt AS DECIMAL(10,2)) END AS DOUBLE) AS price,
    CAST(CASE WHEN {_plain('d_txt')} THEN try_cast(d_txt AS DECIMAL(10,4)) END AS DOUBLE) AS dividend
  FROM kept
)
SELECT ex_dividend_date, stock_code, price AS pre_ex_dividend_close_price,
  dividend AS rights_dividend_value,
  CASE WHEN price <> 0 THEN round_even(dividend / price * 100 * 1000, 0) / 1000 END AS dividend_yield{more}
FROM typed WHERE ex_dividend_date IS NOT NULL
"""


DIVIDEND_YIELD_SQL = dividend_yields()

DIVIDEND_YIELD_YEARLY_AVG_SQL = f"""
WITH y AS ({DIVIDEND_YIELD_SQL}),
g AS (
  SELECT stock_code, year(ex_dividend_date) AS yr, avg(dividend_yield) AS avg_dividend_yield
  FROM y WHERE year(ex_dividend_date) BETWEEN 2020 AND 2024 GROUP BY 1, 2
)
SELECT make_date(yr, 1, 1) AS format_year, stock_code, avg_dividend_yield FROM g
WHERE stock_code IN (SELECT stock_code FROM g GROUP BY 1 HAVING count(*) = 5)
"""

DIVIDEND_FULL_COVERAGE_SQL = f"""
WITH y AS ({DIVIDEND_YIELD_SQL})
SELECT stock_code, CAST(count(DISTINCT year(ex_dividend_date)) AS INTEGER) AS years_paid,
  CAST(count(*) AS BIGINT) AS events
FROM y WHERE year(ex_dividend_date) BETWEEN 2020 AND 2024
GROUP BY 1 HAVING count(DISTINCT year(ex_dividend_date)) = 5
"""

TOP_YIELD_STOCKS_SQL = f"""
WITH y AS ({DIVIDEND_YIELD_SQL}),
m AS (
  SELECT CAST(year(ex_dividend_date) AS INTEGER) AS year, stock_code, avg(dividend_yield) AS avg_dividend_yield
  FROM y GROUP BY 1, 2 HAVING avg(dividend_yield) IS NOT NULL
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY avg_dividend_yield DESC) AS INTEGER) AS rank FROM m)
SELECT * FROM r WHERE rank <= 10
"""

TRADING_CALENDAR_SQL = """
SELECT record_date, CAST(row_number() OVER (ORDER BY record_date) AS INTEGER) AS day_no
FROM (SELECT DISTINCT record_date FROM quotes_daily)
"""

LAST_MARKET_DATE_SQL = "SELECT max(record_date) AS last_date FROM quotes_daily"

NEXT_EXDIVIDEND_DATE_SQL = f"""
WITH d AS (SELECT DISTINCT stock_code, ex_dividend_date FROM ({DIVIDEND_YIELD_SQL}))
SELECT stock_code, ex_dividend_date,
  lead(ex_dividend_date) OVER (PARTITION BY stock_code ORDER BY ex_dividend_date) AS next_ex_dividend_date
FROM d
"""

DIVIDEND_FILL_SQL = f"""
WITH ev AS (SELECT stock_code, ex_dividend_date, pre_ex_dividend_close_price AS p FROM ({DIVIDEND_YIELD_SQL})),
cal AS (SELECT record_date, row_number() OVER (ORDER BY record_date) AS n FROM (SELECT DISTINCT record_date FROM quotes_daily)),
px AS (SELECT stock_code, record_date, max(highest_price) AS h FROM quotes_daily GROUP BY 1, 2),
nx AS (
  SELECT stock_code, ex_dividend_date,
    coalesce(lead(ex_dividend_date) OVER (PARTITION BY stock_code ORDER BY ex_dividend_date),
             (SELECT max(record_date) FROM quotes_daily)) AS end_date
  FROM (SELECT DISTINCT stock_code, ex_dividend_date FROM ev)
),
hit AS (
  SELECT e.stock_code, e.ex_dividend_date, e.p, min(x.record_date) AS hit_date
  FROM (SELECT DISTINCT * FROM ev) e JOIN nx USING (stock_code, ex_dividend_date)
  JOIN px x ON x.stock_code = e.stock_code
   AND (x.record_date = e.ex_dividend_date OR (x.record_date > e.ex_dividend_date AND x.record_date < nx.end_date))
   AND x.h >= e.p - 0.01
  GROUP BY 1, 2, 3
),
days AS (
  SELECT h.*, CASE WHEN hit_date = ex_dividend_date THEN 1
    ELSE 1 + (SELECT count(*) FROM cal WHERE cal.record_date > h.ex_dividend_date AND cal.record_date <= h.hit_date) END AS td
  FROM hit h
)
SELECT e.stock_code, e.ex_dividend_date,
  CASE WHEN q.stock_code IS NULL THEN NULL ELSE d.td IS NOT NULL END AS fill_result,
  CAST(CASE WHEN q.stock_code IS NOT NULL THEN d.td END AS INTEGER) AS trading_days
FROM ev e
LEFT JOIN days d ON d.stock_code = e.stock_code AND d.ex_dividend_date = e.ex_dividend_date AND d.p = e.p
LEFT JOIN (SELECT DISTINCT stock_code FROM quotes_daily) q ON q.stock_code = e.stock_code
"""

DIVIDEND_FILL_BY_YEAR_SQL = f"""
SELECT CAST(year(ex_dividend_date) AS INTEGER) AS year, count(*) AS events,
  count(*) FILTER (WHERE fill_result) AS filled,
  (count(*) FILTER (WHERE fill_result))::DOUBLE / nullif(count(fill_result), 0) AS fill_rate,
  avg(trading_days) AS avg_trading_days
FROM ({DIVIDEND_FILL_SQL}) GROUP BY 1
"""

DIVIDEND_FILL_SUMMARY_SQL = f"""
SELECT stock_code, count(*) AS events, count(*) FILTER (WHERE fill_result) AS filled,
  count(*) FILTER (WHERE NOT fill_result) AS not_filled, count(*) FILTER (WHERE fill_result IS NULL) AS unknown,
  avg(trading_days) AS avg_trading_days, CAST(max(trading_days) AS INTEGER) AS max_trading_days
FROM ({DIVIDEND_FILL_SQL}) GROUP BY 1
"""

PRE_EX_PRICE_CHECK_SQL = f"""
WITH ev AS (
  SELECT DISTINCT stock_code, ex_dividend_date, pre_ex_dividend_close_price FROM ({DIVIDEND_YIELD_SQL})
  WHERE stock_code IN (SELECT stock_code FROM quotes_daily)
),
pr AS (
  SELECT ev.*, (SELECT max(record_date) FROM quotes_daily q WHERE q.record_date < ev.ex_dividend_date) AS prior_date
  FROM ev
),
cl AS (SELECT stock_code, record_date, max(closing_price) AS c FROM quotes_daily GROUP BY 1, 2)
SELECT pr.stock_code, pr.ex_dividend_date, pr.pre_ex_dividend_close_price, pr.prior_date, cl.c AS prior_close
FROM pr LEFT JOIN cl ON cl.stock_code = pr.stock_code AND cl.record_date = pr.prior_date
WHERE pr.prior_date IS NOT NULL
  AND (cl.c IS NULL OR pr.pre_ex_dividend_close_price IS NULL OR abs(pr.pre_ex_dividend_close_price - cl.c) > 0.005)
"""

QUOTE_DUPLICATE_REPORT_SQL = """
SELECT record_date, stock_code, CAST(count(*) AS BIGINT) AS copies,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM quotes_daily q WHERE q.record_date = g.record_date AND q.stock_code = g.stock_code)) AS BIGINT) AS versions
FROM quotes_daily g GROUP BY 1, 2 HAVING count(*) > 1
"""

QUOTE_GAPS_SQL = """
WITH cal AS (SELECT DISTINCT record_date FROM quotes_daily),
s AS (SELECT stock_code, min(record_date) AS first_date, max(record_date) AS last_date,
        count(DISTINCT record_date) AS quoted_days FROM quotes_daily GROUP BY 1)
SELECT s.stock_code, s.first_date, s.last_date,
  CAST((SELECT count(*) FROM cal WHERE cal.record_date BETWEEN s.first_date AND s.last_date) AS BIGINT) AS market_days,
  CAST(s.quoted_days AS BIGINT) AS quoted_days,
  CAST((SELECT count(*) FROM cal WHERE cal.record_date BETWEEN s.first_date AND s.last_date) - s.quoted_days AS BIGINT) AS missing_days
FROM s
"""

MARKET_DAILY_TURNOVER_SQL = """
WITH d AS (SELECT record_date, stock_code, max(transaction_amount) AS a, max(transaction_volume) AS v
           FROM quotes_daily GROUP BY 1, 2)
SELECT record_date, count(*) FILTER (WHERE v > 0) AS securities, sum(coalesce(a, 0)) AS total_amount
FROM d GROUP BY 1
"""

QUOTE_REPORT_LINES_SQL = r"""
WITH l AS (
  SELECT payload_id, generate_subscripts(string_split_regex(body, '\r?\n'), 1) AS line_no,
    unnest(string_split_regex(body, '\r?\n')) AS raw
  FROM payloads WHERE source = 'quote_report'
), k AS (
  SELECT payload_id, CAST(line_no AS INTEGER) AS line_no, replace(raw, ' ', '') AS line FROM l
  WHERE len(string_split(replace(raw, ' ', ''), '",')) = 17 AND NOT starts_with(replace(raw, ' ', ''), '=')
)
SELECT payload_id, line_no, line FROM (
  SELECT *, row_number() OVER (PARTITION BY payload_id ORDER BY line_no) AS r FROM k
) WHERE r > 1
"""

INCOME_RATIO_SQL = f"""
WITH n AS (
  SELECT stock_code, year, quarter,
    {', '.join(f"CASE WHEN {_plain(c)} AND isfinite(try_cast({c} AS DOUBLE)) THEN try_cast({c} AS DOUBLE) END AS {c}" for c in ['operating_revenue', 'operating_cost', 'operating_profit', 'net_profit', 'basic_eps'])}
  FROM income_statements
), m AS (
  SELECT stock_code, year, quarter, operating_revenue - operating_cost AS gross_profit,
    CASE WHEN operating_revenue <> 0 THEN (operating_revenue - operating_cost) / operating_revenue * 100 END AS gross_profit_margin,
    CASE WHEN operating_revenue <> 0 THEN operating_profit / operating_revenue * 100 END AS operating_profit_margin,
    CASE WHEN operating_revenue <> 0 THEN net_profit / operating_revenue * 100 END AS net_profit_margin,
    basic_eps AS earnings_per_share
  FROM n
)
SELECT * FROM m WHERE gross_profit IS NOT NULL AND gross_profit_margin IS NOT NULL
  AND operating_profit_margin IS NOT NULL AND net_profit_margin IS NOT NULL AND earnings_per_share IS NOT NULL
"""

_DEBT_COLUMNS = """
  SELECT stock_code, year, quarter,
    CAST(CASE WHEN total_assets::DOUBLE <> 0 THEN round_even(total_liabilities::DOUBLE / total_assets::DOUBLE * 100 * 100, 0) / 100 ELSE 0 END AS DECIMAL(20,2)) AS debt_to_assets_ratio,
    CAST(CASE WHEN current_liabilities::DOUBLE <> 0 THEN round_even(current_assets::DOUBLE / current_liabilities::DOUBLE * 100 * 100, 0) / 100 ELSE 0 END AS DECIMAL(20,2)) AS current_ratio
  FROM balance_sheets
"""

DEBT_RATIO_HISTORY_SQL = _DEBT_COLUMNS + " WHERE year < 113 OR (year = 113 AND quarter <= 2)"

DEBT_RATIO_LATEST_SQL = (
    _DEBT_COLUMNS
    + """ WHERE year = year(CAST((SELECT max(created_at) FROM balance_sheets) AS DATE) - INTERVAL 3 MONTH) - 1911
    AND quarter = quarter(CAST((SELECT max(created_at) FROM balance_sheets) AS DATE) - INTERVAL 3 MONTH)"""
)

CASHFLOW_RATIO_SQL = """
SELECT c.stock_code, c.year, c.quarter, c.company_name, c.operating_cashflow, b.current_liabilities,
  CAST(CASE WHEN b.current_liabilities IS NULL OR b.current_liabilities = 0 THEN 0
       ELSE CAST(sign(n) * sign(d) * ((abs(n) * 2 + abs(d)) // (2 * abs(d))) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4))
       END AS DECIMAL(20,4)) AS cashflow_ratio,
  CAST((SELECT max(created_at) FROM cashflow_statements) AS TIMESTAMP) AS created_at
FROM cashflow_statements c LEFT JOIN balance_sheets b USING (stock_code, year, quarter),
  LATERAL (SELECT CAST(c.operating_cashflow * 100 AS HUGEINT) * 1000000 AS n,
                  CAST(b.current_liabilities * 100 AS HUGEINT) AS d)
WHERE c.year >= 103
"""

STATEMENT_COVERAGE_SQL = f"""
WITH q AS (SELECT year, quarter FROM balance_sheets UNION SELECT year, quarter FROM cashflow_statements
           UNION SELECT year, quarter FROM income_statements)
SELECT q.year, q.quarter,
  CAST((SELECT count(DISTINCT stock_code) FROM balance_sheets b WHERE b.year = q.year AND b.quarter = q.quarter) AS BIGINT) AS balance_companies,
  CAST((SELECT count(DISTINCT stock_code) FROM cashflow_statements c WHERE c.year = q.year AND c.quarter = q.quarter) AS BIGINT) AS cashflow_companies,
  CAST((SELECT count(DISTINCT stock_code) FROM income_statements i WHERE i.year = q.year AND i.quarter = q.quarter) AS BIGINT) AS income_companies,
  CAST((SELECT count(*) FROM cashflow_statements c WHERE c.year = q.year AND c.quarter = q.quarter
        AND NOT EXISTS (SELECT 1 FROM balance_sheets b WHERE b.stock_code = c.stock_code AND b.year = c.year AND b.quarter = c.quarter)) AS BIGINT) AS cashflow_without_balance,
  CAST((SELECT count(*) FROM balance_sheets b WHERE b.year = q.year AND b.quarter = q.quarter AND b.current_liabilities = 0) AS BIGINT) AS zero_current_liabilities,
  CAST((SELECT count(*) FROM income_statements i WHERE i.year = q.year AND i.quarter = q.quarter)
     - (SELECT count(*) FROM ({INCOME_RATIO_SQL}) r WHERE r.year = q.year AND r.quarter = q.quarter) AS BIGINT) AS income_dropped
FROM q
"""

LOADED_PERIODS_SQL = "SELECT DISTINCT year, quarter FROM cashflow_statements WHERE year >= 103"

PERIOD_LIST_SQL = """
WITH r AS (SELECT CAST(o // 4 AS INTEGER) AS year, CAST(o % 4 + 1 AS INTEGER) AS quarter FROM range(103 * 4, 113 * 4 + 3) t(o))
SELECT r.year, r.quarter, CAST(count(p.payload_id) AS BIGINT) AS pages
FROM r LEFT JOIN payloads p ON p.req_year = r.year AND p.req_quarter = r.quarter
  AND p.source IN ('balance_sheet_page', 'cashflow_page', 'income_page')
GROUP BY 1, 2
"""

TOP_TRADED_SECURITIES_SQL = """
WITH d AS (SELECT record_date, stock_code, max(transaction_amount) AS a FROM quotes_daily GROUP BY 1, 2)
SELECT stock_code, sum(coalesce(a, 0)) AS estimated_amount FROM d GROUP BY 1
ORDER BY estimated_amount DESC, stock_code LIMIT 20
"""

_COMPANY_RECORDS = """
  SELECT unnest(from_json(body, '["JSON"]')) AS r
  FROM payloads
  WHERE source = 'company_json'
    AND req_date = (SELECT max(req_date) FROM payloads WHERE source = 'company_json')
    AND json_valid(body) AND json_type(body) = 'ARRAY'
    AND list_bool_and(list_transform(from_json(body, '["JSON"]'), lambda x: json_type(x) = 'OBJECT'))
"""


def _json_text(key: str) -> str:
    return f"(r->>'$.{key}')"


COMPANY_INFO_LOAD_SQL = f"""
WITH recs AS ({_COMPANY_RECORDS}),
t AS (
  SELECT {_json_text('出表日期')} AS rd, {_json_text('公司代號')} AS stock_code, {_json_text('公司名稱')} AS company_name,
    {_json_text('公司簡稱')} AS company_abbreviation, {_json_text('外國企業註冊地國')} AS fr,
    {_json_text('產業別')} AS industry, {_json_text('營利事業統一編號')} AS business_id,
    {_json_text('成立日期')} AS fd, {_json_text('上市日期')} AS ld
  FROM recs
)
SELECT
  CASE WHEN regexp_full_match({_strip('rd')}, '[0-9]{{7}}') THEN
    try_cast((CAST(substr({_strip('rd')}, 1, 3) AS INTEGER) + 1911)::VARCHAR || '-' || substr({_strip('rd')}, 4, 2)
             || '-' || substr({_strip('rd')}, 6, 2) AS DATE) END AS report_date,
  stock_code, company_name, company_abbreviation,
  CASE WHEN coalesce({_strip('fr')} = '－', false) THEN NULL ELSE fr END AS foreign_registration,
  industry, business_id,
  CASE WHEN regexp_full_match({_strip('fd')}, '[0-9]{{8}}') THEN try_strptime({_strip('fd')}, '%Y%m%d')::DATE END AS founded_date,
  CASE WHEN regexp_full_match({_strip('ld')}, '[0-9]{{8}}') THEN try_strptime({_strip('ld')}, '%Y%m%d')::DATE END AS listed_date
FROM t
WHERE NOT coalesce(regexp_full_match({_strip('stock_code')}, '[+-]?[0-9]+')
                   AND CAST({_strip('stock_code')} AS DECIMAL(38,0)) IN (1409, 1718, 2207, 2905), false)
"""

INDUSTRY_LIST_LOAD_SQL = """
WITH page AS (
  SELECT body FROM payloads WHERE source = 'industry_page' ORDER BY fetched_at DESC, payload_id DESC LIMIT 1
), opts AS (
  SELECT regexp_extract_all(regexp_extract(body, '<select name=["'']industry_code["''][^>]*>(.*?)</select>', 1),
                            '<option[^>]*>([^<]*)</option>', 1) AS o
  FROM page
), each_option AS (
  SELECT unnest(o) AS opt, generate_subscripts(o, 1) AS i FROM opts
)
SELECT substr(opt, 1, 2) AS industry_code, substr(opt, 4) AS industry_name FROM each_option
WHERE i > 1 AND NOT coalesce(regexp_full_match(trim(substr(opt, 1, 2)), '[+-]?[0-9]+')
                             AND CAST(trim(substr(opt, 1, 2)) AS INTEGER) = 17, false)
"""

COMPANY_INDUSTRY_JOIN_SQL = f"""
SELECT c.report_date, c.stock_code, c.company_abbreviation, i.industry_name, i.industry_code
FROM ({COMPANY_INFO_LOAD_SQL}) c JOIN ({INDUSTRY_LIST_LOAD_SQL}) i ON c.industry = i.industry_code
"""

_ONE_INDUSTRY = f"""
  SELECT stock_code, min({{'c': industry_code, 'n': industry_name}}) AS ind
  FROM ({COMPANY_INDUSTRY_JOIN_SQL}) GROUP BY 1
"""

MISSING_FILERS_SQL = f"""
SELECT stock_code, min(company_abbreviation) AS company_abbreviation
FROM ({COMPANY_INFO_LOAD_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM balance_sheets b WHERE b.stock_code = c.stock_code AND year = 113 AND quarter = 3)
GROUP BY 1
"""

INDUSTRY_DIVIDEND_YIELD_SQL = f"""
SELECT j.industry_code, max(j.industry_name) AS industry_name, CAST(year(y.ex_dividend_date) AS INTEGER) AS year,
  count(*) AS events, avg(y.dividend_yield) AS avg_dividend_yield
FROM ({DIVIDEND_YIELD_SQL}) y JOIN ({COMPANY_INDUSTRY_JOIN_SQL}) j USING (stock_code)
GROUP BY j.industry_code, year(y.ex_dividend_date)
"""

DEBT_RATIO_INDUSTRY_RANK_SQL = f"""
WITH d AS ({_DEBT_COLUMNS}), i AS ({_ONE_INDUSTRY})
SELECT i.ind.c AS industry_code, d.year, d.quarter, d.stock_code, d.debt_to_assets_ratio,
  CAST(rank() OVER (PARTITION BY i.ind.c, d.year, d.quarter ORDER BY d.debt_to_assets_ratio) AS INTEGER) AS rank_in_industry
FROM d JOIN i USING (stock_code)
"""

COMPANY_RATIO_PANEL_SQL = f"""
WITH keys AS (SELECT stock_code, year, quarter FROM balance_sheets UNION SELECT stock_code, year, quarter FROM cashflow_statements
              UNION SELECT stock_code, year, quarter FROM income_statements),
m AS (SELECT stock_code, year, quarter, min({{'n': net_profit_margin, 'e': earnings_per_share}}) AS p
      FROM ({INCOME_RATIO_SQL}) GROUP BY 1, 2, 3),
d AS ({_DEBT_COLUMNS}),
c AS (
  SELECT c.stock_code, c.year, c.quarter,
    CAST(CASE WHEN b.current_liabilities IS NULL OR b.current_liabilities = 0 THEN 0
         ELSE CAST(sign(n) * sign(q) * ((abs(n) * 2 + abs(q)) // (2 * abs(q))) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4))
         END AS DECIMAL(20,4)) AS r
  FROM cashflow_statements c LEFT JOIN balance_sheets b USING (stock_code, year, quarter),
    LATERAL (SELECT CAST(c.operating_cashflow * 100 AS HUGEINT) * 1000000 AS n,
                    CAST(b.current_liabilities * 100 AS HUGEINT) AS q)
),
i AS ({_ONE_INDUSTRY})
SELECT k.stock_code, k.year, k.quarter, i.ind.c AS industry_code, i.ind.n AS industry_name,
  m.p.n AS net_profit_margin, m.p.e AS earnings_per_share,
  CAST(d.debt_to_assets_ratio AS DOUBLE) AS debt_to_assets_ratio, CAST(d.current_ratio AS DOUBLE) AS current_ratio,
  CAST(c.r AS DOUBLE) AS cashflow_ratio
FROM keys k
LEFT JOIN m USING (stock_code, year, quarter)
LEFT JOIN d USING (stock_code, year, quarter)
LEFT JOIN c USING (stock_code, year, quarter)
LEFT JOIN i USING (stock_code)
"""

INDUSTRY_RATIO_SUMMARY_SQL = f"""
SELECT industry_code, year, quarter, count(DISTINCT stock_code) AS companies,
  avg(net_profit_margin) AS avg_net_profit_margin, avg(debt_to_assets_ratio) AS avg_debt_to_assets_ratio,
  avg(cashflow_ratio) AS avg_cashflow_ratio
FROM ({COMPANY_RATIO_PANEL_SQL}) WHERE industry_code IS NOT NULL GROUP BY 1, 2, 3
"""

_NUMERIC_FIELDS = [3, 4, 5, 6, 7, 8, 9, 11, 12, 13, 14, 15]  # 1-based positions of numeric quote fields


def _quote_number(i: int) -> str:
    t = f"replace(p[{i}], ',', '')"
    return f"CASE WHEN {t} IN ('', '--') THEN NULL WHEN {_plain(t)} THEN try_cast({t} AS DOUBLE) END"


_REPORT_LINES = r"""
  WITH l AS (
    SELECT payload_id, fetched_at, req_date, generate_subscripts(string_split_regex(body, '\r?\n'), 1) AS line_no,
      unnest(string_split_regex(body, '\r?\n')) AS raw
    FROM payloads WHERE source = 'quote_report'
  ), k AS (
    SELECT *, replace(raw, ' ', '') AS line FROM l
    WHERE len(string_split(replace(raw, ' ', ''), '",')) = 17 AND NOT starts_with(replace(raw, ' ', ''), '=')
  ), d AS (
    SELECT *, row_number() OVER (PARTITION BY payload_id ORDER BY line_no) AS r FROM k
  )
  SELECT payload_id, fetched_at, req_date, line_no,
    list_transform(string_split(line, '",'), lambda x: regexp_replace(x, '^"', '')) AS p
  FROM d WHERE r > 1
"""

def _bad_field(i: int) -> str:
    t = f"replace(p[{i}], ',', '')"
    return f"({t} NOT IN ('', '--') AND NOT {_plain(t)})"


_BAD_LINE = " OR ".join(_bad_field(i) for i in _NUMERIC_FIELDS)

_QUOTE_NAMES = [
    "stock_code", "stock_name", "transaction_volume", "transaction_count", "transaction_amount", "opening_price",
    "highest_price", "lowest_price", "closing_price", "price_change_symbol", "price_change", "last_bid_price",
    "last_bid_volume", "last_ask_price", "last_ask_volume", "pe_ratio",
]


def _quote_field(i: int) -> str:
    if i in _NUMERIC_FIELDS:
        return _quote_number(i)
    if i == 10:
        return "CASE p[10] WHEN '+' THEN 'plus' WHEN '-' THEN 'minus' ELSE p[10] END"
    return f"p[{i}]"


DAILY_QUOTES_LOAD_SQL = f"""
WITH f AS ({_REPORT_LINES}),
flagged AS (SELECT *, bool_or({_BAD_LINE}) OVER (PARTITION BY payload_id) AS bad FROM f),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY req_date, p[1] ORDER BY fetched_at DESC, payload_id DESC, line_no DESC) AS rn
  FROM flagged WHERE NOT bad
)
SELECT req_date AS record_date,
  {", ".join(f"{_quote_field(i + 1)} AS {n}" for i, n in enumerate(_QUOTE_NAMES))},
  CASE WHEN regexp_replace(p[17], '"$', '') <> '' THEN regexp_replace(p[17], '"$', '') END AS additional_info
FROM latest
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM quotes_daily q WHERE q.record_date = latest.req_date AND q.stock_code = latest.p[1])
"""

QUOTE_LOAD_STATUS_SQL = f"""
WITH f AS ({_REPORT_LINES}),
bad AS (SELECT DISTINCT payload_id FROM f WHERE {_BAD_LINE}),
reports AS (
  SELECT payload_id, req_date, (body IS NULL OR {_strip('body')} = '') AS empty,
    payload_id IN (SELECT payload_id FROM bad) AS rejected
  FROM payloads WHERE source = 'quote_report'
),
per_date AS (
  SELECT req_date, count(*) AS payloads, bool_and(empty) AS all_empty, bool_and(empty OR rejected) AS all_rejected
  FROM reports GROUP BY 1
),
loaded AS (SELECT record_date AS req_date, count(*) AS n FROM ({DAILY_QUOTES_LOAD_SQL}) GROUP BY 1)
SELECT p.req_date, p.payloads, CAST(coalesce(l.n, 0) AS BIGINT) AS new_rows,
  CASE WHEN coalesce(l.n, 0) > 0 THEN 'loaded' WHEN p.all_empty THEN 'empty'
       WHEN p.all_rejected THEN 'rejected' ELSE 'known' END AS status
FROM per_date p LEFT JOIN loaded l USING (req_date)
"""


def _html_cells(row: str) -> str:
    """Trimmed text of the td/th cells of one table row, tags inside a cell removed."""
    cell = "regexp_replace(x, '<[^>]*>', '', 'g')"
    return (
        f"list_transform(regexp_extract_all({row}, '(?s)<t[dh][^>]*>(.*?)</t[dh]>', 1), "
        f"lambda x: {_strip(cell)})"
    )


_STATEMENT_ROWS = f"""
  WITH pages AS (
    SELECT payload_id, source, fetched_at, req_year, req_quarter, string_split(body, '<table') AS parts
    FROM payloads WHERE source IN ('balance_sheet_page', 'cashflow_page', 'income_page')
  ), t AS (
    SELECT payload_id, source, fetched_at, req_year, req_quarter,
      regexp_extract_all(split_part(parts[5], '</table>', 1), '(?s)<tr[^>]*>(.*?)</tr>', 1) AS rs
    FROM pages WHERE len(parts) >= 5
  ), r AS (
    SELECT payload_id, source, fetched_at, req_year, req_quarter, unnest(rs) AS row, generate_subscripts(rs, 1) AS i
    FROM t
  )
  SELECT payload_id, source, fetched_at, req_year, req_quarter, i, {_html_cells('row')} AS cells FROM r
"""

STATEMENT_PAGE_CELLS_SQL = f"""
WITH r AS ({_STATEMENT_ROWS}),
h AS (SELECT payload_id, cells AS header FROM r WHERE i = 1),
c AS (
  SELECT r.payload_id, r.source, r.req_year, r.req_quarter, r.i - 1 AS row_no, h.header,
    unnest(r.cells) AS cell, generate_subscripts(r.cells, 1) AS col_no
  FROM r JOIN h USING (payload_id) WHERE r.i > 1
)
SELECT payload_id, source, CAST(req_year AS INTEGER) AS year, CAST(req_quarter AS INTEGER) AS quarter,
  CAST(row_no AS INTEGER) AS row_no, CAST(col_no AS INTEGER) AS col_no, header[col_no] AS header, cell
FROM c
"""

STATEMENT_ROW_COUNTS_SQL = f"""
WITH latest AS (
  SELECT payload_id FROM (
    SELECT payload_id, row_number() OVER (PARTITION BY source, req_year, req_quarter
                                          ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM payloads WHERE source IN ('balance_sheet_page', 'cashflow_page', 'income_page')
  ) WHERE rn = 1
), r AS ({_STATEMENT_ROWS}),
counts AS (SELECT source, count(*) AS n FROM r WHERE i > 1 AND payload_id IN (SELECT payload_id FROM latest) GROUP BY 1)
SELECT k.source, CAST(coalesce(counts.n, 0) AS BIGINT) AS row_count
FROM (VALUES ('balance_sheet_page'), ('cashflow_page'), ('income_page')) k(source) LEFT JOIN counts USING (source)
"""

EXDIVIDEND_REPORT_LOAD_SQL = f"""
WITH t AS (
  SELECT payload_id,
    regexp_extract_all(split_part(string_split(body, '<table')[2], '</table>', 1), '(?s)<tr[^>]*>(.*?)</tr>', 1) AS rs
  FROM payloads WHERE source = 'exdividend_report' AND len(string_split(body, '<table')) >= 2
), r AS (SELECT payload_id, unnest(rs) AS row, generate_subscripts(rs, 1) AS i FROM t),
c AS (SELECT {_html_cells('row')} AS cells FROM r WHERE i > 1)
SELECT {", ".join(f"cells[{i + 1}] AS {name}" for i, name in enumerate([
    "ex_dividend_date", "stock_code", "stock_name", "pre_ex_dividend_close_price", "ex_dividend_reference_price",
    "rights_dividend_value", "rights_or_dividend", "upper_limit_price", "lower_limit_price",
    "opening_reference_price", "dividend_deduction_reference_price", "detailed_info", "latest_report_period",
    "latest_report_net_value", "latest_report_earnings"]))}
FROM c WHERE len(cells) = 15
"""

_CASHFLOW_REQUIRED = (
    "['公司 代號', '公司名稱', '營業活動之淨現金流入（流出）', '投資活動之淨現金流入（流出）', "
    "'籌資活動之淨現金流入（流出）', '匯率變動對現金及約當現金之影響', '本期現金及約當現金增加（減少）數', "
    "'期末現金及約當現金餘額', '期初現金及約當現金餘額']"
)

CASHFLOW_HEADER_CHECK_SQL = f"""
WITH r AS ({_STATEMENT_ROWS}),
pages AS (
  SELECT payload_id, req_year, req_quarter FROM payloads
  WHERE source = 'cashflow_page' AND len(string_split(body, '<table')) >= 5
),
h AS (SELECT payload_id, cells AS header FROM r WHERE i = 1 AND source = 'cashflow_page')
SELECT p.payload_id, CAST(p.req_year AS INTEGER) AS year, CAST(p.req_quarter AS INTEGER) AS quarter,
  list_filter({_CASHFLOW_REQUIRED}, lambda x: NOT list_contains(coalesce(h.header, []), x)) AS missing_headers
FROM pages p LEFT JOIN h USING (payload_id)
WHERE len(list_filter({_CASHFLOW_REQUIRED}, lambda x: NOT list_contains(coalesce(h.header, []), x))) > 0
"""

BALANCE_SHEET_BACKFILL_STATUS_SQL = f"""
WITH r AS ({_STATEMENT_ROWS}),
ok AS (SELECT DISTINCT req_year, req_quarter FROM r WHERE source = 'balance_sheet_page' AND i > 1),
q AS (SELECT CAST(o // 4 AS INTEGER) AS year, CAST(o % 4 + 1 AS INTEGER) AS quarter FROM range(103 * 4, 113 * 4 + 2) t(o))
SELECT q.year, q.quarter, CASE WHEN ok.req_year IS NOT NULL THEN 'success' ELSE 'failed' END AS status
FROM q LEFT JOIN ok ON ok.req_year = q.year AND ok.req_quarter = q.quarter
"""

_INCOME_NAMES = [
    "operating_revenue", "operating_cost", "gross_profit", "unrealized_sales_profit", "realized_sales_profit",
    "net_gross_profit", "operating_expenses", "net_other_gains_losses", "operating_profit", "non_operating_income",
    "profit_before_tax", "income_tax_expense", "profit_continuing_ops", "profit_discontinued_ops",
    "profit_nci_before_consolidation", "net_profit", "other_comprehensive_income",
    "comprehensive_income_nci_before_consolidation", "total_comprehensive_income", "net_profit_parent",
    "net_profit_joint_control", "net_profit_nci", "comprehensive_income_parent", "comprehensive_income_joint_control",
    "comprehensive_income_nci", "basic_eps", "bio_assets_original_gains", "bio_assets_fair_value_changes",
]


def _income_cell(i: int) -> str:
    return f"nullif(replace(cells[{i}], ',', ''), '')"


INCOME_STATEMENT_LOAD_SQL = f"""
WITH latest AS (
  SELECT payload_id FROM (
    SELECT payload_id, row_number() OVER (PARTITION BY req_year, req_quarter ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM payloads WHERE source = 'income_page'
  ) WHERE rn = 1
), r AS (SELECT * FROM ({_STATEMENT_ROWS}) WHERE payload_id IN (SELECT payload_id FROM latest)),
w AS (SELECT payload_id FROM r GROUP BY 1 HAVING max(len(cells)) = 30)
SELECT {_income_cell(1)} AS stock_code, CAST(req_year AS INTEGER) AS year, CAST(req_quarter AS INTEGER) AS quarter,
  {_income_cell(2)} AS company_name,
  {", ".join(f"{_income_cell(i + 3)} AS {n}" for i, n in enumerate(_INCOME_NAMES))}
FROM r WHERE i > 1 AND payload_id IN (SELECT payload_id FROM w)
"""

_BALANCE_HEADERS = [
    ("current_assets", ["流動資產"]),
    ("non_current_assets", ["非流動資產"]),
    ("total_assets", ["資產總計"]),
    ("current_liabilities", ["流動負債"]),
    ("non_current_liabilities", ["非流動負債"]),
    ("total_liabilities", ["負債總計", "負債總額"]),
    ("treasury_stock", ["庫藏股票"]),
    ("parent_equity", ["歸屬於母公司業主之權益合計"]),
    ("joint_control_equity", ["共同控制下前手權益"]),
    ("non_control_equity", ["非控制權益"]),
    ("total_equity", ["權益總計", "權益總額"]),
    ("reference_net_value", ["每股參考淨值"]),
]


def _under(header: str) -> str:
    return f"cells[list_position(header, '{header}')]"


def _amount(headers: list[str], scale: str) -> str:
    text = "CASE " + " ".join(f"WHEN list_contains(header, '{h}') THEN {_under(h)}" for h in headers) + " END"
    t = _strip(f"replace({text}, ',', '')")
    return f"coalesce(CASE WHEN {_plain(t)} THEN try_cast({t} AS {scale}) END, CAST(0 AS {scale}))"


BALANCE_SHEET_REBUILD_SQL = f"""
WITH r AS ({_STATEMENT_ROWS}),
h AS (SELECT payload_id, cells AS header FROM r WHERE i = 1 AND source = 'balance_sheet_page'),
rows AS (
  SELECT r.*, h.header,
    CASE WHEN list_contains(h.header, '公司 代號') THEN {_under('公司 代號')} ELSE 'N/A' END AS stock_code,
    CASE WHEN list_contains(h.header, '公司名稱') THEN {_under('公司名稱')} ELSE 'N/A' END AS company_name
  FROM r JOIN h USING (payload_id) WHERE r.i > 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stock_code, req_year, req_quarter ORDER BY fetched_at DESC, payload_id DESC, i DESC) AS rn,
    min(fetched_at) OVER (PARTITION BY stock_code, req_year, req_quarter) AS first_fetch
  FROM rows
)
SELECT stock_code, CAST(req_year AS INTEGER) AS year, CAST(req_quarter AS INTEGER) AS quarter, company_name,
  {", ".join(f"{_amount(hs, 'DECIMAL(10,2)' if n == 'reference_net_value' else 'DECIMAL(20,2)')} AS {n}" for n, hs in _BALANCE_HEADERS)},
  first_fetch AS created_at
FROM ranked WHERE rn = 1
"""

SECURITY_CODE_LIST_SQL = f"""
WITH t AS (
  SELECT regexp_extract_all(
           regexp_extract(body, '(?s)<table[^>]*class=["'']?h4["'']?[^>]*>(.*?)</table>', 1),
           '(?s)<tr[^>]*>(.*?)</tr>', 1) AS rs
  FROM payloads WHERE source = 'code_list_page'
), r AS (SELECT unnest(rs) AS row, generate_subscripts(rs, 1) AS i FROM t),
c AS (SELECT {_html_cells('row')} AS cells FROM r WHERE i > 1),
f AS (SELECT cells[1] AS x FROM c WHERE len(cells) >= 2 AND strpos(cells[1], '　') > 0)
SELECT substr(x, 1, strpos(x, '　') - 1) AS stock_code, substr(x, strpos(x, '　') + 1) AS stock_name
FROM f WHERE regexp_full_match(substr(x, 1, strpos(x, '　') - 1), '[0-9]{{4}}')
"""

CRAWL_PERIOD_RANGE_SQL = """
WITH run AS (
  SELECT CAST(max(fetched_at) AS DATE) AS d FROM payloads
  WHERE source IN ('balance_sheet_page', 'cashflow_page', 'income_page')
), e AS (
  SELECT d, (year(d) - 1911) * 4 + (CASE
      WHEN month(d) * 100 + day(d) BETWEEN 401 AND 515 THEN 1
      WHEN month(d) * 100 + day(d) BETWEEN 516 AND 814 THEN 2
      WHEN month(d) * 100 + day(d) BETWEEN 815 AND 1114 THEN 3
      WHEN month(d) * 100 + day(d) >= 1115 THEN 4
      ELSE 2 END) - 1 AS last_o
  FROM run
), q AS (
  SELECT CAST(o // 4 AS INTEGER) AS year, CAST(o % 4 + 1 AS INTEGER) AS quarter
  FROM e, range(103 * 4, e.last_o + 1) t(o)
)
SELECT q.year, q.quarter, CAST(count(p.payload_id) AS BIGINT) AS pages
FROM q LEFT JOIN payloads p ON p.req_year = q.year AND p.req_quarter = q.quarter
  AND p.source IN ('balance_sheet_page', 'cashflow_page', 'income_page')
  AND CAST(p.fetched_at AS DATE) = (SELECT d FROM run)
GROUP BY 1, 2
"""

_BALANCE_VALUES = ["company_name"] + [n for n, _ in _BALANCE_HEADERS]
_CASHFLOW_COLUMNS = [
    ("operating_cashflow", "營業活動之淨現金流入（流出）"),
    ("investing_cashflow", "投資活動之淨現金流入（流出）"),
    ("financing_cashflow", "籌資活動之淨現金流入（流出）"),
    ("exchange_rate_effect", "匯率變動對現金及約當現金之影響"),
    ("net_cash_increase", "本期現金及約當現金增加（減少）數"),
    ("cash_end_of_period", "期末現金及約當現金餘額"),
    ("cash_beginning_of_period", "期初現金及約當現金餘額"),
]


def _upsert(batch: str, stored: str, values: list[str]) -> str:
    cols = ", ".join(f"CASE WHEN b._in THEN b.{c} ELSE s.{c} END AS {c}" for c in values)
    return f"""
SELECT coalesce(b.stock_code, s.stock_code) AS stock_code, coalesce(b.year, s.year) AS year,
  coalesce(b.quarter, s.quarter) AS quarter, {cols},
  coalesce(s.created_at, (SELECT max(fetched_at) FROM payloads)) AS created_at
FROM (SELECT *, true AS _in FROM ({batch})) b
FULL JOIN {stored} s ON b.stock_code = s.stock_code AND b.year = s.year AND b.quarter = s.quarter
"""


BALANCE_SHEET_LOAD_SQL = _upsert(BALANCE_SHEET_REBUILD_SQL, "balance_sheets", _BALANCE_VALUES)

_CASHFLOW_BATCH = f"""
WITH r AS ({_STATEMENT_ROWS}),
h AS (SELECT payload_id, cells AS header FROM r WHERE i = 1 AND source = 'cashflow_page'),
rows AS (
  SELECT r.*, h.header FROM r JOIN h USING (payload_id)
  WHERE r.i > 1 AND len(list_filter({_CASHFLOW_REQUIRED}, lambda x: NOT list_contains(h.header, x))) = 0
), ranked AS (
  SELECT *, {_under('公司 代號')} AS stock_code,
    row_number() OVER (PARTITION BY {_under('公司 代號')}, req_year, req_quarter
                       ORDER BY fetched_at DESC, payload_id DESC, i DESC) AS rn
  FROM rows
)
SELECT stock_code, CAST(req_year AS INTEGER) AS year, CAST(req_quarter AS INTEGER) AS quarter,
  {_under('公司名稱')} AS company_name,
  {", ".join(f"{_amount([h], 'DECIMAL(20,2)')} AS {n}" for n, h in _CASHFLOW_COLUMNS)}
FROM ranked WHERE rn = 1
"""

CASHFLOW_STATEMENT_LOAD_SQL = _upsert(
    _CASHFLOW_BATCH, "cashflow_statements", ["company_name"] + [n for n, _ in _CASHFLOW_COLUMNS]
)

STATEMENT_LOAD_STATUS_SQL = f"""
WITH r AS ({_STATEMENT_ROWS}),
per_page AS (
  SELECT p.payload_id, p.source, p.req_year, p.req_quarter, count(r.i) FILTER (WHERE r.i > 1) AS n
  FROM payloads p LEFT JOIN r USING (payload_id)
  WHERE p.source IN ('balance_sheet_page', 'cashflow_page', 'income_page')
  GROUP BY 1, 2, 3, 4
),
per AS (SELECT source, req_year, req_quarter, count(*) AS pages, max(n) AS rows FROM per_page GROUP BY 1, 2, 3),
q AS (
  SELECT k.source, CAST(o // 4 AS INTEGER) AS year, CAST(o % 4 + 1 AS INTEGER) AS quarter
  FROM range(103 * 4, 113 * 4 + 3) t(o),
       (VALUES ('balance_sheet_page'), ('cashflow_page'), ('income_page')) k(source)
)
SELECT q.source, q.year, q.quarter, CAST(coalesce(per.pages, 0) AS BIGINT) AS pages,
  CAST(coalesce(per.rows, 0) AS BIGINT) AS data_rows,
  CASE WHEN coalesce(per.rows, 0) > 0 THEN 'success' ELSE 'failed' END AS status
FROM q LEFT JOIN per ON per.source = q.source AND per.req_year = q.year AND per.req_quarter = q.quarter
"""

_ROC = "'^([0-9]{1,3})年([0-9]{1,2})月([0-9]{1,2})日$'"

EXDIVIDEND_RECONCILE_SQL = f"""
WITH rep AS (
  SELECT DISTINCT stock_code,
    try_cast((CAST(regexp_extract(d, {_ROC}, 1) AS INTEGER) + 1911)::VARCHAR || '-'
             || lpad(regexp_extract(d, {_ROC}, 2), 2, '0') || '-' || lpad(regexp_extract(d, {_ROC}, 3), 2, '0') AS DATE)
      AS ex_dividend_date
  FROM (SELECT stock_code, {_strip('ex_dividend_date')} AS d FROM ({EXDIVIDEND_REPORT_LOAD_SQL}))
  WHERE regexp_matches(d, {_ROC})
), span AS (SELECT min(req_date) AS lo, max(req_date) AS hi FROM payloads WHERE source = 'exdividend_report'),
hist AS (
  SELECT DISTINCT stock_code, ex_dividend_date FROM ({DIVIDEND_YIELD_SQL}), span
  WHERE ex_dividend_date BETWEEN span.lo AND span.hi
)
SELECT coalesce(r.stock_code, h.stock_code) AS stock_code, coalesce(r.ex_dividend_date, h.ex_dividend_date) AS ex_dividend_date,
  r.stock_code IS NOT NULL AS in_report, h.stock_code IS NOT NULL AS in_history
FROM (SELECT * FROM rep WHERE ex_dividend_date IS NOT NULL) r
FULL JOIN hist h ON r.stock_code = h.stock_code AND r.ex_dividend_date = h.ex_dividend_date
WHERE r.stock_code IS NULL OR h.stock_code IS NULL
"""

PAYLOAD_QUARANTINE_SQL = f"""
WITH f AS ({_REPORT_LINES}),
bad AS (SELECT DISTINCT payload_id FROM f WHERE {_BAD_LINE}),
r AS ({_STATEMENT_ROWS}),
cash_header AS (SELECT payload_id, cells AS header FROM r WHERE i = 1 AND source = 'cashflow_page'),
p AS (
  SELECT p.*, len(string_split(coalesce(body, ''), '<table')) - 1 AS tables, h.header
  FROM payloads p LEFT JOIN cash_header h USING (payload_id)
),
reasons AS (
  SELECT payload_id, source, CASE
    WHEN body IS NULL OR {_strip('body')} = '' THEN 'empty_body'
    WHEN source IN ('balance_sheet_page', 'cashflow_page', 'income_page') AND tables < 4 THEN 'no_data_table'
    WHEN source = 'exdividend_report' AND tables < 1 THEN 'no_data_table'
    WHEN source = 'industry_page' AND NOT regexp_matches(body, '<select[^>]*name=["'']industry_code["'']') THEN 'no_data_table'
    WHEN source = 'code_list_page' AND NOT regexp_matches(body, '<table[^>]*class=["'']?h4["'']?') THEN 'no_data_table'
    WHEN source = 'company_json' AND NOT (json_valid(body) AND json_type(body) = 'ARRAY'
      AND list_bool_and(list_transform(from_json(body, '["JSON"]'), lambda x: json_type(x) = 'OBJECT'))) THEN 'bad_json'
    WHEN source = 'cashflow_page'
      AND len(list_filter({_CASHFLOW_REQUIRED}, lambda x: NOT list_contains(coalesce(header, []), x))) > 0 THEN 'missing_headers'
    WHEN source = 'quote_report' AND payload_id IN (SELECT payload_id FROM bad) THEN 'bad_number'
  END AS reason
  FROM p
)
SELECT payload_id, source, reason FROM reasons WHERE reason IS NOT NULL
"""

# The streaming loads end in the same tables as their batch counterparts.
QUOTES_STREAM_LOAD_SQL = DAILY_QUOTES_LOAD_SQL
EXDIVIDEND_STREAM_APPEND_SQL = EXDIVIDEND_REPORT_LOAD_SQL
INCOME_STATEMENT_STREAM_REPLACE_SQL = INCOME_STATEMENT_LOAD_SQL

# Fill results over the stored quotes plus the quotes the landed reports add.
DIVIDEND_FILL_STREAM_SQL = (
    f"WITH quotes_after_load AS (SELECT * FROM quotes_daily UNION ALL BY NAME ({DAILY_QUOTES_LOAD_SQL})),\n"
    + DIVIDEND_FILL_SQL.strip()[len("WITH "):].replace("quotes_daily", "quotes_after_load")
)

LOAD_ERROR_LOG_SQL = f"""
WITH f AS ({_REPORT_LINES}),
bad AS (SELECT DISTINCT payload_id FROM f WHERE {_BAD_LINE}),
r AS ({_STATEMENT_ROWS}),
cash_header AS (SELECT payload_id, cells AS header FROM r WHERE i = 1 AND source = 'cashflow_page'),
p AS (
  SELECT p.*, len(string_split(coalesce(body, ''), '<table')) - 1 AS tables,
    list_filter({_CASHFLOW_REQUIRED}, lambda x: NOT list_contains(coalesce(h.header, []), x)) AS missing,
    strftime(req_date, '%Y-%m-%d') AS day
  FROM payloads p LEFT JOIN cash_header h USING (payload_id)
),
e AS (
  SELECT payload_id,
    CASE
      WHEN source = 'quote_report' AND (body IS NULL OR {_strip('body')} = '') THEN 'stock_prices_rawdata'
      WHEN source = 'quote_report' AND payload_id IN (SELECT payload_id FROM bad) THEN 'stock_prices_rawdata'
      WHEN source = 'cashflow_page' AND tables >= 4 AND len(missing) > 0 THEN 'cashflow_statement'
      WHEN source = 'exdividend_report' AND tables < 1 THEN 'dividend_rawdata'
      WHEN source = 'company_json' AND NOT (json_valid(body) AND json_type(body) = 'ARRAY') THEN 'company_info'
    END AS table_name,
    CASE
      WHEN source = 'quote_report' AND (body IS NULL OR {_strip('body')} = '') THEN 'No market report text for ' || day
      WHEN source = 'quote_report' THEN 'Report has a value that is not a number, date: ' || day
      WHEN source = 'cashflow_page' THEN 'Missing headers for ' || req_year || 'Q' || req_quarter || ': '
                                          || array_to_string(missing, ', ')
      WHEN source = 'exdividend_report' THEN 'No table in the ex-dividend report of ' || day
      ELSE 'Company data is not a JSON array, date: ' || day
    END AS error_message
  FROM p
)
SELECT payload_id, table_name, error_message, (SELECT max(fetched_at) FROM payloads) AS logged_at
FROM e WHERE table_name IS NOT NULL
"""

PRICE_CHANGE_CHECK_SQL = """
WITH d AS (
  SELECT record_date, stock_code, ch.close AS close, ch
  FROM (
    SELECT record_date, stock_code,
      arg_max({'close': closing_price, 's': price_change_symbol, 'c': price_change},
              {'a': coalesce(closing_price, '-inf'::DOUBLE), 'b': coalesce(price_change, '-inf'::DOUBLE),
               'c': coalesce(price_change_symbol, '')}) AS ch
    FROM quotes_daily GROUP BY 1, 2
  )
), cal AS (
  SELECT record_date, lag(record_date) OVER (ORDER BY record_date) AS prior_date
  FROM (SELECT DISTINCT record_date FROM d)
), t AS (
  SELECT d.record_date, d.stock_code, cal.prior_date, d.close,
    CASE d.ch.s WHEN 'plus' THEN 1.0 WHEN 'minus' THEN -1.0 END * d.ch.c AS stated_change
  FROM d JOIN cal USING (record_date)
  WHERE d.close IS NOT NULL AND d.ch.s IN ('plus', 'minus')
)
SELECT t.record_date, t.stock_code, t.prior_date, p.close AS prior_close, t.close, t.stated_change,
  t.close - p.close AS computed_change
FROM t JOIN d p ON p.stock_code = t.stock_code AND p.record_date = t.prior_date
WHERE p.close IS NOT NULL AND (t.stated_change IS NULL OR abs((t.close - p.close) - t.stated_change) > 0.005)
"""

COMPANY_INFO_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT req_date FROM payloads WHERE source = 'company_json'),
newest AS (SELECT max(req_date) AS v FROM d),
older AS (SELECT max(req_date) AS v FROM d WHERE req_date < (SELECT v FROM newest)),
recs AS (
  SELECT req_date, fetched_at, payload_id, unnest(from_json(body, '["JSON"]')) AS r,
    generate_subscripts(from_json(body, '["JSON"]'), 1) AS k
  FROM payloads
  WHERE source = 'company_json' AND json_valid(body) AND json_type(body) = 'ARRAY'
    AND list_bool_and(list_transform(from_json(body, '["JSON"]'), lambda x: json_type(x) = 'OBJECT'))
    AND (req_date = (SELECT v FROM newest) OR req_date = (SELECT v FROM older))
),
pick AS (
  SELECT r->>'$.公司代號' AS stock_code,
    arg_max(r, {{'f': fetched_at, 'p': payload_id, 'k': k}}) FILTER (WHERE req_date = (SELECT v FROM older)) AS o,
    arg_max(r, {{'f': fetched_at, 'p': payload_id, 'k': k}}) FILTER (WHERE req_date = (SELECT v FROM newest)) AS n
  FROM recs GROUP BY 1
),
fields AS (
  SELECT stock_code, o, n, unnest(CASE WHEN o IS NULL THEN ['*added*'] WHEN n IS NULL THEN ['*removed*']
    ELSE list_distinct(list_concat(json_keys(o), json_keys(n))) END) AS field
  FROM pick
)
SELECT stock_code, field,
  CASE WHEN field IN ('*added*', '*removed*') THEN NULL ELSE o->>('$."' || field || '"') END AS old_value,
  CASE WHEN field IN ('*added*', '*removed*') THEN NULL ELSE n->>('$."' || field || '"') END AS new_value
FROM fields
WHERE field IN ('*added*', '*removed*')
   OR (field <> '出表日期' AND (o->>('$."' || field || '"')) IS DISTINCT FROM (n->>('$."' || field || '"')))
"""

STATEMENT_RESTATEMENTS_SQL = f"""
WITH r AS ({_STATEMENT_ROWS}),
h AS (SELECT payload_id, cells AS header FROM r WHERE i = 1),
rows AS (
  SELECT r.source, r.req_year, r.req_quarter, r.payload_id, r.fetched_at, h.header, r.cells,
    r.cells[list_position(h.header, '公司 代號')] AS stock_code, r.i
  FROM r JOIN h USING (payload_id) WHERE r.i > 1 AND list_contains(h.header, '公司 代號')
),
last_row AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY payload_id, stock_code ORDER BY i DESC) AS rn FROM rows
    WHERE stock_code IS NOT NULL
  ) WHERE rn = 1
),
paired AS (
  SELECT *, lag(payload_id) OVER w AS earlier_payload_id, lag(header) OVER w AS old_header, lag(cells) OVER w AS old_cells
  FROM last_row
  WINDOW w AS (PARTITION BY source, req_year, req_quarter, stock_code ORDER BY fetched_at, payload_id)
),
cells AS (
  SELECT source, req_year, req_quarter, stock_code, earlier_payload_id, payload_id AS later_payload_id,
    unnest(header) AS h, generate_subscripts(header, 1) AS j, header, cells, old_header, old_cells
  FROM paired WHERE earlier_payload_id IS NOT NULL
)
SELECT source, CAST(req_year AS INTEGER) AS year, CAST(req_quarter AS INTEGER) AS quarter, stock_code, h AS header,
  earlier_payload_id, later_payload_id,
  {_strip("replace(old_cells[list_position(old_header, h)], ',', '')")} AS old_value,
  {_strip("replace(cells[j], ',', '')")} AS new_value
FROM cells
WHERE list_position(header, h) = j AND list_contains(old_header, h)
  AND ({_strip("replace(old_cells[list_position(old_header, h)], ',', '')")}
       IS DISTINCT FROM {_strip("replace(cells[j], ',', '')")})
"""

_HISTORY_ROWS = f"""
  SELECT DISTINCT {_DATE.format(s=_strip('ex_dividend_date'))} AS ex_dividend_date, stock_code,
    CAST(CASE WHEN {_plain(_strip('pre_ex_dividend_close_price'))}
              THEN try_cast({_strip('pre_ex_dividend_close_price')} AS DECIMAL(10,2)) END AS DOUBLE) AS p,
    CASE WHEN regexp_full_match({_strip('fill_days')}, '[+-]?[0-9]+') THEN CAST({_strip('fill_days')} AS INTEGER) END AS stated_days
  FROM dividend_events
  WHERE rights_dividend_value IS NOT NULL AND rights_dividend_value <> '-'
    AND NOT coalesce({_plain(_strip('rights_dividend_value'))}
                     AND try_cast({_strip('rights_dividend_value')} AS DOUBLE) = 0, false)
    AND pre_ex_dividend_close_price IS NOT NULL AND pre_ex_dividend_close_price <> '-'
    AND dropa IS NOT NULL AND dropb IS NOT NULL
"""

FILL_HISTORY_CHECK_SQL = f"""
WITH h AS (SELECT * FROM ({_HISTORY_ROWS}) WHERE ex_dividend_date IS NOT NULL),
ev AS (SELECT stock_code, ex_dividend_date, p FROM h),
cal AS (SELECT DISTINCT record_date FROM quotes_daily),
px AS (SELECT stock_code, record_date, max(highest_price) AS hp FROM quotes_daily GROUP BY 1, 2),
nx AS (
  SELECT stock_code, ex_dividend_date,
    coalesce(lead(ex_dividend_date) OVER (PARTITION BY stock_code ORDER BY ex_dividend_date),
             (SELECT max(record_date) FROM quotes_daily)) AS end_date
  FROM (SELECT DISTINCT stock_code, ex_dividend_date FROM ev)
),
hit AS (
  SELECT e.stock_code, e.ex_dividend_date, e.p, min(x.record_date) AS hit_date
  FROM (SELECT DISTINCT * FROM ev) e JOIN nx USING (stock_code, ex_dividend_date)
  JOIN px x ON x.stock_code = e.stock_code
   AND (x.record_date = e.ex_dividend_date OR (x.record_date > e.ex_dividend_date AND x.record_date < nx.end_date))
   AND x.hp >= e.p - 0.01
  GROUP BY 1, 2, 3
),
days AS (
  SELECT hit.*, 1 + (SELECT count(*) FROM cal WHERE cal.record_date > hit.ex_dividend_date
                     AND cal.record_date <= hit.hit_date) AS td
  FROM hit
),
res AS (
  SELECT h.stock_code, h.ex_dividend_date, h.p, h.stated_days,
    CASE WHEN q.stock_code IS NULL THEN NULL ELSE d.td IS NOT NULL END AS fill_result,
    CAST(CASE WHEN q.stock_code IS NOT NULL THEN d.td END AS INTEGER) AS trading_days
  FROM h
  LEFT JOIN days d ON d.stock_code = h.stock_code AND d.ex_dividend_date = h.ex_dividend_date AND d.p = h.p
  LEFT JOIN (SELECT DISTINCT stock_code FROM quotes_daily) q ON q.stock_code = h.stock_code
)
SELECT stock_code, ex_dividend_date, p AS pre_ex_dividend_close_price, stated_days, fill_result, trading_days
FROM res
WHERE (stated_days IS NULL AND coalesce(fill_result, false))
   OR (stated_days IS NOT NULL AND NOT coalesce(trading_days = stated_days, false))
"""
