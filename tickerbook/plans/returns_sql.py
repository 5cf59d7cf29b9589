"""Plain SQL statements (DuckDB dialect) of the return histories, the health score, the dividend forecast
and the balance-sheet versions.
"""

from tickerbook.plans.history_sql import _DIVIDENDS, _DUE, ADJUSTED_PRICE_HISTORY_SQL, TRAILING_YEAR_RESULTS_SQL
from tickerbook.plans.sql_checks import (
    _BALANCE_HEADERS,
    BALANCE_SHEET_REBUILD_SQL,
    COMPANY_INDUSTRY_JOIN_SQL,
    DIVIDEND_YIELD_SQL,
    INCOME_RATIO_SQL,
    TRADING_CALENDAR_SQL,
)

_RETURNS = f"""
  SELECT * FROM (
    SELECT stock_code, record_date, adjusted_close / lag(adjusted_close) OVER (PARTITION BY stock_code ORDER BY record_date) - 1 AS r
    FROM ({ADJUSTED_PRICE_HISTORY_SQL}) WHERE adjusted_close IS NOT NULL
  ) WHERE r IS NOT NULL
"""

_LISTED_RETURNS = f"SELECT * FROM ({_RETURNS}) WHERE regexp_full_match(stock_code, '[0-9]{{4}}')"

INDUSTRY_RETURN_INDEX_SQL = f"""
WITH m AS (SELECT DISTINCT stock_code, industry_code FROM ({COMPANY_INDUSTRY_JOIN_SQL})),
d AS (
  SELECT industry_code, record_date, count(*) AS companies, avg(r) AS mean
  FROM ({_RETURNS}) JOIN m USING (stock_code) GROUP BY 1, 2
)
SELECT industry_code, record_date, companies, 100 * product(1 + mean) OVER (PARTITION BY industry_code ORDER BY record_date) AS index_level
FROM d
"""

DIVIDEND_EVENT_STUDY_SQL = f"""
WITH c AS ({TRADING_CALENDAR_SQL}), r AS ({_LISTED_RETURNS}),
a AS (SELECT stock_code, day_no, r - avg(r) OVER (PARTITION BY record_date) AS x FROM r JOIN c USING (record_date)),
e AS (
  SELECT stock_code, (SELECT min(day_no) FROM c WHERE record_date >= ex_dividend_date) AS zero
  FROM (SELECT DISTINCT stock_code, ex_dividend_date FROM ({DIVIDEND_YIELD_SQL}))
  WHERE ex_dividend_date >= (SELECT min(record_date) FROM c)
), s AS (
  SELECT day_no - zero AS day, count(*) AS events, avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_samp(x) END AS deviation
  FROM e JOIN a USING (stock_code) WHERE day_no - zero BETWEEN -10 AND 20 GROUP BY 1
)
SELECT CAST(d.day AS INTEGER) AS day, coalesce(events, 0) AS events, round(mean, 8) AS mean_abnormal_return,
  round(sum(coalesce(mean, 0)) OVER (ORDER BY d.day), 8) AS cumulative_abnormal_return, round(mean / (deviation / sqrt(events)), 8) AS t_value
FROM range(-10, 21) d(day) LEFT JOIN s ON s.day = d.day
"""

COMOVING_STOCKS_SQL = f"""
WITH r AS (SELECT * FROM ({_LISTED_RETURNS}) WHERE record_date >= (SELECT max(record_date) FROM quotes_daily) - 364),
p AS (
  SELECT a.stock_code, b.stock_code AS peer_code, round(corr(a.r, b.r), 6) AS correlation, count(*) AS days
  FROM r a JOIN r b ON a.record_date = b.record_date AND a.stock_code <> b.stock_code
  GROUP BY 1, 2 HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT stock_code, peer_code, CAST(rank() OVER (PARTITION BY stock_code ORDER BY correlation DESC) AS INTEGER) AS peer_rank, correlation, days
FROM p QUALIFY peer_rank <= 10
"""

_SIGNS = {
    "profit_positive": "n.profit > 0",
    "cash_positive": "n.cash > 0",
    "cash_above_profit": "n.cash > n.profit",
    "return_up": "n.profit / nullif(n.assets, 0) > o.profit / nullif(o.assets, 0)",
    "debt_down": "n.debt / nullif(n.assets, 0) < o.debt / nullif(o.assets, 0)",
    "liquidity_up": "n.liquid / nullif(n.due, 0) > o.liquid / nullif(o.due, 0)",
    "margin_up": "n.margin > o.margin",
    "turnover_up": "n.revenue / nullif(n.assets, 0) > o.revenue / nullif(o.assets, 0)",
    "no_dilution": "n.equity / nullif(n.share, 0) <= 1.01::DOUBLE * (o.equity / nullif(o.share, 0))",
}

FINANCIAL_HEALTH_SCORE_SQL = f"""
WITH b AS (
  SELECT DISTINCT stock_code, year, quarter, total_assets::DOUBLE AS assets, non_current_liabilities::DOUBLE AS debt, current_assets::DOUBLE AS liquid,
    current_liabilities::DOUBLE AS due, parent_equity::DOUBLE AS equity, reference_net_value::DOUBLE AS share FROM balance_sheets
), t AS (
  SELECT stock_code, year, quarter, trailing_revenue::DOUBLE AS revenue, trailing_net_profit::DOUBLE AS profit,
    trailing_operating_cashflow::DOUBLE AS cash FROM ({TRAILING_YEAR_RESULTS_SQL})
), g AS (SELECT stock_code, year, quarter, max(gross_profit_margin) AS margin FROM ({INCOME_RATIO_SQL}) GROUP BY 1, 2, 3),
k AS (SELECT * FROM b FULL JOIN t USING (stock_code, year, quarter) FULL JOIN g USING (stock_code, year, quarter)),
s AS (
  SELECT n.stock_code, n.year, n.quarter, {', '.join(f'{test} AS {name}' for name, test in _SIGNS.items())}
  FROM k n LEFT JOIN k o ON o.stock_code = n.stock_code AND o.year = n.year - 1 AND o.quarter = n.quarter
  SEMI JOIN b ON b.stock_code = n.stock_code AND b.year = n.year AND b.quarter = n.quarter
)
SELECT *, CAST({' + '.join(f'coalesce({n}, false)::INTEGER' for n in _SIGNS)} AS INTEGER) AS score,
  CAST({' + '.join(f'({n} IS NOT NULL)::INTEGER' for n in _SIGNS)} AS INTEGER) AS known
FROM s
"""

_VALUES = ", ".join(["company_name", *[name for name, _ in _BALANCE_HEADERS]])
_KEY = "stock_code, year, quarter"
# The rebuild's last row per key and fetch instead of its last row per key; its created_at is then that fetch.
_FETCHES = BALANCE_SHEET_REBUILD_SQL.replace("PARTITION BY stock_code, req_year, req_quarter", "PARTITION BY stock_code, req_year, req_quarter, fetched_at")

BALANCE_SHEET_VERSIONS_SQL = f"""
WITH f AS (SELECT *, row({_VALUES}) AS state FROM ({_FETCHES})),
v AS (SELECT * FROM f QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY {_KEY} ORDER BY created_at))
SELECT {_KEY}, CAST(row_number() OVER w AS INTEGER) AS version_no, created_at AS valid_from, lead(created_at) OVER w AS valid_to, {_VALUES}
FROM v WINDOW w AS (PARTITION BY {_KEY} ORDER BY created_at)
"""

DIVIDEND_CUT_FORECAST_SQL = f"""
WITH y AS (SELECT stock_code, CAST(year(ex) AS INTEGER) AS year, CAST(sum(CAST(dividend AS DECIMAL(20,4))) AS DECIMAL(20,4)) AS dividend FROM ({_DIVIDENDS}) GROUP BY 1, 2),
e AS (SELECT stock_code, {_DUE} AS due, trailing_eps AS eps FROM ({TRAILING_YEAR_RESULTS_SQL}) WHERE trailing_eps IS NOT NULL),
r AS (
  SELECT y.*, CASE WHEN y.year < (SELECT max(year) - 1 FROM y) THEN coalesce(n.dividend, 0) < y.dividend END AS was_cut,
    y.dividend::DOUBLE / (SELECT sum(p.dividend)::DOUBLE / count(*) FROM y p WHERE p.stock_code = y.stock_code AND p.year < y.year) AS m,
    (SELECT arg_max(eps, due) FROM e WHERE e.stock_code = y.stock_code AND year(due) <= y.year)::DOUBLE AS eps
  FROM y LEFT JOIN y n ON n.stock_code = y.stock_code AND n.year = y.year + 1 WHERE y.year < (SELECT max(year) FROM y)
), c AS (
  SELECT *, CASE WHEN m IS NULL THEN -1 ELSE (m > 0.8)::INTEGER + (m > 1)::INTEGER + (m > 1.25)::INTEGER END AS k,
    CASE WHEN eps IS NULL THEN -1 WHEN eps <= 0 THEN 4
      ELSE (dividend::DOUBLE / eps > 0.4)::INTEGER + (dividend::DOUBLE / eps > 0.7)::INTEGER + (dividend::DOUBLE / eps > 1)::INTEGER END AS l
  FROM r
), p AS (
  SELECT a.*, count(b.year) AS n, count_if(b.was_cut) / nullif(count(b.year), 0) AS share,
    count_if(b.k = a.k AND b.l = a.l) AS alike, count_if(b.k = a.k AND b.l = a.l AND b.was_cut) AS cuts
  FROM c a LEFT JOIN c b ON b.year < a.year GROUP BY ALL
)
SELECT stock_code, year, dividend, was_cut, CASE WHEN n < 200 THEN share ELSE (cuts + 20 * share) / (alike + 20) END AS cut_probability
FROM p
"""
