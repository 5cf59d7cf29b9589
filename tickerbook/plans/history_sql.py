"""Plain SQL statements (DuckDB dialect) of the histories, checks and refreshes; see :mod:`tickerbook.plans.sql_checks`."""

from tickerbook.plans.sql_checks import (
    _DEBT_COLUMNS,
    BALANCE_SHEET_LOAD_SQL,
    CASHFLOW_RATIO_SQL,
    CASHFLOW_STATEMENT_LOAD_SQL,
    DIVIDEND_YIELD_SQL,
    INCOME_RATIO_SQL,
    INCOME_STATEMENT_LOAD_SQL,
    _plain,
    _strip,
    dividend_yields,
)

_CLOSES = """
  SELECT record_date, stock_code, max(CASE WHEN isfinite(closing_price) AND closing_price > 0 THEN closing_price END) AS close
  FROM quotes_daily GROUP BY 1, 2
"""

_DIVIDENDS = f"""
  SELECT stock_code, ex_dividend_date AS ex, sum(rights_dividend_value) AS dividend
  FROM (SELECT DISTINCT stock_code, ex_dividend_date, rights_dividend_value FROM ({DIVIDEND_YIELD_SQL}) WHERE rights_dividend_value > 0)
  GROUP BY 1, 2
"""

ADJUSTED_PRICE_HISTORY_SQL = f"""
WITH c AS ({_CLOSES}), known AS (SELECT * FROM c WHERE close IS NOT NULL), d AS ({_DIVIDENDS}),
f AS (
  SELECT d.stock_code, d.ex,
    1 - d.dividend / (SELECT arg_max(k.close, k.record_date) FROM known k WHERE k.stock_code = d.stock_code AND k.record_date < d.ex) AS factor
  FROM d WHERE d.ex <= (SELECT max(k.record_date) FROM known k WHERE k.stock_code = d.stock_code)
)
SELECT c.record_date, c.stock_code, any_value(c.close) AS close,
  any_value(c.close) * coalesce(product(f.factor), 1) AS adjusted_close
FROM c LEFT JOIN f ON f.stock_code = c.stock_code AND f.ex > c.record_date AND f.factor > 0
GROUP BY 1, 2
"""

_AMOUNTS = {"revenue": "operating_revenue", "net_profit": "net_profit", "eps": "basic_eps", "operating_cashflow": "operating_cashflow"}


def _number(column: str) -> str:
    value = f"try_cast({column} AS DOUBLE)"
    return f"CASE WHEN {_plain(column)} AND isfinite({value}) THEN CAST({column} AS DECIMAL(20,2)) END"


def _results(name: str) -> str:
    return f"""
    CAST(CASE WHEN a.quarter = 1 THEN a.{name} ELSE a.{name} - p.{name} END AS DECIMAL(20,2)) AS quarter_{name},
    CAST(CASE WHEN a.quarter = 4 THEN a.{name} ELSE a.{name} + e.{name} - s.{name} END AS DECIMAL(20,2)) AS trailing_{name}"""


_TRAILING = f"""
WITH stated AS (
  SELECT stock_code, year, quarter, {', '.join(f"{_number(c)} AS {n}" for n, c in list(_AMOUNTS.items())[:3])},
    CAST(NULL AS DECIMAL(20,2)) AS operating_cashflow FROM income_statements
  UNION ALL SELECT stock_code, year, quarter, NULL, NULL, NULL, operating_cashflow FROM cashflow_statements
), amounts AS (
  SELECT stock_code, year, quarter, {', '.join(f"CASE WHEN count(DISTINCT {n}) = 1 THEN max({n}) END AS {n}" for n in _AMOUNTS)}
  FROM stated GROUP BY 1, 2, 3
)
SELECT a.stock_code, a.year, a.quarter, {', '.join(_results(n) for n in _AMOUNTS)}
FROM amounts a
LEFT JOIN amounts p ON p.stock_code = a.stock_code AND p.year = a.year AND p.quarter = a.quarter - 1
LEFT JOIN amounts e ON e.stock_code = a.stock_code AND e.year = a.year - 1 AND e.quarter = 4
LEFT JOIN amounts s ON s.stock_code = a.stock_code AND s.year = a.year - 1 AND s.quarter = a.quarter
"""

TRAILING_YEAR_RESULTS_SQL = f"""
SELECT stock_code, year, quarter, {', '.join(f'quarter_{n}' for n in _AMOUNTS)}, {', '.join(f'trailing_{n}' for n in _AMOUNTS)}
FROM ({_TRAILING})
"""

_DUE = """
  CASE quarter WHEN 1 THEN make_date(year + 1911, 5, 15) WHEN 2 THEN make_date(year + 1911, 8, 14)
    WHEN 3 THEN make_date(year + 1911, 11, 14) WHEN 4 THEN make_date(year + 1912, 3, 31) END
"""

VALUATION_HISTORY_SQL = f"""
WITH c AS (SELECT * FROM ({_CLOSES}) WHERE stock_code IN (SELECT stock_code FROM balance_sheets)),
d AS ({_DIVIDENDS}),
b AS (SELECT stock_code, {_DUE} AS due, CAST(reference_net_value AS DOUBLE) AS book FROM balance_sheets),
e AS (SELECT stock_code, {_DUE} AS due, CAST(trailing_eps AS DOUBLE) AS eps FROM ({_TRAILING}) WHERE trailing_eps IS NOT NULL),
v AS (
  SELECT c.*,
    (SELECT arg_max(eps, due) FROM e WHERE e.stock_code = c.stock_code AND e.due < c.record_date) AS eps,
    (SELECT arg_max(book, due) FROM b WHERE b.stock_code = c.stock_code AND b.due < c.record_date) AS book,
    (SELECT sum(dividend) FROM d WHERE d.stock_code = c.stock_code AND d.ex BETWEEN c.record_date - 364 AND c.record_date) AS dividends
  FROM c
)
SELECT record_date, stock_code, close, CASE WHEN eps > 0 THEN close / eps END AS price_to_earnings,
  CASE WHEN book > 0 THEN close / book END AS price_to_book, 100 * coalesce(dividends, 0) / close AS dividend_yield
FROM v
"""

DIVIDEND_YIELD_BACKTEST_SQL = f"""
WITH p AS (
  SELECT stock_code, year(record_date) AS y, arg_max(adjusted_close, record_date) AS price
  FROM ({ADJUSTED_PRICE_HISTORY_SQL}) WHERE adjusted_close IS NOT NULL GROUP BY 1, 2
), d AS (
  SELECT stock_code, year(ex_dividend_date) AS y, round(avg(dividend_yield), 6) AS dy
  FROM ({DIVIDEND_YIELD_SQL}) WHERE dividend_yield IS NOT NULL GROUP BY 1, 2
), held AS (
  SELECT d.y + 1 AS year, d.stock_code, dy, b.price / a.price - 1 AS r
  FROM d JOIN p a ON a.stock_code = d.stock_code AND a.y = d.y JOIN p b ON b.stock_code = d.stock_code AND b.y = d.y + 1
), g AS (
  SELECT *, 1 + 5 * (rank() OVER (PARTITION BY year ORDER BY dy DESC) - 1) // count(*) OVER (PARTITION BY year) AS yield_group FROM held
), m AS (
  SELECT CAST(year AS INTEGER) AS year, CAST(yield_group AS INTEGER) AS yield_group, count(*) AS stocks,
    avg(dy) AS avg_dividend_yield, avg(r) AS mean_return
  FROM g GROUP BY 1, 2
)
SELECT *, product(1 + mean_return) OVER (PARTITION BY yield_group ORDER BY year) AS growth FROM m
"""

_STATED = _strip(f"regexp_replace({_strip('yield_percent')}, '%$', '')")

YIELD_PERCENT_CHECK_SQL = f"""
WITH e AS (SELECT DISTINCT * REPLACE ({_STATED} AS yield_percent) FROM ({dividend_yields(', yield_percent')})),
n AS (
  SELECT *, CAST(yield_percent AS DECIMAL(30,10)) AS stated FROM e
  WHERE regexp_full_match(yield_percent, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
)
SELECT DISTINCT stock_code, ex_dividend_date, pre_ex_dividend_close_price, rights_dividend_value, dividend_yield,
  CAST(stated AS DOUBLE) AS stated_yield
FROM n WHERE dividend_yield IS NULL OR abs(CAST(dividend_yield AS DECIMAL(30,10)) - stated) > 0.005
"""

_MEASURES = f"""
  SELECT stock_code, year, quarter, measure, max(CAST(value AS DOUBLE)) AS value FROM (
    SELECT stock_code, year, quarter, unnest(['debt_to_assets_ratio', 'current_ratio']) AS measure,
      unnest([CAST(debt_to_assets_ratio AS DOUBLE), CAST(current_ratio AS DOUBLE)]) AS value FROM ({_DEBT_COLUMNS})
    UNION ALL SELECT stock_code, year, quarter, 'cashflow_ratio', CAST(cashflow_ratio AS DOUBLE)
      FROM ({CASHFLOW_RATIO_SQL.replace('WHERE c.year >= 103', '')})
    UNION ALL SELECT stock_code, year, quarter, unnest(['gross_profit_margin', 'operating_profit_margin', 'net_profit_margin']),
      unnest([gross_profit_margin, operating_profit_margin, net_profit_margin]) FROM ({INCOME_RATIO_SQL})
  ) WHERE stock_code IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def _updated(sql: str, *tables: str) -> str:
    """The statement with ``new_`` before the names of the given tables."""
    for name in tables:
        sql = sql.replace(f"{name} ", f"new_{name} ").replace(f"{name}\n", f"new_{name}\n").replace(f"{name})", f"new_{name})")
    return sql


NIGHTLY_STATEMENT_REFRESH_SQL = f"""
WITH new_balance_sheets AS ({BALANCE_SHEET_LOAD_SQL}), new_cashflow_statements AS ({CASHFLOW_STATEMENT_LOAD_SQL}),
new_income_statements AS ({INCOME_STATEMENT_LOAD_SQL}),
o AS ({_MEASURES}), n AS ({_updated(_MEASURES, 'balance_sheets', 'cashflow_statements', 'income_statements')})
SELECT coalesce(o.stock_code, n.stock_code) AS stock_code, coalesce(o.year, n.year) AS year, coalesce(o.quarter, n.quarter) AS quarter,
  coalesce(o.measure, n.measure) AS measure, o.value AS old_value, n.value AS new_value
FROM o FULL JOIN n ON o.stock_code = n.stock_code AND o.measure = n.measure
  AND o.year IS NOT DISTINCT FROM n.year AND o.quarter IS NOT DISTINCT FROM n.quarter
WHERE o.value IS NULL OR n.value IS NULL OR abs(n.value - o.value) > 0.00005
"""


def _changes(statement: str, table: str, updated: str) -> str:
    """Per quarter of the updated table, the keys that were added, changed or left as they were."""
    return f"""
  SELECT '{statement}' AS statement, n.year, n.quarter, count_if(o.year IS NULL) AS added,
    count_if(o.year IS NOT NULL AND o IS DISTINCT FROM n) AS changed, count_if(o IS NOT DISTINCT FROM n) AS unchanged
  FROM (SELECT * EXCLUDE (created_at) FROM ({updated})) n
  LEFT JOIN (SELECT * EXCLUDE (created_at) FROM {table}) o
    ON o.stock_code = n.stock_code AND o.year = n.year AND o.quarter = n.quarter
  GROUP BY 2, 3
"""


CHANGED_QUARTERS_REFRESH_SQL = f"""
SELECT statement, year, quarter, CAST(added AS BIGINT) AS added, CAST(changed AS BIGINT) AS changed,
  CAST(unchanged AS BIGINT) AS unchanged, added + changed > 0 AS rewritten
FROM ({_changes('balance_sheet', 'balance_sheets', BALANCE_SHEET_LOAD_SQL)}
  UNION ALL {_changes('cashflow_statement', 'cashflow_statements', CASHFLOW_STATEMENT_LOAD_SQL)})
"""
