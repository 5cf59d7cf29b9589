"""Declared columns of every stored and derived table.

Names and order follow the loaders' tables; types are fixed here and never
inferred from data.
"""

from __future__ import annotations

KEY = ["stock_code", "year", "quarter"]

BALANCE_AMOUNTS = [
    "current_assets",
    "non_current_assets",
    "total_assets",
    "current_liabilities",
    "non_current_liabilities",
    "total_liabilities",
    "treasury_stock",
    "parent_equity",
    "joint_control_equity",
    "non_control_equity",
    "total_equity",
]
BALANCE_COLUMNS = KEY + ["company_name"] + BALANCE_AMOUNTS + ["reference_net_value", "created_at"]

CASHFLOW_AMOUNTS = [
    "operating_cashflow",
    "investing_cashflow",
    "financing_cashflow",
    "exchange_rate_effect",
    "net_cash_increase",
    "cash_end_of_period",
    "cash_beginning_of_period",
]
CASHFLOW_COLUMNS = KEY + ["company_name"] + CASHFLOW_AMOUNTS + ["created_at"]

# The 28 income-statement amounts, in the order of the page's columns 3 to 30.
INCOME_AMOUNTS = [
    "operating_revenue",
    "operating_cost",
    "gross_profit",
    "unrealized_sales_profit",
    "realized_sales_profit",
    "net_gross_profit",
    "operating_expenses",
    "net_other_gains_losses",
    "operating_profit",
    "non_operating_income",
    "profit_before_tax",
    "income_tax_expense",
    "profit_continuing_ops",
    "profit_discontinued_ops",
    "profit_nci_before_consolidation",
    "net_profit",
    "other_comprehensive_income",
    "comprehensive_income_nci_before_consolidation",
    "total_comprehensive_income",
    "net_profit_parent",
    "net_profit_joint_control",
    "net_profit_nci",
    "comprehensive_income_parent",
    "comprehensive_income_joint_control",
    "comprehensive_income_nci",
    "basic_eps",
    "bio_assets_original_gains",
    "bio_assets_fair_value_changes",
]
INCOME_COLUMNS = KEY + ["company_name"] + INCOME_AMOUNTS

# The 16 quoted fields of a market-report line, then the free-text 17th piece.
QUOTE_FIELDS = [
    "stock_code",
    "stock_name",
    "transaction_volume",
    "transaction_count",
    "transaction_amount",
    "opening_price",
    "highest_price",
    "lowest_price",
    "closing_price",
    "price_change_symbol",
    "price_change",
    "last_bid_price",
    "last_bid_volume",
    "last_ask_price",
    "last_ask_volume",
    "pe_ratio",
]
QUOTE_NUMERIC = [
    "transaction_volume",
    "transaction_count",
    "transaction_amount",
    "opening_price",
    "highest_price",
    "lowest_price",
    "closing_price",
    "price_change",
    "last_bid_price",
    "last_bid_volume",
    "last_ask_price",
    "last_ask_volume",
]
QUOTE_COLUMNS = ["record_date"] + QUOTE_FIELDS + ["additional_info"]

# The 15 columns of the daily ex-dividend report, in page order.
EXDIVIDEND_COLUMNS = [
    "ex_dividend_date",
    "stock_code",
    "stock_name",
    "pre_ex_dividend_close_price",
    "ex_dividend_reference_price",
    "rights_dividend_value",
    "rights_or_dividend",
    "upper_limit_price",
    "lower_limit_price",
    "opening_reference_price",
    "dividend_deduction_reference_price",
    "detailed_info",
    "latest_report_period",
    "latest_report_net_value",
    "latest_report_earnings",
]

# Dividend-history fields and their 0-based div positions inside one list item.
DIVIDEND_HISTORY_FIELDS = [
    ("payout_year", 1),
    ("dividend_period", 2),
    ("rights_dividend_value", 4),
    ("dropa", 5),
    ("yield_percent", 6),
    ("pre_ex_dividend_close_price", 7),
    ("ex_dividend_date", 8),
    ("dropb", 9),
    ("fill_end_date", 10),
    ("fill_marker", 11),
    ("fill_days", 12),
]
DIVIDEND_HISTORY_COLUMNS = ["stock_code"] + [name for name, _ in DIVIDEND_HISTORY_FIELDS]

COMPANY_COLUMNS = [
    "report_date",
    "stock_code",
    "company_name",
    "company_abbreviation",
    "foreign_registration",
    "industry",
    "business_id",
    "founded_date",
    "listed_date",
]

ERROR_LOG_COLUMNS = ["payload_id", "table_name", "error_message", "logged_at"]

PAYLOAD_SCHEMA = (
    "payload_id bigint, source string, fetched_at timestamp_ntz, req_year int, "
    "req_quarter int, req_date date, req_code string, body string"
)


def _ddl(columns: list[str], kinds: dict[str, str], other: str) -> str:
    return ", ".join(f"{c} {kinds.get(c, other)}" for c in columns)


_KEY_KINDS = {"stock_code": "string", "year": "int", "quarter": "int", "company_name": "string", "created_at": "timestamp_ntz"}

# Declared types of the tables that loads write to.
BALANCE_SCHEMA = _ddl(BALANCE_COLUMNS, _KEY_KINDS | {"reference_net_value": "decimal(10,2)"}, "decimal(20,2)")
CASHFLOW_SCHEMA = _ddl(CASHFLOW_COLUMNS, _KEY_KINDS, "decimal(20,2)")
QUOTE_SCHEMA = _ddl(QUOTE_COLUMNS, {"record_date": "date"} | {c: "double" for c in QUOTE_NUMERIC}, "string")
DIVIDEND_HISTORY_SCHEMA = _ddl(DIVIDEND_HISTORY_COLUMNS, {}, "string")
