"""Readers for the stored tables and the payload landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerbook import schemas

STORED_TABLES = (
    "payloads",
    "quotes_daily",
    "balance_sheets",
    "cashflow_statements",
    "income_statements",
    "dividend_events",
)


def table_path(data_dir: str, name: str) -> str:
    """Path of a table in a data folder: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table of ``data_dir`` (``<name>.parquet``), with its declared columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    declared = {
        "balance_sheets": schemas.BALANCE_COLUMNS,
        "cashflow_statements": schemas.CASHFLOW_COLUMNS,
        "income_statements": schemas.INCOME_COLUMNS,
        "quotes_daily": schemas.QUOTE_COLUMNS,
        "dividend_events": schemas.DIVIDEND_HISTORY_COLUMNS,
    }.get(name)
    return df.select(*declared) if declared else df


def read_csv_table(spark: SparkSession, path: str, schema: str, header: bool = False) -> DataFrame:
    """An intermediate CSV table (UTF-8) read with a declared schema, never inferred."""
    return spark.read.schema(schema).option("header", str(header).lower()).option("encoding", "UTF-8").csv(path)


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payload landing table with its declared schema."""
    df = spark.read.parquet(table_path(data_dir, "payloads"))
    return df.selectExpr(*[f"cast({c.split()[0]} as {c.split()[1]}) as {c.split()[0]}" for c in schemas.PAYLOAD_SCHEMA.split(", ")])
