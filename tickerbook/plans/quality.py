"""Payload validation: which landed payloads no loader can use, and the error log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerbook.functions import columns as C
from tickerbook.operators.maintenance import error_rows
from tickerbook.plans import statements as S
from tickerbook.sources import payloads as P


def is_json_array(body: Column) -> Column:
    """True when the body is a JSON array (of anything)."""
    starts = F.regexp_replace(body, r"(?U)^\s+", "").startswith("[")
    return F.coalesce(starts & F.from_json(body, "array<string>").isNotNull(), F.lit(False))


def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """One row per payload no loader can use, with the first reason that applies.

    HTML and JSON payloads are judged in one pass with one parse per page;
    market reports are judged from their own lines in a second pass that
    reads only that source.
    """
    blank = C.is_blank("body")
    prof = P.html_profile(F.col("body"), F.col("source"))
    source = F.col("source")
    statement = source.isin(list(P.STATEMENT_SOURCES))
    required = F.array(*[F.lit(h) for h in S.CASHFLOW_REQUIRED])
    missing = F.size(F.filter(required, lambda h: ~F.array_contains(F.col("_p.header"), h))) > 0
    reason = (
        F.when(blank, "empty_body")
        .when(statement & (F.col("_p.tables") < 4), "no_data_table")
        .when((source == "exdividend_report") & ~F.col("_p.first_table"), "no_data_table")
        .when((source == "industry_page") & ~F.col("_p.industry_select"), "no_data_table")
        .when((source == "code_list_page") & ~F.col("_p.h4_table"), "no_data_table")
        .when((source == "company_json") & ~P.is_json_object_array(F.col("body")), "bad_json")
        .when((source == "cashflow_page") & missing, "missing_headers")
    )
    others = (
        payloads.where(source != "quote_report")
        .withColumn("_p", prof)
        .select("payload_id", "source", reason.alias("reason"))
    )
    quotes = P.quote_payload_status(payloads).select(
        "payload_id",
        F.lit("quote_report").alias("source"),
        F.when(F.col("empty"), "empty_body").when(F.col("rejected"), "bad_number").alias("reason"),
    )
    return others.unionByName(quotes).where(F.col("reason").isNotNull())


def load_error_log(payloads: DataFrame, run_ts) -> DataFrame:
    """One error row per payload a loader rejects or finds empty, stamped with the run time.

    Like the quarantine, one pass judges the HTML and JSON payloads and a
    second pass reads only the market reports.
    """
    day = F.date_format("req_date", "yyyy-MM-dd")
    source = F.col("source")
    required = F.array(*[F.lit(h) for h in S.CASHFLOW_REQUIRED])
    missing = F.filter(required, lambda h: ~F.array_contains(F.col("_p.header"), h))
    quarter = F.concat(F.col("req_year").cast("string"), F.lit("Q"), F.col("req_quarter").cast("string"))
    cash = (source == "cashflow_page") & (F.col("_p.tables") >= 4) & (F.size(missing) > 0)
    table = (
        F.when(cash, "cashflow_statement")
        .when((source == "exdividend_report") & ~F.coalesce(F.col("_p.first_table"), F.lit(False)), "dividend_rawdata")
        .when((source == "company_json") & ~is_json_array(F.col("body")), "company_info")
    )
    message = (
        F.when(cash, F.concat(F.lit("Missing headers for "), quarter, F.lit(": "), F.array_join(missing, ", ")))
        .when(table == "dividend_rawdata", P.no_table_message(day))
        .when(table == "company_info", F.concat(F.lit("Company data is not a JSON array, date: "), day))
    )
    others = (
        payloads.where(source.isin("cashflow_page", "exdividend_report", "company_json"))
        .withColumn("_p", P.html_profile(F.col("body"), source))
        .withColumn("_table", table)
        .where(F.col("_table").isNotNull())
        .select(
            "payload_id",
            F.col("_table").alias("table_name"),
            message.alias("error_message"),
            F.lit(run_ts).cast("timestamp_ntz").alias("logged_at"),
        )
    )
    quotes = P.quote_payload_status(payloads)
    q_msg = F.when(F.col("empty"), P.empty_report_message(day)).when(F.col("rejected"), P.rejected_report_message(day))
    return error_rows(quotes.where(q_msg.isNotNull()), "stock_prices_rawdata", q_msg, run_ts).unionByName(others)
