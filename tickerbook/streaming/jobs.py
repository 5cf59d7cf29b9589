"""Streaming jobs: keep the stored tables current as payloads land.

Every job takes ``(spark, data_dir)`` like the batch jobs: ``data_dir`` holds
the stored tables and, by default, the landed payload file(s). ``landing_dir``
points the stream at another landing folder and ``run_dir`` names the folder
holding the checkpoint and state; reusing a ``run_dir`` resumes a stopped job
where it ended. Each job runs until it has caught up with what has landed and
returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook import schemas
from tickerbook.operators import store
from tickerbook.operators.maintenance import error_rows, new_rows
from tickerbook.plans import dividends as D
from tickerbook.plans import quotes as QT
from tickerbook.plans import statements as S
from tickerbook.sources import payloads as P
from tickerbook.sources.tables import read_table, table_path
from tickerbook.streaming.incremental import (
    CandidateLog,
    StateTable,
    payload_stream,
    read_parts,
    run_until_caught_up,
    write_batch_part,
)

QUOTE_ORDER = ["fetched_at", "payload_id", "line_no"]
ROW_ORDER = ["fetched_at", "payload_id", "row_no"]
ERROR_SCHEMA = "payload_id bigint, table_name string, error_message string, logged_at timestamp_ntz"
# Micro-batches between compactions of a candidate log.
COMPACT_EVERY = 20


def _stream(spark, data_dir, landing_dir, sources, max_files_per_trigger):
    """The payload stream: ``landing_dir``, else the data folder's payload table.

    The payload table may be one Parquet file (streamed from its folder with a
    file-name filter) or a folder of part files (streamed as is).
    """
    if landing_dir is not None:
        return payload_stream(spark, landing_dir, None, max_files_per_trigger, sources)
    table = table_path(data_dir, "payloads")
    if store.is_directory(spark, table):
        return payload_stream(spark, table, None, max_files_per_trigger, sources)
    return payload_stream(spark, data_dir, "payloads.parquet", max_files_per_trigger, sources)


def _run_dir(spark, name, run_dir):
    return run_dir or store.new_run_folder(spark, name)


def _batch_time():
    return F.localtimestamp()


# ---------------------------------------------------------------- quotes


def _no_payloads(spark) -> DataFrame:
    return spark.createDataFrame([], schemas.PAYLOAD_SCHEMA)


def _quote_candidates(batch: DataFrame, original: DataFrame) -> DataFrame:
    rows = QT.parsed_quotes(batch)
    fresh = new_rows(P.pick_latest(rows, QT.QUOTE_KEY, QUOTE_ORDER), original, QT.QUOTE_KEY, "record_date")
    return fresh.select(*schemas.QUOTE_COLUMNS, *QUOTE_ORDER)


def _quote_handler(log: CandidateLog, original: DataFrame, errors_dir: str, after=None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(_quote_candidates(batch, original), batch_id)
        status = P.quote_payload_status(batch)
        day = F.date_format("req_date", "yyyy-MM-dd")
        message = F.when(F.col("empty"), P.empty_report_message(day)).when(
            F.col("rejected"), F.concat(F.lit("Report has a value that is not a number, date: "), day)
        )
        errors = error_rows(status.where(message.isNotNull()), "stock_prices_rawdata", message, _batch_time())
        write_batch_part(errors, errors_dir, batch_id)
        if after is not None:
            after(batch_id)

    return handle


def _appended_quotes(spark, log: CandidateLog) -> DataFrame:
    """The quotes appended so far: per (date, stock), the latest fetched candidate."""
    return P.pick_latest(log.rows(spark), QT.QUOTE_KEY, QUOTE_ORDER).select(*schemas.QUOTE_COLUMNS)


def _latest_quote_candidates(rows: DataFrame) -> DataFrame:
    return P.pick_latest(rows, QT.QUOTE_KEY, QUOTE_ORDER)


def _quote_log(spark, run: str, original: DataFrame, compact_every: int) -> CandidateLog:
    empty = _quote_candidates(_no_payloads(spark), original)
    return CandidateLog(f"{run}/appended", empty, _latest_quote_candidates, compact_every)


def quotes_stream_load(
    spark, data_dir, landing_dir=None, run_dir=None, max_files_per_trigger=None, compact_every=COMPACT_EVERY
) -> DataFrame:
    """Quotes appended to the stored table as market reports land (one row per new (date, stock))."""
    run = _run_dir(spark, "quotes_stream_load", run_dir)
    original = read_table(spark, data_dir, "quotes_daily")
    log = _quote_log(spark, run, original, compact_every)
    stream = _stream(spark, data_dir, landing_dir, ("quote_report",), max_files_per_trigger)
    run_until_caught_up(stream, _quote_handler(log, original, f"{run}/errors"), f"{run}/checkpoint")
    return _appended_quotes(spark, log)


def refresh_fill(previous: DataFrame, yields: DataFrame, quotes: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fill results after ``fresh`` quotes joined ``quotes``, recomputing only what they can change.

    New days can only change an event whose search reaches them: the stock's
    latest event (its search ends at the market's last date), an event whose
    next ex-date is on or after the earliest new day, and any event of a stock
    that had no quotes before (it was (NULL, NULL)). This set is closed under
    "next event of the same stock", so each recomputed search sees its true end.
    """
    first_new = fresh.agg(F.min("record_date")).scalar()
    ends = D.next_exdividend_date(yields)
    by_days = ends.where(
        F.col("next_ex_dividend_date").isNull() | (F.col("next_ex_dividend_date") >= first_new)
    ).select("stock_code", "ex_dividend_date")
    newly_quoted = (
        previous.where(F.col("fill_result").isNull())
        .join(fresh.select("stock_code").distinct(), "stock_code", "left_semi")
        .select("stock_code", "ex_dividend_date")
    )
    affected = by_days.unionByName(newly_quoted).distinct()
    kept = previous.join(affected, ["stock_code", "ex_dividend_date"], "left_anti")
    redone = D.dividend_fill(yields.join(affected, ["stock_code", "ex_dividend_date"], "left_semi"), quotes)
    return kept.unionByName(redone)


def dividend_fill_stream(
    spark, data_dir, landing_dir=None, run_dir=None, max_files_per_trigger=None, compact_every=COMPACT_EVERY
) -> DataFrame:
    """Dividend fill results brought up to date after every micro-batch of new market reports."""
    run = _run_dir(spark, "dividend_fill_stream", run_dir)
    original = read_table(spark, data_dir, "quotes_daily")
    yields = D.dividend_yield(read_table(spark, data_dir, "dividend_events"))
    log = _quote_log(spark, run, original, compact_every)
    fills = StateTable(f"{run}/fill")

    def refresh(batch_id: int) -> None:
        quotes = original.unionByName(_appended_quotes(spark, log))
        previous = fills.before(spark, batch_id)
        if previous is None:
            fills.write(D.dividend_fill(yields, quotes), batch_id)
        else:
            fresh = log.part(spark, batch_id).select(*schemas.QUOTE_COLUMNS)
            fills.write(refresh_fill(previous, yields, quotes, fresh), batch_id)

    stream = _stream(spark, data_dir, landing_dir, ("quote_report",), max_files_per_trigger)
    run_until_caught_up(stream, _quote_handler(log, original, f"{run}/errors", refresh), f"{run}/checkpoint")
    latest = fills.latest(spark)
    return latest if latest is not None else D.dividend_fill(yields, original)


# ---------------------------------------------------------------- keyed statements


def _statement_candidates(batch: DataFrame, parse, values: list[str]) -> DataFrame:
    fresh = P.pick_latest(parse(batch), schemas.KEY, ROW_ORDER)
    return fresh.select(*schemas.KEY, *values, *ROW_ORDER, _batch_time().alias("created_at"))


def _order_key():
    """Fetch order of a candidate; stored rows (no fetch) come first."""
    return F.struct(
        F.coalesce("fetched_at", F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")),
        F.coalesce("payload_id", F.lit(-1).cast("bigint")),
        F.coalesce("row_no", F.lit(-1)),
    )


def _reduce_statement_candidates(rows: DataFrame) -> DataFrame:
    """Per key: the values of the newest fetch and the earliest write time."""
    values = [c for c in rows.columns if c not in schemas.KEY and c != "created_at"]
    merged = rows.groupBy(*schemas.KEY).agg(
        F.max_by(F.struct(*values), _order_key()).alias("_w"), F.min("created_at").alias("created_at")
    )
    return merged.select(*schemas.KEY, *[F.col(f"_w.{c}").alias(c) for c in values], "created_at").select(*rows.columns)


def _statement_table(spark, stored: DataFrame, log: CandidateLog, columns: list[str]) -> DataFrame:
    """Stored rows overlaid with the newest fetched candidate per key; stored created_at is kept."""
    values = [c for c in columns if c not in schemas.KEY and c != "created_at"]
    seed = stored.select(
        *schemas.KEY,
        *values,
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.lit(None).cast("bigint").alias("payload_id"),
        F.lit(None).cast("int").alias("row_no"),
        "created_at",
        F.lit(1).alias("_stored"),
    )
    both = seed.unionByName(log.rows(spark).withColumn("_stored", F.lit(0)))
    order = _order_key()
    created = F.coalesce(F.min(F.when(F.col("_stored") == 1, F.col("created_at"))), F.min("created_at"))
    merged = both.groupBy(*schemas.KEY).agg(F.max_by(F.struct(*values), order).alias("_w"), created.alias("created_at"))
    return merged.select(*schemas.KEY, *[F.col(f"_w.{c}").alias(c) for c in values], "created_at").select(*columns)


def _statement_stream(
    spark, data_dir, name, stored_name, source, parse, columns, errors, landing_dir, run_dir, max_files, compact_every
):
    run = _run_dir(spark, name, run_dir)
    stored = read_table(spark, data_dir, stored_name)
    values = [c for c in columns if c not in schemas.KEY and c != "created_at"]
    empty = _statement_candidates(_no_payloads(spark), parse, values)
    log = CandidateLog(f"{run}/candidates", empty, _reduce_statement_candidates, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(_statement_candidates(batch, parse, values), batch_id)
        if errors is not None:
            write_batch_part(errors(batch), f"{run}/errors", batch_id)

    run_until_caught_up(_stream(spark, data_dir, landing_dir, (source,), max_files), handle, f"{run}/checkpoint")
    return _statement_table(spark, stored, log, columns)


def balance_sheet_stream_upsert(
    spark, data_dir, landing_dir=None, run_dir=None, max_files_per_trigger=None, compact_every=COMPACT_EVERY
):
    """The stored balance sheet kept current by upserting pages as they land, newest fetch winning."""
    return _statement_stream(
        spark, data_dir, "balance_sheet_stream_upsert", "balance_sheets", "balance_sheet_page",
        S.balance_sheet_rows, schemas.BALANCE_COLUMNS, None, landing_dir, run_dir, max_files_per_trigger,
        compact_every,
    )


def _cashflow_errors(batch: DataFrame) -> DataFrame:
    pages = S.cashflow_pages(batch).where(F.size("missing_headers") > 0)
    message = F.concat(F.lit("Missing headers: "), F.array_join("missing_headers", ", "))
    return error_rows(pages, "cashflow_statement", message, _batch_time())


def cashflow_stream_upsert(
    spark, data_dir, landing_dir=None, run_dir=None, max_files_per_trigger=None, compact_every=COMPACT_EVERY
):
    """The stored cash-flow statement kept current from valid pages as they land."""
    return _statement_stream(
        spark, data_dir, "cashflow_stream_upsert", "cashflow_statements", "cashflow_page",
        S.cashflow_rows, schemas.CASHFLOW_COLUMNS, _cashflow_errors, landing_dir, run_dir, max_files_per_trigger,
        compact_every,
    )


# ---------------------------------------------------------------- income and ex-dividend


def _income_candidates(batch: DataFrame) -> DataFrame:
    pages = S.income_pages(batch, latest_only=False).where(F.col("width") == S.INCOME_WIDTH)
    rows = S.income_rows(pages).select(*schemas.INCOME_COLUMNS, *ROW_ORDER)
    # Row 0 stands for the page itself: a valid page without rows still empties its quarter.
    page = pages.select("year", "quarter", "fetched_at", "payload_id", F.lit(0).alias("row_no"))
    return rows.unionByName(page, allowMissingColumns=True)


def _newest_page_rows(rows: DataFrame) -> DataFrame:
    """Rows of each quarter's newest page (by fetch time, then payload id).

    The page is picked per (year, quarter), NULL request fields included, and
    its rows are kept by payload id, so no key is lost to a NULL equi-join.
    """
    newest = rows.groupBy("year", "quarter").agg(F.max(F.struct("fetched_at", "payload_id")).alias("_p"))
    # One row per quarter with a valid page: bounded by the number of quarters.
    return rows.join(F.broadcast(newest.select(F.col("_p.payload_id").alias("payload_id"))), "payload_id", "left_semi")


def income_statement_stream_replace(
    spark, data_dir, landing_dir=None, run_dir=None, max_files_per_trigger=None, compact_every=COMPACT_EVERY
):
    """The income table with each quarter replaced by its newest valid page as pages land."""
    run = _run_dir(spark, "income_statement_stream_replace", run_dir)
    log = CandidateLog(f"{run}/candidates", _income_candidates(_no_payloads(spark)), _newest_page_rows, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(_income_candidates(batch), batch_id)

    stream = _stream(spark, data_dir, landing_dir, ("income_page",), max_files_per_trigger)
    run_until_caught_up(stream, handle, f"{run}/checkpoint")
    return _newest_page_rows(log.rows(spark)).where("row_no > 0").select(*schemas.INCOME_COLUMNS)


def exdividend_stream_append(spark, data_dir, landing_dir=None, run_dir=None, max_files_per_trigger=None):
    """Rows of daily ex-dividend reports appended as reports land, each payload exactly once."""
    run = _run_dir(spark, "exdividend_stream_append", run_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_part(QT.exdividend_report_load(batch), f"{run}/rows", batch_id)
        write_batch_part(QT.exdividend_errors(batch, _batch_time()), f"{run}/errors", batch_id)

    stream = _stream(spark, data_dir, landing_dir, ("exdividend_report",), max_files_per_trigger)
    run_until_caught_up(stream, handle, f"{run}/checkpoint")
    schema = ", ".join(f"{c} string" for c in schemas.EXDIVIDEND_COLUMNS)
    return read_parts(spark, f"{run}/rows", schemas.EXDIVIDEND_COLUMNS, schema)


def error_log(spark: SparkSession, run_dir: str) -> DataFrame:
    """Error rows a streaming job recorded in ``run_dir``."""
    return read_parts(spark, f"{run_dir}/errors", ["payload_id", "table_name", "error_message", "logged_at"], ERROR_SCHEMA)
