"""Streaming loads over several landing files arriving out of fetch order."""

import os
import tempfile

from pyspark.sql import functions as F

from tickerbook import jobs
from tickerbook.streaming import jobs as SJ


def _landing(spark, data_dir, parts=4):
    """Writes the payloads as several files whose order differs from fetch order."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    payloads = spark.read.parquet(os.path.join(data_dir, "payloads.parquet"))
    bucket = (F.xxhash64("payload_id") % parts + parts) % parts
    for i in range(parts):
        payloads.where(bucket == i).coalesce(1).write.parquet(f"{root}/landing/part{i}")
    # A flat folder of files: move each part file up one level.
    landing = f"{root}/flat"
    os.makedirs(landing)
    for i in range(parts):
        folder = f"{root}/landing/part{i}"
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(landing, f"p{i}-{name}"))
    return root, landing


def _same(a, b):
    cols = [c for c in a.columns if c != "created_at"]
    return a.select(*cols).exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_streams_equal_batch_jobs(spark, mid_dir):
    root, landing = _landing(spark, mid_dir)
    pairs = [
        (SJ.quotes_stream_load, jobs.daily_quotes_load),
        (SJ.balance_sheet_stream_upsert, jobs.balance_sheet_load),
        (SJ.cashflow_stream_upsert, jobs.cashflow_statement_load),
        (SJ.exdividend_stream_append, jobs.exdividend_report_load),
        (SJ.income_statement_stream_replace, jobs.income_statement_load),
    ]
    for stream_job, batch_job in pairs:
        run = f"{root}/{stream_job.__name__}"
        kwargs = {} if stream_job is SJ.exdividend_stream_append else {"compact_every": 2}
        got = stream_job(spark, mid_dir, landing_dir=landing, run_dir=run, max_files_per_trigger=1, **kwargs)
        assert _same(got, batch_job(spark, mid_dir)), stream_job.__name__
        # A restart over the same checkpoint finds nothing new and changes nothing.
        again = stream_job(spark, mid_dir, landing_dir=landing, run_dir=run, max_files_per_trigger=1, **kwargs)
        assert _same(again, got), stream_job.__name__


def test_fill_stream_sees_new_days(spark, mid_dir):
    root, landing = _landing(spark, mid_dir, parts=3)
    got = SJ.dividend_fill_stream(
        spark, mid_dir, landing_dir=landing, run_dir=f"{root}/fill", max_files_per_trigger=1, compact_every=2
    )
    quotes = jobs._t(spark, mid_dir, "quotes_daily").unionByName(jobs.daily_quotes_load(spark, mid_dir))
    from tickerbook.plans import dividends as D

    want = D.dividend_fill(jobs.dividend_yield(spark, mid_dir), quotes)
    assert _same(got, want)


def test_refresh_fill_equals_full_recompute(spark, mid_dir):
    from tickerbook.plans import dividends as D
    from tickerbook.streaming.jobs import refresh_fill

    yields = jobs.dividend_yield(spark, mid_dir)
    quotes = jobs._t(spark, mid_dir, "quotes_daily")
    dates = sorted(r[0] for r in quotes.select("record_date").distinct().collect())
    for cut in (dates[len(dates) // 2], dates[-5]):
        # Earlier days as the old table, later days as the fresh ones; also a
        # late report of an old day arriving with them.
        old = quotes.where(F.col("record_date") < cut)
        fresh = quotes.where((F.col("record_date") >= cut) | (F.col("record_date") == dates[3]))
        previous = D.dividend_fill(yields, old.where(F.col("record_date") != dates[3]))
        got = refresh_fill(previous, yields, quotes, fresh)
        assert _same(got, D.dividend_fill(yields, quotes))
