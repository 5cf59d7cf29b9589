"""Recommended Spark settings for running the jobs on large data.

Page bodies can be large, and Arrow batches for the parsing UDFs default to
10,000 rows; the settings below bound each batch by rows and bytes so a
Python worker never holds more than a few dozen megabytes of pages. Adaptive
execution coalesces small shuffles and splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
}


def builder(app_name: str = "tickerbook", conf: dict[str, str] | None = None) -> SparkSession.Builder:
    """A session builder with the recommended settings; ``conf`` entries override them.

    The master, memory and ``spark.checkpoint.dir`` are left to the cluster.
    """
    b = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(key, value)
    return b
