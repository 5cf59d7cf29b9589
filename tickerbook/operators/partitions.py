"""Tables divided into partitions, of which a load rewrites only those that it changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickerbook.operators.maintenance import upsert_changes
from tickerbook.operators.store import exists, new_run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared root and read back, so that later writes can't disturb it."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_of(parts: list[Row]) -> Column:
    """Whether a row lies in one of some partitions, given by their column values; prunes the files to read."""
    same = [reduce(Column.__and__, (F.col(k).eqNullSafe(F.lit(v)) for k, v in p.asDict().items())) for p in parts]
    return reduce(Column.__or__, same, F.lit(False))


class PartitionedTable:
    """A Parquet folder with one subfolder for each value of the columns ``by``.

    ``by`` must have few values, such as quarters or dates: they are listed on the driver.
    """

    def __init__(self, spark: SparkSession, path: str, by: list[str]) -> None:
        self.spark, self.path, self.by = spark, path.rstrip("/"), by

    def exists(self) -> bool:
        """True once :meth:`create` has written the table completely."""
        return exists(self.spark, f"{self.path}/_SUCCESS")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def create(self, rows: DataFrame) -> None:
        """Writes the whole table."""
        self._write(rows, "static")

    def replace(self, rows: DataFrame) -> None:
        """Replaces the partitions that ``rows`` has rows for and leaves all other files as they are.

        ``rows`` must not be read from this table; stage it first.
        """
        self._write(rows, "dynamic")

    def _write(self, rows: DataFrame, mode: str) -> None:
        writer = rows.hint("rebalance", *self.by).write.partitionBy(*self.by)
        writer.option("partitionOverwriteMode", mode).mode("overwrite").parquet(self.path)

    def upsert(self, batch: DataFrame, keys: list[str], columns: list[str], run_ts, created_col: str = "created_at") -> DataFrame:
        """Updates the table by ``batch`` (one row per key) and reports each partition.

        Only the partitions of the batch are read in full, and only those with an added or
        changed key are written. A run that stops halfway can be repeated: partitions that it
        had written count as unchanged then. The report has ``by``, ``added``, ``changed``,
        ``unchanged`` and ``rewritten``.
        """
        batch = staged(batch, "batch")
        parts = batch.select(*self.by).distinct().collect()
        stored = self.read().select(*columns)
        merged = staged(upsert_changes(stored.where(one_of(parts)), batch, keys, created_col, run_ts), "merged")
        counts = merged.select(*self.by, "change").unionByName(stored.where(~one_of(parts)).select(*self.by, F.lit("unchanged").alias("change")))
        kinds = [F.count_if(F.col("change") == kind).alias(kind) for kind in ("added", "changed", "unchanged")]
        report = counts.groupBy(*self.by).agg(*kinds).withColumn("rewritten", F.col("added") + F.col("changed") > 0)
        report = staged(report, "report")
        rewritten = report.where("rewritten").select(*self.by).collect()
        if rewritten:
            self.replace(merged.where(one_of(rewritten)).drop("change"))
        return report
