"""Incremental loads over the payload landing folder with Structured Streaming.

Payload files are read as a file stream; progress lives in the stream's
checkpoint, so a stopped job resumes where it ended. Each micro-batch is
handled in ``foreachBatch`` and writes only its own candidate rows, to a
folder named by its batch id (:class:`CandidateLog`). A replayed micro-batch
rewrites that folder with the same rows, so a payload counts once however
often its batch runs, and a micro-batch costs work in proportion to what
landed, not to the size of the table. The table itself is read as the latest
candidate per key over the seed table and all batch folders; every read
starts from files, which also cuts lineage between micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tickerbook import schemas
from tickerbook.operators import store


def payload_stream(
    spark: SparkSession,
    landing_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    sources: tuple[str, ...] | None = None,
) -> DataFrame:
    """Streaming DataFrame of payload files landed in ``landing_dir``."""
    reader = spark.readStream.schema(schemas.PAYLOAD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing_dir)
    return stream.where(F.col("source").isin(list(sources))) if sources else stream


def run_until_caught_up(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Processes everything landed so far, micro-batch by micro-batch, then stops."""
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class CandidateLog:
    """Append-only candidate rows per micro-batch; the table is a reduction of them.

    Micro-batch ``n`` writes its rows to ``parts/batch=n``. Every
    ``compact_every`` batches the reduced rows (``reduce``, which must give
    the same table when applied again) are written as snapshot version ``n``;
    reads then take the newest snapshot plus the parts of later batches, so a
    read does not grow with the number of micro-batches. Nothing is deleted and
    a snapshot is never rewritten from itself.
    """

    def __init__(self, path: str, empty: DataFrame, reduce=None, compact_every: int = 0):
        self.path = path.rstrip("/")
        self.empty = empty
        self.reduce = reduce
        self.compact_every = compact_every

    @property
    def _parts(self) -> str:
        return f"{self.path}/parts"

    @property
    def _snapshots(self) -> str:
        return f"{self.path}/snapshot"

    def write(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        write_batch_part(df.select(*self.empty.columns), self._parts, batch_id)
        due = self.compact_every and self.reduce is not None and (batch_id + 1) % self.compact_every == 0
        if due and batch_id not in store.versions(spark, self._snapshots):
            store.write_version(self.reduce(self.rows(spark)), self._snapshots, batch_id)

    def rows(self, spark: SparkSession) -> DataFrame:
        snaps = store.versions(spark, self._snapshots)
        upto = snaps[-1] if snaps else -1
        base = (
            spark.read.parquet(store.version_path(self._snapshots, upto)).select(*self.empty.columns)
            if snaps
            else self.empty
        )
        if not store.exists(spark, self._parts):
            return base
        schema = StructType(self.empty.schema.fields + [StructField("batch", IntegerType())])
        parts = spark.read.schema(schema).parquet(self._parts).where(F.col("batch") > upto)
        return base.unionByName(parts.select(*self.empty.columns))

    def part(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The candidate rows one micro-batch wrote."""
        path = f"{self._parts}/batch={batch_id:08d}"
        return spark.read.parquet(path).select(*self.empty.columns) if store.exists(spark, path) else self.empty


class StateTable:
    """A versioned table whose version ``n + 1`` is written by micro-batch ``n``."""

    def __init__(self, path: str, seed: DataFrame | None = None):
        self.path = path.rstrip("/")
        self.seed = seed

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        prev = store.read_latest(spark, self.path, before=batch_id + 1)
        return prev if prev is not None else self.seed

    def write(self, df: DataFrame, batch_id: int) -> None:
        store.write_version(df, self.path, batch_id + 1)

    def latest(self, spark: SparkSession) -> DataFrame | None:
        out = store.read_latest(spark, self.path)
        return out if out is not None else self.seed


def write_batch_part(df: DataFrame, folder: str, batch_id: int) -> None:
    """Writes one micro-batch's rows to their own folder, replacing that folder on replay."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={batch_id:08d}")


def read_parts(spark: SparkSession, folder: str, columns: list[str], schema: str) -> DataFrame:
    """All micro-batch parts of a folder, or an empty frame with ``schema``."""
    if not store.exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder).select(*columns)
