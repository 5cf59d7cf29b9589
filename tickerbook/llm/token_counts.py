"""Token counts with a cache of texts that were counted before.

A text is known by the SHA-256 digest of its content, a count by that digest and the digest
of the tokenizer file. Only texts that the cache lacks are encoded, each once, and their
counts are appended to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.llm import textkit
from tickerbook.llm.tokens import encoder, file_version

LIMIT = 512
CACHE = "version string, digest binary, n_tokens bigint"


def cached_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """``digest, n_tokens`` that the cache folder holds for a tokenizer version; none if it doesn't exist yet."""
    try:
        found = spark.read.schema(CACHE).option("recursiveFileLookup", "true").parquet(cache)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], CACHE)
    # two runs at once may both have counted a text
    return found.where(F.col("version") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def _counted(texts: DataFrame, tokenizer: str) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in textkit.slices(batches, "text", 1 << 20):
            ids = encoder(tokenizer).ids(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("digest"), pa.array([len(x) // 4 for x in ids], pa.int64())], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(count, "digest binary, n_tokens bigint")


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs(doc_id, text)``.

    ``cache`` is a folder that all executors share; it is made if missing. A null text counts
    as empty and has no tokens. Rows that repeat an id are counted by their own texts; other
    columns are ignored; an empty table gives an empty result.
    """
    spark, version = docs.sparkSession, file_version(tokenizer)
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    misses = keyed.select("digest", "text").dropDuplicates(["digest"]).join(cached_counts(spark, cache, version), "digest", "left_anti")
    # a folder for each run, as two that append to one at once can lose rows
    _counted(misses, tokenizer).select(F.lit(version).alias("version"), "digest", "n_tokens").write.parquet(f"{cache}/run={uuid.uuid4().hex}")
    return (
        keyed.select("doc_id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes"))
        .join(cached_counts(spark, cache, version), "digest")
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
    )
