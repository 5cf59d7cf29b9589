"""Pipeline from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents its predecessor kept; its
decisions take effect on them. All but the last return the columns of the documents,
whatever their names, and empty tables where no document is left.

Null and empty texts are judged like any other. A document with a null id takes part, and
never stands for a group of near copies that holds one with an id. Rows that repeat both id and text count as copies of
one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.llm import decontamination, ngram_join, packing, quality_rules, toxicity
from tickerbook.llm.storage import stored
from tickerbook.llm.tokens import default_tokenizer


def _digest() -> Column:
    """Names a text by its content, so that decisions reach rows with null or repeated ids too."""
    return F.md5(F.coalesce("text", F.lit("")).cast("binary"))


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold."""
    model = toxicity.learned(docs, _labels(spark, data_dir))
    return toxicity.below(docs, model)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality rules keep."""
    return quality_rules.kept(docs, quality_rules.learned(docs, _labels(spark, data_dir)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    key = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), _digest().alias("digest"))
    groups = stored(ngram_join.similar_groups(docs.select(key.alias("doc_id"), "text")))
    kept = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("n"))
    found = docs.select(F.struct("*").alias("row"), key.alias("key")).join(kept.select(F.col("doc_id").alias("key"), "n"), "key")
    # rows that repeat both id and text can't be told apart; one of them stays
    repeated = found.where("n > 1").dropDuplicates(["key"])
    return found.where("n = 1").unionByName(repeated).select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = decontamination.contained_items(docs.select(_digest().alias("doc_id"), "text"), items)
    found = stored(leaks.select(F.col("doc_id").alias("key")).distinct())
    return docs.select(F.struct("*").alias("row"), _digest().alias("key")).join(found, "key", "left_anti").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return packing.pack(docs, default_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each one's result is stored before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
