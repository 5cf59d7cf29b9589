"""Jobs over the text tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.llm import decontamination, extraction, infill, max_score, nb_svm, ngram_join, packing, quality_rules, token_counts, toxicity
from tickerbook.llm.storage import lasting_folder
from tickerbook.llm.tokens import default_tokenizer
from tickerbook.llm.urls import ALLOW, BLOCK, Rule, judge_urls

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by ``URL_RULES`` or else by trees that learn how unwanted sites look."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    return extraction.extract(_table(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every piece of every document in training sequences of 2,048 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer or default_tokenizer("byte_bpe_50k.json"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return decontamination.contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return ngram_join.similar_groups(_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None, cache: str | None = None) -> DataFrame:
    """The number of tokens of each document. Texts counted in earlier runs are found in ``cache``."""
    docs = _table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, tokenizer or default_tokenizer("byte_bpe_50k.json"), cache or lasting_folder(spark, "token-counts"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts that describe each document, and whether the quality rules keep it."""
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled ones."""
    return nb_svm.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product to each vector whose id ``every`` divides, of all others."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", max_score.whole_units(F.col("embedding")).alias("units"))
    return max_score.nearest(vectors, F.col("vec_id") % every == 0, k)


def infill_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut into a fill-in-the-middle example, with digests of the example and of the text rebuilt from it."""
    made = infill.infill(_table(spark, data_dir, "documents"), texts=False)
    return made.withColumnsRenamed({"units": "n", "example_sha256": "output_sha256"})
