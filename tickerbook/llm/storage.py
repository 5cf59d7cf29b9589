"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def lasting_folder(spark: SparkSession, name: str) -> str:
    """The same path at every call, under ``spark.checkpoint.dir`` or under the warehouse where that is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/tickerbook-llm/{name}"


def shared_folder(spark: SparkSession) -> str:
    """A new path beside the lasting ones."""
    return lasting_folder(spark, uuid.uuid4().hex)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation of
    what came before. The folder may be deleted once the final result is written.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
