"""As-of join: the latest earlier value for every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(left: DataFrame, right: DataFrame, by: list[str], on: str, values: list[str], period: str = "year") -> DataFrame:
    """Adds to each ``left`` row the latest non-NULL ``values`` that ``right`` has strictly before it.

    Both sides have the key columns ``by`` and the date column ``on``; ``right`` has one row
    per key and date. Each value is looked up by itself, so a NULL in one column does not hide
    another; wrap a value in a struct to let a NULL count. Rows without an earlier value, a
    key or a date get NULL.

    A key's history is cut into calendar periods: a window finds the latest value within the
    period, and one row per key and period carries the last value of earlier periods over. So
    no task holds more than one period of one key, however long its history is.
    """
    clash = set(values) & set(left.columns)
    if clash:
        raise ValueError(f"both sides have the columns {sorted(clash)}")
    rows = right.select(*by, on, *values, F.lit(1).alias("_right")).dropna(subset=[*by, on])
    both = left.withColumn("_right", F.lit(0)).unionByName(rows, allowMissingColumns=True).withColumn("_period", F.trunc(on, period))

    # At equal dates left rows come first, so they see strictly earlier ones only.
    so_far = Window.partitionBy(*by, "_period").orderBy(on, "_right").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = both.withColumns({v: F.last(v, ignorenulls=True).over(so_far) for v in values}).where(F.col("_right") == 0)

    ends = both.groupBy(*by, "_period").agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), F.col(on))).alias(v) for v in values])
    earlier = Window.partitionBy(*by).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*by, "_period", *[F.last(v, ignorenulls=True).over(earlier).alias(f"_{v}") for v in values])
    return within.join(carried, [*by, "_period"], "left").select(
        *left.columns, *[F.coalesce(F.col(v), F.col(f"_{v}")).alias(v) for v in values]
    )
