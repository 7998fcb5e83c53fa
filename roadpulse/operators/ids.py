"""Surrogate ids in arrival order, as a serial column assigns them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.bands import floor_time


def assign_ids(df: DataFrame, order: list[str], bucket_col: str, bucket_s: int = 60, start: int = 1) -> DataFrame:
    """Add ``id``: start, start+1, ... over rows sorted by ``order``, with no gaps.

    Rows are numbered inside time buckets of ``bucket_col`` (a window per
    bucket, so no global single-task sort), and each bucket is offset by the
    number of rows in earlier buckets. The per-bucket counts are one row per
    bucket, so the running total over them stays small. ``order`` must start
    with ``bucket_col``.
    """
    b = df.withColumn("_bucket", floor_time(bucket_col, bucket_s))
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    rn = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    numbered = b.withColumn("_rn", rn).join(offsets, "_bucket")
    return numbered.select((F.col("_offset") + F.col("_rn") + (start - 1)).alias("id"), *df.columns)
