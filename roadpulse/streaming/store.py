"""Event-hour partitioned stores that streaming jobs keep between micro-batches.

Detections arrive out of event-time order (some hours or days late), and a
mart that must equal its batch definition cannot drop late rows behind a
watermark. Instead each micro-batch appends its candidate rows to a store
partitioned by event hour and recomputes only the mart hours it touched, from
the stored rows of those hours. Writes use dynamic partition overwrite keyed by
(hour, batch), so replaying a micro-batch after a failure replaces its own
earlier output and nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.sources import sinks

HOUR_COL = "event_hour"
BATCH_COL = "batch"


def event_hour(ts: str = "ts"):
    """The event hour partition value 'yyyyMMddHH' (UTC), or '__null__' for a NULL time."""
    return F.coalesce(F.date_format(F.col(ts), "yyyyMMddHH"), F.lit("__null__"))


def append(df: DataFrame, path: str, batch_id: int, ts: str = "ts", few_rows: bool = False) -> list[str]:
    """Store ``df`` under (event hour, batch); returns the event hours written.

    ``few_rows`` puts each hour into one file. Queries with state need it, since
    they run without adaptive execution, which otherwise does so where it fits.
    """
    # Clustering by hour first gives one file per hour and batch instead of one
    # per hour and task, which keeps the later per-hour reads cheap. Hours with
    # more rows than a task should write are split.
    tagged = df.withColumn(HOUR_COL, event_hour(ts)).withColumn(BATCH_COL, F.lit(int(batch_id)))
    tagged = (tagged.repartition(HOUR_COL) if few_rows else tagged.hint("rebalance", HOUR_COL)).persist()
    hours = [r[0] for r in tagged.select(HOUR_COL).distinct().collect()]  # bounded by the batch's time span
    (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(HOUR_COL, BATCH_COL).parquet(path))
    tagged.unpersist()
    return hours


def read_hours(spark: SparkSession, path: str, hours: Iterable[str], before: int | None = None) -> DataFrame | None:
    """Stored rows of the given event hours, optionally of batches before one (pruning keeps the scan to them)."""
    df = sinks.try_read(spark, path)
    if df is None:
        return None
    if before is not None:
        df = df.filter(F.col(BATCH_COL) < before)
    return df.filter(F.col(HOUR_COL).cast("string").isin(list(hours))).drop(HOUR_COL, BATCH_COL)


def shift_hours(hours: Iterable[str], deltas: Iterable[int]) -> list[str]:
    """The hours ``h + d`` for every given hour and delta (NULL-time hours are dropped)."""
    import datetime as dt
    out = set()
    for h in hours:
        if h == "__null__":
            continue
        base = dt.datetime.strptime(h, "%Y%m%d%H")
        for d in deltas:
            out.add((base + dt.timedelta(hours=d)).strftime("%Y%m%d%H"))
    return sorted(out)


def replace_hours(df: DataFrame, path: str, hours: list[str], ts: str = "ts") -> None:
    """Replace the mart partitions of ``hours`` with the rows of ``df`` (all inside those hours).

    Hours that end up without rows are rewritten empty, so a row that
    disappears after a recomputation does not linger.
    """
    spark = df.sparkSession
    tagged = df.withColumn(HOUR_COL, event_hour(ts)).filter(F.col(HOUR_COL).isin(hours)) \
        .repartition(HOUR_COL).persist()
    present = {r[0] for r in tagged.select(HOUR_COL).distinct().collect()}
    (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(HOUR_COL).parquet(path))
    for h in hours:
        if h not in present and sinks.path_exists(spark, f"{path}/{HOUR_COL}={h}"):
            spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(f"{path}/{HOUR_COL}={h}")
    tagged.unpersist()


def read_mart(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The mart at ``path`` without its partition column; no rows of ``schema`` if never written."""
    df = sinks.try_read(spark, path)
    return spark.createDataFrame([], schema) if df is None else df.drop(HOUR_COL)
