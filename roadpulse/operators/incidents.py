"""Traffic around accidents.

Each accident has time windows of its own, and some roads stay closed for
weeks. Windows are cut into hours: whole hours are answered by one sum per
segment and hour, and only the hours at a window's ends look at single rows. No
accident meets all rows of its segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.dedupe import keep_extreme

HOUR_US = 3_600_000_000


def latest_messages(feed: DataFrame) -> DataFrame:
    """The accident feed with the last message of each accident, the one that knows most if sent at once."""
    return keep_extreme(feed, ["accident_id"], ["reported_at", "cleared_at", "ts", "segment_id", "severity"], latest=True)


def sums_in_windows(points: DataFrame, windows: DataFrame, keys: list[str]) -> DataFrame:
    """``total`` and ``n`` of the non-NULL values of points (segment_id, ts, value) in each window.

    Windows have a segment_id, ``start`` (included) and ``end`` (not included)
    and may overlap. Those without points, or with an end not after the start,
    are left out.
    """
    hour = lambda c: F.floor(F.unix_micros(c) / HOUR_US)
    placed = points.where("value is not null").select("segment_id", "ts", "value", hour("ts").alias("hour"))
    hourly = placed.groupBy("segment_id", "hour").agg(F.sum("value").alias("total"), F.count("*").alias("n"))
    last = F.floor((F.unix_micros("end") - 1) / HOUR_US)
    parts = windows.where(F.col("end") > F.col("start")).select(
        *keys, "segment_id", "start", "end", F.explode(F.sequence(hour("start"), last)).alias("hour"))
    whole = (F.col("hour") * HOUR_US >= F.unix_micros("start")) & ((F.col("hour") + 1) * HOUR_US <= F.unix_micros("end"))
    inside = parts.where(whole).join(hourly, ["segment_id", "hour"]).select(*keys, "total", "n")
    at_ends = parts.where(~whole).join(placed, ["segment_id", "hour"]).where((F.col("ts") >= F.col("start")) & (F.col("ts") < F.col("end")))
    every = inside.unionByName(at_ends.select(*keys, F.col("value").alias("total"), F.lit(1).cast("long").alias("n")))
    return every.groupBy(*keys).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def accident_impact(accidents: DataFrame, speeds: DataFrame, close_following: DataFrame) -> DataFrame:
    """Mean speeds on an accident's segment before, during and after it, and a week earlier.

    ``accidents`` has one row per accident, ``speeds`` (segment_id, ts, speed)
    and ``close_following`` (segment_id, ts) one per detection. An hour counts as
    before and as after. Speeds are NULL where nothing was measured, and all but
    the one before are NULL for accidents that weren't cleared after they began.
    """
    known = accidents.where("ts is not null")
    hour, week = F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 7 DAYS")
    window = lambda name, start, end: F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
    ts, cleared = F.col("ts"), F.when(F.col("cleared_at") > F.col("ts"), F.col("cleared_at"))
    windows = known.select("accident_id", "segment_id", F.inline(F.array(
        window("before", ts - hour, ts), window("during", ts, cleared), window("after", cleared, cleared + hour),
        window("week_before", ts - week, cleared - week))))
    means = sums_in_windows(speeds.select("segment_id", "ts", F.nanvl("speed", F.lit(None).cast("double")).alias("value")), windows, ["accident_id", "name"])
    mean = lambda name: F.max(F.when(F.col("name") == name, F.col("total") / F.col("n"))).alias(f"speed_{name}")
    means = means.groupBy("accident_id").agg(*map(mean, ("before", "during", "after", "week_before")))
    events = sums_in_windows(close_following.select("segment_id", "ts", F.lit(1).alias("value")), windows.where("name = 'before'"), ["accident_id"])
    return known.join(means, "accident_id", "left").join(events, "accident_id", "left").select(
        "accident_id", "segment_id", "ts", "severity", "cleared_at", "speed_before", "speed_during", "speed_after", "speed_week_before",
        F.coalesce("n", F.lit(0)).cast("long").alias("close_following_before"))
