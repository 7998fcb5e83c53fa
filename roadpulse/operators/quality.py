"""Per-event quality checks of the detection stream and what is built on them.

Five checks run on every detection and do not short-circuit: timeliness,
speed range, repeated detection, vehicle type and confidence. A row passes
when none reports an issue; the issues are kept in check order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.bands import VEHICLE_TYPES

MAX_LAG_S = 60
MAX_AHEAD_S = 5
MAX_SPEED = 180
MIN_CONFIDENCE = 0.3

PIPELINE = "streaming_processor"
CHECK_NAME = "comprehensive_quality"


def _fmt(value: Column, decimals: int) -> Column:
    """Round half up on the value's shortest decimal form and print it with ``decimals`` places."""
    return value.cast(f"decimal(24,{decimals})").cast("string")


def lag_micros(ts: str = "ts", arrival: str = "arrival_ts") -> Column:
    return F.unix_micros(F.col(arrival)) - F.unix_micros(F.col(ts))


def timeliness_issue(ts: str = "ts", arrival: str = "arrival_ts") -> Column:
    lag = lag_micros(ts, arrival)
    secs = (lag.cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(24,1)").cast("string")
    return (F.when(F.col(ts).isNull(), F.lit(None))
            .when(lag > MAX_LAG_S * 1_000_000, F.concat(F.lit("timestamp_lag: "), secs, F.lit("s")))
            .when(lag < -MAX_AHEAD_S * 1_000_000, F.concat(F.lit("timestamp_future: "), secs, F.lit("s"))))


def _speed_value(speed: str) -> Column:
    s = F.col(speed)
    return F.when(s.isNull() | F.isnan(s), F.lit(0.0)).otherwise(s)


def speed_issue(speed: str = "speed") -> Column:
    s = _speed_value(speed)
    return (F.when(s < 0, F.concat(F.lit("negative_speed: "), _fmt(s, 1)))
            .when(s > MAX_SPEED, F.concat(F.lit("excessive_speed: "), _fmt(s, 1))))


def vehicle_type_issue(col: str = "vehicle_type") -> Column:
    v = F.col(col)
    return F.when(~F.coalesce(v.isin(*VEHICLE_TYPES), F.lit(False)),
                  F.concat(F.lit("invalid_vehicle_type: "), F.coalesce(v, F.lit(""))))


def confidence_issue(col: str = "confidence") -> Column:
    c = F.coalesce(F.col(col), F.lit(1.0))
    return F.when(c < MIN_CONFIDENCE, F.concat(F.lit("low_confidence: "), _fmt(c, 2)))


def duplicate_issue(is_repeat: Column, object_id: str = "object_id") -> Column:
    return F.when(is_repeat, F.concat(F.lit("duplicate_detection: "), F.col(object_id).cast("string")))


def gate_flags(det: DataFrame) -> Column:
    """True when the row has none of the gating issues (everything but repeats)."""
    ok = F.lit(True)
    for issue in (timeliness_issue(), speed_issue(), vehicle_type_issue(), confidence_issue()):
        ok = ok & issue.isNull()
    return ok


def tracked(object_id: str = "object_id") -> Column:
    """Rows whose tracker id can identify a vehicle: neither NULL nor 0."""
    o = F.col(object_id)
    return o.isNotNull() & (o != 0)


def flag_repeats(det: DataFrame) -> DataFrame:
    """Add ``_repeat``: the row repeats an earlier detection of the same tracked vehicle.

    Among rows with equal camera_id, object_id and ts (NULL ts equal), object_id
    neither NULL nor 0, all but the first by arrival_ts then detection_id are
    repeats; identical rows are separate occurrences.

    Identical copies are first counted per scan partition, so a burst of
    redelivered copies shrinks map-side and stays spread over as many groups as
    there are input splits; the ranking window then sees at most one row per
    distinct row and split, and the copies are expanded again at the end.
    """
    cols = det.columns
    counted = (det.withColumn("_split", F.spark_partition_id())
               .groupBy(*cols, "_split").agg(F.count(F.lit(1)).alias("_copies")))
    order = [F.col("arrival_ts"), F.col("detection_id"), F.col("_split"),
             *[F.col(c) for c in cols if c not in ("arrival_ts", "detection_id")]]
    w = Window.partitionBy("camera_id", "object_id", "ts").orderBy(*order)
    ranked = counted.withColumn("_first_group", F.row_number().over(w) == 1)
    expanded = ranked.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    repeat = tracked() & ~(F.col("_first_group") & (F.col("_copy") == 1))
    return expanded.withColumn("_repeat", repeat).drop("_split", "_copies", "_first_group", "_copy")


def check_events(det: DataFrame) -> DataFrame:
    """Every detection with ``passed``, ``details`` and its list of ``issues``.

    One row per input row, repeats kept.
    """
    flagged = flag_repeats(det)
    issues = F.array_compact(F.array(
        timeliness_issue(), speed_issue(), duplicate_issue(F.col("_repeat")),
        vehicle_type_issue(), confidence_issue()))
    out = flagged.withColumn("issues", issues).drop("_repeat")
    return out.withColumn("passed", F.size("issues") == 0).withColumn(
        "details", F.when(F.col("passed"), F.lit("all_checks_passed")).otherwise(F.array_join("issues", "; ")))


def issue_types(issues: str = "issues") -> Column:
    """The type of each issue: its text before the first colon."""
    return F.transform(F.col(issues), lambda x: F.substring_index(x, ":", 1))


def quality_log(checked: DataFrame, failures_only: bool = False) -> DataFrame:
    """Quality-log rows (without the surrogate id) from checked detections."""
    src = checked.filter(~F.col("passed")) if failures_only else checked
    return src.select(
        F.lit(PIPELINE).alias("pipeline"), F.lit(CHECK_NAME).alias("check_name"),
        F.col("arrival_ts").alias("timestamp"), "passed", "details", "camera_id",
        F.coalesce(F.col("object_id").cast("string"), F.lit("None")).alias("object_id"),
        F.when(F.col("passed"), F.lit(0)).otherwise(F.lit(2)).cast("int").alias("severity"),
    )


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique long ``id`` without a shuffle (partition index in the high bits)."""
    return df.select(F.monotonically_increasing_id().alias("id"), *df.columns)


def fail_rate(log: DataFrame, as_of: Column, lookback_s: int = 3600) -> DataFrame:
    """Checks in (as_of - lookback, as_of] and the share that failed; 0 for an empty window."""
    t = F.col("timestamp")
    lo = as_of - F.expr(f"INTERVAL {lookback_s} SECONDS")
    window = log.filter((t > lo) & (t <= as_of))
    return window.agg(
        F.count(F.lit(1)).alias("total_checks_last_hour"),
        F.count_if(~F.coalesce(F.col("passed"), F.lit(False))).alias("_failed"),
    ).select(
        "total_checks_last_hour",
        F.coalesce(F.try_divide(F.col("_failed").cast("double"), F.col("total_checks_last_hour")),
                   F.lit(0.0)).alias("quality_fail_rate"),
    )


def camera_quality_daily(checked: DataFrame) -> DataFrame:
    """Per camera and UTC arrival date: checks, failures, and the main failure kinds."""
    types = issue_types()
    return checked.groupBy("camera_id", F.to_date("arrival_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(~F.col("passed")).alias("failed"),
        F.count_if(F.array_contains(types, "timestamp_lag") | F.array_contains(types, "timestamp_future")).alias("late"),
        F.count_if(F.array_contains(types, "duplicate_detection")).alias("duplicates"),
        F.count_if(F.array_contains(types, "invalid_vehicle_type")).alias("rejected_type"),
    ).select("camera_id", "day", "checks", "failed",
             (F.col("failed") / F.col("checks")).alias("fail_rate"), "late", "duplicates", "rejected_type")


def issue_breakdown(checked: DataFrame) -> DataFrame:
    """Rows carrying each issue type per UTC hour of arrival."""
    per = checked.select(F.date_trunc("hour", "arrival_ts").alias("hour"),
                         F.explode(F.array_distinct(issue_types())).alias("issue"))
    return per.groupBy("hour", "issue").agg(F.count(F.lit(1)).alias("row_count"))
