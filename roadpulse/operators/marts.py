"""Gold marts of the detection platform.

Every mart starts from the *congestion rows*: detections that pass the gating
quality checks, with repeats removed and the road segment attached. The marts
are then aggregates over time buckets of those rows; partial aggregation runs
before each shuffle, so a hot camera or segment costs one combined row per
task rather than all of its detections in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.bands import congestion_level, encode_weather, floor_time
from roadpulse.operators.dedupe import keep_extreme
from roadpulse.operators.history import attach_segment, attach_weather_asof
from roadpulse.operators.quality import gate_flags, lag_micros, tracked

MINUTE = 60
PEAK_HOURS = (7, 8, 9, 17, 18, 19)
TRUCK_THRESHOLD = 5
MIN_HEADWAY_S = 2
PROXIMITY_WINDOW_MIN = 5
ACTION_VALID_S = 600
# Vehicles one lane carries in half an hour at capacity, for the facts' load factor.
LANE_CAPACITY_30MIN = 900


# Detection columns the marts use; the rest (frame paths, device weather) are
# pruned before the de-duplication aggregate carries whole rows.
CONGESTION_INPUT = ["detection_id", "camera_id", "object_id", "ts", "arrival_ts", "vehicle_type", "speed",
                    "confidence", "direction"]


def repeat_key(df: DataFrame) -> DataFrame:
    """Add the repeat key: (camera, object, ts) for tracked rows, else the detection id."""
    t = tracked()
    return df.select(
        *df.columns,
        F.when(t, F.col("camera_id")).alias("_k_cam"),
        F.when(t, F.col("object_id")).alias("_k_obj"),
        F.when(t, F.col("ts")).alias("_k_ts"),
        F.when(~t, F.col("detection_id")).alias("_k_id"),
    )


def first_per_repeat_key(rows: DataFrame) -> DataFrame:
    """One row per repeat key, the first by arrival_ts then detection_id."""
    keys = ["_k_cam", "_k_obj", "_k_ts", "_k_id"]
    kept = keep_extreme(repeat_key(rows), keys, ["arrival_ts", "detection_id"], latest=False)
    return kept.drop(*keys)


def congestion_rows(det: DataFrame, history: DataFrame) -> DataFrame:
    """Detections that may feed aggregates: gated, non-NULL ts, de-duplicated, with a segment.

    Rows sharing a repeat key share camera and time, hence segment, so the
    segment lookup runs after de-duplication on fewer rows.
    """
    eligible = det.filter(F.col("ts").isNotNull() & gate_flags(det)).select(*CONGESTION_INPUT)
    firsts = first_per_repeat_key(eligible)
    return attach_segment(firsts, history).filter(F.col("segment_id").isNotNull())


def minute_congestion(rows: DataFrame, update_time: Column | None = None) -> DataFrame:
    """Per segment and UTC minute: mean speed, detection count and congestion level."""
    g = rows.groupBy("segment_id", F.date_trunc("minute", "ts").alias("ts")).agg(
        F.avg("speed").alias("avg_speed"), F.count(F.lit(1)).alias("intensity"))
    return g.select("segment_id", "ts", "avg_speed", "intensity",
                    congestion_level("avg_speed").alias("congestion_level"),
                    (update_time if update_time is not None else F.current_timestamp()).alias("update_time"))


def merge_partials(partials: DataFrame, keys: Sequence[str] = ("segment_id", "ts")) -> DataFrame:
    """Combine partial congestion rows of one key: sum counts, weight means, recompute the level."""
    has = F.col("avg_speed").isNotNull()
    g = partials.groupBy(*keys).agg(
        F.sum("intensity").alias("intensity"),
        F.sum(F.when(has, F.col("avg_speed") * F.col("intensity"))).alias("_wsum"),
        F.sum(F.when(has, F.col("intensity"))).alias("_wn"),
    )
    avg = F.try_divide(F.col("_wsum"), F.col("_wn"))
    return g.select(*keys, avg.alias("avg_speed"), F.col("intensity").cast("long"),
                    congestion_level(avg).alias("congestion_level"))


def latest_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows by ``order`` (a top-k: each task keeps only its own best n)."""
    return df.orderBy(*order).limit(n)


def speed_buckets(rows: DataFrame, seconds: int) -> DataFrame:
    """Per segment and bucket: mean speed and row count."""
    return rows.groupBy("segment_id", floor_time("ts", seconds).alias("ts")).agg(
        F.avg("speed").alias("avg_speed"), F.count(F.lit(1)).alias("intensity"))


def historical_trends(rows: DataFrame, bucket_s: int = 15 * MINUTE) -> DataFrame:
    """Speed and volume per segment and bucket, with the change against one week earlier."""
    cur = speed_buckets(rows, bucket_s)
    prior = cur.select("segment_id", (F.col("ts") + F.expr("INTERVAL 7 DAYS")).alias("ts"),
                       F.col("avg_speed").alias("_prior"))
    j = cur.join(prior, ["segment_id", "ts"], "left")
    p = F.col("_prior")
    pct = F.when(p.isNotNull() & (p != 0) & F.col("avg_speed").isNotNull(),
                 100 * (F.col("avg_speed") - p) / p)
    return j.select("segment_id", "ts", "avg_speed", "intensity",
                    pct.alias("speed_pct_diff_vs_last_week"), F.to_date("ts").alias("load_date"))


def flow_structure(rows: DataFrame, bucket_s: int = 5 * MINUTE) -> DataFrame:
    """Vehicles of each type per segment and bucket, and their share of the bucket."""
    g = rows.groupBy("segment_id", floor_time("ts", bucket_s).alias("ts"), "vehicle_type") \
        .agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("segment_id", "ts"))
    return g.select("segment_id", "ts", "vehicle_type", "count",
                    (100.0 * F.col("count") / total).alias("share_percent"))


def heavy_truck_hours(rows: DataFrame, threshold: int = TRUCK_THRESHOLD,
                      peak_hours: Sequence[int] = PEAK_HOURS) -> DataFrame:
    """Trucks per segment, date and peak hour, flagged above the threshold."""
    peak = rows.filter(F.hour("ts").isin(*peak_hours))
    g = peak.groupBy("segment_id", F.to_date("ts").alias("date"), F.hour("ts").alias("hour")) \
        .agg(F.count_if(F.col("vehicle_type") == "truck").alias("heavy_truck_count"))
    return g.select("segment_id", "date", "hour", "heavy_truck_count",
                    (F.col("heavy_truck_count") > threshold).alias("threshold_exceeded"))


def proximity_events(rows: DataFrame, min_headway_s: float = MIN_HEADWAY_S,
                     bucket_s: int = MINUTE) -> DataFrame:
    """Rows that follow their predecessor (same camera and direction) too closely.

    The predecessor in (ts, detection_id) order matters only when it lies
    within the headway, so rows are ranked inside short time buckets and the
    first row of a bucket looks back at the previous bucket's last row. No
    camera's whole day lands in one task.
    """
    if bucket_s < min_headway_s:
        raise ValueError("bucket_s must be at least the headway")
    step = bucket_s * 1_000_000
    d = rows.filter(F.col("direction").isNotNull()).withColumn(
        "_b", F.floor(F.unix_micros("ts") / step))
    part = ["camera_id", "direction", "_b"]
    w = Window.partitionBy(*part).orderBy("ts", "detection_id")
    d = d.withColumn("_prev_ts", F.lag("ts").over(w)).withColumn("_prev_obj", F.lag("object_id").over(w))
    last = d.groupBy(*part).agg(F.max_by(F.struct("ts", "object_id"), F.struct("ts", "detection_id")).alias("_last"))
    last = last.select("camera_id", "direction", (F.col("_b") + 1).alias("_b"), "_last")
    j = d.join(last, part, "left")
    first_in_bucket = F.col("_prev_ts").isNull()
    pts = F.when(first_in_bucket, F.col("_last.ts")).otherwise(F.col("_prev_ts"))
    pobj = F.when(first_in_bucket, F.col("_last.object_id")).otherwise(F.col("_prev_obj"))
    gap = F.unix_micros("ts") - F.unix_micros(pts)
    different = pobj.isNull() | (pobj == 0) | ~tracked() | (pobj != F.col("object_id"))
    event = pts.isNotNull() & (gap <= int(min_headway_s * 1_000_000)) & different
    return j.filter(event).drop("_b", "_prev_ts", "_prev_obj", "_last")


def dangerous_proximity(rows: DataFrame, min_headway_s: float = MIN_HEADWAY_S,
                        window_min: int = PROXIMITY_WINDOW_MIN) -> DataFrame:
    """Close-following events per segment and direction in the 5 minutes before each minute."""
    ev = proximity_events(rows, min_headway_s)
    ends = ev.select("segment_id", "direction", F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(window_min)),
        lambda k: F.date_trunc("minute", "ts") + F.make_dt_interval(F.lit(0), F.lit(0), k))).alias("ts"))
    return ends.groupBy("segment_id", "ts", "direction").agg(
        F.count(F.lit(1)).alias("proximity_events_5min"))


def prescriptive_actions(congestion: DataFrame, proximity: DataFrame, trucks: DataFrame,
                         as_of: Column, reroute_level: int = 3, proximity_events: int = 3) -> DataFrame:
    """Traffic-management actions from the latest signals per segment at ``as_of``."""
    valid_until = as_of + F.expr(f"INTERVAL {ACTION_VALID_S} SECONDS")
    c = congestion.filter(F.col("ts") <= as_of).groupBy("segment_id").agg(
        F.max_by("congestion_level", "ts").alias("level"))
    p = proximity.filter(F.col("ts") <= as_of).groupBy("segment_id", "direction").agg(
        F.max_by("proximity_events_5min", "ts").alias("events"))
    hour_start = F.to_timestamp(F.col("date")) + F.make_dt_interval(F.lit(0), F.col("hour"))
    t = trucks.withColumn("_start", hour_start).filter(F.col("_start") <= as_of) \
        .groupBy("segment_id").agg(F.max_by("threshold_exceeded", "_start").alias("exceeded"))
    reroute = c.filter(F.col("level") >= reroute_level).select(
        "segment_id", F.lit(None).cast("string").alias("direction"), F.lit("reroute").alias("action_type"),
        F.lit("Spread traffic to parallel routes to relieve the congested segment").alias("expected_effect"),
        F.lit(1).alias("priority"))
    slow = p.filter(F.col("events") >= proximity_events).select(
        "segment_id", "direction", F.lit("lower_speed_limit").alias("action_type"),
        F.lit("Longer headways and fewer close-following events").alias("expected_effect"),
        F.lit(2).alias("priority"))
    restrict = t.filter(F.col("exceeded")).select(
        "segment_id", F.lit(None).cast("string").alias("direction"), F.lit("restrict_trucks").alias("action_type"),
        F.lit("Fewer heavy vehicles during the peak hour").alias("expected_effect"),
        F.lit(3).alias("priority"))
    acts = reroute.unionByName(slow).unionByName(restrict)
    return acts.select("segment_id", "direction", "action_type", "expected_effect",
                       valid_until.alias("valid_until"), F.col("priority").cast("int"))


def traffic_facts(rows: DataFrame, weather: DataFrame, segments: DataFrame | None = None,
                  bucket_s: int = 30 * MINUTE, created_at: Column | None = None) -> DataFrame:
    """The 30-minute series per segment in the shape the forecasting model reads.

    Weather is the reading of the bucket's most frequent station (ties to the
    smallest id) matched as of the bucket start.
    """
    b = rows.withColumn("timestamp", floor_time("ts", bucket_s))
    keys = ["segment_id", "timestamp"]
    agg = b.groupBy(*keys).agg(
        F.avg("speed").alias("avg_speed"),
        F.count(F.lit(1)).cast("int").alias("intensity_30min"),
        F.count_if(F.col("vehicle_type") == "car").cast("int").alias("cars"),
        F.count_if(F.col("vehicle_type") == "truck").cast("int").alias("trucks"),
        F.count_if(F.col("vehicle_type") == "bus").cast("int").alias("busses"),
    )
    st = b.filter(F.col("station_id").isNotNull()).groupBy(*keys, "station_id").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy(*keys).agg(F.min_by("station_id", F.struct(-F.col("n"), F.col("station_id"))).alias("station_id"))
    facts = agg.join(st, keys, "left")
    wx = attach_weather_asof(facts, weather, station="station_id", ts="timestamp")
    out = wx.select(
        "segment_id", "timestamp", F.to_date("timestamp").alias("date"),
        F.date_format("timestamp", "HH:mm:ss").alias("time"), "avg_speed",
        F.col("condition").alias("weather_type"), encode_weather("condition").alias("weather_code"),
        F.col("temp").alias("temperature"), "precipitation", "intensity_30min", "cars", "trucks", "busses")
    if segments is not None:
        # Declared segment versions may overlap (a superseded version stays open
        # ended), so the lanes come from the latest version started by the bucket.
        s = segments.select(F.col("segment_id").alias("_sid"), "lanes", F.col("valid_from").alias("_vf"))
        cond = (F.col("segment_id") == F.col("_sid")) & (F.col("_vf") <= F.col("timestamp"))
        lanes = out.select("segment_id", "timestamp").join(s, cond).groupBy("segment_id", "timestamp") \
            .agg(F.max_by("lanes", "_vf").alias("lanes"))
        out = out.join(lanes, ["segment_id", "timestamp"], "left").withColumn(
            "load_factor", F.try_divide(F.col("intensity_30min").cast("double"), F.col("lanes") * LANE_CAPACITY_30MIN)
        ).drop("lanes")
    else:
        out = out.withColumn("load_factor", F.lit(None).cast("double"))
    sid = F.xxhash64("segment_id", "timestamp")
    return out.select(
        sid.alias("id"), "segment_id", "timestamp", "date", "time", "avg_speed", "weather_type",
        "weather_code", "temperature", "precipitation", "intensity_30min", "cars", "trucks", "busses",
        "load_factor", (created_at if created_at is not None else F.current_timestamp()).alias("created_at"))


def distinct_vehicles(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tracked vehicles (camera, object) per segment and UTC day."""
    t = rows.filter(tracked())
    return t.groupBy("segment_id", F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct(F.struct("camera_id", "object_id"), rsd).cast("double").alias("vehicles_est"),
        F.count(F.lit(1)).alias("detections"))


def speed_percentiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 85th and 95th percentile speeds per segment and UTC hour."""
    s = rows.filter(F.col("speed").isNotNull())
    g = s.groupBy("segment_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("speed", [0.5, 0.85, 0.95], accuracy).alias("_q"))
    return g.select("segment_id", "hour", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p85", "p95"])])


def arrival_lag_quantiles(det: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Per camera: how late detections arrive (shares late and early, lag quantiles in seconds)."""
    d = det.filter(F.col("ts").isNotNull()).withColumn("_lag", lag_micros() / 1e6)
    g = d.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_lag") > 60).alias("_late"),
        F.count_if(F.col("_lag") < -5).alias("_early"),
        F.percentile_approx("_lag", [0.5, 0.99, 0.999], accuracy).alias("_q"))
    return g.select("camera_id", "n", (F.col("_late") / F.col("n")).alias("late_share"),
                    (F.col("_early") / F.col("n")).alias("early_share"),
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p99", "p999"])])


def limits_in_force(segments: DataFrame) -> DataFrame:
    """Segment speed limits as non-overlapping intervals: each version holds until the next one starts.

    Declared versions may overlap (a superseded version stays open ended), so
    the version in force at a time is the latest one started by then.
    """
    w = Window.partitionBy("segment_id").orderBy("valid_from")
    return segments.select("segment_id", "speed_limit", F.col("valid_from").alias("_from"),
                           F.lead("valid_from").over(w).alias("_until"))


def speed_limit_compliance(rows: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment and UTC hour: measured detections, how many exceeded the limit in force, by how much.

    ``segments`` are segment versions (one row per segment and valid_from).
    Rows whose segment has no known limit at their time count in ``n`` only.
    """
    lim = limits_in_force(segments).withColumnRenamed("segment_id", "_sid")
    s = rows.filter(F.col("speed").isNotNull()).select("segment_id", "ts", "speed")
    cond = ((F.col("segment_id") == F.col("_sid")) & (F.col("_from") <= F.col("ts"))
            & (F.col("_until").isNull() | (F.col("ts") < F.col("_until"))))
    j = s.join(lim, cond, "left")
    over = F.col("speed") > F.col("speed_limit")
    g = j.groupBy("segment_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("speed_limit").alias("n_with_limit"),
        F.max("speed_limit").alias("speed_limit"),
        F.count_if(over).alias("over_limit"),
        F.avg(F.when(over, F.col("speed") - F.col("speed_limit"))).alias("mean_excess_kmh"))
    return g.select("segment_id", "hour", "n", "n_with_limit", "speed_limit", "over_limit",
                    F.try_divide(F.col("over_limit").cast("double"), F.col("n_with_limit")).alias("over_share"),
                    "mean_excess_kmh")


def travel_time_index(rows: DataFrame, segments: DataFrame, bucket_s: int = 15 * MINUTE) -> DataFrame:
    """Per segment and bucket: travel time at the measured mean speed and its ratio to free flow.

    travel_time_min is length_km / avg_speed in minutes; free_flow_min the
    same at the speed limit; the index is their ratio (1 is free flow). The
    segment version in force at the bucket start gives length and limit.
    """
    b = speed_buckets(rows.filter(F.col("speed").isNotNull()), bucket_s)
    w = Window.partitionBy("segment_id").orderBy("valid_from")
    v = segments.select(F.col("segment_id").alias("_sid"), "length_km", "speed_limit",
                        F.col("valid_from").alias("_from"), F.lead("valid_from").over(w).alias("_until"))
    cond = ((F.col("segment_id") == F.col("_sid")) & (F.col("_from") <= F.col("ts"))
            & (F.col("_until").isNull() | (F.col("ts") < F.col("_until"))))
    j = b.join(v, cond, "left")
    tt = F.when(F.col("avg_speed") > 0, 60 * F.col("length_km") / F.col("avg_speed"))
    ff = F.when(F.col("speed_limit") > 0, 60 * F.col("length_km") / F.col("speed_limit"))
    return j.select("segment_id", "ts", "avg_speed", "intensity", "length_km", "speed_limit",
                    tt.alias("travel_time_min"), ff.alias("free_flow_min"),
                    F.try_divide(tt, ff).alias("travel_time_index"))
