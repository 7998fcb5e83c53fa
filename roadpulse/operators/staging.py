"""The batch warehouse path: staged detections to cleaned, audited, enriched rows.

Staged rows arrive in 15-minute loads (the ingest interval of the batch job).
Cleaning removes repeats within a load, flags speeds outside 0..180 km/h, and
the audit counts what cleaning let through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.bands import floor_time
from roadpulse.functions.payload import unpack_payload
from roadpulse.operators.dedupe import dedupe_latest

LOAD_SECONDS = 15 * 60
DEDUPE_KEYS = ["camera_id", "detected_at", "vehicle_type"]
CLEANED_TABLE = "core.cleaned_detections"


def camera_number(staged_id: Column | str) -> Column:
    """The numeric camera id of 'CAM_<n>' or 'CAM-<n>', ignoring case and blanks; else NULL."""
    c = F.col(staged_id) if isinstance(staged_id, str) else staged_id
    digits = F.regexp_extract(F.trim(c), r"^(?i)CAM[_-]([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("long"))


def conform_staging(staged: DataFrame) -> DataFrame:
    """Staged rows in the canonical detection shape (camera number, times, speed, confidence)."""
    return staged.select(
        "detection_id",
        camera_number("camera_id").alias("camera_id"),
        F.lit(None).cast("long").alias("object_id"),
        F.col("detected_at").alias("ts"),
        F.col("ingested_at").alias("arrival_ts"),
        "vehicle_type",
        F.col("speed_kmh").alias("speed"),
        unpack_payload("raw_payload")["confidence"].alias("confidence"),
        F.lit(None).cast("string").alias("direction"),
    )


def unpack_staged_payload(staged: DataFrame) -> DataFrame:
    """Confidence, bounding box and a validity flag parsed from each staged payload."""
    p = unpack_payload("raw_payload")
    return staged.select("detection_id", p["confidence"].alias("confidence"),
                         p["bbox"].alias("bbox"), p["payload_ok"].alias("payload_ok"))


def load_start(ingested_at: Column | str = "ingested_at") -> Column:
    """Start of the UTC 15-minute load a staged row belongs to."""
    return floor_time(ingested_at, LOAD_SECONDS)


def validate_speed(df: DataFrame, speed: str = "speed_kmh", lo: int = 0, hi: int = 180) -> DataFrame:
    """Add ``is_valid`` (lo <= speed <= hi, NULL false) and ``quality_issues``."""
    s = F.col(speed)
    issues = (F.when(s < lo, F.array(F.lit("negative_speed")))
              .when(s > hi, F.array(F.lit("excessive_speed")))
              .otherwise(F.array().cast("array<string>")))
    return df.withColumn("is_valid", F.coalesce(s.between(lo, hi), F.lit(False))) \
             .withColumn("quality_issues", issues)


def clean_loads(staged: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Cleaned detections with the start of their load: repeats removed within each load, speeds validated."""
    keyed = staged.withColumn("load_start", load_start())
    kept = dedupe_latest(keyed, ["load_start", *DEDUPE_KEYS])
    return validate_speed(kept).select(
        "detection_id", "camera_id", "vehicle_type", "speed_kmh", "detected_at",
        "is_valid", "quality_issues",
        (processed_at if processed_at is not None else F.current_timestamp()).alias("processed_at"), "load_start",
    )


def clean_staging(staged: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Cleaned detections: repeats removed within each load, speeds validated."""
    return clean_loads(staged, processed_at).drop("load_start")


def without_earlier_repeats(cleaned: DataFrame, earlier: DataFrame) -> DataFrame:
    """Newly cleaned rows of loads of which a part was cleaned before.

    Within a load the latest of repeated rows stays. A new row that an earlier
    cleaned one beats is dropped; one that beats it names it in ``replaces``, with
    its validity in ``replaces_valid``. Rows with a NULL key repeat nothing.
    """
    keys = ["load_start", *DEDUPE_KEYS]
    best = earlier.groupBy(*keys).agg(F.max(F.struct("detection_id", "is_valid")).alias("_best"))
    joined = cleaned.join(best, keys, "left")
    wins = F.col("_best").isNull() | (F.col("detection_id") > F.col("_best.detection_id"))
    return joined.where(wins).select(*cleaned.columns, F.col("_best.detection_id").alias("replaces"), F.col("_best.is_valid").alias("replaces_valid"))


def audit_counts(cleaned: DataFrame) -> DataFrame:
    """One row: duplicate groups (camera, time, type; NULLs group together) and invalid speeds."""
    groups = cleaned.groupBy(*DEDUPE_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("is_valid")).alias("bad"))
    return groups.agg(
        F.count_if(F.col("n") > 1).cast("int").alias("duplicate_groups"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("int").alias("invalid_speed_count"),
    )


def audit_rows(counts: DataFrame, checked_at: Column | None = None, table: str = CLEANED_TABLE,
               id_base: Column | None = None) -> DataFrame:
    """The two audit rows of the audit table from ``audit_counts``-shaped rows."""
    now = checked_at if checked_at is not None else F.current_timestamp()
    base = id_base if id_base is not None else F.lit(0).cast("long")
    dup = counts.select(
        (base * 2 + 1).alias("audit_id"), F.lit("duplicate_check").alias("check_name"),
        F.col("duplicate_groups").alias("issue_count"),
        F.to_json(F.struct(F.col("duplicate_groups"))).alias("details"), *_carried(counts))
    bad = counts.select(
        (base * 2 + 2).alias("audit_id"), F.lit("speed_validation").alias("check_name"),
        F.col("invalid_speed_count").alias("issue_count"),
        F.to_json(F.struct(F.col("invalid_speed_count"))).alias("details"), *_carried(counts))
    return dup.unionByName(bad).select(
        F.col("audit_id").cast("long"), "check_name", F.lit(table).alias("table_name"),
        now.alias("detected_at"), F.col("issue_count").cast("int"), "details",
        now.alias("checked_at"), *_carried(counts))


def _carried(counts: DataFrame) -> list[str]:
    """Columns the audit rows keep from their counts: the load they describe, when there is one."""
    return [c for c in counts.columns if c == "load_start"]


def audit_report(cleaned: DataFrame, checked_at: Column | None = None) -> DataFrame:
    """The two audit rows over all of ``cleaned``."""
    return audit_rows(audit_counts(cleaned), checked_at)


def enrich(valid: DataFrame, weather_match: DataFrame, enriched_at: Column | None = None) -> DataFrame:
    """Enriched detections: matched weather (or a time-of-day fallback), weekend flag, hour.

    ``weather_match`` carries detection_id, temperature and weather_condition of
    the as-of match (NULL when unmatched), one row per detection_id.
    """
    t = F.col("detected_at")
    hour = F.hour(t)
    fallback = F.when(hour.between(6, 18), F.lit("clear")).otherwise(F.lit("cloudy"))
    m = weather_match.select("detection_id", F.col("temperature").alias("_temp"),
                             F.col("weather_condition").alias("_cond"), F.col("weather_ts").alias("_wts"))
    j = valid.join(m, "detection_id", "left")
    return j.select(
        "detection_id", "camera_id", "vehicle_type", "speed_kmh", "detected_at",
        F.col("_temp").alias("temperature_c"),
        F.when(F.col("_wts").isNotNull(), F.col("_cond")).otherwise(fallback).alias("weather_condition"),
        F.when(t.isNotNull(), F.dayofweek(t).isin(1, 7)).alias("is_weekend"),
        hour.alias("hour_of_day"),
        (enriched_at if enriched_at is not None else F.current_timestamp()).alias("enriched_at"),
    )


def hourly_traffic(enriched: DataFrame, updated_at: Column | None = None) -> DataFrame:
    """Per UTC hour and staged camera id: count, mean speed (one decimal) and the modal type.

    The mean is exact: speeds are summed in hundredths as integers and rounded
    half away from zero to tenths, so no floating-point or intermediate decimal
    rounding can move a .x5 boundary. Mode ties go to the smallest type.
    """
    rows = enriched.filter(F.col("detected_at").isNotNull() & F.col("camera_id").isNotNull()) \
        .withColumn("hour", F.date_trunc("hour", "detected_at"))
    keys = ["hour", "camera_id"]
    by_type = rows.groupBy(*keys, "vehicle_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("speed_kmh") * 100).cast("long")).alias("cents"),
        F.count("speed_kmh").alias("n_speed"),
    )
    agg = by_type.groupBy(*keys).agg(
        F.sum("n").alias("total"),
        F.sum("cents").alias("cents"),
        F.sum("n_speed").alias("n_speed"),
        F.min_by("vehicle_type", F.struct(-F.col("n"), F.col("vehicle_type"))).alias("primary_vehicle_type"),
    )
    cents, n = F.col("cents"), F.col("n_speed")
    mag = F.expr("(abs(cents) + 5 * n_speed) div (10 * n_speed)")
    tenths = F.when(n > 0, F.when(cents < 0, -mag).otherwise(mag))
    return agg.select(
        "hour", "camera_id", F.col("total").cast("int").alias("total_vehicles"),
        (tenths.cast("decimal(20,0)") / 10).cast("decimal(9,1)").alias("avg_speed_kmh"),
        "primary_vehicle_type",
        (updated_at if updated_at is not None else F.current_timestamp()).alias("updated_at"),
    )
