"""The batch warehouse job: staged detections to the hourly traffic mart.

Staged rows arrive in 15-minute loads. The job cleans each load (repeats are
removed within a load only), audits everything cleaned so far, enriches valid
rows with weather and calendar columns and keeps the hourly mart current by
recomputing only the hours that new rows touch. When more of a load arrives
after a part of it was processed, the load is corrected: a later repeat replaces
the row kept before, so the mart is the same however the rows were cut.

The incremental job reads the landing table as a file stream with an
``availableNow`` trigger: the stream checkpoint records which files were
consumed, so every staged row is processed once across runs, and each
micro-batch writes its outputs under its batch id, so a replay after a crash
replaces its own partial output instead of adding to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.operators import history, staging
from roadpulse.session import new_work_dir, use_utc
from roadpulse.sources import schemas, sinks
from roadpulse.sources.tables import Tables, check_schema

MART_KEYS = ["hour", "camera_id"]
MART_COLUMNS = ["hour", "camera_id", "total_vehicles", "avg_speed_kmh", "primary_vehicle_type", "updated_at"]
AUDIT_COLUMNS = ["audit_id", "check_name", "table_name", "detected_at", "issue_count", "details", "checked_at"]


def weather_for_staged(rows: DataFrame, cameras: DataFrame, weather: DataFrame) -> DataFrame:
    """detection_id with the as-of weather match of its camera's station at detected_at."""
    conf = rows.select("detection_id", staging.camera_number("camera_id").alias("cam"),
                       F.col("detected_at").alias("ts"))
    seg = history.attach_segment(conf, history.camera_history(cameras), camera="cam", ts="ts")
    wx = history.attach_weather_asof(seg, weather)
    return wx.select("detection_id", F.col("temp").alias("temperature"),
                     F.col("condition").alias("weather_condition"), "weather_ts")


def enrich_valid(cleaned: DataFrame, cameras: DataFrame, weather: DataFrame,
                 enriched_at: Column | None = None) -> DataFrame:
    """Enriched detections from the valid cleaned rows."""
    valid = cleaned.filter(F.col("is_valid"))
    return staging.enrich(valid, weather_for_staged(valid, cameras, weather), enriched_at)


# Jobs over a tables folder --------------------------------------------------------------


def conform_staging_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged detections mapped to the canonical detection columns."""
    return staging.conform_staging(Tables(spark, root).staging())


def unpack_payload_job(spark: SparkSession, root: str) -> DataFrame:
    """Confidence and bounding box parsed from each staged payload."""
    return staging.unpack_staged_payload(Tables(spark, root).staging())


def dedupe_latest_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged detections with repeats removed, the latest id kept per camera, time and type."""
    from roadpulse.operators.dedupe import dedupe_latest
    return dedupe_latest(Tables(spark, root).staging(), staging.DEDUPE_KEYS)


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    return staging.clean_staging(Tables(spark, root).staging())


def clean_staging_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned detections, written to the cleaned table and read back."""
    out = new_work_dir(spark, "cleaned_detections")
    cleaned(spark, root).write.parquet(out)
    return spark.read.parquet(out)


def audit_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The two audit rows over all cleaned detections, appended to the audit table."""
    out = new_work_dir(spark, "quality_audit")
    rows = staging.audit_report(cleaned(spark, root))
    sinks.append_batch(rows, out, "0")
    return sinks.read_batches(spark, out).select(*AUDIT_COLUMNS)


def enriched(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return enrich_valid(cleaned(spark, root), t.camera_changes(), t.weather())


def enrich_detections_job(spark: SparkSession, root: str) -> DataFrame:
    """Enriched detections, written to the enriched table and read back."""
    out = new_work_dir(spark, "enriched_detections")
    enriched(spark, root).write.parquet(out)
    return spark.read.parquet(out)


def hourly_traffic_job(spark: SparkSession, root: str) -> DataFrame:
    """The hourly traffic mart over all enriched staged detections."""
    return staging.hourly_traffic(enriched(spark, root))


# The incremental batch job ------------------------------------------------------------


def in_days(column: str, days: list[dt.date | None]) -> Column:
    """Whether a day is one of the given ones, as a few ranges that partition pruning can use."""
    known = sorted(d for d in days if d is not None)
    found = F.col(column).isNull() if None in days else F.lit(False)
    while known:
        n = next((i for i, d in enumerate(known) if d - known[0] != dt.timedelta(days=i)), len(known))
        found = found | F.col(column).between(F.lit(known[0]), F.lit(known[n - 1]))
        known = known[n:]
    return found


class BatchEtl:
    """The incremental warehouse job over one warehouse folder.

    Tables under ``warehouse``: cleaned_detections, quality_audit,
    enriched_detections (appended per micro-batch) and hourly_traffic
    (partitioned by day, upserted). ``_checkpoint`` holds stream progress.
    Cleaned rows name the earlier row they replace, if any; ``current`` leaves
    replaced rows out.
    """

    def __init__(self, spark: SparkSession, warehouse: str, cameras: DataFrame, weather: DataFrame):
        self.spark = use_utc(spark)
        self.wh = warehouse.rstrip("/")
        self.cameras = cameras
        self.weather = weather

    def path(self, name: str) -> str:
        return f"{self.wh}/{name}"

    def earlier(self, days: list[dt.date | None], batch_id: int) -> DataFrame | None:
        """Cleaned rows of the given days from micro-batches before this one."""
        table = sinks.try_read(self.spark, self.path("cleaned_detections"))
        return None if table is None else table.filter(in_days("day", days) & (F.col(sinks.BATCH_COL).cast("long") < int(batch_id)))

    def current(self, name: str, days: list[dt.date | None] | None = None) -> DataFrame:
        """Cleaned or enriched rows, of all or the given days, without those replaced by a later repeat."""
        pick = F.lit(True) if days is None else in_days("day", days)
        cleaned_table = self.spark.read.parquet(self.path("cleaned_detections")).filter(pick)
        replaced = cleaned_table.filter("replaces is not null").select(F.col("replaces").alias("detection_id"))
        return self.spark.read.parquet(self.path(name)).filter(pick).join(replaced, "detection_id", "left_anti")

    def audit(self, mine: DataFrame, batch_id: int, now: Column) -> DataFrame:
        """Audit rows for each load of this micro-batch, without rescanning earlier batches.

        A row that replaces an earlier one adds nothing to its duplicate group, and
        changes the invalid speeds only if the two differ.

        Per duplicate group (camera, time, type; NULLs group together) the state
        table ``_audit_groups`` keeps its row count before and after the batch
        that last touched it, partitioned by day of the group's time, so a
        batch reads only the days it touches and a replay of the same batch
        reads the counts from before it. Earlier totals come from the last audit
        rows of earlier batches.
        """
        spark, b = self.spark, int(batch_id)
        keys = staging.DEDUPE_KEYS
        gk = F.to_json(F.struct(*keys), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
        rows = mine.filter("replaces is null").withColumn("_gk", gk).withColumn("_day", F.to_date("detected_at"))
        per = rows.groupBy("_gk", "_day", "load_start").agg(F.count(F.lit(1)).alias("n"))
        first = per.groupBy("_gk").agg(F.min("load_start").alias("_l1"))
        j = per.join(first, "_gk")
        g = j.groupBy("_gk", "_day").agg(
            F.sum(F.when(F.col("load_start") == F.col("_l1"), F.col("n"))).alias("_n1"),
            F.min("_l1").alias("_l1"),
            F.min(F.when(F.col("load_start") > F.col("_l1"), F.col("load_start"))).alias("_l2"),
            F.sum("n").alias("_n")).persist()
        state_path = self.path("_audit_groups")
        days = [r[0] for r in g.select("_day").distinct().collect()]  # days this batch touched
        prior = sinks.try_read(spark, state_path)
        if prior is not None:
            prior = prior.filter(in_days("_day", days)).select(
                "_gk", F.when(F.col(sinks.BATCH_COL) == b, F.col("n_before")).otherwise(F.col("n_after")).alias("_prior"))
            g2 = g.join(prior, "_gk", "left")
        else:
            g2 = g.withColumn("_prior", F.lit(None).cast("long"))
        n0 = F.coalesce(F.col("_prior"), F.lit(0))
        dup_at = (F.when(n0 >= 2, F.lit(None)).when(n0 == 1, F.col("_l1"))
                  .when(F.col("_n1") >= 2, F.col("_l1")).otherwise(F.col("_l2")))
        g2 = g2.withColumn("_dup_at", dup_at).withColumn("_n0", n0).persist()
        state = g2.select("_gk", F.col("_n0").alias("n_before"), (F.col("_n0") + F.col("_n")).alias("n_after"),
                          F.lit(b).alias(sinks.BATCH_COL), "_day")
        inc_dup = g2.filter(F.col("_dup_at").isNotNull()).groupBy(F.col("_dup_at").alias("load_start")) \
            .agg(F.count(F.lit(1)).alias("dup"))
        inc_bad = mine.groupBy("load_start").agg(
            (F.count_if(~F.col("is_valid")) - F.count_if(~F.col("replaces_valid"))).alias("bad"))
        loads = mine.select("load_start").distinct()
        before = self._totals_before(b)
        w = Window.orderBy("load_start").rowsBetween(Window.unboundedPreceding, 0)
        cum = loads.join(inc_dup, "load_start", "left").join(inc_bad, "load_start", "left").select(
            "load_start",
            (F.lit(before[0]) + F.sum(F.coalesce("dup", F.lit(0))).over(w)).cast("int").alias("duplicate_groups"),
            (F.lit(before[1]) + F.sum(F.coalesce("bad", F.lit(0))).over(w)).cast("int").alias("invalid_speed_count"))
        out = staging.audit_rows(cum, now, id_base=F.unix_seconds("load_start")).persist()
        out.count()
        sinks.upsert_partitions(spark, state_path, state, ["_gk"], "_day", self.wh)
        g.unpersist()
        g2.unpersist()
        return out

    def _totals_before(self, batch_id: int) -> tuple[int, int]:
        """Duplicate groups and invalid speeds as of the last load of earlier batches."""
        audit = sinks.try_read(self.spark, self.path("quality_audit"))
        if audit is None:
            return 0, 0
        last = audit.filter(F.col(sinks.BATCH_COL) < batch_id).groupBy("check_name").agg(
            F.max_by("issue_count", "load_start").alias("n")).collect()
        got = {r["check_name"]: int(r["n"]) for r in last}
        return got.get("duplicate_check", 0), got.get("speed_validation", 0)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark, bid = self.spark, str(batch_id)
        now = F.current_timestamp()
        fresh = staging.clean_loads(batch, now).withColumn("day", F.to_date("detected_at")).persist()
        days = [r[0] for r in fresh.select("day").distinct().collect()]  # days this batch touched
        if not days:
            fresh.unpersist()
            return
        earlier = self.earlier(days, batch_id)
        mine = staging.without_earlier_repeats(fresh, fresh.limit(0) if earlier is None else earlier)
        sinks.append_batch(mine, self.path("cleaned_detections"), bid, ["day"])
        fresh.unpersist()
        cleaned_table = spark.read.parquet(self.path("cleaned_detections"))
        mine = cleaned_table.filter((F.col(sinks.BATCH_COL) == bid) & in_days("day", days)).drop(sinks.BATCH_COL)
        audit = self.audit(mine, batch_id, now)
        sinks.append_batch(audit, self.path("quality_audit"), bid)
        audit.unpersist()
        sinks.append_batch(enrich_valid(mine, self.cameras, self.weather, now).withColumn("day", F.to_date("detected_at")),
                           self.path("enriched_detections"), bid, ["day"])
        if not sinks.path_exists(spark, self.path("enriched_detections")):
            return  # no valid detection so far
        touched = mine.filter(F.col("detected_at").isNotNull() & F.col("camera_id").isNotNull()) \
            .select(F.date_trunc("hour", "detected_at").alias("hour"), "camera_id", "day").distinct().persist()
        hours = self.current("enriched_detections", days).drop(sinks.BATCH_COL, "day") \
            .withColumn("hour", F.date_trunc("hour", "detected_at"))
        affected = hours.join(touched, MART_KEYS, "left_semi").drop("hour")
        updates = staging.hourly_traffic(affected, now).withColumn("day", F.to_date("hour"))
        sinks.upsert_partitions(spark, self.path("hourly_traffic"), updates, MART_KEYS, "day", self.wh, touched)
        touched.unpersist()

    def run(self, staging_path: str, schema_check: bool = True) -> None:
        """Consume every staged file not consumed by an earlier run, then stop."""
        if schema_check:
            check_schema(self.spark.read.parquet(staging_path).schema, schemas.STAGING_DETECTIONS,
                         "staging_detections")
        stream = sinks.read_file_stream(self.spark, staging_path, schemas.STAGING_DETECTIONS)
        q = (stream.writeStream.foreachBatch(self.process)
             .option("checkpointLocation", self.path("_checkpoint"))
             .trigger(availableNow=True).start())
        q.awaitTermination()

    def mart(self) -> DataFrame:
        df = sinks.try_read(self.spark, self.path("hourly_traffic"))
        if df is None:
            return self.spark.createDataFrame([], "hour timestamp, camera_id string, total_vehicles int, "
                                              "avg_speed_kmh decimal(9,1), primary_vehicle_type string, updated_at timestamp")
        return df.select(*MART_COLUMNS)


def batch_etl_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the incremental warehouse job over the staged table into a fresh warehouse; return the mart."""
    t = Tables(spark, root)
    etl = BatchEtl(spark, new_work_dir(spark, "warehouse"), t.camera_changes(), t.weather())
    etl.run(t.path("staging_detections"))
    return etl.mart()
