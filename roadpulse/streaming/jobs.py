"""Streaming jobs over the detection stream.

- ``ingest_bronze``: land every delivered row in bronze Parquet before any
  check; the file sink's commit log makes it exactly once across restarts.
- ``CongestionStream``: the per-minute congestion mart, refreshed every
  minute; late rows update the minutes they belong to.
- ``ProximityStream``: the dangerous-proximity mart; a row's predecessor may
  lie in an earlier micro-batch.
- ``QualityStream``: the quality log, flagging repeats of keys seen in
  earlier micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.bands import congestion_level
from roadpulse.operators import marts, quality
from roadpulse.operators.history import attach_segment
from roadpulse.sources import schemas, sinks
from roadpulse.sources.tables import nan_to_null
from roadpulse.streaming import store
from roadpulse.streaming.repeats import checked_stream, counted_changes

DETECTION_COLUMNS = [f.name for f in schemas.DETECTIONS.fields]


def raw_detection_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Detections as they were delivered, read as a file stream."""
    return sinks.read_file_stream(spark, path, schemas.DETECTIONS, max_files)


def detection_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Detections read as a file stream with the declared schema (NaN measures as NULL)."""
    raw = raw_detection_stream(spark, path, max_files)
    return raw.select(*[nan_to_null(c) if c in ("speed", "confidence", "weather_temp") else F.col(c)
                        for c in DETECTION_COLUMNS])


def _start(writer, trigger: str | None) -> StreamingQuery:
    if trigger is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger).start()


def ingest_bronze(stream: DataFrame, bronze: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append every delivered detection, unchanged, to bronze Parquet."""
    w = stream.writeStream.format("parquet").option("path", bronze).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    return _start(w, trigger)


def _start_with_timers(spark: SparkSession, writer, trigger: str | None) -> StreamingQuery:
    """Start a query whose state has timers, which need the RocksDB store. A query keeps the settings it was started with."""
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return _start(writer, trigger)
    finally:
        spark.conf.set(provider, before)


class CongestionStream:
    """Maintains the per-minute congestion mart at ``root/congestion`` from a detection stream.

    Detections aren't stored. Spark's state holds the repeat keys, forgotten
    ``ttl_days`` after they were seen; each micro-batch adds what it changes to
    ``root/sums``, one row per segment and minute it touched, and the mart hours
    it touched are added up anew from there. Late rows count however late they are.
    ``groups_per_day`` is explained at QualityStream.
    """

    def __init__(self, spark: SparkSession, root: str, history: DataFrame, ttl_days: int = 7, groups_per_day: int = 24):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history = history
        self.ttl_days = ttl_days
        self.groups_per_day = groups_per_day

    def process(self, changes: DataFrame, batch_id: int) -> None:
        placed = attach_segment(changes.withColumn("ts", F.timestamp_micros("us")), self.history).where("segment_id is not null")
        measured = F.col("speed").isNotNull() & ~F.isnan("speed")
        sums = placed.groupBy("segment_id", F.date_trunc("minute", "ts").alias("ts")).agg(
            F.sum("n").alias("intensity"), F.sum(F.when(measured, F.col("n"))).alias("measured"),
            F.sum(F.when(measured, F.col("speed") * F.col("n"))).alias("total"))
        hours = store.append(sums, f"{self.root}/sums", batch_id, few_rows=True)
        if hours:
            every = store.read_hours(self.spark, f"{self.root}/sums", hours).groupBy("segment_id", "ts").agg(
                *[F.sum(c).alias(c) for c in ("intensity", "measured", "total")])
            mart = every.withColumn("avg_speed", F.try_divide("total", "measured")).select(
                "segment_id", "ts", "avg_speed", "intensity", congestion_level("avg_speed").alias("congestion_level"),
                F.current_timestamp().alias("update_time"))
            store.replace_hours(mart, f"{self.root}/congestion", hours)

    def start(self, stream: DataFrame, trigger: str | None = "60 seconds") -> StreamingQuery:
        changes = counted_changes(stream, self.ttl_days, self.groups_per_day)
        writer = changes.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/_checkpoint")
        return _start_with_timers(self.spark, writer, trigger)

    def mart(self) -> DataFrame:
        df = store.read_mart(self.spark, f"{self.root}/congestion", "segment_id long, ts timestamp, avg_speed double, "
                             "intensity long, congestion_level int, update_time timestamp")
        return df.select("segment_id", "ts", "avg_speed", "intensity", "congestion_level", "update_time")


class ProximityStream:
    """Maintains the dangerous-proximity mart at ``root/proximity``.

    Each micro-batch keeps its eligible rows (gated, with a segment) in
    ``root/candidates``; repeats are resolved when the touched hours are
    recomputed, since every row of a repeat key shares its event time. A row's
    event status depends on its predecessor, and a window count on the
    five minutes before its end, so a micro-batch touching event hour H
    recomputes the mart hours H and H+1 from the stored rows of H-1 to H+1.
    """

    def __init__(self, spark: SparkSession, root: str, history: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history = history

    @property
    def candidates_path(self) -> str:
        return f"{self.root}/candidates"

    def candidates(self, batch: DataFrame) -> DataFrame:
        eligible = batch.filter(F.col("ts").isNotNull() & quality.gate_flags(batch)).select(*marts.CONGESTION_INPUT)
        return attach_segment(eligible, self.history).filter(F.col("segment_id").isNotNull())

    def start(self, stream: DataFrame, trigger: str | None = "60 seconds") -> StreamingQuery:
        w = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/_checkpoint")
        return _start(w, trigger)

    @property
    def mart_path(self) -> str:
        return f"{self.root}/proximity"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        hours = store.append(self.candidates(batch), self.candidates_path, batch_id)
        if not hours:
            return
        out_hours = store.shift_hours(hours, [0, 1])
        rows = store.read_hours(self.spark, self.candidates_path, store.shift_hours(hours, [-1, 0, 1]))
        winners = marts.first_per_repeat_key(rows)
        store.replace_hours(marts.dangerous_proximity(winners), self.mart_path, out_hours)

    def mart(self) -> DataFrame:
        df = store.read_mart(self.spark, self.mart_path, "segment_id long, ts timestamp, direction string, "
                             "proximity_events_5min long")
        return df.select("segment_id", "ts", "direction", "proximity_events_5min")


class QualityStream:
    """Appends quality-log rows per micro-batch to ``root/log``.

    A row is a repeat if its key came before, in its own or an earlier
    micro-batch. Keys are forgotten ``ttl_days`` of event time after they were
    seen. ``groups_per_day`` spreads the keys of one event day over tasks; it
    stays the same for the life of a checkpoint. The default suits some million
    detections a day; take more in proportion.
    """

    LOG_COLUMNS = ["id", "pipeline", "check_name", "timestamp", "passed", "details", "camera_id",
                   "object_id", "severity"]
    #: Bits of a log id that number the rows of a task, and the tasks of a micro-batch; the rest is the batch.
    ROW_BITS, TASK_BITS = 26, 13

    def __init__(self, spark: SparkSession, root: str, ttl_days: int = 7, groups_per_day: int = 24):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ttl_days = ttl_days
        self.groups_per_day = groups_per_day

    def log_id(self, batch_id: int) -> Column:
        """An id from the micro-batch, the task and the row in it; no two rows can share one."""
        number = F.monotonically_increasing_id()
        task, row = F.shiftright(number, 33), number.bitwiseAND(F.lit(2**33 - 1))
        fits = (task < 2**self.TASK_BITS) & (row < 2**self.ROW_BITS)
        batch = F.lit(batch_id * 2 ** (self.ROW_BITS + self.TASK_BITS)).cast("long")
        return F.when(fits, batch + F.shiftleft(task, self.ROW_BITS) + row).otherwise(
            F.raise_error(F.lit("too many rows in one micro-batch to number them; limit the files it takes")).cast("long"))

    def process(self, checked: DataFrame, batch_id: int) -> None:
        repeat = quality.duplicate_issue(F.col("repeat"))
        details = F.concat_ws("; ", F.nullif("before", F.lit("")), repeat, F.nullif("after", F.lit("")))
        rows = checked.withColumn("arrival_ts", F.timestamp_micros("arrival_us")).withColumn("passed", details == "").withColumn(
            "details", F.when(F.col("passed"), F.lit("all_checks_passed")).otherwise(details))
        log = quality.quality_log(rows)
        sinks.append_batch(log.select(self.log_id(batch_id).alias("id"), *log.columns), f"{self.root}/log", str(batch_id))

    def start(self, stream: DataFrame, trigger: str | None = None) -> StreamingQuery:
        checked = checked_stream(stream, self.ttl_days, self.groups_per_day)
        writer = checked.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/_checkpoint")
        return _start_with_timers(self.spark, writer, trigger)

    def log(self) -> DataFrame:
        df = sinks.read_batches(self.spark, f"{self.root}/log")
        if df is None:
            return self.spark.createDataFrame(
                [], "id long, pipeline string, check_name string, timestamp timestamp, passed boolean, "
                    "details string, camera_id long, object_id string, severity int")
        return df.select(*self.LOG_COLUMNS)
