"""Finding repeated detections in a stream, with keys that are forgotten by event time.

A tracked vehicle is detected once per camera and time; later rows of the same
key are repeats, whether they come in the same micro-batch or days later. Keys
live in Spark's state store. They are kept in groups of one event day and a
share of the hash space, so a busy camera is spread over all tasks and a group is
read and written once per micro-batch, however many rows it has.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BinaryType, StructField, StructType

from roadpulse.operators import marts, quality

try:
    from pyspark import cloudpickle

    # Executors need not have this package installed: the processor travels with the task.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

DAY_US = 86_400_000_000
DAY_MS = 86_400_000
#: Stands for a missing event time; all such rows of a vehicle share one key.
NO_TIME = -(2**63)

KEY = ["camera_id", "object_id", "us"]
CHECKED = "camera_id long, object_id long, us long, arrival_us long, detection_id long, before string, after string"


class SeenKeys(StatefulProcessor):
    """Remembers the keys of one group and marks rows whose key came before."""

    def __init__(self, days: int):
        self.days = days

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("seen", StructType([StructField("keys", BinaryType())]))

    def remembered(self, now_ms: int) -> np.ndarray:
        """Keys not yet forgotten, as rows of camera, object, time and the time until which they are kept."""
        stored = self.seen.get()
        keys = np.frombuffer(stored[0] if stored else b"", np.int64).reshape(-1, 4)
        return keys[keys[:, 3] > now_ms]

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        now = max(0, timerValues.getCurrentWatermarkInMs())
        batch = pd.concat(list(rows)).sort_values(["arrival_us", "detection_id"], kind="stable", ignore_index=True)
        tracked = batch["object_id"].fillna(0) != 0
        old = self.remembered(now)
        known = set(map(tuple, old[:, :3].tolist()))
        keys = batch.loc[tracked, KEY].astype("int64")
        again = keys.duplicated() | np.array([k in known for k in keys.itertuples(index=False, name=None)], bool)
        batch["repeat"] = again.reindex(batch.index, fill_value=False)
        new = keys[~again].to_numpy()
        if len(new):
            arrived = batch.loc[keys.index[~again], "arrival_us"].to_numpy()
            until = np.maximum(np.maximum(new[:, 2], arrived) // 1000, now) + self.days * DAY_MS
            kept = np.concatenate((old, np.column_stack((new, until))))
            self.seen.update((kept.tobytes(),))
            self.handle.registerTimer(int(kept[:, 3].max()) + 1)
        columns = [c for c in batch.columns if c not in ("day", "share")]
        yield batch[columns]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        left = self.remembered(timerValues.getCurrentWatermarkInMs())
        if len(left):  # later keys have set a later timer
            self.seen.update((left.tobytes(),))
        else:
            self.seen.clear()
        return iter(())

    def close(self) -> None:
        pass


def checked_stream(stream: DataFrame, days: int, groups_per_day: int) -> DataFrame:
    """Every row of a detection stream with ``repeat`` and the texts of its other issues, before and after that one.

    No row is dropped for being late: the watermark only tells which keys may
    be forgotten. It follows event times, but not beyond a row's arrival, so a
    clock that runs ahead doesn't make the stream forget.
    """
    clocked = stream.withColumn("clock", F.least("ts", "arrival_ts")).withWatermark("clock", "0 seconds")
    us = F.coalesce(F.unix_micros("ts"), F.lit(NO_TIME))
    rows = clocked.select(
        "camera_id", "object_id", us.alias("us"), F.unix_micros("arrival_ts").alias("arrival_us"), "detection_id",
        F.concat_ws("; ", quality.timeliness_issue(), quality.speed_issue()).alias("before"),
        F.concat_ws("; ", quality.vehicle_type_issue(), quality.confidence_issue()).alias("after"))
    day = F.when(F.col("us") != NO_TIME, F.floor(F.col("us") / DAY_US)).otherwise(-1)
    share = F.pmod(F.xxhash64(*KEY), F.lit(groups_per_day))
    return (rows.withColumn("day", day).withColumn("share", share).groupBy("day", "share")
            .transformWithStateInPandas(SeenKeys(days), f"{CHECKED}, repeat boolean", "Append", "EventTime"))


#: A row that counts from now on (n = 1), or no longer (n = -1).
CHANGES = "camera_id long, us long, speed double, n int"
REPEAT_KEY = ["key", "part", "us"]
KEPT = [*REPEAT_KEY, "arrival_us", "detection_id", "speed", "until"]


class FirstRows(StatefulProcessor):
    """Lets the first row of each repeat key count, by arrival, then id, in whatever order the rows come.

    If a row turns up that arrived before the one counted so far, that one is
    taken back. Keys are forgotten like those of SeenKeys.
    """

    def __init__(self, days: int):
        self.days = days

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.firsts = handle.getValueState("firsts", StructType([StructField("rows", BinaryType())]))

    def remembered(self, now_ms: int) -> pd.DataFrame:
        stored = self.firsts.get()
        rows = np.frombuffer(stored[0] if stored else b"", np.int64).reshape(-1, len(KEPT))
        rows = pd.DataFrame(rows[rows[:, -1] > now_ms], columns=KEPT)
        rows["speed"] = rows["speed"].to_numpy().view(np.float64)  # kept by its bits, NaN for none
        return rows

    def remember(self, rows: pd.DataFrame) -> None:
        bits = rows.assign(speed=rows["speed"].to_numpy(np.float64).view(np.int64))
        self.firsts.update((bits[KEPT].to_numpy(np.int64).tobytes(),))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        now = max(0, timerValues.getCurrentWatermarkInMs())
        new = pd.concat(list(rows)).sort_values(["arrival_us", "detection_id"]).drop_duplicates(REPEAT_KEY)
        new["until"] = np.maximum(new["arrival_us"] // 1000, now) + self.days * DAY_MS
        old = self.remembered(now)
        both = new.merge(old, on=REPEAT_KEY, how="left", suffixes=("", "_old"), indicator=True)
        known = both["_merge"] == "both"
        sooner = (both["arrival_us"] < both["arrival_us_old"]) | (
            (both["arrival_us"] == both["arrival_us_old"]) & (both["detection_id"] < both["detection_id_old"]))
        counts = both[~known | sooner]
        back = both[known & sooner]
        if len(counts):
            kept = pd.concat([old, counts[KEPT]]).drop_duplicates(REPEAT_KEY, keep="last")
            self.remember(kept)
            self.handle.registerTimer(int(kept["until"].max()) + 1)
        yield pd.concat([counts[["camera_id", "us", "speed"]].assign(n=1),
                         back[["camera_id", "us"]].assign(speed=back["speed_old"], n=-1)])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        left = self.remembered(timerValues.getCurrentWatermarkInMs())
        if len(left):
            self.remember(left)
        else:
            self.firsts.clear()
        return iter(())

    def close(self) -> None:
        pass


def counted_changes(stream: DataFrame, days: int, groups_per_day: int) -> DataFrame:
    """Detections that may feed aggregates, each repeat key once, as changes to what counts."""
    clocked = stream.withColumn("clock", F.least("ts", "arrival_ts")).withWatermark("clock", "0 seconds")
    eligible = marts.repeat_key(clocked.where(F.col("ts").isNotNull() & quality.gate_flags(clocked)))
    rows = eligible.select(
        F.coalesce("_k_cam", "_k_id").alias("key"), F.coalesce("_k_obj", F.lit(0)).alias("part"), F.unix_micros("ts").alias("us"),
        "camera_id", F.unix_micros("arrival_ts").alias("arrival_us"), "detection_id", "speed")
    return (rows.withColumn("day", F.floor(F.col("us") / DAY_US)).withColumn("share", F.pmod(F.xxhash64(*REPEAT_KEY), F.lit(groups_per_day)))
            .groupBy("day", "share").transformWithStateInPandas(FirstRows(days), CHANGES, "Append", "EventTime"))
