"""Schema-checked readers of the landed tables.

Each reader compares the schema of every stored file with the declared one before
reading, so that a file with a renamed or retyped column fails the job instead
of silently yielding NULLs. The read itself is a plain Parquet scan with the
declared schema, which keeps projection and filter pushdown intact.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.session import use_utc
from roadpulse.sources import files, schemas


class SchemaMismatch(ValueError):
    """Stored files do not carry a declared column with a readable type."""


# Stored types that read losslessly as the declared type.
_WIDENINGS = {
    (T.IntegerType(), T.LongType()),
    (T.ShortType(), T.LongType()),
    (T.ShortType(), T.IntegerType()),
    (T.FloatType(), T.DoubleType()),
    (T.TimestampNTZType(), T.TimestampType()),
}


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared or (stored, declared) in _WIDENINGS:
        return True
    if isinstance(stored, T.ArrayType) and isinstance(declared, T.ArrayType):
        return _compatible(stored.elementType, declared.elementType)
    if isinstance(stored, T.StructType) and isinstance(declared, T.StructType):
        have = {f.name: f.dataType for f in stored.fields}
        return all(f.name in have and _compatible(have[f.name], f.dataType) for f in declared.fields)
    return False


def check_schema(stored: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch unless every declared column is stored with a compatible type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif not _compatible(have[f.name], f.dataType):
            problems.append(f"{f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def nan_to_null(col: str) -> Column:
    """A double column with NaN turned into NULL (Spark orders NaN above every number)."""
    return F.when(F.isnan(F.col(col)), F.lit(None).cast("double")).otherwise(F.col(col)).alias(col)


def read_declared(spark: SparkSession, path: str, declared: T.StructType, what: str) -> DataFrame:
    """Read Parquet files at ``path`` as ``declared`` after checking their stored schema."""
    use_utc(spark)
    table = spark.read.parquet(path)
    check_schema(table.schema, declared, what)
    paths = table.inputFiles()
    if len(paths) > 1:  # the schema above is that of one file
        for schema, example in files.stored_schemas(spark, paths):
            in_path = {part.partition("=")[0] for part in example.split("/") if "=" in part}
            stored = T.StructType.fromJson(json.loads(schema))
            check_schema(stored, T.StructType([f for f in declared if f.name not in in_path]), f"{what} ({example})")
    return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_bronze_detections(spark: SparkSession, path: str) -> DataFrame:
    """Bronze detections with the declared schema; NaN measures become NULL."""
    df = read_declared(spark, path, schemas.DETECTIONS, "detections")
    nan_cols = {"speed", "confidence", "weather_temp"}
    return df.select(*[nan_to_null(c) if c in nan_cols else F.col(c) for c in df.columns])


def read_bronze_weather(spark: SparkSession, path: str) -> DataFrame:
    """Bronze weather readings with the declared schema; a NaN temp becomes NULL."""
    df = read_declared(spark, path, schemas.WEATHER_READINGS, "weather_readings")
    return df.select(*[nan_to_null(c) if c == "temp" else F.col(c) for c in df.columns])


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """The batch landing table of staged detections."""
    return read_declared(spark, path, schemas.STAGING_DETECTIONS, "staging_detections")


def read_camera_changes(spark: SparkSession, path: str) -> DataFrame:
    """The camera attribute change feed."""
    return read_declared(spark, path, schemas.CAMERA_CHANGES, "camera_changes")


def read_road_segments(spark: SparkSession, path: str) -> DataFrame:
    """Road segment versions as inserted."""
    return read_declared(spark, path, schemas.ROAD_SEGMENTS, "road_segments")


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Decoded video frames."""
    return read_declared(spark, path, schemas.FRAMES, "frames")


def read_frame_boxes(spark: SparkSession, path: str) -> DataFrame:
    """Detector output per frame."""
    return read_declared(spark, path, schemas.FRAME_BOXES, "frame_boxes")


def read_detector_boxes(spark: SparkSession, path: str) -> DataFrame:
    """Output of a detector that doesn't track."""
    return read_declared(spark, path, schemas.DETECTOR_BOXES, "detector_boxes")


def read_accidents(spark: SparkSession, path: str) -> DataFrame:
    """The accident feed, one row per message."""
    return read_declared(spark, path, schemas.ACCIDENTS, "accidents")


def read_traffic_series(spark: SparkSession, path: str) -> DataFrame:
    """The 30-minute series, one row per (segment_id, timestamp).

    Rows repeated in those two columns are copies, so one of each is kept with
    an aggregate (partial aggregation collapses hot copies before the shuffle).
    ``time`` stays an 'HH:MM:SS' string.
    """
    return one_per_interval(read_declared(spark, path, schemas.TRAFFIC_SERIES, "traffic_series"))


def one_per_interval(series: DataFrame) -> DataFrame:
    """One row per segment and timestamp of the 30-minute series, whose repeats are copies."""
    rest = [c for c in series.columns if c not in ("segment_id", "timestamp")]
    return series.groupBy("segment_id", "timestamp").agg(
        *[F.any_value(c).alias(c) for c in rest]
    ).select(*series.columns)


def read_traffic_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """The 30-minute series from a CSV file, or a folder of them, with a header line each.

    Columns are found by name, in any order, which may differ from file to file;
    further columns are ignored. A file without one of the declared columns
    fails the load, and so does a field that doesn't read as its type. Empty
    fields are NULL. Text in quotes may hold line breaks; where it never does,
    ``line_breaks=False`` lets several tasks share a large file.
    """
    use_utc(spark)
    declared = schemas.TRAFFIC_SERIES
    parts = []
    for names, paths in files.csv_headers(spark, spark.read.text(path).inputFiles()).items():
        missing = [c for c in declared.fieldNames() if c not in names]
        if missing:
            raise SchemaMismatch(f"{paths[0]}: missing column {', '.join(missing)}")
        as_text = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))])
        rows = (spark.read.schema(as_text).option("header", True).option("escape", '"').option("multiLine", line_breaks)
                .option("mode", "FAILFAST").csv(paths))
        field = lambda f: F.nullif(F.col(f"_{names.index(f.name)}"), F.lit("")).cast(f.dataType).alias(f.name)
        parts.append(rows.select(*map(field, declared)))
    if not parts:
        raise SchemaMismatch(f"{path}: no CSV file")
    return one_per_interval(reduce(DataFrame.unionByName, parts))


class Tables:
    """The landed tables of one folder, ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = use_utc(spark)
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def detections(self) -> DataFrame:
        return read_bronze_detections(self.spark, self.path("detections"))

    def staging(self) -> DataFrame:
        return read_staging(self.spark, self.path("staging_detections"))

    def weather(self) -> DataFrame:
        return read_bronze_weather(self.spark, self.path("weather_readings"))

    def camera_changes(self) -> DataFrame:
        return read_camera_changes(self.spark, self.path("camera_changes"))

    def road_segments(self) -> DataFrame:
        return read_road_segments(self.spark, self.path("road_segments"))

    def traffic_series(self) -> DataFrame:
        return read_traffic_series(self.spark, self.path("traffic_series"))

    def frames(self) -> DataFrame:
        return read_frames(self.spark, self.path("frames"))

    def frame_boxes(self) -> DataFrame:
        return read_frame_boxes(self.spark, self.path("frame_boxes"))

    def detector_boxes(self) -> DataFrame:
        return read_detector_boxes(self.spark, self.path("detector_boxes"))

    def accidents(self) -> DataFrame:
        return read_accidents(self.spark, self.path("accidents"))
