"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

_S, _L, _D, _I, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DETECTIONS = _schema(
    ("detection_id", _L), ("camera_id", _L), ("object_id", _L), ("ts", _TS),
    ("arrival_ts", _TS), ("vehicle_type", _S), ("speed", _D), ("confidence", _D),
    ("direction", _S), ("frame_path", _S), ("weather_temp", _D), ("weather_condition", _S),
)

STAGING_DETECTIONS = _schema(
    ("detection_id", _L), ("camera_id", _S), ("vehicle_type", _S),
    ("speed_kmh", T.DecimalType(9, 2)), ("detected_at", _TS), ("raw_payload", _S),
    ("ingested_at", _TS),
)

WEATHER_READINGS = _schema(
    ("station_id", _L), ("ts", _TS), ("temp", _D), ("condition", _S), ("precipitation", _D),
)

CAMERA_CHANGES = _schema(
    ("camera_id", _L), ("location", _S), ("road_segment_id", _L),
    ("calibration_date", T.DateType()), ("status", _S), ("station_id", _L),
    ("changed_at", _TS), ("loaded_at", _TS),
)

ROAD_SEGMENTS = _schema(
    ("segment_id", _L), ("length_km", _D), ("lanes", _I), ("speed_limit", _I),
    ("valid_from", _TS), ("valid_to", _TS), ("loaded_at", _TS),
)

TRAFFIC_SERIES = _schema(
    ("segment_id", _L), ("timestamp", _TS), ("date", T.DateType()), ("time", _S),
    ("avg_speed", _D), ("weather_type", _S), ("weather_code", _I), ("temperature", _D),
    ("precipitation", _D), ("intensity_30min", _I), ("cars", _I), ("trucks", _I),
    ("busses", _I),
)

FRAMES = _schema(
    ("camera_id", _L), ("frame_no", _L), ("ts", _TS), ("width", _I), ("height", _I),
    ("pixels", T.BinaryType()),
)

BOX = T.StructType([
    T.StructField("class_id", _I), T.StructField("confidence", _D),
    T.StructField("track_id", _L), T.StructField("bbox", T.ArrayType(_I)),
])

FRAME_BOXES = _schema(
    ("camera_id", _L), ("frame_no", _L), ("ts", _TS), ("boxes", T.ArrayType(BOX)),
)

DETECTOR_BOXES = _schema(
    ("camera_id", _L), ("frame_no", _L), ("ts", _TS),
    ("boxes", T.ArrayType(T.StructType([f for f in BOX.fields if f.name != "track_id"]))),
)

ACCIDENTS = _schema(
    ("accident_id", _L), ("segment_id", _L), ("ts", _TS), ("severity", _S), ("cleared_at", _TS), ("reported_at", _TS),
)

TABLES = {
    "detections": DETECTIONS,
    "staging_detections": STAGING_DETECTIONS,
    "weather_readings": WEATHER_READINGS,
    "camera_changes": CAMERA_CHANGES,
    "road_segments": ROAD_SEGMENTS,
    "traffic_series": TRAFFIC_SERIES,
    "frames": FRAMES,
    "frame_boxes": FRAME_BOXES,
    "detector_boxes": DETECTOR_BOXES,
    "accidents": ACCIDENTS,
}
