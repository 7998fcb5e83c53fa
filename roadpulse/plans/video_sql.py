"""DuckDB SQL stating what the video frame jobs return."""

SAMPLE_FRAMES_SQL = """
WITH whole AS (
  SELECT DISTINCT camera_id, frame_no, ts::TIMESTAMP AS ts, width, height, pixels FROM frames
  WHERE octet_length(pixels) = width * height * 3)
SELECT * FROM whole
QUALIFY row_number() OVER (PARTITION BY camera_id, floor(epoch_us(ts) / 500000) ORDER BY ts, frame_no) = 1"""

FLATTEN_FRAME_BOXES_SQL = """
WITH e AS (
  SELECT camera_id, frame_no, ts::TIMESTAMP AS ts, unnest(boxes) AS b, generate_subscripts(boxes, 1) AS box_index
  FROM frame_boxes WHERE boxes IS NOT NULL)
SELECT camera_id, frame_no, box_index::INTEGER AS box_index, ts,
       CASE b.class_id WHEN 0 THEN 'person' WHEN 1 THEN 'bicycle' WHEN 2 THEN 'car' WHEN 3 THEN 'motorcycle'
                       WHEN 5 THEN 'bus' WHEN 7 THEN 'truck' WHEN 9 THEN 'traffic light' WHEN 16 THEN 'dog' END AS vehicle_type,
       b.confidence AS confidence, b.bbox AS bbox,
       coalesce(nullif(b.track_id, 0), frame_no) AS object_id,
       'frame_' || frame_no || '_' || coalesce(b.track_id::VARCHAR, 'None') || '.jpg' AS frame_path
FROM e"""

VIDEO_FRAMES_TO_DETECTIONS_SQL = """
WITH whole AS (
  SELECT DISTINCT camera_id, frame_no, ts::TIMESTAMP AS ts FROM frames WHERE octet_length(pixels) = width * height * 3),
kept AS (
  SELECT camera_id, frame_no FROM whole
  QUALIFY row_number() OVER (PARTITION BY camera_id, floor(epoch_us(ts) / 500000) ORDER BY ts, frame_no) = 1),
e AS (
  SELECT fb.camera_id, fb.frame_no, fb.ts::TIMESTAMP AS ts, unnest(fb.boxes) AS b,
         generate_subscripts(fb.boxes, 1) AS box_index
  FROM frame_boxes fb SEMI JOIN kept k ON fb.camera_id = k.camera_id AND fb.frame_no = k.frame_no
  WHERE fb.boxes IS NOT NULL)
SELECT camera_id, frame_no, box_index::INTEGER AS box_index, ts,
       CASE b.class_id WHEN 0 THEN 'person' WHEN 1 THEN 'bicycle' WHEN 2 THEN 'car' WHEN 3 THEN 'motorcycle'
                       WHEN 5 THEN 'bus' WHEN 7 THEN 'truck' WHEN 9 THEN 'traffic light' WHEN 16 THEN 'dog' END AS vehicle_type,
       b.confidence AS confidence, b.bbox AS bbox,
       coalesce(nullif(b.track_id, 0), frame_no) AS object_id,
       'frame_' || frame_no || '_' || coalesce(b.track_id::VARCHAR, 'None') || '.jpg' AS frame_path
FROM e"""
