"""roadpulse: road-traffic analytics on Apache Spark.

Camera detections arrive in batches or as a stream. The library checks and
de-duplicates them, attaches road-segment and weather history, and builds
congestion, flow and safety marts, descriptive statistics of the 30-minute
speed series and short-term speed forecasts. Everything is expressed with the
DataFrame API so that Catalyst plans the work and executors share it.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
