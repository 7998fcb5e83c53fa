"""Writers of the platform's tables.

Appends are keyed by a batch id and written with dynamic partition overwrite,
so a retried batch replaces its own earlier attempt instead of adding rows
twice. Marts are partitioned by month and rewritten partition by partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch"


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def _dynamic(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def append_batch(df: DataFrame, path: str, batch_id: str, partition_by: Sequence[str] = ()) -> int:
    """Append ``df`` as batch ``batch_id`` of the table at ``path``; returns rows written.

    Writing the same batch id again replaces that batch, so a retry after a
    failed or interrupted write appends the rows exactly once. The count is
    observed during the write, without a second pass over the data.
    """
    obs = Observation(f"append_{uuid.uuid4().hex[:8]}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    _dynamic(counted.withColumn(BATCH_COL, F.lit(str(batch_id))), path, [*partition_by, BATCH_COL])
    return int(obs.get["rows"])


def read_back(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table written at ``path``, or no rows of ``schema`` when the write had none.

    A partitioned write of zero rows leaves no files to read a schema from.
    """
    df = try_read(spark, path)
    return spark.createDataFrame([], schema) if df is None else df


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All batches of an appended table, without the batch column."""
    df = try_read(spark, path)
    return None if df is None else df.drop(BATCH_COL)


def read_file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over a Parquet folder, or over one file given by its path.

    The stream source lists folders, so a single file is read as its folder
    filtered to that file name. New files in the folder become new input.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(place).isFile():
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def month_of(ts: str):
    return F.date_format(F.col(ts), "yyyyMM")


def write_monthly(df: DataFrame, path: str, ts: str, sort_by: Sequence[str]) -> None:
    """Write ``df`` into one folder per month of ``ts``, rows sorted by ``sort_by`` in each file.

    Range partitioning on (month, sort keys) cuts a large month into several
    sorted files instead of sending it to one task. Only the months present in
    ``df`` are replaced.
    """
    m = df.withColumn("month", month_of(ts))
    keys = ["month", *sort_by]
    n = max(1, df.sparkSession.sparkContext.defaultParallelism)
    laid = m.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    _dynamic(laid, path, ["month"])


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (a metadata call, no data read)."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created in the same run (staging copies only)."""
    p, fs = _fs_path(spark, path)
    fs.delete(p, True)


def upsert_partitions(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                      partition_col: str, staging_root: str, replaced: DataFrame | None = None) -> None:
    """Merge ``updates`` into the table at ``path``, rewriting only touched partitions.

    Rows of the touched partitions whose key has no update are kept; update
    rows replace or add keys. ``replaced`` names further keys (with their
    partition) whose rows go if no update has them. Updates are computed once,
    into a staging folder; so are the merged partitions, since the target cannot
    be read and overwritten in one job. Applying the same updates again gives
    the same table.
    """
    stage = f"{staging_root}/_upsert-{uuid.uuid4().hex[:12]}"
    _dynamic(updates, f"{stage}/updates", [partition_col])
    new = read_back(spark, f"{stage}/updates", updates.schema).select(*updates.columns)
    existing = try_read(spark, path)
    if existing is not None:
        # NULL partition values and keys match themselves (null-safe joins), so the
        # default partition is merged like any other.
        gone = new.select(partition_col, *keys) if replaced is None else replaced.select(partition_col, *keys)
        gone = gone.distinct().select(F.col(partition_col).alias("_p"), *[F.col(k).alias(f"_k_{k}") for k in keys]).persist()
        current = existing.join(gone.select("_p").distinct(), existing[partition_col].eqNullSafe(F.col("_p")), "left_semi")
        same = F.lit(True)
        for k in keys:
            same = same & current[k].eqNullSafe(F.col(f"_k_{k}"))
        _dynamic(current.join(gone, same, "left_anti").unionByName(new), f"{stage}/merged", [partition_col])
        new = read_back(spark, f"{stage}/merged", existing.schema)
        left = new.select(F.col(partition_col).alias("_left")).distinct()
        emptied = gone.select("_p").distinct().where("_p is not null").join(left, F.col("_p").eqNullSafe(F.col("_left")), "left_anti").collect()
        gone.unpersist()
        for (value,) in emptied:  # overwriting by partition leaves those alone that have no rows any more
            if path_exists(spark, f"{path}/{partition_col}={value}"):
                spark.createDataFrame([], existing.drop(partition_col).schema).write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")
    _dynamic(new, path, [partition_col])
    delete_own(spark, stage)
