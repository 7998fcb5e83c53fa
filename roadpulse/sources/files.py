"""Looking at the beginning or end of many files at once, in tasks.

Files are opened through Arrow, which reads local disks, HDFS and the common
object stores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Files that one task opens.
FILES_PER_TASK = 100


def describe_files(spark: SparkSession, files: list[str], describe: Callable[[object], str]) -> DataFrame:
    """Each file's path with what ``describe`` says about it, given the open file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            said = []
            for path in batch["path"].to_pylist():
                system, place = fs.FileSystem.from_uri(path)
                with system.open_input_file(place) as file:
                    said.append(describe(file))
            yield pa.record_batch({"path": batch["path"], "said": pa.array(said, pa.string())})

    tasks = 1 + len(files) // FILES_PER_TASK
    return spark.createDataFrame([(f,) for f in files], "path string").repartition(tasks).mapInArrow(run, "path string, said string")


def stored_schemas(spark: SparkSession, files: list[str]) -> list[tuple[str, str]]:
    """The different schemas (as JSON) that Parquet files have, each with one of the files."""
    def footer(file) -> str:
        import pyarrow.parquet as pq
        from pyspark.sql.pandas.types import from_arrow_schema

        return from_arrow_schema(pq.read_schema(file)).json()

    return [tuple(r) for r in describe_files(spark, files, footer).groupBy("said").agg(F.min("path")).collect()]


def csv_headers(spark: SparkSession, files: list[str]) -> dict[tuple[str, ...], list[str]]:
    """CSV files by the column names in their first line."""
    def header(file) -> str:
        import csv
        import io
        import json

        return json.dumps(next(csv.reader(io.TextIOWrapper(file, "utf-8-sig", newline="")), []))

    import json

    found: dict[tuple[str, ...], list[str]] = {}
    for path, names in describe_files(spark, files, header).collect():
        found.setdefault(tuple(json.loads(names)), []).append(path)
    return found
