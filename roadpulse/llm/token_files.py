"""Counting the tokens of each document in flat token files.

A flat token file is nothing but token ids of a fixed width, documents one
after the other, each followed by a separator id. It has no index, so documents
are found by scanning for the separator. Files are scanned in blocks, and a
running maximum over the blocks' last separators joins documents that blocks cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Tokens in one block of a file.
BLOCK_TOKENS = 1 << 20


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Flat files below a path as (file, start, tokens): whole files, each up to 2 GB, starting at token 0."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(F.col("path").alias("file"), F.lit(0).cast("long").alias("start"), F.col("content").alias("tokens"))


def count_document_tokens(pieces: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """The length of each document in flat token files.

    ``pieces`` holds whole files or consecutive parts of them: file, start (the
    first token's place in the file) and tokens (little-endian ids of ``width``
    bytes). Returns file, document (its number in the file, from 0), start and
    n_tokens, separators not counted.

    Two separators in a row enclose an empty document. Tokens after the last
    separator are a last document without an end. Empty and NULL pieces hold
    nothing; bytes beyond a multiple of the width are ignored; a piece that is
    given twice counts once.
    """
    kind = {1: "<u1", 2: "<u2", 4: "<u4", 8: "<u8"}[width]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start, data in zip(*(batch.column(c) for c in ("file", "start", "tokens"))):
                data = data.as_buffer() if data.is_valid else b""
                tokens = np.frombuffer(data, kind, count=len(memoryview(data)) // width)
                for at in range(0, len(tokens), BLOCK_TOKENS):
                    block = tokens[at : at + BLOCK_TOKENS]
                    first = start.as_py() + at
                    yield pa.RecordBatch.from_pydict(
                        {"file": [file.as_py()], "first": [first], "after": [first + len(block)],
                         "ends": [np.flatnonzero(block == separator) + first]},
                        schema=pa.schema([("file", pa.string()), ("first", pa.int64()), ("after", pa.int64()), ("ends", pa.list_(pa.int64()))]))

    blocks = (pieces.select(F.col("file").cast("string"), F.col("start").cast("long"), "tokens")
              .mapInArrow(run, "file string, first long, after long, ends array<long>").dropDuplicates(["file", "first"]))
    order = Window.partitionBy("file").orderBy("first")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (blocks.withColumn("open", F.coalesce(F.max(F.array_max("ends")).over(earlier) + 1, F.lit(0).cast("long")))
              .withColumn("documents", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0).cast("long")))
              .withColumn("last", F.lead("first").over(order).isNull()))
    rest = F.greatest("open", F.coalesce(F.array_max("ends") + 1, F.lit(0)))
    ends = F.when(F.col("last") & (rest < F.col("after")), F.concat("ends", F.array("after"))).otherwise(F.col("ends"))
    starts = F.concat(F.array("open"), F.transform("ends", lambda end: end + 1))
    return (blocks.select("file", "documents", F.posexplode(F.arrays_zip(ends.alias("end"), F.slice(starts, 1, F.size(ends)).alias("start"))))
            .select("file", (F.col("documents") + F.col("pos")).alias("document"), "col.start", (F.col("col.end") - F.col("col.start")).alias("n_tokens")))
