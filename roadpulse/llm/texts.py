"""Reading documents in Arrow batches and hashing their words with numpy.

A word is a run of bytes other than the six ASCII white-space characters. Word
hashes are 64 bits wide and the same in every process, so hashes computed by
different tasks can be compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpulse.session import new_work_dir

#: Rows, and bytes of text, handled at once inside a task, which bounds a worker's memory.
ROWS_AT_ONCE = 1000
BYTES_AT_ONCE = 2_000_000

#: Bytes whose words are hashed together; the arrays for it take some 50 times as much.
HASHED_AT_ONCE = 100_000

#: Largest join side sent to every executor.
BROADCAST_BYTES = 32_000_000

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SPACES = b" \t\n\v\f\r"

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_BYTE_CODES = np.random.default_rng(20260316).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part is small; a text over the limit gets a part of its own."""
    sizes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
            sizes += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    at = 0
    while at < batch.num_rows:
        fits = int(np.searchsorted(ends, ends[at] - sizes[at] + BYTES_AT_ONCE, "right"))
        rows = min(max(fits - at, 1), ROWS_AT_ONCE)
        yield batch.slice(at, rows)
        at += rows


def map_rows(df: DataFrame, start: Callable[[], Callable[[dict], dict]], schema: str) -> DataFrame:
    """Apply a function to slices of rows, given and returned as ``{column: values}``.

    ``start`` runs once per task and returns that function, so tables a task
    needs are built once. Returned columns may have any common length.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch):
                out = work(part.to_pydict())
                columns = [v if isinstance(v, pa.Array) else pa.array(v, type=t)
                           for v, t in zip((out[n] for n in arrow.names), arrow.types)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return df.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder and read it back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, name: str) -> DataFrame:
    """Store one side of a join and mark it for broadcast if its rows are few enough.

    Texts then stay where they are. Beyond the bound the join shuffles both sides.
    """
    df = stored(df, name)
    width = 16 + df.schema.simpleString().count(",") * 16
    values = [F.size(f.name) for f in df.schema if f.dataType.typeName() == "array"]
    size = df.agg(F.count("*") * width + 8 * F.coalesce(F.sum(sum(values, F.lit(0))), F.lit(0))).first()[0]
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def with_text(docs: DataFrame, text: Column) -> list[Column]:
    """All columns of a table of documents with another text, and its length where the table has n_chars."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return [new[c].alias(c) if c in new else F.col(c) for c in docs.columns]


def without_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Remove lines, given as doc_id and an array of numbers from 0, from the texts. All columns stay.

    Texts of rows without lines to remove aren't touched.
    """
    lines = small_side(lines.select(F.col("doc_id").alias("_id"), F.col("numbers").alias("_numbers")), "lines-to-remove")
    left = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("_numbers", i))
    text = F.when(F.size("_numbers") > 0, F.array_join(left, "\n")).otherwise(F.col("text"))
    return docs.join(lines, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(*with_text(docs, text))


def text_bytes(docs: DataFrame) -> int:
    """UTF-8 bytes of all texts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that sums and remainders of them are even."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Hashes all words of a list of texts at once."""

    def __init__(self, translation: bytes | None = None):
        self.translation = translation
        self.up = self.down = powers(_BASE, 1)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words in order, and where each text's words start (one more than texts)."""
        parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        joined = b" ".join(parts) + b" "
        if self.translation:
            joined = joined.translate(self.translation)
        data = np.frombuffer(joined, dtype=np.uint8)
        inside = np.concatenate(([False], ~_IS_SPACE[data]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        hashes, at = np.empty(len(starts), np.uint64), 0
        while at < len(starts):
            to = max(at + 1, int(np.searchsorted(ends, starts[at] + HASHED_AT_ONCE, "right")))
            hashes[at:to] = self._hash(data[starts[at] : ends[to - 1]], starts[at:to] - starts[at], ends[at:to] - starts[at])
            at = to
        firsts = np.concatenate(([0], np.cumsum([len(p) + 1 for p in parts], dtype=np.int64)))
        return hashes, np.searchsorted(starts, firsts)

    def _hash(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(data) > len(self.up):
            self.up, self.down = powers(_BASE, 2 * len(data)), powers(_INVERSE, 2 * len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * self.up[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts])


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        out = out * _BASE + hashes[k : k + n]
    return mix(out)


def span_hashes(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One hash for all words between each two bounds; it depends on their order."""
    lengths = np.diff(firsts)
    place = np.arange(firsts[-1]) - np.repeat(firsts[:-1], lengths)
    sums = np.zeros(len(place) + 1, np.uint64)
    np.cumsum(hashes[: len(place)] * powers(_BASE, 1 + int(lengths.max(initial=0)))[place], out=sums[1:])
    return mix(sums[firsts[1:]] - sums[firsts[:-1]])
