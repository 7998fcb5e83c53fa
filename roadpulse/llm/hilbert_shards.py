"""Dealing documents to shards along a Hilbert curve over their metadata.

Documents that are close in every dimension lie close on the curve, so each
shard covers a small range of all dimensions and readers can skip shards by
their column statistics.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.texts import map_rows, stored

#: Bits of each dimension's cell number.
BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the curve of each row of cell numbers (rows x dimensions, each below 2**bits)."""
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the turns of the larger cubes
        low = q - 1
        for i in range(dims):
            set_bit = (x[i] & q) > 0
            swap = np.where(set_bit, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(set_bit, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = top
    while q > 1:
        turn = np.where(x[-1] & q, turn ^ (q - 1), turn)
        q >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            index = (index << 1) | ((x[i] >> bit) & 1)
    return index


def _as_number(docs: DataFrame, name: str) -> Column:
    """A number in the order of a column's values; of strings the first seven bytes count."""
    if docs.schema[name].dataType.typeName() == "string":
        return F.conv(F.rpad(F.hex(F.substring(F.col(name).cast("binary"), 1, 7)), 14, "0"), 16, 10).cast("double")
    return F.col(name).cast("double")


def _cells(rows: DataFrame, names: list[str]) -> DataFrame:
    """Replace each dimension by the number of its quantile; NULL and NaN go to cell 0."""
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    cuts = rows.agg(*[F.percentile_approx(F.when(~F.isnan(n), F.col(n)), shares, 1000).alias(n) for n in names]).first()
    for name in names:
        edges = F.array(*[F.lit(c) for c in sorted(set(cuts[name] or []))]).cast("array<double>")
        value = F.col(name)
        cell = F.size(F.filter(edges, lambda edge: edge <= value))
        rows = rows.withColumn(name, F.when(F.col(name).isNull() | F.isnan(name), 0).otherwise(cell).cast("long"))
    return rows


def shard_by_rows(docs: DataFrame, shards: int, dimensions: tuple[str, ...] = ("lang", "source", "n_chars")) -> DataFrame:
    """Give every document a shard and a slot in it; row counts of shards differ by one at most.

    The documents are put in the order of a Hilbert curve over the quantiles of
    ``dimensions`` and cut into runs. Equal texts lie side by side, at the
    place of the least of them, so only a cut can part them. Returns doc_id,
    size (UTF-8 bytes of the text plus 8), text_crc32, curve, shard and slot.

    NULL texts count as empty, NULL dimensions as the least value. Repeated
    rows each get a slot. With fewer documents than shards, some stay empty.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    dims = [f"dim{i}" for i in range(len(dimensions))]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
                       *[_as_number(docs, name).alias(dim) for name, dim in zip(dimensions, dims)])
    rows = _cells(stored(rows, "sizes"), dims)

    def start():
        def place(part: dict) -> dict:
            cells = np.array([part[d] for d in dims]).T
            return part | {"curve": hilbert_index(cells, BITS) if len(cells) else []}

        return place

    rows = map_rows(rows, start, "doc_id long, size long, text_crc32 long, text_hash long, curve long")
    groups = rows.groupBy("text_hash").agg(F.min("curve").alias("curve"))
    order = ["curve", "text_hash", "doc_id"]
    lined_up = stored(rows.drop("curve").join(groups, "text_hash").repartitionByRange(*order, F.col("size"))
                      .sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "curve-order")
    # the id holds the partition above 33 bits and the row below: add up the rows of earlier partitions
    part = F.shiftright("at", 33)
    counts = lined_up.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    total = lined_up.count()
    ranked = lined_up.join(F.broadcast(before), part == F.col("part")).withColumn(
        "rank", F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)))
    return (ranked.withColumn("shard", F.expr(f"rank * {shards} div {max(1, total)}"))
            .withColumn("slot", F.expr(f"rank - (shard * {total} + {shards - 1}) div {shards}"))
            .select("doc_id", "size", "text_crc32", "curve", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot")))
