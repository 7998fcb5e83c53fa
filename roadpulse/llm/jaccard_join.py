"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

The universe of shingles is hashed into segments. Two sets that differ in at
most H shingles agree in at least one of H + 1 segments, so documents that
share no segment need no comparison. How many segments a band of set sizes
gets, and how many of them also accept one differing shingle, is chosen by
cost. Documents that share a segment are then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.components import connected_components
from roadpulse.llm.texts import LOWER, WordHasher, map_rows, mix, slices, small_side, stored, windows

#: Shingles, and documents, that one comparison task holds at most (twice as many when two blocks meet).
BLOCK_SHINGLES, BLOCK_DOCS = 2_000_000, 2_000

#: What an empty segment that can't be left out costs against one more index entry.
EMPTY_COST = 60

_NONE = np.zeros(0, dtype=np.uint64)


class Allocation(NamedTuple):
    segments: int
    near: int  # of them, those that also match with one shingle more or less
    spare: int  # differences that agreeing small segments can make up for, so that these can be left out


def shingle_sets(hasher: WordHasher, texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; a text of fewer words is one shingle."""
    hashes, firsts = hasher(texts)
    every = windows(hashes, size)
    for at, end in zip(firsts, firsts[1:]):
        if end - at >= size:
            yield np.unique(every[at : end - size + 1])
        else:
            yield windows(hashes[at:end], end - at) if end > at else _NONE


def set_hash(shingles: np.ndarray) -> int:
    """One signed 64-bit hash of a whole set."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


class SizeBands:
    """Ranges of set sizes that are joined together, so that each linked pair meets in one of them."""

    def __init__(self, percent: int):
        self.percent, self.growth = percent, max(1.25, 100 / percent)

    def low(self, band: int) -> int:
        return math.ceil(self.growth**band)

    def of(self, size: int) -> list[int]:
        """The band that starts below a size, and the one before if its largest sets can have such partners."""
        band = max(0, int(math.log(size, self.growth)) - 1)
        while self.low(band + 1) <= size:
            band += 1
        return [b for b in (band - 1, band) if b >= 0 and (b == band or size * self.percent <= 100 * (self.low(b + 1) - 1))]

    @lru_cache(maxsize=None)
    def allocation(self, band: int) -> Allocation | None:
        """The cheapest split into segments that can't miss a pair; None if only equal sets are linked."""
        smaller = self.low(band + 1) - 1
        most = most_differences(smaller + smaller * 100 // self.percent, self.percent)
        if not most:
            return None
        found = []
        for share in (0, 0.25, 0.5, 0.75, 1):
            for spare in range(0, 2 * most + 4, 1 + most // 16):
                needed = most + 1 + spare
                segments = math.ceil(needed / (1 + share))
                near, size = needed - segments, self.low(band) / segments
                empty = math.exp(-size) * (segments + near * (1 + size))
                kept = max(0, empty + 2 * math.sqrt(empty) - spare)
                found.append((segments + near * size + EMPTY_COST * kept, Allocation(segments, near, spare)))
        return min(found)[1]


def most_differences(sizes: int | np.ndarray, percent: int):
    """How many shingles two linked sets can differ in, given the sum of their sizes."""
    return sizes * (100 - percent) // (100 + percent)


def segment_keys(shingles: np.ndarray, bands: SizeBands) -> np.ndarray:
    """The index entries of a set: linked sets that aren't equal have one in common."""
    if not len(shingles):
        return _NONE
    keys, mixed = [], mix(shingles + np.uint64(1))
    for band in bands.of(len(shingles)):
        if (plan := bands.allocation(band)) is None:
            continue
        segment = (shingles % np.uint64(plan.segments)).astype(np.int64)
        sizes = np.bincount(segment, minlength=plan.segments)
        sums = mix(np.arange(plan.segments, dtype=np.uint64) + np.uint64((band + 1) << 32))
        np.add.at(sums, segment, mixed)
        near = segment < plan.near
        entries = np.concatenate((sums, sums[segment[near]] - mixed[near]))
        held = np.concatenate((sizes, sizes[segment[near]] - 1))
        # matches of entries below this size make up for no more than the spare differences, so a linked set has a larger one in common
        least = np.partition(np.concatenate((sizes, sizes[: plan.near] - 1)), plan.spare)[plan.spare]
        keys.append(mix(entries[held >= least]))
    return np.unique(np.concatenate(keys)) if keys else _NONE


def _shared_segments(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges between hashes of sets that share an index entry: a chain for each entry, not all pairs."""

    def start():
        hasher, bands = WordHasher(LOWER), SizeBands(percent)

        def index(rows: dict) -> dict:
            keys, owners = [_NONE], [np.zeros(0, dtype=np.int64)]
            for shingles in shingle_sets(hasher, rows["text"], size):
                keys.append(segment_keys(shingles, bands))
                owners.append(np.full(len(keys[-1]), set_hash(shingles) if len(keys[-1]) else 0))
            keys, owners = np.concatenate(keys).view(np.int64), np.concatenate(owners)
            order = np.lexsort((owners, keys))
            keys, owners = keys[order], owners[order]
            again = np.concatenate(([False], keys[1:] == keys[:-1]))[: len(keys)]
            # sets that meet here are linked here, and only the first goes on under the entry
            pairs = np.unique(np.stack((owners[again], np.roll(owners, 1)[again]), 1), axis=0)
            pairs = pairs[pairs[:, 0] != pairs[:, 1]]
            known = np.concatenate((np.zeros((~again).sum(), bool), np.ones(len(pairs), bool)))
            return {"entry": pa.array(np.concatenate((keys[~again], pairs[:, 0]))),
                    "a": pa.array(np.concatenate((owners[~again], pairs[:, 0]))),
                    "b": pa.array(np.concatenate((np.zeros((~again).sum(), np.int64), pairs[:, 1])), mask=~known)}

        return index

    entries = map_rows(docs.select("text"), start, "entry long, a long, b long")
    before = F.lag("a").over(Window.partitionBy("entry").orderBy("a"))
    return entries.withColumn("b", F.coalesce("b", before)).where("b is not null and a <> b").select("a", "b")


def _comparison_tasks(sets: DataFrame, percent: int) -> DataFrame:
    """Deal the members of each candidate group to tasks of bounded size in which every possible pair meets once.

    ``sets`` has group and n_shingles. Small groups are one task. Larger ones
    are cut by set size and hash into blocks, and blocks whose sizes can be
    linked meet in pairs.
    """
    step = math.log(100 / percent)
    room = F.least(F.lit(BLOCK_DOCS), F.floor(F.lit(BLOCK_SHINGLES) / F.greatest(F.lit(1), F.max("n_shingles"))) + 1)
    sets = sets.withColumn("level", F.floor(F.log("n_shingles") / step + 1e-9))
    levels = sets.groupBy("group", "level").agg(F.count("*").alias("n"), room.alias("room"))
    by_level = Window.partitionBy("group").orderBy("level")
    whole = Window.partitionBy("group")
    near = lambda f, by: F.when(f("level").over(by_level) == F.col("level") + by, f("parts").over(by_level)).otherwise(0)
    levels = (levels
              .withColumn("alone", F.sum("n").over(whole) <= F.min("room").over(whole))
              .withColumn("parts", F.ceil(F.col("n") / F.col("room")))
              .withColumn("below", near(F.lag, -1)).withColumn("above", near(F.lead, 1))
              .select("group", "level", "alone", "parts", "below", "above"))
    sets = sets.join(levels, ["group", "level"]).withColumn("part", F.pmod(F.xxhash64("set_id"), "parts"))
    upto = lambda n: F.when(F.col(n) > 0, F.sequence(F.lit(0).cast("long"), F.col(n).cast("long") - 1)).otherwise(F.array().cast("array<long>"))
    name = lambda level, kind, low, high: F.concat_ws("/", F.col("group"), level, F.lit(kind), low, high)
    tasks = F.when(F.col("alone"), F.array(F.col("group").cast("string"))).otherwise(F.concat(
        F.transform(upto("parts"), lambda k: name(F.col("level"), "same", F.least(k, "part"), F.greatest(k, "part"))),
        F.transform(upto("above"), lambda k: name(F.col("level"), "next", F.col("part"), k)),
        F.transform(upto("below"), lambda k: name(F.col("level") - 1, "next", k, F.col("part")))))
    return sets.withColumn("task", F.explode(tasks)).select("doc_id", "set_id", "copies", "task", "level", "part")


def _links_in_task(rows: list[tuple], percent: int) -> tuple[list[int], list[int]]:
    """For each row (block, copies, shingles) the first row it is connected with, and its number of linked documents.

    Two rows of one block are only compared when the task has a single block.
    """
    n = len(rows)
    root, links = list(range(n)), [0] * n

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    blocks = np.unique([r[0] for r in rows], return_inverse=True)[1]
    split = bool(blocks.any())
    sizes = np.array([len(r[2]) for r in rows])
    width = max(256, 1 << int(sizes.max()).bit_length())
    # a bit for each hash bucket that holds an odd number of shingles: bits of two sets differ in no more places than the sets
    bits = np.stack([np.packbits(np.bincount((r[2] % np.uint64(width)).astype(np.int64), minlength=width).astype(np.uint8) & 1)
                     for r in rows]).view(np.uint64)
    for i in range(n - 1):
        apart = np.bitwise_count(bits[i + 1 :] ^ bits[i]).sum(axis=1, dtype=np.int64)
        close = apart <= most_differences(sizes[i + 1 :] + sizes[i], percent)
        if split:
            close &= blocks[i + 1 :] != blocks[i]
        for j in np.flatnonzero(close) + i + 1:
            common = len(np.intersect1d(rows[i][2], rows[j][2], assume_unique=True))
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                links[i] += rows[j][1]
                links[j] += rows[i][1]
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(n)], links


def _compare(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the documents of each task exactly: set_id, the set it is connected with, and links found."""
    schema = "a long, b long, links long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, task, ids, rows = WordHasher(LOWER), None, [], []

        def result() -> pa.RecordBatch:
            roots, links = _links_in_task(rows, percent)
            return pa.RecordBatch.from_pydict({"a": ids, "b": [ids[r] for r in roots], "links": links},
                                              schema=pa.schema([(c, pa.int64()) for c in ("a", "b", "links")]))

        for batch in batches:
            for some in slices(batch):
                part = some.to_pydict()
                for name, set_id, block, copies, shingles in zip(part["task"], part["set_id"], part["block"], part["copies"], shingle_sets(hasher, part["text"], size)):
                    if name != task and rows:
                        yield result()
                        ids, rows = [], []
                    task = name
                    ids.append(set_id)
                    rows.append((block, copies, shingles))
        if rows:
            yield result()

    one_block = ~F.col("task").contains("/") | F.col("task").rlike(r"/same/(\d+)/\1$")
    block = F.when(one_block, "").otherwise(F.concat_ws("/", "level", "part"))
    return (members.withColumn("block", block).select("task", "set_id", "block", "copies", "text")
            .repartition("task").sortWithinPartitions("task").mapInArrow(run, schema))


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by the similarity of their word shingles.

    Two documents are linked when their sets of ``shingle_words`` consecutive
    words, A-Z in lower case, have a Jaccard similarity of at least ``percent``
    hundredths. A document of fewer words is one shingle. Returns one row per
    document row: doc_id, n_shingles, component_id (the smallest doc_id that
    links lead to, itself included) and n_links (documents linked with it).

    NULL, empty and blank texts have no shingles and no links. Rows that repeat
    a text are linked with each other. Rows without a doc_id get a NULL
    component unless a document with an id is linked with them.
    """
    def start():
        hasher = WordHasher(LOWER)

        def measure(rows: dict) -> dict:
            found = [(len(s), set_hash(s)) if len(s) else (0, None) for s in shingle_sets(hasher, rows["text"], shingle_words)]
            return {"doc_id": rows["doc_id"], "n_shingles": [n for n, _ in found], "set_id": [h for _, h in found]}

        return measure

    measured = stored(map_rows(docs.select(F.col("doc_id").cast("long"), "text"), start, "doc_id long, n_shingles long, set_id long"), "shingle-sets")
    groups = connected_components(_shared_segments(docs, shingle_words, percent))
    sets = measured.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("copies"))
    candidates = sets.join(groups.select(F.col("node").alias("set_id"), F.col("component").alias("group")), "set_id")
    tasks = _comparison_tasks(candidates.where("doc_id is not null"), percent)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    compared = stored(_compare(tasks.join(texts, "doc_id"), shingle_words, percent), "links")
    linked = connected_components(compared.select("a", "b")).withColumnRenamed("node", "set_id")
    links = compared.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    labels = (sets.join(linked, "set_id", "left").join(links, "set_id", "left")
              .select("set_id", F.coalesce("component", "set_id").alias("component"), "doc_id",
                      (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    lowest = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = labels.join(lowest, "component").select("set_id", "component_id", "n_links")
    return measured.join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Documents without near copies of a document with a smaller doc_id, with all their columns.

    Only the smallest doc_id of each group of linked documents stays. Documents without an id stay.
    """
    groups = similar_documents(docs, shingle_words, percent)
    copies = groups.where("component_id < doc_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(small_side(copies, "near-copies"), F.col("doc_id") == F.col("_copy"), "left_anti")
