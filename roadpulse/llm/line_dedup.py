"""Removing lines that an earlier document, or the same one, has already, exactly or but for a few characters.

Two edits leave at least one of three segments of a line unchanged, and almost
in its place. Segments are indexed by a class of line lengths. Lines that share
one are compared if they also agree in their numbers of each kind of character
and of each pair of characters, up to what two edits change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import small_side, stored, without_lines

#: Edits that make no difference, and the length from which they make none.
MAX_EDITS, MIN_LENGTH = 2, 30

#: Segments of a line, one more than the edits.
PARTS = MAX_EDITS + 1

#: Kinds of characters that are counted; a character's code decides.
KINDS = 8

#: 64-bit numbers that tell whether a line has each pair of characters an odd number of times, and the pairs that an edit changes at most.
MASKS, PAIRS_PER_EDIT = 2, 4

#: How often two lines are halved to find what they have in common at either end.
HALVINGS = 7


def _segment_size(length: Column) -> Column:
    """A third of a length, rounded down to three binary digits, so that lines of similar length share it."""
    size = F.floor(length / PARTS).cast("int")
    digits = F.greatest(F.length(F.bin(size)) - 3, F.lit(0))
    step = F.pow(F.lit(2), digits).cast("int")
    return F.floor(size / step).cast("int") * step


def _entries(lines: DataFrame, *more: str) -> DataFrame:
    """Index entries of lines: entry, hash and more columns. Two lines within two edits share an entry.

    If there is an edit in the first and one in the last segment, the middle one
    has moved by one at most, so it is taken at two places and one character
    shorter. Otherwise the first or the last segment is unchanged in its place,
    counted from its end of the line.
    """
    line, size = F.col("line"), F.col("size")
    segments = [F.substring(line, F.lit(1), size), F.right(line, size), *[F.substring(line, size + at, size - 1) for at in (1, 2)]]
    entries = F.array(*[F.xxhash64(size, F.lit(min(i, 2)), text) for i, text in enumerate(segments)])
    # the shorter line decides on the size, so each line has those of all shorter ones it can resemble
    sizes = F.array_distinct(F.array(*[_segment_size(F.length(line) - less) for less in (0, MAX_EDITS)]))
    return lines.withColumn("size", F.explode(sizes)).select("hash", *more, F.explode(entries).alias("entry"))


def _sketch(line: Column) -> Column:
    """How many characters of each kind a line has, and which pairs of characters an odd number of times."""
    codes = F.transform(F.split(line, ""), F.ascii)
    bits = F.zip_with(codes, F.slice(codes, 2, F.length(line)), lambda a, b: F.pmod(F.hash(a, b), F.lit(64 * MASKS)))
    one = F.lit(1).cast("long")

    def parities(k: int) -> Column:
        own = F.filter(bits, lambda bit: F.shiftright(bit, 6) == k)
        # shifting takes the bit's number modulo 64
        return F.aggregate(own, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseXOR(F.call_function("shiftleft", one, bit)))

    return F.struct(*_counts(codes), *[parities(k).alias(f"mask{k}") for k in range(MASKS)])


def _counts(codes: Column) -> list[Column]:
    kinds = F.transform(codes, lambda code: code % KINDS)
    count = lambda kind: F.size(F.filter(kinds, lambda k: k == kind))
    return [count(kind).alias(f"kind{kind}") for kind in range(KINDS)]


def _may_be_near(a: str, b: str, edits: int) -> Column:
    """Whether two sketches can be those of lines within some edits.

    An edit replaces one character by another at most, which changes two counts and four pairs.
    """
    counts = sum((F.abs(F.col(f"{a}.kind{k}") - F.col(f"{b}.kind{k}")) for k in range(KINDS)), F.lit(0))
    pairs = sum((F.bit_count(F.col(f"{a}.mask{k}").bitwiseXOR(F.col(f"{b}.mask{k}"))) for k in range(MASKS)), F.lit(0))
    return (counts <= 2 * edits) & (pairs <= PAIRS_PER_EDIT * edits)


def _differing_middles(pairs: DataFrame) -> DataFrame:
    """Cut from columns a and b what both begin and end with, but for a small part of their length.

    Their edit distance stays. Halves, quarters and so on are compared, so
    little is left for the edit distance, whose time grows with the square.
    """
    shorter = F.least(F.length("a"), F.length("b"))
    pairs = pairs.withColumn("start", F.lit(0)).withColumn("end", F.lit(0))
    for side, room, part in (("start", shorter, lambda text, step: F.substring(text, F.col("start") + 1, step)),
                             ("end", shorter - F.col("start"), lambda text, step: F.substring(text, -F.col("end") - step, step))):
        pairs = pairs.withColumn("room", room)
        for halved in range(1, HALVINGS + 1):
            step = F.shiftright("room", halved)
            pairs = pairs.withColumn(side, F.col(side) + F.when(part(F.col("a"), step) == part(F.col("b"), step), step).otherwise(0))
    middle = lambda text: F.substring(text, F.col("start") + 1, F.length(text) - F.col("start") - F.col("end")).alias(text)
    return pairs.select(*[middle(c) if c in ("a", "b") else F.col(c) for c in pairs.columns if c not in ("start", "end", "room")])


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, number, hash and text of all lines that aren't blank."""
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n", -1)).alias("number", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("hash", F.xxhash64("line"))


def _first_lines(lines: DataFrame, again: DataFrame) -> DataFrame:
    """Each distinct line once, where it comes first."""
    place = F.struct("doc_id", "number")
    return lines.join(again, "hash", "left").where(F.col("first").isNull() | (place == F.col("first")))


def find_repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_length: int = MIN_LENGTH) -> DataFrame:
    """Lines that repeat an earlier one: doc_id, number (from 0), exact. At most two edits can be allowed.

    Earlier is a smaller doc_id, then a smaller line number. Lines repeat each
    other if they are equal, or if both have at least ``min_length`` characters
    and at most ``edits`` characters inserted, deleted or replaced between
    them. Lines are judged on the input, not on what is left of it.

    Blank lines repeat nothing; NULL and empty texts have no lines. Rows
    without a doc_id come first; of rows that share one, the first line stays
    in all of them.
    """
    if not 0 <= edits <= MAX_EDITS:
        raise ValueError(f"edits must be from 0 to {MAX_EDITS}, not {edits}")
    lines = _lines(docs)
    place = F.struct("doc_id", "number")
    again = small_side(lines.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("hash", "first"), "equal-lines")

    long = lines.where(F.length("line") >= min_length)
    entries = _entries(long)
    shared = small_side(entries.groupBy("entry").agg(F.min("hash").alias("one"), F.max("hash").alias("other")).where("one <> other").select("entry"), "shared-segments")
    wanted = small_side(entries.join(shared, "entry", "left_semi").select("hash").distinct(), "lines-to-compare")
    texts = stored(_first_lines(long.join(wanted, "hash", "left_semi"), again).select(
        "hash", place.alias("place"), "line", _sketch(F.col("line")).alias("sketch")), "line-texts")
    entries = _entries(texts, "sketch")
    others = entries.withColumnsRenamed({"hash": "other", "sketch": "other_sketch"})
    near = (F.col("hash") < F.col("other")) & _may_be_near("sketch", "other_sketch", edits)
    met = entries.join(others, "entry").where(near).select("hash", "other").distinct()
    texts = texts.drop("sketch")
    pairs = (met.join(texts, "hash").withColumnsRenamed({"line": "a", "place": "at"}).drop("hash").withColumnRenamed("other", "hash")
             .join(texts, "hash").select(F.greatest("at", "place").alias("later"), "a", F.col("line").alias("b")))
    # a condition on the pairs themselves would be computed anew for every cut
    similar = _differing_middles(pairs).groupBy("later").agg(F.max(F.levenshtein("a", "b", edits)).alias("edits")).where("edits >= 0").select("later")
    similar = similar.join(texts, F.col("later") == F.col("place")).select("hash", F.lit(True).alias("similar"))

    marks = small_side(again.join(similar, "hash", "full").select("hash", "first", "similar"), "line-marks")
    return lines.join(marks, "hash").where(F.col("similar") | (place != F.col("first"))).select(
        "doc_id", "number", F.col("similar").isNull().alias("exact"))


def remove_repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_length: int = MIN_LENGTH) -> DataFrame:
    """Documents without the lines that ``find_repeated_lines`` finds, with all their columns.

    A document that consists of such lines stays, with a text that has no words.
    """
    repeated = find_repeated_lines(docs, edits, min_length)
    return without_lines(docs, repeated.groupBy("doc_id").agg(F.collect_set("number").alias("numbers")))
