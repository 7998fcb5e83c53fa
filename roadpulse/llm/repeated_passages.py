"""Removing passages that an earlier document already has.

Every run of a fixed number of words is hashed. Runs are dealt by hash to
partitions in packed blocks, which find the smallest doc_id of each run; runs
that start in an earlier document mark their words for removal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import WordHasher, map_rows, small_side, text_bytes, windows

#: Text whose runs one task compares; it needs about five times this in memory.
BYTES_PER_PART = 32_000_000

#: Stands for a missing doc_id, which no other document comes after.
LAST = np.iinfo(np.int64).max


def _packed(values: np.ndarray, width: int) -> bytes:
    """The lowest bytes of each value, byte by byte, so that equal high bytes compress."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(blocks: list[bytes], width: int) -> np.ndarray:
    parts = [np.zeros((len(b) // width, 8), np.uint8) for b in blocks]
    for out, block in zip(parts, blocks):
        out[:, :width] = np.frombuffer(block, np.uint8).reshape(width, -1).T
    return np.concatenate(parts).view("<u8").ravel() if parts else np.zeros(0, np.uint64)


def _after_first(runs: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Whether each run also has an owner with a smaller id."""
    if not len(runs):
        return np.zeros(0, bool)
    order = np.argsort(runs)
    runs, sorted_owners = runs[order], owners[order]
    starts = np.flatnonzero(np.concatenate(([True], runs[1:] != runs[:-1])))
    least = np.repeat(np.minimum.reduceat(sorted_owners, starts), np.diff(np.append(starts, len(runs))))
    out = np.empty(len(runs), bool)
    out[order] = sorted_owners > least
    return out


def _repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """A row (doc_id, place) for each word at which a run starts that an earlier document has too.

    Lists for each document would come in as many pieces as there are parts.
    """
    parts = 1 + text_bytes(docs) // BYTES_PER_PART

    def start():
        hasher = WordHasher()

        def deal(rows: dict) -> dict:
            hashes, firsts = hasher(rows["text"])
            owners = np.array([LAST if d is None else d for d in rows["doc_id"]], np.int64)
            row = np.repeat(np.arange(len(owners)), np.diff(firsts))
            at = np.flatnonzero(row[: max(0, len(row) - length + 1)] == row[length - 1 :])
            runs, row = windows(hashes, length)[at], row[at]
            owner, place = owners[row], at - firsts[row]
            known = _after_first(runs, owner)  # among these documents already
            part = (runs % np.uint64(parts)).astype(np.int64)
            runs = runs // np.uint64(parts)
            out = {c: [] for c in ("part", "runs", "places", "owners", "lengths", "found")}
            order = np.argsort(part * 2 + known, kind="stable")
            cuts = np.flatnonzero(np.diff((part * 2 + known)[order])) + 1
            for some in np.split(order, cuts) if len(order) else []:
                first = np.flatnonzero(np.concatenate(([True], row[some][1:] != row[some][:-1])))
                out["part"].append(int(part[some[0]]))
                out["found"].append(bool(known[some[0]]))
                out["runs"].append(b"" if known[some[0]] else _packed(runs[some], 7))
                out["places"].append(_packed(place[some], 4))
                out["owners"].append(owner[some][first].tobytes())
                out["lengths"].append(_packed(np.diff(np.append(first, len(some))), 4))
            return out

        return deal

    def settle(table: pa.Table) -> pa.Table:
        found = np.array(table["found"].to_pylist(), bool)
        columns = {c: table[c].to_pylist() for c in ("runs", "places", "owners", "lengths")}

        def gather(which: bool):
            pick = lambda c: [v for v, f in zip(columns[c], found) if f == which]
            owners = np.frombuffer(b"".join(pick("owners")), np.int64)
            return np.repeat(owners, _unpacked(pick("lengths"), 4).astype(np.int64)), _unpacked(pick("places"), 4)

        owners, places = gather(False)
        again = _after_first(_unpacked([r for r in columns["runs"] if r], 7), owners)
        known_owners, known_places = gather(True)
        return pa.table({"doc_id": np.concatenate((owners[again], known_owners)),
                         "place": np.concatenate((places[again], known_places)).astype(np.int32)})

    dealt = map_rows(docs.select(F.col("doc_id").cast("long"), "text"), start,
                     "part long, found boolean, runs binary, places binary, owners binary, lengths binary")
    return dealt.groupBy("part").applyInArrow(settle, "doc_id long, place int")


def remove_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """Documents without the passages that a document with a smaller doc_id has.

    Words are separated by ASCII white space and compared as they are. A word
    goes if it lies in a run of ``length`` words that also starts in a document
    with a smaller doc_id, whether or not that document loses it too. Returns
    one row per document row: doc_id, n_words, n_removed and text, the words
    left joined by single spaces.

    NULL and blank texts have no words and give an empty text. Documents of
    fewer than ``length`` words stay whole. Rows without a doc_id count as the
    last ones; rows with equal doc_ids don't remove each other's passages, and
    lose the words that any of them loses.
    """
    starts = (_repeated_runs(docs, length).groupBy("doc_id")
              .agg(F.collect_list("place").alias("places"))
              .select(F.col("doc_id").alias("_owner"), "places"))
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        small_side(starts, "repeated-runs"), F.coalesce("doc_id", F.lit(int(LAST))) == F.col("_owner"), "left")

    def start():
        def cut(rows: dict) -> dict:
            out = {"doc_id": rows["doc_id"], "n_words": [], "n_removed": [], "text": []}
            for text, places in zip(rows["text"], rows["places"]):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                kept = words
                if places:
                    change = np.zeros(max(len(words), max(places)) + length + 1, np.int64)
                    np.add.at(change, places, 1)
                    np.add.at(change, np.add(places, length), -1)
                    kept = [w for w, covered in zip(words, np.cumsum(change).tolist()) if not covered]
                out["n_words"].append(len(words))
                out["n_removed"].append(len(words) - len(kept))
                out["text"].append(b" ".join(kept).decode("utf-8", "surrogatepass"))
            return out

        return cut

    return map_rows(marked.select("doc_id", "text", "places"), start, "doc_id long, n_words long, n_removed long, text string")
