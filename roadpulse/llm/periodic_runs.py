"""Finding passages that repeat themselves over and over, and cutting them to one copy.

A passage with period q matches itself q words further on. Runs of words are
looked up in an index of the text; two neighbouring occurrences of one run are
a seed, and their distance is the seed's lag. Seeds of one lag that start one
after the other lie on one diagonal and belong to one passage, so each passage
is extended once, however many seeds it has.

Long passages guarantee long overlaps: one of at least three periods matches
itself over two of them. Lags are therefore searched in bands that double, each
with runs longer than its lags, which makes neighbouring occurrences enough: a
nearer occurrence would mean a smaller period. Runs are numbered exactly, from
the numbers of their halves, so nothing rests on hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import map_rows

#: A passage has at least so many words, and at least three periods.
MIN_WORDS = 24


def _extended(at: np.ndarray, names: np.ndarray, size: int, least: int) -> np.ndarray:
    """Passages (start, length, period) from all places of runs of ``size`` words, for lags from ``least`` below ``size``."""
    order = np.argsort(names, kind="stable")
    at, names = at[order], names[order]
    lag = np.diff(at)
    seed = (names[1:] == names[:-1]) & (lag >= least) & (lag < size)
    start, lag = at[:-1][seed], lag[seed]
    order = np.lexsort((start, lag))
    start, lag = start[order], lag[order]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(lag) != 0) | (np.diff(start) != 1)  # not covered by the seed before on this diagonal
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[: len(first)] - 1
    return np.column_stack((start[first], start[last] - start[first] + size + lag[first], lag[first]))


def periodic_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All maximal passages of three periods and ``min_words`` words or more, by start, then period.

    ``words`` holds one number for each word; negative numbers match nothing and
    separate texts. Rows of the result are start, length and smallest period.
    """
    shortest = 1 << ((2 * min_words // 3).bit_length() - 1)
    found = [np.zeros((0, 3), np.int64)]
    names, at, size = words, np.flatnonzero(words >= 0), 1
    while len(at):
        if size >= shortest:
            found.append(_extended(at, names[at], size, 1 if size == shortest else size // 2))
        at = at[at + size < len(names)]
        at = at[names[at + size] >= 0]
        halves = names[at].astype(np.int64) * (int(names.max()) + 1) + names[at + size]
        _, name, times = np.unique(halves, return_inverse=True, return_counts=True)
        again = times[name] > 1
        at, name = at[again], name[again]
        names = np.full(len(names), -1, np.int32)
        names[at] = name
        size *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(min_words, 3 * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find passages that repeat with a fixed period, and leave one period of each.

    Words are separated by ASCII white space and compared as they are. A
    passage is a longest stretch in which words one period apart are equal, of
    at least three periods and ``min_words`` words. Its words after the first
    period are dropped.

    Returns one row per document row: doc_id, n_words, runs (start, length and
    smallest period in words, by start, then period) and text, the words left
    joined by single spaces. NULL and blank texts have no words, no runs and an
    empty text. Rows are judged apart, whether or not they share a doc_id;
    other columns are ignored.
    """
    if min_words < 3:
        raise ValueError("a passage of three periods has at least three words")

    def start():
        def collapse(rows: dict) -> dict:
            split = [(t or "").encode("utf-8", "surrogatepass").split() for t in rows["text"]]
            # one place after each text stays empty, so that no run crosses its end
            firsts = np.concatenate(([0], np.cumsum([len(words) + 1 for words in split])))
            numbers = np.full(firsts[-1], -1, np.int32)
            filled = np.ones(len(numbers), bool)
            filled[firsts[1:] - 1] = False
            every = pa.array([w for words in split for w in words], pa.binary())
            numbers[filled] = every.dictionary_encode().indices.to_numpy()
            runs = periodic_runs(numbers, min_words)
            change = np.zeros(len(numbers) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            dropped = np.cumsum(change) > 0
            row = np.searchsorted(firsts, runs[:, 0], "right") - 1
            out = {"doc_id": rows["doc_id"], "n_words": [len(words) for words in split],
                   "runs": [[] for _ in split], "text": []}
            for k, (begin, length, period) in zip(row.tolist(), runs.tolist()):
                out["runs"][k].append({"start": begin - int(firsts[k]), "length": length, "period": period})
            for k, words in enumerate(split):
                if out["runs"][k]:
                    words = [w for w, gone in zip(words, dropped[firsts[k]:].tolist()) if not gone]
                out["text"].append(b" ".join(words).decode("utf-8", "surrogatepass"))
            return out

        return collapse

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), start,
                    "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string")


def describe_periodic_runs(docs: DataFrame) -> DataFrame:
    """The number of periodic passages of each document, the one with most periods, and digests of all results."""
    ratio = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]
    order = lambda a, b: (F.when(ratio(a, b) != 0, F.signum(ratio(a, b))).when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
                          .otherwise(F.signum(a["period"] - b["period"])).cast("int"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_periodic_runs(docs).withColumn("most", F.get(F.array_sort("runs", order), F.lit(0)))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                        F.expr("(1000 * most.length) div most.period").alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
