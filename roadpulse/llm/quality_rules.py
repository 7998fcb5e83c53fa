"""Quality rules for web text: how repetitive a document is, and how much of it is its host's boilerplate."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import LOWER, SPACES, WordHasher, map_rows, mix, small_side, span_hashes, stored, windows, without_lines

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

#: A line in more different documents of one host than this is boilerplate.
MAX_DOCUMENTS = 100
#: A document that loses more of its words than this with its boilerplate is rejected.
MAX_BOILERPLATE_PERCENT = 70

#: Lines are the same whatever their case and digits.
SAME_LINE = LOWER.translate(bytes(48 if 48 <= c <= 57 else c for c in range(256)))

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _repeated_words(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each text, the words inside runs of REPEAT_WINDOW words that it has twice or more."""
    row = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    at = np.flatnonzero(row[: max(0, len(row) - REPEAT_WINDOW + 1)] == row[REPEAT_WINDOW - 1 :])
    runs = windows(hashes, REPEAT_WINDOW)[at] ^ mix(row[at].astype(np.uint64))
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    again = at[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(at) else at
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + REPEAT_WINDOW, -1)
    return np.bincount(row, weights=np.cumsum(change)[:-1] > 0, minlength=len(firsts) - 1).astype(np.int64)


def _measured(docs: DataFrame, host: str) -> DataFrame:
    """Measures of each document row, its lines that have words, and its least and greatest line hash as its fingerprint."""
    def start():
        hasher, line_hasher = WordHasher(), WordHasher(SAME_LINE)

        def measure(rows: dict) -> dict:
            texts = [t or "" for t in rows["text"]]
            hashes, firsts = hasher(texts)
            split = [t.split("\n") for t in texts]
            words, bounds = line_hasher([line for lines in split for line in lines])
            keys, counts = span_hashes(words, bounds).view(np.int64).tolist(), np.diff(bounds).tolist()
            out = {"doc_id": rows["doc_id"], "host": rows["host"], "n_words": np.diff(firsts),
                   "n_repeat_words": _repeated_words(hashes, firsts),
                   "word_chars": [len(t) - sum(map(t.count, SPACES.decode())) for t in texts],
                   "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
                   "n_dup_lines": [], "lines": [], "fingerprint": []}
            at = 0
            for lines in split:
                mine = [(i, keys[at + i], counts[at + i]) for i in range(len(lines)) if counts[at + i]]
                at += len(lines)
                out["n_dup_lines"].append(len(mine) - len({lines[i] for i, _, _ in mine}))
                out["lines"].append([{"number": i, "line": key, "words": n} for i, key, n in mine])
                mine = [key for _, key, _ in mine]
                out["fingerprint"].append(hash((min(mine), max(mine))) if mine else None)
            return out

        return measure

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"), "text"), start,
                    f"doc_id long, host string, {MEASURES}, fingerprint long, lines array<struct<number:int,line:long,words:int>>")


def judge_quality(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS,
                  max_boilerplate_percent: int = MAX_BOILERPLATE_PERCENT) -> DataFrame:
    """Measure documents and reject short, repetitive and boilerplate ones.

    Lines are compared without regard to case, digits and spacing. A line that
    more than ``max_documents`` different documents of one host have is
    boilerplate; documents count as different if their smallest or their greatest
    line hashes differ, so copies of a document count once and don't condemn each
    other, and no single line can make all its documents look the same.
    A document is rejected (``kept`` false) if it has fewer than 20 words, if
    over 30 % of its words lie in runs of eight words that it repeats, or if
    boilerplate lines hold more than ``max_boilerplate_percent`` of its words.

    Returns one row per document row: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, n_boilerplate_words and
    boilerplate (its line numbers, from 0). NULL and empty texts have no words
    and are rejected; documents without a host share one. Rows that share a
    doc_id are measured apart but lose the boilerplate found in any of them.
    """
    measured = stored(_measured(docs, host), "quality")
    lines = measured.select("doc_id", "host", "fingerprint", F.inline("lines"))
    frequent = (lines.select("host", "line", "fingerprint").distinct()
                .groupBy("host", "line").count().where(F.col("count") > max_documents)
                .select(F.col("host").alias("of"), F.col("line").alias("often")))
    lost = (lines.join(small_side(frequent, "frequent-lines"), F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("often")))
            .groupBy(F.col("doc_id").alias("_id"))
            .agg(F.sum("words").alias("n_boilerplate_words"), F.array_sort(F.collect_set("number")).alias("boilerplate")))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lost_words = F.coalesce("n_boilerplate_words", F.lit(0).cast("long"))
    return (measured.drop("lines", "host", "fingerprint").join(lost, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed.alias("base_failed"),
                    (~base_failed & (100 * lost_words <= max_boilerplate_percent * F.col("n_words"))).alias("kept"),
                    lost_words.alias("n_boilerplate_words"),
                    F.coalesce("boilerplate", F.array().cast("array<int>")).alias("boilerplate")))


def apply_quality_rules(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Documents that pass, with all their columns and without their boilerplate lines.

    Rows that share a doc_id stay only if each of them passes.
    """
    judged = stored(judge_quality(docs, host, max_documents), "verdicts")
    rejected = judged.where("not kept").select(F.col("doc_id").alias("_rejected"))
    boilerplate = judged.where("kept and size(boilerplate) > 0").groupBy("doc_id").agg(F.first("boilerplate").alias("numbers"))
    kept = docs.join(small_side(rejected, "rejected"), F.col("doc_id").eqNullSafe(F.col("_rejected")), "left_anti")
    return without_lines(kept, boilerplate)
