"""Finding benchmark passages in documents with Wu-Manber multi-pattern search over words."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import LOWER, map_rows, small_side

#: Words are runs of digits, letters and characters beyond ASCII, in lower case.
_WORD_BYTES = bytes(c if chr(c).isdigit() or 97 <= c <= 122 or c > 127 else 32 for c in LOWER)

#: Benchmark text searched for in one pass; larger benchmarks take further passes.
ITEM_BYTES_PER_PASS = 32_000_000

SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start:int,end:int>>"


def benchmark_words(text: str | None) -> list[bytes]:
    """The words of a text as the search compares them; none for NULL."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class WindowSearch:
    """Wu-Manber tables for word sequences of one length.

    Reading a text from left to right, the block of words that ends at the
    current position tells how far the next possible occurrence is. Blocks
    that end a sequence lead to its bucket, where whole sequences are compared.
    """

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                block = words[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.far), length - end)
            self.buckets[words[-self.block :]][words] = items

    def find(self, words: list[bytes]):
        """Yield (start, items) for each occurrence."""
        end, shift, far, block = self.length, self.shift, self.far, self.block
        while end <= len(words):
            last = tuple(words[end - block : end])
            step = shift.get(last, far)
            if step:
                end += step
                continue
            items = self.buckets[last].get(tuple(words[end - self.length : end]))
            if items is not None:
                yield end - self.length, items
            end += 1


def build_searches(items: list[tuple[str | None, str | None]], window: int) -> list[WindowSearch]:
    """One search per sequence length: items shorter than the window are sequences of their own length."""
    patterns: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = tuple(benchmark_words(text))
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if words else 0):
            patterns[length][words[at : at + length]].update([] if item is None else [item])
    return [WindowSearch(n, found) for n, found in sorted(patterns.items())]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Where benchmark items occur in documents.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns
    are ignored. Every run of ``window`` words of an item counts, and a shorter
    item as a whole. Returns one row per document row: doc_id, n_words, n_hit
    (words inside an occurrence), item_ids (distinct, sorted as strings) and
    spans of word positions, end exclusive.

    A NULL or empty text has no words and no hits. Items without words never
    occur. An item without an id marks words but isn't listed. Repeated items
    and repeated documents are treated alike, each document row on its own.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // ITEM_BYTES_PER_PASS
    found = docs.select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        F.array().cast("array<string>").alias("item_ids"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    for part in range(passes):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part)
        known = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in mine.collect()])
        last = part == passes - 1

        def start(known=known, last=last):
            searches = build_searches(known.value, window)

            def search(rows: dict) -> dict:
                out = {"doc_id": rows["doc_id"], "text": rows["text"], "n_words": [], "n_hit": [], "item_ids": [], "spans": []}
                for text, before, earlier in zip(rows["text"], rows["item_ids"], rows["spans"]):
                    words, ids = benchmark_words(text), set(before)
                    spans = [(s["start"], s["end"]) for s in earlier]
                    for tables in searches:
                        for at, items_here in tables.find(words):
                            spans.append((at, at + tables.length))
                            ids |= items_here
                    spans = _merged(spans)
                    out["n_words"].append(len(words))
                    out["n_hit"].append(sum(end - at for at, end in spans))
                    out["item_ids"].append(sorted(ids))
                    out["spans"].append([{"start": at, "end": end} for at, end in spans])
                return out

            return search

        found = map_rows(found, start, f"doc_id {kind}, {'' if last else 'text string, '}{SCHEMA}")
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Documents without any benchmark passage, with all their columns.

    Rows that share a doc_id stay or go together; documents without an id stay.
    """
    leaks = find_benchmark_passages(docs, items, window).where("n_hit > 0").select(F.col("doc_id").alias("_leaking"))
    return docs.join(small_side(leaks, "leaks"), F.col("doc_id") == F.col("_leaking"), "left_anti")
