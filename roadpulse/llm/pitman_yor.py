"""Scoring texts with a hierarchical Pitman-Yor language model.

Each token is a customer in the restaurant of its context, the token before it.
Tables of all context restaurants are the customers of one shared parent, whose
own new tables are words never seen. Seating is sampled by Gibbs sweeps: in each
sweep all restaurants seat their customers in parallel, given the totals that the
sweep before left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import LOWER, WordHasher, mix, slices, stored

#: Strength of every restaurant, the sweeps, and the seatings averaged in each.
STRENGTH = 1.0
SWEEPS, SEATINGS = 2, 5

#: The most frequent words, which every task holds; all others are looked up by joins.
HELD_WORDS = 4_000_000

#: Every task also holds the scores of pairs that make up more than one in so many tokens.
HELD_PAIRS = 2_000_000

#: Tokens that a task takes at once, and training tokens for each bucket of pairs.
TOKENS_AT_ONCE = 500_000
BUCKET_TOKENS = 2_000_000

#: Frequent words are numbered from 0, all others go by their hash with this bit set.
RARE = 1 << 62

END = mix(np.array([0x656E64], np.uint64))[0]


class Totals(NamedTuple):
    tokens: int
    words: int
    parent_customers: float
    discount: float
    parent_discount: float


def _tokens(hasher: WordHasher, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end after each text, and the text each belongs to."""
    hashes, firsts = hasher(texts)
    return np.insert(hashes, firsts[1:], END), np.repeat(np.arange(len(texts)), np.diff(firsts) + 1)


def _numbered(tokens: np.ndarray, frequent: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The contexts and words of tokens that follow an end."""
    tokens, token = np.unique(np.concatenate(([END], tokens)), return_inverse=True)
    words = ((tokens & np.uint64(RARE - 1)) | np.uint64(RARE)).view(np.int64)
    at, here = _find(frequent, tokens)
    words[here] = numbers[at[here]]
    words = words[token]
    return words[:-1], words[1:]


def _joined_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with about as many bytes of text as TOKENS_AT_ONCE tokens have."""
    held, size = [], 0
    for batch in batches:
        for part in slices(batch):
            held.append(part)
            size += part.column("text").nbytes
            if size >= 6 * TOKENS_AT_ONCE:
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The tokens of whole texts, many texts at a time."""
    hasher, held = WordHasher(LOWER), []
    for batch in batches:
        for part in slices(batch):
            held.append(_tokens(hasher, part.column("text").to_pylist())[0])
            if sum(map(len, held)) >= TOKENS_AT_ONCE:
                yield np.concatenate(held)
                held = []
    if held:
        yield np.concatenate(held)


def _count_words(docs: DataFrame) -> DataFrame:
    """hash and n of every word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _blocks(batches):
            words, n = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["hash", "n"])

    return docs.select("text").mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _packed(values: np.ndarray) -> bytes:
    """Numbers byte by byte, all lowest bytes first, which compresses well."""
    return pa.compress(values.astype(np.int64, copy=False).view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _opened(data: bytes, n: int) -> np.ndarray:
    """So many packed numbers."""
    if not n:
        return np.zeros(0, np.int64)
    return np.ascontiguousarray(np.frombuffer(pa.decompress(data, 8 * n, codec="zstd"), np.uint8).reshape(8, n).T).view(np.int64).ravel()


def _unpacked(table: pa.Table | pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    """All numbers of packed columns; column n has how many each row holds."""
    sizes = table.column("n").to_pylist()
    return [np.concatenate([np.zeros(0, np.int64), *map(_opened, table.column(c).to_pylist(), sizes)]) for c in columns]


def _keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(mix(contexts.view(np.uint64)) + words.view(np.uint64))


def _buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each pair; it grows with the key."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _dealt(ends: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """A row for each bucket with its part of the columns, packed."""
    parts = list(zip(ends[:-1], ends[1:]))
    return {"bucket": pa.array(range(len(parts)), pa.int32()), "n": pa.array(np.diff(ends), pa.int32()),
            **{k: pa.array([_packed(v[a:b]) for a, b in parts], pa.binary()) for k, v in columns.items()}}


def _structs(**columns: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(v) for v in columns.values()], list(columns))


def _spread(values: pa.Array, rows: int) -> pa.ListArray:
    """Values in so many lists of about equal length."""
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * len(values) // rows, pa.int32()), values)


def _count_pairs(docs: DataFrame, numbers: Broadcast, buckets: int) -> DataFrame:
    """How often each two tokens follow each other, a row per bucket of pairs.

    Pairs of numbered words are packed (contexts, words, times); rare has all others.
    once and twice count the pairs seen so often.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _blocks(batches):
            contexts, words = _numbered(tokens, *numbers.value)
            keys, first, times = np.unique(_keys(contexts, words), return_index=True, return_counts=True)
            ends = np.searchsorted(_buckets(keys, buckets), np.arange(buckets + 1))
            yield pa.RecordBatch.from_pydict(_dealt(ends, contexts=contexts[first], words=words[first], times=times))

    def merge(table: pa.Table) -> pa.Table:
        contexts, words, times = _unpacked(table, "contexts", "words", "times")
        _, first, pair = np.unique(_keys(contexts, words), return_index=True, return_inverse=True)
        contexts, words, times = contexts[first], words[first], np.bincount(pair, times).astype(np.int64)
        held = (contexts < RARE) & (words < RARE)
        row = _dealt(np.array([0, held.sum()]), contexts=contexts[held], words=words[held], times=times[held])
        rare = _structs(context=contexts[~held], word=words[~held], times=times[~held])
        return pa.table(row | {"bucket": table["bucket"][:1], "rare": _spread(rare, 1), "once": [int((times == 1).sum())], "twice": [int((times == 2).sum())]})

    packed = "bucket int, n int, contexts binary, words binary, times binary"
    return (docs.select("text").mapInArrow(count, packed).groupBy("bucket")
            .applyInArrow(merge, f"{packed}, rare array<struct<context:long,word:long,times:long>>, once long, twice long"))


def _most_frequent(counts: DataFrame, most: int) -> int:
    """A count that at most about so many words exceed."""
    rows = counts.count()
    return 0 if rows <= most else counts.agg(F.percentile_approx("n", 1 - most / rows, 100_000)).first()[0]


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, seeds: np.ndarray) -> np.ndarray:
    """Seat customers who all eat one dish, and return the number of its tables.

    ``pull`` is the weight of opening a new table. Customers come in blocks
    that grow with those seated, and the chance is the same within a block.
    Chance comes from the seeds, so it doesn't depend on the order of rows.
    """
    tables, seated = np.ones(len(customers), np.int64), np.ones(len(customers), np.int64)
    while len(left := np.flatnonzero(seated < customers)):
        block = np.minimum(np.maximum(1, seated[left] // 8), customers[left] - seated[left])
        known = seated[left] + block / 2 - 0.5 - discount * tables[left]
        chance = (mix(seeds[left] + seated[left].astype(np.uint64)) >> np.uint64(11)) / 2.0**53
        tables[left] += np.floor(block * pull[left] / (pull[left] + known) + chance).astype(np.int64)
        seated[left] += block
    return tables


class Words(NamedTuple):
    """Hashes and occurrences of words, tables that serve each, and tables in each one's own restaurant, in all seatings together."""

    hashes: np.ndarray
    n: np.ndarray
    served: np.ndarray
    tables: np.ndarray

    def take(self, at: np.ndarray) -> Words:
        """Some of the words, with tables of one seating."""
        return Words(self.hashes[at], self.n[at].astype(np.float64), self.served[at] / SEATINGS, self.tables[at] / SEATINGS)


def _pull(contexts: Words, totals: Totals) -> np.ndarray:
    """The weight of a new table in a context."""
    return STRENGTH + totals.discount * contexts.tables


def _shared(words: Words, totals: Totals) -> np.ndarray:
    """The probability of a word in the parent restaurant; all words never seen count as one."""
    seen = np.where(words.served > 0, words.served - totals.parent_discount, STRENGTH + totals.parent_discount * totals.words)
    return seen / (totals.parent_customers + STRENGTH)


def _seats(times: np.ndarray, contexts: Words, words: Words, totals: Totals) -> np.ndarray:
    """Tables of each pair in all seatings together, given the totals of all restaurants."""
    pull = _pull(contexts, totals) * _shared(words, totals)
    seeds = mix(mix(contexts.hashes.view(np.uint64)) + words.hashes.view(np.uint64))
    return sum(seat(times, pull, totals.discount, mix(seeds + np.uint64(k))) for k in range(SEATINGS))


def _score(times: np.ndarray, seats: np.ndarray, contexts: Words, words: Words, totals: Totals) -> np.ndarray:
    """log10 of the probability of words after their contexts."""
    own = times - totals.discount * seats / SEATINGS
    return np.log10((own + _pull(contexts, totals) * _shared(words, totals)) / (contexts.n + STRENGTH))


def _base(n: np.ndarray, totals: Totals) -> np.ndarray:
    """log10 of the share of words in training, plus 0.1."""
    return np.log10((n + 0.1) / (totals.tokens + 0.1 * (totals.words + 1)))


class State(NamedTuple):
    """The numbered words, which every task holds, all others (id, hash, n, served, tables), and the totals."""

    held: Broadcast
    rare: DataFrame
    totals: Totals

    def words(self, numbers: Broadcast) -> Callable[[], Words]:
        """A function for tasks that returns the numbered words."""
        held = self.held

        def get() -> Words:
            hashes, order = numbers.value
            by_number = np.empty(len(hashes), np.uint64)
            by_number[order] = hashes
            counts = (_opened(v, len(hashes)) for v in held.value)
            return Words(by_number, *(v.astype(np.min_scalar_type(v.max(initial=0))) for v in counts))

        return get


def _with_rare(pairs: DataFrame, rare: DataFrame) -> DataFrame:
    """Add what is known of words without numbers to pairs: context_hash, context_n and so on."""
    for side in ("context", "word"):
        pairs = pairs.join(rare.select(F.col("id").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in Words._fields)), side, "left")
    return pairs


def _side(batch: pa.RecordBatch, side: str, held: Words) -> Words:
    """What is known of the contexts or words of pairs, zeros if they never occurred."""
    ids = batch.column(side).to_numpy()
    numbered = ids < RARE
    joined = Words(*(pc.fill_null(batch.column(f"{side}_{c}"), 0).to_numpy() for c in Words._fields))
    out = joined._replace(hashes=joined.hashes.view(np.uint64)).take(np.arange(len(ids)))
    for mine, known in zip(out, held.take(ids[numbered])):
        mine[numbered] = known
    return out


def _seat_rare(pairs: DataFrame, state: State, numbers: Broadcast) -> DataFrame:
    """Pairs (context, word, times) with their seats in all seatings together."""
    get, totals = state.words(numbers), state.totals

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = held or get()
            seats = _seats(batch.column("times").to_numpy(), _side(batch, "context", held), _side(batch, "word", held), totals)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("context", "word", "times")), pa.array(seats)], names=["context", "word", "times", "seats"])

    alone = pairs.where("times = 1").withColumn("seats", F.lit(SEATINGS).cast("long"))  # one customer takes one table
    return alone.unionByName(_with_rare(pairs.where("times > 1"), state.rare).mapInArrow(run, "context long, word long, times long, seats long"))


def _held_seats(times: np.ndarray, contexts: np.ndarray, words: np.ndarray, held: Words, totals: Totals) -> np.ndarray:
    seats, more = np.full(len(times), SEATINGS), np.flatnonzero(times > 1)
    seats[more] = _seats(times[more], held.take(contexts[more]), held.take(words[more]), totals)
    return seats


def _served(pairs: DataFrame, state: State | None, numbers: Broadcast) -> DataFrame:
    """For each word, the tables that serve it and those in its own restaurant, in all seatings together.

    Without a state each pair has one table. With one, only tables beyond the first are counted.
    """
    get, totals = (state.words(numbers), state.totals) if state else (None, None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = get and get(), len(numbers.value[0])
        served, tables = np.zeros(n, np.int64), np.zeros(n, np.int64)
        for batch in batches:
            for k in range(batch.num_rows):
                contexts, words, times = _unpacked(batch.slice(k, 1), "contexts", "words", "times")
                seats = _held_seats(times, contexts, words, held, totals) - SEATINGS if held else np.full(len(times), SEATINGS)
                more = np.flatnonzero(seats)
                np.add.at(served, words[more], seats[more])
                np.add.at(tables, contexts[more], seats[more])
        ids = np.flatnonzero(served | tables)
        for at in range(0, len(ids), 100_000):
            part = ids[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(served[part]), pa.array(tables[part])], names=["id", "served", "tables"])

    held = pairs.select("n", "contexts", "words", "times").mapInArrow(run, "id long, served long, tables long")
    rare = pairs.select(F.inline("rare"))
    rare = _seat_rare(rare.where("times > 1"), state, numbers).withColumn("seats", F.col("seats") - SEATINGS) if state else rare.withColumn("seats", F.lit(SEATINGS))
    seats, none = F.col("seats").cast("long"), F.lit(0).cast("long")
    rare = rare.select(F.inline(F.array(F.struct(F.col("word").alias("id"), seats.alias("served"), none.alias("tables")),
                                        F.struct(F.col("context").alias("id"), none.alias("served"), seats.alias("tables")))))
    return held.unionByName(rare).groupBy("id").agg(F.sum("served").alias("served"), F.sum("tables").alias("tables"))


def _pieces(df: DataFrame) -> Iterator[list[np.ndarray]]:
    """The columns of some rows at a time; they come to the driver packed, which takes less of its memory."""
    columns = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int32()), *(pa.array([_packed(v.to_numpy())], pa.binary()) for v in batch.columns)], names=["n", *columns])

    packed = df.mapInArrow(run, ", ".join(["n int", *(f"{c} binary" for c in columns)])).toArrow()
    for k in range(packed.num_rows):
        yield _unpacked(packed.slice(k, 1), *columns)


def _ranked(words: DataFrame) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Sorted hashes of words, their numbers from the most frequent on, and the packed occurrences by number."""
    none = [np.zeros(0, np.int64)] * 2
    hashes, n = map(np.concatenate, zip(none, *_pieces(words.select("hash", F.col("n").alias("times")))))
    hashes = hashes.view(np.uint64)
    at = np.argsort(hashes)
    hashes, n = hashes[at], n[at]
    at = np.argsort(-n, kind="stable")
    numbers = np.empty(len(at), np.int32)
    numbers[at] = np.arange(len(at), dtype=np.int32)
    return hashes, numbers, _packed(n[at])


def train(docs: DataFrame) -> tuple[DataFrame, Broadcast, State, State]:
    """Seat all tokens of the texts.

    Returns the counts of pairs, the numbers of frequent words, and the state
    before and after the last sweep: the first gives each pair's seats.
    """
    spark = docs.sparkSession
    counts = stored(_count_words(docs), "word-counts")
    tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = _most_frequent(counts, HELD_WORDS)
    hashes, order, n = _ranked(counts.where(F.col("n") > least))
    numbers, size = spark.sparkContext.broadcast((hashes, order)), len(hashes)
    del hashes, order
    pairs = stored(_count_pairs(docs, numbers, 1 + tokens // BUCKET_TOKENS), "pair-counts")

    rare = counts.where(F.col("n") <= least).select(F.col("hash").bitwiseAND(F.lit(RARE - 1)).bitwiseOR(F.lit(RARE)).alias("id"), F.col("hash").alias("hashes"), "n",
                                                    *(F.lit(0).cast("long").alias(c) for c in ("served", "tables")))

    def add(old: list[bytes], rare: DataFrame, more: DataFrame) -> tuple[list[bytes], DataFrame]:
        """Add tables to those of the numbered words, packed, and of the others."""
        more, totals = stored(more, "tables"), [_opened(data, size).copy() for data in old]
        for ids, *columns in _pieces(more.where(F.col("id") < RARE).select("id", "served", "tables")):
            for total, column in zip(totals, columns):
                total[ids] += column
        more = more.where(F.col("id") >= RARE).withColumnsRenamed({"served": "more_served", "tables": "more_tables"})
        both = lambda c: (F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c)
        return [_packed(v) for v in totals], stored(rare.join(more, "id", "left").select("id", "hashes", "n", both("served"), both("tables")), "rare-words")

    first = add([_packed(np.zeros(size, np.int64))] * 2, rare, _served(pairs, None, numbers))
    # the usual estimate from what was seen once and twice
    discount = lambda once, twice: min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5
    seen = lambda k: int((_opened(first[0][0], size) == k * SEATINGS).sum()) + first[1].where(F.col("served") == k * SEATINGS).count()
    discounts = discount(*pairs.agg(F.coalesce(F.sum("once"), F.lit(0)), F.coalesce(F.sum("twice"), F.lit(0))).first()), discount(seen(1), seen(2))

    def state(held: list[bytes], rare: DataFrame) -> State:
        customers = int(_opened(held[0], size).sum()) + (rare.agg(F.sum("served")).first()[0] or 0)
        return State(spark.sparkContext.broadcast([n, *held]), rare, Totals(tokens, n_words, customers / SEATINGS, *discounts))

    before = after = state(*first)
    for _ in range(SWEEPS):
        before, after = after, state(*add(*first, _served(pairs, after, numbers)))
    return pairs, numbers, before, after


def _frequent_pairs(pairs: DataFrame, numbers: Broadcast, before: State, after: State) -> tuple[np.ndarray, np.ndarray]:
    """Keys and scores of pairs that make up more than one in HELD_PAIRS tokens."""
    old, new, last, totals = before.words(numbers), after.words(numbers), before.totals, after.totals

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = held or (old(), new())
            for k in range(batch.num_rows):
                contexts, words, times = _unpacked(batch.slice(k, 1), "contexts", "words", "times")
                top = times > totals.tokens / HELD_PAIRS
                contexts, words, times = contexts[top], words[top], times[top]
                seats = _held_seats(times, contexts, words, held[0], last)
                score = _score(times, seats, held[1].take(contexts), held[1].take(words), totals)
                yield pa.RecordBatch.from_arrays([pa.array(_keys(contexts, words).view(np.int64)), pa.array(score)], names=["key", "score"])

    top = pairs.select("n", "contexts", "words", "times").mapInArrow(run, "key long, score double").toArrow()
    keys = top["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], top["score"].to_numpy()[order]


def _sums(at: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(at, values, n).astype(np.float64)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted keys have those wanted, and whether they have them."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """log10 probabilities of texts under a model of the training texts.

    Tokens are the words between ASCII white space, A-Z in lower case, and one
    end after each text. Words that training doesn't have count as one unknown
    word. Returns a row per document row: doc_id, n_tokens, n_known (tokens
    that training has), train_tokens, base_score (each token by its share in
    training, plus 0.1), score (the model's) and perplexity.

    NULL and empty texts are a single end. Without training texts every token
    is unknown and has probability 1.
    """
    pairs, numbers, before, after = train(training)
    old, new, last, totals = before.words(numbers), after.words(numbers), before.totals, after.totals
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_pairs(pairs, numbers, before, after))
    buckets = 1 + totals.tokens // BUCKET_TOKENS

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score tokens by the frequent pairs, and deal out the others to the buckets that have theirs."""
        hasher, bases = WordHasher(LOWER), None
        for part in _joined_slices(batches):
            bases = _base(new().n, totals) if bases is None else bases
            tokens, row = _tokens(hasher, part.column("text").to_pylist())
            contexts, words = _numbered(tokens, *numbers.value)
            n, rows = part.num_rows, part.column("row").to_numpy()
            held = (contexts < RARE) & (words < RARE)
            keys = _keys(contexts, words)
            at, here = _find(frequent.value[0], keys)
            known = words < RARE
            done = _structs(row=rows, doc_id=part.column("doc_id"), n_tokens=np.bincount(row, minlength=n), n_known=np.bincount(row[known], minlength=n),
                            base_score=_sums(row[known], bases[words[known]], n), score=_sums(row[here], frequent.value[1][at[here]], n))
            rest = _structs(row=rows[row[~held]], context=contexts[~held], word=words[~held])
            left = np.flatnonzero(held & ~here)
            left = left[np.argsort(keys[left])]
            ends = np.searchsorted(_buckets(keys[left], buckets), np.arange(buckets + 1))
            yield pa.RecordBatch.from_pydict(_dealt(ends, contexts=contexts[left], words=words[left], rows=rows[row[left]])
                                             | {"block": pa.array(np.full(buckets, rows[0])), "done": _spread(done, buckets), "rest": _spread(rest, buckets)})

    def answer(pairs: pa.Table, asked: pa.Table) -> pa.Table:
        """Scores of the tokens in one bucket, added up by document, a packed row for each block of documents."""
        contexts, words, times = _unpacked(pairs, "contexts", "words", "times")
        seats, keys = _held_seats(times, contexts, words, old(), last), _keys(contexts, words)
        held, sizes, documents, sums = new(), [], [], []
        own = lambda v, at, here: np.where(here, v[at], 0) if len(v) else np.zeros(len(at))
        for k in range(asked.num_rows):
            contexts, words, rows = _unpacked(asked.slice(k, 1), "contexts", "words", "rows")
            found = _find(keys, _keys(contexts, words))
            rows, row = np.unique(rows, return_inverse=True)
            scores = _score(own(times, *found), own(seats, *found), held.take(contexts), held.take(words), totals)
            sizes.append(len(rows))
            documents.append(_packed(rows))
            sums.append(_packed(_sums(row, scores, len(rows)).view(np.int64)))
        return pa.table({"block": asked["block"], "n": pa.array(sizes, pa.int32()), "rows": pa.array(documents, pa.binary()),
                         "scores": pa.array(sums, pa.binary()), "done": asked["done"], "rest": asked["rest"]})

    def add_up(table: pa.Table) -> pa.Table:
        """A row for each document of a block, with its scores from all buckets."""
        rows, scores = _unpacked(table, "rows", "scores")
        done = pa.Table.from_struct_array(pc.list_flatten(table["done"].combine_chunks())).sort_by("row")
        more = _sums(np.searchsorted(done["row"].to_numpy(), rows), scores.view(np.float64), done.num_rows)
        rest = _spread(pc.list_flatten(table["rest"].combine_chunks()), done.num_rows)
        return done.set_column(done.schema.get_field_index("score"), "score", pa.array(done["score"].to_numpy() + more)).append_column("rest", rest)

    triple = "array<struct<row:long,context:long,word:long>>"
    columns = "row:long,doc_id:long,n_tokens:long,n_known:long,base_score:double,score:double"
    lists = f"done array<struct<{columns}>>, rest {triple}"
    asked = (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
             .mapInArrow(ask, f"bucket int, n int, contexts binary, words binary, rows binary, block long, {lists}"))
    partly = stored(pairs.select("bucket", "n", "contexts", "words", "times").groupBy("bucket").cogroup(asked.groupBy("bucket"))
                    .applyInArrow(answer, f"block long, n int, rows binary, scores binary, {lists}")
                    .groupBy("block").applyInArrow(add_up, f"{columns}, rest {triple}"), "partly-scored")

    def score_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = held or new()
            contexts, words = _side(batch, "context", held), _side(batch, "word", held)
            times, seats = (pc.fill_null(batch.column(c), 0).to_numpy() for c in ("times", "seats"))
            rare = batch.column("word").to_numpy() >= RARE  # the others are in the sums already
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array((rare & (words.n > 0)).astype(np.int64)), pa.array(np.where(rare, _base(words.n, totals), 0.0)),
                                              pa.array(_score(times, seats, contexts, words, totals))], names=["row", "n_known", "base_score", "score"])

    seated = _seat_rare(pairs.select(F.inline("rare")), before, numbers)
    rest = partly.select(F.inline("rest")).join(seated, ["context", "word"], "left")
    rest = _with_rare(rest, after.rare).mapInArrow(score_rare, "row long, n_known long, base_score double, score double")
    return (partly.drop("rest").unionByName(rest, allowMissingColumns=True).groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
            .select("doc_id", "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score")
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))
