"""SentencePiece encoding, also of texts too long for one task.

Unigram models give pieces log probabilities, and the best segmentation is a
chain of max-plus steps. A long text is cut into chunks of equal length; each
yields a matrix of best scores from any state at its start to any state at its
end, where the state is how far a piece reaches across the cut. The matrices
are combined in order, which fixes the state at every cut, and then each chunk
finds its own pieces.

Models of merged pairs have an order of merges instead of scores, so no sum of
scores finds their pieces. Merges never cross the start of a word: such texts
are encoded word by word, and long ones are cut between words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import ROWS_AT_ONCE, map_rows, powers, stored

#: Characters of one chunk.
CHUNK = 50_000
#: Words whose pieces a worker remembers, and words it segments at once.
REMEMBERED, WORDS_AT_ONCE = 200_000, 4_000

SPACE = "▁"
#: Stands for a U+2581 of the text itself, which is spelled in bytes; no valid text has a lone surrogate.
OWN_MARK = "\ud800"
NEVER = -math.inf


#: Words up to this length are segmented together.
SHORT = 32
SLOTS = 1 << 20

_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_POWERS = powers(_FACTOR, 256)


def _rolling(codes: np.ndarray) -> np.ndarray:
    """Hashes of the first characters of each row, for every count from one."""
    out = codes + np.uint64(1)
    for at in range(1, codes.shape[1]):
        out[:, at] += out[:, at - 1] * _FACTOR
    return out


class Pieces:
    """The vocabulary of a SentencePiece model and its segmentation of words."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        proto = ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        proto.normalizer_spec.add_dummy_prefix = False  # texts come marked
        model = SentencePieceProcessor(model_proto=proto.SerializeToString())
        if proto.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError(f"{path} is neither a unigram model nor one of merged pairs")
        self.merges = model if proto.trainer_spec.model_type == TrainerSpec.BPE else None
        size = model.vocab_size()
        normal = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.scores = {model.id_to_piece(i): (model.get_score(i), i) for i in normal}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError(f"{path} has pieces that reach into the next word")
        self.byte = {int(model.id_to_piece(i)[3:-1], 16): i for i in range(size) if model.is_byte(i)}
        self.spelled = min(s for s, _ in self.scores.values()) - 10
        self.longest = max(map(len, self.scores))
        self.bytes = [b""] * size
        for piece, (_, i) in self.scores.items():
            self.bytes[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.byte.items():
            self.bytes[i] = bytes([value])
        # no piece crosses the start of a word, nor a line break unless pieces have some
        inner = "" if any("\n" in p for p in self.scores) else "\n"
        self.words = re.compile(f"{SPACE}*[^{SPACE}{inner}]+|{SPACE}+|\n")
        self.known: dict[str, tuple[int, ...]] = {}
        if not self.merges:
            self._index()

    def _index(self) -> None:
        """Tables that find pieces by the hash of their characters."""
        pieces = list(self.scores)
        self.hashes = np.array([_rolling(np.array([[ord(c) for c in p]], np.uint64))[0, -1] for p in pieces])
        self.gains = np.array([self.scores[p][0] for p in pieces] + [NEVER])
        self.numbers = np.array([self.scores[p][1] for p in pieces] + [-1], np.int32)
        self.slots = np.full((2, SLOTS), len(pieces), np.int32)
        first = self._slot(self.hashes, 0)
        self.slots[0, first] = np.arange(len(pieces))
        left = np.flatnonzero(self.slots[0, first] != np.arange(len(pieces)))
        second = self._slot(self.hashes[left], 1)
        self.slots[1, second] = left
        if (self.slots[1, second] != left).any():
            raise ValueError("two pieces share both of their slots")

    @staticmethod
    def _slot(hashes: np.ndarray, table: int) -> np.ndarray:
        return ((hashes * np.uint64((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)[table])) >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each piece, or the number of pieces where there is none."""
        known = np.append(self.hashes, np.uint64(0))
        first = self.slots[0, self._slot(hashes, 0)]
        second = self.slots[1, self._slot(hashes, 1)]
        return np.where(known[first] == hashes, first, np.where(known[second] == hashes, second, len(self.hashes)))

    def merge(self, words: list[str]) -> None:
        """Find the pieces of words by the model's merges. Marks of the text itself are spelled in bytes."""
        mark = [self.byte[b] for b in SPACE.encode()]
        parts = [word.split(OWN_MARK) for word in words]
        found = iter(self.merges.encode(list(chain.from_iterable(parts)), num_threads=1))
        for word, of_word in zip(words, parts):
            ids = next(found)
            for _ in of_word[1:]:
                ids = ids + mark + next(found)
            self.known[word] = tuple(ids)

    def learn(self, words: list[str]) -> None:
        """Find the pieces of many short words at once, one place of all words after the other."""
        words = sorted(words, key=len, reverse=True)
        sizes = np.array([len(w) for w in words])
        longest = int(sizes[0])
        codes = np.zeros((len(words), longest), np.uint64)
        codes[np.arange(longest) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        sums = np.concatenate((np.zeros((len(words), 1), np.uint64), _rolling(codes)), axis=1).T.copy()
        score = np.full((longest + 1, len(words)), NEVER)
        score[0] = 0.0
        taken, piece = np.zeros((longest + 1, len(words)), np.int8), np.zeros((longest + 1, len(words)), np.int32)
        for at in range(longest):
            for length in range(1, min(self.longest, longest - at) + 1):
                n = np.searchsorted(-sizes, -(at + length), side="right")  # words that reach so far
                found = self._find(sums[at + length, :n] - sums[at, :n] * _POWERS[length])
                gain = self.gains[found]
                if length == 1:
                    gain[gain == NEVER] = self.spelled
                total = score[at, :n] + gain
                better = total > score[at + length, :n]
                score[at + length, :n][better] = total[better]
                taken[at + length, :n][better] = length
                piece[at + length, :n][better] = self.numbers[found[better]]
        for word, end, steps, ids in zip(words, sizes.tolist(), taken.T.tolist(), piece.T.tolist()):
            out = []
            while end:
                if ids[end] >= 0:
                    out.append(ids[end])
                else:
                    out += self.ids(word, [end - 1, end])[::-1]
                end -= steps[end]
            self.known[word] = tuple(out[::-1])

    def steps(self, text: str, at: int):
        """Pieces that start at a place: (length, score). A character without a piece is spelled in bytes."""
        scores, single = self.scores, False
        for length in range(1, min(self.longest, len(text) - at) + 1):
            found = scores.get(text[at : at + length])
            if found:
                single |= length == 1
                yield length, found[0]
        if not single:
            yield 1, self.spelled

    def best(self, text: str, start: int = 0, end: int | None = None) -> tuple[float, list[int]]:
        """The score and the cuts of the best segmentation between two places."""
        end = len(text) if end is None else end
        score, back = [NEVER] * (end + 1), [0] * (end + 1)
        score[start] = 0.0
        for at in range(start, end):
            so_far = score[at]
            for length, gain in self.steps(text, at):
                if at + length <= end and so_far + gain > score[at + length]:
                    score[at + length], back[at + length] = so_far + gain, at
        cuts = [end]
        while cuts[-1] > start:
            cuts.append(back[cuts[-1]])
        return score[end], cuts[::-1]

    def ids(self, text: str, cuts: list[int]) -> list[int]:
        out: list[int] = []
        for at, end in zip(cuts, cuts[1:]):
            found = self.scores.get(piece := text[at:end])
            out += [found[1]] if found else [self.byte[b] for b in piece.replace(OWN_MARK, SPACE).encode()]
        return out

    def encode(self, marked: list[str]) -> list[list[int]]:
        """Ids of marked texts, word by word."""
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        split = [self.words.findall(text) for text in marked]
        new = list(set(chain.from_iterable(split)).difference(known))
        short = [] if self.merges else [w for w in new if len(w) <= SHORT]
        for at in range(0, len(new) if self.merges else 0, WORDS_AT_ONCE):
            self.merge(new[at : at + WORDS_AT_ONCE])
        for at in range(0, len(short), WORDS_AT_ONCE):
            self.learn(short[at : at + WORDS_AT_ONCE])
        for word in new:
            if word not in known:
                known[word] = tuple(self.ids(word, self.best(word)[1]))
        return [list(chain.from_iterable(map(known.__getitem__, words))) for words in split]

    def decode(self, ids: list[int]) -> str:
        table = self.bytes
        return b"".join([table[i] for i in ids]).decode("utf-8", "replace")[1:]

    def transfer(self, text: str, length: int) -> np.ndarray:
        """Best scores from each start to each end of a chunk, but for a constant: rows are characters taken before it, columns characters taken beyond it.

        ``text`` is the chunk of ``length`` characters and what a last piece may need of the next.
        """
        states = self.longest
        if meeting := self.word_bounds(text, length):  # what lies between adds the same to all paths
            first, last = meeting
            return self._paths(text[:first], first)[:, :1] + self._paths(text[last:], length - last)[:1]
        return self._paths(text, length)[:states]

    def word_bounds(self, text: str, length: int) -> tuple[int, int] | None:
        """The first and last place in a chunk where a word starts, and so all paths meet."""
        bounds = [m.start() for m in self.words.finditer(text, 0, length) if m.start() >= self.longest and text[m.start() - 1] != SPACE]
        return (bounds[0], bounds[-1]) if bounds else None

    def between(self, text: str, start: int, end: int, length: int) -> list[int]:
        """Ids of a chunk between two places, each part as ``transfer`` saw it."""
        if meeting := self.word_bounds(text, length):
            first, last = meeting
            tail = text[last:]
            return (self.ids(text, self.best(text, start, first)[1]) + self.encode([text[first:last]])[0]
                    + self.ids(tail, self.best(tail, 0, end - last)[1]))
        return self.ids(text, self.best(text, start, end)[1])

    def _paths(self, text: str, length: int) -> np.ndarray:
        states = self.longest
        score = np.full((length + states, states), NEVER)
        for state in range(states):
            score[state, state] = 0.0
        for at in range(length):
            for step, gain in self.steps(text, at):
                np.maximum(score[at + step], score[at] + gain, out=score[at + step])
        beyond = score[length : length + states].copy()
        for state in range(length, states):  # a piece that covers the whole chunk
            beyond[state - length, state] = max(beyond[state - length, state], 0.0)
        return beyond.T


@lru_cache(maxsize=1)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def _marked(text: str | None) -> str:
    """The text as pieces spell it: a mark before it and for each space."""
    return SPACE + text.replace(SPACE, OWN_MARK).replace(" ", SPACE) if text else ""


def cut_states(matrices: list[np.ndarray]) -> list[int]:
    """The best state at each cut, from the first start to the last end."""
    score, back = np.full(len(matrices[0]), NEVER), []
    score[0] = 0.0
    for matrix in matrices:
        paths = score[:, None] + matrix
        back.append(paths.argmax(axis=0))
        score = paths.max(axis=0)
    states = [0]
    for before in reversed(back):
        states.append(int(before[states[-1]]))
    return states[::-1]


def _joined(parts: DataFrame) -> DataFrame:
    """Put the ids of a text's chunks together."""
    return parts.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("parts")).select(
        "doc_id", F.flatten("parts.ids").alias("ids"))


def _cut_between_words(docs: DataFrame, model: str, chunk: int) -> DataFrame:
    """Encode texts of more than one chunk with a model of merged pairs: doc_id and ids."""
    def cut():
        word = re.compile(f"(?<=[^{SPACE}]){SPACE}")

        def chunks(rows: dict) -> dict:
            out = {c: [] for c in ("row", "doc_id", "chunk", "text")}
            for row, doc, text in zip(rows["row"], rows["doc_id"], map(_marked, rows["text"])):
                at = k = 0
                while at < len(text):
                    found = word.search(text, at + chunk)
                    end = found.start() if found else len(text)
                    for name, value in zip(out, (row, doc, k, text[at:end].encode("utf-8", "surrogatepass"))):
                        out[name].append(value)
                    at, k = end, k + 1
            return out

        return chunks

    def find():
        pieces = load_pieces(model)
        return lambda rows: {**rows, "ids": pieces.encode([t.decode("utf-8", "surrogatepass") for t in rows["text"]])}

    parts = map_rows(docs, cut, "row long, doc_id long, chunk int, text binary").repartition("row", "chunk")
    return _joined(map_rows(parts, find, "row long, doc_id long, chunk int, ids array<int>"))


def _cut_anywhere(docs: DataFrame, model: str, chunk: int) -> DataFrame:
    """Encode texts of more than one chunk with a unigram model: doc_id and ids."""
    def cut():
        pieces = load_pieces(model)

        def chunks(rows: dict) -> dict:
            out = {c: [] for c in ("row", "doc_id", "chunk", "length", "text", "matrix")}
            for row, doc, text in zip(rows["row"], rows["doc_id"], map(_marked, rows["text"])):
                for k, at in enumerate(range(0, len(text), chunk)):
                    part, length = text[at : at + chunk + pieces.longest], min(chunk, len(text) - at)
                    for name, value in zip(out, (row, doc, k, length, part.encode("utf-8", "surrogatepass"), pieces.transfer(part, length).tobytes())):
                        out[name].append(value)
            return out

        return chunks

    def trace(part):
        part = part.sort_by("chunk")
        matrices = [np.frombuffer(m) for m in part["matrix"].to_pylist()]
        side = math.isqrt(len(matrices[0]))
        states = cut_states([m.reshape(side, side) for m in matrices])
        return pa.table({"row": part["row"], "chunk": part["chunk"], "enter": pa.array(states[:-1], pa.int32()), "leave": pa.array(states[1:], pa.int32())})

    def find():
        pieces = load_pieces(model)

        def encode(rows: dict) -> dict:
            ids = []
            for text, length, enter, leave in zip(rows["text"], rows["length"], rows["enter"], rows["leave"]):
                text = text.decode("utf-8", "surrogatepass")
                ids.append(pieces.between(text, enter, length + leave, length) if enter < length + leave else [])
            return {"row": rows["row"], "doc_id": rows["doc_id"], "chunk": rows["chunk"], "ids": ids}

        return encode

    parts = stored(map_rows(docs, cut, "row long, doc_id long, chunk int, length int, text binary, matrix binary"), "chunks")
    states = parts.select("row", "chunk", "matrix").groupBy("row").applyInArrow(trace, "row long, chunk int, enter int, leave int")
    found = map_rows(parts.drop("matrix").join(states, ["row", "chunk"]), find, "row long, doc_id long, chunk int, ids array<int>")
    return _joined(found)


def encode_texts(docs: DataFrame, model: str, chunk: int = CHUNK) -> DataFrame:
    """Encode texts with a SentencePiece model: doc_id, n_tokens and ids.

    ``model`` is the path of the model file on every machine. The ids are those
    the model was made for, so a language model trained with it can read them,
    but texts are never normalised: characters without a piece, and a U+2581 of
    the text itself, are spelled in bytes, and decoding gives the text back
    exactly. NULL and empty texts have no tokens. Each document row gives one row.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def start():
        pieces = load_pieces(model)

        def encode(part: dict) -> dict:
            ids = [np.array(i, np.int32) for i in pieces.encode([_marked(t) for t in part["text"]])]
            ends = np.concatenate(([0], np.cumsum([len(i) for i in ids])))
            flat = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32))
            return {"doc_id": part["doc_id"], "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)}

        return encode

    long = F.coalesce(F.length("text"), F.lit(0)) >= chunk
    short = map_rows(rows.where(~long), start, "doc_id long, ids array<int>")
    numbered = rows.where(long).withColumn("row", F.monotonically_increasing_id())
    long_texts = _cut_between_words if load_pieces(model).merges else _cut_anywhere
    return short.unionByName(long_texts(numbered, model, chunk)).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


def decode_texts(encoded: DataFrame, model: str) -> DataFrame:
    """Turn the ids of ``encode_texts`` back into texts: adds the column text; no ids give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                # all ids at once: Arrow turns lists of lists into Python objects one number at a time
                flat = part["ids"].flatten().to_numpy(zero_copy_only=False).tolist()
                ends = np.cumsum(part["ids"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
                texts = [pieces.decode(flat[start:end]) for start, end in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "text"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(decode, "doc_id long, n_tokens long, ids array<int>, text string")
