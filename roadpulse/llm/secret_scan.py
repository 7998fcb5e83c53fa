"""Finding secrets in texts: keys of known shape, and passwords that are hard to guess.

Keys of known shape are found by patterns. Beside them, whatever stands where a
credential is given (after ``password:``, in a URL before the host) is judged by
how many guesses it takes. The value is cut into words, dates, repeats, keyboard
walks and spans that must be tried by brute force, so that the total cost is
least. ``password: changeme`` is cheap to guess and stays out of the result.

How common words are is counted over all texts, credentials left out. A word
that makes up one in n words is found within n guesses, because no more than n
words can be as frequent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import batched
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import map_rows, small_side, stored

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_NUMBER = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED = 12

#: Kinds of secrets, in the order of those that start at the same place.
KINDS = ("assign", "access", "hex", "value")

#: Where an assignment may start. It is looked for in lower case, which is many times as fast.
ASSIGNED_NAMES = re.compile("password|passwd|secret|token|api_?key")
IN_LOWER_CASE = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}

#: What stands before the separator of a credential, and the credential after it.
CREDENTIAL_NAME = re.compile(r"""(?:(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|api[ _-]?key|access[ _-]?key|private[ _-]?key|auth|authorization)["'`]?[ \t]*|://[^\s/:@]{1,40})\Z""", re.I | re.A)
CREDENTIAL = re.compile(r""">?[ \t]*["'`]?(?:(?:bearer|basic) )?([^\s"'`,;<>@]{8,})""", re.I | re.A)
NAME_LETTERS = 48

#: Decimal logarithm of the guesses from which a value counts as a secret.
LEAST_GUESSES = 10.0

WORD_LETTERS = (3, 24)
#: Words seen less often are not in a guesser's dictionary.
MIN_WORD_COUNT = 5

KINDS_OF_SPAN = log10(5)
DATE = re.compile(r"(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d|(?:19|20)\d\d")
DAYS, YEARS = log10(200 * 365), log10(200)
ROWS_OF_KEYS = ("`1234567890-=", "\tqwertyuiop[]\\", "\tasdfghjkl;'", "\tzxcvbnm,./")
SHIFTED = str.maketrans('~!@#$%^&*()_+{}|:"<>?', "`1234567890-=[]\\;',./")
KEYS = {key: (x, y) for y, keys in enumerate(ROWS_OF_KEYS) for x, key in enumerate(keys) if key != "\t"}


def _brute_force(letter: str) -> float:
    return log10(10 if letter.isdigit() else 26 if letter.isalpha() else 33)


def _step(a: str, b: str) -> tuple[int, int] | None:
    """The way from one key to a neighbouring one."""
    if a in KEYS and b in KEYS:
        (x, y), (to_x, to_y) = KEYS[a], KEYS[b]
        if (x, y) != (to_x, to_y) and abs(to_x - x) <= 1 and abs(to_y - y) <= 1:
            return to_x - x, to_y - y
    return None


def _stretches(text: str, lowered: str) -> Iterator[tuple[int, int, float]]:
    """Longest repeats of one letter and walks over neighbouring keys: start, end and cost."""
    keys = lowered.translate(SHIFTED)
    start = 0
    for at in range(1, len(text) + 1):
        if at == len(text) or text[at] != text[start]:
            if at - start >= 3:
                yield start, at, _brute_force(text[start]) + log10(at - start)
            start = at
    start, turns, last = 0, 0, None
    for at in range(1, len(text) + 1):
        step = _step(keys[at - 1], keys[at]) if at < len(text) else None
        if step is None:
            if at - start >= 4:
                yield start, at, log10(len(KEYS) * (at - start)) + turns * log10(8)
            start, turns, last = at, 0, None
        else:
            turns, last = turns + (step != last), step


def guess_cost(value: str, words: dict[str, float]) -> float:
    """Decimal logarithm of the guesses that the cheapest way to cut a value into spans takes.

    ``words`` holds that cost for each known word in lower case.
    """
    lowered = value.lower() if len(value.lower()) == len(value) else value
    spans: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in _stretches(value, lowered):
        spans.setdefault(start, []).append((end, cost))
    least, most = WORD_LETTERS
    best = [0.0] + [float("inf")] * len(value)
    tried = float("inf")  # the best cost of what ends here with a span of brute force
    for at, letter in enumerate(value):
        here = best[at]
        for end, cost in spans.get(at, ()):
            best[end] = min(best[end], here + cost + KINDS_OF_SPAN)
        if letter.isdigit() and (date := DATE.match(value, at)):
            best[date.end()] = min(best[date.end()], here + (DAYS if date.end() - at > 4 else YEARS) + KINDS_OF_SPAN)
        if words and letter.isalpha():
            for end in range(at + least, min(at + most, len(value)) + 1):
                cost = words.get(lowered[at:end])
                if cost is not None:
                    capitals = value[at:end] != lowered[at:end]
                    best[end] = min(best[end], here + cost + capitals * log10(2) + KINDS_OF_SPAN)
        tried = min(tried, here + KINDS_OF_SPAN) + _brute_force(letter)
        best[at + 1] = min(best[at + 1], tried)
    return best[-1]


def known_secrets(text: str) -> list[dict]:
    """Keys of known shape in a text, by start, then by kind."""
    found = [(m.start(), kind, m.end()) for kind, pattern in ((1, ACCESS_KEY), (2, HEX_NUMBER)) for m in pattern.finditer(text)]
    lowered = text.lower()
    if len(lowered) != len(text):  # some capitals become two characters
        lowered = text.translate(IN_LOWER_CASE)
    end = 0
    for name in ASSIGNED_NAMES.finditer(lowered):
        if name.start() >= end and (m := ASSIGNED.match(text, name.start())):
            end = m.end()
            if end - m.start(2) >= LEAST_ASSIGNED:
                found.append((m.start(), 0, end))
    return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(found)]


def credentials(text: str) -> list[tuple[int, int]]:
    """Start and end of what is given as a password, key or token, long enough to be one."""
    found, end = [], 0
    for separator in re.finditer("[:=]", text):
        at = separator.start()
        if at >= end and CREDENTIAL_NAME.search(text, max(0, at - NAME_LETTERS), at) and (m := CREDENTIAL.match(text, at + 1)):
            found.append(m.span(1))
            end = m.end()
    return found


def _scan(docs: DataFrame) -> DataFrame:
    """Known secrets of each document row, and the other values that stand where credentials do."""
    def start():
        def scan(rows: dict) -> dict:
            out = {"doc_id": rows["doc_id"], "known": [], "given": []}
            for text in rows["text"]:
                text = text or ""
                known = known_secrets(text)
                out["known"].append(known)
                out["given"].append([{"start": start, "end": end, "value": text[start:end]} for start, end in credentials(text)
                                     if not any(k["start"] < end and start < k["end"] for k in known)])
            return out

        return scan

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), start,
                    "doc_id long, known array<struct<kind:string,start:int,end:int>>, given array<struct<start:int,end:int,value:string>>")


def _count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts, credentials left out (word, n)."""
    def start():
        word = re.compile(r"[^\W\d_]{%d,}" % WORD_LETTERS[0])

        def count(rows: dict) -> dict:
            counts = Counter()
            for text in rows["text"]:
                text, at = text or "", 0
                for start, end in credentials(text):
                    counts.update(word.findall(text[at:start]))
                    at = end
                counts.update(word.findall(text[at:]))
            return {"word": list(counts), "n": list(counts.values())}

        return count

    return (map_rows(docs.select("text"), start, "word string, n long").where(F.length("word") <= WORD_LETTERS[1])
            .groupBy(F.lower("word").alias("word")).agg(F.sum("n").alias("n")))


def _pieces(values: DataFrame) -> DataFrame:
    """All parts of the values that could be words, as (id, word)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, most = WORD_LETTERS
        for batch in batches:
            pieces = ((number, run[at : at + n]) for number, value in zip(batch["id"].to_pylist(), batch["value"].to_pylist())
                      for run in re.findall(r"[^\W\d_]+", value.lower())
                      for at in range(len(run)) for n in range(least, min(most, len(run) - at) + 1))
            for some in batched(pieces, 50_000):
                numbers, words = zip(*some)
                yield pa.record_batch({"id": pa.array(numbers, pa.int64()), "word": pa.array(words, pa.string())})

    return values.mapInArrow(cut, "id long, word string").distinct()


def _costs(docs: DataFrame, values: DataFrame) -> DataFrame:
    """The guess cost of each value (id, value), with word frequencies from all documents."""
    counts = stored(_count_words(docs).where(F.col("n") >= MIN_WORD_COUNT), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 1
    words = (_pieces(values).join(counts, "word").groupBy("id")
             .agg(F.collect_list(F.struct("word", F.log10(F.lit(float(total)) / F.col("n")).alias("cost"))).alias("words")))

    def start():
        def judge(rows: dict) -> dict:
            known = ({w["word"]: w["cost"] for w in words or ()} for words in rows["words"])
            return {"value": rows["value"], "guesses": [guess_cost(v, words) for v, words in zip(rows["value"], known)]}

        return judge

    return map_rows(values.join(words, "id", "left").select("value", "words"), start, "value string, guesses double")


def find_secrets(docs: DataFrame, least_guesses: float = LEAST_GUESSES) -> DataFrame:
    """Where each document has secrets.

    Returns one row per document row: doc_id and secrets, an array of kind,
    start, end (code points, end exclusive) and guesses, by start, then kind.
    Kinds are ``assign`` (a long value given to a password, token or key),
    ``access`` (a cloud access key), ``hex`` (a long hexadecimal number) and
    ``value`` (another value where a credential stands that takes
    10 ** ``least_guesses`` guesses or more; guesses is that logarithm, NULL for
    the other kinds).

    NULL and empty texts have no secrets. Rows are judged apart, whether or not
    they share a doc_id; columns other than doc_id and text are ignored.
    """
    scanned = stored(_scan(docs).withColumn("row", F.monotonically_increasing_id()), "secret-scan")
    given = scanned.select("row", F.inline("given"))
    values = stored(given.select("value").distinct().withColumn("id", F.monotonically_increasing_id()), "credential-values")
    secret = small_side(_costs(docs, values).where(F.col("guesses") >= least_guesses).withColumnRenamed("value", "secret"), "hard-to-guess")
    found = (given.join(secret, F.col("value") == F.col("secret"))
             .groupBy(F.col("row").alias("of"))
             .agg(F.collect_list(F.struct(F.lit(KINDS[3]).alias("kind"), "start", "end", "guesses")).alias("hard")))
    known = F.transform("known", lambda k: F.struct(k["kind"].alias("kind"), k["start"].alias("start"), k["end"].alias("end"),
                                                    F.lit(None).cast("double").alias("guesses")))
    every = F.concat(known, F.coalesce("hard", F.expr("cast(array() as array<struct<kind:string,start:int,end:int,guesses:double>>)")))
    place = lambda s: s["start"].cast("long") * 4 + F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]) - 1
    ordered = F.array_sort(every, lambda a, b: F.signum(place(a) - place(b)).cast("int"))
    return scanned.join(found, F.col("row") == F.col("of"), "left").select("doc_id", ordered.alias("secrets"))


def describe_secrets(docs: DataFrame) -> DataFrame:
    """How many secrets of each kind a document has, a digest of those of known shape, and all places."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != KINDS[3])), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
