"""Grouping misspellings and other variants of words with the common form.

Comparing every word with every other is out of the question, and so is listing
all words one edit away over an alphabet of 90 letters. Letters are therefore
reduced to eight symbols. If two words are one edit apart, their reduced forms
are equal or one edit apart too, and a reduced word has few such neighbours:
all of them are generated and looked up in the reduced vocabulary. What is found
is compared by its real letters.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import small_side, stored

MIN_LENGTH = 6
MIN_COUNT = 5
#: A word is a variant of a near one that is at least so many times as frequent.
TIMES_AS_FREQUENT = 5

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD = "[A-Za-zÀ-ÿ]+"

SYMBOLS = "01234567"
#: Letters by how frequent they are, so that dealing them out gives each symbol an even share.
LETTERS = "etaoinshrdlucmfwypvbgkqjxz" + "".join(map(chr, range(0xC0, 0x100)))


def _reduced(word: Column) -> Column:
    return F.translate(word, LETTERS, (SYMBOLS * len(LETTERS))[: len(LETTERS)])


def _neighbourhood(code: str) -> Column:
    """The reduced word itself and all that differ from it by one symbol deleted, replaced or inserted."""
    symbols = f"array({', '.join(map(repr, SYMBOLS))})"
    edits = f"""flatten(transform(sequence(1, length({code}) + 1), i -> concat(
        array(concat(left({code}, i - 1), substr({code}, i + 1))),
        transform({symbols}, s -> concat(left({code}, i - 1), s, substr({code}, i + 1))),
        transform({symbols}, s -> concat(left({code}, i - 1), s, substr({code}, i))))))"""
    return F.array_distinct(F.expr(edits))


def count_words(docs: DataFrame) -> DataFrame:
    """Runs of Latin letters with A-Z in lower case, and how often each occurs in all texts."""
    spelled = (docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
               .groupBy("word").agg(F.count("*").alias("n")))
    return spelled.groupBy(F.translate("word", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.sum("n").alias("n"))


def _followed(forms: DataFrame, most: int) -> DataFrame:
    """For each word with a form, the last one reached from form to form (word, root).

    Each step leads to a word at least five times as frequent, so the number of
    steps is bounded by the logarithm of the largest count. Steps double in
    length each time.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    steps = max(1, ceil(log(max(most, 2), TIMES_AS_FREQUENT)))
    for _ in range(ceil(log(steps, 2)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("from"), F.col("root").alias("to"))
        roots = stored(roots.join(further, F.col("root") == F.col("from"), "left")
                       .select("word", F.coalesce("to", "root").alias("root")), "variant-roots")
    return roots


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of the texts with the common form that each is a variant of.

    Words are runs of Latin letters of at least ``min_length`` letters that
    occur at least ``min_count`` times in all texts. Two are near if one letter
    inserted, deleted or replaced turns one into the other. A word's form is its
    most frequent near word (ties: the first in code-point order), if that is at
    least five times as frequent; its root is the word reached by following
    forms to the last.

    Returns one row per word: word, form (NULL if it has none), root (the word
    itself if it has no form), n (occurrences), n_near (near words) and form_n
    (occurrences of the form). NULL and empty texts have no words; repeated rows
    count each time; columns other than text are ignored.
    """
    words = stored(count_words(docs).where((F.length("word") >= min_length) & (F.col("n") >= min_count))
                   .withColumn("code", _reduced(F.col("word"))), "variant-words")
    others = small_side(words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("code").alias("other_code")),
                        "variant-index")
    near = (words.select("word", F.explode(_neighbourhood("code")).alias("code"))
            .join(others, F.col("code") == F.col("other_code"))
            .where(F.levenshtein("word", "other", 1) == 1)
            .groupBy("word").agg(F.count("*").alias("n_near"),
                                 F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other"))).alias("best")))
    is_form = -F.col("best.rank") >= TIMES_AS_FREQUENT * F.col("n")
    found = stored(words.drop("code").join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.rank")).alias("form_n")), "variants")
    forms = found.where("form is not null")
    most = forms.agg(F.max("form_n")).first()[0]
    roots = _followed(forms, most or 0)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
