"""Corpus operators against brute-force versions, on small documents made up for the tests."""

import random
import re
import tracemalloc
from math import isclose, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm.components import connected_components
from roadpulse.llm.decontamination import drop_contaminated, find_benchmark_passages
from roadpulse.llm.hilbert_shards import hilbert_index, shard_by_rows
from roadpulse.llm.jaccard_join import SizeBands, keep_one_of_each_group, segment_keys, similar_documents
from roadpulse.llm.line_dedup import find_repeated_lines, remove_repeated_lines
from roadpulse.llm.pitman_yor import score_texts
from roadpulse.llm.quality_rules import apply_quality_rules, judge_quality
from roadpulse.llm.repeated_passages import _repeated_runs, remove_repeated_passages
from roadpulse.llm.texts import WordHasher, stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, row int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts(seed=7, n=120):
    """Random texts with copies, near copies, shared passages, odd white space, blanks and NULLs."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "and", "Über", "naïve", "1,5", "end."] + ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(60)]
    line = lambda k: rng.choice([" ", "  ", "\t"]).join(rng.choices(vocabulary, k=k))
    passage = line(30)
    texts = [None, "", " \n\t", "one", "two words", "nb\u00a0sp \u2003 wide", "\x1c sep \x85 next"]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.5 or len(texts) < 12:
            texts.append("\n".join(line(rng.randint(1, 40)) for _ in range(rng.randint(1, 6))))
        elif kind < 0.6:
            texts.append(rng.choice(texts))
        elif kind < 0.8:
            words = (rng.choice(texts) or "x").split(" ")
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        else:
            texts.append(line(rng.randint(0, 12)) + " " + passage + "\n" + line(rng.randint(0, 12)))
    rng.shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", f"host{i % 3}", len(t or ""), "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_match_search(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(1000 + i, 1001 + i) for i in range(40)]
    near = {}
    for a, b in edges:
        near.setdefault(a, {a}).add(b)
        near.setdefault(b, {b}).add(a)
    expected = {}
    for node in sorted(near):
        todo = [node]
        while todo:
            if (at := todo.pop()) not in expected:
                expected[at] = node
                todo += near[at]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: c for n, c in expected.items() if len(near[n]) > 1}


def test_benchmark_passages(spark, docs, texts):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    items = [(i, " ".join(words(t)[:25]).upper()) for i, t in enumerate(texts[:20])] + [(3, "two words"), (100, None), (101, "..."), (None, "one"), (7, texts[30])]
    found = {r.doc_id: r for r in find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        mine, hit, ids = words(text), set(), set()
        for item, other in items:
            other = words(other)
            k = min(10, len(other))
            parts = {tuple(other[a : a + k]) for a in range(len(other) - k + 1)} if k else set()
            for at in range(len(mine) - k + 1):
                if tuple(mine[at : at + k]) in parts:
                    hit.update(range(at, at + k))
                    ids |= {str(item)} if item is not None else set()
        assert (found[i].n_words, found[i].n_hit, found[i].item_ids) == (len(mine), len(hit), sorted(ids))
        assert hit == {w for s in found[i].spans for w in range(s.start, s.end)}
    kept = drop_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if not r.n_hit} and kept.columns == docs.columns


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (2, 50)])
def test_similar_documents(docs, texts, size, percent):
    sets = []
    for text in texts:
        words = WORD.findall(lower(text))
        sets.append({tuple(words[a : a + size]) for a in range(max(1, len(words) - size + 1))} if words else set())
    links = {i: {j for j, b in enumerate(sets) if i != j and a and b and 100 * len(a & b) >= percent * len(a | b)} for i, a in enumerate(sets)}
    found = {r.doc_id: r for r in similar_documents(docs, size, percent).collect()}
    for i, shingles in enumerate(sets):
        reached, todo = set(), [i]
        while todo:
            if (at := todo.pop()) not in reached:
                reached.add(at)
                todo += links[at]
        assert (found[i].n_shingles, found[i].component_id, found[i].n_links) == (len(shingles), min(reached), len(links[i])), i
    if percent == 80:
        kept = keep_one_of_each_group(docs)
        assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.component_id == i} and kept.columns == docs.columns


def test_large_groups_are_compared_in_blocks(docs, monkeypatch, texts):
    whole = {r.doc_id: tuple(r) for r in similar_documents(docs, 2, 50).collect()}
    monkeypatch.setattr("roadpulse.llm.jaccard_join.BLOCK_DOCS", 4)
    assert {r.doc_id: tuple(r) for r in similar_documents(docs, 2, 50).collect()} == whole


@pytest.mark.parametrize("percent", [80, 90])
def test_index_misses_no_link_and_is_smaller_than_the_sets(percent):
    rng, bands, entries, shingles = np.random.default_rng(5), SizeBands(percent), 0, 0
    for size in [5, 12, 20, 40, 90, 150, 240, 300, 500, 700, 1000, 1500] * 20:
        whole = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        common = -(-percent * size // 100)
        left = rng.choice(whole, rng.integers(common, size + 1), replace=False)
        more = rng.integers(0, 2**63, 100 * len(left) // percent - size, dtype=np.uint64)
        keys = segment_keys(whole, bands)
        other = np.unique(np.concatenate((left, more)))
        assert np.array_equal(whole, other) or len(np.intersect1d(keys, segment_keys(other, bands)))
        entries, shingles = entries + len(keys), shingles + size
    assert entries < 0.75 * shingles


def test_repeated_passages_come_in_as_many_rows_from_more_parts(docs, monkeypatch):
    found = lambda: sorted(map(tuple, _repeated_runs(docs, 13).collect()))
    whole = found()
    monkeypatch.setattr("roadpulse.llm.repeated_passages.BYTES_PER_PART", 2_000)
    assert found() == whole


def test_repeated_passages(docs, texts):
    words = [WORD.findall(t or "") for t in texts]
    first = {}
    for i, mine in enumerate(words):
        for at in range(len(mine) - 12):
            first.setdefault(tuple(mine[at : at + 13]), i)
    removed = 0
    for r in remove_repeated_passages(docs).collect():
        mine = words[r.doc_id]
        gone = {w for at in range(len(mine) - 12) if first[tuple(mine[at : at + 13])] < r.doc_id for w in range(at, at + 13)}
        assert (r.n_words, r.n_removed, r.text) == (len(mine), len(gone), " ".join(w for k, w in enumerate(mine) if k not in gone))
        removed += len(gone)
    assert removed > 500


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_repeated_lines(spark):
    rng = random.Random(5)
    base = ["".join(rng.choices("abc d", k=rng.randint(25, 45))) for _ in range(15)]
    lines = []
    for _ in range(200):
        line = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            at = rng.randrange(len(line))
            line[at : at + rng.choice([0, 1])] = rng.choice(["", "x", "y"])
        lines.append("".join(line))
    texts = [None, "", "\n \n", "short\nshort\nshirt"] + ["\n".join(lines[i : i + 4]) for i in range(0, 200, 4)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, line string").repartition(4)
    every = [(i, k, line) for i, t in enumerate(texts) for k, line in enumerate((t or "").split("\n")) if line.strip()]
    expected = {(i, k) for n, (i, k, line) in enumerate(every) if any(
        line == other or (min(len(line), len(other)) >= 30 and abs(len(line) - len(other)) <= 2 and edit_distance(line, other) <= 2)
        for _, _, other in every[:n])}
    assert {(r.doc_id, r.number) for r in find_repeated_lines(docs).collect()} == expected
    for r in remove_repeated_lines(docs).collect():
        left = [line for k, line in enumerate((texts[r.doc_id] or "").split("\n")) if (r.doc_id, k) not in expected]
        assert (r.text or "") == "\n".join(left)


def test_quality_measures(docs, texts):
    for r in judge_quality(docs).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        runs = [tuple(words[a : a + 8]) for a in range(len(words) - 7)]
        repeated = {w for a, run in enumerate(runs) if runs.count(run) > 1 for w in range(a, a + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and r.kept == (not r.base_failed)


def test_boilerplate_is_removed(spark):
    rng = random.Random(1)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    own = [text(30) for _ in range(40)]
    rows = [(i, f"{t}\nAll rights reserved {1900 + i}", "a") for i, t in enumerate(own)]
    terms, sign_up = text(12), text(12)
    rows += [(100 + i, f"{text(3)}\n{terms} {10 + i}\n{sign_up}", "a") for i in range(40)]
    rows += [(200 + i, own[0] + "\n" + own[1], "b") for i in range(40)]  # copies don't make their lines boilerplate
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in judge_quality(docs, max_documents=10).collect()}
    assert all(found[i].kept and found[i].boilerplate == [1] for i in range(40))
    assert not any(found[100 + i].kept for i in range(40)) and all(found[200 + i].kept for i in range(40))
    kept = {r.doc_id: r.text for r in apply_quality_rules(docs, max_documents=10).collect()}
    assert kept == {i: t for i, t in enumerate(own)} | {200 + i: f"{own[0]}\n{own[1]}" for i in range(40)}


def test_boilerplate_is_found_whatever_its_hash(spark):
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    for _ in range(4):
        lines = [text(8) for _ in range(12)]  # each is the boilerplate of a host of its own
        rows = [(40 * h + i, f"{text(30)}\n{line}\n{text(30)}", f"host{h}") for h, line in enumerate(lines) for i in range(40)]
        found = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=30).collect()
        assert all(r.boilerplate == [1] for r in found)


def test_shards(docs, texts, no_docs):
    for n in (1, 7, 24, 200):
        rows = shard_by_rows(docs, n).collect()
        assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
        slots = {}
        for r in rows:
            slots.setdefault(r.shard, []).append(r.slot)
            assert r.size == len((texts[r.doc_id] or "").encode()) + 8 and 0 <= r.shard < n
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        counts = [len(slots.get(k, [])) for k in range(n)]
        assert max(counts) - min(counts) <= 1


def test_hilbert_curve_steps_to_neighbours():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    order = np.argsort(index := hilbert_index(cells, 3))
    assert sorted(index) == list(range(512)) and (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_hashing_words_takes_little_memory_for_long_texts():
    texts = [" ".join(f"w{i % 5000}" for i in range(n)) for n in (600_000, 0, 3)] + ["x" * 300_000 + " w1"]
    hasher = WordHasher()
    tracemalloc.start()
    hashes, firsts = hasher(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * sum(map(len, texts))
    assert list(np.diff(firsts)) == [600_000, 0, 3, 2]
    assert (hashes[:5000] == hashes[5000:10_000]).all() and len(np.unique(hashes)) == 5001 and hashes[-1] == hashes[1]


def test_scores_are_probabilities_and_beat_word_shares(spark, docs, texts):
    held = lambda i: i % 4 == 0
    scores = {r.doc_id: r for r in score_texts(docs, docs.where("doc_id % 4 <> 0")).collect()}
    tokens = [WORD.findall(lower(t)) + ["\n"] for t in texts]
    known = {}
    for i, mine in enumerate(tokens):
        for w in mine if not held(i) else []:
            known[w] = known.get(w, 0) + 1
    n, v = sum(known.values()), len(known)
    for i, mine in enumerate(tokens):
        r = scores[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(mine), sum(w in known for w in mine), n)
        assert isclose(r.base_score, sum(log10((known.get(w, 0) + 0.1) / (n + 0.1 * (v + 1))) for w in mine), rel_tol=1e-6, abs_tol=1e-6)
    unseen = [i for i in range(len(texts)) if held(i)]
    assert sum(scores[i].score for i in unseen) > sum(scores[i].base_score for i in unseen)
    # one-word texts of every known word and an unknown one: the first token's probabilities add up to 1
    end = scores[texts.index("")].score
    words = [w for w in known if w != "\n"] + ["neverseen"]
    singles = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    model = score_texts(singles.withColumn("text", F.lit("")).limit(1), docs.where("doc_id % 4 <> 0")).first()
    assert model.score == pytest.approx(end, abs=0.05)


def test_scores_depend_on_the_very_word_before(spark):
    rng = random.Random(12)
    follower = {f"a{i}": f"b{i}" for i in range(300)}  # each first word has one second word
    texts = [" ".join(f"{a} {follower[a]}" for a in rng.choices(list(follower), k=60)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    same = spark.createDataFrame([(0, " ".join(f"a{i} b{i}" for i in range(100)))], "doc_id long, text string")
    # one of 300 first words each time, and then a second word that is all but certain
    assert score_texts(same, docs).first().score > -100 * log10(300) - 50


def test_rare_words_are_scored_by_join(docs, monkeypatch):
    whole = {r.doc_id: r.score for r in score_texts(docs, docs).collect()}
    monkeypatch.setattr("roadpulse.llm.pitman_yor.HELD_WORDS", 10)
    assert {r.doc_id: r.score for r in score_texts(docs, docs).collect()} == pytest.approx(whole, abs=1e-3)


def test_scoring_stores_no_row_per_pair_of_words(spark, monkeypatch):
    rng = random.Random(13)
    docs = spark.createDataFrame([(i, " ".join(f"w{rng.randrange(2000)}" for _ in range(500))) for i in range(100)], "doc_id long, text string")
    rows = []

    def counted(df, name):
        out = stored(df, name)
        rows.append(out.count())
        return out

    monkeypatch.setattr("roadpulse.llm.pitman_yor.stored", counted)
    assert score_texts(docs, docs).count() == 100
    assert max(rows) < 5000  # the texts have some 50,000 different pairs of 2,000 words


def test_empty_tables(spark, no_docs):
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (find_benchmark_passages(no_docs, items), drop_contaminated(no_docs, items), similar_documents(no_docs),
                   keep_one_of_each_group(no_docs), remove_repeated_passages(no_docs), find_repeated_lines(no_docs),
                   remove_repeated_lines(no_docs), judge_quality(no_docs), apply_quality_rules(no_docs), shard_by_rows(no_docs, 24), score_texts(no_docs, no_docs)):
        assert result.collect() == []


def test_rows_without_ids_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(None, text, "en", None, 1, "", 1), (5, text, None, "a", None, "", 1), (5, text, None, "a", None, "", 1), (9, text, "en", "a", 3, "", 1)], SCHEMA)
    items = spark.createDataFrame([(1, text)], "item_id long, text string")
    assert [r.n_hit for r in find_benchmark_passages(docs, items).collect()] == [40] * 4
    assert sorted((r.doc_id or 0, r.component_id) for r in similar_documents(docs).collect()) == [(0, 5), (5, 5), (5, 5), (9, 5)]
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect()) == [(0, 40), (5, 0), (5, 0), (9, 40)]
    assert len(judge_quality(docs).collect()) == 4 and len(shard_by_rows(docs, 3).collect()) == 4 and len(score_texts(docs, docs).collect()) == 4
    assert find_repeated_lines(docs).count() == 3


def test_two_edits_anywhere_are_found(spark):
    rng = random.Random(11)
    lines, changed = [], []
    for n in range(400):
        line = "".join(rng.choices("abcdefgh ñ語", k=rng.randint(32, 90)))
        other = list(line)
        # two replaced, inserted or deleted characters; an inserted one stays with its neighbour
        for at in rng.sample(range(len(line)), 2):
            other[at] = rng.choice(["", "x", "x" + other[at]])
        lines.append(line)
        changed.append("".join(other))
    docs = spark.createDataFrame([(0, "\n".join(lines)), (1, "\n".join(changed))], "doc_id long, text string")
    assert {(r.doc_id, r.number) for r in find_repeated_lines(docs).collect()} == {(1, n) for n in range(400)}
    with pytest.raises(ValueError):
        find_repeated_lines(docs, edits=3)
