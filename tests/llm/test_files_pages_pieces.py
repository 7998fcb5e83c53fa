"""Token files, page texts and piece ids, on small inputs made up for the tests."""

import math
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from roadpulse.llm.main_text import extract_main_text, main_text
from roadpulse.llm.pieces import Pieces, decode_texts, encode_texts
from roadpulse.llm.token_files import count_document_tokens, read_token_files

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_token_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("roadpulse.llm.token_files.BLOCK_TOKENS", 16)
    rng, expected = np.random.default_rng(1), {}
    for name, n, tail in (("a", 40, 0), ("b", 1, 0), ("c", 25, 5), ("d", 0, 70), ("e", 0, 0)):
        lengths = rng.choice([0, 1, 3, 15, 16, 17, 60], n).tolist()
        tokens = [t for k in lengths for t in [*rng.integers(0, 900, k), 999]] + [1] * tail
        np.array(tokens, "<u2").tofile(tmp_path / f"{name}.bin")
        for i, k in enumerate(lengths + [tail] * (tail > 0)):
            expected[name, i] = (sum(lengths[:i]) + i, k)
    found = count_document_tokens(read_token_files(spark, str(tmp_path)), 999).collect()
    assert {(r.file[-5], r.document): (r.start, r.n_tokens) for r in found} == expected and len(found) == len(expected)


def test_token_pieces_in_any_order(spark):
    tokens = np.array([5, 9, 9, 1, 2, 3, 4, 9, 7], "<u4")
    pieces = [("x", at, bytearray(tokens[at : at + 2].tobytes()), "clash") for at in range(0, 9, 2)] * 2 + [("x", 50, None, ""), ("y", 0, bytearray(), "")]
    random.Random(2).shuffle(pieces)
    found = count_document_tokens(spark.createDataFrame(pieces, "file string, start long, tokens binary, ends string"), 9, 4)
    assert sorted((r.document, r.start, r.n_tokens) for r in found.collect()) == [(0, 0, 1), (1, 2, 0), (2, 3, 4), (3, 8, 1)]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="home"><header><h2>Site name, all about everything.</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies, and long sentences to tell you so. Please accept them all, right now.</div>
<div id=content><h1>A &amp; B</h1><p><b>First <i>words</i>, and\n more&nbsp;of them &lt;here&gt;.<br><p>Second paragraph, which goes on for a while, as they do.
<!-- <p>no</p> --><ul><li>Point one<li>Point two</ul><p>Be.</p><form><p>Your name, please, and your address.</p><input></form></div>
<aside><p>Other stories, which are long as well, and have commas, too.</p></aside>
<section class="comments"><p>I disagree with this article, all of it, and strongly so.</p></section><footer>&copy; us, 2026.</footer></body></html>"""


def test_main_text(spark):
    expected = "A & B\n\nFirst words, and more of them <here>.\n\nSecond paragraph, which goes on for a while, as they do.\n\nPoint one\n\nPoint two\n\nBe."
    assert main_text(PAGE) == expected
    pages = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>"), (5, "u", "just text, no tags"), (None, "u", "<a href='x>y'>z"), (1, "u", PAGE)]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert [r.text for r in found] == [expected, "", "", "", "just text, no tags", "", expected]
    assert [r.n_chars for r in found] == [len(r.text) for r in found]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


ARTICLE = ["A heading", "First paragraph, which is long enough, and has some commas, as prose does.", "A short one.", "A linked paragraph of it",
           "Second long paragraph, after the short one, with more to say, and more commas."]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}</p><p><a href=x>{}</a></p><p>{}</p>".format(*ARTICLE)


@pytest.mark.parametrize("name", ["content has-sidebar", "site no-sidebar", "comment-open", "search-result", "sidebar", "content ad", "related", "k1"])
@pytest.mark.parametrize("around", ["div", "section", "form"])
def test_no_class_name_drops_an_article(name, around):
    page = f"""<body><nav><a href=/>Home</a></nav><{around} class="{name}">{ARTICLE_HTML}</{around}><div class="ad">Buy it, now.</div><footer>Us.</footer></body>"""
    assert main_text(page).split("\n\n") == ARTICLE


def test_main_text_without_telling_names():
    menu = "".join(f"<li><a href=/{i}>Topic {i}</a>" for i in range(9))
    page = f"""<div class=a><ul>{menu}</ul></div><div class=b>Buy our things.</div><div class=c>{ARTICLE_HTML}</div><div class=d>All rights reserved.</div>"""
    assert main_text(page).split("\n\n") == ARTICLE
    assert main_text(page.replace("First paragraph,", 'First paragraph,<span class="ad">Buy, buy!</span>')).split("\n\n") == ARTICLE


def test_comments_longer_than_the_article():
    comments = "".join(f"<div class='comment'><p>Comment {i}, which goes on, and on, and on, for longer than all of the article does.</p></div>" for i in range(40))
    assert main_text(f"<div class=x>{ARTICLE_HTML}</div><div id=comments>{comments}</div>").split("\n\n") == ARTICLE


def test_many_tag_paths():
    """Pages of many paths are read like others."""
    extra = "".join(f"<div class={chr(97 + i % 26) * (1 + i // 26)}><i>x</i></div>" for i in range(80))
    assert main_text(f"<body>{extra}<div id=c>{ARTICLE_HTML}</div></body>").split("\n\n") == ARTICLE


TEXTS = [None, "", " ", "Hello world", "  two  spaces \n\n and\ttabs ", "▁ own ▁▁ marks▁", "naïve 漢字 🙂 ￿", "\0", "x" * 300, "the cat sat on the mat " * 40, " " * 100 + "end", "a\nb" * 50]


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    """A unigram model of the same pieces, with scores made up by Zipf's law."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(MODEL, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    for i, piece in enumerate(model.pieces):
        piece.score = -math.log(i + 1) if piece.type == 1 else 0
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def encode_all(spark, model, *chunk):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    encoded = encode_texts(docs, model, *chunk)
    decoded = decode_texts(encoded, model).collect()
    assert all(r.text == (TEXTS[r.doc_id] or "") and r.n_tokens == len(r.ids) for r in decoded)
    return {r.doc_id: r.ids for r in decoded}


def test_ids_of_merged_pairs_are_the_models_own(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    expected = {i: library.encode(t) if t else [] for i, t in enumerate(TEXTS) if "▁" not in (t or "")}
    for chunk in ((), (20,), (64,)):
        found = encode_all(spark, MODEL, *chunk)
        assert len(found) == len(TEXTS) and {i: found[i] for i in expected} == expected
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), MODEL).collect() == []


def test_ids_of_documents_are_the_models_own(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    for r in encode_texts(docs, MODEL, 5_000).collect():
        assert "▁" in texts[r.doc_id] or r.ids == (library.encode(texts[r.doc_id]) if texts[r.doc_id] else [])


def test_chunks_of_unigram_texts_agree(spark, unigram):
    pieces, whole = Pieces(unigram), encode_all(spark, unigram)
    score = lambda ids: sum(pieces.scores[pieces.bytes[i].decode().replace(" ", "▁")][0] for i in ids if i not in pieces.byte.values())
    for chunk in (20, 64):
        for i, ids in encode_all(spark, unigram, chunk).items():
            assert score(ids) == pytest.approx(score(whole[i]))


def test_unigram_pieces_have_the_best_score(unigram):
    pieces, library = Pieces(unigram), SentencePieceProcessor(model_file=unigram)
    total = lambda ids: sum(library.get_score(i) for i in ids)
    for text in ("Hello world", "the cat sat on the mat", "internationalisation of thththton ereand", "x" * 50):
        mine = pieces.encode(["▁" + text.replace(" ", "▁")])[0]
        assert total(mine) == pytest.approx(total(library.encode(text)), rel=1e-5)
