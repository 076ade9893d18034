"""Language identification, toxicity, URL terms and tokens, on rows made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import byte_bpe, language_id, toxic_spans, url_filter

WORDS = {"aa": ["kelo", "miru", "tasen", "volka"], "bb": ["zhup", "grond", "wexit", "braqh"]}
RANKS = byte_bpe.read_ranks(byte_bpe.default_rank_file())
VOCABULARY = byte_bpe.Vocabulary(RANKS)
REFERENCE = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=VOCABULARY.ids, special_tokens={})


def _texts(count, seed=3):
    draw = random.Random(seed)
    langs = [draw.choice(sorted(WORDS)) for _ in range(count)]
    return [" ".join(draw.choices(WORDS[lang], k=12)) for lang in langs], langs


def test_languages_are_told_apart_and_odd_texts_have_a_defined_result(spark):
    texts, langs = _texts(400)
    model = language_id.fit(texts[:200], langs[:200], steps=120)
    rows = [(i, t, "kept") for i, t in enumerate(texts[200:])] + [(900, None, "x"), (901, "12 .. 7", "x"), (902, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    right = np.mean([found[i]["lang_pred"] == lang for i, lang in enumerate(langs[200:])])
    assert right > 0.95
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    kept = language_id.keep_identified(docs, model)
    assert kept.columns == docs.columns and kept.count() == 200
    assert language_id.identify(docs.limit(0), model).count() == 0


def test_long_words_are_read_whole():
    model = language_id.fit(*_texts(50), steps=5)
    word = "kelo" * 40
    parts = [word[i : i + language_id.LONGEST] for i in range(0, len(word), language_id.LONGEST)]
    assert np.allclose(model.word_sums(pa.array([word]))[0], model.word_sums(pa.array(parts)).sum(0), atol=1e-4)


def test_toxic_documents_score_higher_and_spans_point_at_the_words():
    draw = random.Random(5)
    plain = [a + b for a in ("ka", "lo", "mi", "tu", "se") for b in ("ran", "dol", "pik", "wem", "zuf", "hob")]
    labels = [i % 4 == 0 for i in range(800)]
    texts = [" ".join(draw.choices(plain, k=30) + ["badword"] * label + draw.choices(plain, k=5)) for label in labels]
    model = toxic_spans.fit(texts[:600], [int(x) for x in labels[:600]])
    read = model.read(pa.array([*texts[600:], None, "", "!! Badword, badword."])).to_pylist()
    scores = np.array([r["score"] for r in read[:200]])
    truth = np.array(labels[600:])
    assert scores[truth].min() > toxic_spans.THRESHOLD > scores[~truth].max()
    assert read[200] == read[201] and read[200]["spans"] == []
    assert [(s["start"], s["end"]) for s in read[202]["spans"]] == [(3, 19)]


def test_marginals_equal_those_of_the_whole_chain():
    """Skipping runs of words without evidence must not change any marginal."""
    model = toxic_spans.SpanTagger({}, np.random.default_rng(1).normal(size=(8, 2)), np.array([[0.9, -1.0], [-0.7, 0.2]]), np.ones(2))
    own_levels = [[0, 0, 3, 0, 5, 5, 0, 0, 0, 2], [4, 0, 0, 1, 0, 0], [7], [0, 6]]
    wanted, parts = [], []
    for doc, levels in enumerate(map(np.array, own_levels)):
        own, move = np.exp(model.emission)[levels], np.exp(model.transition)
        hits = np.flatnonzero(levels)
        toxic, total = np.zeros(len(levels)), 0.0
        for code in range(1 << len(levels)):
            tags = np.array([(code >> i) & 1 for i in range(len(levels))])
            weight = np.prod(own[np.arange(len(tags)), tags]) * np.prod(move[tags[:-1], tags[1:]])
            total += weight
            toxic += weight * tags
        wanted.append(toxic[hits] / total)
        parts.append((levels[hits], np.diff(hits, prepend=-1) - 1, len(levels) - 1 - hits, np.full(len(hits), doc)))
    found = model.marginals(*(np.concatenate(x) for x in zip(*parts)))
    assert np.abs(found - np.concatenate(wanted)).max() < 1e-9


def test_url_terms_need_word_boundaries(spark):
    rows = [
        (1, "http://Casino.example.org/a"), (2, "http://casinos.example.org/a"), (3, "http://free-bets.example.org"),
        (4, "http://free.example.org/free"), (5, None), (6, "no scheme"), (7, "http://x.www.example.com/en/casino"),
        (8, "http://a.example.com/en/1"), (9, "http://q.net/es/"), (10, "http://Q.COM?casino"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.filter_urls(pages).collect()}
    assert got == {
        1: ("casino.example.org", "/a", None, "block"), 2: ("casinos.example.org", "/a", None, "allow"),
        3: ("free-bets.example.org", "", None, "block"), 4: ("free.example.org", "/free", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("x.www.example.com", "/en/casino", "www.example.com/en/", "allow"),
        8: ("a.example.com", "/en/1", "example.com/en/", "block"), 9: ("q.net", "/es/", "net/es/", "block"),
        10: ("q.com", "", None, "block"),
    }


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(max_size=80), max_size=5))
def test_tokens_equal_those_of_the_public_tokenizer(texts):
    ids = VOCABULARY.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [REFERENCE.encode_ordinary(t) for t in texts]
    assert VOCABULARY.decode(ids).to_pylist() == [t.encode() for t in texts]


def test_token_columns_with_nulls_and_long_runs(spark):
    texts = [None, "", "a" * 5000, " \n" * 300, "ünïcode 日本語 🎉"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = byte_bpe.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    back = tokens.withColumn("bytes", byte_bpe.decoded(tokens["ids"], RANKS)).orderBy("doc_id").collect()
    at_once = docs.select("doc_id", byte_bpe.round_trip(docs["text"], RANKS).alias("made")).orderBy("doc_id").collect()
    assert [(r["made"]["ids"], r["made"]["bytes"]) for r in at_once] == [(r["ids"], r["bytes"]) for r in back]
    assert [r["ids"] for r in back] == [REFERENCE.encode_ordinary(t or "") for t in texts]
    assert [bytes(r["bytes"]) for r in back] == [(t or "").encode() for t in texts]
