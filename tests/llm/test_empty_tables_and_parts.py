"""Corpus jobs on empty tables, URL terms against a plain search, and the language model's gradients."""

import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from tessera.llm import byte_bpe, host_rules, language_id, line_dedup, shingle_join, toxic_spans, url_filter
from tessera.session import scratch_path

JOBS = {
    "line dedup": line_dedup.documents_without_copied_lines,
    "shingle join": shingle_join.document_components,
    "host rules": host_rules.document_quality,
    "URL filter": url_filter.page_verdicts,
    "toxicity": toxic_spans.document_toxicity,
    "byte-level BPE": byte_bpe.token_digests,
    "pipeline": corpus_pipeline.run,
}


@pytest.fixture(scope="module")
def empty(spark, odd):
    folder = scratch_path(spark, "empty-corpus")
    for table in ("documents", "labels", "pages"):
        spark.read.parquet(os.path.join(odd, f"{table}.parquet")).limit(0).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_give_empty_results(spark, empty, job):
    assert JOBS[job](spark, empty).count() == 0


def test_url_terms_equal_a_plain_search(spark):
    draw = random.Random(6)
    pieces = [*url_filter.VOCABULARY, "Casino", "sexy", "essex", "é", "7", "", "news", "SEX"]
    urls = [None, "", "xxx"] + [
        "http://h.org/" + "".join(draw.choice(pieces) + draw.choice(["", "-", "/", ".", "_", "%20"]) for _ in range(8)) for _ in range(300)
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    for r in url_filter.filter_urls(pages, rules=()).collect():
        # Underscores part words here, unlike in \b.
        text = re.sub("_", " ", (r["url"] or "").lower())
        terms = sorted(t for t in url_filter.VOCABULARY if re.search(rf"\b{t}\b", text))
        weight = sum(url_filter.VOCABULARY[t] for t in terms)
        assert (r["terms"], r["weight"], r["verdict"]) == (terms, weight, "block" if weight >= url_filter.LIMIT else "allow")


def test_backpropagation_equals_finite_differences():
    draw = np.random.default_rng(3)
    size, step = 3, 1e-2
    x = draw.integers(0, 5, (4, 6))
    w, u = draw.normal(0, 0.5, (256, 3 * size)), draw.normal(0, 0.5, (size, 3 * size))
    pull = draw.normal(size=(6, 4, size))
    kept, dw = [], np.zeros_like(w)
    language_id._read(x, w, u, kept)
    du = language_id._unread(x, u, kept, pull, dw)

    def slope(weights, at):
        ends = []
        for move in (step, -step):
            weights[at] += move
            ends.append((language_id._read(x, w, u).astype(float) * pull).sum())
            weights[at] -= move
        return (ends[0] - ends[1]) / (2 * step)

    for weights, gradient, rows in ((w, dw, 5), (u, du, size)):
        found = np.array([[slope(weights, (i, j)) for j in range(3 * size)] for i in range(rows)])
        assert np.abs(found - gradient[:rows]).max() < 2e-3
