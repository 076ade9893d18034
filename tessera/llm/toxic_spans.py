"""Toxic spans tagged by a linear-chain conditional random field.

Documents are labelled, words are not. A word's evidence is how much more often
its beginning occurs in toxic than in clean documents; in toxic
documents, words of strong evidence serve as labelled tokens. The field learns
how far to trust each level of evidence and how toxic words follow each other.
Forward-backward marginals then mark spans and add up to a document's score.

Words without evidence all look alike to the field, so a run of them is one
power of the same 2 x 2 matrix and only the others are visited.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import held_out, passage, sampled_ids, slices
from tessera.llm.shingle_join import band_keys, shingle_sets
from tessera.tables import read_table

NOT_LETTERS = r"[^\p{L}]"
#: Letters of a word's beginning, which inflected forms share.
STEM = 5
#: Evidence is a log ratio, cut into levels; words at or above ``STRONG`` serve as labelled tokens.
LEVELS, STRONG = 8, 2.5
#: Clean documents that every word is taken to have been seen in besides the counted ones.
PRIOR = 3
#: Documents from this score on are predicted toxic.
THRESHOLD = 0.3


@dataclass
class SpanTagger:
    """A fitted field: evidence by stem, its weights, and the scale of document scores."""

    evidence: dict[str, float]
    emission: np.ndarray
    transition: np.ndarray
    scale: np.ndarray

    def level(self, word: str) -> int:
        return min(LEVELS - 1, math.ceil(self.evidence.get(word[:STEM], 0.0)))

    def marginals(self, levels: np.ndarray, gaps: np.ndarray, rest: np.ndarray, chain: np.ndarray) -> np.ndarray:
        """Probability that each word with evidence is toxic.

        ``gaps`` are the words without evidence before it, ``rest`` all words
        after it, ``chain`` its document; documents come one after the other.
        """
        if not len(levels):
            return np.zeros(0)
        move, plain = np.exp(self.transition), np.exp(self.emission[0])
        values, vectors = np.linalg.eig(move * plain)
        order = np.argsort(-np.abs(values))
        vectors, ratio = vectors[:, order], values[order[1]] / values[order[0]]
        inverse = np.linalg.inv(vectors)

        def run(words: np.ndarray) -> np.ndarray:
            """What so many words without evidence do to a row of weights, but for a common factor."""
            powers = np.ones((len(words), 2))
            powers[:, 1] = ratio ** words.astype(float)
            return np.einsum("ij,nj,jk->nik", vectors, powers, inverse)

        step = run(gaps) @ move
        own = np.exp(self.emission[levels])
        starts = np.flatnonzero(np.concatenate([[True], chain[1:] != chain[:-1]]))
        lengths = np.diff(np.append(starts, len(chain)))
        ends = starts + lengths - 1
        forward, backward = np.empty((len(levels), 2)), np.empty((len(levels), 2))
        # Nothing leads to the first word of a document, and nothing follows its last.
        led = np.einsum("i,nij->nj", plain, run(np.maximum(gaps[starts] - 1, 0)) @ move)
        first = np.where(gaps[starts, None] > 0, led, 1.0) * own[starts]
        forward[starts] = first / first.sum(1, keepdims=True)
        last = run(rest[ends]).sum(2)
        backward[ends] = last / last.sum(1, keepdims=True)
        for k in range(1, lengths.max()):
            at = starts[lengths > k] + k
            now = np.einsum("ni,nij->nj", forward[at - 1], step[at]) * own[at]
            forward[at] = now / now.sum(1, keepdims=True)
            at = ends[lengths > k] - k
            now = np.einsum("nij,nj->ni", step[at + 1], own[at + 1] * backward[at + 1])
            backward[at] = now / now.sum(1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(1)

    def read(self, text: pa.Array) -> pa.Array:
        """Struct of ``score`` and ``spans`` (start, end in characters, probability) for each text."""
        out: list[dict] = []
        for part in slices(text):
            part = part.fill_null("")
            plain = pc.replace_substring_regex(pc.utf8_lower(part), NOT_LETTERS, " ")
            words = pc.utf8_split_whitespace(plain)
            sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False)
            flat = words.flatten().dictionary_encode()
            table = np.array([self.level(w) for w in flat.dictionary.to_pylist()], np.int64)
            levels = table[flat.indices.to_numpy(zero_copy_only=False)]
            hits = np.flatnonzero(levels)
            chain = np.repeat(np.arange(len(part)), sizes)[hits]
            first = np.concatenate([[0], np.cumsum(sizes)])[chain]
            same = np.concatenate([[False], chain[1:] == chain[:-1]])
            gaps = np.where(same, hits - np.concatenate([[0], hits[:-1]]) - 1, hits - first)
            found = self.marginals(levels[hits], gaps, first + sizes[chain] - 1 - hits, chain)
            codes = flat.indices.to_numpy(zero_copy_only=False)[hits].astype(np.int64)
            scores = self.document_scores(toxic_words(found, chain, codes, len(part)))
            spans: dict[int, list] = {}
            for i in np.flatnonzero(found >= 0.5):
                spans.setdefault(int(chain[i]), []).append((int(hits[i] - first[i]), float(found[i])))
            for doc, score in enumerate(scores):
                marked = _offsets(plain[doc].as_py(), spans[doc]) if doc in spans else []
                out.append({"score": float(score), "spans": marked})
        return pa.array(out, READING)

    def document_scores(self, expected: np.ndarray) -> np.ndarray:
        """From 0 to 1, rising with the expected number of toxic words of each document."""
        return 1 / (1 + np.exp(-(self.scale[0] * expected + self.scale[1])))


READING = pa.struct(
    [
        ("score", pa.float64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))),
    ]
)


def _offsets(plain: str, marked: list[tuple[int, float]]) -> list[dict]:
    """Where the marked words stand; neighbours form one span with their highest probability."""
    places = [m.span() for m in regex.finditer(r"\S+", plain)]
    if plain[:1].isspace():  # splitting puts an empty word before leading space
        places.insert(0, (0, 0))
    spans: list[dict] = []
    last = -2
    for word, probability in marked:
        start, end = places[word]
        if word == last + 1:
            spans[-1] |= {"end": end, "probability": max(spans[-1]["probability"], probability)}
        else:
            spans.append({"start": start, "end": end, "probability": probability})
        last = word
    return spans


def toxic_words(found: np.ndarray, chain: np.ndarray, word: np.ndarray, count: int) -> np.ndarray:
    """Logarithm of the expected number of different toxic words, and 1, in each of ``count`` documents.

    A word that a document repeats counts once, by its highest marginal.
    """
    if not len(found):
        return np.zeros(count)
    width = int(word.max()) + 1
    pairs, at = np.unique(chain * width + word, return_inverse=True)
    best = np.zeros(len(pairs))
    np.maximum.at(best, at, found)
    return np.log1p(np.bincount(pairs // width, best, count))


def words_of(text: str) -> list[str]:
    return regex.sub(NOT_LETTERS, " ", text.lower()).split()


def first_of_copies(passages: list[str]) -> list[int]:
    """Indices of the passages that are no near copies of earlier ones.

    Many copies of one toxic document would turn its rare words into evidence.
    """
    seen: set[int] = set()
    kept = []
    for i, shingles in enumerate(shingle_sets(pa.array(passages, pa.string()), 3)):
        keys = set(band_keys(shingles, 6, 1).tolist()) if len(shingles) else set()
        if not keys & seen:
            kept.append(i)
        seen |= keys
    return kept


def word_evidence(passages: list[list[str]], toxic: np.ndarray, least: float = 1.0) -> dict[str, float]:
    """Log ratio of each stem's share of toxic to its share of clean passages, where above ``least``."""
    counts = (Counter(), Counter())
    for words, label in zip(passages, toxic):
        counts[int(label)].update({w[:STEM] for w in words})
    clean, bad = len(toxic) - toxic.sum() + 1, toxic.sum() + 1
    ratios = {x: math.log((n + 0.5) / bad) - math.log((counts[0][x] + PRIOR) / clean) for x, n in counts[1].items() if n > 2}
    return {x: r for x, r in ratios.items() if r > least}


def fit(passages: list[str], toxic: list[int], steps: int = 60) -> SpanTagger:
    """Fit evidence, field and score scale; two halves of the passages serve evidence and field in turn."""
    own = first_of_copies(passages)
    labels = np.array(toxic, np.int64)[own]
    words = [words_of(passages[i]) for i in own]
    model = SpanTagger({}, np.zeros((LEVELS, 2)), np.zeros((2, 2)), np.array([1.0, -4.0]))
    if len(np.unique(labels)) < 2:
        return model
    half = np.arange(len(words)) % 2 == 0
    model.evidence = word_evidence([w for w, h in zip(words, half) if h], labels[half])
    chains = [np.array([model.level(w) for w in own], np.int64) for own, h in zip(words, half) if not h]
    kept = labels[~half]
    tags = [np.where(label & (own >= STRONG), 1, 0) for own, label in zip(chains, kept)]
    _fit_field(model, chains, tags, steps)
    # Levels that this half does not hold lie between those that it does.
    seen = np.unique(np.concatenate(chains))
    model.emission = np.stack([np.interp(np.arange(LEVELS), seen, w[seen]) for w in model.emission.T], axis=1)
    hits = [np.flatnonzero(own) for own in chains]
    chain = np.repeat(np.arange(len(chains)), [len(h) for h in hits])
    gaps = np.concatenate([np.diff(h, prepend=-1) - 1 for h in hits])
    rest = np.concatenate([len(own) - 1 - h for own, h in zip(chains, hits)])
    found = model.marginals(np.concatenate([own[h] for own, h in zip(chains, hits)]), gaps, rest, chain)
    names: dict[str, int] = {}
    own_words = [w for w, h in zip(words, half) if not h]
    codes = np.array([names.setdefault(own[i], len(names)) for own, h in zip(own_words, hits) for i in h], np.int64)
    _fit_scale(model, toxic_words(found, chain, codes, len(chains)), kept)
    model.evidence = word_evidence(words, labels)
    return model


def _fit_field(model: SpanTagger, chains: list[np.ndarray], tags: list[np.ndarray], steps: int) -> None:
    """Gradient ascent on the likelihood of the tags; observed minus expected counts are its gradient."""
    length = 200
    pieces = [(c[i : i + length], t[i : i + length]) for c, t in zip(chains, tags) for i in range(0, len(c), length)]
    # Pieces that are alike, as most without evidence are, become one that counts several times.
    alike = Counter((own.astype(np.int8).tobytes(), tag.astype(np.int8).tobytes()) for own, tag in pieces)
    levels, truth, real = (np.zeros((len(alike), length), np.int64) for _ in range(3))
    for row, ((own, tag), times) in enumerate(alike.items()):
        levels[row, : len(own)], truth[row, : len(own)], real[row, : len(own)] = (*(np.frombuffer(x, np.int8) for x in (own, tag)), times)
    both = real[:, 1:].astype(float)
    seen = np.zeros((LEVELS, 2))
    np.add.at(seen, (levels, truth), real)
    moves = np.zeros((2, 2))
    np.add.at(moves, (truth[:, :-1], truth[:, 1:]), both)
    squares = [np.zeros((LEVELS, 2)), np.zeros((2, 2))]
    for _ in range(steps):
        own, move = np.exp(model.emission)[levels], np.exp(model.transition)
        own[real == 0] = 1
        forward, backward = np.empty_like(own), np.ones_like(own)
        forward[:, 0] = own[:, 0] / own[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            now = (forward[:, t - 1] @ move) * own[:, t]
            forward[:, t] = now / now.sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            now = (own[:, t + 1] * backward[:, t + 1]) @ move.T
            backward[:, t] = now / now.sum(1, keepdims=True)
        single = forward * backward
        single *= (real / single.sum(2))[:, :, None]
        pair = forward[:, :-1, :, None] * move * (own * backward)[:, 1:, None, :]
        pair *= (both / pair.sum((2, 3)))[:, :, None, None]
        expected = np.stack([np.bincount(levels.ravel(), single[:, :, y].ravel(), LEVELS) for y in (0, 1)], axis=1)
        gradients = (seen - expected - 0.1 * model.emission, moves - pair.sum((0, 1)) - 0.1 * model.transition)
        for weights, gradient, square in zip((model.emission, model.transition), gradients, squares):
            square += gradient**2
            weights += 0.5 * gradient / np.sqrt(square + 1e-9)


def _fit_scale(model: SpanTagger, expected: np.ndarray, labels: np.ndarray) -> None:
    """Logistic regression of the document labels on the expected number of toxic words, by Newton steps."""
    x = np.stack([expected, np.ones(len(expected))], axis=1)
    weights = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2)
        weights += np.linalg.solve(hessian, x.T @ (labels - p) - 0.05 * weights)
    model.scale = weights


def fit_on(docs: DataFrame, labels: DataFrame, per_label: int = 2500) -> SpanTagger:
    """Fit on labelled documents that are not held out.

    ``per_label`` bounds the sample: about so many toxic and clean documents,
    each with a passage of at most 4,000 characters. With labels of one kind
    only, every document gets the same low score.
    """
    known = labels.filter(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    chosen = F.broadcast(sampled_ids(known, "toxic", per_label))
    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", "text").join(chosen, "doc_id")
    rows = texts.select(passage(4000), "toxic").collect()
    return fit([r["passage"] for r in rows], [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, model: SpanTagger) -> DataFrame:
    """Add ``score`` (0 to 1) and ``spans`` (start, end and probability of toxic words) to every document.

    Null texts and texts without a letter get the lowest score and no span.
    Columns of the same names are replaced, all others pass.
    """

    @F.arrow_udf("score double, spans array<struct<start:int,end:int,probability:double>>")
    def read(text: pa.Array) -> pa.Array:
        return model.read(text)

    read_once = docs.withColumn("_read", read(F.col("text")))
    return read_once.withColumn("score", F.col("_read.score")).withColumn("spans", F.col("_read.spans")).drop("_read")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with a mark on those held out from learning."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    scored = score_toxicity(docs, fit_on(docs, read_table(spark, data_dir, "labels", "doc_id", "toxic")))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"), "spans")
