"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads words byte by byte in both directions and gives every byte
position a probability for each language; a document's probabilities are the
means over its positions. Its state starts anew at white space, so a word has
the same reading wherever it stands and a worker reads each distinct word of a
slice of texts once. The network is fitted in numpy by backpropagation through
time on a bounded sample of labelled passages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import held_out, sampled_passages, slices
from tessera.tables import read_table

#: Language of texts without any letter.
UNDETERMINED = "und"
#: Longer words are read in parts of this many bytes.
LONGEST = 32

ONE_HOT = np.eye(256, dtype=np.float32)

Params = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read(x: np.ndarray, w: np.ndarray, u: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one direction for byte codes ``x`` (words, positions), position first."""
    size = u.shape[0]
    h = np.zeros((len(x), size), np.float32)
    states = np.empty((x.shape[1], len(x), size), np.float32)
    for t in range(x.shape[1]):
        a, b = w[x[:, t]], h @ u
        gates = _sigmoid(a[:, : 2 * size] + b[:, : 2 * size])
        z, r = gates[:, :size], gates[:, size:]
        new = np.tanh(a[:, 2 * size :] + r * b[:, 2 * size :])
        if keep is not None:
            keep.append((h, z, r, new, b[:, 2 * size :]))
        h = new + z * (h - new)
        states[t] = h
    return states


def _unread(x: np.ndarray, u: np.ndarray, kept: list, dstates: np.ndarray, dw: np.ndarray) -> np.ndarray:
    """Backpropagation through time for ``_read``; adds to ``dw`` and returns the gradient of ``u``."""
    du = np.zeros_like(u)
    dh = np.zeros_like(dstates[0])
    for t in range(x.shape[1] - 1, -1, -1):
        h, z, r, new, b = kept[t]
        dh = dh + dstates[t]
        dn = dh * (1 - z) * (1 - new * new)
        da = np.concatenate([dh * (h - new) * z * (1 - z), dn * b * r * (1 - r), dn], axis=1)
        db = np.concatenate([da[:, : 2 * u.shape[0]], dn * r], axis=1)
        dw += ONE_HOT[x[:, t]].T @ da
        du += h.T @ db
        dh = dh * z + db @ u.T
    return du


@dataclass
class ByteTagger:
    """A fitted network: its languages and weights."""

    languages: list[str]
    params: Params

    def positions(self, x: np.ndarray) -> np.ndarray:
        """Probabilities (position, word, language) for words of one length."""
        p = self.params
        forward = _read(x, p["wf"], p["uf"])
        backward = _read(x[:, ::-1], p["wb"], p["ub"])[::-1]
        scores = forward @ p["of"] + backward @ p["ob"] + p["bias"]
        scores = np.exp(scores - scores.max(-1, keepdims=True))
        return scores / scores.sum(-1, keepdims=True)

    def word_sums(self, words: pa.Array) -> np.ndarray:
        """For each word the sums of its positions' probabilities, one column per language."""
        data, starts, sizes = _bytes_of(words)
        sums = np.zeros((len(words), len(self.languages)))
        for at in range(0, int(sizes.max(initial=0)), LONGEST):
            left = np.minimum(sizes - at, LONGEST)
            for length in np.unique(left[left > 0]):
                rows = np.flatnonzero(left == length)
                for part in np.array_split(rows, -(-len(rows) // 4096)):
                    x = data[(starts[part] + at)[:, None] + np.arange(length)]
                    sums[part] += self.positions(x).sum(0)
        return sums

    def predict(self, text: pa.Array) -> pa.Array:
        """Struct of ``lang`` and ``score`` for each text."""
        lang, score = [], []
        for part in slices(text):
            part = part.fill_null("")
            words = pc.ascii_split_whitespace(part)
            flat = words.flatten().dictionary_encode()
            sums = self.word_sums(flat.dictionary)
            sizes = pc.binary_length(flat.dictionary).to_numpy(zero_copy_only=False)
            table = np.concatenate([sums, sizes[:, None]], axis=1) if len(sums) else np.zeros((1, len(self.languages) + 1))
            ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))
            codes = flat.indices.to_numpy(zero_copy_only=False)
            pooled = np.empty((len(part), table.shape[1]))
            for column in range(table.shape[1]):
                running = np.concatenate([[0.0], np.cumsum(table[codes, column])])
                pooled[:, column] = np.diff(running[np.concatenate([[0], ends])])
            shares = pooled[:, :-1] / np.maximum(pooled[:, -1:], 1)
            lettered = pc.match_substring_regex(part, r"\p{L}").to_numpy(zero_copy_only=False)
            best = shares.argmax(1)
            lang += [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
            score += np.where(lettered, np.clip(shares[np.arange(len(best)), best], 0, 1), 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])


def _bytes_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of a string array, and where each string starts and how long it is."""
    words = words.cast(pa.large_binary())
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    codes = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return codes, bounds[:-1], np.diff(bounds)


def fit(passages: list[str], labels: list[str], hidden: int = 12, steps: int = 700, batch: int = 256, seed: int = 7) -> ByteTagger:
    """Fit the network by Adam; every byte position of a word carries its passage's language."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    by_length: dict[int, tuple[list[bytes], list[int]]] = {}
    for passage, label in zip(passages, labels):
        for word in passage.encode().split():
            # Long words are read in parts, here as in prediction.
            for start in range(0, len(word), LONGEST):
                part = word[start : start + LONGEST]
                words, tags = by_length.setdefault(len(part), ([], []))
                words.append(part)
                tags.append(languages.index(label))
    pools = [(np.frombuffer(b"".join(w), np.uint8).reshape(len(w), n), np.array(t)) for n, (w, t) in by_length.items()]
    p: Params = {}
    for side in "fb":
        p["w" + side] = rng.normal(0, 0.3, (256, 3 * hidden))
        p["u" + side] = rng.normal(0, hidden**-0.5, (hidden, 3 * hidden))
        p["o" + side] = rng.normal(0, hidden**-0.5, (hidden, len(languages)))
    p["bias"] = np.zeros(len(languages))
    p = {k: v.astype(np.float32) for k, v in p.items()}
    model = ByteTagger(languages, p)
    if len(languages) < 2 or not pools:
        return model
    odds = np.array([x.size for x, _ in pools], float)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
    for step in range(1, steps + 1):
        pool, tags = pools[rng.choice(len(pools), p=odds / odds.sum())]
        chosen = rng.integers(0, len(pool), batch)
        x, y = pool[chosen], tags[chosen]
        back = x[:, ::-1]
        kept_f: list = []
        kept_b: list = []
        forward = _read(x, p["wf"], p["uf"], kept_f)
        backward = _read(back, p["wb"], p["ub"], kept_b)[::-1]
        scores = forward @ p["of"] + backward @ p["ob"] + p["bias"]
        scores = np.exp(scores - scores.max(-1, keepdims=True))
        d = scores / scores.sum(-1, keepdims=True)
        d[:, np.arange(batch), y] -= 1
        d /= d.shape[0] * batch
        g = {"bias": d.sum((0, 1)), "of": np.einsum("tbh,tbk->hk", forward, d), "ob": np.einsum("tbh,tbk->hk", backward, d)}
        for side, codes, kept, dstates in (("f", x, kept_f, d @ p["of"].T), ("b", back, kept_b, (d @ p["ob"].T)[::-1])):
            g["w" + side] = np.zeros_like(p["w" + side])
            g["u" + side] = _unread(codes, p["u" + side], kept, dstates, g["w" + side])
        rate = 0.02 * (1 - step / (steps + 1)) + 1e-4
        for k, (m, v) in moments.items():
            m += 0.1 * (g[k] - m)
            v += 0.01 * (g[k] ** 2 - v)
            p[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def fit_on(docs: DataFrame, per_language: int = 300) -> ByteTagger:
    """Fit on the labelled documents that are not held out.

    ``per_language`` bounds the sample: about so many documents of each
    language, with one passage of at most 2,000 characters each. Documents
    without text or language teach nothing; without any labelled document the
    model knows no language and calls every text undetermined.
    """
    known = docs.filter(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = sampled_passages(known.select("doc_id", "text", "lang"), "lang", per_language).collect()
    if not rows:
        return ByteTagger([UNDETERMINED], fit([""], [UNDETERMINED]).params)
    return fit([r["passage"] for r in rows], [r["lang"] for r in rows])


def identify(docs: DataFrame, model: ByteTagger) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (mean probability of that language) to every row.

    Null texts and texts without a letter get ``und`` with score 0. Columns of
    the same names are replaced; all others pass unchanged.
    """

    @F.arrow_udf("lang string, score double")
    def read(text: pa.Array) -> pa.Array:
        return model.predict(text)

    return (
        docs.withColumn("_read", read(F.col("text")))
        .withColumn("lang_pred", F.col("_read.lang"))
        .withColumn("score", F.col("_read.score"))
        .drop("_read")
    )


def keep_identified(docs: DataFrame, model: ByteTagger, min_score: float = 0.35) -> DataFrame:
    """Keep the documents whose language is determined with at least ``min_score``; columns stay as they are."""
    read = identify(docs.withColumn("_all", F.struct(*docs.columns)), model)
    kept = read.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score))
    return kept.select("_all.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with a mark on those held out from learning."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    found = identify(docs.select("doc_id", "text"), fit_on(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
