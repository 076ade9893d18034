"""Byte-level BPE encoding and decoding with a published rank table.

Texts are split by a pattern, and every piece is merged on its own: the pair
of neighbouring tokens with the lowest rank becomes one token, leftmost first,
until no pair is in the table. A segment tree over the byte positions of a
piece holds the lowest rank and its place at the root, so a merge touches only
the paths above the two or three positions whose pairs changed. The pieces of
one size are merged side by side in numpy, each with a tree of its own.
"""

from __future__ import annotations

import base64
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import slices
from tessera.tables import read_table

#: How a text is cut into pieces before merging: contractions, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NONE = np.int64(1) << 62
#: Encoded pieces that a worker remembers; beyond it, it starts anew.
REMEMBERED = 300_000

_vocabularies: dict[int, "Vocabulary"] = {}


class Vocabulary:
    """A rank table ready for merging: which two tokens make which third, and each token's bytes."""

    def __init__(self, ranks: bytes):
        self.ids = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.size = max(self.ids.values()) + 1
        pairs, made = [], []
        for token, rank in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left * self.size + right)
                    made.append(rank)
        order = np.argsort(pairs)
        self.pairs = np.append(np.array(pairs, np.int64)[order], NONE)
        self.made = np.append(np.array(made, np.int64)[order], NONE)
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        by_id = [b""] * self.size
        for token, rank in self.ids.items():
            by_id[rank] = token
        self.lengths = np.array([len(t) for t in by_id], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(by_id), np.uint8)
        self.forget()

    def forget(self) -> None:
        """Drop all remembered pieces."""
        self.known: dict[str, int] = {}
        self.piece_ids = np.zeros(0, np.int32)
        self.piece_sizes = np.zeros(0, np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, or ``NONE``."""
        wanted = left * self.size + right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.made[at], NONE)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after the other, and how many each has."""
        leaves = 1 << max(1, (max(map(len, pieces)) - 1).bit_length())
        count = len(pieces)
        sizes = np.array([len(p) for p in pieces])
        inside = np.arange(leaves) < sizes[:, None]
        tokens = np.zeros((count, leaves + 1), np.int64)
        tokens[:, :leaves][inside] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, leaves + 2), (count, 1))
        before = after - 2
        place = np.arange(leaves)
        tree = np.full((count, 2 * leaves), NONE)
        has_next = place < sizes[:, None] - 1
        first = self.rank(tokens[:, :-1][has_next], tokens[:, 1:][has_next])
        tree[:, leaves:][has_next] = np.where(first < NONE, first * leaves + np.broadcast_to(place, has_next.shape)[has_next], NONE)
        width = leaves // 2
        while width:
            tree[:, width : 2 * width] = np.minimum(tree[:, 2 * width : 4 * width : 2], tree[:, 2 * width + 1 : 4 * width : 2])
            width //= 2
        alive = inside.copy()
        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], leaves)
            gone = after[rows, at]
            following, previous = after[rows, gone], before[rows, at]
            tokens[rows, at] = rank
            alive[rows, gone] = False
            after[rows, at] = following
            before[rows, following] = at
            tree[rows, leaves + gone] = NONE
            for left, right in ((at, following), (previous, at)):
                ok = (left >= 0) & (right < sizes[rows])
                r, a = rows[ok], left[ok]
                new = self.rank(tokens[r, a], tokens[r, right[ok]])
                tree[r, leaves + a] = np.where(new < NONE, new * leaves + a, NONE)
                if left is at:
                    tree[rows[~ok], leaves + at[~ok]] = NONE
            changed = np.concatenate([gone, at, np.maximum(previous, 0)]) + leaves
            of = np.concatenate([rows, rows, rows])
            while changed[0] > 1:
                changed = changed >> 1
                tree[of, changed] = np.minimum(tree[of, 2 * changed], tree[of, 2 * changed + 1])
            rows = rows[tree[rows, 1] < NONE]
        return tokens[:, :leaves][alive].astype(np.int32), alive.sum(1)

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces and remember them; pieces that are tokens themselves stay whole."""
        data = [p.encode() for p in pieces]
        whole = [p for p, d in zip(pieces, data) if d in self.ids]
        by_size: dict[int, list[str]] = {}
        for piece, d in zip(pieces, data):
            if d not in self.ids:
                by_size.setdefault((len(d) - 1).bit_length(), []).append(piece)
        order, ids, sizes = whole, [np.array([self.ids[p.encode()] for p in whole], np.int32)], [np.ones(len(whole), np.int64)]
        for power, group in by_size.items():
            step = max(1, (1 << 17) >> power)
            for i in range(0, len(group), step):
                made = self.merge([p.encode() for p in group[i : i + step]])
                ids.append(made[0])
                sizes.append(made[1])
            order = order + group
        self.known.update(zip(order, range(len(self.known), len(self.known) + len(order))))
        self.piece_ids = np.concatenate([self.piece_ids, *ids])
        self.piece_sizes = np.concatenate([self.piece_sizes, *sizes])

    def encode(self, text: pa.Array) -> pa.Array:
        """Token ids of each text; a null text has none."""
        parts = []
        for part in slices(text):
            pieces = [SPLITTER.findall(t) if t else [] for t in part.to_pylist()]
            if len(self.known) > REMEMBERED:
                self.forget()
            self.learn(list(set().union(*pieces).difference(self.known)))
            flat = list(chain.from_iterable(pieces))
            codes = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
            sizes = self.piece_sizes
            ids = gather(self.piece_ids, np.cumsum(sizes) - sizes, sizes, codes)
            made = np.concatenate([[0], np.cumsum(sizes[codes])])
            ends = np.concatenate([[0], np.cumsum([len(found) for found in pieces])])
            parts.append(pa.ListArray.from_arrays(pa.array(made[ends], pa.int32()), pa.array(ids, pa.int32())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of token ids stands for."""
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        made = np.concatenate([[0], np.cumsum(self.lengths[flat])])
        counts = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
        offsets = made[np.concatenate([[0], np.cumsum(counts)])]
        parts = []
        for start in range(0, len(flat), 1 << 20):
            parts.append(gather(self.data, self.starts, self.lengths, flat[start : start + (1 << 20)]))
        data = np.concatenate([*parts, np.zeros(0, np.uint8)])
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(ids), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
        ).cast(pa.binary())


SPLITTER = regex.compile(SPLIT)


def gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Concatenate ``data[starts[c] : starts[c] + sizes[c]]`` for every ``c`` of ``codes``."""
    each = sizes[codes]
    ends = np.cumsum(each)
    return data[np.repeat(starts[codes] - ends + each, each) + np.arange(ends[-1] if len(ends) else 0)]


def read_ranks(path: str) -> bytes:
    """The rank file, one base64 token and its rank a line, as the driver sees it."""
    with open(path, "rb") as f:
        return f.read()


def default_rank_file() -> str:
    """The 50,000-token rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def vocabulary(ranks: bytes) -> Vocabulary:
    """The worker's copy of a rank table, built once per process."""
    key = hash(ranks)
    if key not in _vocabularies:
        _vocabularies[key] = Vocabulary(ranks)
    return _vocabularies[key]


def encoded(text: Column, ranks: bytes) -> Column:
    """Token ids (``array<int>``) of a text column; null and empty texts give an empty array."""

    @F.arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        return vocabulary(ranks).encode(text)

    # Marked so that Spark runs it once even where several columns are made from the ids.
    return encode.asNondeterministic()(text)


def decoded(ids: Column, ranks: bytes) -> Column:
    """The bytes (``binary``) of a column of token ids; null and empty arrays give no bytes."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary(ranks).decode(ids)

    return decode(ids)


def round_trip(text: Column, ranks: bytes) -> Column:
    """Struct of ``ids`` and the ``bytes`` they decode to, both made in one worker with one rank table."""

    @F.arrow_udf("ids array<int>, bytes binary")
    def there_and_back(text: pa.Array) -> pa.Array:
        table = vocabulary(ranks)
        ids = table.encode(text)
        return pa.StructArray.from_arrays([ids, table.decode(ids)], ["ids", "bytes"])

    return there_and_back.asNondeterministic()(text)


def tokenize(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add ``ids``, the token ids of ``text``, to every document; a column of that name is replaced."""
    return docs.withColumn("ids", encoded(F.col("text"), read_ranks(rank_file)))


def token_digests(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    ranks = read_ranks(rank_file or default_rank_file())
    back = docs.select("doc_id", round_trip(F.col("text"), ranks).alias("made")).select("doc_id", "made.*")
    return back.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
