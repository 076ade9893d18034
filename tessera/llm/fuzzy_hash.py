"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last seven bytes decides where a text is cut, so an
edit moves only the cuts near it. Each piece gives one character of a
signature; signatures of compatible block sizes are compared by edit distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.tables import read_table

CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Longest signature, and the smallest expected distance between cuts.
LONGEST, SMALLEST_BLOCK = 64, 3
ROLLING = 7

_CODES = np.frombuffer(CHARACTERS.encode(), np.uint8)


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """A hash of the last seven bytes at every position."""
    values = np.zeros(len(data), np.uint32)
    codes = data.astype(np.uint32) + np.uint32(1)
    for back in range(min(ROLLING, len(data))):
        values[back:] = values[back:] + codes[: len(data) - back] * np.uint32(pow(0x9E3779B1, back + 1, 1 << 32))
    return (values ^ (values >> np.uint32(15))) * np.uint32(0x85EBCA6B)


def signature(rolled: np.ndarray, block: int) -> str:
    """One character per piece, where pieces end at about one position in ``block``.

    Pieces beyond the longest signature count as one, so every byte has its say.
    """
    if not len(rolled):
        return ""
    cuts = np.flatnonzero((rolled >> np.uint32(3)) % block == block - 1)[: LONGEST - 1] + 1
    starts = np.concatenate([[0], cuts[cuts < len(rolled)]])
    sums = np.add.reduceat(rolled.astype(np.uint64), starts)
    return _CODES[(sums * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(58)].tobytes().decode()


def fingerprint(text: str | None) -> str:
    """``block:signature:signature at twice the block`` of a whole text; null counts as empty."""
    rolled = rolling_hash(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8))
    block = SMALLEST_BLOCK
    while block * LONGEST < len(rolled):
        block *= 2
    own = signature(rolled, block)
    while block > SMALLEST_BLOCK and len(own) < LONGEST // 2:
        block //= 2
        own = signature(rolled, block)
    return f"{block}:{own}:{signature(rolled, 2 * block)}"


def edit_distances(a: list[str], b: list[str]) -> np.ndarray:
    """Edit distance of each pair of signatures, all pairs side by side.

    A column of the distance table is kept as the bits of two 64-bit numbers,
    where it rises and where it falls, which a signature just fits.
    """
    rows, one = np.arange(len(a)), np.uint64(1)
    m, n = (np.array([len(s) for s in x], np.int64) for x in (a, b))
    x, y = (np.zeros((len(a), LONGEST), np.int64) for _ in range(2))
    for codes, strings in ((x, a), (y, b)):
        for row, s in enumerate(strings):
            codes[row, : len(s)] = np.frombuffer(s.encode(), np.uint8)
    places = np.zeros((len(a), 128), np.uint64)
    for i in range(LONGEST):
        has = i < m
        places[rows[has], x[has, i]] |= one << np.uint64(i)
    rises, falls = np.full(len(a), ~np.uint64(0)), np.zeros(len(a), np.uint64)
    last = one << np.maximum(m - 1, 0).astype(np.uint64)
    distance = m.copy()
    for j in range(LONGEST):
        equal = places[rows, y[:, j]]
        vertical = equal | falls
        horizontal = (((equal & rises) + rises) ^ rises) | equal
        up, down = falls | ~(horizontal | rises), rises & horizontal
        distance += (j < n) * (((up & last) > 0).astype(np.int64) - ((down & last) > 0))
        up, down = (up << one) | one, down << one
        rises, falls = down | ~(vertical | up), up & vertical
    return np.where(m == 0, n, distance)


def likeness(a: list[str], b: list[str]) -> np.ndarray:
    """Likeness from 0 to 1 of each pair of fingerprints; 0 where block sizes are not compatible."""
    pairs: tuple[list, list, list] = ([], [], [])
    for row, (left, right) in enumerate(zip(a, b)):
        (block, *own), (other, *theirs) = left.split(":"), right.split(":")
        ratio = int(block) / int(other)
        for i, j in {1: ((0, 0), (1, 1)), 2: ((0, 1),), 0.5: ((1, 0),)}.get(ratio, ()):
            for out, value in zip(pairs, (row, own[i], theirs[j])):
                out.append(value)
    rows, left, right = pairs
    longest = np.array([max(len(x), len(y), 1) for x, y in zip(left, right)])
    best = np.zeros(len(a))
    if rows:
        np.maximum.at(best, rows, 1 - edit_distances(left, right) / longest)
    return best


def with_next_text(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Lay documents out so that each one is followed by the next in ascending ``doc_id``.

    The ids are cut into ranges, each sorted on its own. A copy of the first
    document of a range, marked ``tail``, closes the range before it, and that
    of the first range closes the last; so no range needs to see another one.
    Null ids come first, equal ids in the order of their texts.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).cast("long").alias("_key"))
    cuts = np.unique(rows.approxQuantile("_key", [i / ranges for i in range(1, ranges)], 0.2 / ranges)).astype(np.int64)

    @F.arrow_udf("int")
    def range_of(key: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, key.to_numpy(zero_copy_only=False), side="right"), pa.int32())

    firsts = rows.select("_key").withColumn("_range", range_of("_key")).groupBy("_range").agg(F.min("_key").alias("_first"))
    starts = np.array(sorted(r["_first"] for r in firsts.collect()), np.int64)

    @F.arrow_udf("array<struct<range:int,tail:boolean>>")
    def places(key: pa.Array) -> pa.Array:
        keys = key.to_numpy(zero_copy_only=False)
        own = np.searchsorted(starts, keys, side="right") - 1
        out = []
        for at, first in zip(own.tolist(), (starts[own] == keys).tolist()):
            out.append([(at, False), ((at - 1) % len(starts), True)] if first else [(at, False)])
        return pa.array([[{"range": r, "tail": t} for r, t in x] for x in out], _PLACES)

    placed = rows.select("*", F.explode(places("_key")).alias("_at")).select("doc_id", "text", "_key", "_at.range", "_at.tail")
    return placed.repartition("range").sortWithinPartitions("range", "tail", "_key", "text")


_PLACES = pa.list_(pa.struct([("range", pa.int32()), ("tail", pa.bool_())]))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each document and of its edited text, from documents in order."""
    before: tuple | None = None
    for batch in batches:
        out: list[tuple] = []
        for doc, text, at, tail in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "range", "tail"))):
            text = text or ""
            if tail and (before is None or before[3]):
                continue
            own = fingerprint(text)
            if before is not None and before[2] == at and not before[3]:
                out.append(_edited(before, text, own))
            before = (doc, text, at, tail, own)
        yield _compared(out)


def _edited(before: tuple, following: str, following_print: str) -> tuple:
    doc, text, _, _, own = before
    half = len(text) // 2
    edited = text[: len(text) - half] + following[:half]
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return doc, len(text), digest, own, fingerprint(edited), following_print


def _compared(rows: list[tuple]) -> pa.RecordBatch:
    doc, size, digest, own, edited, following = (list(c) for c in zip(*rows)) if rows else ([] for _ in range(6))
    columns = [
        pa.array(doc, pa.int64()), pa.array(size, pa.int64()), *(pa.array(c, pa.string()) for c in (digest, own, edited)),
        pa.array(likeness(own, edited), pa.float64()), pa.array(likeness(own, following), pa.float64()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in COMPARED])


COMPARED = (
    "doc_id long", "n_chars long", "edited_sha256 string", "fingerprint string", "edited_fingerprint string",
    "near_edited double", "near_next double",
)


def fingerprints(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint`` to every row; a column of that name is replaced."""

    @F.arrow_udf("string")
    def sign(text: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t) for t in text.to_pylist()], pa.string())

    return docs.withColumn("fingerprint", sign(F.col("text")))


def edit_robustness(docs: DataFrame) -> DataFrame:
    """How fingerprints hold up when half of a text is replaced by the next document's beginning.

    Per document: its length, the digest and fingerprint of the edited text, and
    the likeness of its own fingerprint to that one and to the next document's.
    The last document is followed by the first; a single one by itself. Null
    texts count as empty. Only ``doc_id`` and ``text`` are read.
    """
    return with_next_text(docs).mapInArrow(_compare, ", ".join(COMPARED))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with its edited text and the next document."""
    return edit_robustness(read_table(spark, data_dir, "documents", "doc_id", "text"))
