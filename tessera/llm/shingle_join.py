"""Near-duplicate documents: a Jaccard join over word shingles with a count-vector R-tree.

Shingles are hashed into groups, and a document becomes the point of its group
counts. Two documents cannot share more shingles than the sum of the smaller
count of each group. An R-tree over the points applies this bound to whole
boxes first, then to pairs; pairs that pass are verified on their shingles.

On a cluster the work is dealt in three steps:

1. Documents with equal shingle sets become one. The rest are blocked by
   min-hash bands, chosen so that a pair at the threshold shares no block with
   a chance below 1e-10. Pairs within the bound in a block connect documents
   to families; a block passes on a forest, not its pairs.
2. The texts of each family meet and are verified. A large family is cut into
   chunks, and each pair of chunks is a task of its own.
3. Verified links are joined to components over the whole table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import slices
from tessera.llm.components import connected_components, local_roots
from tessera.session import checkpoint_root
from tessera.tables import read_table

#: Groups of the points that travel with the blocks, and of those that are made to verify a family.
GROUPS, FINE_GROUPS = 32, 256
#: Documents that one verifying task compares at most with each other, as two chunks of a family.
CHUNK = 128
#: A block beyond this many documents connects all of them without looking at their points.
LARGE_BLOCK = 4096
_FULL = np.iinfo(np.uint16).max


def shingle_sets(text: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of the word shingles of each text.

    Words are runs without white space, A-Z lower-cased. A text with fewer
    words is one shingle; a null text and one without words have none.
    """
    for part in slices(text):
        split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(part.fill_null(""))))
        flat = split.flatten().dictionary_encode()
        table = np.array([xxhash.xxh64_intdigest(w) if w else 0 for w in flat.dictionary.to_pylist()], np.uint64)
        codes = table[flat.indices.to_numpy(zero_copy_only=False)]
        start = 0
        for n in pc.list_value_length(split).to_pylist():
            own = codes[start : start + n]
            start += n
            if n == 1 and own[0] == 0:
                yield own[:0]
                continue
            size = min(words, n)
            mixed = np.full(n - size + 1, size, np.uint64)
            for i in range(size):
                mixed = scramble(mixed * np.uint64(31) + own[i : n - size + 1 + i])
            yield np.unique(mixed)


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def group_counts(shingles: np.ndarray, groups: int) -> np.ndarray:
    return np.bincount((shingles >> np.uint64(40)).astype(np.int64) % groups, minlength=groups)


def band_shape(percent: int) -> tuple[int, int]:
    """Number of min-hash bands and rows in each that lose a pair at the threshold with a chance below 1e-10."""
    rows = 4 if percent < 85 else 6
    return math.ceil(math.log(1e-10) / math.log(1 - (percent / 100) ** rows)), rows


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band, made of the smallest values of ``rows`` hash functions."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 32, (bands * rows, 1), np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, (bands * rows, 1), np.uint32)
    low = shingles.astype(np.uint32)
    least = np.full(bands * rows, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(low), 2048):
        least = np.minimum(least, (low[i : i + 2048] * factors + shifts).min(1))
    keys = np.arange(bands, dtype=np.uint64)
    for column in least.reshape(bands, rows).T:
        keys = scramble(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def may_link(overlap: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with this overlap and this sum of sizes reach the Jaccard threshold."""
    return overlap * (100 + percent) >= percent * sizes


def tree_pairs(counts: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """All pairs of points within the bound, found by joining an R-tree with itself.

    The tree is packed: points are ordered by halving on the coordinate of
    widest spread, and a box of level l covers 2**l neighbours in that order.
    """
    order = _packed(counts, np.arange(len(sizes)))
    high, low = [counts[order]], [sizes[order]]
    while len(low[-1]) > 1:
        starts = np.arange(0, len(low[-1]), 2)
        high.append(np.maximum.reduceat(high[-1], starts))
        low.append(np.minimum.reduceat(low[-1], starts))
    pairs = np.zeros((1, 2), np.int64)
    for level in range(len(low) - 2, -1, -1):
        children = (2 * pairs[:, None, :] + np.array([[0, 0], [0, 1], [1, 0], [1, 1]])).reshape(-1, 2)
        a, b = children.T
        children = children[(a <= b) & (b < len(low[level]))]
        kept = []
        for i in range(0, len(children), 1 << 14):
            a, b = children[i : i + (1 << 14)].T
            shared = np.minimum(high[level][a], high[level][b]).sum(1)
            kept.append(children[i : i + (1 << 14)][may_link(shared, low[level][a] + low[level][b], percent)])
        pairs = np.concatenate([*kept, np.zeros((0, 2), np.int64)])
    return order[pairs[pairs[:, 0] < pairs[:, 1]]]


def _packed(counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    if len(rows) <= 8:
        return rows
    own = counts[rows]
    widest = np.argmax(own.max(0) - own.min(0))
    rows = rows[np.argsort(own[:, widest], kind="stable")]
    half = 1 << ((len(rows) - 1).bit_length() - 1)
    return np.concatenate([_packed(counts, rows[:half]), _packed(counts, rows[half:])])


def block_pairs(key: np.ndarray, counts: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Pairs within the bound that share a key; ``key`` is sorted. Small blocks are compared side by side."""
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    lengths = np.diff(np.append(starts, len(key)))
    found = []
    small = np.repeat(lengths <= 8, lengths)
    for apart in range(1, 8):
        a = np.flatnonzero((key[apart:] == key[:-apart]) & small[apart:])
        shared = np.minimum(counts[a], counts[a + apart]).sum(1)
        a = a[may_link(shared, sizes[a] + sizes[a + apart], percent)]
        found.append(np.stack([a, a + apart], axis=1))
    for start, length in zip(starts[lengths > 8], lengths[lengths > 8]):
        own = slice(start, start + length)
        found.append(start + tree_pairs(counts[own], sizes[own], percent))
    return np.concatenate(found)


def _link_blocks(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Connect the documents of each block; the input is sorted by key and may cut a block anywhere."""
    held: tuple | None = None
    large, hub = None, None
    for batch in batches:
        key, node, size = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "doc_id", "n_shingles"))
        points = np.frombuffer(b"".join(batch.column("counts").to_pylist()), np.uint16).reshape(-1, GROUPS).astype(np.int64)
        points[points == _FULL] = 1 << 40
        rows = (key, node, size, points)
        if large is not None:
            same = int(np.searchsorted(key, large, side="right"))
            yield _edges(node[:same], np.full(same, hub))
            rows = tuple(x[same:] for x in rows)
        if held is not None:
            rows = tuple(np.concatenate(x) for x in zip(held, rows))
        if not len(rows[0]):
            continue
        last = int(np.searchsorted(rows[0], rows[0][-1]))
        yield _block_forest(tuple(x[:last] for x in rows), percent)
        held, large = tuple(x[last:] for x in rows), None
        if len(held[0]) > LARGE_BLOCK:
            large, hub = held[0][0], held[1][0]
            yield _edges(held[1], np.full(len(held[1]), hub))
            held = None
    if held is not None:
        yield _block_forest(held, percent)


def _block_forest(rows: tuple, percent: int) -> pa.RecordBatch:
    key, node, size, points = rows
    pairs = block_pairs(key, points, size, percent) if len(key) else np.zeros((0, 2), np.int64)
    return _edges(*local_roots(node[pairs[:, 0]], node[pairs[:, 1]]))


def _edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    apart = a != b
    return pa.RecordBatch.from_arrays([pa.array(a[apart], pa.int64()), pa.array(b[apart], pa.int64())], names=["a", "b"])


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each shingle set the first one that it is connected with by verified links."""
    sizes = np.array([len(s) for s in sets])
    points = np.array([group_counts(s, FINE_GROUPS) for s in sets])
    root = np.arange(len(sets))
    for a, b in tree_pairs(points, sizes, percent):
        if root[a] != root[b]:
            shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if may_link(shared, sizes[a] + sizes[b], percent):
                low, high = sorted((root[a], root[b]))
                root[root == high] = low
    return root


def _verify(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Verified links of each task of a family; the input is sorted by task."""
    held: list[tuple] = []
    for batch in batches:
        tasks = zip(*(batch.column(c).to_pylist() for c in ("family", "i", "j")))
        found = zip(tasks, batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), words))
        nodes: list[int] = []
        roots: list[int] = []
        for row in found:
            if held and held[0][0] != row[0]:
                _collect(held, percent, nodes, roots)
                held = []
            held.append(row)
        yield _edges(np.array(nodes, np.int64), np.array(roots, np.int64))
    nodes, roots = [], []
    _collect(held, percent, nodes, roots)
    yield _edges(np.array(nodes, np.int64), np.array(roots, np.int64))


def _collect(held: list[tuple], percent: int, nodes: list[int], roots: list[int]) -> None:
    if len(held) > 1:
        ids = [row[1] for row in held]
        nodes += ids
        roots += [ids[r] for r in linked([row[2] for row in held], percent)]


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths; ``component_id`` is
    the smallest ``doc_id`` reachable by links, the document's own included.
    Null texts and texts without words have no shingles and link with nothing.
    Other columns are not read. ``doc_id`` is a whole number; rows that repeat
    one must agree in their text.
    """
    checkpoint_root(docs.sparkSession)
    bands, rows = band_shape(percent)

    @F.arrow_udf("n_shingles long, h1 long, h2 long, counts binary, keys array<long>")
    def sign(text: pa.Array) -> pa.Array:
        out = []
        for s in shingle_sets(text, words):
            points = np.minimum(group_counts(s, GROUPS), _FULL).astype(np.uint16)
            h1, h2 = (int(x.sum(dtype=np.uint64).view(np.int64)) for x in (s, scramble(s ^ np.uint64(0x9E3779B97F4A7C15))))
            out.append((len(s), h1, h2, points.tobytes(), band_keys(s, bands, rows)))
        n, h1, h2, counts, keys = zip(*out) if out else [()] * 5
        flat = np.concatenate([*keys, np.zeros(0, np.int64)])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * bands, pa.int32()), pa.array(flat, pa.int64()))
        columns = [*(pa.array(x, pa.int64()) for x in (n, h1, h2)), pa.array(counts, pa.binary()), lists]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "h1", "h2", "counts", "keys"])

    signed = docs.select("doc_id", sign(F.col("text")).alias("s")).select("doc_id", "s.*").checkpoint()
    same = ["n_shingles", "h1", "h2"]
    sets = signed.filter("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("doc_id"), F.first("counts").alias("counts"), F.first("keys").alias("keys")
    )
    blocks = sets.select(F.explode("keys").alias("key"), "doc_id", "n_shingles", "counts")
    near = blocks.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(lambda b: _link_blocks(b, percent), "a long, b long")
    families = connected_components(near).withColumnRenamed("component", "family")

    chunks = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    tasks = (
        families.join(chunks, "family")
        .withColumn("own", own)
        .select("node", "family", "own", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
        .select("node", "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    texts = docs.select("doc_id", "text").join(tasks, F.col("doc_id") == F.col("node")).drop("node")
    laid = texts.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j", "doc_id")
    links = connected_components(laid.mapInArrow(lambda b: _verify(b, words, percent), "a long, b long"))

    first = signed.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"))
    joined = first.join(links, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id")).checkpoint()
    found = signed.select("doc_id", *same).join(joined, same, "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each component; columns stay as they are."""
    found = near_duplicates(docs, words, percent)
    copies = found.filter("component_id < doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents", "doc_id", "text"), words=3, percent=90)
