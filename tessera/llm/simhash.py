"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's fingerprint has 64 bits; each is the majority vote of its shingles'
hashes. Fingerprints that differ in few bits link their documents.

Different fingerprints are laid into cells by the number of ones in each part
of their bits. Two that differ in r bits have counts that differ by r at most
over all parts, so a cell meets only the cells within that radius. A cell is cut
into tiles of bounded size, and each pair of tiles is one unit of work: exclusive
or of all rows with all rows, and a count of the bits. No pair within the
radius is missed. More documents mean more parts, hence smaller cells.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import slices
from tessera.llm.components import connected_components, local_roots
from tessera.session import checkpoint_root
from tessera.tables import read_table

BITS = 64
SEED = 42
#: Fingerprints in a tile, about.
TILE = 16_384
#: A cell's number is its counts as digits of this base, more than any count.
BASE = BITS + 1
#: Fingerprints that a cell should hold on average before cells are made smaller.
FULL_CELL = 256
#: Comparisons made at a time.
STEP = 1 << 20


def fingerprints(text: pa.Array, words: int = 3) -> Iterator[np.ndarray]:
    """The fingerprints of the texts, a slice of them at a time.

    Words are runs without white space, A-Z lower-cased. Shingles count as often
    as they occur. A text with fewer words is one shingle; a null text and one
    without words have fingerprint 0.
    """
    for part in slices(text):
        split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(part.fill_null(""))))
        joined = pc.binary_join(split, " ")
        data = joined.buffers()[2]
        data = data.to_pybytes() if data else b""
        length = pc.binary_length(split.flatten()).to_numpy(zero_copy_only=False).astype(np.int64)
        size = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        after = np.cumsum(size)
        # One separator follows each word but the last of a text.
        start = np.cumsum(length + 1) - length - 1 - np.repeat(np.arange(len(size)), size)
        shingles = np.maximum(size - words + 1, 1)
        shingles[(size == 1) & (length[after - 1] == 0)] = 0
        doc = np.repeat(np.arange(len(size)), shingles)
        first = np.arange(len(doc)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + (after - size)[doc]
        last = np.minimum(first + words, after[doc]) - 1
        spans = zip(start[first].tolist(), (start[last] + length[last]).tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in spans), np.uint64, len(doc))
        yield majority(hashes, doc, shingles)


def majority(hashes: np.ndarray, doc: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Each document's fingerprint: the bits set in over half of its hashes. ``doc`` is sorted."""
    votes = np.zeros((len(shingles), BITS), np.int64)
    for i in range(0, len(hashes), STEP // BITS * 4):
        own, part = doc[i : i + STEP // BITS * 4], hashes[i : i + STEP // BITS * 4]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        votes[own[starts]] += np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
    return np.packbits(2 * votes > shingles[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def parts_for(count: int) -> int:
    """Into how many parts the bits are cut, so that cells stay full but no fuller than needed."""
    parts = 1
    while parts < 8 and count > FULL_CELL * (16.5 / (2 * parts) ** 0.5) ** (2 * parts):
        parts *= 2
    return parts


def cell_steps(parts: int, radius: int) -> list[int]:
    """Differences between the numbers of two cells whose counts differ by ``radius`` at most."""
    reach = range(-radius, radius + 1)
    near = (s for s in itertools.product(reach, repeat=parts) if sum(map(abs, s)) <= radius) if parts < 4 else _near(parts, radius)
    return sorted({sum(x * BASE**i for i, x in enumerate(s)) for s in near})


def _near(parts: int, radius: int) -> Iterator[list[int]]:
    """All vectors of whole numbers with a sum of sizes up to ``radius``."""
    moves = [(i, x) for i in range(parts) for x in (-1, 1)]
    for taken in range(radius + 1):
        for chosen in itertools.combinations_with_replacement(moves, taken):
            vector = [0] * parts
            for i, x in chosen:
                vector[i] += x
            yield vector


def cell(fingerprint: Column, parts: int) -> Column:
    """The number of a fingerprint's cell."""
    width = BITS // parts
    mask = F.lit(-1 if width == BITS else (1 << width) - 1).cast("long")
    counts = [F.bit_count(F.shiftrightunsigned(fingerprint, i * width).bitwiseAND(mask)).cast("long") for i in range(parts)]
    return sum((c * F.lit(BASE**i).cast("long") for i, c in enumerate(counts[1:], 1)), counts[0])


def tile_links(a: tuple, b: tuple | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest over the links between two tiles, or within one; a tile is its nodes and their fingerprints."""
    nodes, other = a, b or a
    rows = max(1, STEP // max(1, len(other[0])))
    found: list[tuple] = []
    for i in range(0, len(nodes[0]), rows):
        apart = np.bitwise_count(nodes[1][i : i + rows, None] ^ other[1][None, :])
        left, right = np.nonzero(apart <= radius)
        low, high = nodes[0][i + left], other[0][right]
        own = low != high
        if own.any():
            found.append(local_roots(low[own], high[own]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return local_roots(*(np.concatenate(x) for x in zip(*found)))


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of each unit of work; the input is sorted by ``unit`` and ``side``."""
    held = [np.zeros(0, np.int64)] * 4
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            new = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("unit", "side", "node", "fingerprint"))
            held = [np.concatenate(x) for x in zip(held, new)]
        unit = held[0]
        # The last unit may go on in the next batch.
        stop = len(unit) if batch is None else int(np.searchsorted(unit, unit[-1])) if len(unit) else 0
        starts = np.flatnonzero(np.concatenate([[True], unit[1:stop] != unit[: stop - 1]])) if stop else []
        roots: list[tuple] = [(np.zeros(0, np.int64),) * 2]
        for start, end in zip(starts, [*starts[1:], stop]):
            side, node, bits = (x[start:end] for x in held[1:])
            cut = int(np.searchsorted(side, 1))
            left, right = (node[:cut], bits[:cut].view(np.uint64)), (node[cut:], bits[cut:].view(np.uint64))
            # A unit with one side only compares a tile with itself.
            roots.append(tile_links(left, right if cut < len(side) else None, radius))
        held = [x[stop:] for x in held]
        a, b = (np.concatenate(x) for x in zip(*roots))
        yield pa.RecordBatch.from_arrays([pa.array(a[a != b], pa.int64()), pa.array(b[a != b], pa.int64())], names=["a", "b"])


def near_fingerprints(found: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all nodes whose fingerprints differ in ``radius`` bits or fewer.

    ``found`` has one ``node`` for each ``fingerprint``. Every node is sent once to each tile near its own.
    """
    parts = parts_for(found.count())
    rows = found.withColumn("cell", cell(F.col("fingerprint"), parts))
    sizes = rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles")).checkpoint()
    own = rows.join(sizes, "cell").withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")).drop("tiles")
    steps = F.array(*[F.lit(s).cast("long") for s in cell_steps(parts, radius)])
    meets = own.withColumn("step", F.explode(steps)).withColumn("near", F.col("cell") + F.col("step"))
    meets = meets.join(sizes.withColumnRenamed("cell", "near"), "near")
    meets = meets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    mine, theirs = F.struct("cell", "tile"), F.struct(F.col("near").alias("cell"), F.col("other").alias("tile"))
    units = meets.select(
        F.xxhash64(F.least(mine, theirs), F.greatest(mine, theirs)).alias("unit"),
        (mine > theirs).cast("int").alias("side"), "node", "fingerprint",
    )
    # Few bytes but much work: as many tasks as the session has shuffle partitions, whatever the size.
    tasks = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = units.repartition(tasks, "unit").sortWithinPartitions("unit", "side")
    return laid.mapInArrow(lambda batches: _compare(batches, radius), "a long, b long")


def simhash_duplicates(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    Documents link when their fingerprints differ in ``radius`` bits or fewer;
    ``component_id`` is the smallest ``doc_id`` reachable by links, the
    document's own included. Texts without words share fingerprint 0 and link
    like any other. Rows without a ``doc_id`` stay but name no component. Other
    columns are not read.
    """
    checkpoint_root(docs.sparkSession)

    @F.arrow_udf("long")
    def sign(text: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([*fingerprints(text, words), np.zeros(0, np.uint64)]).view(np.int64))

    signed = docs.select("doc_id", sign(F.col("text")).alias("fingerprint")).checkpoint()
    found = signed.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    links = connected_components(near_fingerprints(found, radius))
    classes = found.join(links, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return signed.join(classes, "fingerprint", "left").select("doc_id", digits, "component_id")


def document_simhashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents, and the components of those at most two bits apart."""
    return simhash_duplicates(read_table(spark, data_dir, "documents", "doc_id", "text"))
