"""Mixing of sources to target weights by proportionate-fair (Pfair) scheduling.

The documents of each source are dealt into blocks of equal size. A source with
weight w may run its k-th block from slot floor((k-1)/w) on and must have run it
by slot ceil(k/w); serving the earliest deadline first meets all of these
windows, so at every slot each source is less than one block away from its
exact share.

The windows follow from the exact weights, however long the mix gets. One task
lays out the blocks, which are few next to the documents. When a source has run
out, the others share its slots in the ratio of their weights: every document
gets exactly one place.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import numbered
from tessera.tables import read_table

#: Documents in a block.
BLOCK_DOCS = 64
#: Weights are held as whole parts of this, so fine that no mix is long enough to show it.
WEIGHT_PARTS = 1 << 40
#: Blocks in a batch of the schedule.
BATCH_BLOCKS = 1 << 16


def scheduled(blocks: list[int], weights: list[int]) -> Iterator[tuple[int, int]]:
    """Source and number of the block in each slot, earliest deadline first among the released blocks.

    Source ``s`` has ``blocks[s]`` blocks. The windows start anew, without it,
    at the slot where a source would next be served but has no block left.
    """
    done, slot = [0] * len(blocks), 0
    while active := [s for s, n in enumerate(blocks) if done[s] < n]:
        total, start, first = sum(weights[s] for s in active), slot, list(done)
        coming = [(0, s) for s in active]
        waiting: list[tuple[int, int]] = []
        while True:
            while coming and coming[0][0] <= slot - start:
                _, s = heapq.heappop(coming)
                if done[s] == blocks[s]:
                    break
                heapq.heappush(waiting, (-(-(done[s] - first[s] + 1) * total // weights[s]), s))
            else:
                _, s = heapq.heappop(waiting)
                yield s, done[s]
                done[s] += 1
                slot += 1
                heapq.heappush(coming, ((done[s] - first[s]) * total // weights[s], s))
                continue
            break


def period_slots(blocks: list[int]) -> list[tuple[int, int]]:
    """(source, block) per slot where each source's weight is its number of blocks, so that all end together."""
    return list(scheduled(blocks, blocks))


def whole_weights(weights: list[float]) -> list[int]:
    """Whole numbers in the ratio of the weights, each at least 1."""
    total = sum(weights)
    return [max(1, round(w / total * WEIGHT_PARTS)) for w in weights]


def balanced_weights(sizes: Mapping[str | None, int], exponent: float = 0.5) -> dict[str | None, float]:
    """Weights that damp large sources: size to the power ``exponent``."""
    return {source: n**exponent for source, n in sizes.items()}


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Give every document its place in the mix: ``slot`` (of its block) and ``place`` (in the block).

    ``weights`` names the target weight of each source; a source that it does
    not name gets the smallest one, and without it large sources are damped by
    ``balanced_weights``. A null source is a source of its own. The order within
    a source is a repeatable shuffle by ``doc_id``. All columns pass, those
    named ``slot`` and ``place`` are replaced. An empty table stays empty.

    The driver sees one count per source; a task schedules the blocks.
    """
    spark = docs.sparkSession
    # A struct is never null, so that documents without a source are counted and joined like others.
    rows = docs.withColumn("_source", F.to_json(F.struct(F.col("source"))))
    counts = {r["_source"]: (r["source"], r["n"]) for r in rows.groupBy("_source", "source").agg(F.count(F.lit(1)).alias("n")).collect()}
    names = sorted(counts)
    sizes = {counts[k][0]: counts[k][1] for k in names}
    targets = dict(weights) if weights else balanced_weights(sizes)
    least = min(targets.values(), default=1.0)
    rates = whole_weights([targets.get(s, least) for s in sizes]) if sizes else []
    blocks = [-(-n // block_docs) for n in sizes.values()]

    def schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (i for batch in batches for i in batch.column(0).to_pylist()):
            order = scheduled(blocks, rates)
            while part := list(islice(order, BATCH_BLOCKS)):
                columns = [[names[s] for s, _ in part], [k for _, k in part], range(start, start + len(part))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["_name", "_nth", "_at"])
                start += len(part)

    # One row per block: its slot. Documents then find their block by an equality join.
    slots = spark.range(0, 1, 1, 1).mapInArrow(schedule, "_name string, _nth long, _at long")
    spread = F.xxhash64("doc_id", F.lit("mix"))
    placed = numbered(rows, "_source", spread, "_number").withColumn("_block", F.floor(F.col("_number") / block_docs))
    joined = placed.join(slots, (F.col("_source") == F.col("_name")) & (F.col("_block") == F.col("_nth")))
    mixed = joined.withColumn("slot", F.col("_at")).withColumn("place", (F.col("_number") % block_docs).cast("int"))
    return mixed.drop("_source", "_number", "_block", "_name", "_nth", "_at")


def in_mixed_order(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """``docs`` with their columns as they are, laid out in mixed order: written files follow the mix."""
    mixed = mix_sources(docs.select("doc_id", "source", F.struct(*docs.columns).alias("_all")), weights)
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return mixed.repartitionByRange(parts, "slot").sortWithinPartitions("slot", "place").select("_all.*")


def with_position(docs: DataFrame) -> DataFrame:
    """Add ``position``, which numbers the rows of files written from ``in_mixed_order`` in their order, from 0.

    Readers take files in any order, so the mix lasts only as a column. ``docs``
    must be read directly from those files; a column of that name is replaced.
    """
    name = F.col("_metadata.file_name")
    files = docs.groupBy(name.alias("_name")).agg(F.count(F.lit(1)).alias("_rows"))
    # Files are named by partition, and by a counter where a partition has several.
    order = [F.regexp_extract("_name", pattern, 1).try_cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)")]
    before = F.sum("_rows").over(Window.orderBy(*order)) - F.col("_rows")
    starts = files.select("_name", before.alias("_before"))
    rows = docs.select("*", name.alias("_file"), F.col("_metadata.row_index").alias("_row"))
    placed = rows.join(F.broadcast(starts), F.col("_file") == F.col("_name"))
    return placed.withColumn("position", F.col("_before") + F.col("_row")).drop("_file", "_row", "_name", "_before")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "source")
    return mix_sources(docs).select("doc_id", "source", "slot", "place")
