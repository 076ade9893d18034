"""What several corpus jobs share: the label split, bounded training samples, row numbering."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Text bytes that a worker holds in numpy form at a time, so that its memory does not follow the batch size.
SLICE_BYTES = 4 << 20


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the documents whose labels no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def slices(text: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a text column with about ``limit`` bytes each, whole texts at least."""
    start, held = 0, 0
    for i, size in enumerate(pc.binary_length(text).fill_null(0).to_pylist()):
        if held and held + size > limit:
            yield text.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(text):
        yield text.slice(start)


def sampled_ids(rows: DataFrame, label: str, per_label: int, id_col: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, chosen by a hash of their id, so a rerun chooses the same ones."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))])
    h = F.xxhash64(F.col(id_col), F.lit("sample"))
    uniform = F.pmod(h, F.lit(1 << 30)) / float(1 << 30)
    return rows.filter(uniform < share[F.col(label)])


def passage(chars: int, id_col: str = "doc_id") -> Column:
    """At most ``chars`` characters of ``text`` as ``passage``, from where a hash of the id says."""
    room = F.greatest(F.length("text") - chars, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64(F.col(id_col), F.lit("start")), room) + 1).cast("int")
    return F.substring(F.col("text"), start, F.lit(chars)).alias("passage")


def sampled_passages(docs: DataFrame, label: str, per_label: int, passage_chars: int = 2000) -> DataFrame:
    """A passage of about ``per_label`` documents of each value of ``label``.

    What a driver-side fit receives is bounded by the number of labels alone.
    """
    return sampled_ids(docs, label, per_label).select(passage(passage_chars), label)


def numbered(df: DataFrame, key: str, spread: Column, name: str, rows_per_task: int = 100_000) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, in an order that ``spread`` decides.

    ``spread`` is a hash of the row. Each key is cut into a bucket per shuffle
    partition, or more for very large tables; a row's number is its place in its bucket plus the
    sizes of the buckets before it, so a key with a third of all rows is
    numbered by many tasks.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, -(-df.count() // rows_per_task))
    rows = df.withColumn("_spread", spread).withColumn("_bucket", F.pmod("_spread", F.lit(buckets)))
    sizes = rows.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.partitionBy(key).orderBy("_bucket")) - F.col("_size")
    offsets = sizes.select(F.col(key).alias("_key"), F.col("_bucket").alias("_b"), before.alias("_before"))
    place = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy("_spread"))
    placed = rows.withColumn("_place", place)
    joined = placed.join(offsets, placed[key].eqNullSafe(F.col("_key")) & (F.col("_bucket") == F.col("_b")))
    return joined.withColumn(name, F.col("_before") + F.col("_place") - 1).drop(
        "_spread", "_bucket", "_key", "_b", "_before", "_place"
    )
