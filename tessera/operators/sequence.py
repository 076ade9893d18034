"""Ordered scans within a group that stay balanced when one group is huge.

A window ``partitionBy(key).orderBy(time)`` sends every row of a key to one
task; a crawler holding a third of a log would then sort terabytes alone.
Here rows are windowed per (key, time bucket) instead, and the few values
that cross bucket borders are carried over through a per-(key, bucket)
summary. That summary has one row per key and bucket, so ordering it per key
is cheap even for the hottest key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(ts: str, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000))


def with_previous(
    df: DataFrame,
    key: str | Sequence[str],
    ts: str,
    tiebreak: str,
    carry: Sequence[str],
    prefix: str = "prev_",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``prev_<c>`` for every ``c`` in ``carry``: the value on the row just before, per ``key``
    (one column or several, none of them null).

    Rows are ordered by (``ts``, ``tiebreak``); ``tiebreak`` must be unique
    within a key. The first row of a key gets nulls.
    """
    keys = [key] if isinstance(key, str) else list(key)
    bucketed = df.withColumn("_bucket", time_bucket(ts, bucket_seconds))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(ts, tiebreak)
    fields = list(dict.fromkeys([ts, tiebreak, *carry]))
    # Struct comparison follows field order, so the max of a bucket is its last row.
    order_struct = F.struct(*[F.col(c) for c in fields])
    staged = bucketed.withColumn("_prev", F.lag(order_struct).over(inner))
    # Last row of every (key, bucket), then the last row of the key's previous non-empty bucket.
    last = bucketed.groupBy(*keys, "_bucket").agg(F.max(order_struct).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.select(*keys, "_bucket", F.lag("_last").over(across).alias("_carry"))
    joined = staged.join(carried, [*keys, "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.select(*df.columns, *[prev[c].alias(f"{prefix}{c}") for c in fields])


def running_max(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    value: str,
    name: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``name``: the max of ``value`` over all rows of the key up to and including this row."""
    bucketed = df.withColumn("_bucket", time_bucket(ts, bucket_seconds))
    inner = Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    staged = bucketed.withColumn("_within", F.max(value).over(inner))
    per_bucket = bucketed.groupBy(key, "_bucket").agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(key, "_bucket", F.max("_bmax").over(before).alias("_carry"))
    joined = staged.join(carried, [key, "_bucket"], "left")
    return joined.select(*df.columns, F.greatest("_within", "_carry").alias(name))
