"""Intervals of time: joins by overlap, and how many are open at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def _bin(ts: str | Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def overlap_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_span: tuple[str, str], right_span: tuple[str, str], bin_seconds: int = 6 * HOUR
) -> DataFrame:
    """Pairs of rows with equal ``on`` whose half-open intervals share an instant, each pair once.

    Both sides are laid into every time bin that they touch and joined on the
    bin as well, so Spark can use a hash or merge join and a hot key is spread
    over time. A pair that meets in several bins is kept in the first of them.
    """

    def laid(df: DataFrame, span: tuple[str, str], name: str) -> DataFrame:
        first, last = _bin(span[0], bin_seconds), _bin(F.col(span[1]) - F.expr("interval 1 microsecond"), bin_seconds)
        real = df.filter(F.col(span[0]) < F.col(span[1]))
        return real.withColumn(name, first).withColumn("_bin", F.explode(F.sequence(first, last)))

    joined = laid(left, left_span, "_left").join(laid(right, right_span, "_right"), [*on, "_bin"])
    meets = (F.col(left_span[0]) < F.col(right_span[1])) & (F.col(right_span[0]) < F.col(left_span[1]))
    return joined.filter(meets & (F.col("_bin") == F.greatest("_left", "_right"))).drop("_bin", "_left", "_right")


def open_counts(changes: DataFrame, key: str, at: str, change: str, bin_seconds: int = HOUR) -> DataFrame:
    """``key``, ``at`` and ``open``: how many intervals are open from each instant of change on.

    ``changes`` holds +1 where an interval opens and -1 where it closes; what
    happens at one instant counts together. Instants are swept within time
    bins, and each bin starts from the sum of all bins before it, so a hot key is
    swept by many tasks.
    """
    instants = changes.groupBy(key, at).agg(F.sum(change).alias("_change")).withColumn("_bin", _bin(at, bin_seconds))
    within = Window.partitionBy(key, "_bin").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = instants.groupBy(key, "_bin").agg(F.sum("_change").alias("_sum"))
    carried = bins.select(key, "_bin", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carried"))
    swept = instants.withColumn("_within", F.sum("_change").over(within)).join(carried, [key, "_bin"])
    return swept.select(key, at, (F.col("_carried") + F.col("_within")).alias("open"))
