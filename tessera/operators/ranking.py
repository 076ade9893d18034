"""Ranking rows within groups: top-n per key and total orders with positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of every group of ``keys`` in ``order``, numbered from 1.

    ``order`` must end in a unique tie-breaker so that the result is
    deterministic. Spark plans ``row_number() <= n`` with a partial
    ``WindowGroupLimit`` before the shuffle, so a large group sends at most
    ``n`` rows per map task instead of all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank_col) <= n)


def global_top(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of the whole table in ``order``, with a 1-based rank.

    ``orderBy().limit()`` becomes a per-partition top-n and a final merge of
    at most ``n`` rows per partition; the rank is numbered on that small result.
    """
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def position_in_order(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number every row by its place in a total order, without funnelling rows into one task.

    The table is range-partitioned and sorted on ``order``, then checkpointed
    so that the sampled range boundaries stay fixed. Each row's position is
    its index inside its partition plus the row count of all earlier
    partitions; only those per-partition counts (one row per partition) are
    gathered and broadcast back. ``order`` must end in a unique key.
    """
    from tessera.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    laid_out = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    laid_out = laid_out.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    # monotonically_increasing_id packs (partition index << 33) + index within partition.
    part = F.shiftright(F.col("_mid"), 33)
    index = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = laid_out.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    placed = laid_out.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    placed = placed.withColumn(name, F.col("_offset") + index + F.lit(1))
    return placed.drop("_mid", "_part", "_offset")
