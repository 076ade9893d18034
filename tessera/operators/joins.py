"""Join strategies the optimizer cannot pick on its own.

* ``lookup_join``: broadcast a lookup only after checking its row count, with
  a shuffle join beyond the bound.
* ``salted_left_join``: spread hot keys of a large left side over several
  tasks while the right side is replicated only for those hot keys.
* ``band_join``: match a value to the band whose [low, high) range holds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A broadcast lookup must stay far below executor memory; this many rows of a
# narrow dimension table is a few tens of megabytes at most.
DEFAULT_BROADCAST_ROWS = 1_000_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to a small ``lookup`` table, broadcasting it when its size is proven small.

    The lookup is counted first (a metadata-sized job for a dimension table).
    Within ``max_rows`` it is broadcast and ``df`` is never shuffled; beyond it
    the join falls back to Spark's shuffle join.
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        lookup = F.broadcast(lookup)
    return df.join(lookup, on=on, how=how)


def salted_left_join(
    large: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    hot_keys: DataFrame,
    salts: int = 16,
) -> DataFrame:
    """Left join where keys listed in ``hot_keys`` are split over ``salts`` tasks.

    Rows of ``large`` with a hot key get a salt from a hash of the whole row;
    the matching ``other`` rows are replicated once per salt. Cold keys keep
    salt 0 on both sides, so only hot keys pay the replication. The result
    equals ``large.join(other, on, "left")``.
    """
    on = list(on)
    hot = hot_keys.select(*on).distinct().withColumn("_hot", F.lit(True))
    left = large.join(F.broadcast(hot), on, "left")
    row_hash = F.xxhash64(*[F.col(c) for c in large.columns])
    left = left.withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("int")
    ).drop("_hot")
    right = other.join(F.broadcast(hot), on, "left")
    right = right.withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
        ),
    ).drop("_hot")
    return left.join(right, on + ["_salt"], "left").drop("_salt")


def heavy_keys(df: DataFrame, keys: Sequence[str], min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows; at most 1 / min_share of them exist.

    The total is summed from the per-key counts, so ``df`` is aggregated once
    (the scalar subquery reuses the same exchange).
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return counts.filter(F.col("_n") >= total * F.lit(min_share)).select(*keys)


def band_join(
    df: DataFrame,
    bands: DataFrame,
    value: str | Column,
    low: str = "low",
    high: str = "high",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join each row to the band with ``low <= value < high`` (a null ``high`` is unbounded).

    Bands are a short parameter table, broadcast after a size check, so the
    range condition runs as a broadcast nested-loop join without shuffling ``df``.
    """
    v = F.col(value) if isinstance(value, str) else value
    if bands.limit(max_rows + 1).count() <= max_rows:
        bands = F.broadcast(bands)
    cond = (v >= bands[low]) & (bands[high].isNull() | (v < bands[high]))
    return df.join(bands, cond, "inner")
