"""Repeatable samples chosen by key hash rather than by random draw."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_bucket(key: str | Column, buckets: int = 100) -> Column:
    """Bucket of a key: the MD5 of its decimal text, first 8 hex digits as an unsigned number, mod ``buckets``."""
    k = F.col(key) if isinstance(key, str) else key
    head = F.substring(F.md5(k.cast("string")), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)


def keyed_sample(df: DataFrame, key: str, percent: int, buckets: int = 100) -> DataFrame:
    """All rows whose key falls in the first ``percent`` of ``buckets`` hash buckets.

    Every row of a key is in or out together, the same keys are chosen on
    every run and at any data size, and the filter runs without a shuffle.
    """
    return df.filter(key_bucket(key, buckets) < F.lit(percent))
