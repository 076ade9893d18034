"""Exact quantiles of groups that no task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weighted_median(rows: DataFrame, key: str, value: str, weight: str, width: float = 0.001) -> DataFrame:
    """Per ``key``: number of ``rows``, summed ``weight``, and ``median``, the smallest value up to which half of the weight lies.

    Equal values are added up first. Values are then cut into ranges of
    ``width``, whose summed weights tell how much lies before each range, and only within
    a range are values put in order. Null is a key of its own; ``value`` and ``weight`` must not be null.
    """
    values = rows.groupBy(key, F.col(value).alias("_value")).agg(F.sum(weight).alias("_weight"), F.count(F.lit(1)).alias("_rows"))
    values = values.withColumn("_range", F.floor(F.col("_value") / width))
    ranges = values.groupBy(F.col(key).alias("_key"), F.col("_range").alias("_at")).agg(
        F.sum("_weight").alias("_weight_in"), F.sum("_rows").alias("_rows_in")
    )
    group = Window.partitionBy("_key")
    before = F.sum("_weight_in").over(group.orderBy("_at")) - F.col("_weight_in")
    ranges = ranges.select(
        "_key", "_at", before.alias("_before"), "_weight_in",
        F.sum("_weight_in").over(group).alias(weight), F.sum("_rows_in").over(group).alias("rows"),
    )
    # The one range in which the sum passes half of the weight.
    middle = ranges.filter((2 * F.col("_before") < F.col(weight)) & (2 * (F.col("_before") + F.col("_weight_in")) >= F.col(weight)))
    inside = values.join(middle, values[key].eqNullSafe(middle["_key"]) & (F.col("_range") == F.col("_at")))
    upto = F.col("_before") + F.sum("_weight").over(Window.partitionBy(key).orderBy("_value"))
    reached = inside.withColumn("_upto", upto).filter(2 * F.col("_upto") >= F.col(weight))
    return reached.groupBy(key).agg(F.first("rows").alias("rows"), F.first(weight).alias(weight), F.min("_value").alias("median"))
