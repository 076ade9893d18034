"""How closely the surroundings of a network's nodes are linked with one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.videos import LATEST_SNAPSHOTS_SQL, edges_of, latest_snapshots
from tessera.session import checkpoint_root


def neighbour_density(links: DataFrame) -> DataFrame:
    """``node``, ``neighbours``, ``triangles`` and ``density`` for every node of ``links`` (columns ``a``, ``b``).

    Direction, repeated links and links of a node to itself don't matter. Every
    link is held by the end with fewer neighbours. A node then holds at most
    about the square root of twice the number of links, however many nodes
    name it, and each triangle is found once, from the end that holds two of its sides.
    """
    checkpoint_root(links.sparkSession)
    pairs = links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    degrees = ends.groupBy("node").agg(F.count(F.lit(1)).alias("neighbours")).checkpoint()
    sized = pairs.join(degrees.toDF("a", "n_a"), "a").join(degrees.toDF("b", "n_b"), "b")
    a, b = F.struct(F.col("n_a").alias("n"), F.col("a").alias("id")), F.struct(F.col("n_b").alias("n"), F.col("b").alias("id"))
    held = sized.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).checkpoint()
    sides = held.select(F.col("low.id").alias("x"), F.col("high").alias("y"))
    open_pairs = sides.join(sides.withColumnRenamed("y", "z"), "x").filter("y < z").select("x", F.col("y.id").alias("y"), F.col("z.id").alias("z"))
    closed = open_pairs.join(held.select(F.col("low.id").alias("y"), F.col("high.id").alias("z")), ["y", "z"])
    triangles = closed.select(F.explode(F.array("x", "y", "z")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    found = degrees.join(triangles, "node", "left").fillna(0, ["triangles"])
    possible = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return found.withColumn("density", F.when(F.col("neighbours") > 1, F.col("triangles") / possible))


def video_neighbour_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every video named in or holding a related list, how many of its neighbours are neighbours of each other."""
    edges = edges_of(latest_snapshots(spark, data_dir, "video_id", "related"))
    links = edges.select(F.col("video_id").alias("a"), F.col("related_id").alias("b"))
    return neighbour_density(links).withColumnRenamed("node", "video_id")


VIDEO_NEIGHBOUR_DENSITY_SQL = f"""
WITH edges AS (SELECT video_id, unnest(related) AS related_id FROM ({LATEST_SNAPSHOTS_SQL})),
near AS (
  SELECT video_id AS a, related_id AS b FROM edges WHERE video_id <> related_id
  UNION SELECT related_id, video_id FROM edges WHERE video_id <> related_id),
sizes AS (SELECT a, count(*) AS n FROM near GROUP BY 1),
closed AS (
  SELECT x.a, count(*) AS t FROM near x JOIN near y ON x.a = y.a AND x.b < y.b JOIN near z ON z.a = x.b AND z.b = y.b GROUP BY 1)
SELECT s.a AS video_id, n AS neighbours, coalesce(t, 0) AS triangles,
       CASE WHEN n > 1 THEN coalesce(t, 0) / (n * (n - 1) / 2) END AS density
FROM sizes s LEFT JOIN closed c ON c.a = s.a
"""
