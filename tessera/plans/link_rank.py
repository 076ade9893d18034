"""Ranking by links: how much a network leads to each of its nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.videos import edges_of, latest_snapshots
from tessera.session import checkpoint_root
from tessera.tables import read_table


def _numbered_links(numbered: DataFrame, links: DataFrame) -> DataFrame:
    """One row per node with links: its ``id`` and the ids it leads to."""
    ends = links.join(numbered.withColumnsRenamed({"node": "source"}), "source")
    ends = ends.select("id", "target").join(numbered.withColumnsRenamed({"node": "target", "id": "to"}), "target")
    return ends.groupBy("id").agg(F.collect_list("to").alias("targets"))


def link_rank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 9e-4) -> DataFrame:
    """``node`` and ``score`` for all ``nodes``, given distinct ``links`` (``source``, ``target``) between different nodes.

    A node passes ``damping`` of its score on, in equal parts over its links,
    or over all nodes if it has none; everyone receives the rest evenly, and
    scores average 1. Scores are recomputed from each other until none changes by more than
    e = tolerance (1 - damping) / (1 + tolerance) in a round. Then (1 + tolerance) times the scores
    would only fall in further rounds and (1 - tolerance) times them only rise,
    so the solution lies between: every score is within ``tolerance`` of it, as a share.

    To need fewer rounds, each starts from the mix of the last two whose changes are least by
    their squares, unless these changes add up to more than those of the last round alone.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    # Numbers are shorter than names, and every round sends all links.
    numbered = nodes.select("node", F.monotonically_increasing_id().alias("id")).checkpoint()
    ways = _numbered_links(numbered, links).checkpoint()
    start, new, change, old, old_change = (F.col(c) for c in ("start", "new", "change", "old", "old_change"))
    zero = F.lit(0.0)
    scores = numbered.join(ways.select("id", F.lit(False).alias("ends")), "id", "left").select(
        "id", F.coalesce("ends", F.lit(True)).alias("ends"), F.lit(1.0).alias("start"), zero.alias("old"), zero.alias("old_change")
    ).checkpoint()
    count, first = scores.count(), True
    while True:
        held = scores.filter("ends").agg(F.sum("start")).first()[0] or 0.0
        passed = ways.join(scores.select("id", "start"), "id")
        passed = passed.select(F.explode("targets").alias("id"), (start / F.size("targets")).alias("part"))
        gained = passed.groupBy("id").agg(F.sum("part").alias("gained"))
        given = (1 - damping) + damping * (F.coalesce("gained", zero) + held / max(1, count))
        scores = scores.join(gained, "id", "left").withColumn("new", given)
        scores = scores.select("id", "ends", "new", (new - start).alias("change"), "old", "old_change").checkpoint()
        turn = change - old_change
        largest, both, square = scores.agg(F.max(F.abs(change)), F.sum(turn * change), F.sum(turn * turn)).first()
        if (largest or 0.0) <= tolerance * (1 - damping) / (1 + tolerance):
            return numbered.join(scores, "id").select("node", new.alias("score"))
        back = 0.0 if first or not square else both / square
        mixed, plain = scores.agg(F.sum(F.abs(change - back * turn)), F.sum(F.abs(change))).first()
        back = back if mixed < plain else 0.0
        scores = scores.select("id", "ends", (new - back * (new - old)).alias("start"), new.alias("old"), change.alias("old_change"))
        first = False


def video_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos ranked by how much the network of related-video links leads to them."""
    edges = edges_of(latest_snapshots(spark, data_dir, "video_id", "related")).filter("related_id is not null")
    crawled = read_table(spark, data_dir, "video_crawls", "video_id")
    nodes = crawled.union(edges.select("related_id")).distinct().withColumnRenamed("video_id", "node")
    links = edges.filter("video_id <> related_id").select(F.col("video_id").alias("source"), F.col("related_id").alias("target"))
    return link_rank(nodes, links.distinct()).withColumnRenamed("node", "video_id")
