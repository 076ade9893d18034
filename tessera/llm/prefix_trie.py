"""The trie of conversation beginnings, summed up by the Euler-tour technique.

Conversations that begin with the same turns share a node for each of these
turns. Every node becomes two arcs, one that enters its subtree and one that
leaves it, and each arc names the next one on a tour around the trie. Ranking
that list gives each arc its position, wherever it is stored, and a subtree is
what lies between its two arcs: its sums are differences of prefix sums.

Nodes are told apart by the exclusive or of hashes of their turns, each hashed
with its place. It can be carried along like a running sum, so that even one
very long conversation is read by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import position_in_order
from tessera.session import checkpoint_root

#: Turns of a conversation, or arcs of the tour, that one task reads in order.
BLOCK = 1 << 16
#: A list of at most this many arcs is ranked in one task, in about 100 MB.
SHORT_LIST = 1 << 20
#: One arc in so many stays when a longer list is shortened.
STRIDE = 32
_NODE = ["depth", "p1", "p2"]


def _beginnings(turns: DataFrame) -> DataFrame:
    """Each turn as the end of a beginning: ``conv_id``, ``depth``, the beginning (``p1``, ``p2``) and the one before it (``q1``, ``q2``)."""
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    slim = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(*said).alias("h1"), F.xxhash64(F.lit("second"), *said).alias("h2"),
        F.length(said[1]).cast("long").alias("chars"),
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("h1"), F.col("h2")]
    placed = position_in_order(slim, order, "at")
    whole = placed.groupBy("conv_id").agg(F.min("at").alias("first"), F.max("at").alias("end"))
    depth = F.col("at") - F.col("first") + 1
    rows = placed.join(whole, "conv_id").select(
        "conv_id", depth.alias("depth"), (F.col("at") == F.col("end")).alias("ends"), "chars",
        F.xxhash64(depth, "h1", "h2").alias("x1"), F.xxhash64(F.lit("second"), depth, "h1", "h2").alias("x2"),
        F.floor(depth / BLOCK).alias("block"), (F.col("end") - F.col("first") + 1 >= BLOCK).alias("long"),
    )
    own = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.filter("long").groupBy("conv_id", "block").agg(F.bit_xor("x1").alias("b1"), F.bit_xor("x2").alias("b2"))
    carried = blocks.select("conv_id", "block", F.bit_xor("b1").over(earlier).alias("c1"), F.bit_xor("b2").over(earlier).alias("c2"))
    rows = rows.withColumn("r1", F.bit_xor("x1").over(own)).withColumn("r2", F.bit_xor("x2").over(own))
    rows = rows.join(carried, ["conv_id", "block"], "left")
    for i in "12":
        rows = rows.withColumn(f"p{i}", F.col(f"r{i}").bitwiseXOR(F.coalesce(f"c{i}", F.lit(0))))
        rows = rows.withColumn(f"q{i}", F.col(f"p{i}").bitwiseXOR(F.col(f"x{i}")))
    return rows.select("conv_id", *_NODE, "q1", "q2", "chars", "ends")


def list_ranks(links: DataFrame, short: int = SHORT_LIST, level: int = 0) -> DataFrame:
    """``arc`` and ``after``, the steps from it to the end of the list, of all arcs (``arc``, ``next``, ``steps``).

    A long list is shortened first: every arc skips ahead, each round twice as
    far, until it meets one of the few arcs that stay. The list of those is ranked in the
    same way, and the others add their distance to it.
    """
    if links.count() <= short:
        return links.repartition(1).mapInArrow(_ranked, "arc long, after long")

    def stays(arc: str) -> Column:
        # Each level chooses anew.
        return F.pmod(F.xxhash64(arc, F.lit(level)), F.lit(STRIDE)) == 0

    ahead = links.withColumn("done", F.col("next").isNull() | stays("next")).checkpoint()
    while not ahead.filter("not done").isEmpty():
        via = ahead.select(F.col("arc").alias("next"), F.col("next").alias("then"), F.col("steps").alias("more"), F.col("done").alias("met"))
        moved = ahead.filter("not done").join(via, "next").select(
            "arc", F.col("then").alias("next"), (F.col("steps") + F.col("more")).alias("steps"), F.col("met").alias("done")
        )
        ahead = ahead.filter("done").unionByName(moved).checkpoint()
    few = ahead.filter(stays("arc")).select("arc", "next", "steps")
    ranked = list_ranks(few.checkpoint(), short, level + 1).select(F.col("arc").alias("next"), F.col("after").alias("more"))
    return ahead.join(ranked, "next", "left").select("arc", (F.col("steps") + F.coalesce("more", F.lit(0))).alias("after"))


def _ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranks of a short list, by the same doubling in memory."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    arc = table["arc"].to_numpy()
    order = np.argsort(arc)
    arc, after = arc[order], table["steps"].to_numpy()[order]
    target = table["next"].fill_null(-1).to_numpy()[order]
    # One more place for the end of the list, which leads to itself.
    after = np.append(after, 0)
    target = np.append(np.where(target < 0, len(arc), np.searchsorted(arc, target)), len(arc))
    while (target != len(arc)).any():
        after, target = after + after[target], target[target]
    after = after[:-1]
    for i in range(0, len(arc), BLOCK):
        yield pa.RecordBatch.from_arrays([pa.array(arc[i : i + BLOCK]), pa.array(after[i : i + BLOCK])], names=["arc", "after"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined parts of each node; the input is sorted by node and part."""
    held, digest = None, hashlib.sha256()
    for batch in batches:
        done: list[tuple] = []
        for *node, ids in zip(*(batch.column(c).to_pylist() for c in (*_NODE, "ids"))):
            if node != held:
                if held:
                    done.append((*held, digest.hexdigest()))
                held, digest = node, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield _digest_rows(done)
    yield _digest_rows([(*held, digest.hexdigest())] if held else [])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * 4
    types = [pa.int64()] * 3 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*_NODE, "ends_sha256"])


def prefix_trie(turns: DataFrame, silent: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is named by its smallest member ``conv_id`` and its ``depth`` in
    turns; the root, with depth 0, is every conversation's beginning.
    ``parent_conv_id`` names its parent (root: null), ``n_convs`` counts its members and
    ``n_children`` the different next turns. ``n_leaves`` counts the childless nodes
    in its subtree, itself included. ``saved_tokens`` is what the subtree saves by storing shared
    turns once: characters of each node's last turn times its other members.
    ``ends_sha256`` digests the ids of the conversations that end at the node, ascending and joined by commas.

    Turns are ordered by ``turn``, null first, equal ones by a hash of what they
    say. Null roles and texts are empty; rows without ``conv_id`` are left out.
    ``silent`` lists conversations (``conv_id``) without turns, which belong to
    the root. Without any conversation there is no node. Other columns are not read.
    """
    checkpoint_root(turns.sparkSession)
    rows = _beginnings(turns).checkpoint()
    members = rows.filter("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if silent is not None:
        members = members.unionByName(silent.select("conv_id", F.lit(True).alias("ends")))
    none = [F.lit(0).cast("long").alias(c) for c in (*_NODE, "q1", "q2", "chars")]
    rows = rows.unionByName(members.select("conv_id", *none, "ends"))
    nodes = rows.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *[F.max(c).alias(c) for c in ("q1", "q2", "chars")],
    )
    # Numbered so that the children of a node follow one another.
    nodes = position_in_order(nodes, [F.col(c) for c in ("depth", "q1", "q2", "conv_id")], "node")
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("q1").alias("p1"), F.col("q2").alias("p2")).agg(
        F.count(F.lit(1)).alias("n_children"), F.min("node").alias("first_child"), F.max("node").alias("last_child")
    )
    nodes = nodes.join(children, _NODE, "left").checkpoint()
    parents = nodes.filter("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("p1").alias("q1"), F.col("p2").alias("q2"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("last_child").alias("last_sibling"),
    )
    nodes = nodes.join(parents, ["depth", "q1", "q2"], "left").checkpoint()

    enter, leave = 2 * F.col("node"), 2 * F.col("node") + 1
    after_leaving = F.when(F.col("node") == F.col("last_sibling"), 2 * F.col("parent") + 1).when(F.col("parent").isNotNull(), enter + 2)
    arcs = nodes.select(F.explode(F.array(
        F.struct(enter.alias("arc"), F.coalesce(2 * F.col("first_child"), leave).alias("next")),
        F.struct(leave.alias("arc"), after_leaving.alias("next")),
    )).alias("a")).select("a.arc", "a.next", F.when(F.col("a.next").isNull(), 0).otherwise(1).cast("long").alias("steps"))
    tour = list_ranks(arcs).withColumn("node", F.floor(F.col("arc") / 2)).withColumn("enters", F.col("arc") % 2 == 0)
    worth = nodes.select(
        "node", F.col("n_children").isNull().cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")
    )
    tour = tour.join(worth, "node").select(
        "node", "after", F.floor(F.col("after") / BLOCK).alias("block"),
        *[F.when(F.col("enters"), F.col(c)).otherwise(0).alias(c) for c in ("leaf", "saved")],
    ).checkpoint()
    # Sums from the end of the tour: the arc that enters a subtree has the subtree's sum more than the one that leaves it.
    own = Window.partitionBy("block").orderBy("after").rowsBetween(Window.unboundedPreceding, 0)
    sums = tour.groupBy("block").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    lower = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("block", *[F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"{c}_before") for c in ("leaf", "saved")])
    sums = tour.select("node", "block", *[F.sum(c).over(own).alias(c) for c in ("leaf", "saved")]).join(offsets, "block")
    inside = sums.groupBy("node").agg(*[
        (F.max(F.col(c) + F.col(f"{c}_before")) - F.min(F.col(c) + F.col(f"{c}_before"))).alias(name)
        for c, name in (("leaf", "n_leaves"), ("saved", "saved_tokens"))
    ])

    part = F.floor(F.col("conv_id") / BLOCK).alias("part")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    parts = rows.filter("ends").groupBy(*_NODE, part).agg(ids.alias("ids"))
    laid = parts.repartition(*_NODE).sortWithinPartitions(*_NODE, "part")
    digests = laid.mapInArrow(_digests, "depth long, p1 long, p2 long, ends_sha256 string")
    return nodes.join(inside, "node").join(digests, _NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
