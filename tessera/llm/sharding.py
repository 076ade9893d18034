"""Sharding that keeps linked documents together, by balanced label propagation.

Documents are linked by equal texts and by lines that their texts share. Copies
of one text move as a unit. Large groups of copies come first, each whole into
a shard with room for it. The other linked documents start spread evenly over
the free places. In each round, every shared line pulls towards the shard that
holds most of its documents, and every text asks to move to the shard where most of its lines pull.
Between two shards, as many documents may move as both directions and the free
places allow. What a shard then holds beyond its share is laid into free places
elsewhere, and documents without links fill the shards up to exactly equal counts.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import numbered
from tessera.session import checkpoint_root
from tessera.tables import read_table

ROUNDS = 6
#: A group is large with more than this part of a shard, so there are few large groups for each shard.
LARGE_PART = 64
#: Texts that want to move between the same two shards are admitted in this many steps.
STEPS = 1024
_GROUP = ["g1", "g2"]
#: Copies of a text that started in one shard; only a group at a shard's end starts in two.
_UNIT = [*_GROUP, "part"]


def _text_hashes() -> list[Column]:
    return [F.xxhash64("text").alias("g1"), F.xxhash64(F.lit("second"), "text").alias("g2")]


def shared_lines(docs: DataFrame, most: int) -> DataFrame:
    """``g1``, ``g2`` and ``line`` (a hash) for the lines that different texts share.

    Lines in more than ``most`` documents fit into no shard and pull nowhere.
    There are at most total / most times the mean number of lines of a document
    of them, so they are broadcast, and their rows drop out before the join.
    """
    lines = F.explode(F.array_distinct(F.transform(F.split("text", "\n"), F.trim))).alias("line")
    found = docs.filter("text is not null").select(*_text_hashes(), lines).filter("line <> ''")
    held = found.groupBy(*_GROUP, F.xxhash64("line").alias("line")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sizes = held.groupBy("line").agg(F.sum("n").alias("docs"), F.count(F.lit(1)).alias("texts")).filter("texts > 1").checkpoint()
    common = F.broadcast(sizes.filter(F.col("docs") > most).select("line"))
    kept = held.join(common, "line", "left_anti")
    return kept.join(sizes.filter(F.col("docs") <= most), "line", "left_semi").select(*_GROUP, "line")


def wishes(units: DataFrame, links: DataFrame) -> DataFrame:
    """``units`` (``g1``, ``g2``, ``part``, ``shard``, ``n`` documents) with ``target``, the shard each would move to.

    A text without shared lines stays, and so does one whose own shard pulls as much as any other.
    """
    at = units.join(links, _GROUP)
    votes = at.groupBy("line", "shard").agg(F.sum("n").alias("n"))
    pulls = votes.groupBy("line").agg(F.max(F.struct("n", F.xxhash64("line", "shard").alias("tie"), "shard"))["shard"].alias("pull"))
    asked = at.join(pulls, "line").groupBy(*_UNIT, "shard", "pull").agg(F.count(F.lit(1)).alias("lines"))
    best = F.max(F.struct("lines", (F.col("pull") == F.col("shard")).alias("stays"), "pull"))["pull"].alias("target")
    targets = asked.groupBy(*_UNIT).agg(best)
    return units.join(targets, _UNIT, "left").withColumn("target", F.coalesce("target", "shard"))


def _quotas(wanted: dict[tuple[int, int], int], free: dict[int, int]) -> dict[tuple[int, int], int]:
    """How many documents may move between each two shards: even swaps, then free places."""
    quotas = {(a, b): min(n, wanted.get((b, a), 0)) for (a, b), n in wanted.items()}
    for (a, b), n in sorted(wanted.items()):
        more = max(0, min(n - quotas[a, b], free[b]))
        quotas[a, b] += more
        free[b] -= more
    return quotas


def propagate(units: DataFrame, links: DataFrame, places: list[int], rounds: int = ROUNDS) -> DataFrame:
    """Move texts (see ``wishes``) towards the texts that they share lines with.

    ``places`` is what each shard should hold at most; swaps of texts with
    unequal numbers of copies can leave a few documents more. Stops when nobody
    can move. The driver sees counts per pair of shards only.
    """
    for turn in range(rounds):
        asking = wishes(units, links).checkpoint()
        counts = {(r["shard"], r["target"]): r["n"] for r in asking.groupBy("shard", "target").agg(F.sum("n").alias("n")).collect()}
        load: dict[int, int] = defaultdict(int)
        for (shard, _), n in counts.items():
            load[shard] += n
        quotas = _quotas({p: n for p, n in counts.items() if p[0] != p[1]}, {s: p - load[s] for s, p in enumerate(places)})
        if not any(quotas.values()):
            return units
        quota = F.create_map(*[F.lit(x) for (a, b), n in quotas.items() for x in (a * len(places) + b, n)])
        pair = F.when(F.col("shard") != F.col("target"), F.col("shard") * len(places) + F.col("target"))
        # Another order in each round, so that a text too large for one quota doesn't hold up the others for good.
        asking = asking.withColumn("pair", pair).withColumn("step", F.pmod(F.xxhash64(*_GROUP, F.lit(turn)), F.lit(STEPS)))
        steps = asking.filter("pair is not null").groupBy("pair", "step").agg(F.sum("n").alias("size"))
        so_far = F.sum("size").over(Window.partitionBy("pair").orderBy("step"))
        admitted = steps.withColumn("so_far", so_far).filter(F.col("so_far") <= quota[F.col("pair")]).select("pair", "step", F.lit(True).alias("moves"))
        # At most STEPS rows for each two shards.
        moved = asking.join(F.broadcast(admitted), ["pair", "step"], "left")
        units = moved.select(*_UNIT, F.when(F.col("moves"), F.col("target")).otherwise(F.col("shard")).alias("shard"), "n").checkpoint()
    return units


def packed(sizes: list[int], free: list[int]) -> list[list[tuple[int, int]]]:
    """Shards of each group, largest group first: (shard, members placed up to there).

    A group goes to the fullest shard with room for all of it, and is parted
    only where there is none. ``free`` keeps the places left.
    """
    homes = []
    for n in sizes:
        parts, end = [], 0
        while end < n:
            fits = [s for s, f in enumerate(free) if f >= n - end]
            shard = min(fits, key=free.__getitem__) if fits else max(range(len(free)), key=free.__getitem__)
            took = min(free[shard], n - end)
            free[shard] -= took
            end += took
            parts.append((shard, end))
        homes.append(parts)
    return homes


def _filled(docs: DataFrame, room: list[int], spread: Column) -> DataFrame:
    """Give documents a ``shard``, one shard after the other up to its ``room``, in the order of ``spread``."""
    ends = F.array(*[F.lit(end).cast("long") for end in accumulate(room)])
    turns = numbered(docs.withColumn("all", F.lit(0)), "all", spread, "turn")
    return turns.withColumn("shard", F.size(F.filter(ends, lambda e: e <= F.col("turn"))).cast("int")).drop("all", "turn")


def _room(docs: DataFrame, places: list[int]) -> list[int]:
    """Places that ``docs`` leave free in each shard."""
    load = {r["shard"]: r["count"] for r in docs.groupBy("shard").count().collect()}
    return [n - load.get(s, 0) for s, n in enumerate(places)]


def _even_part(n: int, free: list[int]) -> list[int]:
    """``n`` documents dealt over the shards in proportion to their free places."""
    dealt = [n * f // max(1, sum(free)) for f in free]
    for s, f in enumerate(free):
        dealt[s] += min(f - dealt[s], n - sum(dealt), 1)
    return dealt


def _within(labels: DataFrame, places: list[int]) -> DataFrame:
    """Lay what shards hold beyond their ``places`` into the free places of others, group by group."""
    over = [s for s, room in enumerate(_room(labels, places)) if room < 0]
    if not over:
        return labels
    full = F.col("shard").isin(over)
    turns = numbered(labels.filter(full), "shard", F.xxhash64(*_GROUP), "turn").checkpoint()
    fits = F.col("turn") < F.get(F.array(*[F.lit(p) for p in places]), F.col("shard"))
    kept = labels.filter(~full).unionByName(turns.filter(fits).drop("turn")).checkpoint()
    return kept.unionByName(_filled(turns.filter(~fits).drop("turn", "shard"), _room(kept, places), F.xxhash64(*_GROUP))).checkpoint()


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    Shards differ by one document at most, and ``slot`` numbers each from 0
    without gaps. Size is the UTF-8 length of the text plus 1. Null texts have
    size 1, no checksum and no links; blank lines link nothing. Only ``doc_id`` and ``text`` are read;
    rows that repeat a document are sharded like documents of their own.
    """
    checkpoint_root(docs.sparkSession)
    known = F.col("text").isNotNull()
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        *[F.when(known, h).alias(g) for g, h in zip(_GROUP, _text_hashes())],
    ).checkpoint()
    total = rows.count()
    places = [total // shards + (s < total % shards) for s in range(shards)]
    groups = rows.filter("g1 is not null").groupBy(*_GROUP).count().filter("count > 1").checkpoint()
    links = shared_lines(docs, total // shards).checkpoint()
    linked_texts = groups.select(*_GROUP).union(links.select(*_GROUP)).distinct().checkpoint()
    alone = rows.join(linked_texts, _GROUP, "left_anti")

    large = groups.filter(F.col("count") * LARGE_PART > total // shards).orderBy(F.desc("count"), *_GROUP).collect()
    free = list(places)
    homes = packed([r["count"] for r in large], free)
    homes = [(r["g1"], r["g2"], i, parts) for i, (r, parts) in enumerate(zip(large, homes))]
    homes = F.broadcast(docs.sparkSession.createDataFrame(homes, "g1 long, g2 long, home int, parts array<struct<shard: int, end: long>>"))
    turns = numbered(rows.join(homes, _GROUP), "home", F.xxhash64("doc_id"), "turn")
    home = F.get(F.filter("parts", lambda p: p["end"] > F.col("turn")), F.lit(0))["shard"]
    whole = turns.withColumn("shard", home).drop("home", "parts", "turn").checkpoint()

    linked = rows.join(linked_texts, _GROUP).join(homes, _GROUP, "left_anti").checkpoint()
    started = _filled(linked, _even_part(linked.count(), free), F.xxhash64(*_GROUP)).withColumnRenamed("shard", "part").checkpoint()
    units = started.groupBy(*_UNIT).agg(F.count(F.lit(1)).alias("n")).withColumn("shard", F.col("part")).checkpoint()
    moved = started.join(propagate(units, links, free).drop("n"), _UNIT).drop("part").checkpoint()
    labels = whole.unionByName(_within(moved, free))
    rest = _filled(alone, _room(labels, places), F.xxhash64("doc_id"))
    placed = labels.unionByName(rest).select("doc_id", "size", "text_crc32", "shard")
    return numbered(placed.checkpoint(), "shard", F.xxhash64("doc_id"), "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sixteen shards of equal counts, with equal texts and texts that share lines together where they fit."""
    placed = shard_documents(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
