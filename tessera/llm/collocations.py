"""Phrases whose words occur together more often than chance explains, from a weighted de Bruijn graph.

Nodes are pairs of neighbouring words, and every run of three words is an edge
from its first pair to its second. Only edges are counted over the corpus:

1. Workers count the edges of their texts and send them, packed, to the bucket
   of their first node. The end of a piece of text stands in for missing words.
2. A bucket adds up its edges. What flows out of a node, piece ends included, is
   the count of its pair; the pairs that a word begins add up to the word's count.
   A node with one way on forms one path with its edge, and they share a record.
3. Counts of ten and more are few. Scores, and phrases that stand inside
   longer ones, are joins between them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import sampled_passages, slices
from tessera.llm.shingle_join import scramble
from tessera.session import checkpoint_root
from tessera.tables import read_table

#: What ends a piece of text. The first of them also stands for the end itself: no word can hold it.
PIECE_ENDS = r"[.,;:!?\x0A-\x0D]+"
END = "."
#: Words counted at a time. The cube of so many different words fits into 63 bits.
WINDOW = 1 << 20
#: Text bytes for each bucket, which bounds the edges that a worker adds up at once.
BUCKET_BYTES = 4 << 20
#: Pairs with more than this part of all words in a sample are spread over buckets.
HOT_SHARE = 1 / 500
COUNTS = "lang string, phrase string, size int, n long, unary boolean"


def edges_of(text: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Words, edges as rows of three word numbers, and how often each occurs; a window of words at a time.

    Each word begins one edge, in which ``END`` takes the places after the end of its piece.
    """
    for part in slices(text):
        pieces = pc.replace_substring_regex(pc.ascii_lower(part.fill_null("")), PIECE_ENDS, f" {END} ")
        closed = pc.binary_join_element_wise(pieces, END, " ")
        flat = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(closed)).flatten().dictionary_encode()
        codes = flat.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        end = pc.index(flat.dictionary, END).as_py()
        codes = np.append(codes, [end, end])
        for i in range(0, len(codes) - 2, WINDOW):
            own = codes[i : i + WINDOW + 2]
            seen = np.zeros(len(flat.dictionary), bool)
            seen[own] = seen[end] = True
            used = np.flatnonzero(seen)
            own, last, size = (np.cumsum(seen) - 1)[own], int(seen[:end].sum()), len(used)
            first, second, third = own[:-2], own[1:-1], own[2:]
            third = np.where(second == last, last, third)
            keys, counts = np.unique(((first * size + second) * size + third)[first != last], return_counts=True)
            yield flat.dictionary.take(pa.array(used)), np.stack([keys // size**2, keys // size % size, keys % size]), counts


def _pack(batches: Iterator[pa.RecordBatch], buckets: int, hot: set[int]) -> Iterator[pa.RecordBatch]:
    """Counted edges of each language and bucket: their words, one after the other, and their counts."""
    spread = np.array(sorted(hot), np.uint64)
    for batch in batches:
        lang = batch.column("lang").fill_null("und")
        for name in pc.unique(lang).to_pylist():
            for words, edges, counts in edges_of(batch.column("text").filter(pc.equal(lang, name))):
                hashes = np.array([xxhash.xxh64_intdigest(w) for w in words.to_pylist()], np.uint64)
                first, second, third = edges
                home = node_hash(hashes[first], hashes[second])
                home = np.where(np.isin(home, spread), node_hash(home, hashes[third]), home) % np.uint64(buckets)
                order = np.argsort(home, kind="stable")
                named = pc.binary_join_element_wise(*(words.take(pa.array(x[order])) for x in edges), "", " ")
                places = np.frombuffer(named.buffers()[1], np.int32)[: len(named) + 1]
                data = named.buffers()[2]
                starts = np.flatnonzero(np.diff(home[order].astype(np.int64), prepend=-1))
                cuts = list(zip(starts, [*starts[1:], len(order)]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(home[order][starts].astype(np.int32)),
                        pa.array([name] * len(cuts), pa.string()),
                        pa.array([data[int(places[a]) : int(places[b])].to_pybytes() for a, b in cuts], pa.binary()),
                        pa.array([counts[order[a:b]].astype(np.uint32).tobytes() for a, b in cuts], pa.binary()),
                    ],
                    names=["bucket", "lang", "words", "counts"],
                )


def node_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return scramble(scramble(a) * np.uint64(31) + b)


def _add_up(batches: Iterator[pa.RecordBatch], least: int, hot: set[str]) -> Iterator[pa.RecordBatch]:
    """Phrase counts of each bucket; the input is sorted by bucket and language."""
    rows = (row for batch in batches for row in zip(*(batch.column(c) for c in ("bucket", "lang", "words", "counts"))))
    for (_, lang), own in itertools.groupby(rows, lambda row: (row[0].as_py(), row[1].as_py())):
        texts, counts = zip(*((row[2].as_buffer(), row[3].as_buffer()) for row in own))
        yield from _flows(lang, texts, np.concatenate([np.frombuffer(c, np.uint32) for c in counts]), least, hot)


def _flows(lang: str, texts: tuple, counts: np.ndarray, least: int, hot: set[str]) -> Iterator[pa.RecordBatch]:
    """Edges, pairs and words of one bucket with their counts.

    Edges and pairs below ``least`` are left out, but for the pairs in ``hot``, which other
    buckets hold too. Words always have parts of their counts in other buckets.
    The total of all words goes with the empty phrase.
    """
    split = pc.split_pattern(pa.array([bytes(t).decode() for t in texts], pa.string()), " ")
    flat = split.flatten().dictionary_encode()
    codes = flat.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    # Every packed text ends with a separator, after which splitting leaves an empty word.
    codes = np.delete(codes, np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False)) - 1)
    words, size = flat.dictionary, len(flat.dictionary)
    end = pc.index(words, END).as_py()
    first, second, third = codes.reshape(-1, 3).T
    pairs, node = np.unique(first * size + second, return_inverse=True)
    edges, edge = np.unique(node * size + third, return_inverse=True)
    weight = np.bincount(edge, counts, len(edges)).astype(np.int64)
    source, third = edges // size, edges % size
    flow = np.bincount(source, weight, len(pairs)).astype(np.int64)
    first, second = pairs // size, pairs % size

    spoken = [words.take(pa.array(x)) for x in (first, second)]
    pair = pc.binary_join_element_wise(*spoken, " ")
    shared = pc.is_in(pair, pa.array(sorted(hot), pa.string())).to_numpy(zero_copy_only=False)
    kept = np.flatnonzero((third != end if end >= 0 else third >= 0) & (weight >= least))
    unary = (weight[kept] == flow[source[kept]]) & ~shared[source[kept]]
    on_path = np.zeros(len(pairs), bool)
    on_path[source[kept][unary]] = True
    nodes = np.flatnonzero((second != end if end >= 0 else second >= 0) & ((flow >= least) & ~on_path | shared))
    begun = np.bincount(first, flow, size).astype(np.int64)
    single = np.flatnonzero(begun)
    longest = pc.binary_join_element_wise(pair.take(pa.array(source[kept])), words.take(pa.array(third[kept])), " ")
    yield _counted(lang, longest, 3, weight[kept], unary)
    yield _counted(lang, pair.take(pa.array(nodes)), 2, flow[nodes])
    yield _counted(lang, words.take(pa.array(single)), 1, begun[single])
    yield _counted(lang, pa.array([""]), 0, np.array([flow.sum()]))


def _counted(lang: str, phrases: pa.Array, size: int, counts: np.ndarray, unary: np.ndarray | None = None) -> pa.RecordBatch:
    n = len(phrases)
    columns = [pa.array([lang] * n, pa.string()), phrases, pa.array(np.full(n, size, np.int32)), pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array(np.zeros(n, bool) if unary is None else unary)], names=["lang", "phrase", "size", "n", "unary"]
    )


def hot_pairs(docs: DataFrame, sample: int = 1000) -> set[str]:
    """Word pairs that may fill a bucket alone, seen in passages of about ``sample`` documents.

    They decide only which task counts an edge; every count is exact whatever the sample holds.
    """
    passages = sampled_passages(docs.filter("text is not null").withColumn("_all", F.lit(0)), "_all", sample)
    texts = pa.array([r["passage"] for r in passages.collect()], pa.string())
    found: dict[str, int] = {}
    total = 0
    for words, (first, second, _), counts in edges_of(texts):
        pairs, node = np.unique(first * len(words) + second, return_inverse=True)
        flow = np.bincount(node, counts)
        total += int(flow.sum())
        for i in np.flatnonzero(flow > HOT_SHARE * flow.sum()):
            a, b = divmod(int(pairs[i]), len(words))
            phrase = f"{words[a]} {words[b]}"
            found[phrase] = found.get(phrase, 0) + int(flow[i])
    return {p for p, n in found.items() if n > HOT_SHARE * total}


def phrase_counts(docs: DataFrame, least: int = 10) -> DataFrame:
    """``lang``, ``phrase``, its ``size`` in words and count ``n``, for all phrases of up to three words that occur ``least`` times.

    The empty phrase counts all words of a language. Documents without a
    language count under ``und``.
    """
    checkpoint_root(docs.sparkSession)
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(tasks, -(-volume // BUCKET_BYTES))
    hot = hot_pairs(docs)
    hot_nodes = set()
    for phrase in hot:
        a, b = (np.array([xxhash.xxh64_intdigest(w)], np.uint64) for w in phrase.split(" "))
        hot_nodes.add(int(node_hash(a, b)[0]))
    packed = docs.select("lang", "text").mapInArrow(
        lambda batches: _pack(batches, buckets, hot_nodes), "bucket int, lang string, words binary, counts binary"
    )
    laid = packed.repartition(tasks, "bucket").sortWithinPartitions("bucket", "lang")
    added = laid.mapInArrow(lambda batches: _add_up(batches, least, hot), COUNTS)
    # The first two words of an edge on a path occur as often as all three.
    start = F.struct(F.substring_index("phrase", " ", 2).alias("phrase"), F.lit(2).alias("size"))
    both = F.when(F.col("unary"), F.array(F.struct("phrase", "size"), start)).otherwise(F.array(F.struct("phrase", "size")))
    single = added.select("lang", F.explode(both).alias("p"), "n").select("lang", "p.phrase", "p.size", "n")
    return single.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("size") == 0))


def collocations(docs: DataFrame, least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two and three words of each language whose words belong together most.

    ``a`` is the phrase's count, ``l`` and ``r`` those of its two parts at the
    weakest cut (``score`` = 1,000,000 a² / (l r), rounded down; the first such cut counts). A
    phrase that stands inside a longer one at least half of the time is left
    out. ``n`` counts all words of the language. Null texts count as empty; only
    ``doc_id`` (for the sample in ``hot_pairs``), ``lang`` and ``text`` are read.
    """
    counts = phrase_counts(docs.select("doc_id", "lang", "text"), least).checkpoint()
    phrases = counts.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    ends = F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
    longer = phrases.filter("size = 3").select("lang", ends.alias("phrase"), F.col("a").alias("inside"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("inside").alias("inside"))
    free = phrases.join(longer, ["lang", "phrase"], "left").filter("inside is null or 100 * inside < 50 * a").drop("inside")

    cuts = free.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    left, right = F.expr("substring_index(phrase, ' ', k)"), F.expr("substring_index(phrase, ' ', k - size)")
    parts = counts.filter("size > 0").select("lang", "phrase", "n")
    cuts = cuts.withColumn("left", left).withColumn("right", right)
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # Decimals hold the products, which may pass 64 bits.
    score = F.expr(
        "(cast(1000000 as decimal(7,0)) * (cast(a as decimal(15,0)) * cast(a as decimal(15,0))))"
        " div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"
    )
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    words = counts.filter("size = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thousand strongest phrases of each language in the documents."""
    return collocations(read_table(spark, data_dir, "documents", "doc_id", "lang", "text"))
