"""Deduplication, fingerprints, rules, mixing and sharding against brute-force versions on made-up rows."""

import collections
import random
import re
import secrets

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import fuzzy_hash, host_rules, line_dedup, sharding, shingle_join, source_mixing
from tessera.llm.components import connected_components

SCHEMA = "doc_id long, text string"
ODD = [None, "", " \n\t ", "one", "one two", "one two", "Ünï çode", "x " * 3000]


def _near_copies(seed, count=120):
    """Texts in families of edited copies, and the odd ones."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    texts = list(ODD)
    while len(texts) < count:
        base = draw.choices(words, k=draw.choice([8, 40, 90]))
        for _ in range(draw.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 1, 3])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    return list(enumerate(texts))


def _brute_components(rows, words, percent):
    sets = {}
    for doc, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[doc] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    root = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {doc: low if r == high else r for doc, r in root.items()}
    return {doc: (len(sets[doc]), root[doc]) for doc in sets}


def test_near_duplicates_equal_brute_force(spark):
    rows = _near_copies(1)
    for words, percent in ((3, 90), (5, 80)):
        found = shingle_join.near_duplicates(spark.createDataFrame(rows, SCHEMA), words, percent).collect()
        assert {r[0]: (r[1], r[2]) for r in found} == _brute_components(rows, words, percent)


def test_large_families_are_verified_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "CHUNK", 2)
    rows = _near_copies(2, 60)
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 90).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == _brute_components(rows, 3, 90)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("component_id", F.lit("mine"))
    kept = shingle_join.drop_near_duplicates(docs, 3, 90)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r[2] for r in found}


def test_components_of_chains_and_empty_graphs(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (40, 45)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(31)} | {40: 40, 45: 40, 50: 40}
    assert connected_components(edges.limit(0)).count() == 0


def test_components_of_edges_that_change_between_readings(spark):
    def star(batches):
        for batch in batches:
            nodes = batch.column("id").to_pylist()
            hub = secrets.choice(nodes)
            yield pa.RecordBatch.from_pydict({"a": [n for n in nodes if n != hub], "b": [hub] * (len(nodes) - 1)})

    edges = spark.range(0, 2000, 1, 1).mapInArrow(star, "a long, b long")
    assert {r["node"]: r["component"] for r in connected_components(edges).collect()} == dict.fromkeys(range(2000), 0)


def _brute_lines(rows):
    seen, out = set(), {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        held = [i for i, line in enumerate(lines) if line.strip(" \t\n\x0b\f\r")]
        gone = set()
        for i in range(max(1, len(held) - 2) if held else 0):
            window = tuple(lines[j] for j in held[i : i + 3])
            if window in seen:
                gone |= set(range(held[i], held[min(i + 2, len(held) - 1)] + 1))
            seen.add(window)
        out[doc] = (None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone))
    return out


def test_copied_passages_go_and_no_line_is_lost(spark):
    draw = random.Random(4)
    texts = ["\n".join(draw.choices(["a", "b", "c", "", "d"], k=draw.choice([1, 3, 9]))) for _ in range(60)]
    rows = list(enumerate([*ODD, *texts]))
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("lines_removed", F.lit("old"))
    found = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in line_dedup.dedup_lines(docs).collect()}
    assert found == _brute_lines(rows)
    lines = lambda ts: {x for t in ts for x in (t or "").split("\n") if x.strip()}
    assert lines(t for _, t in rows) == lines(t for t, _ in found.values())
    assert line_dedup.drop_copied_lines(docs).columns == docs.columns


def test_rule_measures_equal_brute_force(spark):
    draw = random.Random(6)
    texts = [" ".join(draw.choices(["a", "b#", "c", "d\nd", "é"], k=draw.choice([3, 4, 30, 80]))) for _ in range(40)]
    rows = [(i, t, None if i % 7 == 0 else f"h{i % 3}") for i, t in enumerate([*ODD, *texts])]
    found = host_rules.apply_rules(spark.createDataFrame(rows, SCHEMA + ", source string")).collect()
    assert len(found) == len(rows)
    for r in found:
        text = rows[r["doc_id"]][1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        want = (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(covered))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_windows_keep_their_whole_hash(spark):
    words = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(5000)), lambda i: i.cast("string")).alias("words"))
    hashes = words.select(F.explode(host_rules._sorted_windows(F.col("words"))).alias("w")).select("w.hash", "w.place").collect()
    want = spark.range(1, 4999).select(*[(F.col("id") + k).cast("string").alias(f"w{k}") for k in range(3)])
    assert {r["hash"] for r in hashes} == {r[0] for r in want.select(F.xxhash64("w0", "w1", "w2")).collect()}
    assert sorted(r["place"] for r in hashes) == list(range(4998))


def test_a_failing_host_takes_its_documents_along(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, "short" if i % 10 else good, "bad") for i in range(200)]
    rows += [(1000 + i, good, f"ok{i % 9}") for i in range(200)]
    kept = {r["doc_id"]: r["kept"] for r in host_rules.apply_rules(spark.createDataFrame(rows, SCHEMA + ", source string")).collect()}
    assert not any(kept[i] for i in range(200)) and all(kept[1000 + i] for i in range(200))


def test_symbols_and_repeated_lines_fail_and_outlying_hosts_go(spark):
    good = " ".join(f"w{i}" for i in range(60))
    symbols = good + " |" * 8
    lines = "\n".join([good] + ["yes", "no"] * 5)
    rows = [(i, symbols if i % 10 < 4 else good, "odd") for i in range(200)]
    rows += [(1000 + i, lines if i % 200 < 20 else good, f"ok{i // 200}") for i in range(4000)]
    found = {r["doc_id"]: r for r in host_rules.apply_rules(spark.createDataFrame(rows, SCHEMA + ", source string")).collect()}
    assert all(found[i]["rules_failed"] == (text != good) and not found[i]["base_failed"] for i, text, _ in rows)
    assert all(found[i]["kept"] == (text == good and host != "odd") for i, text, host in rows)


def test_edited_texts_follow_document_order(spark):
    rows = [(3 * i - 40, t) for i, t in enumerate([*ODD, "äb" * 90, "z" * 5])]
    found = {r["doc_id"]: r for r in fuzzy_hash.edit_robustness(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (doc, text) in enumerate(rows):
        text, following = text or "", rows[(i + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[doc]["edited_fingerprint"] == fuzzy_hash.fingerprint(edited)
        assert found[doc]["n_chars"] == len(text)
    assert len(found) == len(rows)
    single = fuzzy_hash.edit_robustness(spark.createDataFrame([(1, "abcdef")], SCHEMA)).first()
    assert (single["doc_id"], single["near_next"]) == (1, 1.0)
    assert fuzzy_hash.edit_robustness(spark.createDataFrame([], SCHEMA)).count() == 0


def test_edit_distances_equal_the_table():
    draw = random.Random(8)
    a, b = (["".join(draw.choices("AB+", k=draw.choice([0, 1, 9, 64]))) for _ in range(60)] for _ in range(2))
    for x, y, found in zip(a, b, fuzzy_hash.edit_distances(a, b)):
        row = list(range(len(y) + 1))
        for i, p in enumerate(x, 1):
            new = [i]
            for j, q in enumerate(y, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != q)))
            row = new
        assert found == row[-1]


def test_periods_stay_within_one_block_of_the_exact_share():
    draw = random.Random(9)
    for _ in range(100):
        blocks = [draw.randint(1, 20) for _ in range(draw.randint(1, 7))]
        done = [0] * len(blocks)
        for t, (source, k) in enumerate(source_mixing.period_slots(blocks), 1):
            assert k == done[source]
            done[source] += 1
            assert all(abs(d - t * n / sum(blocks)) < 1 for d, n in zip(done, blocks))
        assert done == blocks


def test_long_mixes_stay_within_one_block_of_unrounded_weights():
    for shares in ([0.999, 0.001], [1 / 3, *[2 / 57] * 19], [0.7071, 0.2, 0.0929]):
        blocks, done = [round(100_000 * w) + 1 for w in shares], [0] * len(shares)
        order = source_mixing.scheduled(blocks, source_mixing.whole_weights(shares))
        for t, (source, k) in zip(range(1, 99_000), order):
            assert k == done[source]
            done[source] += 1
            assert all(abs(d - t * w) < 1 + 1e-6 for d, w in zip(done, shares))


def test_every_document_gets_one_place_in_the_mix(spark):
    rows = [(i, "t", None if i % 11 == 0 else "big" if i % 3 else f"s{i % 4}") for i in range(500)]
    docs = spark.createDataFrame(rows, SCHEMA + ", source string")
    mixed = source_mixing.mix_sources(docs, {"big": 1.0, "s0": 3.0}, block_docs=5).collect()
    assert sorted(r["doc_id"] for r in mixed) == [r[0] for r in rows]
    assert len({(r["slot"], r["place"]) for r in mixed}) == len(rows)
    by_slot = collections.defaultdict(set)
    for r in mixed:
        by_slot[r["slot"]].add(r["source"])
    assert all(len(s) == 1 for s in by_slot.values()) and sorted(by_slot) == list(range(len(by_slot)))
    assert source_mixing.in_mixed_order(docs.limit(0)).count() == 0


def test_the_mix_outlasts_files_of_uneven_size(spark, tmp_path):
    rows = [(i, f"t{i} " * (1 + i % 50), f"s{i % 7 % 3}") for i in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA + ", source string")
    want = [r["doc_id"] for r in source_mixing.mix_sources(docs).orderBy("slot", "place").collect()]
    source_mixing.in_mixed_order(docs).write.option("maxRecordsPerFile", 150).parquet(f"{tmp_path}/mixed")
    found = corpus_pipeline.tokenize(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").select("position", "doc_id").collect()
    assert sorted(map(tuple, found)) == list(enumerate(want))


def test_shards_are_even_and_groups_stay_together(spark):
    texts = [None, None, ""] + ["hot"] * 150 + [f"pair{i // 2}" for i in range(80)] + [f"alone{i}" for i in range(90)]
    found = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), SCHEMA), shards=8).collect()
    slots = collections.defaultdict(list)
    groups = collections.defaultdict(set)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        groups[texts[r["doc_id"]]].add(r["shard"])
    sizes = [len(s) for s in slots.values()]
    assert len(found) == len(texts) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(groups[f"pair{i}"]) == 1 for i in range(40)) >= 32 and len(groups["hot"]) < 8  # by chance, about 5 pairs
    assert sharding.shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_groups_are_parted_only_where_no_shard_has_room(spark):
    texts = [f"large{i % 8}" for i in range(8 * 700)] + [f"pair{i // 2}" for i in range(6000)] + [f"alone{i}" for i in range(4400)]
    found = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    groups = collections.defaultdict(set)
    for r in found:
        groups[texts[r["doc_id"]]].add(r["shard"])
    assert set(collections.Counter(r["shard"] for r in found).values()) == {1000}
    assert all(len(groups[f"large{i}"]) == 1 for i in range(8))
    assert sum(len(groups[f"pair{i}"]) > 1 for i in range(3000)) < 16
    assert sharding.packed([250, 60, 50], free := [100, 100, 100, 100]) == [[(0, 100), (1, 200), (2, 250)], [(3, 60)], [(2, 50)]]
    assert free == [0, 0, 0, 40]


def _families(count, seed=5):
    """Texts of five documents each that share four lines, one line of every document's own, and texts without links."""
    texts = [f"own {f} {d}\n" + "\n".join(f"line {f} {i}" for i in range(4)) for f in range(count) for d in range(5)]
    texts += [f"alone {i}" for i in range(2 * count)]
    random.Random(seed).shuffle(texts)
    return list(enumerate(texts))


def _cut_links(rows, found):
    """The share of document pairs with common lines that lie in different shards."""
    shard = {r["doc_id"]: r["shard"] for r in found}
    family = collections.defaultdict(list)
    for doc, text in rows:
        if "\n" in text:
            family[text.split("\n")[1]].append(shard[doc])
    pairs = [a != b for docs in family.values() for i, a in enumerate(docs) for b in docs[:i]]
    return sum(pairs) / len(pairs)


def test_propagation_brings_documents_with_common_lines_together(spark, monkeypatch):
    rows = _families(80)
    made = spark.createDataFrame(rows, SCHEMA)
    found = sharding.shard_documents(made, shards=8).collect()
    sizes = collections.Counter(r["shard"] for r in found).values()
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert _cut_links(rows, found) < 0.2
    monkeypatch.setattr(sharding, "propagate", lambda units, links, places: units)
    assert _cut_links(rows, sharding.shard_documents(made, shards=8).collect()) > 0.7


def test_texts_ask_for_the_shard_where_most_of_their_lines_pull(spark):
    draw = random.Random(8)
    units = [(t, t, 0, draw.randrange(4), draw.choice([1, 1, 3])) for t in range(60)]
    links = sorted({(t, t, draw.randrange(25)) for t in range(50) for _ in range(4)})
    found = sharding.wishes(
        spark.createDataFrame(units, "g1 long, g2 long, part int, shard int, n long"),
        spark.createDataFrame(links, "g1 long, g2 long, line long"),
    ).collect()
    votes = collections.defaultdict(collections.Counter)
    for text, _, line in links:
        votes[line][units[text][3]] += units[text][4]
    # Where several shards hold as many documents of a line, any of them may pull.
    tops = {line: {s for s, n in held.items() if n == max(held.values())} for line, held in votes.items()}
    for r in found:
        lines = [tops[line] for text, _, line in links if text == r["g1"]]
        surely = [sum(top == {s} for top in lines) for s in range(4)]
        perhaps = sum(r["target"] in top for top in lines)
        assert perhaps >= max(surely) and (lines or r["target"] == r["shard"])
    assert len(found) == len(units)
