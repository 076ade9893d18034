"""SimHash, collocations and the trie of conversations against brute-force versions on made-up rows."""

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import collocations, prefix_trie, simhash

SCHEMA = "doc_id long, text string"
ODD = [None, "", " \n\t ", "one", "one two", "One two", "Ünï çode a\x0bb", "x " * 3000]


def _brute_fingerprint(text, words=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _brute_components(bits, radius=2):
    root = {doc: doc for doc in bits}
    for a in bits:
        for b in bits:
            if (bits[a] ^ bits[b]).bit_count() <= radius and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {doc: low if r == high else r for doc, r in root.items()}
    return root


def _edited_texts(seed, count):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(80)]
    texts = list(ODD)
    while len(texts) < count:
        base = draw.choices(words, k=draw.choice([2, 30, 200]))
        for _ in range(4):
            base[draw.randrange(len(base))] = draw.choice(words)
            texts.append(" ".join(base))
    return list(enumerate(texts))


def test_simhash_components_equal_brute_force(spark):
    rows = _edited_texts(3, 150)
    docs = spark.createDataFrame([*rows, (None, "one two")], SCHEMA).withColumn("fingerprint", F.lit("mine"))
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.simhash_duplicates(docs).collect()}
    bits = {doc: _brute_fingerprint(text) for doc, text in rows}
    root = _brute_components(bits)
    assert found.pop(None)[0] == f"{bits[4]:016x}"
    assert found == {doc: (f"{bits[doc]:016x}", root[doc]) for doc in bits}
    assert simhash.simhash_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("parts", [1, 2, 4, 8])
def test_small_tiles_and_cells_lose_no_link(spark, monkeypatch, parts):
    monkeypatch.setattr(simhash, "TILE", 3)
    monkeypatch.setattr(simhash, "parts_for", lambda count: parts)
    draw = random.Random(parts)
    bits = [0, (1 << 64) - 1]
    for _ in range(12):
        bits += [base := draw.getrandbits(64), *(base ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(5))]
    nodes = dict(enumerate(dict.fromkeys(bits)))
    signed = [(doc, b - (1 << 64) if b >> 63 else b) for doc, b in nodes.items()]
    links = simhash.near_fingerprints(spark.createDataFrame(signed, "node long, fingerprint long"), 2).collect()
    root = _brute_components(nodes)
    joined = {doc: doc for doc in nodes}
    for a, b in links:
        assert root[a] == root[b]
        low, high = sorted((joined[a], joined[b]))
        joined = {doc: low if r == high else r for doc, r in joined.items()}
    assert joined == root


def _brute_collocations(rows, least, top):
    counts, words = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            for k in (1, 2, 3):
                counts[lang].update(zip(*[own[i:] for i in range(k)]))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for p in candidates.keys() - inside:
            a = f[p]
            cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return out


def test_collocations_equal_brute_force(spark, monkeypatch):
    draw = random.Random(7)
    words = ["a", "b", "c", "dd", "É", "x y z", "p q", "end.", "n\nn", "t\tu", "hot pair", "?!"]
    rows = [(i, " ".join(draw.choices(words, k=draw.choice([1, 5, 60]))), draw.choice(["aa", "bb", None, "und"])) for i in range(200)]
    rows += [(1000 + i, text, "aa") for i, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, SCHEMA + ", lang string").withColumn("n", F.lit("other"))
    want = _brute_collocations(rows, 10, 60)
    assert {tuple(r) for r in collocations.collocations(docs, top=60).collect()} == want
    # Windows shorter than a text, and pairs so frequent that several buckets count them.
    monkeypatch.setattr(collocations, "WINDOW", 7)
    monkeypatch.setattr(collocations, "hot_pairs", lambda docs: {"hot pair", "a b", "dd ."})
    assert {tuple(r) for r in collocations.collocations(docs, top=60).collect()} == want
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_edges_hold_every_word_once():
    found = collections.Counter()
    for words, edges, counts in collocations.edges_of(pa.array(["a b c. a", None, "a b"])):
        names = np.array(words.to_pylist())
        found.update({tuple(names[e]): int(n) for e, n in zip(edges.T, counts)})
    assert found == {("a", "b", "c"): 1, ("b", "c", "."): 1, ("c", ".", "."): 1, ("a", ".", "."): 1, ("a", "b", "."): 1, ("b", ".", "."): 1}


def _brute_trie(turns, silent=()):
    said = collections.defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said |= {conv: [] for conv in silent}
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for conv in sorted(said):
        own = tuple(x[2:] for x in sorted(said[conv]))
        ends[own].append(conv)
        for i in range(len(own) + 1):
            members[own[:i]].append(conv)
    children = collections.Counter(k[:-1] for k in members if k)
    leaves, saved = collections.Counter(), collections.Counter()
    for k, m in members.items():
        for i in range(len(k) + 1):
            leaves[k[:i]] += not children[k]
            saved[k[:i]] += (len(m) - 1) * len(k[-1][1]) if k else 0
    digest = lambda k: hashlib.sha256(",".join(map(str, ends[k])).encode()).hexdigest()
    return {
        (m[0], len(k), members[k[:-1]][0] if k else None, len(m), children[k], leaves[k], saved[k], digest(k))
        for k, m in members.items()
    }


def _made_up_turns():
    """Conversations invented for the test; many begin alike, and some turns lack a number, a role or a text."""
    draw = random.Random(11)
    turns = []
    for conv in range(-20, 100):
        for turn in range(draw.choice([1, 2, 4, 9])):
            number = None if turn == 0 and draw.random() < 0.2 else turn
            turns.append((conv, number, draw.choice(["user", None]), draw.choice(["hi", "ho ü", "", None] if turn else ["hi", "ho"])))
    return turns + [(None, 1, "user", "lost"), (7, 50, "user", "twice"), (7, 50, "user", "twice")]


@pytest.mark.parametrize("block, short", [(1 << 16, 1 << 20), (3, 20)])
def test_trie_equals_brute_force(spark, monkeypatch, block, short):
    """With small blocks, long conversations, the tour and the lists of ids are cut; a long list is shortened first."""
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    monkeypatch.setattr(prefix_trie, "STRIDE", 4)
    monkeypatch.setattr(prefix_trie.list_ranks, "__defaults__", (short, 0))
    turns = _made_up_turns()
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit(0))
    silent = spark.createDataFrame([(500,), (501,)], "conv_id long")
    found = prefix_trie.prefix_trie(table, silent).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _brute_trie(turns, [500, 501])
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0
