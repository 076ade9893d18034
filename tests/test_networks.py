"""Movies liked together and ranks by links, against SQL, brute force and a direct solution."""

import itertools
import random

import numpy as np
import pytest

from tessera.plans import link_rank, movie_affinity
from tests.compare import assert_same_rows, duck_frame, spark_frame


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_liked_together_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    got = spark_frame(movie_affinity.movies_liked_together(spark, folder))
    assert_same_rows(got, duck_frame(movie_affinity.MOVIES_LIKED_TOGETHER_SQL, folder))


def test_pairs_of_active_members_are_split_and_counted_once(spark):
    draw = random.Random(2)
    likes = {(u, m) for u in range(20) for m in draw.sample(range(60), 5)} | {(99, m) for m in range(60)}
    found = movie_affinity.liked_pairs(spark.createDataFrame(sorted(likes), "user_id long, movie_id long"), block=7)
    want = {
        (a, b): n for a, b in itertools.combinations(range(60), 2)
        if (n := sum((u, a) in likes and (u, b) in likes for u in range(100)))
    }
    assert {(r["a"], r["b"]): r["common"] for r in found.collect()} == want
    # One user's pairs meet under many join keys.
    plan = found._jdf.queryExecution().analyzed().toString()
    assert "user_id" in plan and " i#" in plan and " j#" in plan and "CartesianProduct" not in plan


def _solved(count, links):
    """The scores by elimination: I - d (P + dangling share) applied to them gives 1 - d everywhere."""
    passed = np.zeros((count, count))
    for source in range(count):
        targets = [t for s, t in links if s == source]
        passed[targets, source] = 1 / len(targets) if targets else 0
        passed[:, source] += 0 if targets else 1 / count
    return np.linalg.solve(np.eye(count) - 0.85 * passed, np.full(count, 0.15))


@pytest.mark.parametrize("seed", [1, 2])
def test_link_rank_is_within_its_tolerance(spark, seed):
    draw = random.Random(seed)
    count = 40
    # A ring converges slowly, a popular node gathers score, and the last nodes have no links.
    links = {(i, (i + 1) % 20) for i in range(20)} | {(draw.randrange(35), draw.choice([0, draw.randrange(count)])) for _ in range(30)}
    links = sorted((a, b) for a, b in links if a != b)
    nodes = spark.range(count).withColumnRenamed("id", "node")
    found = dict(link_rank.link_rank(nodes, spark.createDataFrame(links, "source long, target long"), tolerance=1e-4).collect())
    assert np.abs(np.array([found[i] for i in range(count)]) / _solved(count, links) - 1).max() < 1e-4


def test_link_rank_of_the_odd_crawls(spark, odd):
    scores = [r["score"] for r in link_rank.video_link_rank(spark, odd).collect()]
    assert abs(np.mean(scores) - 1) < 1e-3 and min(scores) > 0.15
    assert link_rank.link_rank(spark.range(0).toDF("node"), spark.createDataFrame([], "source long, target long")).count() == 0


def test_link_rank_needs_few_rounds(spark, monkeypatch):
    # Score seeps slowly from one group to the other: plain rounds take more than forty.
    groups = [(a, b) for h in (0, 20) for a in range(h, h + 20) for b in range(h, h + 20) if a != b and (a + b) % 3 == 0]
    links = [*groups, (0, 20)]
    rounds = []
    frame = type(spark.range(1))
    keep = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *args: rounds.append(1) or keep(self, *args))
    nodes = spark.range(40).withColumnRenamed("id", "node")
    found = dict(link_rank.link_rank(nodes, spark.createDataFrame(links, "source long, target long")).collect())
    assert np.abs(np.array([found[i] for i in range(40)]) / _solved(40, links) - 1).max() < 9e-4
    assert len(rounds) < 25
