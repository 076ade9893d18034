"""Sessions in spikes, sessions open at once, clients reached and searches that lead nowhere, against brute force."""

import bisect
import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.intervals import open_counts, overlap_join
from tessera.operators.quantiles import weighted_median
from tessera.plans import presence, views
from tessera.session import scratch_path
from tessera.streaming import dead_ends
from tessera.streaming.common import run_to_end

START = dt.datetime(2024, 3, 1)
GAP = dt.timedelta(minutes=30)
REQUEST = "req_id long, client_id long, project string, page string, action string, event_time timestamp"


def _requests(seed, count=1500):
    """Requests invented for the test: few clients over three days, one of them very active, some at equal times."""
    draw = random.Random(seed)
    return [
        (
            i, draw.choice([1, 1, draw.randrange(2, 12)]), draw.choice(["en", "en", "de"]), draw.choice("ABC"),
            draw.choice(["view", "search", "edit"]), START + dt.timedelta(minutes=draw.randrange(3 * 1440)),
        )
        for i in range(count)
    ]


def _sessions(rows, key):
    by_key = collections.defaultdict(list)
    for r in rows:
        by_key[key(r)].append(r)
    for k, own in by_key.items():
        own.sort(key=lambda r: (r[5], r[0]))
        session = own[:1]
        for r in own[1:]:
            if r[5] - session[-1][5] > GAP:
                yield k, session
                session = []
            session.append(r)
        yield k, session


def test_peaks_equal_brute_force(spark):
    rows = _requests(1)
    found = {(r[0], r[1]): (r[2], r[3]) for r in presence.peak_sessions(spark.createDataFrame(rows, REQUEST)).collect()}
    want = {}
    for project in ("en", "de"):
        open_at = [(s[0][5], s[-1][5] + GAP) for k, s in _sessions(rows, lambda r: (r[1], r[2])) if k[1] == project]
        instants = {t for span in open_at for t in span} | {START + dt.timedelta(days=d) for d in range(5)}
        for t in sorted(instants):
            n = sum(a <= t < b for a, b in open_at)
            if n > want.get((project, t.date()), (0,))[0]:
                want[project, t.date()] = (n, t)
    assert found == want


def test_sessions_meet_spikes_once(spark):
    rows = _requests(2, 500)
    hours = [(p, q, START + dt.timedelta(hours=h)) for p in ("en", "de") for q in "AB" for h in (0, 1, 2, 9, 30, 31, 70)]
    spikes = presence.spikes_of(spark.createDataFrame(hours, "project string, page string, hour timestamp"))
    runs = [(START + dt.timedelta(hours=a), START + dt.timedelta(hours=b)) for a, b in ((0, 3), (9, 10), (30, 32), (70, 71))]
    assert {tuple(r) for r in spikes.collect()} == {(p, q, *run) for p in ("en", "de") for q in "AB" for run in runs}
    found = [tuple(r) for r in presence.sessions_in_spikes(spark.createDataFrame(rows, REQUEST), spikes).collect()]
    want = set()
    for client, session in _sessions(rows, lambda r: r[1]):
        opened, closed = session[0][5], session[-1][5] + GAP
        for (project, page), n in collections.Counter((r[2], r[3]) for r in session).items():
            want |= {(project, page, a, b, client, opened, closed, n) for a, b in runs if page != "C" and a < closed and opened < b}
    assert len(found) == len(want) and set(found) == want


def test_overlap_join_has_no_nested_loop(spark):
    spans = spark.createDataFrame([(1, START, START + 50 * GAP), (1, START, START)], "k long, a timestamp, b timestamp")
    met = overlap_join(spans, spans.toDF("k", "c", "d"), ["k"], ("a", "b"), ("c", "d"), bin_seconds=600)
    assert met.count() == 1
    assert "NestedLoop" not in met._jdf.queryExecution().executedPlan().toString()


def test_open_counts_carry_over_bins(spark):
    changes = [("x", START, 1), ("x", START + 5 * GAP, 1), ("x", START + 5 * GAP, -1), ("x", START + 9 * GAP, -1), ("y", START, 2)]
    found = open_counts(spark.createDataFrame(changes, "k string, at timestamp, change int"), "k", "at", "change", bin_seconds=60)
    assert {tuple(r) for r in found.collect()} == {("x", START, 1), ("x", START + 5 * GAP, 1), ("x", START + 9 * GAP, 0), ("y", START, 2)}


def test_weighted_median_equals_brute_force(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["hot", "hot", "a", None]), draw.choice([-1.5, 0.0, draw.random(), 4.25]), draw.randrange(1, 9)) for _ in range(400)]
    found = {r[0]: tuple(r)[1:] for r in weighted_median(spark.createDataFrame(rows, "k string, v double, w long"), "k", "v", "w").collect()}
    want = {}
    for k in {r[0] for r in rows}:
        own = sorted((v, w) for key, v, w in rows if key == k)
        total, upto = sum(w for _, w in own), 0
        for v, w in own:
            upto += w
            if 2 * upto >= total:
                want[k] = (len(own), total, v)
                break
    assert found == want


def test_reach_is_close_and_refreshed_by_day(spark, sf01):
    reqs = views.requests(spark, sf01, "project", "event_time", "client_id").cache()
    path = scratch_path(spark, "test-reach")
    presence.store_daily_clients(reqs, path)
    days = [dt.date(2024, 3, 4), dt.date(2024, 3, 8)]
    rows = reqs.filter(F.to_date("event_time").between(*map(F.lit, days))).select("project", "client_id").distinct().collect()
    exact = collections.Counter(r["project"] for r in rows) | {None: len({r["client_id"] for r in rows})}
    found = sorted(map(tuple, presence.clients_reached(spark, path, *days).collect()), key=str)
    assert {k for k, _ in found} == set(exact)
    assert all(abs(n - exact[k]) <= max(1, 0.05 * exact[k]) for k, n in found)
    presence.refresh_day(reqs, path, days[0])
    assert sorted(map(tuple, presence.clients_reached(spark, path, *days).collect()), key=str) == found
    assert presence.clients_reached(spark, path, dt.date(2030, 1, 1)).count() == 0
    reqs.unpersist()


@pytest.mark.parametrize("delay", ["1 day", "4 days"])
def test_dead_ends_survive_restarts_in_any_order(spark, delay):
    """Each batch is a run of its own; with the short delay requests come in order, with the long one at random."""
    rows = _requests(5, 600)
    rows.sort(key=lambda r: (r[5], r[0]) if delay == "1 day" else r[0])
    out = scratch_path(spark, "test-dead-ends")
    schema = spark.createDataFrame([], REQUEST).schema
    for part in range(4):
        spark.createDataFrame(rows[part * 150 : (part + 1) * 150], schema).coalesce(1).write.mode("append").parquet(f"{out}/requests")
        stream = spark.readStream.schema(schema).parquet(f"{out}/requests")
        run_to_end(dead_ends.start_dead_ends(stream, f"{out}/told", f"{out}/checkpoint", delay, slots=2))
    viewed = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r[5]):
        if r[4] == "view":
            viewed[r[1]].append(r[5])
    want = set()
    for req, client, project, page, action, at in rows:
        after = viewed[client][bisect.bisect_left(viewed[client], at) :]
        if action == "search" and not (after and after[0] - at <= GAP):
            want.add((req, client, project, page, at))
    assert {tuple(r) for r in dead_ends.dead_ends(spark, f"{out}/told").collect()} == want
    passed = {tuple(r) for r in dead_ends.dead_ends(spark, f"{out}/told", passed_only=True).collect()}
    assert passed <= want and (passed or delay != "1 day")
