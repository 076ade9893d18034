"""Searches that lead nowhere: keyed stream state with event-time timers.

A search leads nowhere when its client views no page in the time that follows.
That is known only once event time has passed, so state waits for it. Clients
are grouped into slots, and state is kept per slot and hour: a view counts in
each hour from which a search can still wait for it. So a crawler's
requests spread over many small states, and each is freed when its hour is over.

The stream tells of each search when it starts to wait, when a view answers it
and when its time is up. Which searches led nowhere follows from all that was told, so
late views, batch boundaries and the end of the stream need no special care.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.session import scratch_path
from tessera.streaming.common import portable, read_batches, run_to_end, write_each_batch
from tessera.streaming.view_jobs import first_deliveries_to, request_stream

WAIT = 30 * 60 * 1_000_000
HOUR = 3600 * 1_000_000
#: Of the views of a client, the first and the last in each span of this length answer all searches that the others would.
SPAN = 10 * 60 * 1_000_000
#: What is told of a search, in the order in which it can happen.
WAITING, NOWHERE, ANSWERED = 0, 1, 2
TOLD = "req_id long, client_id long, project string, page string, event_time timestamp, told int"
STATE = "req_ids array<long>, searchers array<long>, searched array<long>, viewers array<long>, viewed array<long>"


def answered(searchers: np.ndarray, searched: np.ndarray, viewers: np.ndarray, viewed: np.ndarray) -> np.ndarray:
    """Whether the client of each search has a view within ``WAIT`` after it; times in microseconds."""
    if not len(viewers):
        return np.zeros(len(searchers), bool)
    order = np.lexsort((viewed, viewers))
    viewers, viewed = viewers[order], viewed[order]
    # Clients as small numbers, so that client and time fit into one that can be looked up.
    names = np.unique(np.concatenate([viewers, searchers]))
    start = min(viewed.min(), searched.min()) if len(searched) else 0
    width = np.int64(max(viewed.max(), searched.max(initial=0)) - start + WAIT + 1)
    views = np.searchsorted(names, viewers) * width + viewed - start
    wanted = np.searchsorted(names, searchers) * width + searched - start
    at = np.searchsorted(views, wanted)
    following = np.append(views, np.iinfo(np.int64).max)[at]
    return following - wanted <= WAIT


def thinned(viewers: np.ndarray, viewed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last view of each client in each span of ten minutes."""
    spans = pd.DataFrame({"c": viewers, "s": viewed // SPAN, "t": viewed}).groupby(["c", "s"])["t"].agg(["min", "max"])
    kept = spans.stack().reset_index()[["c", 0]].drop_duplicates()
    return kept["c"].to_numpy(np.int64), kept[0].to_numpy(np.int64)


def _judge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Tell what became of the searches of one slot and hour."""
    held = state.get if state.exists else ([],) * 5
    ids, searchers, searched, viewers, viewed = (np.array(x, np.int64) for x in held)
    if not state.hasTimedOut:
        for rows in batches:
            is_view = rows["req_id"].isna().to_numpy()
            views, new = rows[is_view], rows[~is_view]
            viewers, viewed = thinned(
                np.concatenate([viewers, views["client_id"].to_numpy(np.int64)]), np.concatenate([viewed, views["at"].to_numpy(np.int64)])
            )
            ids = np.concatenate([ids, new["req_id"].to_numpy(np.int64)])
            searchers = np.concatenate([searchers, new["client_id"].to_numpy(np.int64)])
            searched = np.concatenate([searched, new["at"].to_numpy(np.int64)])
            if len(new):
                yield new[["req_id", "client_id", "project", "page", "event_time"]].assign(told=WAITING)
    done = answered(searchers, searched, viewers, viewed)
    if done.any():
        yield _told(ids[done], ANSWERED)
    now = state.getCurrentWatermarkMs() * 1000
    over = ~done & (searched + WAIT < now)
    if over.any():
        yield _told(ids[over], NOWHERE)
    ids, searchers, searched = (x[~done & ~over] for x in (ids, searchers, searched))
    end = (int(key[0]) + 1) * HOUR
    if end < now and not len(ids):
        state.remove()
        return
    state.update(tuple(x.tolist() for x in (ids, searchers, searched, viewers, viewed)))
    due = min(int(searched.min()) + WAIT, max(end, now)) if len(ids) else end
    state.setTimeoutTimestamp(max(due, now) // 1000 + 1)


def _told(ids: np.ndarray, what: int) -> pd.DataFrame:
    rows = pd.DataFrame({"req_id": ids, "client_id": None, "project": None, "page": None, "event_time": pd.NaT, "told": what})
    return rows.astype({"client_id": "Int64", "event_time": "datetime64[ns]", "told": "int32"})


def start_dead_ends(
    requests: DataFrame, out_dir: str, checkpoint: str, delay: str = "1 day", slots: int = 8, available_now: bool = True
) -> StreamingQuery:
    """Follow the searches of a request stream; ``delay`` is how late a request may come.

    ``slots`` is the number of states for each hour. One holds a few numbers for each
    client with a request in that hour.
    """
    portable()
    timed = requests.filter(F.col("action").isin("search", "view")).withWatermark("event_time", delay)
    at, view = F.unix_micros("event_time"), F.col("action") == "view"
    hour, earlier = F.floor(at / HOUR), F.floor((at - WAIT) / HOUR)
    rows = timed.select(
        F.when(~view, F.col("req_id")).alias("req_id"), "client_id",
        *[F.when(~view, F.col(c)).alias(c) for c in ("project", "page")],
        "event_time", at.alias("at"),
        F.explode(F.when(view, F.array_distinct(F.array(earlier, hour))).otherwise(F.array(hour))).alias("hour"),
        F.pmod(F.xxhash64("client_id"), F.lit(slots)).alias("slot"),
    )
    told = rows.groupBy("hour", "slot").applyInPandasWithState(_judge, TOLD, STATE, "update", GroupStateTimeout.EventTimeTimeout)
    writer = told.writeStream.outputMode("update").foreachBatch(write_each_batch(out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def dead_ends(spark: SparkSession, out_dir: str, passed_only: bool = False) -> DataFrame:
    """Searches that led nowhere by all that has been told; with ``passed_only``, only those whose time is up."""
    columns = ["client_id", "project", "page", "event_time"]
    searches = read_batches(spark, out_dir).groupBy("req_id").agg(*[F.max(c).alias(c) for c in columns], F.max("told").alias("told"))
    return searches.filter(F.col("told").between(NOWHERE if passed_only else WAITING, NOWHERE)).select("req_id", *columns)


def search_dead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches after which the client views no page within thirty minutes, followed over the request stream."""
    out_dir = scratch_path(spark, "dead-ends")
    sink = first_deliveries_to(spark, data_dir, out_dir)
    run_to_end(start_dead_ends(request_stream(spark, sink), f"{out_dir}/told", f"{out_dir}/_checkpoint_searches"))
    return dead_ends(spark, f"{out_dir}/told")
