"""Event-time window aggregations over streams, with watermarks for late data.

* ``start_late_windows``: tumbling windows per key in ``append`` mode. The
  watermark (largest event time seen minus a delay) decides when a window is
  final; rows of windows already closed are dropped and counted by Spark as
  ``numRowsDroppedByWatermark``; window state is freed once emitted.
* ``start_daily_counts``: the same pattern with one-day windows over ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

PAGE_CELL_BITS = 12
PAGE_CELLS = 1 << PAGE_CELL_BITS
MOST_BY_CELLS = 3100


def dropped_per_batch(progress: list[dict]) -> list[dict]:
    """Per micro-batch: input rows, the watermark it ran under, and Spark's late-row metric.

    ``numRowsDroppedByWatermark`` counts rows reaching the state store, which
    are already partially aggregated per window, so several late input rows of
    one window may count once; ``late_input_rows`` gives exact input counts.
    """
    out = []
    for p in progress:
        dropped = sum(op.get("numRowsDroppedByWatermark", 0) for op in p.get("stateOperators", []))
        out.append(
            {
                "batch_id": p["batchId"],
                "input_rows": p.get("numInputRows", 0),
                "watermark": p.get("eventTime", {}).get("watermark"),
                "state_rows_dropped": dropped,
            }
        )
    return out


def late_input_rows(batches: DataFrame, watermarks: DataFrame, window_end: F.Column) -> DataFrame:
    """Exact late rows per batch: rows whose window ends at or before the watermark of their batch.

    ``batches`` holds the input rows with a ``batch_id``; ``watermarks`` one row
    per batch (``batch_id``, ``watermark``), a table as long as the batch count.
    """
    tagged = batches.join(F.broadcast(watermarks), "batch_id")
    late = F.col("watermark").isNotNull() & (window_end <= F.col("watermark"))
    return tagged.groupBy("batch_id").agg(F.count(F.when(late, 1)).alias("dropped"))


def _start(agg: DataFrame, out_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    # With a single stateful operator, judge lateness against the current
    # watermark rather than the previous batch's (the default when several
    # stateful operators may be chained), so a row is dropped as soon as its
    # window has closed.
    # The query runs on a copy of the session taken at start, so the caller's
    # setting is restored right after.
    conf = agg.sparkSession.conf
    key = "spark.sql.streaming.statefulOperator.allowMultiple"
    saved = conf.get(key, None)
    conf.set(key, "false")
    try:
        writer = (
            agg.writeStream.outputMode("append")
            .format("parquet")
            .option("path", out_dir)
            .option("checkpointLocation", checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
    finally:
        if saved is None:
            conf.unset(key)
        else:
            conf.set(key, saved)


def start_late_windows(
    decoded: DataFrame,
    out_dir: str,
    checkpoint: str,
    size: str = "10 minutes",
    delay: str = "10 minutes",
    available_now: bool = True,
) -> StreamingQuery:
    """Views and bytes per (window, project), emitted once per window when the watermark passes it."""
    agg = (
        decoded.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", size).alias("w"), "project")
        .agg(F.count(F.lit(1)).alias("views"), F.sum("bytes").alias("bytes"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "project", "views", "bytes")
    )
    return _start(agg, out_dir, checkpoint, available_now)


def start_daily_counts(
    ratings: DataFrame,
    out_dir: str,
    checkpoint: str,
    delay: str = "7 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Ratings and starred ratings per UTC day, each day emitted once the watermark passes its end."""
    agg = (
        ratings.withWatermark("rated_at", delay)
        .groupBy(F.window("rated_at", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("ratings"), F.count("stars").alias("starred"))
        .select(F.to_date(F.col("w.start")).alias("day"), "ratings", "starred")
    )
    return _start(agg, out_dir, checkpoint, available_now)


def emitted(spark: SparkSession, out_dir: str, *columns: str) -> DataFrame:
    """Rows emitted so far by an append-mode window query (committed files only, by the sink's log)."""
    return spark.read.parquet(out_dir).select(*columns)


def _pages_estimate(taken: F.Column, sketch: F.Column) -> F.Column:
    """Distinct pages by linear counting over the cells taken, or by the sketch if there are many."""
    free = F.lit(PAGE_CELLS) - taken
    by_cells = F.round(PAGE_CELLS * F.log(PAGE_CELLS / free)).cast("bigint")
    return F.when((free > 0) & (by_cells <= MOST_BY_CELLS), by_cells).otherwise(F.hll_sketch_estimate(sketch))


def start_sessions(
    requests: DataFrame,
    out_dir: str,
    checkpoint: str,
    gap: str = "30 minutes",
    delay: str = "6 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Client sessions as streaming session windows, each emitted once the watermark passes its end.

    Requests up to ``gap`` apart share a session; a session's end is its last
    request plus the gap. Distinct pages are estimated, since exact distinct counts
    are not available in a streaming aggregation: by how many of ``PAGE_CELLS`` cells the
    pages' hashes fall into, or by a sketch once that exceeds ``MOST_BY_CELLS``. Both start small, as most
    sessions are short and every request begins as a session of its own.
    """
    page = F.concat_ws("\u0001", "project", "page")
    cell = F.shiftrightunsigned(F.xxhash64(page), 64 - PAGE_CELL_BITS).cast("int")
    agg = (
        requests.withWatermark("event_time", delay)
        .groupBy(F.session_window("event_time", gap).alias("s"), "client_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.collect_set(cell).alias("cells"),
            F.hll_sketch_agg(page, PAGE_CELL_BITS).alias("sketch"),
            F.count(F.when(F.col("action") == "edit", 1)).alias("edits"),
        )
        .select(
            "client_id",
            F.col("s.start").alias("session_start"),
            F.col("s.end").alias("session_end"),
            "requests",
            _pages_estimate(F.size("cells"), F.col("sketch")).alias("pages_approx"),
            "edits",
        )
    )
    return _start(agg, out_dir, checkpoint, available_now)
