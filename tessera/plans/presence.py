"""Who was there when: sessions during traffic spikes, sessions open at once, and clients reached over any days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.intervals import open_counts, overlap_join
from tessera.operators.sequence import with_previous
from tessera.plans import pagecounts, views
from tessera.session import checkpoint_root, scratch_path

#: Registers of a client sketch, as a power of two: a standard error below 1 % in at most 16 kB.
SKETCH_BITS = 14


def spikes_of(hours: DataFrame) -> DataFrame:
    """Spikes (``project``, ``page``, ``spike_start``, ``spike_end``): hours of one page that follow one another without a gap."""
    in_order = Window.partitionBy("project", "page").orderBy("hour")
    run = F.floor(F.unix_seconds("hour") / 3600) - F.row_number().over(in_order)
    spikes = hours.select("project", "page", "hour", run.alias("run")).groupBy("project", "page", "run").agg(
        F.min("hour").alias("spike_start"), (F.max("hour") + F.expr("interval 1 hour")).alias("spike_end")
    )
    return spikes.drop("run")


def sessions_in_spikes(reqs: DataFrame, spikes: DataFrame) -> DataFrame:
    """Each session and spike that are open at a common instant, where the session asked for the spike's page."""
    checkpoint_root(reqs.sparkSession)
    per_page = views.session_pages(reqs).checkpoint()
    # Few pages ever spike, so most of the sessions' pages leave before the larger joins.
    asked = per_page.join(spikes.select("project", "page").distinct(), ["project", "page"], "left_semi")
    sessions = views.sessions_of_pages(per_page).select("client_id", "session_start", "session_end")
    there = asked.select("project", "page", "client_id", "session_start", F.col("k").alias("requests"))
    there = there.join(sessions, ["client_id", "session_start"])
    met = overlap_join(there, spikes, ["project", "page"], ("session_start", "session_end"), ("spike_start", "spike_end"))
    return met.select("project", "page", "spike_start", "spike_end", "client_id", "session_start", "session_end", "requests")


def page_spike_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which client sessions on a page were open during that page's traffic spikes."""
    reqs = views.requests(spark, data_dir, "client_id", "req_id", "event_time", "project", "page", "action")
    checkpoint_root(spark)
    return sessions_in_spikes(reqs, spikes_of(pagecounts.page_hour_anomalies(spark, data_dir)).checkpoint())


def peak_sessions(reqs: DataFrame, gap_seconds: int = views.SESSION_GAP_SECONDS) -> DataFrame:
    """``peak``, the most sessions open at one instant, and ``peak_at``, the first such instant, per project and UTC day.

    A session belongs to one client and project and stays open until
    ``gap_seconds`` after its last request. Where a new one starts, the client's
    session before it has closed, so the changes follow from each request and the one before.
    """
    checkpoint_root(reqs.sparkSession)
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    ordered = with_previous(reqs.select("client_id", "project", "req_id", "event_time"), ["client_id", "project"], "event_time", "req_id", [])
    starts = ordered.filter(F.col("prev_event_time").isNull() | (F.col("event_time") > F.col("prev_event_time") + gap))
    opened = F.struct(F.col("event_time").alias("at"), F.lit(1).alias("change"))
    closed = F.struct((F.col("prev_event_time") + gap).alias("at"), F.lit(-1).alias("change"))
    turns = starts.select("project", F.explode(F.array(opened, closed)).alias("c")).select("project", "c.at", "c.change").filter("at is not null")
    ends = reqs.groupBy("client_id", "project").agg(F.max("event_time").alias("last")).select("project", (F.col("last") + gap).alias("at"), F.lit(-1).alias("change"))
    changes = turns.unionByName(ends).groupBy("project", "at").agg(F.sum("change").alias("change")).checkpoint()
    # Sessions that run past midnight count there too, even if nothing changes on that day.
    days = F.sequence(F.date_trunc("day", F.min("at")), F.date_trunc("day", F.max("at")), F.expr("interval 1 day"))
    midnights = changes.groupBy("project").agg(days.alias("days")).select("project", F.explode("days").alias("at"), F.lit(0).alias("change"))
    counted = open_counts(changes.unionByName(midnights), "project", "at", "change").filter("open > 0")
    best = F.max_by(F.struct("open", "at"), F.struct("open", -F.unix_micros("at"))).alias("best")
    peaks = counted.groupBy("project", F.to_date("at").alias("day")).agg(best)
    return peaks.select("project", "day", F.col("best.open").alias("peak"), F.col("best.at").alias("peak_at"))


def project_peak_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most sessions open at once in each project on each day, and when that was."""
    return peak_sessions(views.requests(spark, data_dir, "client_id", "project", "req_id", "event_time"))


def store_daily_clients(reqs: DataFrame, path: str) -> None:
    """Write one sketch of the clients per project and UTC day of ``reqs`` (``project``, ``event_time``, ``client_id``).

    Days that ``reqs`` holds replace what is stored for them; other days stay untouched.
    """
    daily = reqs.groupBy("project", F.to_date("event_time").alias("day")).agg(
        F.hll_sketch_agg("client_id", SKETCH_BITS).alias("clients")
    )
    daily.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def refresh_day(reqs: DataFrame, path: str, day: dt.date) -> None:
    """Summarize one day of ``reqs`` again."""
    store_daily_clients(reqs.filter(F.to_date("event_time") == F.lit(day)), path)


def clients_reached(spark: SparkSession, path: str, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Estimated distinct ``clients`` per project, and of all projects together (``project`` null), over a range of days.

    Reads the stored sketches of these days alone. Both ends are included; without them the range is open.
    """
    stored = spark.read.schema("project string, clients binary, day date").parquet(path)
    if first_day:
        stored = stored.filter(F.col("day") >= F.lit(first_day))
    if last_day:
        stored = stored.filter(F.col("day") <= F.lit(last_day))
    per_project = stored.groupBy("project").agg(F.hll_union_agg("clients").alias("clients"))
    everyone = stored.agg(F.hll_union_agg("clients").alias("clients"), F.count(F.lit(1)).alias("n")).filter("n > 0")
    rows = per_project.unionByName(everyone.select(F.lit(None).cast("string").alias("project"), "clients"))
    return rows.select("project", F.hll_sketch_estimate("clients").alias("clients"))


def client_reach_any_days(
    spark: SparkSession, data_dir: str, first_day: dt.date | None = None, last_day: dt.date | None = None
) -> DataFrame:
    """How many different clients each project reached over a range of days, estimated from stored daily summaries."""
    path = scratch_path(spark, "daily-clients")
    store_daily_clients(views.requests(spark, data_dir, "project", "event_time", "client_id"), path)
    return clients_reached(spark, path, first_day, last_day)
