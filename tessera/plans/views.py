"""Batch jobs over the page-view message log.

*Decoded rows* are the valid records of the log, one per (topic, partition,
offset). *Requests* keep one decoded row per ``req_id`` (the delivery with the
lowest partition, then offset), so redeliveries do not count twice. Both are
defined in ``tessera.sources.message_log``; every report here starts from one
of them and reads only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.joins import heavy_keys, lookup_join, salted_left_join
from tessera.operators.ranking import top_n
from tessera.operators.sequence import running_max, with_previous
from tessera.plans import pagecounts
from tessera.sources import message_log as ml
from tessera.session import checkpoint_root, scratch_path, use_utc
from tessera.tables import table_path


def decoded(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Decoded rows of the view log of ``data_dir``, with all or only the named columns."""
    use_utc(spark)
    return ml.decode_log(ml.read_log(spark, table_path(data_dir, "view_messages")), *columns)


def requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Requests of the view log of ``data_dir``: one decoded row per req_id, with all or only the named columns."""
    use_utc(spark)
    classified = ml.classify_messages(ml.read_log(spark, table_path(data_dir, "view_messages")))
    return ml.requests_of(ml.decoded_rows(classified), *columns)


def offset_range_filter(starts: dict[int, int] | None, ends: dict[int, int] | None) -> Column:
    """Predicate selecting ``start <= offset < end`` per partition; unlisted bounds are open.

    Written as an OR of per-partition ranges so that Parquet row groups outside
    the ranges are skipped by their offset statistics.
    """
    starts, ends = starts or {}, ends or {}
    listed = sorted(set(starts) | set(ends))
    cond = ~F.col("partition").isin(*listed) if listed else F.lit(True)
    for p in listed:
        part = F.col("partition") == F.lit(p)
        if p in starts:
            part = part & (F.col("offset") >= F.lit(starts[p]))
        if p in ends:
            part = part & (F.col("offset") < F.lit(ends[p]))
        cond = cond | part
    return cond


def replay_offsets(log: DataFrame, starts=None, ends=None) -> DataFrame:
    """Decoded rows of the records inside the chosen per-partition offset ranges."""
    return ml.decode_log(log.filter(offset_range_filter(starts, ends)))


def view_offset_replay(spark: SparkSession, data_dir: str, starts=None, ends=None) -> DataFrame:
    """Replay the log from per-partition start offsets (inclusive) to optional end offsets (exclusive)."""
    use_utc(spark)
    return replay_offsets(ml.read_log(spark, table_path(data_dir, "view_messages")), starts, ends)


def view_message_encode(spark: SparkSession, data_dir: str, servers: str | None = None) -> DataFrame:
    """Requests re-encoded as keyed JSON messages and published to a downstream topic.

    Without Kafka ``servers`` the topic is a folder below the checkpoint root,
    and the result is read back from it: req_id (from the message body), key
    and value as text.
    """
    encoded = ml.encode_requests(requests(spark, data_dir))
    if servers:
        ml.publish(encoded, "pageviews-decoded", "", servers)
        return encoded
    topic = scratch_path(spark, "topic-pageviews-decoded")
    ml.publish(encoded, "pageviews-decoded", topic)
    messages = spark.read.parquet(topic)
    value = F.decode("value", "UTF-8")
    return messages.select(
        F.get_json_object(value, "$.req_id").cast("bigint").alias("req_id"),
        F.decode("key", "UTF-8").alias("key"),
        value.alias("value"),
    )


def view_error_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and bad record counts gathered as observed metrics of the decoding pass that writes decoded rows."""
    from tessera.streaming.ingest import decode_and_store

    use_utc(spark)
    log = ml.read_log(spark, table_path(data_dir, "view_messages"))
    stored = decode_and_store(spark, log, scratch_path(spark, "view-decode"))
    counts = stored.counts
    valid = spark.read.parquet(stored.decoded_path)
    redelivered = valid.select((F.count(F.lit(1)) - F.count_distinct("req_id")).alias("redelivered"))
    return redelivered.select(
        F.lit(counts["records"]).cast("bigint").alias("records"),
        F.lit(counts["valid"]).cast("bigint").alias("valid"),
        F.lit(counts["null_value"]).cast("bigint").alias("null_value"),
        F.lit(counts["not_json"]).cast("bigint").alias("not_json"),
        F.lit(counts["bad_fields"]).cast("bigint").alias("bad_fields"),
        F.col("redelivered").cast("bigint").alias("redelivered"),
    )


def client_activity_top(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` busiest clients of each UTC day, with distinct pages and share of the day."""
    reqs = requests(spark, data_dir, "event_time", "client_id", "project", "page").withColumn("day", F.to_date("event_time"))
    per_page = reqs.groupBy("day", "client_id", "project", "page").agg(F.count(F.lit(1)).alias("k"))
    per_client = per_page.groupBy("day", "client_id").agg(
        F.sum("k").alias("requests"), F.count(F.lit(1)).alias("pages")
    )
    per_day = per_client.groupBy("day").agg(F.sum("requests").alias("_day_total"))
    ranked = top_n(per_client, ["day"], [F.col("requests").desc(), F.col("client_id").asc()], n)
    return ranked.join(per_day, "day").select(
        "day", "rank", "client_id", "requests", "pages", (F.col("requests") / F.col("_day_total")).alias("share")
    )


def view_distinct_clients_approx(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate (HyperLogLog++) and exact distinct clients per project and day.

    Clients are made distinct first. Both counts in one aggregation would keep
    a sketch for every client of a day instead of one for the day.
    """
    reqs = requests(spark, data_dir, "project", "event_time", "client_id").withColumn("day", F.to_date("event_time"))
    clients = reqs.select("project", "day", "client_id").distinct()
    return clients.groupBy("project", "day").agg(
        F.approx_count_distinct("client_id", rsd).alias("clients_approx"),
        F.count("client_id").alias("clients_exact"),
    )


def view_delay_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of broker delay (seconds) per broker hour, from bounded summaries."""
    rows = decoded(spark, data_dir, "broker_ts", "event_time").select(
        F.date_trunc("hour", "broker_ts").alias("hour"),
        ((F.unix_micros("broker_ts") - F.unix_micros("event_time")) / F.lit(1e6)).alias("delay"),
    )
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("delay", 0.5, accuracy).alias("p50"),
        F.percentile_approx("delay", 0.9, accuracy).alias("p90"),
        F.percentile_approx("delay", 0.99, accuracy).alias("p99"),
    )


def view_gap_since_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time since the same client's previous request, for every request."""
    reqs = requests(spark, data_dir, "req_id", "client_id", "event_time")
    with_prev = with_previous(reqs, "client_id", "event_time", "req_id", [])
    gap = (F.unix_micros("event_time") - F.unix_micros("prev_event_time")) / F.lit(1e6)
    return with_prev.select("req_id", "client_id", "event_time", "prev_req_id", gap.alias("gap_seconds"))


def view_action_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project and day: requests and distinct searching, viewing and editing clients."""
    reqs = requests(spark, data_dir, "project", "event_time", "client_id", "action").withColumn("day", F.to_date("event_time"))
    per_client = reqs.groupBy("project", "day", "client_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.max((F.col("action") == "search").cast("int")).alias("s"),
        F.max((F.col("action") == "view").cast("int")).alias("v"),
        F.max((F.col("action") == "edit").cast("int")).alias("e"),
    )
    funnel = per_client.groupBy("project", "day").agg(
        F.sum("k").alias("requests"),
        F.sum("s").cast("bigint").alias("searchers"),
        F.sum("v").cast("bigint").alias("viewers"),
        F.sum("e").cast("bigint").alias("editors"),
    )
    return funnel.withColumn(
        "edit_rate", F.when(F.col("viewers") != 0, F.col("editors") / F.col("viewers"))
    )


def _first_word(text: Column) -> Column:
    """First maximal run of non-space characters, null when there is none."""
    return F.nullif(F.regexp_extract(text, r"^ *([^ ]+)", 1), F.lit(""))


def agent_product(agent: str | Column = "agent") -> Column:
    """Product named by a user agent: browsers by the word after the first ')', others by their first word."""
    a = F.col(agent) if isinstance(agent, str) else agent
    close = F.instr(a, ")")
    after = F.when(close > 0, F.substr(a, close + F.lit(1)))
    word = F.when(a.startswith("Mozilla/"), _first_word(after)).otherwise(_first_word(a))
    return F.substring_index(word, "/", 1)


def view_agent_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, clients and bytes per user-agent product, null agents grouped together."""
    reqs = requests(spark, data_dir, "agent", "client_id", "bytes")
    tagged = reqs.select(agent_product("agent").alias("product"), "client_id", "bytes")
    per_client = tagged.groupBy("product", "client_id").agg(
        F.count(F.lit(1)).alias("k"), F.sum("bytes").alias("b")
    )
    return per_client.groupBy("product").agg(
        F.sum("k").alias("requests"), F.count(F.lit(1)).alias("clients"), F.sum("b").alias("bytes")
    )


def view_salted_page_join(spark: SparkSession, data_dir: str, salts: int = 16) -> DataFrame:
    """Every viewed request with its page's daily dump views; hot pages are salted over ``salts`` tasks."""
    views = (
        requests(spark, data_dir, "req_id", "event_time", "project", "page", "action")
        .filter(F.col("action") == "view")
        .select("req_id", F.to_date("event_time").alias("day"), "project", "page")
    )
    # Written once: the hot keys are counted from it and the join reads it again.
    checkpoint_root(spark)
    views = views.checkpoint()
    daily = pagecounts.daily_views_of(pagecounts.hourly_counts(spark, data_dir)).select(
        "day", "project", "page", F.col("views").alias("dump_views")
    )
    keys = ["day", "project", "page"]
    hot = heavy_keys(views, keys, min_share=0.01)
    joined = salted_left_join(views, daily, keys, hot, salts)
    return joined.select("req_id", "day", "project", "page", "dump_views")


def pagecount_vs_stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly views from the dumps against views counted from the message stream, full outer matched."""
    dumps = pagecounts.hourly_counts(spark, data_dir).select(
        "hour", "project", "page", F.col("views").alias("dump_views")
    )
    stream = (
        requests(spark, data_dir, "event_time", "project", "page", "action")
        .filter(F.col("action") == "view")
        .groupBy(F.date_trunc("hour", "event_time").alias("hour"), "project", "page")
        .agg(F.count(F.lit(1)).alias("stream_views"))
    )
    joined = dumps.join(stream, ["hour", "project", "page"], "full")
    d = F.coalesce("dump_views", F.lit(0))
    s = F.coalesce("stream_views", F.lit(0))
    return joined.select("hour", "project", "page", d.alias("dump_views"), s.alias("stream_views"), (d - s).alias("diff"))


SESSION_GAP_SECONDS = 30 * 60


def session_pages(reqs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per client session and page: requests (``k``), edits (``e``) and the time of the last request (``last``).

    A pause longer than the gap starts a new session (exactly the gap does not).
    """
    rows = reqs.select("client_id", "req_id", "event_time", "project", "page", "action")
    with_prev = with_previous(rows, "client_id", "event_time", "req_id", [])
    pause = F.unix_micros("event_time") - F.unix_micros("prev_event_time")
    starts = with_prev.withColumn(
        "_start",
        F.when(F.col("prev_event_time").isNull() | (pause > F.lit(gap_seconds * 1_000_000)), F.col("event_time")),
    ).drop("prev_event_time", "prev_req_id")
    marked = running_max(starts, "client_id", "event_time", "req_id", "_start", "session_start")
    return marked.groupBy("client_id", "session_start", "project", "page").agg(
        F.count(F.lit(1)).alias("k"),
        F.count(F.when(F.col("action") == "edit", 1)).alias("e"),
        F.max("event_time").alias("last"),
    )


def sessions_of_pages(per_page: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session of ``session_pages``."""
    sessions = per_page.groupBy("client_id", "session_start").agg(
        F.sum("k").alias("requests"),
        F.count(F.lit(1)).alias("pages"),
        F.sum("e").alias("edits"),
        F.max("last").alias("last"),
    )
    return sessions.select(
        "client_id",
        "session_start",
        (F.col("last") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        "requests",
        "pages",
        "edits",
    )


def sessions_of(reqs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per client: a pause longer than the gap starts a new one (exactly the gap does not)."""
    return sessions_of_pages(session_pages(reqs, gap_seconds), gap_seconds)


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each client: runs of requests separated by pauses longer than thirty minutes."""
    return sessions_of(requests(spark, data_dir, "client_id", "req_id", "event_time", "project", "page", "action"))


def page_steps(views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Counted steps from page to page between a client's consecutive views of one project.

    A view more than ``gap_seconds`` after the one before it starts a visit;
    its ``from_page`` is null.
    """
    ordered = with_previous(views, ["client_id", "project"], "event_time", "req_id", ["page"])
    pause = F.unix_micros("event_time") - F.unix_micros("prev_event_time")
    source = F.when(pause <= F.lit(gap_seconds * 1_000_000), F.col("prev_page"))
    steps = ordered.groupBy("project", source.alias("from_page"), F.col("page").alias("to_page")).agg(
        F.count(F.lit(1)).alias("steps")
    )
    # The window sees one row per pair of pages, not the views.
    leaving = F.sum("steps").over(Window.partitionBy("project", "from_page"))
    return steps.withColumn("share", F.col("steps") / leaving)


def page_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """How readers move from page to page, and where their visits begin."""
    views = requests(spark, data_dir, "client_id", "req_id", "event_time", "project", "page", "action")
    return page_steps(views.filter(F.col("action") == "view").drop("action"))


def hot_pages_per_window(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top ``n`` pages of every hourly event-time window."""
    reqs = requests(spark, data_dir, "event_time", "project", "page")
    counts = reqs.groupBy(F.date_trunc("hour", "event_time").alias("window_start"), "project", "page").agg(
        F.count(F.lit(1)).alias("requests")
    )
    order = [F.col("requests").desc(), F.col("project").asc(), F.col("page").asc()]
    return top_n(counts, ["window_start"], order, n).select("window_start", "rank", "project", "page", "requests")


def client_slots(reqs: DataFrame, slide: str = "15 minutes") -> DataFrame:
    """Requests (``k``) per client, project and slot of ``slide``; slots start on its multiples."""
    slot = F.window("event_time", slide).start.alias("slot")
    return reqs.groupBy(slot, "project", "client_id").agg(F.count(F.lit(1)).alias("k"))


def sliding_counts(slots: DataFrame, size: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Requests and distinct clients per project in sliding windows, from counts per client and slot.

    Counts of one client and slot may be spread over several rows.
    """
    windowed = slots.select(F.window("slot", size, slide).alias("w"), "project", "client_id", "k")
    per_client = windowed.groupBy("w", "project", "client_id").agg(F.sum("k").alias("k"))
    per_window = per_client.groupBy("w", "project").agg(
        F.sum("k").alias("requests"), F.count(F.lit(1)).alias("clients")
    )
    return per_window.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "project", "requests", "clients"
    )


def enrich_with_projects(reqs: DataFrame, projects: DataFrame) -> DataFrame:
    """Attach language, family and mobile flag of each request's project (nulls when unknown)."""
    lookup = projects.select("project", "language", "family", "mobile")
    joined = lookup_join(reqs, lookup, "project", "left")
    return joined.select("req_id", "event_time", "project", "page", "action", "language", "family", "mobile")
