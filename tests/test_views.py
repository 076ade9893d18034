import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.plans import views
from tessera.sources import message_log as ml
from tests import brute_views as brute
from tests.compare import assert_same_rows, spark_frame


def over_requests(sql: str, reqs: pd.DataFrame) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("requests", reqs)
    return con.execute(sql).df()


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_decoded_and_requests_match_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(spark_frame(views.decoded(spark, d)), brute.decoded(d))
    assert_same_rows(spark_frame(views.requests(spark, d)), brute.requests(d))


def test_error_counter(spark, odd):
    got = views.view_error_counter(spark, odd).first().asDict()
    expect = brute.status_counts(odd)
    dec = brute.decoded(odd)
    expect["redelivered"] = len(dec) - dec["req_id"].nunique()
    assert got == expect
    assert got["valid"] + got["null_value"] + got["not_json"] + got["bad_fields"] == got["records"]


def test_offset_replay(spark, odd):
    full = spark_frame(views.view_offset_replay(spark, odd))
    assert_same_rows(full, brute.decoded(odd))
    part = spark_frame(views.view_offset_replay(spark, odd, {0: 10}, {1: 50}))
    dec = brute.decoded(odd)
    keep = dec[((dec["partition"] != 0) | (dec["offset"] >= 10)) & ((dec["partition"] != 1) | (dec["offset"] < 50))]
    assert_same_rows(part, keep)


def test_encode_round_trip(spark, odd):
    enc = views.view_message_encode(spark, odd)
    as_log = enc.select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("req_id").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.encode("value", "UTF-8").alias("value"),
    )
    back = ml.decoded_rows(ml.classify_messages(as_log)).select("req_id", "event_time", "project", "page", "action", "client_id", "bytes", "agent")
    reqs = brute.requests(odd)[["req_id", "event_time", "project", "page", "action", "client_id", "bytes", "agent"]]
    assert_same_rows(spark_frame(back), reqs)
    keys = {r["req_id"]: r["key"] for r in enc.select("req_id", "key").collect()}
    assert all(keys[r.req_id] == f"{r.project}:{r.page}" for r in reqs.itertuples())


def test_agent_product_rules(spark):
    agents = [
        "Mozilla/5.0 (Windows NT 10.0) Brisk/121.0.1",
        "Mozilla/5.0 (iPhone; CPU) Safara/17.1 Mobile",
        "Mozilla/5.0 no close paren",
        "Mozilla/5.0 (X11)",
        "curl/8.4.0",
        "TrawlBot/7.3 (+https://x.invalid)",
        None,
        "  spaced/1 x",
    ]
    df = spark.createDataFrame([(a,) for a in agents], "agent string")
    got = [r[0] for r in df.select(views.agent_product("agent")).collect()]
    assert got == ["Brisk", "Safara", None, None, "curl", "TrawlBot", None, "spaced"]


def test_salted_join_equals_plain_left_join(spark, odd):
    from tessera.plans import pagecounts

    got = views.view_salted_page_join(spark, odd)
    reqs = views.requests(spark, odd).filter("action = 'view'").select("req_id", F.to_date("event_time").alias("day"), "project", "page")
    daily = pagecounts.page_daily_views(spark, odd).select("day", "project", "page", F.col("views").alias("dump_views"))
    plain = reqs.join(daily, ["day", "project", "page"], "left").select("req_id", "day", "project", "page", "dump_views")
    assert_same_rows(spark_frame(got), spark_frame(plain))


def test_delay_quantiles_within_rank_error(spark, odd):
    got = views.view_delay_quantiles_approx(spark, odd).collect()
    dec = brute.decoded(odd)
    dec["hour"] = dec["broker_ts"].map(lambda t: t.replace(minute=0, second=0, microsecond=0))
    dec["delay"] = [(b - e).total_seconds() for b, e in zip(dec["broker_ts"], dec["event_time"])]
    for row in got:
        vals = sorted(dec[dec["hour"] == row["hour"]]["delay"])
        n = len(vals)
        assert row["rows"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-6]
            assert any(abs(r - q * n) <= max(1, 0.01 * n) + 1 for r in ranks)


def test_records_with_wrong_json_types_are_quarantined(spark):
    """Broken records made up for the test: each differs from the valid one in one place."""
    from tessera.sources import message_log as ml

    good = '{"req_id":1,"event_time":"2024-03-01T00:00:00Z","project":"en","page":"A","action":"view","client_id":1,"bytes":1,"agent":"x"}'
    values = {
        good: "valid",
        good.replace(',"agent":"x"', ""): "valid",
        good.replace('"project":"en"', '"project":5'): "bad_fields",
        good.replace('"page":"A"', '"page":{"a":1}'): "bad_fields",
        good.replace('"agent":"x"', '"agent":7'): "bad_fields",
        good.replace('"', "'"): "not_json",
        good + " tail": "not_json",
        good + " " + good: "not_json",
        good + "," + good: "not_json",
        good + "] }": "not_json",
        " " + good + "\n": "valid",
        "[1]": "not_json",
    }
    rows = [(None, v.encode(), "pageviews", 0, i, None, 1) for i, v in enumerate(values)]
    found = ml.classify_messages(spark.createDataFrame(rows, ml.MESSAGE_SCHEMA)).select("offset", "status").collect()
    assert [s for _, s in sorted((r["offset"], r["status"]) for r in found)] == list(values.values())


def test_shuffles_of_a_report_carry_only_its_columns(spark, odd):
    plan = views.view_gap_since_previous(spark, odd)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "min(struct(" in line or "_first" in line]
    assert exchanges and not any("agent" in line or "page" in line for line in exchanges)


def test_client_history_is_ordered_whole_and_read_by_client(spark, odd):
    from tessera.plans import history
    from tessera.session import scratch_path

    store = scratch_path(spark, "test-history")
    requests = views.requests(spark, odd, *history.HISTORY_COLUMNS)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled",)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        history.write_history(spark, requests, store)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    rows = history.read_history(spark, store).toPandas()
    expect = brute.requests(odd)
    assert rows["file_no"].nunique() > 1 and len(rows) == len(expect)
    stored = list(rows.sort_values(["file_no", "pos"])["req_id"])
    assert stored == list(expect.sort_values(["client_id", "event_time", "req_id"])["req_id"])
    busiest = int(expect["client_id"].mode()[0])
    one = history.read_history(spark, store, busiest)
    assert {r["req_id"] for r in one.collect()} == set(expect.loc[expect["client_id"] == busiest, "req_id"])
    assert len(one.inputFiles()) < rows["file_no"].nunique() + 1
    assert history.read_history(spark, store, -5).isEmpty()


def test_distinct_clients_keep_one_sketch_a_day(spark, sf001):
    plan = views.view_distinct_clients_approx(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketches and all("client_id" not in line.split("functions=")[0] for line in sketches)
