import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.joins import band_join, heavy_keys, lookup_join, salted_left_join
from tessera.operators.ranking import global_top, position_in_order, top_n
from tessera.operators.sampling import key_bucket
from tessera.operators.sequence import running_max, with_previous
from tessera.session import get_session


def test_get_session_returns_the_active_session(spark):
    assert get_session("one") is spark
    assert get_session("two") is spark


def test_position_in_order_is_a_gapless_total_order(spark):
    rows = [(i % 7 if i % 5 else None, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "g int, id int").repartition(9)
    order = [F.col("g").asc_nulls_last(), F.col("id").desc()]
    got = {r["id"]: r["position"] for r in position_in_order(df, order).collect()}
    want = {r["id"]: r["p"] for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == want


def test_top_n_and_global_top(spark):
    df = spark.createDataFrame([("a", 3), ("a", 5), ("a", 5), ("b", 1), ("a", 1)], "k string, v int")
    df = df.withColumn("id", F.monotonically_increasing_id())
    got = top_n(df, ["k"], [F.col("v").desc(), F.col("id").asc()], 2).select("k", "v", "rank").collect()
    assert sorted(tuple(r) for r in got) == [("a", 5, 1), ("a", 5, 2), ("b", 1, 1)]
    g = global_top(df, [F.col("v").asc(), F.col("id").asc()], 3).select("v", "rank").collect()
    assert [tuple(r) for r in g] == [(1, 1), (1, 2), (3, 3)]


def test_band_join_edges(spark):
    bands = spark.createDataFrame([("s", 0, 60), ("m", 60, 300), ("l", 300, None)], "band string, low int, high int")
    df = spark.createDataFrame([(0,), (59,), (60,), (299,), (300,), (10**6,), (None,), (-1,)], "x int")
    got = sorted((r["x"], r["band"]) for r in band_join(df, bands, "x").collect())
    assert got == [(0, "s"), (59, "s"), (60, "m"), (299, "m"), (300, "l"), (10**6, "l")]


def test_lookup_join_broadcasts_only_small_tables(spark):
    big = spark.range(1000).withColumn("k", F.col("id") % 10)
    small = spark.range(10).withColumnRenamed("id", "k").withColumn("name", F.col("k").cast("string"))
    plan = lookup_join(big, small, "k")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = lookup_join(big, small, "k", max_rows=5)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_salted_join_equals_plain_join_with_nulls_and_duplicates(spark):
    left = spark.createDataFrame([("a", 1)] * 50 + [("b", 2), (None, 3), ("c", 4)], "k string, v int")
    right = spark.createDataFrame([("a", 10), ("a", 11), ("b", 20), (None, 30)], "k string, w int")
    hot = heavy_keys(left, ["k"], min_share=0.5)
    assert [r["k"] for r in hot.collect()] == ["a"]
    got = sorted((tuple(r) for r in salted_left_join(left, right, ["k"], hot, 8).select("k", "v", "w").collect()), key=str)
    want = sorted((tuple(r) for r in left.join(right, ["k"], "left").select("k", "v", "w").collect()), key=str)
    assert got == want


def test_previous_row_and_running_max_across_buckets(spark):
    t0 = dt.datetime(2024, 3, 1)
    rows = [(1, i, t0 + dt.timedelta(minutes=37 * i)) for i in range(40)] + [(2, 100, t0), (2, 101, t0)]
    df = spark.createDataFrame(rows, "c long, r long, t timestamp")
    got = with_previous(df, "c", "t", "r", []).select("r", "prev_r").collect()
    w = Window.partitionBy("c").orderBy("t", "r")
    want = df.select("r", F.lag("r").over(w).alias("prev_r")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)
    marked = df.withColumn("m", F.when(F.col("r") % 3 == 0, F.col("r")))
    got = running_max(marked, "c", "t", "r", "m", "rm").select("r", "rm").collect()
    want = marked.select("r", F.max("m").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rm")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_key_bucket_is_md5_prefix_mod_100(spark):
    import hashlib

    ids = [0, 1, 7, 123456789, -5]
    got = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "id long").select(key_bucket("id")).collect()]
    assert got == [int(hashlib.md5(str(i).encode()).hexdigest()[:8], 16) % 100 for i in ids]


def test_checkpoints_of_a_session_without_settings():
    """A plain local session gets a private folder; it needs a process of its own, since the tests' session has one set."""
    code = """
from pyspark.sql import SparkSession
from tessera.session import checkpoint_root, scratch_path
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
root = checkpoint_root(spark)
assert root == checkpoint_root(spark) and scratch_path(spark, "x").startswith(root)
assert spark.range(3).checkpoint().count() == 3
"""
    environment = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", code], check=True, env=environment, timeout=120)
