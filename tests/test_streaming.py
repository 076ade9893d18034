import datetime as dt
import glob
import importlib
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.plans import notes, ratings
from tessera.session import local_path, scratch_path
from tessera.streaming import windows
from tessera.streaming.common import file_stream, run_to_end
from tessera.streaming.rating_upsert import RATING_SCHEMA, current_table, rating_stream_upsert, start_upsert
from tessera.streaming.word_count import NOTE_SCHEMA, current_counts, note_stream_word_count, start_word_count
from tests.compare import assert_same_rows, spark_frame


def write_ordered(spark, frames, folder):
    """Write each frame as one file, with increasing modification times (one micro-batch each)."""
    os.makedirs(local_path(folder), exist_ok=True)
    for i, df in enumerate(frames):
        tmp = f"{folder}/_tmp{i}"
        df.coalesce(1).write.parquet(tmp)
        src = glob.glob(os.path.join(local_path(tmp), "*.parquet"))[0]
        dst = os.path.join(local_path(folder), f"part-{i:04d}.parquet")
        os.rename(src, dst)
        os.utime(dst, (2_000_000 + i, 2_000_000 + i))


def test_stream_word_count_equals_batch(spark, sf01):
    assert_same_rows(spark_frame(note_stream_word_count(spark, sf01)), spark_frame(notes.note_word_count(spark, sf01)))


def test_stream_word_count_survives_restart(spark, odd):
    lines = spark.read.parquet(f"{odd}/note_lines.parquet")
    parts = lines.randomSplit([1.0, 1.0, 1.0], seed=7)
    out = scratch_path(spark, "test-wc")
    src = f"{out}/src"
    write_ordered(spark, parts[:2], src)
    run_to_end(start_word_count(file_stream(spark, src, NOTE_SCHEMA, max_files=1), f"{out}/counts", f"{out}/ck"))
    # More lines arrive while the query is stopped; the restart picks up only those.
    write_ordered(spark, [parts[2]], f"{out}/src2")
    os.rename(glob.glob(os.path.join(local_path(f"{out}/src2"), "*.parquet"))[0], os.path.join(local_path(src), "part-9999.parquet"))
    os.utime(os.path.join(local_path(src), "part-9999.parquet"), (3_000_000, 3_000_000))
    run_to_end(start_word_count(file_stream(spark, src, NOTE_SCHEMA, max_files=1), f"{out}/counts", f"{out}/ck"))
    assert_same_rows(spark_frame(current_counts(spark, f"{out}/counts")), spark_frame(notes.count_words(lines)))


def test_upsert_equals_batch_current_ratings(spark, odd):
    assert_same_rows(spark_frame(rating_stream_upsert(spark, odd)), spark_frame(ratings.current_ratings(spark, odd)))


def test_upsert_independent_of_batches_and_replay(spark, odd):
    rows = spark.read.parquet(f"{odd}/movie_ratings.parquet")
    # Batches in rating_id order; a late entry (older rated_at) must not replace a newer one.
    cuts = [rows.filter(F.col("rating_id") % 4 == k) for k in range(4)]
    out = scratch_path(spark, "test-upsert")
    write_ordered(spark, cuts, f"{out}/src")
    run_to_end(start_upsert(file_stream(spark, f"{out}/src", RATING_SCHEMA, max_files=1), f"{out}/t", f"{out}/ck"))
    expect = spark_frame(ratings.current_ratings(spark, odd))
    assert_same_rows(spark_frame(current_table(spark, f"{out}/t")), expect)
    # Replaying a batch's merge changes nothing.
    from tessera.streaming.rating_upsert import merge_batch

    merge_batch(f"{out}/t")(cuts[1], 1)
    assert_same_rows(spark_frame(current_table(spark, f"{out}/t")), expect)


def simulate_windows(events, size_min, delay_min):
    """Contract semantics of append-mode windows, computed batch by batch in Python."""
    counts, seen_max, dropped = {}, None, []
    for batch in events:
        wm = None if seen_max is None else seen_max - dt.timedelta(minutes=delay_min)
        d = 0
        for t in batch:
            start = t - dt.timedelta(minutes=t.minute % size_min, seconds=t.second, microseconds=t.microsecond)
            end = start + dt.timedelta(minutes=size_min)
            if wm is not None and end <= wm:
                d += 1
                continue
            counts[start] = counts.get(start, 0) + 1
        dropped.append(d)
        bmax = max(batch)
        seen_max = bmax if seen_max is None else max(seen_max, bmax)
    final_wm = seen_max - dt.timedelta(minutes=delay_min)
    return {s: c for s, c in counts.items() if s + dt.timedelta(minutes=size_min) <= final_wm}, dropped


def test_pages_of_long_sessions_are_estimated(spark):
    pages = spark.range(20_000).select(F.col("id").cast("string").alias("page"))
    cell = F.shiftrightunsigned(F.xxhash64("page"), 52)
    for count in (1, 40, 2500, 20_000):
        some = pages.limit(count).agg(F.collect_set(cell).alias("cells"), F.hll_sketch_agg("page", 12).alias("sketch"))
        found = some.select(windows._pages_estimate(F.size("cells"), F.col("sketch"))).first()[0]
        assert abs(found - count) <= 0.06 * count


@pytest.mark.parametrize(
    "table, job",
    [
        ("note_lines", "word_count.note_stream_word_count"),
        ("movie_ratings", "rating_upsert.rating_stream_upsert"),
        ("view_messages", "ingest.view_message_ingest"),
        ("view_messages", "view_jobs.view_dedup_stream"),
        ("view_messages", "view_jobs.view_stream_enrich"),
    ],
)
def test_a_table_of_part_files_streams_like_one_file(spark, sf001, table, job):
    module, name = job.split(".")
    run = getattr(importlib.import_module(f"tessera.streaming.{module}"), name)
    parts = scratch_path(spark, "part-files")
    for other in {table, "wiki_projects"}:
        spark.read.parquet(f"{sf001}/{other}.parquet").repartition(3).write.parquet(f"{parts}/{other}.parquet")
    whole, split = run(spark, sf001), run(spark, parts)
    assert whole.count() > 0
    assert whole.exceptAll(split).isEmpty() and split.exceptAll(whole).isEmpty()


def _requests(partition, offsets, hour):
    """Log records made up for the test: one request per offset."""
    for offset in offsets:
        at = dt.datetime(2024, 3, 1, hour, tzinfo=dt.timezone.utc)
        body = {
            "req_id": partition * 1000 + offset, "event_time": at.strftime("%Y-%m-%dT%H:%M:%SZ"), "project": "en",
            "page": "A", "action": "view", "client_id": 1, "bytes": 1, "agent": "x",
        }
        yield None, json.dumps(body).encode(), "pageviews", partition, offset, at, 1


def test_compacted_ratings_equal_the_merged_table(spark, odd):
    from tessera.session import folder_names
    from tessera.streaming.rating_upsert import merge_batch

    rows = spark.read.parquet(f"{odd}/movie_ratings.parquet")
    cuts = [rows.filter(F.col("rating_id") % 5 == k) for k in (4, 2, 0, 1, 3)]
    table = scratch_path(spark, "test-compact")
    merge = merge_batch(table, compact_every=2)
    for number, cut in enumerate(cuts[:4]):
        merge(cut, number)
    assert folder_names(spark, f"{table}/_base") == ["upto=000000003"]
    assert not [name for name in folder_names(spark, table) if name.startswith("batch=")]
    # A restart merges the last batch again, then goes on.
    merge = merge_batch(table, compact_every=2)
    merge(cuts[3], 3)
    merge(cuts[4], 4)
    assert_same_rows(spark_frame(current_table(spark, table)), spark_frame(ratings.current_ratings(spark, odd)))
    assert folder_names(spark, f"{table}/_base/upto=000000004")
