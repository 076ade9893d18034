import pytest
from pyspark.sql import functions as F

from tessera.plans import videos as v
from tests.compare import assert_same_rows, duck_frame, spark_frame

CASES = [
    (v.video_related_edges, v.VIDEO_RELATED_EDGES_SQL),
    (v.related_video_coverage, v.RELATED_VIDEO_COVERAGE_SQL),
    (v.mutual_related_pairs, v.MUTUAL_RELATED_PAIRS_SQL),
    (v.category_view_stats, v.CATEGORY_VIEW_STATS_SQL),
    (v.uploader_weighted_rate, v.UPLOADER_WEIGHTED_RATE_SQL),
    (v.video_growth_between_crawls, v.VIDEO_GROWTH_SQL),
    (v.video_length_bands, v.VIDEO_LENGTH_BANDS_SQL),
    (v.video_related_summary, v.VIDEO_RELATED_SUMMARY_SQL),
    (v.uploader_top_videos, v.UPLOADER_TOP_VIDEOS_SQL),
    (v.uploader_growth_leaders, v.UPLOADER_GROWTH_LEADERS_SQL),
    (v.category_weighted_median_rate, v.CATEGORY_WEIGHTED_MEDIAN_RATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    d = request.getfixturevalue(which)
    got = spark_frame(query(spark, d))
    assert len(got) > 0
    assert_same_rows(got, duck_frame(sql, d))


def test_quantiles_within_rank_error(spark, odd, sf01):

    for d in (odd, sf01):
        got = v.category_views_quantiles_approx(spark, d).collect()
        latest = duck_frame(v.CATEGORY_VIEW_STATS_SQL.split("SELECT category")[0] + "SELECT category, views FROM latest", d)
        for row in got:
            vals = sorted(latest[latest["category"].isna()]["views"] if row["category"] is None else latest[latest["category"] == row["category"]]["views"])
            n = len(vals)
            assert row["videos"] == n
            for q, val in ((0.5, row["p50"]), (0.9, row["p90"])):
                ranks = [i + 1 for i, x in enumerate(vals) if x == val]
                assert ranks, (row, q)
                tol = max(1, 0.01 * n)
                assert any(abs(r - q * n) <= tol + 1 for r in ranks), (row["category"], q, val, ranks, n)


def test_engagement_ratios_rounding(spark):
    df = spark.createDataFrame(
        [("a", 3.05, 1), ("b", 2.25, 1), ("c", None, 1), ("d", 4.0, 0), ("e", 0.05, 3)],
        "video_id string, rate double, ratings int",
    )
    rounded = F.round(F.col("rate").cast("string").cast("decimal(38,18)"), 1).cast("double")
    got = {r[0]: r[1] for r in df.select("video_id", F.when(F.col("rate").isNotNull() & (F.col("ratings") != 0), rounded)).collect()}
    assert got == {"a": 3.1, "b": 2.3, "c": None, "d": None, "e": 0.1}
