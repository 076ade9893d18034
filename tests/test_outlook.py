"""Monthly standing and link density against SQL; forecasts and predictions against their baselines."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from tessera.ml import outlook
from tessera.plans import link_density, ratings, standing
from tests.compare import assert_same_rows, duck_frame, spark_frame


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_standing_and_density_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    history = standing.movie_standing_history(spark, folder)
    assert_same_rows(spark_frame(history), duck_frame(standing.MOVIE_STANDING_HISTORY_SQL, folder))
    density = link_density.video_neighbour_density(spark, folder)
    assert_same_rows(spark_frame(density), duck_frame(link_density.VIDEO_NEIGHBOUR_DENSITY_SQL, folder))


def test_last_month_equals_the_rating_summary(spark, sf01):
    rows = standing.movie_standing_history(spark, sf01).collect()
    last = max(r["month"] for r in rows)
    summary = {r["movie_id"]: (r["ratings"], r["mean_stars"]) for r in ratings.movie_rating_summary(spark, sf01).collect()}
    ended = [r for r in rows if r["month"] == last]
    assert len(ended) == len({r["movie_id"] for r in rows})
    assert all(summary[r["movie_id"]] == pytest.approx((r["ratings"], r["mean_stars"])) for r in ended)


def test_triangles_around_a_hub_are_counted_once(spark):
    draw = random.Random(4)
    links = {(0, i) for i in range(1, 40)} | {(draw.randrange(40), draw.randrange(40)) for _ in range(80)}
    near = {frozenset(p) for p in links if p[0] != p[1]}
    want = {}
    for node in {n for p in near for n in p}:
        around = [n for p in near if node in p for n in p if n != node]
        want[node] = (len(around), sum(frozenset(p) in near for p in itertools.combinations(around, 2)))
    made = spark.createDataFrame([*links, (None, 3), (3, None)], "a long, b long")
    assert {r[0]: (r[1], r[2]) for r in link_density.neighbour_density(made).collect()} == want


def test_forecast_beats_the_day_before_and_ignores_its_own_day(spark, sf01):
    rows = outlook.page_view_forecast(spark, sf01).collect()
    last = max(r["day"] for r in rows if r["views"] is not None)
    assert {r["day"] for r in rows} == {last, last + dt.timedelta(days=1)}
    assert all(r["forecast"] >= 0 and np.isfinite(r["forecast"]) for r in rows)
    daily = outlook.daily_views_of(outlook.hourly_counts(spark, sf01)).select("day", "project", "page", "views")
    before = {(r["project"], r["page"]): r["views"] for r in daily.filter(daily.day == last - dt.timedelta(days=1)).collect()}
    tested = [r for r in rows if r["day"] == last]
    seen = np.log1p([r["views"] for r in tested])
    error = np.mean((np.log1p([r["forecast"] for r in tested]) - seen) ** 2)
    assert error <= 0.7 * np.mean((np.log1p([before.get((r["project"], r["page"]), 0) for r in tested]) - seen) ** 2)

    first = daily.agg({"day": "min"}).first()[0]
    changed = daily.selectExpr("day", "project", "page", f"if(day = date'{last}', views * 3 + 7, views) as views")
    again = outlook.forecast_day(outlook.page_weeks(changed), last, first).collect()
    assert {(r["project"], r["page"]): r["forecast"] for r in again} == pytest.approx(
        {(r["project"], r["page"]): r["forecast"] for r in tested}
    )


def test_returning_members_are_told_from_the_others(spark, sf01, odd):
    told = outlook.member_return_prediction(spark, sf01).collect()
    back = np.array([r["probability"] for r in told if r["label"] == 1])
    gone = np.array([r["probability"] for r in told if r["label"] == 0])
    assert len(back) and len(gone) and all(r["user_id"] % 2 == 0 for r in told)
    wins = (back[:, None] > gone).mean() + (back[:, None] == gone).mean() / 2
    assert wins >= 0.55
    assert all(0 <= r["probability"] <= 1 for r in outlook.member_return_prediction(spark, odd).collect())
