import pytest

from tessera.plans import ratings as r
from tests.compare import assert_same_rows, duck_frame, spark_frame

CASES = [
    (r.current_ratings, r.CURRENT_RATINGS_SQL),
    (r.recent_high_ratings, r.RECENT_HIGH_RATINGS_SQL),
    (r.movie_rating_momentum, r.MOVIE_RATING_MOMENTUM_SQL),
    (r.movie_rating_summary, r.MOVIE_RATING_SUMMARY_SQL),
    (r.movies_without_ratings, r.MOVIES_WITHOUT_RATINGS_SQL),
    (r.dangling_rating_refs, r.DANGLING_RATING_REFS_SQL),
    (r.member_activity_cogroup, r.MEMBER_ACTIVITY_COGROUP_SQL),
    (r.movie_top_rated, r.MOVIE_TOP_RATED_SQL),
    (r.rater_monthly_cohorts, r.RATER_MONTHLY_COHORTS_SQL),
    (r.rating_calendar_profile, r.RATING_CALENDAR_PROFILE_SQL),
    (r.genre_decade_sql, r.GENRE_DECADE_SQL),
    (r.rater_order, r.RATER_ORDER_SQL),
    (r.raters_both_years, r.RATERS_BOTH_YEARS_SQL),
    (r.raters_lost_between_years, r.RATERS_LOST_SQL),
    (r.member_sources_union, r.MEMBER_SOURCES_UNION_SQL),
    (r.comment_script_class, r.COMMENT_SCRIPT_CLASS_SQL),
    (r.comment_words_by_stars, r.COMMENT_WORDS_BY_STARS_SQL),
    (r.ratings_bucketed_join, r.RATINGS_BUCKETED_JOIN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    d = request.getfixturevalue(which)
    got = spark_frame(query(spark, d))
    assert len(got) > 0
    assert_same_rows(got, duck_frame(sql, d))


def test_bucketed_join_has_no_exchange(spark, sf01):
    df = r.ratings_bucketed_join(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan, plan
