"""Movie rating jobs: current ratings, catalogue reports, member activity and retention.

``movie_ratings`` is an append log of ratings and short reviews. A user may
rate a movie again; the *current rating* of a (user, movie) pair is its entry
with the latest ``rated_at`` (ties to the larger ``rating_id``), so a late
arrival never replaces a newer entry. Reports over "current ratings" use it;
the streaming upsert in ``tessera.streaming.rating_upsert`` keeps the same
table incrementally.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import ascii_lower, code_points, has_content, word_tokens, writing_system
from tessera.operators.joins import lookup_join
from tessera.operators.ranking import global_top, position_in_order, top_n
from tessera.session import scratch_path
from tessera.tables import read_table

RATING_COLUMNS = ("rating_id", "user_id", "movie_id", "stars", "rated_at", "comment", "useful_votes")
CURRENT_COLUMNS = ("user_id", "movie_id", "rating_id", "stars", "rated_at", "comment")


def current_ratings_of(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): the entry with the latest rated_at, then larger rating_id.

    A max over a struct led by (rated_at, rating_id) is combined on the map
    side, so very active users do not concentrate their raw rows in one task.
    """
    latest = F.max(F.struct("rated_at", "rating_id", "stars", "comment")).alias("_c")
    return ratings.groupBy("user_id", "movie_id").agg(latest).select(
        "user_id",
        "movie_id",
        F.col("_c.rating_id").alias("rating_id"),
        F.col("_c.stars").alias("stars"),
        F.col("_c.rated_at").alias("rated_at"),
        F.col("_c.comment").alias("comment"),
    )


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_table(spark, data_dir, "movie_ratings", "rating_id", "user_id", "movie_id", "stars", "rated_at", "comment")
    return current_ratings_of(ratings)


CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, rating_id, stars, rated_at, comment FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating_id DESC) AS rn
  FROM movie_ratings) WHERE rn = 1
"""


def recent_high_ratings(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2023, 4, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Ratings of four or five stars with start <= rated_at < end (UTC); filters reach the scan."""
    ratings = read_table(spark, data_dir, "movie_ratings")
    window = (F.col("rated_at") >= F.lit(start)) & (F.col("rated_at") < F.lit(end))
    return ratings.filter(window & (F.col("stars") >= 4)).select(*RATING_COLUMNS)


RECENT_HIGH_RATINGS_SQL = """
SELECT rating_id, user_id, movie_id, stars, rated_at, comment, useful_votes FROM movie_ratings
WHERE rated_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND rated_at < TIMESTAMPTZ '2023-04-01 00:00:00+00' AND stars >= 4
"""


def _catalogue(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "movies", *columns)


def movie_rating_momentum(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per month, the ``n`` movies whose rating count grew most against the month before."""
    ratings = read_table(spark, data_dir, "movie_ratings", "movie_id", "rated_at")
    movies = _catalogue(spark, data_dir, "movie_id", "title")
    known = lookup_join(ratings, movies.select("movie_id"), "movie_id", "left_semi")
    monthly = known.groupBy("movie_id", F.trunc("rated_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    before = F.lag(F.struct("month", "n")).over(Window.partitionBy("movie_id").orderBy("month"))
    follows = F.add_months(F.col("_before.month"), 1) == F.col("month")
    grown = (
        monthly.withColumn("_before", before)
        .select("movie_id", "month", "n", F.when(follows, F.col("_before.n")).otherwise(F.lit(0)).alias("prev_n"))
        .withColumn("growth", F.col("n") - F.col("prev_n"))
    )
    ranked = top_n(grown, ["month"], [F.col("growth").desc(), F.col("movie_id").asc()], n)
    # The earliest month has nothing to grow from. The window sees n rows a month.
    first_month = F.min("month").over(Window.partitionBy())
    ranked = ranked.withColumn("_first", first_month).filter(F.col("month") > F.col("_first"))
    titled = lookup_join(ranked, movies, "movie_id", "left")
    return titled.select("month", "rank", "movie_id", "title", "n", "prev_n", "growth")


MOVIE_RATING_MOMENTUM_SQL = """
WITH m AS (
  SELECT r.movie_id, CAST(date_trunc('month', r.rated_at) AS DATE) AS month, count(*) AS n
  FROM movie_ratings r WHERE r.movie_id IN (SELECT movie_id FROM movies) GROUP BY ALL),
g AS (
  SELECT a.movie_id, a.month, a.n, coalesce(b.n, 0) AS prev_n, a.n - coalesce(b.n, 0) AS growth
  FROM m a LEFT JOIN m b ON b.movie_id = a.movie_id AND b.month = a.month - INTERVAL 1 MONTH
  WHERE a.month > (SELECT min(month) FROM m)),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY growth DESC, movie_id) AS rank FROM g)
SELECT r.month, CAST(r.rank AS INTEGER) AS rank, r.movie_id, mv.title, r.n, r.prev_n, r.growth
FROM r JOIN movies mv USING (movie_id) WHERE r.rank <= 10
"""


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue movie: current star ratings, their mean, and written reviews."""
    current = current_ratings(spark, data_dir)
    per_movie = current.groupBy("movie_id").agg(
        F.count("stars").alias("ratings"),
        F.avg("stars").alias("mean_stars"),
        F.count(F.when(has_content("comment"), 1)).alias("reviews"),
    )
    movies = _catalogue(spark, data_dir, "movie_id", "title")
    joined = movies.join(per_movie, "movie_id", "left")
    return joined.select(
        "movie_id",
        "title",
        F.coalesce("ratings", F.lit(0)).alias("ratings"),
        "mean_stars",
        F.coalesce("reviews", F.lit(0)).alias("reviews"),
    )


MOVIE_RATING_SUMMARY_SQL = f"""
WITH c AS ({CURRENT_RATINGS_SQL}),
p AS (SELECT movie_id, count(stars) AS ratings, avg(stars) AS mean_stars,
             count(*) FILTER (WHERE regexp_matches(comment, '[^ \\t\\n\\r\\f\\x{{3000}}\\x{{00A0}}]')) AS reviews
      FROM c GROUP BY movie_id)
SELECT m.movie_id, m.title, coalesce(p.ratings, 0) AS ratings, p.mean_stars, coalesce(p.reviews, 0) AS reviews
FROM movies m LEFT JOIN p USING (movie_id)
"""


def movies_without_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue movies that occur in no rating row."""
    movies = _catalogue(spark, data_dir, "movie_id", "title", "release_year")
    # Distinct first: map tasks then send a popular movie's id once, not once per rating.
    rated = read_table(spark, data_dir, "movie_ratings", "movie_id").distinct()
    return movies.join(rated, "movie_id", "left_anti")


MOVIES_WITHOUT_RATINGS_SQL = """
SELECT movie_id, title, release_year FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM movie_ratings)
"""


def dangling_rating_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings whose user or movie is missing from the member or catalogue tables."""
    ratings = read_table(spark, data_dir, "movie_ratings", "rating_id", "user_id", "movie_id")
    users = read_table(spark, data_dir, "raters", "user_id").withColumn("_user", F.lit(True))
    movies = _catalogue(spark, data_dir, "movie_id").withColumn("_movie", F.lit(True))
    joined = ratings.join(users, "user_id", "left").join(movies, "movie_id", "left")
    flagged = joined.select(
        "rating_id",
        "user_id",
        "movie_id",
        F.col("_user").isNull().alias("missing_user"),
        F.col("_movie").isNull().alias("missing_movie"),
    )
    return flagged.filter(F.col("missing_user") | F.col("missing_movie"))


DANGLING_RATING_REFS_SQL = """
SELECT r.rating_id, r.user_id, r.movie_id, u.user_id IS NULL AS missing_user, m.movie_id IS NULL AS missing_movie
FROM movie_ratings r LEFT JOIN raters u ON u.user_id = r.user_id LEFT JOIN movies m ON m.movie_id = r.movie_id
WHERE u.user_id IS NULL OR m.movie_id IS NULL
"""


def member_activity_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member id in ratings or notes: sorted distinct movies rated and notes written.

    Each side is reduced to distinct (member, item) pairs before the lists are
    built, then the two sides meet in one full outer join on the member id.
    """
    rated = read_table(spark, data_dir, "movie_ratings", "user_id", "movie_id").distinct()
    noted = read_table(spark, data_dir, "note_lines", "author_id", "note_id").distinct()
    movies = rated.groupBy("user_id").agg(F.sort_array(F.collect_list("movie_id")).alias("movies"))
    notes = noted.groupBy(F.col("author_id").alias("user_id")).agg(
        F.sort_array(F.collect_list("note_id")).alias("notes")
    )
    empty = F.array().cast("array<bigint>")
    joined = movies.join(notes, "user_id", "full")
    return joined.select("user_id", F.coalesce("movies", empty).alias("movies"), F.coalesce("notes", empty).alias("notes"))


MEMBER_ACTIVITY_COGROUP_SQL = """
WITH m AS (SELECT user_id, list_sort(list(DISTINCT movie_id)) AS movies FROM movie_ratings GROUP BY user_id),
n AS (SELECT author_id AS user_id, list_sort(list(DISTINCT note_id)) AS notes FROM note_lines GROUP BY author_id)
SELECT coalesce(m.user_id, n.user_id) AS user_id,
       coalesce(m.movies, CAST([] AS BIGINT[])) AS movies, coalesce(n.notes, CAST([] AS BIGINT[])) AS notes
FROM m FULL OUTER JOIN n ON m.user_id = n.user_id
"""


def movie_top_rated(spark: SparkSession, data_dir: str, min_ratings: int = 20, n: int = 50) -> DataFrame:
    """The ``n`` best-rated catalogue movies among those with at least ``min_ratings`` current star ratings."""
    current = current_ratings(spark, data_dir).filter(F.col("stars").isNotNull())
    per_movie = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.avg("stars").alias("mean_stars"))
    movies = _catalogue(spark, data_dir, "movie_id", "title")
    eligible = per_movie.filter(F.col("n") >= min_ratings).join(movies, "movie_id")
    order = [F.col("mean_stars").desc(), F.col("n").desc(), F.col("movie_id").asc()]
    return global_top(eligible, order, n).select("rank", "movie_id", "title", "n", "mean_stars")


MOVIE_TOP_RATED_SQL = f"""
WITH c AS ({CURRENT_RATINGS_SQL}),
p AS (SELECT movie_id, count(*) AS n, avg(stars) AS mean_stars FROM c WHERE stars IS NOT NULL GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY mean_stars DESC, n DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, n, mean_stars
FROM p JOIN movies USING (movie_id) WHERE n >= 20
ORDER BY mean_stars DESC, n DESC, movie_id LIMIT 50
"""


def _month_index(c) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def rater_monthly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the members whose first rating fell in a month, how many rate in each later month."""
    ratings = read_table(spark, data_dir, "movie_ratings", "user_id", "rated_at")
    active = ratings.select("user_id", F.trunc("rated_at", "month").alias("month")).distinct()
    cohort = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(cohort, "user_id").select(
        "cohort_month", (_month_index("month") - _month_index("cohort_month")).cast("int").alias("month_offset")
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_users"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "month_offset", "active_users", "cohort_size")


RATER_MONTHLY_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rated_at) AS DATE) AS month FROM movie_ratings),
c AS (SELECT user_id, min(month) AS cohort_month FROM a GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS month_offset,
       count(*) AS active_users, any_value(s.cohort_size) AS cohort_size
FROM a JOIN c USING (user_id) JOIN s USING (cohort_month)
GROUP BY 1, 2
"""


def rating_calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating volume and mean stars by UTC year and weekday (1 = Monday)."""
    ratings = read_table(spark, data_dir, "movie_ratings", "stars", "rated_at")
    return ratings.groupBy(
        F.year("rated_at").alias("year"), (F.weekday("rated_at") + 1).alias("weekday")
    ).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count("stars").alias("starred"),
        F.avg("stars").alias("mean_stars"),
        F.min("rated_at").alias("first_at"),
    )


RATING_CALENDAR_PROFILE_SQL = """
SELECT CAST(year(rated_at) AS INTEGER) AS year, CAST(isodow(rated_at) AS INTEGER) AS weekday,
       count(*) AS ratings, count(stars) AS starred, avg(stars) AS mean_stars, min(rated_at) AS first_at
FROM movie_ratings GROUP BY 1, 2
"""

GENRE_DECADE_QUERY = """
WITH genre_of AS (
  SELECT DISTINCT movie_id, genre, CAST(floor(release_year / 10) * 10 AS INT) AS decade
  FROM {movies} LATERAL VIEW explode(genres) g AS genre
  WHERE release_year IS NOT NULL AND genre IS NOT NULL
),
rated AS (
  SELECT movie_id, count(*) AS ratings, sum(stars) AS star_sum
  FROM {current} WHERE stars IS NOT NULL GROUP BY movie_id
)
SELECT genre_of.genre, genre_of.decade,
       count(*) AS movies,
       coalesce(sum(rated.ratings), 0) AS ratings,
       CAST(sum(rated.star_sum) AS DOUBLE) / sum(rated.ratings) AS mean_stars
FROM genre_of LEFT JOIN rated ON genre_of.movie_id = rated.movie_id
GROUP BY genre_of.genre, genre_of.decade
"""


def genre_decade_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies, current star ratings and mean stars per genre and release decade, written in SQL."""
    movies = _catalogue(spark, data_dir, "movie_id", "release_year", "genres")
    return spark.sql(GENRE_DECADE_QUERY, movies=movies, current=current_ratings(spark, data_dir))


GENRE_DECADE_SQL = f"""
WITH c AS ({CURRENT_RATINGS_SQL}),
g AS (SELECT DISTINCT movie_id, genre, CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade
      FROM (SELECT movie_id, release_year, unnest(genres) AS genre FROM movies WHERE release_year IS NOT NULL)
      WHERE genre IS NOT NULL),
r AS (SELECT movie_id, count(*) AS ratings, sum(stars) AS star_sum FROM c WHERE stars IS NOT NULL GROUP BY movie_id)
SELECT g.genre, g.decade, count(*) AS movies, CAST(coalesce(sum(r.ratings), 0) AS BIGINT) AS ratings,
       CAST(sum(r.star_sum) AS DOUBLE) / sum(r.ratings) AS mean_stars
FROM g LEFT JOIN r USING (movie_id) GROUP BY g.genre, g.decade
"""


def rater_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members in a total order by city (nulls last), most recent joiners first, then id."""
    raters = read_table(spark, data_dir, "raters", "user_id", "city", "joined_at")
    order = [F.col("city").asc_nulls_last(), F.col("joined_at").desc_nulls_last(), F.col("user_id").asc()]
    placed = position_in_order(raters, order, "position")
    return placed.select("position", "user_id", "city", "joined_at")


RATER_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY city ASC NULLS LAST, joined_at DESC NULLS LAST, user_id) AS position,
       user_id, city, joined_at FROM raters
"""


def _yearly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_table(spark, data_dir, "movie_ratings", "user_id", "rated_at")
    start, turn, end = (F.lit(dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)) for year in (2022, 2023, 2024))
    rated_at = F.col("rated_at")
    return (
        ratings.filter((rated_at >= start) & (rated_at < end))
        .groupBy("user_id")
        .agg(
            F.count(F.when(rated_at < turn, 1)).alias("ratings_2022"),
            F.count(F.when(rated_at >= turn, 1)).alias("ratings_2023"),
        )
    )


def raters_both_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who rated in both 2022 and 2023 (one pass, no second scan for the intersection)."""
    activity = _yearly_activity(spark, data_dir)
    return activity.filter((F.col("ratings_2022") > 0) & (F.col("ratings_2023") > 0)).select("user_id")


RATERS_BOTH_YEARS_SQL = """
SELECT user_id FROM movie_ratings WHERE year(rated_at) = 2022
INTERSECT
SELECT user_id FROM movie_ratings WHERE year(rated_at) = 2023
"""


def raters_lost_between_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who rated in 2022 but not in 2023, with their 2022 rating count."""
    activity = _yearly_activity(spark, data_dir)
    lost = activity.filter((F.col("ratings_2022") > 0) & (F.col("ratings_2023") == 0))
    return lost.select("user_id", "ratings_2022")


RATERS_LOST_SQL = """
SELECT user_id, count(*) AS ratings_2022 FROM movie_ratings WHERE year(rated_at) = 2022
  AND user_id NOT IN (SELECT user_id FROM movie_ratings WHERE year(rated_at) = 2023)
GROUP BY user_id
"""


def member_sources_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (member id, source) pairs from ratings and notes."""
    rated = read_table(spark, data_dir, "movie_ratings", "user_id").select("user_id", F.lit("ratings").alias("source"))
    noted = read_table(spark, data_dir, "note_lines", "author_id").select(
        F.col("author_id").alias("user_id"), F.lit("notes").alias("source")
    )
    return rated.unionByName(noted).distinct()


MEMBER_SOURCES_UNION_SQL = """
SELECT DISTINCT user_id, 'ratings' AS source FROM movie_ratings
UNION
SELECT DISTINCT author_id AS user_id, 'notes' AS source FROM note_lines
"""


def comment_script_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writing system and length of every review comment."""
    ratings = read_table(spark, data_dir, "movie_ratings", "rating_id", "comment").filter(F.col("comment").isNotNull())
    return ratings.select(
        "rating_id",
        writing_system("comment").alias("script"),
        code_points("comment").cast("int").alias("chars"),
    )


COMMENT_SCRIPT_CLASS_SQL = """
SELECT rating_id,
       CASE WHEN regexp_matches(comment, '[\\x{4E00}-\\x{9FFF}]') AND regexp_matches(comment, '[A-Za-z]') THEN 'mixed'
            WHEN regexp_matches(comment, '[\\x{4E00}-\\x{9FFF}]') THEN 'cjk'
            WHEN regexp_matches(comment, '[A-Za-z]') THEN 'latin' ELSE 'none' END AS script,
       CAST(length(comment) AS INTEGER) AS chars
FROM movie_ratings WHERE comment IS NOT NULL
"""


def comment_words_by_stars(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent review words (ASCII letters lower-cased) at each star level."""
    ratings = read_table(spark, data_dir, "movie_ratings", "stars", "comment").filter(
        F.col("stars").isNotNull() & F.col("comment").isNotNull()
    )
    words = ratings.select("stars", F.explode(word_tokens("comment")).alias("word"))
    counts = words.select("stars", ascii_lower("word").alias("word")).groupBy("stars", "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    ranked = top_n(counts, ["stars"], [F.col("n").desc(), F.col("word").asc()], n)
    return ranked.select("stars", "rank", "word", "n")


COMMENT_WORDS_BY_STARS_SQL = r"""
WITH w AS (
  SELECT stars, lower_ascii AS word FROM (
    SELECT stars, translate(unnest(regexp_split_to_array(comment, '[ \t\n\r\f]+')),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_ascii
    FROM movie_ratings WHERE stars IS NOT NULL AND comment IS NOT NULL)
  WHERE lower_ascii <> ''),
c AS (SELECT stars, word, count(*) AS n FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY stars ORDER BY n DESC, word) AS rank FROM c)
SELECT stars, CAST(rank AS INTEGER) AS rank, word, n FROM r WHERE rank <= 10
"""


def bucketed_tables(
    spark: SparkSession, ratings: DataFrame, movies: DataFrame, buckets: int = 16
) -> tuple[str, str]:
    """Save ratings and movies as tables bucketed and sorted by movie_id; return their names.

    The tables are external, stored below the checkpoint root, and named
    uniquely so that runs do not collide in the catalog.
    """
    tag = uuid.uuid4().hex[:10]
    names = (f"ratings_by_movie_{tag}", f"movies_by_movie_{tag}")
    for name, df in zip(names, (ratings, movies)):
        (
            df.write.mode("overwrite")
            .bucketBy(buckets, "movie_id")
            .sortBy("movie_id")
            .option("path", scratch_path(spark, name))
            .saveAsTable(name)
        )
    return names


def ratings_bucketed_join(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """Join ratings to movie titles through tables co-bucketed on movie_id: no shuffle on either side."""
    ratings = read_table(spark, data_dir, "movie_ratings", "rating_id", "movie_id", "stars")
    movies = _catalogue(spark, data_dir, "movie_id", "title")
    ratings_name, movies_name = bucketed_tables(spark, ratings, movies, buckets)
    # A sort-merge join reads both sides bucket by bucket; a broadcast would
    # bypass the bucketing that repeated joins of two large tables rely on.
    joined = spark.table(ratings_name).join(spark.table(movies_name).hint("merge"), "movie_id")
    return joined.select("rating_id", "movie_id", "title", "stars")


RATINGS_BUCKETED_JOIN_SQL = """
SELECT r.rating_id, r.movie_id, m.title, r.stars FROM movie_ratings r JOIN movies m USING (movie_id)
"""
