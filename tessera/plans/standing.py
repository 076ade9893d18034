"""How movies stood at the end of every month, by the ratings that were current then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import use_utc
from tessera.tables import read_table


def monthly_standing(ratings: DataFrame, last_month: str) -> DataFrame:
    """``month``, ``movie_id``, ``ratings`` and ``mean_stars`` for each movie, from its first entry's month to ``last_month``.

    Each month's last entry of a user for a movie adds its stars and takes back
    those of the user's entry before it. Only these changes are summed, per
    movie and month, so a month costs what was rated in it and not what was
    rated before. Entries without a time belong to no month and are left out.
    """
    month = F.trunc("rated_at", "month").alias("month")
    latest = F.max(F.struct("rated_at", "rating_id", "stars"))["stars"].alias("stars")
    monthly = ratings.filter("rated_at is not null").groupBy("user_id", "movie_id", month).agg(latest)
    replaced = F.lag("stars").over(Window.partitionBy("user_id", "movie_id").orderBy("month"))
    changes = monthly.withColumn("replaced", replaced).groupBy("movie_id", "month").agg(
        (F.count("stars") - F.count("replaced")).alias("more"),
        F.sum(F.coalesce("stars", F.lit(0)) - F.coalesce("replaced", F.lit(0))).alias("more_stars"),
    )
    by_movie = Window.partitionBy("movie_id").orderBy("month")
    last = F.lit(last_month).cast("date")
    until = F.coalesce(F.add_months(F.lead("month").over(by_movie), -1), last)
    standing = changes.select(
        "movie_id", "month", until.alias("until"),
        F.sum("more").over(by_movie).alias("ratings"), F.sum("more_stars").over(by_movie).alias("all_stars"),
    )
    return standing.select(
        F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"), "movie_id", "ratings",
        F.when(F.col("ratings") > 0, F.col("all_stars") / F.col("ratings")).alias("mean_stars"),
    )


def movie_standing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and mean of the star ratings that each catalogue movie had at every month's end."""
    use_utc(spark)
    ratings = read_table(spark, data_dir, "movie_ratings", "rating_id", "user_id", "movie_id", "stars", "rated_at")
    last_month = ratings.agg(F.trunc(F.max("rated_at"), "month").cast("string")).first()[0]
    return monthly_standing(ratings.join(read_table(spark, data_dir, "movies", "movie_id"), "movie_id", "left_semi"), last_month)


MOVIE_STANDING_HISTORY_SQL = """
WITH r AS (
  SELECT *, date_trunc('month', rated_at) AS month FROM movie_ratings
  WHERE rated_at IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies)),
firsts AS (SELECT movie_id, min(month) AS first FROM r GROUP BY 1),
grid AS (
  SELECT movie_id, unnest(generate_series(first, (SELECT date_trunc('month', max(rated_at)) FROM movie_ratings), INTERVAL 1 MONTH)) AS month
  FROM firsts),
standing AS (
  SELECT g.month, g.movie_id, r.stars,
         row_number() OVER (PARTITION BY g.month, g.movie_id, r.user_id ORDER BY r.rated_at DESC, r.rating_id DESC, r.stars DESC NULLS LAST) AS age
  FROM grid g JOIN r ON r.movie_id = g.movie_id AND r.month <= g.month)
SELECT CAST(month AS DATE) AS month, movie_id, count(stars) AS ratings, avg(stars) AS mean_stars
FROM standing WHERE age = 1 GROUP BY 1, 2
"""
