"""Movies whose admirers overlap, from the ratings that are current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import top_n
from tessera.plans.ratings import CURRENT_RATINGS_SQL, current_ratings_of
from tessera.tables import read_table

#: Likes of one member that meet in one unit of the pair join.
LIKES_PER_BLOCK = 512


def liked_pairs(likes: DataFrame, block: int = LIKES_PER_BLOCK) -> DataFrame:
    """``a``, ``b`` (``a`` < ``b``) and ``common``: how many users like both movies of ``likes`` (distinct ``user_id``, ``movie_id``).

    A member's likes are dealt into blocks, and each pair of blocks is joined
    under a key of its own: a very active member's pairs spread over tasks, and
    no key holds more than the square of a block. Pairs are counted where they
    arise before they are shuffled.
    """
    sizes = likes.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = likes.join(sizes, "user_id").withColumn("own", F.pmod(F.xxhash64("movie_id"), F.col("blocks")).cast("int"))
    left = dealt.select("user_id", F.col("movie_id").alias("x"), F.col("own").alias("i"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"))
    right = dealt.select("user_id", F.col("movie_id").alias("y"), F.explode(F.sequence(F.lit(0), "own")).alias("i"), F.col("own").alias("j"))
    pairs = left.join(right, ["user_id", "i", "j"]).filter((F.col("i") < F.col("j")) | (F.col("x") < F.col("y")))
    return pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count(F.lit(1)).alias("common"))


def similar_movies(likes: DataFrame, k: int = 10, min_common: int = 3, block: int = LIKES_PER_BLOCK) -> DataFrame:
    """The ``k`` movies most similar to each movie: users who like both, divided by users who like either."""
    common = liked_pairs(likes, block).filter(F.col("common") >= min_common)
    fans = likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("fans"))
    both = common.join(fans.toDF("a", "fans_a"), "a").join(fans.toDF("b", "fans_b"), "b")
    share = F.col("common") / (F.col("fans_a") + F.col("fans_b") - F.col("common"))
    both = both.select("a", "b", "common", share.alias("similarity"))
    ways = F.explode(F.array(*[F.struct(F.col(x).alias("movie_id"), F.col(y).alias("similar_id")) for x, y in ("ab", "ba")]))
    directed = both.select(ways.alias("w"), "common", "similarity").select("w.movie_id", "w.similar_id", "common", "similarity")
    order = [F.desc("similarity"), F.desc("common"), F.asc("similar_id")]
    return top_n(directed, ["movie_id"], order, k).select("movie_id", "rank", "similar_id", "common", "similarity")


def movies_liked_together(spark: SparkSession, data_dir: str, k: int = 10, min_common: int = 3) -> DataFrame:
    """For each movie of the catalogue, the ``k`` movies whose admirers (four or five stars) overlap most with its own."""
    ratings = read_table(spark, data_dir, "movie_ratings", "rating_id", "user_id", "movie_id", "stars", "rated_at", "comment")
    likes = current_ratings_of(ratings).filter("stars >= 4").select("user_id", "movie_id")
    return similar_movies(likes.join(read_table(spark, data_dir, "movies", "movie_id"), "movie_id", "left_semi"), k, min_common)


MOVIES_LIKED_TOGETHER_SQL = f"""
WITH likes AS (
  SELECT user_id, movie_id FROM ({CURRENT_RATINGS_SQL}) WHERE stars >= 4 AND movie_id IN (SELECT movie_id FROM movies)),
fans AS (SELECT movie_id, count(*) AS n FROM likes GROUP BY 1),
pairs AS (
  SELECT x.movie_id, y.movie_id AS similar_id, count(*) AS common
  FROM likes x JOIN likes y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id GROUP BY 1, 2),
scored AS (
  SELECT p.*, common / (a.n + b.n - common) AS similarity
  FROM pairs p JOIN fans a ON a.movie_id = p.movie_id JOIN fans b ON b.movie_id = p.similar_id WHERE common >= 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, common DESC, similar_id) AS rank FROM scored)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, similar_id, common, similarity FROM ranked WHERE rank <= 10
"""
