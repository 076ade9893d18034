"""Feature building and feature statistics with Spark ML.

Features are assembled with ML stages (``StringIndexer``, ``VectorAssembler``,
``StandardScaler``) so the same fitted transformation applies to new rows;
statistics come from ``Summarizer`` and ``Correlation``, which aggregate in
one distributed pass and return a small matrix.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import code_points
from tessera.operators.joins import lookup_join
from tessera.plans.ratings import current_ratings
from tessera.plans.videos import latest_snapshots
from tessera.tables import read_table


def comment_chars(c: str = "comment"):
    return F.coalesce(code_points(c), F.lit(0)).cast("int")


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current star ratings as features: indexed movie region, comment length and its z-score.

    The region index orders regions by row count (descending), then by name;
    a null region keeps a null index. The z-score uses the sample standard
    deviation over the same rows.
    """
    current = current_ratings(spark, data_dir).filter(F.col("stars").isNotNull())
    movies = read_table(spark, data_dir, "movies", "movie_id", "region")
    rows = lookup_join(current, movies, "movie_id", "inner").select(
        "rating_id", "stars", "region", comment_chars().alias("comment_chars")
    )
    indexer = StringIndexer(
        inputCol="region", outputCol="_region_idx", stringOrderType="frequencyDesc", handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=["comment_chars"], outputCol="_chars_vec")
    scaler = StandardScaler(inputCol="_chars_vec", outputCol="_z", withMean=True, withStd=True)
    model = Pipeline(stages=[indexer, assembler, scaler]).fit(rows)
    out = model.transform(rows)
    return out.select(
        "rating_id",
        "stars",
        F.when(F.col("region").isNotNull(), F.col("_region_idx")).cast("int").alias("region_index"),
        "comment_chars",
        vector_to_array("_z")[0].alias("z_comment"),
    )


RATING_FEATURES_SQL = """
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating_id DESC) AS rn
                 FROM movie_ratings) WHERE rn = 1 AND stars IS NOT NULL),
r AS (SELECT c.rating_id, c.stars, m.region, CAST(coalesce(length(c.comment), 0) AS INTEGER) AS comment_chars
      FROM c JOIN movies m USING (movie_id)),
idx AS (SELECT region, CAST(row_number() OVER (ORDER BY count(*) DESC, region) - 1 AS INTEGER) AS region_index
        FROM r WHERE region IS NOT NULL GROUP BY region)
SELECT r.rating_id, r.stars, idx.region_index, r.comment_chars,
       (r.comment_chars - avg(r.comment_chars) OVER ()) / stddev_samp(r.comment_chars) OVER () AS z_comment
FROM r LEFT JOIN idx USING (region)
"""

RATING_FEATURE_NAMES = ("stars", "comment_chars", "useful_votes")


def rating_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample variance and Pearson correlation with stars of the basic rating features."""
    ratings = read_table(spark, data_dir, "movie_ratings", "stars", "comment", "useful_votes").filter(
        F.col("stars").isNotNull() & F.col("useful_votes").isNotNull()
    )
    rows = ratings.select(
        F.col("stars").cast("double").alias("stars"),
        comment_chars().cast("double").alias("comment_chars"),
        F.col("useful_votes").cast("double").alias("useful_votes"),
    )
    vec = VectorAssembler(inputCols=list(RATING_FEATURE_NAMES), outputCol="f").transform(rows).select("f")
    summary = vec.select(Summarizer.metrics("mean", "variance").summary(F.col("f")).alias("s")).first()["s"]
    corr = Correlation.corr(vec, "f", "pearson").first()[0].toArray()
    means, variances = summary["mean"].toArray(), summary["variance"].toArray()
    stats = [
        (name, float(means[i]), float(variances[i]), float(corr[i][0]))
        for i, name in enumerate(RATING_FEATURE_NAMES)
    ]
    return spark.createDataFrame(stats, "feature string, mean double, variance double, corr_with_stars double")


RATING_FEATURE_STATS_SQL = """
WITH r AS (SELECT CAST(stars AS DOUBLE) AS stars, CAST(coalesce(length(comment), 0) AS DOUBLE) AS comment_chars,
                  CAST(useful_votes AS DOUBLE) AS useful_votes
           FROM movie_ratings WHERE stars IS NOT NULL AND useful_votes IS NOT NULL)
SELECT 'stars' AS feature, avg(stars) AS mean, var_samp(stars) AS variance, 1.0 AS corr_with_stars FROM r
UNION ALL SELECT 'comment_chars', avg(comment_chars), var_samp(comment_chars), corr(comment_chars, stars) FROM r
UNION ALL SELECT 'useful_votes', avg(useful_votes), var_samp(useful_votes), corr(useful_votes, stars) FROM r
"""

VIDEO_FEATURES = ("f_views", "f_ratings", "f_comments", "f_length")


def video_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest snapshots with a length: standardised log features of popularity and length, as a vector."""
    latest = latest_snapshots(spark, data_dir, "video_id", "views", "ratings", "comments", "length_sec").filter(
        F.col("length_sec").isNotNull()
    )
    logs = latest.select(
        "video_id",
        F.log1p("views").alias("f_views"),
        F.log1p("ratings").alias("f_ratings"),
        F.log1p("comments").alias("f_comments"),
        F.log1p("length_sec").alias("f_length"),
    )
    assembler = VectorAssembler(inputCols=list(VIDEO_FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    model = Pipeline(stages=[assembler, scaler]).fit(logs)
    return model.transform(logs).select("video_id", "features")
