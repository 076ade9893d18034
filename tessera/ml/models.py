"""Model jobs: regression, text classification, clustering, projection, recommendation.

Training, prediction and evaluation all run as Spark ML jobs over
DataFrames. Model parameters that come back to the driver (PCA components,
cluster centres) are a handful of numbers; rows never do.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import PCA, HashingTF, IDF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import has_content
from tessera.ml.features import video_profile
from tessera.ml.text import CommentCleaner, clean_comment, text_tokens
from tessera.operators.joins import lookup_join
from tessera.operators.ranking import position_in_order
from tessera.plans.ratings import current_ratings, current_ratings_of
from tessera.plans.videos import latest_snapshots
from tessera.session import scratch_path
from tessera.tables import read_table

log = logging.getLogger(__name__)

SPLIT_TIME = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
SEED = 42


# --- regression --------------------------------------------------------------


def video_views_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ln(1 + views) of latest snapshots from ratings, comments, length, age and category."""
    latest = latest_snapshots(
        spark, data_dir, "video_id", "views", "ratings", "comments", "length_sec", "age_days", "category"
    ).filter(F.col("length_sec").isNotNull() & F.col("category").isNotNull())
    rows = latest.select(
        "video_id",
        "category",
        F.log1p("views").alias("label"),
        F.log1p("ratings").alias("l_ratings"),
        F.log1p("comments").alias("l_comments"),
        F.col("length_sec").cast("double").alias("length_sec"),
        F.col("age_days").cast("double").alias("age_days"),
    )
    is_test = F.col("video_id").rlike("[0-9]$")
    train, test = rows.filter(~is_test), rows.filter(is_test)
    stages = [
        StringIndexer(inputCol="category", outputCol="_cat", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_cat"], outputCols=["_cat_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["l_ratings", "l_comments", "length_sec", "age_days", "_cat_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, solver="normal"),
    ]
    model = without_summaries(Pipeline(stages=stages).fit(train))
    return model.transform(test).select("video_id", "label", "prediction")


def r_squared(predictions: DataFrame) -> float:
    return RegressionEvaluator(metricName="r2", labelCol="label", predictionCol="prediction").evaluate(predictions)


# --- text classification -------------------------------------------------------


def review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with a clear opinion: stars 1, 2, 4 or 5 and a non-blank comment; label 1 for 4 or 5 stars."""
    ratings = read_table(spark, data_dir, "movie_ratings", "rating_id", "stars", "comment")
    liked = ratings.filter(F.col("stars").isin(1, 2, 4, 5) & has_content("comment"))
    return liked.select("rating_id", "comment", (F.col("stars") >= 4).cast("int").alias("label"))


def is_test_review(rating_id: str = "rating_id") -> Column:
    return F.col(rating_id) % 5 == 0


def review_stages(num_features: int = 1 << 18) -> list:
    """Words and single characters (for unspaced CJK text), hashed and weighted, then logistic regression."""
    return [
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ]


def without_summaries(model: PipelineModel) -> PipelineModel:
    """The fitted pipeline without its models' training summaries.

    A training summary keeps a reference to the session; once the session has
    observed metrics, that reference cannot be serialized into prediction
    tasks. Predictions do not need it.
    """
    for stage in model.stages:
        if getattr(stage, "hasSummary", False):
            stage._java_obj.setSummary(SparkContext._active_spark_context._jvm.scala.Option.apply(None))
    return model


def with_tokens(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("tokens", text_tokens(clean_comment(F.col("comment"))))


def fit_review_model(rows: DataFrame) -> PipelineModel:
    """The review classifier, fitted on the labelled rows that are not test rows."""
    return without_summaries(Pipeline(stages=review_stages()).fit(rows.filter(~is_test_review())))


def comment_star_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liked (4-5 stars) versus disliked (1-2 stars) from review text; test rows are rating_id % 5 == 0."""
    rows = with_tokens(review_rows(spark, data_dir))
    scored = fit_review_model(rows).transform(rows.filter(is_test_review()))
    return scored.select(
        "rating_id",
        "label",
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("probability"),
    )


def rating_sentiment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of liked reviews per movie region, as the review classifier reads them.

    Every written review is scored, whether or not its stars are clear.
    ``test_rows`` and ``test_hits`` tell how often the classifier was right on
    labelled reviews that it was not fitted on. Reviews of unknown movies
    count under a null region.
    """
    model = fit_review_model(with_tokens(review_rows(spark, data_dir)))
    reviews = read_table(spark, data_dir, "movie_ratings", "rating_id", "movie_id", "stars", "rated_at", "comment")
    scored = model.transform(with_tokens(reviews.filter(has_content("comment"))))
    liked = F.col("prediction").cast("int")
    is_test = F.col("stars").isin(1, 2, 4, 5) & is_test_review()
    per_movie = scored.groupBy(F.trunc("rated_at", "month").alias("month"), "movie_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(liked).alias("liked"),
        F.count(F.when(is_test, 1)).alias("test_rows"),
        F.count(F.when(is_test & ((F.col("stars") >= 4).cast("int") == liked), 1)).alias("test_hits"),
    )
    placed = lookup_join(per_movie, read_table(spark, data_dir, "movies", "movie_id", "region"), "movie_id", "left")
    sums = [F.sum(c).alias(c) for c in ("reviews", "liked", "test_rows", "test_hits")]
    drift = placed.groupBy("month", "region").agg(*sums)
    share = (F.col("liked") / F.col("reviews")).alias("liked_share")
    return drift.select("month", "region", "reviews", "liked", share, "test_rows", "test_hits")


def comment_model_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a review pipeline with a custom cleaning stage, save it, reload it in a new session, apply both."""
    rows = review_rows(spark, data_dir)
    train, test = rows.filter(~is_test_review()), rows.filter(is_test_review())
    stages = [CommentCleaner(inputCol="comment", outputCol="tokens"), *review_stages()]
    fitted = without_summaries(Pipeline(stages=stages).fit(train))
    path = scratch_path(spark, "review-pipeline")
    fitted.write().overwrite().save(path)
    before = fitted.transform(test).select("rating_id", "label", F.col("prediction").cast("int").alias("prediction_before"))
    # A new session (own catalog and settings) reads the rows again and loads the saved pipeline.
    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(path)
    fresh_test = review_rows(fresh, data_dir).filter(is_test_review())
    after = reloaded.transform(fresh_test).select("rating_id", F.col("prediction").cast("int").alias("prediction_after"))
    return before.join(after, "rating_id")


# --- clustering and projection ---------------------------------------------------


def video_clusters(spark: SparkSession, data_dir: str, k: int = 8, seed: int = SEED, part_rows: int = 100_000) -> DataFrame:
    """k-means (run to convergence) over standardised log popularity and length features.

    Every task reports to the driver in each of up to 500 rounds, so the rows
    are gathered into parts of about ``part_rows`` first.
    """
    profile = video_profile(spark, data_dir).cache()
    parts = profile.coalesce(1 + profile.count() // part_rows)
    model = KMeans(k=k, seed=seed, maxIter=500, tol=0.0, featuresCol="features").fit(parts)
    return model.transform(profile).select("video_id", F.col("prediction").cast("int").alias("cluster"))


def video_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projection on the two leading principal components, each signed so its largest entry is positive."""
    profile = video_profile(spark, data_dir).cache()
    components = PCA(k=2, inputCol="features", outputCol="_pc").fit(profile).pc.toArray()
    arr = vector_to_array("features")
    projections = []
    for j in range(2):
        column = components[:, j]
        sign = 1.0 if column[abs(column).argmax()] >= 0 else -1.0
        terms = [arr[i] * F.lit(float(sign * column[i])) for i in range(len(column))]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        projections.append(total.alias(f"pc{j + 1}"))
    return profile.select("video_id", *projections)


# --- recommendation ------------------------------------------------------------------


def with_integer_ids(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``, a 32-bit id for each value of ``column``, as ALS takes no longer ones.

    Values that all fit stand for themselves; otherwise they are numbered in their order.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if low is None or (low >= -(1 << 31) and high < 1 << 31):
        return rows.withColumn(name, F.col(column).cast("int"))
    ids = position_in_order(rows.select(column).distinct(), [F.col(column).asc()], name)
    return rows.join(ids.withColumn(name, F.col(name).cast("int")), column)


def rated_for_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current star ratings of catalogue movies, with integer ids for ALS beside the table's own, and a split flag.

    The ratings are written once: their ids are looked through several times, and
    a fit that reads a lost part again must find the same rows in it.
    """
    # Reviews stay behind; ratings alike in all else are the same to a model.
    ratings = read_table(spark, data_dir, "movie_ratings", "rating_id", "user_id", "movie_id", "stars", "rated_at")
    current = current_ratings_of(ratings.withColumn("comment", F.lit(None).cast("string"))).filter(F.col("stars").isNotNull())
    movies = read_table(spark, data_dir, "movies", "movie_id")
    known = lookup_join(current.drop("comment"), movies, "movie_id", "left_semi")
    path = scratch_path(spark, "ratings-for-model")
    known.write.parquet(path)
    known = spark.read.parquet(path)
    known = with_integer_ids(with_integer_ids(known, "user_id", "user"), "movie_id", "item")
    return known.select(
        "rating_id",
        "user",
        "item",
        "user_id",
        "movie_id",
        F.col("stars").cast("float").alias("rating"),
        (F.col("rated_at") < F.lit(SPLIT_TIME)).alias("is_train"),
    )


def training_and_held_out(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = rated_for_model(spark, data_dir)
    train = rows.filter("is_train").drop("is_train")
    later = rows.filter(~F.col("is_train")).drop("is_train")
    held = later.join(train.select("user").distinct(), "user", "left_semi").join(
        train.select("item").distinct(), "item", "left_semi"
    )
    return train, held


def als(rank: int = 10, reg: float = 0.3) -> ALS:
    """The collaborative model, of 15 rounds.

    A checkpoint frees the shuffle files of the rounds before it. These fall on
    rounds 1, 8 and 15, so that a finished fit leaves few files behind.
    """
    return ALS(
        userCol="user", itemCol="item", ratingCol="rating", rank=rank, regParam=reg, maxIter=15,
        seed=SEED, coldStartStrategy="drop", nonnegative=False, checkpointInterval=7,
    )


def top_unseen(model, train: DataFrame, k: int) -> DataFrame:
    """Exactly the ``k`` best-scored movies each user has not rated in training.

    Users are grouped by how many movies they rated (powers of two); each
    group asks ALS for ``k`` plus that bound, enough to still hold ``k``
    unseen movies after the rated ones are removed.
    """
    counts = train.groupBy("user").agg(F.count(F.lit(1)).alias("n"))
    bucket = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.col("n"), F.lit(1))))).cast("int")
    grouped = counts.withColumn("bound", bucket).cache()
    results = []
    for (bound,) in grouped.select("bound").distinct().collect():
        users = grouped.filter(F.col("bound") == bound).select("user")
        recs = model.recommendForUserSubset(users, k + bound)
        flat = recs.select("user", F.posexplode("recommendations").alias("pos", "r")).select(
            "user", "pos", F.col("r.item").alias("item"), F.col("r.rating").alias("score")
        )
        results.append(flat)
    flat = results[0]
    for other in results[1:]:
        flat = flat.unionByName(other)
    unseen = flat.join(train.select("user", "item"), ["user", "item"], "left_anti")
    order = Window.partitionBy("user").orderBy(F.col("score").desc(), "pos")
    ranked = unseen.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= k)


def rmse(predictions: DataFrame) -> float:
    return RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction").evaluate(predictions)


def centred(rows: DataFrame, mean: float) -> DataFrame:
    """Ratings as offsets from the training mean: ALS has no bias term, so it models what the mean leaves."""
    return rows.withColumn("rating", F.col("rating") - F.lit(mean))


def movie_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten unseen catalogue movies per member from ALS, best first; logs held-out RMSE against the mean.

    The model is fitted on offsets from the training mean; a score is the mean
    plus the predicted offset, the member's predicted stars.
    """
    train, held = training_and_held_out(spark, data_dir)
    train = train.cache()
    mean = train.agg(F.avg("rating")).first()[0]
    model = als().fit(centred(train, mean))
    model_rmse = rmse(model.transform(held).withColumn("prediction", F.col("prediction") + F.lit(mean)))
    baseline = rmse(held.withColumn("prediction", F.lit(mean)))
    log.warning("held-out RMSE %.4f, training-mean RMSE %.4f", model_rmse, baseline)
    movie_recommendations.last_rmse = (model_rmse, baseline)
    recs = top_unseen(model, train, k)
    named = recs.join(train.select("user", "user_id").distinct(), "user").join(train.select("item", "movie_id").distinct(), "item")
    return named.select("user_id", "rank", "movie_id", (F.col("score").cast("double") + F.lit(mean)).alias("score"))


def rating_baseline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and exact-hit share of the movie-mean rule on ratings after the split date."""
    current = current_ratings(spark, data_dir).filter(F.col("stars").isNotNull())
    train = current.filter(F.col("rated_at") < F.lit(SPLIT_TIME))
    test = current.filter(F.col("rated_at") >= F.lit(SPLIT_TIME))
    movie_mean = train.groupBy("movie_id").agg(F.avg("stars").alias("movie_mean"))
    overall = train.select(F.avg("stars")).scalar()
    scored = test.join(movie_mean, "movie_id", "left").withColumn("pred", F.coalesce("movie_mean", overall))
    err = F.col("pred") - F.col("stars")
    rounded = F.floor(F.col("pred") + F.lit(0.5))
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.sum((rounded == F.col("stars")).cast("int")) / F.count(F.lit(1))).alias("exact_share"),
    )


RATING_BASELINE_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating_id DESC) AS rn
                          FROM movie_ratings) WHERE rn = 1 AND stars IS NOT NULL),
tr AS (SELECT * FROM c WHERE rated_at < TIMESTAMPTZ '2023-07-01 00:00:00+00'),
te AS (SELECT * FROM c WHERE rated_at >= TIMESTAMPTZ '2023-07-01 00:00:00+00'),
mm AS (SELECT movie_id, avg(stars) AS m FROM tr GROUP BY movie_id),
p AS (SELECT te.stars, coalesce(mm.m, (SELECT avg(stars) FROM tr)) AS pred FROM te LEFT JOIN mm USING (movie_id))
SELECT count(*) AS n_test, sqrt(avg((pred - stars) * (pred - stars))) AS rmse, avg(abs(pred - stars)) AS mae,
       avg(CASE WHEN floor(pred + 0.5) = stars THEN 1.0 ELSE 0.0 END) AS exact_share
FROM p
"""


def fold_rmse(rows: DataFrame, fold: int, rank: int, reg: float) -> float:
    """RMSE on one fold of a model fitted on the others, whose mean it is offset by."""
    fit_on, held = rows.filter(F.col("fold") != fold), rows.filter(F.col("fold") == fold)
    mean = fit_on.agg(F.avg("rating")).first()[0]
    # Offsets shift labels and predictions alike, so the RMSE is that of the stars.
    return rmse(als(rank, reg).fit(centred(fit_on, mean)).transform(centred(held, mean)))


def recommender_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold cross-validation (fold = rating_id mod 3) over ALS rank and regularisation.

    The chosen setting is refitted on all training rows (``best_model``); rows
    whose user or movie is unseen in a fold's fit are dropped from its score.
    """
    train, _ = training_and_held_out(spark, data_dir)
    rows = train.withColumn("fold", (F.col("rating_id") % 3).cast("int")).cache()
    scores = {
        (rank, reg): sum(fold_rmse(rows, fold, rank, reg) for fold in range(3)) / 3 for rank in (5, 10) for reg in (0.01, 0.1)
    }
    best = min(scores, key=scores.get)
    mean = rows.agg(F.avg("rating")).first()[0]
    recommender_model_selection.best_model = als(*best).fit(centred(rows, mean))
    rows.unpersist()
    table = [(*setting, score, setting == best) for setting, score in scores.items()]
    return spark.createDataFrame(table, "rank int, reg double, mean_rmse double, chosen boolean")
