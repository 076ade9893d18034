import numpy as np
from pyspark.sql import functions as F

from tessera.ml import features, models
from tests.compare import assert_same_rows, duck_frame, spark_frame


def test_rating_features(spark, sf01):
    assert_same_rows(spark_frame(features.rating_features(spark, sf01)), duck_frame(features.RATING_FEATURES_SQL, sf01))


def test_rating_feature_stats(spark, sf01):
    assert_same_rows(spark_frame(features.rating_feature_stats(spark, sf01)), duck_frame(features.RATING_FEATURE_STATS_SQL, sf01))


def test_baseline_evaluation(spark, sf01):
    assert_same_rows(spark_frame(models.rating_baseline_evaluation(spark, sf01)), duck_frame(models.RATING_BASELINE_SQL, sf01))


def test_views_regression_r2(spark, sf01):
    pred = models.video_views_regression(spark, sf01)
    assert pred.count() > 0
    assert models.r_squared(pred) >= 0.5


def test_star_classifier_beats_majority(spark, sf01):
    out = models.comment_star_classifier(spark, sf01).toPandas()
    majority = max(out["label"].mean(), 1 - out["label"].mean())
    accuracy = (out["label"] == out["prediction"]).mean()
    assert accuracy >= majority + 0.05
    assert ((out["probability"] > 0.5).astype(int) == out["prediction"]).all()


def test_pipeline_persist_round_trip(spark, sf01):
    out = models.comment_model_persist(spark, sf01).toPandas()
    assert len(out) > 0
    assert (out["prediction_before"] == out["prediction_after"]).all()
    majority = max(out["label"].mean(), 1 - out["label"].mean())
    assert (out["label"] == out["prediction_before"]).mean() >= majority + 0.05


def _profile(spark, d):
    prof = features.video_profile(spark, d)
    ids = [r["video_id"] for r in prof.select("video_id").collect()]
    mat = np.array([r["features"].toArray() for r in prof.select("features").collect()])
    return ids, mat


def test_clusters_are_a_fixed_point(spark, sf01):
    got = models.video_clusters(spark, sf01).toPandas().set_index("video_id")["cluster"]
    prof = features.video_profile(spark, sf01).toPandas()
    x = np.stack(prof["features"].map(lambda v: v.toArray()))
    labels = got.loc[prof["video_id"]].to_numpy()
    centres = np.stack([x[labels == c].mean(axis=0) for c in sorted(set(labels))])
    ks = sorted(set(labels))
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    nearest = np.array(ks)[d.argmin(axis=1)]
    best = d.min(axis=1)
    own = d[np.arange(len(x)), [ks.index(c) for c in labels]]
    assert np.all(own <= best + 1e-6)
    assert len(ks) == 8


def test_cluster_rounds_run_in_few_tasks(spark, sf01):
    context = spark.sparkContext
    context.setJobGroup("cluster-rounds", "clusters of a small table")
    try:
        models.video_clusters(spark, sf01)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    last = sorted(tracker.getJobIdsForGroup("cluster-rounds"))[-5:]
    stages = [tracker.getStageInfo(stage) for job in last for stage in tracker.getJobInfo(job).stageIds]
    assert {stage.numTasks for stage in stages if stage and stage.numCompletedTasks} == {1}


def test_pca_matches_numpy(spark, sf01):
    got = models.video_pca(spark, sf01).toPandas().set_index("video_id")
    prof = features.video_profile(spark, sf01).toPandas()
    x = np.stack(prof["features"].map(lambda v: v.toArray()))
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:2]
    comps = vecs[:, order]
    for j in range(2):
        if comps[np.abs(comps[:, j]).argmax(), j] < 0:
            comps[:, j] *= -1
    proj = x @ comps
    g = got.loc[prof["video_id"]][["pc1", "pc2"]].to_numpy()
    assert np.allclose(g, proj, atol=1e-6)


def test_recommendations_laws(spark, sf01):
    recs = models.movie_recommendations(spark, sf01).toPandas()
    model_rmse, baseline = models.movie_recommendations.last_rmse
    assert model_rmse < baseline
    train, _ = models.training_and_held_out(spark, sf01)
    tr = train.toPandas()
    assert recs.groupby("user_id")["movie_id"].nunique().eq(10).all()
    assert recs["user_id"].nunique() == tr["user"].nunique()
    seen = set(zip(tr["user"], tr["item"]))
    assert not any((u, m) in seen for u, m in zip(recs["user_id"], recs["movie_id"]))
    for _, g in recs.sort_values(["user_id", "rank"]).groupby("user_id"):
        assert (np.diff(g["score"].to_numpy()) <= 1e-9).all()


def _with_far_ids(spark, source, folder, far):
    for table, columns in (("movie_ratings", ("user_id", "movie_id")), ("movies", ("movie_id",))):
        rows = spark.read.parquet(f"{source}/{table}.parquet")
        rows.withColumns({c: F.col(c) + far for c in columns}).write.parquet(f"{folder}/{table}.parquet")


def test_recommendations_with_ids_beyond_32_bits(spark, sf001, tmp_path):
    far = 1 << 40
    _with_far_ids(spark, sf001, tmp_path, far)
    train, _ = models.training_and_held_out(spark, str(tmp_path))
    seen = {(r["user_id"], r["movie_id"]) for r in train.collect()}
    found = {(r["user_id"], r["movie_id"]) for r in models.movie_recommendations(spark, str(tmp_path)).collect()}
    assert {u for u, _ in found} == {u for u, _ in seen} and not found & seen
    assert all(u > far and m > far for u, m in found)


def test_model_selection(spark, sf01):
    out = models.recommender_model_selection(spark, sf01).toPandas()
    assert len(out) == 4 and out["chosen"].sum() == 1
    assert out.loc[out["chosen"], "mean_rmse"].iloc[0] == out["mean_rmse"].min()


def test_training_rows_with_ids_beyond_32_bits(spark):
    far = 1 << 40
    rows = spark.createDataFrame([(far + 7,), (3,), (far + 7,), (far,)], "user_id long")
    assert sorted(tuple(r) for r in models.with_integer_ids(rows, "user_id", "user").collect()) == [(3, 1), (far, 2), (far + 7, 3), (far + 7, 3)]
    near = models.with_integer_ids(rows.filter("user_id < 9"), "user_id", "user")
    assert near.dtypes[1] == ("user", "int") and near.first()["user"] == 3


def test_models_read_ratings_written_once(spark, sf001):
    files = models.rated_for_model(spark, sf001).inputFiles()
    assert files and all("ratings-for-model" in file for file in files)


def test_last_round_of_a_fit_frees_shuffle_files(spark):
    model = models.als()
    assert (model.getMaxIter() - 1) % model.getCheckpointInterval() == 0


def test_models_predict_after_observed_metrics(spark, odd):
    from pyspark.sql import Observation

    seen = Observation("rows")
    spark.range(5).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 5
    assert len(models.comment_star_classifier(spark, odd).collect()) > 0
    assert len(models.comment_model_persist(spark, odd).collect()) > 0
    assert len(models.video_views_regression(spark, odd).collect()) > 0


def test_sentiment_by_month_and_region(spark, sf01):
    drift = models.rating_sentiment_drift(spark, sf01).toPandas()
    assert not drift.duplicated(["month", "region"]).any()
    assert (drift["liked"] <= drift["reviews"]).all() and (drift["test_hits"] <= drift["test_rows"]).all()
    labels = models.review_rows(spark, sf01).filter(models.is_test_review()).toPandas()["label"]
    assert drift["test_rows"].sum() == len(labels)
    assert drift["test_hits"].sum() / len(labels) >= max(labels.mean(), 1 - labels.mean()) + 0.05
