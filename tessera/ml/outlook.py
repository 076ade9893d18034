"""Predictions of what comes next: a page's views on the coming day, and members who will rate again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml.models import without_summaries
from tessera.plans.pagecounts import daily_views_of, hourly_counts
from tessera.session import checkpoint_root
from tessera.tables import read_table

WEEK = 7
DAY_MICROS = 86_400_000_000


# --- page views ----------------------------------------------------------------


def page_weeks(daily: DataFrame) -> DataFrame:
    """One row per page and day after a row of the page: ``views`` of that day and ``before``, those of the seven days before it.

    Every day's views are sent to the days that follow, so one grouping
    gathers a page's week and no page is ordered by a window.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(WEEK))).alias("lag")
    sent = daily.select("project", "page", "day", "views", ahead).withColumn("day", F.date_add("day", F.col("lag")))
    lags = [F.sum(F.when(F.col("lag") == k, F.col("views"))) for k in range(WEEK + 1)]
    weeks = sent.groupBy("day", "project", "page").agg(
        F.coalesce(lags[0], F.lit(0)).alias("views"),
        F.array(*[F.coalesce(lag, F.lit(0)) for lag in lags[1:]]).alias("before"),
        F.max("lag").alias("_oldest"),
    )
    return weeks.filter("_oldest > 0").drop("_oldest")


def forecast_day(weeks: DataFrame, day: dt.date, first_day: dt.date) -> DataFrame:
    """``weeks`` of ``day`` with ``forecast``, learned from the days before ``day`` alone.

    A ridge regression of log views on those of the week before. Days without a
    whole week of data before them teach nothing; if there are no others, the
    forecast is the week's mean.
    """
    logs = [F.log1p(F.get("before", F.lit(k)).cast("double")).alias(f"l{k}") for k in range(WEEK)]
    mean = F.aggregate("before", F.lit(0.0), lambda total, n: total + n) / WEEK
    rows = weeks.select("*", *logs, F.log1p(mean).alias("l_mean"), F.log1p(F.col("views").cast("double")).alias("label"))
    now = rows.filter(F.col("day") == day)
    past = rows.filter((F.col("day") < day) & (F.col("day") >= first_day + dt.timedelta(days=WEEK)))
    if past.isEmpty():
        return now.select(*weeks.columns, mean.alias("forecast"))
    stages = [
        VectorAssembler(inputCols=[f"l{k}" for k in range(WEEK)] + ["l_mean"], outputCol="features"),
        LinearRegression(regParam=0.001, solver="normal"),
    ]
    told = without_summaries(Pipeline(stages=stages).fit(past)).transform(now)
    return told.select(*weeks.columns, F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("forecast"))


def page_view_forecast(spark: SparkSession, data_dir: str, history_days: int = 28) -> DataFrame:
    """Forecast views of every page seen in the week before, for the latest day of the dumps and the day after it.

    The model learns from the last ``history_days`` days, all pages included.
    """
    checkpoint_root(spark)
    daily = daily_views_of(hourly_counts(spark, data_dir)).select("day", "project", "page", "views").checkpoint()
    last = daily.agg(F.max("day")).first()[0]
    if last is None:
        return daily.withColumn("forecast", F.lit(0.0))
    daily = daily.filter(F.col("day") > last - dt.timedelta(days=history_days))
    first = daily.agg(F.min("day")).first()[0]
    coming = last + dt.timedelta(days=1)
    weeks = page_weeks(daily).filter(F.col("day") <= coming).checkpoint()
    tested = forecast_day(weeks, last, first)
    ahead = forecast_day(weeks, coming, first).withColumn("views", F.lit(None).cast("long"))
    return tested.unionByName(ahead).select("day", "project", "page", "views", "forecast")


# --- members -------------------------------------------------------------------


def member_habits(ratings: DataFrame, cutoff: int) -> DataFrame:
    """Features of every member with an entry before ``cutoff`` (microseconds), and ``label``: whether one follows at or after it."""
    at = F.unix_micros("rated_at")
    past = at < cutoff
    days = (F.lit(cutoff) - at) / DAY_MICROS

    def recent(limit: int):
        return F.log1p(F.count(F.when(past & (days <= limit), 1))).alias(f"last_{limit}")

    members = ratings.filter("user_id is not null").groupBy("user_id").agg(
        F.max((~past).cast("int")).alias("label"),
        F.log1p(F.count(F.when(past, 1))).alias("entries"),
        F.log1p(F.min(F.when(past, days))).alias("since_last"),
        F.log1p(F.max(F.when(past, days))).alias("since_first"),
        recent(30), recent(90), recent(180), recent(365),
        F.coalesce(F.avg(F.when(past, F.col("stars"))), F.lit(3.0)).alias("mean_stars"),
        F.coalesce(F.avg(F.when(past, F.col("comment").isNotNull().cast("int"))), F.lit(0.0)).alias("commented"),
    )
    return members.filter("since_last is not null")


def member_return_prediction(spark: SparkSession, data_dir: str, days: int = 180) -> DataFrame:
    """How likely each member with an even id rates again in the last ``days`` days, learned from the others.

    What a member did before those days is all that the model sees. Without
    anyone to learn from, every probability is one half.
    """
    checkpoint_root(spark)
    ratings = read_table(spark, data_dir, "movie_ratings", "user_id", "stars", "rated_at", "comment")
    latest = ratings.agg(F.unix_micros(F.max("rated_at"))).first()[0] or 0
    members = member_habits(ratings, latest - days * DAY_MICROS).checkpoint()
    features = [c for c in members.columns if c not in ("user_id", "label")]
    is_test = F.col("user_id") % 2 == 0
    train, test = members.filter(~is_test), members.filter(is_test)
    if train.isEmpty():
        return test.select("user_id", "label", F.lit(0.5).alias("probability"))
    stages = [
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.01),
    ]
    told = without_summaries(Pipeline(stages=stages).fit(train)).transform(test)
    return told.select("user_id", "label", F.get(vector_to_array("probability"), F.lit(1)).alias("probability"))
