"""Learned models over guest, ride and day features, built with Spark MLlib.

All training runs on Spark (``pyspark.ml``): feature vectors are assembled
per row by the executors, and the estimators aggregate statistics over the
partitions; only model coefficients reach the driver.

* ``guest_segments`` - k-means over log-scaled recency, frequency and spend,
  iterated until the assignments settle (MLlib's convergence tolerance).
* ``repeat_visit_model`` - logistic regression: from a guest's history up to
  a cut-off date, does the guest visit again after it?  Every guest is then
  scored from the full history.
* ``satisfaction_model`` - linear regression of the ride rating on queue
  wait, attraction category and photo purchase; predicts missing ratings.
* ``daily_visits_forecast`` - linear regression of daily visits and spend on
  weekday, month and trend, extended over the days after the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.dates import day_name_col
from turnstile.functions.text import yes_no_col
from turnstile.operators.calendar import date_dimension
from turnstile.session import checked_broadcast

SEED = 7


def split_by_key(df: DataFrame, key: str, train_fraction: float) -> tuple[DataFrame, DataFrame]:
    """Training and held-out rows by a hash of ``key``, the same however often the rows are computed."""
    train = F.pmod(F.xxhash64(F.col(key), F.lit(SEED)), F.lit(1000)) < int(1000 * train_fraction)
    return df.where(train), df.where(~train)


# ---------------------------------------------------------------------------
# Guest segments
# ---------------------------------------------------------------------------


def guest_segments(rfm: DataFrame, k: int = 4, max_iter: int = 50, tol: float = 1e-4) -> DataFrame:
    """Assign each guest with visits to one of ``k`` segments by recency, frequency and spend.

    ``rfm`` holds ``guest_id, recency_days, frequency, monetary_cents``.
    Segments are numbered by mean spend, 0 the lowest, so the numbering is
    stable between runs.
    """
    feats = rfm.where(F.col("frequency").isNotNull()).select(
        "guest_id", "recency_days", "frequency", "monetary_cents",
        F.log1p(F.greatest(F.coalesce(F.col("recency_days"), F.lit(0)), F.lit(0))).alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.greatest(F.coalesce(F.col("monetary_cents"), F.lit(0)), F.lit(0)).cast("double")).alias("m"),
    )
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipe.fit(feats)
    assigned = model.transform(feats)
    order = assigned.groupBy("cluster").agg(F.avg("m").alias("_mean_m"))
    # One row per cluster: k rows, ordered in a single small window.
    ranked = order.select("cluster", (F.dense_rank().over(Window.orderBy("_mean_m", "cluster")) - 1).alias("segment"))
    return assigned.join(F.broadcast(ranked), "cluster").select(
        "guest_id", "recency_days", "frequency", "monetary_cents", F.col("segment").cast("int").alias("segment")
    )


# ---------------------------------------------------------------------------
# Repeat visits
# ---------------------------------------------------------------------------


def guest_history_features(visits: DataFrame, as_of) -> DataFrame:
    """Per-guest features from visits on or before ``as_of`` (a date column or literal)."""
    past = visits.where(F.col("visit_date") <= as_of)
    return past.groupBy("guest_id").agg(
        F.count(F.lit(1)).cast("double").alias("frequency"),
        F.coalesce(F.sum("spend_cents_clean"), F.lit(0)).cast("double").alias("monetary"),
        F.datediff(as_of, F.max("visit_date")).cast("double").alias("recency"),
        F.datediff(as_of, F.min("visit_date")).cast("double").alias("tenure"),
        F.coalesce(F.avg("party_size"), F.lit(0.0)).alias("party"),
        F.coalesce(F.sum("purchase_cents"), F.lit(0)).cast("double").alias("purchased"),
    )


_HISTORY = ["frequency", "monetary", "recency", "tenure", "party", "purchased"]


def _log_features(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.log1p(F.greatest(F.col(c), F.lit(0.0))) for c in _HISTORY})


def repeat_visit_model(visits: DataFrame, purchases: DataFrame, guests: DataFrame | None = None, horizon_days: int = 180,
                       train_fraction: float = 0.8):
    """Fit a return-visit classifier; return ``(scores, held_out_auc)``.

    Training rows are guests seen up to ``anchor - horizon_days``, labelled 1
    when they visit after that cut-off.  In-park purchases of the visits up to
    it are one of the features.  A random ``1 - train_fraction`` of
    them is held out to measure the area under the ROC curve.  Scores are the
    probability of another visit within ``horizon_days`` from each guest's
    full history; with ``guests`` every dimension guest is scored.
    """
    spent = purchases.groupBy("visit_id").agg(F.sum("amount_cents_clean").alias("purchase_cents"))
    v = visits.where(F.col("guest_id").isNotNull() & F.col("visit_date").isNotNull()).join(spent, "visit_id", "left").checkpoint()
    anchor = v.select(F.max("visit_date")).scalar()
    cutoff = F.date_sub(anchor, horizon_days)
    hist = guest_history_features(v, cutoff)
    later = v.where(F.col("visit_date") > cutoff).select("guest_id").distinct().withColumn("label", F.lit(1.0))
    train_all = _log_features(hist.join(later, "guest_id", "left").fillna({"label": 0.0}))
    train, test = split_by_key(train_all, "guest_id", train_fraction)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=_HISTORY, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    model = pipe.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(test)
    )
    current = _log_features(guest_history_features(v, anchor))
    if guests is not None:
        # Guests without visits get an empty history: no visits, no spend, a very old last visit.
        current = _log_features(
            guests.select("guest_id").where(F.col("guest_id").isNotNull())
            .join(guest_history_features(v, anchor), "guest_id", "left")
            .fillna({"frequency": 0.0, "monetary": 0.0, "recency": 10_000.0, "tenure": 0.0, "party": 0.0, "purchased": 0.0})
        )
    scores = model.transform(current).select(
        "guest_id", vector_to_array("probability")[1].alias("return_probability")
    )
    return scores, auc


# ---------------------------------------------------------------------------
# Ride satisfaction
# ---------------------------------------------------------------------------


def ride_rating_features(rides: DataFrame, attractions: DataFrame) -> DataFrame:
    """Rides with model inputs: wait (missing as 0 plus a flag), category text, photo flag."""
    cat = attractions.select("attraction_id", F.lower(F.trim(F.col("category"))).alias("category"))
    return rides.join(checked_broadcast(cat), "attraction_id", "left").select(
        "ride_event_id", "attraction_id", "wait_minutes", "satisfaction_rating",
        F.coalesce(F.col("category"), F.lit("unknown")).alias("category_key"),
        F.when(F.col("wait_minutes") >= 0, F.col("wait_minutes")).otherwise(0).cast("double").alias("wait"),
        F.when(F.col("wait_minutes") >= 0, 0.0).otherwise(1.0).alias("wait_missing"),
        F.coalesce(yes_no_col(F.col("photo_purchase")), F.lit("unknown")).alias("photo_key"),
    )


def satisfaction_model(rides: DataFrame, attractions: DataFrame, train_fraction: float = 0.8):
    """Fit rating ~ wait + category + photo; return ``(predictions, held_out_rmse, baseline_rmse)``.

    Predictions cover the rides without a rating, clipped to the 1-5 scale.
    The baseline predicts the training mean for every held-out ride.
    """
    feats = ride_rating_features(rides, attractions).checkpoint()
    rated = feats.where(F.col("satisfaction_rating").isNotNull()).withColumn(
        "label", F.col("satisfaction_rating").cast("double")
    )
    train, test = split_by_key(rated, "ride_event_id", train_fraction)
    pipe = Pipeline(stages=[
        StringIndexer(inputCols=["category_key", "photo_key"], outputCols=["cat_i", "photo_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["cat_i", "photo_i"], outputCols=["cat_v", "photo_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["wait", "wait_missing", "cat_v", "photo_v"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
    ])
    model = pipe.fit(train)
    scored = model.transform(test)
    mean = train.select(F.avg("label")).first()[0]
    errs = scored.select(
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("base"),
    ).first()
    missing = feats.where(F.col("satisfaction_rating").isNull())
    preds = model.transform(missing).select(
        "ride_event_id", "attraction_id", "wait_minutes",
        F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0)).alias("predicted_rating"),
    )
    return preds, errs["rmse"], errs["base"]


# ---------------------------------------------------------------------------
# Daily forecast
# ---------------------------------------------------------------------------


def _day_features(df: DataFrame, start) -> DataFrame:
    return df.withColumns({
        "dow": day_name_col(F.col("date_iso")),
        "month_key": F.month("date_iso").cast("string"),
        "trend": F.datediff(F.col("date_iso"), F.lit(start)).cast("double"),
    })


def daily_visits_forecast(daily: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast visits and spend for the ``horizon_days`` after the last day of ``daily``.

    ``daily`` holds one row per calendar day: ``date_iso, daily_visits,
    daily_spend_cents`` (days without visits as 0).  Forecasts are clipped
    at 0.
    """
    days = daily.where(F.col("date_iso").isNotNull())
    bounds = days.agg(F.min("date_iso"), F.max("date_iso")).first()
    start, last = bounds[0], bounds[1]
    spark = daily.sparkSession
    future = date_dimension(spark, last + dt.timedelta(days=1), last + dt.timedelta(days=horizon_days)).select(
        "date_iso", "day_name"
    )
    train = _day_features(days, start)
    prep = Pipeline(stages=[
        StringIndexer(inputCols=["dow", "month_key"], outputCols=["dow_i", "month_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["dow_i", "month_i"], outputCols=["dow_v", "month_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["dow_v", "month_v", "trend"], outputCol="features"),
    ]).fit(train)
    out = prep.transform(_day_features(future, start))
    for target, name in (("daily_visits", "forecast_visits"), ("daily_spend_cents", "forecast_spend_cents")):
        lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.1).fit(
            prep.transform(train).withColumn("label", F.col(target).cast("double"))
        )
        out = lr.transform(out).withColumn(name, F.greatest(F.col("prediction"), F.lit(0.0))).drop("prediction")
    return out.select("date_iso", "day_name", "forecast_visits", "forecast_spend_cents")
