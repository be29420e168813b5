"""What each guest will spend in the coming year, learned from what guests spent after an earlier day.

A guest is described by the visits of the year up to a day, whichever day that
is, so a model learned on one day fits any other.  One linear regression
predicts the total spend of the year after it, guests who don't return
included.  Its slopes change at a knee that only the busiest guest accounts
pass: the account that walk-up visitors share repeats its spend, while the
spend of single guests moves towards the mean.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of guests below the knee.
KNEE_SHARE = 0.999
#: The last days of the year that are counted by themselves too.
RECENT_DAYS = 90
_BENT = ("visits", "spend", "recent_visits")
_INPUTS = [*_BENT, "spend_above", "days_away"]


def _spend(within: Column) -> Column:
    return F.coalesce(F.sum(F.when(within, F.col("spend_cents_clean").cast("double"))), F.lit(0.0))


def guest_years(visits: DataFrame, day: dt.date, horizon_days: int) -> DataFrame:
    """One row per guest with a visit up to ``day``: the ``horizon_days`` before it described, the spend of those after it as ``label``."""
    age = F.datediff(F.lit(day), F.col("visit_date"))
    past = age.between(0, horizon_days - 1)
    return visits.where("guest_id IS NOT NULL AND visit_date IS NOT NULL").groupBy("guest_id").agg(
        F.count(F.when(age >= 0, 1)).alias("known"),
        F.count(F.when(past, 1)).cast("double").alias("visits"),
        _spend(past).alias("spend"),
        F.count(F.when(age.between(0, RECENT_DAYS - 1), 1)).cast("double").alias("recent_visits"),
        F.least(F.min(F.when(age >= 0, age)), F.lit(horizon_days)).cast("double").alias("days_away"),
        _spend(age.between(-horizon_days, -1)).alias("label"),
    ).where("known > 0").drop("known")


def _bent(years: DataFrame, knees: dict[str, float]) -> DataFrame:
    """Inputs up to their knees; beyond them only the spend goes on to count."""
    above = F.greatest(F.col("spend") - knees["spend"], F.lit(0.0))
    return years.withColumn("spend_above", above).withColumns({name: F.least(F.col(name), F.lit(knee)) for name, knee in knees.items()})


class SpendModel:
    """Predicted spend from rows of ``guest_years``."""

    def __init__(self, knees: dict[str, float], stages: PipelineModel):
        self.knees, self.stages = knees, stages

    def predict(self, years: DataFrame) -> DataFrame:
        """``guest_id`` and ``predicted_spend_cents``, never below 0."""
        scored = self.stages.transform(_bent(years, self.knees))
        return scored.select("guest_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_spend_cents"))


def learn_spend(years: DataFrame) -> SpendModel | None:
    """Fit the regression; ``None`` without any row.  A guest counts for less the more visits vary the spend."""
    found = years.agg(*[F.percentile_approx(name, KNEE_SHARE, 10_000).alias(name) for name in _BENT]).first().asDict()
    if None in found.values():
        return None
    weighted = _bent(years.withColumn("weight", 1 / (1 + F.col("visits"))), found)
    assembler = VectorAssembler(inputCols=_INPUTS, outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="label", weightCol="weight", solver="normal")
    return SpendModel(found, PipelineModel([assembler, regression.fit(assembler.transform(weighted))]))


def spend_error(model: SpendModel, years: DataFrame) -> DataFrame:
    """Errors of the model, and of repeating the spend of the year before, over all guests of ``years``."""
    both = years.select("guest_id", "spend", "label").join(model.predict(years), "guest_id")
    root = lambda guess: F.sqrt(F.avg((F.col(guess) - F.col("label")) ** 2))
    mean = lambda guess: F.avg(F.abs(F.col(guess) - F.col("label")))
    return both.agg(
        F.count("*").alias("guests"),
        root("predicted_spend_cents").alias("rmse"), root("spend").alias("repeated_rmse"),
        mean("predicted_spend_cents").alias("mean_error"), mean("spend").alias("repeated_mean_error"),
    )


def future_spend(visits: DataFrame, horizon_days: int = 365) -> tuple[DataFrame, DataFrame | None]:
    """Expected spend of every guest in the ``horizon_days`` after the latest visit, and the errors on a year held out.

    ``visits`` holds ``guest_id, visit_date, spend_cents_clean``.  The errors
    come from a model that knows nothing of the last ``horizon_days``; the
    predictions from one that learned from them.

    * Unknown spend counts as 0; visits without guest or date are left out.
    * Visits that span less than two horizons leave no year to hold out: the errors are ``None``.
    * Visits that span less than one leave nothing to learn from: every guest is expected to repeat the spend so far, 0 at least.
    * An empty table gives an empty result.
    """
    latest = visits.where("guest_id IS NOT NULL").agg(F.max("visit_date")).first()[0] or dt.date(1970, 1, 1)
    now, year_ago, held_back = (guest_years(visits, latest - dt.timedelta(days=n * horizon_days), horizon_days) for n in range(3))
    year_ago = year_ago.checkpoint()
    early, model = learn_spend(held_back), learn_spend(year_ago)
    if model is None:
        return now.select("guest_id", F.greatest(F.col("spend"), F.lit(0.0)).alias("predicted_spend_cents")), None
    return model.predict(now), None if early is None else spend_error(early, year_ago)
