"""Attractions that each guest would like, learned from ride ratings.

A rating is the mean, plus what the attraction and the guest add to it, plus a
product of a few hidden factors (alternating least squares).  Ratings are summed
per guest and attraction first: the walk-up guest, who rated everything many
times, is one row like any other.

Attractions are a fixed-size dimension, so their factors fit into every task.
A guest's factors follow from these and the guest's own row, so they are worked
out where the row lies; only sums per attraction leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 7
RANK = 8
ITERATIONS = 6
#: Ratings that pull an attraction's or a guest's own effect halfway from the mean.
PRIOR_RATINGS = 40


def spread(batch: pa.RecordBatch, ids: np.ndarray, *names: str) -> list[np.ndarray]:
    """Lists of a batch as matrices: a row per guest, a column per attraction of ``ids``, 0 where not ridden."""
    ridden = batch.column("attraction_id")
    at = np.repeat(np.arange(batch.num_rows), ridden.value_lengths().to_numpy()), np.searchsorted(ids, ridden.flatten().to_numpy())
    out = [np.zeros((batch.num_rows, len(ids))) for _ in names]
    for matrix, name in zip(out, names, strict=True):
        matrix[at] = batch.column(name).flatten().to_numpy()
    return out


def squares(factors: np.ndarray) -> np.ndarray:
    """The product of each row with itself, as one flat row."""
    return (factors[:, :, None] * factors[:, None, :]).reshape(len(factors), factors.shape[1] ** 2)


def solve(products: np.ndarray, sums: np.ndarray, ratings: np.ndarray, reg: float) -> np.ndarray:
    """Least-squares factors, one small system per row, with a penalty of ``reg`` for each rating; 0 without ratings."""
    rank = sums.shape[1]
    penalty = np.where(ratings > 0, reg * ratings, 1.0)[:, None, None] * np.eye(rank)
    return np.linalg.solve(products.reshape(-1, rank, rank) + penalty, sums[:, :, None])[:, :, 0]


@dataclass(frozen=True)
class RatingModel:
    """The mean rating, and ``effects`` and ``factors`` of the attractions ``ids``; ``rated`` says which have ratings.

    ``total`` and ``count`` name the ratings it learned from.
    """

    total: str
    count: str
    reg: float
    mean: float
    ids: np.ndarray
    rated: np.ndarray
    effects: np.ndarray
    factors: np.ndarray

    def guests(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Effect and factors of each guest, which attractions the guest rated, and what the effects leave of those ratings."""
        total, n = spread(batch, self.ids, self.total, self.count)
        rated = n > 0
        effect = (total - (self.mean + self.effects) * n).sum(axis=1) / (n.sum(axis=1) + PRIOR_RATINGS)
        rest = np.where(rated, total / np.maximum(n, 1) - self.mean - self.effects - effect[:, None], 0.0)
        factors = solve(rated @ squares(self.factors), rest @ self.factors, rated.sum(axis=1), self.reg)
        return effect, factors, rated, rest

    def predict(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Expected rating of every attraction by each guest, and which of them the guest rated."""
        effect, factors, rated, _ = self.guests(batch)
        return self.mean + self.effects + effect[:, None] + factors @ self.factors.T, rated


def learn_ratings(cells: DataFrame, total: str, count: str, rank: int = RANK, reg: float = 0.5) -> RatingModel:
    """Learn from the lists ``total`` and ``count`` of ``cells``: sum and number of a guest's ratings per attraction."""
    ratings = cells.select("attraction_id", total, count).checkpoint()
    sums = ratings.select(F.inline(F.arrays_zip("attraction_id", total, count))).groupBy("attraction_id").agg(
        F.sum(total).cast("double").alias("s"), F.sum(count).cast("double").alias("n"), F.count_if(F.col(count) > 0).alias("guests")
    )
    ids, s, n, guests = (c.to_numpy() for c in sums.orderBy("attraction_id").toArrow().columns)  # the fixed-size dimension
    mean = float(s.sum() / max(n.sum(), 1.0))
    model = RatingModel(total, count, reg, mean, ids, n > 0, (s - mean * n) / (n + PRIOR_RATINGS), np.zeros((len(ids), rank)))

    def improved(model: RatingModel, first: bool) -> RatingModel:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(ids), rank * rank + rank))
            random = np.random.default_rng([SEED, TaskContext.get().partitionId()])
            for batch in batches:
                _, factors, rated, rest = model.guests(batch)
                if first:  # guests start with random factors of length 1
                    factors = random.normal(size=factors.shape)
                    factors /= np.linalg.norm(factors, axis=1, keepdims=True)
                sums += np.hstack([rated.T @ squares(factors), rest.T @ factors])
            yield pa.RecordBatch.from_pydict({"place": np.arange(sums.size), "value": sums.ravel()})

        added = ratings.mapInArrow(add, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value"))
        sums = added.orderBy("place").toArrow()["value"].to_numpy().reshape(len(ids), rank * rank + rank)
        return replace(model, factors=solve(sums[:, : rank * rank], sums[:, rank * rank :], guests, reg))

    for turn in range(ITERATIONS if len(ids) else 0):
        model = improved(model, first=turn == 0)
    return model


def rating_error(model: RatingModel, cells: DataFrame) -> DataFrame:
    """Root mean squared error of the model, and of always predicting the mean, over the ratings held out of ``cells``."""

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, total, square = spread(batch, model.ids, "held", "held_total", "held_squares")
            # The squared error of many ratings of one cell follows from their sum and sum of squares.
            error = lambda p: float((square - 2 * p * total + p * p * held).sum())
            yield pa.RecordBatch.from_pydict({"held": [int(held.sum())], "error": [error(model.predict(batch)[0])], "mean_error": [error(model.mean)]})

    tried = cells.mapInArrow(errors, "held bigint, error double, mean_error double")
    root = lambda name: F.sqrt(F.sum(name) / F.nullif(F.sum("held"), F.lit(0)))
    return tried.agg(F.coalesce(F.sum("held"), F.lit(0)).alias("held_out_ratings"), root("error").alias("rmse"), root("mean_error").alias("mean_rating_rmse"))


def rating_cells(rides: DataFrame, held_percent: int = 20) -> DataFrame:
    """One row per ``guest_id`` with lists over the attractions ridden: sums of all ratings, of those to train on and of those held out."""
    rating = F.col("satisfaction_rating").cast("bigint")
    held = F.pmod(F.xxhash64("ride_event_id", F.lit(SEED)), F.lit(100)) < held_percent
    train, test = F.when(~held, rating), F.when(held, rating)
    cells = rides.groupBy("guest_id", "attraction_id").agg(
        F.coalesce(F.sum(rating), F.lit(0)).alias("total"), F.count(rating).alias("ratings"),
        F.coalesce(F.sum(train), F.lit(0)).alias("train_total"), F.count(train).alias("train"),
        F.coalesce(F.sum(test), F.lit(0)).alias("held_total"), F.coalesce(F.sum(test * test), F.lit(0)).alias("held_squares"), F.count(test).alias("held"),
    )
    names = cells.columns[1:]
    guests = cells.groupBy("guest_id").agg(F.collect_list(F.struct(*names)).alias("cells"))  # a guest has as many as there are attractions, at most
    return guests.select("guest_id", *[F.col(f"cells.{name}").alias(name) for name in names]).checkpoint()


def recommend(model: RatingModel, cells: DataFrame, most: int = 5) -> DataFrame:
    """For every guest with a rating, up to ``most`` attractions not ridden yet, best first.

    Only attractions that someone rated are recommended; a guest who has ridden
    them all has no row.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ratings, rated = model.predict(batch)
            ridden = batch.column("attraction_id")
            ratings[np.repeat(np.arange(batch.num_rows), ridden.value_lengths().to_numpy()), np.searchsorted(model.ids, ridden.flatten().to_numpy())] = -np.inf
            ratings[:, ~model.rated] = -np.inf
            ratings[~rated.any(axis=1)] = -np.inf
            best = np.argsort(-ratings, axis=1, kind="stable")[:, :most]
            values = np.take_along_axis(ratings, best, axis=1)
            row, rank = np.nonzero(np.isfinite(values))
            columns = {"guest_id": batch.column("guest_id").take(pa.array(row)), "rank": pa.array((rank + 1).astype(np.int32)),
                       "attraction_id": pa.array(model.ids[best[row, rank]]), "predicted_rating": pa.array(values[row, rank])}
            yield pa.RecordBatch.from_pydict(columns)

    return cells.mapInArrow(score, "guest_id bigint, rank int, attraction_id bigint, predicted_rating double")
