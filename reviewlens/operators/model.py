"""The collaborative-filtering model: fit, score, recommend, save and reload.

The model is MLlib's alternating least squares with explicit feedback and
non-negative factors, which minimises

    sum (r_ui - x_u . y_i)^2 + reg * (sum n_u |x_u|^2 + sum n_i |y_i|^2)

where ``n`` counts a user's or item's ratings; there are no bias terms.  It is
always seeded, and the block counts are fixed parameters rather than derived from
the cluster size, so a rerun on the same input gives the same factors.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.evaluation import prediction_rmse
from reviewlens.operators.scoring import as_recommendation_lists, decode_recommendations, predict_ratings, top_n_pairs

RANK = 25
MAX_ITER = 5
REG_PARAM = 0.09
SEED = 42
BLOCKS = 10


@dataclass
class EmptyModel:
    """What a fit without any rating gives: no factors, so no predictions and no recommendations."""

    userFactors: DataFrame
    itemFactors: DataFrame

    @classmethod
    def create(cls, spark: SparkSession) -> "EmptyModel":
        factors = spark.createDataFrame([], "id int, features array<float>")
        return cls(factors, factors)

    def save(self, path: str) -> None:
        self.userFactors.write.parquet(os.path.join(path, "userFactors"))
        self.itemFactors.write.parquet(os.path.join(path, "itemFactors"))


def load_model(spark: SparkSession, path: str) -> ALSModel | EmptyModel:
    """Reload a model saved by either class; both keep their user factors in the same place."""
    if spark.read.parquet(os.path.join(path, "userFactors")).isEmpty():
        return EmptyModel.create(spark)
    return ALSModel.load(path)


def fit_recommender(
    train: DataFrame,
    rank: int = RANK,
    max_iter: int = MAX_ITER,
    reg: float = REG_PARAM,
    nonnegative: bool = True,
    seed: int = SEED,
    blocks: int = BLOCKS,
) -> ALSModel | EmptyModel:
    """Fit ALS on encoded ratings (``user_idx``, ``item_idx``, ``overall``).

    Repeated user-item pairs are separate observations.  Unseen users and items are
    dropped at scoring time rather than given NaN predictions.  Without any rating the
    result is an :class:`EmptyModel`.
    """
    # ALS passes over its input several times while it builds rating blocks; keep the
    # triples materialised for the fit instead of re-running the encoding each time.
    triples = _stored_triples(train)
    try:
        return _fit_triples(triples, rank, max_iter, reg, nonnegative, seed, blocks)
    finally:
        triples.unpersist()


def _stored_triples(ratings: DataFrame) -> DataFrame:
    return ratings.select("user_idx", "item_idx", "overall").persist(StorageLevel.MEMORY_AND_DISK)


def _fit_triples(
    triples: DataFrame, rank: int, max_iter: int, reg: float, nonnegative: bool, seed: int, blocks: int
) -> ALSModel | EmptyModel:
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        nonnegative=nonnegative,
        implicitPrefs=False,
        seed=seed,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        userCol="user_idx",
        itemCol="item_idx",
        ratingCol="overall",
        coldStartStrategy="drop",
    )
    return EmptyModel.create(triples.sparkSession) if triples.isEmpty() else als.fit(triples)


def factor_table(model: ALSModel | EmptyModel, users: DataFrame, items: DataFrame) -> DataFrame:
    """Both factor tables under original IDs: ``side`` (``user``/``item``), ``id``, ``features``."""
    u = model.userFactors.join(users.select(F.col("idx").alias("id"), F.col("id").alias("orig")), "id")
    i = model.itemFactors.join(items.select(F.col("idx").alias("id"), F.col("id").alias("orig")), "id")
    return u.select(F.lit("user").alias("side"), F.col("orig").alias("id"), "features").unionByName(
        i.select(F.lit("item").alias("side"), F.col("orig").alias("id"), "features")
    )


def score(model: ALSModel | EmptyModel, pairs: DataFrame) -> DataFrame:
    """Predictions for encoded pairs; pairs with an unseen user or item are dropped."""
    return predict_ratings(pairs, model.userFactors, model.itemFactors)


def search_parameters(
    fit: DataFrame,
    validation: DataFrame,
    test: DataFrame,
    ranks: Sequence[int] = (10, 25),
    regularizations: Sequence[float] = (0.03, 0.09, 0.3),
    blocks: int = BLOCKS,
    parallel: int = 3,
) -> DataFrame:
    """Try every setting on ``validation`` and report the best one's error on ``test``.

    One row per setting: ``rank, regularization, n_validation, validation_rmse, chosen,
    test_rmse``.  The lowest validation error wins, ties to the smaller rank, then the smaller
    regularization.  The winner is refitted on the fit and validation rows together; only
    then are test rows read.  One metrics row per setting visits the driver.

    All settings read the same stored ratings.  ``parallel`` of them are fitted at a time: a
    fit has no more tasks than ``blocks``, and most of these wait for the most popular item's.
    """

    def error(triples: DataFrame, held_out: DataFrame, rank: int, reg: float) -> Row:
        fitted = _fit_triples(triples, rank, MAX_ITER, reg, True, SEED, blocks)
        return prediction_rmse(score(fitted, held_out)).first()

    settings = [(rank, reg) for rank in sorted(ranks) for reg in sorted(regularizations)]
    known, checked = _stored_triples(fit), _stored_triples(validation)
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            tried = dict(zip(settings, pool.map(lambda setting: error(known, checked, *setting), settings), strict=True))
        best = min(tried, key=lambda setting: (math.inf if tried[setting].rmse is None else tried[setting].rmse, setting))
        final = error(known.unionByName(checked), test, *best).rmse
    finally:
        known.unpersist()
        checked.unpersist()
    rows = [(*setting, e.n, e.rmse, setting == best, final if setting == best else None) for setting, e in tried.items()]
    schema = "rank int, regularization double, n_validation bigint, validation_rmse double, chosen boolean, test_rmse double"
    return fit.sparkSession.createDataFrame(rows, schema)


def backtest_years(ratings: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """Error on each year's ratings of a model that knows only the years before.

    ``ratings`` are encoded ratings with their ``year`` (null: left out).  One row per year
    but the first: ``year, n_train, n_test, n_scored, rmse, baseline_rmse``.  Only ratings
    whose user and item both occur in earlier years are scored; the baseline predicts the
    mean earlier rating for them.  One fit a year; only the years and one metrics row for
    each visit the driver.
    """
    sizes = sorted(ratings.where("year is not null").groupBy("year").agg(F.count("*"), F.sum("overall")).collect())
    rows, n_train, total = [], 0, 0.0
    for year, n_test, rated in sizes:
        if n_train:
            fitted = fit_recommender(ratings.where(F.col("year") < year), blocks=blocks)
            scored = score(fitted, ratings.where(F.col("year") == year))
            root = lambda predicted: F.sqrt(F.avg(F.pow(predicted - F.col("overall"), 2)))
            error = scored.agg(F.count("*"), root(F.col("prediction").cast("double")), root(F.lit(total / n_train))).first()
            rows.append((year, n_train, n_test, *error))
        n_train, total = n_train + n_test, total + rated
    schema = "year int, n_train bigint, n_test bigint, n_scored bigint, rmse double, baseline_rmse double"
    return ratings.sparkSession.createDataFrame(rows, schema)


def recommend_for_users(model: ALSModel | EmptyModel, n: int = 5, users: DataFrame | None = None) -> DataFrame:
    """Every trained user's ``n`` best trained items: ``user_idx``, ``recommendations``.

    ``users`` (``user_idx``) limits the work to the trained users among them.  Rated
    items stay eligible, and ties go to the smaller item index.
    """
    if not 1 <= n <= 20:
        raise ValueError("n must be between 1 and 20")
    asked = model.userFactors
    if users is not None:
        asked = asked.join(users.select(F.col("user_idx").alias("id")), "id", "left_semi")
    return as_recommendation_lists(top_n_pairs(asked, model.itemFactors, n))


def recommend_unrated(model: ALSModel | EmptyModel, rated: DataFrame, n: int = 5) -> DataFrame:
    """Each trained user's ``n`` best trained items among those they have not rated.

    ``rated`` holds encoded ``(user_idx, item_idx)`` pairs to leave out.  Returns
    ``(user, rank, item, score)``.
    """
    exclude = rated.select(F.col("user_idx").alias("user"), F.col("item_idx").alias("item"))
    return top_n_pairs(model.userFactors, model.itemFactors, n, exclude=exclude)


@dataclass
class SavedRecommender:
    """A fitted model with the dictionaries that map its indices back to IDs."""

    model: ALSModel | EmptyModel
    users: DataFrame
    items: DataFrame

    def save(self, path: str) -> None:
        """Write the model and both dictionaries under ``path`` (which must not exist)."""
        self.model.save(os.path.join(path, "model"))
        self.users.write.parquet(os.path.join(path, "users"))
        self.items.write.parquet(os.path.join(path, "items"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SavedRecommender":
        """Reload a saved model and its dictionaries; nothing is refitted."""
        return cls(
            load_model(spark, os.path.join(path, "model")),
            spark.read.parquet(os.path.join(path, "users")),
            spark.read.parquet(os.path.join(path, "items")),
        )

    def predict(self, ratings: DataFrame) -> DataFrame:
        """Score ratings given by original IDs; rows with an unseen user or item are dropped."""
        u = self.users.select(F.col("id").alias("reviewerID"), F.col("idx").alias("user_idx"))
        i = self.items.select(F.col("id").alias("asin"), F.col("idx").alias("item_idx"))
        return score(self.model, ratings.join(u, "reviewerID").join(i, "asin"))

    def recommend(self, n: int = 5, users: DataFrame | None = None) -> DataFrame:
        """Top-``n`` table with original IDs: ``reviewerID, rank, asin, score``; of ``users`` (``user_idx``) alone if given."""
        lists = recommend_for_users(self.model, n, users)
        flat = lists.select("user_idx", F.posexplode("recommendations").alias("pos", "rec")).select(
            F.col("user_idx").alias("user"),
            (F.col("pos") + 1).alias("rank"),
            F.col("rec.item_idx").alias("item"),
            F.col("rec.rating").cast("double").alias("score"),
        )
        return decode_recommendations(flat, self.users, self.items)
