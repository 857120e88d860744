"""Model evaluation over scored held-out ratings.

Every metric is an aggregation over all scored rows, never over rows collected
to the driver; a sampled view is the same aggregation after
:func:`reviewlens.operators.sampling.sample_rows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import prediction_error


def prediction_pairs(predictions: DataFrame) -> DataFrame:
    """Actual and predicted rating of every scored row."""
    return predictions.select("overall", F.col("prediction").cast("double").alias("prediction"))


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Scored rows with ``error = prediction - overall``."""
    return predictions.select(
        "asin",
        "reviewerID",
        "unixReviewTime",
        "overall",
        F.col("prediction").cast("double").alias("prediction"),
        prediction_error().alias("error"),
    )


def prediction_rmse(predictions: DataFrame) -> DataFrame:
    """One row: the number of scored rows and their root mean squared error (null when none)."""
    err = prediction_error()
    return predictions.agg(F.count("*").alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))


def predicted_vs_actual(predictions: DataFrame) -> DataFrame:
    """Per true rating: scored rows and the mean, lowest and highest prediction."""
    p = F.col("prediction").cast("double")
    return predictions.groupBy("overall").agg(
        F.count("*").alias("n"),
        F.avg(p).alias("mean_prediction"),
        F.min(p).alias("min_prediction"),
        F.max(p).alias("max_prediction"),
    )


def error_histogram(predictions: DataFrame, bin_width: float = 0.25) -> DataFrame:
    """Signed error in half-open bins ``[k * w, (k + 1) * w)`` anchored at 0; empty bins omitted."""
    k = F.floor(prediction_error() / F.lit(bin_width))
    counts = predictions.groupBy(k.alias("_k")).agg(F.count("*").alias("prediction_count"))
    return counts.select(
        (F.col("_k") * F.lit(bin_width)).cast("double").alias("bin_start"),
        ((F.col("_k") + 1) * F.lit(bin_width)).cast("double").alias("bin_end"),
        "prediction_count",
    )


def reviewer_item_overlap(ratings: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Per reviewer: ratings, distinct items, and items among them that another user is recommended.

    An item counts when more users have it in their list than the reviewer alone, so
    each item's list entries are counted once and no pairs of users are formed.
    """
    rated = ratings.groupBy("reviewerID", "asin").agg(F.count("*").alias("w"))
    listed = recommendations.groupBy("asin").agg(F.countDistinct("reviewerID").alias("users"))
    own = recommendations.select("reviewerID", "asin", F.lit(1).alias("own")).distinct()
    joined = rated.join(listed, "asin", "left").join(own, ["reviewerID", "asin"], "left")
    to_others = F.col("users") > F.coalesce("own", F.lit(0))
    return joined.groupBy("reviewerID").agg(
        F.sum("w").alias("rating_count"),
        F.count("*").alias("item_count"),
        F.count(F.when(to_others, 1)).alias("recommended_to_others"),
    )


def recommendation_hits(relevant: DataFrame, recommendations: DataFrame) -> DataFrame:
    """One row: how many relevant pairs the recommendations contain, with precision and recall.

    Both tables have one row per ``(reviewerID, asin)``.  The ratios are null where nothing
    was recommended or relevant.
    """
    liked = relevant.select("reviewerID", "asin", F.lit(1).alias("_liked"))
    listed = recommendations.select("reviewerID", "asin", F.lit(1).alias("_listed"))
    counts = liked.join(listed, ["reviewerID", "asin"], "full").agg(
        F.countDistinct(F.when(F.col("_liked").isNotNull(), F.col("reviewerID"))).alias("n_users"),
        F.count("_liked").alias("n_relevant"),
        F.count("_listed").alias("n_recommended"),
        F.count(F.col("_liked") + F.col("_listed")).alias("hits"),
    )
    return counts.select(
        "*",
        F.try_divide("hits", "n_recommended").alias("precision"),
        F.try_divide("hits", "n_relevant").alias("recall"),
    )


def cold_start_report(test: DataFrame, train: DataFrame) -> DataFrame:
    """One row: test rows, those whose user or item is unseen in training, and those scorable.

    The flags come from two left joins against the distinct training IDs, so each
    test row is looked at once.
    """
    users = train.select("reviewerID").distinct().withColumn("_u", F.lit(True))
    items = train.select("asin").distinct().withColumn("_i", F.lit(True))
    flagged = test.join(users, "reviewerID", "left").join(items, "asin", "left")
    cold_user = F.col("_u").isNull()
    cold_item = F.col("_i").isNull()
    return flagged.agg(
        F.count("*").alias("n_test"),
        F.count(F.when(cold_user, 1)).alias("cold_user"),
        F.count(F.when(cold_item, 1)).alias("cold_item"),
        F.count(F.when(cold_user | cold_item, 1)).alias("cold_any"),
        F.count(F.when(~cold_user & ~cold_item, 1)).alias("n_scored"),
    )


def global_mean_baseline_rmse(train: DataFrame, scored: DataFrame) -> DataFrame:
    """Error of predicting the mean training rating for every scored row: ``mean_train, n, rmse``.

    The mean is a scalar subquery, evaluated once and inlined as a constant into the
    aggregation over the scored rows.
    """
    mean = train.agg(F.avg("overall")).scalar()
    err = mean - F.col("overall")
    stats = scored.agg(F.count("*").alias("n"), F.avg(err * err).alias("_mse"))
    return stats.select(mean.alias("mean_train"), "n", F.sqrt("_mse").alias("rmse"))


def _sql():
    from reviewlens.operators.sampling import SAMPLE_BUCKET_SQL, SPLIT_BUCKET_SQL
    from reviewlens.operators.scoring import STAND_IN_CTES_SQL

    w = f"WITH {STAND_IN_CTES_SQL}"
    valid = """SELECT asin, overall, reviewerID, unixReviewTime FROM reviews
      WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)"""
    split = f"""WITH v AS (SELECT *, {SPLIT_BUCKET_SQL} AS bucket FROM ({valid})),
      train AS (SELECT * FROM v WHERE bucket < 8000), test AS (SELECT * FROM v WHERE bucket >= 8000)"""
    sampled = f"(SELECT * FROM predicted WHERE {SAMPLE_BUCKET_SQL} < 100)"
    return {
        "prediction_pairs": f"{w} SELECT overall, prediction FROM predicted",
        "prediction_errors": f"""{w} SELECT asin, reviewerID, unixReviewTime, overall, prediction,
            prediction - overall AS error FROM predicted""",
        "prediction_rmse": f"{w} SELECT count(*) AS n, sqrt(avg((prediction - overall) ^ 2)) AS rmse FROM predicted",
        "predicted_vs_actual": f"""{w} SELECT overall, count(*) AS n, avg(prediction) AS mean_prediction,
            min(prediction) AS min_prediction, max(prediction) AS max_prediction FROM predicted GROUP BY overall""",
        "error_histogram": f"""{w} SELECT floor((prediction - overall) / 0.25) * 0.25 AS bin_start,
            (floor((prediction - overall) / 0.25) + 1) * 0.25 AS bin_end, count(*) AS prediction_count
            FROM predicted GROUP BY ALL""",
        "sample_predictions": f"{w} SELECT asin, reviewerID, unixReviewTime, overall, prediction FROM {sampled}",
        "sampled_prediction_diagnostics": f"""{w} SELECT overall, count(*) AS n, avg(prediction) AS mean_prediction,
            min(prediction) AS min_prediction, max(prediction) AS max_prediction FROM {sampled} GROUP BY overall""",
        "drop_cold_start": f"""{split} SELECT asin, overall, reviewerID, unixReviewTime FROM test
            WHERE reviewerID IN (SELECT reviewerID FROM train) AND asin IN (SELECT asin FROM train)""",
        "cold_start_report": f"""{split}, f AS (
            SELECT reviewerID NOT IN (SELECT reviewerID FROM train) AS cu, asin NOT IN (SELECT asin FROM train) AS ci FROM test)
            SELECT count(*) AS n_test, count(*) FILTER (WHERE cu) AS cold_user, count(*) FILTER (WHERE ci) AS cold_item,
                   count(*) FILTER (WHERE cu OR ci) AS cold_any, count(*) FILTER (WHERE NOT cu AND NOT ci) AS n_scored FROM f""",
        "global_mean_baseline_rmse": f"""{split}, s AS (SELECT * FROM test
            WHERE reviewerID IN (SELECT reviewerID FROM train) AND asin IN (SELECT asin FROM train))
            SELECT (SELECT avg(overall) FROM train) AS mean_train, count(*) AS n,
                   CASE WHEN count(*) > 0 THEN sqrt(avg(((SELECT avg(overall) FROM train) - overall) ^ 2)) END AS rmse FROM s""",
    }


# DuckDB references for the evaluation queries over the stand-in model and the split, by query name.
EVALUATION_SQL = _sql()
