"""Approximate profiles that stay cheap at any scale.

Table-wide distinct counts use HyperLogLog++ sketches and per-item quantiles use
Greenwald-Khanna summaries; both are merged map-side, so a shuffle carries one
small sketch per key and task instead of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import has_rating, is_valid_rating

# Relative standard deviation of the distinct-count sketches (about 4k registers each).
DISTINCT_RSD = 0.02
# Base-2 logarithm of the registers in a per-item sketch: a standard error of about 1.3%.
SKETCH_LOG_REGISTERS = 12
# Rank accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_distinct_reviewers_per_item(reviews: DataFrame) -> DataFrame:
    """Estimated distinct reviewers per item, from one HyperLogLog sketch per item.

    Sketches are filled and merged map-side, so the shuffle carries one per item and
    task however many reviewers the item has.  A sketch of few reviewers is a short
    list of their hashes and counts them exactly.
    """
    rows = reviews.where(F.col("asin").isNotNull() & F.col("reviewerID").isNotNull())
    # The sketch skips empty strings, so it is fed hashes.
    sketch = F.hll_sketch_agg(F.xxhash64("reviewerID"), SKETCH_LOG_REGISTERS)
    return rows.groupBy("asin").agg(F.hll_sketch_estimate(sketch).alias("est_reviewers"))


def approx_item_rating_quartiles(reviews: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact rating count and approximate quartiles per item; each quartile is a rating value."""
    rows = reviews.where(F.col("asin").isNotNull() & has_rating("overall"))
    q = F.percentile_approx("overall", [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy("asin").agg(F.count("*").alias("n"), q.alias("_q"))
    return out.select(
        "asin", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def approx_top_items(reviews: DataFrame, share: float = 0.01) -> DataFrame:
    """Items with at least ``share`` of all reviews (non-null ``asin``), with their counts.

    Counts are merged map-side, so the one very popular item never sends its rows
    through a single reducer; the total is the sum of those counts, a scalar
    subquery over the same aggregate, whose shuffle Spark reuses.
    """
    rows = reviews.where(F.col("asin").isNotNull())
    counts = rows.groupBy("asin").agg(F.count("*").alias("est_count"))
    total = counts.agg(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= total * F.lit(share))


def approx_model_size(reviews: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Valid ratings and estimated distinct users, items and user-item pairs, to size a model."""
    valid = reviews.where(is_valid_rating())
    return valid.agg(
        F.count("*").alias("n_ratings"),
        F.approx_count_distinct("reviewerID", rsd).alias("est_users"),
        F.approx_count_distinct("asin", rsd).alias("est_items"),
        F.approx_count_distinct(F.struct("reviewerID", "asin"), rsd).alias("est_pairs"),
    )
