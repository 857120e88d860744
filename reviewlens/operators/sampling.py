"""Deterministic train/test split and sampling by hash bucket.

A row's side is decided by an MD5 bucket of its own key (reviewer, item and review
time), never by a random number generator, so the split is the same on any
cluster, for any partitioning and on every rerun, and identical rows share a side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import hash_bucket

BUCKETS = 10000
SPLIT_KEY = ["reviewerID", "asin", "unixReviewTime"]


def split_bucket(seed: int = 42):
    return hash_bucket(f"split:{seed}:", *SPLIT_KEY, buckets=BUCKETS)


def with_split(ratings: DataFrame, train: float = 0.8, seed: int = 42) -> DataFrame:
    """Add ``bucket`` and ``side`` (``train`` or ``test``) to every row."""
    threshold = int(round(train * BUCKETS))
    b = split_bucket(seed)
    return ratings.withColumn("bucket", b).withColumn(
        "side", F.when(F.col("bucket") < threshold, F.lit("train")).otherwise(F.lit("test"))
    )


def split_train_test(ratings: DataFrame, train: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Disjoint, exhaustive split into ``(train, test)``: about ``train`` of the rows go to train."""
    threshold = int(round(train * BUCKETS))
    b = split_bucket(seed)
    return ratings.where(b < threshold), ratings.where(b >= threshold)


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Keep a row when its salted key bucket falls below ``fraction`` of the buckets.

    A Bernoulli sample without replacement that reproduces exactly; its salt differs
    from the split's, so the sample is independent of the split even for equal seeds.
    """
    threshold = int(round(fraction * BUCKETS))
    return df.where(hash_bucket(f"sample:{seed}:", *SPLIT_KEY, buckets=BUCKETS) < threshold)


def _bucket_sql(salt: str) -> str:
    key = "coalesce(reviewerID, '') || '|' || coalesce(asin, '') || '|' || coalesce(CAST(unixReviewTime AS VARCHAR), '')"
    return f"CAST(CAST(('0x' || substr(md5('{salt}' || {key}), 1, 8)) AS BIGINT) % 10000 AS INTEGER)"


SPLIT_BUCKET_SQL = _bucket_sql("split:42:")
SAMPLE_BUCKET_SQL = _bucket_sql("sample:0:")

SPLIT_TRAIN_TEST_SQL = f"""
SELECT asin, overall, reviewerID, unixReviewTime, {SPLIT_BUCKET_SQL} AS bucket,
       CASE WHEN {SPLIT_BUCKET_SQL} < 8000 THEN 'train' ELSE 'test' END AS side
FROM reviews
WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)
"""
