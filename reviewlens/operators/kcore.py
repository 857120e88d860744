"""k-core of the rating graph: every remaining user and item has at least k ratings.

The filter peels users and items with too few ratings until none remain.  It runs
on distinct user-item pairs with their repeat counts (a review's weight), which is
smaller than the rating table, and joins back to the ratings once at the end.
Each round is written to the shared checkpoint folder and read back, so the
lineage stays one round long however many rounds the data needs, and a lost
executor never forces earlier rounds to be recomputed.  A round's table is removed
once the next one stands.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.checkpoints import remove_work, work_dir


def k_core(ratings: DataFrame, k: int = 5) -> DataFrame:
    """The largest subset of ratings where every reviewer and item occurs in at least ``k`` rows."""
    spark = ratings.sparkSession
    root = work_dir(spark, "k_core")

    def materialise(df: DataFrame, step: int) -> DataFrame:
        path = os.path.join(root, f"round={step}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    pairs = materialise(ratings.groupBy("reviewerID", "asin").agg(F.count("*").alias("w")), 0)
    size = pairs.count()
    step = 0
    while size:
        step += 1
        users = pairs.groupBy("reviewerID").agg(F.sum("w").alias("uw")).where(F.col("uw") >= k)
        items = pairs.groupBy("asin").agg(F.sum("w").alias("iw")).where(F.col("iw") >= k)
        kept = pairs.join(users.select("reviewerID"), "reviewerID", "left_semi").join(
            items.select("asin"), "asin", "left_semi"
        )
        kept = materialise(kept.select("reviewerID", "asin", "w"), step)
        new_size = kept.count()
        remove_work(spark, os.path.join(root, f"round={step - 1}"))
        pairs = kept
        if new_size == size:
            break
        size = new_size
    kept = ratings.join(pairs.select("reviewerID", "asin"), ["reviewerID", "asin"], "left_semi")
    return kept.select(*ratings.columns)
