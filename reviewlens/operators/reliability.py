"""How far reviewers agree with other reliable reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.checkpoints import remove_work, work_dir


def reviewer_reliability(reviews: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """Every reviewer's ``rating_count``, ``compared_count`` and ``reliability``, from 0.5 to 1.

    A rating agrees with those of its item at most one star away; other reviewers' ratings count
    by the reliability of their author.  A reviewer's reliability is 0.5 and half the mean agreement
    of their ratings on items that others rated too.  All reliabilities are recomputed together,
    from 1 on, until none changes by more than ``tolerance``.

    Ratings are counted by reviewer, item and value, and weights are summed by item and value, so
    no pair of reviewers is ever formed.  Each turn stores one number for each reviewer.
    """
    spark = reviews.sparkSession
    finite = "asin is not null and reviewerID is not null and overall > double('-infinity') and overall < double('infinity')"
    counts = reviews.where(finite).groupBy("reviewerID", "asin", "overall").agg(F.count("*").alias("n"))
    own = Window.partitionBy("reviewerID", "asin")
    near = lambda window: window.orderBy("overall").rangeBetween(-1, 1)
    ratings = counts.select("*", F.sum("n").over(own).alias("own_all"), F.sum("n").over(near(own)).alias("own_near"))
    others = counts.groupBy("asin").agg(F.sum("n").alias("item_ratings"))
    folder = work_dir(spark, "reliability")
    ratings.join(others, "asin").withColumn("compared", F.col("item_ratings") > F.col("own_all")).drop("item_ratings").write.parquet(f"{folder}/ratings")
    ratings = spark.read.parquet(f"{folder}/ratings")

    compared = F.sum(F.when(F.col("compared"), F.col("n")).otherwise(0))
    scores = ratings.groupBy("reviewerID").agg(F.sum("n").alias("rating_count"), compared.alias("compared_count"))
    scores.withColumns({"reliability": F.lit(1.0), "change": F.lit(1.0)}).write.parquet(f"{folder}/turn_0")
    turn, change = 0, 1.0
    while change is not None and change > tolerance:
        scores = spark.read.parquet(f"{folder}/turn_{turn}")
        weighed = ratings.where("compared").join(scores.select("reviewerID", "reliability"), "reviewerID")
        weights = weighed.groupBy("asin", "overall").agg(F.sum(F.col("n") * F.col("reliability")).alias("weight"))
        item = Window.partitionBy("asin")
        weights = weights.select("asin", "overall", F.sum("weight").over(item).alias("all"), F.sum("weight").over(near(item)).alias("near"))
        agreement = (F.col("near") - F.col("own_near") * F.col("reliability")) / (F.col("all") - F.col("own_all") * F.col("reliability"))
        means = weighed.join(weights, ["asin", "overall"]).groupBy("reviewerID").agg(
            (F.sum(F.col("n") * agreement) / F.sum("n")).alias("agreement")
        )
        new = 0.5 + 0.5 * F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce("agreement", F.lit(0.0))))
        scores.join(means, "reviewerID", "left").select(
            "reviewerID", "rating_count", "compared_count", new.alias("reliability"), F.abs(new - F.col("reliability")).alias("change")
        ).write.parquet(f"{folder}/turn_{turn + 1}")
        remove_work(spark, f"{folder}/turn_{turn}")
        turn += 1
        change = spark.read.parquet(f"{folder}/turn_{turn}").agg(F.max("change")).first()[0]
    return spark.read.parquet(f"{folder}/turn_{turn}").drop("change")
