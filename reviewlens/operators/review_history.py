"""What happened before a review: ratings that readers saw, and bursts of one person's reviews.

Both look along time within an item or a reviewer, any of which may hold a large share of all
reviews.  Times are therefore summed up in spans first; only sums for the spans of an item or
reviewer meet in one place, never the reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import has_rating

SESSION_GAP = 7 * 86400
# Seconds of one item's reviews that are put in order together.
SPAN = 30 * 86400


def _span(seconds: str, length: int) -> Column:
    """Number of the span of ``length`` seconds that a time falls into."""
    return F.expr(f"{seconds} div {length} - int({seconds} < 0)")


def rating_before_review(reviews: DataFrame, span: int = SPAN) -> DataFrame:
    """Every review with the number and mean of its item's earlier ratings: ``prior_count, prior_mean``.

    Reviews without an item or a time are left out.  Only ratings of a strictly earlier second
    count, and NaN is no rating; ``prior_mean`` is null if there are none.
    """
    rows = reviews.select("reviewerID", "asin", "unixReviewTime", "overall").where("asin is not null and unixReviewTime is not null")
    rating = F.when(has_rating("overall"), F.col("overall"))
    seconds = rows.groupBy("asin", "unixReviewTime").agg(F.count(rating).alias("n"), F.sum(rating).alias("total"))
    seconds = seconds.withColumn("span", _span("unixReviewTime", span))
    spans = seconds.groupBy("asin", "span").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    def before(*keys: str, order: str) -> list[Column]:
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(c).over(window), F.lit(0)).alias(f"{c}_{order}") for c in ("n", "total")]

    within = seconds.select("asin", "unixReviewTime", "span", *before("asin", "span", order="unixReviewTime"))
    earlier = within.join(spans.select("asin", "span", *before("asin", order="span")), ["asin", "span"])
    count, total = (F.col(f"{c}_unixReviewTime") + F.col(f"{c}_span") for c in ("n", "total"))
    prior = earlier.select("asin", "unixReviewTime", count.alias("prior_count"), F.when(count > 0, total / count).alias("prior_mean"))
    return rows.join(prior, ["asin", "unixReviewTime"]).select("reviewerID", "asin", "unixReviewTime", "overall", "prior_count", "prior_mean")


def review_sessions(reviews: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Each reviewer's sessions: runs of reviews with less than ``gap`` seconds between neighbours.

    Columns are ``reviewerID, first_review, last_review, review_count, item_count, mean_rating``.
    Reviews within one span of ``gap`` seconds always belong together, so sessions are built from
    spans.  Each span's items are summed up by the span in which the reviewer last met them, which
    tells the items new to a session without listing them.  Reviews without a reviewer or a time
    are left out.
    """
    rows = reviews.where("reviewerID is not null and unixReviewTime is not null").select(
        "reviewerID", "asin", "unixReviewTime", F.when(has_rating("overall"), F.col("overall")).alias("overall"), _span("unixReviewTime", gap).alias("span")
    )
    seen = rows.groupBy("reviewerID", "asin", "span").agg(
        F.min("unixReviewTime").alias("first"), F.max("unixReviewTime").alias("last"), F.count("*").alias("reviews"),
        F.count("overall").alias("ratings"), F.sum("overall").alias("total"),
    )
    seen = seen.withColumn("met_in", F.lag("span").over(Window.partitionBy("reviewerID", "asin").orderBy("span")))
    parts = seen.groupBy("reviewerID", "span", "met_in").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("reviews").alias("reviews"),
        F.sum("ratings").alias("ratings"), F.sum("total").alias("total"), F.count("asin").alias("items"),
    )
    in_order = Window.partitionBy("reviewerID").orderBy("first")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # A difference beyond 64 bits is a gap too.
    apart = F.coalesce(F.try_subtract("first", before) >= gap, F.lit(True))
    begun = parts.withColumn("begins", F.when(apart, F.col("first")))
    begun = begun.withColumn("first_review", F.last("begins", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    # A session has all of its reviewer's spans from the first to the last.
    is_new = F.col("met_in").isNull() | (F.col("met_in") < _span("first_review", gap))
    return begun.groupBy("reviewerID", "first_review").agg(
        F.max("last").alias("last_review"), F.sum("reviews").alias("review_count"),
        F.sum(F.when(is_new, F.col("items")).otherwise(0)).alias("item_count"),
        (F.sum("total") / F.nullif(F.sum("ratings"), F.lit(0))).alias("mean_rating"),
    )


RATING_BEFORE_REVIEW_SQL = """
SELECT reviewerID, asin, unixReviewTime, overall, count(r) OVER w AS prior_count, avg(r) OVER w AS prior_mean
FROM (SELECT *, CASE WHEN NOT isnan(overall) THEN overall END AS r FROM reviews WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL)
WINDOW w AS (PARTITION BY asin ORDER BY CAST(unixReviewTime AS HUGEINT) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

REVIEW_SESSIONS_SQL = """
WITH r AS (
  SELECT *, CAST(unixReviewTime AS HUGEINT) - lag(unixReviewTime) OVER w AS since
  FROM reviews WHERE reviewerID IS NOT NULL AND unixReviewTime IS NOT NULL
  WINDOW w AS (PARTITION BY reviewerID ORDER BY unixReviewTime)),
s AS (
  SELECT *, count(*) FILTER (WHERE since IS NULL OR since >= 604800)
            OVER (PARTITION BY reviewerID ORDER BY unixReviewTime, since DESC NULLS FIRST ROWS UNBOUNDED PRECEDING) AS session
  FROM r)
SELECT reviewerID, min(unixReviewTime) AS first_review, max(unixReviewTime) AS last_review, count(*) AS review_count,
       count(DISTINCT asin) AS item_count, avg(CASE WHEN NOT isnan(overall) THEN overall END) AS mean_rating
FROM s GROUP BY reviewerID, session
"""
