"""Helpfulness votes: parsing, per-item and per-reviewer views, and the top item's votes.

Votes arrive as text with thousands separators; :func:`reviewlens.functions.parsed_votes`
turns them into numbers with built-in expressions, so every view here is a plain
aggregation or a bounded window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import has_rating, parsed_votes
from reviewlens.operators.popularity import top_item_rows


def vote_values(reviews: DataFrame) -> DataFrame:
    """Each distinct non-null vote text with its parsed number (null if it does not parse)."""
    texts = reviews.where(F.col("vote").isNotNull()).select("vote").distinct()
    return texts.select("vote", parsed_votes("vote").alias("votes"))


def top_item_rating_vote_points(reviews: DataFrame) -> DataFrame:
    """For the most-reviewed item: reviews at each (rating, votes) point with parsed votes.

    This is the rating-against-votes scatter as weighted points.  A null rating is a
    group of its own, as is NaN.
    """
    rows = top_item_rows(reviews).select("overall", parsed_votes("vote").alias("votes"))
    return rows.where(F.col("votes").isNotNull()).groupBy("overall", "votes").agg(
        F.count("*").alias("review_count")
    )


def top_item_votes_by_rating(reviews: DataFrame) -> DataFrame:
    """For the most-reviewed item: per rating, reviews, voted reviews and total votes (0 if none)."""
    rows = top_item_rows(reviews).select("overall", parsed_votes("vote").alias("votes"))
    return rows.groupBy("overall").agg(
        F.count("*").alias("review_count"),
        F.count("votes").alias("voted_reviews"),
        F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("total_votes"),
    )


def top_item_reviewer_profile(reviews: DataFrame) -> DataFrame:
    """For the most-reviewed item: per reviewer, reviews, mean rating and total votes.

    Repeat reviews of the item by one reviewer are combined; a reviewer none of
    whose votes parse has null total votes.
    """
    rows = top_item_rows(reviews).select(
        "reviewerID",
        F.when(has_rating("overall"), F.col("overall")).alias("rating"),
        parsed_votes("vote").alias("votes"),
    )
    return rows.groupBy("reviewerID").agg(
        F.count("*").alias("review_count"),
        F.avg("rating").alias("mean_rating"),
        F.sum("votes").alias("total_votes"),
    )


def item_vote_summary(reviews: DataFrame) -> DataFrame:
    """Per item: reviews, reviews with parsed votes, their total (0 if none) and the largest."""
    rows = reviews.where(F.col("asin").isNotNull()).select("asin", parsed_votes("vote").alias("votes"))
    return rows.groupBy("asin").agg(
        F.count("*").alias("review_count"),
        F.count("votes").alias("voted_reviews"),
        F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("total_votes"),
        F.max("votes").alias("max_votes"),
    )


def most_helpful_reviews_per_item(reviews: DataFrame, k: int = 3) -> DataFrame:
    """Each item's ``k`` reviews with the most helpfulness votes.

    Ranked by votes descending, then review time, reviewer and rating ascending
    (nulls last, NaN after numbers).  Only voted reviews compete, and a window
    partition per item holds just those; for a popular item the ranking's sort
    spills to disk rather than holding the group in memory.
    """
    rows = reviews.where(F.col("asin").isNotNull()).select(
        "asin", "reviewerID", "unixReviewTime", "overall", parsed_votes("vote").alias("votes")
    )
    voted = rows.where(F.col("votes").isNotNull())
    order = Window.partitionBy("asin").orderBy(
        F.desc("votes"),
        F.asc_nulls_last("unixReviewTime"),
        F.asc_nulls_last("reviewerID"),
        F.asc_nulls_last("overall"),
    )
    ranked = voted.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "asin", "rank", "reviewerID", "unixReviewTime", "overall", "votes"
    )


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct items, mean rating, first and last review time, total votes."""
    rows = reviews.where(F.col("reviewerID").isNotNull()).select(
        "reviewerID",
        "asin",
        F.when(has_rating("overall"), F.col("overall")).alias("rating"),
        "unixReviewTime",
        parsed_votes("vote").alias("votes"),
    )
    return rows.groupBy("reviewerID").agg(
        F.count("*").alias("review_count"),
        F.countDistinct("asin").alias("item_count"),
        F.avg("rating").alias("mean_rating"),
        F.min("unixReviewTime").alias("first_review"),
        F.max("unixReviewTime").alias("last_review"),
        F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("total_votes"),
    )


# Parsed votes in DuckDB: strip commas and surrounding blanks, then an optional sign and digits.
VOTES_SQL_EXPR = (
    "TRY_CAST(CASE WHEN regexp_matches(regexp_replace(replace(vote, ',', ''), '^\\s+|\\s+$', '', 'g'), "
    "'^[+-]?[0-9]+$') THEN regexp_replace(replace(vote, ',', ''), '^\\s+|\\s+$', '', 'g') END AS BIGINT)"
)

_TOP = "SELECT asin FROM reviews WHERE asin IS NOT NULL GROUP BY asin ORDER BY count(*) DESC, asin LIMIT 1"

PARSED_VOTES_SQL = f"SELECT DISTINCT vote, {VOTES_SQL_EXPR} AS votes FROM reviews WHERE vote IS NOT NULL"

TOP_ITEM_RATING_VOTE_POINTS_SQL = f"""
WITH t AS (SELECT overall, {VOTES_SQL_EXPR} AS votes FROM reviews WHERE asin = ({_TOP}))
SELECT overall, votes, count(*) AS review_count FROM t WHERE votes IS NOT NULL GROUP BY overall, votes
"""

TOP_ITEM_VOTES_BY_RATING_SQL = f"""
WITH t AS (SELECT overall, {VOTES_SQL_EXPR} AS votes FROM reviews WHERE asin = ({_TOP}))
SELECT overall, count(*) AS review_count, count(votes) AS voted_reviews,
       CAST(coalesce(sum(votes), 0) AS BIGINT) AS total_votes
FROM t GROUP BY overall
"""

TOP_ITEM_REVIEWER_PROFILE_SQL = f"""
WITH t AS (
  SELECT reviewerID, CASE WHEN NOT isnan(overall) THEN overall END AS rating, {VOTES_SQL_EXPR} AS votes
  FROM reviews WHERE asin = ({_TOP}))
SELECT reviewerID, count(*) AS review_count, avg(rating) AS mean_rating, CAST(sum(votes) AS BIGINT) AS total_votes
FROM t GROUP BY reviewerID
"""

ITEM_VOTE_SUMMARY_SQL = f"""
WITH t AS (SELECT asin, {VOTES_SQL_EXPR} AS votes FROM reviews WHERE asin IS NOT NULL)
SELECT asin, count(*) AS review_count, count(votes) AS voted_reviews,
       CAST(coalesce(sum(votes), 0) AS BIGINT) AS total_votes, max(votes) AS max_votes
FROM t GROUP BY asin
"""

MOST_HELPFUL_REVIEWS_PER_ITEM_SQL = f"""
WITH t AS (
  SELECT asin, reviewerID, unixReviewTime, overall, {VOTES_SQL_EXPR} AS votes
  FROM reviews WHERE asin IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY asin ORDER BY votes DESC, unixReviewTime ASC NULLS LAST,
                                 reviewerID ASC NULLS LAST, overall ASC NULLS LAST) AS rank
  FROM t WHERE votes IS NOT NULL)
SELECT asin, CAST(rank AS INTEGER) AS rank, reviewerID, unixReviewTime, overall, votes FROM r WHERE rank <= 3
"""

REVIEWER_ACTIVITY_SQL = f"""
WITH t AS (
  SELECT reviewerID, asin, CASE WHEN NOT isnan(overall) THEN overall END AS rating,
         unixReviewTime, {VOTES_SQL_EXPR} AS votes
  FROM reviews WHERE reviewerID IS NOT NULL)
SELECT reviewerID, count(*) AS review_count, count(DISTINCT asin) AS item_count, avg(rating) AS mean_rating,
       min(unixReviewTime) AS first_review, max(unixReviewTime) AS last_review,
       CAST(coalesce(sum(votes), 0) AS BIGINT) AS total_votes
FROM t GROUP BY reviewerID
"""
