"""Projections and row filters over the reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewlens.functions.columns import is_valid_rating
from reviewlens.schema import REVIEW_FIELDS


def review_columns(reviews: DataFrame, epoch: bool = True) -> DataFrame:
    """The ten review fields; with ``epoch=False`` the nine shown in previews (no epoch time)."""
    cols = REVIEW_FIELDS if epoch else [c for c in REVIEW_FIELDS if c != "unixReviewTime"]
    return reviews.select(*cols)


def valid_ratings(reviews: DataFrame) -> DataFrame:
    """Reviews the rating model can use, with the columns the model steps need.

    Keeps rows with both IDs and a rating that is neither null nor NaN; repeated
    rows and repeated user-item pairs stay, each review being one observation.
    The filter is a plain predicate, so it runs inside the scan's code-generated
    stage and IS NOT NULL parts reach the Parquet reader.
    """
    return reviews.where(is_valid_rating()).select("asin", "overall", "reviewerID", "unixReviewTime")


def rating_triples(reviews: DataFrame) -> DataFrame:
    """Model input: item, rating and user of every valid rating."""
    return valid_ratings(reviews).select("asin", "overall", "reviewerID")


def review_votes(reviews: DataFrame) -> DataFrame:
    """Helpfulness input: reviewer, item, rating and raw vote text of every review, unfiltered."""
    return reviews.select("reviewerID", "asin", "overall", "vote")


VALID_RATINGS_SQL = """
SELECT asin, overall, reviewerID, unixReviewTime FROM reviews
WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)
"""

REVIEW_COLUMNS_SQL = """
SELECT asin, overall, reviewText, reviewTime, reviewerID, reviewerName, summary,
       unixReviewTime, verified, vote
FROM reviews
"""

RATING_TRIPLES_SQL = f"SELECT asin, overall, reviewerID FROM ({VALID_RATINGS_SQL})"

REVIEW_VOTES_SQL = "SELECT reviewerID, asin, overall, vote FROM reviews"

__all__ = ["rating_triples", "review_columns", "review_votes", "valid_ratings"]
