"""Column expressions shared by the operators; all are built-in Spark SQL functions."""

from reviewlens.functions.columns import (
    expected_review_time,
    hash_bucket,
    is_valid_rating,
    parsed_votes,
    prediction_error,
    review_day,
    review_month,
    review_timestamp,
    strip_blanks,
)

__all__ = [
    "expected_review_time",
    "hash_bucket",
    "is_valid_rating",
    "parsed_votes",
    "prediction_error",
    "review_day",
    "review_month",
    "review_timestamp",
    "strip_blanks",
]
