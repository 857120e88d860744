"""Readers for review data: stored tables, JSON review files and raw feed lines."""

from reviewlens.sources.json_lines import (
    feed_records,
    parse_lines,
    parse_review_lines,
    read_reviews,
    split_review_lines,
)
from reviewlens.sources.tables import read_table, reviews_table

__all__ = [
    "feed_records",
    "parse_lines",
    "parse_review_lines",
    "read_reviews",
    "read_table",
    "reviews_table",
    "split_review_lines",
]
