"""Scalar column functions.

Everything here is a composition of built-in expressions, so it stays inside
whole-stage code generation and never calls Python per row.  None of them depends
on the session time zone: epoch seconds are turned into UTC calendar values by
integer arithmetic on days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Seconds on either side of 1970 that fit in a timestamp of microseconds.
MOST_SECONDS = 9_223_372_036_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(asin="asin", reviewer="reviewerID", rating="overall") -> Column:
    """True for a review the rating model can use: both IDs present and a real rating.

    Out-of-range ratings stay valid; only null IDs and null or NaN ratings are unusable.
    """
    r = _col(rating)
    return _col(asin).isNotNull() & _col(reviewer).isNotNull() & r.isNotNull() & ~F.isnan(r)


def has_rating(rating="overall") -> Column:
    """True when the rating is neither null nor NaN."""
    r = _col(rating)
    return r.isNotNull() & ~F.isnan(r)


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode blanks included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def parsed_votes(vote="vote") -> Column:
    """Helpfulness votes as a number.

    Commas are removed and surrounding blanks trimmed; what remains must be an
    optional sign followed by digits that fit a signed 64-bit integer.  Anything
    else (``n/a``, empty, ``1.5k``, a dash) gives null, as does a null vote.
    """
    text = strip_blanks(F.regexp_replace(_col(vote), ",", ""))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def review_timestamp(epoch_seconds="unixReviewTime") -> Column:
    """Epoch seconds as UTC wall-clock time without a zone (``timestamp_ntz``); null beyond that type."""
    seconds = _col(epoch_seconds)
    time = F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.when(F.abs(seconds.cast("double")) < MOST_SECONDS, time)


def review_day(epoch_seconds="unixReviewTime") -> Column:
    """UTC calendar date of an epoch second; null beyond the date type."""
    days = F.floor(_col(epoch_seconds) / SECONDS_PER_DAY).try_cast("int")
    return F.date_from_unix_date(days)


def review_month(epoch_seconds="unixReviewTime") -> Column:
    """First day of the UTC calendar month of an epoch second."""
    return F.trunc(review_day(epoch_seconds), "month")


def expected_review_time(epoch_seconds="unixReviewTime") -> Column:
    """The written review date for an epoch second: ``MM d, yyyy`` in UTC.

    The month has two digits and the day none of padding, as review files write it
    (1 January 2020 is ``01 1, 2020``).
    """
    d = review_day(epoch_seconds)
    return F.concat(
        F.lpad(F.month(d).cast("string"), 2, "0"),
        F.lit(" "),
        F.dayofmonth(d).cast("string"),
        F.lit(", "),
        F.when(F.year(d) > 9999, F.year(d).cast("string")).otherwise(F.lpad(F.year(d).cast("string"), 4, "0")),
    )


def hash_bucket(salt: str, *cols, buckets: int = 10000) -> Column:
    """Deterministic bucket in ``[0, buckets)`` from an MD5 of salted key columns.

    The key is the columns joined with ``|``, nulls read as empty text.  The bucket
    is the first eight hex digits of ``md5(salt || key)`` modulo ``buckets``, so a
    row's bucket depends only on its own values: identical rows land together, and
    the result ignores partitioning, row order and the cluster size.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    key = F.concat(F.lit(salt), F.concat_ws("|", *parts))
    head = F.substring(F.md5(key), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % buckets).cast("int")


def prediction_error(prediction="prediction", actual="overall") -> Column:
    """Signed residual; positive means the model predicted too high."""
    return _col(prediction).cast("double") - _col(actual)
