"""Small review tables built by the tests.

Every ID, rating and vote here is made up for the tests.  The ten rows cover a tie
for the most-reviewed item, tied users, a repeated user-item pair, a missing day, a
midday timestamp, and null, malformed and comma-separated votes.
"""

import contextlib
import io

from reviewlens.schema import REVIEW_SCHEMA

# (review_id, asin, reviewerID, overall, unixReviewTime, vote)
TEN_REVIEWS = [
    ("r01", "0000000007", "U1", 5.0, 1577836800, "1,204"),
    ("r02", "0000000007", "U2", 4.0, 1577836800, "3"),
    ("r03", "0000000007", "U3", 5.0, 1578009600, None),
    ("r04", "0000000007", "U1", 1.0, 1578052800, None),
    ("r05", "B00000000X", "U1", 2.0, 1577923200, "2"),
    ("r06", "B00000000X", "U2", 3.0, 1577923200, "n/a"),
    ("r07", "B00000000X", "U3", 4.0, 1577923200, None),
    ("r08", "B00000000X", "U4", 5.0, 1578009600, None),
    ("r09", "C00000000Y", "U2", 2.0, 1577836800, None),
    ("r10", "C00000000Y", "U5", 4.0, 1577836800, "7"),
]


def ten_reviews(spark):
    rows = [
        (asin, overall, None, None, user, None, None, t, None, vote)
        for _, asin, user, overall, t, vote in TEN_REVIEWS
    ]
    return spark.createDataFrame(rows, REVIEW_SCHEMA)


def reviews_from(spark, rows):
    """Reviews from ``(asin, reviewerID, overall, unixReviewTime, vote)`` tuples; other fields null."""
    return spark.createDataFrame(
        [(a, o, None, None, u, None, None, t, None, v) for a, u, o, t, v in rows], REVIEW_SCHEMA
    )


def plan_text(df) -> str:
    """The formatted physical plan of a DataFrame."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def row_bag(df):
    """Rows as a multiset, with NaN made comparable."""
    import collections
    import math

    def fix(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v

    return collections.Counter(tuple(fix(v) for v in r) for r in df.collect())
