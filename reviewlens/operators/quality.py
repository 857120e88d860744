"""Data quality: rule checks, quarantine, duplicates and inconsistent dates.

The checks decide whether a load is fit for modelling.  Each is a column
predicate, so the whole report is one scan and one small aggregation, apart from
the duplicate count, which needs a distinct over all columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import expected_review_time, has_rating, parsed_votes
from reviewlens.schema import REVIEW_FIELDS

# Rules a row must pass to feed the rating model, in the order they are reported.
QUARANTINE_RULES = ["null asin", "null reviewerID", "null rating", "NaN rating", "rating out of range"]

VALID_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]


def _out_of_range():
    return has_rating("overall") & ~F.col("overall").isin(*VALID_STARS)


def quarantine_reason():
    """The first model rule a review breaks, or null when it breaks none."""
    return (
        F.when(F.col("asin").isNull(), F.lit("null asin"))
        .when(F.col("reviewerID").isNull(), F.lit("null reviewerID"))
        .when(F.col("overall").isNull(), F.lit("null rating"))
        .when(F.isnan("overall"), F.lit("NaN rating"))
        .when(_out_of_range(), F.lit("rating out of range"))
    )


def split_quarantine(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: rows that pass every rule, and the others with ``reason``.

    Together they are exactly the input, repeats included.
    """
    tagged = reviews.withColumn("reason", quarantine_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


def date_mismatch(reviews: DataFrame) -> DataFrame:
    """Reviews whose written date differs from the UTC date of their epoch time."""
    rows = reviews.where(F.col("reviewTime").isNotNull() & F.col("unixReviewTime").isNotNull())
    rows = rows.withColumn("expected_review_time", expected_review_time("unixReviewTime"))
    return rows.where(F.col("reviewTime") != F.col("expected_review_time")).select(
        "asin", "reviewerID", "unixReviewTime", "reviewTime", "expected_review_time"
    )


def row_digest(df: DataFrame):
    """SHA-256 of a row's JSON form, equal exactly for rows equal in every column (nulls equal)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """One copy of each distinct review row, comparing every column (nulls equal nulls)."""
    return reviews.dropDuplicates()


def review_quality_report(reviews: DataFrame) -> DataFrame:
    """Rows failing each basic data rule; a row can fail several.  All nine checks appear."""
    mismatch = (
        F.col("reviewTime").isNotNull()
        & F.col("unixReviewTime").isNotNull()
        & (F.col("reviewTime") != expected_review_time("unixReviewTime"))
    )
    bad_vote = F.col("vote").isNotNull() & parsed_votes("vote").isNull()
    checks = {
        "null_asin": F.col("asin").isNull(),
        "null_reviewer": F.col("reviewerID").isNull(),
        "null_rating": F.col("overall").isNull(),
        "nan_rating": F.isnan("overall"),
        "rating_out_of_range": _out_of_range(),
        "null_time": F.col("unixReviewTime").isNull(),
        "date_mismatch": mismatch,
        "bad_vote": bad_vote,
    }
    counts = reviews.agg(
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in checks.items()],
        F.count("*").alias("_rows"),
    )
    # Distinct rows, as a scalar subquery evaluated once.  Rows are compared by a
    # SHA-256 digest of all their columns, so the shuffle carries 32 bytes per row
    # instead of whole reviews.
    distinct_rows = reviews.select(row_digest(reviews).alias("_d")).distinct().agg(F.count("*")).scalar()
    names = list(checks) + ["duplicate_row"]
    values = [F.col(n) for n in checks] + [F.col("_rows") - distinct_rows]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("check"), v.cast("bigint").alias("failing")) for n, v in zip(names, values)])
    )
    return counts.select(stacked.alias("c")).select("c.check", "c.failing")


def repeated_user_item_pairs(ratings: DataFrame) -> DataFrame:
    """Users who rated one item more than once: ratings, distinct times, lowest and highest rating."""
    pairs = ratings.groupBy("reviewerID", "asin").agg(
        F.count("*").alias("n_reviews"),
        F.countDistinct("unixReviewTime").alias("n_times"),
        F.min("overall").alias("min_rating"),
        F.max("overall").alias("max_rating"),
    )
    return pairs.where(F.col("n_reviews") >= 2)


def source_file_summary(reviews: DataFrame) -> DataFrame:
    """Per category file: rows, valid ratings, their users, items and mean, and the time span."""
    valid = (
        F.col("asin").isNotNull() & F.col("reviewerID").isNotNull() & has_rating("overall")
    )
    return reviews.groupBy("source_file").agg(
        F.count("*").alias("review_count"),
        F.count(F.when(valid, 1)).alias("rating_count"),
        F.countDistinct(F.when(valid, F.col("reviewerID"))).alias("user_count"),
        F.countDistinct(F.when(valid, F.col("asin"))).alias("item_count"),
        F.avg(F.when(valid, F.col("overall"))).alias("mean_rating"),
        F.min("unixReviewTime").alias("first_review"),
        F.max("unixReviewTime").alias("last_review"),
    )


def stage_preview(df: DataFrame, order_by: list, rows: int = 10) -> DataFrame:
    """The first ``rows`` rows in a stated order, for display; a top-k, not a full sort.

    The limit only shapes what is shown; no other result is computed from it.
    """
    if not 1 <= rows <= 5000:
        raise ValueError("rows must be between 1 and 5000")
    return df.orderBy(*order_by).limit(rows)


# Order that makes a review preview deterministic up to identical rows.
PREVIEW_ORDER = [
    "asin",
    "reviewerID",
    "unixReviewTime",
    "overall",
    "reviewTime",
    "summary",
    "reviewerName",
    "vote",
    "verified",
    "reviewText",
]


def preview_reviews(reviews: DataFrame, rows: int = 10) -> DataFrame:
    """The first ``rows`` reviews (ten fields) ordered by every field ascending, nulls first."""
    return stage_preview(reviews.select(*REVIEW_FIELDS), [F.asc_nulls_first(c) for c in PREVIEW_ORDER], rows)


_VOTES = (
    "TRY_CAST(CASE WHEN regexp_matches(regexp_replace(replace(vote, ',', ''), '^\\s+|\\s+$', '', 'g'), "
    "'^[+-]?[0-9]+$') THEN regexp_replace(replace(vote, ',', ''), '^\\s+|\\s+$', '', 'g') END AS BIGINT)"
)
_EXPECTED_DATE = (
    "strftime(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER), '%m %-d, %Y')"
)

REVIEW_DATE_MISMATCH_SQL = f"""
SELECT asin, reviewerID, unixReviewTime, reviewTime, {_EXPECTED_DATE} AS expected_review_time
FROM reviews WHERE reviewTime IS NOT NULL AND unixReviewTime IS NOT NULL AND reviewTime <> {_EXPECTED_DATE}
"""

_OUT_OF_RANGE = "(overall IS NOT NULL AND NOT isnan(overall) AND overall NOT IN (1, 2, 3, 4, 5))"

INVALID_REVIEW_QUARANTINE_SQL = f"""
SELECT *, CASE WHEN asin IS NULL THEN 'null asin' WHEN reviewerID IS NULL THEN 'null reviewerID'
  WHEN overall IS NULL THEN 'null rating' WHEN isnan(overall) THEN 'NaN rating'
  WHEN {_OUT_OF_RANGE} THEN 'rating out of range' END AS reason
FROM reviews
WHERE asin IS NULL OR reviewerID IS NULL OR overall IS NULL OR isnan(overall) OR {_OUT_OF_RANGE}
"""

DEDUPLICATE_REVIEWS_SQL = "SELECT DISTINCT * FROM reviews"

REVIEW_QUALITY_REPORT_SQL = f"""
WITH c AS (SELECT
  count(*) FILTER (WHERE asin IS NULL) AS null_asin,
  count(*) FILTER (WHERE reviewerID IS NULL) AS null_reviewer,
  count(*) FILTER (WHERE overall IS NULL) AS null_rating,
  count(*) FILTER (WHERE isnan(overall)) AS nan_rating,
  count(*) FILTER (WHERE {_OUT_OF_RANGE}) AS rating_out_of_range,
  count(*) FILTER (WHERE unixReviewTime IS NULL) AS null_time,
  count(*) FILTER (WHERE reviewTime IS NOT NULL AND unixReviewTime IS NOT NULL AND reviewTime <> {_EXPECTED_DATE}) AS date_mismatch,
  count(*) FILTER (WHERE vote IS NOT NULL AND {_VOTES} IS NULL) AS bad_vote,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS duplicate_row
  FROM reviews)
UNPIVOT c ON COLUMNS(*) INTO NAME "check" VALUE failing
"""

_VALID = "asin IS NOT NULL AND reviewerID IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)"

REPEATED_USER_ITEM_PAIRS_SQL = f"""
SELECT reviewerID, asin, count(*) AS n_reviews, count(DISTINCT unixReviewTime) AS n_times,
       min(overall) AS min_rating, max(overall) AS max_rating
FROM reviews WHERE {_VALID} GROUP BY reviewerID, asin HAVING count(*) >= 2
"""

SOURCE_FILE_SUMMARY_SQL = f"""
SELECT source_file, count(*) AS review_count, count(*) FILTER (WHERE {_VALID}) AS rating_count,
       count(DISTINCT CASE WHEN {_VALID} THEN reviewerID END) AS user_count,
       count(DISTINCT CASE WHEN {_VALID} THEN asin END) AS item_count,
       avg(CASE WHEN {_VALID} THEN overall END) AS mean_rating,
       min(unixReviewTime) AS first_review, max(unixReviewTime) AS last_review
FROM reviews GROUP BY source_file
"""

STAGE_PREVIEW_SQL = """
SELECT asin, overall, reviewText, reviewTime, reviewerID, reviewerName, summary, unixReviewTime, verified, vote
FROM reviews
ORDER BY asin NULLS FIRST, reviewerID NULLS FIRST, unixReviewTime NULLS FIRST, overall NULLS FIRST,
  reviewTime NULLS FIRST, summary NULLS FIRST, reviewerName NULLS FIRST, vote NULLS FIRST,
  verified NULLS FIRST, reviewText NULLS FIRST
LIMIT 10
"""
