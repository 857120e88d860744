"""Item popularity: review counts, the most-reviewed items and their timelines.

Popularity is ranked by review count descending, then ``asin`` ascending in binary
order, defined once here so every ranking agrees.  The one popular item may hold a
large share of all reviews; counting is a hash aggregation with map-side partial
counts, so that skew never reaches a single reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import has_rating, review_day, review_month, review_timestamp


def item_review_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per item (reviews, not distinct reviewers).

    A null ``asin`` forms its own group with count 0, as counting a null column does.
    """
    return reviews.groupBy("asin").agg(F.count("asin").alias("review_count"))


def most_reviewed_items(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the most reviews, ties to the smaller ``asin``.

    Plans as a top-k (``TakeOrderedAndProject``) over the partial counts: each
    partition keeps its best ``k`` and only those reach the final merge.
    """
    counts = reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(F.count("*").alias("review_count"))
    return counts.orderBy(F.desc("review_count"), F.asc("asin")).limit(k)


def top_item(reviews: DataFrame) -> DataFrame:
    """The single most-reviewed item as one row; no row when no ``asin`` is present."""
    return most_reviewed_items(reviews, 1).select("asin")


def top_item_rows(reviews: DataFrame) -> DataFrame:
    """Every review row of the most-reviewed item.

    The top item is one row, so it is broadcast and the filter is a map-side
    semi-join: the reviews are never shuffled for it.
    """
    return reviews.join(F.broadcast(top_item(reviews)), "asin", "left_semi")


def top_item_reviews(reviews: DataFrame) -> DataFrame:
    """Reviewer, rating and raw vote text of every review of the most-reviewed item."""
    return top_item_rows(reviews).select("reviewerID", "overall", "vote")


def top_item_timeline(reviews: DataFrame) -> DataFrame:
    """Reviews of the most-reviewed item per distinct review second, oldest first.

    Times are not truncated and gaps are not filled; rows without a time form one
    row with a null date, listed last.
    """
    rows = top_item_rows(reviews)
    counts = rows.groupBy("unixReviewTime").agg(F.count("*").alias("review_count"))
    return counts.select(
        review_timestamp("unixReviewTime").alias("review_date"), "review_count"
    ).orderBy(F.asc_nulls_last("review_date"))


def review_timestamps(reviews: DataFrame) -> DataFrame:
    """Each distinct epoch second with its UTC wall-clock time (no zone attached)."""
    times = reviews.where(F.col("unixReviewTime").isNotNull()).select("unixReviewTime").distinct()
    return times.select("unixReviewTime", review_timestamp("unixReviewTime").alias("review_date"))


def item_daily_timelines(reviews: DataFrame) -> DataFrame:
    """Reviews per item and UTC day, for every item; days without reviews give no row."""
    rows = reviews.where(F.col("asin").isNotNull() & F.col("unixReviewTime").isNotNull())
    return rows.groupBy("asin", review_day("unixReviewTime").alias("review_day")).agg(
        F.count("*").alias("review_count")
    )


def item_monthly_ratings(reviews: DataFrame) -> DataFrame:
    """Per item and UTC calendar month: reviews, rated reviews and their mean rating."""
    rows = reviews.where(F.col("asin").isNotNull() & F.col("unixReviewTime").isNotNull())
    rated = has_rating("overall")
    return rows.groupBy("asin", review_month("unixReviewTime").alias("month")).agg(
        F.count("*").alias("review_count"),
        F.count(F.when(rated, 1)).alias("rated_count"),
        F.avg(F.when(rated, F.col("overall"))).alias("mean_rating"),
    )


def yearly_rating_trend(reviews: DataFrame) -> DataFrame:
    """Per UTC calendar year: reviews, rated reviews, their mean rating and the verified share.

    Shows how review volume and ratings drift over the years.  The verified share
    is over reviews whose ``verified`` flag is known.
    """
    rows = reviews.where(F.col("unixReviewTime").isNotNull())
    rated = has_rating("overall")
    return rows.groupBy(F.year(review_day("unixReviewTime")).alias("year")).agg(
        F.count("*").alias("review_count"),
        F.count(F.when(rated, 1)).alias("rated_count"),
        F.avg(F.when(rated, F.col("overall"))).alias("mean_rating"),
        F.avg(F.col("verified").cast("double")).alias("verified_share"),
    )


def item_rating_trend(reviews: DataFrame) -> DataFrame:
    """Per item and UTC year (1 to 9999): reviews, mean rating and its change from the calendar year before.

    The change is null when the item has no mean rating in the year directly before.
    """
    year = F.year(review_day("unixReviewTime"))
    rows = reviews.select("asin", "overall", year.alias("year")).where("asin is not null and year between 1 and 9999")
    mean = F.avg(F.when(has_rating("overall"), F.col("overall")))
    years = rows.groupBy("asin", "year").agg(F.count("*").alias("review_count"), mean.alias("mean_rating"))
    by_year = Window.partitionBy("asin").orderBy("year").rangeBetween(-1, -1)
    return years.withColumn("rating_change", F.col("mean_rating") - F.first("mean_rating").over(by_year))


TOP_ITEM_SQL = """
SELECT asin FROM reviews WHERE asin IS NOT NULL
GROUP BY asin ORDER BY count(*) DESC, asin ASC LIMIT 1
"""

ITEM_REVIEW_COUNTS_SQL = "SELECT asin, count(asin) AS review_count FROM reviews GROUP BY asin"

MOST_REVIEWED_ITEMS_SQL = """
SELECT asin, count(*) AS review_count FROM reviews WHERE asin IS NOT NULL
GROUP BY asin ORDER BY review_count DESC, asin ASC LIMIT 10
"""

TOP_ITEM_TIMELINE_SQL = f"""
SELECT make_timestamp(CAST(unixReviewTime AS BIGINT) * 1000000)::TIMESTAMP AS review_date,
       count(*) AS review_count
FROM reviews WHERE asin = ({TOP_ITEM_SQL})
GROUP BY unixReviewTime ORDER BY review_date ASC NULLS LAST
"""

REVIEW_TIMESTAMPS_SQL = """
SELECT DISTINCT unixReviewTime,
       make_timestamp(CAST(unixReviewTime AS BIGINT) * 1000000)::TIMESTAMP AS review_date
FROM reviews WHERE unixReviewTime IS NOT NULL
"""

ITEM_DAILY_TIMELINES_SQL = """
SELECT asin, CAST(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS DATE) AS review_day,
       count(*) AS review_count
FROM reviews WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL
GROUP BY ALL
"""

ITEM_MONTHLY_RATINGS_SQL = """
SELECT asin,
       CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS DATE) AS month,
       count(*) AS review_count,
       count(CASE WHEN overall IS NOT NULL AND NOT isnan(overall) THEN 1 END) AS rated_count,
       avg(CASE WHEN overall IS NOT NULL AND NOT isnan(overall) THEN overall END) AS mean_rating
FROM reviews WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL
GROUP BY ALL
"""

TOP_ITEM_REVIEWS_SQL = f"SELECT reviewerID, overall, vote FROM reviews WHERE asin = ({TOP_ITEM_SQL})"

YEARLY_RATING_TREND_SQL = """
SELECT CAST(year(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS INTEGER) AS year,
       count(*) AS review_count,
       count(CASE WHEN overall IS NOT NULL AND NOT isnan(overall) THEN 1 END) AS rated_count,
       avg(CASE WHEN overall IS NOT NULL AND NOT isnan(overall) THEN overall END) AS mean_rating,
       avg(CAST(verified AS DOUBLE)) AS verified_share
FROM reviews WHERE unixReviewTime IS NOT NULL
GROUP BY ALL
"""

ITEM_RATING_TREND_SQL = """
WITH y AS (
  SELECT asin, CAST(year(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS INTEGER) AS year,
         count(*) AS review_count,
         avg(CASE WHEN overall IS NOT NULL AND NOT isnan(overall) THEN overall END) AS mean_rating
  FROM reviews WHERE asin IS NOT NULL AND unixReviewTime BETWEEN -62135596800 AND 253402300799
  GROUP BY ALL)
SELECT y.*, y.mean_rating - p.mean_rating AS rating_change
FROM y LEFT JOIN y p ON p.asin = y.asin AND p.year = y.year - 1
"""
