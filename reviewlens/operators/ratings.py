"""Rating profiles: summary statistics and histograms.

Quartiles are exact, by linear interpolation between order statistics at position
``q * (n - 1)`` (Spark's ``percentile``).  It keeps one count per distinct rating
value, which stays tiny for star ratings whatever the table size; for continuous
columns use :mod:`reviewlens.operators.approx` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import has_rating, review_day

_QUARTILES = [0.25, 0.5, 0.75]


def _stats(rating: str = "overall"):
    q = F.percentile(rating, F.array(*[F.lit(x) for x in _QUARTILES]))
    return [
        F.count(rating).alias("n"),
        F.avg(rating).alias("mean"),
        F.stddev_samp(rating).alias("std"),
        F.min(rating).alias("min"),
        q.alias("_q"),
        F.max(rating).alias("max"),
    ]


def _flatten(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys,
        "n",
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max",
    )


def rating_summary(reviews: DataFrame) -> DataFrame:
    """One row: count, mean, sample standard deviation, min, quartiles and max of the ratings.

    Null and NaN ratings are left out; repeats and out-of-range values count.  With
    no ratings every statistic is null; with one the deviation is null.
    """
    rated = reviews.where(has_rating("overall")).select("overall")
    return _flatten(rated.agg(*_stats()), [])


def item_rating_summary(reviews: DataFrame) -> DataFrame:
    """The eight rating statistics for every item.

    Items whose ratings are all missing keep a row with n 0 and null statistics.
    """
    items = reviews.where(F.col("asin").isNotNull()).select(
        "asin", F.when(has_rating("overall"), F.col("overall")).alias("overall")
    )
    return _flatten(items.groupBy("asin").agg(*_stats()), ["asin"])


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Reviews at each rating value that occurs, out-of-range values included."""
    rated = reviews.where(has_rating("overall"))
    return rated.groupBy("overall").agg(F.count("*").alias("review_count"))


def verified_rating_gap(reviews: DataFrame) -> DataFrame:
    """Per item: valid ratings from verified and from other reviews, their means and the gap.

    A large gap between verified purchases and the rest can point at unreliable
    reviews.  ``gap`` is the verified mean minus the other mean, null unless both
    exist; reviews with an unknown ``verified`` flag count as not verified.
    """
    valid = reviews.where(F.col("asin").isNotNull() & F.col("reviewerID").isNotNull() & has_rating("overall"))
    verified = F.coalesce(F.col("verified"), F.lit(False))
    out = valid.groupBy("asin").agg(
        F.count(F.when(verified, 1)).alias("verified_count"),
        F.count(F.when(~verified, 1)).alias("other_count"),
        F.avg(F.when(verified, F.col("overall"))).alias("verified_mean"),
        F.avg(F.when(~verified, F.col("overall"))).alias("other_mean"),
    )
    return out.withColumn("gap", F.col("verified_mean") - F.col("other_mean"))


def rating_cube(reviews: DataFrame) -> DataFrame:
    """Review counts and mean ratings for every combination of file, year and verified flag, at every level.

    ``by_file``, ``by_year`` and ``by_verified`` tell which of the three columns a row is for; the
    others are null.  Years are those of the UTC calendar, null outside 1 to 9999.  Reviews are
    counted once by all three columns, and the subtotals add up those counts.
    """
    year = F.year(review_day("unixReviewTime"))
    rating = F.when(has_rating("overall"), F.col("overall"))
    levels = ["source_file", "year", "verified"]
    finest = reviews.select("source_file", F.when(year.between(1, 9999), year).alias("year"), "verified", rating.alias("overall")).groupBy(*levels).agg(
        F.count("*").alias("n"), F.count("overall").alias("rated"), F.sum("overall").alias("total")
    )
    rated = F.sum("rated")
    return finest.cube(*levels).agg(
        *((F.grouping(level) == 0).alias(f"by_{level.removeprefix('source_')}") for level in levels),
        F.sum("n").alias("review_count"),
        rated.alias("rated_count"),
        F.when(rated > 0, F.sum("total") / rated).alias("mean_rating"),
    ).select("by_file", "by_year", "by_verified", *levels, "review_count", "rated_count", "mean_rating")


RATED_SQL = "SELECT * FROM reviews WHERE overall IS NOT NULL AND NOT isnan(overall)"

RATING_SUMMARY_SQL = f"""
SELECT count(overall) AS n, avg(overall) AS mean, stddev_samp(overall) AS std, min(overall) AS min,
       quantile_cont(overall, 0.25) AS p25, quantile_cont(overall, 0.5) AS p50,
       quantile_cont(overall, 0.75) AS p75, max(overall) AS max
FROM ({RATED_SQL})
"""

ITEM_RATING_SUMMARY_SQL = """
WITH r AS (
  SELECT asin, CASE WHEN overall IS NOT NULL AND NOT isnan(overall) THEN overall END AS overall
  FROM reviews WHERE asin IS NOT NULL)
SELECT asin, count(overall) AS n, avg(overall) AS mean, stddev_samp(overall) AS std, min(overall) AS min,
       quantile_cont(overall, 0.25) AS p25, quantile_cont(overall, 0.5) AS p50,
       quantile_cont(overall, 0.75) AS p75, max(overall) AS max
FROM r GROUP BY asin
"""

RATING_HISTOGRAM_SQL = f"SELECT overall, count(*) AS review_count FROM ({RATED_SQL}) GROUP BY overall"

VERIFIED_RATING_GAP_SQL = """
WITH v AS (
  SELECT asin, overall, coalesce(verified, false) AS ver FROM reviews
  WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall))
SELECT asin, count(*) FILTER (WHERE ver) AS verified_count, count(*) FILTER (WHERE NOT ver) AS other_count,
       avg(overall) FILTER (WHERE ver) AS verified_mean, avg(overall) FILTER (WHERE NOT ver) AS other_mean,
       avg(overall) FILTER (WHERE ver) - avg(overall) FILTER (WHERE NOT ver) AS gap
FROM v GROUP BY asin
"""

RATING_CUBE_SQL = """
WITH r AS (
  SELECT source_file, verified, CASE WHEN NOT isnan(overall) THEN overall END AS overall,
         CASE WHEN unixReviewTime BETWEEN -62135596800 AND 253402300799
              THEN CAST(year(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS INTEGER) END AS year
  FROM reviews)
SELECT grouping(source_file) = 0 AS by_file, grouping(year) = 0 AS by_year, grouping(verified) = 0 AS by_verified,
       source_file, year, verified, count(*) AS review_count, count(overall) AS rated_count, avg(overall) AS mean_rating
FROM r GROUP BY CUBE (source_file, year, verified)
"""
