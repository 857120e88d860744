"""Words of review texts, compared between unhappy and happy buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A letter with all letters and combining marks after it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def complaint_words(reviews: DataFrame) -> DataFrame:
    """Per file and word: how many low (1, 2) and high (4, 5) rated reviews use it, and which share of each.

    A word counts once in a review, whatever its case.  Shares are over all low or high
    reviews of the file with a text, wordless ones included; null where there are none.
    """
    low, high = F.col("overall").isin(1.0, 2.0), F.col("overall").isin(4.0, 5.0)
    rated = reviews.where(F.col("reviewText").isNotNull() & (low | high)).select("source_file", low.alias("low"), "reviewText")
    sides = [F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("high_reviews")]
    words = F.transform(F.regexp_extract_all("reviewText", F.lit(WORD), F.lit(0)), F.lower)
    used = rated.select("source_file", "low", F.explode(F.array_distinct(words)).alias("word")).groupBy("source_file", "word").agg(*sides)
    totals = rated.groupBy("source_file").agg(*(side.alias(name) for side, name in zip(sides, ("all_low", "all_high"), strict=True)))
    share = lambda side: F.when(F.col(f"all_{side}") > 0, F.col(f"{side}_reviews") / F.col(f"all_{side}")).alias(f"{side}_share")
    return used.join(totals, "source_file").select("source_file", "word", "low_reviews", "high_reviews", share("low"), share("high"))


COMPLAINT_WORDS_SQL = r"""
WITH rated AS (
  SELECT source_file, overall <= 2 AS low, reviewText FROM reviews
  WHERE reviewText IS NOT NULL AND overall IN (1, 2, 4, 5)),
totals AS (
  SELECT source_file, count(*) FILTER (low) AS all_low, count(*) FILTER (NOT low) AS all_high FROM rated GROUP BY ALL),
words AS (
  SELECT source_file, low,
         unnest(list_distinct(list_transform(regexp_extract_all(reviewText, '\p{L}[\p{L}\p{M}]*'), lambda w: lower(w)))) AS word
  FROM rated),
used AS (
  SELECT source_file, word, count(*) FILTER (low) AS low_reviews, count(*) FILTER (NOT low) AS high_reviews
  FROM words GROUP BY ALL)
SELECT source_file, word, low_reviews, high_reviews,
       low_reviews / nullif(all_low, 0) AS low_share, high_reviews / nullif(all_high, 0) AS high_share
FROM used JOIN totals USING (source_file)
"""
