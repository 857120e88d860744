"""Review analytics and recommendation on Spark.

Profiles product reviews (popularity, ratings, helpfulness votes), checks their
quality, encodes user and item IDs, trains and evaluates an ALS factor model and
lists each user's best items.  Every operator takes and returns Spark DataFrames,
so the work stays distributed from the scan to the written result.
"""

__version__ = "0.1.0"
