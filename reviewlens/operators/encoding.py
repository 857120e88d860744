"""Dense integer IDs for users and items.

The factor model needs 32-bit integer IDs numbered densely from 0.  Each distinct
ID is numbered by frequency (count descending, then ID ascending in binary order),
the order a string indexer fitted on all valid ratings would give.

Numbering is distributed: the counts are range-partitioned and sorted, every row
is tagged with its partition and its position there, the tagged rows are written
once to the shared checkpoint folder, and a small table of per-partition offsets
(one row per partition) turns positions into global numbers.  No step
gathers the IDs on the driver or in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.checkpoints import work_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def dense_rank_ids(counts: DataFrame, id_col: str = "id", count_col: str = "n", side_col: str | None = None) -> DataFrame:
    """Number rows ``0..k-1`` by ``count_col`` descending, then ``id_col`` ascending.

    With ``side_col`` the numbering restarts at 0 for every value of that column, so
    several dictionaries share one sort and one write.
    """
    spark = counts.sparkSession
    sides = [side_col] if side_col else []
    ordered = counts.orderBy(*sides, F.desc(count_col), F.asc(id_col)).withColumn(
        "_tag", F.monotonically_increasing_id()
    )
    # The sorted rows are written once with their tag (partition and position), so
    # every later pass reads the same numbering, whatever the range boundaries of a
    # recomputation would have been.
    path = work_dir(spark, "dictionary")
    ordered.write.parquet(path)
    tagged = spark.read.parquet(path).select(
        *sides,
        id_col,
        count_col,
        F.shiftright("_tag", _POSITION_BITS).alias("_part"),
        (F.col("_tag").bitwiseAND((1 << _POSITION_BITS) - 1)).alias("_pos"),
    )
    # A sorted partition can hold the end of one side and the start of the next, so
    # positions count from the side's first row in the partition.
    sizes = tagged.groupBy(*sides, "_part").agg(F.count("*").alias("_size"), F.min("_pos").alias("_first"))
    # One row per sorted partition and side, so this running sum is bounded by the partition count.
    before = Window.partitionBy(*sides).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *sides, "_part", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), [*sides, "_part"])
    idx = F.col("_offset") + F.col("_pos") - F.col("_first")
    # The finished dictionary is stored as well, so every lookup reads a plain table.
    final = f"{path}-numbered"
    numbered.select(*sides, id_col, count_col, idx.cast("int").alias("idx")).write.parquet(final)
    return spark.read.parquet(final)


def id_dictionary(ratings: DataFrame, column: str) -> DataFrame:
    """``(id, n, idx)`` for each distinct value of ``column``: its rating count and dense index."""
    counts = ratings.groupBy(F.col(column).alias("id")).agg(F.count("*").alias("n"))
    return dense_rank_ids(counts)


def dictionaries(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """User and item dictionaries from one pass: ``(users, items)``, each ``(id, n, idx)``."""
    users = ratings.groupBy(F.col("reviewerID").alias("id")).agg(F.count("*").alias("n"))
    items = ratings.groupBy(F.col("asin").alias("id")).agg(F.count("*").alias("n"))
    both = users.withColumn("side", F.lit(0)).unionByName(items.withColumn("side", F.lit(1)))
    numbered = dense_rank_ids(both, side_col="side")
    users_out = numbered.where(F.col("side") == 0).select("id", "n", "idx")
    items_out = numbered.where(F.col("side") == 1).select("id", "n", "idx")
    return users_out, items_out


def user_dictionary(ratings: DataFrame) -> DataFrame:
    """Dense numbering of reviewers, most active first."""
    return id_dictionary(ratings, "reviewerID")


def item_dictionary(ratings: DataFrame) -> DataFrame:
    """Dense numbering of items, most reviewed first."""
    return id_dictionary(ratings, "asin")


def encode_ids(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Attach ``user_idx`` and ``item_idx`` to every rating by looking up both dictionaries.

    Both lookups are equi-joins on the ID.  Dictionaries grow with the data, so no
    broadcast is forced; adaptive execution broadcasts them when they are small and
    splits the partitions of very popular items otherwise.
    """
    u = users.select(F.col("id").alias("reviewerID"), F.col("idx").alias("user_idx"))
    i = items.select(F.col("id").alias("asin"), F.col("idx").alias("item_idx"))
    encoded = ratings.join(u, "reviewerID").join(i, "asin")
    return encoded.select(*ratings.columns, "user_idx", "item_idx")


_VALID = """SELECT asin, overall, reviewerID, unixReviewTime FROM reviews
  WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)"""

DICTIONARY_SQL_TEMPLATE = """
SELECT id, n, CAST(row_number() OVER (ORDER BY n DESC, id ASC) - 1 AS INTEGER) AS idx
FROM (SELECT {column} AS id, count(*) AS n FROM valid GROUP BY {column})
"""

USER_DICTIONARY_SQL = f"WITH valid AS ({_VALID}) " + DICTIONARY_SQL_TEMPLATE.format(column="reviewerID")
ITEM_DICTIONARY_SQL = f"WITH valid AS ({_VALID}) " + DICTIONARY_SQL_TEMPLATE.format(column="asin")

# Valid ratings with both dictionary numbers; a building block of the scoring references.
ENCODED_CTES_SQL = f"""
valid AS ({_VALID}),
users AS ({DICTIONARY_SQL_TEMPLATE.format(column="reviewerID")}),
items AS ({DICTIONARY_SQL_TEMPLATE.format(column="asin")}),
encoded AS (
  SELECT v.asin, v.overall, v.reviewerID, v.unixReviewTime, u.idx AS user_idx, i.idx AS item_idx
  FROM valid v JOIN users u ON v.reviewerID = u.id JOIN items i ON v.asin = i.id)
"""

ENCODE_IDS_SQL = f"WITH {ENCODED_CTES_SQL} SELECT * FROM encoded"
