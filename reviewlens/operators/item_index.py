"""Top-N items from an index, for catalogues too large to score every user with every item.

Most lists share a few items, so the best items of a sample of users form a shortlist that every
user scores.  All other items lie in cells of similar factors; from a cell's mean and spread
follows how high a user's scores in it are likely to reach, and each user visits the most
promising cells.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.checkpoints import work_dir
from reviewlens.operators.scoring import _TOP_SCHEMA, DEFAULT_BLOCK_ROWS, _top_in_block_pairs, top_n_pairs

CELL_ITEMS = 256
# Cells that a user visits at most.
VISITS = 16
# Items, chosen by a hash of their number, that place the cells; all items are indexed.
SAMPLE = 50_000
# Users, chosen likewise, whose best items make the shortlist.
SAMPLE_USERS = 2048
_SHORTLIST = -1


class Cells(NamedTuple):
    """Numbers of the cells, and the mean and variance of their items in each dimension."""

    numbers: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def promising(self, users: np.ndarray, visits: int) -> np.ndarray:
        """The cells where each user's scores are likely to reach highest, and the shortlist."""
        reach = users @ self.means.T + 2 * np.sqrt(users**2 @ self.variances.T)
        count = min(visits, len(self.numbers))
        best = np.argpartition(-reach, count - 1, axis=1)[:, :count] if count else np.empty((len(users), 0), int)
        return np.insert(self.numbers[best], 0, _SHORTLIST, axis=1)


def _visit_batches(batches, cells: Cells, visits: int):
    """Each user's row once for every cell to visit."""
    for batch in batches:
        if not len(batch):
            continue
        users = batch.column("features").flatten().to_numpy().reshape(len(batch), -1)
        found = cells.promising(users, visits)
        rows = batch.take(pa.array(np.repeat(np.arange(len(batch)), found.shape[1])))
        yield pa.record_batch([*rows.columns, pa.array(found.ravel().astype(np.int32))], names=[*rows.schema.names, "cell"])


def _matrices(rows: DataFrame, side: str, *keys: str) -> DataFrame:
    """Factor rows gathered to one row for each ``keys``: sorted IDs and a flat matrix."""
    entries = F.sort_array(F.collect_list(F.struct("id", F.col("features").cast("array<double>").alias("features"))))
    return rows.groupBy(*keys).agg(entries.alias("rows")).select(
        *keys, F.col("rows.id").alias(f"{side}_ids"), F.flatten("rows.features").alias(f"{side}_mat")
    )


def indexed_top_n(
    user_factors: DataFrame,
    item_factors: DataFrame,
    n: int,
    cell_items: int = CELL_ITEMS,
    visits: int = VISITS,
    sample: int = SAMPLE,
    sample_users: int = SAMPLE_USERS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Each user's ``n`` best items among the cells they visit: ``(user, rank, item, score)``.

    Both tables are ``(id, features)``.  A user scores the shortlist, of at most ``sample_users``
    times ``n`` items, and about ``visits`` times ``cell_items`` others, whatever the size of the
    catalogue.  Scores are exact, but an item of an unvisited cell can be missed; with no more than
    ``visits`` cells the lists are exact.  Only the cells' means and spreads, one row for each cell,
    pass through the driver.
    """
    spark = item_factors.sparkSession
    count = item_factors.count()
    if not count:
        return spark.createDataFrame([], "user int, rank int, item int, score double")
    vectors = item_factors.withColumn("vector", array_to_vector(F.col("features").cast("array<double>")))
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(sample)
    wanted = min(-(-count // cell_items), max(2, sample // 8))
    if wanted > 1:
        index = KMeans(k=wanted, seed=1, maxIter=8, featuresCol="vector", predictionCol="cell").fit(chosen).transform(vectors)
    else:
        index = vectors.withColumn("cell", F.lit(0))
    some_users = user_factors.orderBy(F.xxhash64("id"), "id").limit(sample_users)
    listed = top_n_pairs(some_users, item_factors, n).select(F.col("item").alias("id")).distinct().withColumn("listed", F.lit(True))
    index = index.join(listed, "id", "left").withColumn("cell", F.when(F.col("listed"), _SHORTLIST).otherwise(F.col("cell")))
    index.select("id", "features", "cell").write.parquet(path := work_dir(spark, "item_index"))
    index = spark.read.parquet(path)
    rank = len(index.select("features").first().features)
    each = lambda measure: F.array(*(measure(F.get("features", F.lit(d))) for d in range(rank)))
    spread = index.groupBy("cell").agg(F.count("*").alias("items"), each(F.avg).alias("mean"), each(F.var_pop).alias("variance")).collect()
    own = [s for s in spread if s.cell != _SHORTLIST]
    shape = (len(own), rank)
    cells = Cells(np.array([s.cell for s in own], int), np.array([s.mean for s in own]).reshape(shape), np.array([s.variance for s in own]).reshape(shape))
    asked = user_factors.select("id", "features").mapInArrow(
        partial(_visit_batches, cells=cells, visits=visits), "id int, features array<float>, cell int"
    )
    # Popular cells are visited by most users and large cells hold many items: both sides are parted.
    user_parts = max(1, -(-user_factors.count() // block_rows))
    item_parts = max(1, -(-max(s["items"] for s in spread) // block_rows))
    users = _matrices(asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(user_parts))), "u", "cell", "part")
    items = _matrices(index.withColumn("item_part", F.pmod(F.xxhash64("id"), F.lit(item_parts))), "i", "cell", "item_part")
    none = F.lit(None).cast("array<int>")
    met = users.join(items, "cell").select("u_ids", "u_mat", "i_ids", "i_mat", none.alias("x_users"), none.alias("x_items"))
    found = met.mapInPandas(_top_in_block_pairs(n), _TOP_SCHEMA)
    best = Window.partitionBy("user").orderBy(F.desc("score"), F.asc("item"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("user", "rank", "item", "score")
