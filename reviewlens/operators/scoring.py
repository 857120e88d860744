"""Scoring with factor models: predictions, cold-start handling and top-N lists.

A factor model is two tables ``(id int, features array<float|double>)``, one for
users and one for items; a prediction is the dot product of the two vectors,
computed with built-in array functions and never clipped.

Top-N over all items is exact without scoring every user against every item.  A score
is at most the product of both vectors' lengths, so each user first scores the items with
the longest vectors; the n-th best score found there tells how long another item's vector
must be to enter the list.  Users whose list can still change meet the other items in
blocks of similar length, and only the blocks that are long enough for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.checkpoints import work_dir
from reviewlens.operators.encoding import dense_rank_ids

DEFAULT_BLOCK_ROWS = 2048


def dot(a: Column, b: Column) -> Column:
    """Dot product of two numeric arrays as a double."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def stand_in_user_factors(users: DataFrame) -> DataFrame:
    """Fixed rank-2 user factors ``[1 + (i % 4) / 4, (i % 3) / 2]`` from a user dictionary.

    A known model for testing scoring and evaluation independently of training;
    every value is exact in binary floating point.
    """
    i = F.col("idx")
    return users.select(i.alias("id"), F.array(1 + (i % 4) / 4.0, (i % 3) / 2.0).alias("features"))


def stand_in_item_factors(items: DataFrame) -> DataFrame:
    """Fixed rank-2 item factors ``[1 + (j % 5) / 4, 1 + (j % 2) / 2]`` from an item dictionary."""
    j = F.col("idx")
    return items.select(j.alias("id"), F.array(1 + (j % 5) / 4.0, 1 + (j % 2) / 2.0).alias("features"))


def drop_cold_start(test: DataFrame, train: DataFrame, user_col="reviewerID", item_col="asin") -> DataFrame:
    """Test rows whose user and item both occur in training (not necessarily together).

    Two semi-joins against the distinct training IDs; the distinct is partially
    aggregated before its shuffle, so a popular training ID costs one row per task.
    """
    users = train.select(user_col).distinct()
    items = train.select(item_col).distinct()
    kept = test.join(users, user_col, "left_semi").join(items, item_col, "left_semi")
    return kept.select(*test.columns)


def predict_ratings(
    pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame, user_col="user_idx", item_col="item_idx"
) -> DataFrame:
    """Add ``prediction``, the dot product of the pair's user and item factors.

    Pairs whose user or item has no factors are dropped, as a cold-start drop does.
    """
    uf = user_factors.select(F.col("id").alias(user_col), F.col("features").alias("_uf"))
    itf = item_factors.select(F.col("id").alias(item_col), F.col("features").alias("_if"))
    joined = pairs.join(uf, user_col).join(itf, item_col)
    return joined.withColumn("prediction", dot(F.col("_uf"), F.col("_if"))).drop("_uf", "_if")


_TOP_SCHEMA = T.StructType(
    [
        T.StructField("user", T.IntegerType()),
        T.StructField("item", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def _best(scores: np.ndarray, n: int, floors: np.ndarray | float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``n`` best finite scores of at least its floor, best first.

    Columns stand for items in the order of their IDs, so ties go to the smaller ID.
    """
    k = min(n, scores.shape[1])
    reached = np.isfinite(scores) & (scores >= np.reshape(floors, (-1, 1)))
    crowded = np.flatnonzero(reached.sum(axis=1) > k)
    if len(crowded):
        own = np.where(reached[crowded], scores[crowded], -np.inf)
        reached[crowded] &= own >= np.partition(own, -k, axis=1)[:, -k, None]
    rows, columns = np.nonzero(reached)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows = rows[order]
    best = np.arange(len(rows)) - np.searchsorted(rows, rows) < n
    return rows[best], columns[order][best]


def _mask(scores: np.ndarray, u_ids: np.ndarray, i_ids: np.ndarray, users: np.ndarray, items: np.ndarray) -> None:
    """Rule out the pairs of ``users`` and ``items``; IDs are sorted, and unknown ones find no match."""
    rows = np.minimum(np.searchsorted(u_ids, users), len(u_ids) - 1)
    columns = np.minimum(np.searchsorted(i_ids, items), len(i_ids) - 1)
    hit = (u_ids[rows] == users) & (i_ids[columns] == items)
    scores[rows[hit], columns[hit]] = -np.inf


def _top_in_block_pairs(n: int):
    def run(batches):
        for pdf in batches:
            users_out, items_out, scores_out = [], [], []
            for row in pdf.itertuples(index=False):
                u_ids = np.asarray(row.u_ids, dtype=np.int64)
                i_ids = np.asarray(row.i_ids, dtype=np.int64)
                if len(u_ids) == 0 or len(i_ids) == 0:
                    continue
                rank = len(row.u_mat) // len(u_ids)
                um = np.asarray(row.u_mat, dtype=np.float64).reshape(len(u_ids), rank)
                im = np.asarray(row.i_mat, dtype=np.float64).reshape(len(i_ids), rank)
                scores = um @ im.T
                if row.x_users is not None and len(row.x_users) > 0:
                    _mask(scores, u_ids, i_ids, np.asarray(row.x_users, np.int64), np.asarray(row.x_items, np.int64))
                floors = getattr(row, "u_floors", None)
                users, items = _best(scores, n, -np.inf if floors is None else np.asarray(floors))
                users_out.append(u_ids[users])
                items_out.append(i_ids[items])
                scores_out.append(scores[users, items])
            if users_out:
                yield pd.DataFrame(
                    {
                        "user": np.concatenate(users_out).astype(np.int32),
                        "item": np.concatenate(items_out).astype(np.int32),
                        "score": np.concatenate(scores_out),
                    }
                )

    return run


@dataclass
class _Head:
    """The items that every user scores: those with the longest vectors and those with the smallest IDs."""

    ids: np.ndarray  # sorted
    matrix: np.ndarray
    last_id: int  # no item up to this ID is missing

    def search(self, users: np.ndarray, excluded: tuple[np.ndarray, np.ndarray], n: int) -> tuple[np.ndarray, ...]:
        """Rows, items and scores of the best; each row's n-th best score, and the length that can beat it."""
        scores = users @ self.matrix.T
        _mask(scores, np.arange(len(users)), self.ids, *excluded)
        rows, columns = _best(scores, n)
        values, items = scores[rows, columns], self.ids[columns]
        full = np.flatnonzero(np.bincount(rows, minlength=len(users)) == n)
        last = np.searchsorted(rows, full, "right") - 1
        floors, needs = np.full(len(users), -np.inf), np.zeros(len(users))
        floors[full] = values[last]
        lengths = np.sqrt((users[full] ** 2).sum(axis=1))
        # A little less than the bound, so that rounding never rules an item out.
        reach = np.maximum(values[last], 0) * (1 - 1e-9) / np.where(lengths > 0, lengths, 1)
        # Without a vector all scores are 0, and the smallest IDs make the list.
        needs[full] = np.where(lengths > 0, reach, np.where(items[last] <= self.last_id, np.inf, 0))
        return rows, items, values, floors, needs


def _head_batches(batches: Iterator[pa.RecordBatch], head: _Head, n: int) -> Iterator[pa.RecordBatch]:
    step = max(1, (1 << 22) // max(1, len(head.ids)))
    for whole in batches:
        for at in range(0, whole.num_rows, step):
            batch = whole.slice(at, step)
            users = batch.column("features").flatten().to_numpy().reshape(len(batch), -1)
            excluded = batch.column("excluded")
            owners = np.repeat(np.arange(len(batch)), excluded.value_lengths().to_numpy())
            rows, items, values, floors, needs = head.search(users, (owners, excluded.flatten().to_numpy()), n)
            offsets = pa.array(np.searchsorted(rows, np.arange(len(batch) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(column, kind)) for column, kind in ((items, pa.int32()), (values, pa.float64()))]
            yield pa.record_batch(
                [*batch.columns, pa.array(floors), pa.array(needs), *lists], names=[*batch.schema.names, "floor", "need", "items", "scores"]
            )


def _ranges(rows: DataFrame, by: str, block_rows: int) -> DataFrame:
    """Deal rows to blocks of about ``block_rows`` with similar values of ``by``."""
    blocks = max(1, -(-rows.count() // block_rows))
    return rows.repartitionByRange(blocks, F.desc(by), "id").withColumn("block", F.spark_partition_id())


def top_n_pairs(
    user_factors: DataFrame,
    item_factors: DataFrame,
    n: int,
    exclude: DataFrame | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Each user's ``n`` best items by predicted score: ``(user, rank, item, score)``.

    Ties are broken by the smaller item ID, so the result is fully determined.
    ``exclude`` holds ``(user, item)`` pairs that may not be recommended (for example
    items already rated); they are masked where scores are computed, so every user
    still gets ``min(n, candidates)`` items without any cap on how many they rated.

    The result is exact for any ``block_rows``.  Of the items, only about twice that many
    pass through the driver: the first that every user scores.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    spark = user_factors.sparkSession
    vector = F.col("features").cast("array<double>")
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    items = item_factors.select("id", vector.alias("features"))
    if exclude is None:
        # Items with one vector have equal scores, so only the first n of them can be listed.
        alike = Window.partitionBy("features").orderBy("id")
        items = items.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= n).drop("place")
    path = work_dir(spark, "top_items")
    items.withColumn("length", length).write.parquet(f"{path}/items")
    items = spark.read.parquet(f"{path}/items")

    longest = items.orderBy(F.desc("length"), "id").limit(block_rows).collect()
    first = items.orderBy("id").limit(block_rows).collect()
    if not first:
        return spark.createDataFrame([], "user int, rank int, item int, score double")
    chosen = {row.id: row.features for row in (*longest, *first)}
    ids = np.array(sorted(chosen), np.int64)
    head = _Head(ids, np.array([chosen[i] for i in ids.tolist()], np.float64).reshape(len(ids), -1), first[-1].id)

    users = user_factors.select("id", vector.alias("features"))
    if exclude is None:
        users = users.withColumn("excluded", F.array().cast("array<int>"))
    else:
        own = exclude.groupBy(F.col("user").cast("int").alias("id")).agg(F.collect_set(F.col("item").cast("int")).alias("excluded"))
        users = users.join(own, "id", "left").withColumn("excluded", F.coalesce("excluded", F.array().cast("array<int>")))
    schema = "id int, features array<double>, excluded array<int>, floor double, need double, items array<int>, scores array<double>"
    users.mapInArrow(partial(_head_batches, head=head, n=n), schema).write.parquet(f"{path}/users")
    users = spark.read.parquet(f"{path}/users")
    found = users.select(F.col("id").alias("user"), F.explode(F.arrays_zip("items", "scores")).alias("best"))

    shortest = longest[-1]
    others = items.where((F.col("length") < shortest.length) | ((F.col("length") == shortest.length) & (F.col("id") > shortest.id)))
    others = _ranges(others.where(F.col("id") > head.last_id), "length", block_rows)
    unsure = _ranges(users.where(F.col("need") <= (shortest.length if len(longest) == block_rows else -1.0)), "need", block_rows)
    entries = lambda *names: F.sort_array(F.collect_list(F.struct("id", *names))).alias("rows")
    ub = unsure.groupBy("block").agg(entries("features", "floor", "excluded"), F.min("need").alias("need")).select(
        "need",
        F.col("rows.id").alias("u_ids"),
        F.flatten("rows.features").alias("u_mat"),
        F.col("rows.floor").alias("u_floors"),
        F.flatten(F.transform("rows", lambda r: F.transform(r["excluded"], lambda _: r["id"]))).alias("x_users"),
        F.flatten("rows.excluded").alias("x_items"),
    )
    ib = others.groupBy("block").agg(entries("features"), F.max("length").alias("length")).select(
        "length", F.col("rows.id").alias("i_ids"), F.flatten("rows.features").alias("i_mat")
    )
    # One row for each block: users meet only blocks with a vector that is long enough.
    met = ub.join(ib, F.col("length") >= F.col("need")).select("u_ids", "u_mat", "u_floors", "i_ids", "i_mat", "x_users", "x_items")
    more = met.mapInPandas(_top_in_block_pairs(n), _TOP_SCHEMA)
    order = Window.partitionBy("user").orderBy(F.desc("score"), F.asc("item"))
    candidates = found.select("user", F.col("best.items").alias("item"), F.col("best.scores").alias("score")).unionAll(more)
    ranked = candidates.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select("user", "rank", "item", "score")


def popular_unrated(ratings: DataFrame, users: DataFrame, n: int) -> DataFrame:
    """The ``n`` most-rated items that each of ``users`` has not rated: ``reviewerID, rank, asin``.

    Items are numbered by popularity (ratings descending, then ``asin``).  A user's j-th
    unrated item stands at j plus the number of rated items with at most j unrated ones
    before them, so the lists follow from each user's own ratings without a product of
    users and items.
    """
    items = dense_rank_ids(ratings.groupBy(F.col("asin").alias("id")).agg(F.count("*").alias("n")))
    items = items.select(F.col("id").alias("asin"), F.col("idx").alias("place"))
    rated = ratings.join(users, "reviewerID", "left_semi").select("reviewerID", "asin").distinct().join(items, "asin")
    earlier = F.row_number().over(Window.partitionBy("reviewerID").orderBy("place")) - 1
    skipped = rated.select("reviewerID", (F.col("place") - earlier).alias("unrated_before"))
    places = skipped.groupBy("reviewerID").agg(
        F.array(*(F.count_if(F.col("unrated_before") <= j) + j for j in range(n))).alias("places")
    )
    listed = places.select("reviewerID", F.posexplode("places").alias("pos", "place"))
    # Places beyond the last item find no match.
    return listed.join(items, "place").select("reviewerID", (F.col("pos") + 1).alias("rank"), "asin")


def as_recommendation_lists(top: DataFrame, user_col="user_idx", item_col="item_idx") -> DataFrame:
    """Nest ranked pairs into one row per user: ``recommendations`` as ``(item, rating)``, best first."""
    entries = F.sort_array(F.collect_list(F.struct("rank", "item", "score")))
    lists = top.groupBy("user").agg(entries.alias("_e"))
    return lists.select(
        F.col("user").alias(user_col),
        F.transform(
            "_e", lambda e: F.struct(e["item"].alias(item_col), e["score"].cast("float").alias("rating"))
        ).alias("recommendations"),
    )


def decode_recommendations(top: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Ranked ``(user, rank, item, score)`` with original IDs: ``reviewerID, rank, asin, score``."""
    u = users.select(F.col("idx").alias("user"), F.col("id").alias("reviewerID"))
    i = items.select(F.col("idx").alias("item"), F.col("id").alias("asin"))
    return top.join(u, "user").join(i, "item").select(
        "reviewerID", F.col("rank").cast("int").alias("rank"), "asin", F.col("score").cast("double").alias("score")
    )


def recommendation_table(lists: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Flatten per-user recommendation lists into ``reviewerID, rank, asin, score`` with ranks from 1."""
    flat = lists.select(
        F.col("user_idx").alias("user"), F.posexplode("recommendations").alias("pos", "rec")
    ).select(
        "user",
        (F.col("pos") + 1).alias("rank"),
        F.col("rec.item_idx").alias("item"),
        F.col("rec.rating").cast("double").alias("score"),
    )
    return decode_recommendations(flat, users, items)


def factors_with_recommendations(
    user_factors: DataFrame, item_factors: DataFrame, top: DataFrame, users: DataFrame, items: DataFrame
) -> DataFrame:
    """Both factor tables under original IDs, each user with their ranked ``top`` items, best first.

    Columns are ``side`` (``user`` or ``item``), ``id``, ``features`` and ``recommendations``, an
    array of ``(asin, score)`` that is null for items.
    """
    names = items.select(F.col("idx").alias("item"), F.col("id").alias("asin"))
    entry = F.struct("rank", "asin", F.col("score").cast("double").alias("score"))
    lists = top.join(names, "item").groupBy(F.col("user").alias("idx")).agg(F.sort_array(F.collect_list(entry)).alias("_e"))
    kind = "array<struct<asin:string,score:double>>"
    listed = F.transform("_e", lambda e: F.struct(e["asin"].alias("asin"), e["score"].alias("score"))).cast(kind)
    own = user_factors.select(F.col("id").alias("idx"), "features").join(users.select("idx", "id"), "idx").join(lists, "idx", "left")
    theirs = item_factors.select(F.col("id").alias("idx"), "features").join(items.select("idx", "id"), "idx")
    return own.select(F.lit("user").alias("side"), "id", "features", listed.alias("recommendations")).unionByName(
        theirs.select(F.lit("item").alias("side"), "id", "features", F.lit(None).cast(kind).alias("recommendations"))
    )


def _stand_in_sql() -> str:
    from reviewlens.operators.encoding import ENCODED_CTES_SQL
    from reviewlens.operators.sampling import SPLIT_BUCKET_SQL

    return f"""{ENCODED_CTES_SQL},
split AS (SELECT *, {SPLIT_BUCKET_SQL} AS bucket FROM encoded),
train AS (SELECT * FROM split WHERE bucket < 8000),
test AS (SELECT * FROM split WHERE bucket >= 8000),
scored AS (
  SELECT * FROM test
  WHERE reviewerID IN (SELECT reviewerID FROM train) AND asin IN (SELECT asin FROM train)),
predicted AS (
  SELECT *, (1 + CAST(user_idx % 4 AS DOUBLE) / 4) * (1 + CAST(item_idx % 5 AS DOUBLE) / 4)
            + (CAST(user_idx % 3 AS DOUBLE) / 2) * (1 + CAST(item_idx % 2 AS DOUBLE) / 2) AS prediction
  FROM scored),
top5 AS (
  SELECT * FROM (
    SELECT u.user_idx, i.item_idx,
           (1 + CAST(u.user_idx % 4 AS DOUBLE) / 4) * (1 + CAST(i.item_idx % 5 AS DOUBLE) / 4)
           + (CAST(u.user_idx % 3 AS DOUBLE) / 2) * (1 + CAST(i.item_idx % 2 AS DOUBLE) / 2) AS score,
           row_number() OVER (PARTITION BY u.user_idx ORDER BY
             (1 + CAST(u.user_idx % 4 AS DOUBLE) / 4) * (1 + CAST(i.item_idx % 5 AS DOUBLE) / 4)
             + (CAST(u.user_idx % 3 AS DOUBLE) / 2) * (1 + CAST(i.item_idx % 2 AS DOUBLE) / 2) DESC,
             i.item_idx ASC) AS rank
    FROM (SELECT DISTINCT user_idx FROM train) u CROSS JOIN (SELECT DISTINCT item_idx FROM train) i)
  WHERE rank <= 5)"""


# Scoring with the stand-in factors, in DuckDB: CTEs ``predicted`` (scored test rows with
# their prediction) and ``top5`` (each trained user's five best trained items).
STAND_IN_CTES_SQL = _stand_in_sql()

PREDICT_RATINGS_SQL = f"""WITH {STAND_IN_CTES_SQL}
SELECT asin, overall, reviewerID, unixReviewTime, user_idx, item_idx, prediction FROM predicted"""

TOP_N_FROM_FACTORS_SQL = f"""WITH {STAND_IN_CTES_SQL}
SELECT user_idx, list(struct_pack(item_idx := item_idx, rating := CAST(score AS FLOAT)) ORDER BY rank) AS recommendations
FROM top5 GROUP BY user_idx"""

RECOMMENDATION_TABLE_SQL = f"""WITH {STAND_IN_CTES_SQL}
SELECT u.id AS reviewerID, CAST(t.rank AS INTEGER) AS rank, i.id AS asin, CAST(CAST(t.score AS FLOAT) AS DOUBLE) AS score
FROM top5 t JOIN users u ON t.user_idx = u.idx JOIN items i ON t.item_idx = i.idx"""

RECOMMENDATIONS_ALREADY_RATED_SQL = f"""WITH {STAND_IN_CTES_SQL}
SELECT count(DISTINCT user_idx) AS n_users, count(*) AS n_recommendations,
       count(*) FILTER (WHERE (user_idx, item_idx) IN (SELECT (user_idx, item_idx) FROM train)) AS already_rated
FROM top5"""
