"""Factors for users that the trained model does not know.

With the item factors fixed, a user's factors are the non-negative solution of a small
regularised least-squares problem over their own ratings, the same one that training solves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ratings of one user that one task sums up; a busier user is shared among tasks.
PART_RATINGS = 4096
# Users whose equations are solved at once.
BLOCK_USERS = 2048


def non_negative_solutions(grams: np.ndarray, targets: np.ndarray, accuracy: float = 1e-7, sweeps: int = 20_000) -> np.ndarray:
    """For each ``gram`` (positive definite) and ``target``, the ``x >= 0`` of least ``x'Gx/2 - t'x``.

    Coordinate descent over all problems at once; solved ones drop out.
    """
    x = np.zeros_like(targets)
    open_rows = np.arange(len(x))
    for sweep in range(sweeps):
        g, t, own = grams[open_rows], targets[open_rows], x[open_rows]
        for i in range(x.shape[1]):
            own[:, i] = np.maximum(0, own[:, i] + (t[:, i] - np.einsum("uj,uj->u", g[:, i], own)) / g[:, i, i])
        x[open_rows] = own
        slope = np.einsum("uij,uj->ui", g, own) - t
        open_rows = open_rows[np.abs(np.minimum(own, slope)).max(axis=1, initial=0) > accuracy]
        if not len(open_rows):
            break
    return x


def _sum_batches(batches):
    """Sums of ``y y'``, ``r y`` and 1 for each user in a batch; rows come sorted by user."""
    for batch in batches:
        if not len(batch):
            continue
        users = batch.column("user_idx").to_numpy()
        y = batch.column("features").flatten().to_numpy().reshape(len(users), -1).astype(np.float64)
        r = batch.column("overall").to_numpy()
        starts = np.flatnonzero(np.diff(users, prepend=users[0] - 1))
        for at in np.array_split(np.arange(len(starts)), -(-len(users) // PART_RATINGS)):
            if len(at):
                last = starts[at[-1] + 1] if at[-1] + 1 < len(starts) else len(users)
                own = slice(starts[at[0]], last)
                cells = np.concatenate([(y[own, :, None] * y[own, None]).reshape(last - own.start, -1), y[own] * r[own, None], np.ones((last - own.start, 1))], axis=1)
                sums = np.add.reduceat(cells, starts[at] - own.start)
                yield pa.record_batch({"user_idx": users[starts[at]], "sums": pa.array([row.tobytes() for row in sums], pa.binary())})


def _solve(table: pa.Table, reg: float) -> pa.Table:
    users, places = np.unique(table["user_idx"].to_numpy(), return_inverse=True)
    parts = np.frombuffer(b"".join(table["sums"].to_pylist())).reshape(len(places), -1)
    sums = np.zeros((len(users), parts.shape[1]))
    np.add.at(sums, places, parts)
    n = sums[:, -1:]
    rank = int(np.sqrt(parts.shape[1]))
    grams = (sums[:, : rank * rank] / n).reshape(-1, rank, rank) + reg * np.eye(rank)
    solved = non_negative_solutions(grams, sums[:, rank * rank : -1] / n).astype(np.float32)
    features = pa.ListArray.from_arrays(np.arange(0, solved.size + 1, rank, dtype=np.int32), solved.ravel())
    return pa.table({"id": users.astype(np.int32), "features": features})


def fold_in_users(ratings: DataFrame, item_factors: DataFrame, reg: float) -> DataFrame:
    """Factors ``(id, features)`` of every user in ``ratings`` (``user_idx, item_idx, overall``).

    Ratings of items without factors are ignored; a user with no other rating gives no row.
    Each user's ratings are summed to one small matrix before their equations are solved, in
    parts where they are many.
    """
    items = item_factors.select(F.col("id").alias("item_idx"), "features")
    known = ratings.join(items, "item_idx").select("user_idx", "item_idx", "overall", "features")
    counts = known.groupBy("user_idx").agg(F.count("*").alias("n"))
    part = F.pmod(F.xxhash64("item_idx"), F.ceil(F.col("n") / PART_RATINGS))
    dealt = known.join(counts, "user_idx").withColumn("part", part).repartition("user_idx", "part").sortWithinPartitions("user_idx")
    sums = dealt.select("user_idx", "overall", "features").mapInArrow(_sum_batches, "user_idx int, sums binary")
    blocks = max(1, -(-counts.count() // BLOCK_USERS))
    block = F.pmod(F.xxhash64("user_idx"), F.lit(blocks))
    return sums.groupBy(block).applyInArrow(lambda rows: _solve(rows, reg), "id int, features array<float>")
