"""Embedding whitening from exact integer statistics.

Vector entries become integers.  The bits of one dimension over many rows are packed into
machine words, one row of words for each bit position (a plane).  Two planes joined by AND
and counted give how many rows have both bits, and these counts, weighted by powers of two,
add up to the exact cross-product of two dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1024
ORIGIN = 100_000
# Integer entries beyond this size count as this size.
LIMIT = 1 << 50
COMPONENTS = 8

# Rows whose planes are compared at once.
BLOCK_ROWS = 1 << 14
_WORD = 64
_LONG = 1 << 63


def integer_entries(values: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(values.astype(np.float64) * STEPS), -LIMIT, LIMIT).astype(np.int64) + ORIGIN


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of ``x`` of the products of every two columns, as Python integers."""
    rows, dims = x.shape
    least = x.min(axis=0)
    shifted = np.zeros((dims, -(-rows // _WORD) * _WORD), np.uint64)
    shifted[:, :rows] = (x - least).T
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.stack([np.packbits((shifted >> np.uint64(b)).astype(np.uint8) & 1, axis=1) for b in range(bits)], axis=1)
    planes = planes.reshape(dims * bits, -1).view(np.uint64)
    both = np.zeros((len(planes), len(planes)), np.int64)
    for n, plane in enumerate(planes):
        both[n, n:] = both[n:, n] = np.bitwise_count(planes[n:] & plane).sum(axis=1, dtype=np.int64)
    # Sums that could pass 64 bits are added as Python integers.
    exact = np.int64 if 2 * bits + rows.bit_length() < 63 else object
    weights = np.array([1 << b for b in range(bits)], exact)
    products = (both.reshape(dims, bits, dims, bits).astype(exact) * weights[:, None, None] * weights).sum(axis=(1, 3)).astype(object)
    sums, least = x.sum(axis=0, dtype=object), least.astype(object)
    # With y = x - least: sum(x x') = sum(y y') + least sum(x)' + sum(x) least' - rows least least'.
    return products + np.outer(least, sums) + np.outer(sums, least) - rows * np.outer(least, least)


def _vectors(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """A batch's usable rows with their integer entries, vectors of one length at a time."""
    vectors = batch.column("embedding")
    entries = pc.list_flatten(vectors)
    owners = pc.list_parent_indices(vectors).to_numpy()
    wrong = owners[~pc.fill_null(pc.is_finite(entries), False).to_numpy(zero_copy_only=False)]
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).copy()
    lengths[wrong] = 0
    values = entries.to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        own = lengths == length
        yield batch.filter(pa.array(own)), integer_entries(values[own[owners]]).reshape(-1, length)


def _scatter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector length's cross-products over one task; the last dimension is the constant 1."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, x in _vectors(batch):
            for at in range(0, len(x), BLOCK_ROWS):
                part = x[at : at + BLOCK_ROWS]
                total = np.zeros((x.shape[1] + 1,) * 2, object)
                total[:-1, :-1] = cross_products(part)
                total[-1, :-1] = part.sum(axis=0, dtype=object)
                total[-1, -1] = len(part)
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + total
    for length, total in totals.items():
        i, j = np.tril_indices(length + 1)
        sums = pa.array([Decimal(int(value)) for value in total[i, j]], pa.decimal128(38))
        yield pa.record_batch({"length": np.full(len(i), length, np.int32), "i": i.astype(np.int32), "j": j.astype(np.int32), "total": sums})


class Whitening(NamedTuple):
    """Components of the vectors of one length; ``scales`` is infinite where there is no variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    scales: np.ndarray
    explained: np.ndarray

    @classmethod
    def fit(cls, totals: np.ndarray, components: int) -> Whitening:
        """From the lower triangle of exact cross-products, where the last row is that of the constant 1."""
        n, sums = int(totals[-1, -1]), totals[-1, :-1]
        centred = n * totals[:-1, :-1] - np.outer(sums, sums)
        covariance = np.array([[int(value) / n**2 for value in row] for row in centred])
        values, vectors = np.linalg.eigh(covariance, UPLO="L")
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        trace = np.trace(covariance)
        varied = values > max(trace, 0) * len(sums) * np.finfo(float).eps
        scales = np.sqrt(np.where(varied, values, np.inf))
        return cls(n, sums, vectors, scales, np.where(varied, values, 0) / (trace or 1))

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n * x - S``, exact."""
        small = self.n * int(np.abs(x).max(initial=0)) < _LONG // 2
        return x * self.n - self.sums.astype(np.int64) if small else x.astype(object) * self.n - self.sums

    def whitened(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations / self.n).astype(np.float64) @ self.axes / self.scales


def _squared_lengths(deviations: np.ndarray) -> pa.Array:
    """Exact sums of squares; null where one does not fit 64 bits."""
    most = int(np.abs(deviations).max(initial=0))
    if most**2 * deviations.shape[1] < _LONG:
        return pa.array(np.einsum("ij,ij->i", deviations, deviations).astype(np.int64))
    sums = (deviations.astype(object) ** 2).sum(axis=1)
    return pa.array([value if value < _LONG else None for value in map(int, sums)], pa.int64())


def _moment_batches(batches: Iterator[pa.RecordBatch], models: dict[int, Whitening]) -> Iterator[pa.RecordBatch]:
    """Sums of products of every two whitened components over one task."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, x in _vectors(batch):
            model = models[x.shape[1]]
            white = model.whitened(model.deviations(x))
            totals[x.shape[1]] = totals.get(x.shape[1], 0) + white.T @ white
    for length, total in totals.items():
        i, j = np.indices(total.shape, np.int32)
        yield pa.record_batch({"length": np.full(total.size, length, np.int32), "i": i.ravel(), "j": j.ravel(), "total": total.ravel()})


def _whitened_batches(batches: Iterator[pa.RecordBatch], models: dict[int, Whitening], errors: dict[int, float]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, x in _vectors(batch):
            model = models[x.shape[1]]
            deviations = model.deviations(x)
            white = model.whitened(deviations)
            count = white.shape[1]
            owners = pa.array(np.repeat(np.arange(len(x)), count))
            unvaried = np.tile(np.isinf(model.scales), len(x))
            yield pa.record_batch(
                {
                    "vec_id": rows.column("vec_id").take(owners),
                    "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
                    "n": np.full(white.size, model.n),
                    "deviation": _squared_lengths(deviations).take(owners),
                    "whitened": pa.array(white.ravel(), mask=unvaried),
                    "explained": np.tile(model.explained, len(x)),
                    "identity_error": np.full(white.size, errors[x.shape[1]]),
                }
            )


def _matrices(sums: DataFrame) -> dict[int, np.ndarray]:
    """Matrices by vector length from their summed cells: as large as the vectors are long, whatever the rows."""
    cells: dict[int, dict[tuple[int, int], object]] = {}
    for row in sums.groupBy("length", "i", "j").agg(F.sum("total").alias("total")).collect():
        cells.setdefault(row.length, {})[row.i, row.j] = row.total
    found = {}
    for length, cell in cells.items():
        found[length] = np.zeros((max(i for i, _ in cell) + 1,) * 2, object)
        for at, total in cell.items():
            found[length][at] = int(total) if isinstance(total, Decimal) else total
    return found


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Coordinates of every vector on the leading principal components, each scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of numbers); other columns are ignored.
    An entry ``c`` becomes the integer ``floor(1024 c) + 100000``.  Vectors that are null, empty or
    hold null or non-finite entries give no rows; vectors of different lengths are whitened apart.
    Returns a row for each vector and component: ``n``, the vectors fitted; ``deviation``, the exact
    sum of squares of ``n x - sum(x)`` (null beyond 64 bits); ``whitened``; ``explained``, the
    component's share of the variance; and ``identity_error``, how far the covariance of the whitened
    vectors is from the identity at most.  A component without variance has a null ``whitened``.
    Repeated rows count each and are returned each.
    """
    found = vectors.select("vec_id", "embedding")
    scatter = found.select("embedding").mapInArrow(_scatter_batches, "length int, i int, j int, total decimal(38,0)")
    models = {length: Whitening.fit(totals, components) for length, totals in _matrices(scatter).items()}
    moments = found.select("embedding").mapInArrow(partial(_moment_batches, models=models), "length int, i int, j int, total double")
    errors = {}
    for length, total in _matrices(moments).items():
        varied = np.isfinite(models[length].scales)
        off = total.astype(np.float64) / models[length].n - np.eye(len(total))
        errors[length] = float(np.abs(off[np.ix_(varied, varied)]).max(initial=0))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return found.mapInArrow(partial(_whitened_batches, models=models, errors=errors), schema)
