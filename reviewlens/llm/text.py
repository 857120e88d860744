"""Shared handling of document texts inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())

# Bytes of text that one step of a task works on; a longer document forms a step alone.
STEP_BYTES = 4 << 20


def id_and_text(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id`` and ``text`` (null: empty) alone, so that other columns never clash."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def id_share(parts: int) -> Column:
    """Stable share of a document: crc32 of its id as text, modulo ``parts`` (no id: 0)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def steps(batches: Iterator[pa.RecordBatch], limit: int = STEP_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into slices of about ``limit`` text bytes, with their texts as UTF-8."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start), texts.slice(start, end - start).to_pylist()
