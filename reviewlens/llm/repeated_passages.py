"""Passages that repeat across a corpus, byte for byte, found with Burrows-Wheeler transforms.

Every string of ``LENGTH`` bytes contains one anchor: of its 32-byte substrings, the first
with the least hash.  Equal strings have equal anchors at equal places, so strings need
only be compared where anchors repeat, and the corpus splits by anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.checkpoints import work_dir
from reviewlens.llm.text import id_and_text, steps

LENGTH = 100
ANCHOR = 32
# Surroundings of anchors that one task compares; an anchor with more is split by string.
TASK_CONTEXTS = 16_384
# Text bytes hashed at a time: each takes about a hundred bytes of memory.
HASHED_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


class RollingHash:
    """Hashes of any substrings of one byte string, from sums of powers modulo 2**64."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, _BASE, np.uint64)
        inverse = np.full(len(data) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.cumprod(inverse)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * np.cumprod(powers)[:-1])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.inverse[start]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(29))


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of strings that share an anchor: text number, first and last start, anchor and surroundings' hashes."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    rolling = RollingHash(data)
    places = np.arange(len(data) - ANCHOR + 1)
    hashes = rolling.of(places, places + ANCHOR)
    # The upper half orders anchors, the lower one tells the place: the first of equals is least.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    width, wanted = 1, LENGTH - ANCHOR + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[: width - wanted], least[wanted - width :])
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    valid = np.flatnonzero(np.arange(len(least)) + LENGTH <= (starts + sizes)[owner])
    if not len(valid):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    at = (least[valid] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 0) | (np.diff(owner[valid]) != 0)]))
    first, last = valid[new], valid[np.append(new[1:], len(valid)) - 1]
    place = at[new]
    around = rolling.of(first, last + LENGTH) + (place - first).astype(np.uint64) * np.uint64(0x632BE59BD9B4E019)
    text = owner[first]
    return text, first - starts[text], last - starts[text], hashes[place].view(np.int64), around.view(np.int64)


def _anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in steps(batches, HASHED_BYTES):
        text, first, last, anchor, around = anchors(texts)
        yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(text)), "first": first, "last": last, "anchor": anchor, "around": around})


def repeat_classes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of a cyclic text in suffix order, and for each the class of its next ``length`` symbols.

    Symbols are whole numbers from 0 to 511.
    Breadth-first from the empty string, each known string's interval in the transform is
    extended backwards by every symbol before it.  Where an extended interval ends, two
    neighbours have a common prefix of the current length; lengths come in rising order, so
    the first find is right, and only finds are extended further.  After ``length`` rounds,
    the ends not found lie inside runs of equal strings.
    """
    n = len(text)
    # Seven symbols fit in one number; each pass then joins the ranks of neighbouring strings.
    key, width = text, 7
    for i in range(1, width):
        key = (key << 9) | np.roll(text, -i)
    while True:
        order = np.argsort(key)
        if width >= length:
            break
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[False], ranked[1:] != ranked[:-1]]))
        key = rank * n + np.roll(rank, -width)
        width *= 2
    symbols = text.astype(np.uint16)
    back = np.empty(n, np.int32)
    back[np.argsort(symbols[order - 1], kind="stable")] = np.arange(n, dtype=np.int32)
    symbol = np.sort(symbols, kind="stable")
    starts = np.concatenate([[True], symbol[1:] != symbol[:-1]])
    ended = np.zeros(n + 1, bool)
    ended[[0, n]] = True
    low, high, owner = np.array([0], np.int32), np.array([n], np.int32), np.empty(n, np.int32)
    for _ in range(length):
        if not len(low):
            break
        sizes = high - low
        shift = low - np.cumsum(sizes, dtype=np.int32) + sizes
        inside = np.arange(sizes.sum(), dtype=np.int32) + np.repeat(shift, sizes)
        target = back[inside]
        owner[target] = np.repeat(np.arange(len(low), dtype=np.int32), sizes)
        target.sort()
        whose = owner[target]
        cut = np.flatnonzero((target[1:] != target[:-1] + 1) | (whose[1:] != whose[:-1]) | starts[target[1:]]) + 1
        low, high = target[np.concatenate([[0], cut])], target[np.append(cut, len(target)) - 1] + 1
        fresh = ~ended[high]
        low, high = low[fresh], high[fresh]
        ended[high] = True
    return order, np.cumsum(ended[:-1])


def _later_copies(group: pa.Table) -> pa.Table:
    """Strings of these surroundings that also start earlier, as runs of starts."""
    texts = [t.as_py() for t in group.column("context")]
    sizes = np.array([len(t) + 1 for t in texts])
    text = np.frombuffer(b"".join(b"\0" + t for t in texts), np.uint8).astype(np.int64) + 1
    begins = np.cumsum(sizes) - sizes
    text[begins] = 0
    order, classes = repeat_classes(text, LENGTH)
    owner = np.repeat(np.arange(len(texts)), sizes)[order]
    start = order - begins[owner] - 1
    inside = np.flatnonzero((start >= 0) & (start + LENGTH <= sizes[owner] - 1))
    owner, start, classes = owner[inside], start[inside], classes[inside]
    doc = group.column("doc_id").to_numpy()[owner]
    start = start + group.column("first").to_numpy()[owner]
    rows = np.lexsort((start, doc, classes))
    later = rows[1:][np.diff(classes[rows]) == 0]
    return pa.table({"doc_id": doc[later], "first": start[later], "last": start[later]})


def _context_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in steps(batches):
        rows = [
            (doc, run["anchor"], run["first"], text[run["first"] : run["last"] + LENGTH])
            for doc, text, runs in zip(batch.column("doc_id").to_pylist(), texts, batch.column("runs").to_pylist(), strict=True)
            for run in runs
        ]
        names, kinds = ("doc_id", "anchor", "first", "context"), (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = list(zip(*rows, strict=True)) or [()] * 4
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in steps(batches):
        rows = []
        for text, runs in zip(texts, batch.column("runs"), strict=True):
            kept, removed, spans, at = hashlib.sha256(), 0, 0, 0
            if runs.is_valid:
                first = runs.values.field("first").to_numpy()
                end = runs.values.field("last").to_numpy() + LENGTH
                order = np.argsort(first, kind="stable")
                first, reach = first[order], np.maximum.accumulate(end[order])
                new = np.flatnonzero(np.concatenate([[True], first[1:] > reach[:-1]]))
                for a, b in zip(first[new].tolist(), reach[np.append(new[1:], len(reach)) - 1].tolist(), strict=True):
                    kept.update(text[at:a])
                    removed, spans, at = removed + b - a, spans + 1, b
            kept.update(text[at:])
            rows.append((len(text), removed, spans, kept.hexdigest()))
        yield pa.record_batch([batch.column("doc_id"), *(pa.array(c) for c in zip(*rows, strict=True))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_runs(spark: SparkSession, docs: DataFrame, task_contexts: int = TASK_CONTEXTS) -> DataFrame:
    """``(doc_id, first, last)``: starts of all 100-byte strings that also start earlier.

    Earlier is in a document of smaller id, or before in the same one.
    """
    folder = work_dir(spark, "passages")
    texts = id_and_text(docs).where("doc_id is not null")
    found = texts.mapInArrow(_anchor_batches, "doc_id bigint, first bigint, last bigint, anchor bigint, around bigint")
    repeated = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found.join(repeated, "anchor").write.parquet(f"{folder}/anchors")
    found = spark.read.parquet(f"{folder}/anchors")

    # Equal surroundings: all strings in later ones are repeats.  The first ones are compared.
    leads = found.groupBy("anchor", "around").agg(F.min(F.struct("doc_id", "first", "last")).alias("lead"))
    leads.write.parquet(f"{folder}/leads")
    leads = spark.read.parquet(f"{folder}/leads")
    same = found.join(leads, ["anchor", "around"]).where("doc_id <> lead.doc_id or first <> lead.first").select("doc_id", "first", "last")

    several = leads.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    open_leads = leads.join(several, "anchor").select("anchor", "lead.*")
    runs = open_leads.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("runs"))
    texts.join(runs, "doc_id").mapInArrow(_context_batches, "doc_id bigint, anchor bigint, first bigint, context binary").join(
        several, "anchor"
    ).write.parquet(f"{folder}/contexts")
    contexts = spark.read.parquet(f"{folder}/contexts")
    tasks = 1 + 2 * contexts.count() // task_contexts
    compared = (
        contexts.where(F.col("n") <= task_contexts)
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks)).alias("task"))
        .applyInArrow(_later_copies, "doc_id bigint, first bigint, last bigint")
    )
    # Surroundings of a very frequent anchor: one row for each string, its first place by aggregation.
    strings = contexts.where(F.col("n") > task_contexts).select(
        "doc_id", "first", F.posexplode(F.transform(F.sequence(F.lit(1), F.length("context") - LENGTH + 1), lambda i: F.md5(F.substring("context", i, LENGTH)))).alias("at", "string")
    ).select("string", "doc_id", (F.col("first") + F.col("at")).alias("first"))
    earliest = strings.groupBy("string").agg(F.min(F.struct("doc_id", "first")).alias("lead"))
    frequent = strings.join(earliest, "string").where("doc_id <> lead.doc_id or first <> lead.first").select("doc_id", "first", F.col("first").alias("last"))
    return same.unionAll(compared).unionAll(frequent)


def without_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """What stays of each document once every passage is kept only where it first occurs.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of the UTF-8 bytes: those
    covered by a 100-byte string that also starts earlier are removed.  Strings never cross
    documents and are judged on the input.  Texts under 100 bytes and documents without an id
    keep everything.  Ids are expected to be unique.
    """
    runs = repeated_runs(spark, docs).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    joined = id_and_text(docs).join(runs, "doc_id", "left")
    return joined.mapInArrow(_cut_batches, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
