"""Draw the documents that resemble a target collection most, by importance resampling.

Texts are split into words by a pattern, with each word's place.  A feature is a run of
neighbouring words, found from the places of its first and last word, and falls into a
bucket by checksum.  How much commoner a bucket is in the target than in the corpus is its
gain; a document weighs the sum of its features' gains, and noise turns the highest
weights into a random draw in proportion to them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from reviewlens.checkpoints import work_dir
from reviewlens.llm.text import LOWER_ASCII, id_and_text, steps

# ASCII letters and digits and all other characters beyond ASCII make words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_GAP = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024

# Bytes of text that are split at once.
PART_BYTES = 1 << 16
# Position of a row within its partition, in the low bits of a generated id.
_POSITION_BITS = 33


def _parts(text: bytes) -> Iterator[bytes]:
    """Cut a text between words into parts of about ``PART_BYTES``."""
    at = 0
    while len(text) - at > PART_BYTES:
        gap = _GAP.search(text, at + PART_BYTES)
        if gap is None:
            break
        yield text[at : gap.end()]
        at = gap.end()
    yield text[at:]


def feature_buckets(text: bytes, split: Split, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """How many words a text has, and the bucket of every run of up to ``longest`` of them."""
    words, found, tail = 0, [], b""
    for part in _parts(text.translate(LOWER_ASCII)):
        # The words before a cut are looked at again, for the runs that cross it.
        part = tail + part
        read = PreTokenizedString(part.decode())
        split.pre_tokenize(read)
        places = [place for _, place, _ in read.get_splits("original", "byte")]
        known = min(longest - 1, words)
        words += len(places) - known
        for size in range(1, longest + 1):
            for (start, _), (_, end) in zip(places[max(0, known - size + 1) :], places[max(known, size - 1) :], strict=False):
                run = part[start:end]
                found.append(zlib.crc32(run if size == 1 else _GAP.sub(b" ", run)) % buckets)
        tail = part[places[-min(longest - 1, len(places))][0] :] if longest > 1 and places else b""
    return words, np.array(found, np.int32)


def _bucket_batches(batches: Iterator[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    split = Split(Regex(WORD), "removed", invert=True)
    for batch, texts in steps(batches):
        found = [feature_buckets(text, split, longest, buckets) for text in texts]
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array([words for words, _ in found], pa.int64()),
                "features": pa.array([features.tobytes() for _, features in found], pa.binary()),
            }
        )


def _count_batches(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for features in batch.column("features"):
            counts += np.bincount(np.frombuffer(features.as_buffer(), np.int32), minlength=buckets)
    filled = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": filled, "n": counts[filled]})


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket, over all texts."""
    parts = features.select("features").mapInArrow(partial(_count_batches, buckets=buckets), "bucket bigint, n bigint")
    found = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, smoothed by one."""
    ratio = (target + 1) * (corpus.sum() + len(corpus)) / ((corpus + 1) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weight_batches(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.frombuffer(features.as_buffer(), np.int32) for features in batch.column("features")]
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_words": batch.column("n_words"),
                "n_features": pa.array(list(map(len, found)), pa.int64()),
                "weight": pa.array([int(gains[features].sum()) for features in found], pa.int64()),
            }
        )


def numbered(rows: DataFrame, folder: str, *order) -> DataFrame:
    """``rows`` with their ``place`` from 1 in ``order``, without gathering them in one task.

    The sorted rows are written once, tagged with their partition and place there; the sizes
    of the partitions, one row each, give the rest.
    """
    spark = rows.sparkSession
    rows.orderBy(*order).withColumn("_tag", F.monotonically_increasing_id()).write.parquet(folder)
    sorted_rows = spark.read.parquet(folder).withColumn("_part", F.shiftright("_tag", _POSITION_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sorted_rows.groupBy("_part").agg(F.count("*").alias("_size"))
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_tag").bitwiseAND((1 << _POSITION_BITS) - 1) + 1
    return sorted_rows.join(F.broadcast(starts), "_part").select(*rows.columns, place.alias("place"))


def resample(
    spark: SparkSession,
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    longest: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` of those with enough words.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text`` (null: empty); other columns are
    ignored.  Returns one row per document: ``doc_id``; ``n_features``; ``weight``, the sum of its
    features' gains (0 without any); ``score``, the weight with noise that depends on ``seed`` and the
    id alone; and ``rank``, from 1 by falling score, ties to the smaller id, null for documents that
    are not drawn.  Repeated rows count each; a null id counts as an empty one.  Without any target
    text the weights favour rare words.
    """
    folder = work_dir(spark, "importance")
    read = partial(_bucket_batches, longest=longest, buckets=buckets)
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Each text is split once; its buckets take a fraction of its size.
    id_and_text(docs).mapInArrow(read, f"doc_id {kind}, n_words bigint, features binary").write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    wanted = id_and_text(target.select(F.lit(0).alias("doc_id"), "text")).mapInArrow(read, "doc_id int, n_words bigint, features binary")
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    weighed = features.mapInArrow(partial(_weight_batches, gains=gains), f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share))))
    enough = F.col("n_words") >= least_words
    places = numbered(scored, f"{folder}/sorted", F.desc(enough), F.desc("score"), "doc_id")
    drawn = features.where(enough).count() * percent // 100
    return places.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
