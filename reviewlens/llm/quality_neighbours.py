"""Text quality by a vote of the nearest labelled documents in a latent-semantic space."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from operator import ne
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.checkpoints import work_dir
from reviewlens.llm.text import LOWER_ASCII, id_and_text, steps

# Labelled documents that vote, at most; chosen by a hash of their id.
SAMPLE = 4096
DIMENSIONS = 48
NEIGHBOURS = 15
# Similarity counts by this power in the vote.
SHARPNESS = 8
THRESHOLD = 0.7

# Words and pairs of neighbouring words are terms by a hash of so many bits.
WORD_BITS = 17
WORD_TERMS = 1 << WORD_BITS
# Further terms tell a text's shape: runs of three character kinds, then word and line patterns.
KINDS = 12
GRAMS = KINDS**3
PATTERNS = 8
SHAPES = GRAMS + PATTERNS
# Texts whose terms are held at once.
TEXTS = 512

# Letters in lower case, digits and all non-ASCII bytes make words; the rest parts them.
_WORD_BYTES = bytes(low if low >= 128 or chr(low).isalnum() else 32 for low in LOWER_ASCII)


def _kind_table() -> np.ndarray:
    """Kind of each byte: letters, digits and spaces by group, common marks by themselves."""
    table = np.full(256, 11, np.uint16)
    table[ord("a") : ord("z") + 1] = 0
    table[128:] = 0
    table[ord("A") : ord("Z") + 1] = 1
    table[ord("0") : ord("9") + 1] = 2
    for kind, group in enumerate((" \t\r\v\f", "\n", ".,;:", "!?", "#$%&*", "|<>[]{}=_\\/", "-+()", "'\"@"), 3):
        for mark in group:
            table[ord(mark)] = kind
    return table


_KIND_OF = _kind_table()


def _patterns(text: bytes) -> list[float]:
    """How repetitive a text is: repeated neighbours, distinct words, triples and lines."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line]
    if not words:
        return [1.0] + [0.0] * (PATTERNS - 1)
    n = len(words)
    triples = len(set(zip(words, words[1:], words[2:], strict=False)))
    same = sum(map(bytes.__eq__, words, words[1:]))
    return [
        0.0,
        same / n,
        1 - len(set(words)) / n,
        1 - triples / max(1, n - 2) if n > 2 else 0.0,
        1 - len(set(lines)) / max(1, len(lines)),
        max(map(len, words)) > 60,
        min(1.0, 8 / n),
        min(4.0, len(text) / n / 8),
    ]


def shape_weights(texts: list[bytes]) -> np.ndarray:
    """One row per text: the root of each kind run's frequency over the whole text, then its patterns."""
    out = np.zeros((len(texts), SHAPES), np.float32)
    for row, text in zip(out, texts, strict=True):
        kinds = _KIND_OF[np.frombuffer(text, np.uint8)]
        if len(kinds) > 2:
            grams = np.bincount(kinds[:-2] * KINDS**2 + kinds[1:-1] * KINDS + kinds[2:], minlength=GRAMS)
            row[:GRAMS] = np.sqrt(grams / (len(kinds) - 2))
        row[GRAMS:] = _patterns(text)
    return out


def word_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words and word pairs of whole texts: how many each text has, their terms and their counts."""
    words = [text.translate(_WORD_BYTES).split() for text in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter(map(zlib.crc32, chain.from_iterable(words)), np.uint64, lengths.sum())
    rows = np.repeat(np.arange(len(texts)), lengths)
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    pairs = ((mixed[:-1] ^ hashes[1:]) * np.uint64(0xC2B2AE3D27D4EB4F))[rows[:-1] == rows[1:]]
    terms = (np.concatenate([mixed, pairs]) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    rows = np.concatenate([rows, rows[:-1][rows[:-1] == rows[1:]]])
    keys, counts = np.unique(rows << WORD_BITS | terms, return_counts=True)
    return np.bincount(keys >> WORD_BITS, minlength=len(texts)), (keys & (WORD_TERMS - 1)).astype(np.int32), counts.astype(np.int32)


class Terms(NamedTuple):
    """Weighted terms of some texts: each text's words in a row, and its shape."""

    sizes: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    shapes: np.ndarray

    def times(self, axes: np.ndarray) -> np.ndarray:
        """Products with each row of ``axes``, one row per text."""
        out = self.shapes @ axes[:, WORD_TERMS:].T
        filled = np.flatnonzero(self.sizes)
        if len(filled):
            starts = (np.cumsum(self.sizes) - self.sizes)[filled]
            for n, axis in enumerate(axes):
                out[filled, n] += np.add.reduceat(axis[self.words] * self.weights, starts)
        return out

    def summed(self, shares: np.ndarray) -> np.ndarray:
        """Sums of the texts' terms, one row for each column of ``shares``."""
        out = np.empty((shares.shape[1], WORD_TERMS + SHAPES), np.float32)
        out[:, WORD_TERMS:] = shares.T @ self.shapes
        for row, share in zip(out, shares.T, strict=True):
            row[:WORD_TERMS] = np.bincount(self.words, np.repeat(share, self.sizes) * self.weights, WORD_TERMS)
        return out


def weighted_terms(sizes: np.ndarray, words: np.ndarray, counts: np.ndarray, shapes: np.ndarray, rarity: np.ndarray) -> Terms:
    """Word terms count by the logarithm of their number and by their rarity; a text's words have length 1."""
    weights = ((1 + np.log(counts)) * rarity[words]).astype(np.float32)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    norms = np.sqrt(np.bincount(rows, weights**2, len(sizes)))
    return Terms(sizes, words, (weights / np.maximum(norms, 1e-9)[rows]).astype(np.float32), shapes)


class LatentSpace(NamedTuple):
    """Projection on the leading singular vectors of the centred term matrix."""

    rarity: np.ndarray
    axes: np.ndarray
    centre: np.ndarray

    @classmethod
    def fit(cls, terms: Terms, rarity: np.ndarray, dimensions: int, turns: int = 6) -> LatentSpace:
        """Find the singular vectors by subspace iteration."""
        n = len(terms.sizes)
        mean = terms.summed(np.full((n, 1), 1 / n, np.float32))
        centred = lambda shares: terms.summed(shares) - shares.sum(axis=0)[:, None] * mean
        basis = np.random.default_rng(0).standard_normal((n, min(n, dimensions + 8)))
        for _ in range(turns):
            basis = np.linalg.qr(basis)[0].astype(np.float32)
            axes = centred(basis)
            basis = terms.times(axes) - (axes @ mean.T).T
        values, vectors = np.linalg.eigh((axes @ axes.T).astype(np.float64))
        top = np.argsort(values)[::-1][:dimensions]
        top = top[values[top] > 1e-6 * max(values.max(), 1e-9)]
        axes = ((vectors[:, top] / np.sqrt(values[top])).T.astype(np.float32)) @ axes
        return cls(rarity, axes, (axes @ mean.T).T)

    def vectors(self, terms: Terms) -> np.ndarray:
        """Unit vectors, so that products are cosines; a text at the centre is the zero vector."""
        latent = terms.times(self.axes) - self.centre
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def text_vectors(self, texts: list[bytes]) -> np.ndarray:
        return self.vectors(weighted_terms(*word_counts(texts), shape_weights(texts), self.rarity))


def vote(vectors: np.ndarray, voters: np.ndarray, labels: np.ndarray, neighbours: int) -> np.ndarray:
    """Share of label 1 among the nearest voters, each weighted by its similarity."""
    cosines = vectors @ voters.T
    k = min(neighbours, len(voters))
    nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    weights = np.clip(np.take_along_axis(cosines, nearest, axis=1), 1e-6, 1.0) ** SHARPNESS
    return np.clip((weights * labels[nearest]).sum(axis=1) / weights.sum(axis=1), 0.0, 1.0)


def _parts(texts: list[bytes]) -> Iterator[list[bytes]]:
    return (texts[at : at + TEXTS] for at in range(0, len(texts), TEXTS))


def _frequency_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of this task's texts each word term stands; the last entry counts the texts."""
    found = np.zeros(WORD_TERMS + 1, np.int64)
    for _, texts in steps(batches):
        for part in _parts(texts):
            found[:-1] += np.bincount(word_counts(part)[1], minlength=WORD_TERMS)
        found[-1] += len(texts)
    terms = np.flatnonzero(found)
    yield pa.record_batch({"term": terms, "n": found[terms]})


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Logarithm of the inverse document frequency of every word term, over all documents."""
    counted = id_and_text(docs).mapInArrow(_frequency_batches, "term bigint, n bigint")
    found = counted.groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    texts = np.zeros(WORD_TERMS + 1)
    texts[found["term"].to_numpy(np.int64)] = found["n"]
    return np.log((texts[-1] + 1) / (texts[:-1] + 1)).astype(np.float32)


def _term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in steps(batches):
        sizes, words, counts = word_counts(texts)
        ends = np.cumsum(sizes)[:-1]
        cut = lambda values: pa.array([part.tobytes() for part in np.split(values, ends)], pa.binary())
        shapes = pa.array([row.tobytes() for row in shape_weights(texts)], pa.binary())
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "label": batch.column("label"), "shapes": shapes, "words": cut(words), "counts": cut(counts)})


def _fit_batches(batches: Iterator[pa.RecordBatch], rarity: np.ndarray, dimensions: int) -> Iterator[pa.RecordBatch]:
    """The latent space and the voters' places in it, from the terms of all voters, sorted by id."""
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    found = pa.Table.from_batches(batches)
    ids = found["doc_id"].to_pylist()
    found = found.filter(pa.array([True, *map(ne, ids, ids[1:])]))  # one row of a repeated id
    joined = lambda name, kind: np.frombuffer(b"".join(found[name].to_pylist()), kind)
    sizes = pc.binary_length(found["words"]).to_numpy() // 4
    terms = weighted_terms(sizes, joined("words", np.int32), joined("counts", np.int32), joined("shapes", np.float32).reshape(len(found), SHAPES), rarity)
    space = LatentSpace.fit(terms, rarity, dimensions)
    # One row for each dimension keeps rows small on their way to the driver and back.
    voters = [column.astype(np.float32).tobytes() for column in space.vectors(terms).T]
    axes = [axis.astype(np.float16).tobytes() for axis in space.axes]
    labels = [found["label"].to_numpy().astype(np.int8).tobytes()] * len(axes)
    yield pa.record_batch({"place": np.arange(len(axes), dtype=np.int32), "axis": axes, "centre": space.centre.ravel().astype(np.float64), "voters": voters, "labels": labels})


def _score_batches(batches: Iterator[pa.RecordBatch], model, neighbours: int, keep: list[str]) -> Iterator[pa.RecordBatch]:
    space, voters, labels = model.value
    for batch, texts in steps(batches):
        scores = [vote(space.text_vectors(part), voters, labels, neighbours) for part in _parts(texts)]
        yield pa.record_batch([*(batch.column(c) for c in keep), pa.array(np.concatenate(scores).astype(np.float64))], names=[*keep, "score"])


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    sample: int = SAMPLE,
    dimensions: int = DIMENSIONS,
    neighbours: int = NEIGHBOURS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """``(doc_id, score, predicted)`` of every document; higher means label 1 is likelier.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other rows are ignored).  At most
    ``sample`` labelled documents, chosen by a hash of their id, span the latent space
    and vote.  Its terms are the words and word pairs of whole texts, weighted by their
    rarity among all documents, and the texts' shape.  The space and the voters are the
    only broadcast, of a fixed size.  Only the text counts.  Every document is compared with all voters in blocks.
    ``predicted`` is 1 from ``threshold`` on.  Without any label all scores are 0.5.
    """
    spark = docs.sparkSession
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, label int, shapes binary, words binary, counts binary"
    terms = id_and_text(docs).join(F.broadcast(chosen), "doc_id").mapInArrow(_term_batches, schema)
    # The sample is bounded, so one task can fit the space; the driver only passes the result on.
    one_task = terms.repartition(1).sortWithinPartitions("doc_id", "shapes", "words", "counts")
    rarity = word_rarity(docs)
    fit = partial(_fit_batches, rarity=rarity, dimensions=dimensions)
    fitted = one_task.mapInArrow(fit, "place int, axis binary, centre double, voters binary, labels binary")
    fitted.repartition(dimensions, "place").write.parquet(folder := work_dir(spark, "quality_space"))
    rows = sorted(spark.read.parquet(folder).toLocalIterator(), key=lambda row: row.place)
    if not rows:
        return docs.select("doc_id", F.lit(0.5).alias("score"), F.lit(int(threshold <= 0.5)).alias("predicted"))
    stacked = lambda name, kind: np.stack([np.frombuffer(row[name], kind) for row in rows])
    space = LatentSpace(rarity, stacked("axis", np.float16), np.array([row.centre for row in rows], np.float32))
    model = spark.sparkContext.broadcast((space, stacked("voters", np.float32).T, np.frombuffer(rows[0].labels, np.int8)))
    scored = id_and_text(docs).mapInArrow(
        partial(_score_batches, model=model, neighbours=neighbours, keep=["doc_id"]), f"doc_id {kind}, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
