"""A hashed maximum-entropy language model with a class-factored softmax.

A word's probability is that of its class given the words before it, times that of its
seat within the class given the same words.  Both softmax factors are log-linear in hashed
n-gram and skip features and are trained by gradient updates in parallel tasks whose
weights are averaged.  Frequent words have a seat of their own; the others of a class share
seats by hash.  Within a shared seat every word, however rare, is told apart by its own
counts after each group of preceding words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.checkpoints import work_dir
from reviewlens.llm.text import LOWER_ASCII, id_and_text, id_share, steps

CLASSES = 32
# Seats in each class; the last ones are shared by its less frequent words.
SEATS = 32
SHARED = 8
# Words among which the classes' own seats are given out, most frequent first.
CANDIDATES = 4096
# Word before, the one before that, both together, and the one three back.
TEMPLATES = 4
ROUNDS = 3
RATE = 0.15
MINIBATCH = 1 << 13
SMOOTHING = 0.1
# Groups of words, by hash, after which every word's occurrences are counted apart.  A block's
# counts share one number, 32 bits each.
GROUPS = 2
# Occurrences, spread evenly over the groups, that every word is taken to have besides its own.
EVEN = 4.0
# Stands for the end of a text; no word is empty.
END = b""

BLOCK = "block bigint, doc_ids array<bigint>, held_out array<boolean>, lengths array<int>, codes binary, hashes binary, kinds binary, words array<binary>, trained array<bigint>"


def _block_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as positions in a word list of their own block, with the block's training counts."""
    block = TaskContext.get().partitionId() << 32
    for batch, texts in steps(batches):
        words = [[*text.translate(LOWER_ASCII).split(), END] for text in texts]
        lengths = np.fromiter(map(len, words), np.int32, len(words))
        coded = pa.array(list(chain.from_iterable(words)), pa.binary()).dictionary_encode()
        codes = coded.indices.to_numpy()
        held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        tails = {tail: class_of(tail) for tail in {word[-2:] for word in distinct}}
        hashes = np.fromiter(map(zlib.crc32, distinct), "<u4", len(distinct))
        kinds = np.fromiter((tails[word[-2:]] for word in distinct), np.uint8, len(distinct))
        cells = codes.astype(np.int64) * GROUPS + groups_before(hashes, codes)
        trained = np.bincount(cells[~np.repeat(held, lengths)], minlength=len(distinct) * GROUPS)
        trained = (trained.reshape(-1, GROUPS) << 32 * np.arange(GROUPS)).sum(axis=1)
        planes = codes.astype("<i4").view(np.uint8).reshape(-1, 4).T  # equal bytes side by side take less room
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        yield pa.record_batch(
            [
                pa.array([block], pa.int64()),
                one(batch.column("doc_id")),
                one(batch.column("held_out")),
                one(pa.array(lengths)),
                *(pa.array([values.tobytes()], pa.binary()) for values in (planes, hashes, kinds)),
                one(coded.dictionary),
                one(pa.array(trained, pa.int64())),
            ],
            names=["block", "doc_ids", "held_out", "lengths", "codes", "hashes", "kinds", "words", "trained"],
        )
        block += 1


def class_of(word: bytes) -> int:
    """Words share a class by their last two bytes; the end of a text has its own."""
    return 1 + zlib.crc32(word[-2:]) % (CLASSES - 1) if word else 0


def groups_before(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Group of the word before each token; before the first word of a text stands an end."""
    return (hashes % GROUPS).astype(np.int64)[np.roll(codes, 1)]


def group_weight(n, after):
    """Weight of words after a group: their smoothed count, by how often they follow that group."""
    return (n + SMOOTHING) * (after + EVEN / GROUPS) / (n + EVEN)


@dataclass
class Vocabulary:
    """What both factors know of the words: seats, and smoothed counts by class and seat."""

    keys: np.ndarray  # sorted word keys that have a seat of their own
    seats: np.ndarray
    totals: np.ndarray
    tokens: int
    distinct: int
    weights: np.ndarray  # sums of the words' weights by class, seat and group of the word before

    @classmethod
    def build(cls, shared: list, frequent: list) -> Vocabulary:
        """From counts by class and shared seat, and the most frequent words in falling order."""
        tokens, distinct = np.zeros((2, CLASSES, SEATS), np.int64)
        weights = np.zeros((CLASSES, SEATS, GROUPS))
        for row in shared:
            kind, seat = divmod(row["group"], SHARED)
            place = kind, SEATS - SHARED + seat
            tokens[place], distinct[place], weights[place] = row["tokens"], row["distinct"], row["weights"]
        everything, kinds = int(tokens.sum()), int(distinct.sum())
        seats, taken = {}, np.zeros(CLASSES, np.int64)
        for row in frequent:
            kind, seat = divmod(row["group"], SHARED)
            key = row["hash"] * CLASSES + kind
            if taken[kind] < SEATS - SHARED and key not in seats:
                seats[key] = taken[kind]
                for table, own in ((tokens, row["n"]), (distinct, 1), (weights, np.array(row["weights"]))):
                    table[kind, taken[kind]] += own
                    table[kind, SEATS - SHARED + seat] -= own
                taken[kind] += 1
        keys = np.array(sorted(seats), np.int64)
        return cls(keys, np.array([seats[key] for key in keys.tolist()], np.int64), tokens + SMOOTHING * (distinct + 1), everything, kinds, weights + SMOOTHING / GROUPS)

    @property
    def buckets(self) -> int:
        """Hash buckets of a feature: a power of two that grows with the root of the vocabulary."""
        return 1 << max(10, int(self.distinct**0.5).bit_length())

    def seats_of(self, hashes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        shared = SEATS - SHARED + hashes % SHARED
        if not len(self.keys):
            return shared
        keys = hashes * CLASSES + kinds
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.seats[at], shared)

    def shares(self, kinds: np.ndarray, seats: np.ndarray, groups: np.ndarray, counts: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Words' probabilities within their seats: ``counts`` in all, ``after`` the given group.

        They add up to 1 over a seat's words and one unseen word.
        """
        # Two words with one hash can pass for each other, so a share could exceed 1.
        return np.minimum(group_weight(counts, after) / self.weights[kinds, seats, groups], 1)


@dataclass
class Factor:
    """One softmax of a run of tokens: the right answers, their prior scores and feature rows."""

    answers: np.ndarray
    priors: np.ndarray
    given: np.ndarray
    features: np.ndarray

    def chances(self, weights: np.ndarray, part: np.ndarray | slice) -> np.ndarray:
        """Probability of every answer for the tokens in ``part``."""
        scores = self.priors.take(self.given[part], axis=0)
        for row in self.features:
            scores += weights.take(row[part], axis=0)
        # Within these limits neither the powers nor their sum leave the range of the type.
        np.clip(scores, -80, 80, out=scores)
        np.exp(scores, out=scores)
        scores /= (scores @ np.ones(scores.shape[1], scores.dtype))[:, None]
        return scores


def _factors(row: dict, codes: np.ndarray, lengths: np.ndarray, words: Vocabulary) -> tuple[Factor, Factor]:
    """The tokens' classes given the words before them, and their seats given the class too."""
    hashes = np.frombuffer(row["hashes"].as_py(), "<u4").astype(np.int64)
    kinds = np.frombuffer(row["kinds"].as_py(), np.uint8).astype(np.int64)
    own, kind, seat = hashes[codes], kinds[codes], words.seats_of(hashes, kinds)[codes]
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)

    def back(by: int) -> np.ndarray:
        shifted = np.concatenate([np.full(by, -1), own[:-by]])[: len(own)]
        shifted[place < by] = -1  # before the start of the text
        return shifted

    before, second = back(1), back(2)
    contexts = (before, second, before * 31 + second, back(3))
    size = words.buckets

    def rows(level: int, salt: np.ndarray | int) -> np.ndarray:
        mixed = (((context + salt) * 0x9E3779B97F4A7C1 >> 24) % size for context in contexts)
        return np.stack([bucket + (level * TEMPLATES + n) * size for n, bucket in enumerate(mixed)]).astype(np.int32)

    by_class = words.totals.sum(axis=1)
    prior = lambda table: np.log(table / table.sum(axis=-1, keepdims=True)).astype(np.float32)
    return (
        Factor(kind, prior(by_class)[None, :], np.zeros_like(kind), rows(0, 0)),
        Factor(seat, prior(words.totals), kind, rows(1, (kind + 1) << 33)),
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    for batch in batches:
        for n in range(batch.num_rows):
            row = {name: batch.column(name)[n] for name in batch.schema.names}
            codes = np.frombuffer(row["codes"].as_py(), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()
            yield row, codes, row["lengths"].values.to_numpy().astype(np.int64)


def _learn(factor: Factor, part: np.ndarray, weights: np.ndarray, squares: np.ndarray) -> None:
    """One adaptive gradient step over the tokens in ``part``; rows that they do not touch stay."""
    error = factor.chances(weights, part)
    error[np.arange(len(part)), factor.answers[part]] -= 1
    error = error.astype(np.float64).ravel()
    size, width = len(weights) // (2 * TEMPLATES), weights.shape[1]
    for row in factor.features:
        own = row[part].astype(np.int64)
        first = own[0] // size * size  # a feature's buckets lie together
        cells = ((own - first) * width)[:, None] + np.arange(width)
        gradient = np.bincount(cells.ravel(), error, size * width).reshape(size, width).astype(np.float32)
        bucket = slice(first, first + size)
        squares[bucket] += gradient**2
        weights[bucket] -= RATE * gradient / np.sqrt(squares[bucket])


def _trained_batches(batches: Iterator[pa.RecordBatch], start) -> Iterator[pa.RecordBatch]:
    """Gradient steps over this task's training tokens; its weights and the tokens' number."""
    before, words = start.value
    weights, seen = before.copy(), 0
    squares = np.full_like(weights, 1.0)
    for row, codes, lengths in _rows(batches):
        factors = _factors(row, codes, lengths, words)
        learn = np.flatnonzero(~np.repeat(row["held_out"].values.to_numpy(zero_copy_only=False).astype(bool), lengths))
        for at in range(0, len(learn), MINIBATCH):
            for factor in factors:
                _learn(factor, learn[at : at + MINIBATCH], weights, squares)
        seen += len(learn)
    if seen:
        # Rows of the weight table go to several summing tasks, in half precision.
        parts = np.array_split(weights.astype(np.float16), TEMPLATES * 4)
        yield pa.record_batch({"part": np.arange(len(parts)), "tokens": np.full(len(parts), seen), "weights": pa.array([p.tobytes() for p in parts], pa.binary())})


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average one part's weights as they stream in, whatever the number of tasks."""
    total, tokens, part = 0.0, 0, None
    for batch in batches:
        part = batch.column("part")[:1]
        for seen, weights in zip(batch.column("tokens").to_pylist(), batch.column("weights"), strict=True):
            total = total + np.frombuffer(weights.as_py(), np.float16).astype(np.float64) * seen
            tokens += seen
    yield pa.record_batch({"part": part, "weights": pa.array([(total / tokens).astype(np.float32).tobytes()], pa.binary())})


def train_factors(blocks: DataFrame, words: Vocabulary, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of both factors after one pass over all training tokens, in ``rounds`` shares.

    Every round's tasks start from the average of the last one's weights.  The table has
    one row per feature bucket, so it grows with the root of the vocabulary (4 MB for
    four million words) and alone visits the driver.
    """
    weights = np.zeros((2 * TEMPLATES * words.buckets, CLASSES), np.float32)
    context = blocks.sparkSession.sparkContext
    for turn in range(rounds):
        share = blocks.where(F.pmod(F.xxhash64("block"), F.lit(rounds)) == turn).select("held_out", "lengths", "codes", "hashes", "kinds")
        tasks = share.mapInArrow(partial(_trained_batches, start=context.broadcast((weights, words))), "part bigint, tokens bigint, weights binary")
        found = sorted(tasks.groupBy("part").applyInArrow(_averaged, "part bigint, weights binary").collect())
        if found:
            weights = np.concatenate([np.frombuffer(row.weights, np.float32) for row in found]).reshape(weights.shape)
    return weights


def _scored_batches(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    weights, words = model.value
    for row, codes, lengths in _rows(batches):
        classes, seats = factors = _factors(row, codes, lengths, words)
        after = np.stack([row[f"after_{group}"].values.to_numpy() for group in range(GROUPS)], axis=1)
        groups = groups_before(np.frombuffer(row["hashes"].as_py(), "<u4"), codes)
        counts = after.sum(axis=1).astype(np.float64)[codes]
        base = np.log10((counts + SMOOTHING) / (words.tokens + SMOOTHING * (words.distinct + 1)))
        score = np.log10(words.shares(classes.answers, seats.answers, groups, counts, after[codes, groups]))
        for at in range(0, len(codes), MINIBATCH):
            part = slice(at, at + MINIBATCH)
            for factor in factors:
                answers = factor.answers[part]
                chance = factor.chances(weights, part)[np.arange(len(answers)), answers]
                score[part] += np.log10(np.maximum(chance, 1e-30))
        starts = np.cumsum(lengths) - lengths
        add = lambda values: np.add.reduceat(values, starts)
        yield pa.record_batch(
            {
                "doc_id": row["doc_ids"].values,
                "held_out": row["held_out"].values,
                "n_tokens": pa.array(lengths, pa.int64()),
                "n_known": pa.array(add((counts > 0).astype(np.int64)), pa.int64()),
                "train_tokens": pa.array(np.full(len(lengths), words.tokens), pa.int64()),
                "base_score": add(base),
                "score": add(score),
            }
        )


def score_documents(spark: SparkSession, docs: DataFrame, held_out_share: int = 10) -> DataFrame:
    """Log10 probability of every whole text, under the model and under plain word counts.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.  Tokens
    are words with A-Z lower-cased and one end.  Documents whose ``id_share(held_out_share)``
    is 0 are held out: scored like all others, never learnt from.  ``base_score`` uses the
    smoothed frequency of each token among the training tokens; an unseen word counts as
    one more kind of word in both scores.  A null or empty text is its end alone.

    Texts are written once as blocks of a few megabytes with a word list each.  A word's
    corpus counts are summed over the blocks that have it and sent back to each of them, so
    the shuffle carries distinct words of blocks, not tokens, and no vocabulary has to fit
    in one place.
    """
    folder = work_dir(spark, "entropy-model")
    texts = id_and_text(docs, (id_share(held_out_share) == 0).alias("held_out"))
    texts.mapInArrow(_block_batches, BLOCK).write.parquet(f"{folder}/blocks", compression="zstd")
    blocks = spark.read.parquet(f"{folder}/blocks")

    listed = blocks.select("block", F.posexplode(F.arrays_zip("words", "trained")).alias("place", "entry"))
    alike = Window.partitionBy("word")
    listed = listed.select("block", "place", F.col("entry.words").alias("word"), F.col("entry.trained").alias("trained"))
    tail = F.crc32(F.substring("word", -2, 2)) % (CLASSES - 1) + 1
    first = F.min("block").over(alike) == F.col("block")
    names = [f"after_{group}" for group in range(GROUPS)]
    after = [F.sum(F.shiftright("trained", 32 * group).bitwiseAND(0xFFFFFFFF)).over(alike).alias(name) for group, name in enumerate(names)]
    counted = listed.select(
        "block", "place", *after,
        F.when(first, F.when(F.length("word") == 0, 0).otherwise(tail) * SHARED + F.crc32("word") % SHARED).alias("group"),
        F.when(first, F.crc32("word")).alias("hash"),
    )
    counted.write.parquet(f"{folder}/counts", compression="zstd")
    counted = spark.read.parquet(f"{folder}/counts")

    n = F.aggregate(F.array(*names), F.lit(0).cast("bigint"), lambda total, own: total + own)
    known = counted.where("group is not null").select("group", "hash", *names, n.alias("n")).where("n > 0")
    weights = [group_weight(F.col("n"), F.col(name)) for name in names]
    shared = known.groupBy("group").agg(
        F.sum("n").alias("tokens"), F.count("*").alias("distinct"), F.array(*map(F.sum, weights)).alias("weights")
    ).collect()
    frequent = known.where("n > 1").select("group", "hash", "n", F.array(*weights).alias("weights"))
    frequent = frequent.orderBy(F.desc("n"), "hash", "group").limit(CANDIDATES).collect()
    words = Vocabulary.build(shared, frequent)
    model = spark.sparkContext.broadcast((train_factors(blocks, words), words))

    back = counted.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("place", *names))).alias("entries"))
    back = back.select("block", *(F.col(f"entries.{name}") for name in names))
    return blocks.drop("words", "trained").join(back, "block").mapInArrow(
        partial(_scored_batches, model=model),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )
