"""Pack tokenised documents into training sequences by bounded-space best fit."""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.checkpoints import work_dir
from reviewlens.llm.text import LOWER_ASCII, id_and_text, steps
from reviewlens.llm.token_counts import byte_letters

CAPACITY = 4096
END_ID = 1
OPEN_BINS = 512
# Pieces that one task packs; only their lengths are moved.
TASK_PIECES = 32_768
# Distinct words whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000

# Words on which Unicode normalisation has no effect, so that they go to the merges directly.
PLAIN = regex.compile("[!-~\u00a1-\u00ac\u00ae-\u00ff]+")


class WordIds:
    """Token ids of texts, with each distinct word encoded once.

    For vocabularies that drop white space and case, split words by a pattern and mark
    each part's end: a text's ids are those of its words in turn.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[bytes, bytes] = {}
        spec = json.loads(tokenizer_json)
        self.parts = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        vocabulary, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        # The same merges over parts that stand ready between spaces.
        self.merges = Tokenizer.from_str(json.dumps(spec | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}))
        self.merges.model._resize_cache(0)

    def _learn(self, words: list[bytes]) -> None:
        plain, counts, parts, other = [], [], [], []
        for word in words:
            text = word.decode()
            if not PLAIN.fullmatch(text) or "<|" in text:
                other.append(word)
                continue
            own = [text.lower()] if text.isalpha() else self.parts(text.lower())
            plain.append(word)
            counts.append(len(own))
            parts += own
        for word, found in zip(other, self.tokenizer.encode_batch_fast([w.decode() for w in other], add_special_tokens=False), strict=True):
            self.known[word] = array("I", found.ids).tobytes()
        if not plain:
            return
        lines = [" ".join(parts[at : at + 1000]).encode().decode("latin-1") for at in range(0, len(parts), 1000)]
        lines = [line if line.isascii() else line.translate(self.letters | {32: " "}) for line in lines]
        ids = np.concatenate([np.array(found.ids, "<u4") for found in self.merges.encode_batch_fast(lines, add_special_tokens=False)])
        bounds = np.concatenate([[0], 4 * (np.flatnonzero(self.ends[ids]) + 1)])[np.cumsum([0, *counts])].tolist()
        whole = ids.tobytes()
        self.known.update((word, whole[a:b]) for word, a, b in zip(plain, bounds, bounds[1:], strict=False))

    def texts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        words = [text.split() if b"<|" in text else text.translate(LOWER_ASCII).split() for text in texts]
        coded = pa.array(list(chain.from_iterable(words)), pa.binary()).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = distinct
        self._learn(new)
        ids = [self.known[w] for w in distinct]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        each = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<u4")))
        codes = coded.indices.to_numpy()
        total = np.concatenate([[0], np.cumsum(np.diff(ends)[codes])]) if len(codes) else np.zeros(1, np.int64)
        bounds = total[np.cumsum([0, *map(len, words)])]
        return each.take(coded.indices).flatten().to_numpy(), np.diff(bounds)


_vocabularies: dict[str, WordIds] = {}


def _piece_batches(batches: Iterator[pa.RecordBatch], tokenizer, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    key = str(hash(tokenizer.value))
    if key not in _vocabularies:
        _vocabularies[key] = WordIds(tokenizer.value)
    end, size = np.array([end_id], "<u4").tobytes(), 4 * capacity
    for batch, texts in steps(batches):
        owner, piece, start, length, crc = [], [], [], [], []
        flat, counts = _vocabularies[key].texts(texts)
        flat, bounds = flat.astype("<u4", copy=False).tobytes(), np.cumsum([0, *(4 * counts)]).tolist()
        for i, (first, last) in enumerate(zip(bounds, bounds[1:], strict=False)):
            ids = flat[first:last] + end
            for n, at in enumerate(range(0, len(ids), size)):
                part = ids[at : at + size]
                owner.append(i)
                piece.append(n)
                start.append(at // 4)
                length.append(len(part) // 4)
                crc.append(zlib.crc32(part))
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id").take(pa.array(owner, pa.int64())),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64()),
            }
        )


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's ids and one end id, cut at ``capacity``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    return id_and_text(docs).mapInArrow(
        partial(_piece_batches, tokenizer=tokenizer, capacity=capacity, end_id=end_id),
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint",
    )


class BestFit:
    """Open sequences by free space: bit ``f`` of ``free`` is set if one with ``f`` places left is open."""

    def __init__(self, capacity: int, open_bins: int):
        self.capacity, self.open_bins = capacity, open_bins
        self.free, self.bins, self.count, self.made = 0, [[] for _ in range(capacity + 1)], 0, 0

    def _take(self, space: int) -> int:
        found = self.bins[space].pop()
        if not self.bins[space]:
            self.free ^= 1 << space
        self.count -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece: the fullest open sequence that it fits.

        If none fits, a new one opens; at the bound, the fullest closes first.
        """
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.count == self.open_bins:
                self._take((self.free & -self.free).bit_length() - 1)
            space, sequence = self.capacity, self.made
            self.made += 1
        left = space - length
        if left:
            self.bins[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
        return sequence, self.capacity - space


def _pack_batches(batches: Iterator[pa.RecordBatch], capacity: int, open_bins: int) -> Iterator[pa.RecordBatch]:
    packer = BestFit(capacity, open_bins)
    first = TaskContext.get().partitionId() << 40
    for batch in batches:
        placed = np.array([packer.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
        yield pa.record_batch(
            [*batch.columns, pa.array(first + placed[:, 0]), pa.array(placed[:, 1])],
            names=[*batch.schema.names, "sequence_id", "offset"],
        )


def pack_sequences(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    open_bins: int = OPEN_BINS,
    task_pieces: int = TASK_PIECES,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32`` and its place,
    ``sequence_id`` and ``offset`` (gapless from 0).  Only documents longer than a
    sequence are cut.  The tokens stay where they are: lengths alone are dealt to
    packing tasks by document, each of which keeps ``open_bins`` sequences open.  An
    empty or null text is one end id; documents without an id are packed too.
    """
    folder = work_dir(spark, "packing")
    token_pieces(docs, tokenizer_path, capacity).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    tasks = max(1, -(-pieces.count() // task_pieces))
    order = F.xxhash64("doc_id", "start", "ids_crc32")
    dealt = pieces.repartition(tasks, order).sortWithinPartitions(order, "doc_id", "piece")
    return dealt.mapInArrow(partial(_pack_batches, capacity=capacity, open_bins=open_bins), f"{_columns(pieces)}, sequence_id bigint, offset bigint")


def _columns(frame: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in frame.dtypes)
