"""Token counts of byte-level byte-pair encoding, by merging with a heap and linked list."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.text import id_and_text, steps

# The published split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Distinct pieces whose counts a Python worker remembers before it starts afresh.
REMEMBERED = 600_000


def byte_letters() -> dict[str, int]:
    """The letter by which vocabulary files write each byte: itself if printable, else from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeCounter(dict):
    """Maps a piece of text to its number of tokens; each new piece is merged once."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        ids = {letter: byte for letter, byte in letters.items()}
        self.ranks: dict[int, int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            whole = ids.setdefault(left + right, len(ids))
            self.ranks.setdefault(ids[left] << 32 | ids[right], rank << 32 | whole)
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.find = regex.compile(PATTERN).findall

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = count = self.merged(piece.encode())
        return count

    def merged(self, piece: bytes) -> int:
        """Symbols left after repeatedly merging the adjacent pair of lowest rank.

        The heap holds ``rank, place`` of candidate pairs.  Symbols form a linked list;
        an entry whose pair has changed since it was pushed is skipped.
        """
        count = len(piece)
        if count == 1:
            return 1
        ranks, symbols = self.ranks, list(piece)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        heap = []
        for i in range(count - 1):
            merge = ranks.get(symbols[i] << 32 | symbols[i + 1])
            if merge is not None:
                heap.append((merge, i))
        heapify(heap)
        end = len(piece)
        while heap:
            merge, i = heappop(heap)
            j = after[i]
            if symbols[i] < 0 or j >= end or ranks.get(symbols[i] << 32 | symbols[j]) != merge:
                continue
            symbols[i], symbols[j] = merge & 0xFFFFFFFF, -1
            after[i] = k = after[j]
            count -= 1
            if k < end:
                before[k] = i
                merge = ranks.get(symbols[i] << 32 | symbols[k])
                if merge is not None:
                    heappush(heap, (merge, i))
            h = before[i]
            if h >= 0:
                merge = ranks.get(symbols[h] << 32 | symbols[i])
                if merge is not None:
                    heappush(heap, (merge, h))
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token's string counts as that one token."""
        total, at = 0, 0
        if self.special is not None:
            for match in self.special.finditer(text):
                total += 1 + sum(map(self.__getitem__, self.find(text, at, match.start()))) if match.start() > at else 1
                at = match.end()
        return total + sum(map(self.__getitem__, self.find(text[at:] if at else text)))


_counters: dict[str, MergeCounter] = {}


def _count_batches(batches: Iterator[pa.RecordBatch], tokenizer) -> Iterator[pa.RecordBatch]:
    key = str(hash(tokenizer.value))
    if key not in _counters:
        _counters[key] = MergeCounter(tokenizer.value)
    counter = _counters[key]
    for batch, texts in steps(batches):
        counts = np.fromiter((counter.count(text.decode()) for text in texts), np.int64, len(texts))
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": sizes, "n_tokens": counts})


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` of every document.

    ``n_tokens`` is what the byte-level vocabulary in ``tokenizer_path`` gives for the
    whole text without added begin or end tokens: initial byte symbols minus merges.  No
    token ids are made.  A null or empty text has 0 bytes and tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    counted = id_and_text(docs).mapInArrow(
        partial(_count_batches, tokenizer=tokenizer), "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
