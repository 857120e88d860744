"""Find licence notices in texts, whole or with words left out, added or changed.

All templates share one suffix automaton over their words.  A text is read word by word; at
each word the automaton gives the longest run ending there that also stands in a template.
Long runs that follow one another in the text and in a template are chained, and a chain that
covers enough of its template is a notice.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.licence_texts import PHRASES, TEMPLATES
from reviewlens.llm.text import LOWER_ASCII, id_and_text, steps

# Shorter runs of template words are not chained.
LEAST_RUN = 3
# Words of the text between two runs of a chain, at most.
GAP = 24
# Share of its template that a chain covers at least.
SHARE = 0.8

# Bytes of text whose words are held at once.
PART_BYTES = 1 << 20
_END = b"/"
# Lower-case ASCII letters, digits and all bytes beyond ASCII make words; the rest parts them.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER_ASCII)


class Span(NamedTuple):
    """A notice in a text: its label, first word, words up to its last one, and the share of the template found."""

    label: str
    first_word: int
    n_words: int
    share: float


class Run(NamedTuple):
    """Words of a text that stand in a template, and the best chain that ends with them."""

    end: int
    place: int
    start: int
    covered: int


class LicenceWords:
    """Suffix automaton over the words of all templates, and what its states stand for."""

    def __init__(self, phrases: Iterable[tuple[str, str]], templates: Iterable[tuple[str, str]], least_run: int):
        self.least_run = least_run
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.labels, self.sizes = [], []
        ends: list[list[tuple[int, int]]] = [[]]
        phrase_ends: list[list[tuple[str, int]]] = [[]]
        for label, text in [*phrases, *templates]:
            words = [self.ids.setdefault(word, len(self.ids) + 1) for word in text.encode().translate(_WORD_BYTES).split()]
            state = 0
            for place, word in enumerate(words):
                state = self._extend(state, word)
                ends.extend([] for _ in range(len(self.next) - len(ends)))
                ends[state].append((len(self.labels), place))
            phrase_ends.extend([] for _ in range(len(self.next) - len(phrase_ends)))
            if len(self.labels) < len(phrases):
                phrase_ends[state].append((label, len(words)))
            self.labels.append(label)
            self.sizes.append(len(words))
        self._inherit(ends, phrase_ends, len(phrases))

    def _extend(self, last: int, word: int) -> int:
        """State of the words read so far and ``word``."""
        known = self.next[last].get(word)
        if known is not None and self.longest[known] == self.longest[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._state({}, 0, self.longest[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            exact = self.longest[known] == self.longest[last] + 1
            self.link[state] = known if exact else self._split(last, word, known)
        return state

    def _state(self, following: dict[int, int], link: int, longest: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.next) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Part the shorter runs of state ``known`` from the longer ones."""
        short = self._state(dict(self.next[known]), self.link[known], self.longest[last] + 1)
        self.link[known] = short
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = short
            last = self.link[last]
        return short

    def _inherit(self, ends: list, phrase_ends: list, phrases: int) -> None:
        """Each state's places in templates come from the longer runs; its phrases from the shorter ones."""
        by_length = sorted(range(len(self.next)), key=self.longest.__getitem__)
        for group in (ends, phrase_ends):
            group.extend([] for _ in range(len(self.next) - len(group)))
        for state in reversed(by_length[1:]):
            ends[self.link[state]].extend(ends[state])
        for state in by_length[1:]:
            phrase_ends[state] = phrase_ends[state] + phrase_ends[self.link[state]]
        self.phrase_ends = phrase_ends
        # Runs too short to be chained stand in many places and need none.
        self.ends = [
            sorted({(template, place) for template, place in found if template >= phrases}) if longest >= self.least_run else []
            for found, longest in zip(ends, self.longest, strict=True)
        ]

    def read(self, words: Iterable[int], first: int) -> Iterator[tuple[int, int, int]]:
        """Matching statistics: each word's number from ``first``, the longest known run up to it and that run's state."""
        state = length = 0
        for at, word in enumerate(words, first):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.longest[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            yield at, length, state


class Scanner:
    """Collects the phrases and chained runs of one text."""

    def __init__(self, words: LicenceWords, gap: int, share: float):
        self.words, self.gap, self.share = words, gap, share
        self.phrases: list[tuple[int, str]] = []
        self.open: dict[int, deque[Run]] = {}
        self.found: list[tuple[float, int, int, str]] = []

    def read(self, words: Iterable[int], first: int) -> None:
        """Take in neighbouring words that all occur in templates."""
        before = (0, 0, 0)
        for now in self.words.read(words, first):
            at, length, state = now
            self.phrases.extend((at - size + 1, label) for label, size in self.words.phrase_ends[state] if size <= length)
            if length <= before[1]:
                self._chain(*before)
            before = now
        self._chain(*before)

    def _chain(self, end: int, length: int, state: int) -> None:
        """Add a run that cannot be longer to the best chain before it, for every template that holds it."""
        if length < self.words.least_run:
            return
        for template, place in self.words.ends[state]:
            earlier = self.open.setdefault(template, deque())
            while earlier and end - length - earlier[0].end > self.gap:
                earlier.popleft()
            best = Run(end, place, end - length + 1, length)
            for run in earlier:
                new = min(length, end - run.end, place - run.place)
                if new > 0 and run.covered + new > best.covered:
                    best = Run(end, place, run.start, run.covered + new)
            earlier.append(best)
            share = best.covered / self.words.sizes[template]
            if share >= self.share:
                self.found.append((share, best.start, end, self.words.labels[template]))

    def spans(self) -> list[Span]:
        """The notices in order; where two overlap, the one that is more complete, then the longer one."""
        taken: list[Span] = []
        last = -1
        # Overlapping candidates form a cluster; clusters are settled one by one.
        cluster: list[tuple[float, int, int, str]] = []
        for item in [*sorted(self.found, key=lambda f: f[1]), None]:
            if cluster and (item is None or item[1] > last):
                kept: list[Span] = []
                for share, start, end, label in sorted(cluster, key=lambda f: (-f[0], f[1] - f[2], f[1], f[3])):
                    if all(end < s.first_word or start >= s.first_word + s.n_words for s in kept):
                        kept.append(Span(label, start, end - start + 1, min(1.0, share)))
                taken += sorted(kept, key=lambda s: s.first_word)
                cluster = []
            if item is not None:
                cluster.append(item)
                last = max(last, item[2]) if len(cluster) > 1 else item[2]
        return taken


def word_ids(texts: list[bytes], ids: dict[bytes, int]) -> np.ndarray:
    """Numbers of all words of ``texts`` in a row: 0 for words of no template, -1 after each text."""
    joined = b" ".join(part for text in texts for part in (text.translate(_WORD_BYTES), _END)) + b" "
    known, found, at = ids | {_END: -1}, [], 0
    while at < len(joined):
        end = joined.find(b" ", min(len(joined) - 1, at + PART_BYTES))
        words = joined[at:end].split()
        found.append(np.fromiter(map(known.get, words, repeat(0)), np.int32, len(words)))
        at = end + 1
    return np.concatenate(found)


def _span_batches(batches: Iterator[pa.RecordBatch], words: LicenceWords, gap: int, share: float) -> Iterator[pa.RecordBatch]:
    for batch, texts in steps(batches):
        ids = word_ids(texts, words.ids)
        ends = np.flatnonzero(ids < 0)
        starts = np.concatenate([[0], ends[:-1] + 1])
        # Neighbouring words of templates; a single one is no phrase and no run.
        edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 0, [0]]).astype(np.int8)))
        runs = edges.reshape(-1, 2)
        runs = runs[runs[:, 1] - runs[:, 0] > 1]
        scanners: dict[int, Scanner] = {}
        for owner, (start, end) in zip(np.searchsorted(ends, runs[:, 0]).tolist(), runs.tolist(), strict=True):
            scanner = scanners.get(owner) or scanners.setdefault(owner, Scanner(words, gap, share))
            scanner.read(ids[start:end].tolist(), start - int(starts[owner]))
        none = Scanner(words, gap, share)
        found = [scanners.get(i, none) for i in range(len(texts))]
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_words": ends - starts,
                "phrases": pa.array([[{"label": label, "first_word": at} for at, label in f.phrases] for f in found], _PHRASE_TYPE),
                "spans": pa.array([[span._asdict() for span in f.spans()] for f in found], _SPAN_TYPE),
            }
        )


_PHRASE_TYPE = pa.list_(pa.struct({"label": pa.string(), "first_word": pa.int64()}))
_SPAN_TYPE = pa.list_(pa.struct({"label": pa.string(), "first_word": pa.int64(), "n_words": pa.int64(), "share": pa.float64()}))


def licence_spans(
    docs: DataFrame,
    phrases: list[tuple[str, str]] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES,
    least_run: int = LEAST_RUN,
    gap: int = GAP,
    share: float = SHARE,
) -> DataFrame:
    """Every document's licence phrases and notices: ``doc_id, n_words, phrases, spans``.

    ``phrases`` and ``templates`` are pairs of a label and its wording.  Case, punctuation and line
    breaks do not matter.  ``phrases`` lists each place where a phrase stands word for word, as
    ``(label, first_word)``.  ``spans`` lists the notices, as ``(label, first_word, n_words, share)``:
    each covers at least ``share`` of a template by runs of ``least_run`` words or more with at most
    ``gap`` words between them; spans do not overlap.  Words count from 0.  An empty or null text has
    neither.  Every row is judged on its own, so repeated and null ids are returned as they are.
    """
    words = LicenceWords(phrases, templates, least_run)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, n_words bigint, phrases array<struct<label:string,first_word:bigint>>, "
        "spans array<struct<label:string,first_word:bigint,n_words:bigint,share:double>>"
    )
    return id_and_text(docs).mapInArrow(partial(_span_batches, words=words, gap=gap, share=share), schema)


def licence_report(docs: DataFrame) -> DataFrame:
    """Every document's licences in one row of plain columns.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` sum up the phrases; ``labels`` joins
    their labels with those of the notices; ``score`` is 1 with a phrase, else the greatest share of a
    template found, 0 without any.
    """
    starts = F.col("phrases.first_word")
    named, noticed = F.col("phrases.label"), F.col("spans.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    score = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.share"), F.lit(0.0)))
    return licence_spans(docs).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, noticed)).alias("labels"),
        score.alias("score"),
        "spans",
    )
