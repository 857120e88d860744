"""Personal data in texts: fixed patterns, and spans found by a learnt character tagger."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm import tagger
from reviewlens.llm.text import id_and_text, steps

KINDS = ("email", "ip", "card", "phone")
# Documents whose pattern matches label the training windows, at most; by a hash of their id.
SAMPLE = 4096
# Windows of those documents that train, at most.
TRAIN_WINDOWS = 4000
WINDOW, STRIDE = 64, 32

Span = tuple[int, int, int]  # start, kind, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Written so that long runs of digits take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLING = re.compile("[0-9@]")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, leftmost and without overlap within each kind.

    E-mail addresses; IPv4 addresses with parts up to 255; card numbers of 14 to 19 digits
    with a valid check digit; international phone numbers of 10 to 15 digits.
    """
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    if not _TELLING.search(text):
        return found
    found += [(*m.span()[:1], 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = _digits(match[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((match.start(), 2, match.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _code_table() -> np.ndarray:
    """Code of each ASCII character: letters by case, digits, each telling mark, the rest; 0 is padding."""
    table = np.full(129, 1, np.int64)
    for code, group in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0", "1", "2", "3456789", " ", "\n\t\r", "@", ".", "-", "+", "(", ")", "_%", ",;:!?"), 2):
        for character in group:
            table[ord(character)] = code
    return table


_CODES = _code_table()
N_CODES, N_TAGS = int(_CODES.max()) + 1, 1 + 2 * len(KINDS)


def text_codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return _CODES[np.minimum(points, 128)]


def window_starts(codes: np.ndarray) -> np.ndarray:
    """Overlapping windows over a text, those with a digit or ``@``.

    Every kind of span has one of these characters, and spans without are discarded, so
    the other windows cannot add any.
    """
    telling = np.flatnonzero(((codes >= 4) & (codes <= 7)) | (codes == 10))
    last = telling // STRIDE
    return np.unique(np.concatenate([last, np.maximum(last - 1, 0)])) * STRIDE


def _windows(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    padded = np.concatenate([codes, np.zeros(WINDOW, codes.dtype)])
    return padded[starts[:, None] + np.arange(WINDOW)]


def _span_tags(spans: list[Span], length: int) -> np.ndarray:
    tags = np.zeros(length, np.int64)
    for start, kind, end in reversed(spans):
        tags[start:end] = 2 + 2 * kind
        tags[start] = 1 + 2 * kind
    return tags


def _training_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in steps(batches):
        rows = []
        for text in map(bytes.decode, texts):
            codes = text_codes(text)
            starts = window_starts(codes)
            tags = _span_tags(pattern_spans(text), len(codes))
            rows += [np.concatenate(pair).astype(np.uint8).tobytes() for pair in zip(_windows(codes, starts), _windows(tags, starts), strict=True)]
        yield pa.record_batch({"window": pa.array(rows, pa.binary())})


def _kind_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's id once for every kind of match that it holds, or with -1 if it holds none."""
    for batch, texts in steps(batches):
        kinds = [sorted({kind for _, kind, _ in pattern_spans(text.decode())}) or [-1] for text in texts]
        owners = pa.array([row for row, own in enumerate(kinds) for _ in own], pa.int64())
        yield pa.record_batch({"doc_id": batch.column("doc_id").take(owners), "kind": pa.array([kind for own in kinds for kind in own], pa.int32())})


def train_tagger(docs: DataFrame, sample: int = SAMPLE, windows: int = TRAIN_WINDOWS) -> tagger.Parameters | None:
    """Fit the tagger on pattern matches in at most ``sample`` documents; none if no document has any.

    Documents with each kind of match, and those without, get an equal share of the sample, so
    that rare personal data is learnt too.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    kinds = id_and_text(docs).mapInArrow(_kind_batches, f"doc_id {id_type}, kind int").where("doc_id is not null")
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = kinds.withColumn("place", place).where(F.col("place") <= sample // (len(KINDS) + 1)).select("doc_id").distinct()
    labelled = id_and_text(docs).join(F.broadcast(chosen), "doc_id").mapInArrow(_training_batches, "window binary")
    rows = [bytes(r[0]) for r in labelled.distinct().orderBy(F.xxhash64("window"), "window").limit(windows).collect()]
    data = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, 2, WINDOW).astype(np.int64)
    with_span = data[data[:, 1].any(axis=1)]
    if not len(with_span):
        return None
    # Windows with and without personal data weigh the same.
    without = data[~data[:, 1].any(axis=1)]
    repeats = max(1, len(without) // len(with_span))
    data = np.concatenate([without, *[with_span] * repeats])
    return tagger.train(data[:, 0], data[:, 1], N_CODES, N_TAGS)


def reconciled(tags: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """One tag per character: where windows overlap, the one whose middle is nearest decides."""
    out = np.zeros(length + WINDOW, np.int8)
    margin = np.zeros(length + WINDOW, np.int16)
    depth = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]) + 1
    for start, own in zip(starts, tags, strict=True):
        part = slice(start, start + WINDOW)
        # At a text's start there is nothing before the window to miss.
        weight = np.maximum(depth, np.arange(WINDOW)[::-1] + 1) if start == 0 else depth
        better = weight > margin[part]
        out[part][better] = own[better]
        margin[part][better] = weight[better]
    return out[:length]


def tagged_spans(tags: np.ndarray, codes: np.ndarray) -> list[Span]:
    """Runs of one kind's tags, without outer spaces, that hold a digit or ``@``."""
    spans = []
    kinds = (tags + 1) // 2
    edge = np.flatnonzero(np.diff(kinds, prepend=0, append=0) | np.append((tags % 2 == 1) & (tags > 0), False))
    for start, end in zip(edge, edge[1:], strict=False):
        kind = int(kinds[start]) - 1
        own = codes[start:end]
        if kind >= 0 and ((own == 10) | ((own >= 4) & (own <= 7))).any():
            solid = np.flatnonzero((own != 8) & (own != 9))
            spans.append((int(start + solid[0]), kind, int(start + solid[-1] + 1)))
    return spans


def plausible(text: str, span: Span) -> bool:
    """Whether what the tagger found can be of its kind, whatever its form."""
    start, kind, end = span
    digits = _digits(text[start:end])
    if KINDS[kind] == "email":
        return "@" in text[start + 1 : end - 1]
    if KINDS[kind] == "ip":
        parts = re.findall("[0-9]+", text[start:end])
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if KINDS[kind] == "card":
        return 13 <= len(digits) <= 19 and _luhn(digits)
    return 10 <= len(digits) <= 15


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def apart(found: list[Span], known: list[Span]) -> list[Span]:
    """Those of ``found`` that overlap none of ``known``; both in order."""
    out, at, reach = [], 0, -1
    for span in found:
        while at < len(known) and known[at][0] < span[2]:
            reach, at = max(reach, known[at][2]), at + 1
        if reach <= span[0]:
            out.append(span)
    return out


def find_spans(texts: list[str], model: tagger.Parameters | None) -> list[tuple[list[Span], list[Span]]]:
    """Of each text, the pattern matches and what the tagger adds."""
    known, asked = [pattern_spans(text) for text in texts], []
    if model:
        for row, text in enumerate(texts):
            if _TELLING.search(text):
                codes = text_codes(text)
                asked.append((row, codes, window_starts(codes)))
    added: list[list[Span]] = [[] for _ in texts]
    # Windows of many documents are decoded together, and each document's put together again.
    if asked:
        windows = np.concatenate([_windows(codes, starts) for _, codes, starts in asked])
        tags = np.concatenate([tagger.decode(model, windows[at : at + 1024]) for at in range(0, len(windows), 1024)])
        at = 0
        for row, codes, starts in asked:
            own = reconciled(tags[at : at + len(starts)], starts, len(codes))
            at += len(starts)
            added[row] = apart([span for span in tagged_spans(own, codes) if plausible(texts[row], span)], known[row])
    return list(zip(known, added, strict=True))


def _found_batches(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch, texts in steps(batches):
        out = []
        for known, added in find_spans([text.decode() for text in texts], model.value):
            counts = [sum(span[1] == kind for span in known) for kind in range(len(KINDS))]
            out.append((*counts, hashlib.sha256(_joined(known).encode()).hexdigest(), _joined(sorted(known + added))))
        columns = [pa.array(c) for c in zip(*out, strict=True)]
        yield pa.record_batch([batch.column("doc_id"), *columns], names=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document, over its whole text.

    Returns ``doc_id``, the number of pattern matches of each kind (``n_email, n_ip, n_card,
    n_phone``), the SHA-256 of their list (``base_sha256``) and ``spans``: those matches and
    the spans that the tagger adds where no match lies, as ``kind:start:end`` in characters,
    joined by commas.  The tagger learns from the matches in a bounded sample of the
    documents that have any and so finds their like in forms that the patterns miss.  A null or
    empty text has none; if no document has a match, nothing is added.  Rows without an id are
    searched like all others.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_tagger(docs))
    kinds = "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return id_and_text(docs).mapInArrow(partial(_found_batches, model=model), f"doc_id {id_type}, {kinds}, base_sha256 string, spans string")


def masked(text: str, spans: list[Span]) -> str:
    """Each span's kind in angle brackets in its place; overlapping spans become one."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _masked_batches(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch, texts in steps(batches):
        texts = [text and text.decode() for text in texts]
        found = find_spans([text or "" for text in texts], model.value)
        new = [text and masked(text, sorted(known + added)) for text, (known, added) in zip(texts, found, strict=True)]
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, personal data in ``text`` replaced by its kind; null stays null."""
    model = docs.sparkSession.sparkContext.broadcast(train_tagger(docs))
    return docs.mapInArrow(partial(_masked_batches, model=model), docs.schema)
