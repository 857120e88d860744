"""Importance resampling against a plain computation on made-up texts."""

import collections
import hashlib
import math
import re
import zlib

import pytest
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from reviewlens.llm import importance
from reviewlens.llm.importance import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}


def plain(rows, targets, longest, buckets, least, percent):
    def features(text):
        words = WORD.findall((text or "").translate(LOWER))
        return len(words), [
            zlib.crc32(" ".join(words[k : k + n]).encode()) % buckets for n in range(1, longest + 1) for k in range(len(words) - n + 1)
        ]

    own = [(i, *features(text)) for i, text in rows]
    s = collections.Counter(b for *_, found in own for b in found)
    t = collections.Counter(b for text in targets for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    scored = []
    for i, words, found in own:
        share = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        weight = sum(map(gain, found))
        scored.append((i, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share)))))
    enough = sorted((r for r in scored if r[1] >= least), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: place for place, r in enumerate(enough[: percent * len(enough) // 100], 1)}
    return {(i, n, weight, score, ranks.get(i)) for i, _, n, weight, score in scored}


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_features_are_the_same_in_parts(rows, monkeypatch, longest):
    split = Split(Regex(importance.WORD), "removed", invert=True)
    read = lambda text: importance.feature_buckets((text or "").encode(), split, longest, 10_000)
    whole = [read(text) for _, text in rows]
    monkeypatch.setattr(importance, "PART_BYTES", 5)
    for (words, features), (_, text) in zip(whole, rows, strict=True):
        again = read(text)
        assert again[0] == words and sorted(again[1]) == sorted(features)


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_and_draw_match_plain_ones(spark, rows, docs, longest):
    targets = [rows[2][1], "One, TWO three", None, ""]
    benchmark = spark.createDataFrame([(t, 1) for t in targets], "text string, doc_id int")
    found = {tuple(r) for r in resample(spark, docs, benchmark, percent=50, longest=longest, buckets=97).collect()}
    assert found == plain(rows, targets, longest, 97, 20, 50)
    assert sum(rank is not None for *_, rank in found) > 1


def test_empty_tables_and_repeated_rows(spark, rows, docs, no_docs):
    target = docs.select("text")
    assert resample(spark, no_docs, target).count() == 0
    assert resample(spark, docs, target.where("false")).count() == len(rows)
    twice = resample(spark, docs.unionAll(docs), target, percent=100).where("rank is not null").collect()
    assert sorted(r.rank for r in twice) == list(range(1, len(twice) + 1)) and len(twice) % 2 == 0
