"""Licence phrases and notices against a plain search and stated results, on made-up texts."""

import random

from reviewlens.llm import licence_spans as licences
from reviewlens.llm.licence_texts import TEMPLATES


def longest_known(words, templates):
    """Longest run of ``words`` up to its end that stands in a template."""
    return max(
        (n for t in templates for n in range(1, len(words) + 1) if any(t[k : k + n] == words[-n:] for k in range(len(t) - n + 1))), default=0
    )


def test_matching_statistics_match_brute_force():
    rng = random.Random(0)
    templates = [[rng.choice("abc") for _ in range(12)] for _ in range(4)]
    words = licences.LicenceWords([], [("x", " ".join(t)) for t in templates], 2)
    text = [rng.choice("abc") for _ in range(200)]
    read = words.read([words.ids[w.encode()] for w in text], 0)
    for at, length, state in read:
        assert length == longest_known(text[max(0, at - 12) : at + 1], templates)
        places = {(t, k) for t, own in enumerate(templates) for k in range(len(own)) if length >= 2 and own[max(0, k - length + 1) : k + 1] == text[at - length + 1 : at + 1]}
        assert length < 2 or set(words.ends[state]) == places


def test_words_are_the_same_in_parts(rows, monkeypatch):
    texts, ids = [(text or "").encode() for _, text in rows], {b"one": 1, b"w7": 2, b"1": 3}
    whole = licences.word_ids(texts, ids)
    monkeypatch.setattr(licences, "PART_BYTES", 7)
    assert (licences.word_ids(texts, ids) == whole).all() and (whole < 0).sum() == len(texts)


def test_licences_of_documents(spark, docs, rows, no_docs):
    mit = dict(TEMPLATES)["mit"]
    texts = [
        None, "", "MIT-License, the\nApache License; mit license", "mit", "a mit x license", f"/* {mit.upper()} */",
        mit.replace("free of charge", "at no cost whatsoever"), " ".join(mit.split()[:30]), f"first\n{mit}\n\nthen {mit}",
        "Licensed under CC BY-NC 4.0.", "éMIT license", "mit license " * 1000,
    ]
    made = spark.createDataFrame([(str(i), t, "clash") for i, t in enumerate(texts)] + [(None, "MIT License", "")], "doc_id string, text string, labels string")
    found = {r.doc_id: r for r in licences.licence_report(made).collect()}
    assert [found[str(i)].labels for i in range(12)] == ["", "", "apache,mit", "", "", "mit", "mit", "", "mit", "cc-by-nc", "", "mit"]
    three = found["2"]
    assert (three.n_words, three.n_base, three.first_word, three.last_word, three.base_labels, three.score) == (7, 3, 0, 5, "apache,mit", 1.0)
    assert found["5"].base_labels == "" and found["5"].score == 1.0 and 0.8 < found["6"].score < 1.0 and found["1"].first_word is None
    words = len(licences.word_ids([mit.encode()], {})) - 1
    assert [(s.first_word, s.n_words) for s in found["8"].spans] == [(1, words), (words + 2, words)]
    assert found["11"].n_base == 1000 and found[None].labels == "mit"
    assert licences.licence_report(docs).count() == len(rows) and licences.licence_report(no_docs).count() == 0


def test_close_licences_are_told_apart(spark):
    for label, text in TEMPLATES:
        row = licences.licence_spans(spark.createDataFrame([(1, f"See below. {text} Thanks.")], "doc_id long, text string")).first()
        assert [s.label for s in row.spans] == [label]
