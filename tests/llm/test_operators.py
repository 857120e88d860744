"""Each operator on small made-up rows, against a plain computation or a stated result."""

import collections
import hashlib
import math
import os
import re
import zlib
from functools import partial

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from reviewlens.llm import entropy_model, repeated_passages, tagger
from reviewlens.llm import personal_data as pii
from reviewlens.llm.components import connected_components
from reviewlens.llm.entropy_model import class_of, score_documents
from reviewlens.llm.leaked_items import leaked_items
from reviewlens.llm.packing import BestFit, pack_sequences
from reviewlens.llm.quality_neighbours import quality_scores
from reviewlens.llm.quality_outliers import judge_quality
from reviewlens.llm.simhash_groups import simhash_groups, within
from reviewlens.llm.token_counts import token_counts
from reviewlens.llm.url_cascade import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_url_rules_longest_wins(spark):
    urls = [None, "", "no scheme", "http://A.Example.COM/en/x?y", "http://www.example.com/en/1", "http://shop.com", "http://shop.com/", "x://a.net/es/1", "http://b.net/de/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    found = judge_urls(pages, ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/", "net/fr/"]).orderBy("page_id").collect()
    assert [r.rule for r in found] == [None, None, None, "example.com/en/", "www.example.com/en/", None, "com/", "net/es/", None]
    assert [r.verdict for r in found] == ["allow"] * 3 + ["block"] + ["allow"] * 3 + ["block", "allow"]
    assert judge_urls(pages.where("false"), ["com/"], []).count() == 0


def test_quality_counts_match_plain_ones(spark, rows, docs, no_docs):
    found = by_id(judge_quality(spark, docs))
    assert len(found) == len(rows)
    for i, text in rows:
        own = WORD.findall(text or "")
        windows = collections.Counter(tuple(own[k : k + 5]) for k in range(len(own) - 4))
        repeated = {k + j for k in range(len(own) - 4) if windows[tuple(own[k : k + 5])] > 1 for j in range(5)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(own), sum(map(len, own)), len(repeated))
        assert found[i].base_failed == (len(own) < 10 or 100 * len(repeated) > 20 * len(own))
    assert judge_quality(spark, no_docs).count() == 0


def test_language_model_base_and_empty(spark, rows, docs, no_docs):
    found = by_id(score_documents(spark, docs))
    assert {i: found[i].n_tokens for i, _ in rows} == {i: len(WORD.findall(t or "")) + 1 for i, t in rows}
    assert all(row.score < 0 and row.n_known <= row.n_tokens for row in found.values())
    assert score_documents(spark, no_docs).count() == 0
    tokens = {i: [*(w.translate(LOWER) for w in WORD.findall(t or "")), ""] for i, t in rows}
    counts = collections.Counter(w for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in own)
    total = counts.total()
    for i, own in tokens.items():
        plain = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert math.isclose(found[i].base_score, plain, rel_tol=1e-9)
        assert (found[i].n_known, found[i].train_tokens) == (sum(counts[w] > 0 for w in own), total)


def test_language_model_tells_words_of_a_class_by_context(spark):
    """Made-up pairs: which of two words with the same ending follows depends on the word before."""
    assert class_of(b"salted") == class_of(b"wanted")
    texts = [(i, " ".join("butter salted" if (i + k) % 2 else "notice wanted" for k in range(40))) for i in range(400)]
    tried = [(1000, "butter salted"), (1001, "butter wanted"), (1002, "notice wanted"), (1003, "notice salted")]
    found = by_id(score_documents(spark, spark.createDataFrame(texts + tried, "doc_id long, text string")))
    assert found[1000].score > found[1001].score + 0.3 and found[1002].score > found[1003].score + 0.3


def test_language_model_tells_rare_words_of_a_seat_by_context(spark):
    """Made-up words, too many for seats of their own: each one follows the same word every time."""
    seat = lambda word: (class_of(word.encode()), zlib.crc32(word.encode()) % entropy_model.SHARED)
    group = lambda word: zlib.crc32(word.encode()) % entropy_model.GROUPS
    before = ["oak", next(w for w in ("elm", "fir", "ash", "yew", "bay") if group(w) != group("oak"))]
    rare = [f"r{i}ing" for i in range(3000)]
    first, second = [w for w in rare if seat(w) == seat(rare[-1])][-2:]
    texts = [(i, " ".join(f"{before[k % 2]} {w}" for k, w in enumerate(rare) if w not in (first, second))) for i in range(1, 5)]
    texts += [(100 + i, f"{before[0]} {first} {before[1]} {second}") for i in range(3)]
    tried = [(1000 + 2 * i + j, f"{before[i]} {w}") for i in range(2) for j, w in enumerate((first, second))]
    found = by_id(score_documents(spark, spark.createDataFrame(texts + tried, "doc_id long, text string")))
    gain = found[1000].score - found[1001].score + found[1003].score - found[1002].score
    assert gain > 0.5


def test_language_model_shares_of_a_seat_add_up():
    counts = np.array([[4, 0], [1, 2], [1, 0], [0, 0]])
    weights = entropy_model.group_weight(counts.sum(axis=1)[:, None], counts)[:3].sum(axis=0)
    row = {"group": 9, "tokens": 8, "distinct": 3, "weights": weights.tolist()}
    words, kinds = entropy_model.Vocabulary.build([row], []), np.full(4, 1)
    seats = np.full(4, entropy_model.SEATS - entropy_model.SHARED + 1)
    for group in range(entropy_model.GROUPS):
        shares = words.shares(kinds, seats, np.full(4, group), counts.sum(axis=1), counts[:, group])
        assert math.isclose(shares.sum(), 1) and (shares > 0).all()


def test_language_model_step_adds_up_repeated_features():
    rng, size = np.random.default_rng(3), 16
    start = rng.normal(0, 0.1, (2 * entropy_model.TEMPLATES * size, 4)).astype(np.float32)
    features = np.stack([rng.integers(0, 5, 60) + n * size for n in range(entropy_model.TEMPLATES)]).astype(np.int32)
    factor = entropy_model.Factor(rng.integers(0, 4, 60), np.zeros((1, 4), np.float32), np.zeros(60, np.int64), features)
    error = factor.chances(start, np.arange(60))
    assert np.allclose(error.sum(axis=1), 1, atol=1e-5)
    error[np.arange(60), factor.answers] -= 1
    gradient = np.zeros(start.shape)
    for row in features:
        np.add.at(gradient, row, error)
    weights, squares = start.copy(), np.ones_like(start)
    entropy_model._learn(factor, np.arange(60), weights, squares)
    assert np.allclose(squares, 1 + gradient**2, atol=1e-4)
    assert np.allclose(weights, start - entropy_model.RATE * gradient / np.sqrt(1 + gradient**2), atol=1e-5)


def test_tagger_gradient_and_fit():
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 6, (200, 12))
    tags = (codes == 3).astype(np.int64)
    fitted = tagger.train(codes, tags, 6, 2, hidden=8, steps=150)
    assert (tagger.decode(fitted, codes) == tags).mean() > 0.98


def test_personal_data_patterns_and_mask(docs, no_docs):
    found = by_id(pii.personal_data(docs))
    nine = found[9]
    assert (nine.n_email, nine.n_ip, nine.n_card, nine.n_phone) == (1, 1, 0, 1)
    assert nine.base_sha256 == hashlib.sha256(b"email:5:20,phone:29:46,ip:53:61").hexdigest()
    assert set("email:5:20,phone:29:46,ip:53:61".split(",")) <= set(nine.spans.split(","))
    assert found[5].spans == "" and pii.personal_data(no_docs).count() == 0
    masked = by_id(pii.mask_personal_data(docs))
    assert masked[9].text == "mail <email> or call <phone>, host <ip>" and masked[5].text is None and masked[9].words == "x"


def test_tagger_learns_from_rare_matches(spark):
    """Made-up numbers: few documents hold any, and one is written as no pattern has it."""
    phone = lambda i: f"call +1 ({200 + i * 7}) 555-{1000 + i * 37} today"
    texts = [(str(i), phone(i) if i % 50 == 0 else f"plain words number {i} follow here") for i in range(3000)]
    made = spark.createDataFrame([*texts, ("new", "call 1 (743) 555-3824 today"), (None, "call +1 (743) 555-3824")], "doc_id string, text string")
    found = by_id(pii.personal_data(made))
    assert found["new"].n_phone == 0 and found["new"].spans.startswith("phone:") and found[None].n_phone == 1
    assert found["50"].n_phone == 1 and found["51"].spans == ""


def test_quality_vote_separates_clear_cases(spark, docs, no_docs):
    texts = [(i, f"Plain words number {i} follow here, and more of them." if i % 2 else "$$$ ### " * (5 + i)) for i in range(60)]
    made = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    found = by_id(quality_scores(made, labels))
    assert all(found[i].predicted == i % 2 for i in range(40, 60))
    assert {r.score for r in quality_scores(docs, labels.where("false")).collect()} == {0.5}
    assert quality_scores(no_docs, labels).count() == 0


def test_quality_vote_knows_words(spark):
    """Made-up texts of equal shape, word for word, that differ in vocabulary alone."""
    good, bad = "garden letter summer window bridge forest".split(), "casino lotter bonuse winner jackpo credit".split()
    text = lambda i, words: " ".join(words[(i // 2 * 7 + k * k + k * (i // 2 % 5)) % 6] for k in range(30)) + "."
    made = spark.createDataFrame([(i, text(i, good if i % 2 else bad)) for i in range(80)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    found = by_id(quality_scores(made, labels))
    assert all(found[i].predicted == i % 2 for i in range(60, 80))


@pytest.mark.parametrize("length", [1, 7, 8, 30])
def test_suffix_order_groups_equal_strings(length):
    draw = np.random.default_rng(length)
    for size in (1, 2, 40, 300):
        text = draw.choice([0, 1, 256], size)
        order, classes = repeated_passages.repeat_classes(text, length)
        strings = [tuple(text[(place + np.arange(length)) % size]) for place in order]
        assert sorted(order) == list(range(size)) and strings == sorted(strings)
        same = [a == b for a, b in zip(strings, strings[1:])]
        assert same == (np.diff(classes) == 0).tolist()


@pytest.mark.parametrize("task_contexts", [2, 10_000])
def test_repeated_passages_match_brute_force(spark, rows, docs, no_docs, monkeypatch, task_contexts):
    monkeypatch.setattr(repeated_passages, "repeated_runs", partial(repeated_passages.repeated_runs, task_contexts=task_contexts))
    found, seen = by_id(repeated_passages.without_repeats(spark, docs)), set()
    for i, text in rows:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                covered[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept = bytes(b for b, c in zip(data, covered, strict=True) if not c)
        assert (found[i].n_removed, found[i].kept_sha256) == (sum(covered), hashlib.sha256(kept).hexdigest())
    assert repeated_passages.without_repeats(spark, no_docs).count() == 0


def test_leaked_items(spark, docs, rows, no_docs):
    text = dict(rows)[1].split()
    items = [(1, " ".join(text[100:140])), (2, " ".join([*text[200:230], "new", *text[230:260]])), (3, "never seen words stand here in this item"), (4, None), (5, "a b")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in leaked_items(spark, docs, benchmark).collect()}
    assert {(1, 1, 100), (2, 1, 100)} <= found and {d for d, i, _ in found if i == 2} >= {1, 2} and not {i for _, i, _ in found} & {3, 4, 5}
    assert leaked_items(spark, no_docs, benchmark).count() == 0 and leaked_items(spark, docs, benchmark.where("false")).count() == 0


def best_windows(texts, item):
    """Similarity and start of each text's best window, by a search over all of them."""
    shingles = lambda text: collections.Counter(tuple(text[k : k + 5]) for k in range(len(text) - 4))
    best = {}
    for i, text in enumerate(texts):
        for start in range(max(1, len(text) - len(item) + 1)):
            own, theirs = shingles(text[start : start + len(item)]), shingles(item)
            found = (own & theirs).total() / (own | theirs).total()
            if found >= 0.8 and found > best.get(i, (0, 0))[0]:
                best[i] = (found, start)
    return best


def test_leaked_items_with_repeated_shingles(spark):
    # Made-up texts that have a phrase less or more often than the item; one lacks an id, one comes twice, and two share an id.
    phrase = [f"p{k}" for k in range(7)]
    rest = [f"r{k}" for k in range(60)]
    item = [*phrase * 3, *rest]
    texts = [[*phrase * 2, *rest], [*phrase * 5, *rest], ["x", *phrase * 3, *rest, "y"], [*phrase * 9]]
    expected = best_windows(texts, item)
    assert set(expected) == {0, 1, 2} and expected[0][0] < 1
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    made = spark.createDataFrame([*rows, rows[0], (3, rows[2][1]), (None, rows[1][1]), (None, None), (5, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (None, " ".join(item))], "item_id int, text string")
    found = leaked_items(spark, made, benchmark).collect()
    assert {(r.doc_id, r.item_id): (r.similarity, r.first_word) for r in found} == {(d, 1): expected[i] for d, i in ((0, 0), (1, 1), (2, 2), (3, 2), (None, 1))}
    assert len(found) == 5


def test_windows_stay_with_their_text(spark, docs, rows, capsys):
    # There are many windows to a text, so moving texts is cheaper than moving the shingles of each window.
    benchmark = spark.createDataFrame([(1, " ".join(dict(rows)[1].split()[100:140]))], "item_id int, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        leaked_items(spark, docs, benchmark).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = re.findall(r"hashpartitioning\(([^)]*)\)", capsys.readouterr().out)
    assert any("text_key#" in keys for keys in moved) and not any("start#" in keys for keys in moved)


def test_leaked_items_in_another_order(spark):
    """Best windows against a search over all of them; the made-up leaks swap an item's parts."""
    item = [f"i{k}" for k in range(59)]
    around = [f"d{k}" for k in range(80)]
    texts = [
        [*around, *item[30:], *item[:30], *around], [*item[20:], *item[:20]], [*around, *item[:30], *around, *item[30:]],
        [*item[3:57]], [*around, *item[40:], *item[:40], "x", *item[40:], *item[:40]], [*around, *item[:25], "x", "y", *item[25:]],
    ]
    made = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    expected = best_windows(texts, item)
    assert set(expected) == {0, 1, 3, 4, 5}
    assert {r.doc_id: (r.similarity, r.first_word) for r in leaked_items(spark, made, benchmark).collect()} == expected


def test_bit_planes_match_popcounts():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 64, 300, np.uint64)
    prints[150:] = prints[:150] ^ (np.uint64(1) << rng.integers(0, 64, 150).astype(np.uint64))
    for radius in (0, 1, 2, 5):
        bits = np.unpackbits(within(prints, radius).view(np.uint8), axis=1, bitorder="little")[:, :300]
        assert (bits == (np.bitwise_count(prints[:, None] ^ prints) <= radius)).all()


def test_simhash_groups(spark, rows, docs, no_docs):
    found = by_id(simhash_groups(spark, docs))
    own = WORD.findall(dict(rows)[3])
    hashes = [xxhash.xxh64_intdigest(" ".join(own[k : k + 3]).encode(), 42) for k in range(len(own) - 2)]
    assert int(found[3].fingerprint, 16) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert found[2].component_id == 1 and found[7].component_id == found[6].component_id == 5 and found[5].fingerprint == "0" * 16
    assert simhash_groups(spark, no_docs).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (101, 101), (101, 100)], "a long, b long")
    found = dict(connected_components(spark, edges).collect())
    assert found == {i: 0 for i in range(51)} | {100: 100, 101: 100}


def test_packing_is_complete_and_gapless(spark, rows, docs, no_docs):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    pieces = pack_sequences(spark, docs, vocabulary("word_bpe_49k.json")).collect()
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert sum(p.length for p in pieces if p.doc_id == i) == len(ids) + 1
    ends = collections.Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert max(ends.values()) <= 4096 and pack_sequences(spark, no_docs, vocabulary("word_bpe_49k.json")).count() == 0
    packer = BestFit(10, 2)
    assert [packer.place(n) for n in (6, 7, 3, 4, 10)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0)]


def test_token_counts_equal_the_tokenizer(rows, docs, no_docs):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    found = by_id(token_counts(docs, vocabulary("byte_bpe_50k.json")))
    assert {i: found[i].n_tokens for i, _ in rows} == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in rows}
    assert token_counts(no_docs, vocabulary("byte_bpe_50k.json")).count() == 0
