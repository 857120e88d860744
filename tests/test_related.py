"""Shared reviewers, history, reliability and alerts against plain computations, in tiny parts.

Every ID, rating and time here is made up for the tests.
"""

import collections
import datetime
import random

import numpy as np
import pytest

from compare import assert_same, duck
from fixtures import plan_text, reviews_from
from reviewlens.operators import item_index, new_users, review_history, scoring
from reviewlens.operators.rating_alerts import rating_alerts
from reviewlens.operators.reliability import reviewer_reliability
from reviewlens.plans import runs
from reviewlens.sources.tables import reviews_table


def test_history_in_short_spans(spark, odd):
    reviews = reviews_table(spark, odd)
    assert_same(review_history.rating_before_review(reviews, 1000), duck(odd), review_history.RATING_BEFORE_REVIEW_SQL)
    sessions = review_history.review_sessions(reviews, 86400)
    assert_same(sessions, duck(odd), review_history.REVIEW_SESSIONS_SQL.replace("604800", "86400"))


def test_sessions_read_the_reviews_once(spark, odd):
    # Only the columns of sessions move, and no join brings their items back.
    plan = plan_text(review_history.review_sessions(reviews_table(spark, odd)))
    tree = plan.split("\n\n")[0]
    assert tree.count("Scan") == 1 and "Join" not in tree


def test_items_met_again_count_once_a_session(spark):
    # Times in a gap of 10: a session over three spans, a pause, and a session with items of the first.
    rows = [("a", 5), ("b", 8), ("b", 8), ("c", 14), ("a", 21), (None, 22), ("c", 22), ("d", 22), ("a", 32), (None, 33), ("d", 41)]
    reviews = reviews_from(spark, [(i, u, None if t == 33 else 4.0, t, None) for u in ("u", "") for i, t in rows] + [("a", None, 1.0, 5, None), ("a", "u", 1.0, None, None), (None, "w", float("nan"), -1, None)])
    found = {tuple(r) for r in review_history.review_sessions(reviews, 10).collect()}
    assert found == {(u, *r) for u in ("u", "") for r in ((5, 22, 8, 4, 4.0), (32, 41, 3, 2, 4.0))} | {("w", -1, -1, 1, 0, None)}


def test_times_beyond_64_bits_apart(spark):
    most = (1 << 63) - 1
    rows = [("i", "u", 5.0, t, None) for t in (-most - 1, -1, 0, 604798, 1209598, most)]
    found = sorted(tuple(r)[1:4] for r in review_history.review_sessions(reviews_from(spark, rows)).collect())
    assert found == [(-most - 1, -most - 1, 1), (-1, 604798, 3), (1209598, 1209598, 1), (most, most, 1)]
    assert sorted(r.prior_count for r in review_history.rating_before_review(reviews_from(spark, rows)).collect()) == [0, 1, 2, 3, 4, 5]


def test_reliability_solves_its_conditions(spark):
    rng = random.Random(1)
    ratings = [(f"i{rng.randrange(9)}", f"u{rng.randrange(12)}", rng.choice([1.0, 2.0, 3.5, 5.0])) for _ in range(80)]
    ratings += [("alone", "u0", 4.0), ("alone", "u0", 5.0), ("solo", "hermit", 1.0), ("i1", "u1", float("inf")), ("i1", None, 1.0)]
    found = {r.reviewerID: r for r in reviewer_reliability(reviews_from(spark, [(i, u, o, 0, None) for i, u, o in ratings])).collect()}
    usable = [r for r in ratings if r[1] is not None and np.isfinite(r[2])]
    weight = {u: r.reliability for u, r in found.items()}
    agreements = collections.defaultdict(list)
    for item, user, rating in usable:
        others = [(weight[u], abs(o - rating) <= 1) for i, u, o in usable if i == item and u != user]
        if others:
            agreements[user].append(sum(w for w, near in others if near) / sum(w for w, _ in others))
    assert set(found) == {u for _, u, _ in usable} and found["hermit"].reliability == 0.5
    for user, row in found.items():
        own = agreements[user]
        assert row.compared_count == len(own) and row.rating_count == sum(u == user for _, u, _ in usable)
        assert abs(row.reliability - (0.5 + 0.5 * (sum(own) / len(own) if own else 0))) < 1e-6
    assert reviewer_reliability(reviews_from(spark, [])).count() == 0


@pytest.mark.parametrize("span", ["1 hour", "3650 days"])
def test_alerts_match_a_plain_pass(spark, span):
    rng = random.Random(2)
    start = datetime.datetime(2020, 1, 1)
    records = [(n, f"i{rng.randrange(4)}", start + datetime.timedelta(minutes=rng.randrange(3000)), float(rng.randint(1, 5))) for n in range(600)]
    usual = {"i0": 4.0, "i1": 3.5, "i2": 4.5}
    expected, past, low = set(), collections.defaultdict(list), collections.defaultdict(bool)
    for offset, item, at, rating in sorted(records, key=lambda r: (r[2], r[0])):
        past[item].append(rating)
        mean = sum(past[item][-5:]) / 5
        now = item in usual and len(past[item]) >= 5 and round(usual[item] - mean, 6) >= 1
        if now and not low[item]:
            expected.add((offset, item, round(mean, 9)))
        low[item] = now
    made = spark.createDataFrame(records, "feed_offset long, asin string, arrived_at timestamp, overall double")
    means = spark.createDataFrame(list(usual.items()), "asin string, usual_mean double")
    found = {(r.feed_offset, r.asin, round(r.recent_mean, 9)) for r in rating_alerts(made, means, span=span).collect()}
    assert found == expected and len(expected) > 20


def factors(spark, values):
    return spark.createDataFrame([(n, row.tolist()) for n, row in enumerate(values)], "id int, features array<float>")


def test_new_users_solve_their_equations(spark, monkeypatch):
    """Every user's factors meet the conditions of the least-squares problem, also when their ratings are dealt out."""
    rng = np.random.default_rng(3)
    monkeypatch.setattr(new_users, "PART_RATINGS", 40)
    items = rng.gamma(1.0, 0.6, (60, 8)).astype(np.float32)
    rated = [(u, int(i), float(rng.integers(1, 6))) for u in range(40) for i in rng.integers(0, 63, 300 if u == 0 else 1 + u % 9)]
    ratings = spark.createDataFrame(rated, "user_idx int, item_idx int, overall double")
    found = {r.id: np.array(r.features, float) for r in new_users.fold_in_users(ratings, factors(spark, items), 0.09).collect()}
    own = collections.defaultdict(list)
    for u, i, r in rated:
        if i < 60:
            own[u].append((items[i].astype(float), r))
    assert set(found) == set(own)
    for u, x in found.items():
        y, r = np.array([v for v, _ in own[u]]), np.array([r for _, r in own[u]])
        slope = y.T @ (y @ x - r) / len(r) + 0.09 * x
        assert np.abs(np.minimum(x, slope)).max() < 1e-4
    assert new_users.fold_in_users(ratings.where("false"), factors(spark, items), 0.09).count() == 0


def test_index_finds_most_of_the_best_items(spark):
    """Few of many cells are visited, and a small sample of users makes the shortlist."""
    rng = np.random.default_rng(4)
    tastes = rng.gamma(0.5, 1.0, (12, 10))
    users = tastes[rng.integers(0, 12, 400)] * rng.uniform(0.7, 1.3, (400, 10))
    items = tastes[rng.integers(0, 12, 1500)] * rng.uniform(0.5, 1.5, (1500, 10))
    users, items = users.astype(np.float32), items.astype(np.float32)
    found = item_index.indexed_top_n(factors(spark, users), factors(spark, items), 5, cell_items=15, visits=12, sample_users=60).toPandas()
    scores = users.astype(float) @ items.T.astype(float)
    fifth = np.sort(scores, axis=1)[:, -5]
    assert len(found) == 2000 and not found.duplicated(["user", "item"]).any()
    assert np.allclose(found["score"], scores[found["user"], found["item"]])
    assert (found["score"] >= fifth[found["user"]] - 1e-5).mean() >= 0.95
    few = item_index.indexed_top_n(factors(spark, users), factors(spark, items[:3]), 5)
    exact = scoring.top_n_pairs(factors(spark, users), factors(spark, items[:3]), 5)
    assert {tuple(r)[:3] for r in few.collect()} == {tuple(r)[:3] for r in exact.collect()}


def test_previews_are_the_first_rows_of_each_stage(spark, sf001, scratch):
    reviews = runs.read_review_table(spark, sf001)
    runs.evaluate(reviews, f"{scratch}/run", [3, 12])
    full = runs.recommend(reviews).orderBy("reviewerID", "rank").limit(12).collect()
    for rows in (3, 12):
        stored = spark.read.parquet(f"{scratch}/run/previews_{rows}/recommendations").orderBy("reviewerID", "rank").collect()
        assert [(r.reviewerID, r.rank) for r in stored] == [(r.reviewerID, r.rank) for r in full[:rows]]
        assert np.allclose([r.score for r in stored], [r.score for r in full[:rows]], atol=1e-5)
        for stage in ("reviews", "triples", "encoded", "predictions"):
            assert spark.read.parquet(f"{scratch}/run/previews_{rows}/{stage}").count() == rows
