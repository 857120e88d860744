"""Laws of the trained factor model and its recommendations, on the stored reviews."""

import glob
import os
from urllib.parse import unquote, urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import plan_text, reviews_from
from reviewlens.checkpoints import checkpoint_root
from reviewlens.operators import evaluation, model, sampling, scoring
from reviewlens.plans import jobs, runs
from reviewlens.plans.prepare import model_inputs
from reviewlens.sources.tables import reviews_table


@pytest.fixture(scope="module")
def fitted(spark, sf01):
    inputs = model_inputs(reviews_table(spark, sf01))
    inputs.train.cache()
    return inputs, model.fit_recommender(inputs.train)


def test_factors_are_rank_25_non_negative(fitted):
    inputs, m = fitted
    for factors, col in ((m.userFactors, "user_idx"), (m.itemFactors, "item_idx")):
        ids = {r.id for r in factors.collect()}
        assert ids == {r[0] for r in inputs.train.select(col).distinct().collect()}
        for r in factors.collect():
            assert len(r.features) == 25 and min(r.features) >= 0


def test_user_factors_solve_their_least_squares_step(fitted):
    inputs, m = fitted
    items = {r.id: np.array(r.features, dtype=np.float64) for r in m.itemFactors.collect()}
    users = {r.id: np.array(r.features, dtype=np.float64) for r in m.userFactors.collect()}
    by_user = {}
    for r in inputs.train.select("user_idx", "item_idx", "overall").collect():
        by_user.setdefault(r.user_idx, []).append((r.item_idx, r.overall))
    worst = 0.0
    for u, obs in by_user.items():
        y = np.stack([items[i] for i, _ in obs])
        r = np.array([o for _, o in obs])
        x = users[u]
        g = y.T @ (y @ x - r) / len(obs) + 0.09 * x
        worst = max(worst, float(np.max(np.abs(np.minimum(x, g)))))
    assert worst < 1e-4


def test_model_beats_the_global_mean(spark, fitted):
    inputs, m = fitted
    pred = model.score(m, inputs.test)
    (n, rmse), = [tuple(r) for r in evaluation.prediction_rmse(pred).collect()]
    base = evaluation.global_mean_baseline_rmse(inputs.train, inputs.scored_test).collect()[0]
    assert n == base.n > 0
    assert rmse < base.rmse
    train_rmse = evaluation.prediction_rmse(model.score(m, inputs.train)).collect()[0].rmse
    train_base = evaluation.global_mean_baseline_rmse(inputs.train, inputs.train).collect()[0].rmse
    assert train_rmse < train_base


def test_fit_is_reproducible(spark, fitted):
    inputs, m = fitted
    again = model.fit_recommender(inputs.train)
    a = {r.id: r.features for r in m.userFactors.collect()}
    b = {r.id: r.features for r in again.userFactors.collect()}
    assert a.keys() == b.keys()
    assert max(abs(x - y) for k in a for x, y in zip(a[k], b[k])) < 1e-5


def test_nothing_is_shuffled_between_the_block_product_and_the_scorer(spark, fitted):
    inputs, m = fitted
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = plan_text(model.recommend_unrated(m, inputs.encoded, 5)).split("\n\n")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    between = plan[plan.index("MapInPandas"):plan.index("CartesianProduct")]
    assert "Exchange" not in between and "Join" not in between


def test_runs_without_training_rows_are_empty(spark, scratch):
    # Made-up reviews whose only ratings are missing.
    reviews_from(spark, [("A", "U1", None, 0, None), ("B", "U2", None, 1, None)]).withColumn(
        "source_file", F.lit("a.json")).write.parquet(f"{scratch}/reviews.parquet")
    table = runs.default_recommendation_run(spark, scratch)
    assert table.columns == ["reviewerID", "rank", "asin", "score"] and table.isEmpty()
    (row,) = runs.verbose_evaluation_run(spark, scratch).collect()
    assert (row.n_reviews, row.n_ratings, row.n_train, row.n_scored, row.rmse) == (2, 0, 0, 0, None)
    assert runs.model_save_and_reload(spark, scratch).isEmpty()
    for job in (jobs.fit_recommender, jobs.recommend_for_users, jobs.learned_prediction_diagnostics,
                jobs.recommend_unrated_items, jobs.refit_all_recommend):
        assert job(spark, scratch).isEmpty()


def _brute_top(users, items, n, exclude=frozenset()):
    out = {}
    for u, x in users.items():
        scored = sorted(((-float(np.dot(x, y)), i) for i, y in items.items() if (u, i) not in exclude))
        out[u] = [(i, -s) for s, i in scored[:n]]
    return out


def test_blocked_top_n_matches_brute_force(spark, fitted):
    inputs, m = fitted
    users = {r.id: np.array(r.features, dtype=np.float64) for r in m.userFactors.collect()}
    items = {r.id: np.array(r.features, dtype=np.float64) for r in m.itemFactors.collect()}
    rated = {(r.user_idx, r.item_idx) for r in inputs.encoded.select("user_idx", "item_idx").collect()}
    exclude = spark.createDataFrame(sorted(rated), "user int, item int")
    # Small blocks force many block pairs.
    top = scoring.top_n_pairs(m.userFactors, m.itemFactors, 7, exclude=exclude, block_rows=37).collect()
    want = _brute_top(users, items, 7, rated)
    got = {}
    for r in sorted(top, key=lambda r: (r.user, r.rank)):
        got.setdefault(r.user, []).append((r.item, r.score))
    assert got.keys() == {u for u, v in want.items() if v}
    for u, lst in got.items():
        assert [i for i, _ in lst] == [i for i, _ in want[u]]
        assert np.allclose([s for _, s in lst], [s for _, s in want[u]], rtol=1e-9)


def test_mllib_recommendations_laws(spark, fitted):
    inputs, m = fitted
    lists = model.recommend_for_users(m, 5).collect()
    items = {r.id: np.array(r.features) for r in m.itemFactors.collect()}
    users = {r.id: np.array(r.features) for r in m.userFactors.collect()}
    assert {r.user_idx for r in lists} == set(users)
    for r in lists:
        scores = [e.rating for e in r.recommendations]
        ids = [e.item_idx for e in r.recommendations]
        assert len(ids) == min(5, len(items)) and len(set(ids)) == len(ids)
        assert all(a >= b for a, b in zip(scores, scores[1:])) and min(scores) >= 0
        assert np.allclose(scores, [np.dot(users[r.user_idx], items[i]) for i in ids], atol=1e-5)
        best = sorted((np.dot(users[r.user_idx], y) for y in items.values()), reverse=True)[:5]
        assert scores == pytest.approx(best, abs=1e-5)


def _check_ranked_table(df, n, forbidden=frozenset(), allowed_items=None):
    rows = df.collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.reviewerID, []).append(r)
    for user, recs in by_user.items():
        recs.sort(key=lambda r: r.rank)
        assert [r.rank for r in recs] == list(range(1, len(recs) + 1))
        assert len(recs) <= n
        assert len({r.asin for r in recs}) == len(recs)
        assert all(r.score >= 0 for r in recs)
        assert all(a.score >= b.score - 1e-12 for a, b in zip(recs, recs[1:]))
        assert not any((user, r.asin) in forbidden for r in recs)
        if allowed_items is not None:
            assert all(r.asin in allowed_items for r in recs)
    return by_user


def test_unrated_recommendations(spark, sf01):
    df = jobs.recommend_unrated_items(spark, sf01)
    valid = reviews_table(spark, sf01).where(
        "asin IS NOT NULL AND reviewerID IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)"
    )
    rated = {(r.reviewerID, r.asin) for r in valid.select("reviewerID", "asin").distinct().collect()}
    by_user = _check_ranked_table(df, 5, forbidden=rated)
    train = model_inputs(reviews_table(spark, sf01)).train
    items = {r.asin for r in train.select("asin").distinct().collect()}
    unrated = {r.reviewerID: sum((r.reviewerID, i) not in rated for i in items) for r in train.select("reviewerID").distinct().collect()}
    assert {u: len(recs) for u, recs in by_user.items()} == {u: min(5, n) for u, n in unrated.items() if n}


def test_refit_all_recommendations(spark, sf01):
    df = jobs.refit_all_recommend(spark, sf01)
    valid = reviews_table(spark, sf01).where(
        "asin IS NOT NULL AND reviewerID IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)"
    )
    rated = {(r.reviewerID, r.asin) for r in valid.select("reviewerID", "asin").distinct().collect()}
    items = {r.asin for r in valid.select("asin").distinct().collect()}
    users = {r.reviewerID for r in valid.select("reviewerID").distinct().collect()}
    by_user = _check_ranked_table(df, 5, forbidden=rated, allowed_items=items)
    with_candidates = {u for u in users if sum((u, i) not in rated for i in items) > 0}
    assert set(by_user) == with_candidates
    for u, recs in by_user.items():
        assert len(recs) == min(5, sum((u, i) not in rated for i in items))


def test_default_run_and_saved_model(spark, sf01):
    table = runs.default_recommendation_run(spark, sf01)
    assert table.columns == ["reviewerID", "rank", "asin", "score"]
    by_user = _check_ranked_table(table, 5)
    inputs = model_inputs(reviews_table(spark, sf01))
    assert set(by_user) == {r.reviewerID for r in inputs.train.select("reviewerID").distinct().collect()}
    assert all(len(recs) == 5 for recs in by_user.values())
    # The reloaded model predicts what the factor tables of a fresh fit give.
    factors = {(r.side, r.id): np.array(r.features) for r in jobs.fit_recommender(spark, sf01).collect()}
    scored = runs.model_save_and_reload(spark, sf01).collect()
    assert len(scored) == inputs.scored_test.count() > 0
    want = [factors["user", r.reviewerID] @ factors["item", r.asin] for r in scored]
    assert [r.prediction for r in scored] == pytest.approx(want, abs=1e-3)


def test_verbose_run_reports_counts_and_error(spark, sf01):
    (row,) = runs.verbose_evaluation_run(spark, sf01).collect()
    assert row.n_train + row.n_test == row.n_ratings <= row.n_reviews
    assert 0 < row.n_scored <= row.n_test
    base = jobs.global_mean_baseline_rmse(spark, sf01).collect()[0]
    assert base.n == row.n_scored and row.rmse < base.rmse


def test_learned_diagnostics_rise_with_rating(spark, sf01):
    rows = sorted(jobs.learned_prediction_diagnostics(spark, sf01).collect(), key=lambda r: r.overall)
    means = [r.mean_prediction for r in rows if r.overall in (1.0, 2.0, 3.0, 4.0, 5.0) and r.n >= 100]
    assert means == sorted(means) and len(means) >= 2
    hist = jobs.learned_error_histogram(spark, sf01).collect()
    sampled = sampling.sample_rows(model_inputs(reviews_table(spark, sf01)).scored_test, 0.01, 0).count()
    assert sum(r.prediction_count for r in hist) == sampled > 0


def test_analysis_run_covers_every_scored_row(spark, sf01):
    rows = {r.analysis: r for r in runs.visual_analyses_run(spark, sf01).collect()}
    scored = model_inputs(reviews_table(spark, sf01)).scored_test.count()
    assert rows["most_reviewed_items"].rows == 10
    assert spark.read.parquet(rows["predicted_vs_actual"].path).selectExpr("sum(n)").first()[0] == scored
    assert spark.read.parquet(rows["error_histogram"].path).selectExpr("sum(prediction_count)").first()[0] == scored


def test_run_pipeline_returns_named_stages(spark, sf001):
    result = runs.run_pipeline(reviews_table(spark, sf001), n=3)
    (n, rmse), = [tuple(r) for r in result.evaluation.collect()]
    assert n == result.predictions.count() and rmse is not None
    recs = result.recommendations.collect()
    assert recs and max(r.rank for r in recs) <= 3
    assert result.summary.columns == ["n", "mean", "std", "min", "p25", "p50", "p75", "max"]
    with pytest.raises(ValueError):
        runs.run_pipeline(reviews_table(spark, sf001), n=21)


def test_popular_unrated_items(spark):
    # Made-up ratings: A is rated most, then B and C tie, then D.
    pairs = [("U1", "A"), ("U2", "A"), ("U3", "A"), ("U1", "B"), ("U2", "B"), ("U1", "C"), ("U3", "C"), ("U1", "D"), ("U3", "A")]
    ratings = spark.createDataFrame(pairs, "reviewerID string, asin string")
    users = spark.createDataFrame([("U1",), ("U2",), ("U3",)], "reviewerID string")
    got = {(r.reviewerID, r["rank"], r.asin) for r in scoring.popular_unrated(ratings, users, 2).collect()}
    assert got == {("U2", 1, "C"), ("U2", 2, "D"), ("U3", 1, "B"), ("U3", 2, "D")}


def test_hit_report_matches_brute_force(spark, sf01, fitted):
    inputs, m = fitted
    report = {r.recommender: r for r in jobs.recommendation_hit_report(spark, sf01).collect()}
    train = [(r.user_idx, r.item_idx, r.asin) for r in inputs.train.select("user_idx", "item_idx", "asin").collect()]
    rated = {(u, i) for u, i, _ in train}
    users, items = {u for u, _ in rated}, {i for _, i in rated}
    liked = {(r.user_idx, r.item_idx) for r in inputs.test.where("overall >= 4").collect()} - rated
    liked = {(u, i) for u, i in liked if u in users and i in items}
    asked = {u for u, _ in liked}

    counts = {}
    for _, i, asin in train:
        counts[i, asin] = counts.get((i, asin), 0) + 1
    popular = [i for i, _ in sorted(counts, key=lambda key: (-counts[key], key[1]))]
    by_count = {(u, i) for u in asked for i in [i for i in popular if (u, i) not in rated][:5]}
    x = {r.id: np.array(r.features, dtype=np.float64) for r in m.userFactors.collect() if r.id in asked}
    y = {r.id: np.array(r.features, dtype=np.float64) for r in m.itemFactors.collect()}
    by_model = {(u, i) for u, best in _brute_top(x, y, 5, rated).items() for i, _ in best}
    for name, listed in (("popularity", by_count), ("model", by_model)):
        row, hits = report[name], len(listed & liked)
        assert (row.n_users, row.n_relevant, row.n_recommended, row.hits) == (len(asked), len(liked), len(listed), hits)
        assert (row.precision, row.recall) == pytest.approx((hits / len(listed), hits / len(liked)))


def test_parameter_search_computes_its_ratings_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def rating(i):
        computed.add(1)
        return float(1 + i % 5)

    pairs = spark.range(0, 60, 1, 1).select((F.col("id") % 10).cast("int").alias("user_idx"), (F.col("id") % 6).cast("int").alias("item_idx"), "id")
    fit = pairs.withColumn("overall", F.udf(rating, "double").asNondeterministic()("id"))
    held_out = pairs.withColumn("overall", F.lit(3.0))
    found = model.search_parameters(fit, held_out, held_out, ranks=(2, 3), regularizations=(0.1, 0.3), blocks=2).collect()
    assert len(found) == 4 and computed.value == 60


def test_parameter_search_reports_the_best_setting(spark, sf01):
    rows = jobs.model_parameter_search(spark, sf01).collect()
    assert {(r["rank"], r.regularization) for r in rows} == {(k, reg) for k in (10, 25) for reg in (0.03, 0.09, 0.3)}
    (best,) = [r for r in rows if r.chosen]
    assert best.validation_rmse == min(r.validation_rmse for r in rows)
    assert all((r.test_rmse is None) != r.chosen for r in rows) and len({r.n_validation for r in rows}) == 1
    assert best.test_rmse < jobs.global_mean_baseline_rmse(spark, sf01).first().rmse


def test_reports_without_ratings(spark, scratch):
    # Made-up reviews without any rating.
    reviews_from(spark, [("A", "U1", None, 0, None)]).withColumn("source_file", F.lit("a.json")).write.parquet(f"{scratch}/reviews.parquet")
    for row in jobs.recommendation_hit_report(spark, scratch).collect():
        assert row[1:] == (0, 0, 0, 0, None, None)
    rows = jobs.model_parameter_search(spark, scratch).collect()
    assert [(r["rank"], r.regularization) for r in rows if r.chosen] == [(10, 0.03)]
    assert all((r.n_validation, r.validation_rmse, r.test_rmse) == (0, None, None) for r in rows)


def test_backtest_knows_only_earlier_years(spark):
    """Made-up ratings over three years; the last year has a user and an item never seen before."""
    rows = [(u, i, float(1 + (u + i) % 5), 2001 + (u * i) % 2) for u in range(12) for i in range(8)]
    rows += [(0, 1, 5.0, 2003), (99, 1, 4.0, 2003), (0, 99, 3.0, 2003), (1, 1, 2.0, None)]
    ratings = spark.createDataFrame(rows, "user_idx int, item_idx int, overall double, year int")
    found = {row.year: row for row in model.backtest_years(ratings, blocks=2).collect()}
    sizes = {year: sum(row[3] == year for row in rows) for year in (2001, 2002, 2003)}
    assert {year: (row.n_train, row.n_test) for year, row in found.items()} == {
        2002: (sizes[2001], sizes[2002]), 2003: (sizes[2001] + sizes[2002], 3)
    }
    mean = sum(row[2] for row in rows[:96]) / 96
    assert found[2003].n_scored == 1 and abs(found[2003].baseline_rmse - abs(mean - 5.0)) < 1e-9


def test_most_users_score_only_the_items_that_can_enter_their_list(spark):
    # 3,000 users and items of random directions; a few items stand out, as after a wrong rating of 50.
    rng = np.random.default_rng(3)
    users, items = rng.random((3000, 4)), rng.random((3000, 4))
    items[::300] *= 10
    users[:3] = 0  # no vector: every item scores 0
    table = lambda rows: spark.createDataFrame([(n, row.tolist()) for n, row in enumerate(rows)], "id int, features array<double>")
    rated = [(user, item) for user in (0, 5, 7) for item in range(0, 3000, 300)] + [(0, 1)]
    exclude = spark.createDataFrame(rated, "user int, item int")
    for pairs in (None, exclude):
        top = scoring.top_n_pairs(table(users), table(items), 5, exclude=pairs, block_rows=64)
        scores = users @ items.T
        if pairs is not None:
            scores[tuple(np.transpose(rated))] = -np.inf
        expected = np.argsort(-scores, axis=1, kind="stable")[:, :5]
        found = {(r.user, r.rank): r.item for r in top.collect()}
        assert found == {(u, k + 1): i for u, row in enumerate(expected.tolist()) for k, i in enumerate(row)}
    stored = spark.read.parquet(max(glob.glob(f"{unquote(urlparse(checkpoint_root(spark)).path)}/reviewlens/top_items-*/users"), key=os.path.getmtime))
    # Beside the excluded users, the ten outstanding items settle the lists.
    assert stored.where("need <= 2").count() < 10
