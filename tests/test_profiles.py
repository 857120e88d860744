"""Approximate profiles within their error bounds, the k-core against brute force,
the split's laws, request validation and scan pruning."""

import collections

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fixtures import plan_text, reviews_from, row_bag
from reviewlens.operators import evaluation, kcore, popularity, projections, sampling
from reviewlens.plans import jobs, runs
from reviewlens.sources.tables import reviews_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def reviews_pd(request, data_root, spark):
    path = f"{data_root}/{request.param}"
    return path, pd.read_parquet(f"{path}/reviews.parquet")


def test_distinct_reviewers_within_bounds(spark, reviews_pd):
    path, df = reviews_pd
    exact = df.dropna(subset=["asin", "reviewerID"]).groupby("asin").reviewerID.nunique().to_dict()
    est = {r.asin: r.est_reviewers for r in jobs.approx_distinct_reviewers_per_item(spark, path).collect()}
    assert est.keys() == exact.keys()
    errors = {a: abs(est[a] - n) / n for a, n in exact.items()}
    assert max(errors.values()) <= 0.25
    assert sum(e <= 0.10 for e in errors.values()) >= 0.99 * len(errors)
    assert all(errors[a] <= 0.05 for a, n in exact.items() if n < 100)


def test_quartiles_within_rank_bound(spark, reviews_pd):
    path, df = reviews_pd
    rated = df[df.asin.notna() & df.overall.notna()]
    got = {r.asin: r for r in jobs.approx_item_rating_quartiles(spark, path).collect()}
    for asin, grp in rated.groupby("asin"):
        values = sorted(grp.overall)
        n = len(values)
        r = got[asin]
        assert r.n == n
        for q, v in ((25, r.q25), (50, r.q50), (75, r.q75)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (asin, v)
            assert min(abs(k - q / 100 * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters(spark, reviews_pd):
    path, df = reviews_pd
    counts = df[df.asin.notna()].asin.value_counts()
    total = counts.sum()
    got = {r.asin: r.est_count for r in jobs.approx_top_items(spark, path).collect()}
    assert set(counts[counts >= 0.01 * total].index) <= set(got)
    assert all(counts[a] >= 0.009 * total and abs(c - counts[a]) <= 0.001 * total for a, c in got.items())


def test_model_size_estimates(spark, reviews_pd):
    path, df = reviews_pd
    v = df[df.asin.notna() & df.reviewerID.notna() & df.overall.notna()]
    (row,) = jobs.approx_model_size(spark, path).collect()
    assert row.n_ratings == len(v)
    for est, exact in ((row.est_users, v.reviewerID.nunique()), (row.est_items, v.asin.nunique()),
                       (row.est_pairs, len(v.groupby(["reviewerID", "asin"])))):
        assert abs(est - exact) <= 0.10 * exact


def _brute_k_core(rows, k):
    rows = list(rows)
    while True:
        users = collections.Counter(u for u, _ in rows)
        items = collections.Counter(i for _, i in rows)
        kept = [(u, i) for u, i in rows if users[u] >= k and items[i] >= k]
        if len(kept) == len(rows):
            return kept
        rows = kept


@pytest.mark.parametrize("k", [2, 5])
def test_k_core_matches_peeling(spark, reviews_pd, k):
    path, df = reviews_pd
    v = df[df.asin.notna() & df.reviewerID.notna() & df.overall.notna()]
    want = collections.Counter(_brute_k_core(zip(v.reviewerID, v.asin), k))
    got = collections.Counter((r.reviewerID, r.asin) for r in jobs.five_core_filter(spark, path, k).collect())
    assert got == want


def test_k_core_may_be_empty(spark):
    df = reviews_from(spark, [("A", "U1", 3.0, 0, None), ("B", "U2", 4.0, 0, None)])
    assert kcore.k_core(projections.valid_ratings(df), 2).count() == 0


# Made-up keys for property tests of the split.
keys = st.tuples(st.sampled_from(["A", "B", "C", "", "ü"]), st.sampled_from(["U1", "U2", "U3"]),
                 st.one_of(st.none(), st.integers(0, 10**10)))


@settings(max_examples=8, deadline=None)
@given(st.lists(keys, min_size=1, max_size=30), st.integers(1, 7))
def test_split_is_disjoint_exhaustive_and_partition_free(spark, rows, parts):
    df = reviews_from(spark, [(a, u, 3.0, t, None) for a, u, t in rows]).repartition(parts)
    train, test = sampling.split_train_test(projections.valid_ratings(df))
    tr = collections.Counter(tuple(r) for r in train.collect())
    te = collections.Counter(tuple(r) for r in test.collect())
    assert sum(tr.values()) + sum(te.values()) == len(rows)
    assert not set(tr) & set(te)
    again = sampling.with_split(projections.valid_ratings(df.coalesce(1))).collect()
    assert collections.Counter(tuple(r)[:4] for r in again if r.side == "train") == tr


def test_split_share_is_about_eighty_percent(spark, sf01):
    sides = collections.Counter(r.side for r in jobs.split_train_test(spark, sf01).collect())
    share = sides["train"] / (sides["train"] + sides["test"])
    assert abs(share - 0.8) < 0.03


def test_request_validation(spark, data_root):
    path = f"{data_root}/sf0.01"
    got = {r.run_id: r for r in runs.run_request_validation(spark, path).collect()}
    req = pd.read_parquet(f"{path}/run_requests.parquet")
    files = set(pd.read_parquet(f"{path}/reviews.parquet").source_file)
    for r in req.itertuples():
        g = got[r.run_id]
        ds = r.dataset
        want_file = None if ds is None or ds == "" else ds if ds.endswith(".json") else ds + ".json"
        n = 5 if pd.isna(r.num_predictions) else int(r.num_predictions)
        rows = 10 if pd.isna(r.rows) else int(r.rows)
        reason = ("missing dataset" if want_file is None else "unknown dataset" if want_file not in files
                  else "num_predictions out of range" if not 1 <= n <= 20
                  else "rows out of range" if not 1 <= rows <= 5000 else None)
        assert (g.dataset_file, g.num_predictions, g.rows, g.reason, g.accepted) == (want_file, n, rows, reason, reason is None)


def _requests(spark, folder):
    """Made-up requests and reviews: two files with their own users and items, and one without any rating."""
    def file(name, tag, people):
        rows = [(f"{tag}{i % 7}", f"{tag}U{i % people}", float(i % 5 + 1), i, "2") for i in range(200)]
        return reviews_from(spark, rows).withColumn("source_file", F.lit(name))

    empty = reviews_from(spark, [("Z", "ZU", None, 0, None)]).withColumn("source_file", F.lit("empty.json"))
    file("a.json", "A", 20).unionByName(file("b.json", "B", 30)).unionByName(empty).write.parquet(f"{folder}/reviews.parquet")
    spark.createDataFrame(
        [(1, "a", 2, None, True, True), (2, "a.json", 6, 3, False, True), (3, "b", None, 4, True, False),
         (4, "empty", None, None, True, True), (5, "missing", None, None, True, True)],
        "run_id bigint, dataset string, num_predictions int, rows int, verbose boolean, show_visualizations boolean",
    ).write.parquet(f"{folder}/run_requests.parquet")


def test_requested_runs_use_their_own_file(spark, tmp_path):
    folder = str(tmp_path)
    _requests(spark, folder)
    by = collections.defaultdict(list)
    for r in runs.requested_runs_recommendations(spark, folder).collect():
        by[(r.run_id, r.reviewerID)].append(r)
    # Every user of a file has enough ratings to be trained; its lists hold that file's items alone.
    assert collections.Counter(run for run, _ in by) == {1: 20, 2: 20, 3: 30}
    for (run_id, user), recs in by.items():
        recs.sort(key=lambda r: r.rank)
        assert [r.rank for r in recs] == list(range(1, {1: 2, 2: 6, 3: 5}[run_id] + 1))
        assert {r.asin[0] for r in recs} == {user[0]} == {"B" if run_id == 3 else "A"}
        assert all(a.score >= b.score for a, b in zip(recs, recs[1:]))

    got = {r.run_id: r for r in runs.requested_runs_evaluation(spark, folder).collect()}
    assert {k: (r.n_reviews, r.n_ratings, r.n_train + r.n_test) for k, r in got.items()} == {
        1: (200, 200, 200), 3: (200, 200, 200), 4: (1, 0, 0)}
    assert got[1].n_scored == got[1].n_test and got[1].rmse > 0 and got[4].rmse is None

    charts = runs.requested_runs_analyses(spark, folder).collect()
    assert collections.Counter((r.run_id, r.analysis) for r in charts) == {
        (1, "items"): 7, (1, "timeline"): 29, (1, "ratings"): 5, (1, "votes"): 5,
        (2, "items"): 3, (2, "timeline"): 29, (2, "ratings"): 5, (2, "votes"): 5,
        (4, "items"): 1, (4, "timeline"): 1}
    assert sum(r.votes for r in charts if r.run_id == 1 and r.analysis == "votes") == 2 * 29


def test_reviewer_item_overlap_matches_sets(spark):
    # Made-up ratings and lists: U1 alone is recommended A, both users are recommended B.
    ratings = spark.createDataFrame([("U1", "A"), ("U1", "A"), ("U1", "B"), ("U2", "A"), ("U3", "C")], "reviewerID string, asin string")
    lists = spark.createDataFrame([("U1", "A"), ("U1", "B"), ("U2", "B")], "reviewerID string, asin string")
    assert row_bag(evaluation.reviewer_item_overlap(ratings, lists)) == {("U1", 3, 2, 1): 1, ("U2", 1, 1, 1): 1, ("U3", 1, 1, 0): 1}


def test_raw_lines_give_recommendations(spark, sf01):
    rows = runs.json_files_recommendation_run(spark, sf01).collect()
    assert rows and {r.rank for r in rows} == {1, 2, 3, 4, 5}


def test_analyses_never_read_review_text(spark, sf001):
    reviews = reviews_table(spark, sf001)
    for df in (popularity.top_item_timeline(reviews), jobs.rating_summary(spark, sf001),
               jobs.reviewer_activity(spark, sf001)):
        schemas = [line for line in plan_text(df).splitlines() if "ReadSchema" in line]
        assert schemas and not any("reviewText" in line for line in schemas)


def test_filters_reach_the_scan(spark, sf001):
    text = plan_text(projections.valid_ratings(reviews_table(spark, sf001)))
    pushed = "".join(l for l in text.splitlines() if "PushedFilters" in l)
    assert "IsNotNull(asin)" in pushed and "IsNotNull(reviewerID)" in pushed


def test_analyses_keep_work_partitioned(spark, sf001):
    # No keyed analysis may funnel table rows through one partition.  (Whole-table
    # aggregates such as the quality report gather one partial row per partition.)
    for job in (jobs.item_review_counts, jobs.item_rating_summary, jobs.reviewer_activity,
                jobs.most_helpful_reviews_per_item, jobs.source_file_summary,
                jobs.approx_distinct_reviewers_per_item, jobs.item_daily_timelines):
        text = plan_text(job(spark, sf001))
        assert "SinglePartition" not in text, job.__name__


@pytest.mark.parametrize("zone, parts", [("UTC", 1), ("Asia/Kolkata", 7), ("America/Los_Angeles", 13)])
def test_exact_analyses_ignore_partitioning_and_time_zone(spark, odd, zone, parts):
    from reviewlens.operators import encoding, helpfulness, ratings

    base = reviews_table(spark, odd)
    ops = (ratings.item_rating_summary, helpfulness.reviewer_activity, popularity.item_monthly_ratings,
           popularity.review_timestamps, lambda df: encoding.id_dictionary(projections.valid_ratings(df), "asin"))
    want = [row_bag(op(base)) for op in ops]
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [row_bag(op(base.repartition(parts))) for op in ops]
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
    for g, w in zip(got, want):
        g_rows, w_rows = sorted(g.elements(), key=_sort_key), sorted(w.elements(), key=_sort_key)
        assert len(g_rows) == len(w_rows)
        for x, y in zip(g_rows, w_rows):
            assert all(a == pytest.approx(b, rel=1e-12) if isinstance(a, float) else a == b for a, b in zip(x, y))


def _sort_key(row):
    return tuple("" if v is None else f"{v:.6f}" if isinstance(v, float) else str(v) for v in row)
