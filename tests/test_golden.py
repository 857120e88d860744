"""Operators on ten hand-built reviews with known answers."""

import datetime

import pytest

from fixtures import plan_text, reviews_from, ten_reviews
from reviewlens.operators import encoding, evaluation, helpfulness, popularity, projections, ratings, scoring


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_item_review_counts(spark):
    got = dict(rows(popularity.item_review_counts(ten_reviews(spark))))
    assert got == {"0000000007": 4, "B00000000X": 4, "C00000000Y": 2}


def test_null_item_counts_zero(spark):
    df = reviews_from(spark, [(None, "U1", 3.0, 0, None), ("A", "U1", 3.0, 0, None)])
    assert dict(rows(popularity.item_review_counts(df))) == {None: 0, "A": 1}


def test_top_item_tie_goes_to_smaller_id(spark):
    assert rows(popularity.top_item(ten_reviews(spark))) == [("0000000007",)]


def test_top_item_of_empty_input_has_no_row(spark):
    assert rows(popularity.top_item(reviews_from(spark, []))) == []


def test_top_item_reviews(spark):
    got = sorted(rows(popularity.top_item_reviews(ten_reviews(spark))))
    assert got == sorted([("U1", 5.0, "1,204"), ("U2", 4.0, "3"), ("U3", 5.0, None), ("U1", 1.0, None)])


def test_rating_summary(spark):
    (n, mean, std, lo, p25, p50, p75, hi), = rows(ratings.rating_summary(ten_reviews(spark)))
    assert (n, mean, lo, p25, p50, p75, hi) == (10, 3.5, 1.0, 2.25, 4.0, 4.75, 5.0)
    assert std == pytest.approx(1.433721, abs=1e-6)


def test_rating_summary_edges(spark):
    empty = rows(ratings.rating_summary(reviews_from(spark, [])))
    assert empty == [(0, None, None, None, None, None, None, None)]
    one = rows(ratings.rating_summary(reviews_from(spark, [("A", "U", 4.0, 0, None), ("A", "U", float("nan"), 0, None)])))
    assert one == [(1, 4.0, None, 4.0, 4.0, 4.0, 4.0, 4.0)]


def test_rating_histogram(spark):
    got = rows(ratings.rating_histogram(ten_reviews(spark)), "overall")
    assert got == [(1.0, 1), (2.0, 2), (3.0, 1), (4.0, 3), (5.0, 3)]


def test_top_item_timeline(spark):
    got = rows(popularity.top_item_timeline(ten_reviews(spark)))
    assert got == [
        (datetime.datetime(2020, 1, 1, 0, 0), 2),
        (datetime.datetime(2020, 1, 3, 0, 0), 1),
        (datetime.datetime(2020, 1, 3, 12, 0), 1),
    ]


def test_timeline_ignores_session_time_zone(spark):
    before = rows(popularity.top_item_timeline(ten_reviews(spark)))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = rows(popularity.top_item_timeline(ten_reviews(spark)))
        days = rows(popularity.item_daily_timelines(ten_reviews(spark)), "asin", "review_day")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert after == before
    assert days[0] == ("0000000007", datetime.date(2020, 1, 1), 2)


def test_top_item_vote_views(spark):
    df = ten_reviews(spark)
    assert rows(helpfulness.top_item_rating_vote_points(df), "overall") == [(4.0, 3, 1), (5.0, 1204, 1)]
    assert rows(helpfulness.top_item_votes_by_rating(df), "overall") == [(1.0, 1, 0, 0), (4.0, 1, 1, 3), (5.0, 2, 1, 1204)]
    assert rows(helpfulness.top_item_reviewer_profile(df), "reviewerID") == [
        ("U1", 2, 3.0, 1204),
        ("U2", 1, 4.0, 3),
        ("U3", 1, 5.0, None),
    ]


@pytest.mark.parametrize(
    "text, value",
    [("1,204", 1204), (" 7", 7), ("-3", -3), ("+5", 5), ("12", 12), ("n/a", None), ("", None), ("1.5k", None),
     ("-", None), ("9,223,372,036,854,775,808", None), ("\t42\n", 42), ("1 2", None)],
)
def test_parsed_votes(spark, text, value):
    df = spark.createDataFrame([(text,)], "vote string")
    assert rows(helpfulness.vote_values(df)) == [(text, value)]


def test_user_dictionary(spark):
    got = rows(encoding.user_dictionary(projections.valid_ratings(ten_reviews(spark))), "idx")
    assert got == [("U1", 3, 0), ("U2", 3, 1), ("U3", 2, 2), ("U4", 1, 3), ("U5", 1, 4)]


def test_dictionary_is_dense_across_many_partitions(spark):
    # Made-up IDs with counts 1..3, spread over many partitions.
    data = [(f"u{i:04d}", j) for i in range(600) for j in range(i % 3 + 1)]
    df = spark.createDataFrame(data, "reviewerID string, k int").repartition(13)
    got = rows(encoding.id_dictionary(df, "reviewerID"), "idx")
    expect = sorted(((f"u{i:04d}", i % 3 + 1) for i in range(600)), key=lambda x: (-x[1], x[0]))
    assert [(a, b) for a, b, _ in got] == expect
    assert [c for _, _, c in got] == list(range(600))


def _stand_in_predictions(spark):
    reviews = ten_reviews(spark)
    valid = projections.valid_ratings(reviews)
    users = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 0.5]), (2, [1.0, 1.0])], "id int, features array<double>")
    items = spark.createDataFrame([(0, [1.0, 2.25]), (1, [1.5, 0.5])], "id int, features array<double>")
    uidx = spark.createDataFrame([("U1", 0), ("U2", 1), ("U3", 2)], "reviewerID string, user_idx int")
    iidx = spark.createDataFrame([("0000000007", 0), ("B00000000X", 1)], "asin string, item_idx int")
    pairs = valid.join(uidx, "reviewerID").join(iidx, "asin")
    return scoring.predict_ratings(pairs, users, items)


def test_predictions_and_metrics(spark):
    pred = _stand_in_predictions(spark)
    got = sorted(r.prediction for r in pred.collect())
    assert got == sorted([5.5, 3.125, 3.25, 5.5, 2.5, 3.25, 2.0])
    (n, rmse), = rows(evaluation.prediction_rmse(pred))
    assert n == 7 and rmse == pytest.approx(2.022750, abs=1e-6)
    assert rows(evaluation.predicted_vs_actual(pred), "overall") == [
        (1.0, 1, 5.5, 5.5, 5.5), (2.0, 1, 2.5, 2.5, 2.5), (3.0, 1, 3.25, 3.25, 3.25),
        (4.0, 2, 2.5625, 2.0, 3.125), (5.0, 2, 4.375, 3.25, 5.5),
    ]
    hist = rows(evaluation.error_histogram(pred), "bin_start")
    assert [(a, c) for a, _, c in hist] == [(-2.0, 1), (-1.75, 1), (-1.0, 1), (0.25, 1), (0.5, 2), (4.5, 1)]
    assert all(b - a == 0.25 for a, b, _ in hist)


def test_rmse_of_nothing_is_null(spark):
    empty = spark.createDataFrame([], "overall double, prediction double")
    assert rows(evaluation.prediction_rmse(empty)) == [(0, None)]


def test_stand_in_factors_are_exact(spark):
    users = spark.createDataFrame([(i,) for i in range(6)], "idx int")
    got = rows(scoring.stand_in_user_factors(users), "id")
    assert got == [(0, [1.0, 0.0]), (1, [1.25, 0.5]), (2, [1.5, 1.0]), (3, [1.75, 0.0]), (4, [1.0, 0.5]), (5, [1.25, 1.0])]


def test_column_functions_are_codegen_only(spark):
    text = plan_text(helpfulness.item_vote_summary(ten_reviews(spark)))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_shared_dictionaries_number_each_side_densely(spark):
    # Made-up ratings where users and items share sorted partitions.
    data = [(f"i{i % 37:03d}", 3.0, f"u{(i * 7) % 101:03d}", i) for i in range(900)]
    df = spark.createDataFrame(data, "asin string, overall double, reviewerID string, unixReviewTime bigint")
    users, items = encoding.dictionaries(df.repartition(9))
    for got, col in ((users, "reviewerID"), (items, "asin")):
        want = encoding.id_dictionary(df, col)
        assert rows(got, "idx") == rows(want, "idx")
        assert [r[2] for r in rows(got, "idx")] == list(range(got.count()))


def test_lists_hold_every_item_when_n_exceeds_them(spark):
    users = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "id int, features array<double>")
    items = spark.createDataFrame([(5, [1.0, 1.0]), (7, [2.0, 0.0]), (9, [0.0, 3.0])], "id int, features array<double>")
    got = rows(scoring.top_n_pairs(users, items, 20), "user", "rank")
    assert got == [(0, 1, 7, 2.0), (0, 2, 5, 1.0), (0, 3, 9, 0.0), (1, 1, 9, 3.0), (1, 2, 5, 1.0), (1, 3, 7, 0.0)]
    excluded = spark.createDataFrame([(0, 7), (1, 9), (3, 5)], "user int, item int")
    got = rows(scoring.top_n_pairs(users, items, 1, exclude=excluded), "user")
    assert got == [(0, 1, 5, 1.0), (1, 1, 5, 1.0)]


def test_preview_columns_without_epoch(spark):
    assert projections.review_columns(ten_reviews(spark), epoch=False).columns == [
        "asin", "overall", "reviewText", "reviewTime", "reviewerID", "reviewerName", "summary", "verified", "vote"
    ]


def test_sample_is_independent_of_split(spark):
    from reviewlens.operators import sampling

    data = [(f"i{i % 50}", f"u{i}", 3.0, i, None) for i in range(20000)]
    df = projections.valid_ratings(reviews_from(spark, data))
    sampled = sampling.sample_rows(df, 0.01, 42)
    train, _ = sampling.split_train_test(df, 0.8, 42)
    n, in_train = sampled.count(), sampled.join(train, ["asin", "reviewerID", "unixReviewTime"], "left_semi").count()
    assert 120 <= n <= 280
    assert abs(in_train / n - 0.8) < 0.1


def test_empty_input_gives_empty_rankings(spark):
    empty = reviews_from(spark, [])
    assert popularity.top_item_timeline(empty).count() == 0
    assert popularity.most_reviewed_items(empty).count() == 0
    assert rows(evaluation.prediction_rmse(
        spark.createDataFrame([], "overall double, prediction double"))) == [(0, None)]
