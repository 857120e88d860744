"""One job per analysis: ``job(spark, data_dir)`` reads the stored tables under
``data_dir`` and returns the analysis as a DataFrame.

Jobs that write tables put them in a new folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.checkpoints import work_dir
from reviewlens.functions.columns import review_day
from reviewlens.operators import (
    approx,
    encoding,
    evaluation,
    helpfulness,
    item_index,
    kcore,
    model,
    new_users,
    popularity,
    projections,
    quality,
    ratings,
    related_items,
    reliability,
    review_history,
    review_words,
    sampling,
    scoring,
)
from reviewlens.plans.prepare import model_inputs
from reviewlens.sources.json_lines import feed_records, parse_review_lines, split_review_lines
from reviewlens.sources.tables import read_table, reviews_table

# --- reviews: popularity and time ---------------------------------------------------


def item_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per item (not distinct reviewers); a null item counts 0."""
    return popularity.item_review_counts(reviews_table(spark, data_dir))


def most_reviewed_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k items with the most reviews, ties to the smaller item ID."""
    return popularity.most_reviewed_items(reviews_table(spark, data_dir), k)


def top_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single most-reviewed item; no row when there is none."""
    return popularity.top_item(reviews_table(spark, data_dir))


def top_item_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer, rating and raw vote text of every review of the most-reviewed item."""
    return popularity.top_item_reviews(reviews_table(spark, data_dir))


def top_item_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-reviewed item's reviews per review second, oldest first: its popularity over time."""
    return popularity.top_item_timeline(reviews_table(spark, data_dir))


def review_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct epoch second with its UTC wall-clock time."""
    return popularity.review_timestamps(reviews_table(spark, data_dir))


def item_daily_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per item and UTC day, for every item."""
    return popularity.item_daily_timelines(reviews_table(spark, data_dir))


def item_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and month: reviews, rated reviews and mean rating."""
    return popularity.item_monthly_ratings(reviews_table(spark, data_dir))


def yearly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: reviews, rated reviews, mean rating and verified share."""
    return popularity.yearly_rating_trend(reviews_table(spark, data_dir))


def item_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and year: reviews, mean rating and its change from the year before, to spot items that drift."""
    return popularity.item_rating_trend(reviews_table(spark, data_dir))


# --- reviews: ratings and helpfulness -----------------------------------------------


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of all ratings."""
    return ratings.rating_summary(reviews_table(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews at each rating value that occurs."""
    return ratings.rating_histogram(reviews_table(spark, data_dir))


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight rating statistics for every item."""
    return ratings.item_rating_summary(reviews_table(spark, data_dir))


def verified_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, verified against other ratings and the gap between their means."""
    return ratings.verified_rating_gap(reviews_table(spark, data_dir))


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words by the share of low and of high rated reviews that use them, per category file."""
    return review_words.complaint_words(reviews_table(spark, data_dir))


def parsed_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct vote text with its parsed number."""
    return helpfulness.vote_values(reviews_table(spark, data_dir))


def top_item_rating_vote_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-reviewed item's reviews per (rating, votes) point."""
    return helpfulness.top_item_rating_vote_points(reviews_table(spark, data_dir))


def top_item_votes_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the most-reviewed item's votes spread over ratings."""
    return helpfulness.top_item_votes_by_rating(reviews_table(spark, data_dir))


def top_item_reviewer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-reviewed item's reviewers: reviews, mean rating, total votes."""
    return helpfulness.top_item_reviewer_profile(reviews_table(spark, data_dir))


def item_vote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: reviews, voted reviews, total and largest votes."""
    return helpfulness.item_vote_summary(reviews_table(spark, data_dir))


def most_helpful_reviews_per_item(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each item's k reviews with the most helpfulness votes."""
    return helpfulness.most_helpful_reviews_per_item(reviews_table(spark, data_dir), k)


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: volume, items, mean rating, active period and votes received."""
    return helpfulness.reviewer_activity(reviews_table(spark, data_dir))


# --- reviews: projections, previews and SQL -----------------------------------------


def review_columns(spark: SparkSession, data_dir: str, epoch: bool = True) -> DataFrame:
    """The ten review fields, or nine without the epoch time for previews."""
    return projections.review_columns(reviews_table(spark, data_dir), epoch)


def rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item, rating and user of every valid rating: the model input."""
    return projections.rating_triples(reviews_table(spark, data_dir))


def review_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer, item, rating and raw vote text of every review: the helpfulness input."""
    return projections.review_votes(reviews_table(spark, data_dir))


def stage_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """The first rows of the reviews in a total order, for inspection."""
    return quality.preview_reviews(reviews_table(spark, data_dir), rows)


# The statement the analysis run uses to count each item's reviews through SQL.
ITEM_COUNTS_STATEMENT = "SELECT asin, count(asin) AS review_count FROM {reviews} GROUP BY asin"


def query_reviews(spark: SparkSession, reviews: DataFrame, statement: str) -> DataFrame:
    """Run a SQL statement in which ``{reviews}`` names the review table.

    The DataFrame is bound as a parameter of this one statement, so nothing is left
    registered in the session catalog.
    """
    return spark.sql(statement, reviews=reviews)


def query_reviews_sql(spark: SparkSession, data_dir: str, statement: str = ITEM_COUNTS_STATEMENT) -> DataFrame:
    """Run a SQL statement over the reviews bound as ``{reviews}``."""
    return query_reviews(spark, reviews_table(spark, data_dir), statement)


# --- reviews: quality ---------------------------------------------------------------


def review_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews failing each basic data rule, to judge whether a load is fit for modelling."""
    return quality.review_quality_report(reviews_table(spark, data_dir))


def invalid_review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean reviews and the quarantine apart; return the quarantine."""
    clean, quarantined = quality.split_quarantine(reviews_table(spark, data_dir))
    out = work_dir(spark, "review_quarantine")
    clean.write.parquet(f"{out}/clean")
    quarantined.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def deduplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct review row."""
    return quality.deduplicate_reviews(reviews_table(spark, data_dir))


def repeated_user_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who rated one item more than once, with how their ratings differ."""
    return quality.repeated_user_item_pairs(projections.valid_ratings(reviews_table(spark, data_dir)))


def review_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose written date disagrees with their epoch time."""
    return quality.date_mismatch(reviews_table(spark, data_dir))


def source_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category file: rows, valid ratings, users, items, mean rating and time span."""
    return quality.source_file_summary(reviews_table(spark, data_dir))


def five_core_filter(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Valid ratings reduced to the k-core, where every user and item has k ratings."""
    valid = projections.valid_ratings(reviews_table(spark, data_dir))
    return kcore.k_core(valid, k)


# --- reviews: approximate profiles --------------------------------------------------


def approx_distinct_reviewers_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per item."""
    return approx.approx_distinct_reviewers_per_item(reviews_table(spark, data_dir))


def approx_item_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: exact count and approximate rating quartiles."""
    return approx.approx_item_rating_quartiles(reviews_table(spark, data_dir))


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with at least 1% of all reviews, with their counts."""
    return approx.approx_top_items(reviews_table(spark, data_dir))


def approx_model_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings and estimated distinct users, items and pairs, to size the model."""
    return approx.approx_model_size(reviews_table(spark, data_dir))


# --- raw review lines ----------------------------------------------------------------


def parse_review_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows from the feed's raw lines read as review file content."""
    return parse_review_lines(read_table(spark, data_dir, "review_feed").select("line"))


def feed_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line that cannot become a review record, with the reason."""
    records = feed_records(read_table(spark, data_dir, "review_feed"))
    return records.where(F.col("reason").isNotNull()).select("feed_offset", "source_file", "reason")


def review_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw review lines, write the parsed table and the quarantine; return the parsed rows."""
    lines = read_table(spark, data_dir, "review_feed")
    good, bad = split_review_lines(lines, keep=("feed_offset", "source_file"))
    out = work_dir(spark, "review_file_ingest")
    good.write.parquet(f"{out}/reviews")
    bad.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/reviews")


# --- encoding, split and cold start --------------------------------------------------


def user_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense numbering of reviewers of valid ratings, most active first."""
    return encoding.user_dictionary(projections.valid_ratings(reviews_table(spark, data_dir)))


def item_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense numbering of items of valid ratings, most reviewed first."""
    return encoding.item_dictionary(projections.valid_ratings(reviews_table(spark, data_dir)))


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rating with its user and item numbers."""
    return model_inputs(reviews_table(spark, data_dir)).encoded


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rating with its hash bucket and side of the 80/20 split."""
    return sampling.with_split(projections.valid_ratings(reviews_table(spark, data_dir)))


def drop_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ratings whose user and item both occur in training."""
    valid = projections.valid_ratings(reviews_table(spark, data_dir))
    train, test = sampling.split_train_test(valid)
    return scoring.drop_cold_start(test, train)


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many test ratings cannot be scored because their user or item is unseen."""
    valid = projections.valid_ratings(reviews_table(spark, data_dir))
    train, test = sampling.split_train_test(valid)
    return evaluation.cold_start_report(test, train)


def global_mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting the mean training rating: the bar a model must beat."""
    valid = projections.valid_ratings(reviews_table(spark, data_dir))
    train, test = sampling.split_train_test(valid)
    return evaluation.global_mean_baseline_rmse(train, scoring.drop_cold_start(test, train))


# --- scoring with the fixed stand-in factors -----------------------------------------


def _stand_in_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model_inputs(reviews_table(spark, data_dir))
    uf = scoring.stand_in_user_factors(m.users)
    itf = scoring.stand_in_item_factors(m.items)
    return scoring.predict_ratings(m.scored_test, uf, itf)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored test ratings under the fixed stand-in factors."""
    return _stand_in_scored(spark, data_dir).select(
        "asin", "overall", "reviewerID", "unixReviewTime", "user_idx", "item_idx", "prediction"
    )


def prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and stand-in predicted rating of every scored test review."""
    return evaluation.prediction_pairs(_stand_in_scored(spark, data_dir))


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed error of every scored test review under the stand-in factors."""
    return evaluation.prediction_errors(_stand_in_scored(spark, data_dir))


def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and RMSE of the stand-in factors over the scored test reviews."""
    return evaluation.prediction_rmse(_stand_in_scored(spark, data_dir))


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per true rating, the stand-in predictions' count, mean and range."""
    return evaluation.predicted_vs_actual(_stand_in_scored(spark, data_dir))


def error_histogram(spark: SparkSession, data_dir: str, bin_width: float = 0.25) -> DataFrame:
    """The stand-in factors' signed error in fixed-width bins."""
    return evaluation.error_histogram(_stand_in_scored(spark, data_dir), bin_width)


def sample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 1% sample of the stand-in predictions, for plotting."""
    sampled = sampling.sample_rows(_stand_in_scored(spark, data_dir), 0.01, 0)
    return sampled.select("asin", "reviewerID", "unixReviewTime", "overall", "prediction")


def sampled_prediction_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against actual on the seeded 1% sample, per true rating."""
    return evaluation.predicted_vs_actual(sampling.sample_rows(_stand_in_scored(spark, data_dir), 0.01, 0))


def _stand_in_top(spark: SparkSession, data_dir: str, n: int):
    m = model_inputs(reviews_table(spark, data_dir))
    uf = scoring.stand_in_user_factors(m.users.join(m.trained_users, "idx", "left_semi"))
    itf = scoring.stand_in_item_factors(m.items.join(m.trained_items, "idx", "left_semi"))
    return m, scoring.top_n_pairs(uf, itf, n)


def top_n_from_factors(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Every trained user's n best trained items under the stand-in factors, ties to the smaller item."""
    if not 1 <= n <= 20:
        raise ValueError("n must be between 1 and 20")
    _, top = _stand_in_top(spark, data_dir, n)
    return scoring.as_recommendation_lists(top)


def recommendation_table(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The stand-in top-five lists flattened with original IDs and ranks."""
    m, top = _stand_in_top(spark, data_dir, n)
    return scoring.recommendation_table(scoring.as_recommendation_lists(top), m.users, m.items)


def recommendations_already_rated(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """How many stand-in recommendations point at items the user rated in training."""
    m, top = _stand_in_top(spark, data_dir, n)
    rated = m.train.select(F.col("user_idx").alias("user"), F.col("item_idx").alias("item"), F.lit(1).alias("_r"))
    rated = rated.distinct()
    flagged = top.join(rated, ["user", "item"], "left")
    return flagged.agg(
        F.countDistinct("user").alias("n_users"),
        F.count("*").alias("n_recommendations"),
        F.count("_r").alias("already_rated"),
    )


# --- the trained model ------------------------------------------------------------------


def fit_recommender(spark: SparkSession, data_dir: str, blocks: int = model.BLOCKS) -> DataFrame:
    """Fit ALS on the training ratings; both factor tables under original IDs."""
    m = model_inputs(reviews_table(spark, data_dir))
    fitted = model.fit_recommender(m.train, blocks=blocks)
    return model.factor_table(fitted, m.users, m.items)


def recommend_for_users(spark: SparkSession, data_dir: str, n: int = 5, blocks: int = model.BLOCKS) -> DataFrame:
    """Every trained user's n best trained items from the fitted model."""
    m = model_inputs(reviews_table(spark, data_dir))
    return model.recommend_for_users(model.fit_recommender(m.train, blocks=blocks), n)


def _learned_scored(spark: SparkSession, data_dir: str, blocks: int = model.BLOCKS) -> DataFrame:
    m = model_inputs(reviews_table(spark, data_dir))
    return model.score(model.fit_recommender(m.train, blocks=blocks), m.test)


def learned_prediction_diagnostics(spark: SparkSession, data_dir: str, blocks: int = model.BLOCKS) -> DataFrame:
    """Per true rating, how the fitted model's test predictions spread."""
    return evaluation.predicted_vs_actual(_learned_scored(spark, data_dir, blocks))


def learned_error_histogram(spark: SparkSession, data_dir: str, blocks: int = model.BLOCKS) -> DataFrame:
    """The fitted model's signed error on the seeded 1% sample of scored test reviews."""
    return evaluation.error_histogram(sampling.sample_rows(_learned_scored(spark, data_dir, blocks), 0.01, 0), 0.25)


def recommend_unrated_items(spark: SparkSession, data_dir: str, n: int = 5, blocks: int = model.BLOCKS) -> DataFrame:
    """Every trained user's n best items that they have not rated."""
    m = model_inputs(reviews_table(spark, data_dir))
    fitted = model.fit_recommender(m.train, blocks=blocks)
    top = model.recommend_unrated(fitted, m.encoded, n)
    return scoring.decode_recommendations(top, m.users, m.items)


def refit_all_recommend(spark: SparkSession, data_dir: str, n: int = 5, blocks: int = model.BLOCKS) -> DataFrame:
    """Refit on all valid ratings and list every user's n best unrated items."""
    m = model_inputs(reviews_table(spark, data_dir))
    fitted = model.fit_recommender(m.encoded, blocks=blocks)
    top = model.recommend_unrated(fitted, m.encoded, n)
    return scoring.decode_recommendations(top, m.users, m.items)


def reviewer_item_overlap(spark: SparkSession, data_dir: str, n: int = 5, blocks: int = model.BLOCKS) -> DataFrame:
    """Per reviewer, how many of their items the fitted model puts in other users' n best."""
    m = model_inputs(reviews_table(spark, data_dir))
    fitted = model.SavedRecommender(model.fit_recommender(m.train, blocks=blocks), m.users, m.items)
    return evaluation.reviewer_item_overlap(m.valid, fitted.recommend(n))


def recommendation_hit_report(spark: SparkSession, data_dir: str, n: int = 5, blocks: int = model.BLOCKS) -> DataFrame:
    """How many test items that users liked (4 stars or more) are among their n best unrated items.

    One row for the fitted model and one for plain popularity, over the same users.
    """
    m = model_inputs(reviews_table(spark, data_dir))
    fitted = model.fit_recommender(m.train, blocks=blocks)
    pair = ["user_idx", "item_idx"]
    liked = m.scored_test.where("overall >= 4").select("reviewerID", "asin", *pair).distinct()
    path = work_dir(spark, "liked_items")
    liked.join(m.train, pair, "left_anti").write.parquet(path)
    liked = spark.read.parquet(path)

    asked = fitted.userFactors.join(liked.select(F.col("user_idx").alias("id")), "id", "left_semi")
    rated = m.train.select(F.col("user_idx").alias("user"), F.col("item_idx").alias("item"))
    best = scoring.top_n_pairs(asked, fitted.itemFactors, n, exclude=rated.join(asked, F.col("user") == F.col("id"), "left_semi"))
    lists = {
        "model": scoring.decode_recommendations(best, m.users, m.items),
        "popularity": scoring.popular_unrated(m.train, liked, n),
    }
    reports = [evaluation.recommendation_hits(liked, found).select(F.lit(name).alias("recommender"), "*") for name, found in lists.items()]
    return reports[0].unionByName(reports[1])


def model_parameter_search(spark: SparkSession, data_dir: str, blocks: int = model.BLOCKS) -> DataFrame:
    """Validation error of every rank and regularization tried, and the best setting's test error."""
    m = model_inputs(reviews_table(spark, data_dir))
    fit, validation = sampling.split_train_test(m.train, 0.64)
    return model.search_parameters(fit, validation, m.test, blocks=blocks)


def yearly_backtest(spark: SparkSession, data_dir: str, blocks: int = model.BLOCKS) -> DataFrame:
    """Each year's prediction error of a model fitted on earlier years alone."""
    year = F.year(review_day("unixReviewTime"))
    dated = model_inputs(reviews_table(spark, data_dir)).encoded.withColumn("year", F.when(year.between(1, 9999), year))
    return model.backtest_years(dated, blocks)


def recommend_for_new_users(spark: SparkSession, data_dir: str, n: int = 5, blocks: int = model.BLOCKS) -> DataFrame:
    """The trained items' factors, and factors and n best items of users who have test ratings alone."""
    m = model_inputs(reviews_table(spark, data_dir))
    fitted = model.fit_recommender(m.train, blocks=blocks)
    unknown = m.test.join(m.trained_users.select(F.col("idx").alias("user_idx")), "user_idx", "left_anti")
    path = work_dir(spark, "new_user_factors")
    new_users.fold_in_users(unknown, fitted.itemFactors, model.REG_PARAM).write.parquet(path)
    factors = spark.read.parquet(path)
    top = scoring.top_n_pairs(factors, fitted.itemFactors, n)
    return scoring.factors_with_recommendations(factors, fitted.itemFactors, top, m.users, m.items)


def indexed_recommendations(spark: SparkSession, data_dir: str, n: int = 5, blocks: int = model.BLOCKS) -> DataFrame:
    """Both trained factor tables, and every user's n best items as an index of the items finds them."""
    m = model_inputs(reviews_table(spark, data_dir))
    fitted = model.fit_recommender(m.train, blocks=blocks)
    top = item_index.indexed_top_n(fitted.userFactors, fitted.itemFactors, n)
    return scoring.factors_with_recommendations(fitted.userFactors, fitted.itemFactors, top, m.users, m.items)


def also_reviewed_items(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each item's k items whose reviewers overlap most with its own."""
    return related_items.also_reviewed_items(reviews_table(spark, data_dir), k)


def rating_before_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with the number and mean of its item's earlier ratings."""
    return review_history.rating_before_review(reviews_table(spark, data_dir))


def review_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewer's reviews in sessions with less than seven days between neighbours."""
    return review_history.review_sessions(reviews_table(spark, data_dir))


def rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review counts and mean ratings by file, year and verified flag, with all subtotals."""
    return ratings.rating_cube(reviews_table(spark, data_dir))


def reviewer_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each reviewer agrees with other reliable reviewers."""
    return reliability.reviewer_reliability(reviews_table(spark, data_dir))
