"""End-to-end runs of the recommendation job and its request handling.

A run reads reviews under the fixed ten-column schema, encodes IDs on all valid
ratings, splits them by hash bucket, fits the seeded factor model and writes its
results.  The verbose and analysis runs add profiling, evaluation and the
analyses behind each chart, all computed on the cluster and written as tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.checkpoints import work_dir
from reviewlens.functions.columns import has_rating, parsed_votes
from reviewlens.operators import evaluation, helpfulness, model, popularity, quality, ratings, sampling
from reviewlens.operators.model import SavedRecommender
from reviewlens.plans.prepare import ModelInputs, model_inputs
from reviewlens.schema import REVIEW_FIELDS, REVIEW_KEY, REVIEW_SCHEMA
from reviewlens.sources.json_lines import feed_records, parse_review_lines
from reviewlens.sources.tables import read_table, table_path

DEFAULT_PREDICTIONS = 5
DEFAULT_ROWS = 10
MAX_PREDICTIONS = 20
MAX_ROWS = 5000


def read_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored reviews under the explicit ten-column review schema (nothing inferred)."""
    return spark.read.schema(REVIEW_SCHEMA).parquet(table_path(data_dir, "reviews"))


def _fit(inputs: ModelInputs, blocks: int) -> SavedRecommender:
    return SavedRecommender(model.fit_recommender(inputs.train, blocks=blocks), inputs.users, inputs.items)


def recommend(reviews: DataFrame, n: int = DEFAULT_PREDICTIONS, blocks: int = model.BLOCKS) -> DataFrame:
    """Encode, split, fit and list every trained user's ``n`` best items with original IDs."""
    inputs = model_inputs(reviews)
    return _fit(inputs, blocks).recommend(n)


@dataclass
class PipelineResult:
    """Everything one run produces: the fitted model and the named stages behind it."""

    model: SavedRecommender
    inputs: ModelInputs
    predictions: DataFrame
    evaluation: DataFrame
    recommendations: DataFrame
    summary: DataFrame


def run_pipeline(reviews: DataFrame, n: int = DEFAULT_PREDICTIONS, blocks: int = model.BLOCKS) -> PipelineResult:
    """Profile, encode, split, fit, score, evaluate and recommend, as one call.

    Only the ID encoding and the fit run eagerly; every returned DataFrame is a
    plan the caller can show, write or aggregate further.
    """
    if not 1 <= n <= MAX_PREDICTIONS:
        raise ValueError("n must be between 1 and 20")
    inputs = model_inputs(reviews)
    fitted = _fit(inputs, blocks)
    predictions = model.score(fitted.model, inputs.test)
    return PipelineResult(
        model=fitted,
        inputs=inputs,
        predictions=predictions,
        evaluation=evaluation.prediction_rmse(predictions),
        recommendations=fitted.recommend(n),
        summary=ratings.rating_summary(reviews),
    )


def default_recommendation_run(spark: SparkSession, data_dir: str, n: int = DEFAULT_PREDICTIONS, blocks: int = model.BLOCKS) -> DataFrame:
    """Default run: write the recommendation table and return it as written."""
    out = work_dir(spark, "recommendations")
    recommend(read_review_table(spark, data_dir), n, blocks).write.parquet(out)
    return spark.read.parquet(out)


def json_files_recommendation_run(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_PREDICTIONS, blocks: int = model.BLOCKS
) -> DataFrame:
    """The default run over raw review lines: parse, fit, write the recommendation table and return it."""
    lines = read_table(spark, data_dir, "review_feed").select("line")
    out = work_dir(spark, "recommendations")
    recommend(parse_review_lines(lines), n, blocks).write.parquet(out)
    return spark.read.parquet(out)


def verbose_evaluation_run(
    spark: SparkSession, data_dir: str, rows: int = DEFAULT_ROWS, blocks: int = model.BLOCKS
) -> DataFrame:
    """Verbose run: profile, preview every stage, fit and report the hold-out error with its counts.

    The returned row is ``n_reviews, n_ratings, n_train, n_test, n_scored, rmse``.
    """
    return evaluate(read_review_table(spark, data_dir), work_dir(spark, "verbose_run"), [rows], blocks)


def evaluate(reviews: DataFrame, out: str, preview_rows: list[int], blocks: int = model.BLOCKS) -> DataFrame:
    """Fit on ``reviews`` and write the run's report to ``out``; returns its metrics row.

    Beside the metrics stand the rating summary and, for each size in ``preview_rows``,
    the first rows of every stage in a stated order (``previews_<size>/<stage>``).
    """
    inputs = model_inputs(reviews)
    fitted = _fit(inputs, blocks)
    predictions = model.score(fitted.model, inputs.test)
    ratings.rating_summary(reviews).write.parquet(f"{out}/rating_summary")
    encoded_order = ["user_idx", "item_idx", "unixReviewTime", "overall"]
    triples = inputs.valid.select("asin", "overall", "reviewerID")
    most, *fewer = sorted(set(preview_rows), reverse=True)
    # A preview of so many rows lists no more users than that, the first by their ID.
    trained = inputs.users.join(fitted.model.userFactors.select(F.col("id").alias("idx")), "idx", "left_semi")
    first_users = quality.stage_preview(trained, ["id"], most).select(F.col("idx").alias("user_idx"))
    review_order = [F.asc_nulls_first(c) for c in quality.PREVIEW_ORDER]
    stages = {
        "reviews": (reviews.select(*REVIEW_FIELDS), review_order),
        "triples": (triples, ["asin", "reviewerID", "overall"]),
        "encoded": (inputs.encoded, encoded_order),
        "predictions": (predictions, encoded_order),
        "recommendations": (fitted.recommend(DEFAULT_PREDICTIONS, first_users), ["reviewerID", "rank"]),
    }
    for name, (df, order) in stages.items():
        quality.stage_preview(df, order, most).write.parquet(f"{out}/previews_{most}/{name}")
        # Smaller previews are the first rows of the largest.
        stored = reviews.sparkSession.read.parquet(f"{out}/previews_{most}/{name}")
        for rows in fewer:
            quality.stage_preview(stored, order, rows).write.parquet(f"{out}/previews_{rows}/{name}")
    err = evaluation.prediction_rmse(predictions)
    scored = err.select(F.struct("n", "rmse")).scalar()
    counts = reviews.select(
        F.lit(1).alias("_row"),
        F.when(F.col("asin").isNotNull() & F.col("reviewerID").isNotNull() & F.col("overall").isNotNull()
               & ~F.isnan("overall"), sampling.split_bucket()).alias("_bucket"),
    ).agg(
        F.count("*").alias("n_reviews"),
        F.count("_bucket").alias("n_ratings"),
        F.count(F.when(F.col("_bucket") < 8000, 1)).alias("n_train"),
        F.count(F.when(F.col("_bucket") >= 8000, 1)).alias("n_test"),
    )
    metrics = counts.select("*", scored["n"].alias("n_scored"), scored["rmse"].alias("rmse"))
    metrics.write.parquet(f"{out}/metrics")
    return reviews.sparkSession.read.parquet(f"{out}/metrics")


def visual_analyses_run(spark: SparkSession, data_dir: str, blocks: int = model.BLOCKS) -> DataFrame:
    """Analysis run: write the data behind every chart and return one row per analysis.

    The analyses are the most-reviewed items, the top item's timeline, the rating histogram, the three
    helpfulness views of the top item, and the trained model's prediction
    diagnostics and error histogram over all scored test rows.
    """
    reviews = read_review_table(spark, data_dir)
    inputs = model_inputs(reviews)
    fitted = _fit(inputs, blocks)
    scored = model.score(fitted.model, inputs.test)
    analyses = {
        "most_reviewed_items": popularity.most_reviewed_items(reviews, 10),
        "top_item_timeline": popularity.top_item_timeline(reviews),
        "rating_histogram": ratings.rating_histogram(reviews),
        "top_item_rating_vote_points": helpfulness.top_item_rating_vote_points(reviews),
        "top_item_votes_by_rating": helpfulness.top_item_votes_by_rating(reviews),
        "top_item_reviewer_profile": helpfulness.top_item_reviewer_profile(reviews),
        "predicted_vs_actual": evaluation.predicted_vs_actual(scored),
        "error_histogram": evaluation.error_histogram(scored),
    }
    out = work_dir(spark, "visual_analyses")
    manifest = None
    for name, df in analyses.items():
        path = f"{out}/{name}"
        df.write.parquet(path)
        rows = spark.read.parquet(path).agg(F.count("*").alias("rows"))
        entry = rows.select(F.lit(name).alias("analysis"), "rows", F.lit(path).alias("path"))
        manifest = entry if manifest is None else manifest.unionByName(entry)
    return manifest


def model_save_and_reload(spark: SparkSession, data_dir: str, blocks: int = model.BLOCKS) -> DataFrame:
    """Fit as the default run, save the model with both dictionaries, reload it and score the test rows."""
    inputs = model_inputs(read_review_table(spark, data_dir))
    path = work_dir(spark, "saved_model")
    _fit(inputs, blocks).save(path)
    reloaded = SavedRecommender.load(spark, path)
    test = inputs.test.select("reviewerID", "asin", "unixReviewTime", "overall")
    return reloaded.predict(test).select("reviewerID", "asin", "unixReviewTime", "overall", "prediction")


# --- run requests ---------------------------------------------------------------------


def validate_requests(requests: DataFrame, known_files: DataFrame) -> DataFrame:
    """Check each requested run's arguments, apply defaults and accept or reject it.

    ``known_files`` has one column ``source_file``.  Argument checks need no data;
    the dataset check is a lookup against the known file names.
    """
    ds = F.col("dataset")
    dataset_file = F.when(ds.isNull() | (ds == ""), F.lit(None).cast("string")).when(
        ds.endswith(".json"), ds
    ).otherwise(F.concat(ds, F.lit(".json")))
    req = requests.select(
        "run_id",
        dataset_file.alias("dataset_file"),
        F.coalesce("num_predictions", F.lit(DEFAULT_PREDICTIONS)).cast("int").alias("num_predictions"),
        F.coalesce("rows", F.lit(DEFAULT_ROWS)).cast("int").alias("rows"),
        F.coalesce("verbose", F.lit(False)).alias("verbose"),
        F.coalesce("show_visualizations", F.lit(False)).alias("show_visualizations"),
    )
    known = known_files.select(F.col("source_file").alias("dataset_file")).distinct().withColumn("_known", F.lit(True))
    checked = req.join(known, "dataset_file", "left")
    reason = (
        F.when(F.col("dataset_file").isNull(), F.lit("missing dataset"))
        .when(F.col("_known").isNull(), F.lit("unknown dataset"))
        .when(~F.col("num_predictions").between(1, MAX_PREDICTIONS), F.lit("num_predictions out of range"))
        .when(~F.col("rows").between(1, MAX_ROWS), F.lit("rows out of range"))
    )
    return checked.select(
        "run_id",
        "dataset_file",
        "num_predictions",
        "rows",
        "verbose",
        "show_visualizations",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def run_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every requested run's arguments against the known review files; accept or reject each with a reason."""
    requests = read_table(spark, data_dir, "run_requests")
    files = read_table(spark, data_dir, "reviews").select("source_file")
    return validate_requests(requests, files)


def _serve_files(spark: SparkSession, data_dir: str, requests: DataFrame, serve, schema: str, parallel: int) -> DataFrame:
    """Call ``serve(name, reviews, folder)`` once for every requested dataset file and gather what it returns.

    The reviews of all requested files are written once, partitioned by file, so each
    file's run reads its own part alone.  The driver holds only file names, one per run
    it submits.  The result has ``schema`` and the ``dataset_file``.
    """
    out = work_dir(spark, "requested_runs")
    files = requests.select(F.col("dataset_file").alias("source_file")).distinct()
    source = read_table(spark, data_dir, "reviews").select(*REVIEW_FIELDS, "source_file")
    # A join by file name would gather all reviews of a file in one task.
    source.join(F.broadcast(files), "source_file", "left_semi").write.partitionBy("source_file").parquet(f"{out}/reviews")
    stored = spark.read.schema(source.schema).parquet(f"{out}/reviews")
    names = [r.source_file for r in files.orderBy("source_file").collect()]

    def run(number: int) -> DataFrame:
        reviews = stored.where(F.col("source_file") == names[number]).select(*REVIEW_FIELDS)
        return serve(names[number], reviews, f"{out}/run_{number}").withColumn("dataset_file", F.lit(names[number]))

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(run, range(len(names))))
    return reduce(DataFrame.unionByName, results, spark.createDataFrame([], f"{schema}, dataset_file string"))


def requested_runs_recommendations(
    spark: SparkSession, data_dir: str, parallel: int = 8, blocks: int = model.BLOCKS
) -> DataFrame:
    """Serve every accepted request: its dataset file's model and each trained user's best items.

    Requests for one file share its model, since the fit depends on the file alone; each
    takes its first ``num_predictions`` ranks.  The result is written with a folder for each
    request (``run_id=<id>``).
    """
    accepted = run_request_validation(spark, data_dir).where("accepted").select("run_id", "dataset_file", "num_predictions")

    def serve(name: str, reviews: DataFrame, folder: str) -> DataFrame:
        recommend(reviews, MAX_PREDICTIONS, blocks).write.parquet(folder)
        return spark.read.parquet(folder)

    schema = "reviewerID string, rank int, asin string, score double"
    tables = _serve_files(spark, data_dir, accepted, serve, schema, parallel)
    served = F.broadcast(accepted).join(tables, "dataset_file").where("rank <= num_predictions")
    out = work_dir(spark, "requested_recommendations")
    served.select("run_id", "reviewerID", "rank", "asin", "score").write.partitionBy("run_id").parquet(out)
    return spark.read.schema(f"run_id bigint, {schema}").parquet(out).select("run_id", "reviewerID", "rank", "asin", "score")


def requested_runs_evaluation(
    spark: SparkSession, data_dir: str, parallel: int = 8, blocks: int = model.BLOCKS
) -> DataFrame:
    """Serve the verbose flag: each such request's counts and hold-out error, with its previews written.

    Requests for one file share its run; a preview is written for every number of rows asked for.
    """
    accepted = run_request_validation(spark, data_dir).where("accepted and verbose").select("run_id", "dataset_file", "rows")
    # Bounded by the files and the range of ``rows``, however many requests there are.
    sizes = {r.dataset_file: r.sizes for r in accepted.groupBy("dataset_file").agg(F.collect_set("rows").alias("sizes")).collect()}

    def serve(name: str, reviews: DataFrame, folder: str) -> DataFrame:
        return evaluate(reviews, folder, sizes[name], blocks)

    schema = "n_reviews bigint, n_ratings bigint, n_train bigint, n_test bigint, n_scored bigint, rmse double"
    metrics = _serve_files(spark, data_dir, accepted, serve, schema, parallel)
    return accepted.join(metrics, "dataset_file").drop("dataset_file", "rows")


def requested_runs_analyses(
    spark: SparkSession, data_dir: str, parallel: int = 8, blocks: int = model.BLOCKS
) -> DataFrame:
    """Serve the visualization flag: the data behind each such request's charts.

    Rows of ``items`` (most-reviewed items, as many as the request's ``rows``), ``timeline``
    and ``votes`` (of the top item) and ``ratings``; the model's predictions by true rating
    and its error histogram are written for every file.
    """
    accepted = run_request_validation(spark, data_dir).where("accepted and show_visualizations")
    accepted = accepted.select("run_id", "dataset_file", "rows")

    def serve(name: str, reviews: DataFrame, folder: str) -> DataFrame:
        inputs = model_inputs(reviews)
        scored = model.score(_fit(inputs, blocks).model, inputs.test)
        evaluation.predicted_vs_actual(scored).write.parquet(f"{folder}/predicted_vs_actual")
        evaluation.error_histogram(scored).write.parquet(f"{folder}/error_histogram")
        chart_rows(reviews).write.parquet(f"{folder}/charts")
        return spark.read.parquet(f"{folder}/charts")

    schema = "analysis string, asin string, unixReviewTime bigint, overall double, n bigint, votes bigint, place int"
    charts = _serve_files(spark, data_dir, accepted, serve, schema, parallel)
    served = F.broadcast(accepted).join(charts, "dataset_file").where("place is null or place <= rows")
    return served.select("run_id", "analysis", "asin", "unixReviewTime", "overall", "n", "votes")


def chart_rows(reviews: DataFrame) -> DataFrame:
    """Most-reviewed items with their place, the top item's timeline and votes, and the ratings, in one table."""
    # At most MAX_ROWS rows reach the window that numbers them.
    items = popularity.most_reviewed_items(reviews, MAX_ROWS).withColumnRenamed("review_count", "n")
    place = F.row_number().over(Window.orderBy(F.desc("n"), "asin"))
    top = reviews.join(F.broadcast(popularity.top_item(reviews).select("asin")), "asin", "left_semi")
    rated, n = has_rating("overall"), F.count("*").alias("n")
    votes = F.coalesce(F.sum(parsed_votes("vote")), F.lit(0)).alias("votes")
    parts = {
        "items": items.withColumn("place", place),
        "timeline": top.groupBy("asin", "unixReviewTime").agg(n),
        "ratings": reviews.where(rated).groupBy("overall").agg(n),
        "votes": top.where(rated).groupBy("asin", "overall").agg(n, votes),
    }
    named = [df.withColumn("analysis", F.lit(name)) for name, df in parts.items()]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
    return stacked.select("analysis", "asin", "unixReviewTime", "overall", "n", "votes", "place")


# --- feed merge -------------------------------------------------------------------------

MERGED_FIELDS = REVIEW_FIELDS + ["source_file"]


def _latest(records: DataFrame, order: Column) -> DataFrame:
    """The record of greatest ``order`` per review key, as ``w``; records without an order do not count."""
    value = F.struct(*[F.col(c) for c in MERGED_FIELDS], "arrived_at", "feed_offset")
    return records.groupBy(*REVIEW_KEY).agg(F.max_by(value, order).alias("w"))


def feed_winners(records: DataFrame) -> DataFrame:
    """One record per review key among valid feed records: the latest arrival, ties to the higher offset.

    ``records`` are parsed feed rows with ``reason`` null, ``arrived_at`` and
    ``feed_offset``.  The choice is an aggregate (``max_by``), merged map-side.
    """
    return _latest(records, F.struct("arrived_at", "feed_offset")).select("w.*")


def merge_feed(reviews: DataFrame, feed: DataFrame) -> DataFrame:
    """Reviews with valid feed records merged in by review key, the newest arrival winning.

    Rows whose key no valid record has stay unchanged (repeats and null key parts
    included); each winning record replaces every row with its key.  Merging the
    same feed again gives the same table.
    """
    # A filter on ``reason`` would move below the parser and parse each line again for every check.
    order = F.when(F.col("reason").isNull(), F.struct("arrived_at", "feed_offset"))
    winners = _latest(feed_records(feed), order).where("w is not null").select("w.*")
    kept = reviews.join(winners.select(*REVIEW_KEY), REVIEW_KEY, "left_anti")
    return kept.select(*MERGED_FIELDS).unionByName(winners.select(*MERGED_FIELDS))


def feed_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the reviews, write the merged table and return it."""
    reviews = read_table(spark, data_dir, "reviews")
    feed = read_table(spark, data_dir, "review_feed")
    out = work_dir(spark, "merged_reviews")
    merge_feed(reviews, feed).write.parquet(out)
    return spark.read.parquet(out)


RUN_REQUEST_VALIDATION_SQL = """
WITH r AS (
  SELECT run_id,
         CASE WHEN dataset IS NULL OR dataset = '' THEN NULL WHEN suffix(dataset, '.json') THEN dataset
              ELSE dataset || '.json' END AS dataset_file,
         CAST(coalesce(num_predictions, 5) AS INTEGER) AS num_predictions,
         CAST(coalesce("rows", 10) AS INTEGER) AS "rows",
         coalesce("verbose", false) AS "verbose", coalesce(show_visualizations, false) AS show_visualizations
  FROM run_requests),
c AS (
  SELECT *, CASE WHEN dataset_file IS NULL THEN 'missing dataset'
    WHEN dataset_file NOT IN (SELECT source_file FROM reviews WHERE source_file IS NOT NULL) THEN 'unknown dataset'
    WHEN num_predictions NOT BETWEEN 1 AND 20 THEN 'num_predictions out of range'
    WHEN "rows" NOT BETWEEN 1 AND 5000 THEN 'rows out of range' END AS reason
  FROM r)
SELECT run_id, dataset_file, num_predictions, "rows", "verbose", show_visualizations, reason IS NULL AS accepted, reason FROM c
"""


def _merge_sql() -> str:
    from reviewlens.sources.json_lines import FEED_RECORDS_SQL

    fields = ", ".join(MERGED_FIELDS)
    key_match = "r.reviewerID = w.reviewerID AND r.asin = w.asin AND r.unixReviewTime = w.unixReviewTime"
    return f"""
WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY reviewerID, asin, unixReviewTime
                                 ORDER BY arrived_at DESC, feed_offset DESC) AS rn
    FROM ({FEED_RECORDS_SQL}) WHERE reason IS NULL)
  WHERE rn = 1)
SELECT {fields} FROM reviews r WHERE NOT EXISTS (SELECT 1 FROM w WHERE {key_match})
UNION ALL
SELECT {fields} FROM w
"""


# Reviews with the feed merged in by review key, newest arrival winning (DuckDB).
FEED_MERGE_UPSERT_SQL = _merge_sql()
