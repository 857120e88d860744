"""Streaming jobs over the review feed.

Sinks are written per micro-batch into a folder named by the batch ID
(``batch_id=N``) with overwrite, so when a batch is replayed after a failure it
replaces its own earlier output instead of adding to it.  Together with the
checkpointed source offsets and state this gives exactly-once results.

Re-deliveries (copies of a line text) and versions of a review are told apart by
streaming aggregates that keep one best row per key in the checkpointed state store.
A batch appends the best rows it touched to a change log, and the reader of that log
takes the best row of each key, so the result is the same in whatever order and in
however many batches the feed's files arrive.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.columns import prediction_error, review_day
from reviewlens.operators.scoring import dot
from reviewlens.plans.runs import MERGED_FIELDS, feed_winners
from reviewlens.schema import FEED_SCHEMA, REVIEW_FIELDS, REVIEW_KEY
from reviewlens.sources.json_lines import feed_records

LATE_AFTER_SECONDS = 30 * 86400

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Keeps state on executor disks instead of in their memory, so that it may outgrow the heap.
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of raw lines from Parquet files at ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def parsed_stream(stream: DataFrame) -> DataFrame:
    """Feed lines with their review fields, validity ``reason`` and a hash of the raw text."""
    return feed_records(stream).withColumn("line_hash", F.sha2(F.col("line"), 256))


def _batch_path(root: str, name: str, batch_id: int) -> str:
    return os.path.join(root, name, f"batch_id={batch_id}")


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """Read Parquet output written earlier, or None before anything was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _run(spark: SparkSession, query_writer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query with its checkpoint and its state in the RocksDB store.

    Without ``trigger`` it catches up on everything available and returns when done;
    with one (for example ``{"processingTime": "1 minute"}``) it keeps running and
    the caller manages the returned query.
    """
    # A query copies the session's settings when it starts; the session itself keeps its own.
    store = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DISK_STATE_STORE)
    try:
        q = query_writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(STATE_STORE, store)
    if trigger is None:
        q.awaitTermination()
    return q


# --- ingest -----------------------------------------------------------------------------

RECORD_COLUMNS = ["feed_offset", "arrived_at", "source_file"] + REVIEW_FIELDS


def first_copies(valid: DataFrame) -> DataFrame:
    """Each distinct line's first delivery (lowest offset) among valid parsed feed rows.

    Works on a stream as well as on the rows that a stream has written.
    """
    first = F.min_by(F.struct(*RECORD_COLUMNS), "feed_offset")
    return valid.groupBy("line_hash").agg(first.alias("first")).select("line_hash", "first.*")


def ingest_feed(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger=None,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Append every distinct valid feed record once, quarantining invalid lines.

    Two streaming queries over the same source, each with its own checkpoint:
    ``records`` receives the first copy so far of every valid line text in the batch,
    and ``quarantine`` every invalid line with its offset, source file, raw text and
    reason.  :func:`ingested_records` reads each distinct line once.
    """
    queries = []
    parsed = parsed_stream(feed_stream(spark, source, max_files_per_trigger))
    bad = parsed.where(F.col("reason").isNotNull()).select("feed_offset", "source_file", "line", "reason")
    queries.append(
        _run(
            spark,
            bad.writeStream.format("parquet").option("path", os.path.join(out_dir, "quarantine")),
            os.path.join(checkpoint, "quarantine"),
            trigger,
        )
    )
    valid = parsed.where(F.col("reason").isNull()).select("line_hash", *RECORD_COLUMNS)
    writer = first_copies(valid).writeStream.outputMode("update").foreachBatch(_write_changes(out_dir, "records"))
    queries.append(_run(spark, writer, os.path.join(checkpoint, "records"), trigger))
    return queries


def ingested_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accepted records written by :func:`ingest_feed`, each distinct line once."""
    return first_copies(spark.read.parquet(os.path.join(out_dir, "records"))).select(*RECORD_COLUMNS)


# --- re-deliveries ------------------------------------------------------------------------


def log_deliveries(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger=None,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Append when and where every valid line arrived, with a hash in place of its text."""
    parsed = parsed_stream(feed_stream(spark, source, max_files_per_trigger)).where(F.col("reason").isNull())
    writer = parsed.select("line_hash", "feed_offset", "source_file", "arrived_at").writeStream.format("parquet")
    return [_run(spark, writer.option("path", os.path.join(out_dir, "deliveries")), checkpoint, trigger)]


def redelivery_delays(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every later delivery logged by :func:`log_deliveries`, with its delay in seconds after the first.

    The first delivery is the earliest, ties to the lowest offset.  No line is ever forgotten, so
    every repetition counts, however late it comes and in whatever order files are read.
    """
    log = spark.read.parquet(os.path.join(out_dir, "deliveries"))
    first = log.groupBy("line_hash").agg(F.min(F.struct("arrived_at", "feed_offset")).alias("first"), F.count("*").alias("n"))
    later = log.join(first.where("n > 1"), "line_hash").where(F.col("feed_offset") != F.col("first.feed_offset"))
    delay = (F.unix_micros("arrived_at") - F.unix_micros("first.arrived_at")) / 1_000_000
    return later.select("feed_offset", "source_file", F.col("first.feed_offset").alias("first_offset"), delay.alias("delay_seconds"))


# --- running counts ------------------------------------------------------------------------


def _distinct_valid(stream: DataFrame) -> DataFrame:
    parsed = parsed_stream(stream)
    return parsed.where(F.col("reason").isNull()).dropDuplicates(["line_hash"])


def _write_changes(out_dir: str, name: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(out_dir, name, batch_id))

    return write_batch


def count_items(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger=None,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Keep a running review count per item in checkpointed streaming state.

    Each micro-batch appends the counts it changed to a change log under ``out_dir``.
    """
    counts = _distinct_valid(feed_stream(spark, source, max_files_per_trigger)).groupBy("asin").agg(
        F.count("*").alias("review_count")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(_write_changes(out_dir, "changes"))
    return [_run(spark, writer, checkpoint, trigger)]


def latest_values(spark: SparkSession, out_dir: str, keys: list[str], values: list[str], name="changes") -> DataFrame:
    """The newest value of each key in a change log written per micro-batch."""
    log = spark.read.parquet(os.path.join(out_dir, name))
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def item_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current review count per item from :func:`count_items`."""
    return latest_values(spark, out_dir, ["asin"], ["review_count"])


def track_top_items(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    k: int = 10,
    max_files_per_trigger=None,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Maintain the ``k`` most-reviewed items; each micro-batch writes the current ranking.

    Counts live in streaming state; every trigger ranks the full count table with a
    distributed top-k and writes just ``k`` rows.
    """
    counts = _distinct_valid(feed_stream(spark, source, max_files_per_trigger)).groupBy("asin").agg(
        F.count("*").alias("review_count")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        top = batch.orderBy(F.desc("review_count"), F.asc("asin")).limit(k)
        top.write.mode("overwrite").parquet(_batch_path(out_dir, "ranking", batch_id))

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch)
    return [_run(spark, writer, checkpoint, trigger)]


def top_items(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest ranking written by :func:`track_top_items`, with ranks from 1."""
    log = spark.read.parquet(os.path.join(out_dir, "ranking"))
    last = log.agg(F.max("batch_id")).scalar()
    ranking = log.where(F.col("batch_id") == last)
    # At most k rows: a single ordered window is bounded by k.
    order = Window.orderBy(F.desc("review_count"), F.asc("asin"))
    return ranking.select(F.row_number().over(order).cast("int").alias("rank"), "asin", "review_count")


def count_hourly_arrivals(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger=None,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Lines received per source file and UTC arrival hour, valid and invalid, re-deliveries included.

    No watermark: every line counts however late it arrives, and the state holds one
    row per file and hour.
    """
    parsed = parsed_stream(feed_stream(spark, source, max_files_per_trigger))
    valid = F.col("reason").isNull()
    counts = parsed.groupBy("source_file", F.window("arrived_at", "1 hour").alias("w")).agg(
        F.count("*").alias("lines"),
        F.count(F.when(valid, 1)).alias("valid_lines"),
        F.count(F.when(~valid, 1)).alias("invalid_lines"),
    )
    changes = counts.select("source_file", F.col("w.start").alias("window_start"), "lines", "valid_lines", "invalid_lines")
    writer = changes.writeStream.outputMode("update").foreachBatch(_write_changes(out_dir, "changes"))
    return [_run(spark, writer, checkpoint, trigger)]


def hourly_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current line counts per source file and arrival hour from :func:`count_hourly_arrivals`."""
    return latest_values(spark, out_dir, ["source_file", "window_start"], ["lines", "valid_lines", "invalid_lines"])


def count_daily_items_with_cutoff(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    late_after_seconds: int = LATE_AFTER_SECONDS,
    max_files_per_trigger=None,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Count records per item and review day, setting aside those that arrive too late.

    A record is late when its first delivery arrives more than ``late_after_seconds``
    after it was written.  Each micro-batch writes the first copies it touched to
    ``on_time`` or, set aside whole, to ``late``.
    """
    parsed = parsed_stream(feed_stream(spark, source, max_files_per_trigger))
    valid = parsed.where(F.col("reason").isNull()).select("line_hash", *RECORD_COLUMNS)
    # Compared as whole seconds: a review time may lie beyond what a timestamp can hold.
    arrived = F.ceil(F.unix_micros("arrived_at") / 1_000_000)
    flagged = first_copies(valid).withColumn("late", F.col("unixReviewTime") < arrived - late_after_seconds)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, rows in (("late", batch.where("late")), ("on_time", batch.where("not late"))):
                rows.write.mode("overwrite").parquet(_batch_path(out_dir, name, batch_id))
        finally:
            batch.unpersist()

    writer = flagged.writeStream.outputMode("update").foreachBatch(write_batch)
    return [_run(spark, writer, checkpoint, trigger)]


def daily_item_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records per item, review day and lateness from :func:`count_daily_items_with_cutoff`."""
    log = spark.read.parquet(os.path.join(out_dir, "late")).unionByName(spark.read.parquet(os.path.join(out_dir, "on_time")))
    # A copy with a lower offset can arrive later and be on the other side; only the first copy counts.
    first = log.groupBy("line_hash").agg(F.min_by(F.struct("asin", "unixReviewTime", "late"), "feed_offset").alias("r"))
    days = first.select("r.asin", review_day("r.unixReviewTime").alias("review_day"), "r.late")
    return days.groupBy("asin", "review_day", "late").agg(F.count("*").alias("records"))


# --- model monitoring -----------------------------------------------------------------------


def monitor_predictions(
    spark: SparkSession,
    source: str,
    factors: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger=None,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Predict every arriving rating with a stored model, to compare it with the rating given.

    ``factors`` is the path of a factor table under original IDs
    (:func:`reviewlens.operators.model.factor_table`).  Each micro-batch appends the first
    copies it touched with their prediction, null where the user or item is unknown to the model.
    """
    parsed = parsed_stream(feed_stream(spark, source, max_files_per_trigger))
    valid = parsed.where(F.col("reason").isNull()).select("line_hash", *RECORD_COLUMNS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stored = batch.sparkSession.read.parquet(factors)
        users = stored.where("side = 'user'").select(F.col("id").alias("reviewerID"), F.col("features").alias("user"))
        items = stored.where("side = 'item'").select(F.col("id").alias("asin"), F.col("features").alias("item"))
        known = batch.select("line_hash", "feed_offset", "arrived_at", "reviewerID", "asin", "overall")
        scored = known.join(users, "reviewerID", "left").join(items, "asin", "left")
        scored = scored.withColumn("prediction", dot(F.col("user"), F.col("item"))).drop("user", "item")
        scored.write.mode("overwrite").parquet(_batch_path(out_dir, "scored", batch_id))

    writer = first_copies(valid).writeStream.outputMode("update").foreachBatch(write_batch)
    return [_run(spark, writer, checkpoint, trigger)]


def daily_prediction_error(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records, scored records and RMSE per UTC arrival day from :func:`monitor_predictions`."""
    log = spark.read.parquet(os.path.join(out_dir, "scored"))
    first = log.groupBy("line_hash").agg(F.min_by(F.struct("arrived_at", "overall", "prediction"), "feed_offset").alias("r"))
    day = review_day(F.unix_seconds("r.arrived_at")).alias("day")
    error = prediction_error("r.prediction", "r.overall")
    return first.groupBy(day).agg(
        F.count("*").alias("n_records"), F.count("r.prediction").alias("n_scored"), F.sqrt(F.avg(error * error)).alias("rmse")
    )


# --- upsert ---------------------------------------------------------------------------------


def upsert_feed(
    spark: SparkSession,
    source: str,
    store_dir: str,
    checkpoint: str,
    max_files_per_trigger=None,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Upsert valid feed records into the review store by review key, per micro-batch.

    Each batch appends the newest version so far of every review key it touched to the
    store's update log (``upserts``); invalid lines go to ``quarantine``.  Reading
    the store (:func:`current_store`) applies the newest version of every key to the
    base reviews, so the work per batch grows with the batch, not with the store.
    """
    queries = []
    parsed = parsed_stream(feed_stream(spark, source, max_files_per_trigger))
    bad = parsed.where(F.col("reason").isNotNull()).select("feed_offset", "source_file", "line", "reason")
    queries.append(
        _run(
            spark,
            bad.writeStream.format("parquet").option("path", os.path.join(store_dir, "quarantine")),
            os.path.join(checkpoint, "quarantine"),
            trigger,
        )
    )
    fresh = parsed.where(F.col("reason").isNull()).select(*MERGED_FIELDS, "arrived_at", "feed_offset")
    writer = feed_winners(fresh).writeStream.outputMode("update").foreachBatch(_write_changes(store_dir, "upserts"))
    queries.append(_run(spark, writer, os.path.join(checkpoint, "upserts"), trigger))
    return queries


def current_store(spark: SparkSession, reviews: DataFrame, store_dir: str) -> DataFrame:
    """The review store as of the last applied batch: base reviews with every upsert applied."""
    log = _read_if_present(spark, os.path.join(store_dir, "upserts"))
    if log is None:
        return reviews.select(*MERGED_FIELDS)
    winners = feed_winners(log).select(*MERGED_FIELDS)
    kept = reviews.join(winners.select(*REVIEW_KEY), REVIEW_KEY, "left_anti").select(*MERGED_FIELDS)
    return kept.unionByName(winners)


def _stream_sql() -> dict[str, str]:
    from reviewlens.sources.json_lines import FEED_RECORDS_SQL

    fields = ", ".join(REVIEW_FIELDS)
    firsts = f"""WITH v AS (SELECT * FROM ({FEED_RECORDS_SQL}) WHERE reason IS NULL),
      f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY feed_offset) AS rn FROM v) WHERE rn = 1)"""
    return {
        "stream_redelivery_delay": f"""SELECT feed_offset, source_file, first_offset, (epoch_us(arrived_at) - epoch_us(first_at)) / 1000000 AS delay_seconds
            FROM (SELECT *, first(feed_offset) OVER w AS first_offset, first(arrived_at) OVER w AS first_at
                  FROM ({FEED_RECORDS_SQL}) WHERE reason IS NULL WINDOW w AS (PARTITION BY line ORDER BY arrived_at, feed_offset))
            WHERE feed_offset <> first_offset""",
        "stream_rating_alerts": f"""{firsts},
            u AS (SELECT asin, avg(overall) AS usual_mean FROM reviews WHERE NOT isnan(overall) GROUP BY asin),
            m AS (SELECT f.*, usual_mean, avg(overall) OVER w AS recent_mean, count(*) OVER w AS n FROM f JOIN u USING (asin)
                  WINDOW w AS (PARTITION BY asin ORDER BY arrived_at, feed_offset ROWS 4 PRECEDING)),
            a AS (SELECT *, n = 5 AND round(usual_mean - recent_mean, 6) >= 1 AS low FROM m),
            b AS (SELECT *, lag(low, 1, false) OVER (PARTITION BY asin ORDER BY arrived_at, feed_offset) AS was_low FROM a)
            SELECT feed_offset, asin, arrived_at, usual_mean, recent_mean FROM b WHERE low AND NOT was_low""",
        "feed_stream_ingest": f"{firsts} SELECT feed_offset, arrived_at, source_file, {fields} FROM f",
        "stream_item_review_counts": f"{firsts} SELECT asin, count(*) AS review_count FROM f GROUP BY asin",
        "stream_top_items": f"""{firsts} SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, asin) AS INTEGER) AS rank,
            asin, count(*) AS review_count FROM f GROUP BY asin ORDER BY rank LIMIT 10""",
        "stream_hourly_arrivals": f"""SELECT source_file, to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS window_start,
            count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
            count(*) FILTER (WHERE reason IS NOT NULL) AS invalid_lines
            FROM ({FEED_RECORDS_SQL}) GROUP BY ALL""",
        "stream_daily_item_counts_with_cutoff": f"""{firsts}
            SELECT asin, CAST(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS DATE) AS review_day,
                   epoch(arrived_at) > unixReviewTime + {LATE_AFTER_SECONDS} AS late, count(*) AS records
            FROM f GROUP BY ALL""",
    }


# DuckDB references for the final results of the feed streams, by query name.
STREAM_SQL = _stream_sql()
