"""Streaming jobs over the stored feed table: ``job(spark, data_dir)``.

Each job streams ``review_feed`` from ``data_dir`` to completion (an
available-now trigger), keeping its checkpoint and sinks in a new folder under
the session's shared checkpoint folder, and returns the final result as a batch
DataFrame read from its sink.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reviewlens.checkpoints import work_dir
from reviewlens.operators import model, rating_alerts
from reviewlens.plans import jobs
from reviewlens.sources.tables import read_table
from reviewlens.streaming import feed


def feed_source(data_dir: str, name: str = "review_feed") -> str:
    """A stream source path for table ``name``.

    The braces make a Hadoop glob that matches exactly the table's own path, so a
    table stored as one file streams as well as one stored as a folder of files.
    """
    return os.path.join(data_dir, "{" + f"{name}.parquet" + "}")


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_dir(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, quarantine invalid lines and append each distinct valid line once, as first delivered."""
    out, ckpt = _dirs(spark, "feed_ingest")
    feed.ingest_feed(spark, feed_source(data_dir), out, ckpt)
    return feed.ingested_records(spark, out)


def stream_item_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running review count per item over the streamed feed, re-deliveries dropped."""
    out, ckpt = _dirs(spark, "item_counts")
    feed.count_items(spark, feed_source(data_dir), out, ckpt)
    return feed.item_counts(spark, out)


def stream_top_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most-reviewed items of the streamed feed, re-deliveries dropped."""
    out, ckpt = _dirs(spark, "top_items")
    feed.track_top_items(spark, feed_source(data_dir), out, ckpt, k)
    return feed.top_items(spark, out)


def stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines per source file and arrival hour, valid and invalid."""
    out, ckpt = _dirs(spark, "hourly_arrivals")
    feed.count_hourly_arrivals(spark, feed_source(data_dir), out, ckpt)
    return feed.hourly_arrivals(spark, out)


def stream_daily_item_counts_with_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed records per item and review day, late arrivals counted apart and written to a side output."""
    out, ckpt = _dirs(spark, "daily_item_counts")
    feed.count_daily_items_with_cutoff(spark, feed_source(data_dir), out, ckpt)
    return feed.daily_item_counts(spark, out)


def feed_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid streamed records into the review store by review key, newest arrival winning."""
    out, ckpt = _dirs(spark, "review_store")
    feed.upsert_feed(spark, feed_source(data_dir), out, ckpt)
    return feed.current_store(spark, read_table(spark, data_dir, "reviews"), out)


def stream_prediction_monitor(spark: SparkSession, data_dir: str, blocks: int = model.BLOCKS) -> DataFrame:
    """Fit on the stored training ratings, score the feed as it streams in and report the error per arrival day."""
    out, ckpt = _dirs(spark, "prediction_monitor")
    factors = work_dir(spark, "factors")
    jobs.fit_recommender(spark, data_dir, blocks).write.parquet(factors)
    feed.monitor_predictions(spark, feed_source(data_dir), factors, out, ckpt)
    return feed.daily_prediction_error(spark, out)


def stream_redelivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after its first delivery every repeated line of the streamed feed arrived."""
    out, ckpt = _dirs(spark, "deliveries")
    feed.log_deliveries(spark, feed_source(data_dir), out, ckpt)
    return feed.redelivery_delays(spark, out)


def stream_rating_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streamed records at which an item's latest five ratings first fall a star below its usual rating."""
    out, ckpt = _dirs(spark, "rating_alerts")
    feed.ingest_feed(spark, feed_source(data_dir), out, ckpt)
    usual = rating_alerts.usual_ratings(read_table(spark, data_dir, "reviews"))
    return rating_alerts.rating_alerts(feed.ingested_records(spark, out), usual)
