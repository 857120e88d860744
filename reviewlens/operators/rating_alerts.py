"""Items whose latest ratings fall well below their usual rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import has_rating

RECENT = 5
DROP = 1.0
# Records of one item that arrive in one such span are put in order together.
SPAN = "7 days"


def usual_ratings(reviews: DataFrame) -> DataFrame:
    """Each item's mean rating; items without any rating give no row."""
    return reviews.where(F.col("asin").isNotNull() & has_rating("overall")).groupBy("asin").agg(F.avg("overall").alias("usual_mean"))


def rating_alerts(records: DataFrame, usual: DataFrame, recent: int = RECENT, drop: float = DROP, span: str = SPAN) -> DataFrame:
    """Records at which an item enters an alert: ``feed_offset, asin, arrived_at, usual_mean, recent_mean``.

    ``records`` has ``feed_offset, asin, arrived_at, overall``, in order of arrival, then offset.  An
    item is in alert while the mean of its last ``recent`` ratings is at least ``drop`` below its
    ``usual_mean``; items without a usual mean and an item's first records never are.

    A busy item's records are ordered span by span: each span starts with the last records of
    the spans before it, so no task needs the item's whole history.
    """
    record = F.struct("arrived_at", "feed_offset", "overall")
    known = records.join(usual, "asin").select("asin", "usual_mean", F.window("arrived_at", span)["start"].alias("span"), record.alias("record"))
    latest = Window.partitionBy("asin", "span").orderBy(F.desc("record"))
    lasts = known.withColumn("place", F.row_number().over(latest)).where(F.col("place") <= recent)
    lasts = lasts.groupBy("asin", "span").agg(F.first("usual_mean").alias("usual_mean"), F.collect_list("record").alias("records"))
    # Each span has a record at least, so as many spans as records reach far enough back.
    earlier = F.collect_list("records").over(Window.partitionBy("asin").orderBy("span").rowsBetween(-recent, -1))
    reached = F.slice(F.sort_array(F.flatten("earlier"), asc=False), 1, recent)
    carried = lasts.withColumn("earlier", earlier).select("asin", "usual_mean", "span", F.explode(reached).alias("record"))

    in_order = Window.partitionBy("asin", "span").orderBy("record")
    window = in_order.rowsBetween(1 - recent, 0)
    rows = known.withColumn("carried", F.lit(False)).unionByName(carried.withColumn("carried", F.lit(True)))
    means = rows.select("*", F.avg("record.overall").over(window).alias("recent_mean"), F.count("*").over(window).alias("n"))
    low = (F.col("n") == recent) & (F.round(F.col("usual_mean") - F.col("recent_mean"), 6) >= drop)
    entered = means.withColumn("low", low).withColumn("was_low", F.coalesce(F.lag("low").over(in_order), F.lit(False)))
    return entered.where("low and not was_low and not carried").select(
        "record.feed_offset", "asin", "record.arrived_at", "usual_mean", "recent_mean"
    )
