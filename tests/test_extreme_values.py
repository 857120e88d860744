"""Extreme and malformed values give a defined result instead of an error."""

from pyspark.sql import functions as F

from reviewlens.functions import columns
from reviewlens.operators.kcore import k_core
from reviewlens.sources.json_lines import parse_lines


def test_dates_of_any_epoch_second(spark):
    times = spark.createDataFrame([(0, 1538352000), (1, 1538352000000000000), (2, None), (3, 400000000000)], "n int, unixReviewTime long")
    found = times.select(columns.review_timestamp().cast("string"), columns.review_day().cast("string"), columns.expected_review_time()).collect()
    assert [tuple(row) for row in found] == [
        ("2018-10-01 00:00:00", "2018-10-01", "10 1, 2018"),
        (None, None, None),
        (None, None, None),
        ("+14645-06-30 15:06:40", "+14645-06-30", "06 30, 14645"),
    ]


def test_content_after_a_json_value(spark):
    lines = ['{"asin":"a"}', '{"asin":"a"}]junk', '{"asin":"a"}}', '{"asin":"a"} {}', "[1]"]
    found = parse_lines(spark.createDataFrame([(line,) for line in lines], "line string")).select("bad_reason").collect()
    assert [row[0] for row in found] == [None, "not json", "not json", "not json", "not an object"]


def test_k_core_peels_a_long_chain(spark):
    """Each round removes only the ends of the chain, so many rounds are needed."""
    chain = [(f"u{i}", f"i{i + d}") for i in range(12) for d in (0, 1)]
    ratings = spark.createDataFrame(chain, "reviewerID string, asin string").withColumn("overall", F.lit(5.0))
    assert k_core(ratings, 2).count() == 0
