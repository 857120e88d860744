"""Feed parsing, merging and streaming: edge cases, idempotency and restarts."""

import collections
import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from fixtures import plan_text, reviews_from, row_bag
from reviewlens.plans import runs
from reviewlens.schema import FEED_SCHEMA, REVIEW_SCHEMA
from reviewlens.sources.json_lines import feed_records, parse_review_lines, read_reviews
from reviewlens.sources.tables import read_table
from reviewlens.streaming import feed

T0 = datetime.datetime(2018, 10, 1, tzinfo=datetime.timezone.utc)

# Made-up feed lines, including deliberately broken ones.
LINES = [
    '{"asin": "A1", "reviewerID": "U1", "overall": 5.0, "unixReviewTime": 1538352000, "vote": 12}',
    '{"asin": "A1", "reviewerID": "U1", "overall": 5.0, "unixReviewTime": 1538352000, "vote": 12}',
    '{"reviewerID": "U2", "asin": "A1", "overall": 4, "unixReviewTime": 1538352000, "vote": "1,204", "extra": {"x": 1}}',
    '{"asin": "A2", "reviewerID": "U2", "overall": "five", "unixReviewTime": 1538352000}',
    '{"asin": "A2", "reviewerID": "U3", "overall": 3.0, "unixReviewTime": "yesterday"}',
    '{"asin": "A2", "reviewerID": "", "overall": 3.0, "unixReviewTime": 1538352000}',
    '{"asin": "A2", "overall": 3.0, "unixReviewTime": 1538352000}',
    '{"asin": "A2", "reviewerID": null, "overall": 3.0, "unixReviewTime": 1538352000}',
    '{"asin": "A3", "reviewerID": "U4", "overall": 2.0, "unixReviewTime": 1538352000, "verified": "yes", "summary": "caf\\u00e9"}',
    '[1, 2, 3]',
    '   ',
    '',
    '{"asin": "A3", "reviewerID": "U5", "overall": 2.0, "unixRevi',
    '\x00\x01garbage {"asin": "A3"}',
    '{"asin": "A3", "reviewerID": "U5", "overall": 1.0, "unixReviewTime": 1538352000.0}',
    '{"asin": "A4", "reviewerID": "U6", "overall": 1.0, "unixReviewTime": 1538352000} {"x": 1}',
    '{"asin": "A4", "reviewerID": "U6", "overall": 1.0, "unixReviewTime": 1538352000},',
    '1, 2',
]
REASONS = [None, None, None, "bad field", "bad field", "bad field", "missing field", "missing field", None,
           "not an object", "blank", "blank", "not json", "not json", "bad field", "not json", "not json", "not json"]


def feed_frame(spark, lines, start=0, hours=None):
    rows = [
        (start + i, T0 + datetime.timedelta(hours=(hours[i] if hours else i)), "games_5.json", line)
        for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_validity_reasons(spark):
    got = {r.feed_offset: r.reason for r in feed_records(feed_frame(spark, LINES)).collect()}
    assert [got[i] for i in range(len(LINES))] == REASONS


@pytest.mark.parametrize("allowed", ["true", "false"])
def test_repeated_keys(spark, scratch, allowed):
    """Made-up lines with a key twice: the last value counts, and only broken text is bad."""
    rest = '"reviewerID": "U1", "unixReviewTime": 1'
    lines = [
        f'{{"asin": "A1", "overall": 2, {rest}, "style": {{"k": 1, "k": 2}}}}',
        f'{{"asin": "A1", "asin": "A2", "overall": 2, {rest}}}',
        f'{{"asin": "A1", "asin": null, "overall": 2, {rest}}}',
        f'{{"asin": "A1", "asin": "A2", "overall": 2, {rest}}} x',
        f'{{"asin": "A1", "asin": "A2", "overall": 2, {rest}}}, "w": {{"a": 1}}',
        f'{{"asin": "A1", "asin": "A2", "overall": 2, {rest}',
    ]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", allowed)
    try:
        found = feed_records(feed_frame(spark, lines)).orderBy("feed_offset").collect()
        assert [r.reason for r in found] == [None, None, "missing field", "not json", "not json", "not json"]
        assert [r.asin for r in found[:2]] == ["A1", "A2"]
        path = os.path.join(scratch, "repeated.json")
        with open(path, "w", encoding="utf-8") as file:
            file.write("\n".join(lines[:2]))
        assert {r.asin for r in read_reviews(spark, path).collect()} == {"A1", "A2"}
    finally:
        spark.conf.unset("spark.sql.variant.allowDuplicateKeys")


def test_typed_fields(spark):
    rows = {r.feed_offset: r for r in feed_records(feed_frame(spark, LINES)).collect()}
    assert rows[0].vote == "12" and rows[0].overall == 5.0 and rows[0].unixReviewTime == 1538352000
    assert rows[2].vote == "1,204" and rows[2].overall == 4.0
    assert rows[8].verified is None and rows[8].summary == "café"
    assert rows[3].overall is None and rows[3].asin == "A2"


def test_parse_review_lines_keeps_placeholders(spark):
    df = feed_frame(spark, LINES).select("line")
    got = parse_review_lines(df).collect()
    # Blank lines give nothing; the array and the five non-JSON lines give all-null rows.
    assert len(got) == len(LINES) - 2
    assert sum(all(v is None for v in r) for r in got) == 6


def test_review_file_reader_edge_cases(spark, scratch):
    # Made-up review records: one without vote, one with a numeric vote, one malformed line.
    path = os.path.join(scratch, "reviews.json")
    with open(path, "w") as f:
        f.write(json.dumps({"asin": "0001", "overall": 5.0, "reviewerID": "U1", "unixReviewTime": 1}) + "\n")
        f.write(json.dumps({"asin": "0002", "overall": 4.0, "reviewerID": "U2", "vote": 12, "style": {"a": 1}}) + "\n")
        f.write("{not json\n")
    rows = read_reviews(spark, path).collect()
    assert len(rows) == 3
    assert rows[0].vote is None and rows[0].asin == "0001"
    assert rows[1].vote == "12"
    assert all(v is None for v in rows[2])


def test_merge_is_idempotent(spark, data_root, scratch):
    path = f"{data_root}/odd"
    reviews = read_table(spark, path, "reviews")
    feed_df = read_table(spark, path, "review_feed")
    once = runs.merge_feed(reviews, feed_df)
    once.write.parquet(f"{scratch}/once")
    stored = spark.read.parquet(f"{scratch}/once")
    twice = runs.merge_feed(stored, feed_df)
    assert row_bag(twice) == row_bag(stored)


def test_merge_parses_no_line_in_a_filter(spark, odd):
    # Filters evaluate a shared expression again for each of its uses.
    merged = runs.merge_feed(read_table(spark, odd, "reviews"), read_table(spark, odd, "review_feed"))
    conditions = [line for line in plan_text(merged).splitlines() if line.startswith("Condition")]
    assert conditions and not any("parseJson" in line for line in conditions)


def test_merge_ignores_unusable_lines(spark):
    # Made-up lines: a key's later record without a usable rating, a key with such records alone, and no key.
    lines = [
        '{"asin": "A1", "reviewerID": "U1", "overall": 4.0, "unixReviewTime": 1}',
        '{"asin": "A1", "reviewerID": "U1", "overall": "five", "unixReviewTime": 1}',
        '{"asin": "A2", "reviewerID": "U2", "overall": null, "unixReviewTime": 1}',
        '{"asin": "", "reviewerID": "U3", "overall": 1.0, "unixReviewTime": 1}',
        "{broken",
        None,
    ]
    stored = [("A1", "U1", 1.0, 1), ("A1", "U1", 1.0, 1), ("A2", "U2", 2.0, 1), ("", "U3", 3.0, 1), (None, None, 5.0, None), (None, None, 5.0, None)]
    reviews = reviews_from(spark, [(*row, None) for row in stored]).withColumn("source_file", F.lit("a.json"))
    merged = runs.merge_feed(reviews, feed_frame(spark, lines)).select("asin", "reviewerID", "overall", "unixReviewTime")
    assert row_bag(merged) == collections.Counter([("A1", "U1", 4.0, 1), *stored[2:]])


def _stage(spark, df, folder, parts):
    """Write the feed into ``parts`` files in offset order, one file per write."""
    pdf = df.orderBy("feed_offset").toPandas()
    size = -(-len(pdf) // parts)
    for i in range(parts):
        chunk = pdf.iloc[i * size:(i + 1) * size]
        if len(chunk):
            spark.createDataFrame(chunk, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _final_rows(spark, kind, out):
    if kind == "ingest":
        return feed.ingested_records(spark, out)
    if kind == "counts":
        return feed.item_counts(spark, out)
    if kind == "daily":
        return feed.daily_item_counts(spark, out)
    if kind == "hourly":
        return feed.hourly_arrivals(spark, out)
    if kind == "deliveries":
        return feed.redelivery_delays(spark, out)
    return feed.top_items(spark, out)


RUNNERS = {
    "ingest": feed.ingest_feed,
    "counts": feed.count_items,
    "daily": feed.count_daily_items_with_cutoff,
    "hourly": feed.count_hourly_arrivals,
    "deliveries": feed.log_deliveries,
    "top": feed.track_top_items,
}


@pytest.mark.parametrize("kind", sorted(RUNNERS))
def test_stream_restart_gives_same_result(spark, data_root, scratch, kind):
    full = read_table(spark, f"{data_root}/odd", "review_feed")
    pdf = full.orderBy("feed_offset").toPandas()
    half = len(pdf) // 2
    first = spark.createDataFrame(pdf.iloc[:half], FEED_SCHEMA)
    rest = spark.createDataFrame(pdf.iloc[half:], FEED_SCHEMA)
    run = RUNNERS[kind]

    # One uninterrupted run over all files.
    src_a = f"{scratch}/a/src"
    _stage(spark, full, src_a, 4)
    run(spark, src_a, f"{scratch}/a/out", f"{scratch}/a/ck", max_files_per_trigger=1)
    whole = collections.Counter(tuple(r) for r in _final_rows(spark, kind, f"{scratch}/a/out").collect())

    # Stop after the first half arrives, then restart from the checkpoint when the rest lands.
    src_b = f"{scratch}/b/src"
    _stage(spark, first, src_b, 2)
    run(spark, src_b, f"{scratch}/b/out", f"{scratch}/b/ck", max_files_per_trigger=1)
    _stage(spark, rest, src_b, 2)
    run(spark, src_b, f"{scratch}/b/out", f"{scratch}/b/ck", max_files_per_trigger=1)
    resumed = collections.Counter(tuple(r) for r in _final_rows(spark, kind, f"{scratch}/b/out").collect())
    assert resumed == whole and len(whole) > 0


def test_stream_upsert_restart_matches_batch_merge(spark, data_root, scratch):
    path = f"{data_root}/odd"
    reviews = read_table(spark, path, "reviews")
    full = read_table(spark, path, "review_feed")
    pdf = full.orderBy("feed_offset").toPandas()
    half = len(pdf) // 2
    src = f"{scratch}/src"
    _stage(spark, spark.createDataFrame(pdf.iloc[:half], FEED_SCHEMA), src, 2)
    feed.upsert_feed(spark, src, f"{scratch}/store", f"{scratch}/ck", max_files_per_trigger=1)
    _stage(spark, spark.createDataFrame(pdf.iloc[half:], FEED_SCHEMA), src, 2)
    feed.upsert_feed(spark, src, f"{scratch}/store", f"{scratch}/ck", max_files_per_trigger=1)
    got = row_bag(feed.current_store(spark, reviews, f"{scratch}/store"))
    want = row_bag(runs.merge_feed(reviews, full))
    assert got == want


def test_reprocessing_an_older_record_never_wins(spark, scratch):
    # Made-up edits of one review: the newer arrival lands in an earlier file.
    base = spark.createDataFrame([], "asin string, overall double, reviewText string, reviewTime string, "
                                 "reviewerID string, reviewerName string, summary string, unixReviewTime bigint, "
                                 "verified boolean, vote string, source_file string")
    newer = '{"asin": "A1", "reviewerID": "U1", "overall": 5.0, "unixReviewTime": 100}'
    older = '{"asin": "A1", "reviewerID": "U1", "overall": 1.0, "unixReviewTime": 100}'
    src = f"{scratch}/src"
    spark.createDataFrame([(2, T0 + datetime.timedelta(days=2), "f.json", newer)], FEED_SCHEMA).write.parquet(src)
    feed.upsert_feed(spark, src, f"{scratch}/store", f"{scratch}/ck")
    spark.createDataFrame([(1, T0, "f.json", older)], FEED_SCHEMA).write.mode("append").parquet(src)
    feed.upsert_feed(spark, src, f"{scratch}/store", f"{scratch}/ck")
    (row,) = feed.current_store(spark, base, f"{scratch}/store").collect()
    assert row.overall == 5.0


def test_line_delivered_many_times_keeps_its_first_copy(spark, scratch):
    # Made-up line, delivered 25,000 times in one batch (more than one Arrow chunk).
    line = '{"asin": "A1", "reviewerID": "U1", "overall": 4.0, "unixReviewTime": 1538352000}'
    rows = [(30000 - i, T0 + datetime.timedelta(seconds=i), "f.json", line) for i in range(25000)]
    spark.createDataFrame(rows, FEED_SCHEMA).repartition(3).write.parquet(f"{scratch}/src")
    feed.ingest_feed(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck")
    (row,) = feed.ingested_records(spark, f"{scratch}/out").collect()
    assert row.feed_offset == 30000 - 24999 and row.asin == "A1"


def _run_files_in_turn(spark, rows_by_file, folder, run):
    """Deliver one file at a time, each in a batch of its own and after a restart."""
    for rows in rows_by_file:
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/src")
        run(spark, f"{folder}/src", f"{folder}/out", f"{folder}/ck")


def test_streams_match_the_batch_answer_in_any_file_order(spark, scratch):
    # Made-up lines: one is delivered on time and again late, one has a review time no timestamp can hold,
    # and one review is edited between 05:50 and 06:10 UTC, when New York sets its clocks back.
    utc = datetime.timezone.utc
    twice = '{"asin": "A1", "reviewerID": "U1", "overall": 5.0, "unixReviewTime": 1538352000}'
    huge = '{"asin": "A1", "reviewerID": "U2", "overall": 4.0, "unixReviewTime": 1538352000000000000}'
    edits = ['{"asin": "A2", "reviewerID": "U3", "overall": %d, "unixReviewTime": 1541300000}' % n for n in (1, 2)]
    late = (20, datetime.datetime(2019, 1, 1, tzinfo=utc), "f.json", twice)
    on_time = (10, datetime.datetime(2018, 10, 2, tzinfo=utc), "f.json", twice)
    newer = (31, datetime.datetime(2018, 11, 4, 6, 10, tzinfo=utc), "f.json", edits[1])
    older = (30, datetime.datetime(2018, 11, 4, 5, 50, tzinfo=utc), "f.json", edits[0])
    files = [[late, newer], [on_time, (40, T0, "f.json", huge)], [older]]
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        _run_files_in_turn(spark, files, f"{scratch}/ingest", feed.ingest_feed)
        records = feed.ingested_records(spark, f"{scratch}/ingest/out").selectExpr("feed_offset", "unix_seconds(arrived_at)")
        assert row_bag(records) == {(r[0], int(r[1].timestamp())): 1 for f in files for r in f if r is not late and r[0] != 40} | {
            (40, int(T0.timestamp())): 1}

        _run_files_in_turn(spark, files, f"{scratch}/daily", feed.count_daily_items_with_cutoff)
        daily = {(r.asin, r.late): r.records for r in feed.daily_item_counts(spark, f"{scratch}/daily/out").where("review_day < '2019-01-01'").collect()}
        assert daily == {("A1", False): 1, ("A2", False): 2}

        _run_files_in_turn(spark, files, f"{scratch}/upsert", feed.upsert_feed)
        base = spark.createDataFrame([], "source_file string, " + ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in REVIEW_SCHEMA.fields))
        store = {r.reviewerID: r.overall for r in feed.current_store(spark, base, f"{scratch}/upsert/out").collect()}
        assert store == {"U1": 5.0, "U2": 4.0, "U3": 2.0}
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)


def test_both_readers_judge_lines_alike(spark, scratch):
    lines = LINES + ['{"asin": 5, "reviewerID": "U1", "overall": 5.0}', '{"asin": "A1"}]junk']
    with open(f"{scratch}/reviews.json", "w") as f:
        f.write("\n".join(lines))
    want = parse_review_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    got = read_reviews(spark, f"{scratch}/reviews.json")
    assert row_bag(got) == row_bag(want)
    assert got.where("asin = '5'").isEmpty() and got.where("reviewerID = 'U1' and asin is null").count() == 1


def test_continuous_trigger_returns_running_queries(spark, data_root, scratch):
    src = f"{data_root}/odd/{{review_feed.parquet}}"
    queries = feed.count_items(spark, src, f"{scratch}/live", f"{scratch}/live-ck", trigger={"processingTime": "1 second"})
    try:
        for q in queries:
            assert q.isActive
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    feed.count_items(spark, src, f"{scratch}/once", f"{scratch}/once-ck")
    assert row_bag(feed.item_counts(spark, f"{scratch}/live")) == row_bag(feed.item_counts(spark, f"{scratch}/once"))


def test_reviews_survive_a_json_round_trip(spark, data_root, scratch):
    from reviewlens.operators.projections import review_columns

    reviews = review_columns(read_table(spark, f"{data_root}/odd", "reviews"))
    reviews.write.json(f"{scratch}/reviews_json")
    back = read_reviews(spark, f"{scratch}/reviews_json")
    assert back.columns == reviews.columns
    # JSON has no number for NaN: it is written as text, which is no rating.
    assert row_bag(back) == row_bag(reviews.withColumn("overall", F.expr("nullif(overall, double('NaN'))")))


def test_monitored_predictions_match_the_batch_answer(spark, data_root, scratch):
    full = read_table(spark, f"{data_root}/odd", "review_feed")
    records = [r for r in feed_records(full).orderBy("feed_offset").select("*", F.unix_seconds("arrived_at").alias("s")).collect() if r.reason is None]
    lines = {r.feed_offset: r.line for r in full.collect()}
    # Made-up factors: every second user and every item but one is known.
    users = sorted({r.reviewerID for r in records})[::2]
    items = sorted({r.asin for r in records})[1:]
    factors = [("user", u, [1.0, n % 3 / 2]) for n, u in enumerate(users)] + [("item", i, [2.0, n % 2 * 1.0]) for n, i in enumerate(items)]
    spark.createDataFrame(factors, "side string, id string, features array<float>").write.parquet(f"{scratch}/factors")

    known, seen, want = {(side, name): v for side, name, v in factors}, set(), {}
    for r in records:
        if lines[r.feed_offset] in seen:
            continue
        seen.add(lines[r.feed_offset])
        x, y = known.get(("user", r.reviewerID)), known.get(("item", r.asin))
        errors = want.setdefault(datetime.date(1970, 1, 1) + datetime.timedelta(days=r.s // 86400), [])
        errors.append(None if x is None or y is None else (x[0] * y[0] + x[1] * y[1] - r.overall) ** 2)

    # Later offsets arrive first, and the stream stops between the two halves.
    pdf = full.orderBy(F.desc("feed_offset")).toPandas()
    half = len(pdf) // 2
    for n, part in enumerate((pdf.iloc[:half], pdf.iloc[half:])):
        spark.createDataFrame(part, FEED_SCHEMA).coalesce(2).write.parquet(f"{scratch}/src/part={n}")
        feed.monitor_predictions(spark, f"{scratch}/src/*", f"{scratch}/factors", f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    got = {r.day: r for r in feed.daily_prediction_error(spark, f"{scratch}/out").collect()}
    assert got.keys() == want.keys() and len(want) > 1
    for day, errors in want.items():
        scored = [e for e in errors if e is not None]
        assert (got[day].n_records, got[day].n_scored) == (len(errors), len(scored))
        assert got[day].rmse == (pytest.approx((sum(scored) / len(scored)) ** 0.5) if scored else None)
