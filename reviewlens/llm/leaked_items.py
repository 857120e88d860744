"""Benchmark passages inside documents, found by SimHash windows and verified exactly.

Everything is column expressions, joins and aggregations.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.checkpoints import work_dir
from reviewlens.llm.expressions import shingle_hashes, words

SHINGLE = 5
SIMILARITY = 0.8
# Fingerprints of texts at that similarity differ in about 10 of 64 bits; 23 is over four
# standard deviations more.
RADIUS = 23
BLOCKS = 8
# Shingles of the benchmark that are sent to every task; beyond it they are joined by shuffle.
BROADCAST_SHINGLES = 2_000_000


def _fingerprint(count: str) -> list[Column]:
    """Sums over shingle hashes ``h``, two bit positions to a sum: the upper one counts in the upper half."""
    return [F.sum(F.shiftrightunsigned("h", bit).bitwiseAND(F.lit(0x0000000100000001))).alias(f"s_{bit}") for bit in range(32)] + [
        F.count("h").alias(count)
    ]


def _combined(count: str) -> Column:
    """The 64-bit fingerprint from those sums: a bit is set if over half of the hashes have it."""
    shifted = lambda name, value, bit: F.call_function(name, value, bit)
    bits = F.transform(
        F.array(*(f"s_{bit}" for bit in range(32))),
        lambda total, bit: F.when(2 * total.bitwiseAND(F.lit(0xFFFFFFFF)) > F.col(count), shifted("shiftleft", F.lit(1).cast("bigint"), bit))
        .otherwise(F.lit(0).cast("bigint"))
        .bitwiseOR(F.when(2 * F.shiftrightunsigned(total, 32) > F.col(count), shifted("shiftleft", F.lit(1 << 32), bit)).otherwise(F.lit(0).cast("bigint"))),
    )
    return F.aggregate(bits, F.lit(0).cast("bigint"), lambda value, bit: value.bitwiseOR(bit))


def _keys(flips: list[int]) -> Column:
    """The value of each block of eight bits with every one of ``flips`` applied to it."""

    def of_block(block: Column) -> Column:
        value = F.call_function("shiftrightunsigned", F.col("print"), 8 * block).bitwiseAND(F.lit(0xFF)).cast("int")
        return F.transform(F.array(*map(F.lit, flips)), lambda flip: F.struct(block.alias("block"), value.bitwiseXOR(flip).alias("value")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), of_block))


# A block's own value and all values that differ from it in up to RADIUS // BLOCKS bits.
NEAR = [sum(1 << bit for bit in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(8), n)]


def _starts(places: DataFrame, similarity: float) -> DataFrame:
    """Starts of all windows with enough shared places, from each document's sorted ``places`` of an item's shingles.

    A window whose first shared place is the i-th has ``need`` of them if it reaches the
    ``need - 1`` next ones, so each i gives one range of starts and no start comes twice.
    """
    length = F.col("n_words") - SHINGLE + 1
    least = similarity * (F.least("size", length) + length) / (1 + similarity)
    # Rounding must not ask for one place too many.
    enough = places.withColumn("need", F.greatest(F.lit(1), F.ceil(least - 1e-6).cast("int"))).where(F.size("places") >= F.col("need"))
    spans = F.transform(
        F.sequence(F.lit(0), F.size("places") - F.col("need")),
        lambda i: F.struct(
            F.greatest(F.lit(0), F.get("places", i - 1) + 1, F.get("places", i + F.col("need") - 1) - length + 1).alias("low"),
            F.least(F.get("places", i), F.greatest(F.lit(0), F.col("size") - length)).alias("high"),
        ),
    )
    window = ["doc_id", "text_key", "item_id", "item_key", "n_words"]
    ranges = enough.select(*window, F.explode(spans).alias("span")).where("span.low <= span.high")
    return ranges.select(*window, F.explode(F.sequence("span.low", "span.high")).alias("start"))


def leaked_items(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents that hold a benchmark item, one row for each document and item.

    Returns ``doc_id, item_id, first_word, n_words, similarity, distance`` of the most
    similar window (the first among equals).  Windows have as many words as the item, or
    all of a shorter document's.  Texts are compared as multisets of five-word shingles,
    lower-cased: common ones, over those in either.  Every window is taken that has
    enough places with a shingle of the item to reach the wanted similarity, in whatever
    order they stand; the windows' SimHash fingerprints are matched by blocks of bits, such
    that every pair within the radius meets, and the pairs' exact similarity decides.

    Null texts and items of under five words have no shingle and match nothing.  Repeated
    rows count once; rows with the same id but other texts are searched separately.
    """
    folder = work_dir(spark, "leaks")
    items = benchmark.where("text is not null").select(
        "item_id", F.xxhash64("text").alias("item_key"), words(F.lower("text")).alias("words")
    )
    items = items.select("item_id", "item_key", F.size("words").alias("n_words"), F.posexplode(shingle_hashes(F.col("words"), SHINGLE)).alias("at", "h"))
    items.distinct().write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    known = items.groupBy("item_id", "item_key", "n_words", "h").agg(F.count("*").alias("theirs"))
    known = F.broadcast(known) if items.count() <= BROADCAST_SHINGLES else known

    # One key for a document's id and text: the windows of a text then stay where its words are.
    texts = docs.where("text is not null").select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key"))
    shingles = texts.select("doc_id", "text_key", shingle_hashes(words(F.lower("text")), SHINGLE).alias("hashes"))
    hits = shingles.select("doc_id", "text_key", F.size("hashes").alias("size"), F.posexplode("hashes").alias("place", "h")).join(known, "h")
    places = hits.groupBy("doc_id", "text_key", "size", "item_id", "item_key", "n_words").agg(F.array_sort(F.collect_set("place")).alias("places"))
    _starts(places, similarity).write.parquet(f"{folder}/starts")
    starts = spark.read.parquet(f"{folder}/starts")

    own = texts.select("text_key", "text").join(starts.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"])
    own = own.select("text_key", shingle_hashes(words(F.lower("text")), SHINGLE).alias("hashes"))
    item = ["item_id", "item_key", "n_words"]
    window = ["doc_id", "text_key", *item, "start"]
    inside = F.sort_array(F.slice("hashes", F.col("start") + 1, F.col("n_words") - SHINGLE + 1))
    ours = own.join(starts, "text_key").select(*window, inside.alias("inside")).select(*window, "inside", F.posexplode("inside").alias("at", "h"))
    # Each shingle counts as often as both texts have it: its n-th place in the window needs n in the item.
    nth = F.col("at") + 2 - F.array_position("inside", F.col("h"))
    ours = ours.select(*window, "h", nth.alias("nth")).join(known, [*item, "h"], "left")
    windows = ours.groupBy(*window).agg(*_fingerprint("shingles"), F.count_if(F.col("nth") <= F.col("theirs")).alias("common"))

    item_prints = items.groupBy(*item).agg(*_fingerprint("item_shingles")).select(*item, "item_shingles", _combined("item_shingles").alias("print"))
    listed = item_prints.select(*item, "item_shingles", F.col("print").alias("item_print"), F.explode(_keys(NEAR)).alias("key"))
    listed = listed.select(*item, "item_shingles", "item_print", "key.*")
    prints = windows.select(*window, "shingles", "common", _combined("shingles").alias("print"))
    matched = (
        prints.select("*", F.explode(_keys([0])).alias("key"))
        .select(*prints.columns, "key.*")
        .join(listed, [*item, "block", "value"])
        .withColumn("distance", F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))).cast("int"))
        .where(F.col("distance") <= RADIUS)
        .withColumn("similarity", F.col("common") / (F.col("shingles") + F.col("item_shingles") - F.col("common")))
        .where(F.col("similarity") >= similarity)
    )
    best = F.min(F.struct(-F.col("similarity"), F.col("start"), F.col("distance"), F.col("n_words"))).alias("best")
    return matched.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", F.col("best.start").alias("first_word"), F.col("best.n_words").alias("n_words"),
        (-F.col("best.col1")).alias("similarity"), F.col("best.distance").alias("distance"),
    )
