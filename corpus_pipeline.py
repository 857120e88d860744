"""Prepare a document corpus for training: filter, deduplicate, decontaminate, mask and pack.

Each stage is a function of ``(spark, docs, data_dir)``.  All but the last return the
columns of ``docs``; ``run`` writes what a stage returns and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.checkpoints import remove_work, work_dir
from reviewlens.llm.leaked_items import leaked_items
from reviewlens.llm.packing import pack_sequences
from reviewlens.llm.personal_data import mask_personal_data
from reviewlens.llm.quality_neighbours import quality_scores
from reviewlens.llm.queries import tokenizer_file
from reviewlens.llm.simhash_groups import simhash_groups
from reviewlens.llm.text import id_share
from reviewlens.sources import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not listed; those without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = read_table(spark, data_dir, "labels").where(id_share(4) != 2)
    return _without(docs, quality_scores(docs, labels).where("predicted = 0"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of least id of every SimHash group, and of a repeated id the row whose text sorts first."""
    groups = simhash_groups(spark, docs)
    left = _without(docs, groups.where("doc_id <> component_id"))
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    first = F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit("")))
    return _without(left, repeated).unionAll(left.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(first.alias("row")).select("row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, leaked_items(spark, docs, read_table(spark, data_dir, "benchmark")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars``, where present, follows the new text."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every remaining document's tokens in training sequences."""
    return pack_sequences(spark, docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the packed pieces.

    ``documents_path`` names the folder of the finished documents that the pieces were cut
    from; what earlier stages wrote is removed once the next one has read it.
    """
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if 0 < number < len(STAGES) - 1:
            remove_work(spark, f"{folder}/{number - 1}")
    return docs.withColumn("documents_path", F.lit(f"{folder}/{len(STAGES) - 2}"))
