"""The text operators applied to whole stored tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm.entropy_model import score_documents
from reviewlens.llm.importance import resample
from reviewlens.llm.leaked_items import leaked_items
from reviewlens.llm.licence_spans import licence_report
from reviewlens.llm.packing import pack_sequences
from reviewlens.llm.personal_data import personal_data
from reviewlens.llm.quality_neighbours import quality_scores
from reviewlens.llm.quality_outliers import judge_quality
from reviewlens.llm.repeated_passages import without_repeats
from reviewlens.llm.simhash_groups import simhash_groups
from reviewlens.llm.text import id_share
from reviewlens.llm.token_counts import token_counts
from reviewlens.llm.url_cascade import judge_urls
from reviewlens.llm.whitening import whiten
from reviewlens.sources import read_table

ALLOWED_URLS = ["com/", "www.example.com/en/"]
BLOCKED_URLS = ["example.com/en/", "net/es/", "net/fr/"]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path, the URL rule that fits it and the verdict."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, ALLOWED_URLS, BLOCKED_URLS).select("page_id", "host", "path", "rule", "verdict")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether they are usual for its language and source."""
    return judge_quality(spark, read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a model of the other nine tenths of the corpus."""
    return score_documents(spark, read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind and the spans."""
    return personal_data(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learnt from labels outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(id_share(4) != 2)
    scores = quality_scores(docs, labels)
    return scores.select("doc_id", (id_share(4) == 2).alias("held_out"), "score", "predicted")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size and digest once passages repeated from earlier ones are cut out."""
    return without_repeats(spark, read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    return leaked_items(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return simhash_groups(spark, read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_sequences(spark, read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's length in bytes and byte-pair tokens."""
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding's coordinates on the eight leading components, with variance 1 each."""
    return whiten(read_table(spark, data_dir, "embeddings"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or grants."""
    return licence_report(read_table(spark, data_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and a tenth of the documents drawn by it."""
    return resample(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
