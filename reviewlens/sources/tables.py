"""Stored tables: one Parquet dataset per table under a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base_dir``.

    The scan is lazy: Catalyst prunes it to the columns a query uses and pushes
    static filters into the Parquet reader.
    """
    return spark.read.parquet(table_path(base_dir, name))


def reviews_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored reviews: the ten review fields plus style, image and source_file."""
    return read_table(spark, base_dir, "reviews")
