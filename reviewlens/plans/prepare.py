"""Shared model inputs: valid ratings, ID dictionaries, encoded ratings and the split.

Dictionaries are fitted on all valid ratings before the split, so train and test
share one numbering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.checkpoints import work_dir
from reviewlens.operators.encoding import dictionaries, encode_ids
from reviewlens.operators.projections import valid_ratings
from reviewlens.operators.sampling import split_train_test
from reviewlens.operators.scoring import drop_cold_start


@dataclass
class ModelInputs:
    valid: DataFrame
    users: DataFrame
    items: DataFrame
    encoded: DataFrame
    train: DataFrame
    test: DataFrame

    @property
    def scored_test(self) -> DataFrame:
        """Test rows whose user and item both occur in training."""
        return drop_cold_start(self.test, self.train, "user_idx", "item_idx")

    @property
    def trained_users(self) -> DataFrame:
        return self.train.select(F.col("user_idx").alias("idx")).distinct()

    @property
    def trained_items(self) -> DataFrame:
        return self.train.select(F.col("item_idx").alias("idx")).distinct()


def model_inputs(reviews: DataFrame, train_share: float = 0.8, seed: int = 42) -> ModelInputs:
    """Valid ratings, both dictionaries, encoded ratings and their seeded hash split.

    The dictionaries and the encoded ratings are written once to the shared
    checkpoint folder: training, scoring and the cold-start checks all read the
    stored tables instead of repeating the scan and the dictionary joins.
    """
    valid = valid_ratings(reviews)
    users, items = dictionaries(valid)
    path = work_dir(reviews.sparkSession, "encoded_ratings")
    encode_ids(valid, users, items).write.parquet(path)
    encoded = reviews.sparkSession.read.parquet(path)
    train, test = split_train_test(encoded, train_share, seed)
    return ModelInputs(valid, users, items, encoded, train, test)
