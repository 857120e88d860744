import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

REPO = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH")) if p)


@pytest.fixture(scope="session")
def spark():
    session = SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4").config("spark.ui.enabled", "false").getOrCreate()
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return session


def words(seed, n):
    """Made-up text of ``n`` words."""
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 997}" for i in range(n))


@pytest.fixture(scope="session")
def rows():
    """Made-up documents with nulls, empty and long texts, exact and near copies."""
    long = words(1, 3000)
    near = words(2, 400)
    return [
        (1, long), (2, long), (3, near), (4, near + " more"), (5, None), (6, ""), (7, " \n\t"), (8, "one two"),
        (9, "mail ann@example.org or call +1 (743) 555-3824, host 10.0.0.1"), (10, "x" * 500 + "é" * 300),
        (11, "Intro. " + words(1, 60)), (12, words(5, 200) + "\n" + words(5, 200)),
    ]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The documents with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", 0, "x") for i, t in rows], "doc_id long, text string, lang string, source string, score int, words string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
