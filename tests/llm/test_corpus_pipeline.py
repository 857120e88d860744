"""Every stage of the corpus pipeline takes effect, on made-up documents written as stored tables."""

import pytest

import corpus_pipeline

CLEAN = "garden letter summer window bridge forest river market".split()


def text(seed, n=60):
    return " ".join(f"{CLEAN[(seed * 5 + k * k + k) % 8]}{(seed * 31 + k * 7) % 97}" for k in range(n)) + "."


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    item = text(900, 30)
    docs = [(i, text(i)) for i in range(60)] + [(i, "$$$ ### " * (40 + i)) for i in range(60, 100)]
    docs += [(200, text(7)), (201, f"{text(201)} {item} {text(202)}"), (202, text(203) + " Write to ann@example.org today."), (203, text(204)), (203, text(205))]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in docs], columns).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 60)) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_take_effect(spark, data_dir):
    pieces = corpus_pipeline.run(spark, data_dir)
    path, = {r.documents_path for r in pieces.select("documents_path").distinct().collect()}
    left = spark.read.parquet(path)
    texts = {r.doc_id: r.text for r in left.collect()}
    assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"] and left.count() == len(texts)
    # The classifier may err on a few of the clean texts, which differ by chance alone.
    assert {202, 203} <= set(texts) <= {*range(60), 202, 203} and len(texts) > 55
    assert texts[202].endswith("Write to <email> today.") and texts[203] == min(text(204), text(205))
    assert {r.doc_id for r in pieces.collect()} == set(texts)


def test_empty_corpus(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
