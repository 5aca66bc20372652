"""The whole pipeline over small tables with odd rows."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, shard string, size int, count int"


def write(spark, folder, docs, labels=(), benchmark=()):
    spark.createDataFrame([(*d, "x", 1, 2) for d in docs], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(benchmark), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_removes_what_it_should_and_nothing_else(spark, tmp_path):
    rng = random.Random(3)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(n))

    texts = {i: prose(60) for i in range(300)}
    toxic = range(0, 300, 4)
    for i in toxic:
        texts[i] += " grumblewort you snarkbeast"  # made-up insults
    item = prose(40)
    texts[1] = f"{texts[1]} {item} {prose(20)}"
    texts[302] = texts[301] = prose(80)
    texts[303] = prose(30_000)
    docs = [(i, t, "en", "web", len(t)) for i, t in texts.items()]
    docs += [(400, None, None, None, None), (401, "", "en", "web", 0), (None, prose(50), None, "web", None)]
    labels = [(i, None, int(i in toxic)) for i in range(300)] + [(299, 1, None)]
    found = corpus_pipeline.run(spark, write(spark, tmp_path, docs, labels, [(1, item), (2, None)]))
    kept = {r["doc_id"] for r in found.collect()}
    assert kept == {None, 301, 303} | {i for i in range(2, 300) if i % 4}
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "size", "count", "slot"]


@pytest.mark.parametrize("docs", [[], [(1, None, None, None, None), (1, None, None, None, None)]])
def test_pipeline_without_texts_gives_no_rows(spark, tmp_path, docs):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, docs)).count() == 0
