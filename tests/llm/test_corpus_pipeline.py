"""The corpus pipeline over small tables with odd rows; all texts are made up for the tests."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

VOCABULARY = {"en": "the of and house river walk green water stone light under small bread garden window".split(),
              "de": "der die und haus fluss gehen wasser stein licht unter klein brot garten fenster nicht".split()}
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def text(seed, lang="en", words=80):
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY[lang]) + draw.choice(["", "", "s", "en"]) for _ in range(words))


@pytest.fixture
def folder(spark, tmp_path):
    def written(rows, items):
        docs = spark.createDataFrame(rows, SCHEMA).withColumns(
            {name: F.lit("kept") for name in ("its", "gone", "key", "of", "taken", "score", "size")})
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return written


def test_pipeline_keeps_clean_documents_and_their_columns(spark, folder):
    leak = "which river carries the most water through the old town in spring"
    rows = [(i, text(i, lang := "en" if i % 2 else "de"), lang if i % 5 else None, "hot" if i % 3 else None, 1) for i in range(60)]
    rows += [(100 + i, rows[7][1] + f" end {i}", "en", "hot", 1) for i in range(8)]          # near copies
    rows += [(200, f"{text(200)} {leak} {text(201)}", "en", "leaky", 1)]
    rows += [(201, text(202) + ' password = "q8Zk29xRb71Lm"', "en", "app", 1)]
    rows += [(300, None, None, None, None), (301, "", "en", "hot", 0), (302, " 12 ?! ", None, "hot", 7)]
    rows += [rows[3], rows[3]]
    docs = spark.read.parquet(f"{folder(rows, [(1, leak), (2, 'the'), (None, 'river'), (3, None)])}/documents.parquet")
    seen, columns = {}, docs.columns
    folder_path = docs.inputFiles()[0].removeprefix("file://").rsplit("/documents.parquet", 1)[0]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, folder_path), "stage")
        seen[name] = {row.doc_id: row for row in docs.collect()}
        assert docs.columns[:len(columns)] == columns
    known, distinct, clean, masked, mixed = seen.values()
    assert not known.keys() & {300, 301, 302} and known.keys() >= {*range(60), 200, 201}
    assert known.keys() - distinct.keys() == {100 + i for i in range(8)} or 7 not in distinct and len(known) - len(distinct) == 8
    assert distinct.keys() - clean.keys() == {200}
    assert "[SECRET]" in masked[201].text and all(masked[i].text == clean[i].text for i in clean if i != 201)
    assert mixed.keys() <= masked.keys() and all(row.words_taken > 0 and row.its == "kept" for row in mixed.values())
    assert {row.doc_id for row in corpus_pipeline.run(spark, folder_path).collect()} == mixed.keys()


def test_pipeline_of_an_empty_table_is_empty(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).count() == 0
