"""Every stage of the corpus pipeline on documents, labels and secrets made up for the tests."""

import os
import random

import pytest

import corpus_pipeline as pipeline
from tests.llm.test_operators import changed, prose

COLUMNS = "doc_id long, text string, n_chars long, _mark string, spans string, n_hex long, document string"
INSULTS = "grumbol snirtle vexa drabbit quonk".split()


def documents(spark, texts):
    """Documents with columns whose names the stages use themselves."""
    return spark.createDataFrame([(i, t, None if t is None else len(t), "m", "s", 1, "d") for i, t in texts], COLUMNS)


def left(result):
    assert result.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    rows = result.collect()
    assert all(tuple(r)[3:] == ("m", "s", 1, "d") for r in rows)
    return sorted((r.doc_id or 0, r.text) for r in rows if r.text) + [None] * sum(not r.text for r in rows)


@pytest.fixture
def tables(spark, scratch):
    texts = [(i, f"{prose(i, 40)} {' '.join(random.Random(i).choices(INSULTS, k=12)) if i % 5 == 0 else ''}") for i in range(300)]
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(0, 250)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, prose(777, 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, texts


def test_toxic_documents_go(spark, tables):
    root, texts = tables
    odd = [(None, None), (400, "")]
    got = left(pipeline.reject_toxic(spark, documents(spark, texts + odd), root))
    assert got == [(i, t) for i, t in texts if i % 5] + [None] * 2


def test_one_of_each_group_of_near_duplicates_stays(spark, tables):
    text = prose(1, 200)
    rows = [(5, text), (3, changed(text, 1, 2)), (9, text), (7, prose(2, 200)), (7, prose(2, 200)), (8, None), (None, "")]
    got = left(pipeline.drop_near_duplicates(spark, documents(spark, rows), tables[0]))
    assert got == [(3, rows[1][1]), (7, prose(2, 200))] + [None] * 2


def test_documents_with_benchmark_items_go(spark, tables):
    rows = [(1, prose(3, 99)), (2, f"{prose(4, 50)} {prose(777, 30)} {prose(5, 9)}"), (3, None)]
    assert left(pipeline.drop_benchmark_leaks(spark, documents(spark, rows), tables[0])) == [(1, prose(3, 99)), None]


def test_secrets_are_replaced(spark, tables):
    rows = [(1, "x password = abcdefghijkl y"), (2, "no secret"), (3, None)]
    result = pipeline.redact_secrets(spark, documents(spark, rows), tables[0])
    assert left(result) == [(1, "x [secret] y"), (2, "no secret"), None]
    assert {r.doc_id: r.n_chars for r in result.collect()} == {1: 12, 2: 9, 3: None}


def test_the_whole_pipeline_packs_what_is_left(spark, tables):
    root, texts = tables
    documents(spark, texts + [(500, texts[1][1]), (501, prose(777, 30))]).write.parquet(f"{root}/documents.parquet")
    packed = pipeline.run(spark, root)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {i for i, _ in texts if i % 5}
    assert os.environ["TOKENIZER_DIR"] and len(pipeline.STAGES) == 5
