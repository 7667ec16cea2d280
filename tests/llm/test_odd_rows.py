"""Null, repeated and empty inputs of the document operators and of every pipeline stage, on made-up rows."""

import random

import pytest

import corpus_pipeline
from rentledger.llm import decontamination, language, near_documents, repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def documents(spark):
    """Ordinary texts in two made-up languages, odd ones, and copies without an id or under one that is taken."""
    rng = random.Random(8)
    letters = {"aa": "abcdefgh", "bb": "qrstuvwx"}
    text = lambda lang, n=90: " ".join("".join(rng.choices(letters[lang], k=rng.randint(2, 7))) for _ in range(n))
    rows = [(k, text(lang), lang, "s1") for k, lang in enumerate(["aa", "bb"] * 30)]
    odd = [(None, rows[0][1], "aa", "s1"), (None, text("aa"), None, None), (3, rows[4][1], "bb", "s2"), (3, text("bb"), "bb", "s2"),
           (100, None, "aa", "s1"), (101, "", None, "s1"), (102, " \n", "aa", None), (103, "½ ② 7", "aa", "s1"), (104, text("aa", 20_000), "aa", "s1")]
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows + odd], SCHEMA)


def test_documents_without_an_id_are_linked_with_nothing(documents):
    found = near_documents.near_duplicate_classes(documents)
    assert found.count() == documents.count()
    assert [(r.component_id, r.kept) for r in found.where("doc_id is null").collect()] == [(None, True)] * 2
    assert {r.component_id for r in found.where("doc_id in (3, 4)").collect()} == {3}
    assert all(r.doc_id is not None for r in repeated_passages.repeated_passages(documents).collect())
    empty = documents.where("false")
    assert not near_documents.near_duplicate_classes(empty).collect() and not repeated_passages.repeated_passages(empty).collect()


def test_benchmark_matches_of_odd_rows(spark, documents):
    first = documents.where("doc_id = 0").first().text
    items = spark.createDataFrame([(1, " ".join(first.split()[5:40])), (1, None), (None, first), (2, "")], "item_id long, text string")
    found = decontamination.benchmark_matches(documents, items)
    assert sorted((r.doc_id is None, r.doc_id or 0, r.item_id) for r in found.collect()) == [(False, 0, 1), (True, 0, 1)]
    assert not decontamination.benchmark_matches(documents.where("false"), items).collect()
    assert not decontamination.benchmark_matches(documents, items.where("false")).collect()


def test_texts_without_letters_have_no_language(documents):
    found = language.identify(documents, language.train(documents)).where("doc_id between 100 and 103").collect()
    assert [r.lang_pred for r in found] == ["und"] * 4


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_pipeline_stages_take_odd_and_empty_tables(spark, documents, scratch, name, stage):
    spark.createDataFrame([(1, "a b c d e f g h")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = stage(spark, documents, scratch)
    ordinary = documents.where("doc_id between 10 and 59")
    assert set(documents.columns) <= set(kept.columns)
    if name != "source mixing":  # which thins sources by design
        assert kept.columns == documents.columns and kept.join(ordinary.select("doc_id"), "doc_id", "left_semi").count() == 50
    assert not stage(spark, documents.where("false"), scratch).collect()
