"""What each stage of the corpus pipeline keeps, on made-up documents with a column of their own."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string"


def _words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(6)) for _ in range(n))


def _kept(stage, spark, texts, folder=""):
    """doc_id and text of what the stage keeps; all columns of the documents must come through."""
    rows = [(i, text, f"s{i}") for i, text in enumerate(texts)]
    found = stage(spark, spark.createDataFrame(rows, COLUMNS), str(folder))
    assert found.columns == ["doc_id", "text", "source"]
    assert all(row.source == f"s{row.doc_id}" for row in found.collect())
    return {row.doc_id: row.text for row in found.collect()}


def test_quality(spark):
    good = _words(1, 120)
    texts = [good, None, "", "too short", "the same three words " * 60, _words(2, 60), good]
    assert _kept(corpus_pipeline.quality, spark, texts) == {0: good, 5: texts[5], 6: good}


def test_near_duplicates(spark):
    a, b = _words(3, 200), _words(4, 200)
    texts = [a, b, a, a + " end", b.replace(b.split()[100], "changed"), _words(5, 200), None, ""]
    assert set(_kept(corpus_pipeline.near_duplicates, spark, texts)) == {0, 1, 5, 6, 7}


def test_repeated_passages(spark):
    passage = _words(6, 45)
    texts = [f"{_words(7, 30)} {passage}", f"{_words(8, 30)} {passage} {_words(9, 30)}", _words(10, 50), None]
    kept = _kept(corpus_pipeline.repeated_passages, spark, texts)
    assert [(kept.get(i) or "").split() for i in range(4)] == [texts[0].split(), f"{_words(8, 30)} {_words(9, 30)}".split(), texts[2].split(), []]


@pytest.mark.parametrize("items, left", [([_words(11, 25)], {0, 2, 3}), ([None, ""], {0, 1, 2, 3})])
def test_benchmark_leaks(spark, tmp_path, items, left):
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [_words(12, 60), f"{_words(13, 20)} {_words(11, 25).upper()} {_words(14, 20)}", None, ""]
    assert set(_kept(corpus_pipeline.benchmark_leaks, spark, texts, tmp_path)) == left
