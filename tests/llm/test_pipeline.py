"""The pipeline's stages on odd rows: each keeps the columns and the documents it should. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

EXTRA = "row_key size removed_chunks copies target document kept hash".split()
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", *EXTRA]
STAGES = dict(pipeline.STAGES)


def words(seed: int, n: int = 120) -> str:
    dice = random.Random(seed)
    return " ".join("".join(dice.choice("abcdefgh") for _ in range(5)) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Two texts under one doc_id, a repeated row, a near copy, null and empty texts and null ids."""
    texts = [(1, words(1)), (1, words(2)), (2, words(3)), (2, words(3)), (3, words(3) + " end"), (4, None), (5, ""), (None, words(4)), (None, words(5))]
    rows = [(i, t, "en", "web" if i != 2 else None, len(t or ""), *[f"{c} {k}" for c in EXTRA]) for k, (i, t) in enumerate(texts)]
    kinds = ["bigint", "string", "string", "string", "bigint", *["string"] * len(EXTRA)]
    return spark.createDataFrame(rows, ", ".join(map(" ".join, zip(COLUMNS, kinds))))


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES[:-1]])
def test_stages_keep_all_columns(spark, docs, name):
    given = {tuple(r) for r in docs.collect()}
    left = STAGES[name](spark, docs, "")
    assert left.columns == COLUMNS
    assert left.schema == docs.schema
    found = {tuple(r) for r in left.collect()}
    assert found and found <= given if name != "line dedup" else found
    assert STAGES[name](spark, docs.limit(0), "").count() == 0


def test_near_duplicates_lose_no_other_text(spark, docs):
    left = [r.text for r in STAGES["near duplicates"](spark, docs, "").collect()]
    assert sorted(t for t in left if t and "end" not in t and t != words(3)) == sorted(map(words, (1, 2, 4, 5)))
    assert sum(t in (words(3), words(3) + " end") for t in left) == 1
    assert left.count(None) + left.count("") == 2


def test_packing_holds_all_documents(spark, docs):
    pieces = STAGES["packing"](spark, docs, "").collect()
    assert {r.doc_id for r in pieces} == {1, 2, 3, 4, 5, None}
    assert STAGES["packing"](spark, docs.limit(0), "").count() == 0
