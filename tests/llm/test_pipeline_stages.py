"""Stages of the corpus pipeline on rows made up for the test, with columns whose names the operators use themselves."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, n_chars int, kept string, n_bytes string, `left` string, own string"


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    shared = sentence(1, 60)
    texts = [sentence(2, 50), sentence(2, 50), f"{sentence(3, 20)} {shared}", f"{sentence(4, 20)} é {shared}", "", None, "short"]
    return spark.createDataFrame([(i, t, len(t or ""), "a", "b", "c", "d") for i, t in enumerate(texts)], SCHEMA)


def test_repeats_are_cut_and_other_columns_stay(spark, docs):
    rows = {row.doc_id: row for row in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert all((row.kept, row.n_bytes, row["left"], row.own) == ("a", "b", "c", "d") for row in rows.values())
    assert rows[0].text == rows[1].text == "" and rows[6].text == "short"
    assert rows[2].text.strip() == sentence(3, 20) and rows[3].text.strip() == f"{sentence(4, 20)} é"
    assert all(row.n_chars == len(row.text) for row in rows.values())


def test_one_near_duplicate_stays(spark, docs):
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert {row.doc_id for row in found.collect()} >= {0, 2, 3, 6} and found.where("doc_id = 1").count() == 0


@pytest.mark.parametrize("stage", [corpus_pipeline.cut_repeats, corpus_pipeline.drop_near_duplicates])
def test_stages_take_empty_tables(spark, docs, stage):
    found = stage(spark, docs.where("doc_id < 0"), "")
    assert found.columns == docs.columns and found.count() == 0
