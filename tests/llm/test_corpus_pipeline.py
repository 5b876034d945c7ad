"""Each stage of the corpus pipeline on documents with repeated rows, repeated and missing ids, and clashing names."""

from __future__ import annotations

import collections

import pytest
from made_up_text import prose
from pyspark.sql import functions as F

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def odd_docs(spark, docs):
    """More rows: an id with a copy and a text of its own, copies without an id, and one row three times."""
    own, copied = prose(70, 90), prose(71, 90)
    rows = [(10, own), (80, copied), (10, copied), (None, copied), (None, prose(72, 90)), (81, own + " x"), (82, prose(73, 80)), (82, prose(73, 80)), (82, prose(73, 80))]
    more = spark.createDataFrame([(i, t, "en", "s0", "x", "y") for i, t in rows], docs.schema)
    return docs.union(more)


def _texts(df) -> collections.Counter:
    return collections.Counter((r.doc_id, r.text) for r in df.collect())


def test_language_stage(spark, odd_docs):
    kept = pipeline.known_language(spark, odd_docs, "")
    assert kept.schema.names == odd_docs.schema.names and {r["score"] for r in kept.select("score").collect()} == {"x"}
    assert not {50, 51, 52, 53} & {r.doc_id for r in kept.collect()} and kept.filter("length(text) > 200").count() == odd_docs.filter("length(text) > 200").count()


def test_exact_stage_keeps_one_row_of_each_text(spark, odd_docs):
    squeeze = lambda text: "".join((text or "").split())
    kept = _texts(pipeline.without_copies(spark, odd_docs, ""))
    assert sorted(squeeze(t) for _, t in kept.elements()) == sorted({squeeze(r.text) for r in odd_docs.collect()})
    assert (10, prose(71, 90)) in kept and (10, prose(70, 90)) in kept and (None, prose(72, 90)) in kept


def test_near_stage_drops_texts_not_ids(spark, odd_docs):
    before = pipeline.without_copies(spark, odd_docs, "")
    kept = _texts(pipeline.without_near_copies(spark, before, ""))
    assert (10, prose(70, 90)) in kept and (10, prose(71, 90)) in kept and (None, prose(72, 90)) in kept
    assert 81 not in {i for i, _ in kept} and len({i for i, _ in kept} & {1, 3, 5, 6, 7}) == 1


def test_mix_stage_keeps_rows_without_id(spark, odd_docs):
    mixed = pipeline.mixed_sources(spark, odd_docs.filter("doc_id is null or doc_id = 81").withColumn("source", F.lit("one")), "")
    assert mixed.schema.names == odd_docs.schema.names and sum(_texts(mixed).values()) == 3


def test_stages_on_an_empty_table(spark, docs, monkeypatch):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
