"""The stages of the corpus pipeline, each on small invented documents."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retailkit.llm import simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long, first int, row string"


def _text(rng: random.Random, lines: int = 20) -> str:
    return "\n".join(" ".join("".join(rng.choices("aeiorstnl", k=rng.randint(2, 8))) for _ in range(12)) for _ in range(lines))


@pytest.fixture(scope="module")
def table(spark):
    """Invented documents with exact and near copies, repeated and missing ids, and clashing column names."""
    rng = random.Random(8)
    texts = [_text(rng) for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(100 + i, texts[i]) for i in range(5)] + [(110 + i, texts[i] + " end") for i in range(5, 10)]
    rows += [(3, texts[3]), (None, texts[4]), (None, _text(rng)), (None, None), (None, None), (200, ""), (201, "ok")]
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", len(t or ""), 1, "x") for i, t in rows], DOCS).cache()


def test_one_row_of_each_group_stays(table):
    groups = {r.component_id for r in simhash.near_duplicates(table).collect()}
    kept = corpus_pipeline.drop_near_duplicates(table.sparkSession, table, "")
    rows = kept.collect()
    assert kept.columns == table.columns
    assert len(rows) == len(groups) and {r.doc_id for r in rows} == groups
    assert {*range(30), 200, 201, None} <= groups and not groups & {*range(100, 105)}
    assert corpus_pipeline.drop_near_duplicates(table.sparkSession, table.limit(0), "").count() == 0


def test_no_copy_is_left_as_a_fragment(table):
    kept = corpus_pipeline.drop_shared_lines(table.sparkSession, table, "")
    texts = {r.doc_id: r for r in kept.collect() if r.doc_id is not None}
    originals = {r.doc_id: r.text for r in table.collect()}
    assert kept.columns == table.columns and not texts.keys() & set(range(100, 120))
    assert {i: r.text for i, r in texts.items()} == {i: originals[i] for i in [*range(30), 200, 201]}


def test_the_classifier_rejects_bad_documents(spark, tmp_path):
    rng = random.Random(9)
    rows = [(i, _text(rng, 4) if i % 2 else " ".join(["!!BUY"] * 40), i % 2) for i in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labelled.select("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good(spark, labelled.select("doc_id", "text"), str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == set(range(1, 200, 2))


def test_mix_and_packing_hold_what_they_are_given(table):
    mixed = corpus_pipeline.mix_sources(table.sparkSession, table, "")
    assert mixed.columns == table.columns
    words = lambda df: sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in df.collect())
    assert abs(words(mixed) - words(table)) <= 64
    packed = corpus_pipeline.pack_sequences(table.sparkSession, table, "")
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r.n == r.end <= 2048 for r in used)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in table.collect()}
