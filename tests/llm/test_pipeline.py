"""Every stage of the corpus pipeline over odd rows, and the order in which its last stage writes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cirrus.llm.common import landed

WORDS = [f"term{i}" for i in range(500)]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.randrange(5, 80))), rng.choice(["a", "b", "c", None])) for i in range(300)]
    rows += [(400, rows[7][1], "a"), (401, "", "b"), (402, None, "b"), (403, "one", None), (403, "one", None), (None, "no id here", "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # Columns named like those that the stages compute must come through unchanged.
    clashing = {c: F.lit("own") for c in ("_copies", "places", "place", "id", "in_0", "score", "kept", "n_hit", "file")}
    return landed(table.withColumns(clashing), "documents")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_keeps_columns_and_takes_empty_tables(spark, data_dir, docs, name, stage):
    tables = f"{data_dir}/sf0.001"
    got = landed(stage(spark, docs, tables), "stage")
    none = landed(stage(spark, landed(docs.limit(0), "none"), tables), "stage")
    assert none.count() == 0
    if name == "token files":
        assert got.count() == docs.count()
        return
    assert got.columns == docs.columns
    # The mix repeats documents; the other stages do not.
    assert (got.subtract(docs) if name == "source mix" else got.exceptAll(docs)).count() == 0
    assert got.where("place = 'own' and in_0 = 'own'").count() == got.count() > 0
    dropped = {r[0] for r in docs.select("doc_id").subtract(got.select("doc_id")).collect()}
    if name == "near duplicates":
        assert dropped == {400}
    elif name == "source mix":
        assert got.groupBy("doc_id", "text").count().agg(F.max("count")).first()[0] <= 4
    else:
        assert not dropped


def test_token_files_follow_the_order_of_the_mix(spark, data_dir, docs):
    mix = landed(corpus_pipeline.mixed_sources(spark, docs.where("doc_id < 300"), data_dir), "mix")
    row = mix.metadataColumn("_metadata")
    rows = [r["doc_id"] for r in mix.select("doc_id", row["file_name"].alias("f"), row["row_index"].alias("i")).orderBy("f", "i").collect()]
    files = [r["doc_id"] for r in corpus_pipeline.token_files(spark, mix, data_dir).orderBy("start").collect()]
    assert files == rows != sorted(rows)
    sources = dict(docs.where("doc_id < 300").select("doc_id", "source").collect())
    assert {sources[i] for i in files[:30]} == {"a", "b", "c", None}
