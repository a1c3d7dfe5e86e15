"""The corpus pipeline keeps the documents' columns from stage to stage, packs what is left, and goes on after a stop."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_pass_documents_on(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    left = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tiny)
        assert after.columns == docs.columns
        docs = after.checkpoint()
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[-1] > 0.5 * left[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tiny)
    assert packed.select("doc_id").distinct().count() == left[-1]


@pytest.fixture(scope="module")
def odd_inputs(spark, tiny):
    """Folders with landed documents, missing, empty and very long texts, copies and clashing columns, and with no document."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.read.parquet(f"{tiny}/documents.parquet").withColumns({"label": F.lit("own"), "base_spans": F.lit(1), "ids": F.lit(None).cast("string")})
    good = docs.orderBy("doc_id").limit(150)
    texts = F.array(F.lit(None).cast("string"), F.lit(""), F.lit(" \n"), F.repeat(F.lit("long words of one text "), 40_000))
    odd = good.limit(1).select("*", F.posexplode(texts).alias("at", "odd")).withColumns({"text": F.col("odd"), "doc_id": -1 - F.col("at")})
    copies = good.withColumn("doc_id", F.col("doc_id") + 1_000_000)
    made = {"odd": good.unionByName(odd.drop("at", "odd")).unionByName(copies), "none": docs.limit(0)}
    for name, rows in made.items():
        rows.write.parquet(f"{folder}/{name}/documents.parquet")
        spark.read.parquet(f"{tiny}/labels.parquet").write.parquet(f"{folder}/{name}/labels.parquet")
    return folder


def test_odd_documents_and_none(spark, odd_inputs):
    packed = {row.doc_id for row in corpus_pipeline.run(spark, f"{odd_inputs}/odd").select("doc_id").distinct().collect()}
    assert 50 < len(packed) <= 150 and 0 <= min(packed) and max(packed) < 1_000_000
    assert corpus_pipeline.run(spark, f"{odd_inputs}/none").count() == 0


def test_a_stopped_run_goes_on(spark, odd_inputs, monkeypatch):
    folder, ran = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []

    def stage(name, stops):
        def run(spark, docs, sf_dir):
            ran.append(name)
            if stops:
                raise KeyboardInterrupt
            return docs.withColumn("text", F.concat("text", F.lit(name)))

        return name, run

    for stops in (True, False):
        monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a", False), stage("b", stops), stage("c", False)])
        if stops:
            with pytest.raises(KeyboardInterrupt):
                corpus_pipeline.run(spark, f"{odd_inputs}/odd", folder)
    assert corpus_pipeline.run(spark, f"{odd_inputs}/odd", folder).where("text LIKE '%abc'").count() > 0
    assert ran == ["a", "b", "b", "c"]
