"""The corpus pipeline, stage by stage, on a small corpus with odd rows added for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bracketry.llm.near_duplicates import near_duplicates

NULL, EMPTY, TWICE, COPY, LEAK = range(10 ** 6, 10 ** 6 + 5)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    target = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{source}/documents.parquet")
    items = spark.read.parquet(f"{source}/benchmark.parquet")
    long = docs.where("lang = 'en'").orderBy(F.desc(F.length("text"))).limit(3).collect()
    question = items.where("text is not null").orderBy("item_id").first().text
    own = long[0].text.split()[:200]
    added = [(NULL, None), (EMPTY, ""), (TWICE, " ".join(own[::-1])), (TWICE, " ".join(own[::-1])),
             (COPY, long[1].text), (LEAK, " ".join([*own[100:], question, *own[50:100]]))]
    rows = spark.createDataFrame([(k, t, "en", "test", len(t or "")) for k, t in added],
                                 docs.schema)
    docs.union(rows).repartition(3).write.parquet(f"{target}/documents.parquet")
    items.write.parquet(f"{target}/benchmark.parquet")
    return target


def test_every_stage_does_its_work(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        if name != "packing":
            assert docs.columns == columns
            ids[name] = [r.doc_id for r in docs.select("doc_id").collect()]
            assert ids[name]
    assert not {NULL, EMPTY} & {*ids["language"]}
    assert {TWICE, COPY, LEAK} <= {*ids["language"]}
    left = ids["near_duplicates"]
    assert len(left) == len({*left}) and TWICE in left and COPY not in left
    assert LEAK in left and LEAK not in ids["benchmark_leaks"]
    packed = docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).toPandas()
    assert packed["n"].max() <= 2048
    assert {r.doc_id for r in docs.collect()} == {*ids["benchmark_leaks"]}


def test_the_run_leaves_no_copies_and_takes_empty_tables(spark, folder, tmp_path):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = near_duplicates(docs.where(F.col("doc_id").isin(list(packed)) & (F.col("doc_id") != TWICE)))
    assert kept.where("not kept").count() == 0
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
