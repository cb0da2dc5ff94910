"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import os

import corpus_pipeline
from logtally.llm import decontamination, mixing, sharding, sketch_join, toxicity


def test_pipeline_keeps_most_documents_once_or_twice(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = corpus_pipeline.run(spark, root).collect()
    given = {r.doc_id for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    assert {r.doc_id for r in rows} <= given
    assert len({(r.shard, r.slot) for r in rows}) == len(rows) > len(given) / 2


def test_stages_keep_columns_of_any_name(spark):
    names = ["_id", "_hash", "_later", "_shared", "_copies", "_copy", "_row", "row", "copies", "n", "of", "hash", "cluster"]
    common = " ".join(f"word{i}" for i in range(60))
    # Texts are made up; 1 and 2 are near copies, 3 holds the benchmark item, 5 repeats a row.
    texts = [None, common, f"{common} more", "a passage of ten words or so that must not stay here", "", "left", "left"]
    rows = [(min(i, 5), t, "en", f"s{i % 2}", *range(len(names))) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    benchmark = spark.createDataFrame([("b", "A passage of ten words or so that must not stay")], "item_id STRING, text STRING")
    clean = toxicity.without_toxic(docs, toxicity.learn(docs, docs.where("false").selectExpr("doc_id", "1 AS toxic")))
    assert clean.columns == docs.columns
    kept = decontamination.without_benchmark(sketch_join.without_near_duplicates(docs), benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 5]
    assert all(r.n == names.index("n") for r in kept.collect())
    mix = mixing.mixed_documents(docs, weights=(1,), share=2.0)
    assert mix.columns == docs.columns and mix.count() > len(texts)
    assert sharding.sharded(mix, sharding.planned(4)).count() == mix.count()
