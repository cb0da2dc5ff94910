"""Prepare the documents for training a language model, stage by stage.

Each stage reads what the one before has kept.  Its result is written to the
shared folder and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.llm.decontamination import without_benchmark
from logtally.llm.mixing import mixed_documents
from logtally.llm.sharding import planned, sharded
from logtally.llm.sketch_join import without_near_duplicates
from logtally.llm.toxicity import held_out, learn, without_toxic
from logtally.runtime import fresh_dir
from logtally.sources.tables import read_table

SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a machine fitted on the labels takes for toxic."""
    labels = read_table(spark, root, "labels").where(~held_out())
    return without_toxic(docs, learn(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group with four fifths of their five-word shingles in common."""
    return without_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_benchmark(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    return mixed_documents(docs, weights=(3, 1, 2), share=1.5)


def assign_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the shard of each document and its place there."""
    return sharded(docs, planned(SHARDS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        path = fresh_dir(spark, f"pipeline-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, root)
