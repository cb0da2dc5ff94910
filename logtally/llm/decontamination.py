"""Search training documents for passages of a benchmark.

Both sides are cut into words of ASCII letters, digits and non-ASCII characters,
with A to Z in lower case.  Every run of ``WINDOW`` words of a benchmark item is
one window; a shorter item is one window as a whole.  The windows' hashes form a
small table that each executor holds, the documents' own windows are looked up
in it where they are read, and a match counts only if the words are equal.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.bounds import renamed, small_or_shuffled
from logtally.sources.tables import read_table

WINDOW = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """The text with A to Z in lower case and all else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def item_words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    lowered = lower_ascii(F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def text_of(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """One row for each hash and length of a window: its texts, each with its item ids."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), item_words("text").alias("w"))
    items = items.where(F.size("w") > 0).withColumn("length", F.least(F.size("w"), F.lit(window)))
    starts = F.explode(F.sequence(F.lit(1), F.size("w") - F.col("length") + 1)).alias("start")
    each = items.select("item", "w", "length", starts).select(
        "item",
        "length",
        F.xxhash64(F.slice("w", F.col("start"), F.col("length"))).alias("hash"),
        text_of("w", F.col("start"), F.col("length")).alias("window"),
    )
    by_text = each.groupBy("length", "hash", "window").agg(F.collect_set("item").alias("items"))
    return by_text.groupBy("length", "hash").agg(
        F.collect_list(F.struct("window", "items")).alias("entries")
    )


def row_key() -> list[Column]:
    """What tells rows apart even if several texts share an id."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents that hold benchmark windows.

    Returns ``doc_id``, ``text_hash``, ``spans`` (distinct start and length in
    words, counted from 1, in order) and ``items`` (distinct ids as sorted
    strings; an item without an id has spans but isn't listed).  Other columns
    are ignored, and an empty benchmark hits nothing.
    """
    windows = small_or_shuffled(benchmark_windows(benchmark, window))
    lengths = [r.length for r in windows.select("length").distinct().collect()]  # `window` at most
    words = docs.select(*row_key(), item_words("text").alias("w")).where(F.size("w") > 0)
    spots = words.select("*", F.explode(F.sequence(F.lit(1), F.size("w"))).alias("start"))
    if len(lengths) == 1:
        spots = spots.withColumn("length", F.lit(lengths[0]))
    else:
        kinds = F.array(*map(F.lit, lengths)).cast("array<int>")
        spots = spots.select("*", F.explode(kinds).alias("length"))
    spots = spots.where(F.col("start") + F.col("length") <= F.size("w") + 1).select(
        "doc_id",
        "text_hash",
        "start",
        "length",
        F.xxhash64(F.slice("w", F.col("start"), F.col("length"))).alias("hash"),
        text_of("w", F.col("start"), F.col("length")).alias("here"),
    )
    equal = F.filter("entries", lambda e: e["window"] == F.col("here"))
    hits = spots.join(windows, ["length", "hash"]).withColumn("same", equal).where(F.size("same") > 0)
    found = hits.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"),
        F.collect_set(F.col("same")[0]["items"]).alias("items"),
    )
    return found.select(
        "doc_id",
        "text_hash",
        F.array_sort("spans").alias("spans"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
    )


def words_covered(spans: Column) -> Column:
    """Number of words in the union of sorted spans."""

    def add(done: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        new = F.greatest(F.lit(0), end - F.greatest(span["start"], done["end"]))
        return F.struct((done["n"] + new).alias("n"), F.greatest(end, done["end"]).alias("end"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add)["n"]


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document its words, the words in benchmark windows and the items they are from.

    A null or empty text has no words and is clean; repeated rows get a row each.
    """
    hits = benchmark_hits(docs, benchmark, window)
    hits = hits.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "spans", "items")
    counted = docs.select(*row_key(), F.size(item_words("text")).cast("bigint").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce(words_covered(F.col("spans")), F.lit(0)).cast("bigint")
    return counted.join(hits, same, "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, all columns kept, that hold no benchmark window.

    A null or empty text holds none and stays; repeated rows stay or go together.
    """
    hits, (id_, hash_) = renamed(benchmark_hits(docs, benchmark, window).select("doc_id", "text_hash"), docs)
    same = F.col("doc_id").eqNullSafe(F.col(id_)) & (F.xxhash64("text") == F.col(hash_))
    return docs.join(small_or_shuffled(hits), same, "left_anti")


def run_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
