"""Audit how the sources of each language differ in the terms they use.

A term's share in a source is compared with its share in the whole language, which
shows what a source overuses, and with its share in each other source, which shows
how far two sources are apart.  Shares are whole numbers, billionths plus one, and
every count is raised by one, so a missing term never divides by zero.

Counts travel by a digest of the term, of the same width for every term.  The
smallest and the largest text behind a digest tell whether two terms share it; such
terms are counted again by their text.  Texts return only for terms that are reported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.bounds import small_or_shuffled
from logtally.llm.words import LOWER, Texts, looked_up, slices, split_words, text_bytes
from logtally.runtime import fresh_dir
from logtally.sources.tables import read_table

SCALE = 10**9
LEAST_DOCS = 3
TOP_TERMS = 200
SLICE_BYTES = 24 << 20
OUT_ROWS = 1 << 16

#: Separator bytes of terms made of ASCII letters and all of non-ASCII.
NO_LETTER = np.ones(256, bool)
NO_LETTER[0x80:] = False
NO_LETTER[ord("A") : ord("Z") + 1] = False
NO_LETTER[ord("a") : ord("z") + 1] = False


def slice_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The rows of ``term_counts`` for one slice of documents."""
    texts = text_bytes(batch.column("text"))
    words = split_words(Texts(looked_up(LOWER, texts.data), texts.offsets), NO_LETTER)
    langs, lang = np.unique(batch.column("lang").to_numpy(zero_copy_only=False), return_inverse=True)
    sources, source = np.unique(batch.column("source").to_numpy(zero_copy_only=False), return_inverse=True)
    groups, group = np.unique(lang * len(sources) + source, return_inverse=True)
    size = max(1, len(words.distinct))
    # Sorted by group, term and text, equal words lie together and need no hash table.
    keys = np.repeat(group * size * len(group) + np.arange(len(group)), np.diff(words.first))
    keys += words.codes * np.int64(len(group))
    keys.sort()
    pairs = np.flatnonzero(np.diff(keys, prepend=-1))
    terms = keys[pairs] // len(group)
    first = np.flatnonzero(np.diff(terms, prepend=-1))
    group, term = np.divmod(terms[first], size)
    return pa.record_batch({
        "lang": pa.array(langs[groups[group] // len(sources)], pa.string()),
        "source": pa.array(sources[groups[group] % len(sources)], pa.string()),
        "term": words.distinct.take(pa.array(term)).cast(pa.string()),
        "n": np.diff(pairs[first], append=len(keys)),
        "docs": np.diff(first, append=len(pairs)),
        "named": ~pd.Series(term).duplicated().to_numpy(),
    })


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of terms by ``lang`` and ``source``.

    A term has a row for each slice of documents that a task reads; ``named`` marks
    one of its rows in the slice.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            out = slice_counts(batch)
            yield from (out.slice(at, OUT_ROWS) for at in range(0, len(out), OUT_ROWS))

    return docs.select("text", "lang", "source").mapInArrow(
        count, "lang string, source string, term string, n bigint, docs bigint, named boolean"
    )


def by_term(counts: DataFrame, key: str, least_docs: int) -> DataFrame:
    """Terms in at least ``least_docs`` documents of a language, with their counts by source."""
    # Dealt by language and term once, the rows of a term stay together for both sums.
    sums = counts.repartition("lang", key).groupBy("lang", key, "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")
    )
    terms = sums.groupBy("lang", key).agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts")
    )
    return terms.where(F.col("docs") >= least_docs).drop("docs")


def kept_terms(
    docs: DataFrame, least_docs: int, digest: Callable[[str], Column] = F.xxhash64
) -> tuple[DataFrame, DataFrame]:
    """Terms with their counts by source, and the texts behind their digests.

    The first table has ``lang``, ``digest``, ``split``, ``total`` and ``counts``; ``split`` is
    null, or the text of a term that shares its digest.  The second has ``digest``
    and ``low``, the text if only one has the digest.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, label: str) -> DataFrame:
        path = fresh_dir(spark, label)
        df.write.parquet(path)
        return spark.read.parquet(path)

    counts = stored(term_counts(docs), "term-counts").withColumn("digest", digest("term"))
    terms = stored(by_term(counts.drop("term", "named"), "digest", least_docs), "terms")
    used = small_or_shuffled(terms.select("digest").distinct())
    texts = counts.where("named").select("digest", "term").join(used, "digest", "left_semi")
    names = stored(
        texts.groupBy("digest").agg(F.min("term").alias("low"), F.max("term").alias("high")), "term-names"
    )
    terms = terms.withColumn("split", F.lit(None).cast("string"))
    shared = names.where("low <> high").select("digest")
    if shared.isEmpty():
        return terms, names
    shared = small_or_shuffled(shared)
    again = by_term(counts.join(shared, "digest", "left_semi"), "term", least_docs)
    again = again.withColumnRenamed("term", "split").withColumn("digest", digest("split"))
    return terms.join(shared, "digest", "left_anti").unionByName(again), names


def share(count: Column, total: Column) -> Column:
    """One plus the billionths that ``count`` and one more are of ``total``, rounded down.

    A long division, three digits at a time, stays exact in 64 bits for any real total.
    """
    done, left = F.lit(0), count + 1
    for _ in range(3):
        done, left = done * 1000 + F.call_function("div", left * 1000, total), left * 1000 % total
    return 1 + done


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """As ``share``, for arrays."""
    left, done = counts + 1, np.zeros(counts.shape, np.int64)
    for _ in range(3):
        whole, left = np.divmod(left * 1000, totals)
        done = done * 1000 + whole
    return 1 + done


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_distances(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """Distances of the sources of each language: ``lang``, ``source``, ``item`` and ``value``.

    Every task gets the list of sources, which is short beside the result with its
    row for every two of them, and adds up the distances over the terms it reads.
    """
    found: dict[str, dict[str, int]] = {}
    for row in totals.select("lang", "source", "size").toLocalIterator():
        found.setdefault(row["lang"], {})[row["source"]] = row["size"]
    shared = totals.sparkSession.sparkContext.broadcast(found)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in pd.unique(langs):
                sizes = shared.value[lang]
                counts = batch.filter(pa.array(langs == lang)).column("counts")
                rows = np.repeat(np.arange(len(counts)), np.diff(counts.offsets.to_numpy()))
                flat = counts.flatten()
                places = pd.Index(list(sizes)).get_indexer(flat.field("source").to_pylist())
                table = np.zeros((len(counts), len(sizes)), np.int64)
                table[rows, places] = flat.field("n").to_numpy()
                p = shares(table, np.array(list(sizes.values())))
                for at, item in enumerate(sizes):
                    q = p[:, at : at + 1]
                    yield pa.record_batch({
                        "lang": pa.array([lang] * len(sizes)),
                        "source": pa.array(list(sizes)),
                        "item": pa.array([item] * len(sizes)),
                        "value": ((p - q) ** 2 // q).sum(0),
                    })

    sums = terms.select("lang", "counts").mapInArrow(add, "lang string, source string, item string, value bigint")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    groups = totals.select("lang", "source")
    pairs = groups.join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    found = pairs.join(sums, ["lang", "source", "item"], "left")
    return found.select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))


def overused_terms(terms: DataFrame, names: DataFrame, totals: DataFrame, most: int) -> DataFrame:
    """The terms whose share in a source exceeds that in the language the most.

    Returns ``lang``, ``source``, ``item`` and ``value``: ``most`` terms a source, and
    those that are equal to the last.
    """
    # A row for each source, as above.
    sizes = F.broadcast(totals.select("lang", "source", "size", "lang_size"))
    each = terms.select("lang", "digest", "split", "total", F.inline("counts")).join(sizes, ["lang", "source"])
    p, q = share(F.col("n"), F.col("size")), share(F.col("total"), F.col("lang_size"))
    each = each.select("lang", "source", "digest", "split", p.alias("p"), q.alias("q")).where("p > q")
    each = each.select("lang", "source", "digest", "split", distance(F.col("p"), F.col("q")).alias("value"))
    place = F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))
    top = each.withColumn("place", place).where(F.col("place") <= most)
    named = top.join(names.select("digest", "low"), "digest")
    return named.select("lang", "source", F.coalesce("split", "low").alias("item"), "value")


def divergence(
    docs: DataFrame,
    least_docs: int = LEAST_DOCS,
    top_terms: int = TOP_TERMS,
    digest: Callable[[str], Column] = F.xxhash64,
) -> DataFrame:
    """What sets each source apart from its language and from the other sources.

    Terms are runs of letters and non-ASCII characters, A to Z in lower case; a
    language keeps those in at least ``least_docs`` of its documents.  Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part ``pair`` the item is
    another source, with the sum over all terms of the squared difference of both
    shares, divided by the share in that source.  In part ``term`` it is an overused
    term, with the same measure against the language, up to rank ``top_terms``.

    Null texts, languages and sources count as empty; repeated rows count each, and
    other columns are ignored.  A source without terms is still compared, a language
    without kept terms has distances of 0, and an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    terms, names = kept_terms(docs, least_docs, digest)
    sums = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("words"))
    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_words"))
    groups = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(kept, "lang", "left")
    n_terms = F.coalesce("terms", F.lit(0))
    totals = groups.select(
        "lang",
        "source",
        (F.coalesce("words", F.lit(0)) + n_terms).alias("size"),
        (F.coalesce("lang_words", F.lit(0)) + n_terms).alias("lang_size"),
    )
    path = fresh_dir(docs.sparkSession, "source-sizes")
    totals.write.parquet(path)
    totals = docs.sparkSession.read.parquet(path)
    parts = source_distances(terms, totals).withColumn("part", F.lit("pair")).unionByName(
        overused_terms(terms, names, totals, top_terms).withColumn("part", F.lit("term"))
    )
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    ranked = parts.select("lang", "source", "part", "item", "value", place.alias("rank"))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def run_divergence(spark: SparkSession, root: str) -> DataFrame:
    """What sets the sources of all documents apart."""
    return divergence(read_table(spark, root, "documents"))
