"""Mine phrases whose words occur together more often than their parts would suggest.

Every word leads one window: itself and the words after it in its piece of text, padded
where the piece ends.  Only these longest windows are counted.  A ROLLUP over
their columns then sums shorter and shorter prefixes, which are the counts of all
shorter phrases, so no phrase length needs a pass of its own.

Windows hardly ever repeat, so they travel in blocks with their own list of words.  Where
all windows that begin with the same two words have met, phrases too rare to be
reported give up their last words, and what is left to sum is short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.bounds import small_or_shuffled
from logtally.llm.words import LOWER, Texts, hashes, mixed, slices, split_words, text_bytes
from logtally.runtime import fresh_dir
from logtally.sources.tables import read_table

SLICE_BYTES = 12 << 20
PART_BYTES = 12 << 20

#: Bytes that end a piece of text: no phrase reaches over them.
STOPS = np.zeros(256, bool)
STOPS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SEPARATORS = STOPS.copy()
SEPARATORS[[0x09, 0x20]] = True


def groups_of(columns: list[np.ndarray], size: int) -> np.ndarray:
    """A number for each row, the same where all columns are equal; values are below ``size``."""
    group = columns[0]
    for column in columns[1:]:
        group = pd.factorize(group * np.int64(size) + column)[0]
    return group


def merged(columns: list[np.ndarray], n: np.ndarray, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows with the sum of their ``n``."""
    group, rows = pd.factorize(groups_of(columns, size))
    first = np.empty(len(rows), np.int64)
    first[group[::-1]] = np.arange(len(group))[::-1]
    return [column[first] for column in columns], np.bincount(group, n, len(rows)).astype(np.int64)


def windows(batch: pa.RecordBatch, longest: int) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """The language and words of all distinct windows as places in a list, and their counts."""
    texts = text_bytes(batch.column("text"))
    words = split_words(Texts(LOWER[texts.data], texts.offsets), SEPARATORS)
    langs = batch.column("lang").dictionary_encode()
    names = pa.concat_arrays([
        pa.array([""], pa.large_string()), words.distinct, langs.dictionary.cast(pa.large_string())
    ])
    text = words.text_of_each()
    # Grows from one word to the next if a stop or the end of a text lies between them.
    piece = np.append(0, np.cumsum(STOPS[texts.data]))[words.starts] + text
    codes = words.codes.astype(np.int64) + 1
    of_text = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1 + len(words.distinct)
    columns = [of_text[text], codes]
    for ahead in range(1, longest):
        lead = np.zeros(len(codes), np.int64)
        same = piece[ahead:] == piece[: len(piece) - ahead]
        lead[: len(same)] = np.where(same, codes[ahead:], 0)
        columns.append(lead)
    return names, *merged(columns, np.ones(len(codes)), len(names))


def blocks(docs: DataFrame, longest: int, parts: int) -> DataFrame:
    """Windows in blocks: ``part``, a list of ``words``, and places in it by window column.

    Windows with the same language and first two words are in the same part.
    """
    places = [f"w{i}" for i in range(longest + 1)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            names, columns, n = windows(batch, longest)
            of_name = hashes(names)
            spread = sum(mixed(of_name[c] + np.uint64(i)) for i, c in enumerate(columns[:3]))
            part = (mixed(spread) % np.uint64(parts)).astype(np.int64)
            order = np.lexsort((columns[1], part))  # equal first words in a row shrink better
            bounds = np.searchsorted(part[order], np.arange(parts + 1))
            for at in np.flatnonzero(np.diff(bounds)):
                rows = order[bounds[at] : bounds[at + 1]]
                used, place = np.unique(np.concatenate([c[rows] for c in columns]), return_inverse=True)
                block = {"part": pa.array([at], pa.int32()), "words": one_list(names.take(pa.array(used)).cast(pa.string()))}
                block |= zip(places, map(one_list, place.astype(np.int32).reshape(len(columns), -1)))
                yield pa.record_batch(block | {"n": one_list(n[rows].astype(np.int32))})

    schema = ", ".join(f"{c} array<int>" for c in [*places, "n"])
    return docs.select("text", "lang").mapInArrow(read, f"part int, words array<string>, {schema}")


def one_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """A list column of one row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def trimmed(columns: list[np.ndarray], n: np.ndarray, least: int, size: int) -> list[np.ndarray]:
    """The windows without the last words of phrases that occur fewer than ``least`` times."""
    out = columns[:2]
    for length in range(2, len(columns)):
        group = groups_of(columns[: length + 1], size)
        out.append(np.where(np.bincount(group, n)[group] >= least, columns[length], 0))
    return out


def window_counts(docs: DataFrame, longest: int, least: int, parts: int) -> DataFrame:
    """Counts of trimmed windows: ``lang``, ``w1`` to the longest and ``n``; padding is empty."""
    names = ["lang", *(f"w{i}" for i in range(1, longest + 1))]

    def count(group: pa.Table) -> pa.Table:
        lists = group.column("words").combine_chunks()
        words = pa.concat_arrays([pa.array([""]), lists.flatten()]).dictionary_encode()
        known = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        columns = []
        for i in range(longest + 1):
            places = group.column(f"w{i}").combine_chunks()
            begin = np.repeat(lists.offsets.to_numpy()[:-1] + 1, np.diff(places.offsets.to_numpy()))
            columns.append(known[places.flatten().to_numpy() + begin])
        n, size = group.column("n").combine_chunks().flatten().to_numpy(), len(words.dictionary)
        columns, n = merged(trimmed(columns, n, least, size), n, size)
        found = {name: words.dictionary.take(pa.array(c)) for name, c in zip(names, columns)}
        return pa.table(found | {"n": n})

    schema = ", ".join(f"{name} string" for name in names)
    return blocks(docs, longest, parts).groupBy("part").applyInArrow(count, f"{schema}, n bigint")


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times or more.

    Returns ``lang``, ``phrase``, ``size`` in words and ``n``.  The row with size 0 has
    the number of all words of a language.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = window_counts(docs, longest, least, parts=1 + total // PART_BYTES)
    words = [f"w{i}" for i in range(1, longest + 1)]
    sums = counts.rollup("lang", *words).agg(F.sum("n").alias("n"), F.grouping_id().alias("level"))
    # Levels end in one bit for each column that is summed over.
    size = longest - F.bit_count("level")
    last = F.element_at(F.array(F.lit("all"), *words), size + 1)
    some = sums.where(size >= 0).where((last != "") & ((F.col("n") >= least) | (size == 0)))
    return some.select("lang", F.concat_ws(" ", *words).alias("phrase"), size.alias("size"), "n")


def cut(phrase: str, first: Column, n: Column) -> Column:
    """``n`` words of a phrase from word ``first`` on, counted from 1."""
    return F.array_join(F.slice(F.split(phrase, " "), first, n), " ")


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, most: int = 2_000
) -> DataFrame:
    """Phrases of 2 to ``longest`` words that hold together best, by language.

    A phrase that occurs ``a`` times, cut into two parts that occur ``l`` and ``r`` times,
    scores the millionths that ``a * a`` is of ``l * r``; its weakest cut counts, of equal ones
    the earliest.  Phrases count from ``least`` occurrences on.  One that lies
    inside a longer phrase is dropped if that has ``covered`` hundredths of its occurrences.
    Returns the ``most`` best of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (all words of the language) and ``score``.

    Words are what lies between spaces, tabs, line ends and ``.,;:!?``, A to Z in lower
    case; phrases don't reach over the last two kinds.  Null texts have no words, a
    null language is ``und``, repeated rows count each, and other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    path = fresh_dir(spark, "phrases")
    phrase_counts(docs, longest, least).write.parquet(path)
    counts = spark.read.parquet(path)
    known = counts.where("size > 0").select("lang", "phrase", "n")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))

    k, size = F.col("k"), F.col("size")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        cut("phrase", F.lit(1), k).alias("left"), cut("phrase", k + 1, size - k).alias("right"),
    )
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(16,0)")

    score = F.call_function(
        "div", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), exact("l") * exact("r")
    )
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut"))

    inner = F.explode(F.sequence(F.lit(2), size - 1)).alias("length")
    inside = phrases.where("size > 2").select("*", inner)
    inside = inside.select("*", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("first"))
    longer = inside.groupBy("lang", cut("phrase", F.col("first"), F.col("length")).alias("phrase")).agg(
        F.max("a").alias("longer")
    )
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("cut.a") * covered)
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    sizes = small_or_shuffled(counts.where("size = 0").select("lang", "n"))
    return top.join(sizes, "lang").select(
        "lang", F.col("rank").cast("bigint"), "phrase", "cut.a", "cut.l", "cut.r", "n", "cut.score"
    )


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The two thousand phrases of each language that hold together best."""
    return collocations(read_table(spark, root, "documents"))
