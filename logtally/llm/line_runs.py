"""Remove runs of lines that stand earlier in the corpus.

A run counts from ``least`` words on, in whole lines.  From each line two windows
open, the shortest runs of enough words that begin or end there.  A window's
lowest line hash is its fingerprint, so equal windows have equal fingerprints
wherever they stand (winnowing).  Windows whose fingerprint is found at one place
only are dropped at once; the others are joined to the first place that has both
their fingerprint and their content.

Every line of a repeated run lies in a window that begins or ends inside the run, so
together the windows cover the run to both ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.bounds import small_or_shuffled
from logtally.llm.words import (
    WHITE_SPACE,
    Texts,
    hashes,
    mixed,
    slices,
    strings,
    text_bytes,
)
from logtally.runtime import ensure_checkpoint_dir
from logtally.sources.tables import read_table

LEAST_WORDS = 50
PLACE_BITS = 24
FACTOR = 0x9E3779B97F4A7C15


def line_table(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and number of words of every line, and the first line of each text."""
    data = np.insert(texts.data, texts.offsets[1:], ord("\n"))
    offsets = texts.offsets + np.arange(len(texts.offsets))
    breaks = np.flatnonzero(data == ord("\n"))
    starts = np.append(0, breaks + 1)
    encoded = strings(data, starts).dictionary_encode()
    space = WHITE_SPACE[data]
    begins = ~space & np.append(True, space[:-1])
    words = np.append(0, np.cumsum(begins))
    counts = words[starts[1:]] - words[starts[:-1]]
    of_line = hashes(encoded.dictionary)[encoded.indices.to_numpy(zero_copy_only=False)]
    return of_line, counts, np.searchsorted(starts, offsets)


def windows(
    of_line: np.ndarray, counts: np.ndarray, first: np.ndarray, least: int
) -> tuple[np.ndarray, ...]:
    """Text number, first and last line, fingerprint and content hash of all windows."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    before = np.append(0, np.cumsum(counts))
    line = np.arange(len(counts))
    last = np.searchsorted(before, before[:-1] + least, "left") - 1
    start = np.searchsorted(before, before[1:] - least, "right") - 1
    ahead, back = last < first[1:][text], start >= first[:-1][text]
    # A window with a run of blank lines at its far end has several equal forms; keep the shortest.
    a = np.concatenate([line[ahead], start[back]])
    b = np.concatenate([last[ahead], line[back]])
    pairs = np.unique(a * np.int64(len(counts) + 1) + b)
    a, b = pairs // (len(counts) + 1), pairs % (len(counts) + 1)
    if not len(a):
        return a, a, a, a.astype(np.uint64), a.astype(np.uint64)
    place = (line - first[:-1][text]).astype(np.uint64) % np.uint64(2**PLACE_BITS)
    ranked = np.append((of_line >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | place, np.uint64(0))
    lowest = np.minimum.reduceat(ranked, np.stack([a, b + 1], 1).ravel())[::2]
    # A polynomial over the lines, shifted so that it doesn't depend on where the window stands.
    powers = np.cumprod(np.full(len(counts) + 1, np.uint64(FACTOR)))
    inverse = np.cumprod(np.full(len(counts) + 1, np.uint64(pow(FACTOR, -1, 2**64))))
    sums = np.append(np.uint64(0), np.cumsum(mixed(of_line) * powers[:-1]))
    content = mixed((sums[b + 1] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
    return text[a], a - first[text[a]], b - first[text[a]], lowest, content


def repeated_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Runs of lines that stand earlier: ``doc_id``, ``text_hash``, first and last line from 0.

    Earlier is a smaller id, the same id and a smaller hash of the text, or a line
    before in the same text.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, first, last, lowest, content = windows(*line_table(text_bytes(batch.column("text"))), least)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(text)),
                "text_hash": batch.column("text_hash").take(pa.array(text)),
                "first": pa.array(first, pa.int64()),
                "last": pa.array(last, pa.int64()),
                "fingerprint": pa.array((lowest >> np.uint64(PLACE_BITS)).astype(np.int64)),
                "place": pa.array((lowest & np.uint64(2**PLACE_BITS - 1)).astype(np.int64)),
                "content": pa.array(content.astype(np.uint64).view(np.int64)),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.where("doc_id IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        winnow,
        f"doc_id {kind}, text_hash bigint, first bigint, last bigint, fingerprint bigint, place bigint, content bigint",
    ).checkpoint()
    # Places repeat after 2 ** PLACE_BITS lines; the first line tells these apart.
    here = F.struct("doc_id", "text_hash", F.shiftright("first", PLACE_BITS), "place")
    twice = found.groupBy("fingerprint").agg(F.min(here).alias("low"), F.max(here).alias("high"))
    likely = found.join(twice.where("low <> high").select("fingerprint"), "fingerprint", "left_semi")
    start, window = F.struct("doc_id", "text_hash", "first"), ["fingerprint", "content"]
    origin = likely.groupBy(*window).agg(F.min(start).alias("low"), F.max(start).alias("high"))
    later = likely.join(origin.where("low <> high").select(*window, "low"), window)
    return later.where(start > F.col("low")).select("doc_id", "text_hash", "first", "last")


def without_repeated_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Texts without the lines of runs of ``least`` words or more that stand earlier.

    Returns ``doc_id``, ``text``, ``n_lines`` of the given text and ``n_removed``.
    The first copy of a run stays.  Null texts stay null; rows that share both id and text
    count as one document, and rows with a null id are left as they are.
    """
    spans = repeated_runs(docs, least).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("first", "last")).alias("runs")
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, totals, gone = [], [], []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                lines = (text or "").split("\n")
                edges = np.zeros(len(lines) + 1, int)
                for run in runs or ():
                    edges[run["first"]] += 1
                    edges[run["last"] + 1] -= 1
                drop = np.cumsum(edges[:-1]) > 0
                if drop.any():
                    text = "\n".join(line for line, out in zip(lines, drop) if not out)
                texts.append(text)
                totals.append(len(lines))
                gone.append(int(drop.sum()))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "text": pa.array(texts, pa.string()),
                "n_lines": pa.array(totals, pa.int64()),
                "n_removed": pa.array(gone, pa.int64()),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return rows.join(small_or_shuffled(spans), ["doc_id", "text_hash"], "left").mapInArrow(
        remove, f"doc_id {kind}, text string, n_lines bigint, n_removed bigint"
    )


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """All documents without runs of fifty words or more that stand earlier."""
    return without_repeated_runs(read_table(spark, root, "documents"))
