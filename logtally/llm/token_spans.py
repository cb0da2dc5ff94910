"""Token counts of the parts of a document, from one encoding of the whole.

Encoding each part by itself counts other tokens than the model will see,
since tokens may reach over a boundary.  Here the parts are joined, the whole
is encoded once, and each token's span of bytes is laid over the spans of the
parts.  A token that crosses a boundary goes by an explicit rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.vocabularies import byte_ranks, vocabulary
from logtally.llm.words import slices, text_bytes
from logtally.sources.tables import read_table

RULES = ("most", "first", "last")


def part_of_each(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """The part that each token goes to.

    Part i covers the bytes from ``bounds[i]`` up to ``bounds[i + 1]``.  ``rule``
    gives a crossing token to the part with its first byte, its last byte, or
    most of its bytes (of several, the earliest).
    """
    first = np.searchsorted(bounds, starts, "right") - 1
    last = np.searchsorted(bounds, ends - 1, "right") - 1
    if rule == "last":
        return last
    if rule == "most":
        for i in np.flatnonzero(first < last):
            inner = np.clip(bounds[first[i] : last[i] + 2], starts[i], ends[i])
            first[i] += int(np.argmax(np.diff(inner)))
    return first


def part_token_counts(
    docs: DataFrame,
    parts: Column,
    separator: str,
    ranks: bytes,
    id_column: str = "doc_id",
    rule: str = "most",
) -> DataFrame:
    """Tokens of each of a document's ``parts``, an array of strings.

    ``separator`` joins the parts and counts as the end of the part before it.
    Returns the id, ``part`` (from 0), ``n_chars`` and ``n_tokens``; the counts
    of a document's parts add up to the tokens of the whole.  A null array
    gives no row, a null part is empty, and other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    gap = len(separator.encode())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sizes = byte_ranks(ranks)
        for batch in slices(batches, "whole"):
            lists = batch.column("bytes")
            per_doc = np.diff(lists.offsets.to_numpy())
            lengths = lists.flatten().to_numpy(zero_copy_only=False) + gap
            lengths[np.cumsum(per_doc) - 1] -= gap
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            ids = [encode(text) for text in batch.column("whole").to_pylist()]
            spans = np.concatenate([[0], np.cumsum(sizes[np.concatenate(ids)])])
            assert spans[-1] == text_bytes(batch.column("whole")).offsets[-1]
            # Empty parts repeat a bound; a token then goes to the last of them.
            part = part_of_each(spans[:-1], spans[1:], bounds, rule)
            counts = np.bincount(part, minlength=len(lengths))
            yield pa.record_batch({
                "id": batch.column("id"),
                "n_tokens": pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(per_doc)]), pa.int32()),
                    pa.array(counts, pa.int64()),
                ),
                "n_chars": batch.column("chars"),
            })

    kind = docs.schema[id_column].dataType.simpleString()
    filled = docs.select(
        F.col(id_column).alias("id"), F.transform(parts, lambda p: F.coalesce(p, F.lit(""))).alias("p")
    ).where(F.size("p") > 0)
    whole = filled.select(
        "id",
        F.array_join("p", separator).alias("whole"),
        F.transform("p", lambda p: F.octet_length(p).cast("bigint")).alias("bytes"),
        F.transform("p", lambda p: F.char_length(p).cast("bigint")).alias("chars"),
    )
    counted = whole.mapInArrow(
        count, f"id {kind}, n_tokens array<bigint>, n_chars array<bigint>"
    )
    each = counted.select("id", F.posexplode(F.arrays_zip("n_chars", "n_tokens")))
    return each.select(F.col("id").alias(id_column), F.col("pos").alias("part"), "col.*")


def run_line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded as a whole."""
    docs = read_table(spark, root, "documents")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    return part_token_counts(docs, lines, "\n", vocabulary("byte_bpe_50k.tiktoken"))
