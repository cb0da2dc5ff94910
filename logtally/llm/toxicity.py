"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct words and their first letters, so inflected
forms of a word share a term.  Besides one weight for each term the machine
learns a short vector for it; the product of two vectors adds to the score when
both terms are present, which linear weights alone cannot express.

The machine is fitted on a bounded sample of labelled documents (``Fit.rows``)
and then scores every document inside the tasks that read it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.words import (
    LOWER,
    PUNCTUATION,
    Texts,
    hashes,
    slices,
    split_words,
    text_bytes,
)
from logtally.sources.tables import read_table

BUCKET_BITS = 22
STEMS = (4, 5)
DOCS_AT_ONCE = 500


@dataclass(frozen=True)
class Fit:
    """Limits and settings of the fit.

    rows: labelled documents that are read at most, chosen by a hash of their id.
    terms: hashed terms that get weights, the most telling ones.
    """

    rows: int = 12_000
    terms: int = 4_096
    factors: int = 4
    steps: int = 300
    rate: float = 0.05
    decay: float = 1e-4
    seed: int = 7


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


@dataclass(frozen=True)
class Machine:
    """Weights by hashed term; row 0 of ``weights`` and ``vectors`` is for terms without any."""

    bias: float
    row_of_term: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def opened(bias: float, terms: np.ndarray, weights: np.ndarray, vectors: np.ndarray) -> Machine:
        """A machine from the terms with weights, and the weights and vectors in their order."""
        row_of_term = np.zeros(1 << BUCKET_BITS, np.int16)
        row_of_term[terms] = np.arange(1, len(terms) + 1)
        return Machine(bias, row_of_term, np.insert(weights, 0, 0.0), np.insert(vectors, 0, 0.0, axis=0))

    def compact(self) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """What ``opened`` takes: a few numbers for each term that has weights."""
        terms = np.flatnonzero(self.row_of_term)
        rows = self.row_of_term[terms]
        return self.bias, terms, self.weights[rows], self.vectors[rows]

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        terms, doc = distinct_terms(texts)
        rows = self.row_of_term[terms].astype(np.int64)
        return probability(self.margins(rows[rows > 0], doc[rows > 0], len(texts))[0])

    def margins(self, rows: np.ndarray, doc: np.ndarray, n_docs: int):
        """Log odds of each document, given the rows of its terms, and the sums of their vectors."""
        total = self.bias + np.bincount(doc, self.weights[rows], n_docs)
        sums = np.empty((n_docs, self.vectors.shape[1]))
        for k, values in enumerate(self.vectors.T):
            own = values[rows]
            sums[:, k] = np.bincount(doc, own, n_docs)
            total += 0.5 * (sums[:, k] ** 2 - np.bincount(doc, own**2, n_docs))
        return total, sums


def distinct_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of each text, every one once a text, and the text numbers."""
    texts = text_bytes(column)
    words = split_words(Texts(LOWER[texts.data], texts.offsets), PUNCTUATION)
    kinds = [words.distinct]
    kinds += [pc.utf8_slice_codeunits(words.distinct, 0, n) for n in STEMS]
    by_word = np.stack(
        [
            (hashes(kind) + np.uint64(k)) >> np.uint64(64 - BUCKET_BITS)
            for k, kind in enumerate(kinds)
        ],
        axis=1,
    ).astype(np.int64)
    doc = words.text_of_each()
    size = max(1, len(words.distinct))
    once = pd.unique(doc * size + words.codes)
    terms = by_word[once % size]
    keys = pd.unique((np.repeat(once // size, terms.shape[1]) << BUCKET_BITS) + terms.ravel())
    return keys & ((1 << BUCKET_BITS) - 1), keys >> BUCKET_BITS


def unpacked(packed: pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Terms and document numbers of packed documents, a few hundred documents at a time."""
    for start in range(0, len(packed), DOCS_AT_ONCE):
        part = packed.slice(start, DOCS_AT_ONCE).to_pylist()
        terms = np.frombuffer(b"".join(part), "<u4").astype(np.int64)
        yield terms, np.repeat(np.arange(start, start + len(part)), [len(p) // 4 for p in part])


def telling_terms(packed: pa.ChunkedArray, toxic: np.ndarray, most: int) -> np.ndarray:
    """The terms whose presence says most about the label, by the G statistic of both."""
    n_toxic, n_clean = toxic.sum(), len(toxic) - toxic.sum()
    seen = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for terms, doc in unpacked(packed):
        np.add.at(seen.ravel(), terms + ((toxic[doc] > 0) << BUCKET_BITS), 1)
    found = np.flatnonzero(seen.sum(0) >= 3)
    b, a = seen[:, found].astype(float)
    share = (a + b) / max(1, len(toxic))

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-9)), 0)

    gain = part(a, n_toxic * share) + part(b, n_clean * share)
    gain += part(n_toxic - a, n_toxic * (1 - share)) + part(n_clean - b, n_clean * (1 - share))
    good = np.flatnonzero(gain > 8)
    return found[good[np.argsort(-gain[good], kind="stable")][:most]]


def fitted(packed: pa.ChunkedArray, toxic: np.ndarray, fit: Fit) -> Machine:
    """Fit a machine by Adam steps on the log loss over all given documents."""
    chosen = telling_terms(packed, toxic, fit.terms)
    row_of_term = np.zeros(1 << BUCKET_BITS, np.int16)
    row_of_term[chosen] = np.arange(1, len(chosen) + 1)
    kept = [np.empty((2, 0), np.int64)]
    for terms, doc in unpacked(packed):
        known = np.stack([row_of_term[terms], doc])
        kept.append(known[:, known[0] > 0])
    rows, doc = np.concatenate(kept, axis=1)
    n_docs, size = len(toxic), len(chosen) + 1
    rate = (toxic.sum() + 0.5) / (n_docs + 1)
    random = np.random.default_rng(fit.seed)
    # One row of values for each term: its weight, then its vector.
    values = np.column_stack([np.zeros(size), random.normal(0, 0.02, (size, fit.factors))])
    values[0] = 0
    bias = float(np.log(rate / (1 - rate)))
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, fit.steps + 1):
        machine = Machine(bias, row_of_term, values[:, 0], values[:, 1:])
        margin, sums = machine.margins(rows, doc, n_docs)
        error = (probability(margin) - toxic) / max(1, n_docs)
        each = error[doc]
        slope = np.empty_like(values)
        slope[:, 0] = np.bincount(rows, each, size)
        for k in range(fit.factors):
            own = values[rows, k + 1]
            slope[:, k + 1] = np.bincount(rows, each * (sums[doc, k] - own), size)
        slope += fit.decay * values / 10
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        values = values - fit.rate * (mean / (1 - 0.9**step)) / (
            np.sqrt(spread / (1 - 0.99**step)) + 1e-8
        )
        values[0] = 0
    return Machine(bias, row_of_term, values[:, 0], values[:, 1:])


def learn(docs: DataFrame, labels: DataFrame, fit: Fit = Fit()) -> Machine:
    """Fit a machine on the documents that ``labels`` marks in ``toxic`` as 0 or 1.

    Both tables are matched on ``doc_id``; rows with a null in it or in
    ``toxic`` are left out, and a document that is marked twice counts as toxic
    if either row says so.  Without labels every text gets the score one half.
    """
    marked = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    marked = marked.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit.rows)
    # At most fit.rows short rows, so a copy fits in every executor.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            terms, doc = distinct_terms(batch.column("text"))
            order = np.argsort(doc, kind="stable")
            bounds = np.searchsorted(doc[order], np.arange(batch.num_rows + 1)) * 4
            packed = terms[order].astype("<u4").tobytes()
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "toxic": batch.column("toxic"),
                "terms": pa.array(
                    [packed[a:b] for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()
                ),
            })

    def solve(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("doc_id")
        machine = fitted(sample.column("terms"), sample.column("toxic").to_numpy().astype(float), fit)
        return pa.table({"machine": [pickle.dumps(machine.compact())]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    sample = rows.mapInArrow(read, f"doc_id {kind}, toxic int, terms binary")
    # The sample is bounded, so one task fits it; the driver only gets the few weights.
    found = sample.groupBy().applyInArrow(solve, "machine binary").first()
    if found is None:
        return Machine.opened(0.0, np.empty(0, np.int64), np.empty(0), np.empty((0, fit.factors)))
    return Machine.opened(*pickle.loads(found["machine"]))


def toxicity_scores(docs: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from one half) of every row.

    Null and empty texts get the score of a text without terms.  Repeated rows
    are scored each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = shared.value.text_scores(batch.column("text"))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "score": scores,
                "predicted": (scores >= 0.5).astype(np.int32),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, score double, predicted int"
    )


def without_toxic(docs: DataFrame, machine: Machine) -> DataFrame:
    """The documents, all columns kept, that aren't predicted toxic.

    Null and empty texts are judged as texts without terms; repeated rows stay or go together.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(shared.value.text_scores(batch.column("text")) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from the fit, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, fitted on four fifths of the labels."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~held_out())
    scored = toxicity_scores(docs, learn(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
