"""Quality rules over the way a public tokenizer cuts a text.

Ordinary prose of a script has a typical number of characters per token, few tokens
that stand for single bytes, and a typical entropy of its tokens.  Encoded data,
symbol noise and endless repetition fall outside.  The bands come from the quartiles
of all texts of the same language, script and order of length, since longer texts
repeat more tokens.  Copies and near copies count once, or a text with many of them
would set the band.  Where few texts remain, wider bands of the whole language hold.
Words are encoded one by one, so white space has no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.bounds import small_or_shuffled
from logtally.llm.vocabularies import piece_cache, piece_model, vocabulary
from logtally.llm.words import (
    WHITE_SPACE,
    Texts,
    Words,
    mixed,
    run_hashes,
    slices,
    split_words,
    strings,
    text_bytes,
)
from logtally.runtime import ensure_checkpoint_dir, fresh_dir
from logtally.sources.tables import read_table

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[*b"#*$%&|<>"]] = True

SCRIPTS = ("other", "latin", "greek", "cyrillic", "hebrew", "arabic", "indic", "cjk", "hangul")
#: Script by the first byte of a letter in UTF-8.
SCRIPT_OF_BYTE = np.full(256, len(SCRIPTS), np.uint8)
for _script, _bytes in {
    1: [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    2: [0xCE, 0xCF],
    3: range(0xD0, 0xD5),
    4: [0xD6, 0xD7],
    5: range(0xD8, 0xDC),
    6: [0xE0],
    7: range(0xE3, 0xEA),
    8: range(0xEA, 0xEE),
}.items():
    SCRIPT_OF_BYTE[list(_bytes)] = _script


@dataclass(frozen=True)
class Bands:
    """Limits of ordinary texts.

    spreads: distance from the median, in distances between the quartiles.
    language_spreads: the same for the bands of a whole language.
    least_texts: with fewer unlike texts of a kind the bands of its language hold.
    least_chars_spread, least_entropy_spread: the least that counts as a distance between
    the quartiles, as a share of the median; ordinary prose of some hundred words has these.
    byte_share: share of single-byte tokens above the upper quartile.
    least_words: shorter texts fail.
    """

    spreads: float = 3.0
    language_spreads: float = 5.0
    least_texts: int = 30
    least_chars_spread: float = 0.02
    least_entropy_spread: float = 0.035
    byte_share: float = 0.1
    least_words: int = 50


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two offsets."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[offsets])


def repeated_lines(texts: Texts) -> np.ndarray:
    """For each text its lines that have a word and equal an earlier line."""
    data = np.insert(texts.data, texts.offsets[1:], ord("\n"))
    starts = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    filled = sums(~WHITE_SPACE[data], starts) > 0
    codes = strings(data, starts).dictionary_encode().indices.to_numpy(zero_copy_only=False)
    ends = texts.offsets[1:] + np.arange(1, len(texts.offsets))
    text = np.searchsorted(ends, starts[:-1], "right")[filled]
    keys = text * np.int64(len(codes) + 1) + codes[filled]
    once = np.unique(keys) // (len(codes) + 1)
    n = len(texts.offsets) - 1
    return np.bincount(text, minlength=n) - np.bincount(once, minlength=n)


def repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """For each text its words in runs of ``size`` words that it has twice or more."""
    n = len(words.first) - 1
    runs, text = run_hashes(words, size)
    long = np.diff(words.first)[text] >= size
    runs, text = runs[long], text[long]
    keys = runs ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    at = np.searchsorted(twice, keys)
    hit = np.flatnonzero(twice[np.minimum(at, len(twice) - 1)] == keys) if len(twice) else at[:0]
    # The k-th run of a text begins at its k-th word.
    place = np.arange(len(text)) - np.searchsorted(text, text) + words.first[text]
    covered = np.zeros(len(words.codes) + size, bool)
    for k in range(size):
        covered[place[hit] + k] = True
    return sums(covered[: len(words.codes)], words.first) if n else np.zeros(0, np.int64)


def entropies(ids: np.ndarray, text: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Entropy in bits of each text's tokens, over the most that its length allows."""
    keys = np.sort(text * np.int64(1 << 24) + ids)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else keys
    seen = np.diff(np.append(starts, len(keys)))
    part = np.bincount(keys[starts] >> 24, seen * np.log2(np.maximum(seen, 1)), len(counts))
    most = np.log2(np.maximum(counts, 2))
    return (np.log2(np.maximum(counts, 1)) - part / np.maximum(counts, 1)) / most


def lowest_runs(words: Words, size: int = 3) -> np.ndarray:
    """For each text the lowest hash of its runs of ``size`` words, mostly the same for near copies."""
    runs, text = run_hashes(words, size)
    lowest = np.zeros(len(words.first) - 1, np.uint64)
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else text
    if len(starts):
        lowest[text[starts]] = np.minimum.reduceat(mixed(runs), starts)
    return lowest.view(np.int64)


def text_measures(docs: DataFrame, model: bytes) -> DataFrame:
    """Counts and tokenizer measures of every text; a null text has no words."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_byte = piece_model(model)[1]
        for batch in slices(batches, "text"):
            texts = text_bytes(batch.column("text"))
            n = batch.num_rows
            words = split_words(texts, WHITE_SPACE)
            ids, per_word = piece_cache(model).ids(words.distinct, words.codes)
            text = np.repeat(words.text_of_each(), per_word)
            tokens = np.bincount(text, minlength=n)
            leads = (texts.data & 0xC0) != 0x80
            chars = sums(leads & ~WHITE_SPACE[texts.data], texts.offsets)
            doc = np.repeat(np.arange(n), np.diff(texts.offsets))
            kinds = len(SCRIPTS) + 1
            by_script = np.bincount(doc * kinds + SCRIPT_OF_BYTE[texts.data], minlength=n * kinds)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "lang": batch.column("lang"),
                "n_words": np.diff(words.first),
                "word_chars": chars,
                "n_symbols": sums(SYMBOLS[texts.data], texts.offsets),
                "n_dup_lines": repeated_lines(texts),
                "n_repeat_words": repeated_words(words),
                "lowest_run": lowest_runs(words),
                "script": pa.array(SCRIPTS).take(
                    pa.array(by_script.reshape(n, kinds)[:, :-1].argmax(1))
                ),
                "chars_per_token": chars / np.maximum(tokens, 1),
                "byte_share": np.bincount(text, is_byte[ids], n) / np.maximum(tokens, 1),
                "entropy": entropies(ids, text, tokens),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "lang", "text").mapInArrow(
        measure,
        f"doc_id {kind}, lang string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, lowest_run bigint, script string, chars_per_token double, byte_share double, entropy double",
    )


def limits(quartiles: Column, spreads: float, least: float) -> Column:
    """The band around the median, ``low`` to ``high``."""
    low, middle, high = (quartiles[i] for i in range(3))
    reach = spreads * F.greatest(high - low, least * middle)
    return F.struct((middle - reach).alias("low"), (middle + reach).alias("high"))


def typical_bands(measured: DataFrame, bands: Bands) -> DataFrame:
    """For each ``kind`` of text the bands ``chars`` and ``entropies`` and the limit ``most_bytes``.

    Entropy falls with ``length``, so for the band of a language the part that goes by
    length, ``slope`` times it, is taken off; within a kind the slope is 0.
    """
    ensure_checkpoint_dir(measured.sparkSession)
    names = ("chars_per_token", "byte_share", "entropy", "length")
    # Of near copies any one will do, but a rerun has to take the same.
    one = F.min(F.struct(F.xxhash64(*names), *names)).alias("one")
    unlike = measured.groupBy("kind", "lowest_run").agg(one).select("kind", "one.*").checkpoint()
    slope = unlike.agg(F.regr_slope("entropy", "length")).first()[0]
    slope = F.lit(round(slope or 0.0, 6))

    def quartiles(value: Column) -> Column:
        return F.percentile_approx(value, [0.25, 0.5, 0.75], 10_000)

    def banded(groups, level: Column, spreads: float) -> DataFrame:
        return groups.agg(
            F.count(F.lit(1)).alias("texts"),
            limits(quartiles(F.col("chars_per_token")), spreads, bands.least_chars_spread).alias("chars"),
            limits(quartiles(level), spreads, bands.least_entropy_spread).alias("entropies"),
            (quartiles(F.col("byte_share"))[2] + bands.byte_share).alias("most_bytes"),
        )

    own = banded(unlike.groupBy("kind"), F.col("entropy"), bands.spreads).alias("own")
    level = F.col("entropy") - slope * F.col("length")
    whole = banded(unlike.groupBy(F.col("kind.lang").alias("lang")), level, bands.language_spreads).alias("whole")
    few = F.col("own.texts") < bands.least_texts
    return own.join(whole, F.col("own.kind.lang").eqNullSafe(F.col("whole.lang"))).select(
        "own.kind",
        F.when(few, slope).otherwise(0.0).alias("slope"),
        *[
            F.when(few, F.col(f"whole.{name}")).otherwise(F.col(f"own.{name}")).alias(name)
            for name in ("chars", "entropies", "most_bytes")
        ],
    )


def text_quality(docs: DataFrame, model: bytes, bands: Bands = Bands()) -> DataFrame:
    """Counts, measures and verdict for every text.

    ``base_failed`` is true for short texts and for those that mostly repeat
    themselves.  ``kept`` is false for these and for texts outside a band of their
    language, script and length.  Null and empty texts fail for being short; a null
    language is one of its own.  A text that is alone in its language has nothing to
    be compared with and stays.
    """
    path = fresh_dir(docs.sparkSession, "text-measures")
    text_measures(docs, model).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    words = F.col("n_words")
    failed = (words < bands.least_words) | (100 * F.col("n_repeat_words") > 50 * words)
    measured = measured.select(
        "*",
        failed.alias("base_failed"),
        F.struct("lang", "script", F.floor(F.log2(words + 1)).alias("size")).alias("kind"),
        # 0 at 255 words; the entropy of prose falls nearly in proportion to this.
        F.log(F.greatest(F.lit(1.0), F.log2(words + 1)) / 8).alias("length"),
    )
    typical = small_or_shuffled(typical_bands(measured.where(~F.col("base_failed")), bands))
    level = F.col("entropy") - F.col("slope") * F.col("length")
    strange = ~F.col("chars_per_token").between(F.col("chars.low"), F.col("chars.high"))
    strange |= ~level.between(F.col("entropies.low"), F.col("entropies.high"))
    strange |= F.col("byte_share") > F.col("most_bytes")
    judged = measured.join(typical, measured["kind"].eqNullSafe(typical["kind"]), "left")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(strange, F.lit(False))).alias("kept"),
        "script", "chars_per_token", "byte_share", "entropy",
    )


def run_text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return text_quality(read_table(spark, root, "documents"), vocabulary("piece_bpe_32k.model"))
