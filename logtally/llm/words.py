"""Words of Arrow text columns, found with numpy over whole batches.

Texts are handled in slices of a few megabytes, so a batch with very long
documents costs no more memory than one with many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

SLICE_BYTES = 6 << 20

#: Separator bytes of words that are split on ASCII white space.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Separator bytes of words made of ASCII letters, digits and all of non-ASCII.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[0x80:] = False
for _low, _high in ("09", "AZ", "az"):
    PUNCTUATION[ord(_low) : ord(_high) + 1] = False

#: Lower case of A to Z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Texts:
    """UTF-8 bytes of several texts: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Words of several texts: those of text i are ``first[i]`` up to ``first[i + 1]``.

    ``starts`` has the byte where each word begins.
    """

    codes: np.ndarray
    distinct: pa.Array
    first: np.ndarray
    starts: np.ndarray

    def text_of_each(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> Texts:
    """The bytes behind a string column; null is the empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Texts(data, offsets - offsets[0])


def slices(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column)).offsets[1:]
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def strings(pieces: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A string column whose values lie one after the other in ``pieces``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(pieces)
    )


def looked_up(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """``table[data]`` for 256 one-byte values; numpy would first widen every byte to an index of eight."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def split_words(texts: Texts, separators: np.ndarray) -> Words:
    """Maximal runs of bytes that are not ``separators``, encoded by distinct word."""
    inside = looked_up(~separators, texts.data)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = texts.offsets[:-1]
    edges = edges[edges < len(inside)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    pieces = texts.data[inside]
    encoded = strings(pieces, np.append(np.flatnonzero(begins[inside]), len(pieces))).dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    return Words(codes, encoded.dictionary, np.searchsorted(starts, texts.offsets), starts)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits (splitmix64 finaliser)."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of every string, the same in each process."""
    if not len(distinct):
        return np.empty(0, np.uint64)
    return pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)


def run_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text number of each.

    A text with fewer words, but not none, has one run: all its words.
    """
    of_word = hashes(words.distinct)[words.codes]
    counts = np.diff(words.first)
    total = np.zeros(len(of_word), np.uint64)
    text = words.text_of_each()
    left = words.first[1:][text] - np.arange(len(text))
    for k in range(size):
        part = mixed(of_word[k:] + np.uint64((k + 1) * 0x9E3779B97F4A7C15 % 2**64))
        total[: len(part)] += np.where(left[: len(part)] > k, part, np.uint64(0))
    starts = (left >= size) | ((counts[text] < size) & (left == counts[text]))
    return mixed(total[starts]), text[starts]
