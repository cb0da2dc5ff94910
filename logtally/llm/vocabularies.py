"""Public tokenizers, read once on the driver and opened once in each Python worker.

The files' bytes travel with the tasks, so executors need no copy of them.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa

#: Runs of white space that are too long for the pattern below, which looks back from their end.
LONG_SPACE = re.compile(
    "[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{20000,}"
)

#: How byte-level BPE vocabularies cut a text before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """The bytes of the tokenizer file ``name`` in ``folder``, or else in $TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


@lru_cache(maxsize=2)
def byte_ranks(content: bytes):
    """A function from a text to its ids by a rank file, and the number of bytes of each token."""
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    cut, uncut = (
        partial(
            tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy,
            disallowed_special=(),
        )
        for pattern in (SPLIT_PATTERN, r"[\s\S]+")
    )

    def encode(text: str) -> np.ndarray:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # White space is one piece, but the last of it goes with what follows.
            end = run.end() - (run.end() < len(text))
            ids += [cut(text[at : run.start()]), uncut(text[run.start() : end])]
            at = end
        return np.concatenate([*ids, cut(text[at:])])

    return encode, sizes


@lru_cache(maxsize=2)
def json_tokenizer(content: bytes):
    """A tokenizer of the tokenizers library."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content.decode())


@lru_cache(maxsize=2)
def piece_model(content: bytes):
    """A sentencepiece model, and which of its ids stand for single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
    return model, is_byte


class PieceCache:
    """Token ids of short strings, remembered between batches of one Python worker.

    ``encode`` turns a list of strings into lists of ids.  When more than ``most`` strings
    are known, or these hold more than ``size`` characters, they are forgotten and encoded
    anew as needed.
    """

    def __init__(self, encode, most: int = 700_000, size: int = 16 << 20):
        self.encode, self.most, self.size = encode, most, size
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.held = 0
        self.flat = np.empty(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def ids(self, distinct: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the strings ``distinct[codes]``, one after the other, and how many each has."""
        if len(self.rows) > self.most or self.held > self.size:
            self.clear()
        names = distinct.to_pylist()
        new = [name for name in names if name not in self.rows]
        pieces, sizes = [self.flat], []
        for at in range(0, len(new), 10_000):
            found = self.encode(new[at : at + 10_000])
            sizes += map(len, found)
            pieces.append(np.fromiter(chain.from_iterable(found), np.uint32))
        self.held += sum(map(len, new))
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        self.flat = np.concatenate(pieces)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes, dtype=np.int64)])
        rows = np.fromiter((self.rows[name] for name in names), np.int64, len(names))[codes]
        counts = self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(counts)
        places = np.arange(ends[-1] if len(ends) else 0)
        return self.flat[places + np.repeat(self.starts[rows] - ends + counts, counts)], counts


@lru_cache(maxsize=2)
def json_cache(content: bytes) -> PieceCache:
    """A cache over a tokenizer of the tokenizers library."""
    tokenizer = json_tokenizer(content)
    return PieceCache(
        lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    )


@lru_cache(maxsize=2)
def piece_cache(content: bytes) -> PieceCache:
    """A cache over a sentencepiece model."""
    return PieceCache(partial(piece_model(content)[0].encode, num_threads=1))
