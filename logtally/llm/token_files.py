"""Files of token ids in a compact binary coding, and their reader.

Ids are replaced by their rank in the order of frequency, so common tokens take
one byte.  A rank takes 1 to 4 bytes; the sizes of four ranks share a control
byte, and control bytes lie apart from the data.  The reader looks the sizes up
in a table of all 256 control bytes and gathers the values with numpy.

A file is a Parquet folder whose rows are blocks of a few megabytes of text.  Each
block holds its own table of ids by rank, so any block can be decoded alone, and
a lost task rewrites only its own part.  Documents stand in ascending order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.vocabularies import json_cache, vocabulary
from logtally.llm.words import WHITE_SPACE, Texts, slices, strings, text_bytes
from logtally.runtime import fresh_dir
from logtally.sources.tables import read_table

BLOCK = (
    "part int, block int, doc_ids array<{kind}>, sizes array<bigint>, n_tokens bigint, "
    "ids_by_rank binary, control binary, data binary"
)
#: Bytes of each of the four values behind a control byte.
SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) % 4 + 1

#: Last bytes of white space outside ASCII, and ASCII bytes that may count as white space.
DOUBTFUL_ENDS = np.zeros(256, bool)
DOUBTFUL_ENDS[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
DOUBTFUL_ASCII = WHITE_SPACE.copy()
DOUBTFUL_ASCII[0x1C:0x20] = True

#: Marks that end a run of letters; none of them stands inside a vocabulary's special tokens.
MARKS = np.zeros(256, bool)
MARKS[[*b".,;:!?'\")*$%&#"]] = True
LETTERS = np.zeros(256, bool)
LETTERS[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True


def packed(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of ``ranks``."""
    ranks = ranks.astype("<u4")
    sizes = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]
    return control.tobytes(), data.tobytes()


def unpacked(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks behind control and data bytes."""
    sizes = SIZES[np.frombuffer(control, np.uint8)].ravel()[:count]
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(data, np.uint8)
    ranks = data[starts].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(sizes > k)
        ranks[longer] |= data[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def segments(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Cut texts where the tokenizer cuts them anyway, and where each text begins.

    Byte-level vocabularies never merge a character that isn't white space with
    white space after it, nor a letter with a mark after it, so such places are
    safe.  After bytes that may end other white space the text stays in one piece.
    """
    data = texts.data
    before = np.concatenate([np.full(3, 0x20, np.uint8), data])[: len(data) + 2]
    last, second, third = before[2:], before[1:-1], before[:-2]
    wide = DOUBTFUL_ENDS[last] & ((second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3)))
    cuts = WHITE_SPACE[data] & ~DOUBTFUL_ASCII[last] & ~wide
    cuts |= MARKS[data] & LETTERS[last]
    # An empty text begins where the next one does and so gets no segment.
    cuts[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    starts = np.flatnonzero(cuts)
    return strings(data, np.append(starts, len(data))), np.searchsorted(starts, texts.offsets)


def encoded(column: pa.Array, tokenizer: bytes, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by ``end_id``, and the number of ids of each."""
    pieces, first = segments(text_bytes(column))
    pieces = pieces.dictionary_encode()
    codes = pieces.indices.to_numpy(zero_copy_only=False)
    ids, counts = json_cache(tokenizer).ids(pieces.dictionary, codes)
    ends = np.concatenate([[0], np.cumsum(counts)])[first]
    return np.insert(ids, ends[1:], end_id), np.diff(ends) + 1


def write_token_files(docs: DataFrame, path: str, tokenizer: bytes, end_id: int) -> None:
    """Encode every text and write the ids to ``path`` in ascending order of ``doc_id``.

    ``tokenizer`` is a JSON file of the tokenizers library.  Null texts are empty
    and hold the end id alone; null ids come first; rows that share an id stand
    next to each other.  Other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches, "text")):
            ids, sizes = encoded(batch.column("text"), tokenizer, end_id)
            counts = np.bincount(ids)
            by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
            rank = np.zeros(len(counts), np.uint32)
            rank[by_rank] = np.arange(len(by_rank))
            control, data = packed(rank[ids])
            yield pa.record_batch({
                "part": batch.column("part").slice(0, 1),
                "block": pa.array([number], pa.int32()),
                "doc_ids": pa.ListArray.from_arrays(
                    pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id")
                ),
                "sizes": pa.array([sizes], pa.list_(pa.int64())),
                "n_tokens": pa.array([len(ids)], pa.int64()),
                "ids_by_rank": pa.array([by_rank.astype("<u4").tobytes()]),
                "control": pa.array([control]),
                "data": pa.array([data]),
            })

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = rows.select("*", F.spark_partition_id().alias("part")).mapInArrow(
        write, BLOCK.format(kind=kind)
    )
    blocks.write.option("compression", "zstd").parquet(path)


def block_ids(block: dict) -> np.ndarray:
    """All ids of a block in order."""
    ranks = unpacked(block["control"], block["data"], block["n_tokens"])
    return np.frombuffer(block["ids_by_rank"], "<u4")[ranks]


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of the files at ``path``.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (checksum of the ids as little-endian 32-bit integers) and, if
    asked for, the ids themselves.
    """
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1)
                ids = block_ids(block.drop_columns(["doc_ids", "sizes"]).to_pylist()[0])
                sizes = block.column("sizes").flatten().to_numpy()
                ends = np.cumsum(sizes)
                raw = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends, sizes)]
                out = {
                    "part": pa.array(np.full(len(sizes), block.column("part")[0].as_py(), np.int32)),
                    "block": pa.array(np.full(len(sizes), block.column("block")[0].as_py(), np.int32)),
                    "doc_id": block.column("doc_ids").flatten(),
                    "before": pa.array(ends - sizes),
                    "n_tokens": pa.array(sizes),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
                if with_ids:
                    bounds = pa.array(np.concatenate([[0], ends]), pa.int32())
                    out["ids"] = pa.ListArray.from_arrays(bounds, pa.array(ids.astype(np.int32)))
                yield pa.record_batch(out)

    rows = files.mapInArrow(
        read,
        f"part int, block int, doc_id {kind}, before bigint, n_tokens bigint, ids_crc32 bigint"
        + ", ids array<int>" * with_ids,
    )
    earlier = (Window.unboundedPreceding, -1)
    blocks = files.select("part", "block", "n_tokens")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each task that wrote
    parts = parts.select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("p")
    )
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block").rowsBetween(*earlier))
    starts = blocks.select("part", "block", F.coalesce(within, F.lit(0)).alias("b")).join(parts, "part")
    return rows.join(starts, ["part", "block"]).select(
        "doc_id",
        (F.col("p") + F.col("b") + F.col("before")).alias("start"),
        "n_tokens",
        "ids_crc32",
        *["ids"] * with_ids,
    )


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to files and describe what the files hold."""
    path = fresh_dir(spark, "token-files")
    docs = read_table(spark, root, "documents")
    write_token_files(docs, path, vocabulary("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path, with_ids=False)
