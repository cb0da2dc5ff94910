"""Find documents whose sets of word shingles are nearly equal.

A document's set is hashed into a sketch: its 64-bit shingle hashes are dealt to
cells by value, and each cell keeps the XOR of its own.  A shingle that only one of
two sets has changes one cell, so the number of differing cells is at most the size
of the symmetric difference.  Sets of a size band that are similar enough differ in
at most d shingles; with d + 1 cells they agree in one at least.  Joining the
cells therefore misses no pair.

Documents that share a cell all join the cluster of the smallest id among them, and only
within clusters are the sets themselves compared.  Equal sets are joined beforehand, so
thousands of copies cost no more than one.

A cluster too large for one task is dealt to blocks, and a few of its documents go to all of
them.  Near copies mostly link to one of these and thereby to each other.  Only documents that
this leaves outside of the cluster's main group are then compared across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.bounds import renamed, small_or_shuffled
from logtally.llm.components import components
from logtally.llm.words import (
    LOWER,
    WHITE_SPACE,
    Texts,
    mixed,
    run_hashes,
    slices,
    split_words,
    text_bytes,
)
from logtally.runtime import ensure_checkpoint_dir
from logtally.sources.tables import read_table

BAND_RATIO = 1.5
SAMPLE_DOCS = 5_000
BLOCK_DOCS = 1_500
BLOCK_SHINGLES = 2_000_000
SHARED_PART = 30  # of so many documents in a block, one is in all blocks of its cluster


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words, A to Z in lower case."""
    texts = text_bytes(column)
    words = split_words(Texts(LOWER[texts.data], texts.offsets), WHITE_SPACE)
    values, text = run_hashes(words, size)
    for a, b in pairwise(np.searchsorted(text, np.arange(len(column) + 1))):
        found = np.sort(values[a:b])
        yield found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def band_tops(largest: int) -> np.ndarray:
    """The largest set size of each band, up to the one that holds ``largest``."""
    tops = [1]
    while tops[-1] < largest:
        tops.append(max(tops[-1] + 1, int(tops[-1] * BAND_RATIO)))
    return np.array(tops)


def band_cells(found: np.ndarray, band: int, top: int, percent: int) -> tuple[np.ndarray, bool]:
    """Keys of the cells of a set that aren't empty, and whether these suffice.

    Similar sets of the band agree in more than ``spare`` cells.  If no more
    than that are empty, one of the cells in which they agree has content.
    """
    differing = 2 * top * (100 - percent) // (100 + percent)
    spare = 2 + int(1.5 * differing * np.exp(-0.5 * top / max(differing, 1)))
    cells = differing + 1 + spare
    running = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(found)])
    edges = np.arange(1, cells, dtype=np.uint64) * np.uint64((2**64 - 1) // cells)
    bounds = np.concatenate([[0], np.searchsorted(found, edges), [len(found)]])
    filled = np.flatnonzero(np.diff(bounds))
    values = running[bounds[filled + 1]] ^ running[bounds[filled]]
    place = filled.astype(np.uint64) + np.uint64(band << 40)
    return mixed(values + mixed(place)), cells - len(filled) <= spare


def cell_keys(found: np.ndarray, common: np.ndarray, tops: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the sketch cells of a set in all bands where a similar set may be.

    A pair meets in the band of its larger set, so a set has cells in its own
    band and in those that reach up to its size divided by the similarity.
    ``common`` shingles are left out of the cells, or else boilerplate would tie
    unlike texts together; this only lowers the number of differing cells.  A set
    that is left with too many empty cells gets cells of all its shingles as well,
    and if these don't suffice either, the key of its band.
    """
    at = np.minimum(np.searchsorted(common, found), max(len(common) - 1, 0))
    rare = found[common[at] != found] if len(common) else found
    first, last = np.searchsorted(tops, [len(found), len(found) * 100 // percent])
    keys = []
    for band in range(first, last + 1):
        own, enough = band_cells(rare, band, int(tops[band]), percent)
        cells = [own]
        if not enough:
            own, enough = band_cells(found, band + (1 << 10), int(tops[band]), percent)
            cells.append(own)
        if not enough:
            cells.append(mixed(np.array([band], np.uint64)))
        keys += cells
    return np.concatenate(keys).view(np.int64)


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Sorted hashes of shingles that stand in a thousandth of a sample of documents.

    The sample holds ``SAMPLE_DOCS`` at most, chosen by a hash of their ids.  It
    affects only how many pairs are compared, never which are found.
    """
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = np.concatenate(list(shingle_sets(batch.column("text"), size)))
            values, counts = np.unique(sets, return_counts=True)
            yield pa.record_batch({"shingle": values.view(np.int64), "n": counts})

    counts = rows.mapInArrow(read, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= SAMPLE_DOCS // 1000).select("shingle").toArrow()
    return np.sort(found.column("shingle").to_numpy().view(np.uint64))


def checksums(docs: DataFrame, size: int) -> DataFrame:
    """For each document the size of its set and a checksum of the set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), size))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "same": pa.array((f"{s.sum():x}-{mixed(s).sum():x}" for s in sets), pa.string()),
            })

    return docs.select("doc_id", "text").mapInArrow(
        read, "doc_id bigint, n_shingles bigint, same string"
    )


def sketch_cells(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The cell keys of each document's sketch, a row each."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, size))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), size))
            tops = band_tops(max(map(len, sets)) * 100 // percent + 1)
            none = np.empty(0, np.int64)
            keys = [cell_keys(s, common.value, tops, percent) if len(s) else none for s in sets]
            yield pa.record_batch({
                "doc_id": np.repeat(batch.column("doc_id").to_numpy(), [len(k) for k in keys]),
                "cell": np.concatenate(keys),
            })

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id bigint, cell bigint")


def linked(ids: np.ndarray, sets: list[np.ndarray], shared: np.ndarray, percent: int) -> np.ndarray:
    """An id that each set reaches by links of at least ``percent`` similarity.

    It is the smallest among the ``shared`` ones, or the smallest of all if none of these is reached.
    Sets are visited from one to the next; each is compared with those not yet
    reached, so a large group costs few comparisons for each of its members.
    """
    order = np.lexsort((ids, ~shared))
    flat, row = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    sizes = np.array([len(sets[i]) for i in order])
    ends = np.cumsum(sizes)
    own = [row[e - n : e] for e, n in zip(ends, sizes)]
    roots = np.full(len(ids), -1)
    left, values = np.arange(len(ids)), row
    marked = np.zeros(len(flat), bool)
    while len(left):
        root, waiting = left[0], [left[0]]
        roots[root] = root
        while waiting:
            at = waiting.pop()
            keep = roots[left] < 0
            if not keep.all():
                values, left = values[np.repeat(keep, sizes[left])], left[keep]
            if not len(left):
                break
            marked[own[at]] = True
            common = np.add.reduceat(marked[values], np.cumsum(sizes[left]) - sizes[left], dtype=np.int64)
            marked[own[at]] = False
            near = left[100 * common >= percent * (sizes[left] + sizes[at] - common)]
            roots[near] = root
            waiting += near.tolist()
        keep = roots[left] < 0
        values, left = values[np.repeat(keep, sizes[left])], left[keep]
    out = np.empty_like(ids)
    out[order] = ids[order][roots]
    return out


def compared(members: DataFrame, percent: int) -> DataFrame:
    """Links within clusters, as edges ``a``, ``b`` from each document to one that it reaches.

    ``members`` has ``cluster``, ``doc_id``, ``shingles`` and ``places``.  Documents of a cluster
    are compared in each place that they have in common.
    """
    dealt = members.select(
        "cluster", "doc_id", "shingles", (F.size("places") > 1).alias("shared"), F.explode("places").alias("place")
    )

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        shared = group.column("shared").to_numpy()
        shingles = group.column("shingles").combine_chunks()
        bounds = shingles.offsets.to_numpy()
        values = shingles.values.to_numpy()
        sets = [values[a:b] for a, b in pairwise(bounds)]
        return pa.table({"cluster": group.column("cluster"), "a": ids, "b": linked(ids, sets, shared, percent)})

    return dealt.groupBy("cluster", "place").applyInArrow(compare, "cluster bigint, a bigint, b bigint")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by similar sets of ``size``-word shingles.

    Two documents link if the intersection of their sets is at least ``percent``
    hundredths of the union.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links.  A text with fewer words
    is one shingle as a whole; an empty or null text links with nothing.  ``doc_id``
    is a whole number; rows that share one are joined by it.  Rows with a null id
    link with nothing, and their component is null.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    counted = checksums(docs, size).checkpoint()
    docs, all_docs = docs.where("doc_id IS NOT NULL"), counted.where("doc_id IS NOT NULL")
    some = all_docs.where("n_shingles > 0")
    classes = some.groupBy("n_shingles", "same").agg(F.min("doc_id").alias("leader")).checkpoint()
    copies = some.join(classes, ["n_shingles", "same"]).where("doc_id > leader").select("doc_id")
    distinct = docs.select("doc_id", "text").join(small_or_shuffled(copies), "doc_id", "left_anti")

    # A document has dozens of cells, so even the cells of a huge group spread over many tasks.
    lowest = F.min("doc_id").over(Window.partitionBy("cell"))
    near = sketch_cells(distinct, size, percent).select("doc_id", lowest.alias("cluster"))
    near = near.where("doc_id > cluster").distinct().checkpoint()
    clusters = near.unionByName(near.select("cluster", F.col("cluster").alias("doc_id")).distinct())

    large = small_or_shuffled(large_clusters(clusters, all_docs))
    wanted = small_or_shuffled(in_blocks(clusters, large))
    links = compared(read_sets(docs, wanted, size), percent)
    if not large.isEmpty():
        links = links.checkpoint()
        apart = small_or_shuffled(across_blocks(links, large))
        links = links.unionByName(compared(read_sets(docs, apart, size), percent))
    links = components(links)

    lowest = classes.join(links, F.col("leader") == F.col("node"), "left").select(
        "n_shingles", "same", F.coalesce("component", "leader").alias("component_id")
    )
    found = all_docs.join(lowest, ["n_shingles", "same"], "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    nameless = counted.where("doc_id IS NULL").withColumn("component_id", F.lit(None).cast("bigint"))
    return found.unionByName(nameless.select(found.columns))


def large_clusters(clusters: DataFrame, sizes: DataFrame) -> DataFrame:
    """Clusters that one task can't compare, with the number of ``blocks`` that they need."""
    return clusters.join(sizes.select("doc_id", "n_shingles"), "doc_id").groupBy("cluster").agg(
        F.greatest(
            F.ceil(F.count(F.lit(1)) / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
        ).alias("blocks")
    ).where("blocks > 1")


def in_blocks(clusters: DataFrame, large: DataFrame) -> DataFrame:
    """The documents in ``clusters``, with the numbers of their blocks as ``places``.

    The smallest document of a large cluster and a few others have a place in every block.
    """
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("shared")), SHARED_PART * F.col("blocks")) == 0
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    places = F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("bigint"))).when(
        (F.col("doc_id") == F.col("cluster")) | chosen, every
    ).otherwise(F.array(F.pmod(F.xxhash64("doc_id"), F.col("blocks"))))
    return clusters.join(large, "cluster", "left").select("cluster", "doc_id", places.alias("places"))


def across_blocks(links: DataFrame, large: DataFrame) -> DataFrame:
    """The ``places`` where documents of ``large`` clusters still have to meet.

    Documents of a cluster that reach the same one are a group.  All of the largest group are
    linked already, so they meet only the others, while these meet all.  A cluster that is one group is done.
    """
    reached = links.join(large, "cluster").groupBy("cluster", "blocks", "a").agg(F.min("b").alias("b"))
    groups = reached.groupBy("cluster", "b").agg(F.count(F.lit(1)).alias("n"))
    largest = groups.groupBy("cluster").agg(
        F.max_by("b", F.struct("n", "b")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("total")
    ).where("most < total")
    rows = reached.join(small_or_shuffled(largest), "cluster").select(
        "cluster",
        F.col("a").alias("doc_id"),
        (F.col("b") == F.col("main")).alias("inside"),
        F.ceil(F.col("blocks") * F.col("most") / F.col("total")).alias("inner"),
        F.ceil(F.col("blocks") * (F.col("total") - F.col("most")) / F.col("total")).alias("outer"),
    )
    key, every = F.xxhash64("doc_id"), F.col("inner") + F.col("outer")
    own = F.when(F.col("inside"), F.col("outer") + F.pmod(key, "inner")).otherwise(F.pmod(key, "outer"))
    others = F.sequence(F.lit(0), F.when(F.col("inside"), F.col("outer")).otherwise(every) - 1)
    places = F.transform(others, lambda other: F.least(own, other) * every + F.greatest(own, other))
    return rows.select("cluster", "doc_id", places.alias("places"))


def read_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The shingle sets of the documents in ``wanted``, next to its other columns."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), size))
            yield pa.record_batch({
                "cluster": batch.column("cluster"),
                "places": batch.column("places"),
                "doc_id": batch.column("doc_id"),
                "shingles": pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()),
                    np.concatenate(sets).view(np.int64),
                ),
            })

    rows = docs.select("doc_id", "text").join(wanted, "doc_id")
    return rows.select("cluster", "places", "doc_id", "text").mapInArrow(
        read, "cluster bigint, places array<bigint>, doc_id bigint, shingles array<bigint>"
    )


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns kept, less those near to one with a smaller id.

    One document of each group stays, the one with the smallest id.  Of rows that
    share both id and text one stays, the lowest by its other columns; so it is for
    null ids, which are not compared otherwise.
    """
    groups = near_duplicates(docs, size, percent)
    later = small_or_shuffled(groups.where("component_id < doc_id").select("doc_id"))
    kept = docs.join(later, "doc_id", "left_anti")
    # Ids are mostly unique; only the texts of those that aren't are shuffled.
    shared = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared, (id_,) = renamed(shared.select("doc_id"), docs)
    shared = small_or_shuffled(shared)
    if shared.isEmpty():
        return kept
    same = F.col("doc_id").eqNullSafe(F.col(id_))
    once = kept.join(shared, same, "left_semi").select(
        F.struct("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("row")
    ).groupBy("key").agg(F.min("row").alias("row"))
    return kept.join(shared, same, "left_anti").unionByName(once.select("row.*"))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), size=3, percent=90)
