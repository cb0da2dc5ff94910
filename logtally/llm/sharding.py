"""Assign documents to weighted shards by descending a tree of hash draws.

Shards stand in racks, racks in regions.  At each level every branch draws a
number from the document's id and the branch's name, scaled by the branch's
weight, and the lowest draw wins.  A branch whose weight stays keeps its draws,
so a change of weights moves rows only into or out of the subtrees it concerns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.sources.tables import read_table

ROWS_PER_BLOCK = 2_000


@dataclass(frozen=True)
class Shard:
    """A shard, where it stands, and its share of the rows relative to the others."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def planned(count: int, per_rack: int = 4, racks: int = 2) -> list[Shard]:
    """``count`` equal shards, ``per_rack`` to a rack and ``racks`` to a region."""
    return [
        Shard(n, f"region-{n // (per_rack * racks)}", f"rack-{n // per_rack % racks}")
        for n in range(count)
    ]


def grown(shards: Sequence[Shard]) -> list[Shard]:
    """The same shards and one more, which opens a region of its own.

    No other region changes its weight, so rows move only into the new shard.
    """
    number = max((s.number for s in shards), default=-1) + 1
    return [*shards, Shard(number, f"added-{number}", "rack-0")]


def draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw with rate ``weight``; the lowest of several falls to
    each branch in proportion to its weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.log(uniform) / F.lit(float(weight))


def choice(key: Column, path: str, branches: dict[str, list[Shard]], then) -> Column:
    """The result of ``then(name, shards)`` for the branch that wins the draw at ``path``."""
    names = sorted(branches)
    if len(names) == 1:
        return then(names[0], branches[names[0]])
    draws = [
        F.struct(
            draw(key, f"{path}/{name}", sum(s.weight for s in branches[name])), F.lit(i).alias("i")
        )
        for i, name in enumerate(names)
    ]
    winner = F.array_min(F.array(*draws))["i"]
    results = F.lit(None)
    for i, name in enumerate(names):
        picked = winner == i
        results = F.when(picked, then(name, branches[name])) if i == 0 else results.when(
            picked, then(name, branches[name])
        )
    return results


def grouped(shards: Sequence[Shard], attribute: str) -> dict[str, list[Shard]]:
    out: dict[str, list[Shard]] = {}
    for shard in shards:
        out.setdefault(str(getattr(shard, attribute)), []).append(shard)
    return out


def shard_of(key: Column, shards: Sequence[Shard]) -> Column:
    """The number of the shard that ``key`` falls to; null keys all fall to one.

    Shards of weight 0 get nothing; at least one needs a positive weight.
    """
    shards = [s for s in shards if s.weight > 0]
    key = F.coalesce(key.cast("string"), F.lit(""))

    def in_region(region: str, inner: list[Shard]) -> Column:
        return choice(key, region, grouped(inner, "rack"), lambda rack, own: in_rack(region, rack, own))

    def in_rack(region: str, rack: str, own: list[Shard]) -> Column:
        return choice(
            key, f"{region}/{rack}", grouped(own, "number"), lambda _, s: F.lit(s[0].number)
        )

    return choice(key, "", grouped(shards, "region"), in_region)


def with_slots(df: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard is cut into blocks by a hash of the row, each block is numbered by
    itself, and the block's start is the number of rows in the blocks before
    it, so no task sees a whole shard.
    """
    total = df.count()
    blocks = max(1, total // ROWS_PER_BLOCK)
    columns = [c for c in df.columns if c != slot]
    packed = df.select(
        F.struct(*columns).alias("row"),
        F.col(shard).alias("shard"),
        F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)).alias("block"),
    )
    sizes = packed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "block").orderBy(F.col("row.doc_id"), F.col("row.text_crc32"))
    numbered = packed.withColumn("place", F.row_number().over(within) - 1)
    out = numbered.join(starts, ["shard", "block"])
    return out.select("row.*", (F.col("start") + F.col("place")).cast("bigint").alias(slot))


def sharded(docs: DataFrame, shards: Sequence[Shard]) -> DataFrame:
    """The documents with ``text_crc32``, ``shard`` and ``slot``, its place in the shard.

    A shard depends on ``doc_id`` and the shards alone; repeated rows share a
    shard and have slots of their own.  Columns that already bear one of these
    names are replaced.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    placed = docs.withColumns({
        "text_crc32": F.crc32(text), "shard": shard_of(F.col("doc_id"), shards).cast("int")
    })
    return with_slots(placed)


def run_sharding(spark: SparkSession, root: str) -> DataFrame:
    """Shard, slot and the shard after growth by one of every document, over 16 shards."""
    shards = planned(16)
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size")
    )
    text = F.coalesce("text", F.lit("")).cast("binary")
    small = docs.select(
        "doc_id",
        "size",
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).cast("int").alias("shard"),
        shard_of(F.col("doc_id"), grown(shards)).cast("int").alias("grown_shard"),
    )
    return with_slots(small).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
