"""Mix sources to target sizes by entropy balancing.

Each document gets a rate, the copies of it that the mix should hold: a smooth
function of its size, tilted exponentially by one number for each source and
bounded by ``MOST_COPIES``.  Among all such rates these stay closest to taking
every document once while they meet the sources' targets.  The tilts solve a convex
problem by Newton's method; each iteration is one aggregation over the counts of
documents by source and size.  Rates become whole copies by carrying the words
that rounding leaves over from one document to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.bounds import renamed, small_or_shuffled
from logtally.operators.ranking import with_position
from logtally.runtime import ensure_checkpoint_dir
from logtally.sources.tables import read_table

MOST_COPIES = 2
ROWS_PER_GROUP = 400
ITERATIONS = 40
EXACT = "decimal(38,12)"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; none for null."""
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(words, F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """Target size of each source.

    ``sizes`` has ``source`` and ``source_size``.  Sources take the ``weights`` in
    turn, by code point with null last.  Together they get ``share`` of all sizes;
    none gets over ``MOST_COPIES`` times its own, and what that leaves is shared
    by weight among the others until none is above.
    """
    order = [F.col("source").isNull(), F.col("source")]
    placed = with_position(sizes, order, "position")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    placed = placed.select(
        "source",
        "source_size",
        F.get(turn, ((F.col("position") - 1) % len(weights)).cast("int")).alias("weight"),
    )
    total = placed.agg(F.sum("source_size")).first()[0] or 0
    limit = F.col("source_size") * MOST_COPIES
    level = 0.0
    while True:
        full = limit <= F.col("weight") * level
        held, free = placed.agg(
            F.sum(F.when(full, limit).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        higher = (total * share - (held or 0)) / free if free else level
        if higher <= level:
            break
        level = higher
    target = F.least(limit.cast("double"), F.col("weight") * F.lit(float(level)))
    return placed.select("source", "source_size", target.alias("target"))


def rate(tilt: Column, size: Column, mean: Column) -> Column:
    """Copies of a document of ``size``: 1 at tilt 0, and between 0 and the most otherwise."""
    return F.lit(float(MOST_COPIES)) / (
        1 + (MOST_COPIES - 1) * F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), tilt * feature(size, mean))))
    )


def feature(size: Column, mean: Column) -> Column:
    """What a tilt multiplies: the size relative to the source's mean, damped for long texts."""
    return 1 + F.log1p(size / mean)


def balanced(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """The targets with the ``tilt`` of each source that meets them.

    Sums are over decimals, so a rerun gets the same tilts whatever the order of
    the rows.  A step that would overshoot is replaced by halving the interval
    known to hold the solution.
    """
    spark = histogram.sparkSession
    ensure_checkpoint_dir(spark)
    state = targets.withColumns({
        "tilt": F.lit(0.0), "low": F.lit(-64.0), "high": F.lit(64.0), "off": F.lit(None).cast("double")
    })
    same = F.col("h.source").eqNullSafe(F.col("s.source"))
    size, mean = F.col("h.size"), F.col("s.mean_size")
    for _ in range(ITERATIONS):
        r = rate(F.col("s.tilt"), size, mean)
        words = size * F.col("h.n")
        slope = r * (1 - r / MOST_COPIES) * feature(size, mean) * words
        sums = histogram.alias("h").join(state.alias("s"), same).groupBy("s.source").agg(
            F.sum((r * words).cast(EXACT)).cast("double").alias("taken"),
            F.sum(slope.cast(EXACT)).cast("double").alias("slope"),
        )
        joined = state.alias("s").join(sums.alias("n"), F.col("s.source").eqNullSafe(F.col("n.source")), "left")
        off = F.col("taken") - F.col("target")
        low = F.when(off < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(off > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - off / F.greatest(F.col("slope"), F.lit(1e-9))
        state = joined.select(
            "s.source", "source_size", "mean_size", "target",
            F.when(off.isNull() | (off == 0), F.col("tilt"))
            .when((step > low) & (step < high), step)
            .otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"), high.alias("high"), off.alias("off"),
        ).checkpoint()
        if not state.where("abs(off) > 0.5 AND high - low > 1e-9 AND target < source_size * 1.999999").head(1):
            break
    return state


def rounded(group: Column) -> Column:
    """Whole copies for an array of (size, rate, ...), largest first.

    The words that a document's rounding leaves over or owes go to the next one,
    so the last and smallest documents settle the sum.
    """

    def add(done: Column, doc: Column) -> Column:
        owed = done["owed"] + doc["rate"] * doc["size"]
        copies = F.greatest(F.lit(0), F.least(F.lit(MOST_COPIES), F.round(owed / doc["size"]).cast("int")))
        return F.struct(
            (owed - copies * doc["size"]).alias("owed"),
            F.concat(done["copies"], F.array(copies)).alias("copies"),
        )

    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<int>").alias("copies"))
    return F.aggregate(group, start, add)["copies"]


def mixed(sized: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """Copies of every document for a mix of the sources.

    ``sized`` has ``doc_id``, ``source`` and ``size`` in words.  Returns them with
    ``source_size``, ``target`` and ``copies``, 0 to ``MOST_COPIES``.  Documents
    without words are taken once.  Repeated rows count and are taken each.
    """
    spark = sized.sparkSession
    ensure_checkpoint_dir(spark)
    sized = sized.select("doc_id", "source", "size").checkpoint()
    histogram = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sizes = histogram.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"),
        F.sum("n").alias("docs"),
        F.sum(F.when(F.col("size") > 0, F.col("n")).otherwise(0)).alias("filled"),
    )
    targets = source_targets(sizes.select("source", "source_size"), weights, share)
    means = sizes.select(
        F.col("source").alias("of"),
        F.greatest(F.lit(1.0), F.col("source_size") / F.col("docs")).alias("mean_size"),
    )
    targets = targets.join(means, F.col("source").eqNullSafe(F.col("of"))).drop("of").checkpoint()
    # Rounding evens out over many documents only, so each source has groups by its own number.
    groups = sizes.select(
        F.col("source").alias("in"),
        F.greatest(F.lit(1), F.floor(F.col("filled") / ROWS_PER_GROUP)).alias("groups"),
    )
    tilts = balanced(histogram.where("size > 0"), targets)
    tilts = tilts.join(groups, F.col("source").eqNullSafe(F.col("in")))
    # A rate for each source and size; documents find theirs by both.
    full = F.col("target") >= F.col("source_size") * MOST_COPIES
    tilts = tilts.select(
        F.col("source").alias("of"), "source_size", "target", "tilt", "mean_size", "groups", full.alias("full")
    )
    placed = sized.join(small_or_shuffled(tilts), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", "groups",
        F.when(F.col("full"), float(MOST_COPIES))
        .otherwise(rate(F.col("tilt"), F.col("size"), F.col("mean_size"))).alias("rate"),
        F.xxhash64("doc_id").alias("order"),
    )
    some = placed.where("size > 0").withColumn("group", F.pmod("order", "groups"))
    lists = some.groupBy("source", "source_size", "target", "group").agg(
        F.sort_array(F.collect_list(F.struct("size", "order", "doc_id", "rate")), asc=False).alias("docs")
    )
    each = lists.select(
        "source", "source_size", "target",
        F.explode(F.arrays_zip("docs", rounded(F.col("docs")).alias("copies"))).alias("d"),
    )
    out = each.select(
        "d.docs.doc_id", "source", "d.docs.size", "source_size", "target", "d.copies"
    )
    none = placed.where("size = 0").select(
        "doc_id", "source", "size", "source_size", "target", F.lit(1).alias("copies")
    )
    return out.unionByName(none)


def mixed_documents(docs: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """The documents, all columns kept, each as often as the mix of their sources takes it.

    Rows that share an id are taken equally often.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    copies = mixed(sized, weights, share).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    copies, (id_, times) = renamed(copies, docs)
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col(id_)))
    each = F.explode(F.array_repeat(F.struct(*docs.columns), F.col(times)))
    return taken.select(each.alias("row")).select("row.*")


def run_mixing(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of half as much again takes from every document, by source weight."""
    docs = read_table(spark, root, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mix = mixed(sized, weights=(3, 1, 2), share=1.5)
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
