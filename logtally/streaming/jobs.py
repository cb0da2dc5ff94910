"""Structured Streaming versions of the search and landing jobs.

Every job reads newly arrived Parquet files from a source path (a folder or
a glob), keeps its progress and state in ``checkpoint`` and writes to
``output``.  Stopping a job and starting it again with the same checkpoint
resumes where it stopped, without losing or double counting input:

* file sinks (dedup, ingest, quarantine) commit each micro-batch through the
  sink's own log, so a replayed batch is never added twice;
* aggregate reports are maintained by an update-mode aggregation whose
  changed keys are upserted into partitioned Parquet tables
  (``logtally.streaming.merge``), an idempotent write.

Late rows are counted for their own day however late they arrive, and
redelivered rows are dropped, so state is kept for every key seen.  The
state store should be RocksDB at scale, which keeps it on local disk with
changelog checkpoints instead of in executor memory; ``use_rocksdb`` sets it
when the session names no provider.

The ``start_*`` functions return the running ``StreamingQuery``; with
``available_now=True`` (the default) it processes what has arrived and
stops, which suits scheduled incremental runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logtally.operators.filters import filter_by_allow_lists
from logtally.plans.search import DEFAULT_ALLOWED, SEARCH_COLUMNS, top_keywords
from logtally.sources.landing import invalid_lines, kind_of, parse_sales, parse_visits, valid_rows
from logtally.sources.tables import SCHEMAS
from logtally.streaming.merge import Staging, read_days, swap_days, upsert_partitions

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
#: Size of the files that one micro-batch takes.
BATCH_BYTES = 8 << 30


def use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider."""
    if not spark.conf.get(STATE_PROVIDER_CONF, None):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def read_stream(
    spark: SparkSession, source: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """New Parquet files of ``table``'s layout under ``source``, oldest first.

    A micro-batch takes files up to ``batch_bytes`` together, one at least.
    """
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source)
    )


@contextmanager
def retained(batch: DataFrame):
    """Keep a micro-batch's rows while a sink reads them several times, so the
    stateful part of the plan runs once per batch."""
    kept = batch.persist()
    try:
        yield kept
    finally:
        kept.unpersist()


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --------------------------------------------------------------- search log


def start_search_dedup(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    batch_bytes: int = BATCH_BYTES, available_now: bool = True,
) -> StreamingQuery:
    """Store each search once; a redelivered search is dropped however late.

    The ids seen are kept in checkpointed state; the Parquet file sink
    commits every micro-batch exactly once.
    """
    use_rocksdb(spark)
    stream = read_stream(spark, source, "search_log", batch_bytes)
    stream = stream.dropDuplicates(["search_id"])
    writer = stream.select(*SEARCH_COLUMNS).writeStream.format("parquet").outputMode("append")
    return _start(writer.option("path", output), checkpoint, available_now)


def keyword_uv_stream(
    stream: DataFrame,
    allowed: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Running distinct users per (log_date, keyword).

    Each (day, keyword, user) triple passes the deduplication once, so the
    running count below it counts distinct users; anonymous rows pass once
    per group and add nothing to the count.
    """
    if allowed:
        stream = filter_by_allow_lists(stream, allowed)
    triples = stream.where(F.col("keyword").isNotNull()).select(
        "log_date", "keyword", "user_id"
    )
    return (
        triples.dropDuplicates(["log_date", "keyword", "user_id"])
        .groupBy("log_date", "keyword")
        .agg(F.count("user_id").alias("uv"))
    )


UV_TABLE_SCHEMA = "keyword STRING, uv BIGINT, log_date STRING"


def read_keyword_uv(spark: SparkSession, output: str) -> DataFrame:
    """Read the keyword user-count table written by the stream."""
    return spark.read.schema(UV_TABLE_SCHEMA).parquet(output).select("log_date", "keyword", "uv")


def start_daily_keyword_uv(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    batch_bytes: int = BATCH_BYTES, available_now: bool = True,
) -> StreamingQuery:
    """Keep ``output`` (partitioned by day) equal to the distinct users
    per day and keyword of everything consumed so far."""
    use_rocksdb(spark)
    uv = keyword_uv_stream(read_stream(spark, source, "search_log", batch_bytes))

    staging = Staging(f"{checkpoint}/staging")

    def merge(batch: DataFrame, batch_id: int) -> None:
        with retained(batch) as changed:
            rows = changed.select("keyword", "uv", "log_date")
            upsert_partitions(rows, output, ["log_date", "keyword"], "log_date",
                              staging.folder(batch.sparkSession, batch_id))

    writer = uv.writeStream.outputMode("update").foreachBatch(merge)
    return _start(writer, f"{checkpoint}/state", available_now)


REPORT_TABLE_SCHEMA = "keyword STRING, uv BIGINT, total_uv BIGINT, log_date STRING"


def read_top_keywords(spark: SparkSession, output: str) -> DataFrame:
    """Read the daily top-keyword report maintained by the stream."""
    back = spark.read.schema(REPORT_TABLE_SCHEMA).parquet(output)
    return back.select("log_date", "keyword", "uv", "total_uv")


def start_daily_top_keywords(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    allowed: Mapping[str, Iterable[str]] = DEFAULT_ALLOWED,
    n: int = 3,
    batch_bytes: int = BATCH_BYTES,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the daily top-``n`` keyword report current.

    Distinct-user counts only grow, so a day's new top-n always lies within
    its previous top-n plus the keywords whose count changed in this
    micro-batch: a keyword outside both kept its count while every kept one
    could only rise.  Each micro-batch therefore ranks just those candidates
    for the days it touched and replaces those days' rows in ``output``;
    the work follows the changes, not the number of keywords in a day.  Late
    rows re-rank their own, earlier day.
    """
    use_rocksdb(spark)
    uv = keyword_uv_stream(read_stream(spark, source, "search_log", batch_bytes), allowed)

    staging = Staging(f"{checkpoint}/staging")

    def merge(batch: DataFrame, batch_id: int) -> None:
        with retained(batch) as changed:
            rows = changed.select("log_date", "keyword", "uv")
            session = changed.sparkSession

            def report() -> DataFrame:
                candidates = rows
                schema = T.StructType.fromDDL(REPORT_TABLE_SCHEMA)
                previous = read_days(session, output, schema, rows.select("log_date"))
                if previous is not None:
                    kept = previous.join(rows, ["log_date", "keyword"], "left_anti")
                    candidates = rows.unionByName(kept.select("log_date", "keyword", "uv"))
                return top_keywords(candidates, n).select("keyword", "uv", "total_uv", "log_date")

            swap_days(session, report, output, "log_date", staging.folder(batch.sparkSession, batch_id))

    writer = uv.writeStream.outputMode("update").foreachBatch(merge)
    return _start(writer, f"{checkpoint}/state", available_now)


# ------------------------------------------------------------ landed files


def start_landing_ingest(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    batch_bytes: int = BATCH_BYTES, available_now: bool = True,
) -> StreamingQuery:
    """Store every landed line once, tagged and partitioned by record kind."""
    lines = read_stream(spark, source, "landing_lines", batch_bytes)
    tagged = lines.select(
        "line_id", kind_of(F.col("file_name")).alias("kind"), "file_name", "line_no", "line"
    )
    writer = (
        tagged.writeStream.format("parquet").outputMode("append")
        .partitionBy("kind").option("path", output)
    )
    return _start(writer, checkpoint, available_now)


INGESTED_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, line STRING, kind STRING"


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Read the ingested landed lines back."""
    back = spark.read.schema(INGESTED_SCHEMA).parquet(output)
    return back.select("line_id", "kind", "file_name", "line_no", "line")


def start_quarantine(
    spark: SparkSession, parsed: DataFrame, output: str, checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Append the invalid lines of a parsed stream to a quarantine folder."""
    writer = invalid_lines(parsed).writeStream.format("parquet").outputMode("append")
    return _start(writer.option("path", output), checkpoint, available_now)


SALES_REPORT_SCHEMA = "total_amount DOUBLE, avg_amount DOUBLE, sale_day STRING"


def start_daily_sales(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    batch_bytes: int = BATCH_BYTES, available_now: bool = True,
) -> list[StreamingQuery]:
    """Running daily sales sum and mean, plus a quarantine of invalid lines.

    Two queries read the same files: one appends invalid lines to
    ``output/quarantine``, the other keeps an exact decimal sum and count
    per day in state and upserts changed days into ``output/report``.
    """
    use_rocksdb(spark)
    parsed = parse_sales(read_stream(spark, source, "landing_lines", batch_bytes))
    quarantine = start_quarantine(
        spark, parsed, f"{output}/quarantine", f"{checkpoint}/quarantine", available_now
    )
    sales = valid_rows(parsed)
    per_day = sales.groupBy("sale_day").agg(
        F.sum("amount").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    report_path = f"{output}/report"

    staging = Staging(f"{checkpoint}/staging")

    def merge(batch: DataFrame, batch_id: int) -> None:
        with retained(batch) as changed:
            rows = changed.select(
                F.col("_sum").cast("double").alias("total_amount"),
                (F.col("_sum").cast("double") / F.col("_n")).alias("avg_amount"),
                "sale_day",
            )
            upsert_partitions(rows, report_path, ["sale_day"], "sale_day",
                              staging.folder(batch.sparkSession, batch_id))

    writer = per_day.writeStream.outputMode("update").foreachBatch(merge)
    report = _start(writer, f"{checkpoint}/state", available_now)
    return [quarantine, report]


def read_daily_sales(spark: SparkSession, output: str) -> DataFrame:
    """Read the daily sales report maintained by the stream."""
    back = spark.read.schema(SALES_REPORT_SCHEMA).parquet(f"{output}/report")
    return back.select("sale_day", "total_amount", "avg_amount")


VISITS_PV_SCHEMA = "pv BIGINT, visit_day STRING"
VISITS_UV_SCHEMA = "uv BIGINT, visit_day STRING"


def start_daily_visitors(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    batch_bytes: int = BATCH_BYTES, available_now: bool = True,
) -> list[StreamingQuery]:
    """Running daily page views and exact unique visitors, plus a quarantine.

    Three queries read the arriving files: one appends invalid lines to
    ``output/quarantine``; one keeps a line count per day in state and
    upserts changed days into ``output/pv``; one keeps each (day, user) pair
    once in state, counts pairs per day and upserts changed days into
    ``output/uv``.  A micro-batch writes one row per day it touched, however
    many visitors those days have.
    """
    use_rocksdb(spark)
    parsed = parse_visits(read_stream(spark, source, "landing_lines", batch_bytes))
    quarantine = start_quarantine(
        spark, parsed, f"{output}/quarantine", f"{checkpoint}/quarantine", available_now
    )
    visits = valid_rows(parsed)
    pv = visits.groupBy("visit_day").agg(F.count(F.lit(1)).alias("pv"))
    uv = (
        visits.dropDuplicates(["visit_day", "user_digits"])
        .groupBy("visit_day")
        .agg(F.count(F.lit(1)).alias("uv"))
    )

    def upserter(measure: str):
        staging = Staging(f"{checkpoint}/staging-{measure}")

        def merge(batch: DataFrame, batch_id: int) -> None:
            with retained(batch) as changed:
                upsert_partitions(
                    changed.select(measure, "visit_day"), f"{output}/{measure}", ["visit_day"],
                    "visit_day", staging.folder(batch.sparkSession, batch_id),
                )
        return merge

    queries = [quarantine]
    for measure, counts in (("pv", pv), ("uv", uv)):
        writer = counts.writeStream.outputMode("update").foreachBatch(upserter(measure))
        queries.append(_start(writer, f"{checkpoint}/{measure}", available_now))
    return queries


def read_daily_visitors(spark: SparkSession, output: str) -> DataFrame:
    """Read the daily visitors report maintained by the stream."""
    pv = spark.read.schema(VISITS_PV_SCHEMA).parquet(f"{output}/pv")
    uv = spark.read.schema(VISITS_UV_SCHEMA).parquet(f"{output}/uv")
    return pv.join(uv, "visit_day").select("visit_day", "pv", "uv")


def read_searches(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated searches written by the stream."""
    return spark.read.schema(SCHEMAS["search_log"]).parquet(output).select(*SEARCH_COLUMNS)
