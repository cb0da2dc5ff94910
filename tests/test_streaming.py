"""Streaming jobs on small arriving files built here: late rows, repeats, restarts."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import types as T

from logtally.plans.search import daily_top_keywords
from logtally.runtime import fresh_dir
from logtally.sources.tables import SCHEMAS
from logtally.streaming import jobs
from logtally.streaming.merge import Staging, read_days, upsert_partitions


def search_rows(specs):
    """(search_id, day, user, keyword, hours late) -> full search_log rows."""
    rows = []
    for sid, day, user, kw, late in specs:
        logged = dt.datetime.fromisoformat(day + "T09:00:00")
        rows.append((sid, day, logged, logged + dt.timedelta(hours=late), user, kw,
                     "beijing", "android", "1.0"))
    return rows


def land(spark, src, i, specs):
    spark.createDataFrame(search_rows(specs), SCHEMAS["search_log"]).coalesce(1).write.parquet(
        f"{src}/arrival-{i:03d}"
    )


def test_keyword_uv_stream_survives_restart_and_late_rows(spark):
    src, out, ck = fresh_dir(spark, "t-src"), fresh_dir(spark, "t-out"), fresh_dir(spark, "t-ck")
    land(spark, src, 0, [(1, "2025-10-01", 7, "a", 0), (2, "2025-10-01", 8, "a", 0),
                         (3, "2025-10-01", None, "b", 0)])
    jobs.start_daily_keyword_uv(spark, f"{src}/arrival-*", out, ck).awaitTermination()
    # Second arrival: a redelivered row, a repeat user and a row 30 hours late.
    land(spark, src, 1, [(1, "2025-10-01", 7, "a", 0), (4, "2025-10-01", 7, "a", 0),
                         (5, "2025-10-01", 9, "a", 30), (6, "2025-10-02", 9, "c", 0)])
    jobs.start_daily_keyword_uv(spark, f"{src}/arrival-*", out, ck).awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_keyword_uv(spark, out).collect())
    assert got == [("2025-10-01", "a", 3), ("2025-10-01", "b", 0), ("2025-10-02", "c", 1)]


def test_search_dedup_stream_drops_late_copies(spark):
    src, out, ck = fresh_dir(spark, "t-src"), fresh_dir(spark, "t-out"), fresh_dir(spark, "t-ck")
    land(spark, src, 0, [(1, "2025-10-01", 7, "a", 0), (1, "2025-10-01", 7, "a", 0)])
    jobs.start_search_dedup(spark, f"{src}/arrival-*", out, ck).awaitTermination()
    land(spark, src, 1, [(1, "2025-10-01", 7, "a", 0), (2, "2025-10-01", 7, "a", 50)])
    jobs.start_search_dedup(spark, f"{src}/arrival-*", out, ck).awaitTermination()
    ids = sorted(r.search_id for r in jobs.read_searches(spark, out).collect())
    assert ids == [1, 2]


def test_top_keywords_stream_reranks_an_earlier_day(spark):
    src, out, ck = fresh_dir(spark, "t-src"), fresh_dir(spark, "t-out"), fresh_dir(spark, "t-ck")
    land(spark, src, 0, [(i, "2025-10-01", i, kw, 0) for i, kw in
                         enumerate(["a", "b", "c", "d", "d"], start=1)])
    jobs.start_daily_top_keywords(spark, f"{src}/arrival-*", out, ck).awaitTermination()
    land(spark, src, 1, [(10, "2025-10-01", 20, "d", 40), (11, "2025-10-01", 21, "c", 40)])
    jobs.start_daily_top_keywords(spark, f"{src}/arrival-*", out, ck).awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_top_keywords(spark, out).collect())
    assert got == [("2025-10-01", "a", 1, 6), ("2025-10-01", "c", 2, 6),
                   ("2025-10-01", "d", 3, 6)]


def test_top_keywords_stream_equals_batch_report_for_shuffled_arrivals(spark):
    rnd = random.Random(11)
    specs = [(i, f"2025-10-0{rnd.randint(1, 3)}", rnd.choice([None, 1, 2, 3, 4, 5, 6]),
              rnd.choice(["a", "b", "c", "d", "e"]), rnd.randint(0, 60)) for i in range(1, 160)]
    specs += specs[:20]  # redelivered rows
    rnd.shuffle(specs)
    src, out, ck = fresh_dir(spark, "t-src"), fresh_dir(spark, "t-out"), fresh_dir(spark, "t-ck")
    for i in range(0, len(specs), 30):
        land(spark, src, i // 30, specs[i:i + 30])
        jobs.start_daily_top_keywords(spark, f"{src}/arrival-*", out, ck).awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_top_keywords(spark, out).collect())
    all_rows = spark.createDataFrame(search_rows(specs), SCHEMAS["search_log"])
    expected = sorted(tuple(r) for r in daily_top_keywords(all_rows).collect())
    assert got == expected


def test_visitors_stream_counts_repeat_visitors_once_across_restarts(spark):
    src, out, ck = fresh_dir(spark, "t-src"), fresh_dir(spark, "t-out"), fresh_dir(spark, "t-ck")
    ddl = "line_id BIGINT, file_name STRING, line_no INT, line STRING"
    arrivals = [["d1,1", "d1,1", "d1,2", "guest"], ["d1,2", "d1,3", "d2,1", "d2, 5", ""]]
    for i, texts in enumerate(arrivals):
        rows = [(i * 100 + j, f"visits/p/b-{i}.csv", j + 1, t) for j, t in enumerate(texts)]
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{src}/arrival-{i:03d}")
        for q in jobs.start_daily_visitors(spark, f"{src}/arrival-*", out, ck):
            q.awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_daily_visitors(spark, out).collect())
    assert got == [("d1", 5, 3), ("d2", 1, 1)]
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == 3


def test_visitors_stream_keeps_the_empty_day(spark):
    src, out, ck = fresh_dir(spark, "t-src"), fresh_dir(spark, "t-out"), fresh_dir(spark, "t-ck")
    rows = [(i, "visits/p/b.csv", i, t) for i, t in enumerate([",7", ",7", ",8", "d1,7"])]
    ddl = "line_id BIGINT, file_name STRING, line_no INT, line STRING"
    spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{src}/arrival-000")
    for q in jobs.start_daily_visitors(spark, f"{src}/arrival-*", out, ck):
        q.awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_daily_visitors(spark, out).collect())
    assert got == [("", 3, 2), ("d1", 1, 1)]


def test_replayed_batch_restores_a_day_that_a_failed_swap_removed(spark):
    out, staging = fresh_dir(spark, "t-out"), fresh_dir(spark, "t-staging")
    ddl = "keyword STRING, uv BIGINT, log_date STRING"
    keys = ["log_date", "keyword"]
    first = spark.createDataFrame([("a", 1, "d1"), ("b", 2, "d1"), ("c", 3, "d2")], ddl)
    upsert_partitions(first, out, keys, "log_date", f"{staging}/0")
    change = spark.createDataFrame([("a", 5, "d1")], ddl)
    upsert_partitions(change, out, keys, "log_date", f"{staging}/1")
    # As if the swap had stopped after it removed the day.
    lost = fresh_dir(spark, "t-lost")
    spark.read.parquet(out).where("log_date = 'd2'").write.partitionBy("part").parquet(lost)
    upsert_partitions(change, lost, keys, "log_date", f"{staging}/1")
    got = sorted(tuple(r) for r in spark.read.parquet(lost).select("log_date", "keyword", "uv").collect())
    assert got == [("d1", "a", 5), ("d1", "b", 2), ("d2", "c", 3)]


def test_a_merge_reads_only_the_days_it_changes(spark):
    schema = T.StructType.fromDDL("keyword STRING, uv BIGINT, log_date STRING")
    rows = spark.createDataFrame([("k", i, f"2025-10-0{i}") for i in range(1, 6)], schema)
    out, keys = fresh_dir(spark, "days"), ["log_date", "keyword"]
    upsert_partitions(rows, out, keys, "log_date", fresh_dir(spark, "stage"))
    days = read_days(spark, out, schema, rows.where("uv = 3").select("log_date"))
    assert [tuple(r) for r in days.collect()] == [("k", 3, "2025-10-03")]
    plan = days._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan and "d2025-10-03" in plan


def test_only_the_last_staged_batches_stay(spark):
    root = fresh_dir(spark, "staged")
    rows = spark.createDataFrame([("2025-10-01", 1)], "day STRING, n INT")
    rows.write.parquet(f"{root}/batch=0")  # left by an earlier run
    staging = Staging(root)
    for batch in range(10):
        rows.write.mode("overwrite").parquet(staging.folder(spark, batch))
    kept = sorted(r[0] for r in spark.read.parquet(root).select("batch").distinct().collect())
    assert kept == [0, 8, 9]
