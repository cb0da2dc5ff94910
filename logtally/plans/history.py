"""The search log kept for later use: sorted by user, and by the nightly run that sees it first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.dates import shift_time
from logtally.operators.ranking import with_position
from logtally.plans.search import SEARCH_COLUMNS, dedup_searches, search_log
from logtally.runtime import fresh_dir
from logtally.sinks.files import write_new

NIGHTLY_RUN = dt.time(19, 53)


def write_user_history(log: DataFrame, path: str) -> None:
    """Write every search once, by user, time and search id, with its ``position`` in that order.

    The files of the new folder, read in name order, hold the rows in this order, so
    one user's history lies in one file or in neighbouring ones.  Searches without a
    user come last.
    """
    order = [F.asc_nulls_last("user_id"), F.asc("logged_at"), F.asc("search_id")]
    write_new(with_position(dedup_searches(log), order), path)


def run_user_search_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the search log sorted by user and time and read it back."""
    path = fresh_dir(spark, "user-history")
    write_user_history(search_log(spark, root), path)
    return spark.read.parquet(path).select("position", *SEARCH_COLUMNS)


def run_day(received: Column, at: dt.time = NIGHTLY_RUN) -> Column:
    """The day whose run, at the time ``at``, is the first one after ``received``."""
    return F.date_add(F.to_date(shift_time(received, hours=-at.hour, minutes=-at.minute)), 1)


def nightly_changes(log: DataFrame, at: dt.time = NIGHTLY_RUN) -> DataFrame:
    """The days that each nightly run finds new searches for, with new and total numbers.

    A run covers what arrived from the run before up to its own time, that excluded.
    Searches are brought down to counts by run and day, and totals run over these.
    """
    counts = log.select("search_id", run_day(F.col("received_at"), at).alias("day"), "log_date").distinct().groupBy(
        "day", "log_date"
    ).agg(F.count(F.lit(1)).alias("n_new"))
    so_far = F.sum("n_new").over(Window.partitionBy("log_date").orderBy("day"))
    return counts.select(
        F.concat(F.col("day").cast("string"), F.lit(at.strftime(" %H:%M:%S"))).alias("run_at"),
        "log_date", "n_new", so_far.alias("n_so_far"),
    )


def run_nightly_run_changes(spark: SparkSession, root: str) -> DataFrame:
    """Report days that gained searches before each nightly run."""
    return nightly_changes(search_log(spark, root))


USER_SEARCH_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY user_id NULLS LAST, logged_at, search_id) AS position, *
FROM (SELECT DISTINCT search_id, log_date, logged_at, received_at, user_id, keyword, city, platform, version
      FROM search_log)
"""

NIGHTLY_RUN_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT search_id, log_date, received_at FROM search_log),
c AS (SELECT CASE WHEN received_at::TIME < TIME '19:53:00' THEN received_at::DATE ELSE received_at::DATE + 1 END AS day,
             log_date, count(*) AS n_new FROM s GROUP BY ALL)
SELECT strftime(day, '%Y-%m-%d 19:53:00') AS run_at, log_date, n_new,
       sum(n_new) OVER (PARTITION BY log_date ORDER BY day) AS n_so_far
FROM c
"""
