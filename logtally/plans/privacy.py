"""Personal data in the tables: erase users on demand, and share the search log without naming them."""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.numbers import digits_only
from logtally.functions.text import keep_all_split
from logtally.plans.landing import landing_lines, user_profiles
from logtally.plans.search import dedup_searches, search_log
from logtally.runtime import fresh_dir
from logtally.sinks.files import write_new
from logtally.sources.landing import kind_of
from logtally.sources.tables import table_path

MIN_AGE = 13
MIN_USERS = 10
SECRET_BYTES = 16  # a shorter secret could be found by trying all


def line_user(kind: str, field: int) -> Column:
    """The user id in a comma field of the lines of one kind, as digits, even if the line is invalid otherwise."""
    user = digits_only(F.trim(F.get(keep_all_split("line", ","), F.lit(field))))
    return F.when(kind_of(F.col("file_name")) == kind, user)


def erase_users(profiles: DataFrame, log: DataFrame, lines: DataFrame, path: str, min_age: int = MIN_AGE) -> DataFrame:
    """Write the three tables under ``path`` without users below ``min_age``; report what each of them lost.

    Users of unknown age stay.  The tables keep their names, so the folder can take the place
    of the one they came from.  Rows of other users stay as they are, copies included.
    """
    erased = profiles.where(F.col("age") < min_age).select("user_id").distinct()
    visits, sales = line_user("visits", 1), line_user("sales", 2)
    owned = lines.withColumn("_user", F.coalesce(visits, sales))
    digits = erased.select(F.col("user_id").cast("string").alias("_user"))
    write_new(profiles.join(erased, "user_id", "left_anti").select(*profiles.columns), table_path(path, "user_profiles"))
    write_new(log.join(erased, "user_id", "left_anti").select(*log.columns), table_path(path, "search_log"))
    write_new(owned.join(digits, "_user", "left_anti").select(*lines.columns), table_path(path, "landing_lines"))

    searches = log.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_searches"))
    landed = lines.select(visits.alias("v"), sales.alias("s")).groupBy(F.coalesce("v", "s").alias("_user")).agg(
        F.count("v").alias("n_visits"), F.count("s").alias("n_sales")
    )
    report = erased.withColumn("_user", F.col("user_id").cast("string")).join(searches, "user_id", "left").join(
        landed, "_user", "left"
    )
    return report.select(
        "user_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_searches", "n_visits", "n_sales")]
    )


def run_erase_users(spark: SparkSession, root: str) -> DataFrame:
    """Erase users below the age limit from profiles, search log and landed files."""
    tables = user_profiles(spark, root), search_log(spark, root), landing_lines(spark, root)
    return erase_users(*tables, fresh_dir(spark, "without-erased-users"))


def user_code(user: Column, secret: str) -> Column:
    """A keyed hash of a user id: the same for the same secret, and of no use without it.

    The hash runs in Python, because a secret handed to a SQL function would stand in the query
    plan, and so in Spark's event logs.
    """
    key = secret.encode()
    if len(key) < SECRET_BYTES:
        raise ValueError(f"the secret must have at least {SECRET_BYTES} bytes")

    @F.pandas_udf("string")
    def code(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.digest(key, i.encode(), "sha256").hex(), na_action="ignore")

    return code(user.cast("string"))


def shareable_log(log: DataFrame, secret: str, min_users: int = MIN_USERS) -> DataFrame:
    """Every search once, without its id and times, a code for the user, and only common keywords.

    A keyword that fewer than ``min_users`` users searched may tell who they are, and is left out.
    """
    common = log.where("keyword IS NOT NULL AND user_id IS NOT NULL").select("keyword", "user_id").distinct().groupBy(
        "keyword"
    ).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_users)
    return dedup_searches(log).join(common, "keyword", "left").select(
        "log_date", user_code(F.col("user_id"), secret).alias("user_code"),
        F.when(F.col("n").isNotNull(), F.col("keyword")).alias("keyword"), "city", "platform", "version",
    )


def run_shareable_search_log(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Write a copy of the search log for outside analysts and read it back.

    Without a ``secret`` the codes come from a random one that is forgotten, so they
    match no other copy.
    """
    path = fresh_dir(spark, "shareable-log")
    write_new(shareable_log(search_log(spark, root), secret or secrets.token_hex(32)), path)
    return spark.read.parquet(path)


ERASE_USERS_SQL = """
WITH e AS (SELECT DISTINCT user_id FROM user_profiles WHERE age < 13),
f AS (SELECT split_part(file_name, '/', 1) AS kind, string_split(line, ',') AS f FROM landing_lines WHERE file_name LIKE '%/%'),
l AS (SELECT kind, trim(CASE kind WHEN 'visits' THEN f[2] WHEN 'sales' THEN f[3] END, ' ') AS u FROM f),
d AS (SELECT kind, TRY_CAST(u AS BIGINT) AS user_id FROM l WHERE regexp_full_match(u, '[0-9]+'))
SELECT user_id, (SELECT count(*) FROM search_log s WHERE s.user_id = e.user_id) AS n_searches,
       (SELECT count(*) FROM d WHERE kind = 'visits' AND d.user_id = e.user_id) AS n_visits,
       (SELECT count(*) FROM d WHERE kind = 'sales' AND d.user_id = e.user_id) AS n_sales
FROM e
"""
