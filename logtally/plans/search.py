"""Search-log reports: daily top keywords, visitor counts, deduplication.

The search log is the largest input: one row per search as delivered, with
about 1% exact redeliveries (same ``search_id``), a keyword holding a tenth
of all rows and one user making about 5% of searches.  Every report here
keeps its heavy work in built-in aggregates that combine on the map side, so
those hot keys never pile up in one task.

Each ``run_*`` function takes ``(spark, root)`` with ``root`` the folder
holding the tables and returns a lazy DataFrame.  The ``*_SQL`` constants
state the same results in plain SQL over the tables (used as test oracles).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.dates import micros_between, report_day
from logtally.operators.aggregates import count_by_key, distinct_count_by_key
from logtally.operators.filters import filter_by_allow_lists, filter_in
from logtally.operators.joins import semi_join_distinct
from logtally.operators.ranking import (
    rank_groups_by_total,
    top_rows_per_group,
    with_group_total,
)
from logtally.operators.sketches import approx_distinct_by_key, heavy_hitters_by_key
from logtally.runtime import fresh_database, fresh_dir
from logtally.sinks.catalog import create_table
from logtally.sinks.files import replace_partitions
from logtally.sources.tables import read_table

# Allow-lists of the daily keyword report: exact, case-sensitive values.
DEFAULT_ALLOWED: dict[str, list[str]] = {
    "city": ["beijing"],
    "platform": ["android"],
    "version": ["1.0", "1.2", "1.5", "2.0"],
}
SEARCH_COLUMNS = [
    "search_id", "log_date", "logged_at", "received_at", "user_id",
    "keyword", "city", "platform", "version",
]


def search_log(spark: SparkSession, root: str) -> DataFrame:
    """The search log with its declared schema."""
    return read_table(spark, root, "search_log")


# ---------------------------------------------------------------- top keywords


def keyword_uv(log: DataFrame) -> DataFrame:
    """Distinct non-null users per (log_date, keyword) for non-null keywords."""
    rows = log.where(F.col("keyword").isNotNull()).select("log_date", "keyword", "user_id")
    return distinct_count_by_key(rows, ["log_date", "keyword"], "user_id", "uv")


def top_keywords(uv: DataFrame, n: int = 3) -> DataFrame:
    """Each day's ``n`` keywords with most users plus the day's total of them.

    Ties go to the keyword first in code-point order; the total is taken
    after the cut, over the kept rows only.
    """
    kept = top_rows_per_group(
        uv, ["log_date"], [F.col("uv").desc(), F.col("keyword").asc()], n
    )
    return with_group_total(kept, ["log_date"], "uv", "total_uv").select(
        "log_date", "keyword", "uv", "total_uv"
    )


def report_order() -> list:
    """Report order: total descending, date, users descending, keyword."""
    return [
        F.col("total_uv").desc(), F.col("log_date").asc(),
        F.col("uv").desc(), F.col("keyword").asc(),
    ]


def daily_top_keywords(
    log: DataFrame, allowed: Mapping[str, Iterable[str]] = DEFAULT_ALLOWED, n: int = 3
) -> DataFrame:
    """Per day, the ``n`` keywords searched by most distinct users among
    searches passing the allow-lists; days ordered by their top-n total."""
    passing = filter_by_allow_lists(log, allowed)
    return top_keywords(keyword_uv(passing), n).orderBy(*report_order())


def run_daily_top_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Daily top-3 keywords by distinct users among allow-listed searches, days ordered by their
    top-3 total."""
    return daily_top_keywords(search_log(spark, root))


DAILY_TOP_KEYWORDS_SQL = """
WITH uv AS (
  SELECT log_date, keyword, count(DISTINCT user_id) AS uv
  FROM search_log
  WHERE city IN ('beijing') AND platform IN ('android')
    AND version IN ('1.0', '1.2', '1.5', '2.0') AND keyword IS NOT NULL
  GROUP BY log_date, keyword
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY uv DESC, keyword) AS rn
  FROM uv
)
SELECT log_date, keyword, uv,
       CAST(sum(uv) OVER (PARTITION BY log_date) AS BIGINT) AS total_uv
FROM ranked WHERE rn <= 3
ORDER BY total_uv DESC, log_date, uv DESC, keyword
"""


def run_daily_keyword_uv(spark: SparkSession, root: str) -> DataFrame:
    """Distinct searching users per day and keyword over the whole search log."""
    return keyword_uv(search_log(spark, root))


DAILY_KEYWORD_UV_SQL = """
SELECT log_date, keyword, count(DISTINCT user_id) AS uv
FROM search_log WHERE keyword IS NOT NULL GROUP BY log_date, keyword
"""


def days_ordered_by_keyword_total(log: DataFrame) -> DataFrame:
    """Keyword user counts of every day with the day's total and rank; whole
    days ordered by total descending, then date.

    Rows without a day are left out up front (the day join drops them
    anyway), so the counts and the day totals share one plan below the
    shuffle and Spark computes the counts once.
    """
    uv = keyword_uv(log.where(F.col("log_date").isNotNull()))
    ranked = rank_groups_by_total(uv, ["log_date"], "uv", "day_total", "day_rank")
    return ranked.select(
        "log_date", "keyword", "uv", F.col("day_total").cast("bigint").alias("day_total"),
        F.col("day_rank").cast("int").alias("day_rank"),
    ).orderBy("day_rank", F.col("uv").desc(), "keyword")


def run_days_ordered_by_keyword_total(spark: SparkSession, root: str) -> DataFrame:
    """Daily keyword user counts with each day's total and rank, whole days ordered by total."""
    return days_ordered_by_keyword_total(search_log(spark, root))


DAYS_ORDERED_BY_KEYWORD_TOTAL_SQL = """
WITH uv AS (
  SELECT log_date, keyword, count(DISTINCT user_id) AS uv
  FROM search_log WHERE keyword IS NOT NULL GROUP BY log_date, keyword
), days AS (
  SELECT log_date, CAST(sum(uv) AS BIGINT) AS day_total FROM uv GROUP BY log_date
), ranked AS (
  SELECT log_date, day_total,
         CAST(row_number() OVER (ORDER BY day_total DESC, log_date) AS INTEGER) AS day_rank
  FROM days
)
SELECT u.log_date, u.keyword, u.uv, r.day_total, r.day_rank
FROM uv u JOIN ranked r USING (log_date)
ORDER BY r.day_rank, u.uv DESC, u.keyword
"""


# ------------------------------------------------------------ filters, counts

SEARCH_KEYWORDS = ["weather tomorrow", "recipe"]  # keywords of the filter example


def run_search_keyword_filter(spark: SparkSession, root: str) -> DataFrame:
    """Delivered searches whose keyword is one of the example keywords, copies included."""
    log = search_log(spark, root)
    return filter_in(log, "keyword", SEARCH_KEYWORDS).select(
        "search_id", "log_date", "user_id", "keyword"
    )


SEARCH_KEYWORD_FILTER_SQL = """
SELECT search_id, log_date, user_id, keyword FROM search_log
WHERE keyword IN ('weather tomorrow', 'recipe')
"""


def run_searches_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Delivered search rows per city value, compared exactly; null is one group."""
    return count_by_key(search_log(spark, root).select("city"), ["city"], "n_rows")


SEARCHES_PER_CITY_SQL = "SELECT city, count(*) AS n_rows FROM search_log GROUP BY city"


# -------------------------------------------------------------- deduplication


def dedup_searches(log: DataFrame) -> DataFrame:
    """One row per ``search_id``; copies are identical, so any one is kept.

    Planned as a hash aggregation over all columns with map-side combining, so
    copies inside one task collapse before the shuffle.
    """
    return log.distinct()


def run_search_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per search: redelivered copies removed."""
    return dedup_searches(search_log(spark, root)).select(*SEARCH_COLUMNS)


SEARCH_DEDUP_SQL = """
SELECT search_id, any_value(log_date) AS log_date, any_value(logged_at) AS logged_at,
       any_value(received_at) AS received_at, any_value(user_id) AS user_id,
       any_value(keyword) AS keyword, any_value(city) AS city,
       any_value(platform) AS platform, any_value(version) AS version
FROM search_log GROUP BY search_id
"""

LATE_AFTER_MICROS = 3_600_000_000  # a search is late when it arrives over an hour after it happened


def late_arrival_report(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per day (and the ``by`` columns): searches, late searches and the
    longest delay in whole seconds, one search per ``search_id``."""
    delay = micros_between(F.col("logged_at"), F.col("received_at"))
    searches = dedup_searches(
        log.select("search_id", "log_date", *by, delay.alias("delay"))
    )
    return searches.groupBy("log_date", *by).agg(
        F.count(F.lit(1)).alias("n_searches"),
        F.count(F.when(F.col("delay") > LATE_AFTER_MICROS, 1)).alias("n_late"),
        # Truncating integer division drops the fraction of a second.
        (F.max("delay") / 1_000_000).cast("bigint").alias("max_delay_seconds"),
    )


def run_late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per log day: searches, searches received over an hour late, longest delay in seconds."""
    return late_arrival_report(search_log(spark, root))


def run_late_arrival_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Per log day and platform: searches, late searches and longest delay."""
    return late_arrival_report(search_log(spark, root), by=["platform"])


LATE_ARRIVAL_BY_PLATFORM_SQL = """
WITH s AS (
  SELECT search_id, any_value(log_date) AS log_date, any_value(platform) AS platform,
         any_value(epoch_us(received_at) - epoch_us(logged_at)) AS delay
  FROM search_log GROUP BY search_id
)
SELECT log_date, platform, count(*) AS n_searches,
       count(*) FILTER (WHERE delay > 3600000000) AS n_late,
       CAST(trunc(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM s GROUP BY log_date, platform
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH s AS (
  SELECT search_id, any_value(log_date) AS log_date,
         any_value(epoch_us(received_at) - epoch_us(logged_at)) AS delay
  FROM search_log GROUP BY search_id
)
SELECT log_date, count(*) AS n_searches,
       count(*) FILTER (WHERE delay > 3600000000) AS n_late,
       CAST(trunc(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM s GROUP BY log_date
"""


def search_report_day(log: DataFrame) -> DataFrame:
    """Searches per report day; a search in the cut minute counts for the day before."""
    searches = dedup_searches(log.select("search_id", "logged_at"))
    return searches.groupBy(report_day(F.col("logged_at")).alias("report_day")).agg(
        F.count(F.lit(1)).alias("n_searches")
    )


def run_search_report_day(spark: SparkSession, root: str) -> DataFrame:
    """Searches per report day, where the cut minute before 19:54 counts for the previous day."""
    return search_report_day(search_log(spark, root))


SEARCH_REPORT_DAY_SQL = """
WITH s AS (
  SELECT search_id, any_value(logged_at) AS ts FROM search_log GROUP BY search_id
)
SELECT CASE WHEN CAST(ts AS TIME) > TIME '19:53:00' AND CAST(ts AS TIME) < TIME '19:54:00'
            THEN CAST(ts AS DATE) - 1 ELSE CAST(ts AS DATE) END AS report_day,
       count(*) AS n_searches
FROM s GROUP BY 1
"""


# ------------------------------------------------------------- approximations


def run_approx_daily_uv(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct searching users per day (HyperLogLog, about 1% error)."""
    log = search_log(spark, root).select("log_date", "user_id")
    return approx_distinct_by_key(log, ["log_date"], "user_id", "approx_uv", rsd=0.01)


APPROX_DAILY_UV_SQL = """
SELECT log_date, CAST(count(DISTINCT user_id) AS DOUBLE) AS approx_uv
FROM search_log GROUP BY log_date
"""

HEAVY_HITTER_SHARE = 0.01  # a keyword is heavy from one percent of a day's searches


def run_approx_keyword_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Per day, keywords making up at least 1% of the day's searches, with estimated counts."""
    log = search_log(spark, root).select("log_date", "keyword")
    return heavy_hitters_by_key(log, ["log_date"], "keyword", HEAVY_HITTER_SHARE)


APPROX_KEYWORD_HEAVY_HITTERS_SQL = """
WITH c AS (
  SELECT log_date, keyword, count(*) AS n FROM search_log
  WHERE keyword IS NOT NULL GROUP BY log_date, keyword
), t AS (SELECT log_date, sum(n) AS total FROM c GROUP BY log_date)
SELECT c.log_date, c.keyword, CAST(c.n AS DOUBLE) AS approx_count
FROM c JOIN t USING (log_date) WHERE c.n >= 0.01 * t.total
"""

SAMPLE_FRACTION = 0.01


def sample_searches(log: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 17) -> DataFrame:
    """Each delivered row kept independently with probability ``fraction``."""
    return log.sample(withReplacement=False, fraction=fraction, seed=seed)


def run_sample_search_log(spark: SparkSession, root: str) -> DataFrame:
    """A Bernoulli sample of one percent of the delivered search rows."""
    log = search_log(spark, root).select("search_id", "log_date", "user_id", "keyword")
    return sample_searches(log)


# ----------------------------------------------------- search log x profiles


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """User profiles with their declared schema."""
    return read_table(spark, root, "user_profiles")


def searches_by_country_gender(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct searches and searching users per profile country and gender.

    Searches are first reduced to one row per user (distinct searches of the
    user), so the join sees each user once - the heaviest user included -
    and sums per group add up disjoint per-user counts.
    """
    per_user = distinct_count_by_key(
        log.where(F.col("user_id").isNotNull()).select("user_id", "search_id"),
        ["user_id"], "search_id", "_n",
    )
    joined = per_user.join(profiles.select("user_id", "country", "gender"), "user_id")
    return joined.groupBy("country", "gender").agg(
        F.sum("_n").cast("bigint").alias("n_searches"),
        F.count(F.lit(1)).alias("n_users"),
    )


def run_searches_by_country_gender(spark: SparkSession, root: str) -> DataFrame:
    """Distinct searches and searching users per profile country and gender."""
    return searches_by_country_gender(search_log(spark, root), user_profiles(spark, root))


SEARCHES_BY_COUNTRY_GENDER_SQL = """
SELECT p.country, p.gender, count(DISTINCT s.search_id) AS n_searches,
       count(DISTINCT s.user_id) AS n_users
FROM search_log s JOIN user_profiles p ON s.user_id = p.user_id
GROUP BY p.country, p.gender
"""


def top_keywords_per_country(log: DataFrame, profiles: DataFrame, n: int = 3) -> DataFrame:
    """Per profile country, the ``n`` keywords searched by most distinct users.

    Distinct (user, keyword) pairs are formed before the join, so every
    user's repeated searches collapse first; each user has one country, so
    counting pairs per (country, keyword) counts distinct users.
    """
    pairs = log.where(F.col("user_id").isNotNull() & F.col("keyword").isNotNull()).select(
        "user_id", "keyword"
    ).distinct()
    joined = pairs.join(profiles.select("user_id", "country"), "user_id")
    uv = joined.groupBy("country", "keyword").agg(F.count(F.lit(1)).alias("uv"))
    return top_rows_per_group(
        uv, ["country"], [F.col("uv").desc(), F.col("keyword").asc()], n, rank_col="rank"
    ).select("country", "keyword", "uv", F.col("rank").cast("int").alias("rank"))


def run_top_keywords_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Per profile country, the three keywords searched by most distinct users."""
    return top_keywords_per_country(search_log(spark, root), user_profiles(spark, root))


TOP_KEYWORDS_PER_COUNTRY_SQL = """
WITH uv AS (
  SELECT p.country, s.keyword, count(DISTINCT s.user_id) AS uv
  FROM search_log s JOIN user_profiles p ON s.user_id = p.user_id
  WHERE s.keyword IS NOT NULL GROUP BY p.country, s.keyword
), r AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY uv DESC, keyword) AS rn FROM uv
)
SELECT country, keyword, uv, CAST(rn AS INTEGER) AS rank FROM r WHERE rn <= 3
"""


def run_profiles_of_searchers(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of users who searched at least once."""
    profiles = user_profiles(spark, root).select("user_id", "name", "country")
    return semi_join_distinct(profiles, search_log(spark, root), ["user_id"])


PROFILES_OF_SEARCHERS_SQL = """
SELECT user_id, name, country FROM user_profiles
WHERE user_id IN (SELECT user_id FROM search_log WHERE user_id IS NOT NULL)
"""


# ------------------------------------------------------ partitioned tables

SEARCH_TABLE_SCHEMA = (
    "search_id BIGINT, logged_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, user_id BIGINT, "
    "keyword STRING, city STRING, platform STRING, version STRING, log_date STRING"
)


def store_daily_partitions(log: DataFrame, path: str) -> None:
    """Store one row per search in Parquet partitioned by ``log_date``.

    Only the days present in ``log`` are replaced, so rerunning over the same
    input, or over a later input covering some of the same days, never
    duplicates a search.
    """
    replace_partitions(dedup_searches(log).select(*SEARCH_COLUMNS), path, ["log_date"])


def read_daily_partitions(spark: SparkSession, path: str) -> DataFrame:
    # The declared schema keeps log_date as text instead of an inferred date.
    """Read the day-partitioned search table back with its declared schema."""
    return spark.read.schema(SEARCH_TABLE_SCHEMA).parquet(path).select(*SEARCH_COLUMNS)


def run_search_log_daily_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Store the deduplicated search log partitioned by day (run twice) and read it back."""
    log = search_log(spark, root)
    path = fresh_dir(spark, "search-log-by-day")
    for _ in range(2):  # the rerun replaces the same days
        store_daily_partitions(log, path)
    return read_daily_partitions(spark, path)


REPORT_TABLE_DDL = "keyword STRING, uv BIGINT, total_uv BIGINT, log_date STRING"
DAY_ROWS_VIEW = "report_day_rows"


def create_report_table(spark: SparkSession, table: str) -> None:
    """Create the daily top-keyword report table, partitioned by day, if absent."""
    create_table(spark, table, REPORT_TABLE_DDL, partitioned_by="log_date")


def refresh_report_day(
    spark: SparkSession, log: DataFrame, table: str, day: str,
    allowed: Mapping[str, Iterable[str]] = DEFAULT_ALLOWED, n: int = 3,
) -> None:
    """Compute the daily top-keyword report of ``day`` and replace that day's
    rows in ``table``; the other days stay untouched.

    The day's partition is overwritten statically, so a day whose rows all
    stop passing is emptied rather than left stale, and a rerun never
    duplicates rows.  The day filter reaches the Parquet scan.
    """
    day_log = log.where(F.col("log_date") == F.lit(day))
    rows = top_keywords(keyword_uv(filter_by_allow_lists(day_log, allowed)), n)
    view = f"{DAY_ROWS_VIEW}_{uuid.uuid4().hex[:12]}"
    rows.select("keyword", "uv", "total_uv").createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (log_date = :day) "
            f"SELECT keyword, uv, total_uv FROM {view}",
            args={"day": day},
        )
    finally:
        spark.catalog.dropTempView(view)


def run_scheduled_daily_top_keywords(spark: SparkSession, root: str) -> DataFrame:
    """One scheduled run per log day, then a rerun of every day."""
    path = fresh_dir(spark, "search-log-by-day")
    store_daily_partitions(search_log(spark, root), path)
    log = read_daily_partitions(spark, path)  # so that a run reads its day only
    table = f"{fresh_database(spark, 'reports')}.daily_top_keywords"
    create_report_table(spark, table)
    # The schedule: every calendar day present in the log (one row per day).
    days = sorted(r[0] for r in log.select("log_date").distinct().collect())
    for _ in range(2):
        for day in days:
            refresh_report_day(spark, log, table, day)
    return spark.table(table).select("log_date", "keyword", "uv", "total_uv")


# ------------------------------------------------------ load and data quality


def hourly_search_volume(log: DataFrame) -> DataFrame:
    """Searches (one per search_id) and distinct searching users per log day
    and hour of ``logged_at``: the load profile of the search service."""
    searches = dedup_searches(log.select("search_id", "log_date", "logged_at", "user_id"))
    return searches.groupBy("log_date", F.hour("logged_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_searches"), F.count_distinct("user_id").alias("n_users")
    )


def run_hourly_search_volume(spark: SparkSession, root: str) -> DataFrame:
    """Searches and distinct users per log day and hour."""
    return hourly_search_volume(search_log(spark, root))


HOURLY_SEARCH_VOLUME_SQL = """
WITH s AS (
  SELECT search_id, any_value(log_date) AS log_date, any_value(logged_at) AS ts,
         any_value(user_id) AS user_id
  FROM search_log GROUP BY search_id
)
SELECT log_date, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n_searches,
       count(DISTINCT user_id) AS n_users
FROM s GROUP BY 1, 2
"""

# Characters trimmed before values are compared: space, tab, ideographic space.
TRIM_CHARS = "[ \\t\\u3000]"


def normalised_text(value):
    """Text lower-cased with surrounding spaces (U+3000 included) removed."""
    return F.lower(F.regexp_replace(value, f"^{TRIM_CHARS}+|{TRIM_CHARS}+$", ""))


def written_variants(log: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` written in more than one way (case, surrounding spaces).

    One row per normalised value with at least two distinct raw forms: the
    sorted raw forms and the number of delivered rows using any of them.
    Rows are first counted per raw form, so only distinct forms are gathered.
    """
    forms = log.where(F.col(column).isNotNull()).groupBy(
        normalised_text(F.col(column)).alias("normalised"), column
    ).agg(F.count(F.lit(1)).alias("_n"))
    grouped = forms.groupBy("normalised").agg(
        F.sort_array(F.collect_list(column)).alias("variants"),
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("_forms"),
    )
    return grouped.where(F.col("_forms") > 1).drop("_forms")


def keyword_case_variants(log: DataFrame) -> DataFrame:
    """Keywords written in more than one way, with their forms and row count."""
    return written_variants(log, "keyword")


def run_city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """City values written in more than one way, with their forms and row count."""
    return written_variants(search_log(spark, root).select("city"), "city")


def run_keyword_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Keywords written in more than one way, with their raw forms and row count."""
    return keyword_case_variants(search_log(spark, root))


KEYWORD_CASE_VARIANTS_SQL = """
WITH f AS (
  SELECT lower(regexp_replace(keyword, '^[ \\t\\x{3000}]+|[ \\t\\x{3000}]+$', '', 'g'))
           AS normalised, keyword, count(*) AS n
  FROM search_log WHERE keyword IS NOT NULL GROUP BY 1, 2
)
SELECT normalised, list(keyword ORDER BY keyword) AS variants, CAST(sum(n) AS BIGINT) AS n_rows
FROM f GROUP BY normalised HAVING count(*) > 1
"""


def searches_per_platform_version(log: DataFrame) -> DataFrame:
    """Delivered searches and distinct searching users per day, platform and
    client version as written (null is a value of its own), to follow
    client upgrades."""
    return log.groupBy("log_date", "platform", "version").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users")
    )


def run_searches_per_platform_version(spark: SparkSession, root: str) -> DataFrame:
    """Delivered searches and distinct users per day, platform and client version."""
    cols = ["log_date", "platform", "version", "user_id"]
    return searches_per_platform_version(search_log(spark, root).select(*cols))


SEARCHES_PER_PLATFORM_VERSION_SQL = """
SELECT log_date, platform, version, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM search_log GROUP BY log_date, platform, version
"""


def daily_new_searchers(log: DataFrame) -> DataFrame:
    """Per day, the users whose first search falls on that day.

    Each user's first day is one aggregate per user (combined on the map
    side), so the heaviest user costs one row; the per-day count follows.
    """
    first = log.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("log_date").alias("log_date")
    )
    return first.groupBy("log_date").agg(F.count(F.lit(1)).alias("new_users"))


def run_daily_new_searchers(spark: SparkSession, root: str) -> DataFrame:
    """Users searching for the first time, per day."""
    return daily_new_searchers(search_log(spark, root).select("user_id", "log_date"))


DAILY_NEW_SEARCHERS_SQL = """
WITH f AS (SELECT user_id, min(log_date) AS log_date FROM search_log
           WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT log_date, count(*) AS new_users FROM f GROUP BY log_date
"""


def weekly_keyword_trend(log: DataFrame) -> DataFrame:
    """Distinct searching users per week (starting Monday) and keyword, with
    the week before and the change; a keyword absent the week before counts
    from zero.

    Each weekly count goes to its own week and to the next, where it is the one
    before, so the log is counted once and no task holds every week of a keyword.
    """
    week = F.date_trunc("week", F.to_date("log_date")).cast("date")
    rows = log.where(F.col("keyword").isNotNull()).select(
        week.alias("week_start"), "keyword", "user_id"
    )
    uv = distinct_count_by_key(rows, ["week_start", "keyword"], "user_id", "uv")
    own = F.struct("week_start", "uv", F.lit(None).cast("bigint").alias("prev_uv"))
    following = F.struct(
        F.date_add("week_start", 7).alias("week_start"),
        F.lit(None).cast("bigint").alias("uv"),
        F.col("uv").alias("prev_uv"),
    )
    each = uv.select("keyword", F.explode(F.array(own, following)).alias("w")).select("keyword", "w.*")
    weeks = each.groupBy("week_start", "keyword").agg(
        F.max("uv").alias("uv"), F.max("prev_uv").alias("prev_uv")
    )
    prev = F.coalesce(F.col("prev_uv"), F.lit(0))
    return weeks.where(F.col("uv").isNotNull()).select(
        "week_start", "keyword", "uv", prev.alias("prev_uv"), (F.col("uv") - prev).alias("change")
    )


def run_weekly_keyword_trend(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per week and keyword, with the change from the week before."""
    return weekly_keyword_trend(search_log(spark, root).select("log_date", "keyword", "user_id"))


WEEKLY_KEYWORD_TREND_SQL = """
WITH uv AS (
  SELECT CAST(date_trunc('week', CAST(log_date AS DATE)) AS DATE) AS week_start, keyword,
         count(DISTINCT user_id) AS uv
  FROM search_log WHERE keyword IS NOT NULL GROUP BY 1, 2
)
SELECT a.week_start, a.keyword, a.uv, coalesce(b.uv, 0) AS prev_uv,
       a.uv - coalesce(b.uv, 0) AS change
FROM uv a LEFT JOIN uv b ON b.keyword = a.keyword AND b.week_start = a.week_start - INTERVAL 7 DAY
"""

CITY_NAME_VARIANTS_SQL = """
WITH f AS (
  SELECT lower(regexp_replace(city, '^[ \\t\\x{3000}]+|[ \\t\\x{3000}]+$', '', 'g'))
           AS normalised, city, count(*) AS n
  FROM search_log WHERE city IS NOT NULL GROUP BY 1, 2
)
SELECT normalised, list(city ORDER BY city) AS variants, CAST(sum(n) AS BIGINT) AS n_rows
FROM f GROUP BY normalised HAVING count(*) > 1
"""


def keyword_first_seen(log: DataFrame) -> DataFrame:
    """Per keyword, the first day it was searched and its distinct users that day.

    Built on the per-day keyword counts, which hold at most one row per day
    for a keyword, so the window over a keyword's days stays small however
    often the keyword is searched.
    """
    uv = keyword_uv(log)
    first = F.min("log_date").over(Window.partitionBy("keyword"))
    return uv.withColumn("_first", first).where(F.col("log_date") == F.col("_first")).select(
        "keyword", F.col("log_date").alias("first_day"), F.col("uv").alias("first_day_uv")
    )


def run_keyword_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First day each keyword was searched, with its distinct users that day."""
    return keyword_first_seen(search_log(spark, root).select("log_date", "keyword", "user_id"))


KEYWORD_FIRST_SEEN_SQL = """
WITH uv AS (
  SELECT log_date, keyword, count(DISTINCT user_id) AS uv
  FROM search_log WHERE keyword IS NOT NULL GROUP BY log_date, keyword
)
SELECT keyword, log_date AS first_day, uv AS first_day_uv FROM uv
WHERE log_date = (SELECT min(u.log_date) FROM uv u WHERE u.keyword = uv.keyword)
"""


def version_adoption(log: DataFrame) -> DataFrame:
    """Per day, platform and client version (as written, null included): the
    distinct searching users on that version and their share of the
    platform's distinct users that day.  A user on two versions counts for
    both, so shares of a platform can add up to more than one.

    Versions and whole platforms are counted in one pass over the log."""
    platform = ["log_date", "platform"]
    counts = log.groupingSets([[*platform, "version"], platform], *platform, "version").agg(
        F.count_distinct("user_id").alias("n_users"), F.grouping("version").alias("_whole")
    )
    whole = F.max(F.when(F.col("_whole") == 1, F.col("n_users"))).over(Window.partitionBy(*platform))
    versions = counts.withColumn("_platform_users", whole).where("_whole = 0")
    share = F.when(F.col("_platform_users") > 0, F.col("n_users") / F.col("_platform_users"))
    return versions.select("log_date", "platform", "version", "n_users", share.alias("share"))


def run_version_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Share of each client version among a platform's searching users, per day."""
    return version_adoption(search_log(spark, root))


VERSION_ADOPTION_SQL = """
WITH v AS (
  SELECT log_date, platform, version, count(DISTINCT user_id) AS n_users
  FROM search_log GROUP BY 1, 2, 3
), p AS (
  SELECT log_date, platform, count(DISTINCT user_id) AS platform_users
  FROM search_log GROUP BY 1, 2
)
SELECT v.log_date, v.platform, v.version, v.n_users,
       CASE WHEN p.platform_users > 0 THEN v.n_users / p.platform_users END AS share
FROM v JOIN p ON v.log_date = p.log_date AND v.platform IS NOT DISTINCT FROM p.platform
"""
