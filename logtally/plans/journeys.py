"""What users do over time: search sessions, return visits and the way to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.dates import hour_number, micros_between
from logtally.operators.aggregates import decimal_total, distinct_count_by_key
from logtally.operators.ranking import top_rows_per_group
from logtally.operators.sequences import carry_last, join_latest
from logtally.plans.landing import (
    COMMA_FIELDS,
    INT_FIELD,
    TYPED_SALES_TABLE_SQL,
    landing_lines,
    quarantine,
    typed_sales,
)
from logtally.plans.search import search_log
from logtally.runtime import fresh_dir
from logtally.sources.files import change_records
from logtally.sources.landing import (
    Student,
    parse_sales,
    parse_students,
    parse_visits,
    valid_rows,
)

SESSION_GAP_MINUTES = 30


def search_sessions(log: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each user's searches in sessions that end after ``gap_minutes`` without one.

    Redelivered and anonymous searches don't count.  A gap of exactly
    ``gap_minutes`` starts a new session.
    """
    searches = log.where("user_id IS NOT NULL").select(
        "search_id", "user_id", "logged_at", "keyword"
    ).distinct()
    by_time, hour = ["logged_at", "search_id"], hour_number(F.col("logged_at"))
    known = carry_last(searches, ["user_id"], hour, by_time, "logged_at", "previous", itself=False)
    goes_on = micros_between(F.col("previous"), F.col("logged_at")) < gap_minutes * 60_000_000
    marked = known.withColumn("start", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("logged_at")))
    numbered = carry_last(marked, ["user_id"], hour, by_time, "start", "session_start")
    length = micros_between(F.col("session_start"), F.max("logged_at"))
    return numbered.groupBy("user_id", "session_start").agg(
        F.floor(length / 1_000_000).cast("bigint").alias("length_seconds"),
        F.count(F.lit(1)).alias("n_searches"),
        F.count_distinct("keyword").alias("n_keywords"),
    )


def run_search_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Search sessions of every known user."""
    return search_sessions(search_log(spark, root))


def next_keywords(log: DataFrame, n: int = 3, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """For each keyword, the ``n`` that most users search right after it.

    A search follows the user's one before if less than ``gap_minutes`` lie between and
    the keywords differ.  Redeliveries, anonymous searches and null keywords don't count.
    """
    searches = log.where("user_id IS NOT NULL AND keyword IS NOT NULL").select(
        "search_id", "user_id", "logged_at", "keyword"
    ).distinct().withColumn("search", F.struct("logged_at", "keyword"))
    steps = carry_last(
        searches, ["user_id"], hour_number(F.col("logged_at")), ["logged_at", "search_id"],
        "search", "previous", itself=False,
    )
    soon = micros_between(F.col("previous.logged_at"), F.col("logged_at")) < gap_minutes * 60_000_000
    followed = steps.where(soon & (F.col("previous.keyword") != F.col("keyword"))).select(
        "user_id", F.col("previous.keyword").alias("keyword"), F.col("keyword").alias("next_keyword")
    )
    users = distinct_count_by_key(followed, ["keyword", "next_keyword"], "user_id", "n_users")
    order = [F.desc("n_users"), F.asc("next_keyword")]
    return top_rows_per_group(users, ["keyword"], order, n, "rank").select(
        "keyword", "rank", "next_keyword", "n_users"
    )


def run_next_keyword_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Suggestions for the search box: what users search after each keyword."""
    return next_keywords(search_log(spark, root))


def keyword_sales(sales: DataFrame, log: DataFrame) -> DataFrame:
    """Sales and revenue by the keyword that the buyer searched last.

    ``sales`` has ``user_id``, ``sale_day`` and ``amount``.  Sales carry no time, so searches of the same
    day count as earlier.  Both sides are brought down to a row for each user and day
    before they meet.  Sales without an earlier search have the keyword null.
    """
    latest = F.max_by("keyword", F.struct("logged_at", "search_id")).alias("keyword")
    searches = log.where("user_id IS NOT NULL AND keyword IS NOT NULL").groupBy(
        "user_id", F.to_date("logged_at").alias("day")
    ).agg(latest)
    daily = sales.groupBy("user_id", F.col("sale_day").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    credited = join_latest(daily, searches, ["user_id"], "day", F.year("day"), "keyword")
    return credited.groupBy("keyword").agg(F.sum("n").alias("n_sales"), decimal_total("amount", "revenue"))


def run_keyword_sales_credit(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine invalid sales lines and credit the others to the buyers' latest keywords."""
    typed = typed_sales(parse_sales(landing_lines(spark, root)))
    quarantine(typed, fresh_dir(spark, "quarantine-credited-sales"))
    sales = valid_rows(typed).select(
        "user_id", F.col("sale_day_date").alias("sale_day"), F.col("amount_stored").alias("amount")
    )
    return keyword_sales(sales, search_log(spark, root))


def weekly_retention(log: DataFrame) -> DataFrame:
    """Per week of first search and weeks since, the users who searched and their share.

    Weeks run from Monday to Sunday and are named by their Monday.
    """
    day = F.to_date("logged_at")
    monday = F.date_sub(F.next_day(day, "MON"), 7)
    weeks = log.where("user_id IS NOT NULL").select("user_id", monday.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = weeks.withColumn("cohort_week", first).groupBy("cohort_week", later.alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("n_users")
    )
    # One row for each pair of weeks, so the window is small.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("n_users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("share", F.col("n_users") / size)


def run_weekly_searcher_retention(spark: SparkSession, root: str) -> DataFrame:
    """Users who search again in later weeks, by the week of their first search."""
    return weekly_retention(search_log(spark, root))


def visit_funnel(visits: DataFrame, log: DataFrame, sales: DataFrame) -> DataFrame:
    """Per day its visitors, those who also searched, and those who bought as well."""

    def active(df: DataFrame, day: str, step: str) -> DataFrame:
        known = df.where("user_id IS NOT NULL")
        return known.select(F.col(day).alias("visit_day"), F.col("user_id").cast("string"), F.lit(step).alias("step"))

    steps = active(visits, "visit_day", "visit").unionByName(active(log, "log_date", "search"))
    steps = steps.unionByName(active(sales, "sale_day", "sale"))
    did = [F.max(F.col("step") == step).alias(step) for step in ("visit", "search", "sale")]
    users = steps.groupBy("visit_day", "user_id").agg(*did).where("visit")
    return users.groupBy("visit_day").agg(
        F.count(F.lit(1)).alias("n_visitors"),
        F.count_if("search").alias("n_searched"),
        F.count_if(F.col("search") & F.col("sale")).alias("n_bought"),
    )


def run_daily_visit_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine invalid lines, then count visitors, searchers and buyers per day."""
    lines = landing_lines(spark, root)
    visits, sales = parse_visits(lines), parse_sales(lines)
    quarantine(visits, fresh_dir(spark, "quarantine-visits"))
    quarantine(sales, fresh_dir(spark, "quarantine-sales"))
    users = {"user_id": F.col("user_digits")}  # ids of any length
    return visit_funnel(
        valid_rows(visits).withColumns(users), search_log(spark, root), valid_rows(sales).withColumns(users)
    )


def student_register(students: DataFrame) -> DataFrame:
    """The newest record of each student id: from the last file, then the last line in it.

    The rows go through the ``Student`` record type, which gives the columns and their order.
    """
    newest = F.max_by(
        F.struct("id", "name", "age"), F.struct("file_name", "line_no", "line_id")
    ).alias("record")
    rows = students.groupBy(F.col("id").alias("key")).agg(newest).select("record.*")
    return change_records(rows, Student, known_student)


def known_student(student: Student) -> Student | None:
    """The student's record as it enters the register; one without an id doesn't."""
    return student if student.id is not None else None


def run_student_register(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine invalid student lines and keep the newest valid record of each id."""
    parsed = parse_students(landing_lines(spark, root))
    quarantine(parsed, fresh_dir(spark, "quarantine-students"))
    return student_register(valid_rows(parsed))


SEARCH_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT search_id, user_id, logged_at, keyword FROM search_log WHERE user_id IS NOT NULL),
g AS (SELECT *, coalesce(logged_at - lag(logged_at) OVER w < INTERVAL 30 MINUTE, false) AS goes_on FROM s
      WINDOW w AS (PARTITION BY user_id ORDER BY logged_at, search_id)),
n AS (SELECT *, count_if(NOT goes_on) OVER (PARTITION BY user_id ORDER BY logged_at, search_id) AS session FROM g)
SELECT user_id, min(logged_at) AS session_start, epoch_us(max(logged_at)) // 1000000 - epoch_us(min(logged_at)) // 1000000
       - CASE WHEN epoch_us(max(logged_at)) % 1000000 < epoch_us(min(logged_at)) % 1000000 THEN 1 ELSE 0 END AS length_seconds,
       count(*) AS n_searches, count(DISTINCT keyword) AS n_keywords
FROM n GROUP BY user_id, session
"""

NEXT_KEYWORD_SUGGESTIONS_SQL = """
WITH s AS (SELECT DISTINCT search_id, user_id, logged_at, keyword FROM search_log
           WHERE user_id IS NOT NULL AND keyword IS NOT NULL),
f AS (SELECT *, lead(keyword) OVER w AS next_keyword, lead(logged_at) OVER w - logged_at AS gap FROM s
      WINDOW w AS (PARTITION BY user_id ORDER BY logged_at, search_id)),
p AS (SELECT keyword, next_keyword, count(DISTINCT user_id) AS n_users FROM f
      WHERE gap < INTERVAL 30 MINUTE AND keyword <> next_keyword GROUP BY ALL)
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY n_users DESC, next_keyword) AS rank, next_keyword, n_users
FROM p QUALIFY rank <= 3
"""

KEYWORD_SALES_CREDIT_SQL = f"""
WITH t AS ({TYPED_SALES_TABLE_SQL}),
s AS (SELECT DISTINCT search_id, user_id, logged_at, keyword FROM search_log
      WHERE user_id IS NOT NULL AND keyword IS NOT NULL),
c AS (SELECT t.line_id, any_value(t.amount) AS amount, arg_max(s.keyword, (s.logged_at, s.search_id)) AS keyword
      FROM t LEFT JOIN s ON s.user_id = t.user_id AND s.logged_at::DATE <= t.sale_day GROUP BY t.line_id)
SELECT keyword, count(*) AS n_sales, CAST(sum(amount) AS DOUBLE) AS revenue FROM c GROUP BY keyword
"""

STUDENT_REGISTER_SQL = f"""
WITH l AS (
  SELECT {COMMA_FIELDS} AS f, file_name, line_no, line_id FROM landing_lines WHERE starts_with(file_name, 'students/')
), v AS (
  SELECT {INT_FIELD.format(x='f[1]')} AS id, f[2] AS name, {INT_FIELD.format(x='f[3]')} AS age, file_name, line_no, line_id
  FROM l WHERE len(f) >= 3
)
SELECT id, name, age FROM v WHERE id IS NOT NULL AND age IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC, line_id DESC) = 1
"""
