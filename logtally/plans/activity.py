"""Who is active: users over days and spans of days, bursts of searches, and an overview by user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.dates import hour_number, time_of_day_micros
from logtally.plans.landing import (
    DAY_TEXT,
    VALID_SALES_CTE,
    VALID_VISITS_CTE,
    landing_lines,
    user_profiles,
)
from logtally.plans.search import search_log
from logtally.sources.landing import parse_sales, parse_visits, valid_rows

SPANS = (7, 30)
MINUTE = 60_000_000


def real_day(text: Column) -> Column:
    """The date that ``text`` names as yyyy-MM-dd, or null."""
    return F.when(text.rlike(DAY_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def active_days(log: DataFrame, visits: DataFrame, sales: DataFrame) -> DataFrame:
    """Each user, an id as digits, and day with a search, visit or sale, once."""
    parts = [
        df.select(user.alias("user"), real_day(F.col(day)).alias("day"))
        for df, user, day in (
            (log, F.col("user_id").cast("string"), "log_date"),
            (visits, F.col("user_digits"), "visit_day"),
            (sales, F.col("user_digits"), "sale_day"),
        )
    ]
    every = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return every.where("user IS NOT NULL AND day IS NOT NULL").distinct()


def active_users(days: DataFrame) -> DataFrame:
    """Per day its users, and those of the last 7 and 30 days.

    A user counts from each active day until the span is over or the next active day
    takes over.  So a user adds two numbers for each active day, not one for each day of a span,
    and running totals over the days give the counts.
    """
    by_user = Window.partitionBy("user").orderBy("day")
    steps = days.withColumn("next", F.lead("day").over(by_user))
    counts = steps.groupBy("day").agg(F.count(F.lit(1)).alias("users_1d"))
    change = F.explode(F.array(*[
        F.struct(F.lit(span).alias("span"), at.alias("at"), F.lit(n).alias("n"))
        for span in SPANS
        for at, n in ((F.col("day"), 1), (F.least(F.date_add("day", span), "next"), -1))
    ])).alias("c")
    changes = steps.select(change).groupBy("c.at").agg(*[
        F.sum(F.when(F.col("c.span") == span, F.col("c.n")).otherwise(0)).alias(f"d{span}") for span in SPANS
    ])
    # One row for each calendar day, so a single task can add them up.
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select(F.col("at").alias("day"), *[
        F.sum(f"d{span}").over(so_far).alias(f"users_{span}d") for span in SPANS
    ])
    return counts.join(totals, "day").select("day", "users_1d", *[f"users_{span}d" for span in SPANS])


def run_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Users active on each day, and within 7 and 30 days, over searches, visits and sales."""
    lines = landing_lines(spark, root)
    visits, sales = valid_rows(parse_visits(lines)), valid_rows(parse_sales(lines))
    return active_users(active_days(search_log(spark, root), visits, sales))


def search_peaks(log: DataFrame) -> DataFrame:
    """Per user, the most searches within 60 seconds and when they begin.

    Searches are counted hour by hour, so a robot's searches spread over tasks; those of an
    hour's first minute also stand at the end of the hour before, where they are only counted.
    """
    searches = log.where("user_id IS NOT NULL").select("search_id", "user_id", "logged_at").distinct()
    hour = hour_number(F.col("logged_at"))
    at = F.unix_date(F.to_date("logged_at")) * F.lit(86_400_000_000) + time_of_day_micros(F.col("logged_at"))
    hours = F.when(at % (60 * MINUTE) < MINUTE, F.array(hour, hour - 1)).otherwise(F.array(hour))
    dealt = searches.select("user_id", "logged_at", at.alias("at"), hour.alias("own"), F.explode(hours).alias("hour"))
    ahead = Window.partitionBy("user_id", "hour").orderBy("at").rangeBetween(0, MINUTE - 1)
    counted = dealt.withColumn("n", F.count(F.lit(1)).over(ahead)).where("hour = own")
    best = F.max(F.struct("n", (-F.col("at")).alias("early"), "logged_at"))
    return counted.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_searches"), best.alias("best")).select(
        "user_id", "n_searches", F.col("best.n").alias("peak"), F.col("best.logged_at").alias("peak_at")
    )


def run_search_rate_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of searches by user, to find robots that distort the keyword reports."""
    return search_peaks(search_log(spark, root))


def user_overview(profiles: DataFrame, log: DataFrame, visits: DataFrame, sales: DataFrame) -> DataFrame:
    """Activity of every registered user: searches, visits, sales, last day and favourite keyword.

    Every table is brought down to a row for each user before it meets the profiles.
    """
    keywords = log.where("user_id IS NOT NULL").select("search_id", "user_id", "keyword", "log_date").distinct().groupBy(
        "user_id", "keyword"
    ).agg(F.count(F.lit(1)).alias("n"), F.max(real_day(F.col("log_date"))).alias("last"))
    most = F.max(F.when(F.col("keyword").isNotNull(), F.col("n"))).over(Window.partitionBy("user_id"))
    searches = keywords.withColumn("most", most).groupBy("user_id").agg(
        F.sum("n").alias("n_searches"), F.max("last").alias("searched"),
        F.min(F.when(F.col("n") == F.col("most"), F.col("keyword"))).alias("top_keyword"),
    )
    visited = visits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_visits"), F.max(real_day(F.col("visit_day"))).alias("visited")
    )
    bought = sales.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("amount").alias("amount"), F.max(real_day(F.col("sale_day"))).alias("bought")
    )
    users = profiles.select("user_id")
    for part in (searches, visited, bought):
        users = users.join(part, "user_id", "left")
    return users.select(
        "user_id",
        *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_searches", "n_visits", "n_sales")],
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("revenue"),
        F.greatest("searched", "visited", "bought").alias("last_active"),
        "top_keyword",
    )


def run_user_overview(spark: SparkSession, root: str) -> DataFrame:
    """Overview of every registered user, for customer service and to find idle accounts."""
    lines = landing_lines(spark, root)
    visits, sales = valid_rows(parse_visits(lines)), valid_rows(parse_sales(lines))
    return user_overview(user_profiles(spark, root), search_log(spark, root), visits, sales)


_ACTIVE_CTE = f"""
{VALID_SALES_CTE}, {VALID_VISITS_CTE}, every AS (
  SELECT user_id, log_date AS d FROM search_log UNION SELECT user_id, visit_day FROM valid_visits
  UNION SELECT user_id, sale_day FROM valid_sales
), active AS (
  SELECT DISTINCT user_id, TRY_CAST(d AS DATE) AS day FROM every
  WHERE user_id IS NOT NULL AND regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(d AS DATE) IS NOT NULL
)"""

ACTIVE_USERS_SQL = f"""
WITH {_ACTIVE_CTE}, days AS (SELECT DISTINCT day FROM active)
SELECT d.day, count(DISTINCT CASE WHEN a.day = d.day THEN user_id END) AS users_1d,
       count(DISTINCT CASE WHEN a.day > d.day - 7 THEN user_id END) AS users_7d, count(DISTINCT user_id) AS users_30d
FROM days d JOIN active a ON a.day BETWEEN d.day - 29 AND d.day GROUP BY d.day
"""

SEARCH_RATE_PEAKS_SQL = """
WITH s AS (SELECT DISTINCT search_id, user_id, logged_at FROM search_log WHERE user_id IS NOT NULL),
c AS (SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY logged_at RANGE BETWEEN CURRENT ROW
                               AND INTERVAL 59999999 MICROSECONDS FOLLOWING) AS n FROM s)
SELECT user_id, count(*) AS n_searches, max(n) AS peak, arg_min(logged_at, (-n, logged_at)) AS peak_at FROM c GROUP BY user_id
"""

USER_OVERVIEW_SQL = f"""
WITH {_ACTIVE_CTE}, s AS (SELECT DISTINCT search_id, user_id, keyword FROM search_log),
k AS (SELECT user_id, keyword, count(*) AS n FROM s WHERE keyword IS NOT NULL GROUP BY user_id, keyword
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, keyword) = 1)
SELECT p.user_id, (SELECT count(*) FROM s WHERE s.user_id = p.user_id) AS n_searches,
       (SELECT count(*) FROM valid_visits v WHERE v.user_id = p.user_id) AS n_visits,
       (SELECT count(*) FROM valid_sales v WHERE v.user_id = p.user_id) AS n_sales,
       coalesce((SELECT CAST(sum(amount) AS DOUBLE) FROM valid_sales v WHERE v.user_id = p.user_id), 0) AS revenue,
       (SELECT max(day) FROM active a WHERE a.user_id = p.user_id) AS last_active, k.keyword AS top_keyword
FROM user_profiles p LEFT JOIN k USING (user_id)
"""
