"""Reports and pipelines over landed delimited record files.

Every job parses its record kind with ``logtally.sources.landing`` (Java-style
splitting, strict number fields) and sets the lines that break the layout
aside.  Jobs that keep a quarantine write those lines to their own folder
under the shared folder before reporting.

Amounts are summed as exact decimals and shown as doubles, so a report does
not depend on how rows are spread over partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from logtally.operators.aggregates import sorted_value_lists
from logtally.operators.joins import cogroup
from logtally.operators.ranking import rank_groups_by_total, top_rows_per_group, with_position
from logtally.operators.sketches import approx_quantiles_by_key
from logtally.runtime import fresh_database, fresh_dir
from logtally.sinks.catalog import append_into, recreate_table
from logtally.sinks.files import (
    replace_partitions,
    write_if_absent,
    write_new,
    write_quarantine,
)
from logtally.sources.landing import (
    invalid_lines,
    parse_numbers,
    parse_pairs,
    parse_products,
    parse_sales,
    parse_scores,
    parse_students,
    parse_students_lenient,
    parse_visits,
    valid_rows,
    validate_all,
)
from logtally.sources.tables import read_table

SALE_AMOUNT_TYPE = "decimal(18,2)"  # stored type of a sale amount


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed record lines with their declared schema."""
    return read_table(spark, root, "landing_lines")


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """User profiles with their declared schema."""
    return read_table(spark, root, "user_profiles")


def quarantine(parsed: DataFrame, path: str) -> None:
    """Write the invalid lines of a parsed kind to a new quarantine folder."""
    write_quarantine(invalid_lines(parsed), path)


# --------------------------------------------------------------------- sales


def daily_sales(sales: DataFrame) -> DataFrame:
    """Sum and mean of valid sale amounts per day."""
    return sales.groupBy("sale_day").agg(
        F.sum("amount").alias("_sum"), F.count(F.lit(1)).alias("_n")
    ).select(
        "sale_day",
        F.col("_sum").cast("double").alias("total_amount"),
        (F.col("_sum").cast("double") / F.col("_n")).alias("avg_amount"),
    )


def run_daily_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine malformed sales lines, then report sum and mean of amounts per day."""
    parsed = parse_sales(landing_lines(spark, root))
    quarantine(parsed, fresh_dir(spark, "quarantine-sales"))
    return daily_sales(valid_rows(parsed))


def daily_sales_by_country(sales: DataFrame, profiles: DataFrame) -> DataFrame:
    """Daily sales totals split by the buyer's profile country.

    The user id is any decimal integer (a leading minus allowed).  Sales are
    summed per (day, user) before the join, so the join carries one row per
    buyer and day; buyers without profile fall in country null.
    """
    buyers = sales.where(F.col("signed_user_id").isNotNull()).select(
        "sale_day", F.col("signed_user_id").alias("user_id"), "amount"
    )
    per_user = buyers.groupBy("sale_day", "user_id").agg(
        F.sum("amount").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    joined = per_user.join(profiles.select("user_id", "country"), "user_id", "left")
    return joined.groupBy("sale_day", "country").agg(
        F.sum("_sum").cast("double").alias("total_amount"),
        F.sum("_n").cast("bigint").alias("n_sales"),
    )


def run_daily_sales_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales totals and counts per buyer's profile country."""
    sales = valid_rows(parse_sales(landing_lines(spark, root)))
    return daily_sales_by_country(sales, user_profiles(spark, root))


def daily_top_buyers(sales: DataFrame, n: int = 3) -> DataFrame:
    """Per day, the ``n`` users with the largest total amount, ties by user id."""
    totals = sales.where(F.col("user_id").isNotNull()).groupBy("sale_day", "user_id").agg(
        F.sum("amount").alias("_total")
    )
    top = top_rows_per_group(
        totals, ["sale_day"], [F.col("_total").desc(), F.col("user_id").asc()], n, "rank"
    )
    return top.select(
        "sale_day", "user_id", F.col("_total").cast("double").alias("total"),
        F.col("rank").cast("int").alias("rank"),
    )


def run_daily_top_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the three users with the largest total sale amount."""
    return daily_top_buyers(valid_rows(parse_sales(landing_lines(spark, root))))


def sales_total_side_result(spark: SparkSession, sales: DataFrame, path: str) -> DataFrame:
    """Write the valid sales and report their count and total from that same pass.

    The totals are observed while the rows are written, so the input is read
    once; they are read only after the write has finished.
    """
    seen = Observation("sales_total")
    rows = sales.select("sale_day", "amount")
    observed = rows.observe(
        seen, F.count(F.lit(1)).alias("n_sales"), F.sum("amount").alias("total")
    )
    write_new(observed, path, "parquet")
    metrics = seen.get
    total = metrics.get("total")
    return spark.createDataFrame(
        [(metrics["n_sales"], float(total) if total is not None else None)],
        "n_sales BIGINT, total_amount DOUBLE",
    )


def run_sales_total_side_result(spark: SparkSession, root: str) -> DataFrame:
    """Write the valid sales and report their count and total observed during the write."""
    sales = valid_rows(parse_sales(landing_lines(spark, root)))
    return sales_total_side_result(spark, sales, fresh_dir(spark, "sales-rows"))


TYPED_SALES_SCHEMA = "line_id BIGINT, amount DECIMAL(18,2), user_id BIGINT, sale_day DATE"
DAY_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"  # yyyy-MM-dd


def typed_sales(parsed: DataFrame) -> DataFrame:
    """Typed sales rows and validity: the day must be a real yyyy-MM-dd date
    and the user id digits only, on top of the sales layout."""
    day = F.when(F.col("sale_day").rlike(DAY_TEXT), F.try_to_date("sale_day", "yyyy-MM-dd"))
    amount = F.col("amount").try_cast(SALE_AMOUNT_TYPE)
    exact = amount == F.col("amount")  # an amount that would be rounded is set aside
    ok = F.col("valid") & day.isNotNull() & F.col("user_id").isNotNull() & exact
    return parsed.select(
        "line_id", "file_name", "line_no", "line",
        day.alias("sale_day_date"), amount.alias("amount_stored"), "user_id",
        F.coalesce(ok, F.lit(False)).alias("valid"),
    )


def write_typed_sales(parsed: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write valid sales partitioned by day, replacing only the days present."""
    typed = typed_sales(parsed)
    quarantine(typed, quarantine_path)
    rows = valid_rows(typed).select(
        "line_id",
        F.col("amount_stored").alias("amount"),
        "user_id",
        F.col("sale_day_date").alias("sale_day"),
    )
    replace_partitions(rows, table_path, ["sale_day"])


def run_typed_sales_table(spark: SparkSession, root: str) -> DataFrame:
    """Write typed sales partitioned by day (run twice, days replaced) and read the table back."""
    parsed = parse_sales(landing_lines(spark, root))
    table_path = fresh_dir(spark, "typed-sales")
    for attempt in range(2):  # a rerun must replace, not duplicate
        write_typed_sales(parsed, table_path, fresh_dir(spark, f"quarantine-typed-sales-{attempt}"))
    back = spark.read.schema(TYPED_SALES_SCHEMA).parquet(table_path)
    return back.select("line_id", "sale_day", "amount", "user_id")


SALE_QUANTILES = (0.5, 0.9, 0.99)


def approx_sale_quantiles(sales: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per day.

    Each answer is an amount of that day whose rank is within n / 10000 of
    the exact rank; the per-task summaries merge after the shuffle, so a
    busy day costs a bounded summary, not all its amounts.
    """
    return approx_quantiles_by_key(
        sales.select("sale_day", F.col("amount").cast("double").alias("amount")),
        ["sale_day"], "amount", SALE_QUANTILES, ["p50", "p90", "p99"],
    )


def run_approx_sale_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale amounts per day."""
    return approx_sale_quantiles(valid_rows(parse_sales(landing_lines(spark, root))))


# -------------------------------------------------------------------- visits


def daily_visitors(visits: DataFrame) -> DataFrame:
    """Page views (valid lines) and distinct visitors per day."""
    return visits.groupBy("visit_day").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_digits").alias("uv")
    )


def run_daily_visitors_report(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine malformed visit lines, then report page views and distinct visitors per day."""
    parsed = parse_visits(landing_lines(spark, root))
    quarantine(parsed, fresh_dir(spark, "quarantine-visits"))
    return daily_visitors(valid_rows(parsed))


def daily_visitors_by_country(visits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Page views and distinct visitors per day and profile country.

    Visits are reduced to one row per (day, user) before the join; since a
    user has one country, counting those rows per country counts distinct
    visitors and summing their visit counts gives page views.
    """
    per_user = visits.groupBy("visit_day", "user_digits", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_user.join(profiles.select("user_id", "country"), "user_id", "left")
    return joined.groupBy("visit_day", "country").agg(
        F.sum("_n").cast("bigint").alias("pv"), F.count(F.lit(1)).alias("uv")
    )


def run_daily_visitors_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Daily page views and distinct visitors per visitor's profile country."""
    visits = valid_rows(parse_visits(landing_lines(spark, root)))
    return daily_visitors_by_country(visits, user_profiles(spark, root))


def user_sales_visits(sales: DataFrame, visits: DataFrame) -> DataFrame:
    """Per user id seen on either side: sorted sale amounts and visit days."""
    amounts = sales.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("amount").try_cast(SALE_AMOUNT_TYPE).alias("amount")
    ).where(F.col("amount").isNotNull())  # as in the typed sales table
    visits = visits.where(F.col("user_id").isNotNull())
    return cogroup(
        amounts, visits.select("user_id", "visit_day"), "user_id",
        "amount", "visit_day", "amounts", "visit_days",
    )


def run_user_sales_visits_cogroup(spark: SparkSession, root: str) -> DataFrame:
    """Per user id, the sorted list of sale amounts and the sorted list of visit days."""
    lines = landing_lines(spark, root)
    return user_sales_visits(
        valid_rows(parse_sales(lines)), valid_rows(parse_visits(lines))
    )


# -------------------------------------------------------------------- scores


def scores(spark: SparkSession, root: str) -> DataFrame:
    """Valid class score rows."""
    return valid_rows(parse_scores(landing_lines(spark, root)))


def class_top_scores(rows: DataFrame, n: int = 3, pad: bool = False) -> DataFrame:
    """Per class, its ``n`` largest scores in descending order, duplicates kept.

    The row limit runs before the scores are gathered (and partly before the
    shuffle), so a class never collects more than ``n`` values.  With
    ``pad`` a class with fewer scores gets nulls up to ``n`` entries.
    """
    top = top_rows_per_group(
        rows, ["class"], [F.col("score").desc(), F.col("line_id").asc()], n
    )
    scores = F.sort_array(F.collect_list("score"), asc=False)
    out = top.groupBy("class").agg(scores.alias("top_scores"))
    if pad:
        missing = F.greatest(F.lit(n) - F.size("top_scores"), F.lit(0))
        filler = F.array_repeat(F.lit(None).cast("int"), missing)
        out = out.withColumn("top_scores", F.concat("top_scores", filler))
    return out


def run_class_top3_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per class, its three highest scores in descending order."""
    return class_top_scores(scores(spark, root))


def run_class_score_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per class, all its valid scores in ascending order."""
    return sorted_value_lists(scores(spark, root), ["class"], "score", "scores")


def run_class_score_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per class, the sum and number of its valid scores."""
    return scores(spark, root).groupBy("class").agg(
        F.sum(F.col("score").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n")
    )


def run_scores_sorted_desc(spark: SparkSession, root: str) -> DataFrame:
    """All valid score lines numbered by score descending, class, line id."""
    rows = scores(spark, root).select("class", "score", "line_id")
    order = [F.col("score").desc(), F.col("class").asc(), F.col("line_id").asc()]
    return with_position(rows, order).select("position", "class", "score", "line_id")


# ------------------------------------------------------------------- numbers


def numbers(spark: SparkSession, root: str) -> DataFrame:
    """Valid numbers with their line id, file name and line number."""
    return valid_rows(parse_numbers(landing_lines(spark, root)))


def numbered(rows: DataFrame, order: list, n: int) -> DataFrame:
    """First ``n`` rows in ``order`` with their 1-based position.

    The limit is taken first (a partial top-n per task), so positions are
    assigned over at most ``n`` rows.
    """
    first = rows.orderBy(*order).limit(n)
    return first.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "n"
    )


def run_top3_numbers(spark: SparkSession, root: str) -> DataFrame:
    """The three largest valid numbers, duplicates in separate positions."""
    return numbered(numbers(spark, root), [F.col("n").desc(), F.col("line_id").asc()], 3)


def run_first_numbers(spark: SparkSession, root: str) -> DataFrame:
    """The first three valid numbers in file order."""
    return numbered(numbers(spark, root), [F.col("file_name").asc(), F.col("line_no").asc()], 3)


def numbers_summary(parsed: DataFrame) -> DataFrame:
    """Lines, valid lines, 64-bit sum of valid values and unusable lines."""
    return parsed.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("n").alias("n_valid"),
        F.sum(F.col("n").cast("bigint")).alias("total"),
    ).select(
        "n_lines", "n_valid", "total", (F.col("n_lines") - F.col("n_valid")).alias("n_invalid")
    )


def run_numbers_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines, valid lines, sum of valid values and unusable lines of the numbers files."""
    return numbers_summary(parse_numbers(landing_lines(spark, root)))


SCALE_FACTOR = 3  # factor of the shared-value example


def scaled(rows: DataFrame, factor: int = SCALE_FACTOR) -> DataFrame:
    """Every value times ``factor`` as a 64-bit integer.

    The factor is a literal of the plan, shipped once with every task.
    """
    return rows.select("line_id", "n", (F.col("n").cast("bigint") * F.lit(factor)).alias("scaled"))


def run_scaled_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every valid number times the shared factor, as a 64-bit value."""
    return scaled(numbers(spark, root))


def numbers_to_text_if_absent(rows: DataFrame, path: str) -> None:
    """Write the values as text lines unless the target exists."""
    write_if_absent(rows.select(F.col("n").cast("string").alias("value")), path, "text")


def run_numbers_to_text_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Write valid numbers as text unless the target exists (run twice) and read it back."""
    rows = numbers(spark, root)
    path = fresh_dir(spark, "numbers-text")
    for _ in range(2):  # the second run finds the target and skips
        numbers_to_text_if_absent(rows, path)
    return spark.read.text(path)


# --------------------------------------------------------------------- pairs


def run_secondary_sort_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Integer pair lines numbered by first then second number descending."""
    rows = valid_rows(parse_pairs(landing_lines(spark, root))).select("first", "second", "line", "line_id")
    # The line id spreads equal lines over the sorted partitions.
    order = [F.col("first").desc(), F.col("second").desc(), F.col("line"), F.col("line_id")]
    return with_position(rows, order).select("position", "line")


# ------------------------------------------------------------------ products


def top_products_per_category(products: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue product lines of each category, ties by product."""
    return top_rows_per_group(
        products, ["category"], [F.col("revenue").desc(), F.col("product").asc()], n
    ).select("product", "category", "revenue")


def category_revenue_ranking(products: DataFrame) -> DataFrame:
    """Every product line with its category's total revenue and the rank of
    the category by that total (descending, then category); whole categories
    stay together in that order."""
    ranked = rank_groups_by_total(
        products.select("product", "category", F.col("revenue").cast("bigint").alias("revenue")),
        ["category"], "revenue", "category_total", "category_rank",
    )
    return ranked.select(
        "product", "category", F.col("revenue").cast("int").alias("revenue"),
        "category_total", F.col("category_rank").cast("int").alias("category_rank"),
    ).orderBy("category_rank", F.col("revenue").desc(), "product")


def run_category_revenue_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Product lines with their category's revenue total and the category's rank by it."""
    return category_revenue_ranking(valid_rows(parse_products(landing_lines(spark, root))))


def run_top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine malformed product lines, then keep the three highest-revenue
    lines of each category."""
    parsed = parse_products(landing_lines(spark, root))
    quarantine(parsed, fresh_dir(spark, "quarantine-products"))
    return top_products_per_category(valid_rows(parsed))


# ------------------------------------------------------------------ students

TEEN_MAX_AGE = 18


def run_teenage_students(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine malformed student lines, then keep students aged 18 or younger."""
    parsed = parse_students(landing_lines(spark, root))
    quarantine(parsed, fresh_dir(spark, "quarantine-students"))
    return valid_rows(parsed).where(F.col("age") <= TEEN_MAX_AGE).select("id", "name", "age")


STUDENT_TABLE_DDL = "id INT, name STRING, age INT"


def load_students_into_table(spark: SparkSession, lines: DataFrame, table: str) -> None:
    """Recreate ``table`` empty, then append the student lines read with
    text-table rules."""
    recreate_table(spark, table, STUDENT_TABLE_DDL)
    append_into(parse_students_lenient(lines), table)


def run_load_students_into_table(spark: SparkSession, root: str) -> DataFrame:
    """Recreate a students table and load the student files with text-table rules (run twice)."""
    lines = landing_lines(spark, root)
    table = f"{fresh_database(spark, 'students')}.students"
    for _ in range(2):  # rerunning recreates the table, so rows never pile up
        load_students_into_table(spark, lines, table)
    return spark.table(table)


# ---------------------------------------------------------------- validation


def run_landing_line_validation(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine every landed line that breaks the layout of its record kind."""
    checked = validate_all(landing_lines(spark, root))
    path = fresh_dir(spark, "quarantine-landing")
    write_quarantine(checked.where(~F.col("valid")).drop("valid"), path)
    return spark.read.parquet(path)


def landed_file_copies(lines: DataFrame) -> DataFrame:
    """Every landed file with its lines, the line numbers it lacks, and the first file of the same content.

    Files have the same content if their numbered lines are the same, each equally often, in
    whatever order.  Each line becomes two 64-bit hashes whose sums stand for the file, so a file is
    never gathered in one place; a chance match of both sums is out of reach.
    """
    sums = [
        F.sum(F.xxhash64(F.lit(lane), "line_no", "line").cast("decimal(19,0)")).alias(f"sum{lane}") for lane in (1, 2)
    ]
    # Counted by file and number first, so a large file spreads over tasks.
    numbers = lines.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("n"), *sums)
    files = numbers.groupBy("file_name").agg(
        F.sum("n").alias("n_lines"), F.greatest(F.max("line_no"), F.lit(0)).alias("last"),
        F.count_if(F.col("line_no") > 0).alias("present"), F.sum("sum1").alias("sum1"), F.sum("sum2").alias("sum2"),
    )
    content = ["n_lines", "last", "present", "sum1", "sum2"]
    first = files.groupBy(*content).agg(F.min("file_name").alias("first"))
    return files.join(first, content).select(
        "file_name", "n_lines", (F.col("last") - F.col("present")).alias("n_missing"),
        F.when(F.col("first") != F.col("file_name"), F.col("first")).alias("copy_of"),
    )


def run_landed_file_copies(spark: SparkSession, root: str) -> DataFrame:
    """Landed files that repeat another file or lack lines."""
    return landed_file_copies(landing_lines(spark, root))


# -------------------------------------------------------------- SQL oracles


def _split_sql(sep: str, sep_re: str) -> str:
    """Java-style split of ``line`` as a DuckDB list expression."""
    trimmed = f"regexp_replace(line, '({sep_re})+$', '')"
    return (
        f"CASE WHEN line = '' THEN [''] WHEN {trimmed} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({trimmed}, {sep}) END"
    )


COMMA_FIELDS = _split_sql("','", ",")
_SPACE = _split_sql("' '", " ")
_SOH = _split_sql("chr(1)", "\\x01")
INT_FIELD = "CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"
_DIGITS = "CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"
_DEC = "regexp_full_match({x}, '-?[0-9]+(\\.[0-9]+)?')"

VALID_SALES_CTE = f"""
sales_f AS (
  SELECT line_id, {COMMA_FIELDS} AS f FROM landing_lines WHERE starts_with(file_name, 'sales/')
), valid_sales AS (
  SELECT line_id, f[1] AS sale_day, CAST(f[2] AS DECIMAL(38,10)) AS amount,
         {_DIGITS.format(x='f[3]')} AS user_id,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END
           AS signed_user_id
  FROM sales_f WHERE len(f) = 3 AND {_DEC.format(x='f[2]')}
)"""

VALID_VISITS_CTE = f"""
visits_f AS (
  SELECT line_id, {COMMA_FIELDS} AS f FROM landing_lines WHERE starts_with(file_name, 'visits/')
), valid_visits AS (
  SELECT line_id, f[1] AS visit_day, {_DIGITS.format(x='f[2]')} AS user_id
  FROM visits_f WHERE len(f) = 2 AND {_DIGITS.format(x='f[2]')} IS NOT NULL
)"""

VALID_SCORES_CTE = f"""
scores_f AS (
  SELECT line_id, {_SPACE} AS f FROM landing_lines WHERE starts_with(file_name, 'scores/')
), valid_scores AS (
  SELECT line_id, f[1] AS class, {INT_FIELD.format(x='f[2]')} AS score
  FROM scores_f WHERE len(f) = 2 AND {INT_FIELD.format(x='f[2]')} IS NOT NULL
)"""

VALID_NUMBERS_CTE = f"""
valid_numbers AS (
  SELECT line_id, file_name, line_no, {INT_FIELD.format(x='line')} AS n FROM landing_lines
  WHERE starts_with(file_name, 'numbers/') AND {INT_FIELD.format(x='line')} IS NOT NULL
)"""

DAILY_SALES_REPORT_SQL = f"""
WITH {VALID_SALES_CTE}
SELECT sale_day, CAST(sum(amount) AS DOUBLE) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount
FROM valid_sales GROUP BY sale_day
"""

DAILY_SALES_BY_COUNTRY_SQL = f"""
WITH {VALID_SALES_CTE}
SELECT s.sale_day, p.country, CAST(sum(s.amount) AS DOUBLE) AS total_amount,
       count(*) AS n_sales
FROM valid_sales s LEFT JOIN user_profiles p ON s.signed_user_id = p.user_id
WHERE s.signed_user_id IS NOT NULL GROUP BY s.sale_day, p.country
"""

DAILY_TOP_BUYERS_SQL = f"""
WITH {VALID_SALES_CTE},
t AS (SELECT sale_day, user_id, sum(amount) AS total FROM valid_sales
      WHERE user_id IS NOT NULL GROUP BY sale_day, user_id),
r AS (SELECT *, row_number() OVER (PARTITION BY sale_day ORDER BY total DESC, user_id) AS rn
      FROM t)
SELECT sale_day, user_id, CAST(total AS DOUBLE) AS total, CAST(rn AS INTEGER) AS rank
FROM r WHERE rn <= 3
"""

SALES_TOTAL_SIDE_RESULT_SQL = f"""
WITH {VALID_SALES_CTE}
SELECT count(*) AS n_sales, CAST(sum(amount) AS DOUBLE) AS total_amount FROM valid_sales
"""

TYPED_SALES_TABLE_SQL = f"""
WITH {VALID_SALES_CTE}
SELECT line_id, CAST(sale_day AS DATE) AS sale_day, CAST(amount AS DECIMAL(18,2)) AS amount,
       user_id
FROM valid_sales
WHERE user_id IS NOT NULL AND regexp_full_match(sale_day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND TRY_CAST(sale_day AS DATE) IS NOT NULL
"""

DAILY_VISITORS_REPORT_SQL = f"""
WITH {VALID_VISITS_CTE}
SELECT visit_day, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM valid_visits GROUP BY visit_day
"""

DAILY_VISITORS_BY_COUNTRY_SQL = f"""
WITH {VALID_VISITS_CTE}
SELECT v.visit_day, p.country, count(*) AS pv, count(DISTINCT v.user_id) AS uv
FROM valid_visits v LEFT JOIN user_profiles p ON v.user_id = p.user_id
GROUP BY v.visit_day, p.country
"""

USER_SALES_VISITS_COGROUP_SQL = f"""
WITH {VALID_SALES_CTE}, {VALID_VISITS_CTE},
a AS (SELECT user_id, list(CAST(amount AS DECIMAL(18,2)) ORDER BY amount) AS amounts
      FROM valid_sales WHERE user_id IS NOT NULL GROUP BY user_id),
d AS (SELECT user_id, list(visit_day ORDER BY visit_day) AS visit_days
      FROM valid_visits GROUP BY user_id)
SELECT coalesce(a.user_id, d.user_id) AS user_id,
       coalesce(a.amounts, []::DECIMAL(18,2)[]) AS amounts,
       coalesce(d.visit_days, []::VARCHAR[]) AS visit_days
FROM a FULL OUTER JOIN d ON a.user_id = d.user_id
"""

CLASS_TOP3_SCORES_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT class, list(score ORDER BY score DESC)[1:3] AS top_scores FROM valid_scores GROUP BY class
"""

CLASS_SCORE_LISTS_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT class, list(score ORDER BY score) AS scores FROM valid_scores GROUP BY class
"""

CLASS_SCORE_TOTALS_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT class, CAST(sum(score) AS BIGINT) AS total, count(*) AS n FROM valid_scores GROUP BY class
"""

SCORES_SORTED_DESC_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT row_number() OVER (ORDER BY score DESC, class, line_id) AS position, class, score, line_id
FROM valid_scores
"""

TOP3_NUMBERS_SQL = f"""
WITH {VALID_NUMBERS_CTE}
SELECT CAST(row_number() OVER (ORDER BY n DESC) AS INTEGER) AS position, n
FROM valid_numbers ORDER BY n DESC LIMIT 3
"""

FIRST_NUMBERS_SQL = f"""
WITH {VALID_NUMBERS_CTE}
SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) AS INTEGER) AS position, n
FROM valid_numbers ORDER BY file_name, line_no LIMIT 3
"""

NUMBERS_SUMMARY_SQL = f"""
WITH {VALID_NUMBERS_CTE},
all_lines AS (SELECT count(*) AS n_lines FROM landing_lines
              WHERE starts_with(file_name, 'numbers/'))
SELECT n_lines, (SELECT count(*) FROM valid_numbers) AS n_valid,
       (SELECT CAST(sum(n) AS BIGINT) FROM valid_numbers) AS total,
       n_lines - (SELECT count(*) FROM valid_numbers) AS n_invalid
FROM all_lines
"""

SCALED_NUMBERS_SQL = f"""
WITH {VALID_NUMBERS_CTE}
SELECT line_id, n, CAST(n AS BIGINT) * 3 AS scaled FROM valid_numbers
"""

NUMBERS_TO_TEXT_IF_ABSENT_SQL = f"""
WITH {VALID_NUMBERS_CTE}
SELECT CAST(n AS VARCHAR) AS value FROM valid_numbers
"""

SECONDARY_SORT_PAIRS_SQL = f"""
WITH pairs_f AS (
  SELECT line, {_SPACE} AS f FROM landing_lines WHERE starts_with(file_name, 'pairs/')
), v AS (
  SELECT line, {INT_FIELD.format(x='f[1]')} AS a, {INT_FIELD.format(x='f[2]')} AS b FROM pairs_f
  WHERE len(f) = 2
)
SELECT row_number() OVER (ORDER BY a DESC, b DESC, line) AS position, line
FROM v WHERE a IS NOT NULL AND b IS NOT NULL
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH prod_f AS (
  SELECT {_SOH} AS f FROM landing_lines WHERE starts_with(file_name, 'products/')
), v AS (
  SELECT f[1] AS product, f[2] AS category, {INT_FIELD.format(x='f[3]')} AS revenue
  FROM prod_f WHERE len(f) >= 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product) AS rn
  FROM v WHERE revenue IS NOT NULL
)
SELECT product, category, revenue FROM r WHERE rn <= 3
"""

TEENAGE_STUDENTS_SQL = f"""
WITH st_f AS (
  SELECT {COMMA_FIELDS} AS f FROM landing_lines WHERE starts_with(file_name, 'students/')
), v AS (
  SELECT {INT_FIELD.format(x='f[1]')} AS id, f[2] AS name, {INT_FIELD.format(x='f[3]')} AS age
  FROM st_f WHERE len(f) >= 3
)
SELECT id, name, age FROM v WHERE id IS NOT NULL AND age IS NOT NULL AND age <= 18
"""

LOAD_STUDENTS_INTO_TABLE_SQL = f"""
WITH st_f AS (
  SELECT string_split(line, ',') AS f FROM landing_lines
  WHERE starts_with(file_name, 'students/')
), g AS (
  SELECT CASE WHEN f[1] = '\\N' THEN NULL ELSE f[1] END AS a,
         CASE WHEN len(f) >= 2 AND f[2] <> '\\N' THEN f[2] END AS name,
         CASE WHEN len(f) >= 3 AND f[3] <> '\\N' THEN f[3] END AS c
  FROM st_f
)
SELECT {INT_FIELD.format(x='a')} AS id, name, {INT_FIELD.format(x='c')} AS age FROM g
"""

LANDING_LINE_VALIDATION_SQL = f"""
WITH k AS (
  SELECT line_id, split_part(file_name, '/', 1) AS kind, file_name, line_no, line,
         {COMMA_FIELDS} AS c, {_SPACE} AS s, {_SOH} AS p
  FROM landing_lines
), v AS (
  SELECT *, CASE kind
    WHEN 'sales' THEN len(c) = 3 AND {_DEC.format(x='c[2]')}
    WHEN 'visits' THEN len(c) = 2 AND {_DIGITS.format(x='c[2]')} IS NOT NULL
    WHEN 'scores' THEN len(s) = 2 AND {INT_FIELD.format(x='s[2]')} IS NOT NULL
    WHEN 'pairs' THEN len(s) = 2 AND {INT_FIELD.format(x='s[1]')} IS NOT NULL
                      AND {INT_FIELD.format(x='s[2]')} IS NOT NULL
    WHEN 'numbers' THEN {INT_FIELD.format(x='line')} IS NOT NULL
    WHEN 'products' THEN len(p) >= 3 AND {INT_FIELD.format(x='p[3]')} IS NOT NULL
    WHEN 'students' THEN len(c) >= 3 AND {INT_FIELD.format(x='c[1]')} IS NOT NULL
                         AND {INT_FIELD.format(x='c[3]')} IS NOT NULL
    ELSE false END AS ok
  FROM k
)
SELECT line_id, kind, file_name, line_no, line FROM v WHERE NOT coalesce(ok, false)
"""

LANDING_INGEST_SQL = """
SELECT line_id, split_part(file_name, '/', 1) AS kind, file_name, line_no, line
FROM landing_lines
"""

CATEGORY_REVENUE_RANKING_SQL = f"""
WITH prod_f AS (
  SELECT {_SOH} AS f FROM landing_lines WHERE starts_with(file_name, 'products/')
), v AS (
  SELECT f[1] AS product, f[2] AS category, {INT_FIELD.format(x='f[3]')} AS revenue
  FROM prod_f WHERE len(f) >= 3
), t AS (
  SELECT category, CAST(sum(revenue) AS BIGINT) AS category_total FROM v
  WHERE revenue IS NOT NULL GROUP BY category
), r AS (
  SELECT category, category_total,
         CAST(row_number() OVER (ORDER BY category_total DESC, category) AS INTEGER)
           AS category_rank
  FROM t
)
SELECT v.product, v.category, v.revenue, r.category_total, r.category_rank
FROM v JOIN r USING (category) WHERE v.revenue IS NOT NULL
"""

LANDED_FILE_COPIES_SQL = """
WITH f AS (
  SELECT file_name, count(*) AS n_lines, list((line_no, line) ORDER BY line_no, line) AS content,
         greatest(max(line_no), 0) - count(DISTINCT CASE WHEN line_no > 0 THEN line_no END) AS n_missing
  FROM landing_lines GROUP BY file_name
)
SELECT file_name, n_lines, n_missing, nullif(min(file_name) OVER (PARTITION BY content), file_name) AS copy_of FROM f
"""
