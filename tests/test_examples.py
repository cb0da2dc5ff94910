"""Small worked examples with hand-derived results, built as landed lines here."""

from __future__ import annotations

from pyspark.sql import functions as F

from logtally.functions.udfs import blockwise_count_sql, register_str_count, register_str_len
from logtally.operators.ranking import with_position
from logtally.plans import landing, search, text
from logtally.plans.students import best_qualified_per_name, qualify_json
from logtally.runtime import fresh_database
from logtally.sources.landing import (
    parse_pairs,
    parse_sales,
    parse_scores,
    parse_students,
    parse_students_lenient,
    parse_visits,
    valid_rows,
)

LINES_DDL = "line_id BIGINT, file_name STRING, line_no INT, line STRING"


def lines(spark, kind, texts):
    rows = [(i + 1, f"{kind}/p000/batch-00.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LINES_DDL)


def test_daily_sales_take_lines_with_three_fields(spark):
    raw = lines(spark, "sales", [
        "early,10.00,1", "early,0.50,shop", "early,99.00,", "late,4.00,3", "late,5.00,6,7",
    ])
    for parts in (1, 7):
        report = landing.daily_sales(valid_rows(parse_sales(raw.repartition(parts))))
        got = {r.sale_day: (round(r.total_amount, 2), round(r.avg_amount, 4))
               for r in report.collect()}
        assert got == {"early": (10.5, 5.25), "late": (4.0, 4.0)}


def test_daily_visitors_count_repeat_visitors_once(spark):
    raw = lines(spark, "visits", [
        "early,5", "early,5", "early,6", "late,9", "late,guest", "late, 5", "late,", "",
    ])
    report = landing.daily_visitors(valid_rows(parse_visits(raw)))
    assert sorted(tuple(r) for r in report.collect()) == [("early", 3, 2), ("late", 1, 1)]


def test_class_top_scores_keep_duplicates_without_padding(spark):
    raw = lines(spark, "scores", ["x 9", "x 9", "x 7", "x 1", "y 5", "y  6", "z absent"])
    got = {r["class"]: r.top_scores for r in
           landing.class_top_scores(valid_rows(parse_scores(raw))).collect()}
    assert got == {"x": [9, 9, 7], "y": [5]}


def test_pairs_sort_numerically_at_the_extremes(spark):
    raw = lines(spark, "pairs", ["2 1", "10 0", "2 5", "2147483647 -2147483648",
                                 "-2147483648 2147483647", "2147483648 1"])
    pairs = valid_rows(parse_pairs(raw)).select("first", "second", "line")
    order = [F.col("first").desc(), F.col("second").desc(), F.col("line").asc()]
    got = [r.line for r in with_position(pairs, order).orderBy("position").collect()]
    assert got == ["2147483647 -2147483648", "10 0", "2 5", "2 1", "-2147483648 2147483647"]


def test_students_strict_and_text_table_rules(spark):
    # Made-up student lines, including broken ones.
    raw = lines(spark, "students", ["31,Mira Lund,17", "42,Oskar,x", "53,Ines", "64,,18,extra", "",
                                    "\\N,\\N,19", '75,"q,20'])
    strict = sorted(tuple(r) for r in
                    valid_rows(parse_students(raw)).select("id", "name", "age").collect())
    assert strict == [(31, "Mira Lund", 17), (64, "", 18), (75, "\"q", 20)]
    lenient = sorted(parse_students_lenient(raw).collect(), key=str)
    assert sorted(map(tuple, lenient), key=str) == sorted([
        (31, "Mira Lund", 17), (42, "Oskar", None), (53, "Ines", None), (64, "", 18),
        (None, None, None), (None, None, 19), (75, '"q', 20),
    ], key=str)


def test_word_count_keeps_inner_empty_words(spark):
    df = spark.createDataFrame(
        [(1, "f", 1, "so so"), (2, "f", 2, "so  it"), (3, "f", 3, "it ")],
        "line_id BIGINT, file_name STRING, line_no INT, line STRING",
    )
    counts = {r.word: r["count"] for r in text.word_count(df).collect()}
    assert counts == {"so": 3, "it": 2, "": 1}
    assert text.line_tokens(df).count() == 6


def test_sql_functions_on_names(spark):
    register_str_len(spark)
    register_str_count(spark)
    names = ["Ada", "Ada", None, "", "b\U0001F600"]
    spark.createDataFrame([(n,) for n in names], "name STRING").createOrReplaceTempView("names_t")
    lengths = dict(spark.sql("SELECT DISTINCT name, strLen(name) FROM names_t").collect())
    assert lengths == {"Ada": 3, None: None, "": 0, "b\U0001F600": 3}
    counts = dict(spark.sql(blockwise_count_sql("names_t", "name")).collect())
    assert counts == {"Ada": 2, None: 1, "": 1, "b\U0001F600": 1}


def test_top_keywords_keep_awkward_keywords_and_short_days(spark):
    rows = [
        (1, "d1", 10, "a_b", "beijing", "android", "1.0"),
        (2, "d1", 11, "a,b", "beijing", "android", "1.0"),
        (3, "d1", 12, "a,b", "beijing", "android", "1.0"),
        (4, "d2", 10, "only", "beijing", "android", "2.0"),
        (5, "d2", None, "anon", "beijing", "android", "2.0"),
        (6, "d2", 10, "late", "Beijing", "android", "2.0"),
    ]
    df = spark.createDataFrame(
        rows, "search_id BIGINT, log_date STRING, user_id BIGINT, keyword STRING, city STRING, "
              "platform STRING, version STRING")
    got = [tuple(r) for r in search.daily_top_keywords(df).collect()]
    assert got == [("d1", "a,b", 2, 3), ("d1", "a_b", 1, 3), ("d2", "only", 1, 1),
                   ("d2", "anon", 0, 1)]


def test_pass_mark_is_inclusive_and_keeps_only_passing_scores(spark):
    scores = spark.createDataFrame([("leo", 90), ("leo", 40), ("amy", 80), ("bob", 79),
                                    (None, 99)], "name STRING, score BIGINT")
    infos = spark.createDataFrame([("leo", 18), ("amy", None), ("bob", 20), (None, 1)],
                                  "name STRING, age BIGINT")
    got = sorted(tuple(r) for r in qualify_json(scores, infos).collect())
    assert got == [("amy", 80, None), ("leo", 90, 18)]
    none = qualify_json(scores.where("score < 80"), infos)
    assert none.count() == 0


def test_signed_user_ids_count_by_country_but_not_as_buyers(spark):
    raw = lines(spark, "sales", ["d1,1.50,7", "d1,2.25,-5", "d1,3.00,x", "d1,4.00,007"])
    profiles = spark.createDataFrame([(7, "US")], "user_id BIGINT, country STRING")
    sales = valid_rows(parse_sales(raw))
    by_country = sorted(
        ((r.country, r.total_amount, r.n_sales)
         for r in landing.daily_sales_by_country(sales, profiles).collect()),
        key=str,
    )
    assert by_country == sorted([("US", 5.5, 2), (None, 2.25, 1)], key=str)
    buyers = sorted((r.user_id, r.total) for r in landing.daily_top_buyers(sales).collect())
    assert buyers == [(7, 5.5)]


def test_scheduled_refresh_empties_a_day_that_loses_its_rows(spark):
    ddl = ("search_id BIGINT, log_date STRING, user_id BIGINT, keyword STRING, city STRING, "
           "platform STRING, version STRING")
    first = spark.createDataFrame([(1, "d1", 1, "k", "beijing", "android", "1.0"),
                                   (2, "d2", 1, "k", "beijing", "android", "1.0")], ddl)
    table = f"{fresh_database(spark, 'test_reports')}.report"
    search.create_report_table(spark, table)
    for day in ("d1", "d2"):
        search.refresh_report_day(spark, first, table, day)
    # The d1 row is corrected so that it no longer passes the allow-lists.
    second = spark.createDataFrame([(1, "d1", 1, "k", "Beijing", "android", "1.0")], ddl)
    search.refresh_report_day(spark, second, table, "d1")
    search.refresh_report_day(spark, second, table, "d1")
    got = sorted(tuple(r) for r in spark.table(table).select("log_date", "keyword", "uv").collect())
    assert got == [("d2", "k", 1)]


def test_best_qualified_pair_per_name(spark):
    infos = spark.createDataFrame([("leo", 18), ("leo", None), ("leo", 16), ("amy", 20),
                                   ("bob", 30)], "name STRING, age INT")
    scores = spark.createDataFrame([("leo", 95), ("leo", 95), ("leo", 90), ("amy", 80),
                                    ("bob", 81), ("bob", None)], "name STRING, score INT")
    got = sorted(tuple(r) for r in best_qualified_per_name(infos, scores).collect())
    assert got == [("bob", 30, 81), ("leo", 16, 95)]


def test_ids_of_any_length_count_as_numbers(spark):
    long = "9" * 20
    raw = lines(spark, "visits", [f"d,{long}", f"d,00{long}", "d,7", "d,007", "d,-7", "d,0"])
    report = landing.daily_visitors(valid_rows(parse_visits(raw)))
    assert [tuple(r) for r in report.collect()] == [("d", 5, 3)]


def test_amounts_are_never_rounded(spark):
    raw = lines(spark, "sales", ["2025-10-01,1.005,7", "2025-10-01,1.0500,7", "2025-10-01,0.12345678901,7"])
    parsed = parse_sales(raw)
    assert sorted(str(r.amount) for r in valid_rows(parsed).collect()) == ["1.0050000000", "1.0500000000"]
    stored = valid_rows(landing.typed_sales(parsed)).collect()
    assert [str(r.amount_stored) for r in stored] == ["1.05"]
