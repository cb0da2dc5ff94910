"""Every job with a SQL statement of its result, compared with DuckDB.

Each job runs on Spark over the sf0.01 tables and over the small odd table
set (nulls, repeated rows, repeated keys); its rows must equal, as a
multiset, those of the plain SQL run by DuckDB over the same files.
"""

from __future__ import annotations

import pytest

from logtally.plans import activity, history, journeys, keywords, landing, privacy, search, students, text, users
from tests.conftest import as_bag, duck_views

JOBS = {
    "daily_top_keywords": (search.run_daily_top_keywords, search.DAILY_TOP_KEYWORDS_SQL),
    "daily_keyword_uv": (search.run_daily_keyword_uv, search.DAILY_KEYWORD_UV_SQL),
    "days_ordered_by_keyword_total": (
        search.run_days_ordered_by_keyword_total, search.DAYS_ORDERED_BY_KEYWORD_TOTAL_SQL),
    "search_keyword_filter": (search.run_search_keyword_filter, search.SEARCH_KEYWORD_FILTER_SQL),
    "searches_per_city": (search.run_searches_per_city, search.SEARCHES_PER_CITY_SQL),
    "search_dedup": (search.run_search_dedup, search.SEARCH_DEDUP_SQL),
    "late_arrival_report": (search.run_late_arrival_report, search.LATE_ARRIVAL_REPORT_SQL),
    "search_report_day": (search.run_search_report_day, search.SEARCH_REPORT_DAY_SQL),
    "searches_by_country_gender": (
        search.run_searches_by_country_gender, search.SEARCHES_BY_COUNTRY_GENDER_SQL),
    "top_keywords_per_country": (
        search.run_top_keywords_per_country, search.TOP_KEYWORDS_PER_COUNTRY_SQL),
    "profiles_of_searchers": (search.run_profiles_of_searchers, search.PROFILES_OF_SEARCHERS_SQL),
    "search_log_daily_partitions": (
        search.run_search_log_daily_partitions, search.SEARCH_DEDUP_SQL),
    "hourly_search_volume": (search.run_hourly_search_volume, search.HOURLY_SEARCH_VOLUME_SQL),
    "keyword_case_variants": (search.run_keyword_case_variants, search.KEYWORD_CASE_VARIANTS_SQL),
    "city_name_variants": (search.run_city_name_variants, search.CITY_NAME_VARIANTS_SQL),
    "searches_per_platform_version": (
        search.run_searches_per_platform_version, search.SEARCHES_PER_PLATFORM_VERSION_SQL),
    "daily_new_searchers": (search.run_daily_new_searchers, search.DAILY_NEW_SEARCHERS_SQL),
    "weekly_keyword_trend": (search.run_weekly_keyword_trend, search.WEEKLY_KEYWORD_TREND_SQL),
    "keyword_first_seen": (search.run_keyword_first_seen, search.KEYWORD_FIRST_SEEN_SQL),
    "version_adoption": (search.run_version_adoption, search.VERSION_ADOPTION_SQL),
    "late_arrival_by_platform": (
        search.run_late_arrival_by_platform, search.LATE_ARRIVAL_BY_PLATFORM_SQL),
    "active_users": (activity.run_active_users, activity.ACTIVE_USERS_SQL),
    "search_rate_peaks": (activity.run_search_rate_peaks, activity.SEARCH_RATE_PEAKS_SQL),
    "user_overview": (activity.run_user_overview, activity.USER_OVERVIEW_SQL),
    "user_search_history": (history.run_user_search_history, history.USER_SEARCH_HISTORY_SQL),
    "nightly_run_changes": (history.run_nightly_run_changes, history.NIGHTLY_RUN_CHANGES_SQL),
    "search_sessions": (journeys.run_search_sessions, journeys.SEARCH_SESSIONS_SQL),
    "next_keyword_suggestions": (
        journeys.run_next_keyword_suggestions, journeys.NEXT_KEYWORD_SUGGESTIONS_SQL),
    "keyword_sales_credit": (journeys.run_keyword_sales_credit, journeys.KEYWORD_SALES_CREDIT_SQL),
    "keyword_spelling_corrections": (
        keywords.run_keyword_spelling_corrections, keywords.KEYWORD_SPELLING_CORRECTIONS_SQL),
    "keyword_text_lookup": (keywords.run_keyword_text_lookup, keywords.KEYWORD_TEXT_LOOKUP_SQL),
    "erase_users": (privacy.run_erase_users, privacy.ERASE_USERS_SQL),
    "landed_file_copies": (landing.run_landed_file_copies, landing.LANDED_FILE_COPIES_SQL),
    "student_register": (journeys.run_student_register, journeys.STUDENT_REGISTER_SQL),
    "json_field_inventory": (students.run_json_field_inventory, students.JSON_FIELD_INVENTORY_SQL),
    "unmatched_score_names": (students.run_unmatched_score_names, students.UNMATCHED_SCORE_NAMES_SQL),
    "student_report_cards": (students.run_student_report_cards, students.STUDENT_REPORT_CARDS_SQL),
    "category_revenue_ranking": (
        landing.run_category_revenue_ranking, landing.CATEGORY_REVENUE_RANKING_SQL),
    "word_count": (text.run_word_count, text.WORD_COUNT_SQL),
    "sorted_word_count": (text.run_sorted_word_count, text.SORTED_WORD_COUNT_SQL),
    "top_words_per_file": (text.run_top_words_per_file, text.TOP_WORDS_PER_FILE_SQL),
    "line_frequency": (text.run_line_frequency, text.LINE_FREQUENCY_SQL),
    "line_tokens": (text.run_line_tokens, text.LINE_TOKENS_SQL),
    "total_characters": (text.run_total_characters, text.TOTAL_CHARACTERS_SQL),
    "cached_line_count": (text.run_cached_line_count, text.CACHED_LINE_COUNT_SQL),
    "daily_sales_report": (landing.run_daily_sales_report, landing.DAILY_SALES_REPORT_SQL),
    "daily_sales_by_country": (
        landing.run_daily_sales_by_country, landing.DAILY_SALES_BY_COUNTRY_SQL),
    "daily_top_buyers": (landing.run_daily_top_buyers, landing.DAILY_TOP_BUYERS_SQL),
    "sales_total_side_result": (
        landing.run_sales_total_side_result, landing.SALES_TOTAL_SIDE_RESULT_SQL),
    "typed_sales_table": (landing.run_typed_sales_table, landing.TYPED_SALES_TABLE_SQL),
    "daily_visitors_report": (landing.run_daily_visitors_report, landing.DAILY_VISITORS_REPORT_SQL),
    "daily_visitors_by_country": (
        landing.run_daily_visitors_by_country, landing.DAILY_VISITORS_BY_COUNTRY_SQL),
    "user_sales_visits_cogroup": (
        landing.run_user_sales_visits_cogroup, landing.USER_SALES_VISITS_COGROUP_SQL),
    "class_top3_scores": (landing.run_class_top3_scores, landing.CLASS_TOP3_SCORES_SQL),
    "class_score_lists": (landing.run_class_score_lists, landing.CLASS_SCORE_LISTS_SQL),
    "class_score_totals": (landing.run_class_score_totals, landing.CLASS_SCORE_TOTALS_SQL),
    "scores_sorted_desc": (landing.run_scores_sorted_desc, landing.SCORES_SORTED_DESC_SQL),
    "top3_numbers": (landing.run_top3_numbers, landing.TOP3_NUMBERS_SQL),
    "first_numbers": (landing.run_first_numbers, landing.FIRST_NUMBERS_SQL),
    "numbers_summary": (landing.run_numbers_summary, landing.NUMBERS_SUMMARY_SQL),
    "scaled_numbers": (landing.run_scaled_numbers, landing.SCALED_NUMBERS_SQL),
    "numbers_to_text_if_absent": (
        landing.run_numbers_to_text_if_absent, landing.NUMBERS_TO_TEXT_IF_ABSENT_SQL),
    "secondary_sort_pairs": (landing.run_secondary_sort_pairs, landing.SECONDARY_SORT_PAIRS_SQL),
    "top_products_per_category": (
        landing.run_top_products_per_category, landing.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "teenage_students": (landing.run_teenage_students, landing.TEENAGE_STUDENTS_SQL),
    "load_students_into_table": (
        landing.run_load_students_into_table, landing.LOAD_STUDENTS_INTO_TABLE_SQL),
    "landing_line_validation": (
        landing.run_landing_line_validation, landing.LANDING_LINE_VALIDATION_SQL),
    "json_corrupt_lines": (students.run_json_corrupt_lines, students.JSON_CORRUPT_LINES_SQL),
    "student_infos_from_json_strings": (
        students.run_student_infos_from_json_strings, students.STUDENT_INFOS_FROM_JSON_STRINGS_SQL),
    "students_by_age": (students.run_students_by_age, students.STUDENTS_BY_AGE_SQL),
    "adult_students_json": (students.run_adult_students_json, students.ADULT_STUDENTS_JSON_SQL),
    "people_json_to_parquet": (
        students.run_people_json_to_parquet, students.PEOPLE_JSON_TO_PARQUET_SQL),
    "append_people_json": (students.run_append_people_json, students.APPEND_PEOPLE_JSON_SQL),
    "qualify_students_json": (
        students.run_qualify_students_json, students.QUALIFY_STUDENTS_JSON_SQL),
    "best_score_per_student": (
        students.run_best_score_per_student, students.BEST_SCORE_PER_STUDENT_SQL),
    "student_score_cogroup": (
        students.run_student_score_cogroup, students.STUDENT_SCORE_COGROUP_SQL),
    "student_field_lookup": (students.run_student_field_lookup, students.STUDENT_FIELD_LOOKUP_SQL),
    "student_name_length": (students.run_student_name_length, students.STUDENT_NAME_LENGTH_SQL),
    "student_name_count": (students.run_student_name_count, students.STUDENT_NAME_COUNT_SQL),
    "qualify_students_catalog": (
        students.run_qualify_students_catalog, students.QUALIFY_STUDENTS_CATALOG_SQL),
    "user_name_labels": (users.run_user_name_labels, users.USER_NAME_LABELS_SQL),
    "names_and_colors_to_parquet": (
        users.run_names_and_colors_to_parquet, users.NAMES_AND_COLORS_TO_PARQUET_SQL),
    "users_partition_discovery": (
        users.run_users_partition_discovery, users.USERS_PARTITION_DISCOVERY_SQL),
    "users_merged_schema": (users.run_users_merged_schema, users.USERS_MERGED_SCHEMA_SQL),
    "ad_hoc_sql_over_views": (users.run_ad_hoc_sql_over_views, users.AD_HOC_SQL_OVER_VIEWS_SQL),
}


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck_views(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck_views(odd)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_sf001(spark, sf001, duck_sf001, name):
    run, sql = JOBS[name]
    got = as_bag(run(spark, sf001).collect())
    assert got == as_bag(duck_sf001.sql(sql).fetchall())


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_odd(spark, odd, duck_odd, name):
    run, sql = JOBS[name]
    got = as_bag(run(spark, odd).collect())
    assert got == as_bag(duck_odd.sql(sql).fetchall())


def test_scheduled_report_equals_daily_report(spark, odd, duck_odd):
    got = as_bag(search.run_scheduled_daily_top_keywords(spark, odd).collect())
    assert got == as_bag(duck_odd.sql(search.DAILY_TOP_KEYWORDS_SQL).fetchall())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approximate_jobs_within_their_bounds(spark, sf001, odd, duck_sf001, duck_odd, which):
    root, duck = (sf001, duck_sf001) if which == "sf001" else (odd, duck_odd)
    exact_uv = dict(duck.sql(search.APPROX_DAILY_UV_SQL).fetchall())
    got_uv = {r.log_date: r.approx_uv for r in search.run_approx_daily_uv(spark, root).collect()}
    assert set(got_uv) == set(exact_uv)
    assert all(abs(got_uv[d] - exact_uv[d]) <= 0.05 * exact_uv[d] for d in exact_uv)

    counts = duck.sql("""
        WITH c AS (SELECT log_date, keyword, count(*) AS n FROM search_log
                   WHERE keyword IS NOT NULL GROUP BY 1, 2),
             t AS (SELECT log_date, sum(n) AS total FROM c GROUP BY 1)
        SELECT c.log_date, c.keyword, c.n, c.n / t.total FROM c JOIN t USING (log_date)
    """).fetchall()
    share = {(d, k): (n, s) for d, k, n, s in counts}
    must = {(d, k) for d, k, _ in duck.sql(search.APPROX_KEYWORD_HEAVY_HITTERS_SQL).fetchall()}
    got = {(r.log_date, r.keyword): r.approx_count
           for r in search.run_approx_keyword_heavy_hitters(spark, root).collect()}
    assert must <= set(got)
    for key, estimate in got.items():
        n, s = share[key]
        assert s >= 0.005 and abs(estimate - n) <= 0.1 * n
