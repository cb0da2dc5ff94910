"""Physical plans: filters reach the scan, top-n is limited early, no Python rows."""

from __future__ import annotations

import contextlib
import io

from logtally.plans import landing, search, text
from logtally.runtime import fresh_dir


def formatted(df) -> str:
    """The text printed by ``explain("formatted")``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_pushes_allow_lists_and_limits_per_day(spark, sf001):
    df = search.run_daily_top_keywords(spark, sf001)
    text_plan = formatted(df)
    pushed = text_plan.split("PushedFilters: ")[1].split("\n")[0]
    assert "EqualTo(city,beijing)" in pushed and "EqualTo(platform,android)" in pushed
    assert "In(version, [1.0,1.2,1.5,2.0])" in pushed
    assert "WindowGroupLimit" in text_plan
    # Only the needed columns are read.
    assert "ReadSchema: struct<log_date:string,user_id:bigint,keyword:string,city:string," in (
        text_plan
    )
    assert "logged_at" not in text_plan.split("ReadSchema")[1].split("\n")[0]
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in text_plan


def test_landing_kind_filter_reaches_the_scan(spark, sf001):
    df = landing.run_daily_visitors_by_country(spark, sf001)
    assert "StringStartsWith(file_name,visits/)" in formatted(df)


def test_word_count_combines_before_the_shuffle(spark, sf001):
    p = formatted(text.run_word_count(spark, sf001))
    assert p.count("HashAggregate") >= 2 and "partial_count" in p


def test_cogroup_counts_runs_before_the_shuffle(spark, sf001):
    p = formatted(landing.run_user_sales_visits_cogroup(spark, sf001))
    tree = p.split("\n\n")[0]
    # A partial aggregate sits directly under the first exchange above the scans.
    assert tree.count("Exchange") == 2
    assert "partial_count" in p


def test_global_positions_stay_in_the_jvm(spark, sf001):
    df = text.run_sorted_word_count(spark, sf001)
    p = formatted(df)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert python_node not in p
    assert "BroadcastExchange" in p


def test_a_scheduled_day_reads_only_its_partition(spark, sf001):
    path = fresh_dir(spark, "t-log-by-day")
    search.store_daily_partitions(search.search_log(spark, sf001), path)
    day = search.read_daily_partitions(spark, path).where("log_date = '2025-10-01'")
    filters = formatted(day).split("PartitionFilters: ")[1].split("\n")[0]
    assert "log_date" in filters and "2025-10-01" in filters
