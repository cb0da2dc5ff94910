"""User-profile jobs: SQL over views, Parquet layouts and ad-hoc SQL.

These jobs exercise the ways tables reach Spark: a Parquet table named as a
view and queried in SQL, Parquet folders laid out by ``key=value`` partition
folders and read back from a leaf, batches with different columns merged on
read, and caller-supplied SQL with named parameters over registered views.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.runtime import fresh_dir
from logtally.sinks.files import write_append, write_new
from logtally.sources.tables import read_table


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """User profiles with their declared schema."""
    return read_table(spark, root, "user_profiles")


NAME_LABELS_SQL = "SELECT concat('Name: ', name) AS label FROM user_profiles"


def run_user_name_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label every profile name as 'Name: ' plus the name, in SQL over a view."""
    user_profiles(spark, root).createOrReplaceTempView("user_profiles")
    return spark.sql(NAME_LABELS_SQL)


def run_names_and_colors_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Save names and favourite colours to a new Parquet folder and read it back."""
    path = fresh_dir(spark, "names-colors")
    write_new(user_profiles(spark, root).select("name", "favorite_color"), path, "parquet")
    return spark.read.parquet(path)


# ------------------------------------------------------- partition discovery


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Lay rows out in ``key=value`` folders, one level per partition column."""
    df = df.hint("rebalance", *partition_by)  # else every task writes a file into every folder
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)


def read_leaf(
    spark: SparkSession, base: str, leaf: Mapping[str, str], schema: str | None = None
) -> DataFrame:
    """Read one leaf folder with its partition values as columns.

    ``basePath`` makes Spark take the folder names between ``base`` and the
    leaf as partition columns.  Giving the full schema keeps partition
    values as text (a value such as ``01`` stays ``01``).
    """
    path = base.rstrip("/") + "/" + "/".join(f"{k}={v}" for k, v in leaf.items())
    reader = spark.read.option("basePath", base)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


USERS_PARTITIONED_SCHEMA = (
    "user_id BIGINT, name STRING, favorite_color STRING, gender STRING, country STRING"
)


def run_users_partition_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Write profiles by gender and country folders and read the male/US leaf with its partition
    values."""
    profiles = user_profiles(spark, root).select(
        "user_id", "name", "favorite_color", "gender", "country"
    )
    path = fresh_dir(spark, "users-by-gender-country")
    write_partitioned(profiles, path, ["gender", "country"])
    try:
        leaf = read_leaf(spark, path, {"gender": "male", "country": "US"}, USERS_PARTITIONED_SCHEMA)
        leaf.schema  # resolves the path now
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # No profile falls in that leaf, so it was never written.
        return spark.createDataFrame([], USERS_PARTITIONED_SCHEMA)
    return leaf.select("user_id", "name", "favorite_color", "gender", "country")


def run_users_merged_schema(spark: SparkSession, root: str) -> DataFrame:
    """Write even and odd profiles with different columns to one folder and read them merged."""
    profiles = user_profiles(spark, root)
    path = fresh_dir(spark, "users-merged")
    even = profiles.where(F.col("user_id") % 2 == 0).select("user_id", "name", "age")
    odd = profiles.where(F.col("user_id") % 2 != 0).select("user_id", "name", "grade")
    write_new(even, path, "parquet")
    write_append(odd, path, "parquet")
    merged = spark.read.option("mergeSchema", "true").parquet(path)
    return merged.select("user_id", "name", "age", "grade")


# -------------------------------------------------------------- ad-hoc SQL

VIEW_TABLES = ("search_log", "user_profiles", "student_infos", "student_scores")


def sql_over_views(
    spark: SparkSession, root: str, statement: str, args: Mapping | None = None,
    tables: Sequence[str] = VIEW_TABLES,
) -> DataFrame:
    """Register ``tables`` as views under their own names and run ``statement``
    with named parameters (``:name``) bound from ``args``."""
    for name in tables:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(args or {}))


# Example statement: searches and searching users per country since a day.
SEARCHES_SINCE_BY_COUNTRY = """
SELECT p.country, count(*) AS n_searches, count(DISTINCT s.user_id) AS n_users
FROM search_log s JOIN user_profiles p ON s.user_id = p.user_id
WHERE s.log_date >= :since
GROUP BY p.country
"""


def run_ad_hoc_sql_over_views(spark: SparkSession, root: str) -> DataFrame:
    """Run an example parameterised SQL statement over the tables registered as views."""
    return sql_over_views(spark, root, SEARCHES_SINCE_BY_COUNTRY, {"since": "2025-10-15"})


USER_NAME_LABELS_SQL = "SELECT 'Name: ' || name AS label FROM user_profiles"

NAMES_AND_COLORS_TO_PARQUET_SQL = "SELECT name, favorite_color FROM user_profiles"

USERS_PARTITION_DISCOVERY_SQL = """
SELECT user_id, name, favorite_color, gender, country FROM user_profiles
WHERE gender = 'male' AND country = 'US'
"""

USERS_MERGED_SCHEMA_SQL = """
SELECT user_id, name, CASE WHEN user_id % 2 = 0 THEN age END AS age,
       CASE WHEN user_id % 2 <> 0 THEN grade END AS grade
FROM user_profiles
"""

AD_HOC_SQL_OVER_VIEWS_SQL = """
SELECT p.country, count(*) AS n_searches, count(DISTINCT s.user_id) AS n_users
FROM search_log s JOIN user_profiles p ON s.user_id = p.user_id
WHERE s.log_date >= '2025-10-15'
GROUP BY p.country
"""
