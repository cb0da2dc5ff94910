"""Student jobs: JSON-lines records, student tables, catalog tables and SQL functions.

The JSON jobs parse ``json_lines`` once per line into a VARIANT and read
typed fields from it (``logtally.sources.jsonlines``); lines that are not
JSON objects are dropped or quarantined.  The table jobs read
``student_infos`` (name, age) and ``student_scores`` (one row per exam).

Joins on name are exact (case, spaces and Unicode as stored) and follow SQL
rules: a null name never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.records import row_to_map
from logtally.functions.udfs import blockwise_count_sql, register_str_count, register_str_len
from logtally.operators.aggregates import count_by_key
from logtally.operators.joins import cogroup
from logtally.operators.ranking import top_rows_per_group
from logtally.runtime import fresh_database, fresh_dir
from logtally.sinks.catalog import (
    append_into,
    create_table,
    recreate_table,
    save_as_table,
    upsert_table,
)
from logtally.sinks.files import write_append, write_new, write_overwrite, write_quarantine
from logtally.sources.jsonlines import corrupt_lines, fields, name_age, name_score, people
from logtally.sources.landing import kind_of
from logtally.sources.tables import SCHEMAS, read_table

PASS_MARK = 80  # qualifying score


def json_lines(spark: SparkSession, root: str) -> DataFrame:
    """JSON-lines records with their declared schema."""
    return read_table(spark, root, "json_lines")


# ---------------------------------------------------------------- JSON lines


def run_json_corrupt_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the JSON lines that are not JSON objects and read the list back."""
    path = fresh_dir(spark, "quarantine-json")
    write_quarantine(corrupt_lines(json_lines(spark, root)), path)
    return spark.read.parquet(path)


def json_field_inventory(lines: DataFrame) -> DataFrame:
    """Which fields and value types the object lines of each record kind hold, and how often."""
    kinds = fields(lines.select("file_name", "line")).select(
        kind_of(F.col("file_name")).alias("kind"), "field", "value_type"
    )
    return count_by_key(kinds, ["kind", "field", "value_type"], "n_lines")


def run_json_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Fields and value types of all JSON-lines files, to be read before a schema is relied on."""
    return json_field_inventory(json_lines(spark, root))


def run_student_infos_from_json_strings(spark: SparkSession, root: str) -> DataFrame:
    """Student name and integer age from the student-info JSON lines."""
    return name_age(json_lines(spark, root), "student_infos")


def run_students_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Number of student JSON records per integer age, null included."""
    students = name_age(json_lines(spark, root), "students")
    return count_by_key(students.select("age"), ["age"], "count")


ADULT_AGE = 18


def run_adult_students_json(spark: SparkSession, root: str) -> DataFrame:
    """Students older than 18 from the student JSON lines, with next year's age."""
    students = name_age(json_lines(spark, root), "students")
    return students.where(F.col("age") > ADULT_AGE).select(
        "name", "age", (F.col("age") + 1).alias("age_next_year")
    )


def run_people_json_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Convert people JSON lines to a new Parquet folder of names and read it back."""
    path = fresh_dir(spark, "people-parquet")
    write_new(people(json_lines(spark, root)).select("name"), path, "parquet")
    return spark.read.parquet(path)


PEOPLE_SCHEMA = "name STRING, age BIGINT, tags ARRAY<STRING>"


def run_append_people_json(spark: SparkSession, root: str) -> DataFrame:
    """Append people records to a JSON folder twice and read both copies back."""
    rows = people(json_lines(spark, root))
    path = fresh_dir(spark, "people-json")
    for _ in range(2):  # appending twice keeps both copies
        write_append(rows, path, "json")
    return spark.read.schema(PEOPLE_SCHEMA).json(path)


def qualify_json(scores: DataFrame, infos: DataFrame, threshold: int = PASS_MARK) -> DataFrame:
    """Scores at or above ``threshold`` joined to details by exact name."""
    passing = scores.where(F.col("score") >= threshold)
    return passing.join(infos, "name").select("name", "score", "age")


QUALIFIED_JSON_SCHEMA = "name STRING, score BIGINT, age BIGINT"


def run_qualify_students_json(spark: SparkSession, root: str) -> DataFrame:
    """Join scores of 80 or more to student details by name; overwrite JSON output and read it
    back."""
    lines = json_lines(spark, root)
    result = qualify_json(name_score(lines, "student_scores"), name_age(lines, "student_infos"))
    path = fresh_dir(spark, "good-students-json")
    write_overwrite(result, path, "json")
    return spark.read.schema(QUALIFIED_JSON_SCHEMA).json(path)


# ------------------------------------------------------------- student tables


def student_infos(spark: SparkSession, root: str) -> DataFrame:
    """Student details with their declared schema."""
    return read_table(spark, root, "student_infos")


def student_scores(spark: SparkSession, root: str) -> DataFrame:
    """Exam results with their declared schema."""
    return read_table(spark, root, "student_scores")


def unmatched_names(scores: DataFrame, infos: DataFrame) -> DataFrame:
    """Score names without details of exactly that name, and the names they probably mean.

    Those are the names of details that are equal but for case and spaces around them.
    """
    known = infos.select("name").distinct()
    lost = count_by_key(scores, ["name"], "n_scores").join(known, "name", "left_anti")
    plain = F.lower(F.trim("name")).alias("plain")
    likely = known.groupBy(plain).agg(F.sort_array(F.collect_list("name")).alias("candidates"))
    found = lost.select("*", plain).join(likely, "plain", "left")
    none = F.array().cast("array<string>")
    return found.select("name", "n_scores", F.coalesce("candidates", none).alias("candidates"))


def run_unmatched_score_names(spark: SparkSession, root: str) -> DataFrame:
    """Score names that joins by exact name lose, with the details they probably belong to."""
    return unmatched_names(student_scores(spark, root), student_infos(spark, root))


def report_cards(scores: DataFrame) -> DataFrame:
    """Latest score of each student and subject, its change, and the student's place.

    Places come from the number of students at each score, at most 101 a subject, so
    no subject is sorted as a whole.
    """
    valid = scores.where(F.col("score").between(0, 100))
    order = [F.desc("taken_at"), F.desc("score_id")]
    last_two = top_rows_per_group(valid, ["name", "subject"], order, 2, "nth")

    def nth(n: int):
        return F.max(F.when(F.col("nth") == n, F.col("score")))

    latest = last_two.groupBy("name", "subject").agg(
        nth(1).alias("score"), (nth(1) - nth(2)).alias("change")
    )
    reached = count_by_key(latest, ["subject", "score"], "n")
    better = Window.partitionBy("subject").orderBy(F.desc("score"))
    places = reached.select(
        "subject", "score",
        (F.sum("n").over(better) - F.col("n") + 1).alias("place"),
        F.sum("n").over(Window.partitionBy("subject")).alias("n_students"),
    )
    return latest.join(places, ["subject", "score"]).select(
        "name", "subject", "score", "change", "place", "n_students"
    )


def run_student_report_cards(spark: SparkSession, root: str) -> DataFrame:
    """Report card of every student in every subject."""
    return report_cards(student_scores(spark, root))


def run_best_score_per_student(spark: SparkSession, root: str) -> DataFrame:
    """Highest score and number of exam rows per student name."""
    return student_scores(spark, root).groupBy("name").agg(
        F.max("score").alias("best_score"), F.count(F.lit(1)).alias("n_scores")
    )


def run_student_score_cogroup(spark: SparkSession, root: str) -> DataFrame:
    """Per student name, the sorted list of its ages and of its scores."""
    return cogroup(
        student_infos(spark, root), student_scores(spark, root).select("name", "score"),
        "name", "age", "score", "ages", "scores",
    )


def run_student_field_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Student rows as field-name maps, with the age looked up by name."""
    infos = student_infos(spark, root)
    return infos.select(row_to_map("name", "age").alias("fields")).select(
        "fields", F.element_at("fields", F.lit("age")).alias("age_text")
    )


def run_student_name_length(spark: SparkSession, root: str) -> DataFrame:
    """UTF-16 length of every student name through the SQL function strLen."""
    register_str_len(spark)
    student_infos(spark, root).createOrReplaceTempView("student_infos")
    return spark.sql("SELECT name, strLen(name) AS name_length FROM student_infos")


def run_student_name_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows per student name through the custom SQL aggregate strCount."""
    register_str_count(spark)
    student_infos(spark, root).createOrReplaceTempView("student_infos")
    return spark.sql(blockwise_count_sql("student_infos", "name"))


# ------------------------------------------------------------ catalog tables


QUALIFY_CATALOG_SQL = """
SELECT i.name, i.age, s.score
FROM {db}.student_infos i JOIN {db}.student_scores s ON i.name = s.name
WHERE s.score >= {threshold}
"""


def qualify_catalog(
    spark: SparkSession, infos: DataFrame, scores: DataFrame, db: str,
    threshold: int = PASS_MARK,
) -> DataFrame:
    """Load details and scores as tables of ``db``, join them in SQL, keep
    scores at or above ``threshold`` and replace ``db.good_student_infos``."""
    recreate_table(spark, f"{db}.student_infos", SCHEMAS["student_infos"])
    recreate_table(spark, f"{db}.student_scores", "name STRING, score INT")
    append_into(infos.select("name", "age"), f"{db}.student_infos")
    append_into(scores.select("name", "score"), f"{db}.student_scores")
    good = spark.sql(QUALIFY_CATALOG_SQL.format(db=db, threshold=int(threshold)))
    save_as_table(good, f"{db}.good_student_infos")
    return spark.table(f"{db}.good_student_infos")


def run_qualify_students_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Load student tables into the catalog, join, keep scores of 80 or more, save and read back."""
    db = fresh_database(spark, "students")
    infos, scores = student_infos(spark, root), student_scores(spark, root)
    for _ in range(2):  # a rerun gives the same table
        result = qualify_catalog(spark, infos, scores, db)
    return result


# ------------------------------------------------------------- keyed upsert

UPSERT_TARGET_DDL = "name STRING, age INT, score INT"


def best_qualified_per_name(
    infos: DataFrame, scores: DataFrame, threshold: int = PASS_MARK
) -> DataFrame:
    """One row for each name with details and a score above ``threshold`` (exclusive):
    its highest score and its smallest age, null only if no age is known."""
    best = scores.where(F.col("score") > threshold).groupBy("name").agg(F.max("score").alias("score"))
    ages = infos.groupBy("name").agg(F.min("age").alias("age"))
    return ages.join(best, "name").select("name", "age", "score")


def qualify_students_upsert(
    spark: SparkSession, infos_table: str, scores_table: str, target: str,
    threshold: int = PASS_MARK,
) -> None:
    """Read details and scores from catalog tables, keep scores above
    ``threshold`` and upsert one row per name into ``target`` keyed by name.

    Rows of other names in ``target`` stay as they are; a rerun with the
    same input changes nothing.  Null or repeated names fail the job before
    anything is written.
    """
    best = best_qualified_per_name(spark.table(infos_table), spark.table(scores_table), threshold)
    create_table(spark, target, UPSERT_TARGET_DDL)
    upsert_table(spark, best, target, ["name"], staging=f"{target}_staging")


# -------------------------------------------------------------- SQL oracles

_OBJ = "CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END"
_INT_FIELD = (
    "CASE WHEN json_type(line, '$.{k}') IN ('BIGINT', 'UBIGINT') "
    "THEN TRY_CAST(json_extract(line, '$.{k}') AS BIGINT) END"
)
_STR_FIELD = "json_extract_string(line, '$.{k}')"


def _objects_sql(kind: str, cols: str) -> str:
    return (
        f"SELECT {cols} FROM json_lines "
        f"WHERE starts_with(file_name, '{kind}/') AND {_OBJ}"
    )


JSON_CORRUPT_LINES_SQL = f"""
SELECT line_id, file_name, line_no, line FROM json_lines
WHERE NOT coalesce({_OBJ}, false)
"""

JSON_FIELD_INVENTORY_SQL = f"""
WITH o AS (SELECT split_part(file_name, '/', 1) AS kind, line FROM json_lines WHERE {_OBJ})
SELECT kind, key AS field,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'integer' WHEN type = 'DOUBLE' THEN 'fraction'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS value_type,
       count(*) AS n_lines
FROM o, json_each(o.line) GROUP BY ALL
"""

UNMATCHED_SCORE_NAMES_SQL = """
SELECT s.name, count(*) AS n_scores,
       coalesce((SELECT list(DISTINCT i.name ORDER BY i.name) FROM student_infos i
                 WHERE lower(trim(i.name, ' ')) = lower(trim(s.name, ' '))), []) AS candidates
FROM student_scores s WHERE s.name NOT IN (SELECT name FROM student_infos) GROUP BY s.name
"""

STUDENT_REPORT_CARDS_SQL = """
WITH v AS (
  SELECT *, lag(score) OVER w AS before, row_number() OVER (PARTITION BY name, subject ORDER BY taken_at DESC, score_id DESC) AS nth
  FROM student_scores WHERE score BETWEEN 0 AND 100 WINDOW w AS (PARTITION BY name, subject ORDER BY taken_at, score_id)
)
SELECT name, subject, score, score - before AS change,
       rank() OVER (PARTITION BY subject ORDER BY score DESC) AS place, count(*) OVER (PARTITION BY subject) AS n_students
FROM v WHERE nth = 1
"""

STUDENT_INFOS_FROM_JSON_STRINGS_SQL = _objects_sql(
    "student_infos", f"{_STR_FIELD.format(k='name')} AS name, {_INT_FIELD.format(k='age')} AS age"
)

STUDENTS_BY_AGE_SQL = f"""
WITH s AS ({_objects_sql("students", _INT_FIELD.format(k='age') + " AS age")})
SELECT age, count(*) AS count FROM s GROUP BY age
"""

ADULT_STUDENTS_JSON_SQL = f"""
WITH s AS ({_objects_sql(
    "students", f"{_STR_FIELD.format(k='name')} AS name, {_INT_FIELD.format(k='age')} AS age")})
SELECT name, age, age + 1 AS age_next_year FROM s WHERE age > 18
"""

PEOPLE_JSON_TO_PARQUET_SQL = _objects_sql("people", f"{_STR_FIELD.format(k='name')} AS name")

APPEND_PEOPLE_JSON_SQL = f"""
WITH p AS ({_objects_sql("people", f'''{_STR_FIELD.format(k='name')} AS name,
    {_INT_FIELD.format(k='age')} AS age,
    CASE WHEN json_type(line, '$.tags') = 'ARRAY'
         THEN CAST(json_extract(line, '$.tags') AS VARCHAR[]) END AS tags''')})
SELECT * FROM p UNION ALL SELECT * FROM p
"""

QUALIFY_STUDENTS_JSON_SQL = f"""
WITH s AS ({_objects_sql(
    "student_scores",
    f"{_STR_FIELD.format(k='name')} AS name, {_INT_FIELD.format(k='score')} AS score")}),
i AS ({_objects_sql(
    "student_infos",
    f"{_STR_FIELD.format(k='name')} AS name, {_INT_FIELD.format(k='age')} AS age")})
SELECT s.name, s.score, i.age FROM s JOIN i ON s.name = i.name WHERE s.score >= 80
"""

BEST_SCORE_PER_STUDENT_SQL = """
SELECT name, max(score) AS best_score, count(*) AS n_scores FROM student_scores GROUP BY name
"""

STUDENT_SCORE_COGROUP_SQL = """
WITH a AS (SELECT name, list(age ORDER BY age NULLS FIRST) AS ages
           FROM student_infos GROUP BY name),
s AS (SELECT name, list(score ORDER BY score NULLS FIRST) AS scores
      FROM student_scores GROUP BY name)
SELECT coalesce(a.name, s.name) AS name, coalesce(a.ages, []::INTEGER[]) AS ages,
       coalesce(s.scores, []::INTEGER[]) AS scores
FROM a FULL OUTER JOIN s ON a.name = s.name
"""

STUDENT_FIELD_LOOKUP_SQL = """
SELECT MAP {'name': name, 'age': CAST(age AS VARCHAR)} AS fields,
       CAST(age AS VARCHAR) AS age_text
FROM student_infos
"""

STUDENT_NAME_LENGTH_SQL = r"""
SELECT name, CAST(length(regexp_replace(name, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS INTEGER)
       AS name_length
FROM student_infos
"""

STUDENT_NAME_COUNT_SQL = """
SELECT name, CAST(count(*) AS INTEGER) AS count FROM student_infos GROUP BY name
"""

QUALIFY_STUDENTS_CATALOG_SQL = """
SELECT i.name, i.age, s.score FROM student_infos i JOIN student_scores s ON i.name = s.name
WHERE s.score >= 80
"""
