"""Word and line statistics over lines of plain-text files.

Words are the fields of a line split on the single space U+0020 the way
Java's ``String.split`` does it: leading and inner empty fields stay (a
double space yields the empty word), trailing ones are dropped, an empty line
is the one word ``""`` and a line of spaces has no words.  Case, punctuation,
tabs, carriage returns and all Unicode are kept as they are.

Counting is a built-in aggregate, so frequent words such as "the" are
combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.text import java_split, utf16_length
from logtally.operators.aggregates import count_by_key
from logtally.operators.ranking import top_rows_per_group, with_position
from logtally.sources.tables import read_table

WORD_SEP = " "


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Text lines with their declared schema."""
    return read_table(spark, root, "text_lines")


def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per token: ``line_id``, 1-based ``position`` and ``token``."""
    exploded = lines.select("line_id", F.posexplode(java_split(F.col("line"), WORD_SEP)))
    return exploded.select(
        "line_id", (F.col("pos") + 1).cast("int").alias("position"), F.col("col").alias("token")
    )


def words(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per word occurrence, with the ``keep`` columns alongside."""
    return lines.select(*keep, F.explode(java_split(F.col("line"), WORD_SEP)).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct word."""
    return count_by_key(words(lines), ["word"], "count")


def sorted_word_count(lines: DataFrame) -> DataFrame:
    """Word counts with the 1-based rank by count descending, then word."""
    counts = word_count(lines)
    ranked = with_position(counts, [F.col("count").desc(), F.col("word").asc()], "rank")
    return ranked.select("word", "count", "rank")


def top_words_per_file(lines: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most frequent words of each file, ties by word."""
    counts = count_by_key(words(lines, "file_name"), ["file_name", "word"], "count")
    top = top_rows_per_group(
        counts, ["file_name"], [F.col("count").desc(), F.col("word").asc()], n, "rank"
    )
    return top.select("file_name", "word", "count", F.col("rank").cast("int").alias("rank"))


def line_frequency(lines: DataFrame) -> DataFrame:
    """How many rows hold each distinct line, compared exactly."""
    return count_by_key(lines.select("line"), ["line"], "count")


def total_characters(lines: DataFrame) -> DataFrame:
    """Sum of line lengths in UTF-16 code units, as one row."""
    return lines.agg(
        F.coalesce(F.sum(utf16_length(F.col("line"))), F.lit(0)).cast("bigint").alias("total_chars")
    )


def cached_line_count(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Count the lines twice, the second count served from the retained scan.

    The retained copy spills to disk rather than failing when it does not
    fit in memory, and a lost block is rebuilt from the scan.  It is
    released before returning.
    """
    kept = lines.select("line_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = kept.count()
        second = kept.count()
    finally:
        kept.unpersist()
    return spark.createDataFrame(
        [(first, second)], "first_count BIGINT, second_count BIGINT"
    )


def run_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every space-separated word over all text lines."""
    return word_count(text_lines(spark, root))


def run_sorted_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts with their rank, most frequent first, ties by word."""
    return sorted_word_count(text_lines(spark, root))


def run_top_words_per_file(spark: SparkSession, root: str) -> DataFrame:
    """The three most frequent words of each text file."""
    return top_words_per_file(text_lines(spark, root))


def run_line_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How many rows hold each distinct line."""
    return line_frequency(text_lines(spark, root))


def run_line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per space-separated token of every line, with its position."""
    return line_tokens(text_lines(spark, root))


def run_total_characters(spark: SparkSession, root: str) -> DataFrame:
    """Total UTF-16 length of all text lines."""
    return total_characters(text_lines(spark, root))


def run_cached_line_count(spark: SparkSession, root: str) -> DataFrame:
    """Count the text lines twice from one retained scan."""
    return cached_line_count(spark, text_lines(spark, root))


# Java-style split of text_lines.line on one space, as a list expression.
_SPLIT_SQL = """CASE WHEN line = '' THEN ['']
            WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END"""

LINE_TOKENS_SQL = f"""
WITH t AS (SELECT line_id, {_SPLIT_SQL} AS toks FROM text_lines)
SELECT line_id, CAST(i AS INTEGER) AS position, toks[i] AS token
FROM t, LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS i)
"""

WORD_COUNT_SQL = f"""
WITH w AS (SELECT unnest({_SPLIT_SQL}) AS word FROM text_lines)
SELECT word, count(*) AS count FROM w GROUP BY word
"""

SORTED_WORD_COUNT_SQL = f"""
WITH w AS (SELECT unnest({_SPLIT_SQL}) AS word FROM text_lines),
c AS (SELECT word, count(*) AS count FROM w GROUP BY word)
SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS rank FROM c
"""

TOP_WORDS_PER_FILE_SQL = f"""
WITH w AS (SELECT file_name, unnest({_SPLIT_SQL}) AS word FROM text_lines),
c AS (SELECT file_name, word, count(*) AS count FROM w GROUP BY file_name, word),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY count DESC, word) AS rn
      FROM c)
SELECT file_name, word, count, CAST(rn AS INTEGER) AS rank FROM r WHERE rn <= 3
"""

LINE_FREQUENCY_SQL = "SELECT line, count(*) AS count FROM text_lines GROUP BY line"

TOTAL_CHARACTERS_SQL = r"""
SELECT CAST(coalesce(sum(length(regexp_replace(line, '[\x{10000}-\x{10FFFF}]', 'xx', 'g'))), 0)
            AS BIGINT) AS total_chars
FROM text_lines
"""

CACHED_LINE_COUNT_SQL = """
SELECT count(*) AS first_count, count(*) AS second_count FROM text_lines
"""
