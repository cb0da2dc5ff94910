"""Help for the search box: keywords put right, and the text files that answer them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.operators.ranking import top_rows_per_group, with_position
from logtally.plans.search import search_log
from logtally.plans.text import text_lines

SPACE = r"\p{IsWhite_Space}"
MIN_LENGTH = 5  # shorter keywords have too many neighbours to tell a slip from another word
MORE_USERS = 10  # a correction has at least so many times the users of the slip
WORD = r"[\p{L}\p{M}\p{Nd}]+"  # letters, marks and decimal digits


def typed_keyword(keyword: Column) -> Column:
    """The keyword in lower case without the white space around it."""
    # White space inside is not tried from each of its characters, which would take its length squared.
    return F.lower(F.regexp_replace(keyword, rf"\A{SPACE}+|(?<!{SPACE}){SPACE}+\z", ""))


def slip_forms(keyword: Column) -> Column:
    """Digests that two keywords share exactly if one slip of the keyboard turns one into the other.

    - Without the character at i, noted with i: shared by keywords that differ in that character.
    - With the characters at i and i+1 in order, noted with i: shared if these are swapped.
    - Whole, and without any one character: a whole keyword meets those with one more.

    ``side`` is 1 for whole keywords and 2 for shortened ones, which only meet the other side.
    """
    def form(side: int, *parts: Column) -> Column:
        return F.struct(F.unhex(F.md5(F.concat(*parts))).alias("form"), F.lit(side).alias("side"))

    def before(i: Column) -> Column:
        return F.substring(keyword, F.lit(1), i - 1)

    def char(i: Column) -> Column:
        return F.substring(keyword, i, F.lit(1))

    def after(i: Column) -> Column:
        return F.substring(keyword, i + 1, F.char_length(keyword))

    def noted(mark: str, i: Column) -> Column:
        return F.concat(F.lit(mark), i.cast("string"), F.lit(":"))

    places = F.sequence(F.lit(1), F.char_length(keyword))
    swaps = F.sequence(F.lit(1), F.char_length(keyword) - 1)
    return F.concat(
        F.array(form(1, F.lit("-"), keyword)),
        F.transform(places, lambda i: form(2, F.lit("-"), before(i), after(i))),
        F.transform(places, lambda i: form(0, noted("=", i), before(i), after(i))),
        F.transform(swaps, lambda i: form(
            0, noted("~", i), before(i), F.least(char(i), char(i + 1)), F.greatest(char(i), char(i + 1)), after(i + 1)
        )),
    )


def with_neighbours(keywords: DataFrame) -> DataFrame:
    """The keywords that may be one slip away from one with far more or far fewer users.

    A slip leaves the first or the second half of a keyword as it was.  So a keyword needs to be
    looked at only if its half stands in another one of nearly the same length.
    """
    def half(shorter: Column, side: str) -> Column:
        size = F.floor((shorter - 1) / 2).cast("int")
        text = F.left("keyword", size) if side == "first" else F.right("keyword", size)
        return F.xxhash64(shorter, F.lit(side), text)

    length = F.char_length("keyword")
    halves = keywords.select("place", "n_users", F.explode(F.array(*[
        half(shorter, side) for shorter in (length, length - 1) for side in ("first", "last")
    ])).alias("half"))
    spread = halves.groupBy("half").agg(F.max("n_users").alias("most"), F.min("n_users").alias("least")).where(
        F.col("most") >= MORE_USERS * F.col("least")
    )
    far = (F.col("most") >= MORE_USERS * F.col("n_users")) | (F.col("n_users") >= MORE_USERS * F.col("least"))
    return keywords.join(halves.join(spread, "half").where(far).select("place"), "place", "left_semi")


def spelling_corrections(log: DataFrame) -> DataFrame:
    """Keywords one slip away from a far more popular one, with the most popular of these.

    Keywords are numbered by popularity, so the best correction is the lowest number among those
    that share a form, and neighbours are never paired.  A form is shared by at most as many keywords
    as there are characters to put in one place, whatever the size of the log.
    """
    typed = log.where("keyword IS NOT NULL AND user_id IS NOT NULL").select(
        typed_keyword(F.col("keyword")).alias("keyword"), "user_id"
    )
    users = typed.where(F.char_length("keyword") >= MIN_LENGTH).distinct().groupBy("keyword").agg(
        F.count(F.lit(1)).alias("n_users")
    )
    numbered = with_position(users, [F.desc("n_users"), F.asc("keyword")], "place")
    forms = with_neighbours(numbered).select("place", "n_users", F.explode(slip_forms(F.col("keyword"))).alias("f")).select(
        "place", "n_users", "f.form", "f.side"
    )
    row, shared = F.struct("place", "n_users"), Window.partitionBy("form")
    best = (
        F.when(F.col("side") == 1, F.min(F.when(F.col("side") == 2, row)).over(shared))
        .when(F.col("side") == 2, F.min(F.when(F.col("side") == 1, row)).over(shared))
        .otherwise(F.min(row).over(shared))
    )
    slips = forms.withColumn("best", best).where(F.col("best.n_users") >= MORE_USERS * F.col("n_users"))
    meant = slips.groupBy("place").agg(F.min("best.place").alias("meant"))
    right = numbered.select(
        F.col("place").alias("meant"), F.col("keyword").alias("correction"), F.col("n_users").alias("correction_users")
    )
    return numbered.join(meant, "place").join(right, "meant").select(
        "keyword", "n_users", "correction", "correction_users"
    )


def run_keyword_spelling_corrections(spark: SparkSession, root: str) -> DataFrame:
    """For each keyword that looks like a typing slip, the keyword that was probably meant."""
    return spelling_corrections(search_log(spark, root))


def distinct_words(text: Column) -> Column:
    """The sorted distinct words of a text in lower case."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))))


def text_lookup(log: DataFrame, lines: DataFrame, n: int = 3) -> DataFrame:
    """For every keyword, the ``n`` files with most lines that hold all its words.

    Lines are looked up by the rarest word of a keyword only, then checked for the others.
    Keywords with the same words are looked up once, and lines of a file with the same words
    are one entry.  A keyword without an answer has one row without a file; one without
    a word has none.
    """
    keywords = log.where("keyword IS NOT NULL").select("keyword").distinct().withColumn(
        "asked", distinct_words(F.col("keyword"))
    ).where(F.size("asked") > 0)
    entries = lines.select("line_id", "file_name", distinct_words(F.col("line")).alias("words")).groupBy(
        "file_name", "words"
    ).agg(F.min("line_id").alias("entry"), F.count(F.lit(1)).alias("n"))
    places = entries.select("entry", F.explode("words").alias("word"))
    spread = places.groupBy("word").agg(F.count(F.lit(1)).alias("n_entries"))
    rarest = (
        keywords.select("asked").distinct().withColumn("word", F.explode("asked")).join(spread, "word", "left")
        .groupBy("asked").agg(F.min(F.struct(F.coalesce("n_entries", F.lit(0)).alias("n"), "word")).alias("r"))
        .where("r.n > 0").select("asked", F.col("r.word").alias("word"))
    )
    found = places.join(rarest, "word").select("entry", "asked").join(entries, "entry").where(
        F.size(F.array_except("asked", "words")) == 0
    )
    counts = found.groupBy("asked", "file_name").agg(F.sum("n").alias("n_lines"))
    top = top_rows_per_group(counts, ["asked"], [F.desc("n_lines"), F.asc("file_name")], n, "rank")
    return keywords.join(top, "asked", "left").select(
        "keyword", F.coalesce("rank", F.lit(1)).alias("rank"), "file_name", F.coalesce("n_lines", F.lit(0)).alias("n_lines")
    )


def run_keyword_text_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The three text files that answer each searched keyword best."""
    return text_lookup(search_log(spark, root), text_lines(spark, root))


KEYWORD_SPELLING_CORRECTIONS_SQL = r"""
WITH t AS (
  SELECT DISTINCT user_id, lower(regexp_replace(keyword, '^{ws}+|{ws}+$', '', 'g')) AS k
  FROM search_log WHERE keyword IS NOT NULL AND user_id IS NOT NULL
), u AS (SELECT k, length(k) AS len, count(*) AS n FROM t WHERE length(k) >= 5 GROUP BY k),
pairs AS (SELECT a.k AS a, a.n AS an, b.k AS b, b.n AS bn, unnest(range(a.len + 1)) AS i
          FROM u a JOIN u b ON b.n >= 10 * a.n AND abs(a.len - b.len) <= 1)
SELECT a AS keyword, any_value(an) AS n_users, arg_min(b, (-bn, b)) AS correction, max(bn) AS correction_users
FROM pairs
WHERE a[:i] = b[:i] AND (
  a[i+2:] = b[i+2:] AND length(a) = length(b) OR a[i+2:] = b[i+1:] AND length(a) > length(b)
  OR a[i+1:] = b[i+2:] AND length(a) < length(b)
  OR a[i+3:] = b[i+3:] AND a[i+1] = b[i+2] AND a[i+2] = b[i+1] AND length(a) = length(b))
GROUP BY a
""".replace("{ws}", r"[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

KEYWORD_TEXT_LOOKUP_SQL = r"""
WITH k AS (SELECT DISTINCT keyword, list_distinct(regexp_extract_all(lower(keyword), '[\p{L}\p{M}\p{Nd}]+')) AS asked
           FROM search_log WHERE keyword IS NOT NULL),
l AS (SELECT file_name, regexp_extract_all(lower(line), '[\p{L}\p{M}\p{Nd}]+') AS words FROM text_lines),
c AS (SELECT keyword, file_name, count(*) AS n_lines FROM k JOIN l ON list_has_all(words, asked)
      WHERE len(asked) > 0 GROUP BY ALL),
r AS (SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY n_lines DESC, file_name) AS rank, file_name, n_lines
      FROM c QUALIFY rank <= 3)
SELECT keyword, coalesce(rank, 1) AS rank, file_name, coalesce(n_lines, 0) AS n_lines
FROM k LEFT JOIN r USING (keyword) WHERE len(asked) > 0
"""
