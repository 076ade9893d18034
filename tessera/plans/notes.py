"""Jobs over member notes: word counts, line statistics, sentences, copies, sampling.

Notes are stored one line per row (``note_id``, ``line_no``, ``author_id``,
``line``). Words are runs of characters between ASCII whitespace, with case and
punctuation kept. Counting is a partial-then-final aggregation, so frequent
words are combined on the map side and the shuffle carries one row per word
and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import ascii_lower, code_points, sentences, word_tokens
from tessera.operators.ranking import top_n
from tessera.operators.sampling import keyed_sample
from tessera.tables import read_table


def count_words(lines: DataFrame, column: str = "line") -> DataFrame:
    """One row per distinct word of ``column``: ``word`` and ``n`` (its occurrences)."""
    words = lines.select(F.explode(word_tokens(column)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def note_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every whitespace-separated word over all note lines."""
    return count_words(read_table(spark, data_dir, "note_lines", "line"))


NOTE_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM note_lines)
WHERE word <> ''
GROUP BY word
"""


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code point order, with a 1-based rank."""
    ranked = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    order = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "word", "n")


def note_top_words_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent words in the notes (the flagship report)."""
    return top_words(note_word_count(spark, data_dir), 20)


NOTE_TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({NOTE_WORD_COUNT_SQL}) c
ORDER BY n DESC, word
LIMIT 20
"""


def note_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per note: author, lines, blank lines, words and characters."""
    lines = read_table(spark, data_dir, "note_lines", "note_id", "author_id", "line")
    # The size of a null array is null or -1, as the session's ANSI setting has it.
    words = F.when(F.col("line").isNotNull(), F.size(word_tokens("line"))).otherwise(0)
    per_line = lines.select(
        "note_id",
        "author_id",
        words.alias("words"),
        F.coalesce(code_points("line"), F.lit(0)).alias("chars"),
    )
    return per_line.groupBy("note_id").agg(
        F.first("author_id").alias("author_id"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("words") == 0, 1)).alias("blank_lines"),
        F.sum("words").cast("bigint").alias("words"),
        F.sum("chars").cast("bigint").alias("chars"),
    )


NOTE_LINE_STATS_SQL = r"""
WITH l AS (
  SELECT note_id, author_id, line,
         coalesce(len(list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda x: x <> '')), 0) AS words,
         coalesce(length(line), 0) AS chars
  FROM note_lines)
SELECT note_id, min(author_id) AS author_id, count(*) AS lines,
       count(*) FILTER (WHERE words = 0) AS blank_lines,
       CAST(sum(words) AS BIGINT) AS words, CAST(sum(chars) AS BIGINT) AS chars
FROM l GROUP BY note_id
"""


def repeated_note_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts (with at least one word) that occur in two or more distinct notes."""
    lines = read_table(spark, data_dir, "note_lines", "note_id", "line")
    worded = lines.filter(F.size(word_tokens("line")) > 0)
    # Pre-aggregate to (line, note) before counting notes per line.
    per_note = worded.groupBy("line", "note_id").agg(F.count(F.lit(1)).alias("k"))
    return (
        per_note.groupBy("line")
        .agg(F.count(F.lit(1)).alias("notes"), F.sum("k").cast("bigint").alias("occurrences"))
        .filter(F.col("notes") >= 2)
    )


REPEATED_NOTE_LINES_SQL = r"""
SELECT line, count(DISTINCT note_id) AS notes, count(*) AS occurrences
FROM note_lines
WHERE line IS NOT NULL
  AND len(list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda x: x <> '')) > 0
GROUP BY line
HAVING count(DISTINCT note_id) >= 2
"""


def note_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per sentence of every note line, with its 1-based position."""
    lines = read_table(spark, data_dir, "note_lines", "note_id", "line_no", "line")
    exploded = lines.select("note_id", "line_no", F.posexplode(sentences("line")).alias("p", "sentence"))
    return exploded.select("note_id", "line_no", (F.col("p") + 1).cast("int").alias("pos"), "sentence")


def note_lines_keyed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines of a repeatable one-in-ten sample of notes chosen by note id."""
    lines = read_table(spark, data_dir, "note_lines")
    return keyed_sample(lines, "note_id", percent=10)


NOTE_LINES_KEYED_SAMPLE_SQL = """
SELECT note_id, line_no, author_id, line FROM note_lines
WHERE ('x' || substr(md5(CAST(note_id AS VARCHAR)), 1, 8))::BIT::UBIGINT % 100 < 10
"""


def telling_words(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` words of each note with the highest tf-idf score.

    Words are runs of letters, marks and numbers with ASCII letters in lower
    case. Counts are combined before every shuffle; a word that most notes hold
    is one row per note in the join, which adaptive execution splits.
    """
    words = F.regexp_extract_all(ascii_lower("line"), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    counts = lines.select("note_id", F.explode(words).alias("word")).groupBy("note_id", "word").agg(F.count(F.lit(1)).alias("n"))
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_notes"))
    notes = lines.select(F.count_distinct("note_id")).scalar()
    score = F.round(F.col("n") * F.log((notes + F.lit(1)) / (F.col("_notes") + F.lit(1))), 6)
    scored = counts.join(holding, "word").select("note_id", "word", "n", score.alias("score"))
    best = top_n(scored, ["note_id"], [F.col("score").desc(), F.col("word").asc()], k)
    return best.select("note_id", "rank", "word", "n", "score")


def note_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five words that best tell each note from the others."""
    return telling_words(read_table(spark, data_dir, "note_lines", "note_id", "line"), k)


NOTE_KEYWORDS_SQL = r"""
WITH w AS (SELECT note_id, unnest(regexp_extract_all(
             translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\p{L}\p{M}\p{N}]+')) AS word
           FROM note_lines),
c AS (SELECT note_id, word, count(*) AS n FROM w GROUP BY ALL),
d AS (SELECT word, count(*) AS m FROM c GROUP BY word),
s AS (SELECT note_id, word, n, round(n * ln(((SELECT count(DISTINCT note_id) FROM note_lines) + 1) / (m + 1)), 6) AS score
      FROM c JOIN d USING (word)),
r AS (SELECT *, row_number() OVER (PARTITION BY note_id ORDER BY score DESC, word) AS rank FROM s)
SELECT note_id, CAST(rank AS INTEGER) AS rank, word, n, score FROM r WHERE rank <= 5
"""
