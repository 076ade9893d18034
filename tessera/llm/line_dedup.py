"""Removal of repeated passages, found as windows of three consecutive lines.

Every window of three lines is hashed where it stands, and only the hashes
travel: one aggregation finds the windows that occur more than once and the
first place of each. All other occurrences are later copies; the lines they
cover, overlapping windows merged, are cut from their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root
from tessera.tables import read_table

#: Lines in a window.
WINDOW = 3
_HAS_TEXT = r"\S"


def _windows(text: Column) -> Column:
    """Each window of the lines that hold text: its two hashes and its first and last line number.

    Lines without text are skipped over, so blank lines between paragraphs do
    not hide a copy. A text with fewer lines is one window.
    """
    numbered = F.transform(F.split(text, "\n", -1), lambda line, i: F.struct(line.alias("line"), i.alias("at")))
    # A one-element array passes through the lambda below, which computes the lines once for all their uses.
    lines = F.array(F.filter(numbered, lambda x: x["line"].rlike(_HAS_TEXT)))

    def cut(x: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(x) - (WINDOW - 1), F.lit(1)))

        def window(i: Column) -> Column:
            part = F.slice(x, i, F.lit(WINDOW))
            own = F.transform(part, lambda y: y["line"])
            return F.struct(
                F.xxhash64(own).alias("h1"),
                F.xxhash64(F.lit("second"), own).alias("h2"),
                F.element_at(part, 1)["at"].alias("first"),
                F.element_at(part, -1)["at"].alias("last"),
            )

        return F.when(F.size(x) > 0, F.transform(starts, window))

    return F.element_at(F.transform(lines, cut), 1)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Where later copies stand: ``doc_id`` and ``spans``, the line numbers (from 0) each copy covers.

    The first occurrence is the one with the smallest document id and, in a
    document, the smallest line number.
    """
    checkpoint_root(docs.sparkSession)
    places = docs.select("doc_id", F.explode(_windows(F.col("text"))).alias("w")).select(
        "doc_id", "w.h1", "w.h2", "w.first", "w.last"
    )
    place = F.struct("doc_id", "first")
    counted = places.groupBy("h1", "h2").agg(F.min(place).alias("original"), F.count(F.lit(1)).alias("n"))
    # Written out, so that both sides of the join below are plain shuffles and a window with very many
    # copies can be split over tasks.
    repeated = counted.filter("n > 1").drop("n").checkpoint()
    later = places.join(repeated, ["h1", "h2"]).filter(place > F.col("original"))
    return later.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Cut every later copy of a three-line passage; add ``lines_removed``.

    No line is lost altogether: the first occurrence of each line stays. Blank
    lines inside a copy go with it. A document that consists of copies alone
    keeps an empty text. Null and empty texts pass unchanged, and so do all
    other columns; a column named ``lines_removed`` is replaced.
    """
    spans = repeated_spans(docs.select("doc_id", "text")).select(F.col("doc_id").alias("_doc"), F.col("spans").alias("_spans"))
    marked = docs.join(spans, docs["doc_id"] == F.col("_doc"), "left")
    covered = F.array_distinct(F.flatten(F.transform("_spans", lambda s: F.sequence(s["first"], s["last"]))))
    lines = F.split("text", "\n", -1)
    # Covered line numbers as the gaps between them: what stays is read in slices, not line by line.
    stops = F.array_sort(F.concat(F.array(F.lit(-1)), F.col("_covered"), F.array(F.size("_lines"))))
    gaps = F.zip_with(
        F.slice("_stops", F.lit(1), F.size("_stops") - 1),
        F.slice("_stops", F.lit(2), F.size("_stops") - 1),
        lambda a, b: F.slice("_lines", a + 2, b - a - 1),
    )
    cut = (
        marked.withColumn("_covered", covered)
        .withColumn("_lines", F.when(F.col("_doc").isNotNull(), lines))
        .withColumn("_stops", stops)
    )
    kept = F.when(F.col("_doc").isNotNull(), F.array_join(F.flatten(gaps), "\n")).otherwise(F.col("text"))
    removed = F.when(F.col("_doc").isNotNull(), F.size("_covered")).otherwise(0)
    return cut.withColumn("text", kept).withColumn("lines_removed", removed.cast("long")).drop(
        "_doc", "_spans", "_covered", "_lines", "_stops"
    )


def drop_copied_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without later copies; documents that held nothing else go. Columns stay as they are."""
    packed = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_all"))
    left = dedup_lines(packed).filter((F.col("lines_removed") == 0) | F.col("text").rlike(_HAS_TEXT))
    cut = F.col("_all").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withField("n_chars", F.when(F.col("lines_removed") > 0, length).otherwise(F.col("_all.n_chars")))
    return left.select(cut.alias("_all")).select("_all.*")


def documents_without_copied_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text after removal and the number of lines removed."""
    return dedup_lines(read_table(spark, data_dir, "documents", "doc_id", "text"))
