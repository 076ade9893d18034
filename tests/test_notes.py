from pyspark.sql import functions as F

from tessera.plans import notes
from tests.compare import assert_same_rows, duck_frame, spark_frame


def test_word_count_matches_sql(spark, sf01):
    assert_same_rows(spark_frame(notes.note_word_count(spark, sf01)), duck_frame(notes.NOTE_WORD_COUNT_SQL, sf01))


def test_word_count_sum_is_token_count(spark, odd):
    lines = spark.read.parquet(f"{odd}/note_lines.parquet")
    total = lines.select(F.sum(F.size(F.filter(F.split("line", "[ \t\n\r\f]+"), lambda t: t != "")))).first()[0]
    counted = notes.note_word_count(spark, odd).agg(F.sum("n")).first()[0]
    assert counted == total


def test_word_rules_on_built_rows(spark):
    rows = [("to be or",), ("not  to\tbe",), ("To be,",), ("",), (None,), ("a\u3000b c\u00a0d",)]
    df = spark.createDataFrame(rows, "line string")
    got = {r["word"]: r["n"] for r in notes.count_words(df).collect()}
    assert got == {"to": 2, "be": 2, "or": 1, "not": 1, "To": 1, "be,": 1, "a\u3000b": 1, "c\u00a0d": 1}


def test_top_words(spark, sf01):
    assert_same_rows(spark_frame(notes.note_top_words_entry(spark, sf01)), duck_frame(notes.NOTE_TOP_WORDS_SQL, sf01))


def test_line_stats(spark, odd):
    assert_same_rows(spark_frame(notes.note_line_stats(spark, odd)), duck_frame(notes.NOTE_LINE_STATS_SQL, odd))


def test_repeated_lines(spark, odd):
    assert_same_rows(
        spark_frame(notes.repeated_note_lines(spark, odd)), duck_frame(notes.REPEATED_NOTE_LINES_SQL, odd)
    )


def test_keyed_sample(spark, sf01):
    got = spark_frame(notes.note_lines_keyed_sample(spark, sf01))
    assert_same_rows(got, duck_frame(notes.NOTE_LINES_KEYED_SAMPLE_SQL, sf01))
    assert len(got) > 0


def test_sentences_on_built_rows(spark):
    df = spark.createDataFrame(
        [(1, 1, " Hi there. How? \u3000ok。 next！ tail "), (1, 2, None), (1, 3, "  . "), (2, 1, "no mark")],
        "note_id bigint, line_no int, line string",
    )
    from tessera.functions.text import sentences

    out = df.select("note_id", "line_no", F.posexplode(sentences("line"))).collect()
    got = [(r[0], r[1], r[2] + 1, r[3]) for r in out]
    assert got == [
        (1, 1, 1, "Hi there."),
        (1, 1, 2, "How?"),
        (1, 1, 3, "ok。"),
        (1, 1, 4, "next！"),
        (1, 1, 5, "tail"),
        (1, 3, 1, "."),
        (2, 1, 1, "no mark"),
    ]


def test_command_line_runner(spark, sf001, capsys, tmp_path):
    from tessera.jobs import main

    main(["note_top_words", sf001, "--show", "3"])
    assert "rank" in capsys.readouterr().out
    out = str(tmp_path / "top")
    main(["note_top_words", sf001, "--out", out])
    assert spark.read.parquet(out).count() == 20


def test_keywords(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_same_rows(spark_frame(notes.note_keywords(spark, folder)), duck_frame(notes.NOTE_KEYWORDS_SQL, folder))
