"""Column expressions for text: tokens, blanks, scripts, sentences, title decoding.

Everything here builds built-in Spark expressions, so it runs inside
whole-stage code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace that separates words: space, tab, line feed, carriage return, form feed.
ASCII_SPACE = " \t\n\r\f"
# Space-like characters that are not word separators but count as blank:
# ideographic space (U+3000) and no-break space (U+00A0).
WIDE_SPACE = "\u3000\u00a0"

WORD_SPLIT = "[ \t\n\r\f]+"
BLANK_CLASS = "[ \t\n\r\f\u3000\u00a0]"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(c: str | Column) -> Column:
    """Array of the words of a text: split on runs of ASCII whitespace, empties dropped.

    Case, punctuation and every other character (U+3000 and U+00A0 included)
    stay inside the word. A null text gives a null array, hence no words.
    """
    return F.filter(F.split(col_of(c), WORD_SPLIT), lambda t: t != F.lit(""))


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only; every other character is kept."""
    return F.translate(col_of(c), UPPER, LOWER)


def has_content(c: str | Column) -> Column:
    """True when the text holds a character other than ASCII whitespace, U+3000 or U+00A0."""
    return F.coalesce(col_of(c).rlike(f"[^{ASCII_SPACE}{WIDE_SPACE}]"), F.lit(False))


def trim_blank(c: str | Column) -> Column:
    """Strip leading and trailing ASCII whitespace, U+3000 and U+00A0."""
    return F.regexp_replace(col_of(c), f"^{BLANK_CLASS}+|{BLANK_CLASS}+$", "")


def code_points(c: str | Column) -> Column:
    """Length in Unicode code points (Spark counts characters, not UTF-16 units)."""
    return F.char_length(col_of(c))


def writing_system(c: str | Column) -> Column:
    """'cjk', 'latin', 'mixed' or 'none' by CJK unified ideographs and ASCII letters."""
    text = col_of(c)
    cjk = text.rlike("[\u4e00-\u9fff]")
    latin = text.rlike("[A-Za-z]")
    return (
        F.when(cjk & latin, "mixed")
        .when(cjk, "cjk")
        .when(latin, "latin")
        .otherwise("none")
    )


# Marks that end a sentence: ASCII full stop, exclamation and question marks,
# and the ideographic full stop, fullwidth exclamation and question marks.
SENTENCE_END = ".!?\u3002\uff01\uff1f"


def sentences(c: str | Column) -> Column:
    """Array of the sentences of a text.

    The text is cut after every sentence-ending mark (the mark stays with its
    piece), the rest after the last mark is a piece too, each piece is trimmed
    of blanks and empty pieces are dropped.
    """
    pieces = F.split(col_of(c), f"(?<=[{SENTENCE_END}])")
    return F.filter(F.transform(pieces, trim_blank), lambda s: s != F.lit(""))


def percent_decode(c: str | Column) -> Column:
    """Decode %XX escapes as UTF-8; keep the text unchanged when that is impossible.

    ``try_url_decode`` returns null for a malformed escape. Invalid UTF-8 is
    detected by counting U+FFFD: the decoder writes one for every bad byte
    sequence, so the decoded text holds more of them than the raw text
    explains (literal U+FFFD plus escaped EF BF BD). '+' is protected first,
    because URL decoding would turn it into a space.
    """
    raw = col_of(c)
    decoded = F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))

    def count(text: Column, pattern: str) -> Column:
        return F.size(F.split(text, pattern)) - 1

    expected = count(F.concat(raw, F.lit(" ")), "\ufffd|%(?i:ef)%(?i:bf)%(?i:bd)")
    produced = count(F.concat(decoded, F.lit(" ")), "\ufffd")
    return F.when(decoded.isNotNull() & (produced == expected), decoded).otherwise(raw)
