"""Text features for reviews and a user-written pipeline stage that cleans comments.

Review text mixes spaced Latin words with unspaced CJK runs, so a comment's
tokens are its whitespace-separated words plus each of its characters.
``CommentCleaner`` is a custom ``Transformer`` that can be saved and loaded
with the rest of a fitted pipeline; its work is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import ascii_lower, word_tokens


def text_tokens(text: Column) -> Column:
    """Words (split on ASCII whitespace) followed by every non-space character."""
    chars = F.filter(F.split(text, ""), lambda c: ~c.rlike("^\\s$") & (c != F.lit("")))
    return F.concat(F.coalesce(word_tokens(text), F.array().cast("array<string>")), F.coalesce(chars, F.array().cast("array<string>")))


def clean_comment(text: Column) -> Column:
    """Lower-case ASCII letters and turn ideographic (U+3000) and no-break (U+00A0) spaces into spaces."""
    return F.translate(ascii_lower(text), "\u3000\u00a0", "  ")


class CommentCleaner(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Clean a comment column and emit its tokens; persists with the pipeline it belongs to."""

    @keyword_only
    def __init__(self, inputCol: str = "comment", outputCol: str = "tokens"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cleaned = clean_comment(F.col(self.getInputCol()))
        return dataset.withColumn(self.getOutputCol(), text_tokens(cleaned))
