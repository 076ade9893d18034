"""Running word counts over note lines arriving as a stream.

The counting is the batch word count of ``tessera.plans.notes`` applied to a
streaming frame. The running counts live in the checkpointed state store; in
``update`` mode each micro-batch emits the words whose counts changed, with
their full running count, into its own batch folder. The current table is
each word's row from the latest batch that emitted it, so a restart from the
checkpoint neither loses nor recounts lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.notes import count_words
from tessera.session import scratch_path, use_utc
from tessera.streaming.common import latest_per_key, read_batches, run_to_end, write_each_batch
from tessera.tables import table_stream

NOTE_SCHEMA = T.StructType(
    [
        T.StructField("note_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def start_word_count(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    counts = count_words(lines.select("line"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_each_batch(out_dir))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out_dir), ["word"]).select("word", "n")


def note_stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the note lines of ``data_dir`` through the running word count; return the final counts."""
    use_utc(spark)
    out_dir = scratch_path(spark, "note-word-stream")
    lines = table_stream(spark, data_dir, "note_lines", NOTE_SCHEMA)
    run_to_end(start_word_count(lines, f"{out_dir}/counts", f"{out_dir}/_checkpoint"))
    return current_counts(spark, f"{out_dir}/counts")
