"""Decoding, validating and encoding page-view messages.

Messages arrive in the row layout of Spark's Kafka source (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``).
Transport and decoding are kept apart: the same decoding runs on a batch read
of an exported log, on a file stream, or on ``readStream.format("kafka")``.

A record is valid when its value is UTF-8 text of a JSON object with integer
``req_id`` and ``client_id``, an ISO-8601 ``event_time`` carrying a zone,
non-empty text ``project`` and ``page``, and ``action`` one of view, search,
edit. ``bytes`` (integer) and ``agent`` (text) may be missing. Everything else
is quarantined with the reason it failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Explicit payload schema; the corrupt-record column catches type mismatches.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("req_id", T.LongType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("agent", T.StringType()),
        T.StructField("_corrupt", T.StringType()),
    ]
)

# Row layout of a message log as Spark's Kafka source produces it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

ACTIONS = ("view", "search", "edit")

DECODED_COLUMNS = (
    "topic",
    "partition",
    "offset",
    "broker_ts",
    "event_time",
    "req_id",
    "project",
    "page",
    "action",
    "client_id",
    "bytes",
    "agent",
)

RECORD_KEY = ("topic", "partition", "offset")

# ISO-8601 date-time with an explicit zone (Z or a numeric offset).
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)\z"


def _status(parsed: Column, event_ts: Column) -> Column:
    payload = parsed["p"]
    fields_ok = (
        payload["_corrupt"].isNull()
        & parsed["text_fields"]
        & payload["req_id"].isNotNull()
        & payload["client_id"].isNotNull()
        & event_ts.isNotNull()
        & (F.coalesce(F.length(payload["project"]), F.lit(0)) > 0)
        & (F.coalesce(F.length(payload["page"]), F.lit(0)) > 0)
        & payload["action"].isin(*ACTIONS)
    )
    return (
        F.when(parsed["null_value"], "null_value")
        .when(~parsed["is_text"], "not_json")
        .when(~parsed["is_object"], "not_json")
        .when(~F.coalesce(fields_ok, F.lit(False)), "bad_fields")
        .otherwise("valid")
    )


def _is_object(listed: Column, value: Column) -> Column:
    """Whether the listed text is one JSON object and nothing after it."""
    alone = F.try_variant_get(listed, "$[1]", "int") == 0
    return F.coalesce(alone & F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def _text_fields(value: Column) -> Column:
    """Whether project and page are JSON strings, and agent is one where it is given.

    Reading the fields as text alone would also take numbers and objects.
    """
    kinds = {f: F.schema_of_variant(F.try_variant_get(value, f"$.{f}", "variant")) for f in ("project", "page", "agent")}
    named = (kinds["project"] == "STRING") & (kinds["page"] == "STRING")
    return F.coalesce(named & F.coalesce(kinds["agent"].isin("STRING", "VOID"), F.lit(True)), F.lit(False))


def classify_messages(log: DataFrame) -> DataFrame:
    """Attach ``status`` (valid, null_value, not_json, bad_fields) and the decoded fields.

    Output columns: the decoded columns, ``status`` and the raw ``value``.
    Works on batch and streaming frames alike.

    The JSON parse, its first element and the text checks are each produced by
    a one-element ``explode``: what uses them then stays above the generator
    instead of being pushed below it with a copy of the parse, so each value is
    parsed once.
    """
    text = F.col("value").cast("string")
    # The parser ignores what follows a complete value. In a list with a closing 0, it cannot.
    listing = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    log = log.select("topic", "partition", "offset", "timestamp", "value", F.explode(F.array(listing)).alias("_listed"))
    element = F.explode(F.array(F.try_variant_get("_listed", "$[0]", "variant"))).alias("_element")
    log = log.select("*", element)
    listed, value = F.col("_listed"), F.col("_element")
    parsed = F.struct(
        text.isNull().alias("null_value"),
        F.coalesce(F.is_valid_utf8(text), F.lit(False)).alias("is_text"),
        _is_object(listed, value).alias("is_object"),
        _text_fields(value).alias("text_fields"),
        F.from_json(text, PAYLOAD_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"}).alias("p"),
    )
    staged = log.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("broker_ts"),
        "value",
        F.explode(F.array(parsed)).alias("_m"),
    )
    payload = F.col("_m.p")
    raw_time = payload["event_time"]
    event_ts = F.when(raw_time.rlike(ISO_WITH_ZONE), F.try_to_timestamp(raw_time))
    return staged.select(
        "topic",
        "partition",
        "offset",
        "broker_ts",
        event_ts.alias("event_time"),
        payload["req_id"].alias("req_id"),
        F.lower(payload["project"]).alias("project"),
        payload["page"].alias("page"),
        payload["action"].alias("action"),
        payload["client_id"].alias("client_id"),
        payload["bytes"].alias("bytes"),
        payload["agent"].alias("agent"),
        _status(F.col("_m"), event_ts).alias("status"),
        "value",
    )


def decoded_rows(classified: DataFrame) -> DataFrame:
    """Valid records only, in the decoded layout."""
    return classified.filter(F.col("status") == "valid").select(*DECODED_COLUMNS)


def quarantined(classified: DataFrame) -> DataFrame:
    """Invalid records with their position, raw value and reason."""
    return classified.filter(F.col("status") != "valid").select(
        "topic", "partition", "offset", "broker_ts", F.col("status").alias("reason"), "value"
    )


def one_per_record(df: DataFrame) -> DataFrame:
    """Collapse copies of a record (equal topic, partition, offset) into one row.

    Copies are identical, so the min over a struct of the other columns picks
    the record itself; the aggregation combines copies on the map side.
    """
    rest = [c for c in df.columns if c not in RECORD_KEY]
    kept = df.groupBy(*RECORD_KEY).agg(F.min(F.struct(*rest)).alias("_r"))
    return kept.select(*[F.col(c) if c in RECORD_KEY else F.col(f"_r.{c}").alias(c) for c in df.columns])


def decode_log(log: DataFrame, *columns: str) -> DataFrame:
    """Decoded rows of a log, one per (topic, partition, offset), with all or only the named columns.

    The same record exported twice is one record. The dedup runs on decoded
    columns (after the raw value is dropped), which keeps the shuffle narrow.
    """
    wanted = columns or DECODED_COLUMNS
    keyed = decoded_rows(classify_messages(log)).select(*RECORD_KEY, *[c for c in wanted if c not in RECORD_KEY])
    return one_per_record(keyed).select(*wanted)


def requests_of(decoded: DataFrame, *columns: str) -> DataFrame:
    """One row per ``req_id``, with all or only the named columns: the delivery at the lowest (partition, offset).

    Written as a min over a struct led by (partition, offset), so the
    reduction is partial-aggregated before the shuffle and exported copies and
    redeliveries collapse without a window over the whole log. Spark cannot
    prune fields of that struct, so it is built from the wanted columns alone.
    """
    wanted = columns or DECODED_COLUMNS
    rest = [c for c in wanted if c not in ("req_id", "partition", "offset")]
    first = F.min(F.struct("partition", "offset", *rest)).alias("_first")
    return decoded.groupBy("req_id").agg(first).select(
        *[F.col(f"_first.{c}").alias(c) if c != "req_id" else F.col("req_id") for c in wanted]
    )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def encode_requests(requests: DataFrame) -> DataFrame:
    """Keyed JSON messages for a downstream topic: ``req_id``, ``key`` and ``value`` text.

    ``event_time`` is written as ISO-8601 UTC with six fractional digits and Z;
    null fields are omitted by ``to_json``.
    """
    event_time = F.date_format(F.col("event_time"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    body = F.struct(
        "req_id",
        event_time.alias("event_time"),
        "project",
        "page",
        "action",
        "client_id",
        "bytes",
        "agent",
    )
    return requests.select(
        "req_id",
        F.concat_ws(":", "project", "page").alias("key"),
        F.to_json(body).alias("value"),
    )


def as_messages(encoded: DataFrame, topic: str) -> DataFrame:
    """Encoded requests in Kafka's row layout for writing: key and value as UTF-8 bytes, and the topic."""
    return encoded.select(
        F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"), F.lit(topic).alias("topic")
    )


def publish(encoded: DataFrame, topic: str, target: str, servers: str | None = None) -> None:
    """Publish encoded requests with at-least-once delivery.

    With ``servers`` the rows go to a Kafka topic (a retried task may send a
    message twice, so consumers dedupe by ``req_id``). Without, ``target`` is a
    folder that plays the topic: every publish appends one more set of files in
    the same row layout, and a retried job may append again.
    """
    messages = as_messages(encoded, topic)
    if servers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    else:
        messages.write.mode("append").parquet(target)
