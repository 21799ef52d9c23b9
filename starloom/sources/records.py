"""Broker records: reading, decoding and permissive envelope parsing.

A record is one message read from a topic: `topic, kafka_partition,
kafka_offset, msg_key, value, broker_ts`, with `value` the UTF-8 JSON
envelope.  The same columns come from a Kafka source, from landed Parquet
files or from a stream of those files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.columns import event_timestamp, is_staging_topic

# Coordinates of a record; rows equal in these are copies landed twice.
RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]

_CORRUPT = "_corrupt_text"

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("sequenceId", T.IntegerType()),
        T.StructField("eventName", T.StringType()),
        T.StructField("eventData", T.MapType(T.StringType(), T.StringType())),
        T.StructField("_ts", T.LongType()),
        T.StructField("userProperty", T.MapType(T.StringType(), T.StringType())),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]
)

# User properties lifted to columns of a flat event, in output order.
USER_PROPERTIES = [
    "user_id",
    "app_name",
    "app_version",
    "country_city",
    "country_code",
    "country_name",
    "language",
    "platform",
    "event_date",
    "session_number",
    "install_day",
    "device_info",
    "session_id",
]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Kafka source rows to records: keeps coordinates, key, value and broker time."""
    return kafka_df.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("key").alias("msg_key"),
        F.col("value"),
        F.col("timestamp").alias("broker_ts"),
    )


def decode_message(value: Column | str = "value") -> Column:
    """Record bytes as UTF-8 text; NULL stays NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def parse_envelope(message: Column) -> Column:
    """Permissive JSON parse into the envelope struct (plus the corrupt-text field).

    A mistyped field (such as `sequenceId` sent as text or beyond 32 bits) is
    NULL while the other fields are kept and the text is flagged; malformed
    text gives all fields NULL and is flagged; empty text gives a NULL struct.
    """
    return F.from_json(message, ENVELOPE_SCHEMA, {
        "columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
    })


def is_one_value(message: Column) -> Column:
    """Whether the text holds one complete JSON value and nothing after it, which the parser does not check."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), message, F.lit("]"))) == 1, F.lit(False))


def spread(records: DataFrame) -> DataFrame:
    """Hash-partition a batch by record coordinate when it has fewer splits than cores.

    Parsing is the costly step; an input with few splits (one large file or
    row group) would parse in a few tasks.  Partitioning by the coordinate is
    the shuffle copy removal needs anyway, so the later `unique_records`
    reuses it instead of shuffling again.  Inputs that already have enough
    splits, and streams, are returned unchanged.
    """
    if records.isStreaming:
        return records
    spark = records.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= cores:
        return records
    return records.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *RECORD_KEY)


def with_envelope(records: DataFrame, shuffled: bool = False) -> DataFrame:
    """Records plus `message` and the parsed fields.

    Adds `sequence_id, event_name, event_data, _ts, user_property,
    corrupt_text` and `parseable`, which is true when the text is valid UTF-8
    holding one JSON object (mistyped fields do not make it unparseable).

    shuffled: the records come out of a shuffle, so they lie in enough partitions.
    Counting those of a frame that is not kept would run the shuffle once more.
    """
    msg = decode_message("value")
    # The parse is wrapped in a one-row generator: filters on parsed fields then
    # stay above it instead of being pushed below with a second copy of the
    # parse, so each record is parsed exactly once.
    parsed = F.struct(msg.alias("message"), parse_envelope(msg).alias("_env"), is_one_value(msg).alias("_one"))
    staged = (records if shuffled else spread(records)).select(*records.columns, F.inline(F.array(parsed)))
    e = F.col("_env")
    any_field = (
        e["sequenceId"].isNotNull()
        | e["eventName"].isNotNull()
        | e["eventData"].isNotNull()
        | e["_ts"].isNotNull()
        | e["userProperty"].isNotNull()
    )
    parseable = (
        F.col("message").isNotNull()
        & F.is_valid_utf8(F.col("message"))
        & e.isNotNull()
        & (e[_CORRUPT].isNull() | any_field)
        & F.col("_one")
    )
    return staged.select(
        *[c for c in records.columns if c != "_env"],
        "message",
        e["sequenceId"].alias("sequence_id"),
        e["eventName"].alias("event_name"),
        e["eventData"].alias("event_data"),
        e["_ts"].alias("_ts"),
        e["userProperty"].alias("user_property"),
        # the parser flags neither text after a complete object nor white space alone
        F.coalesce(e[_CORRUPT], F.when(~F.col("_one") & (F.length("message") > 0), F.col("message"))).alias("corrupt_text"),
        F.coalesce(parseable, F.lit(False)).alias("parseable"),
    )


def parse_envelopes(records: DataFrame) -> DataFrame:
    """Every record with its decoded text and parsed envelope fields; no row dropped."""
    return with_envelope(records).select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        "message",
        "sequence_id",
        "event_name",
        "event_data",
        "_ts",
        "user_property",
        "corrupt_text",
    )


def unique_records(df: DataFrame) -> DataFrame:
    """One row per record coordinate; rows sharing one are copies landed twice.

    Run it after projecting the columns a job needs, so the shuffle carries
    only those.  Client resends sit at new offsets and are kept.
    """
    return df.dropDuplicates(RECORD_KEY)


def flat_columns() -> list[Column]:
    """Projection of a parsed record into a flat event."""
    up = F.col("user_property")
    ed = F.col("event_data")
    return [
        F.col("topic"),
        F.col("kafka_partition"),
        F.col("kafka_offset"),
        F.col("event_name"),
        F.col("sequence_id"),
        F.col("_ts"),
        event_timestamp("_ts").alias("event_time"),
        *[up[name].alias(name) for name in USER_PROPERTIES],
        ed["level"].alias("level"),
        ed["mode"].alias("mode"),
        ed,
    ]


def flatten_events(records: DataFrame) -> DataFrame:
    """Identified events of all topics: parsed, user properties lifted, anonymous dropped.

    One row per record coordinate whose `userProperty.user_id` is present and
    not NULL (an empty id is kept).  Values are kept as sent.
    """
    parsed = with_envelope(records)
    kept = parsed.where(F.col("parseable") & F.col("user_property")["user_id"].isNotNull())
    return unique_records(kept.select(*flat_columns()))


def production_events(records: DataFrame, staging_marker: str = "test", extra: list[str] | None = None,
                      dedupe: bool = True) -> DataFrame:
    """Identified events of production topics, the input of dimensions and facts.

    `extra` names further record columns to carry, such as `broker_ts`.
    Filters run before the copy removal: copies are identical rows, so the
    result is the same and the shuffle is smaller.
    """
    parsed = with_envelope(records.where(~is_staging_topic("topic", staging_marker)))
    kept = parsed.where(F.col("parseable") & F.col("user_property")["user_id"].isNotNull())
    cols = flat_columns() + [F.col(c) for c in (extra or [])]
    flat = kept.select(*cols)
    return unique_records(flat) if dedupe else flat


def staging_events(records: DataFrame, staging_marker: str = "test", extra: list[str] | None = None,
                   dedupe: bool = True) -> DataFrame:
    """Identified events of staging topics only (a dot-separated part equal to the marker)."""
    parsed = with_envelope(records.where(is_staging_topic("topic", staging_marker)))
    kept = parsed.where(F.col("parseable") & F.col("user_property")["user_id"].isNotNull())
    cols = flat_columns() + [F.col(c) for c in (extra or [])]
    flat = kept.select(*cols)
    return unique_records(flat) if dedupe else flat
