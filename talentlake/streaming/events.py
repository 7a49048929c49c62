"""Event messages: from polled API events to topic messages and back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.functions import json_decode, json_encode, nested_field, utc_iso_text
from talentlake.schemas import EVENT_COLUMNS

#: The fields a published message carries, in order.
MESSAGE_FIELDS = ("event_id", "event_type", "repo_name", "actor_login", "created_at",
                  "collected_at")
SENT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in MESSAGE_FIELDS])
#: The fields the consumer reads.  ``source`` is never sent, so it is always null.
PARSED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EVENT_COLUMNS])

#: Columns of a topic as a stream source delivers it.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def normalize_events(api_events: DataFrame) -> DataFrame:
    """Flatten polled events into message fields, one row per event per poll.

    ``repo_name`` is null when ``repo`` or its name is absent or null;
    ``collected_at`` is the poll time as UTC text.  No event type is filtered.
    """
    return api_events.select(
        F.col("id").cast("string").alias("event_id"),
        F.col("type").alias("event_type"),
        nested_field("repo", "name").alias("repo_name"),
        nested_field("actor", "login").alias("actor_login"),
        F.col("created_at").cast("string").alias("created_at"),
        utc_iso_text("polled_at").alias("collected_at"),
    )


def encode_messages(events: DataFrame, topic: str | None = None) -> DataFrame:
    """Keyless messages: ``value`` holds the six fields as UTF-8 JSON, nulls kept."""
    cols = [F.lit(None).cast("binary").alias("key"),
            json_encode(*[F.col(c) for c in MESSAGE_FIELDS]).alias("value")]
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    return events.select(*cols)


def decode_messages(messages: DataFrame, schema: T.StructType = PARSED_SCHEMA) -> DataFrame:
    """Decode every message's JSON ``value`` into text fields, dropping nothing."""
    # Columns of a generator are never computed again for a later filter.
    return messages.select(F.inline(F.array(json_decode("value", schema))))


def parse_events(messages: DataFrame) -> DataFrame:
    """Decode topic messages and keep those with an event id.

    Works on a batch or a stream.  Malformed values and messages without an
    id (absent or JSON null) are dropped; an empty id is kept; a numeric id is
    kept as its digits.  Each message is parsed on its own, so the result does
    not depend on how messages are split into micro-batches.
    """
    return decode_messages(messages).where(F.col("event_id").isNotNull())


def event_type_counts(events: DataFrame) -> DataFrame:
    """All-time events per type; null is a group.  Batch or streaming."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))


def repo_activity(events: DataFrame) -> DataFrame:
    """All-time events per repository; null is a group.  Batch or streaming.

    On a stream the state holds one row per repository ever seen and no key
    expires.  The partial aggregate before the shuffle folds a very active
    repository's events together inside each task.
    """
    return events.groupBy("repo_name").agg(F.count(F.lit(1)).alias("event_count"))
