"""The event streaming job: one parsed topic feeding four sinks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from talentlake.schemas import WAREHOUSE
from talentlake.sources.tables import POINT, STATE, STREAM, TableStore
from talentlake.streaming.events import PARSED_SCHEMA, event_type_counts, repo_activity
from talentlake.streaming.io import archive_to_files, await_queries, keep_totals, store_events

#: The stream's warehouse tables by how the stream fills them.
EVENT_TABLES = {"github_events_stream": STREAM, "github_event_type_stats": STATE, "github_repo_activity": STATE}
#: State partitions of the event-type count: there are only a few dozen types.
TYPE_STATE_PARTITIONS = 4


def declare_event_tables(store: TableStore, replace: bool = False) -> None:
    """Declare the stream's warehouse tables if they are missing; with ``replace`` start all of them anew."""
    for fmt in (STREAM, STATE):
        store.declare({n: WAREHOUSE[n] for n, kind in EVENT_TABLES.items() if kind == fmt}, replace, fmt)


def start_event_job(parsed: DataFrame, archive_path: str, store: TableStore,
                    trigger: Mapping[str, object] | None = None) -> dict[str, StreamingQuery]:
    """Start the four sink queries over one parsed event stream.

    Each query keeps its own progress beside what it stores and resumes from it after a stop: the Parquet
    archive, the event table and the running counts per event type and per repository.
    """
    declare_event_tables(store)
    return {
        "silver_events": archive_to_files(parsed, archive_path, f"{archive_path}/_progress", trigger),
        "github_events_stream": store_events(parsed, store, "github_events_stream", trigger),
        "github_event_type_stats": keep_totals(event_type_counts(parsed), store, "github_event_type_stats", trigger,
                                               TYPE_STATE_PARTITIONS),
        "github_repo_activity": keep_totals(repo_activity(parsed), store, "github_repo_activity", trigger),
    }


#: The archive and the stream's warehouse tables where readers find them all at one point of the stream.
ALIGNED_TABLES = {"silver_events": STREAM, **EVENT_TABLES}


def declare_aligned_tables(store: TableStore) -> None:
    """Declare the four aligned event tables if they are missing; readers find them empty."""
    columns = {"silver_events": PARSED_SCHEMA, **WAREHOUSE}
    for fmt, nothing in ((STREAM, 0), (STATE, None)):
        store.declare({n: columns[n] for n, kind in ALIGNED_TABLES.items() if kind == fmt}, fmt=fmt, options={POINT: nothing})


def take_in_events(parsed: DataFrame, store: TableStore) -> None:
    """Archive the stream's available events, as rows that readers don't find yet."""
    declare_aligned_tables(store)
    next_point = store.point("silver_events") + 1
    await_queries(parsed.sparkSession, [store_events(parsed.withColumn(POINT, F.lit(next_point).cast("long")), store, "silver_events")])


def show_events(store: TableStore) -> None:
    """Bring the event table and both counts up to the archive, then show readers all four at once.

    The three follow the archive instead of the topic, so they end at the same event however many messages
    arrive meanwhile.
    """
    spark, columns = store.spark, T.StructType(PARSED_SCHEMA.fields + [T.StructField(POINT, T.LongType())])
    archived = spark.readStream.schema(columns).parquet(store.stream_folder("silver_events"))
    await_queries(spark, [
        store_events(archived, store, "github_events_stream"),
        keep_totals(event_type_counts(archived), store, "github_event_type_stats", partitions=TYPE_STATE_PARTITIONS),
        keep_totals(repo_activity(archived), store, "github_repo_activity")])
    store.show_streams(list(ALIGNED_TABLES), store.point("silver_events") + 1)


def advance_event_tables(parsed: DataFrame, store: TableStore) -> None:
    """Take in the stream's available events; readers find them in all four event tables at once, or in none.

    Each step resumes from its own progress.  A run that stops anywhere leaves readers at the last common point,
    and the next run completes it together with what has arrived since.
    """
    take_in_events(parsed, store)
    show_events(store)
