"""Named jobs over the event tables: publishing, parsing, the stream job and its views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.operators import marts, serving
from talentlake.plans.stages import Lake
from talentlake.session import new_run_dir
from talentlake.sources.files import read_table
from talentlake.sources.tables import STATE, conform
from talentlake.schemas import GITHUB_EVENT_TYPE_STATS, GITHUB_REPO_ACTIVITY
from talentlake.streaming import events as ev
from talentlake.streaming.io import archive_to_files, await_queries, keep_totals, publish_messages, store_events, topic_source
from talentlake.streaming.job import EVENT_TABLES, TYPE_STATE_PARTITIONS, declare_event_tables, start_event_job

TOPIC_FILE = "event_messages.parquet"

GROUP_COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("group_value", T.StringType()),
    T.StructField("event_count", T.IntegerType())])


def topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The event topic of ``folder`` as a stream, read from its first message.

    Its table may be one file or a folder of files: a pattern finds both.
    """
    return topic_source(spark, fmt="parquet", path=f"{folder.rstrip('/')}/{{{TOPIC_FILE}}}")


def parsed_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed message of the topic, read as a batch."""
    return ev.parse_events(read_table(spark, folder, "event_messages"))


def parse_event_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the topic into six text fields, dropping messages without an id."""
    return parsed_batch(spark, folder)


def publish_events(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise polled events, publish them to a topic folder and read the
    published messages back decoded."""
    run = new_run_dir(spark, "publish_events")
    messages = ev.encode_messages(ev.normalize_events(read_table(spark, folder, "api_events")),
                                  topic="github-events")
    publish_messages(messages, fmt="parquet", path=f"{run}/topic")
    return ev.decode_messages(spark.read.parquet(f"{run}/topic"), ev.SENT_SCHEMA)


def archive_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the parsed topic into a Parquet archive and read the archive back."""
    run = new_run_dir(spark, "archive_event_stream")
    q = archive_to_files(ev.parse_events(topic_stream(spark, folder)), f"{run}/silver_events",
                         f"{run}/checkpoints/silver_events")
    await_queries(spark, [q])
    return spark.read.schema(ev.PARSED_SCHEMA).parquet(f"{run}/silver_events")


def store_events_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stream parsed events into the warehouse event table, each micro-batch once."""
    store = Lake(spark, new_run_dir(spark, "store_events_per_batch")).warehouse
    declare_event_tables(store)
    await_queries(spark, [store_events(ev.parse_events(topic_stream(spark, folder)), store, "github_events_stream")])
    return store.table("github_events_stream")


RUNNING_TYPE_COUNTS = T.StructType([T.StructField("event_type", T.StringType()), T.StructField("event_count", T.LongType())])
RUNNING_REPO_COUNTS = T.StructType([T.StructField("repo_name", T.StringType()), T.StructField("event_count", T.LongType())])


def stream_event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running all-time events per type over the topic stream (final state)."""
    store = Lake(spark, new_run_dir(spark, "stream_event_type_counts")).gold
    store.declare({"event_type_counts": RUNNING_TYPE_COUNTS}, fmt=STATE)
    await_queries(spark, [keep_totals(ev.event_type_counts(ev.parse_events(topic_stream(spark, folder))), store,
                                      "event_type_counts", partitions=TYPE_STATE_PARTITIONS)])
    return store.table("event_type_counts")


def stream_repo_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Running all-time events per repository over the topic stream (final state)."""
    store = Lake(spark, new_run_dir(spark, "stream_repo_activity")).gold
    store.declare({"repo_activity": RUNNING_REPO_COUNTS}, fmt=STATE)
    await_queries(spark, [keep_totals(ev.repo_activity(ev.parse_events(topic_stream(spark, folder))), store, "repo_activity")])
    return store.table("repo_activity")


def _group_counts(store, type_table: str = "github_event_type_stats",
                  repo_table: str = "github_repo_activity") -> DataFrame:
    types = store.table(type_table).select(F.lit(type_table).alias("table_name"),
                                           F.col("event_type").alias("group_value"),
                                           "event_count")
    repos = store.table(repo_table).select(F.lit(repo_table).alias("table_name"),
                                           F.col("repo_name").alias("group_value"),
                                           "event_count")
    return types.unionByName(repos)


def snapshot_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep both warehouse count tables at the running counts of the stream, as they stand after each
    micro-batch, and return the tables' final content."""
    store = Lake(spark, new_run_dir(spark, "snapshot_event_counts")).warehouse
    declare_event_tables(store)
    parsed = ev.parse_events(topic_stream(spark, folder))
    await_queries(spark, [
        keep_totals(ev.event_type_counts(parsed), store, "github_event_type_stats", partitions=TYPE_STATE_PARTITIONS),
        keep_totals(ev.repo_activity(parsed), store, "github_repo_activity")])
    return _group_counts(store)


def stream_github_events(spark: SparkSession, folder: str) -> DataFrame:
    """Run the four-sink event job over the whole topic; report rows per sink."""
    run = new_run_dir(spark, "stream_github_events")
    store = Lake(spark, run).warehouse
    queries = start_event_job(ev.parse_events(topic_stream(spark, folder)), f"{run}/silver_events", store)
    await_queries(spark, list(queries.values()))
    archived = spark.read.schema(ev.PARSED_SCHEMA).parquet(f"{run}/silver_events").agg(F.count(F.lit(1)).alias("row_count"))
    return archived.select(F.lit("silver_events").alias("sink"), "row_count").union(store.row_counts(list(EVENT_TABLES)))


def rebuild_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the stream, then rebuild both count tables in batch from the archive."""
    run = new_run_dir(spark, "rebuild_event_counts")
    lake = Lake(spark, run)
    q = archive_to_files(ev.parse_events(topic_stream(spark, folder)), f"{run}/silver_events",
                         f"{run}/checkpoints/silver_events")
    await_queries(spark, [q])
    return rebuild_counts_from_archive(lake, spark.read.schema(ev.PARSED_SCHEMA).parquet(f"{run}/silver_events"))


def rebuild_counts_from_archive(lake: Lake, archive: DataFrame) -> DataFrame:
    """Replace both warehouse count tables with batch counts over ``archive``."""
    declare_event_tables(lake.warehouse)
    lake.warehouse.replace("github_event_type_stats", ev.event_type_counts(archive))
    lake.warehouse.replace("github_repo_activity", ev.repo_activity(archive))
    return _group_counts(lake.warehouse)


def list_events(spark: SparkSession, folder: str) -> DataFrame:
    """A stable sample of 100 stored events."""
    return serving.list_events(parsed_batch(spark, folder))


def rank_event_types(spark: SparkSession, folder: str) -> DataFrame:
    counts = conform(ev.event_type_counts(parsed_batch(spark, folder)), GITHUB_EVENT_TYPE_STATS)
    return serving.rank_event_types(counts)


def rank_active_repos(spark: SparkSession, folder: str) -> DataFrame:
    counts = conform(ev.repo_activity(parsed_batch(spark, folder)), GITHUB_REPO_ACTIVITY)
    return serving.rank_active_repos(counts)


def approx_distinct_events_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per type: exact parsed messages beside an estimate of distinct event ids."""
    return marts.distinct_events_by_type(parsed_batch(spark, folder))
