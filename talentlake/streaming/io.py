"""Stream sources and sinks.

The topic is read with Spark's Kafka source when one is configured, or as a
folder of files holding the same columns.  Every sink keeps its own
checkpoint, so each resumes exactly where it stopped.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from talentlake.sources.tables import TableStore
from talentlake.streaming.events import TOPIC_SCHEMA

#: Run every available input and stop; the default for scheduled runs.
AVAILABLE_NOW = {"availableNow": True}


def topic_source(spark: SparkSession, fmt: str = "kafka", path: str | None = None,
                 options: Mapping[str, str] | None = None,
                 file_glob: str | None = None) -> DataFrame:
    """Subscribe to the event topic from its earliest offset.

    ``fmt='kafka'`` uses Spark's Kafka source (``kafka.bootstrap.servers`` and
    ``subscribe`` go in ``options``).  Any file format reads a folder of files
    with the topic's columns (``value`` binary, ``partition``, ``offset``...),
    optionally filtered by ``file_glob``; new files are picked up as they land.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        reader = reader.option("startingOffsets", "earliest")
    else:
        reader = reader.schema(TOPIC_SCHEMA)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
    reader = reader.options(**dict(options or {}))
    return reader.load(path) if path else reader.load()


def publish_messages(messages: DataFrame, fmt: str = "kafka", path: str | None = None,
                     options: Mapping[str, str] | None = None) -> None:
    """Publish keyless messages to the topic (a batch write).

    With ``fmt='kafka'`` the rows go to the broker named in ``options``;
    otherwise they are appended as files to the topic folder ``path``.
    """
    writer = messages.write.format(fmt).options(**dict(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)


def _trigger(writer, trigger: Mapping[str, object] | None):
    return writer.trigger(**dict(trigger or AVAILABLE_NOW))


@contextlib.contextmanager
def state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start stateful queries with ``partitions`` state partitions.

    A streaming query copies the session settings when it starts and keeps
    its number of state partitions for the life of its checkpoint, so this
    only needs to hold around ``start()``.  Size it to the key space: a few
    partitions for a handful of keys, many for millions.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def archive_to_files(stream: DataFrame, path: str, checkpoint: str,
                     trigger: Mapping[str, object] | None = None,
                     fmt: str = "parquet", name: str | None = None) -> StreamingQuery:
    """Append parsed events to a file archive, exactly once per message.

    The file sink's own commit log and the source offsets in ``checkpoint``
    make a restarted query write each message once.
    """
    w = (stream.writeStream.format(fmt).outputMode("append")
               .option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    return _trigger(w, trigger).start(path)


def store_events(stream: DataFrame, store: TableStore, table: str,
                 trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Append each micro-batch to ``table``, declared with format ``STREAM``.

    A batch that runs again after a crash or restart is stored once, and readers see finished batches only:
    the table follows the file sink's own log, whatever the number of batches.
    """
    folder = store.stream_folder(table)
    return archive_to_files(stream, folder, f"{folder}/_progress", trigger)


def keep_totals(aggregate: DataFrame, store: TableStore, table: str, trigger: Mapping[str, object] | None = None,
                partitions: int | None = None) -> StreamingQuery:
    """Keep ``table``, declared with format ``STATE``, equal to a running aggregate.

    The totals live in the query's own state, where each micro-batch changes only the groups that it has rows
    for; readers find them as they were after the last finished one.  ``partitions`` sets the number of state
    partitions of a new table.
    """
    w = (aggregate.writeStream.outputMode("update").format("noop")
                  .option("checkpointLocation", f"{store.stream_folder(table)}/_progress"))
    with state_partitions(aggregate.sparkSession, partitions):
        return _trigger(w, trigger).start()


def await_queries(spark: SparkSession, queries: Sequence[StreamingQuery],
                  until: str = "all", poll_seconds: float = 0.5) -> None:
    """Wait for a set of queries, whatever else runs in the session.

    ``until='all'`` waits for each one (runs that process the available input
    and stop).  ``until='any'`` ends as soon as one of them stops.  Either way a
    failure is raised at once, and no query of the set is left running.
    """
    try:
        while True:
            running = [q for q in queries if q.isActive]
            for q in queries:
                if q not in running and q.exception():
                    raise q.exception()
            if not running or (until == "any" and len(running) < len(queries)):
                return
            running[0].awaitTermination(poll_seconds)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
