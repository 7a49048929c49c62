"""Command line: run a named job, fill and read a lake, or start the event streaming job.

    python -m talentlake list
    python -m talentlake run rank_categories --input /data/lake-input [--output out --format json]
    python -m talentlake load --input /data/lake-input --lake /shared/lake
    python -m talentlake show fact_jobs --lake /shared/lake
    python -m talentlake stream --input /data/topic-files --lake /shared/lake --trigger "30 seconds"
    python -m talentlake stream --kafka-servers host:9092 --topic github-events --lake /shared/lake

Tables written by jobs go under ``--lake`` (or the session's checkpoint
directory); the checkpoint directory itself comes from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from talentlake.plans import collect_jobs, jobs, market_jobs, stream_jobs
from talentlake.plans.stages import Lake, refresh_lake
from talentlake.sources.files import read_table

JOB_MODULES = (jobs, collect_jobs, stream_jobs, market_jobs)
HIDDEN = {"new_lake", "star_schema", "silver_jobs", "silver_repositories", "silver_survey",
          "topic_stream", "parsed_batch", "rebuild_counts_from_archive"}


def job_names() -> dict:
    """Named jobs ``(spark, folder) -> DataFrame`` by name."""
    found = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and name not in HIDDEN
                    and getattr(fn, "__module__", "") == module.__name__):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="talentlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run a named job over a folder of source tables")
    run.add_argument("job")
    run.add_argument("--input", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--output", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", help="output format (parquet, json, csv)")
    run.add_argument("--lake", help="root folder for tables the job writes")
    load = sub.add_parser("load", help="refresh a lake's silver, gold and warehouse tables")
    load.add_argument("--input", required=True, help="folder holding <table>.parquet files")
    load.add_argument("--lake", required=True, help="root folder of the lake")
    show = sub.add_parser("show", help="read a stored warehouse table")
    show.add_argument("table")
    show.add_argument("--lake", required=True, help="root folder of the lake")
    for command in (load, show):
        command.add_argument("--output", help="write the result here instead of printing it")
        command.add_argument("--format", default="parquet", help="output format (parquet, json, csv)")
    stream = sub.add_parser("stream", help="run the four-sink event streaming job")
    stream.add_argument("--input", help="folder of topic files (value, partition, offset, ...)")
    stream.add_argument("--kafka-servers", help="Kafka bootstrap servers")
    stream.add_argument("--topic", default="github-events")
    stream.add_argument("--lake", required=True, help="root folder of the lake")
    stream.add_argument("--trigger", default="30 seconds", help="micro-batch interval")
    stream.add_argument("--max-offsets", type=int,
                        help="most Kafka messages one micro-batch reads")
    for command in (run, load, show, stream):
        command.add_argument("--shuffle-partitions", type=int,
                             help="partitions of each shuffle (size one to fit an executor)")
        command.add_argument("--max-partition-mb", type=int,
                             help="largest slice of a file one scan task reads")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(job_names()):
            print(name)
        return 0

    from talentlake.session import build_session
    spark = build_session(app_name=f"talentlake-{args.command}",
                          shuffle_partitions=args.shuffle_partitions,
                          max_partition_mb=args.max_partition_mb)
    if args.lake:
        spark.conf.set("talentlake.lake.root", args.lake)

    if args.command != "stream":
        if args.command == "run":
            fn = job_names().get(args.job)
            if fn is None:
                parser.error(f"unknown job {args.job!r}; see 'python -m talentlake list'")
            result = fn(spark, args.input)
        elif args.command == "load":
            tables = (read_table(spark, args.input, n) for n in ("job_postings", "repositories", "survey_responses"))
            result = refresh_lake(Lake(spark, args.lake), *tables)
        else:
            store = Lake(spark, args.lake).warehouse
            if not store.exists(args.table):
                parser.error(f"{args.lake} holds no table {args.table!r}")
            result = store.table(args.table)
        if args.output:
            result.write.format(args.format).save(args.output)
        else:
            result.show(50, truncate=False)
        return 0

    from talentlake.streaming import events as ev
    from talentlake.streaming.io import await_queries, topic_source
    from talentlake.streaming.job import start_event_job

    if args.kafka_servers:
        options = {"kafka.bootstrap.servers": args.kafka_servers, "subscribe": args.topic}
        if args.max_offsets:
            options["maxOffsetsPerTrigger"] = str(args.max_offsets)
        source = topic_source(spark, "kafka", options=options)
    elif args.input:
        source = topic_source(spark, "parquet", path=args.input)
    else:
        parser.error("give --input or --kafka-servers")
    lake = Lake(spark, args.lake)
    queries = start_event_job(ev.parse_events(source), f"{args.lake}/silver/events", lake.warehouse,
                              trigger={"processingTime": args.trigger})
    await_queries(spark, list(queries.values()), until="any")
    return 0


if __name__ == "__main__":
    sys.exit(main())
