"""Event messages, stream sinks and restarts.  Messages here are made up for the tests."""

import json
import math
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.functions import json_records
from talentlake.operators import marts
from talentlake.plans import stream_jobs
from talentlake.plans.stages import Lake
from talentlake.sources.files import read_table
from talentlake.sources.tables import STATE
from talentlake.streaming import events as ev
from talentlake.streaming.io import await_queries, keep_totals, store_events, topic_source
from talentlake.streaming.job import declare_event_tables, start_event_job
from tests.conftest import data_dir


def messages(spark, values):
    ts = datetime(2024, 3, 1, tzinfo=timezone.utc)
    rows = [(None, v.encode("utf-8") if v is not None else None, "events", 0, i, ts, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ev.TOPIC_SCHEMA)


def test_parse_rules(spark):
    values = ['{"event_id": "1", "event_type": "PushEvent", "repo_name": "o/r", '
              '"actor_login": "j\\u00fcrgen", "created_at": "x", "collected_at": "y"}',
              '{bad', '{"event_type": "PushEvent"}', '{"event_id": null}',
              '{"event_id": ""}', '{"event_id": 12345678901}', '[1, 2]', '"text"']
    got = [tuple(r) for r in ev.parse_events(messages(spark, values)).collect()]
    assert got == [("1", "PushEvent", "o/r", "jürgen", "x", None),
                   ("", None, None, None, None, None),
                   ("12345678901", None, None, None, None, None)]


def test_normalize_and_encode(spark):
    schema = T.StructType([
        T.StructField("id", T.StringType()), T.StructField("type", T.StringType()),
        T.StructField("actor", T.StructType([T.StructField("login", T.StringType())])),
        T.StructField("repo", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("created_at", T.StringType()), T.StructField("polled_at", T.TimestampType())])
    at = datetime(2024, 3, 1, 0, 1, 0, tzinfo=timezone.utc)
    at_frac = datetime(2024, 3, 1, 0, 1, 0, 120, tzinfo=timezone.utc)
    rows = [("1", "PushEvent", ("ann",), ("o/r",), "2024-03-01T00:00:00Z", at),
            ("2", "WatchEvent", ("bob",), None, "2024-03-01T00:00:01Z", at_frac),
            ("3", "ForkEvent", ("cy",), (None,), "2024-03-01T00:00:02Z", at)]
    encoded = ev.encode_messages(ev.normalize_events(spark.createDataFrame(rows, schema)))
    out = [json.loads(bytes(r.value).decode("utf-8")) for r in encoded.collect()]
    assert [list(o) for o in out] == [list(ev.MESSAGE_FIELDS)] * 3
    assert out[0]["collected_at"] == "2024-03-01T00:01:00"
    assert out[1]["collected_at"] == "2024-03-01T00:01:00.000120"
    assert out[1]["repo_name"] is None and out[2]["repo_name"] is None
    assert all(r.key is None for r in encoded.collect())


def test_json_records_turn_nan_into_null(spark):
    df = spark.createDataFrame([("a", float("nan"), 1), (None, 2.5, None)],
                               "k string, v double, n int")
    got = [json.loads(r.json) for r in json_records(df).collect()]
    assert got == [{"k": "a", "v": None, "n": 1}, {"k": None, "v": 2.5, "n": None}]


def _stage_topic(spark, scratch, name, parts):
    msgs = read_table(spark, data_dir("sf0.01"), "event_messages")
    folder = f"{scratch}/{name}"
    for p in parts:
        msgs.where(F.col("offset") % 3 == p).write.parquet(f"{folder}/part{p}")
    return folder


def _stream(spark, folder):
    return topic_source(spark, fmt="parquet", path=folder,
                        options={"recursiveFileLookup": "true"})


def _topic_in_files(spark, folder):
    """The topic's table as a folder of several files; returns its parsed messages."""
    read_table(spark, data_dir("sf0.01"), "event_messages").repartition(3).write.parquet(f"{folder}/event_messages.parquet")
    return stream_jobs.parsed_batch(spark, folder)


def _topic_without_files(folder):
    os.makedirs(f"{folder}/event_messages.parquet")
    return folder


def test_archive_of_a_topic_in_files(spark, scratch):
    parsed = _topic_in_files(spark, f"{scratch}/archive_files")
    archive = stream_jobs.archive_event_stream(spark, f"{scratch}/archive_files")
    assert archive.count() == parsed.count() > 0 and archive.exceptAll(parsed).isEmpty()
    assert stream_jobs.archive_event_stream(spark, _topic_without_files(f"{scratch}/archive_nothing")).collect() == []


def test_counts_rebuilt_from_a_topic_in_files(spark, scratch):
    parsed = _topic_in_files(spark, f"{scratch}/rebuild_files")
    counts = stream_jobs.rebuild_event_counts(spark, f"{scratch}/rebuild_files").collect()
    for table, column in (("github_event_type_stats", "event_type"), ("github_repo_activity", "repo_name")):
        want = {(r[column], r["count"]) for r in parsed.groupBy(column).count().collect()}
        assert want and {(r.group_value, r.event_count) for r in counts if r.table_name == table} == want
    assert stream_jobs.rebuild_event_counts(spark, _topic_without_files(f"{scratch}/rebuild_nothing")).collect() == []


def test_event_job_over_a_topic_in_files(spark, scratch):
    parsed = _topic_in_files(spark, f"{scratch}/job_files")
    rows = {r.sink: r.row_count for r in stream_jobs.stream_github_events(spark, f"{scratch}/job_files").collect()}
    assert rows == {"silver_events": parsed.count(), "github_events_stream": parsed.count(),
                    "github_event_type_stats": parsed.select("event_type").distinct().count(),
                    "github_repo_activity": parsed.select("repo_name").distinct().count()}
    nothing = stream_jobs.stream_github_events(spark, _topic_without_files(f"{scratch}/job_nothing")).collect()
    assert {r.sink: r.row_count for r in nothing} == dict.fromkeys(rows, 0)


def test_counts_survive_restart(spark, scratch):
    topic = _stage_topic(spark, scratch, "restart_topic", [0, 1])
    lake = Lake(spark, f"{scratch}/restart_lake")
    lake.gold.declare({"counts": stream_jobs.RUNNING_TYPE_COUNTS}, fmt=STATE)
    assert lake.gold.table("counts").count() == 0

    def run():
        await_queries(spark, [keep_totals(ev.event_type_counts(ev.parse_events(_stream(spark, topic))), lake.gold, "counts")])

    run()
    msgs = read_table(spark, data_dir("sf0.01"), "event_messages")
    msgs.where(F.col("offset") % 3 == 2).write.parquet(f"{topic}/part2")
    run()
    got = sorted((r.event_type or "", r.event_count) for r in lake.gold.table("counts").collect())
    want = sorted((r.event_type or "", r.event_count) for r in
                  ev.event_type_counts(ev.parse_events(msgs)).collect())
    assert got == want


def test_messages_are_parsed_once(spark):
    plan = ev.parse_events(messages(spark, ["{}"])).where("event_type = 'x'")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


def test_per_batch_store_resumes_without_repeats(spark, scratch):
    topic = _stage_topic(spark, scratch, "store_topic", [0])
    lake = Lake(spark, f"{scratch}/store_lake")
    declare_event_tables(lake.warehouse)
    for part in (None, 1, 2):
        if part is not None:
            msgs = read_table(spark, data_dir("sf0.01"), "event_messages")
            msgs.where(F.col("offset") % 3 == part).write.parquet(f"{topic}/part{part}")
        await_queries(spark, [store_events(ev.parse_events(_stream(spark, topic)), lake.warehouse, "github_events_stream")])
    stored = lake.warehouse.table("github_events_stream")
    parsed = stream_jobs.parsed_batch(spark, data_dir("sf0.01"))
    assert stored.exceptAll(parsed).count() == 0 and parsed.exceptAll(stored).count() == 0


def test_stream_job_equals_batch(spark):
    folder = data_dir("sf0.01")
    sinks = {r.sink: r.row_count for r in stream_jobs.stream_github_events(spark, folder).collect()}
    parsed = stream_jobs.parsed_batch(spark, folder)
    n = parsed.count()
    assert sinks["silver_events"] == sinks["github_events_stream"] == n
    assert sinks["github_event_type_stats"] == parsed.select("event_type").distinct().count()
    assert sinks["github_repo_activity"] == parsed.select("repo_name").distinct().count()


def test_rebuild_equals_snapshot(spark):
    folder = data_dir("sf0.01")
    rebuilt = stream_jobs.rebuild_event_counts(spark, folder)
    snap = stream_jobs.snapshot_event_counts(spark, folder)
    assert rebuilt.exceptAll(snap).count() == 0 and snap.exceptAll(rebuilt).count() == 0


def test_distinct_estimate_within_five_percent(spark):
    parsed = stream_jobs.parsed_batch(spark, data_dir("sf0.1"))
    est = {r.event_type: r for r in marts.distinct_events_by_type(parsed).collect()}
    exact = {r.event_type: r for r in parsed.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("event_id").alias("d")).collect()}
    assert set(est) == set(exact)
    for k, r in est.items():
        assert r.event_count == exact[k].n
        assert r.distinct_events <= r.event_count
        assert abs(r.distinct_events - exact[k].d) <= 0.05 * exact[k].d


def test_salary_quantiles_rank_error(spark):
    from talentlake.plans import jobs
    silver = jobs.silver_jobs(spark, data_dir("sf0.1"))
    got = {r.category: r for r in marts.salary_quantiles_by_category(silver).collect()}
    kept = silver.where(F.col("salary_min").isNotNull() & ~F.isnan("salary_min"))
    values = {}
    for r in kept.select("category", "salary_min").collect():
        values.setdefault(r.category, []).append(r.salary_min)
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cat].job_count == n
        for q, v in ((0.25, got[cat].p25), (0.5, got[cat].p50), (0.75, got[cat].p75)):
            lo = vs.index(v)
            hi = n - 1 - vs[::-1].index(v)
            target = q * n
            assert not math.isnan(v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_collection_date_and_iso_text_ignore_session_zone(spark):
    from talentlake.functions import collection_date_text, utc_iso_seconds
    at = datetime(2024, 3, 31, 23, 30, 5, 250000, tzinfo=timezone.utc)
    df = spark.createDataFrame([(at,), (None,)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = [tuple(r) for r in df.select(collection_date_text("ts"), utc_iso_seconds("ts"),
                                           ev.utc_iso_text("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [("20240331", "2024-03-31T23:30:05Z", "2024-03-31T23:30:05.250000"),
                   (None, None, None)]


def test_job_ends_when_any_query_stops(spark, scratch):
    import threading
    topic = _stage_topic(spark, scratch, "any_topic", [0])
    lake = Lake(spark, f"{scratch}/any_lake")
    parsed = ev.parse_events(_stream(spark, topic))
    trigger = {"processingTime": "1 second"}
    lake.gold.declare({"a": stream_jobs.RUNNING_TYPE_COUNTS, "b": stream_jobs.RUNNING_REPO_COUNTS}, fmt=STATE)
    first = keep_totals(ev.event_type_counts(parsed), lake.gold, "a", trigger)
    second = keep_totals(ev.repo_activity(parsed), lake.gold, "b", trigger)
    first.processAllAvailable()
    timer = threading.Timer(1.0, first.stop)
    timer.start()
    await_queries(spark, [first, second], until="any")
    timer.join()
    assert not first.isActive and not second.isActive


def test_replay_after_lost_commit_stores_batch_once(spark, scratch):
    import os
    topic = _stage_topic(spark, scratch, "replay_topic", [0])
    lake = Lake(spark, f"{scratch}/replay_commit_lake")
    declare_event_tables(lake.warehouse)

    def run():
        await_queries(spark, [store_events(ev.parse_events(_stream(spark, topic)), lake.warehouse, "github_events_stream")])

    run()
    stored = lake.warehouse.table("github_events_stream").count()
    # Simulate a crash between the sink write and the commit of batch 0 (this
    # test's own progress): the restarted query runs batch 0 again.
    commits = os.path.join(lake.warehouse.stream_folder("github_events_stream"), "_progress", "commits")
    for name in ("0", ".0.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run()
    assert os.path.exists(os.path.join(commits, "0")), "batch 0 should have run again"
    assert lake.warehouse.table("github_events_stream").count() == stored
    assert stored == stream_jobs.parsed_batch(spark, data_dir("sf0.01")).count() - _not_in_part0(spark)


def _not_in_part0(spark):
    msgs = read_table(spark, data_dir("sf0.01"), "event_messages")
    return ev.parse_events(msgs.where(F.col("offset") % 3 != 0)).count()


def test_totals_over_many_batches_and_restart(spark, scratch):
    msgs = read_table(spark, data_dir("sf0.01"), "event_messages")
    topic = f"{scratch}/totals_topic"
    lake = Lake(spark, f"{scratch}/totals_lake")
    declare_event_tables(lake.warehouse)

    def run():
        stream = topic_source(spark, fmt="parquet", path=topic,
                              options={"recursiveFileLookup": "true", "maxFilesPerTrigger": "1"})
        q = keep_totals(ev.repo_activity(ev.parse_events(stream)), lake.warehouse, "github_repo_activity")
        await_queries(spark, [q])
        return q

    for part in range(3):
        msgs.where(F.col("offset") % 5 == part).coalesce(1).write.parquet(f"{topic}/part{part}")
    assert len([p for p in run().recentProgress if p["numInputRows"] > 0]) == 3
    for part in range(3, 5):
        msgs.where(F.col("offset") % 5 == part).coalesce(1).write.parquet(f"{topic}/part{part}")
    run()
    got = sorted(repr(tuple(r)) for r in lake.warehouse.table("github_repo_activity").collect())
    want = sorted(repr((r.repo_name, r.event_count)) for r in
                  ev.repo_activity(ev.parse_events(msgs)).collect())
    assert got == want
    assert lake.warehouse.table("github_repo_activity").schema["event_count"].dataType == T.IntegerType()


def test_star_quantiles_rank_error(spark):
    from talentlake.plans import jobs
    repos = jobs.silver_repositories(spark, data_dir("sf0.1"))
    got = {r.language: r for r in marts.star_quantiles_by_language(repos).collect()}
    values = {}
    for r in repos.where(F.col("stars").isNotNull()).select("language", "stars").collect():
        values.setdefault(r.language, []).append(r.stars)
    assert set(got) == set(values)
    for lang, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[lang].repo_count == n
        for q, v in ((0.25, got[lang].p25), (0.5, got[lang].p50), (0.75, got[lang].p75)):
            lo, hi = vs.index(v), n - 1 - vs[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_export_parses_back_to_the_ranking(spark):
    from talentlake.plans import jobs
    folder = data_dir("sf0.01")
    ranked = [r.asDict() for r in jobs.rank_categories(spark, folder).collect()]
    exported = [json.loads(r.json) for r in jobs.export_json_records(spark, folder).collect()]
    clean = [{k: (None if isinstance(v, float) and math.isnan(v) else v) for k, v in r.items()}
             for r in ranked]
    def key(r):
        return json.dumps(r, sort_keys=True)

    assert sorted(map(key, exported)) == sorted(map(key, clean))
    assert list(exported[0]) == list(ranked[0])


def test_lake_is_found_again_by_another_session(spark, scratch):
    def run(root, topic):
        lake = Lake(spark, root)
        queries = start_event_job(ev.parse_events(_stream(spark, topic)), f"{root}/archive", lake.warehouse)
        await_queries(spark, list(queries.values()))
        types = {tuple(r) for r in lake.warehouse.table("github_event_type_stats").collect()}
        repos = {tuple(r) for r in lake.warehouse.table("github_repo_activity").collect()}
        return (spark.read.parquet(f"{root}/archive").count(),
                lake.warehouse.table("github_events_stream").count(), types, repos)

    topic = _stage_topic(spark, scratch, "reopened_topic", [0])
    run(f"{scratch}/reopened", topic)
    _stage_topic(spark, scratch, "reopened_topic", [1, 2])
    cut = run(f"{scratch}/reopened", topic)
    assert cut == run(f"{scratch}/uncut", topic)


def test_waiting_ignores_streams_of_others_and_stops_all_on_failure(spark, scratch):
    import time

    import pytest
    topic = _stage_topic(spark, scratch, "wait_topic", [0])
    parsed = ev.parse_events(_stream(spark, topic))
    parsed.writeStream.format("noop").trigger(availableNow=True).option(
        "checkpointLocation", f"{scratch}/wait_other").start().awaitTermination()

    def fail_late(batch, _):
        time.sleep(3)
        raise ValueError("made up for the test")

    idle = parsed.writeStream.format("noop").trigger(processingTime="1 second").option(
        "checkpointLocation", f"{scratch}/wait_idle").start()
    failing = parsed.writeStream.foreachBatch(fail_late).option("checkpointLocation", f"{scratch}/wait_fail").start()
    began = time.time()
    with pytest.raises(Exception, match="made up for the test"):
        await_queries(spark, [idle, failing], until="any")
    assert time.time() - began > 2 and not idle.isActive


def test_readers_find_all_event_tables_at_one_point(spark, scratch):
    """A run may stop after any of its steps; the next one completes it."""
    from talentlake.sources.tables import STATE, STREAM, TableStore
    from talentlake.streaming import job
    from talentlake.streaming.io import store_events
    root = f"{scratch}/aligned"

    def found():
        store = TableStore(spark, root)
        return [store.table(n).agg(F.count("*") if kind == STREAM else F.coalesce(F.sum("event_count"), F.lit(0))).first()[0]
                for n, kind in job.ALIGNED_TABLES.items()]

    def events(parts):
        return ev.parse_events(_stream(spark, _stage_topic(spark, scratch, "aligned_topic", parts)))

    job.take_in_events(events([0]), TableStore(spark, root))
    assert found() == [0] * 4
    job.show_events(TableStore(spark, root))
    first = found()
    assert len(set(first)) == 1 and first[0] > 0
    store = TableStore(spark, root)
    job.take_in_events(events([1]), store)
    archived = spark.readStream.schema(store.schema("silver_events").add("lake_point", "long")).parquet(store.stream_folder("silver_events"))
    await_queries(spark, [store_events(archived, store, "github_events_stream")])
    assert found() == first
    job.advance_event_tables(events([2]), TableStore(spark, root))
    end, topic = found(), f"{scratch}/aligned_topic"
    whole = ev.parse_events(spark.read.option("recursiveFileLookup", True).parquet(topic))
    assert end == [whole.count()] * 4
    assert TableStore(spark, root).table("github_events_stream").exceptAll(whole).isEmpty()
    job.advance_event_tables(ev.parse_events(_stream(spark, topic)), TableStore(spark, root))
    assert found() == end
