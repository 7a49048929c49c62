"""Named report and record-keeping jobs over a folder of source tables (see :mod:`talentlake.plans.jobs`)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from talentlake.operators import ingest, market, marts, rejects
from talentlake.plans.history import gold_history
from talentlake.plans.jobs import new_lake, silver_jobs, silver_repositories
from talentlake.plans.stream_jobs import store_events_per_batch
from talentlake.session import materialize
from talentlake.sources.files import raw_json_snapshot, read_table


def salary_by_remote_work(spark: SparkSession, folder: str) -> DataFrame:
    """Developers' yearly pay in US dollars per remote-work answer and country."""
    return market.salary_by_remote_work(read_table(spark, folder, "survey_pay"))


def repository_star_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Stars each repository gained between its first and last collected day."""
    return market.repository_star_growth(read_table(spark, folder, "repositories"))


def harmonize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Store the silver postings under standard names; return which name stands for which."""
    lake, jobs = new_lake(spark, "harmonize_names"), silver_jobs(spark, folder)
    names = materialize(market.standard_names(jobs))
    lake.silver.replace("silver_jobs", market.use_standard_names(jobs, names))
    return names


def language_market(spark: SparkSession, folder: str) -> DataFrame:
    """The searched languages compared across repositories, survey and adverts."""
    return market.language_market(marts.language_popularity(silver_repositories(spark, folder)),
                                  read_table(spark, folder, "survey_responses"), read_table(spark, folder, "job_postings"))


def hourly_repo_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the events into the event table, which keeps its progress, and count them per hour."""
    return market.hourly_repo_activity(store_events_per_batch(spark, folder))


def archive_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every collected record as received, by source and day, and read the archive back."""
    lake, pages = new_lake(spark, "archive_raw_records"), read_table(spark, folder, "raw_pages")
    days = {"postings": ["collection_date"], "repositories": ["collection_date", "search_language"]}
    parts = []
    for source, keys in days.items():
        raw_json_snapshot(lake.raw, source, ingest.record_archive(ingest.raw_records(pages, source)), keys)
        parts.append(lake.raw.table(source))
    return parts[0].unionByName(parts[1]).select("page_id", "position", *ingest.STAMPS, "record")


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Store every dropped record whole in a quarantine table, replaced by each run; list them."""
    lake = new_lake(spark, "quarantine_rejects")
    found = [rejects.rejected_pages(read_table(spark, folder, "raw_pages")),
             rejects.rejected_postings(read_table(spark, folder, "job_postings")),
             rejects.rejected_repositories(read_table(spark, folder, "repositories")),
             rejects.rejected_messages(read_table(spark, folder, "event_messages"))]
    lake.raw.replace("quarantine", reduce(DataFrame.unionByName, found))
    return lake.raw.table("quarantine").select("source_table", "reason", "record_key")


def language_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Languages that developers want to leave, and those they want to take up instead."""
    return market.language_moves(read_table(spark, folder, "survey_responses"))


def advertised_and_earned_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Advertised salaries beside developers' pay, per searched country in US dollars."""
    return market.advertised_and_earned_pay(read_table(spark, folder, "job_postings"), read_table(spark, folder, "survey_pay"))


def backfill_gold_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store how the gold tables stood after each collection day, from the first day on."""
    gold = new_lake(spark, "backfill_gold_history").gold
    gold.replace("gold_history", gold_history(read_table(spark, folder, "job_postings"), read_table(spark, folder, "repositories")))
    return gold.table("gold_history")
