"""Named collection jobs over a folder of source tables (see :mod:`talentlake.plans.jobs`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.operators import ingest
from talentlake.plans import collect
from talentlake.plans.jobs import new_lake
from talentlake.session import new_run_dir
from talentlake.sources.files import bronze_csv_write, csv_scan, read_table

#: Collection date of the delivered survey file.
SURVEY_DATE = "20240331"


def unnest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the fetched pages with its page and position."""
    return ingest.unnest_pages(read_table(spark, folder, "raw_pages"))


def ingest_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per collection run: searches, pages requested, records collected."""
    return ingest.ingest_manifest(read_table(spark, folder, "raw_pages"))


def flatten_records(spark: SparkSession, folder: str) -> DataFrame:
    """Postings with nested objects flattened to ``parent_field`` columns."""
    return ingest.flatten_records(read_table(spark, folder, "job_postings"))


def collect_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Land the fetched posting pages in the raw archive and bronze; return bronze rows."""
    lake = new_lake(spark, "collect_postings")
    return collect.collect_postings(lake, read_table(spark, folder, "raw_pages"))


def collect_repositories(spark: SparkSession, folder: str) -> DataFrame:
    """Land the fetched repository pages in the raw archive and bronze; return bronze rows."""
    lake = new_lake(spark, "collect_repositories")
    return collect.collect_repositories(lake, read_table(spark, folder, "raw_pages"))


def load_survey_file(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the delivered survey under its date and make it the bronze survey."""
    lake = new_lake(spark, "load_survey_file")
    return collect.load_survey_file(spark, lake, f"{folder.rstrip('/')}/survey_responses.parquet",
                                    SURVEY_DATE)


def bronze_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write posting text fields as bronze CSV and read them back as text."""
    run = new_run_dir(spark, "bronze_csv_round_trip")
    postings = read_table(spark, folder, "job_postings").select(
        "id", "title", "description",
        F.col("company.display_name").alias("company_display_name"), "salary_min", "created")
    bronze_csv_write(postings, f"{run}/job_postings")
    back = csv_scan(spark, f"{run}/job_postings")
    return back.select(*postings.columns)


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Collect, land, clean, aggregate and load the warehouse in one run."""
    lake = new_lake(spark, "daily_refresh")
    pages = read_table(spark, folder, "raw_pages")
    return collect.daily_refresh(spark, lake, pages,
                                 f"{folder.rstrip('/')}/survey_responses.parquet", SURVEY_DATE)
