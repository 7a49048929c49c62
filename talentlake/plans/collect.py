"""Collection stages: fetched pages and delivered files to the raw archive and bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.operators import ingest
from talentlake.plans import stages
from talentlake.plans.stages import Lake
from talentlake.session import materialize, run_concurrently
from talentlake.sources.files import (
    CSV_OPTIONS,
    CSV_ROWS_PER_FILE,
    archive_delivery,
    raw_json_snapshot,
)


def _land(lake: Lake, archive_name: str, archive: DataFrame, archive_keys: list[str],
          bronze_name: str, bronze: DataFrame) -> int:
    """Archive raw records by day, then replace bronze unless the run found nothing.

    An empty run never replaces existing bronze; if there is none yet, the
    bronze table is declared empty so later stages see zero rows.
    """
    raw_json_snapshot(lake.raw, archive_name, archive, archive_keys)
    if bronze.isEmpty():
        if not lake.bronze.exists(bronze_name):
            lake.bronze.declare({bronze_name: bronze.schema}, fmt="csv", options=CSV_OPTIONS)
        return 0
    return lake.bronze.replace(bronze_name, bronze, fmt="csv",
                               options={**CSV_OPTIONS, "maxRecordsPerFile": CSV_ROWS_PER_FILE})


def collect_postings(lake: Lake, pages: DataFrame) -> DataFrame:
    """Fetched job-board pages to the raw archive (by day) and bronze postings.

    The records are parsed once and checkpointed; the archive of each
    collection day is replaced on a rerun; bronze is written as CSV with a
    header and is never replaced by an empty collection.  Returns the bronze
    rows of this run.
    """
    records = materialize(ingest.raw_records(pages, "postings"))
    rows = ingest.posting_bronze(records)
    _land(lake, "postings", ingest.record_archive(records), ["collection_date"], "job_postings", rows)
    return rows


def collect_repositories(lake: Lake, pages: DataFrame) -> DataFrame:
    """Fetched code-search pages to the raw archive (by day and search language)
    and bronze repositories, keeping the previous bronze when nothing was found."""
    records = materialize(ingest.raw_records(pages, "repositories"))
    rows = ingest.repository_bronze(records)
    _land(lake, "repositories", ingest.record_archive(records), ["collection_date", "search_language"],
          "repositories", rows)
    return rows


def load_survey_file(spark: SparkSession, lake: Lake, path: str, date: str,
                     fmt: str = "parquet") -> DataFrame:
    """Archive a delivered survey file under ``date`` and make it the bronze survey.

    Every row and value is kept as delivered.  A missing file is an error.
    """
    try:
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.options(**CSV_OPTIONS)
        delivered = reader.load(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"survey file not delivered: {path}") from exc
        raise
    archive_delivery(lake.raw, "survey", delivered, date)
    lake.bronze.replace("survey_responses", delivered)
    return lake.bronze.table("survey_responses")


def daily_refresh(spark: SparkSession, lake: Lake, pages: DataFrame, survey_path: str,
                  date: str, survey_format: str = "parquet") -> DataFrame:
    """End-to-end daily run over one lake.

    Collect the fetched pages into the raw archive and bronze, land the
    delivered survey, clean bronze to silver, aggregate gold and refresh the
    warehouse.  Returns ``stage, table_name, row_count`` for every table the
    run wrote.
    """
    run_concurrently({
        "postings": lambda: collect_postings(lake, pages),
        "repositories": lambda: collect_repositories(lake, pages),
        "survey": lambda: load_survey_file(spark, lake, survey_path, date, survey_format),
    })
    silver = stages.bronze_to_silver(lake, lake.bronze.table("job_postings"),
                                     lake.bronze.table("repositories"),
                                     lake.bronze.table("survey_responses"))
    gold = stages.build_gold(lake)
    gold_tables = {n: lake.gold.table(n) for n in stages.GOLD_TABLES}
    warehouse = stages.load_warehouse(lake.warehouse, lake.silver.table("silver_jobs"),
                                      gold_tables)
    bronze = lake.bronze.row_counts(["job_postings", "repositories", "survey_responses"])
    return (bronze.select(F.lit("bronze").alias("stage"), "table_name", "row_count")
            .unionByName(silver.select(F.lit("silver").alias("stage"),
                                       F.col("table").alias("table_name"), "row_count"))
            .unionByName(gold.select(F.lit("gold").alias("stage"),
                                     F.col("table").alias("table_name"), "row_count"))
            .unionByName(warehouse.select(F.lit("warehouse").alias("stage"), "table_name",
                                          "row_count")))
