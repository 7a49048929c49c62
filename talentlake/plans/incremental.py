"""Daily updates that leave earlier collection days alone.

Silver postings are kept by collection day.  What the gold tables need of a day's postings is kept as partial
totals per day and group, a few rows that add up to the gold tables.  So a day can be added, or collected again,
without reading other days' postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.operators import clean, marts
from talentlake.plans.stages import Lake, counts_frame

DAY = "collection_date"


def _location_totals(jobs: DataFrame) -> DataFrame:
    return jobs.groupBy(DAY, "location").agg(F.count(F.lit(1)).alias("job_count"))


def _category_totals(jobs: DataFrame) -> DataFrame:
    """Sums and counts instead of means, so that days can be added up."""
    return jobs.where(F.col("salary_min").isNotNull()).groupBy(DAY, "category").agg(
        F.count(F.lit(1)).alias("job_count"), F.sum("salary_min").alias("sum_min"), F.sum("salary_max").alias("sum_max"),
        F.count("salary_max").alias("count_max"), F.min("salary_min").alias("min_salary"),
        F.max("salary_max").alias("max_salary"))


def _add_up_locations(totals: DataFrame) -> DataFrame:
    return totals.groupBy("location").agg(F.sum("job_count").alias("job_count"))


def _add_up_categories(totals: DataFrame) -> DataFrame:
    return totals.groupBy("category").agg(
        F.sum("job_count").alias("job_count"),
        (F.sum("sum_min") / F.sum("job_count")).alias("avg_salary_min"),
        F.try_divide(F.sum("sum_max"), F.sum("count_max")).alias("avg_salary_max"),
        F.min("min_salary").alias("min_salary"), F.max("max_salary").alias("max_salary"))


def add_collection_days(lake: Lake, jobs: DataFrame, repositories: DataFrame) -> DataFrame:
    """Fold the bronze rows of one or more whole collection days into silver and gold; report rows per gold table.

    Postings of these days replace what was stored for them, so adding a day twice changes nothing.
    Repositories must be at least as recent as the stored ones: each replaces its earlier row, and disappears if
    its newest record lacks a name or language.  An empty lake can take all days at once.  The silver tables
    become visible together, then the three gold tables.
    """
    silver, gold = lake.silver, lake.gold
    day_jobs = silver.stage_partitions("silver_jobs", clean.silver_jobs(jobs, keep=(DAY,)), [DAY])
    fresh = clean.silver_repositories(repositories)
    if silver.exists("silver_repositories"):
        collected = repositories.select(F.col("id").cast("long").alias("repository_id")).distinct()
        fresh = silver.table("silver_repositories").join(collected, "repository_id", "left_anti").unionByName(fresh)
    silver.commit(day_jobs, silver.stage("silver_repositories", fresh))

    added = silver.table("silver_jobs").where(F.col(DAY).isin([part[0] for part in day_jobs.parts]))
    gold.commit(gold.stage_partitions("location_days", _location_totals(added), [DAY]),
                gold.stage_partitions("category_days", _category_totals(added), [DAY]))
    tables = {"jobs_by_location": _add_up_locations(gold.table("location_days")),
              "salary_by_category": _add_up_categories(gold.table("category_days")),
              "github_language_popularity": marts.language_popularity(silver.table("silver_repositories"))}
    staged = [gold.stage(name, rows) for name, rows in tables.items()]
    gold.commit(*staged)
    return counts_frame(lake.spark, [(load.table_name, load.rows) for load in staged])
