"""Named jobs over a folder of source tables.

Each job takes a session and the folder holding the lake's input tables
(``job_postings``, ``repositories``, ``survey_responses``, ``api_events``,
``event_messages``, ``raw_pages``, one Parquet file each) and returns a
DataFrame.  Jobs that write tables do so under a fresh run folder of the lake
root (see :func:`talentlake.session.lake_root`) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentlake.functions import json_records
from talentlake.operators import clean, marts, serving
from talentlake.operators.warehouse import dimension, dimensions_with_sizes
from talentlake.operators.warehouse import fact_jobs as build_fact
from talentlake.operators.warehouse import jobs_denormalized as denormalize
from talentlake.plans import stages
from talentlake.session import new_run_dir
from talentlake.sources.files import read_table


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def new_lake(spark: SparkSession, name: str) -> stages.Lake:
    """A lake in a fresh run folder, with its own catalog databases."""
    return stages.Lake(spark, new_run_dir(spark, name))


# -- silver --------------------------------------------------------------------

def silver_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Silver postings computed from the bronze postings (no write)."""
    return clean.silver_jobs(read_table(spark, folder, "job_postings"))


def silver_repositories(spark: SparkSession, folder: str) -> DataFrame:
    return clean.silver_repositories(read_table(spark, folder, "repositories"))


def silver_survey(spark: SparkSession, folder: str) -> DataFrame:
    return clean.silver_survey(read_table(spark, folder, "survey_responses"))


def clean_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bronze postings into the silver jobs table and return the table."""
    lake = new_lake(spark, "clean_jobs")
    lake.silver.replace("silver_jobs", silver_jobs(spark, folder))
    return lake.silver.table("silver_jobs")


def clean_repositories(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bronze repositories into the silver table and return the table."""
    lake = new_lake(spark, "clean_repositories")
    lake.silver.replace("silver_repositories", silver_repositories(spark, folder))
    return lake.silver.table("silver_repositories")


def clean_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the bronze survey into the silver table and return the table."""
    lake = new_lake(spark, "clean_survey")
    lake.silver.replace("silver_survey", silver_survey(spark, folder))
    return lake.silver.table("silver_survey")


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job as a whole; reports rows per silver table."""
    jobs, repos, survey = _tables(spark, folder, "job_postings", "repositories",
                                  "survey_responses")
    return stages.bronze_to_silver(new_lake(spark, "bronze_to_silver"), jobs, repos, survey)


# -- gold ----------------------------------------------------------------------

def _gold(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return stages.gold_tables(silver_jobs(spark, folder), silver_repositories(spark, folder),
                              silver_survey(spark, folder))


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bronze to silver, then compute and replace the four gold tables."""
    jobs, repos, survey = _tables(spark, folder, "job_postings", "repositories",
                                  "survey_responses")
    lake = new_lake(spark, "build_gold")
    stages.bronze_to_silver(lake, jobs, repos, survey)
    return stages.build_gold(lake)


def gold_jobs_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return marts.jobs_by_location(silver_jobs(spark, folder))


def gold_salary_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return marts.salary_by_category(silver_jobs(spark, folder))


def gold_language_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return marts.language_popularity(silver_repositories(spark, folder))


def gold_salary_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return marts.salary_by_country(silver_survey(spark, folder))


def approx_salary_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return marts.salary_quantiles_by_category(silver_jobs(spark, folder))


# -- warehouse -----------------------------------------------------------------

def dim_company(spark: SparkSession, folder: str) -> DataFrame:
    return dimension(silver_jobs(spark, folder), "company")


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return dimension(silver_jobs(spark, folder), "location")


def dim_source(spark: SparkSession, folder: str) -> DataFrame:
    return dimension(silver_jobs(spark, folder), "source")


def dim_category(spark: SparkSession, folder: str) -> DataFrame:
    return dimension(silver_jobs(spark, folder), "category")


def star_schema(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, DataFrame],
                                                             dict[str, bool]]:
    """The fact, its dimensions and which dimensions are small enough to broadcast."""
    postings = read_table(spark, folder, "job_postings")
    dims, broadcast = dimensions_with_sizes(clean.silver_jobs(postings, repeats=True))
    return build_fact(clean.silver_jobs(postings), dims, broadcast), dims, broadcast


def fact_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return star_schema(spark, folder)[0]


def jobs_denormalized(spark: SparkSession, folder: str) -> DataFrame:
    fact, dims, broadcast = star_schema(spark, folder)
    return denormalize(fact, dims, broadcast)


def list_jobs(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """The first postings of the star schema, with names, under a bounded limit."""
    return serving.first_jobs(silver_jobs(spark, folder), limit)


def list_companies(spark: SparkSession, folder: str) -> DataFrame:
    return serving.list_dimension(dim_company(spark, folder), "company_name")


def list_locations(spark: SparkSession, folder: str) -> DataFrame:
    return serving.list_dimension(dim_location(spark, folder), "location_name")


def list_sources(spark: SparkSession, folder: str) -> DataFrame:
    return serving.list_dimension(dim_source(spark, folder), "source_name")


def list_categories(spark: SparkSession, folder: str) -> DataFrame:
    return serving.list_dimension(dim_category(spark, folder), "category_name")


def warehouse_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Load part of a warehouse (the gold copies) from the tables, then recreate
    all twelve warehouse tables empty."""
    lake = new_lake(spark, "warehouse_reset")
    stages.publish_gold(lake.warehouse, _gold(spark, folder))
    return stages.warehouse_reset(lake.warehouse)


def publish_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gold from the tables and copy it into the warehouse under the
    declared types."""
    lake = new_lake(spark, "publish_gold")
    return stages.publish_gold(lake.warehouse, _gold(spark, folder))


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Silver and gold from the tables, then a checked, full warehouse refresh."""
    return stages.refresh_lake(new_lake(spark, "load_warehouse"), *_tables(
        spark, folder, "job_postings", "repositories", "survey_responses"))


# -- serving over the published gold copies ----------------------------------------

def _published(spark: SparkSession, folder: str, gold_name: str) -> DataFrame:
    return stages.published_copy(_gold(spark, folder)[gold_name], gold_name)


def rank_locations(spark: SparkSession, folder: str) -> DataFrame:
    return serving.rank_locations(_published(spark, folder, "jobs_by_location"))


def rank_categories(spark: SparkSession, folder: str) -> DataFrame:
    return serving.rank_categories(_published(spark, folder, "salary_by_category"))


def rank_languages(spark: SparkSession, folder: str) -> DataFrame:
    return serving.rank_languages(_published(spark, folder, "github_language_popularity"))


def rank_countries(spark: SparkSession, folder: str) -> DataFrame:
    return serving.rank_countries(_published(spark, folder, "developer_salary_by_country"))


def export_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """The category ranking exported as one JSON object per row."""
    return json_records(rank_categories(spark, folder))


def top_repos_per_language(spark: SparkSession, folder: str) -> DataFrame:
    return serving.top_repos_per_language(silver_repositories(spark, folder))




def language_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Survey languages: respondents using each and respondents wanting it."""
    return marts.language_demand(silver_survey(spark, folder))


def salary_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Salary figures of postings per contract type and contract time."""
    return marts.salary_by_contract(silver_jobs(spark, folder))


def remote_work_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Survey respondents per country and remote-work answer."""
    return marts.remote_work_by_country(silver_survey(spark, folder))


def postings_by_search(spark: SparkSession, folder: str) -> DataFrame:
    """Collected postings per search country and query."""
    return marts.postings_by_search(read_table(spark, folder, "job_postings"))


def top_hiring_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty companies with most postings."""
    return serving.top_hiring_companies(silver_jobs(spark, folder))


def collection_days(spark: SparkSession, folder: str) -> DataFrame:
    """Postings and repositories collected per collection day."""
    postings, repos = _tables(spark, folder, "job_postings", "repositories")
    return marts.collection_days(postings, repos)


def star_quantiles_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate star quartiles of repositories per language."""
    return marts.star_quantiles_by_language(silver_repositories(spark, folder))
