"""Physical-plan properties that keep the jobs fast at scale."""

import contextlib
import io

import pytest

from talentlake.operators import clean
from talentlake.plans import collect_jobs, jobs, stream_jobs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")

LAZY_JOBS = [
    (jobs, "gold_jobs_by_location"), (jobs, "gold_salary_by_category"),
    (jobs, "gold_language_popularity"), (jobs, "gold_salary_by_country"),
    (jobs, "approx_salary_quantiles_by_category"), (jobs, "rank_locations"),
    (jobs, "rank_categories"), (jobs, "rank_languages"), (jobs, "rank_countries"),
    (jobs, "export_json_records"), (jobs, "top_repos_per_language"), (jobs, "list_jobs"),
    (jobs, "language_demand"), (jobs, "salary_by_contract"),
    (jobs, "remote_work_by_country"), (jobs, "postings_by_search"),
    (jobs, "top_hiring_companies"), (jobs, "collection_days"),
    (jobs, "star_quantiles_by_language"),
    (collect_jobs, "unnest_pages"), (collect_jobs, "ingest_manifest"),
    (collect_jobs, "flatten_records"), (stream_jobs, "parse_event_messages"),
    (stream_jobs, "list_events"), (stream_jobs, "rank_event_types"),
    (stream_jobs, "rank_active_repos"), (stream_jobs, "approx_distinct_events_by_type"),
    (jobs, "fact_jobs"), (jobs, "jobs_denormalized"),
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,name", LAZY_JOBS)
def test_no_python_in_plans(spark, module, name):
    text = plan(getattr(module, name)(spark, data_dir("sf0.01")))
    assert not [n for n in PYTHON_NODES if n in text]


def test_keyed_dedup_and_top_k_limit_before_the_shuffle(spark):
    text = plan(jobs.top_repos_per_language(spark, data_dir("sf0.01")))
    assert text.count("WindowGroupLimit") >= 4
    assert "row_number(), 1, Partial" in text
    assert "row_number(), 1000, Partial" in text


def test_filters_reach_the_scan(spark):
    text = plan(jobs.gold_salary_by_category(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(salary_min), IsNotNull(title)" in text
    country = plan(jobs.gold_salary_by_country(spark, data_dir("sf0.01")))
    assert "IsNotNull(ResponseId)" in country and "IsNotNull(ConvertedCompYearly)" in country


def test_aggregates_are_partial_before_the_shuffle(spark):
    text = plan(jobs.gold_jobs_by_location(spark, data_dir("sf0.01")))
    assert "partial_count" in text
    demand = plan(jobs.language_demand(spark, data_dir("sf0.01")))
    assert "partial_sum" in demand


def test_only_needed_columns_are_read(spark):
    text = plan(jobs.gold_salary_by_country(spark, data_dir("sf0.01")))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "ConvertedCompYearly" in read and "LanguageHaveWorkedWith" not in read
    events = plan(stream_jobs.rank_event_types(spark, data_dir("sf0.01")))
    read = [line for line in events.splitlines() if line.startswith("ReadSchema")][0]
    assert read == "ReadSchema: struct<value:binary>"


def test_small_dimensions_join_by_broadcast(spark):
    text = plan(jobs.fact_jobs(spark, data_dir("sf0.01")))
    assert text.count("BroadcastHashJoin LeftOuter") == 4
    assert "SortMergeJoin" not in text


def test_dimension_names_are_read_without_descriptions(spark):
    postings = spark.read.parquet(f"{data_dir()}/job_postings.parquet")
    plan = clean.silver_jobs(postings, repeats=True).select("company").distinct()._jdf.queryExecution().toString()
    physical = plan[plan.index("== Physical Plan =="):]
    assert "description" not in physical
