"""Updates of a stored lake: single collection days, kept ids and loads that stop halfway."""

import math

import pytest
from pyspark.sql import functions as F

from talentlake.operators import clean
from talentlake.plans import stages
from talentlake.operators import marts
from talentlake.plans.history import gold_history
from talentlake.plans.incremental import add_collection_days
from talentlake.schemas import DIMENSIONS
from talentlake.sources.files import read_table
from tests.conftest import data_dir


def rows_by_key(frame):
    return {r[0]: tuple(r)[1:] for r in frame.collect()}


def same(found, expected):
    """Equal keys and values; means may differ in their last digits, and NaN equals NaN."""
    return found.keys() == expected.keys() and all(
        a == b or (isinstance(a, float) and isinstance(b, float) and
                   (math.isnan(a) and math.isnan(b) or math.isclose(a, b, rel_tol=1e-9)))
        for k in found for a, b in zip(found[k], expected[k]))


def test_days_added_one_by_one_equal_a_full_rebuild(spark, scratch):
    jobs, repositories = (read_table(spark, data_dir("sf0.01"), n) for n in ("job_postings", "repositories"))
    survey = clean.silver_survey(read_table(spark, data_dir("sf0.01"), "survey_responses"))
    days = sorted({r[0] for t in (jobs, repositories) for r in t.select("collection_date").distinct().collect()})
    lake = stages.Lake(spark, f"{scratch}/days_lake")
    early = F.col("collection_date") < days[-2]
    add_collection_days(lake, jobs.where(early), repositories.where(early))
    for day in (days[-2], days[-1], days[-1]):
        add_collection_days(lake, jobs.where(F.col("collection_date") == day), repositories.where(F.col("collection_date") == day))
    rebuilt = stages.gold_tables(clean.silver_jobs(jobs), clean.silver_repositories(repositories), survey)
    for name in ("jobs_by_location", "salary_by_category", "github_language_popularity"):
        assert same(rows_by_key(lake.gold.table(name)), rows_by_key(rebuilt[name])), name
    assert lake.silver.table("silver_jobs").count() == clean.silver_jobs(jobs).count()


def test_a_day_without_postings_can_be_added(spark, scratch):
    jobs, repositories = (read_table(spark, data_dir("sf0.001"), n) for n in ("job_postings", "repositories"))
    lake = stages.Lake(spark, f"{scratch}/quiet_day_lake")
    add_collection_days(lake, jobs, repositories)
    before = rows_by_key(lake.gold.table("jobs_by_location"))
    add_collection_days(lake, jobs.limit(0), repositories.limit(0))
    assert rows_by_key(lake.gold.table("jobs_by_location")) == before


def silver(spark, *names):
    rows = [("job", n, f"in {n}", None, None, None, None, None, None, "board") for n in names]
    return spark.createDataFrame(rows, clean.SILVER_JOBS)


def test_known_names_keep_their_ids(spark, scratch):
    store = stages.Lake(spark, f"{scratch}/kept_ids_lake").warehouse
    stages.load_warehouse(store, silver(spark, "b", "d"), {}, keep_ids=True)
    for _ in range(2):
        stages.load_warehouse(store, silver(spark, "e", "d", "a", "C"), {}, keep_ids=True)
        companies = {r.company_name: r.company_id for r in store.table("dim_company").collect()}
        assert companies == {"b": 1, "d": 2, "C": 3, "a": 4, "e": 5}
        assert sorted(r.company_id for r in store.table("fact_jobs").collect()) == [2, 3, 4, 5]
        assert store.table("dim_category").count() == 0


def test_a_load_that_stops_halfway_leaves_the_old_one(spark, scratch):
    root = f"{scratch}/stopped_lake"
    store = stages.Lake(spark, root).warehouse
    stages.load_warehouse(store, silver(spark, "b"), {})
    failing = spark.createDataFrame([("x", 1)], "location string, job_count int").withColumn(
        "location", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up for the test"):
        stages.load_warehouse(store, silver(spark, "a", "b"), {"jobs_by_location": failing})
    for reader in (store, stages.Lake(spark, root).warehouse):
        assert {d: reader.table(f"dim_{d}").count() for d in DIMENSIONS} == {"company": 1, "location": 1, "source": 1, "category": 0}
        assert reader.table("fact_jobs").count() == 1 and not reader.exists("gold_jobs_by_location")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_equals_gold_tables_built_from_the_days_so_far(spark, scale):
    jobs, repositories = (read_table(spark, data_dir(scale), n) for n in ("job_postings", "repositories"))
    history = gold_history(jobs, repositories).collect()
    days = sorted({r[0] for t in (jobs, repositories) for r in t.select("collection_date").distinct().collect()})
    assert {r.collection_date for r in history} <= set(days)
    for day in (days[0], days[len(days) // 2], days[-1]):
        so_far = F.col("collection_date") <= day
        silver = clean.silver_jobs(jobs.where(so_far))
        expected = {}
        for name, table, average in (
                ("jobs_by_location", marts.jobs_by_location(silver), None),
                ("salary_by_category", marts.salary_by_category(silver), "avg_salary_min"),
                ("github_language_popularity", marts.language_popularity(clean.silver_repositories(repositories.where(so_far))), "avg_stars")):
            expected |= {(name, r[0]): (r[1], average and r[average]) for r in table.collect()}
        assert same({(r.table_name, r.group_value): (r.row_count, r.average) for r in history if r.collection_date == day}, expected)


def test_a_repository_changes_language_and_vanishes(spark):
    seen = [(1, "d1", "a", "Go", "5", None, None), (1, "d1", "a", "Go", "5", None, None), (1, "d3", "a", "Rust", None, None, None),
            (1, "d4", None, "Rust", "9", None, None), (2, "d2", "b", "go ", "7", None, None)]
    repositories = spark.createDataFrame(seen, "id long, collection_date string, name string, language string, stargazers_count string, "
                                               "updated_at string, search_language string")
    none = spark.createDataFrame([], "title string, company_display_name string, collection_date string")
    assert {tuple(r)[0:1] + tuple(r)[2:] for r in gold_history(none, repositories).collect()} == {
        ("d1", "go", 1, 5.0), ("d2", "go", 2, 6.0), ("d3", "go", 1, 7.0), ("d3", "rust", 1, None), ("d4", "go", 1, 7.0)}
