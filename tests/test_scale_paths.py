"""Large-dimension and hot-key paths give the same answers.  Rows are made up for the tests."""

from pyspark.sql import functions as F

from talentlake.operators import clean
from talentlake.operators.keys import dense_ids, foreign_key_report
from talentlake.operators.warehouse import dimensions_with_sizes, fact_jobs, jobs_denormalized
from talentlake.plans import jobs, stages
from tests.conftest import data_dir
from tests.test_cleaning import POSTING, posting


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_fact_without_broadcast_matches(spark):
    silver = jobs.silver_jobs(spark, data_dir("sf0.01"))
    small, flags = dimensions_with_sizes(silver)
    big, no_flags = dimensions_with_sizes(silver, max_rows=0)
    assert all(flags.values()) and not any(no_flags.values())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = fact_jobs(silver, big, no_flags)
        assert _rows(shuffled) == _rows(fact_jobs(silver, small, flags))
        back = jobs_denormalized(shuffled, big, no_flags)
        assert _rows(back) == _rows(jobs_denormalized(shuffled, small, flags))
        fk = foreign_key_report(shuffled, "job_id", {"company_id": big["company"]})
        assert fk.count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_hot_key_third_of_rows(spark):
    hot = [posting(i, company="Hot Employer", title=f"Role {i % 5}") for i in range(600)]
    rest = [posting(1000 + i, company=f"Company {i}", title="Other") for i in range(1200)]
    repeats = [posting(7, company="Hot Employer", title="Role 2")] * 300
    silver = clean.silver_jobs(spark.createDataFrame(hot + rest + repeats, POSTING).repartition(7))
    assert silver.count() == 1800
    dims, flags = dimensions_with_sizes(silver)
    fact = fact_jobs(silver, dims, flags)
    ids = fact.agg(F.min("job_id"), F.max("job_id"), F.countDistinct("job_id")).first()
    assert tuple(ids) == (1, 1800, 1800)
    hot_id = dims["company"].where("company_name = 'Hot Employer'").first().company_id
    assert fact.where(F.col("company_id") == hot_id).count() == 600


def test_tie_split_keeps_ids_dense(spark):
    df = spark.createDataFrame([("same",)] * 999 + [("other",)], "v string")
    got = dense_ids(df, ["v"], "id", num_partitions=6, split_ties=True)
    ids = sorted(r.id for r in got.where("v = 'same'").collect())
    assert ids == list(range(2, 1001))


def test_cleaning_rerun_gives_same_tables(spark):
    folder = data_dir("sf0.01")
    lake = jobs.new_lake(spark, "test_rerun_silver")
    tables = [jobs.read_table(spark, folder, n)
              for n in ("job_postings", "repositories", "survey_responses")]
    first = stages.bronze_to_silver(lake, *tables).collect()
    snap = {n: _rows(lake.silver.table(n)) for n in ("silver_jobs", "silver_repositories",
                                                     "silver_survey")}
    second = stages.bronze_to_silver(lake, *tables).collect()
    assert first == second
    assert {n: _rows(lake.silver.table(n)) for n in snap} == snap


def test_empty_silver_loads_empty_warehouse(spark):
    folder = data_dir("sf0.01")
    empty = jobs.silver_jobs(spark, folder).limit(0)
    lake = jobs.new_lake(spark, "test_empty_load")
    gold = jobs._gold(spark, folder)
    counts = {r.table_name: r.row_count for r in
              stages.load_warehouse(lake.warehouse, empty, gold).collect()}
    assert counts["fact_jobs"] == 0 and counts["dim_company"] == 0
    assert counts["gold_salary_by_category"] > 0
    assert lake.warehouse.table("fact_jobs").count() == 0


def test_ids_same_with_many_coalesced_ranges(spark):
    silver = jobs.silver_jobs(spark, data_dir("sf0.01"))
    base_dims, base_flags = dimensions_with_sizes(silver)
    base = _rows(fact_jobs(silver, base_dims, base_flags))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        dims, flags = dimensions_with_sizes(silver)
        assert _rows(dims["company"]) == _rows(base_dims["company"])
        assert _rows(fact_jobs(silver, dims, flags)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
