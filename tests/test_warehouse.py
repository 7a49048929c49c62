"""Star schema, keys and constraints.  Small rows here are made up for the tests."""


import pytest
from pyspark.sql import functions as F

from talentlake.operators import serving
from talentlake.operators.keys import dense_ids, foreign_key_violations, unique_violations
from talentlake.operators.warehouse import dimension, dimensions_with_sizes, fact_jobs
from talentlake.operators.warehouse import jobs_denormalized
from talentlake.plans import jobs, stages
from talentlake.sources.tables import conform
from tests.conftest import data_dir


def names(spark, values):
    return spark.createDataFrame([(v,) for v in values], "company string")


def test_dimension_is_exact_distinct_in_byte_order(spark):
    dim = dimension(names(spark, ["b", "B", "a", "acme", "Acme", None, "a", " a"]), "company")
    got = [tuple(r) for r in dim.orderBy("company_id").collect()]
    assert got == [(1, " a"), (2, "Acme"), (3, "B"), (4, "a"), (5, "acme"), (6, "b")]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dense_ids_do_not_depend_on_partitioning(spark, partitions):
    values = [f"name-{i % 997:04d}-{i % 7}" for i in range(5000)]
    df = names(spark, values).distinct().repartition(partitions)
    got = dense_ids(df, ["company"], "company_id", num_partitions=partitions).collect()
    want = sorted(set(values))
    assert sorted((r.company_id, r.company) for r in got) == list(enumerate(want, start=1))


def test_ties_take_consecutive_ids(spark):
    df = names(spark, ["x"] * 50 + ["a"] * 3 + ["z"])
    got = dense_ids(df, ["company"], "id", num_partitions=4, split_ties=True).collect()
    by_name = {}
    for r in got:
        by_name.setdefault(r.company, []).append(r.id)
    assert sorted(by_name["a"]) == [1, 2, 3]
    assert sorted(by_name["x"]) == list(range(4, 54))
    assert by_name["z"] == [54]


def test_fact_and_denormalized_round_trip(spark):
    silver = jobs.silver_jobs(spark, data_dir("sf0.01"))
    dims, broadcast = dimensions_with_sizes(silver)
    fact = fact_jobs(silver, dims, broadcast)
    assert fact.count() == silver.count()
    ids = fact.agg(F.min("job_id"), F.max("job_id"), F.countDistinct("job_id")).first()
    assert tuple(ids) == (1, silver.count(), silver.count())
    back = jobs_denormalized(fact, dims, broadcast).drop("job_id").withColumn(
        "created_at", F.to_timestamp("created_at", "yyyy-MM-dd'T'HH:mm:ssX"))
    expected = silver.withColumn("created_at", F.date_trunc("second", "created_at"))
    cols = expected.columns
    assert back.select(cols).exceptAll(expected.select(cols)).count() == 0
    assert expected.select(cols).exceptAll(back.select(cols)).count() == 0


def test_list_jobs_limits(spark):
    with pytest.raises(ValueError):
        serving.check_limit(0)
    with pytest.raises(ValueError):
        serving.check_limit(101)
    folder = data_dir("sf0.01")
    one = jobs.list_jobs(spark, folder, 1).collect()
    hundred = jobs.list_jobs(spark, folder, 100).collect()
    assert [r.job_id for r in one] == [1]
    assert [r.job_id for r in hundred] == list(range(1, 101))


def test_constraint_checks(spark):
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (3, None),
                                 (4, None), (5, "a")], "company_id int, company_name string")
    pk = {(r.key_value, r.row_count) for r in
          unique_violations("dim_company", dim, "company_id", primary=True).collect()}
    uq = {(r.key_value, r.row_count) for r in
          unique_violations("dim_company", dim, "company_name", primary=False).collect()}
    assert pk == {("2", 2), (None, 1)}
    assert uq == {("a", 2)}
    fact = spark.createDataFrame([(1, 1), (2, 9), (3, None), (4, 9)], "job_id int, company_id int")
    fk = {tuple(r) for r in foreign_key_violations(fact, "job_id", dim, "company_id").collect()}
    assert fk == {(2, 9), (4, 9)}


def test_publish_fails_on_count_overflow(spark):
    big = spark.createDataFrame([("x", 3_000_000_000)], "location string, job_count long")
    with pytest.raises(Exception, match="32-bit"):
        conform(big, stages.GOLD_TABLES["jobs_by_location"][1]).collect()


def _snapshot(store, names):
    return {n: sorted(repr(tuple(r)) for r in store.table(n).collect()) for n in names}


def test_load_twice_is_identical_and_reset_empties(spark):
    folder = data_dir("sf0.01")
    lake = jobs.new_lake(spark, "test_load_twice")
    silver = jobs.silver_jobs(spark, folder)
    gold = jobs._gold(spark, folder)
    first = {r.table_name: r.row_count for r in
             stages.load_warehouse(lake.warehouse, silver, gold).collect()}
    tables = list(first)
    before = _snapshot(lake.warehouse, tables)
    stages.load_warehouse(lake.warehouse, silver, gold)
    assert _snapshot(lake.warehouse, tables) == before
    assert first["fact_jobs"] == silver.count()
    reset = stages.warehouse_reset(lake.warehouse).collect()
    assert {r.table_name for r in reset} == set(stages.WAREHOUSE)
    assert all(r.row_count == 0 for r in reset)
    fact_types = [(r.column_name, r.data_type) for r in
                  sorted((r for r in reset if r.table_name == "fact_jobs"),
                         key=lambda r: r.position)]
    assert fact_types[0] == ("job_id", "IntegerType")
    assert fact_types[-1] == ("created_at", "StringType")


def test_failed_checks_keep_published_tables(spark, monkeypatch):
    folder = data_dir("sf0.01")
    lake = jobs.new_lake(spark, "test_failed_load")
    silver = jobs.silver_jobs(spark, folder)
    gold = jobs._gold(spark, folder)
    stages.load_warehouse(lake.warehouse, silver, gold)
    kept = ["dim_company", "fact_jobs", "gold_jobs_by_location"]
    before = _snapshot(lake.warehouse, kept)

    def broken(dims, fact, broadcast):
        doubled = dims["company"].unionByName(dims["company"])
        return unique_violations("dim_company", doubled, "company_id", primary=True)

    monkeypatch.setattr(stages, "constraint_report", broken)
    with pytest.raises(stages.ConstraintViolation):
        stages.load_warehouse(lake.warehouse, silver.limit(10),
                              {k: v.limit(1) for k, v in gold.items()})
    assert _snapshot(lake.warehouse, kept) == before


def test_top_repos_threshold(spark):
    rows = [(1, "a", "o/a", "python", 10), (2, "b", "o/b", "python", 11),
            (3, "c", "o/c", "python", None), (4, "d", "o/d", "cobol", 500),
            (5, "e", "o/e", "python", 11)]
    df = spark.createDataFrame(rows, "repository_id long, repository_name string, "
                                     "full_name string, language string, stars int")
    got = [tuple(r) for r in serving.top_repos_per_language(df, k=1).collect()]
    assert got == [("python", 1, 2, "b", "o/b", 11)]


def test_foreign_key_report_single_pass(spark):
    from talentlake.operators.keys import foreign_key_report
    fact = spark.createDataFrame([(1, 1, 5), (2, 9, None), (3, None, 7), (4, 9, 6)],
                                 "job_id int, company_id int, location_id int")
    company = spark.createDataFrame([(1,), (2,)], "company_id int")
    location = spark.createDataFrame([(5,), (6,)], "location_id int")
    got = {tuple(r) for r in foreign_key_report(
        fact, "job_id", {"company_id": company, "location_id": location},
        {"company_id": True}).collect()}
    assert got == {("company_id", 2, 9), ("company_id", 4, 9), ("location_id", 3, 7)}


def test_first_jobs_equal_published_listing(spark):
    folder = data_dir("sf0.01")
    silver = jobs.silver_jobs(spark, folder)
    dims, broadcast = dimensions_with_sizes(silver)
    fact = fact_jobs(silver, dims, broadcast)
    for limit in (1, 10, 100):
        published = serving.list_jobs(fact, dims, limit).collect()
        direct = serving.first_jobs(silver, limit).collect()
        assert [repr(tuple(r)) for r in direct] == [repr(tuple(r)) for r in published]


def test_sixty_four_bit_ids_on_request(spark):
    df = names(spark, ["b", "a", "c"])
    got = dense_ids(df, ["company"], "id", id_type="long")
    assert dict(got.dtypes)["id"] == "bigint"
    assert sorted((r.id, r.company) for r in got.collect()) == [(1, "a"), (2, "b"), (3, "c")]
