"""Pages, flattening, manifests, bronze CSV and the raw archive.

Page bodies and postings here are made up for the tests.
"""

import json
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.operators import ingest
from talentlake.plans import collect, collect_jobs, jobs
from talentlake.sources.files import bronze_csv_write, csv_scan, raw_json_snapshot
from talentlake.sources.files import read_table
from tests.conftest import data_dir

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("collection_date", T.StringType()),
    T.StructField("search_country", T.StringType()), T.StructField("search_query", T.StringType()),
    T.StructField("search_language", T.StringType()), T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType())])


def _posting(i, **extra):
    rec = {"id": str(i), "title": f" Engineer {i}\t", "company": {"display_name": "Acme "},
           "location": {"display_name": "Lyon", "area": ["France", "Lyon"]},
           "category": {"label": "IT"}, "salary_min": 1000.5 * i, "salary_max": None,
           "contract_type": "permanent", "created": "2024-01-01T00:00:00Z",
           "description": 'line one\nline "two", done'}
    rec.update(extra)
    return rec


def pages(spark):
    at = datetime(2024, 1, 2)
    good = json.dumps({"count": 3, "results": [_posting(1), _posting(2, company=None),
                                               _posting(1)]})
    repos = json.dumps({"total_count": 2, "incomplete_results": False, "items": [
        {"id": 7, "name": "a", "owner": {"login": "x"}, "stargazers_count": 12,
         "forks_count": 1, "open_issues_count": 0},
        {"name": "no-id", "owner": None, "stargazers_count": 3}]})
    rows = [
        (1, "postings", "20240102", "fr", "data engineer", None, 1, 200, at, good),
        (2, "postings", "20240102", "de", "data analyst", None, 1, 200, at,
         '{"count": 0, "results": []}'),
        (3, "postings", "20240102", "gb", "data engineer", None, 2, 429, at, '{"error": "slow"}'),
        (4, "postings", "20240103", "fr", "data engineer", None, 1, 200, at, good[:40]),
        (5, "postings", "20240103", "nl", "data engineer", None, 2, 200, at, '{"count": 5}'),
        (6, "repositories", "20240102", None, None, "python", 1, 200, at, repos),
        (7, "repositories", "20240102", None, None, "go", 1, 503, at, "oops"),
    ]
    return spark.createDataFrame(rows, PAGES)


def test_unnest_pages_positions_and_ids(spark):
    got = sorted(tuple(r) for r in ingest.unnest_pages(pages(spark)).collect())
    assert got == [(1, "postings", 1, "1"), (1, "postings", 2, "2"), (1, "postings", 3, "1"),
                   (6, "repositories", 1, "7"), (6, "repositories", 2, None)]


def test_manifest_counts_runs_including_empty_ones(spark):
    got = {(r.source, r.collection_date, r.search_language): r for r in
           ingest.ingest_manifest(pages(spark)).collect()}
    a = got[("postings", "20240102", None)]
    assert (a.countries, a.queries, a.pages_requested, a.total_records) == (
        ["de", "fr", "gb"], ["data analyst", "data engineer"], 3, 3)
    b = got[("postings", "20240103", None)]
    assert (b.pages_requested, b.total_records) == (2, 0)
    assert got[("repositories", "20240102", "python")].total_records == 2
    assert got[("repositories", "20240102", "go")].countries == []
    assert got[("repositories", "20240102", "go")].total_records == 0


def test_collect_postings_lands_bronze_and_archive(spark):
    lake = jobs.new_lake(spark, "test_collect_postings")
    rows = collect.collect_postings(lake, pages(spark)).collect()
    assert len(rows) == 3
    by_id = sorted(rows, key=lambda r: (r.id, r.company_display_name is None))
    assert by_id[0].title == " Engineer 1\t" and by_id[0].company_display_name == "Acme "
    assert by_id[2].company_display_name is None and by_id[2].salary_min == 2001.0
    bronze = lake.bronze.table("job_postings").collect()
    assert sorted(repr(tuple(r)) for r in bronze) == sorted(repr(tuple(r)) for r in rows)
    archive = lake.raw.table("postings").groupBy("collection_date").count().collect()
    assert [tuple(r) for r in archive] == [("20240102", 3)]


def test_empty_collection_keeps_bronze(spark):
    lake = jobs.new_lake(spark, "test_empty_collection")
    collect.collect_postings(lake, pages(spark))
    before = lake.bronze.table("job_postings").count()
    empty = pages(spark).where(F.col("page_id") == 2)
    assert collect.collect_postings(lake, empty).count() == 0
    assert lake.bronze.table("job_postings").count() == before == 3


def test_collect_law_at_scale(spark):
    folder = data_dir("sf0.01")
    raw = read_table(spark, folder, "raw_pages")
    expected = ingest.ingest_manifest(raw).where("source = 'postings'").agg(
        F.sum("total_records")).first()[0]
    assert collect_jobs.collect_postings(spark, folder).count() == expected


def test_flatten_keeps_every_value(spark):
    folder = data_dir("sf0.01")
    src = read_table(spark, folder, "job_postings")
    flat = ingest.flatten_records(src)
    assert flat.columns[:8] == ["id", "title", "description", "company_display_name",
                                "location_display_name", "location_area", "category_label",
                                "category_tag"]
    back = flat.select(
        "id", F.from_json("location_area", "array<string>").alias("area"),
        "company_display_name")
    orig = src.select("id", F.col("location.area").alias("area"),
                      F.col("company.display_name").alias("company_display_name"))
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_bronze_csv_round_trip_is_exact(spark, scratch):
    rows = [("1", 'a "quoted", value\nnext line', "\ttab nbsp ", " lead", "", None),
            ("2", "Ünïcödé", "x", "y ", "z", "w")]
    df = spark.createDataFrame(rows, "id string, a string, b string, c string, d string, "
                                     "e string")
    path = f"{scratch}/csv_round_trip"
    bronze_csv_write(df.repartition(2), path)
    back = csv_scan(spark, path).select(*df.columns)
    got = sorted(tuple(r) for r in back.collect())
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_bronze_csv_round_trip_over_postings(spark):
    folder = data_dir("sf0.01")
    back = collect_jobs.bronze_csv_round_trip(spark, folder)
    src = read_table(spark, folder, "job_postings").select(
        "id", "title", "description",
        F.col("company.display_name").alias("company_display_name"), "salary_min", "created")
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in src.columns]
    assert back.select(norm).exceptAll(src.select(norm)).count() == 0
    assert src.select(norm).exceptAll(back.select(norm)).count() == 0


def test_day_rewrite_replaces_only_that_day(spark):
    lake = jobs.new_lake(spark, "test_day_rewrite")
    rows = spark.createDataFrame(
        [(str(i), f"2024010{d}") for d in (1, 2, 3) for i in range(d * 3)],
        "id string, collection_date string")
    raw_json_snapshot(lake.raw, "postings", rows, ["collection_date"])
    raw_json_snapshot(lake.raw, "postings", rows.where("collection_date = '20240103' AND id < '2'"),
                      ["collection_date"])
    got = {r.collection_date: r["count"] for r in
           lake.raw.table("postings").groupBy("collection_date").count().collect()}
    assert got == {"20240101": 3, "20240102": 6, "20240103": 2}


def test_survey_file_is_archived_unchanged(spark):
    folder = data_dir("sf0.01")
    lake = jobs.new_lake(spark, "test_survey_file")
    path = f"{folder}/survey_responses.parquet"
    out = collect.load_survey_file(spark, lake, path, "20240331")
    src = spark.read.parquet(path)
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0
    archived = lake.raw.table("survey").select("collection_date").distinct().collect()
    assert [r[0] for r in archived] == ["20240331"]


def test_missing_survey_file_fails(spark):
    lake = jobs.new_lake(spark, "test_missing_survey")
    try:
        collect.load_survey_file(spark, lake, "/nonexistent/survey.parquet", "20240331")
    except FileNotFoundError:
        return
    raise AssertionError("a missing survey file must fail")


def test_odd_list_elements_each_give_one_row(spark):
    at = datetime(2024, 1, 2)
    body = '{"results": [null, 5, {"id": 12, "company": "not an object"}, {"id": "13"}]}'
    df = spark.createDataFrame([(9, "postings", "20240102", "fr", "q", None, 1, 200, at, body)],
                               PAGES)
    got = sorted(tuple(r) for r in ingest.unnest_pages(df).collect())
    assert got == [(9, "postings", 1, None), (9, "postings", 2, None),
                   (9, "postings", 3, "12"), (9, "postings", 4, "13")]
    rows = ingest.posting_bronze(ingest.raw_records(df, "postings")).collect()
    assert len(rows) == 4
    assert [r.company_display_name for r in rows] == [None, None, None, None]


def test_partition_values_needing_escapes(spark):
    lake = jobs.new_lake(spark, "test_partition_escapes")
    langs = ["c#", "a/b", "x y:z", None, "python"]
    rows = spark.createDataFrame([(i, lang) for i, lang in enumerate(langs) for _ in range(i + 1)],
                                 "n int, search_language string")
    raw_json_snapshot(lake.raw, "repos", rows, ["search_language"])
    again = spark.createDataFrame([(99, "c#"), (98, None)], "n int, search_language string")
    raw_json_snapshot(lake.raw, "repos", again, ["search_language"])
    got = {r.search_language: r["count"] for r in
           lake.raw.table("repos").groupBy("search_language").count().collect()}
    assert got == {"c#": 1, "a/b": 2, "x y:z": 3, None: 1, "python": 5}


def test_csv_survey_delivery_keeps_text(spark, scratch):
    # A small survey file made up for the test, delivered as CSV.
    path = f"{scratch}/survey_delivery.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write('ResponseId,Country,ConvertedCompYearly,LanguageHaveWorkedWith\n')
        out.write('1, Côte d\'Ivoire ,NA," Python;SQL"\n')
        out.write('2,"Bosnia, and ""Herzegovina""",NaN,\n')
    lake = jobs.new_lake(spark, "test_csv_survey")
    got = sorted(tuple(r) for r in
                 collect.load_survey_file(spark, lake, path, "20240331", fmt="csv").collect())
    assert got == [("1", " Côte d'Ivoire ", "NA", " Python;SQL"),
                   ("2", 'Bosnia, and "Herzegovina"', "NaN", None)]
