"""Cleaning rules on small hand-built rows.  All rows here are made up for the tests."""

import math
from datetime import datetime

from pyspark.sql import Row
from pyspark.sql import types as T

from talentlake.operators import clean, marts

POSTING = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("company", T.StructType([T.StructField("display_name", T.StringType())])),
    T.StructField("location", T.StructType([T.StructField("display_name", T.StringType())])),
    T.StructField("category", T.StructType([T.StructField("label", T.StringType())])),
    T.StructField("salary_min", T.StringType()), T.StructField("salary_max", T.StringType()),
    T.StructField("contract_type", T.StringType()), T.StructField("contract_time", T.StringType()),
    T.StructField("created", T.StringType()), T.StructField("search_query", T.StringType()),
])


def posting(i, title="Data Engineer", company="Acme", location=" Paris ", category="IT",
            smin="52000", smax="60000", created="2024-01-04T10:14:58Z", query="data engineer"):
    return (str(i), title, None if company is None else (company,), (location,), (category,),
            smin, smax, " permanent ", "full_time", created, query)


def silver(spark, rows):
    return clean.silver_jobs(spark.createDataFrame(rows, POSTING))


def test_whole_row_dedup_keeps_adverts_found_by_two_searches(spark):
    rows = [posting(1), posting(1), posting(1, query="data analyst")]
    out = silver(spark, rows).collect()
    assert len(out) == 2
    assert out[0] == out[1]


def test_titles_and_companies(spark):
    rows = [posting(1, title=None), posting(2, title="   "), posting(3, title="\tLead  "),
            posting(4, company=None), posting(5, title="  ÉQUIPE Données ", company=" Acme ")]
    out = {r.job_title: r for r in silver(spark, rows).collect()}
    assert set(out) == {"", "\tlead", "équipe données"}
    assert out["équipe données"].company == "Acme "
    assert out[""].location == "Paris"
    assert out[""].contract_type == "permanent"


def test_salary_parsing(spark):
    values = ["52000", "52000.0", " 52000", "", "n/a", "NaN", None]
    rows = [posting(i, smin=v) for i, v in enumerate(values)]
    got = sorted((r.salary_min for r in silver(spark, rows).collect()),
                 key=lambda x: (x is None, isinstance(x, float) and math.isnan(x), x))
    assert got[:3] == [52000.0, 52000.0, 52000.0]
    assert math.isnan(got[3])
    assert got[4:] == [None, None, None]


def test_created_layouts_are_utc(spark):
    values = ["2024-01-04T10:14:58Z", "2024-01-04 10:14:58", "2024-01-04", "04/01/2024", None]
    rows = [posting(i, created=v) for i, v in enumerate(values)]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [r.created_at for r in silver(spark, rows).orderBy("created_at").collect()]
        epoch = sorted((g.timestamp() if g else None) for g in got if g)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch == [datetime(2024, 1, 4).timestamp() - _local_offset(),
                     datetime(2024, 1, 4, 10, 14, 58).timestamp() - _local_offset(),
                     datetime(2024, 1, 4, 10, 14, 58).timestamp() - _local_offset()]
    assert got.count(None) == 2


def _local_offset():
    naive = datetime(2024, 1, 4)
    from datetime import timezone
    return naive.replace(tzinfo=timezone.utc).timestamp() - naive.timestamp()


REPO = T.StructType([T.StructField(n, T.StringType()) for n in (
    "name", "full_name", "language", "stargazers_count", "forks_count", "open_issues_count",
    "created_at", "updated_at", "pushed_at", "html_url", "search_language", "collection_date")]
    + [T.StructField("id", T.LongType()),
       T.StructField("owner", T.StructType([T.StructField("login", T.StringType())]))])


def repo(i, name="tool", language=" Python ", stars="5", date="20240101",
         updated="2024-01-02T10:00:00Z", search="python", forks="1", issues="2"):
    return (name, f"o/{name}", language, stars, forks, issues, "2020-01-01T00:00:00Z", updated,
            None, "https://example.org", search, date, i, (" owner ",))


def test_repository_latest_record_wins_before_filters(spark):
    rows = [
        repo(1, stars="5", date="20240101"), repo(1, stars="9", date="20240102"),
        repo(2, name="a"), repo(2, name=None, date="20240105"),
        repo(3, stars="7"), repo(3, stars=None), repo(3, stars="8", search="zig"),
        repo(4, stars="3", updated="2024-01-01T00:00:00Z"), repo(4, stars="1"),
        repo(5, stars="4", search="b"), repo(5, stars="4", search="a", name="winner"),
    ]
    out = {r.repository_id: r for r in
           clean.silver_repositories(spark.createDataFrame(rows, REPO)).collect()}
    assert set(out) == {1, 3, 4, 5}
    assert out[1].stars == 9
    assert out[3].stars == 8
    assert out[4].stars == 1
    assert out[5].repository_name == "winner"
    assert out[1].language == "python" and out[1].owner == "owner"


def test_repository_counters(spark):
    values = {"12.0": 12, "12.7": 12, "-3.9": -3, "many": None, "12.7k": None,
              "3000000000": None, "2147483647": 2147483647, "": None, "NaN": None}
    rows = [repo(i, stars=v) for i, v in enumerate(values)]
    out = {r.repository_id: r.stars for r in
           clean.silver_repositories(spark.createDataFrame(rows, REPO)).collect()}
    assert [out[i] for i in range(len(values))] == list(values.values())


SURVEY = T.StructType([T.StructField("ResponseId", T.LongType())] + [
    T.StructField(n, T.StringType()) for n in (
        "Country", "Employment", "RemoteWork", "DevType", "YearsCodePro", "ConvertedCompYearly",
        "LanguageHaveWorkedWith", "LanguageWantToWorkWith", "Industry")])


def test_survey_keeps_na_text_and_repeats(spark):
    rows = [(1, "NA", " Employed ", "Remote", "Dev", " 3 ", "NA", " Python;SQL", " Rust", "IT "),
            (1, "NA", " Employed ", "Remote", "Dev", " 3 ", "NA", " Python;SQL", " Rust", "IT "),
            (2, "Côte d'Ivoire\t", None, None, None, None, "NaN", None, None, None),
            (None, "France", None, None, None, None, "10", None, None, None)]
    out = clean.silver_survey(spark.createDataFrame(rows, SURVEY)).orderBy("developer_id").collect()
    assert len(out) == 3
    assert out[0].country == "NA" and out[0].salary_yearly is None
    assert out[0].years_code_pro == "3" and out[0].languages_used == " Python;SQL"
    assert out[2].country == "Côte d'Ivoire\t" and math.isnan(out[2].salary_yearly)


def test_category_salary_uses_lower_bound_filter(spark):
    rows = [posting(1, smin="10", smax=None), posting(2, smin="20", smax="40"),
            posting(3, smin=None, smax="90")]
    out = marts.salary_by_category(silver(spark, rows)).collect()
    assert out == [Row(category="IT", job_count=2, avg_salary_min=15.0, avg_salary_max=40.0,
                       min_salary=10.0, max_salary=40.0)]


def test_nan_ranks_above_numbers(spark):
    rows = [posting(1, smin="NaN", smax="NaN", category="A"),
            posting(2, smin="5", smax="7", category="A"),
            posting(3, smin="NaN", smax=None, category="B")]
    out = {r.category: r for r in marts.salary_by_category(silver(spark, rows)).collect()}
    assert out["A"].min_salary == 5.0 and math.isnan(out["A"].max_salary)
    assert math.isnan(out["A"].avg_salary_min)
    assert math.isnan(out["B"].min_salary) and out["B"].max_salary is None


def test_language_demand_counts_each_answer_once(spark):
    rows = [(1, None, None, None, None, None, None, "Python; SQL;Python", "Rust;NA", None),
            (2, None, None, None, None, None, None, "NA", " Python;;", None),
            (3, None, None, None, None, None, None, None, None, None)]
    survey = clean.silver_survey(spark.createDataFrame(rows, SURVEY))
    got = {r.language: (r.developers_using, r.developers_wanting)
           for r in marts.language_demand(survey).collect()}
    assert got == {"Python": (1, 1), "SQL": (1, 0), "Rust": (0, 1)}


def test_project_rename_and_required_columns(spark):
    from talentlake.operators.columns import project_rename, require_not_null
    flat = spark.createDataFrame([("a", 1.0), (None, float("nan"))],
                                 "`company.display_name` string, v double")
    out = project_rename(flat, {"company.display_name": "company", "v": "value"})
    assert out.columns == ["company", "value"]
    kept = require_not_null(out, ["value"]).collect()
    assert len(kept) == 2
    assert require_not_null(out, ["company", "value"]).count() == 1
    nested = spark.createDataFrame([(("x",),)], "company struct<display_name: string>")
    assert project_rename(nested, {"company.display_name": "c"}).first().c == "x"
