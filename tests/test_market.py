"""Comparison reports and the record of rejects, on small hand-made tables."""

import json

from talentlake.functions import parse_iso_timestamp, parse_utc_timestamp, safe_double
from talentlake.operators import market, rejects
from talentlake.plans import jobs, market_jobs


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_salary_by_remote_work(spark):
    pay = spark.createDataFrame([("Remote ", "NA", 10.0), ("Remote", "NA", 20.0), (None, None, 5.0), ("Remote", "NA", float("nan")),
                                 ("x", "y", float("inf")), ("x", "y", None)], "RemoteWork string, Country string, ConvertedCompYearly double")
    assert rows(market.salary_by_remote_work(pay)) == {("Remote", "NA", 2, 15.0), (None, None, 1, 5.0)}


def test_star_growth_uses_counted_days_only(spark):
    seen = [(1, "20240101", "5", "o/a"), (1, "20240102", "12.7k", "o/a"), (1, "20240103", "9", " o/b "), (1, "20240103", "7.0", "o/c"),
            (2, "20240101", "5", "o/x"), (2, "20240101", "6", "o/x"), (3, "20240101", "9", "o/y"), (3, "20240102", "4", None)]
    df = spark.createDataFrame(seen + seen[:3], "id long, collection_date string, stargazers_count string, full_name string")
    assert rows(market.repository_star_growth(df)) == {(1, "o/b", "20240101", "20240103", 5, 9, 4), (3, None, "20240101", "20240102", 9, 4, -5)}


def test_names_that_differ_in_case_and_space_are_one(spark):
    postings = spark.createDataFrame([("ACME  Corp", "Lyon", None), ("Acme Corp", "Lyon", None), ("Acme Corp ", "lyon", None), ("Acmé", None, None)],
                                     "company string, location string, category string")
    names = market.standard_names(postings)
    assert rows(names) == {("company", "ACME  Corp", "Acme Corp", 1), ("company", "Acme Corp", "Acme Corp", 1),
                           ("company", "Acme Corp ", "Acme Corp", 1), ("company", "Acmé", "Acmé", 1),
                           ("location", "Lyon", "Lyon", 2), ("location", "lyon", "Lyon", 1)}
    same = market.use_standard_names(postings, names)
    assert same.count() == 4 and rows(market.standard_names(same).select("found_name", "standard_name")) == {
        (n, n) for n in ("Acme Corp", "Acmé", "Lyon")}


def test_language_market_names_whole_words(spark):
    popularity = spark.createDataFrame([("java", 3, 2.5)], "language string, repo_count long, avg_stars double")
    survey = spark.createDataFrame([(1, "Java; C#", None), (1, "Java; C#", None), (2, "JavaScript", "java")],
                                   "ResponseId long, LanguageHaveWorkedWith string, LanguageWantToWorkWith string")
    postings = spark.createDataFrame([("a", "JAVA dev", None), ("a", "Java, C# dev", None), ("b", "JavaScript", "go-getter, éjava, c#+"), ("c", None, "go")],
                                     "id string, title string, description string")
    found = {r[0]: tuple(r)[1:] for r in market.language_market(popularity, survey, postings).collect()}
    assert len(found) == 12
    assert found["java"] == (3, 2.5, 1, 1, 1) and found["c#"] == (0, None, 1, 0, 1)
    assert found["javascript"] == (0, None, 1, 0, 1) and found["go"] == (0, None, 0, 0, 2)


def test_hourly_activity_counts_an_event_once(spark):
    events = spark.createDataFrame([("1", "r", "2024-03-01T10:59:59Z"), ("1", "r", "2024-03-01T10:00:00Z"), ("1", "r", "2024-03-01T11:00:00Z"),
                                    ("", None, "2024-03-01 10:00:00"), ("", None, None)], "event_id string, repo_name string, created_at string")
    found = {(r.hour and r.hour.hour, r.repo_name, r.event_count) for r in market.hourly_repo_activity(events).collect()}
    assert {n for _, _, n in found} == {1} and len(found) == 3 and (None, None, 1) in found


def test_archive_keeps_fields_and_types_nobody_lists(spark, tmp_path):
    body = {"results": [{"id": "1", "salary_min": 45000.10, "x_new": {"a": [], "b": None}}, None, "text", "5", 5, '{"id": "2"}']}
    pages = spark.createDataFrame([(1, "postings", "20240101", "fr", "q", None, 1, 200, json.dumps(body)), (2, "postings", "20240101", "fr", "q", None, 2, 200, json.dumps(body) + " junk")],
                                  "page_id long, source string, collection_date string, search_country string, search_query string, "
                                  "search_language string, page int, status int, body string")
    pages.write.parquet(f"{tmp_path}/raw_pages.parquet")
    found = market_jobs.archive_raw_records(spark, str(tmp_path)).orderBy("position").collect()
    assert [json.loads(r.record) for r in found] == body["results"]
    reasons = rows(rejects.rejected_pages(pages).select("reason", "record_key"))
    assert reasons == {("invalid_body", "2")}


def test_rejected_messages_and_repositories(spark):
    values = ['{"event_id": "1"}', '{"event_id": "1"} junk', "[1]", '{"event_id": null}', "{}", '{"event_id": ""}']
    messages = spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)], "partition int, offset long, value binary")
    assert rows(rejects.rejected_messages(messages).select("reason", "record_key")) == {
        ("not_an_object", "0:1"), ("not_an_object", "0:2"), ("missing_event_id", "0:3"), ("missing_event_id", "0:4")}


def test_text_that_only_programs_read_as_numbers_or_times(spark):
    texts = ["45000d", "0x1p3", " 52000 ", "1e3", "NaN", "2024-01-04T10:14:58+02:00", "2024-01-04T10:14:58", "2024-01-04T10:14:58Z"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(
        safe_double("t"), parse_utc_timestamp("t").isNotNull(), parse_iso_timestamp("t").isNotNull()).collect()
    assert [r[0] for r in found][:4] == [None, None, 52000.0, 1000.0] and found[4][0] != found[4][0]
    assert [(r[1], r[2]) for r in found][5:] == [(False, True), (False, True), (True, True)]


def test_added_reports_on_small_tables(spark, tmp_path):
    posting = ("1", "Dev", "text", ("Acme",), ("Lyon",), ("IT",), "10", None, "permanent", None, None, "fr", "python", "20240101")
    fields = ("id string, title string, description string, company struct<display_name:string>, location struct<display_name:string>, "
              "category struct<label:string>, salary_min string, salary_max string, contract_type string, contract_time string, created string, "
              "search_country string, search_query string, collection_date string")
    other = (*posting[:11], "de", "java", "20240102")
    spark.createDataFrame([posting, posting, other], fields).write.parquet(f"{tmp_path}/job_postings.parquet")
    spark.createDataFrame([(1, "20240101"), (1, "20240101")], "id long, collection_date string").write.parquet(f"{tmp_path}/repositories.parquet")
    spark.createDataFrame([(1, "France", "Remote"), (2, "France", "Remote")], "ResponseId long, Country string, RemoteWork string").write.parquet(
        f"{tmp_path}/survey_responses.parquet")
    assert [r.company for r in jobs.top_hiring_companies(spark, str(tmp_path)).collect()] == ["Acme"]
    assert {r.search_country for r in jobs.postings_by_search(spark, str(tmp_path)).collect()} == {"fr", "de"}
    assert [tuple(r)[0:2] for r in jobs.salary_by_contract(spark, str(tmp_path)).collect()] == [("permanent", None)]
    assert jobs.collection_days(spark, str(tmp_path)).count() >= 2
