"""Declared schemas of the warehouse tables.

Ids, counts and maximum stars are 32-bit integers, salaries and averages
doubles, everything else text.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _D = T.StringType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


#: The four dimensions share one shape: ``<x>_id``, ``<x>_name``.
DIMENSIONS = ("company", "location", "source", "category")


def dimension_schema(name: str) -> T.StructType:
    return _schema((f"{name}_id", _I), (f"{name}_name", _S))


FACT_JOBS = _schema(
    ("job_id", _I), ("job_title", _S), ("company_id", _I), ("location_id", _I),
    ("source_id", _I), ("category_id", _I), ("salary_min", _D), ("salary_max", _D),
    ("contract_type", _S), ("contract_time", _S), ("created_at", _S))

GOLD_JOBS_BY_LOCATION = _schema(("location", _S), ("job_count", _I))
GOLD_SALARY_BY_CATEGORY = _schema(
    ("category", _S), ("job_count", _I), ("avg_salary_min", _D), ("avg_salary_max", _D),
    ("min_salary", _D), ("max_salary", _D))
GOLD_LANGUAGE_POPULARITY = _schema(
    ("language", _S), ("repo_count", _I), ("avg_stars", _D), ("max_stars", _I))
GOLD_SALARY_BY_COUNTRY = _schema(
    ("country", _S), ("developer_count", _I), ("avg_salary_yearly", _D))

EVENT_COLUMNS = ("event_id", "event_type", "repo_name", "actor_login", "created_at", "source")
GITHUB_EVENTS_STREAM = _schema(*[(c, _S) for c in EVENT_COLUMNS])
GITHUB_EVENT_TYPE_STATS = _schema(("event_type", _S), ("event_count", _I))
GITHUB_REPO_ACTIVITY = _schema(("repo_name", _S), ("event_count", _I))

#: Gold table name -> warehouse copy name and declared schema.
GOLD_TABLES = {
    "jobs_by_location": ("gold_jobs_by_location", GOLD_JOBS_BY_LOCATION),
    "salary_by_category": ("gold_salary_by_category", GOLD_SALARY_BY_CATEGORY),
    "github_language_popularity": ("gold_github_language_popularity", GOLD_LANGUAGE_POPULARITY),
    "developer_salary_by_country": ("gold_developer_salary_by_country", GOLD_SALARY_BY_COUNTRY),
}

#: Every warehouse table in creation order.
WAREHOUSE = {
    **{f"dim_{d}": dimension_schema(d) for d in DIMENSIONS},
    "fact_jobs": FACT_JOBS,
    **{name: schema for name, schema in GOLD_TABLES.values()},
    "github_events_stream": GITHUB_EVENTS_STREAM,
    "github_event_type_stats": GITHUB_EVENT_TYPE_STATS,
    "github_repo_activity": GITHUB_REPO_ACTIVITY,
}
