"""Serving queries: rankings and listings over warehouse tables.

Every ordering is total: ties break on the group key, ascending by UTF-8
bytes with null last, so repeated calls return the same rows in the same
order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions import utc_iso_seconds
from talentlake.operators.warehouse import FACT_ORDER, jobs_denormalized

MAX_LIST_LIMIT = 100


def rank_by_count(table: DataFrame, count_col: str, key: str) -> DataFrame:
    """All rows, largest ``count_col`` first; ties by ``key`` ascending, null last."""
    return table.orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_last())


def rank_locations(gold_jobs_by_location: DataFrame) -> DataFrame:
    """Posting counts per location, busiest first."""
    return rank_by_count(gold_jobs_by_location, "job_count", "location")


def rank_categories(gold_salary_by_category: DataFrame) -> DataFrame:
    """Salary figures per category, most salaried postings first (not by salary)."""
    return rank_by_count(gold_salary_by_category, "job_count", "category")


def rank_languages(gold_language_popularity: DataFrame) -> DataFrame:
    """Repository languages, most repositories first."""
    return rank_by_count(gold_language_popularity, "repo_count", "language")


def rank_countries(gold_salary_by_country: DataFrame) -> DataFrame:
    """Survey countries, most paid respondents first."""
    return rank_by_count(gold_salary_by_country, "developer_count", "country")


def rank_event_types(event_type_stats: DataFrame) -> DataFrame:
    """Stream event counts per type, most frequent first."""
    return rank_by_count(event_type_stats, "event_count", "event_type")


def rank_active_repos(repo_activity: DataFrame) -> DataFrame:
    """Stream event counts per repository, most active first, with no row limit."""
    return rank_by_count(repo_activity, "event_count", "repo_name")


def list_dimension(dim: DataFrame, name_col: str) -> DataFrame:
    """A dimension in name order (binary, so ``B`` sorts before ``a``)."""
    return dim.orderBy(F.col(name_col).asc_nulls_last())


def check_limit(limit: int) -> int:
    if not isinstance(limit, int) or isinstance(limit, bool) or not 1 <= limit <= MAX_LIST_LIMIT:
        raise ValueError(f"limit must be an integer from 1 to {MAX_LIST_LIMIT}, got {limit!r}")
    return limit


def list_jobs(fact: DataFrame, dims: dict[str, DataFrame], limit: int = 10) -> DataFrame:
    """The ``limit`` postings with the smallest job ids, with names, in id order.

    The limit is taken on the fact before the dimension lookups, as a top-k
    that keeps at most ``limit`` rows per partition.  Each dimension is then
    cut down to the ids those rows use (a semi-join against at most ``limit``
    broadcast ids), and only those few names are broadcast back.  Limits
    outside 1..100 are rejected.
    """
    check_limit(limit)
    first = fact.orderBy("job_id").limit(limit)
    used = {}
    for d, dim in dims.items():
        ids = F.broadcast(first.select(f"{d}_id").where(F.col(f"{d}_id").isNotNull()).distinct())
        used[d] = dim.join(ids, f"{d}_id", "left_semi")
    return jobs_denormalized(first, used, broadcast={d: True for d in dims}).orderBy("job_id")


def first_jobs(silver_jobs: DataFrame, limit: int = 10) -> DataFrame:
    """The postings with the ``limit`` smallest job ids, straight from silver.

    Job ids follow the silver columns in order, so the first ``limit`` ids
    belong to the first ``limit`` silver rows in that order (identical rows
    are interchangeable).  A top-k keeps at most ``limit`` rows per partition,
    so this never numbers the whole table.  Same columns as :func:`list_jobs`.
    """
    check_limit(limit)
    order = [F.col(c).asc_nulls_first() for c in FACT_ORDER]
    first = silver_jobs.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return (first.withColumn("job_id", F.row_number().over(w).cast("int"))
                 .select("job_id", "job_title", "company", "location", "source", "category",
                         "salary_min", "salary_max", "contract_type", "contract_time",
                         utc_iso_seconds("created_at").alias("created_at"))
                 .orderBy("job_id"))


def list_events(events: DataFrame, n: int = 100,
                columns: Sequence[str] = ("event_id", "event_type", "repo_name",
                                          "actor_login", "created_at", "source")) -> DataFrame:
    """A stable sample: the first ``n`` events ordered by every column, nulls last."""
    return (events.select(*columns)
                  .orderBy(*[F.col(c).asc_nulls_last() for c in columns]).limit(n))


def top_hiring_companies(silver_jobs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` companies with most postings, with their rank (ties by name).

    Counting is a partial-then-final aggregate and the top-k keeps at most
    ``k`` rows per partition, so a dominant employer costs nothing extra.
    """
    counts = (silver_jobs.where(F.col("company").isNotNull()).groupBy("company")
                         .agg(F.count(F.lit(1)).alias("job_count")))
    top = counts.orderBy(F.col("job_count").desc(), F.col("company").asc()).limit(k)
    w = Window.orderBy(F.col("job_count").desc(), F.col("company").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "company", "job_count")


#: Languages the repository search asks for, as they read after cleaning.
SEARCHED_LANGUAGES = ("python", "java", "javascript", "typescript", "go", "scala", "rust",
                      "kotlin", "c#", "php", "swift", "dart")


def top_repos_per_language(repositories: DataFrame,
                           languages: Sequence[str] = SEARCHED_LANGUAGES,
                           min_stars: int = 10, k: int = 1000) -> DataFrame:
    """Per searched language, the ``k`` most-starred repositories above ``min_stars``.

    Ties break on the smaller repository id.  The rank filter is planned as a
    partial top-k before the shuffle, so each partition sends at most ``k``
    rows per language even when one language dominates.
    """
    w = Window.partitionBy("language").orderBy(F.col("stars").desc(), F.col("repository_id").asc())
    ranked = (repositories.where(F.col("language").isin(list(languages))
                                 & (F.col("stars") > F.lit(min_stars)))
                          .withColumn("rank", F.row_number().over(w)))
    return ranked.where(F.col("rank") <= k).select(
        "language", F.col("rank").cast("int").alias("rank"), "repository_id",
        "repository_name", "full_name", "stars")
