"""Silver to gold: the four aggregate tables and two approximate indicators.

All are single ``groupBy`` aggregations, planned as a partial aggregate before
the shuffle and a final one after it, so a hot key (one employer, one
country) is pre-combined on every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def jobs_by_location(jobs: DataFrame) -> DataFrame:
    """Postings per location; null is a group of its own."""
    return jobs.groupBy("location").agg(F.count(F.lit(1)).alias("job_count"))


def salary_by_category(jobs: DataFrame) -> DataFrame:
    """For postings that state a lower salary bound, per category: count, both
    means, lowest lower bound and highest upper bound.

    The filter is on ``salary_min`` alone, so the upper-bound mean can cover
    fewer rows than the count.  NaN counts as a value and ranks above every
    number.  Salaries are averaged as given, with no currency conversion.
    """
    return (jobs.where(F.col("salary_min").isNotNull())
                .groupBy("category")
                .agg(F.count(F.lit(1)).alias("job_count"),
                     F.avg("salary_min").alias("avg_salary_min"),
                     F.avg("salary_max").alias("avg_salary_max"),
                     F.min("salary_min").alias("min_salary"),
                     F.max("salary_max").alias("max_salary")))


def language_popularity(repositories: DataFrame) -> DataFrame:
    """Per language: repositories (null stars included), mean and maximum stars."""
    return (repositories.groupBy("language")
                        .agg(F.count(F.lit(1)).alias("repo_count"),
                             F.avg("stars").alias("avg_stars"),
                             F.max("stars").alias("max_stars")))


def salary_by_country(survey: DataFrame) -> DataFrame:
    """For respondents reporting a yearly pay, per country: count and mean pay."""
    return (survey.where(F.col("salary_yearly").isNotNull())
                  .groupBy("country")
                  .agg(F.count(F.lit(1)).alias("developer_count"),
                       F.avg("salary_yearly").alias("avg_salary_yearly")))


def salary_quantiles_by_category(jobs: DataFrame, quantiles=(0.25, 0.5, 0.75),
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of ``salary_min`` per category, with exact counts.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    partitions, and returns values present in the data whose rank is within
    ``1 / accuracy`` of the requested fraction of the group.
    """
    kept = jobs.where(F.col("salary_min").isNotNull() & ~F.isnan("salary_min"))
    q = F.percentile_approx("salary_min", list(quantiles), accuracy)
    out = kept.groupBy("category").agg(F.count(F.lit(1)).alias("job_count"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select("category", "job_count",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_events_by_type(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event type: exact message count and an estimate of distinct event ids.

    The estimate is a HyperLogLog++ sketch per group (relative standard error
    ``rsd``), capped at the exact count, which it can never exceed.
    """
    out = events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.approx_count_distinct("event_id", rsd).alias("_approx"))
    return out.select("event_type", "event_count",
                      F.least("_approx", "event_count").alias("distinct_events"))


def language_demand(survey: DataFrame, missing: str = "NA") -> DataFrame:
    """Per language: respondents who use it and respondents who want to use it.

    The two semicolon lists are split, each token trimmed of spaces; a
    language named twice in one answer counts once, and the survey's
    ``NA`` marker and empty tokens are not languages.  Exploding and counting
    is a partial-then-final aggregate, so popular languages are pre-counted in
    every task.
    """
    def tokens(column: str):
        parts = F.transform(F.split(F.coalesce(F.col(column), F.lit("")), ";"),
                            lambda t: F.btrim(t, F.lit(" ")))
        return F.array_distinct(F.filter(parts, lambda t: (t != F.lit("")) & (t != F.lit(missing))))

    used = survey.select(F.explode(tokens("languages_used")).alias("language"),
                         F.lit(1).alias("u"), F.lit(0).alias("w"))
    wanted = survey.select(F.explode(tokens("languages_wanted")).alias("language"),
                           F.lit(0).alias("u"), F.lit(1).alias("w"))
    return (used.unionByName(wanted).groupBy("language")
                .agg(F.sum("u").cast("long").alias("developers_using"),
                     F.sum("w").cast("long").alias("developers_wanting")))


def salary_by_contract(jobs: DataFrame) -> DataFrame:
    """For postings that state a lower salary bound, per contract type and time:
    count and mean of both bounds.  Null is a group in each key."""
    return (jobs.where(F.col("salary_min").isNotNull())
                .groupBy("contract_type", "contract_time")
                .agg(F.count(F.lit(1)).alias("job_count"),
                     F.avg("salary_min").alias("avg_salary_min"),
                     F.avg("salary_max").alias("avg_salary_max")))


def remote_work_by_country(survey: DataFrame) -> DataFrame:
    """Respondents per survey country and remote-work answer (null is a group in each)."""
    return (survey.groupBy("country", "remote_work")
                  .agg(F.count(F.lit(1)).alias("developer_count")))


def postings_by_search(bronze_postings: DataFrame) -> DataFrame:
    """Collection volume per search country and query, from bronze postings.

    ``postings`` counts rows as collected (refetched pages included),
    ``distinct_adverts`` the distinct advert ids, and ``with_salary`` the rows
    whose lower salary bound is a number.  The distinct count is an exact
    two-phase aggregate, so a busy search is pre-deduplicated in every task.
    """
    salary = F.col("salary_min").cast("string").try_cast("double")
    return (bronze_postings.groupBy("search_country", "search_query")
                           .agg(F.count(F.lit(1)).alias("postings"),
                                F.countDistinct("id").alias("distinct_adverts"),
                                F.count(F.when(salary.isNotNull() & ~F.isnan(salary), 1))
                                .alias("with_salary")))


def collection_days(bronze_postings: DataFrame, bronze_repositories: DataFrame) -> DataFrame:
    """Per collection day: posting and repository rows collected and distinct ids.

    Each side is aggregated per day first (exact two-phase distinct counts),
    so the join only meets one row per day and side.  A day that collected
    only one source shows zeros for the other.
    """
    def per_day(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("collection_date").agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.countDistinct("id").alias(f"distinct_{prefix}"))

    joined = per_day(bronze_postings, "postings").join(
        per_day(bronze_repositories, "repositories"), "collection_date", "full_outer")
    counts = ["postings_rows", "distinct_postings", "repositories_rows", "distinct_repositories"]
    return joined.select("collection_date",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def star_quantiles_by_language(repositories: DataFrame, quantiles=(0.25, 0.5, 0.75),
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate star quartiles per repository language, with exact counts.

    Repositories without a star count are left out.  Like the salary
    quartiles, each value is one present in the group, with a rank within
    ``1 / accuracy`` of the requested fraction.
    """
    kept = repositories.where(F.col("stars").isNotNull())
    q = F.percentile_approx("stars", list(quantiles), accuracy)
    out = kept.groupBy("language").agg(F.count(F.lit(1)).alias("repo_count"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select("language", "repo_count",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
