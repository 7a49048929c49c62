"""How the gold tables stood after each collection day.

Every row changes its group's totals on the day it arrives: postings only add to them, a repository that is collected
again also takes back what it counted for before.  Running sums of these changes give every day's totals from one
pass over the data, whatever the number of days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions import lower_text, trim_spaces
from talentlake.operators import clean

DAY = "collection_date"


def _changes(rows: DataFrame, table: str, group: str | Column, value: str | None, sign: Column | int = 1) -> DataFrame:
    """Changes of a table's groups per day: members, and sum and count of the averaged value."""
    sign = F.lit(sign) if isinstance(sign, int) else sign
    amount = F.lit(None).cast("double") if value is None else F.col(value).cast("double")
    return rows.groupBy(DAY, F.lit(table).alias("table_name"), (F.col(group) if isinstance(group, str) else group).alias("group_value")).agg(
        F.sum(sign).alias("members"), F.coalesce(F.sum(amount * sign), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum(F.when(amount.isNotNull(), sign)), F.lit(0)).alias("valued"))


def _repository_changes(repositories: DataFrame) -> DataFrame:
    """One row for each day on which a repository joins (1) or leaves (-1) a language with its stars."""
    by_day = Window.partitionBy("id").orderBy(DAY)
    counted = F.when(F.col("name").isNotNull() & F.col("language").isNotNull(),
                     F.struct(trim_spaces(lower_text("language")).alias("language"), F.col("_stars").alias("stars")))
    states = (clean.latest_repositories(repositories, ("id", DAY)).select("id", DAY, counted.alias("now"))
              .withColumn("before", F.lag("now").over(by_day)))
    changes = states.select(DAY, F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("now").alias("state")),
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("state")))).alias("change"))
    return changes.where("change.state is not null").select(DAY, "change.sign", "change.state.*")


def gold_history(jobs: DataFrame, repositories: DataFrame) -> DataFrame:
    """Size and average of every group of three gold tables after each collection day.

    Bronze postings and repositories in; one row per day, table and group that has members then, also on days
    that brought it nothing.  A repository counts as its newest record up to that day says: it can change
    language, or vanish when that record lacks a name or language.
    """
    postings = clean.silver_jobs(jobs, keep=(DAY,))
    changes = reduce(DataFrame.unionByName, (
        _changes(postings, "jobs_by_location", "location", None),
        _changes(postings.where("salary_min is not null"), "salary_by_category", "category", "salary_min"),
        _changes(_repository_changes(repositories), "github_language_popularity", "language", "stars", F.col("sign"))))
    group = Window.partitionBy("table_name", "group_value").orderBy(DAY)
    so_far = group.rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select("table_name", "group_value", F.col(DAY).alias("since"), F.lead(DAY).over(group).alias("until"),
                            *(F.sum(c).over(so_far).alias(c) for c in ("members", "total", "valued")))
    # One short text for each day of collection.
    days = F.array(*(F.lit(r[0]) for r in jobs.select(DAY).union(repositories.select(DAY)).distinct().collect())).cast("array<string>")
    lasting = F.filter(days, lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    return totals.where("members > 0").select(
        F.explode(lasting).alias(DAY), "table_name", "group_value", F.col("members").alias("row_count"),
        F.try_divide("total", "valued").alias("average"))
