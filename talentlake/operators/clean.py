"""Bronze to silver: the three cleaned tables.

Each function takes a bronze DataFrame, either flat (``company_display_name``)
or nested (``company.display_name``), and returns the silver table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.functions import (
    field_or_flat,
    lower_text,
    parse_iso_timestamp,
    parse_utc_timestamp,
    safe_double,
    safe_int,
    trim_spaces,
)
from talentlake.operators.columns import require_not_null, tag_source
from talentlake.operators.dedup import dedup_by_key, dedup_rows

SILVER_JOBS = T.StructType([
    T.StructField("job_title", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("salary_min", T.DoubleType()),
    T.StructField("salary_max", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("contract_type", T.StringType()),
    T.StructField("contract_time", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])


def _opt(df: DataFrame, name: str):
    return F.col(f"`{name}`") if name in df.columns else F.lit(None).cast("string")


def silver_jobs(bronze: DataFrame, source: str = "adzuna", repeats: bool = False,
                keep: Sequence[str] = ()) -> DataFrame:
    """Clean bronze postings.

    Whole-row dedup first, so an advert found by two searches stays twice;
    then title and company are required.  The title is lower-cased, then
    spaces are trimmed from it and from the other text fields; salaries are
    parsed safely and ``created`` becomes a UTC timestamp.  With ``repeats``
    identical rows stay, which spares shuffling them where only distinct names
    are wanted.  Columns named in ``keep`` are passed through.
    """
    deduped = bronze if repeats else dedup_rows(bronze)
    kept = require_not_null(deduped, [_opt(deduped, "title"),
                                      field_or_flat(deduped, "company", "display_name")])
    return tag_source(kept.select(
        trim_spaces(lower_text(_opt(kept, "title"))).alias("job_title"),
        trim_spaces(field_or_flat(kept, "company", "display_name")).alias("company"),
        trim_spaces(field_or_flat(kept, "location", "display_name")).alias("location"),
        safe_double(_opt(kept, "salary_min")).alias("salary_min"),
        safe_double(_opt(kept, "salary_max")).alias("salary_max"),
        trim_spaces(field_or_flat(kept, "category", "label")).alias("category"),
        trim_spaces(_opt(kept, "contract_type")).alias("contract_type"),
        trim_spaces(_opt(kept, "contract_time")).alias("contract_time"),
        parse_utc_timestamp(_opt(kept, "created")).alias("created_at"),
        *keep,
    ), source)


def latest_repositories(bronze: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """The newest row of each repository id (or of other ``keys``), with ``_stars`` and ``_updated`` parsed.

    That is the latest collection day, then the latest update, then the most
    stars (nulls last), then the smallest search language.
    """
    staged = bronze.withColumns({
        "_stars": safe_int(_opt(bronze, "stargazers_count")),
        "_updated": parse_iso_timestamp(_opt(bronze, "updated_at")),
    })
    return dedup_by_key(staged, keys, [
        F.col("collection_date").desc_nulls_last(),
        F.col("_updated").desc_nulls_last(),
        F.col("_stars").desc_nulls_last(),
        F.col("search_language").asc_nulls_last(),
    ])


def silver_repositories(bronze: DataFrame, source: str = "github") -> DataFrame:
    """Clean bronze repositories: one row per id (:func:`latest_repositories`), then
    name and language required, so an id whose newest record lacks a name disappears.
    """
    latest = latest_repositories(bronze)
    kept = require_not_null(latest, ["name", "language"])
    return tag_source(kept.select(
        F.col("id").cast("long").alias("repository_id"),
        trim_spaces("name").alias("repository_name"),
        trim_spaces("full_name").alias("full_name"),
        trim_spaces(lower_text("language")).alias("language"),
        F.col("_stars").alias("stars"),
        safe_int(_opt(kept, "forks_count")).alias("forks"),
        safe_int(_opt(kept, "open_issues_count")).alias("open_issues"),
        parse_iso_timestamp(_opt(kept, "created_at")).alias("created_at"),
        F.col("_updated").alias("updated_at"),
        parse_iso_timestamp(_opt(kept, "pushed_at")).alias("pushed_at"),
        _opt(kept, "html_url").alias("html_url"),
        trim_spaces(field_or_flat(kept, "owner", "login")).alias("owner"),
    ), source)


def silver_survey(bronze: DataFrame, source: str = "stackoverflow") -> DataFrame:
    """Clean the bronze survey: no dedup, response id required, answers trimmed.

    The text ``NA`` stays ``NA`` in answers (only the pay becomes null), case
    is never changed and the two language lists pass through untouched.
    """
    kept = require_not_null(bronze, ["ResponseId"])
    return tag_source(kept.select(
        F.col("ResponseId").cast("long").alias("developer_id"),
        trim_spaces("Country").alias("country"),
        trim_spaces("Employment").alias("employment"),
        trim_spaces("RemoteWork").alias("remote_work"),
        trim_spaces("DevType").alias("dev_type"),
        trim_spaces("YearsCodePro").alias("years_code_pro"),
        safe_double("ConvertedCompYearly").alias("salary_yearly"),
        F.col("LanguageHaveWorkedWith").alias("languages_used"),
        F.col("LanguageWantToWorkWith").alias("languages_wanted"),
        trim_spaces("Industry").alias("industry"),
    ), source)
