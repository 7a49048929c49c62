"""Raw to bronze: unnesting fetched pages, flattening records and describing runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.functions import flatten_columns, safe_double
from talentlake.sources.pages import list_sizes, page_records


def unnest_pages(pages: DataFrame) -> DataFrame:
    """Every record carried by the pages: ``page_id, source, position, record_id``.

    ``record_id`` is the element's id as text, null when it has none.
    """
    parts = []
    for source in ("postings", "repositories"):
        recs = page_records(pages, source)
        parts.append(recs.select("page_id", F.lit(source).alias("source"), "position",
                                 F.col("record.id").alias("record_id")))
    return parts[0].unionByName(parts[1])


def flatten_records(df: DataFrame) -> DataFrame:
    """Nested objects to ``parent_field`` columns; lists stay in one cell as JSON text."""
    return df.select(*flatten_columns(df.schema))


STAMPS = ("source", "collection_date", "search_country", "search_query", "search_language")


def raw_records(pages: DataFrame, source: str) -> DataFrame:
    """Every record of ``source`` with its page, place and stamps: ``raw`` is its JSON text as
    received and ``record`` its known fields."""
    return page_records(pages, source, STAMPS)


def record_archive(records: DataFrame) -> DataFrame:
    """What the archive keeps of raw records: all of each one, and where it came from."""
    return records.select("page_id", "position", F.col("raw").alias("record"), *STAMPS)


def posting_bronze(records: DataFrame) -> DataFrame:
    """Flat bronze postings from raw records: one row per record, repeats kept.

    Nested fields become ``company_display_name``, ``location_display_name``
    and ``category_label``; salaries are doubles; every other field keeps its
    text exactly; the search stamps come from the page.
    """
    return records.select("record.*", *STAMPS).select(
        "id", "title", "description",
        F.col("company.display_name").alias("company_display_name"),
        F.col("location.display_name").alias("location_display_name"),
        F.col("category.label").alias("category_label"),
        safe_double("salary_min").alias("salary_min"),
        safe_double("salary_max").alias("salary_max"),
        "contract_type", "created", "search_country", "search_query", "collection_date")


def repository_bronze(records: DataFrame) -> DataFrame:
    """Flat bronze repositories from raw records: one row per record, repeats kept.

    The owner's login becomes ``owner_login``; the three counters are longs;
    text fields keep their text exactly.
    """
    return records.select("record.*", *STAMPS).select(
        F.col("id").try_cast("long").alias("id"), "name", "full_name",
        F.col("owner.login").alias("owner_login"), "language",
        *[F.col(c).try_cast("long").alias(c)
          for c in ("stargazers_count", "forks_count", "open_issues_count")],
        "created_at", "updated_at", "pushed_at", "html_url", "search_language",
        "collection_date")


def ingest_manifest(pages: DataFrame) -> DataFrame:
    """One row per collection run with its searches, requests and records.

    A run is a source and day, and for repositories also the search
    language.  Failed requests count as requested pages; records are counted
    over successful, parseable pages and can total 0.
    """
    run_language = F.when(F.col("source") == "repositories", F.col("search_language"))
    postings = F.col("source") == "postings"
    staged = pages.select("source", "collection_date", run_language.alias("search_language"),
                          F.when(postings, F.col("search_country")).alias("search_country"),
                          F.when(postings, F.col("search_query")).alias("search_query"),
                          list_sizes(pages).alias("_n"))
    out = staged.groupBy("source", "collection_date", "search_language").agg(
        F.sort_array(F.collect_set("search_country")).alias("countries"),
        F.sort_array(F.collect_set("search_query")).alias("queries"),
        F.count(F.lit(1)).alias("pages_requested"),
        F.sum("_n").cast("long").alias("total_records"))
    return out
