"""Records that collection, cleaning and streaming drop, each with the first reason that applies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.functions import field_or_flat, json_decode
from talentlake.operators.clean import latest_repositories
from talentlake.operators.dedup import dedup_rows


def _rejects(records: DataFrame, table: str, key: Column, reason: Column) -> DataFrame:
    """Rows with a reason, whole as JSON text; binary fields are encoded in base 64."""
    return records.select(F.lit(table).alias("source_table"), reason.alias("reason"), key.cast("string").alias("record_key"),
                          F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"}).alias("record")
                          ).where(F.col("reason").isNotNull())


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Failed requests, and bodies that aren't valid JSON."""
    valid = F.size(F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<string>")) == 1
    return _rejects(pages, "raw_pages", F.col("page_id"), F.when(F.col("status") != 200, "failed_request").when(
        ~F.coalesce(valid, F.lit(False)), "invalid_body"))


def rejected_postings(bronze: DataFrame) -> DataFrame:
    """Postings without a title or company; repeated rows count once."""
    rows = dedup_rows(bronze)
    return _rejects(rows, "job_postings", F.col("id"), F.when(F.col("title").isNull(), "missing_title").when(
        field_or_flat(rows, "company", "display_name").isNull(), "missing_company"))


def rejected_repositories(bronze: DataFrame) -> DataFrame:
    """Repositories whose newest row lacks a name or language."""
    return _rejects(latest_repositories(bronze).drop("_stars", "_updated"), "repositories", F.col("id"),
                    F.when(F.col("name").isNull(), "missing_name").when(F.col("language").isNull(), "missing_language"))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that aren't JSON objects or have no event id."""
    text = F.col("value").cast("string")
    is_object = text.rlike(r"^\s*\{") & (F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>")) == 1)
    event_id = json_decode("value", T.StructType([T.StructField("event_id", T.StringType())]))["event_id"]
    return _rejects(messages, "event_messages", F.concat_ws(":", "partition", "offset"), F.when(
        ~F.coalesce(is_object, F.lit(False)), "not_an_object").when(event_id.isNull(), "missing_event_id"))
