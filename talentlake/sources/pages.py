"""Fetched result pages: the JSON documents a collection run received.

A page row carries the request (source, search, page number, HTTP status)
and the response body as text.  Bodies are parsed with Spark's JSON reader,
one page per row, so parsing spreads over the cluster with the pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.functions.json import json_decode

_S = T.StringType()


def _fields(*names: str) -> list[T.StructField]:
    return [T.StructField(n, _S) for n in names]


#: A job-board posting as the board returns it.  Leaf values are read as text
#: (a JSON number keeps its digits) and typed afterwards, so one odd value
#: cannot void the whole page.
POSTING_RECORD = T.StructType(
    _fields("id", "title", "description")
    + [T.StructField("company", T.StructType(_fields("display_name"))),
       T.StructField("location", T.StructType(_fields("display_name") + [
           T.StructField("area", T.ArrayType(_S))])),
       T.StructField("category", T.StructType(_fields("label", "tag")))]
    + _fields("salary_min", "salary_max", "salary_is_predicted", "contract_type",
              "contract_time", "created", "redirect_url", "latitude", "longitude"))

#: A code-search repository as the search returns it.
REPOSITORY_RECORD = T.StructType(
    _fields("id", "node_id", "name", "full_name")
    + [T.StructField("owner", T.StructType(_fields("login", "type")))]
    + _fields("html_url", "description", "language", "stargazers_count", "forks_count",
              "open_issues_count", "size", "created_at", "updated_at", "pushed_at"))

#: Which list of a page body holds the records of each source.
LIST_FIELD = {"postings": "results", "repositories": "items"}
RECORD_SCHEMA = {"postings": POSTING_RECORD, "repositories": REPOSITORY_RECORD}


def page_elements(body: Column, list_field: str) -> Column:
    """The record list of a page body, each element as the JSON text received; null when
    the body is not valid JSON or the list is absent."""
    return _elements(body, list_field, T.StringType())


def _elements(body: Column, list_field: str, element: T.DataType) -> Column:
    return json_decode(body, T.StructType([T.StructField(list_field, T.ArrayType(element))])).getField(list_field)


def _quoted(body: Column, list_field: str) -> Column:
    """The record list as JSON text, with quotes around elements that are text themselves.

    Spark returns such elements bare, so their type is looked up; it is unknown only where a page repeats a key.
    """
    found = page_elements(body, list_field)
    typed = F.zip_with(found, _elements(body, list_field, T.VariantType()), lambda text, value: F.when(
        F.schema_of_variant(value) == "STRING", F.to_json(value)).otherwise(text))
    # Most pages list objects only and need no second look.
    bare = F.exists(found, lambda text: ~text.startswith("{\"")) | body.cast("string").contains("\"{\\\"")
    return F.when(bare, F.coalesce(typed, found)).otherwise(found)


def usable(pages: DataFrame) -> Column:
    """Pages whose request succeeded (HTTP 200)."""
    return F.col("status") == F.lit(200)


def page_records(pages: DataFrame, source: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record of the successful pages of ``source``.

    Columns: ``page_id``, ``position`` (1-based place in the list), the page
    columns named in ``keep``, ``raw`` (the element's JSON text, with every key
    received) and ``record`` (a struct of the known fields).  Each element is
    parsed on its own, so one of an unexpected shape becomes a row of nulls.
    Failed requests, bodies that are not valid JSON and absent or empty lists
    give no rows.
    """
    chosen = pages.where((F.col("source") == F.lit(source)) & usable(pages))
    listed = chosen.select("page_id", *keep, F.posexplode(
        _quoted(F.col("body"), LIST_FIELD[source])).alias("_pos", "raw"))
    return listed.select("page_id", (F.col("_pos") + 1).cast("int").alias("position"), *keep,
                         F.coalesce("raw", F.lit("null")).alias("raw"),
                         F.from_json("raw", RECORD_SCHEMA[source]).alias("record"))


def list_sizes(pages: DataFrame) -> Column:
    """Records carried by each page: 0 for failed, unparseable or empty pages."""
    sizes = F.coalesce(*(F.when(F.col("source") == source, F.size(page_elements(F.col("body"), name)))
                         for source, name in LIST_FIELD.items()), F.lit(0))
    return F.when(usable(pages), F.greatest(sizes, F.lit(0))).otherwise(F.lit(0))
