"""The batch stages of the lake: bronze to silver, silver to gold, warehouse load.

Each stage reads DataFrames, writes its tables through a :class:`TableStore`
(replacing earlier content by version swap) and reports the rows written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.operators import clean, marts
from talentlake.operators.keys import foreign_key_report, unique_violations
from talentlake.operators.warehouse import dimensions_with_sizes, extend_dimension, fact_jobs, fits_broadcast
from talentlake.schemas import DIMENSIONS, GOLD_TABLES, WAREHOUSE
from talentlake.session import run_concurrently
from talentlake.sources.tables import TableStore, conform
from talentlake.streaming.job import EVENT_TABLES, declare_event_tables

COUNT_SCHEMA = T.StructType([T.StructField("table", T.StringType()),
                             T.StructField("row_count", T.LongType())])
NAMED_COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                                   T.StructField("row_count", T.LongType())])



class Lake:
    """The layers of one lake, each a table store: raw archive, bronze, silver,
    gold and warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.silver = TableStore(spark, f"{self.root}/silver")
        self.gold = TableStore(spark, f"{self.root}/gold")
        self.warehouse = TableStore(spark, f"{self.root}/warehouse")
        self.raw = TableStore(spark, f"{self.root}/raw")
        self.bronze = TableStore(spark, f"{self.root}/bronze")


def counts_frame(spark: SparkSession, rows, schema: T.StructType = COUNT_SCHEMA) -> DataFrame:
    """A small report of per-table row counts (one row per table written)."""
    return spark.createDataFrame([tuple(r) for r in rows], schema)


# -- bronze to silver ----------------------------------------------------------

def bronze_to_silver(lake: Lake, jobs: DataFrame, repositories: DataFrame,
                     survey: DataFrame) -> DataFrame:
    """Build and replace the three silver tables; report ``table, row_count``.

    The three tables are independent, so their writes run as concurrent jobs.
    """
    tables = {"silver_jobs": clean.silver_jobs(jobs),
              "silver_repositories": clean.silver_repositories(repositories),
              "silver_survey": clean.silver_survey(survey)}
    counts = run_concurrently({n: (lambda n=n, df=df: lake.silver.replace(n, df))
                               for n, df in tables.items()})
    return counts_frame(lake.spark, [(n, counts[n]) for n in tables])


# -- silver to gold ------------------------------------------------------------

def gold_tables(silver_jobs: DataFrame, silver_repositories: DataFrame,
                silver_survey: DataFrame) -> dict[str, DataFrame]:
    """The four gold aggregates, keyed by gold table name."""
    return {
        "jobs_by_location": marts.jobs_by_location(silver_jobs),
        "salary_by_category": marts.salary_by_category(silver_jobs),
        "github_language_popularity": marts.language_popularity(silver_repositories),
        "developer_salary_by_country": marts.salary_by_country(silver_survey),
    }


def build_gold(lake: Lake) -> DataFrame:
    """Compute and replace the four gold tables from silver; report rows per table."""
    gold = gold_tables(lake.silver.table("silver_jobs"), lake.silver.table("silver_repositories"),
                       lake.silver.table("silver_survey"))
    counts = run_concurrently({n: (lambda n=n, df=df: lake.gold.replace(n, df))
                               for n, df in gold.items()})
    return counts_frame(lake.spark, [(n, counts[n]) for n in gold])


# -- warehouse -----------------------------------------------------------------

def published_copy(gold: DataFrame, gold_name: str) -> DataFrame:
    """A gold table as its warehouse copy: declared column types, counts as
    32-bit integers, failing on overflow."""
    return conform(gold, GOLD_TABLES[gold_name][1])


def warehouse_reset(store: TableStore) -> DataFrame:
    """Replace the twelve warehouse tables by empty, typed ones.

    Returns one row per column: ``table_name, column_name, position,
    data_type, row_count``.  Files are kept; every new table starts in a fresh folder.
    """
    store.declare({n: schema for n, schema in WAREHOUSE.items() if n not in EVENT_TABLES}, replace=True)
    declare_event_tables(store, replace=True)
    return describe_tables(store, list(WAREHOUSE))


def describe_tables(store: TableStore, names) -> DataFrame:
    """Columns, types and row counts of tables, as stored."""
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
        T.StructField("position", T.IntegerType()), T.StructField("data_type", T.StringType())])
    rows = []
    for name in names:
        for i, f in enumerate(store.table(name).schema.fields, start=1):
            rows.append((name, f.name, i, type(f.dataType).__name__))
    columns = store.spark.createDataFrame(rows, schema)
    counts = store.row_counts(list(names))
    return columns.join(counts, "table_name").select(
        "table_name", "column_name", "position", "data_type", "row_count")


def publish_gold(store: TableStore, gold: Mapping[str, DataFrame]) -> DataFrame:
    """Copy gold tables to their warehouse tables under the declared types.

    Counts narrow to 32-bit integers and an overflow fails the job.  Each copy
    replaces earlier content and keeps the table definition.
    """
    names = {g: GOLD_TABLES[g][0] for g in gold}
    staged = run_concurrently({g: (lambda g=g, df=df: store.stage(names[g], df, GOLD_TABLES[g][1]))
                               for g, df in gold.items()})
    store.commit(*staged.values())
    return counts_frame(store.spark, [(names[g], staged[g].rows) for g in gold], NAMED_COUNT_SCHEMA)


class ConstraintViolation(RuntimeError):
    """A load found repeated or dangling keys and published nothing."""


def constraint_report(dims: Mapping[str, DataFrame], fact: DataFrame,
                      broadcast: Mapping[str, bool]) -> DataFrame:
    """Every key violation of the star schema as ``table_name, key_column,
    key_value, row_count``.  Dangling foreign keys report ``job_id=<id>``
    as the value, with a ``row_count`` of 1; all four are found in one pass
    over the fact."""
    parts = [unique_violations("fact_jobs", fact, "job_id", primary=True)]
    for d in DIMENSIONS:
        dim = dims[d]
        parts.append(unique_violations(f"dim_{d}", dim, f"{d}_id", primary=True))
        parts.append(unique_violations(f"dim_{d}", dim, f"{d}_name", primary=False))
    fk = foreign_key_report(fact, "job_id", {f"{d}_id": dims[d] for d in DIMENSIONS},
                            {f"{d}_id": broadcast.get(d, False) for d in DIMENSIONS})
    parts.append(fk.select(F.lit("fact_jobs").alias("table_name"), "key_column",
                           F.concat(F.lit("job_id="), F.col("job_id").cast("string"))
                           .alias("key_value"), F.lit(1).cast("long").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_warehouse(store: TableStore, silver_jobs: DataFrame,
                   gold: Mapping[str, DataFrame], keep_ids: bool = False) -> DataFrame:
    """Full, repeatable refresh of the star schema and gold copies.

    Dimensions, the fact and the gold copies are written (concurrently) where readers don't see them, and the
    star schema is checked there for primary, unique and foreign-key violations.  Any violation raises
    :class:`ConstraintViolation`.  Otherwise all nine tables become visible together, so that readers always
    follow the ids of one load, also after a load that stopped halfway.

    Ids depend only on the data, so a second run writes identical tables.  With ``keep_ids`` the stored names keep
    their ids instead, found again or not, and new names are numbered onwards.
    """
    stored = {d: store.table(f"dim_{d}") for d in DIMENSIONS if keep_ids and store.exists(f"dim_{d}")}
    dims, broadcast = dimensions_with_sizes(silver_jobs)
    if stored:
        dims = {d: extend_dimension(stored[d], dims[d], d) for d in DIMENSIONS}
        broadcast = {d: fits_broadcast(dims[d]) for d in DIMENSIONS}
    fact = fact_jobs(silver_jobs, dims, broadcast)
    tables = {**{f"dim_{d}": dims[d] for d in DIMENSIONS}, "fact_jobs": fact}
    tables.update({GOLD_TABLES[g][0]: df for g, df in gold.items()})
    staged = run_concurrently({n: (lambda n=n, df=df: store.stage(n, df, WAREHOUSE[n]))
                               for n, df in tables.items()})
    problems = constraint_report({d: store.staged(staged[f"dim_{d}"]) for d in DIMENSIONS},
                                 store.staged(staged["fact_jobs"]), broadcast)
    sample = problems.limit(20).collect()
    if sample:
        raise ConstraintViolation(f"load stopped, key violations found: {sample}")
    store.commit(*staged.values())
    return counts_frame(store.spark, [(n, staged[n].rows) for n in tables], NAMED_COUNT_SCHEMA)


def refresh_lake(lake: Lake, jobs: DataFrame, repositories: DataFrame, survey: DataFrame) -> DataFrame:
    """Bronze tables through silver and gold into the warehouse; report rows per warehouse table."""
    bronze_to_silver(lake, jobs, repositories, survey)
    build_gold(lake)
    return load_warehouse(lake.warehouse, lake.silver.table("silver_jobs"),
                          {n: lake.gold.table(n) for n in GOLD_TABLES})
