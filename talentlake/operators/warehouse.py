"""The star schema: dimensions, the posting fact and the way back to names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.functions import utc_iso_seconds
from talentlake.operators.keys import dense_ids, numbered_groups
from talentlake.schemas import DIMENSIONS
from talentlake.session import materialize

#: Largest dimension (rows and bytes) that joins broadcast to the fact.  Above
#: this, joins shuffle both sides and adaptive execution splits skewed keys.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

#: Silver columns that order the fact's job ids, compared left to right.
FACT_ORDER = ("job_title", "company", "location", "salary_min", "salary_max", "category",
              "contract_type", "contract_time", "created_at", "source")


def small_enough(rows: int, size_bytes: int, max_rows: int = BROADCAST_MAX_ROWS,
                 max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether a measured table may be broadcast: both limits must hold."""
    return rows <= max_rows and size_bytes <= max_bytes


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                   max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Measure a table and say whether it is small enough to broadcast.

    One aggregate pass gives the row count and the total text size; both must
    be under their limits.  Only ever broadcast after this check.
    """
    sizes = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) + 8
             for c in df.columns]
    total = sizes[0]
    for s in sizes[1:]:
        total = total + s
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(total).alias("b")).first()
    return small_enough(row["n"], row["b"] or 0, max_rows, max_bytes)


def dimension(silver_jobs: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Distinct non-null values of ``column`` with dense ids in byte order of the name.

    Matching is exact: values that differ in case or white space are separate
    rows.  Ids are 1..n and do not depend on how the input is partitioned.
    """
    name = name or column
    values = (silver_jobs.select(F.col(column).alias(f"{name}_name"))
                         .where(F.col(f"{name}_name").isNotNull()).distinct())
    return dense_ids(values, [f"{name}_name"], f"{name}_id")


def dimensions_with_sizes(silver_jobs: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                          max_bytes: int = BROADCAST_MAX_BYTES
                          ) -> tuple[dict[str, DataFrame], dict[str, bool]]:
    """The four dimensions of the posting star schema and whether each may be broadcast.

    All four are numbered in one pass: the (dimension, name) pairs are made
    distinct in one shuffle and range-partitioned together, with ids
    restarting for every dimension.  Their sizes come from the same pass.
    """
    pairs = silver_jobs.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dim"), F.col(d).alias("name")) for d in DIMENSIONS
    ])).alias("p")).select("p.dim", "p.name")
    names = pairs.where(F.col("name").isNotNull()).distinct()
    numbered, stats = numbered_groups(names, ["name"], "id", group="dim")
    dims = {d: numbered.where(F.col("dim") == d).select(F.col("id").alias(f"{d}_id"),
                                                         F.col("name").alias(f"{d}_name"))
            for d in DIMENSIONS}
    broadcast = {d: small_enough(stats.rows.get(d, 0), stats.bytes.get(d, 0), max_rows, max_bytes)
                 for d in DIMENSIONS}
    return dims, broadcast


def extend_dimension(stored: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """A stored dimension with the names that only ``found`` has.

    Stored names keep their ids, whether found again or not.  New ones are numbered onwards from the highest id
    in byte order of the name.
    """
    key = f"{name}_name"
    last = stored.agg(F.max(f"{name}_id")).first()[0] or 0
    fresh = dense_ids(found.select(key).join(stored.select(key), key, "left_anti"), [key], f"{name}_id")
    return materialize(stored.unionByName(fresh.withColumn(f"{name}_id", F.col(f"{name}_id") + last)))


def dimensions(silver_jobs: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions of the posting star schema, keyed by short name."""
    return dimensions_with_sizes(silver_jobs)[0]


def _lookup(left: DataFrame, dim: DataFrame, on: str, take: str, alias: str,
            broadcast: bool) -> DataFrame:
    right = dim.select(F.col(on).alias(f"_k_{alias}"), F.col(take).alias(alias))
    if broadcast:
        right = F.broadcast(right)
    return left.join(right, left[on] == right[f"_k_{alias}"], "left").drop(f"_k_{alias}")


def fact_jobs(silver_jobs: DataFrame, dims: dict[str, DataFrame],
              broadcast: dict[str, bool] | None = None, id_type: str = "int") -> DataFrame:
    """Every silver posting with a dense ``job_id`` and dimension ids for names.

    Job ids follow the silver columns in order (text by bytes, nulls first,
    NaN above every number); identical rows take consecutive ids.  A null or
    unknown name gives a null id.  ``created_at`` becomes UTC text
    ``YYYY-MM-DDTHH:MM:SSZ``.  ``id_type="long"`` numbers more postings than a
    32-bit id can.
    """
    broadcast = broadcast or {}
    numbered = dense_ids(silver_jobs, list(FACT_ORDER), "job_id", split_ties=True, id_type=id_type)
    out = numbered
    for d in DIMENSIONS:
        out = _lookup(out, dims[d].withColumnRenamed(f"{d}_name", d), d, f"{d}_id",
                      f"{d}_id", broadcast.get(d, False))
    return out.select(
        "job_id", "job_title", "company_id", "location_id", "source_id", "category_id",
        "salary_min", "salary_max", "contract_type", "contract_time",
        utc_iso_seconds("created_at").alias("created_at"))


def jobs_denormalized(fact: DataFrame, dims: dict[str, DataFrame],
                      broadcast: dict[str, bool] | None = None) -> DataFrame:
    """Fact rows with dimension ids swapped back for names; null id, null name."""
    broadcast = broadcast or {}
    out = fact
    for d in DIMENSIONS:
        out = _lookup(out, dims[d], f"{d}_id", f"{d}_name", d, broadcast.get(d, False))
    return out.select(
        "job_id", "job_title", "company", "location", "source", "category", "salary_min",
        "salary_max", "contract_type", "contract_time", "created_at")
