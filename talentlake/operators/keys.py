"""Surrogate keys and key constraints, checked in Spark before a load publishes.

Dense ids are assigned without a global sort in one task: rows are range-
partitioned on the ordering, numbered inside each partition, and shifted by
the number of rows in all earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.session import materialize

_PART = "_key_part"
_POS = "_key_pos"
_GROUP = "_key_group"


@dataclass
class KeyStats:
    """Size of each numbered group: rows and approximate bytes of its columns."""

    rows: dict = field(default_factory=dict)
    bytes: dict = field(default_factory=dict)


def _text_bytes(df: DataFrame, skip: Sequence[str]) -> Column:
    sizes = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) + 8
             for c in df.columns if c not in skip]
    total = sizes[0]
    for s in sizes[1:]:
        total = total + s
    return total


_INT_MAX = 2147483647


def numbered_groups(df: DataFrame, order: Sequence[Column | str], id_name: str,
                    group: str | None = None, num_partitions: int | None = None,
                    split_ties: bool = False,
                    id_type: str = "int") -> tuple[DataFrame, KeyStats]:
    """Dense ids 1..n in ``order``, restarting in every value of ``group``.

    Ids are 32-bit (``id_type="int"``, failing if a group has more rows than
    that can number) or 64-bit (``id_type="long"``).

    Rows equal under ``order`` get consecutive ids in no particular order.
    With ``split_ties`` a hidden tie-breaker lets a run of equal rows spread
    over several range partitions, so one very common value cannot overload a
    single task.  The range bounds are sampled, so the partitioned data is
    checkpointed once and every later step reads that same copy.
    ``num_partitions`` fixes the number of ranges; by default adaptive
    execution chooses it from the data size.

    Returns the numbered rows (``id_name`` first) and the rows and bytes of
    each group, read from the per-partition summary, which holds at most one
    row per group and range partition.
    """
    spark = df.sparkSession
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    staged = df.withColumn(_GROUP, F.col(group) if group else F.lit(""))
    cols = [F.col(_GROUP), *cols]
    if split_ties:
        staged = staged.withColumn("_key_tie", F.monotonically_increasing_id())
        cols = [*cols, F.col("_key_tie")]
    # Without an explicit count, adaptive execution sizes the range partitions
    # to the data; it only merges neighbouring ranges, so the order holds.
    ranged = (staged.repartitionByRange(num_partitions, *cols) if num_partitions
              else staged.repartitionByRange(*cols))
    staged = (ranged.sortWithinPartitions(*cols)
                    .withColumn(_PART, F.spark_partition_id())
                    .withColumn(_POS, F.monotonically_increasing_id())
                    .withColumn("_key_bytes", _text_bytes(df, [])))
    staged = materialize(staged)
    summary = (staged.groupBy(_GROUP, _PART)
                     .agg(F.count(F.lit(1)).alias("n"), F.sum("_key_bytes").alias("b"))
                     .collect())
    # Rows of earlier groups that share a range partition come first in it, so
    # a group's offset there subtracts them from the partition-wide position.
    before_in_part: dict = {}
    stats, offsets, running, seen_in_part = KeyStats(), [], {}, {}
    for row in sorted(summary, key=lambda r: (r[_PART], r[_GROUP])):
        before_in_part[(row[_GROUP], row[_PART])] = seen_in_part.get(row[_PART], 0)
        seen_in_part[row[_PART]] = seen_in_part.get(row[_PART], 0) + row["n"]
    for row in sorted(summary, key=lambda r: (r[_GROUP], r[_PART])):
        g, part = row[_GROUP], row[_PART]
        offsets.append((g, part, running.get(g, 0) - before_in_part[(g, part)]))
        running[g] = running.get(g, 0) + row["n"]
        stats.rows[g] = running[g]
        stats.bytes[g] = stats.bytes.get(g, 0) + (row["b"] or 0)
    too_many = {g: n for g, n in stats.rows.items() if n > _INT_MAX}
    if id_type == "int" and too_many:
        raise OverflowError(f"more rows than 32-bit ids can number: {too_many}; "
                            f"use id_type='long'")
    offset_schema = T.StructType([T.StructField(_GROUP, T.StringType()),
                                  T.StructField(_PART, T.IntegerType()),
                                  T.StructField("_off", T.LongType())])
    # One row per group and range partition: the partition count bounds this side.
    offsets_df = spark.createDataFrame(offsets, offset_schema)
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    numbered = (staged.join(F.broadcast(offsets_df), [_GROUP, _PART])
                      .withColumn(id_name, (F.col("_off") + local + 1).cast(id_type)))
    keep = [c for c in df.columns if c != id_name]
    return numbered.select(id_name, *[F.col(f"`{c}`") for c in keep]), stats


def dense_ids(df: DataFrame, order: Sequence[Column | str], id_name: str,
              num_partitions: int | None = None, split_ties: bool = False,
              id_type: str = "int") -> DataFrame:
    """Number rows 1..n in ``order`` as an ``id_name`` column placed first."""
    return numbered_groups(df, order, id_name, None, num_partitions, split_ties, id_type)[0]


def unique_violations(table_name: str, df: DataFrame, key: str,
                      primary: bool) -> DataFrame:
    """Values of ``key`` that break a primary-key or unique constraint.

    A value on two or more rows is a violation.  For a primary key, null keys
    are a violation too (reported with a null ``key_value``); a unique column
    allows any number of nulls.  Counting is a partial-then-final aggregate,
    so a frequent value is pre-counted on every partition.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    bad = F.col("row_count") > 1
    if primary:
        bad = bad | F.col(key).isNull()
    else:
        bad = bad & F.col(key).isNotNull()
    return counts.where(bad).select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
        F.col(key).cast("string").alias("key_value"), "row_count")


def foreign_key_violations(fact: DataFrame, fact_key: str, dimension: DataFrame,
                           key: str, broadcast: bool = False) -> DataFrame:
    """Fact rows whose non-null ``key`` has no row in ``dimension``.

    Nulls are allowed and never reported.  Pass ``broadcast=True`` only after
    checking the dimension's size (see ``warehouse.fits_broadcast``);
    otherwise both sides are shuffled and adaptive execution splits a skewed
    key.
    """
    dim_keys = dimension.select(key).distinct()
    if broadcast:
        dim_keys = F.broadcast(dim_keys)
    return (fact.where(F.col(key).isNotNull())
                .join(dim_keys, key, "left_anti")
                .select(fact_key, key))


def foreign_key_report(fact: DataFrame, fact_key: str, dimensions: dict[str, DataFrame],
                       broadcast: dict[str, bool] | None = None) -> DataFrame:
    """Dangling foreign keys of several dimensions in one pass over the fact.

    ``dimensions`` maps each foreign-key column of ``fact`` to its dimension
    (which has a column of the same name).  Each lookup marks matched keys;
    rows with a non-null key and no mark are reported as ``key_column,
    fact_key, key_value``.  Broadcast lookups keep the whole check to a single
    scan of the fact.
    """
    broadcast = broadcast or {}
    probe = fact.select(fact_key, *dimensions)
    for key, dim in dimensions.items():
        marks = dim.select(F.col(key).alias(f"_fk_{key}")).distinct().withColumn(
            f"_ok_{key}", F.lit(True))
        if broadcast.get(key, False):
            marks = F.broadcast(marks)
        probe = (probe.join(marks, probe[key] == marks[f"_fk_{key}"], "left")
                      .drop(f"_fk_{key}"))
    dangling = F.array(*[
        F.when(F.col(key).isNotNull() & F.col(f"_ok_{key}").isNull(),
               F.struct(F.lit(key).alias("key_column"), F.col(key).alias("key_value")))
        for key in dimensions])
    return (probe.select(fact_key, F.explode(F.array_compact(dangling)).alias("v"))
                 .select("v.key_column", fact_key, "v.key_value"))
