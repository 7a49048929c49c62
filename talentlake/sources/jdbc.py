"""JDBC targets: parallel reads, appends and replacing rows while keeping the table.

These wrap Spark's JDBC source and sink with the options that matter at scale:
reads are split into ``num_partitions`` ranges of a numeric column, and a
replace empties the table with ``TRUNCATE`` instead of dropping it, so the
declared column types survive.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_options(url: str, table: str, partition_column: str | None = None,
                 lower: int | None = None, upper: int | None = None,
                 num_partitions: int = 8, fetch_size: int = 10_000,
                 properties: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options for a JDBC read, split into ``num_partitions`` id ranges when a
    partition column and its bounds are given (the bounds only shape the
    ranges; no row is filtered out)."""
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size), **dict(properties or {})}
    if partition_column is not None:
        if lower is None or upper is None:
            raise ValueError("a partitioned read needs lower and upper bounds")
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower),
                     "upperBound": str(upper), "numPartitions": str(num_partitions)})
    return opts


def jdbc_scan(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 8,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a whole database table, in parallel id ranges when bounds are given."""
    return spark.read.format("jdbc").options(**read_options(
        url, table, partition_column, lower, upper, num_partitions,
        properties=properties)).load()


def write_options(url: str, table: str, batch_size: int = 5_000, truncate: bool = False,
                  cascade: bool = False,
                  properties: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options for a JDBC write; ``truncate`` keeps the table definition on overwrite."""
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size),
            **dict(properties or {})}
    if truncate:
        opts["truncate"] = "true"
        if cascade:
            opts["cascadeTruncate"] = "true"
    return opts


def jdbc_append(df: DataFrame, url: str, table: str, num_connections: int | None = None,
                properties: Mapping[str, str] | None = None) -> None:
    """Append rows (not an upsert: appending twice doubles them).

    ``num_connections`` caps the concurrent writers the database sees.
    """
    out = df.coalesce(num_connections) if num_connections else df
    out.write.format("jdbc").options(**write_options(url, table, properties=properties)) \
       .mode("append").save()


def jdbc_replace(df: DataFrame, url: str, table: str, cascade: bool = False,
                 properties: Mapping[str, str] | None = None) -> None:
    """Replace a table's rows, emptying it with TRUNCATE so it is never dropped."""
    df.write.format("jdbc").options(**write_options(
        url, table, truncate=True, cascade=cascade, properties=properties)) \
      .mode("overwrite").save()
