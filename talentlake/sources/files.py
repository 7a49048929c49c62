"""File sources and sinks: Parquet tables, bronze CSV and the raw archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.sources.tables import TableStore

#: CSV dialect for bronze files.  Quotes inside values are doubled, values may
#: hold newlines, and white space is never trimmed on either side.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

#: Rows per bronze CSV file.  A multi-line CSV file cannot be split between
#: tasks, so the writer keeps files small enough to be read in parallel.
CSV_ROWS_PER_FILE = 500_000


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = False) -> DataFrame:
    """Read a bronze CSV with a header.

    Columns are bound by header name.  Without ``schema`` every column is text
    (no inference pass over the data); with ``schema`` the named columns are
    cast after reading, so column order in the file does not matter.
    """
    df = spark.read.options(**CSV_OPTIONS).option("inferSchema", str(infer).lower()).csv(path)
    if schema is None:
        return df
    return df.select(*[(F.col(f"`{f.name}`").cast(f.dataType) if f.name in df.columns
                        else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])


def bronze_csv_write(df: DataFrame, path: str, rows_per_file: int = CSV_ROWS_PER_FILE) -> None:
    """Write flat records as UTF-8 CSV with a header.

    Every value round-trips through :func:`csv_scan`: commas, doubled quotes,
    newlines, tabs and surrounding spaces are kept.  Empty strings are written
    quoted and may read back as null; nulls read back as null.
    """
    (df.write.mode("errorifexists").options(**CSV_OPTIONS)
       .option("maxRecordsPerFile", rows_per_file).csv(path))


def raw_json_snapshot(store: TableStore, name: str, df: DataFrame,
                      partition_by: Sequence[str]) -> list[tuple]:
    """Archive records as JSON under one folder per partition (such as a collection day).

    Rewriting a day replaces that day's archive only; other days are kept.
    """
    return store.replace_partitions(name, df, partition_by, fmt="json")


def archive_delivery(store: TableStore, name: str, df: DataFrame, date: str,
                     date_column: str = "collection_date") -> list[tuple]:
    """Archive a delivered file's rows under its collection date, values unchanged.

    Parquet keeps every value and type as delivered (text ``NA`` stays text,
    nulls stay null); a second delivery for the same date replaces that date.
    """
    return store.replace_partitions(name, df.withColumn(date_column, F.lit(date)), [date_column])
