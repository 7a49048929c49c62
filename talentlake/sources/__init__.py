"""Readers and writers: files, versioned catalog tables and JDBC."""

from talentlake.sources.files import (
    bronze_csv_write,
    csv_scan,
    parquet_scan,
    archive_delivery,
    raw_json_snapshot,
    read_table,
)
from talentlake.sources.tables import TableStore

__all__ = ["TableStore", "bronze_csv_write", "csv_scan", "parquet_scan", "archive_delivery",
           "raw_json_snapshot", "read_table"]
