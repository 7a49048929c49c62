"""Generic projection and row-filter operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """A top-level column by its exact name, quoted so that a literal dot
    (``company.display_name`` in a flat file) is not read as a struct path."""
    return F.col(f"`{name.replace('`', '``')}`")


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select columns and rename them: ``{source name: output name}``.

    A source name that is a column of ``df`` is taken literally, dots
    included; otherwise it is read as a path into nested structs.
    """
    cols = []
    for src, out in mapping.items():
        c = column(src) if src in df.columns else F.col(src)
        cols.append(c.alias(out))
    return df.select(*cols)


def require_not_null(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Drop rows missing any required value.  Unlike ``dropna``, NaN is a value."""
    cond = None
    for c in columns:
        test = (F.col(c) if isinstance(c, str) else c).isNotNull()
        cond = test if cond is None else cond & test
    return df if cond is None else df.where(cond)


def tag_source(df: DataFrame, name: str, column_name: str = "source") -> DataFrame:
    """Add a constant column naming where the rows came from."""
    return df.withColumn(column_name, F.lit(name))
