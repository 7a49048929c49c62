"""Nested-record helpers: reading fields and flattening structs to flat columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nested_field(parent: str, *path: str) -> Column:
    """A nested field, null when the parent or any step is absent or null."""
    c = F.col(f"`{parent}`")
    for p in path:
        c = c.getField(p)
    return c


def field_or_flat(df: DataFrame, parent: str, child: str, sep: str = "_") -> Column:
    """Read ``parent.child`` from a nested record or ``parent_child`` from a flat one.

    Bronze files are flat, while records read straight from the collection
    jobs are nested; cleaning works on either shape.  A field that exists in
    neither shape reads as null.
    """
    flat = f"{parent}{sep}{child}"
    if flat in df.columns:
        return F.col(f"`{flat}`")
    if parent in df.columns:
        dtype = df.schema[parent].dataType
        if isinstance(dtype, T.StructType) and child in dtype.fieldNames():
            return nested_field(parent, child)
    return F.lit(None).cast("string")


def flatten_columns(schema: T.StructType, sep: str = "_") -> list[Column]:
    """One column per leaf field, named ``parent<sep>field``.

    Struct fields are walked recursively; a null struct gives null in all its
    columns.  Lists stay in one cell as JSON array text with no spaces, such
    as ``["UK","Nord"]``.  Other columns are copied unchanged.
    """
    return _flatten(schema, [], sep)


def _flatten(schema: T.StructType, path: list[str], sep: str) -> list[Column]:
    cols: list[Column] = []
    for f in schema.fields:
        here = [*path, f.name]
        if isinstance(f.dataType, T.StructType):
            cols.extend(_flatten(f.dataType, here, sep))
            continue
        c = nested_field(here[0], *here[1:])
        if isinstance(f.dataType, (T.ArrayType, T.MapType)):
            c = F.to_json(c)
        cols.append(c.alias(sep.join(here)))
    return cols
