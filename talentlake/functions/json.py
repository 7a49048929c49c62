"""JSON encoding and decoding of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_KEEP_NULLS = {"ignoreNullFields": "false"}


def json_encode(*cols: Column | str) -> Column:
    """Serialise columns as one UTF-8 JSON object (binary), null fields kept as null."""
    return F.to_json(F.struct(*cols), _KEEP_NULLS).cast("binary")


def json_decode(value: Column | str, schema: T.StructType) -> Column:
    """Parse UTF-8 JSON bytes or text against ``schema``.

    Extra keys are ignored, missing keys are null, and a value that is not a
    JSON object gives a struct of nulls.  A JSON number read into a string
    field keeps its digits.
    """
    v = F.col(value) if isinstance(value, str) else value
    # Inside a list, text before or after the object makes the whole value invalid.
    listed = F.from_json(F.concat(F.lit("["), v.cast("string"), F.lit("]")), T.ArrayType(schema))
    none = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    # Inside transform, the parsed value has a name, so it is parsed once.
    return F.transform(F.array(listed), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))).otherwise(none))[0]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating-point column."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        out.append(c.alias(f.name))
    return df.select(*out)


def json_records(df: DataFrame, column: str = "json") -> DataFrame:
    """One JSON object per row, keys in column order, NaN and null written as null."""
    clean = nan_to_null(df)
    return clean.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in clean.columns]),
                                  _KEEP_NULLS).alias(column))
