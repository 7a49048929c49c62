"""Timestamp parsing and formatting that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of a UTC timestamp in the collected data, as Spark datetime patterns:
# ISO-8601 with a zone offset such as Z, the same without T and zone, and a bare date.
ISO_WITH_ZONE = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
SPACE_WITH_ZONE = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c: Column | str) -> Column:
    """Read any ISO text as :func:`parse_utc_timestamp` does, also with ``T`` but no zone,
    or with an offset such as ``+02:00``."""
    text = _col(c).cast("string")
    return F.coalesce(parse_utc_timestamp(text), F.try_to_timestamp(text, F.lit(ISO_WITH_ZONE)),
                      F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(ISO_WITH_ZONE)))


def parse_utc_timestamp(c: Column | str) -> Column:
    """Read UTC text as a timestamp.

    ``2024-01-04T10:14:58Z``, ``2024-01-04 10:14:58`` and ``2024-01-04``
    (midnight) are understood; anything else, other offsets included, gives null.  Zone-less text gets
    an explicit ``Z`` before parsing, so the result is the same whatever the
    session time zone is.
    """
    text = _col(c).cast("string")
    return F.coalesce(
        F.when(text.endswith("Z"), F.try_to_timestamp(text, F.lit(ISO_WITH_ZONE))),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(SPACE_WITH_ZONE)),
        F.try_to_timestamp(F.concat(text, F.lit("T00:00:00Z")), F.lit(ISO_WITH_ZONE)),
    )


def _utc_parts(ts: Column) -> tuple[Column, Column]:
    """UTC calendar date text and seconds of the day of a timestamp."""
    micros = F.unix_micros(ts)
    secs = F.floor(micros / F.lit(1_000_000)).cast("long")
    day = F.floor(secs / F.lit(86_400)).cast("int")
    date_text = F.date_from_unix_date(day).cast("string")
    return date_text, secs - day.cast("long") * 86_400


def utc_iso_seconds(c: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SSZ`` in UTC, dropping fractions."""
    ts = _col(c)
    date_text, sod = _utc_parts(ts)
    text = F.format_string("%sT%02d:%02d:%02dZ", date_text, (sod / 3600).cast("int"),
                           ((sod % 3600) / 60).cast("int"), (sod % 60).cast("int"))
    return F.when(ts.isNotNull(), text)


def utc_iso_text(c: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS`` in UTC, with ``.ffffff`` only
    when the microseconds are not zero, and no zone suffix."""
    ts = _col(c)
    date_text, sod = _utc_parts(ts)
    frac = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.format_string("%sT%02d:%02d:%02d", date_text, (sod / 3600).cast("int"),
                           ((sod % 3600) / 60).cast("int"), (sod % 60).cast("int"))
    text = F.when(frac == 0, base).otherwise(F.format_string("%s.%06d", base, frac))
    return F.when(ts.isNotNull(), text)


def collection_date_text(c: Column | str) -> Column:
    """The UTC calendar day of a timestamp as ``yyyyMMdd`` text (a run's collection date)."""
    date_text, _ = _utc_parts(_col(c))
    return F.regexp_replace(date_text, "-", "")
