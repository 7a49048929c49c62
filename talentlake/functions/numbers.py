"""Safe numeric parsing: dirty text becomes null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_MIN = -2147483648.0
_INT_MAX = 2147483647.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_double(c: Column | str) -> Column:
    """Parse a value as a double.

    Surrounding ASCII white space is ignored, ``NaN`` gives NaN, and empty or
    unparseable text (``n/a``, ``NA``) gives null, and so do the type suffixes and
    hexadecimal forms of programming languages (``45000d``, ``0x1p3``).
    """
    # A mark that no number holds takes the place of such forms; a null check still reaches the scan.
    return F.regexp_replace(_col(c).cast("string"), r"[0-9.][dDfF]\s*$|[xX]", "?").try_cast("double")


def safe_int(c: Column | str) -> Column:
    """Parse a counter as a 32-bit integer.

    The value is read as a number and truncated toward zero, so ``53.0`` is 53
    and ``12.7`` is 12; text such as ``12.7k``, NaN and values outside the
    32-bit range give null.
    """
    d = safe_double(c)
    in_range = (~F.isnan(d)) & (d > _INT_MIN - 1.0) & (d < _INT_MAX + 1.0)
    return F.when(in_range, d.try_cast("int"))
