"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only.

    Tabs, newlines and no-break spaces are kept, and a value of spaces only
    becomes the empty string, as the cleaning rules require.
    """
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(" "))


def lower_text(c: Column | str) -> Column:
    """Lower-case with Unicode rules that do not depend on the machine's locale."""
    return F.lower(F.col(c) if isinstance(c, str) else c)
