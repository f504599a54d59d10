"""Text expressions shared by the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column | str, second: Column | str) -> Column:
    """``first``, one blank, ``second``, exactly as stored; NULL if either part is NULL.

    ``concat`` keeps the NULL (``concat_ws`` would silently skip it).
    """
    first = F.col(first) if isinstance(first, str) else first
    second = F.col(second) if isinstance(second, str) else second
    return F.concat(first, F.lit(" "), second)
