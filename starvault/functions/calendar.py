"""Calendar attributes of a date column, with the store's conventions.

* ``date_key`` is the integer ``yyyyMMdd``.
* ``day_of_week`` counts from Sunday = 0 to Saturday = 6.
* Day and month names are English, padded with blanks to nine characters
  (``'Sunday   '``, ``'February '``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_WIDTH = 9


def date_key(d: Column) -> Column:
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week_from_sunday(d: Column) -> Column:
    # Spark's dayofweek is 1 (Sunday) to 7 (Saturday).
    return (F.dayofweek(d) - 1).cast("int")


def day_name(d: Column) -> Column:
    return F.rpad(F.date_format(d, "EEEE"), NAME_WIDTH, " ")


def month_name(d: Column) -> Column:
    return F.rpad(F.date_format(d, "MMMM"), NAME_WIDTH, " ")
