"""Vault hash keys and change hashes, as built-in column expressions.

* A **hub key** is the lowercase hex SHA-256 of the business key's decimal text, with no
  trimming, case folding or entity prefix, so keys written by earlier loads stay valid.
  A NULL key gives a NULL hash.
* A **composite hash** (link keys, ``hash_diff``) is the SHA-256 of its fields in the
  given order, joined by ``|``; each field is written ``<length in characters>:<text>``
  and NULL as ``N``. The length prefix keeps NULL, the empty string and text containing
  the separator apart.

Field text: integers as decimal text, decimals at their declared scale (``0.99``),
timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, dates as ``yyyy-MM-dd``, text as stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    TimestampNTZType,
    TimestampType,
)

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field_text(c: Column | str, data_type: DataType | None = None) -> Column:
    """The text of one field as the hashes read it."""
    c = _col(c)
    if isinstance(data_type, TimestampNTZType):  # date_format would read it in the session's time zone
        text = c.cast("string")
        return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
    if isinstance(data_type, TimestampType):
        return F.date_format(c, TIMESTAMP_TEXT)
    if isinstance(data_type, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, (DoubleType, FloatType)):
        # Whole floats are written as integers, so 1.0 and 1 agree.
        return F.when(c == F.floor(c), F.floor(c).cast("bigint").cast("string")).otherwise(c.cast("string"))
    # Decimals cast to text keep their declared scale ('0.99', '1.00').
    return c.cast("string")


def hub_hash(c: Column | str) -> Column:
    """Hub hash key: SHA-256 of the key's text; NULL in, NULL out."""
    return F.sha2(_col(c).cast("string"), 256)


def composite_hash(fields: list[Column]) -> Column:
    """SHA-256 over length-prefixed field texts joined by ``|``; NULL fields as ``N``."""
    parts = [
        F.coalesce(F.concat(F.char_length(f).cast("string"), F.lit(":"), f), F.lit("N"))
        for f in fields
    ]
    return F.sha2(F.concat_ws("|", *parts), 256)
