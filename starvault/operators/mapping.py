"""Configured column mappings and audit columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starvault.config import DEFAULT_SOURCE, as_utc


class MissingColumn(KeyError):
    """A mapping names a source column the input does not have."""


def project_columns(df: DataFrame, mapping: list[tuple[str, str]]) -> DataFrame:
    """Exactly the mapped columns, ``(target, source)`` in mapping order; the rest dropped.

    Rows are neither removed nor merged.
    """
    missing = [src for _, src in mapping if src not in df.columns]
    if missing:
        raise MissingColumn(f"mapping names missing source columns {missing}")
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping])


def with_audit_columns(
    df: DataFrame, load_ts: _dt.datetime, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Every row plus ``load_dt`` (the run's load instant) and ``source``.

    Both come from the run's parameters, never from the clock at write time, so every
    write of one run carries the same ``load_dt``.
    """
    return df.withColumns(
        {"load_dt": F.lit(as_utc(load_ts)).cast("timestamp"), "source": F.lit(source)}
    )
