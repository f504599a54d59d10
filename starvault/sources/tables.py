"""Reading the store's tables.

:func:`read_table` reads one table of a folder of Parquet tables (``<root>/<name>.parquet``).
:func:`typed_scan` puts a DataFrame under its declared column names and types and fails
instead of guessing: a missing column fails at once, and a value that cannot be
represented in its declared type fails the job that reads it (the check is a lazy
expression, so it costs no extra pass and holds whatever the session's ANSI setting).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType

from starvault.schemas import SOURCE_SPECS, TableSpec

# Tables of the store that the warehouse reads, by their names in a source folder.
STORE_TABLES = [
    "artist", "genre", "media_type", "playlist", "album", "employee", "track",
    "store_customer", "invoice", "invoice_line", "playlist_track",
]


class SchemaMismatch(ValueError):
    """A source does not have the declared columns."""


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def strict_cast(c: Column, name: str, source_type: DataType, target_type: DataType) -> Column:
    """Cast that raises, rather than rounds, truncates or nulls, when a value does not fit."""
    if source_type == target_type:
        return c
    fitted = c.try_cast(target_type)
    if isinstance(source_type, StringType):  # "1.50" and "1.5" are one number
        whole = c.try_cast(DecimalType(38, 18)) if isinstance(target_type, DecimalType) else fitted
        lossy = c.isNotNull() & ~F.coalesce(whole == fitted, F.lit(False))
    else:
        lossy = ~fitted.try_cast(source_type).eqNullSafe(c)
    return F.when(
        lossy,
        F.raise_error(F.concat(F.lit(f"value of {name} does not fit {target_type.simpleString()}: "), c.cast("string"))),
    ).otherwise(fitted)


def typed_scan(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` under the declared columns of ``spec``, in declared order and types."""
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c.name for c in spec.columns if c.name not in types]
    if missing:
        raise SchemaMismatch(f"{spec.name}: missing declared columns {missing}")
    return df.select(
        *[
            strict_cast(F.col(c.name), c.name, types[c.name], c.data_type).alias(c.name)
            for c in spec.columns
        ]
    )
