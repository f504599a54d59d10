"""Partitioned extracts from a relational database.

The read is split into ``num_partitions`` ranges of ``split_column`` between ``lower``
and ``upper``; Spark's first and last ranges are open-ended and the first also takes
rows whose split value is NULL, so every row is read exactly once whatever the bounds.
The bounds only shape the split: give the key's true range (see :func:`key_bounds`) for
even partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starvault.schemas import TableSpec
from starvault.sources.tables import typed_scan


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None) -> tuple:
    """Smallest and largest value of ``column``, computed by the database itself."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return row["LO"] if "LO" in row else row["lo"], row["HI"] if "HI" in row else row["hi"]


def extract_table(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    lower: int,
    upper: int,
    num_partitions: int,
    properties: dict | None = None,
    spec: TableSpec | None = None,
) -> DataFrame:
    """Every row and column of ``table``, read in parallel key ranges.

    With a ``spec`` the result is put under the declared column names and types (the
    database's names are matched case-insensitively), failing on a value that does not fit.
    """
    df = spark.read.jdbc(
        url,
        table,
        column=split_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    if spec is None:
        return df
    by_lower = {c.lower(): c for c in df.columns}
    renamed = df.select(*[df[by_lower[c.name.lower()]].alias(c.name) for c in spec.columns if c.name.lower() in by_lower])
    return typed_scan(renamed, spec)
