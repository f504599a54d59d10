"""Per-column statistics of a catalog table, reported and stored with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXACT_BELOW = 100  # distinct values; more are estimated to about 2 %


def column_statistics(spark: SparkSession, qualified_name: str) -> DataFrame:
    """A row for each column: rows, NULLs, distinct values, least and greatest value as text.

    All columns are counted in one pass; those whose estimate is small are then counted
    exactly. The planner's own statistics are stored in the catalog.
    """
    spark.sql(f"ANALYZE TABLE {qualified_name} COMPUTE STATISTICS FOR ALL COLUMNS")
    table = spark.table(qualified_name)
    each = [
        F.struct(
            F.lit(c).alias("column_name"), F.count("*").alias("row_count"), F.count_if(F.col(c).isNull()).alias("null_count"),
            F.approx_count_distinct(c, 0.015).alias("distinct_count"), F.min(c).cast("string").alias("min_value"), F.max(c).cast("string").alias("max_value"),
        )
        for c in table.columns
    ]
    found = [r.asDict() for r in table.agg(F.array(*each).alias("s")).first()["s"]]
    few = [r["column_name"] for r in found if r["distinct_count"] < 1.2 * EXACT_BELOW]
    if few:
        exact = table.agg(*(F.size(F.collect_set(c)).cast("bigint").alias(c) for c in few)).first()
        for r in found:
            r["distinct_count"] = exact[r["column_name"]] if r["column_name"] in few else r["distinct_count"]
    schema = "column_name string, row_count bigint, null_count bigint, distinct_count bigint, min_value string, max_value string"
    return spark.createDataFrame([tuple(r.values()) for r in found], schema)
