"""Billed totals against the lines they were billed for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def total_mismatches(invoice: DataFrame, invoice_line: DataFrame) -> DataFrame:
    """Invoices whose total differs from the exact sum of their lines, and invoice ids that only lines have.

    An invoice without lines has a sum of 0; an id that only lines have has a NULL total and is
    listed whatever its sum. Lines are summed before the join, so long invoices are one row in it.
    """
    amount = F.col("unit_price") * F.col("quantity")
    sums = invoice_line.groupBy("invoice_id").agg(
        F.sum(amount).cast("decimal(38,2)").alias("lines_total"), F.count(F.lit(1)).alias("lines")
    )
    billed = invoice.select("invoice_id", "total", F.lit(True).alias("_billed"))
    both = billed.join(sums, "invoice_id", "full").select(
        "invoice_id", "total", "_billed",
        F.coalesce("lines_total", F.lit(0)).cast("decimal(38,2)").alias("lines_total"), F.coalesce("lines", F.lit(0)).alias("lines"),
    )
    return both.where("_billed is null or not (total <=> lines_total)").drop("_billed")
