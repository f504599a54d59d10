"""Past sales credited under the representatives that customers had on two different days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def restated_sales(sales: DataFrame, reps_a: DataFrame, reps_b: DataFrame) -> DataFrame:
    """Per representative: sales and revenue as credited on day a and on day b.

    ``sales`` has ``customer_id`` and ``total_amount``; ``reps_a`` and ``reps_b`` have one row per
    customer with its ``support_rep_id``. Sales of customers without a row or a representative
    are credited to NULL, so both days have the same totals. Sales are summed per customer
    first, so a customer with a large share of them is one row in every join.
    """
    zero = F.lit(0).cast("decimal(38,2)")
    per_customer = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").cast("decimal(38,2)").alias("revenue")
    )
    rep = lambda reps, name: reps.select("customer_id", F.col("support_rep_id").alias(name))
    both = per_customer.join(rep(reps_a, "rep_a"), "customer_id", "left").join(rep(reps_b, "rep_b"), "customer_id", "left")
    credit = lambda who, a, b: F.struct(
        F.col(who).alias("employee_id"),
        (F.col("n") * a).alias("sales_a"), (F.col("n") * b).alias("sales_b"),
        (F.col("revenue") if a else zero).alias("revenue_a"), (F.col("revenue") if b else zero).alias("revenue_b"),
    )
    credits = both.select(F.explode(F.array(credit("rep_a", 1, 0), credit("rep_b", 0, 1))).alias("c")).select("c.*")
    return credits.groupBy("employee_id").agg(
        *[F.sum(c).alias(c) for c in ("sales_a", "sales_b")],
        *[F.sum(c).cast("decimal(38,2)").alias(c) for c in ("revenue_a", "revenue_b")],
    )
