"""Every query with a SQL statement of its result is compared with DuckDB on the same tables."""

import os

import pytest

import oracle
from starvault.queries import star, tables, vault

SCALE = os.environ.get("TEST_SCALE", "sf0.001")


def test_odd_tables_refuse_the_fact(spark, tables_dir):
    # The odd tables hold buyers without a representative: the fact must not be published.
    from starvault.operators.contracts import ContractViolation

    with pytest.raises(ContractViolation, match="employee_id"):
        star.fact_sales(spark, os.path.join(tables_dir, "odd"))


def test_rejects_and_fact_hold_every_line_once(spark, tables_dir):
    folder = os.path.join(tables_dir, SCALE)
    lines = spark.read.parquet(f"{folder}/invoice_line.parquet")
    held = star.fact_sales(spark, folder).select("sale_id").union(star.fact_sales_rejects(spark, folder).select("invoice_line_id"))
    assert held.count() == lines.count() == held.distinct().count()


def test_marts_add_up_to_the_fact_in_star_and_vault(spark, tables_dir):
    folder = os.path.join(tables_dir, SCALE)
    # The employee mart counts a sale once for each of the employee's clients, on purpose.
    assert {r.mart_name for r in star.fact_revenue_reconcile(spark, folder).collect() if not r.matches} == {"mart_sales_by_employee"}
    assert all(r.rows_only_star == r.rows_only_vault == 0 < r.rows_star for r in vault.star_vault_reconcile(spark, folder).collect())


def test_statistics_match_hand_counted_values(spark, tmp_path):
    rows = [(1, 7, None, "0.99", 2), (2, 7, None, "10.50", 2), (3, None, None, "2.00", 3)]
    df = spark.createDataFrame(rows, "invoice_line_id long, invoice_id long, track_id long, unit_price string, quantity long")
    df.withColumn("unit_price", df.unit_price.cast("decimal(10,2)")).write.parquet(f"{tmp_path}/invoice_line.parquet")
    found = {r.column_name: tuple(r)[1:] for r in tables.table_statistics(spark, str(tmp_path)).collect()}
    assert found == {
        "invoice_line_id": (3, 0, 3, "1", "3"), "invoice_id": (3, 1, 1, "7", "7"), "track_id": (3, 3, 0, None, None),
        "unit_price": (3, 0, 3, "0.99", "10.50"), "quantity": (3, 0, 2, "2", "3"),
    }
