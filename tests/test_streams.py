"""Streams over tables split into several files, with restarts, against the batch results."""

import datetime as dt
import os
import threading

import pytest

import oracle
from pyspark.sql import functions as F
from starvault.operators.snapshots import daily_states
from starvault.plans import star
from starvault.session import new_run_folder
from starvault.sources.store import StoreSources
from starvault.streaming import fact_sales as fact_stream


def _split(df, folder, order, parts):
    """Write ``df`` as ``parts`` folders of one file each, in arrival order (by ``order``).

    Each part is its own write, so the files' modification times follow the order.
    """
    ranked = df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()).cache()
    for i in range(parts):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{i + 1:03d}")
    ranked.unpersist()


def _rows(df, cols):
    return oracle.normalise(df.select(*cols).collect())


@pytest.fixture(scope="module")
def folder_of(tables_dir):
    return os.path.join(tables_dir, "sf0.001")


def test_fact_stream_in_any_order_with_restart(spark, folder_of):
    src = StoreSources(spark, folder_of)
    lines = spark.read.parquet(f"{folder_of}/invoice_line.parquet")
    incoming = new_run_folder(spark, "lines-in")
    # A hash of the id gives an arrival order unrelated to ids or invoices.
    _split(lines, incoming, [F.xxhash64("invoice_line_id")], 5)
    run = new_run_folder(spark, "fact-stream")
    part = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(f"{incoming}/part-00[1-2]")
    fact_stream.start(part, src, f"{run}/fact", f"{run}/_ckpt").awaitTermination()
    whole = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(f"{incoming}/part-*")
    fact_stream.start(whole, src, f"{run}/fact", f"{run}/_ckpt").awaitTermination()

    got = fact_stream.read_fact(spark, f"{run}/fact")
    expected = star.fact_sales(src["invoice_line"], src["invoice"], src["track"], src["album"], src["store_customer"])
    cols = [c for c in got.columns if c != "created_at"]
    assert got.count() == got.select("sale_id").distinct().count()
    assert _rows(got, cols) == _rows(expected.select(*[F.col(c).cast(got.schema[c].dataType) for c in cols]), cols)
