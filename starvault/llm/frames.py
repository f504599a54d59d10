"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starvault.session import new_run_folder


_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str, rows: int | None = None, per_task: int = 250_000) -> DataFrame:
    """``df`` written as Parquet to the shared scratch folder and read back.

    It cuts the lineage: later jobs read files that every executor can reach, so a lost
    executor repeats reads instead of the work behind them. Shuffle files of the write are
    dropped as soon as it is done, since nothing can need them again.

    ``rows`` is the most that ``df`` can have, where that is known. Few rows are then written by
    a task for each core, or for each ``per_task`` rows, and not as one tiny file for each shuffle
    partition: some file systems start a process for every new file.
    """
    spark = df.sparkSession
    if rows is not None:
        df = df.coalesce(max(spark.sparkContext.defaultParallelism, math.ceil(rows / per_task)))
    folder, before = new_run_folder(spark, name), spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(folder)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def least_drawn(rows: DataFrame, draw: Column, most: int) -> DataFrame:
    """The ``most`` rows with the smallest ``draw``, a 64-bit hash.

    Rows are counted first, so that only about a fifth more than are wanted pass a limit on the
    hash and are sorted, however many rows there are.
    """
    share = (1.2 * most + 200) / max(rows.count(), 1)
    near = rows.where(draw < F.lit(int(share * 2.0**64) - 2**63)) if share < 1 else rows
    return near.orderBy(draw).limit(most)
