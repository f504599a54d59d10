"""Shared setup of the ready-to-run jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

from starvault.config import DEFAULT_LOAD_TS
from starvault.session import new_database_name, new_run_folder
from starvault.sinks.warehouse import Warehouse


def scratch_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """An empty warehouse of its own: a new folder under the shared root and a new database.

    Vault tables have as many buckets as the session has shuffle partitions.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return Warehouse(spark, new_run_folder(spark, label), new_database_name(), buckets=buckets)


def sql_timestamp(ts: _dt.datetime = DEFAULT_LOAD_TS) -> str:
    """A UTC instant as a DuckDB timestamp literal (wall time in UTC, no zone)."""
    return "TIMESTAMP '" + ts.astimezone(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S") + "'"


LOAD_TS_SQL = sql_timestamp(DEFAULT_LOAD_TS)
