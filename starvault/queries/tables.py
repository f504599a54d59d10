"""Table-level jobs: typed scans, validated refresh, append and statistics."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from starvault.config import DEFAULT_LOAD_TS
from starvault.plans import star
from starvault.queries.common import LOAD_TS_SQL, scratch_warehouse
from starvault.schemas import DIM_ARTIST, SOURCE_SPECS
from starvault.sinks.statistics import column_statistics
from starvault.sources.store import StoreSources
from starvault.sources.tables import read_table, typed_scan


def source_typed_scan(spark: SparkSession, root: str) -> DataFrame:
    """The invoice lines under their declared names and types; a misfit value fails."""
    return typed_scan(read_table(spark, root, "invoice_line"), SOURCE_SPECS["invoice_line"])


def table_full_refresh(spark: SparkSession, root: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Publish the artist dimension, then replace it with a new validated load."""
    wh = scratch_warehouse(spark, "full_refresh")
    artist = StoreSources(spark, root)["artist"]
    wh.publish(star.dim_artist(artist, load_ts - _dt.timedelta(days=1)), DIM_ARTIST)
    wh.publish(star.dim_artist(artist, load_ts), DIM_ARTIST)
    return wh.table(DIM_ARTIST.name)


def table_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the artist table twice to a catalog table created on first use."""
    wh = scratch_warehouse(spark, "append")
    artist = read_table(spark, root, "artist")
    wh.append(artist, "artist_copy")
    wh.append(artist, "artist_copy")
    return wh.table("artist_copy")


def table_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Save the invoice lines as a table and report its statistics per column."""
    wh = scratch_warehouse(spark, "statistics")
    wh.append(read_table(spark, root, "invoice_line"), "invoice_line")
    return column_statistics(spark, wh.qualified("invoice_line"))


SOURCE_TYPED_SCAN_SQL = """
SELECT invoice_line_id, invoice_id, track_id, unit_price, CAST(quantity AS INTEGER) AS quantity
FROM invoice_line
"""

TABLE_FULL_REFRESH_SQL = f"SELECT artist_id, name, {LOAD_TS_SQL} AS created_at FROM artist"

TABLE_APPEND_SQL = "SELECT * FROM artist UNION ALL SELECT * FROM artist"
