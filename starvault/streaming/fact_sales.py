"""The sales fact, maintained as invoice lines arrive.

Each micro-batch of lines is enriched from the invoices (with their customers' current
representatives) and tracks (with their albums' artists) as they stand, typed and checked
like the batch fact, and written to the fact folder. Two things keep this cheap and exact
at scale:

* the lookup tables are read only for the keys the batch names: the batch's distinct keys
  are counted and, when small, broadcast into the scan of each lookup table, so the large
  tables are filtered where they are read and never shuffled for a small batch;
* each batch is written to its own folder, ``batch=<id>``, replaced if the batch is run
  again after a failure, so a restart from the checkpoint neither loses nor repeats lines.

``created_at`` is the time the batch was written.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starvault.plans import star
from starvault.plans.lookups import broadcast_if_small
from starvault.schemas import FACT_SALES
from starvault.sources.store import StoreSources
from starvault.streaming.checks import strictly_conformed

BATCH_COLUMN = "batch"


def _named(
    sources: StoreSources, lines: DataFrame, table: str, key: str, parent: str, parent_key: str
) -> tuple[DataFrame, DataFrame]:
    """The rows of ``table`` that the lines name, and those of ``parent`` that these name.

    With many keys both are returned whole: the fact's joins drop what no line names.
    """
    few = broadcast_if_small(lines.select(key).distinct())
    if few is None:
        return sources[table], sources[parent]
    rows = sources[table].join(few, key, "left_semi")
    parents = broadcast_if_small(rows.select(parent_key).distinct())
    return rows, sources[parent] if parents is None else sources[parent].join(parents, parent_key, "left_semi")


def fact_rows(lines: DataFrame, sources: StoreSources, created_at: _dt.datetime) -> DataFrame:
    """Fact rows of one batch of invoice lines, looking up only the keys it names if they are few."""
    invoices, customers = _named(sources, lines, "invoice", "invoice_id", "store_customer", "customer_id")
    tracks, albums = _named(sources, lines, "track", "track_id", "album", "album_id")
    candidate = star.fact_sales(lines, invoices, tracks, albums, customers, created_at)
    return strictly_conformed(candidate, FACT_SALES)


def write_batch(lines: DataFrame, batch_id: int, sources: StoreSources, sink_path: str) -> None:
    lines = lines.persist()
    try:
        rows = fact_rows(lines, sources, _dt.datetime.now(_dt.timezone.utc))
        rows.write.mode("overwrite").parquet(f"{sink_path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
    finally:
        lines.unpersist()


def read_fact(spark: SparkSession, sink_path: str) -> DataFrame:
    """The fact rows written so far (the batch folders without their batch number)."""
    return spark.read.parquet(sink_path).drop(BATCH_COLUMN)


def start(
    lines: DataFrame,
    sources: StoreSources,
    sink_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has arrived and stops."""
    writer = lines.writeStream.foreachBatch(
        lambda batch, batch_id: write_batch(batch, batch_id, sources, sink_path)
    ).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
