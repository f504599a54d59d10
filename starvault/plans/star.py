"""Star schema: seven dimensions and the sales fact, as candidate DataFrames.

Each builder returns the *unvalidated* candidate rows of its table, in source types
wide enough to hold any input value; :meth:`starvault.sinks.warehouse.Warehouse.publish`
counts the table's rules on them and casts them to the target types. Dimensions keep no
history: every load is a full refresh.

The fact has one row per invoice line that has a matching invoice, track, album (the
track's album) and customer (the invoice's); other lines are dropped, and
:func:`fact_sales_rejects` says why. Sales are credited to the customer's *current*
representative.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starvault.config import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, DEFAULT_LOAD_TS, as_utc
from starvault.plans.lookups import JOINED_PER_TASK, skew_aware_join
from starvault.functions.calendar import date_key, day_name, day_of_week_from_sunday, month_name
from starvault.schemas import (
    DIM_ALBUM,
    DIM_ARTIST,
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_GENRE,
    DIM_TRACK,
    TableSpec,
)


def _created_at(load_ts: _dt.datetime) -> F.Column:
    return F.lit(as_utc(load_ts)).cast("timestamp").alias("created_at")


def _copy(df: DataFrame, spec: TableSpec, load_ts: _dt.datetime) -> DataFrame:
    names = [c for c in spec.names if c != "created_at"]
    return df.select(*names, _created_at(load_ts))


def dim_customer(customer: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """All 13 customer columns unchanged (case, blanks, Unicode, NULLs kept)."""
    return _copy(customer, DIM_CUSTOMER, load_ts)


def dim_employee(employee: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """All 15 employee columns; ``reports_to`` stays the manager's id, unexpanded."""
    return _copy(employee, DIM_EMPLOYEE, load_ts)


def dim_genre(genre: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Id and name; genres sharing a name stay separate rows."""
    return _copy(genre, DIM_GENRE, load_ts)


def dim_track(track: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """All nine track columns; album and genre become required at validation."""
    return _copy(track, DIM_TRACK, load_ts)


def dim_album(album: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Id, title and artist id; albums of unknown artists are kept (no join)."""
    return _copy(album, DIM_ALBUM, load_ts)


def dim_artist(artist: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Id and name; artists sharing a name stay separate rows."""
    return _copy(artist, DIM_ARTIST, load_ts)


def dim_date(
    spark: SparkSession,
    start: _dt.date = DEFAULT_CALENDAR_START,
    end: _dt.date = DEFAULT_CALENDAR_END,
    load_ts: _dt.datetime = DEFAULT_LOAD_TS,
) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, with calendar parts.

    Days are generated from a distributed range, so a long calendar is never built as
    one array in one task.
    """
    n_days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(0, max(n_days, 0)).select(
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        day_of_week_from_sunday(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        month_name(d).alias("month_name"),
        _created_at(load_ts),
    )


def invoices_with_representative(invoice: DataFrame, customer: DataFrame) -> DataFrame:
    """Each invoice with its customer's current representative (invoices of unknown
    customers drop out). Invoices of a customer with a large share are dealt over many tasks."""
    return skew_aware_join(
        invoice.select("invoice_id", "customer_id", "invoice_date"),
        customer.select("customer_id", F.col("support_rep_id").alias("employee_id")),
        "customer_id",
        per_task=JOINED_PER_TASK,
    )


def tracks_with_artist(track: DataFrame, album: DataFrame) -> DataFrame:
    """Each track with its album's artist (tracks without a known album drop out)."""
    return track.select("track_id", "album_id").join(album.select("album_id", "artist_id"), "album_id")


def fact_sales(
    invoice_line: DataFrame,
    invoice: DataFrame,
    track: DataFrame,
    album: DataFrame,
    customer: DataFrame,
    load_ts: _dt.datetime = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Candidate fact rows: one per invoice line with all four matches.

    The two small-to-large enrichments (invoice with customer, track with album) are
    joined first, so the line table, the largest, is shuffled only for its two joins.
    The rows of a hot track (a best seller holding a large share of lines), a hot customer or
    a hot invoice are dealt over many tasks (:func:`skew_aware_join`), and the joins get more tasks
    as lines grow, so that each can sort its lines in memory.
    ``total_amount`` is the exact product of the line's price and quantity.
    """
    lines = invoice_line.select("invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity")
    billed = skew_aware_join(
        lines, invoices_with_representative(invoice, customer), "invoice_id", per_task=JOINED_PER_TASK
    )
    enriched = skew_aware_join(
        billed, tracks_with_artist(track, album), "track_id", probe=lines, per_task=JOINED_PER_TASK
    )
    return enriched.select(
        F.col("invoice_line_id").alias("sale_id"),
        "invoice_id",
        "employee_id",
        "customer_id",
        "track_id",
        "artist_id",
        "album_id",
        F.col("invoice_date").cast("date").alias("invoice_date"),
        "unit_price",
        "quantity",
        (F.col("unit_price") * F.col("quantity")).alias("total_amount"),
        _created_at(load_ts),
    )


def fact_sales_rejects(
    invoice_line: DataFrame,
    invoice: DataFrame,
    track: DataFrame,
    album: DataFrame,
    customer: DataFrame,
) -> DataFrame:
    """Invoice lines the fact drops, with the first failing check as ``reason``.

    Checks, in order: ``no_invoice``, ``no_track``, ``no_album`` (the track's album is
    NULL or unknown), ``no_customer`` (the invoice's customer is unknown). Only key
    columns are read; every lookup is a left join on a deduplicated key set, so no line
    is repeated or lost.
    """
    known = customer.select("customer_id").distinct().withColumn("_has_customer", F.lit(True))
    inv = (
        skew_aware_join(invoice.select("invoice_id", "customer_id"), known, "customer_id", "left")
        .groupBy("invoice_id")
        .agg(F.max(F.coalesce("_has_customer", F.lit(False))).alias("_has_customer"))
        .withColumn("_has_invoice", F.lit(True))
    )
    trk = (
        track.select("track_id", "album_id")
        .join(album.select("album_id").distinct().withColumn("_has_album", F.lit(True)), "album_id", "left")
        .groupBy("track_id")
        .agg(F.max(F.coalesce("_has_album", F.lit(False))).alias("_has_album"))
        .withColumn("_has_track", F.lit(True))
    )
    lines = invoice_line.select("invoice_line_id", "invoice_id", "track_id")
    checked = skew_aware_join(lines.join(inv, "invoice_id", "left"), trk, "track_id", "left", probe=lines)
    reason = (
        F.when(F.col("_has_invoice").isNull(), "no_invoice")
        .when(F.col("_has_track").isNull(), "no_track")
        .when(~F.col("_has_album"), "no_album")
        .when(~F.col("_has_customer"), "no_customer")
    )
    return checked.select("invoice_line_id", "invoice_id", "track_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def customer_purchase_span(fact: DataFrame) -> DataFrame:
    """Every sale with its customer's first and last purchase date.

    The span is aggregated per customer first (partial aggregation, so a customer with
    a large share of sales costs one small row per task) and joined back with hot
    customers dealt over many tasks, instead of a window that would put all of one customer's sales
    in one task.
    """
    span = fact.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"), F.max("invoice_date").alias("last_purchase")
    )
    return skew_aware_join(fact.select("sale_id", "customer_id", "invoice_date"), span, "customer_id").select(
        "sale_id", "customer_id", "invoice_date", "first_purchase", "last_purchase"
    )
