"""The sales marts rebuilt from the vault instead of the star.

The fact's inputs are recovered from the vault: the latest satellite row per key (invoice
lines, invoices, customers, genres, employees), joined through the links (invoice-track,
customer-invoice, album-track, artist-album, employee-customer, genre-track), taking the
newest link per child key, with business ids read from the hubs. The same mart functions
as the star's then run on that fact, so a single load of unchanged tables gives the same
marts either way.

Known limit: the vault records no end of a relationship and no deletion, so a parent that
changes and changes back resolves to the middle one, and deleted rows stay.
Artist and representative ids that name no row of their own table are kept, as in the star:
they come from the ids noted when the links were loaded.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starvault.config import DEFAULT_LOAD_TS, as_utc
from starvault.plans.lookups import skew_aware_join
from starvault.plans.missing_parents import ids_by_hash
from starvault.plans.vault_queries import latest_versions, newest_link

Tables = Callable[[str], DataFrame]


def _hub(t: Tables, name: str, key: str, hk: str) -> DataFrame:
    return t(name).select(key, hk)


def _representatives(t: Tables) -> DataFrame:
    """Each customer's representative by its newest link, whether or not the employee is known."""
    newest = newest_link(t("link_employee_customer"), "customer_hk", "employee_hk")
    return skew_aware_join(newest, ids_by_hash(t, "hub_employee"), "employee_hk", probe=t("link_employee_customer")).select(
        "customer_hk", F.col("employee_id").alias("support_rep_id")
    )


def vault_fact(t: Tables, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Candidate sales fact from the vault, in the star fact's columns.

    Lines carry the hashes of their invoice and track as bytes, half the size of their text.
    """
    as_bytes = lambda hk: F.unhex(hk).alias(hk)
    lines = latest_versions(
        t("sat_invoice_line").select("invoice_track_hk", "invoice_line_id", "unit_price", "quantity", "load_dt"),
        ["invoice_track_hk", "invoice_line_id"],
    ).join(t("link_invoice_track").select("invoice_track_hk", as_bytes("invoice_hk"), as_bytes("track_hk")), "invoice_track_hk")

    invoices = (
        latest_versions(t("sat_invoice").select("invoice_hk", "invoice_date", "load_dt"), ["invoice_hk"])
        .select("invoice_hk", "invoice_date")
        .join(_hub(t, "hub_invoice", "invoice_id", "invoice_hk"), "invoice_hk")
        .join(newest_link(t("link_customer_invoice"), "invoice_hk", "customer_hk").drop("load_dt"), "invoice_hk")
    )
    buyers = _hub(t, "hub_customer", "customer_id", "customer_hk").join(
        _representatives(t).withColumnRenamed("support_rep_id", "employee_id"), "customer_hk", "left"
    )
    invoices = skew_aware_join(invoices, buyers, "customer_hk", probe=t("link_customer_invoice")).select(
        as_bytes("invoice_hk"), "invoice_id", "invoice_date", "customer_id", "employee_id"
    )

    tracks = (
        newest_link(t("link_album_track"), "track_hk", "album_hk")
        .drop("load_dt")
        .join(_hub(t, "hub_track", "track_id", "track_hk"), "track_hk")
        .join(_hub(t, "hub_album", "album_id", "album_hk"), "album_hk")
        .join(newest_link(t("link_artist_album"), "album_hk", "artist_hk").drop("load_dt"), "album_hk")
        .join(ids_by_hash(t, "hub_artist"), "artist_hk")
        .select(as_bytes("track_hk"), "track_id", "album_id", "artist_id")
    )

    sold = t("link_invoice_track").select(as_bytes("track_hk"))
    return skew_aware_join(lines.drop("load_dt").join(invoices, "invoice_hk"), tracks, "track_hk", probe=sold).select(
        F.col("invoice_line_id").alias("sale_id"),
        "invoice_id",
        "employee_id",
        "customer_id",
        "track_id",
        "artist_id",
        "album_id",
        F.col("invoice_date").cast("date").alias("invoice_date"),
        "unit_price",
        F.col("quantity"),
        (F.col("unit_price") * F.col("quantity")).alias("total_amount"),
        F.lit(as_utc(load_ts)).cast("timestamp").alias("created_at"),
    )


def vault_customers(t: Tables) -> DataFrame:
    """Customers' latest attributes and current representative, by business id."""
    attrs = latest_versions(t("sat_customer").drop("source"), ["customer_hk"]).join(
        _hub(t, "hub_customer", "customer_id", "customer_hk"), "customer_hk"
    )
    return attrs.join(_representatives(t), "customer_hk", "left")


def vault_tracks(t: Tables) -> DataFrame:
    """Tracks with their newest genre, by business id."""
    return (
        newest_link(t("link_genre_track"), "track_hk", "genre_hk")
        .join(_hub(t, "hub_track", "track_id", "track_hk"), "track_hk")
        .join(_hub(t, "hub_genre", "genre_id", "genre_hk"), "genre_hk")
        .select("track_id", "genre_id")
    )


def vault_genres(t: Tables) -> DataFrame:
    return (
        latest_versions(t("sat_genre").select("genre_hk", "name", "load_dt"), ["genre_hk"])
        .join(_hub(t, "hub_genre", "genre_id", "genre_hk"), "genre_hk")
        .select("genre_id", "name")
    )


def vault_employees(t: Tables) -> DataFrame:
    return (
        latest_versions(t("sat_employee").drop("source"), ["employee_hk"])
        .join(_hub(t, "hub_employee", "employee_id", "employee_hk"), "employee_hk")
    )


def vault_artists(t: Tables) -> DataFrame:
    return (
        latest_versions(t("sat_artist").select("artist_hk", "name", "load_dt"), ["artist_hk"])
        .join(_hub(t, "hub_artist", "artist_id", "artist_hk"), "artist_hk")
        .select("artist_id", "name")
    )
