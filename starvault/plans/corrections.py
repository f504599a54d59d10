"""Putting a customer snapshot that arrives after later days where it belongs in the vault.

Incremental loads only append, so a day that comes late needs corrections to stored rows: a
customer or a pair may have been seen earlier than recorded, and a version may have to be
added on the late day, or added or dropped on the customer's next day, whose predecessor it
now is. Only rows of customers whose late state differs from what the history says are
worked out anew. The three tables are changed together, after all new rows are written.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starvault.config import DEFAULT_SOURCE
from starvault.functions.hashing import hub_hash
from starvault.operators.snapshots import MissingSnapshot, daily_states
from starvault.plans import vault
from starvault.plans.lookups import restrict_to_keys
from starvault.plans.vault_model import HUB_BY_NAME, LINK_BY_NAME, SAT_BY_NAME
from starvault.session import new_run_folder
from starvault.sinks.warehouse import Warehouse


def _first_seen_changes(stored: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Hub or link rows that a late day adds, and later-dated ones of the same keys that they stand for."""
    known = restrict_to_keys(stored, rows.select(key), [key])
    since = rows.select(key, F.col("load_dt").alias("_seen"))
    added = rows.join(known.join(since, key).where("load_dt <= _seen").select(key), key, "left_anti")
    removed = known.join(since, key).where("load_dt > _seen").drop("_seen")
    return added.withColumn("change", F.lit("added")).unionByName(removed.withColumn("change", F.lit("removed")))


def _version_changes(stored: DataFrame, late: DataFrame, later_snapshots: DataFrame, spec: vault.SatSpec, source: str) -> DataFrame:
    """Satellite rows that a late day adds and removes; ``late`` holds its states."""
    ident = spec.identity
    versions = vault.satellite_rows(late, spec, single_date=True)
    day = late.select("load_dt").first()[0]
    known = restrict_to_keys(stored, versions.select(*ident), ident)
    latest = known.where(F.col("load_dt") <= F.lit(day)).groupBy(*ident).agg(F.max_by("hash_diff", "load_dt").alias("_known"))
    differing = versions.join(latest, ident, "left").where("_known is null or _known <> hash_diff").drop("_known")

    # The next state of each of those customers, whichever day it is from.
    following = later_snapshots.withColumn(spec.parent_hk, hub_hash("customer_id"))
    following = restrict_to_keys(following, differing.select(*ident), ident).drop(*ident)
    following = vault.satellite_rows(daily_states(following), spec)
    names = [c for c in following.columns if c not in ident]
    following = following.groupBy(*ident).agg(F.min_by(F.struct(*names), "load_dt").alias("_s")).select(*ident, "_s.*")

    judged = differing.unionByName(following)
    wanted = vault.satellite_changes(judged, spec, known.where(F.col("load_dt") < F.lit(day)))
    wanted = wanted.select(*judged.columns, F.lit(source).alias("source"))
    there = known.join(judged.select(*ident, "load_dt"), [*ident, "load_dt"], "left_semi")
    row = [*ident, "load_dt", "hash_diff"]
    added = wanted.join(there, row, "left_anti").withColumn("change", F.lit("added"))
    return added.unionByName(there.join(wanted, row, "left_anti").withColumn("change", F.lit("removed")))


def backfill_customer_day(wh: Warehouse, snapshot: DataFrame, day: _dt.date, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Bring ``day`` of the customer extract into a vault that already holds later days.

    Afterwards ``hub_customer``, ``link_employee_customer`` and ``sat_customer`` equal a load of
    all days in date order. Returns ``(table_name, row_hk, load_dt, change)``, a row for each
    vault row ``added`` or ``removed``. A day without rows raises :class:`MissingSnapshot`; a
    repeated backfill changes nothing, and completes one that failed.
    """
    spark = wh.spark
    late = daily_states(snapshot.where(F.col("dt") == F.lit(day)))
    folder = new_run_folder(spark, "backfill")
    late.write.parquet(f"{folder}/late")
    late = spark.read.parquet(f"{folder}/late")
    if not late.limit(1).count():
        raise MissingSnapshot(f"no snapshot for {day.isoformat()}")

    hub, link, sat = HUB_BY_NAME["hub_customer"], LINK_BY_NAME["link_employee_customer"], SAT_BY_NAME["sat_customer"]
    later = snapshot.where(F.col("dt") > F.lit(day))
    found = {
        hub.name: (hub.hk, [hub.key], _first_seen_changes(wh.table(hub.name), vault.hub_rows(late, hub, source), hub.key)),
        link.name: (link.hk, [link.hk], _first_seen_changes(wh.table(link.name), vault.link_rows(late, link, source), link.hk)),
        sat.name: (sat.parent_hk, sat.identity, _version_changes(wh.table(sat.name), late, later, sat, source)),
    }
    new, report = {}, []
    for name, (hk, bucket_by, changes) in found.items():
        # Written first: the report and the new rows must not change with the tables.
        changes.write.parquet(f"{folder}/{name}")
        changes = spark.read.parquet(f"{folder}/{name}")
        report.append(changes.select(F.lit(name).alias("table_name"), F.col(hk).alias("row_hk"), "load_dt", "change"))
        if changes.limit(1).count():
            gone = changes.where("change = 'removed'").select(*bucket_by, "load_dt")
            kept = wh.table(name).join(gone, [*bucket_by, "load_dt"], "left_anti")
            new[name] = (kept.unionByName(changes.where("change = 'added'").drop("change")), bucket_by)
    wh.replace_all(new)
    accepted = vault.accepted_dates(wh, sat)
    vault.note_dates(wh, sat, {late.select(F.unix_micros("load_dt")).first()[0]} - accepted)
    return reduce(DataFrame.unionByName, report)
