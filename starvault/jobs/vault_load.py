"""Vault jobs: the full load of all 25 tables, one entity for one day, and the replay of
daily customer snapshots.

Hubs are loaded before the links and satellites that hang on them. Within each of those
two phases the targets are independent, so their Spark jobs are submitted together from
a small thread pool and share the cluster instead of queueing behind each other.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starvault.config import DEFAULT_SOURCE, as_utc
from starvault.operators.mapping import project_columns
from starvault.operators.snapshots import conform_snapshot, daily_states, day_start, marked_states, snapshot_day
from starvault.plans import vault
from starvault.plans.bronze import read_snapshot
from starvault.plans.missing_parents import UNKNOWN_IDS, note_unknown_ids
from starvault.plans.vault_model import HUB_BY_NAME, HUBS, LINK_BY_NAME, LINKS, SAT_BY_NAME, SATELLITES
from starvault.schemas import CUSTOMER_COLUMNS
from starvault.session import new_run_folder
from starvault.sinks.warehouse import Warehouse
from starvault.sources.store import StoreSources

PARALLEL_TARGETS = 8


def batch_at(df: DataFrame, load_ts: _dt.datetime) -> DataFrame:
    return df.withColumn("load_dt", F.lit(as_utc(load_ts)).cast("timestamp"))


def load_target(
    wh: Warehouse, name: str, batch: DataFrame, source: str = DEFAULT_SOURCE, single_date: bool = False,
    probe_small: bool = False,
) -> int:
    """Load one vault table incrementally from a batch; return rows added.

    ``single_date`` tells the loaders that every row of the batch has the same load date,
    ``probe_small`` that the batch is likely to be small against the stored table.
    """
    if name in HUB_BY_NAME:
        return vault.load_hub(wh, HUB_BY_NAME[name], batch, source, probe_small)
    if name in LINK_BY_NAME:
        return vault.load_link(wh, LINK_BY_NAME[name], batch, source, probe_small)
    if name in SAT_BY_NAME:
        return vault.load_satellite(wh, SAT_BY_NAME[name], batch, source, single_date=single_date, probe_small=probe_small)
    raise ValueError(f"unknown vault table {name!r}")


def _run_phase(jobs: list[tuple[str, callable]]) -> dict[str, int | BaseException]:
    out: dict[str, int | BaseException] = {}
    with ThreadPoolExecutor(max_workers=PARALLEL_TARGETS) as pool:
        futures = {name: pool.submit(fn) for name, fn in jobs}
        for name, fut in futures.items():
            try:
                out[name] = fut.result()
            except Exception as e:  # reported per target; the caller decides
                out[name] = e
    return out


def full_load(
    spark: SparkSession,
    sources: StoreSources,
    wh: Warehouse,
    load_ts: _dt.datetime,
    source: str = DEFAULT_SOURCE,
    skip_sources: set[str] | frozenset[str] = frozenset(),
) -> dict[str, int | BaseException | None]:
    """Load all 25 vault tables from the store's tables as they are stored.

    Returns rows added per target; a target whose source table is in ``skip_sources``
    is not loaded (None), and a target that failed holds its exception. Ids that the links
    name and no hub holds are noted too (see :mod:`starvault.plans.missing_parents`).
    """
    result: dict[str, int | BaseException | None] = {}

    def job(name: str, table: str):
        return lambda: load_target(wh, name, batch_at(sources.raw(table), load_ts), source, single_date=True)

    for phase in (HUBS, LINKS + SATELLITES):
        jobs = []
        for spec in phase:
            if spec.source in skip_sources:
                result[spec.name] = None
            else:
                jobs.append((spec.name, job(spec.name, spec.source)))
        if phase is not HUBS:
            batch_of = lambda table: batch_at(sources.raw(table), load_ts)
            jobs.append((UNKNOWN_IDS, lambda: note_unknown_ids(wh, batch_of, skip_sources)))
        result.update(_run_phase(jobs))
    noted = result.pop(UNKNOWN_IDS)
    if isinstance(noted, BaseException):
        raise noted
    return result


def raise_failures(result: dict[str, int | BaseException | None]) -> None:
    failed = {k: v for k, v in result.items() if isinstance(v, BaseException)}
    if failed:
        name, err = next(iter(failed.items()))
        raise RuntimeError(f"vault targets failed: {sorted(failed)}") from err


# --------------------------------------------------------------------------------------
# One configured entity for one snapshot day.
# --------------------------------------------------------------------------------------


@dataclass(frozen=True)
class VaultEntity:
    """What one entity's load reads and writes: a configured mapping, key, hub, satellite."""

    name: str
    columns: tuple[tuple[str, str], ...]  # (target, source), in order
    business_key: str
    hub: str
    satellite: str


ENTITIES: dict[str, VaultEntity] = {
    "customer": VaultEntity(
        "customer", tuple((c, c) for c in CUSTOMER_COLUMNS), "customer_id", "hub_customer", "sat_customer"
    ),
    "artist": VaultEntity("artist", (("artist_id", "artist_id"), ("name", "name")), "artist_id", "hub_artist", "sat_artist"),
}


def entity(name: str) -> VaultEntity:
    if name not in ENTITIES:
        raise ValueError(f"unknown vault entity {name!r}; known: {sorted(ENTITIES)}")
    return ENTITIES[name]


def load_entity_day(
    wh: Warehouse,
    entity_name: str,
    snapshot: DataFrame,
    day: _dt.date | None,
    load_ts: _dt.datetime,
    source: str = DEFAULT_SOURCE,
) -> list[tuple[str, int]]:
    """Load one entity from the rows of ``day`` in a snapshot with a ``dt`` column (see
    :func:`load_entity`). Fails before writing anything on an unknown entity or a missing day."""
    entity(entity_name)
    if "support_rep_id" in snapshot.columns:
        snapshot = conform_snapshot(snapshot)
    return load_entity(wh, entity_name, snapshot_day(snapshot, day), load_ts, source)


def load_entity_from_raw(
    wh: Warehouse,
    entity_name: str,
    raw_root: str,
    day: _dt.date | None,
    load_ts: _dt.datetime,
    source: str = DEFAULT_SOURCE,
) -> list[tuple[str, int]]:
    """Load one entity from its snapshot of ``day`` in the dated raw layer."""
    return load_entity(wh, entity(entity_name).name, read_snapshot(wh.spark, raw_root, entity_name, day), load_ts, source)


def load_entity(
    wh: Warehouse,
    entity_name: str,
    day_rows: DataFrame,
    load_ts: _dt.datetime,
    source: str = DEFAULT_SOURCE,
) -> list[tuple[str, int]]:
    """Map one day's rows, keep the latest extracted one per key, and load the entity's hub
    and satellite with one load time; a date that the satellite refuses leaves both as they are."""
    ent = entity(entity_name)
    ordered = [dst for dst, _ in ent.columns]
    extracted_at = "extracted_at" if "extracted_at" in day_rows.columns else "_extracted_at"  # as the raw layer names it
    mapped = project_columns(day_rows, [*ent.columns, ("extracted_at", extracted_at)])
    latest = (
        mapped.where(F.col(ent.business_key).isNotNull())
        .groupBy(ent.business_key)
        .agg(F.max_by(F.struct(*[c for c in ordered if c != ent.business_key]), F.col("extracted_at")).alias("_s"))
        .select(ent.business_key, "_s.*")
    )
    batch = batch_at(latest, load_ts)
    vault.accept_dates(wh, SAT_BY_NAME[ent.satellite], batch, single_date=True)
    hub_added = load_target(wh, ent.hub, batch, source, single_date=True)
    sat_added = load_target(wh, ent.satellite, batch, source, single_date=True)
    return [(ent.hub, hub_added), (ent.satellite, sat_added)]


# --------------------------------------------------------------------------------------
# Replay of daily customer snapshots.
# --------------------------------------------------------------------------------------

CUSTOMER_HISTORY_TARGETS = ["hub_customer", "sat_customer", "link_employee_customer"]


def replay_customer_history(
    spark: SparkSession,
    wh: Warehouse,
    snapshot: DataFrame,
    through: _dt.date | None = None,
    source: str = DEFAULT_SOURCE,
    targets: list[str] | None = None,
) -> DataFrame:
    """Load every snapshot day (up to ``through``) into the customer hub, satellite and
    representative link, each day at midnight UTC of its date.

    All pending days go in one batch; per-key decisions are taken in date order, so the
    tables equal a day-by-day load. Days already loaded add nothing, so a stopped replay
    is resumed by running it again. Returns one row per (dt, table_name) with the rows
    that day added, read from the tables themselves so a resumed run reports the same.
    """
    if through is not None:
        snapshot = snapshot.where(F.col("dt") <= F.lit(through))
    # Written once: every target and the report read the states.
    folder = new_run_folder(spark, "customer-states")
    daily_states(snapshot).write.parquet(folder)
    states = spark.read.parquet(folder)
    targets = targets or CUSTOMER_HISTORY_TARGETS
    for name in targets:
        if name in SAT_BY_NAME:
            vault.accept_dates(wh, SAT_BY_NAME[name], states)
    for name in targets:
        load_target(wh, name, states, source)
    days = states.select("dt", "load_dt").distinct()
    report = None
    for name in targets:
        counts = wh.table(name).groupBy("load_dt").agg(F.count(F.lit(1)).alias("rows_added"))
        part = (
            days.join(counts, "load_dt", "left")
            .select("dt", F.lit(name).alias("table_name"), F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"))
        )
        report = part if report is None else report.unionByName(part)
    return report


def _added_by_date(wh: Warehouse, name: str) -> dict[int, int]:
    """Rows of a vault table by load date; there are few dates."""
    stored = wh.read_or_none(name)
    if stored is None:
        return {}
    return {r[0]: r[1] for r in stored.groupBy(F.unix_micros("load_dt").alias("at")).count().collect()}


def load_customer_deltas(
    spark: SparkSession, wh: Warehouse, snapshot: DataFrame, since: _dt.date | None = None, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Load the customer extract's days (from ``since`` on), offering only what changed.

    A day offers the customers that are new or differ from the day before in the extract (all
    on its first day), so the stored tables meet a small batch. They end as
    :func:`replay_customer_history` leaves them. Returns, for each day and table, the rows
    offered and the rows by which the table grew; a repeated load adds none.
    """
    if since is not None:
        before = snapshot.where(F.col("dt") < F.lit(since)).agg(F.max("dt")).first()[0]
        snapshot = snapshot.where(F.col("dt") >= F.lit(before or since))
    folder = new_run_folder(spark, "customer-deltas")
    marked_states(snapshot).where("is_new").drop("is_new", "next_dt").write.parquet(folder)
    deltas, days = spark.read.parquet(folder), snapshot.select("dt").where("dt is not null").distinct()
    if since is not None:
        deltas, days = deltas.where(F.col("dt") >= F.lit(since)), days.where(F.col("dt") >= F.lit(since))
    days = days.withColumn("load_dt", day_start(F.col("dt")))
    vault.accept_dates(wh, SAT_BY_NAME["sat_customer"], days)  # also days on which nothing changed

    earlier = {name: _added_by_date(wh, name) for name in CUSTOMER_HISTORY_TARGETS}
    for name in CUSTOMER_HISTORY_TARGETS:
        load_target(wh, name, deltas, source, probe_small=True)
    now = {name: _added_by_date(wh, name) for name in CUSTOMER_HISTORY_TARGETS}

    offered = {r.dt: r for r in deltas.groupBy("dt").agg(F.count(F.lit(1)).alias("n"), F.count("support_rep_id").alias("pairs")).collect()}
    report = []
    for day in days.select("dt", F.unix_micros("load_dt").alias("at")).collect():
        for name in CUSTOMER_HISTORY_TARGETS:
            n = 0 if day.dt not in offered else offered[day.dt].pairs if name in LINK_BY_NAME else offered[day.dt].n
            report.append((day.dt, name, n, now[name].get(day.at, 0) - earlier[name].get(day.at, 0)))
    return spark.createDataFrame(report, "dt date, table_name string, rows_offered bigint, rows_added bigint")
