"""Data Vault loaders: hubs, links and satellites, as set-based DataFrame jobs.

A *batch* is a DataFrame of source rows with a ``load_dt`` column (a UTC instant). A
batch may hold several load dates (a backfill of daily snapshots); loading it in one go
gives the same tables as loading its dates one by one in ascending order, because every
decision is taken per key in load-date order:

* **hub** (:func:`load_hub`): a business key is recorded once, at the first load date
  that sees it. Keys already in the hub are removed by an anti-join on the key.
* **link** (:func:`load_link`): a distinct pair of hub keys is recorded once, at its
  first load date.
* **satellite** (:func:`load_satellite`): a new version is stored for a key when its
  ``hash_diff`` differs from the key's previous version (its latest stored version for
  the first date of the batch, the batch's previous date after that). Dates at or before
  the key's latest stored version are already loaded and add nothing. The table
  ``<satellite>_loads`` lists the dates accepted so far; a batch with a date that is not
  among them and older than the newest is refused whole. :func:`rebuild_history` puts
  states that arrive late where they belong.

Reruns and restarts are therefore idempotent: the same batch loaded twice adds nothing,
and a load stopped half way is completed by loading its batch again. NULL business keys
give no hub, link or satellite rows.

The loaders that reproduce the original code's behaviour, :func:`append_hub` and
:func:`append_satellite`, append every key of every load without looking at the target.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from starvault.functions.hashing import composite_hash, field_text, hub_hash
from starvault.plans.lookups import broadcast_if_small
from starvault.sinks.warehouse import Warehouse


class StaleSnapshot(ValueError):
    """A batch is older than what the target already holds."""


@dataclass(frozen=True)
class HubSpec:
    name: str
    source: str
    key: str
    hk: str
    # Source column holding the key, when it is named differently in the source table.
    source_key: str | None = None


@dataclass(frozen=True)
class LinkSpec:
    name: str
    source: str
    hk: str
    # (column in the batch, hub hash-key column in the link), in hashing order.
    parts: tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class SatSpec:
    name: str
    source: str
    parent_hk: str
    # Columns of the batch whose texts make the parent key: one business key for a hub
    # satellite, the link's ids in order for a link satellite.
    parent_keys: tuple[str, ...]
    attributes: tuple[str, ...]
    # A sub-key that tells several rows of one parent apart (e.g. a line id).
    sub_key: str | None = None
    # Attributes with no source column, stored as typed NULLs.
    empty_attributes: tuple[tuple[str, str], ...] = ()

    @property
    def identity(self) -> list[str]:
        return [self.parent_hk] + ([self.sub_key] if self.sub_key else [])


def link_hash(columns: list[str]) -> Column:
    """Composite hash of ids' decimal texts, in the order given."""
    return composite_hash([F.col(c).cast("string") for c in columns])


def parent_hash(spec: SatSpec) -> Column:
    if len(spec.parent_keys) == 1:
        return hub_hash(spec.parent_keys[0])
    return link_hash(list(spec.parent_keys))


# --------------------------------------------------------------------------------------
# Hubs
# --------------------------------------------------------------------------------------


def hub_rows(batch: DataFrame, spec: HubSpec, source: str) -> DataFrame:
    """One row per distinct non-null key of the batch, at its first load date."""
    key = spec.source_key or spec.key
    return (
        batch.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(spec.key))
        .agg(F.min("load_dt").alias("load_dt"))
        .select(spec.key, hub_hash(spec.key).alias(spec.hk), "load_dt", F.lit(source).alias("source"))
    )


def _unseen(rows: DataFrame, existing: DataFrame, key: list[str], probe_small: bool) -> DataFrame:
    """``rows`` whose key ``existing`` does not hold.

    With ``probe_small`` a batch whose keys are counted and found small is matched by
    broadcasting its keys into the scan of ``existing``, so the stored table is never
    shuffled; otherwise (or beyond the bound) one shuffle anti-join.
    """
    stored = existing.select(*key)
    if probe_small:
        small = broadcast_if_small(rows.select(*key))
        if small is not None:
            known = stored.join(small, key, "left_semi")
            return rows.join(known, key, "left_anti")
    return rows.join(stored, key, "left_anti")


def load_hub(wh: Warehouse, spec: HubSpec, batch: DataFrame, source: str, probe_small: bool = False) -> int:
    """Append the batch's keys that the hub does not hold yet; return rows added."""
    rows = hub_rows(batch, spec, source)
    existing = wh.read_or_none(spec.name, [spec.key])
    if existing is not None:
        rows = _unseen(rows, existing, [spec.key], probe_small)
    return wh.append(rows, spec.name, bucket_by=[spec.key])


def append_hub(wh: Warehouse, spec: HubSpec, batch: DataFrame, source: str) -> int:
    """Original behaviour: every distinct key of every load date is appended again."""
    key = spec.source_key or spec.key
    rows = (
        batch.where(F.col(key).isNotNull())
        .select(F.col(key).alias(spec.key), "load_dt")
        .distinct()
        .select(spec.key, hub_hash(spec.key).alias(spec.hk), "load_dt", F.lit(source).alias("source"))
    )
    return wh.append(rows, spec.name)


# --------------------------------------------------------------------------------------
# Links
# --------------------------------------------------------------------------------------


def _with_keys(rows: DataFrame, keys: Iterable[str]) -> DataFrame:
    return rows.where(reduce(and_, [F.col(k).isNotNull() for k in keys]))


# With its hash keys a row takes about 300 bytes, twice while it is written: some 150 MB for a task.
ROWS_PER_TASK = 250_000


def _tasks(wh: Warehouse, batch: DataFrame, existing: DataFrame | None) -> int | None:
    """Tasks to deal a batch over: one for each bucket, or several for each when a table's first load is large.

    A task then sorts its rows in memory. Later loads keep to one for each bucket, as the
    stored rows that they are compared with are.
    """
    if not wh.buckets or existing is not None:
        return wh.buckets
    return wh.buckets * max(1, math.ceil(batch.count() / (wh.buckets * ROWS_PER_TASK)))


def _dealt(rows: DataFrame, tasks: int | None, keys: list[Column]) -> DataFrame:
    """``rows`` dealt over ``tasks`` as a table with so many buckets deals rows with these keys.

    The keys are only worked out to choose a row's task: they do not travel with it. A hash
    key takes several times the space of the ids it is made from.
    """
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def link_rows(batch: DataFrame, spec: LinkSpec, source: str, tasks: int | None = None) -> DataFrame:
    """One row per distinct pair of non-null ids, at its first load date.

    Pairs are grouped by their link key (which determines the pair), so the rows come
    out partitioned by the key the link table is bucketed and matched on.
    """
    cols = [c for c, _ in spec.parts]
    present = _dealt(_with_keys(batch.select(*cols, "load_dt"), cols), tasks, [link_hash(cols)])
    pairs = present.select(link_hash(cols).alias(spec.hk), *cols, "load_dt").groupBy(spec.hk).agg(
        *[F.first(c).alias(c) for c in cols], F.min("load_dt").alias("load_dt")
    )
    return pairs.select(
        spec.hk,
        *[hub_hash(c).alias(hk) for c, hk in spec.parts],
        "load_dt",
        F.lit(source).alias("source"),
    )


def load_link(wh: Warehouse, spec: LinkSpec, batch: DataFrame, source: str, probe_small: bool = False) -> int:
    """Append the batch's pairs that the link does not hold yet; return rows added."""
    existing = wh.read_or_none(spec.name, [spec.hk])
    rows = link_rows(batch, spec, source, _tasks(wh, batch, existing))
    if existing is not None:
        rows = _unseen(rows, existing, [spec.hk], probe_small)
    return wh.append(rows, spec.name, bucket_by=[spec.hk])


# --------------------------------------------------------------------------------------
# Satellites
# --------------------------------------------------------------------------------------


def satellite_rows(
    batch: DataFrame, spec: SatSpec, single_date: bool = False, tasks: int | None = None
) -> DataFrame:
    """The batch's versions before change detection: one per identity and load date.

    If one identity has several different rows on one load date, the one with the
    greatest ``hash_diff`` is kept, so the choice is repeatable. Rows are dealt by identity
    before they are hashed, so neither the grouping nor the comparison with stored versions
    (also by identity) shuffles them again.
    """
    types = {f.name: f.dataType for f in batch.schema.fields}
    # Whole numbers are stored as bigint, whatever width the batch comes in.
    wide = lambda a: F.col(a).cast("bigint").alias(a) if types.get(a) == IntegerType() else F.col(a)
    attrs = [wide(a) for a in spec.attributes] + [
        F.lit(None).cast(t).alias(a) for a, t in spec.empty_attributes
    ]
    attr_names = list(spec.attributes) + [a for a, _ in spec.empty_attributes]
    texts = [field_text(a, types.get(a)) for a in spec.attributes] + [
        F.lit(None).cast("string") for _ in spec.empty_attributes
    ]
    sub_key = [spec.sub_key] if spec.sub_key else []
    needed = dict.fromkeys([*spec.parent_keys, *sub_key, *spec.attributes, "load_dt"])
    present = _with_keys(batch.select(*needed), spec.parent_keys)
    staged = _dealt(present, tasks, [parent_hash(spec), *map(F.col, sub_key)]).select(
        parent_hash(spec).alias(spec.parent_hk),
        *sub_key,
        *attrs,
        composite_hash(texts).alias("hash_diff"),
        "load_dt",
    )
    best = F.max_by(F.struct(*attr_names, "hash_diff", "load_dt"), F.col("hash_diff")).alias("_v")
    grouping = spec.identity if single_date else [*spec.identity, "load_dt"]
    return (
        staged.groupBy(*grouping)
        .agg(best)
        .select(*spec.identity, *[F.col(f"_v.{a}").alias(a) for a in attr_names], "_v.hash_diff", "_v.load_dt")
    )


def satellite_changes(
    versions: DataFrame, spec: SatSpec, existing: DataFrame | None, single_date: bool = False
) -> DataFrame:
    """Versions whose hash differs from the identity's previous version."""
    ident = spec.identity
    if existing is not None:
        latest = existing.groupBy(*ident).agg(
            F.max("load_dt").alias("_last_dt"), F.max_by("hash_diff", "load_dt").alias("_last_hash")
        )
        versions = versions.join(latest, ident, "left").where(
            F.col("_last_dt").isNull() | (F.col("load_dt") > F.col("_last_dt"))
        )
    else:
        versions = versions.withColumn("_last_hash", F.lit(None).cast("string"))
    if single_date:
        previous = F.col("_last_hash")
    else:
        # Per identity the batch holds one row per load date: a handful of rows, never a hot group.
        previous = F.coalesce(F.lag("hash_diff").over(Window.partitionBy(*ident).orderBy("load_dt")), F.col("_last_hash"))
    return versions.withColumn("_prev", previous).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("hash_diff"))
    )


def accept_dates(wh: Warehouse, spec: SatSpec, batch: DataFrame, single_date: bool = False) -> None:
    """Note the batch's load dates as accepted, or refuse the batch before anything is written.

    Refused are a batch whose newest date is older than the newest accepted one, and one with
    an older date that was never accepted. Dates are noted before their rows are written, so
    a load that stopped half way can be run again.
    """
    dates = batch.select(F.unix_micros("load_dt").alias("date")).where("date is not null")
    dates = {r.date for r in (dates.limit(1) if single_date else dates.distinct()).collect()}
    accepted = accepted_dates(wh, spec)
    new = dates - accepted
    if accepted and dates and min({max(dates), *new}) < max(accepted):
        raise StaleSnapshot(f"{spec.name}: the batch holds a date older than the newest loaded; rebuild from the raw layer instead")
    note_dates(wh, spec, new)


def accepted_dates(wh: Warehouse, spec: SatSpec) -> set[int]:
    """The load dates accepted for a satellite so far, in microseconds since 1970."""
    log = wh.read_or_none(f"{spec.name}_loads")
    return {r[0] for r in log.select(F.unix_micros("load_dt")).collect()} if log is not None else set()


def note_dates(wh: Warehouse, spec: SatSpec, dates: set[int]) -> None:
    """Add load dates to those accepted for a satellite."""
    if not dates:
        return
    rows = wh.spark.createDataFrame([(d,) for d in sorted(dates)], "date bigint")
    wh.append(rows.select(F.timestamp_micros("date").alias("load_dt")).coalesce(1), f"{spec.name}_loads")


def load_satellite(
    wh: Warehouse,
    spec: SatSpec,
    batch: DataFrame,
    source: str,
    refuse_older: bool = True,
    single_date: bool = False,
    probe_small: bool = False,
) -> int:
    """Append new versions; return rows added.

    With ``refuse_older`` a batch with an older date than the newest load is an error (see
    :func:`accept_dates`); streams, which place late rows themselves, leave it out. Callers
    whose batch carries one load date for every row say so with ``single_date``, which
    spares the per-identity ordering. With ``probe_small`` the stored versions are read
    only for the batch's identities when those are proven few (see :func:`_unseen`).
    """
    if refuse_older:
        accept_dates(wh, spec, batch, single_date)
    existing = wh.read_or_none(spec.name, spec.identity)
    versions = satellite_rows(batch, spec, single_date, _tasks(wh, batch, existing))
    if existing is not None and probe_small:
        small = broadcast_if_small(versions.select(*spec.identity).distinct())
        if small is not None:
            existing = existing.join(small, spec.identity, "left_semi")
    rows = _stored_columns(satellite_changes(versions, spec, existing, single_date), spec, source)
    return wh.append(rows, spec.name, bucket_by=spec.identity)


def _stored_columns(rows: DataFrame, spec: SatSpec, source: str) -> DataFrame:
    attr_names = list(spec.attributes) + [a for a, _ in spec.empty_attributes]
    return rows.select(*spec.identity, *attr_names, "hash_diff", "load_dt", F.lit(source).alias("source"))


def rebuild_history(wh: Warehouse, spec: SatSpec, states: DataFrame, source: str) -> None:
    """Work out anew the versions of every key in ``states``, which holds all states known of them.

    Stored versions of dates that ``states`` lacks (from earlier loads) count as states too.
    Other keys keep their rows. The table is swapped once its new rows are complete.
    """
    ident = spec.identity
    versions = satellite_rows(states, spec, tasks=wh.buckets)
    existing = wh.table(spec.name)
    touched = versions.select(*ident).distinct()
    earlier = existing.join(touched, ident, "left_semi").join(versions.select(*ident, "load_dt"), [*ident, "load_dt"], "left_anti")
    rows = satellite_changes(versions.unionByName(earlier.drop("source")), spec, None)
    others = existing.join(touched, ident, "left_anti")
    wh.replace(others.unionByName(_stored_columns(rows, spec, source)), spec.name, bucket_by=ident)


def append_satellite(
    wh: Warehouse, name: str, batch: DataFrame, key: str, hk: str, columns: list[str], source: str
) -> int:
    """Original behaviour: all mapped columns, then hash key, load time and source, for
    every row of every load, with no change detection."""
    rows = batch.select(*columns, hub_hash(key).alias(hk), "load_dt", F.lit(source).alias("source"))
    return wh.append(rows, name)
