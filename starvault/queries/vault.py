"""Data Vault jobs over a folder of the store's tables.

Every job loads into an empty vault of its own and returns what it wrote. Tables built
from ``customer_snapshot`` load its days in date order, each at midnight UTC of its day.
The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starvault.config import DEFAULT_LOAD_TS, DEFAULT_SOURCE
from starvault.functions.hashing import hub_hash
from starvault.jobs import vault_load
from starvault.jobs.star_refresh import StarRefresh
from starvault.jobs.vault_marts import build_vault_marts, reconcile
from starvault.operators.mapping import project_columns, with_audit_columns
from starvault.operators.snapshots import (
    conform_snapshot,
    daily_states,
    latest_states,
    snapshot_day,
    snapshot_diff,
)
from starvault.plans import vault
from starvault.plans.bronze import with_provenance, write_snapshot
from starvault.plans.corrections import backfill_customer_day
from starvault.plans.missing_parents import missing_parents
from starvault.plans.vault_queries import as_of_view, current_parent
from starvault.plans.vault_model import (
    HUB_BY_NAME,
    HUBS,
    LINK_BY_NAME,
    LINKS,
    SAT_BY_NAME,
    SATELLITES,
    VAULT_TARGETS,
)
from starvault.queries.common import LOAD_TS_SQL, scratch_warehouse
from starvault.queries.star import MARKED_STATES_SQL
from starvault.schemas import CUSTOMER_ATTRIBUTES
from starvault.sinks.warehouse import Warehouse
from starvault.sources.store import StoreSources
from starvault.sources.tables import read_table

# The snapshot day read by the single-day jobs: it holds rows re-sent three days later.
SNAPSHOT_DAY = _dt.date(2025, 6, 3)
DIFF_DAY_A = _dt.date(2025, 6, 6)
DIFF_DAY_B = _dt.date(2025, 6, 7)


def _snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_snapshot")


def _one_table(name: str):
    def run(spark: SparkSession, root: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS,
            source: str = DEFAULT_SOURCE) -> DataFrame:
        wh = scratch_warehouse(spark, name)
        src = StoreSources(spark, root)
        table = _source_table(name)
        vault_load.load_target(wh, name, vault_load.batch_at(src.raw(table), load_ts), source, single_date=True)
        return wh.table(name)

    run.__name__ = name
    run.__doc__ = f"Load ``{name}`` into an empty vault from the store's tables; return its rows."
    return run


def _source_table(name: str) -> str:
    for group in (HUB_BY_NAME, LINK_BY_NAME, SAT_BY_NAME):
        if name in group:
            return group[name].source
    raise KeyError(name)


hub_artist = _one_table("hub_artist")
hub_album = _one_table("hub_album")
hub_track = _one_table("hub_track")
hub_genre = _one_table("hub_genre")
hub_playlist = _one_table("hub_playlist")
hub_employee = _one_table("hub_employee")
hub_customer = _one_table("hub_customer")
hub_invoice = _one_table("hub_invoice")
link_artist_album = _one_table("link_artist_album")
link_album_track = _one_table("link_album_track")
link_genre_track = _one_table("link_genre_track")
link_playlist_track = _one_table("link_playlist_track")
link_invoice_track = _one_table("link_invoice_track")
link_employee_customer = _one_table("link_employee_customer")
link_customer_invoice = _one_table("link_customer_invoice")
sat_artist = _one_table("sat_artist")
sat_album = _one_table("sat_album")
sat_track = _one_table("sat_track")
sat_genre = _one_table("sat_genre")
sat_playlist = _one_table("sat_playlist")
sat_employee = _one_table("sat_employee")
sat_customer = _one_table("sat_customer")
sat_invoice = _one_table("sat_invoice")
sat_invoice_line = _one_table("sat_invoice_line")
sat_playlist_track = _one_table("sat_playlist_track")


def vault_hash_key(spark: SparkSession, root: str) -> DataFrame:
    """Every artist row with its hub hash key (NULL key, NULL hash)."""
    artist = read_table(spark, root, "artist")
    return artist.select("artist_id", hub_hash("artist_id").alias("artist_hk"))


# -- customer history from the daily extracts ------------------------------------------


def _customer_vault(spark: SparkSession, root: str, label: str) -> tuple[Warehouse, DataFrame]:
    return scratch_warehouse(spark, label), daily_states(_snapshot(spark, root))


def vault_hub_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Customer hub after loading every snapshot day: each key once, at its first day."""
    wh, states = _customer_vault(spark, root, "hub_incremental")
    vault_load.load_target(wh, "hub_customer", states)
    return wh.table("hub_customer")


def vault_hub_append(spark: SparkSession, root: str) -> DataFrame:
    """Customer hub as the original code loads it: every key of every day appended."""
    wh, states = _customer_vault(spark, root, "hub_append")
    vault.append_hub(wh, HUB_BY_NAME["hub_customer"], states, DEFAULT_SOURCE)
    return wh.table("hub_customer")


def vault_sat_append(spark: SparkSession, root: str) -> DataFrame:
    """Customer satellite as the original code loads it: all columns, every day."""
    wh, states = _customer_vault(spark, root, "sat_append")
    columns = ["customer_id", *CUSTOMER_ATTRIBUTES, "support_rep_id"]
    vault.append_satellite(wh, "sat_customer", states, "customer_id", "customer_hk", columns, DEFAULT_SOURCE)
    return wh.table("sat_customer")


def vault_link_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Representative-customer link: each pair once, at the first day it appears."""
    wh, states = _customer_vault(spark, root, "link_incremental")
    vault_load.load_target(wh, "link_employee_customer", states)
    return wh.table("link_employee_customer")


def vault_sat_history(spark: SparkSession, root: str) -> DataFrame:
    """Customer satellite with a new version only when the attributes' hash changes."""
    wh, states = _customer_vault(spark, root, "sat_history")
    vault_load.load_target(wh, "sat_customer", states)
    return wh.table("sat_customer")


def sat_customer_as_of(spark: SparkSession, root: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Each customer's attributes as the history knew them at ``as_of`` (default: latest)."""
    wh, states = _customer_vault(spark, root, "as_of")
    vault_load.load_target(wh, "hub_customer", states)
    vault_load.load_target(wh, "sat_customer", states)
    return as_of_view(wh.table("sat_customer"), wh.table("hub_customer"), as_of)


def link_current_parent(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's representative by its most recently first-seen link."""
    wh, states = _customer_vault(spark, root, "current_parent")
    for name in ("hub_customer", "link_employee_customer"):
        vault_load.load_target(wh, name, states)
    vault.load_hub(wh, HUB_BY_NAME["hub_employee"], states.withColumnRenamed("support_rep_id", "employee_id"), DEFAULT_SOURCE)
    return current_parent(
        wh.table("link_employee_customer"), wh.table("hub_customer"), wh.table("hub_employee")
    )


def job_customer_history_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay all snapshot days into hub, satellite and link; rows added per day and table."""
    wh, _ = _customer_vault(spark, root, "history_replay")
    return vault_load.replay_customer_history(spark, wh, _snapshot(spark, root))


def dedup_business_key(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's most recent extracted state, all 15 columns unchanged."""
    return latest_states(_snapshot(spark, root))


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """The raw extract with ``support_rep_id`` cast back to bigint exactly."""
    return conform_snapshot(_snapshot(spark, root))


def bronze_snapshot_read(spark: SparkSession, root: str, day: _dt.date = SNAPSHOT_DAY) -> DataFrame:
    """Exactly one day of the customer extract; a missing day fails."""
    return snapshot_day(_snapshot(spark, root), day)


def bronze_snapshot_diff(
    spark: SparkSession, root: str, day_a: _dt.date = DIFF_DAY_A, day_b: _dt.date = DIFF_DAY_B
) -> DataFrame:
    """Customers added, removed or changed between two snapshot days."""
    return snapshot_diff(_snapshot(spark, root), day_a, day_b)


def job_vault_load(spark: SparkSession, root: str, entity: str = "customer", day: _dt.date = SNAPSHOT_DAY,
                   load_ts: _dt.datetime = DEFAULT_LOAD_TS, raw_root: str | None = None) -> DataFrame:
    """Load one entity for one snapshot day into an empty vault; rows added per table.

    Customers come from their daily extract, or, like every other entity, from the dated
    raw layer under ``raw_root``.
    """
    wh = scratch_warehouse(spark, "vault_load")
    if raw_root:
        report = vault_load.load_entity_from_raw(wh, entity, raw_root, day, load_ts)
    else:
        report = vault_load.load_entity_day(wh, entity, _snapshot(spark, root), day, load_ts)
    return spark.createDataFrame(report, "table_name string, rows_added bigint")


def job_vault_full_load(spark: SparkSession, root: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Load all 25 vault tables into an empty vault; rows added per table."""
    wh = scratch_warehouse(spark, "vault_full_load")
    result = vault_load.full_load(spark, StoreSources(spark, root), wh, load_ts)
    vault_load.raise_failures(result)
    return spark.createDataFrame([(n, result[n]) for n in VAULT_TARGETS], "table_name string, rows_added bigint")


def job_vault_delta_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the customer extracts by their daily changes; rows offered and added per day and table."""
    return vault_load.load_customer_deltas(spark, scratch_warehouse(spark, "delta_load"), _snapshot(spark, root))


def job_vault_backfill_day(spark: SparkSession, root: str, day: _dt.date = SNAPSHOT_DAY) -> DataFrame:
    """Load all customer extracts but one, then the one that is late; the vault rows it adds and removes."""
    wh, snapshot = scratch_warehouse(spark, "backfill"), _snapshot(spark, root)
    vault_load.replay_customer_history(spark, wh, snapshot.where(F.col("dt") != F.lit(day)))
    return backfill_customer_day(wh, snapshot, day)


def job_artist_vault_load(
    spark: SparkSession, root: str, day: _dt.date = SNAPSHOT_DAY, load_ts: _dt.datetime = DEFAULT_LOAD_TS
) -> DataFrame:
    """Snapshot the artists for one day, load hub and satellite from that snapshot, and read them back."""
    wh = scratch_warehouse(spark, "artist_vault")
    raw = f"{wh.root}/raw"
    write_snapshot(spark, with_provenance(StoreSources(spark, root)["artist"], load_ts), raw, "artist", day)
    vault_load.load_entity_from_raw(wh, "artist", raw, day, load_ts)
    again = vault_load.load_entity_from_raw(wh, "artist", raw, day, load_ts + _dt.timedelta(hours=1))
    if any(n for _, n in again):
        raise RuntimeError(f"a repeated load of {day} added rows: {again}")
    hub = wh.table("hub_artist").select("artist_id", "artist_hk")
    return hub.join(wh.table("sat_artist"), "artist_hk").select("artist_id", "artist_hk", "name", "hash_diff", "load_dt", "source")


def vault_missing_parents(spark: SparkSession, root: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Load the vault and list the ids that its links refer to and no hub holds."""
    wh = scratch_warehouse(spark, "missing_parents")
    vault_load.raise_failures(vault_load.full_load(spark, StoreSources(spark, root), wh, load_ts))
    return missing_parents(wh.table)


def job_vault_marts(spark: SparkSession, root: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Load the vault, rebuild the fact and the three marts from it; return the customer mart."""
    vault_wh = scratch_warehouse(spark, "vault")
    vault_load.raise_failures(vault_load.full_load(spark, StoreSources(spark, root), vault_wh, load_ts))
    mart_wh = scratch_warehouse(spark, "vault_marts")
    build_vault_marts(vault_wh, mart_wh, load_ts)
    return mart_wh.table("mart_sales_by_customer")


def star_vault_reconcile(spark: SparkSession, root: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Star marts against vault marts over the same tables: counts and one-sided rows."""
    src = StoreSources(spark, root)
    star = StarRefresh(spark, src, scratch_warehouse(spark, "star"), load_ts)
    vault_wh = scratch_warehouse(spark, "vault")
    vault_load.raise_failures(vault_load.full_load(spark, src, vault_wh, load_ts))
    mart_wh = scratch_warehouse(spark, "vault_marts")
    build_vault_marts(vault_wh, mart_wh, load_ts)
    return reconcile(spark, star, mart_wh)


def project_column_mapping(
    spark: SparkSession, root: str, mapping: list[tuple[str, str]] | None = None
) -> DataFrame:
    """The artist table under a configured (target, source) mapping."""
    mapping = mapping or list(vault_load.ENTITIES["artist"].columns)
    return project_columns(read_table(spark, root, "artist"), mapping)


def audit_columns(spark: SparkSession, root: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS,
                  source: str = DEFAULT_SOURCE) -> DataFrame:
    """Every invoice with the run's load time and record source."""
    return with_audit_columns(read_table(spark, root, "invoice"), load_ts, source)


# --------------------------------------------------------------------------------------
# The same results in DuckDB SQL, generated from the table specs.
# --------------------------------------------------------------------------------------

_TS_TYPES = {"birth_date", "hire_date", "invoice_date"}


def _text(col: str) -> str:
    if col in _TS_TYPES:
        return f"strftime({col}, '%Y-%m-%d %H:%M:%S.%f')"
    return f"CAST({col} AS VARCHAR)"


def _composite(texts: list[str]) -> str:
    parts = [f"COALESCE(CAST(length({t}) AS VARCHAR) || ':' || {t}, 'N')" for t in texts]
    return f"sha256(concat_ws('|', {', '.join(parts)}))"


def _hub_sql(spec: vault.HubSpec, source_sql: str, load_dt: str) -> str:
    return f"""
SELECT {spec.key}, sha256(CAST({spec.key} AS VARCHAR)) AS {spec.hk}, MIN({load_dt}) AS load_dt,
       '{DEFAULT_SOURCE}' AS source
FROM {source_sql} WHERE {spec.key} IS NOT NULL GROUP BY {spec.key}
"""


def _link_sql(spec: vault.LinkSpec, source_sql: str, load_dt: str) -> str:
    cols = [c for c, _ in spec.parts]
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    hubs = ", ".join(f"sha256(CAST({c} AS VARCHAR)) AS {hk}" for c, hk in spec.parts)
    return f"""
SELECT {_composite([f"CAST({c} AS VARCHAR)" for c in cols])} AS {spec.hk}, {hubs},
       MIN({load_dt}) AS load_dt, '{DEFAULT_SOURCE}' AS source
FROM {source_sql} WHERE {not_null} GROUP BY {", ".join(cols)}
"""


def _sat_sql(spec: vault.SatSpec, source_sql: str) -> str:
    keys = spec.parent_keys
    parent = (
        f"sha256(CAST({keys[0]} AS VARCHAR))" if len(keys) == 1
        else _composite([f"CAST({c} AS VARCHAR)" for c in keys])
    )
    attrs = list(spec.attributes)
    empty = [f"CAST(NULL AS VARCHAR) AS {a}" for a, _ in spec.empty_attributes]
    texts = [_text(a) for a in attrs] + ["CAST(NULL AS VARCHAR)" for _ in spec.empty_attributes]
    ident = [spec.parent_hk] + ([spec.sub_key] if spec.sub_key else [])
    names = attrs + [a for a, _ in spec.empty_attributes]
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    select_attrs = ", ".join(attrs + empty)
    return f"""
SELECT DISTINCT ON ({", ".join(ident)}) {", ".join(ident + names)}, hash_diff,
       {LOAD_TS_SQL} AS load_dt, '{DEFAULT_SOURCE}' AS source
FROM (
  SELECT {parent} AS {spec.parent_hk}{", " + spec.sub_key if spec.sub_key else ""},
         {select_attrs}, {_composite(texts)} AS hash_diff
  FROM {source_sql} WHERE {not_null}
)
ORDER BY {", ".join(ident)}, hash_diff DESC
"""


VAULT_TABLE_SQL: dict[str, str] = {
    **{h.name: _hub_sql(h, h.source, LOAD_TS_SQL) for h in HUBS},
    **{lk.name: _link_sql(lk, lk.source, LOAD_TS_SQL) for lk in LINKS},
    **{s.name: _sat_sql(s, s.source) for s in SATELLITES},
}

JOB_VAULT_FULL_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows_added FROM ({VAULT_TABLE_SQL[name]})"
    for name in VAULT_TARGETS
)

VAULT_HASH_KEY_SQL = "SELECT artist_id, sha256(CAST(artist_id AS VARCHAR)) AS artist_hk FROM artist"

_CUSTOMER_ATTRS = ", ".join(CUSTOMER_ATTRIBUTES)

# One state per customer and day: the day's row with the greatest extraction time.
CUSTOMER_STATES_SQL = f"""
SELECT DISTINCT ON (customer_id, dt) dt, extracted_at, customer_id, {_CUSTOMER_ATTRS},
       CAST(support_rep_id AS BIGINT) AS support_rep_id, CAST(dt AS TIMESTAMP) AS load_dt
FROM customer_snapshot WHERE customer_id IS NOT NULL
ORDER BY customer_id, dt, extracted_at DESC
"""

_STATES = f"({CUSTOMER_STATES_SQL})"

VAULT_HUB_INCREMENTAL_SQL = _hub_sql(HUB_BY_NAME["hub_customer"], _STATES, "load_dt")

VAULT_HUB_APPEND_SQL = f"""
SELECT customer_id, sha256(CAST(customer_id AS VARCHAR)) AS customer_hk, load_dt, '{DEFAULT_SOURCE}' AS source
FROM {_STATES}
"""

VAULT_SAT_APPEND_SQL = f"""
SELECT customer_id, {_CUSTOMER_ATTRS}, support_rep_id, sha256(CAST(customer_id AS VARCHAR)) AS customer_hk,
       load_dt, '{DEFAULT_SOURCE}' AS source
FROM {_STATES}
"""

VAULT_LINK_INCREMENTAL_SQL = _link_sql(LINK_BY_NAME["link_employee_customer"], _STATES, "load_dt")


def _history_sql(states: str) -> str:
    return f"""
SELECT customer_hk, {_CUSTOMER_ATTRS}, hash_diff, load_dt, '{DEFAULT_SOURCE}' AS source
FROM (
  SELECT *, LAG(hash_diff) OVER (PARTITION BY customer_hk ORDER BY load_dt) AS prev
  FROM (
    SELECT customer_id, sha256(CAST(customer_id AS VARCHAR)) AS customer_hk, {_CUSTOMER_ATTRS},
           {_composite([f"CAST({a} AS VARCHAR)" for a in CUSTOMER_ATTRIBUTES])} AS hash_diff, load_dt
    FROM {states}
  )
) WHERE prev IS NULL OR prev <> hash_diff
"""


VAULT_SAT_HISTORY_SQL = _history_sql(_STATES)

SAT_CUSTOMER_AS_OF_SQL = f"""
SELECT DISTINCT ON (customer_hk) h.customer_id, s.customer_hk, {", ".join("s." + a for a in CUSTOMER_ATTRIBUTES)},
       s.hash_diff, s.load_dt
FROM ({VAULT_SAT_HISTORY_SQL}) s JOIN ({VAULT_HUB_INCREMENTAL_SQL}) h ON h.customer_hk = s.customer_hk
ORDER BY s.customer_hk, s.load_dt DESC
"""

LINK_CURRENT_PARENT_SQL = f"""
SELECT DISTINCT ON (customer_id) customer_id, support_rep_id AS employee_id, MIN(load_dt) AS load_dt
FROM {_STATES} WHERE support_rep_id IS NOT NULL
GROUP BY customer_id, support_rep_id
ORDER BY customer_id, MIN(load_dt) DESC
"""

JOB_CUSTOMER_HISTORY_REPLAY_SQL = f"""
WITH days AS (SELECT DISTINCT dt, load_dt FROM {_STATES}),
counts AS (
  SELECT 'hub_customer' AS table_name, load_dt, COUNT(*) AS n FROM ({VAULT_HUB_INCREMENTAL_SQL}) GROUP BY 2
  UNION ALL SELECT 'sat_customer', load_dt, COUNT(*) FROM ({VAULT_SAT_HISTORY_SQL}) GROUP BY 2
  UNION ALL SELECT 'link_employee_customer', load_dt, COUNT(*) FROM ({VAULT_LINK_INCREMENTAL_SQL}) GROUP BY 2
),
tables AS (SELECT * FROM (VALUES ('hub_customer'), ('sat_customer'), ('link_employee_customer')) t(table_name))
SELECT d.dt, t.table_name, CAST(COALESCE(c.n, 0) AS BIGINT) AS rows_added
FROM days d CROSS JOIN tables t
LEFT JOIN counts c ON c.table_name = t.table_name AND c.load_dt = d.load_dt
"""

JOB_VAULT_DELTA_LOAD_SQL = f"""
WITH offered AS (
  SELECT dt, COUNT(*) AS n, COUNT(support_rep_id) AS pairs FROM ({MARKED_STATES_SQL}) WHERE is_new GROUP BY dt
)
SELECT r.dt, r.table_name,
       CAST(COALESCE(CASE WHEN r.table_name = 'link_employee_customer' THEN o.pairs ELSE o.n END, 0) AS BIGINT) AS rows_offered,
       r.rows_added
FROM ({JOB_CUSTOMER_HISTORY_REPLAY_SQL}) r LEFT JOIN offered o ON o.dt = r.dt
"""


def _backfill_sql(day: _dt.date) -> str:
    """Vault rows that only a load of all days has, or only one without ``day``."""
    others = f"(SELECT * FROM {_STATES} WHERE dt <> DATE '{day.isoformat()}')"
    parts = []
    for name, hk, sql in [
        ("hub_customer", "customer_hk", lambda s: _hub_sql(HUB_BY_NAME["hub_customer"], s, "load_dt")),
        ("link_employee_customer", "employee_customer_hk", lambda s: _link_sql(LINK_BY_NAME["link_employee_customer"], s, "load_dt")),
        ("sat_customer", "customer_hk", _history_sql),
    ]:
        for change, a, b in [("added", _STATES, others), ("removed", others, _STATES)]:
            parts.append(f"SELECT '{name}' AS table_name, {hk} AS row_hk, load_dt, '{change}' AS change FROM (({sql(a)}) EXCEPT ({sql(b)}))")
    return "\nUNION ALL\n".join(parts)


JOB_VAULT_BACKFILL_DAY_SQL = _backfill_sql(SNAPSHOT_DAY)

JOB_ARTIST_VAULT_LOAD_SQL = f"""
SELECT artist_id, sha256(CAST(artist_id AS VARCHAR)) AS artist_hk, name, {_composite(["name"])} AS hash_diff,
       {LOAD_TS_SQL} AS load_dt, '{DEFAULT_SOURCE}' AS source
FROM artist
"""


def _missing_parents_sql() -> str:
    parts = []
    for link in LINKS:
        for k, (column, hk) in enumerate(link.parts):
            hub, other = next(h for h in HUBS if h.hk == hk), link.parts[1 - k][0]
            parts.append(f"""
SELECT '{link.name}' AS link_name, '{hub.name}' AS hub_name, {column} AS missing_id, COUNT(DISTINCT {other}) AS pairs
FROM {link.source} s
WHERE {column} IS NOT NULL AND {other} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {hub.source} h WHERE h.{hub.key} = s.{column})
GROUP BY {column}""")
    return "\nUNION ALL\n".join(parts)


VAULT_MISSING_PARENTS_SQL = _missing_parents_sql()

DEDUP_BUSINESS_KEY_SQL = f"""
SELECT DISTINCT ON (customer_id) dt, extracted_at, customer_id, {_CUSTOMER_ATTRS}, support_rep_id
FROM customer_snapshot WHERE customer_id IS NOT NULL
ORDER BY customer_id, dt DESC, extracted_at DESC
"""

CONFORM_TYPES_SQL = f"""
SELECT dt, extracted_at, customer_id, {_CUSTOMER_ATTRS}, CAST(support_rep_id AS BIGINT) AS support_rep_id
FROM customer_snapshot
"""

BRONZE_SNAPSHOT_READ_SQL = f"""
SELECT extracted_at, customer_id, {_CUSTOMER_ATTRS}, support_rep_id
FROM customer_snapshot WHERE dt = DATE '{SNAPSHOT_DAY.isoformat()}'
"""

_DIFF_COLUMNS = [*CUSTOMER_ATTRIBUTES, "support_rep_id"]

BRONZE_SNAPSHOT_DIFF_SQL = f"""
WITH a AS (SELECT * FROM {_STATES} WHERE dt = DATE '{DIFF_DAY_A.isoformat()}'),
b AS (SELECT * FROM {_STATES} WHERE dt = DATE '{DIFF_DAY_B.isoformat()}'),
d AS (
  SELECT COALESCE(a.customer_id, b.customer_id) AS customer_id,
         a.customer_id IS NULL AS added, b.customer_id IS NULL AS removed,
         list_filter([{", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _DIFF_COLUMNS)}],
                     lambda x: x IS NOT NULL) AS cols
  FROM a FULL JOIN b ON a.customer_id = b.customer_id
)
SELECT customer_id,
       CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN added OR removed THEN CAST([] AS VARCHAR[]) ELSE cols END AS changed_columns
FROM d WHERE added OR removed OR len(cols) > 0
"""

JOB_VAULT_LOAD_SQL = f"""
SELECT 'hub_customer' AS table_name, COUNT(DISTINCT customer_id) AS rows_added
FROM customer_snapshot WHERE dt = DATE '{SNAPSHOT_DAY.isoformat()}'
UNION ALL
SELECT 'sat_customer', COUNT(DISTINCT customer_id)
FROM customer_snapshot WHERE dt = DATE '{SNAPSHOT_DAY.isoformat()}'
"""

PROJECT_COLUMN_MAPPING_SQL = "SELECT artist_id, name FROM artist"

AUDIT_COLUMNS_SQL = f"SELECT *, {LOAD_TS_SQL} AS load_dt, '{DEFAULT_SOURCE}' AS source FROM invoice"
