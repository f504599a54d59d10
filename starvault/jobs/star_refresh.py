"""Rebuild the star schema and the sales marts from the store's tables.

Every target is built, validated and published through
:meth:`~starvault.sinks.warehouse.Warehouse.publish` (a validated full refresh, followed
by table statistics). The fact is published before the marts, and the marts read the
*published* fact, so the joins that build it run once and the marts start from sorted,
column-pruned Parquet. A target that fails validation keeps its previous rows; targets
already published stay published.
"""

from __future__ import annotations

import datetime as _dt
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starvault import schemas
from starvault.config import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, DEFAULT_LOAD_TS
from starvault.operators.contracts import ContractViolation
from starvault.plans import marts, star
from starvault.sinks.warehouse import Warehouse
from starvault.sources.store import StoreSources

# The eleven targets of a refresh, in load order (marts after the fact).
STAR_TARGETS = [
    "dim_customer", "dim_employee", "dim_genre", "dim_track", "dim_album", "dim_artist", "dim_date",
    "fact_sales", "mart_sales_by_customer", "mart_sales_by_artist", "mart_sales_by_employee",
]

# Groups that a reported refresh runs one after another; a refusal in one holds back those after it.
REFRESH_GROUPS = [
    ["dim_customer", "dim_date", "dim_employee", "dim_genre", "dim_track"],
    ["dim_album", "dim_artist", "fact_sales"],
    ["mart_sales_by_customer", "mart_sales_by_artist", "mart_sales_by_employee"],
]

# Sort keys of the published files: min/max statistics per file then prune key lookups.
_SORT_KEYS = {
    "dim_customer": ["customer_id"],
    "dim_employee": ["employee_id"],
    "dim_genre": ["genre_id"],
    "dim_track": ["album_id", "track_id"],
    "dim_album": ["album_id"],
    "dim_artist": ["artist_id"],
    "dim_date": ["date_key"],
    "fact_sales": ["invoice_date", "sale_id"],
}


class StarRefresh:
    """Builds and publishes star targets on demand, each at most once per instance."""

    def __init__(
        self,
        spark: SparkSession,
        sources: StoreSources,
        warehouse: Warehouse,
        load_ts: _dt.datetime = DEFAULT_LOAD_TS,
        calendar_start: _dt.date = DEFAULT_CALENDAR_START,
        calendar_end: _dt.date = DEFAULT_CALENDAR_END,
        analyze: bool = True,
    ):
        self.spark = spark
        self.src = sources
        self.wh = warehouse
        self.load_ts = load_ts
        self.calendar = (calendar_start, calendar_end)
        self.analyze = analyze
        self.published: dict[str, int] = {}
        self._guard = threading.Lock()
        self._locks: dict[str, threading.Lock] = {}

    # -- candidates --------------------------------------------------------------------

    def candidate(self, name: str) -> DataFrame:
        s, ts = self.src, self.load_ts
        if name == "dim_customer":
            return star.dim_customer(s["store_customer"], ts)
        if name == "dim_employee":
            return star.dim_employee(s["employee"], ts)
        if name == "dim_genre":
            return star.dim_genre(s["genre"], ts)
        if name == "dim_track":
            return star.dim_track(s["track"], ts)
        if name == "dim_album":
            return star.dim_album(s["album"], ts)
        if name == "dim_artist":
            return star.dim_artist(s["artist"], ts)
        if name == "dim_date":
            return star.dim_date(self.spark, *self.calendar, load_ts=ts)
        if name == "fact_sales":
            return star.fact_sales(
                s["invoice_line"], s["invoice"], s["track"], s["album"], s["store_customer"], ts
            )
        if name.startswith("mart_sales_by_artist"):
            self.ensure(["fact_sales", "dim_track", "dim_genre"])
        fact = self.table("fact_sales")
        if name == "mart_sales_by_customer":
            return marts.sales_by_customer(fact, s["store_customer"])
        if name == "mart_sales_by_artist":
            return marts.sales_by_artist(fact, self.table("dim_track"), self.table("dim_genre"), s["artist"])
        if name == "mart_sales_by_artist_corrected":
            return marts.sales_by_artist_corrected(
                fact, self.table("dim_track"), self.table("dim_genre"), s["artist"]
            )
        if name == "mart_sales_by_employee":
            return marts.sales_by_employee(fact, s["employee"], s["store_customer"])
        if name == "mart_sales_by_employee_corrected":
            return marts.sales_by_employee_corrected(fact, s["employee"], s["store_customer"])
        raise ValueError(f"unknown star target {name!r}")

    # -- publishing --------------------------------------------------------------------

    def publish(self, name: str) -> int:
        with self._guard:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:  # a target is built once even when several threads ask for it
            if name not in self.published:
                self.published[name] = self.wh.publish(
                    self.candidate(name),
                    schemas.STAR_SPECS[name],
                    analyze=self.analyze,
                    sort_by=_SORT_KEYS.get(name),
                )
        return self.published[name]

    def ensure(self, names: list[str], parallelism: int = 4) -> None:
        """Publish independent targets together, so their jobs share the cluster."""
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            for future in [pool.submit(self.publish, n) for n in names]:
                future.result()

    def table(self, name: str) -> DataFrame:
        self.publish(name)
        return self.wh.table(name)

    def run(self, targets: list[str] | None = None, parallelism: int = 8) -> DataFrame:
        """Publish every target; one row per target with its published rows.

        The dimensions and the fact read only the store's tables, so they are submitted
        together and share the cluster; the marts, which read the published fact, follow
        as a second group. A target that fails validation raises after its group has
        finished; the targets already published stay published.
        """
        targets = targets or STAR_TARGETS
        groups = [
            [t for t in targets if not t.startswith("mart_")],
            [t for t in targets if t.startswith("mart_")],
        ]
        for group in groups:
            self.ensure(group, parallelism)
        return self.spark.createDataFrame(
            [(n, self.published[n]) for n in targets], "table_name string, rows bigint"
        )

    def run_reported(self, groups: list[list[str]] = REFRESH_GROUPS, parallelism: int = 8) -> DataFrame:
        """Publish group after group and report every target, also when some are refused.

        All targets of a group are tried. After a group in which validation refused one, later
        groups are skipped, since they would be built on rows that were not renewed. Returns
        ``(table_name, status, rows, rows_readable, error)``: status ``published``, ``refused`` or
        ``skipped``, rows published by this run, and the rows that readers find now (refused and
        skipped targets keep theirs). Other errors than a refusal are raised.
        """
        outcome: dict[str, tuple[str, int | None, str | None]] = {}

        def tried(name: str) -> tuple[str, int | None, str | None]:
            try:
                return "published", self.publish(name), None
            except ContractViolation as e:
                return "refused", None, str(e)

        for group in groups:
            if any(status == "refused" for status, _, _ in outcome.values()):
                outcome.update({name: ("skipped", None, None) for name in group})
                continue
            with ThreadPoolExecutor(max_workers=parallelism) as pool:
                outcome.update(zip(group, pool.map(tried, group)))
        readable = {name: self.wh.table(name).count() if self.wh.exists(name) else None for name in outcome}
        return self.spark.createDataFrame(
            [(name, status, rows, readable[name], error) for name, (status, rows, error) in outcome.items()],
            "table_name string, status string, rows bigint, rows_readable bigint, error string",
        )


# Each sales mart's column of revenue.
_REVENUE = {
    "mart_sales_by_customer": "revenue",
    "mart_sales_by_artist": "revenue",
    "mart_sales_by_artist_corrected": "revenue",
    "mart_sales_by_employee": "revenue_amount",
    "mart_sales_by_employee_corrected": "revenue_amount",
}


def fact_revenue_reconcile(refresh: StarRefresh) -> DataFrame:
    """Revenue of each mart against the fact's, exactly, as decimal(38,2). The marts are built side by side."""
    refresh.ensure(list(_REVENUE), parallelism=len(_REVENUE))
    fact_total = refresh.table("fact_sales").agg(F.sum("total_amount").alias("v"))
    parts = []
    for mart, column in _REVENUE.items():
        parts.append(refresh.table(mart).agg(F.sum(column).alias("v")).select(F.lit(mart).alias("mart_name"), "v"))
    mart_totals = parts[0]
    for p in parts[1:]:
        mart_totals = mart_totals.unionByName(p)
    # The fact total is one number: carry it as a literal rather than joining it in.
    fact_v = F.lit(fact_total.first()["v"]).cast("decimal(38,2)")
    fact_v = F.coalesce(fact_v, F.lit(0).cast("decimal(38,2)"))
    mart_v = F.coalesce(F.col("v"), F.lit(0)).cast("decimal(38,2)")
    return mart_totals.select(
        F.col("mart_name"),
        fact_v.alias("fact_revenue"),
        mart_v.alias("mart_revenue"),
        (fact_v == mart_v).alias("matches"),
    )
