"""From a customer vault that repeats every row with every load to one that records changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starvault.config import DEFAULT_SOURCE
from starvault.plans import vault
from starvault.plans.vault_model import HUB_BY_NAME, LINK_BY_NAME, SAT_BY_NAME
from starvault.sinks.warehouse import Warehouse


def migrate_customer_vault(old: Warehouse, new: Warehouse, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Fill ``new`` with customer hub, satellite and representative link from the tables of ``old`` alone.

    The old tables (see :func:`~starvault.plans.vault.append_hub` and ``append_satellite``) stay as
    they are. Each load date they hold is one day of history, also one loaded twice. Incremental
    loads can go on from the new tables. A repeated migration adds nothing, and completes one
    that failed. Returns ``(table_name, rows_before, rows_after)``.
    """
    keys, states = old.table("hub_customer"), old.table("sat_customer")
    hub, sat, link = HUB_BY_NAME["hub_customer"], SAT_BY_NAME["sat_customer"], LINK_BY_NAME["link_employee_customer"]
    vault.load_satellite(new, sat, states.drop(sat.parent_hk), source)
    vault.load_hub(new, hub, keys, source)
    vault.load_link(new, link, states, source)
    counts = [(hub.name, keys.count()), (sat.name, states.count()), (link.name, 0)]
    return new.spark.createDataFrame(
        [(name, before, new.table(name).count()) for name, before in counts], "table_name string, rows_before bigint, rows_after bigint"
    )
