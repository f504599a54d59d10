"""starvault: a Spark-native warehouse for an online music store.

The package turns the store's operational tables into

* a validated star schema (seven dimensions, a sales fact) and three sales marts,
* a Data Vault of hubs, links and change-tracked satellites, loaded incrementally,
* a dated raw ("bronze") layer of daily snapshots,

as DataFrame jobs. Transforms take and return DataFrames and never start or stop a
session; writers take a :class:`~starvault.sinks.warehouse.Warehouse` that names where
tables live.
"""

from starvault.config import DEFAULT_LOAD_TS, DEFAULT_SOURCE

__all__ = ["DEFAULT_LOAD_TS", "DEFAULT_SOURCE"]
