"""The store's tables as one object, typed on read.

A :class:`StoreSources` hands out the store's tables by name, each under its declared
types. They come from a folder of Parquet tables, or from DataFrames the caller already
has (a day's bronze snapshots, a JDBC extract, test rows). With ``typed=False`` they keep the
types they are stored in, so that a report can count values that do not fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starvault.schemas import SOURCE_SPECS
from starvault.sources.tables import read_table, typed_scan


class StoreSources:
    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        tables: dict[str, DataFrame] | None = None,
        typed: bool = True,
    ):
        if root is None and tables is None:
            raise ValueError("give a source folder or a dict of tables")
        self.spark = spark
        self.root = root
        self.typed = typed
        self.tables = dict(tables or {})
        self._typed: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        if self.root is None:
            raise KeyError(f"no table {name!r}")
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._typed:
            df = self.raw(name)
            self._typed[name] = typed_scan(df, SOURCE_SPECS[name]) if self.typed and name in SOURCE_SPECS else df
        return self._typed[name]
