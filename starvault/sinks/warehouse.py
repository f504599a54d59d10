"""Where warehouse tables live, and the two ways they are written.

A :class:`Warehouse` is a catalog database whose tables are stored under one root
folder (any Hadoop URI: ``hdfs://``, ``s3a://``, ``file:``), in a configurable format.

* :meth:`Warehouse.publish` is a **validated full refresh**. The new rows are written to
  a version folder of their own that no reader sees; row rules are counted while that
  write runs (observed metrics, no second pass over the joins that built the rows), the
  key rule is checked on the written key columns, and only then is the catalog table
  pointed at the new folder. A refused or failed load leaves the published rows in
  place and readable.
* :meth:`Warehouse.append` adds rows to a table, creating it on first use, with no
  deduplication against what is there (the vault loaders decide what is new). With
  ``buckets`` set, tables appended with a ``bucket_by`` key are bucketed on it, so each
  later load joins its batch to the stored rows without shuffling the stored rows.

Earlier versions of a refreshed table stay in their folders; removing them is left to
the operator's retention policy.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starvault.operators.contracts import (
    ContractViolation,
    conform,
    duplicate_key_rows,
    row_rules,
)
from starvault.schemas import TableSpec
from starvault.sinks import files


# Vault rows are mostly hash keys in hexadecimal, which these formats store in half the space with zstd.
_COMPRESSION = {"parquet": "zstd", "orc": "zstd"}


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


class Warehouse:
    def __init__(
        self, spark: SparkSession, root: str, database: str, fmt: str = "parquet", buckets: int | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.format = fmt
        self.buckets = buckets
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_db'")

    # -- names and paths ---------------------------------------------------------------

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def read_or_none(self, name: str, bucket_by: list[str] | None = None) -> DataFrame | None:
        """The table if it holds data, registering an existing folder on first use."""
        if self.exists(name):
            return self.table(name)
        if not files.exists(self.spark, self.path(name)):
            return None
        try:
            df = self.spark.read.format(self.format).load(self.path(name))
        except AnalysisException:
            return None  # an empty folder holds no table yet
        self._register(name, self.path(name), bucket_by, _ddl(df))
        return self.table(name)

    def _register(self, name: str, location: str, bucket_by: list[str] | None = None, ddl: str | None = None) -> None:
        if self.buckets and bucket_by and ddl:
            cols = ", ".join(f"`{c}`" for c in bucket_by)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({ddl}) USING {self.format} "
                f"CLUSTERED BY ({cols}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} USING {self.format} LOCATION '{location}'"
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.write.format(self.format)
        return writer.option("compression", _COMPRESSION[self.format]) if self.format in _COMPRESSION else writer

    # -- validated full refresh --------------------------------------------------------

    def publish(
        self,
        candidate: DataFrame,
        spec: TableSpec,
        name: str | None = None,
        analyze: bool = True,
        sort_by: list[str] | None = None,
    ) -> int:
        """Validate ``candidate`` against ``spec`` and make it the table's rows.

        Returns the number of published rows. Raises :class:`ContractViolation` (and
        publishes nothing) if a rule is broken.
        """
        name = name or spec.name
        tag = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        # The leading underscore hides version folders from readers of the table root.
        location = f"{self.path(name)}/_v{tag}"

        rules = row_rules(spec, candidate)
        obs = Observation(f"rules_{name}_{tag}")
        metrics = [F.count(F.lit(1)).alias("rows")] + [
            r.metric.alias(f"r{i}") for i, r in enumerate(rules)
        ]
        rows = conform(candidate.observe(obs, *metrics), spec)
        if sort_by:
            # Each write task sorts its own rows (no extra shuffle), so every file carries
            # tight min/max statistics on the sort keys for pruning lookups.
            rows = rows.sortWithinPartitions(*sort_by)
        self._writer(rows).mode("errorifexists").save(location)

        observed = obs.get
        counts = [(r.rule, r.column, int(observed[f"r{i}"])) for i, r in enumerate(rules)]
        if spec.key:
            written = self.spark.read.format(self.format).load(location)
            dup = duplicate_key_rows(written, spec.key, int(observed["rows"])).first()["n"]
            counts.insert(0, ("primary_key", ",".join(spec.key), int(dup)))
        if any(n for _, _, n in counts):
            raise ContractViolation(name, counts)

        if self.exists(name):
            self._point_to(name, location)
        else:
            self._register(name, location)
        if analyze:
            self.analyze(name, list(spec.key) + [c for c in (sort_by or []) if c not in spec.key])
        return int(observed["rows"])

    # -- append ------------------------------------------------------------------------

    def append(self, rows: DataFrame, name: str, bucket_by: list[str] | None = None) -> int:
        """Append ``rows`` to the table, creating it on first use; return rows written."""
        obs = Observation(f"append_{name}_{uuid.uuid4().hex[:8]}")
        observed = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
        if self.buckets and bucket_by:
            self.read_or_none(name, bucket_by)  # register an existing folder with its buckets
            # The loaders' last aggregation or join is keyed by the bucket columns, so rows
            # arrive partitioned by them and each task writes its own buckets' files.
            writer = self._writer(observed).mode("append").bucketBy(self.buckets, *bucket_by)
            if not self.exists(name):
                writer = writer.option("path", self.path(name))
            elif self._described(name, "Sort Columns") not in (None, "[]"):
                writer = writer.sortBy(*bucket_by)  # a table that was created with sorted buckets keeps them
            writer.saveAsTable(self.qualified(name))
            # The rows may come from another session (a stream's batch): refresh this one's view.
            self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
            return int(obs.get["rows"])
        if self.exists(name):
            self._writer(observed).mode("append").saveAsTable(self.qualified(name))
            self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        else:
            self._writer(observed).mode("append").save(self.path(name))
            self._register(name, self.path(name))
        return int(obs.get["rows"])

    def replace(self, rows: DataFrame, name: str, bucket_by: list[str] | None = None) -> None:
        """Make ``rows``, which may read the table itself, the table's only rows (see :meth:`replace_all`)."""
        self.replace_all({name: (rows, bucket_by)})

    def replace_all(self, tables: dict[str, tuple[DataFrame, list[str] | None]]) -> None:
        """Make each table's new rows its only rows; they may read any of the tables.

        All are written beside the old ones, which stay readable until every write is complete.
        Then the catalog points to the new folders, and back to the old ones if it fails half
        way; a later session needs the same catalog to find them.
        """
        moves: dict[str, tuple[str, str]] = {}
        for name, (rows, bucket_by) in tables.items():
            version = f"v{uuid.uuid4().hex[:12]}"
            beside = self.qualified(f"{name}_{version}")
            location = f"{self.path(name)}/_{version}"
            writer = self._writer(rows).option("path", location)
            if self.buckets and bucket_by:
                writer = writer.bucketBy(self.buckets, *bucket_by)
                if self._described(name, "Sort Columns") not in (None, "[]"):
                    writer = writer.sortBy(*bucket_by)
            writer.saveAsTable(beside)
            self.spark.sql(f"DROP TABLE {beside}")  # only its name: the files are for the table
            moves[name] = (self.location(name), location)
        done = []
        try:
            for name, (_, new) in moves.items():
                done.append(name)
                self._point_to(name, new)
        except Exception:
            for name in done:
                self._point_to(name, moves[name][0])
            raise

    def location(self, name: str) -> str:
        """The folder that the catalog gives for a table."""
        return self._described(name, "Location")

    def _described(self, name: str, what: str) -> str | None:
        """What the catalog notes about a table, None if nothing."""
        found = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where(F.col("col_name") == what).first()
        return found.data_type if found else None

    def _point_to(self, name: str, location: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{location}'")
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")

    # -- statistics --------------------------------------------------------------------

    def analyze(self, name: str, columns: list[str] | None = None) -> None:
        """Statistics for the cost model: table size and row count, and distinct counts,
        ranges and NULLs of ``columns`` (the keys joins and lookups use), or of every
        column when ``columns`` is None."""
        if columns is None:
            self.spark.sql(f"ANALYZE TABLE {self.qualified(name)} COMPUTE STATISTICS FOR ALL COLUMNS")
        elif columns:
            cols = ", ".join(f"`{c}`" for c in columns)
            self.spark.sql(f"ANALYZE TABLE {self.qualified(name)} COMPUTE STATISTICS FOR COLUMNS {cols}")
        else:
            self.spark.sql(f"ANALYZE TABLE {self.qualified(name)} COMPUTE STATISTICS")
