"""Table rules that Parquet does not enforce, checked before a table is published.

Rules come from a :class:`~starvault.schemas.TableSpec`:

* ``primary_key``: rows whose key value occurs on more than one row;
* ``not_null``: NULLs in a required column;
* ``max_length``: text longer than the column's limit, in characters (not bytes);
* ``range``: values that do not fit the column's narrow numeric type (int, decimal).

Row rules (:func:`row_rules`) are plain aggregate expressions, so they are evaluated
either in one pass over a candidate DataFrame (:func:`violations`) or as metrics observed
while the candidate is being written, which costs no extra pass. The key rule needs a
grouping of the key columns only.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starvault.schemas import TableSpec


@dataclass(frozen=True)
class Rule:
    rule: str
    column: str
    # Aggregate counting the rows that break the rule.
    metric: Column


class ContractViolation(Exception):
    """Raised when a candidate table breaks its rules; nothing has been published."""

    def __init__(self, table: str, counts: list[tuple[str, str, int]]):
        self.table = table
        self.counts = counts
        broken = ", ".join(f"{rule}({col})={n}" for rule, col, n in counts if n)
        super().__init__(f"{table}: refused to publish, rule violations: {broken}")


def row_rules(spec: TableSpec, df: DataFrame) -> list[Rule]:
    """The row-level rules of ``spec`` as aggregate expressions over ``df``."""
    present = set(df.columns)
    rules: list[Rule] = []
    for c in spec.columns:
        if c.name not in present:
            continue
        col = F.col(c.name)
        if c.required:
            rules.append(Rule("not_null", c.name, F.count_if(col.isNull())))
        if c.max_length is not None:
            rules.append(Rule("max_length", c.name, F.count_if(F.char_length(col) > c.max_length)))
        if c.range_checked:
            rules.append(
                Rule("range", c.name, F.count_if(col.isNotNull() & col.try_cast(c.type).isNull()))
            )
    return rules


# Keys that a task counts at once. Nearly all are unique, so its counts take as much memory as its keys.
KEYS_PER_TASK = 500_000


def duplicate_key_rows(df: DataFrame, key: tuple[str, ...], rows: int = 0) -> DataFrame:
    """One row, one column ``n``: rows whose key value occurs on more than one row.

    Grouping reads only the key columns. ``rows`` is their number, where it is known. Many keys are
    dealt over the tasks first and counted there, since counts of unique keys are no fewer than the
    keys; a key on very many rows still takes one count.
    """
    keys = df.select(*key)
    tasks = math.ceil(rows / KEYS_PER_TASK)
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        keys = keys.repartition(tasks, *key)
    counts = keys.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("n"))


def violations(df: DataFrame, spec: TableSpec, table_name: str | None = None) -> DataFrame:
    """Report ``(table_name, rule, column_name, violations)``, one row per rule, zeros kept.

    One pass over ``df``: rows are grouped by key with per-key partial counts of every
    row rule (pre-aggregated before the shuffle), then the groups are summed, so a
    candidate built by joins is computed once.
    """
    name = table_name or spec.name
    rules = row_rules(spec, df)
    partial = [r.metric.alias(f"r{i}") for i, r in enumerate(rules)]
    if spec.key:
        per_key = df.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_n"), *partial)
        totals = per_key.agg(
            F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("pk"),
            *[F.coalesce(F.sum(f"r{i}"), F.lit(0)).alias(f"r{i}") for i in range(len(rules))],
        )
        entries = [("primary_key", ",".join(spec.key), "pk")]
    else:
        totals = df.agg(*partial)
        entries = []
    entries += [(r.rule, r.column, f"r{i}") for i, r in enumerate(rules)]
    stacked = ", ".join(f"'{rule}', '{col}', CAST({ref} AS BIGINT)" for rule, col, ref in entries)
    return totals.selectExpr(f"stack({len(entries)}, {stacked}) AS (rule, column_name, violations)").select(
        F.lit(name).alias("table_name"), "rule", "column_name", "violations"
    )


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns in order, cast to their declared types.

    Values that do not fit become NULL here (``try_cast``); the ``range`` rule counts
    them, so a candidate that loses a value this way is never published.
    """
    return df.select(*[F.col(c.name).try_cast(c.data_type).alias(c.name) for c in spec.columns])
