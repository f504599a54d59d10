"""Matching a batch against a large table without shuffling the large table.

An incremental load (a day's changes, a stream's micro-batch) usually touches few keys
of a table that holds all of history. When the batch's distinct keys are counted and
found to fit under the session's broadcast threshold, they are broadcast and the large
table is filtered against them where it is read, so only the matching rows are
shuffled. Beyond that bound the ordinary shuffle join is used: nothing unbounded is
ever broadcast.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes per key value by type, for sizing a broadcast; text keys here are 64-character hashes.
_KEY_BYTES = {"long": 8, "integer": 4, "date": 4, "timestamp": 8, "timestamp_ntz": 8, "string": 64, "decimal": 16}
_MIN_KEY_BYTES = 8

def _threshold_bytes(df: DataFrame) -> int:
    """The session's broadcast threshold in bytes; it may carry a unit (``2MB``, ``512k``)."""
    raw = str(df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)i?b?", raw).groups()
    return int(number) << (10 * " kmgtp".index(unit or " "))


def broadcast_if_small(keys: DataFrame) -> DataFrame | None:
    """``keys`` marked for broadcast if its counted size fits the session's threshold, else None."""
    limit = _threshold_bytes(keys)
    if limit <= 0:
        return None
    width = max(sum(_KEY_BYTES.get(f.dataType.typeName(), 16) for f in keys.schema.fields), _MIN_KEY_BYTES)
    return F.broadcast(keys) if keys.count() <= limit // width else None


def restrict_to_keys(table: DataFrame, batch_keys: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows of ``table`` whose key occurs in ``batch_keys``; broadcast when proven small."""
    small = broadcast_if_small(batch_keys)
    if small is None:
        return table.join(batch_keys, key_cols, "left_semi")
    return table.join(small, key_cols, "left_semi")


def tasks_for(rows: DataFrame, per_task: int) -> int:
    """Tasks to deal ``rows`` over: the shuffle partitions, or more where one would get over ``per_task`` rows."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, math.ceil(rows.count() / per_task))


# A key is hot when it holds this share of the rows, so at most 1 / HOT_SHARE keys are.
HOT_SHARE = 0.01


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """The values of ``key`` that hold at least ``share`` of the rows, at most ``1 / share``.

    One pass over the key column finds all that may, a second one counts those.
    """
    keys = df.where(F.col(key).isNotNull()).select(key)
    found = list(keys.freqItems([key], share).first()[0] or [])
    if not found:
        return []
    counts = {r[0]: r[1] for r in keys.groupBy(F.when(F.col(key).isin(found), F.col(key)).alias("k")).count().collect()}
    return [k for k, n in counts.items() if k is not None and n >= share * sum(counts.values())]


# Rows of the large side of a join, and its result's, that a task sorts at once: about 100 MB of a sale's columns.
JOINED_PER_TASK = 500_000


def skew_aware_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner", share: float = HOT_SHARE,
                    probe: DataFrame | None = None, per_task: int | None = None) -> DataFrame:
    """``big.join(small, key, how)`` for a many-to-one lookup whose key may be hot in ``big``.

    One join on the key and a salt: rows of ``big`` under a hot key are dealt over as many
    salts as there are shuffle partitions, and only the hot keys' rows of ``small`` are
    repeated once per salt; every other row has salt 0. The salt is a hash of the row, so a
    repeated task deals its rows alike. Hot keys are looked for in ``probe`` when given: a
    cheap input that ``big`` is derived from by inner joins.

    With ``per_task``, the join gets more partitions where one would get over so many rows of
    ``big``. They are asked for on the side of ``small``, and a shuffle of ``big`` follows it;
    when ``small`` is broadcast, ``big`` still stays where it is.
    """
    source = probe if probe is not None else big
    partitions = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = tasks_for(source, per_task) if per_task else partitions
    spread = lambda lookup, *keys: lookup.repartition(tasks, *keys) if tasks > partitions else lookup
    hot = hot_keys(source, key, share)
    if not hot:
        return big.join(spread(small, key), key, how)
    is_hot = F.col(key).isin(hot)
    dealt = big.withColumn("_salt", F.when(is_hot, F.pmod(F.xxhash64(*big.columns), F.lit(tasks))).otherwise(F.lit(0)).cast("int"))
    repeated = small.withColumn(
        "_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(tasks - 1))).otherwise(F.array(F.lit(0))))
    )
    return dealt.join(spread(repeated, key, "_salt"), [key, "_salt"], how).drop("_salt")
