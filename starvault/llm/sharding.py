"""Sharding by sampled splitters.

Records are put in the order of a key and cut into ranges at the quantiles of a sample in
which a record's chance grows with its size. Ranges that turn out overfull are sampled again
and subdivided. Running sums within each range then give every record its exact place in the
whole order, and shards are equal stretches of it by size.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window, functions as F

from starvault.llm.frames import saved

_SAMPLES = 16  # for each range
_ROUNDS = 6  # of subdividing; what is still overfull then is one key


def text_order(text: str = "text", key: str = "doc_id") -> Column:
    """An order that keeps equal texts together: a hash of the text, then one of the key."""
    return F.xxhash64(text).bitwiseAND(~0xFFFFFFFF).bitwiseOR(F.xxhash64(key).bitwiseAND(0xFFFFFFFF))


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters are at most ``key``; two short searches instead of one over all."""
    if not splitters:
        return F.lit(0)
    step = isqrt(len(splitters)) + 1
    groups = [splitters[i : i + step] for i in range(0, len(splitters), step)]
    at_most = lambda values: F.size(F.filter(values, lambda s: s <= key))
    long = lambda values: F.array(*[F.lit(v).cast("bigint") for v in values])
    group = at_most(long(g[0] for g in groups))
    return F.when(group == 0, 0).otherwise((group - 1) * step + at_most(F.get(F.array(*map(long, groups)), F.greatest(group - 1, F.lit(0)))))


def sharded(docs: DataFrame, shards: int = 16, *, text: str = "text", key: str = "doc_id", order: Column | None = None, carry: tuple[str, ...] = (), rows_per_range: int = 1 << 20) -> DataFrame:
    """Each row's size, ``shard`` and ``slot`` (its place there, without gaps from 0).

    A row's size is its text's UTF-8 bytes plus 1 (null: 1). Shards differ in size by about
    one row. ``order`` is the range key, a bigint; by default equal texts lie together.
    ``carry`` names further columns to bring along, such as the text itself. Repeated rows
    each get a slot; an empty table gives no rows.
    """
    rows = docs.select(
        F.col(key).alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        (text_order(text, key) if order is None else order).alias("range_key"), *(F.col(c) for c in carry),
    )
    rows = saved(rows, "shard-keys")
    whole = rows.agg(F.count("*").alias("n"), F.sum("size").alias("size")).first()
    total = whole["size"] or 1
    ranges = max(4 * shards, -(-whole["n"] // rows_per_range))

    def sample(of: DataFrame) -> list[int]:
        """About _SAMPLES keys for each range's worth of bytes."""
        chance = F.pmod(F.xxhash64("range_key", "size", "doc_id"), F.lit(1 << 40)) / float(1 << 40)
        return [r[0] for r in of.where(chance < F.col("size") * (float(ranges * _SAMPLES) / total)).select(F.coalesce("range_key", F.lit(0))).collect()]

    keys = sorted(sample(rows))
    splitters = sorted(set(keys[_SAMPLES::_SAMPLES]))
    rows = rows.withColumn("range_key", F.coalesce("range_key", F.lit(0)))
    for _ in range(_ROUNDS):
        part = _range_of(F.col("range_key"), splitters)
        counts = sorted(rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.sum("size").alias("size"), F.min("range_key").alias("low"), F.max("range_key").alias("high")).collect())
        over = [c for c in counts if c["size"] > 3 * total / ranges and c["low"] < c["high"]]
        if not over:
            break
        inside = sorted(sample(rows.where(part.isin([c["part"] for c in over]))))
        more = {*inside[_SAMPLES // 2 :: _SAMPLES // 2], *(c["high"] for c in over)}
        if more <= set(splitters):
            break
        splitters = sorted({*splitters, *more})
    else:
        counts = sorted(rows.groupBy(_range_of(F.col("range_key"), splitters).alias("part")).agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect())

    before, n, size = [], 0, 0
    for c in counts:
        before.append((c["part"], n, size))
        n, size = n + c["n"], size + c["size"]
    starts = docs.sparkSession.createDataFrame(before, "part int, rows_before bigint, bytes_before bigint")
    rows = rows.withColumn("part", _range_of(F.col("range_key"), splitters)).join(starts, "part")
    within = Window.partitionBy("part").orderBy("range_key", "doc_id")
    middle = F.col("bytes_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = rows.withColumns({"row": F.col("rows_before") + F.row_number().over(within) - 1, "shard": F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int")})
    placed = saved(placed.select("doc_id", "size", "text_crc32", "shard", "row", *carry), "shard-rows")
    first = F.broadcast(placed.groupBy("shard").agg(F.min("row").alias("first")))  # a row for each shard
    return placed.join(first, "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"), *carry)


def shard_layout(docs: DataFrame) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return sharded(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
