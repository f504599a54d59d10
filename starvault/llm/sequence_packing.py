"""Packing documents into training sequences: dominance reduction, then best fit.

Documents become token pieces no longer than a sequence. Only the number of pieces of each
length matters for packing, so the plan is made from that histogram (one number for each
possible length), however many documents there are. A longest piece is first put with a small
set of others wherever that set provably dominates every other set that could join it
(Martello and Toth's reduction); what remains is packed by best fit, longest first. Pieces of
one length are interchangeable: each takes its place in the plan by its rank among them.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from starvault.llm.frames import saved
from starvault.llm.tokens import WordTokens, tokenizer_json


@dataclass
class PackingPlan:
    """Where the pieces of each length go.

    Each step places ``count`` pieces of one length, ``each`` to a sequence, side by side from
    ``offset`` on, in consecutive sequences from ``sequence`` on.
    """

    capacity: int
    steps: list[tuple[int, int, int, int, int]] = field(default_factory=list)  # length, count, each, sequence, offset
    sequences: int = 0
    fixed: int = 0  # sequences that the reduction has filled

    def _place(self, length: int, count: int, each: int, sequence: int, offset: int) -> None:
        self.steps.append((length, count, each, sequence, offset))

    @classmethod
    def made(cls, histogram: dict[int, int], capacity: int) -> PackingPlan:
        plan = cls(capacity)
        counts = np.zeros(capacity + 1, np.int64)
        for length, n in histogram.items():
            counts[length] += n
        plan._reduce(counts)
        plan.fixed = plan.sequences
        plan._best_fit(counts)
        return plan

    def _reduce(self, counts: np.ndarray) -> None:
        """Fix the sets that dominate; ``counts`` keeps the rest."""
        for longest in range(self.capacity, 0, -1):
            while counts[longest]:
                counts[longest] -= 1  # the piece itself can't join itself
                partner = self._dominating(counts, self.capacity - longest)
                counts[longest] += 1
                if partner is None:
                    break
                group = [longest, *partner]
                times = min(int(counts[x]) // group.count(x) for x in group)
                offset = 0
                for x in group:
                    self._place(x, times, 1, self.sequences, offset)
                    counts[x] -= times
                    offset += x
                self.sequences += times

    @staticmethod
    def _dominating(counts: np.ndarray, room: int) -> list[int] | None:
        """Pieces that fill ``room`` at least as well as any others could; None if that can't be proven."""
        there = np.flatnonzero(counts[: room + 1])
        if not len(there):
            return []
        best = int(there[-1])
        smallest = np.repeat(there[:3], np.minimum(counts[there[:3]], 3))[:3]
        if best == room or len(smallest) < 2 or smallest[:2].sum() > room:
            return [best]  # it fills the room, or nothing else can join it
        # The largest sum of two; pieces of which only one is there may count twice, which only makes the test stricter.
        partner = np.searchsorted(there, room - there, "right") - 1
        sums = np.where(partner >= 0, there + there[partner], 0)
        pairs_only = len(smallest) < 3 or smallest.sum() > room
        if pairs_only and sums.max() <= best:
            return [best]  # any two could take its place together
        if pairs_only:
            left = there[(there <= room - best) & ((there != best) | (counts[there] > 1))]
            halves = there[there <= room // 2]
            if len(left) and left[-1] >= halves[-1]:
                return [best, int(left[-1])]  # the larger of any two is at most the first, the smaller at most the second
        return None

    def _best_fit(self, counts: np.ndarray) -> None:
        """Longest first, each into the fullest sequence that has room; equal cases are placed together."""
        open_: list[list[tuple[int, int]]] = [[] for _ in range(self.capacity + 1)]  # by room: first sequence, number
        for length in range(self.capacity, 0, -1):
            left, room = int(counts[length]), length
            while left:
                while room <= self.capacity and not open_[room]:
                    room += 1
                if room > self.capacity:
                    each = self.capacity // length
                    open_[self.capacity].append((self.sequences, -(-left // each)))
                    self.sequences += -(-left // each)
                    room = self.capacity
                first, n = open_[room].pop()
                each = room // length
                whole = min(n, left // each)
                if whole:
                    self._place(length, whole * each, each, first, self.capacity - room)
                    open_[room - each * length].append((first, whole))
                    first, n, left = first + whole, n - whole, left - whole * each
                if n and left:  # the last ones fill one sequence in part
                    self._place(length, left, left, first, self.capacity - room)
                    open_[room - left * length].append((first, 1))
                    first, n, left = first + 1, n - 1, 0
                if n:
                    open_[room].append((first, n))
            counts[length] = 0

    def places(self, length: Column, rank: Column) -> Column:
        """Sequence and offset of the piece with this length and rank (from 0) among its equals."""
        steps = np.array(sorted(self.steps, key=lambda s: s[0]), np.int64).reshape(-1, 5)
        before = np.cumsum(steps[:, 1]) - steps[:, 1]
        begin = {int(s): int(before[k]) for k, s in reversed(list(enumerate(steps[:, 0])))}
        zero = np.zeros(self.capacity + 1, np.int64)
        for s, b in begin.items():
            zero[s] = b

        @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
        def place(length: pa.Array, rank: pa.Array) -> pa.Array:
            size, number = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
            at = zero[size] + number
            step = np.searchsorted(before, at, "right") - 1
            _, _, each, sequence, offset = steps[step].T
            nth = at - before[step]
            return pa.StructArray.from_arrays([pa.array(sequence + nth // each), pa.array(offset + nth % each * size)], ["sequence_id", "offset"])

        return place(length, rank)


def token_pieces(text: Column | str, json: str, capacity: int, with_ids: bool = False) -> Column:
    """A text's tokens and a closing id 0, cut into pieces of ``capacity`` (the last may be shorter).

    Of each piece: number, place of its first id, length, CRC-32 of its ids as little-endian
    32-bit numbers and, if asked for, the ids. A null or empty text is one piece, the id 0.
    """

    def cut(column: pa.Array) -> pa.Array:
        words, fields, sizes = WordTokens.of(json), [], []
        for ids, first in words.ids(column):
            n = len(first) - 1
            whole = np.insert(ids, first[1:], 0)
            begin = first[:-1] + np.arange(n)
            length = np.diff(first) + 1
            count = -(-length // capacity)
            piece = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
            start = piece * capacity
            size = np.minimum(np.repeat(length, count) - start, capacity)
            at = np.repeat(begin, count) + start
            data = whole.astype("<u4").tobytes()
            crc = [zlib.crc32(data[4 * a : 4 * (a + s)]) for a, s in zip(at.tolist(), size.tolist(), strict=True)]
            # Pieces lie in the order of their ids, without gaps.
            fields.append((piece, start, size, np.array(crc, np.int64), whole if with_ids else np.zeros(0, whole.dtype)))
            sizes.append(count)
        joined = [np.concatenate(x) for x in zip(*fields, strict=True)] or [np.zeros(0, np.int64)] * 5
        ends = lambda x: pa.array(np.concatenate([[0], np.cumsum(x)]), pa.int32())
        arrays, names = [pa.array(x.astype(np.int64)) for x in joined[:4]], ["piece", "start", "length", "ids_crc32"]
        if with_ids:
            arrays, names = [*arrays, pa.ListArray.from_arrays(ends(joined[2]), pa.array(joined[4], pa.int32()))], [*names, "ids"]
        return pa.ListArray.from_arrays(ends(np.concatenate(sizes) if sizes else []), pa.StructArray.from_arrays(arrays, names))

    kind = "piece:bigint,start:bigint,length:bigint,ids_crc32:bigint" + ",ids:array<int>" * with_ids
    return F.arrow_udf(cut, f"array<struct<{kind}>>")(text)


def packed(docs: DataFrame, *, text: str = "text", key: str = "doc_id", tokenizer: str | None = None, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset and, if asked for,
    ids. Sequences have no gaps and at most ``capacity`` ids. Repeated rows are packed as
    often as they occur; an empty table gives no pieces.
    """
    pieces = docs.select(F.col(key).alias("doc_id"), F.explode(token_pieces(text, tokenizer_json(tokenizer), capacity, with_ids)).alias("p"))
    pieces = saved(pieces.select("doc_id", "p.*"), "pieces")
    # Ranks within one length are counted in parts, so that no length has to fit in one task.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    counts = saved(pieces.groupBy("length", "part").count(), "piece-counts")
    plan = PackingPlan.made({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("nth", F.row_number().over(within) - 1).join(before, ["length", "part"])
    placed = ranked.withColumn("at", plan.places(F.col("length"), F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset", *["ids"] * with_ids)


def packed_layout(docs: DataFrame) -> DataFrame:
    """The layout of all documents in sequences of 2048 tokens."""
    return packed(docs)
