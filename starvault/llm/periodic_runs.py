"""Detection of periodic runs of words by recompression.

A run is a stretch of words that repeats itself with a smallest period q at least three times,
as generated texts and broken extractions do. The words of some documents are compressed
together, round after round: equal neighbours become one block, then pairs of symbols from two
halves of the alphabet become one symbol, until one is left. Symbols are named by a hash of
what they stand for, so equal passages get equal symbols wherever they are. On the resulting
run-length grammar the common extension of two places is found in steps that grow with the
logarithm of its length. Candidates are pairs of equal words at distance p on a grid of about
2 p words: every run with period p holds one of them. No suffix array is built.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starvault.llm.words import Hasher, mixed, texts

LEAST_WORDS = 24
LEAST_PERIODS = 3
_PAIR = np.uint64(0x9E3779B97F4A7C15)


class RunLengthGrammar:
    """All levels of the compressed words, one after another in flat arrays.

    The first and the last word must be found nowhere else. Of each node: its symbol, the equal
    symbols from it on and up to it, the node of the next level that starts where it starts (or
    -1) and the first node below it.
    """

    def __init__(self, words: np.ndarray):
        symbols, ahead, behind, up, down, at, level = words, [], [], [], [np.full(len(words), -1)], 0, 0
        levels = []
        while True:
            n = len(symbols)
            first = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])  # of each block
            size = np.diff(np.r_[first, n])
            place = np.arange(n) - np.repeat(first, size)
            levels.append(symbols)
            ahead.append(np.repeat(size, size) - place)
            behind.append(np.r_[0, place[:-1] + 1])
            above = np.full(n, -1)
            up.append(above)
            if n == 1:
                break
            blocks = np.where(size > 1, mixed(symbols[first] ^ mixed(size.astype(np.uint64), 1), 2), symbols[first])
            right = mixed(blocks, 100 + level) >> np.uint64(63) == 1
            joins = np.flatnonzero(~right[:-1] & right[1:])
            blocks[joins] = mixed(blocks[joins] * _PAIR + blocks[joins + 1], 3)
            kept = np.ones(len(blocks), bool)
            kept[joins + 1] = False
            symbols, first = blocks[kept], first[kept]
            above[first] = at + n + np.arange(len(first))
            down.append(at + first)
            at, level = at + n, level + 1
        self.size = len(words)
        self.symbols, self.ahead, self.behind, self.up, self.down = map(np.concatenate, (levels, ahead, behind, up, down))

    def common(self, one: np.ndarray, other: np.ndarray, forward: bool) -> np.ndarray:
        """How many words are equal from each pair of different places on, or before them."""
        one, other, moved = one.copy(), other.copy(), one.copy()
        copies, shift, sign = (self.ahead, 0, 1) if forward else (self.behind, 1, -1)
        open_ = np.arange(len(one))
        while len(open_):
            a, b = one[open_], other[open_]
            equal = self.symbols[a - shift] == self.symbols[b - shift]
            step = np.where(equal, np.minimum(copies[a], copies[b]), 0) * sign
            a, b = a + step, b + step
            climbs = equal & (self.up[a] >= 0) & (self.up[b] >= 0)
            falls = ~equal & (a >= self.size)
            ends = ~equal & ~falls
            moved[open_[ends]] = a[ends]
            one[open_] = np.where(climbs, self.up[a], np.where(falls, self.down[a], a))
            other[open_] = np.where(climbs, self.up[b], np.where(falls, self.down[b], b))
            open_ = open_[~ends]
        return moved


def runs_of_words(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs in some texts' hashed words: text, start (word of the text), length and period, in this order.

    ``first`` has each text's first place in ``words``, and the end.
    """
    count = len(first) - 1
    # A mark that occurs once stands before each text and at the end, so nothing extends across texts.
    row = np.insert(words, first, mixed(np.arange(count + 1, dtype=np.uint64), 31))
    grid = []
    for period in range(1, int(np.diff(first).max(initial=0)) // LEAST_PERIODS + 1):
        step = max(LEAST_WORDS, LEAST_PERIODS * period) - period
        hits = np.flatnonzero(row[: len(row) - period : step] == row[period::step])
        if len(hits):
            grid.append(np.stack([hits * step, np.full(len(hits), period)]))
    if not grid:
        return (np.zeros(0, np.int64),) * 4
    place, period = np.concatenate(grid, axis=1)
    grammar = RunLengthGrammar(row)
    start, end = grammar.common(place, place + period, False), grammar.common(place, place + period, True) + period
    use = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, end, period = start[use], end[use], period[use]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # Multiples of a run's period give the same stretch again.
    new = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    marks = first + np.arange(count + 1)
    text = np.searchsorted(marks, start, "right") - 1
    return text, start - marks[text] - 1, end - start, period


RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def repeated_runs(text: Column | str) -> Column:
    """A text's ``runs`` and its words without what they repeat (``collapsed``), joined by one space.

    Words stand between ASCII white space and count from 0. A run has at least LEAST_WORDS words
    and LEAST_PERIODS periods and can't be extended; its first period stays, every later word of
    it goes. Runs are listed by start, then period. A null or empty text has no words.
    """

    def find(column: pa.Array) -> pa.Array:
        parts, sizes, collapsed = [np.zeros((3, 0), np.int64)], [np.zeros(1, np.int64)], []
        for batch in texts(column):
            starts, ends, first = batch.words()
            text, start, length, period = runs_of_words(Hasher(batch.data).spans(starts, ends), first)
            parts.append(np.stack([start, length, period]))
            sizes.append(np.bincount(text, minlength=len(batch)))
            gone = np.zeros(len(starts) + 1, np.int64)
            np.add.at(gone, first[text] + start + period, 1)
            np.add.at(gone, first[text] + start + length, -1)
            kept, cut, data = np.cumsum(gone[:-1]) == 0, np.bincount(text, minlength=len(batch)), batch.data.tobytes()
            for i, (a, b) in enumerate(zip(batch.offsets[:-1].tolist(), batch.offsets[1:].tolist())):
                words = data[a:b].split()
                if cut[i]:
                    words = [words[k] for k in np.flatnonzero(kept[first[i] : first[i + 1]]).tolist()]
                collapsed.append(b" ".join(words))
        runs = pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(parts, axis=1)], ["start", "length", "period"])
        offsets = pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, runs), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return F.arrow_udf(find, f"struct<runs:{RUNS},collapsed:string>")(text)


def without_runs(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """All rows and columns, with each text's runs cut to their first period; null texts stay null."""
    cut = F.when(F.size("_found.runs") > 0, F.col("_found.collapsed")).otherwise(F.col(text))
    return docs.withColumn("_found", repeated_runs(text)).withColumn(text, cut).drop("_found")


def periodic_run_report(docs: DataFrame, *, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: the number of runs, the run with most periods, and digests of all runs and of the collapsed text.

    ``start``, ``length``, ``period`` and ``exponent_milli`` are of the run with the greatest length
    per period, compared exactly (ties: smallest start, then period), and null without a run.
    Repeated rows are reported each time.
    """
    found = docs.select(F.col(key).alias("doc_id"), repeated_runs(text).alias("f")).select("doc_id", "f.*")
    better = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda most, run: F.when(better(run, most), run).otherwise(most))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("b", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "b.start", "b.length", "b.period",
        F.floor(F.lit(1000) * F.col("b.length") / F.col("b.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
