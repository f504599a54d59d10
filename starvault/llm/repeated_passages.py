"""Removal of repeated passages by a column-wise multi-document sort.

Every 50-byte string that also starts in an earlier document is removed. A string's *anchor*,
the 18 bytes in it with the smallest hash, depends on its content alone, so equal strings
have equal anchors at equal places. Around each anchor that two documents share, the texts
are aligned and sorted as a Burrows-Wheeler construction does it: column by column from the
right, each round puts one symbol of every text in front and updates the sorted order and the
common prefixes of neighbours. Strings of one column are equal where 50 symbols are common.

A sort of all suffixes of a corpus at once would need a round for each byte of its longest
document; aligned at anchors it needs 82 rounds, and texts without repeats take no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from starvault.llm.frames import saved
from starvault.llm.words import Hasher, texts
from starvault.plans.lookups import skew_aware_join

LENGTH = 50  # bytes that must be equal
GRAM = 18  # bytes of an anchor
REACH = LENGTH - GRAM  # bytes that a string may have on either side of its anchor
COLUMNS = 2 * REACH + GRAM
_BATCH = 100_000  # rows sorted at once, or one anchor's if they are more
_ALIGNED = 5_000  # rows put into columns at once: a byte's place takes much more memory than the byte
_HOT_PARTS = 64  # tasks over which a very frequent anchor is dealt


def _anchored(column: pa.Array) -> Iterator[tuple]:
    """Slice by slice: anchors and the strings around them.

    Yields the slice, and for each anchor place: its hash, its text, the first string's start
    (bytes in the slice), how many strings follow one another there, and the anchor's start.
    """
    for batch in texts(column):
        n = len(batch.data)
        if n < LENGTH:
            yield batch, *[np.zeros(0, np.int64)] * 5
            continue
        sums = Hasher(batch.data)
        value = sums.spans(np.arange(n - GRAM + 1), np.arange(GRAM, n + 1))
        place, span, width = np.arange(len(value), dtype=np.int32), 1, REACH + 1
        while span < width:  # the leftmost smallest of 2, 4, 8 ... grams, at last of 33
            step = min(span, width - span)
            later = value[step:] < value[:-step]
            value = np.where(later, value[step:], value[:-step])
            place = np.where(later, place[step:], place[:-step])
            span += step
        owner = np.repeat(np.arange(len(batch), dtype=np.int32), np.diff(batch.offsets))[: len(value)]
        whole = np.arange(len(value)) + LENGTH <= batch.offsets[owner + 1]
        first = whole.copy()
        first[1:] &= (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
        start = np.flatnonzero(first)
        count = np.add.reduceat(whole.astype(np.int64), start) if len(start) else start
        yield batch, value[start].view(np.int64), owner[start], start, count, place[start]


def _lists(owner: np.ndarray, n: int) -> np.ndarray:
    return np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)


def anchors(text: Column | str) -> Column:
    """The distinct anchors of a text."""

    def find(column: pa.Array) -> pa.Array:
        out, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch, anchor, owner, *_ in _anchored(column):
            order = np.lexsort((anchor, owner))
            anchor, owner = anchor[order], owner[order]
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
            out.append(anchor[new])
            sizes.append(np.bincount(owner[new], minlength=len(batch)))
        ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(out)))

    return F.arrow_udf(find, "array<bigint>")(text)


PLACES = "anchor:bigint,start:bigint,lead:int,around:binary"


def _around(text: Column | str, shared: Column | str) -> Column:
    """For each place of a shared anchor: the first string's start, the bytes before the anchor, and all bytes around."""

    def find(column: pa.Array, known: pa.Array) -> pa.Array:
        parts, sizes, low = [], [np.zeros(0, np.int64)], 0
        for batch, anchor, owner, start, count, place in _anchored(column):
            here = known.slice(low, len(batch))
            wanted, of = here.flatten().to_numpy(), np.repeat(np.arange(len(batch)), here.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            low += len(batch)
            # Both sides name an anchor and its text by one number; a wrong match would only add a place to compare.
            code = lambda a, t: a ^ (t.astype(np.int64) * 0x5851F42D4C957F2D)
            use = np.isin(code(anchor, owner), code(wanted, of))
            anchor, owner, start, count, place = (x[use] for x in (anchor, owner, start, count, place))
            size = count + LENGTH - 1
            ends = np.concatenate([[0], np.cumsum(size)])
            data = batch.data[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
            parts.append(pa.StructArray.from_arrays([
                pa.array(anchor), pa.array(start - batch.offsets[owner]), pa.array((place - start).astype(np.int32)),
                pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)]),
            ], ["anchor", "start", "lead", "around"]))
            sizes.append(np.bincount(owner, minlength=len(batch)))
        ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
        kind = pa.struct([("anchor", pa.int64()), ("start", pa.int64()), ("lead", pa.int32()), ("around", pa.binary())])
        return pa.ListArray.from_arrays(pa.array(ends), pa.concat_arrays(parts) if parts else pa.array([], kind))

    return F.arrow_udf(find, f"array<struct<{PLACES}>>")(text, shared)


def repeated_strings(group: np.ndarray, doc: np.ndarray, lead: np.ndarray, size: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Which strings around each anchor start in an earlier document too, as bits from the first string on.

    Rows are sorted by ``group`` (an anchor's number); ``data`` holds their bytes one after another.
    """
    n = len(group)
    symbols, left = np.zeros((COLUMNS, n), np.uint8), REACH - lead
    begin = np.concatenate([[0], np.cumsum(size)])
    for low in range(0, n, _ALIGNED):
        high = min(low + _ALIGNED, n)
        row = np.repeat(np.arange(low, high), size[low:high])
        symbols[np.arange(begin[low], begin[high]) - begin[row] + left[row], row] = data[begin[low] : begin[high]]
    last = left + size - LENGTH  # column of the last string's start
    order, common, found = np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for column in range(COLUMNS - 1, -1, -1):
        key = group[order] * 256 + symbols[column][order]
        moved = np.argsort(key, kind="stable")
        key = key[moved]
        follows = np.flatnonzero(key[1:] == key[:-1]) + 1
        before, now = moved[follows - 1], moved[follows]
        least = common[now]
        far = np.flatnonzero(now - before > 1)
        if len(far):  # the common prefix with a neighbour further up is the least on the way
            bounds = np.stack([before[far] + 1, now[far] + 1], 1).ravel()
            least[far] = np.minimum.reduceat(np.append(common, 0), bounds)[::2]
        order, common = order[moved], np.zeros(n, np.int64)
        common[follows] = least + 1
        if column <= REACH:
            there = (left[order] <= column) & (column <= last[order])
            begins = np.flatnonzero(common < LENGTH)
            earliest = np.minimum.reduceat(np.where(there, doc[order], np.iinfo(np.int64).max), begins)
            hit = order[there & (np.repeat(earliest, np.diff(np.append(begins, n))) < doc[order])]
            found[hit] |= np.int64(1) << (column - left[hit])
    return found


def _sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finds repeated strings in a partition sorted by anchor, some whole groups at a time."""
    held: list[pa.RecordBatch] = []

    def solved(table: pa.Table) -> list[pa.RecordBatch]:
        table = table.combine_chunks()
        anchor = table["anchor"].to_numpy()
        around = table["around"].combine_chunks()
        around = around.chunk(0) if isinstance(around, pa.ChunkedArray) else around
        ends = np.frombuffer(around.buffers()[1], np.int32)[around.offset : around.offset + len(around) + 1].astype(np.int64)
        data = np.frombuffer(around.buffers()[2], np.uint8)[ends[0] : ends[-1]]
        group = np.cumsum(np.r_[0, anchor[1:] != anchor[:-1]])
        found = repeated_strings(group, table["doc_id"].to_numpy(), table["lead"].to_numpy().astype(np.int64), np.diff(ends), data)
        return table.select(["doc_id", "content", "start"]).append_column("strings", pa.array(found)).filter(pa.array(found != 0)).to_batches()

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= _BATCH:
            table = pa.Table.from_batches(held)
            anchor = table["anchor"].to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
            if whole:
                yield from solved(table.slice(0, whole))
                held = table.slice(whole).combine_chunks().to_batches()
    if sum(map(len, held)):
        yield from solved(pa.Table.from_batches(held))


def _cut(text: Column | str, found: Column | str, copy: Column | str) -> Column:
    """Counts and the digest of what is left of a text."""

    def cut(column: pa.Array, found: pa.Array, copy: pa.Array) -> pa.Array:
        out, low = [], 0
        each = found.flatten()  # a text may have thousands, so they stay numbers in arrays
        begin, strings = each.field("start").to_numpy(), each.field("strings").to_numpy()
        for value, n, again in zip(column.cast(pa.binary()), found.value_lengths().fill_null(0).to_pylist(), copy.to_pylist(), strict=True):
            data = np.frombuffer(value.as_py() or b"", np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            if again and len(data) >= LENGTH:
                edges[0] += 1
            if n:
                at, k = np.nonzero(strings[low : low + n, None] >> np.arange(REACH + 1) & 1)
                starts = begin[low : low + n][at] + k
                low += n
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + LENGTH, -1)
            gone = np.cumsum(edges[:-1]) > 0
            runs = int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]])) if len(data) else 0
            out.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
        return pa.StructArray.from_arrays(
            [*(pa.array([x[k] for x in out], pa.int64()) for k in range(3)), pa.array([hashlib.sha256(x[3]).hexdigest() for x in out], pa.string()), pa.array([x[3] for x in out], pa.binary())],
            ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )

    return F.arrow_udf(cut, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string,kept:binary>")(text, found, copy)


def _name(of: Column) -> Column:
    """128 bits that stand for a text or a passage in joins."""
    return F.unhex(F.md5(of.cast("binary")))


def without_repeats(docs: DataFrame, *, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each row's key, n_bytes, n_removed, n_spans, kept_sha256 and the remaining bytes (``kept``).

    Texts are compared as UTF-8 bytes, on the input: a removed passage still counts as an
    earlier one. A removed passage may end within a character. Null texts are empty. Rows of
    one key don't make each other repeats; a row without a key is neither cut nor compared.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"), _name(F.coalesce(text, F.lit(""))).alias("content"))
    named = rows.where("doc_id is not null")
    # Of equal texts only the first is compared with others; the rest repeat it as a whole.
    contents = saved(named.select("doc_id", "content").distinct(), "contents")
    first = contents.groupBy("content").agg(F.min("doc_id").alias("doc_id"))

    hot = _hot_anchors(named)
    each = named.select("doc_id", F.explode(anchors("text")).alias("anchor"))
    part = F.when(F.col("anchor").isin(hot), F.pmod(F.xxhash64("doc_id"), F.lit(_HOT_PARTS))).otherwise(0)
    same = Window.partitionBy("anchor", part)
    shared = each.select("*", F.min("doc_id").over(same).alias("low"), F.max("doc_id").over(same).alias("high"))
    shared = shared.where((F.col("low") < F.col("high")) | F.col("anchor").isin(hot))
    shared = saved(shared.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")), "shared-anchors")  # as many as the text has
    around = named.join(first.join(shared, "doc_id"), ["doc_id", "content"]).select("doc_id", "content", F.explode(_around("text", "anchors")).alias("p")).select("doc_id", "content", "p.*")
    around = saved(around, "around-anchors") if hot else around

    found = around.where(~F.col("anchor").isin(hot)).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted_groups, "doc_id bigint, content binary, start bigint, strings bigint")
    if hot:
        found = found.unionByName(_repeated_around_hot(around.where(F.col("anchor").isin(hot))))
    found = saved(found.groupBy("doc_id", "content").agg(F.collect_list(F.struct("start", "strings")).alias("found")), "repeated-strings")
    copies = contents.join(first.withColumnRenamed("doc_id", "first"), "content").select("doc_id", "content", (F.col("first") < F.col("doc_id")).alias("copy"))
    verdict = copies.join(found, ["doc_id", "content"], "left").where("copy or found is not null")
    cut = rows.join(verdict, ["doc_id", "content"], "left").select("doc_id", _cut("text", "found", "copy").alias("c"))
    return cut.select("doc_id", "c.*")


def _hot_anchors(rows: DataFrame) -> list[int]:
    """Anchors that a hundredth of all documents have, judged by a thousandth of them.

    They are some thousands at most, and each is in two documents at least. Their places are
    dealt over many tasks; results don't depend on which anchors are hot.
    """
    sample = rows.where(F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(1000)) == 0).select("doc_id", F.explode(anchors("text")).alias("anchor"))
    sample = saved(sample, "anchor-sample")
    least = max(4, sample.select("doc_id").distinct().count() // 100)
    return [r["anchor"] for r in sample.groupBy("anchor").agg(F.count_distinct("doc_id").alias("n")).where(F.col("n") >= least).select("anchor").collect()]


def _repeated_around_hot(around: DataFrame) -> DataFrame:
    """The same answer for anchors with very many places.

    Places whose bytes around are equal are taken together. Their strings are grouped one by
    one, and each place then compares its document with the earliest one of each string. The
    places of very frequent surroundings are dealt over many tasks for that.
    """
    alike = around.groupBy("around").agg(F.min("doc_id").alias("low"))
    strings = alike.select("around", "low", F.posexplode(F.transform(F.sequence(F.lit(1), F.length("around") - LENGTH + 1), lambda k: F.substring("around", k, F.lit(LENGTH)))).alias("k", "string"))
    earliest = strings.groupBy("string").agg(F.min("low").alias("earliest"))
    by_place = strings.join(earliest, "string").groupBy("around").agg(F.collect_list(F.struct("k", "earliest")).alias("each"))  # 33 at most
    bits = F.aggregate("each", F.lit(0).cast("bigint"), lambda sum_, s: sum_ + F.when(s["earliest"] < F.col("doc_id"), F.call_function("shiftleft", F.lit(1).cast("bigint"), s["k"])).otherwise(0))
    # In hexadecimal, since frequent values are not counted for binary columns.
    places = around.select("doc_id", "content", "start", F.md5("around").alias("alike"))
    by_place = by_place.select(F.md5("around").alias("alike"), "each")
    return skew_aware_join(places, by_place, "alike").select("doc_id", "content", "start", bits.alias("strings")).where("strings <> 0")


def repeated_passage_report(docs: DataFrame) -> DataFrame:
    """Per document what was removed and a digest of what is left."""
    return without_repeats(docs).drop("kept")
