"""Benchmark decontamination with spaced seeds.

A spaced seed is a mask over some consecutive words: the hash at a place leaves out the words
that the mask ignores, so it stays the same when those are replaced. Benchmark items and
documents are hashed under every mask and joined on the hashes. Around each hit, item and
document are laid side by side and compared word by word, which finds copied passages even
with replaced words in them. Words are lower-cased; punctuation doesn't count.

The driver holds a filter of the items' hashes only, FILTER_BITS at most, which keeps most of
the documents' hashes out of the join. Texts are named by their digest, so copies are compared once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starvault.llm.frames import saved
from starvault.llm.words import PUNCTUATION, Hasher, mixed, texts

MASKS = ("111111", "11011011", "1110010011", "1011001101")  # 1: the word counts
SHORTEST = min(map(len, MASKS))  # words; a shorter item has one seed, all of its words
LEAST_WORDS = 10  # of an overlap, or the whole item if it is shorter
FILTER_BITS = 1 << 28  # 32 MB; a larger benchmark lets more hashes into the join, with the same result
_PROBES = (0, 12, 24, 36)  # how far a seed is shifted for each of its bits in the filter
_HASHED = "struct<words:array<bigint>,seeds:array<struct<seed:bigint,place:int>>>"


def _lists(values: pa.Array, owner: np.ndarray, n: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)), values)


def _passes(bits: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Which seeds the filter may hold: all of a seed's bits are set."""
    found = np.ones(len(seeds), bool)
    for shift in _PROBES:
        at = seeds >> np.uint64(shift) & np.uint64(len(bits) * 64 - 1)
        found &= (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def _hashed(text: Column | str, short: list[int], bits: np.ndarray | None = None) -> Column:
    """A text's hashed words and its seeds with their places.

    ``short`` lists the lengths of items under SHORTEST words. With ``bits``, for documents, only
    seeds that pass the filter are given, and no words where none does. Without, for items, short
    seeds are those of items that have no more words.
    """
    masks = [*MASKS, *("1" * n for n in short)]

    def find(column: pa.Array) -> pa.Array:
        parts = []
        for batch in texts(column):
            batch = batch.lower()
            starts, ends, first = batch.words(PUNCTUATION)
            words, size = Hasher(batch.data).spans(starts, ends), np.diff(first)
            text_of = np.repeat(np.arange(len(batch)), size)
            seeds, places = [], []
            for mask in masks:
                count = max(len(words) - len(mask) + 1, 0)
                total = np.zeros(count, np.uint64)
                for k, used in enumerate(mask):
                    if used == "1":
                        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + count]
                total = mixed(total, int(mask, 2) + len(mask))
                use = text_of[:count] == text_of[len(mask) - 1 :][:count]
                if bits is not None:
                    use &= _passes(bits, total)
                elif len(mask) < SHORTEST:
                    use &= size[text_of[:count]] == len(mask)
                places.append(np.flatnonzero(use))
                seeds.append(total[use])
            place, seed = np.concatenate(places), np.concatenate(seeds)
            order = np.argsort(place, kind="stable")
            place, seed = place[order], seed[order]
            owner = text_of[place]
            kept = np.ones(len(words), bool) if bits is None else np.isin(text_of, owner)
            found = pa.StructArray.from_arrays([pa.array(seed.view(np.int64)), pa.array((place - first[owner]).astype(np.int32))], ["seed", "place"])
            parts.append(pa.StructArray.from_arrays([_lists(pa.array(words[kept].view(np.int64)), text_of[kept], len(batch)), _lists(found, owner, len(batch))], ["words", "seeds"]))
        kind = pa.struct([("words", pa.list_(pa.int64())), ("seeds", pa.list_(pa.struct([("seed", pa.int64()), ("place", pa.int32())])))])
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return F.arrow_udf(find, _HASHED)(text)


def _filter(seeds: DataFrame) -> np.ndarray:
    """Some bits for each seed, put together by Spark. With 128 times as many bits as seeds, one foreign seed in a million passes."""
    size = min(FILTER_BITS, max(1 << 16, 1 << (128 * seeds.count()).bit_length()))
    each = F.array(*(F.shiftrightunsigned("seed", shift) for shift in _PROBES))
    at = seeds.select(F.explode(each).alias("at")).select(F.col("at").bitwiseAND(F.lit(size - 1)).alias("at"))
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("at") % 64).cast("int"))
    found = at.groupBy(F.shiftright("at", 6).alias("cell")).agg(F.bit_or(one).alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.uint64)
    bits[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def longest_overlap(equal: np.ndarray) -> tuple[int, int, int]:
    """The longest stretch of which four fifths or more are True: its start, length and how many are."""
    score = np.concatenate([[0], np.cumsum(np.where(equal, 1, -4))])  # doesn't fall over a stretch that is equal enough
    starts = np.searchsorted(-np.minimum.accumulate(score), -score)  # for each end, the first place that scores no more
    end = int(np.argmax(np.arange(len(score)) - starts))
    start = int(starts[end])
    return start, end - start, int(equal[start:end].sum())


def _compared(passage: pa.Array, item: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(passage, item, strict=True):
        a, b = a.values.to_numpy(), b.values.to_numpy()
        least = min(len(a), len(b))
        out.append(longest_overlap(a[:least] == b[:least]))
    return pa.StructArray.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in range(3)], ["start", "n_words", "n_equal"])


def _digest(text: Column | str) -> Column:
    return F.sha2(F.col(text).cast("binary"), 256).alias("digest")


def _overlaps_by_text(docs: DataFrame, benchmark: DataFrame, text: str, least_item: int) -> DataFrame:
    """digest, item_id, first_word, n_words, n_equal for each distinct text and item that overlap."""
    named = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text is not null").distinct()
    hashed = named.select("item_id", F.monotonically_increasing_id().alias("item"), _hashed("text", list(range(1, SHORTEST))).alias("h"))
    items = saved(hashed.select("item_id", "item", "h.*").where(F.size("words") >= least_item), "benchmark-items")
    seeds = saved(items.select("item", F.explode("seeds").alias("s")).select("item", "s.seed", F.col("s.place").alias("item_place")), "benchmark-seeds")
    short = [r.n for r in items.select(F.size("words").alias("n")).where(F.col("n") < SHORTEST).distinct().collect()]  # five at most

    scanned = docs.select(_digest(text), _hashed(text, short, _filter(seeds)).alias("h")).select("digest", "h.*")
    scanned = saved(scanned.where(F.size("seeds") > 0).dropDuplicates(["digest"]), "benchmark-hits")
    hits = scanned.select("digest", F.explode("seeds").alias("s")).select("digest", "s.*").join(seeds, "seed")
    laid = hits.select("digest", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct()

    whole = items.select("item", "item_id", F.col("words").alias("item_words"))
    before = F.greatest(-F.col("shift"), F.lit(0))  # words of the item that would stand before the document's first
    side_by_side = laid.join(whole, "item").join(scanned.select("digest", "words"), "digest").select(
        "digest", "item_id", F.size("item_words").alias("size"), (before + F.col("shift")).alias("from"),
        F.slice("words", before + F.col("shift") + 1, F.size("item_words")).alias("passage"),
        F.slice("item_words", before + 1, F.size("item_words")).alias("item_words"),
    )
    compared = side_by_side.select("digest", "item_id", "size", "from", F.arrow_udf(_compared, "struct<start:bigint,n_words:bigint,n_equal:bigint>")("passage", "item_words").alias("o"))
    enough = compared.where(F.col("o.n_words") >= F.least(F.lit(LEAST_WORDS), "size"))
    longest = F.max(F.struct("o.n_words", "o.n_equal", (-F.col("from") - F.col("o.start")).alias("place"))).alias("o")
    found = enough.groupBy("digest", "item_id").agg(longest)
    return saved(found.select("digest", "item_id", (-F.col("o.place")).alias("first_word"), "o.n_words", "o.n_equal"), "benchmark-overlaps")


def overlapping(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", key: str = "doc_id") -> DataFrame:
    """A row for each document and benchmark item (item_id, text) that overlap: doc_id, item_id, first_word, n_words, n_equal.

    An overlap has LEAST_WORDS words or more (or the whole of a shorter item), at least four
    fifths of them equal; the longest is given, the first of equally good ones. Items under
    SHORTEST words are found word for word. Documents without overlap, null and empty texts give
    no row; repeated documents give theirs each time, repeated items count once.
    """
    found = _overlaps_by_text(docs, benchmark, text, 1)
    return docs.select(F.col(key).alias("doc_id"), _digest(text)).join(found, "digest").drop("digest")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", least_item: int = SHORTEST) -> DataFrame:
    """The documents that overlap no benchmark item, with all their columns; null and empty texts stay.

    Items under ``least_item`` words reject no document: ordinary sentences contain them.
    """
    found = _overlaps_by_text(docs, benchmark, text, least_item).select("digest").distinct()
    rows = docs.select(F.struct("*").alias("row"), _digest(text))
    return rows.join(found, "digest", "left_anti").select("row.*")
