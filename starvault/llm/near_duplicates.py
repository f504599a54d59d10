"""Near-duplicate documents by MinHash with tensored banding.

Locality-sensitive hashing needs many tables, and each table a few minhashes of its own. Here
a table's key joins one group from each of two small collections of minhashes, so that S groups
on either side give S * S tables for 2 * S groups' work. Documents that share a key are
candidates. In each table's bucket they are compared with one hub, the member that meets most
others, on their full shingle sets, and then with further hubs as long as that links any. What
is still apart in a bucket goes through an exact join on the rarest shingles, which leaves out
only pairs that cannot be similar enough. Verified links make the groups.
"""

from __future__ import annotations

from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starvault.llm.components import components
from starvault.llm.frames import saved
from starvault.llm.words import Hasher, mixed, texts, windows
from starvault.plans.lookups import tasks_for

SHINGLE = 5  # words
SIMILAR = 75  # per cent of the union that two sets must share
SIDE = 8  # groups in each collection: 64 tables
GROUP = 2  # minhashes in a group
MOST_BITS = 30  # of 128 in which two sketches may differ; sets at the threshold differ in more with a chance of 0.02 %
_PAIRS = 256  # whose sets are held at once while they are compared
_KEYS = 500_000  # that a task counts, about
_COMPARED = 1_000  # pairs that a task compares, about; fewer if cores would stand idle
_random = np.random.default_rng(20)
_TURN = _random.integers(1, 1 << 63, (2 * SIDE * GROUP, 2), np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array):
    """Slice by slice: the distinct hashed shingles of its texts, text by text in ascending order, and each text's first place (and the end)."""
    for batch in texts(column):
        batch = batch.lower()
        starts, ends, first = batch.words()
        words = Hasher(batch.data).spans(starts, ends)
        hashes, _, owner = windows(words, first, SHINGLE)
        length = np.diff(first)
        short = np.flatnonzero((length > 0) & (length < SHINGLE))
        whole = length[short].astype(np.uint64)  # the whole sequence is the one shingle
        for k in range(SHINGLE - 1):
            more = length[short] > k
            whole[more] = mixed(whole[more] ^ words[first[short[more]] + k], 3)
        places = np.searchsorted(owner, short)
        hashes, owner = np.insert(hashes, places, whole), np.insert(owner, places, short)
        # Texts are sorted one by one: that is much cheaper than one sort of all their shingles with their texts.
        begins = np.searchsorted(owner, np.arange(len(batch) + 1))
        for low, high in pairwise(begins):
            hashes[low:high].sort()
        new = np.diff(hashes, prepend=np.uint64(0)) != 0
        new[begins[:-1][np.diff(begins) > 0]] = True
        yield hashes[new], np.searchsorted(owner[new], np.arange(len(batch) + 1))


def _sketch(column: pa.Array) -> pa.Array:
    sizes, digests, groups, bits = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.uint64)], [np.zeros((0, 2 * SIDE), np.uint64)], [np.zeros((0, 2), np.int64)]
    for sets, first in shingle_sets(column):
        sums = np.zeros((2, len(sets) + 1), np.uint64)
        for k in range(2):
            np.cumsum(mixed(sets, k + 11), out=sums[k, 1:])
        full = np.flatnonzero(np.diff(first))
        group = np.zeros((len(first) - 1, 2 * SIDE), np.uint64)
        for k, (turn, factor) in enumerate(_TURN):
            if len(full):
                least = np.minimum.reduceat((sets ^ turn) * factor, first[full])
                group[full, k // GROUP] = mixed(group[full, k // GROUP] ^ least, k)
        # One bit for each of 128 bins, of the least shingle in it; equal in about (1 + J) / 2 of them.
        bin_ = np.repeat(np.arange(len(first) - 1), np.diff(first)) * 128 + (mixed(sets, 21) >> np.uint64(57)).astype(np.int64)
        least = np.full((len(first) - 1) * 128, (1 << 64) - 2, np.uint64)  # even: the bit of an empty bin is 0
        np.minimum.at(least, bin_, mixed(sets, 22))
        bits.append(np.packbits((least & np.uint64(1)).astype(np.uint8)).view(np.int64).reshape(-1, 2))
        sizes.append(np.diff(first))
        digests.append((sums[:, first[1:]] - sums[:, first[:-1]]).T)
        groups.append(group)
    sizes, digests, groups, bits = map(np.concatenate, (sizes, digests, groups, bits))
    ends = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * 2 * SIDE)
    long = lambda x: pa.array(np.ascontiguousarray(x).view(np.int64))
    return pa.StructArray.from_arrays([pa.array(sizes), long(digests[:, 0]), long(digests[:, 1]), pa.ListArray.from_arrays(ends, long(groups.reshape(-1))), long(bits[:, 0]), long(bits[:, 1])], ["n_shingles", "set_a", "set_b", "groups", "bits_a", "bits_b"])


def _alike(one: pa.Array, other: pa.Array) -> pa.Array:
    """Whether two texts' sets are similar enough."""
    out = []
    for low in range(0, len(one), _PAIRS):
        sets = [[s[f[i] : f[i + 1]] for s, f in shingle_sets(c.slice(low, _PAIRS)) for i in range(len(f) - 1)] for c in (one, other)]
        for a, b in zip(*sets, strict=True):
            shared = len(np.intersect1d(a, b, assume_unique=True))
            out.append(shared > 0 and 100 * shared >= SIMILAR * (len(a) + len(b) - shared))
    return pa.array(out, pa.bool_())


def _confirmed(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar, saved; ``pairs`` are saved too; ``rows``: node, text."""
    with_a = pairs.join(rows.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(rows.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    alike = with_both.where(F.arrow_udf(_alike, "boolean")("text_a", "text_b")).select("a", "b")
    return saved(alike, "confirmed", pairs.count(), _COMPARED)


def _shingles(column: pa.Array) -> pa.Array:
    sets, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for values, first in shingle_sets(column):
        sets.append(values)
        sizes.append(np.diff(first))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), pa.array(np.concatenate(sets).view(np.int64)))


def _possible_pairs(apart: DataFrame) -> DataFrame:
    """All pairs (a, b) from different components that can be similar enough; ``apart``: node, component, text.

    With every set in one order, rarest shingles first, two similar sets share a shingle among
    the first quarter of each, and from the first shared one on both have enough shingles left.
    """
    sets = apart.select("node", "component", F.arrow_udf(_shingles, "array<bigint>")("text").alias("shingles"))
    each = saved(sets.select("node", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")), "shingles")
    often = each.groupBy("shingle").agg(F.count("*").alias("often"), F.min("component").alias("low"), F.max("component").alias("high"), F.min("size").alias("least")).where("often > 1")
    # Shingles of one set alone come first in the order; they are counted, not carried along.
    ranked = each.join(often, "shingle").groupBy("node", "component", "size").agg(F.sort_array(F.collect_list(F.struct("often", "shingle", (F.col("low") < F.col("high")).alias("between"), "least"))).alias("ranked"))
    alone = F.col("size") - F.size("ranked")
    first = F.floor(F.col("size") * (100 - SIMILAR) / 100).cast("int") + 1 - alone
    early = ranked.select("node", "component", "size", alone.alias("alone"), F.posexplode(F.slice("ranked", 1, F.greatest(first, F.lit(0)))).alias("at", "s"))
    early = early.where("s.between").select("node", "component", "size", (F.col("size") - F.col("alone") - F.col("at")).alias("left"), "s.shingle", "s.least")
    # A text of a template has too little left at the template's own shingles, even for the smallest set that has them.
    partner = F.greatest(F.col("least"), F.col("size") * SIMILAR / 100)
    early = saved(early.where((100 + SIMILAR) * F.col("left") >= SIMILAR * (F.col("size") + partner)).drop("least"), "rare-shingles")
    one, other = early.alias("one"), early.alias("other")
    enough = (100 + SIMILAR) * F.least("one.left", "other.left") >= SIMILAR * (F.col("one.size") + F.col("other.size"))
    met = (F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.node") < F.col("other.node")) & (F.col("one.component") != F.col("other.component"))
    return one.join(other, met & enough).select(F.col("one.node").alias("a"), F.col("other.node").alias("b")).distinct()


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Each node's buckets that hold other nodes too, with their number of members and the node's bits."""
    side = lambda k: F.slice("groups", k * SIDE + 1, SIDE)
    tables = F.flatten(F.transform(side(0), lambda a, i: F.transform(side(1), lambda b, j: F.xxhash64(a, b, i * SIDE + j))))
    # Most buckets hold one node. So keys go without the bits, in one shuffle for both the count and the join;
    # an inner join with the bits would filter only one of the two, and they would be shuffled twice.
    keys = nodes.select("node", F.explode(tables).alias("bucket")).repartition(tasks_for(nodes, _KEYS // SIDE**2), "bucket")
    met = keys.groupBy("bucket").agg(F.count("node").alias("members")).where("members > 1")
    return keys.join(met.hint("shuffle_hash"), "bucket").join(nodes.select("node", "bits_a", "bits_b"), "node", "left")


def near_duplicate_groups(docs: DataFrame, *, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each row's key, ``n_shingles``, ``component_id`` and ``kept`` (true for the smallest key of its group).

    A text's set holds its distinct shingles of five lower-cased words (a shorter text is one
    shingle); two texts are linked if they share three quarters of the union. Null and empty
    texts have no set and stay alone. Rows without a key are kept and belong to no group.
    Pairs at exactly the threshold share no table with a chance of about 0.3 %, closer ones less.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    sketches = saved(rows.select("doc_id", F.arrow_udf(_sketch, "struct<n_shingles:bigint,set_a:bigint,set_b:bigint,groups:array<bigint>,bits_a:bigint,bits_b:bigint>")("text").alias("s")).select("doc_id", "s.*"), "sketches")
    # Documents with equal sets stand as one node, named by the smallest key.
    same = ["set_a", "set_b", "n_shingles"]
    nodes = saved(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"), *(F.any_value(c).alias(c) for c in ("groups", "bits_a", "bits_b"))).where("node is not null"), "nodes", sketches.count())

    shared = saved(_shared_buckets(nodes), "buckets", nodes.count() * SIDE * SIDE)
    places = shared.count()
    central = shared.groupBy("node").agg(F.sum("members").alias("meets"))
    hubs = shared.join(central, "node").groupBy("bucket").agg(F.max_by(F.struct("node", "bits_a", "bits_b"), F.struct("meets", -F.col("node"))).alias("hub"))
    ordered = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    near = lambda x, y: sum(F.bit_count(F.col(f"{x}{c}").bitwiseXOR(F.col(f"{y}{c}"))) for c in ("bits_a", "bits_b")) <= MOST_BITS
    tried = saved(shared.join(hubs, "bucket").where("node <> hub.node").where(near("", "hub.")).select(*ordered("node", "hub.node")).distinct(), "hub-pairs", places)

    involved = rows.withColumnRenamed("doc_id", "node").join(shared.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    involved = saved(involved, "candidates")
    links = _confirmed(tried, involved)
    groups = components(links)

    # Buckets whose members are still in different groups get other hubs, until a round links nothing:
    # each member meets one hub in each of its buckets, so pairs grow with the members, not their square.
    for turn in count():
        placed = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        hub = F.min_by(F.struct("node", "component", "bits_a", "bits_b"), F.xxhash64("bucket", "node", F.lit(turn)))
        split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), hub.alias("hub")).where("low < high")
        rest = placed.join(split.select("bucket", "hub"), "bucket").where("component <> hub.component").where(near("", "hub."))
        rest = saved(rest.select(*ordered("node", "hub.node")).distinct().join(tried, ["a", "b"], "left_anti"), "hub-pairs", places)
        more = _confirmed(rest, involved)
        tried = tried.unionByName(rest)
        if not more.limit(1).count():
            break
        links = links.unionByName(more)
        groups = components(links)

    # A hub may be none of a member's few partners, so what is still apart is compared exactly.
    apart = placed.join(split, "bucket", "left_semi").select("node", "component").distinct().join(involved, "node")
    rest = saved(_possible_pairs(apart).join(tried, ["a", "b"], "left_anti"), "possible-pairs")
    more = _confirmed(rest, involved)
    if more.limit(1).count():
        groups = components(links.unionByName(more))

    named = nodes.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    out = sketches.select("doc_id", *same).join(named, same, "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def first_of_each_group(docs: DataFrame, *, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows with the smallest key of their group, with all their columns."""
    gone = near_duplicate_groups(docs, text=text, key=key).where(~F.col("kept")).select(F.col("doc_id").alias(key))
    return docs.join(gone, key, "left_anti").select(*docs.columns)
