"""Each corpus operator against a brute-force version on small rows made up for the test."""

import collections
import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from starvault.llm import license_scan, near_duplicates, quality_rules, repeated_passages, secret_scan, sequence_packing, sharding, toxicity
from starvault.llm.decontamination import overlapping, without_benchmark
from starvault.llm.frames import saved
from starvault.llm.token_rollups import TokenRollup
from starvault.session import new_run_folder

VOCABULARY = ["amber", "Birch", "cedar", "dune", "ember", "fjord", "grove", "heath", "isle", "jade", "kelp", "lagoon", "élan", "größe", "東京"]
SCHEMA = "doc_id bigint, text string, source string, lang string, spans string"


def made_up_texts():
    """Sentences of invented words, with copies, near copies, repeated lines and odd rows."""
    random.seed(7)
    line = lambda n: " ".join(random.choice(VOCABULARY) + str(random.randint(0, 60)) for _ in range(n))
    shared = line(14)
    out = [line(random.randint(1, 90)) for _ in range(30)]
    out += [f"{line(9)}\n{shared}\n{line(9)}" for _ in range(4)] + [out[3], out[3], out[5] + " more", " ".join(out[7].split()[:-1])]
    return [*out, None, "", " \n ", "ab" * 60, "ab" * 61, f"{shared}\n" * 3, "word " * 200, line(4000), "three short words", "three short words", "a [b] [c] # $5 <i> x|y & 3%*"]


@pytest.fixture(scope="module")
def rows():
    return [(k, t, "a" if k % 3 else None, "en", "clashing name") for k, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_trigram_query_joins_literals_and_skips_patterns_without_any():
    assert secret_scan.trigram_query("AKIA[A-Z0-9]+") == [{frozenset({b"aki", b"kia"})}]
    assert secret_scan.trigram_query("[0-9a-f]+") == []


def test_secrets_match_a_plain_scan(spark):
    # Credentials made up for the test.
    texts = ["token = 'abcdef123'", "é secret:short token=token:abcdefgh", "AKIA" + "Z" * 16, "x" + "0a" * 14, "API_KEY: abc", None, "", "PassWord=hunter22 AKIAX", "to\u212aen=abcdefgh", "to\u212aen=abcdefgh pa\u017fswd=abcdefgh token=abcdefgh"]
    got = by_id(secret_scan.secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    for k, text in enumerate(texts):
        found = []
        for kind, pattern, group, least in (("assign", secret_scan.BASE_RULES[0].pattern, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)):
            found += [(m.start(), len(found), f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[group]) >= least and m[0].isascii()]
        assert got[k].base_sha256 == hashlib.sha256(",".join(x[2] for x in sorted(found)).encode()).hexdigest()


def test_masking_secrets_keeps_the_other_columns(spark):
    df = spark.createDataFrame([(1, "a token=abcdef99 b", 18), (2, None, 0)], "doc_id bigint, text string, n_chars bigint")
    assert [tuple(r) for r in secret_scan.without_secrets(df).orderBy("doc_id").collect()] == [(1, "a [secret] b", 12), (2, None, None)]


def test_rule_statistics_match_a_plain_count(docs, rows, spark):
    labels = spark.createDataFrame([(k, 1) for k in range(20)], "doc_id bigint, quality int")
    got = by_id(quality_rules.quality_report(docs, labels))
    for k, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        at = collections.defaultdict(list)
        for i in range(len(words) - 7):
            at[tuple(words[i : i + 8])].append(i)
        repeated = {j for places in at.values() if len(places) > 1 for i in places for j in range(i, i + 8)}
        assert (got[k].n_words, got[k].word_chars, got[k].n_dup_lines, got[k].n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert got[k].n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got[k].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert quality_rules.good_documents(docs, labels).count() == sum(r.kept for r in got.values())


def test_good_documents_look_at_a_text_in_one_python_process(docs, spark, capsys):
    quality_rules.good_documents(docs, spark.createDataFrame([(1, 1)], "doc_id bigint, quality int")).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("hot", [False, True])
def test_repeated_passages_match_a_plain_search(docs, rows, hot, monkeypatch):
    if hot:  # every shared anchor takes the way of frequent ones
        anchors = docs.where("doc_id is not null").select("doc_id", F.explode(repeated_passages.anchors("text")).alias("a")).distinct()
        shared = [r.a for r in anchors.groupBy("a").count().where("count > 1").collect()]
        monkeypatch.setattr(repeated_passages, "_hot_anchors", lambda _: shared)
    got, first = by_id(repeated_passages.repeated_passage_report(docs)), {}
    data = [(k, (t or "").encode()) for k, t, *_ in rows]
    for k, t in data:
        for i in range(len(t) - 49):
            first.setdefault(t[i : i + 50], k)
    for k, t in data:
        gone = {j for i in range(len(t) - 49) if first[t[i : i + 50]] < k for j in range(i, i + 50)}
        left = bytes(b for i, b in enumerate(t) if i not in gone)
        assert (got[k].n_bytes, got[k].n_removed, got[k].n_spans, got[k].kept_sha256) == (len(t), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(left).hexdigest())


def test_aligning_many_passages_takes_little_more_memory_than_their_bytes():
    n, width = 50_000, repeated_passages.COLUMNS
    data = np.random.default_rng(1).integers(97, 123, n * width, np.uint8)
    each = np.arange(n)
    tracemalloc.start()
    found = repeated_passages.repeated_strings(each // 2, each, np.full(n, repeated_passages.REACH), np.full(n, width), data)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert not found.any()
    assert peak < 6 * len(data)


def test_few_rows_are_saved_in_few_files(spark):
    many = spark.range(1000).repartition(100)
    few = saved(many, "few", rows=1000)
    assert few.count() == 1000
    assert len(few.inputFiles()) <= spark.sparkContext.defaultParallelism
    assert len(saved(many, "dealt", rows=1000, per_task=20).inputFiles()) == 50


def test_shards_are_even_and_slots_have_no_gaps(docs, rows):
    found = sharding.sharded(docs, 4, rows_per_range=8).collect()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(found) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in found)


def test_near_duplicate_groups_match_all_pairs(docs, rows):
    got, sets = by_id(near_duplicates.near_duplicate_groups(docs)), {}
    for k, text, *_ in rows:
        words = (text or "").translate(str.maketrans(license_scan.UPPER, license_scan.LOWER)).encode().split()
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {k: (r.n_shingles, r.component_id) for k, r in got.items()} == {k: (len(s), group[k]) for k, s in sets.items()}


def test_bucket_keys_are_shuffled_once(spark, capsys):
    size = near_duplicates.SIDE
    # Nodes 0 and 1 share one group on either side, 2 and 3 only on one side, and 4 and 5 share all.
    groups = [[100 * k + i for i in range(2 * size)] for k in range(6)]
    groups[1][0], groups[1][size + 1], groups[3][0], groups[5] = groups[0][0], groups[0][size + 1], groups[2][0], groups[4]
    nodes = saved(spark.createDataFrame([(k, g, k, -k) for k, g in enumerate(groups)], "node bigint, groups array<bigint>, bits_a bigint, bits_b bigint"), "nodes")
    shared = near_duplicates._shared_buckets(nodes)
    found = shared.collect()
    assert collections.Counter((r.node, r.members, r.bits_a, r.bits_b) for r in found) == {(0, 2, 0, 0): 1, (1, 2, 1, -1): 1, (4, 2, 4, -4): size**2, (5, 2, 5, -5): size**2}
    assert set(collections.Counter(r.bucket for r in found).values()) == {2}
    capsys.readouterr()
    shared.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan and plan.count("Generate explode") == 1


def test_shingle_sets_are_distinct_and_sorted():
    texts = ["a b c d e f a b c d e", "x", "", "A b C d e", None, "x  y", "a b c d e g", "y x", " ", "x"]
    sets = [s[f[i] : f[i + 1]].tolist() for s, f in near_duplicates.shingle_sets(pa.array(texts)) for i in range(len(f) - 1)]
    assert [len(s) for s in sets] == [6, 1, 0, 1, 0, 1, 2, 1, 0, 1]
    assert all(s == sorted(set(s)) for s in sets)
    assert sets[3][0] in sets[0] and sets[3][0] in sets[6] and sets[1] == sets[9] and sets[5] != sets[7]


def test_few_near_duplicates_among_many_pages_of_one_template_are_linked(spark):
    words = lambda name, n: " ".join(f"{name}.{i}" for i in range(n))
    # Any two pages share 74 % of the union; the first ten also share five words two by two, which makes 76 %.
    pages = [(k, f"{words('template', 336)} {words(f'pair{k // 2 if k < 10 else k}', 5)} {words(f'page{k}', 54)}") for k in range(300)]
    got = by_id(near_duplicates.near_duplicate_groups(spark.createDataFrame(pages, "doc_id bigint, text string")))
    assert {k: r.component_id for k, r in got.items()} == {k: k // 2 * 2 if k < 10 else k for k in range(300)}


def test_licenses(spark):
    texts = ["Released UNDER the MIT-License. under the mit license", "This work is licensed under the GNU General Public License, version 3.", "mit den the", None, ""]
    got = by_id(license_scan.licensed(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (9, 2, 1, 5, "mit")
    assert (got[1].base_labels, got[1].labels, got[1].score) == ("", "gpl-3", 1.0)
    assert [(got[k].n_words, got[k].labels, got[k].score) for k in (2, 3, 4)] == [(3, "", 0.0), (0, "", 0.0), (0, "", 0.0)]


def test_toxicity_on_held_out_documents(spark, tables_dir):
    docs, labels = (spark.read.parquet(f"{tables_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.toxicity_report(docs, labels).join(labels, "doc_id").where("held_out").select("score", "toxic").collect()
    good, bad = ([r.score for r in scored if r.toxic == t] for t in (0, 1))
    better = sum((b > g) + 0.5 * (b == g) for b in bad for g in good) / len(good) / len(bad)
    assert better > 0.9


def test_token_rollup_takes_changes_once(docs, spark):
    rollup = TokenRollup(spark, new_run_folder(spark, "rollup"))
    assert rollup.totals().count() == 0
    added = docs.withColumn("sign", F.lit(1))
    assert rollup.commit("one", added) and not rollup.commit("one", added)
    assert sum(r.n_docs for r in rollup.totals().collect()) == docs.count()
    assert rollup.commit("two", docs.withColumn("sign", F.lit(-1))) and rollup.totals().count() == 0


def test_packing_plan_places_every_piece_once():
    random.seed(3)
    for _ in range(40):
        sizes = collections.Counter(random.randint(1, 50) for _ in range(random.randint(1, 200)))
        plan, used, placed = sequence_packing.PackingPlan.made(sizes, 50), collections.defaultdict(list), collections.Counter()
        for length, count, each, sequence, offset in plan.steps:
            placed[length] += count
            for i in range(count):
                used[sequence + i // each].append((offset + i % each * length, length))
        assert placed == sizes and len(used) == plan.sequences
        for places in used.values():
            ends = [0, *(o + n for o, n in sorted(places))]
            assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 50


def test_packed_pieces_hold_the_tokenizers_ids(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = collections.defaultdict(list)
    for r in sequence_packing.packed(docs).orderBy("piece").collect():
        got[r.doc_id].append((r.start, r.length, r.ids_crc32))
    for k, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        parts = [(i, ids[i : i + 2048]) for i in range(0, len(ids), 2048)]
        assert got[k] == [(i, len(p), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in p))) for i, p in parts]


def test_benchmark_passages_are_found_with_replaced_words(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    texts = [f"before {item} after", item.replace("five", "5").title(), "one two three four five six other words", None, ""]
    docs, benchmark = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), spark.createDataFrame([(9, item), (8, None)], "item_id bigint, text string")
    assert sorted((r.doc_id, r.item_id, r.first_word, r.n_equal) for r in overlapping(docs, benchmark).collect()) == [(0, 9, 1, 14), (1, 9, 0, 13)]
    assert sorted(r.doc_id for r in without_benchmark(docs, benchmark).collect()) == [2, 3, 4]


def test_a_benchmark_passage_counts_in_full_around_replaced_words(spark):
    words = [f"w{k}" for k in range(15)]
    copy = " ".join("other" if k in (3, 7) else w for k, w in enumerate(words))
    docs, benchmark = spark.createDataFrame([(1, f"before {copy} after")], "doc_id bigint, text string"), spark.createDataFrame([(9, " ".join(words))], "item_id bigint, text string")
    assert [tuple(r) for r in overlapping(docs, benchmark).collect()] == [(1, 9, 1, 15, 13)]


def test_benchmark_overlaps_match_a_comparison_at_every_place(docs, rows, spark):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(license_scan.UPPER, license_scan.LOWER)))
    items = [(k, " ".join((t or "").split()[2:40])) for k, t, *_ in rows[:12]] + [(50, "three short words"), (51, "Short, WORDS"), (52, ""), (53, None), (50, "three short words")]
    expected = set()
    for doc, text, *_ in rows:
        have = words(text)
        for item, wanted in {x for x in items if words(x[1])}:
            want, least = words(wanted), min(10, len(words(wanted)))
            for shift in range(least - len(want), len(have) - least + 1):
                same = [0 <= shift + i < len(have) and have[shift + i] == w for i, w in enumerate(want)]
                if any(all(same[i : i + 6]) for i in range(max(1, len(same) - 5))) and any(5 * sum(same[i : i + least]) >= 4 * least for i in range(len(same) - least + 1)):
                    expected.add((doc, item))
    found = overlapping(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert len(found) == len(expected) and {(r.doc_id, r.item_id) for r in found} == expected
    kept = without_benchmark(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, *_ in rows} - {d for d, i in expected if i < 50}


def test_empty_tables_give_no_rows(none, spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for found in (
        secret_scan.secret_report(none), quality_rules.quality_report(none, labels), repeated_passages.repeated_passage_report(none), sharding.shard_layout(none),
        near_duplicates.near_duplicate_groups(none), license_scan.licensed(none), toxicity.toxicity_report(none, labels), sequence_packing.packed(none),
        overlapping(none, spark.createDataFrame([], "item_id bigint, text string")),
    ):
        assert found.count() == 0
