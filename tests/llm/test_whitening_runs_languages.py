"""Embedding whitening, periodic runs and language identification against plain versions, on rows made up for the test."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starvault.llm import language_id, periodic_runs, whitening
from starvault.llm.spectra import Spectra


def plain_runs(words):
    """Every run by comparing each word with the one a period further."""
    found, seen = [], set()
    for period in range(1, len(words) // 3 + 1):
        k = 0
        while k < len(words) - period:
            end = k
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - k >= max(24, 3 * period) and end > k and (k, end) not in seen:
                if not any((k, end + period) == (s, s + n) for s, n, _ in found):
                    found.append((k, end + period - k, period))
            k = max(end, k + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_a_plain_search(spark):
    random.seed(4)
    texts = [None, "", " \n\t ", "one two three", "la " * 5000, "a b " * 11 + "a", "a b " * 12, "x y " * 30]
    for _ in range(60):
        words = []
        for _ in range(random.randint(1, 5)):
            unit = [f"w{random.randint(1, random.choice([1, 2, 30]))}" for _ in range(random.randint(1, 40))]
            words += unit * random.choice([1, 2, 3, 4, 9]) + unit[: random.randint(0, len(unit))]
        texts.append(random.choice([" ", "\n", " \t"]).join(words))
    texts += [texts[-1]] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("runs", F.lit("clashing name"))
    got = {r.doc_id: r for r in periodic_runs.periodic_run_report(docs).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words) if k != 4 else [(0, 5000, 1)]
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        r = got[k]
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (best[1] and 1000 * best[1] // best[2])
        assert (r.runs_sha256, r.collapsed_sha256) == (hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())
    cut = {r.doc_id: r.text for r in periodic_runs.without_runs(docs).collect()}
    assert (cut[0], cut[3], cut[4]) == (None, "one two three", "la")


def test_rank_one_updates_give_the_scatter_matrix():
    random_ = np.random.default_rng(2)
    rows = np.floor(random_.normal(size=(90, 12)) * np.linspace(1, 20, 12))
    rows[:, 3], rows[:, 7], rows[60:] = 0, rows[:, 8], rows[0]  # no variance, equal directions, repeated rows
    spectra = Spectra.empty(3, 12)
    for k in range(0, 90, 3):
        spectra.add_rows(rows[k : k + 3], np.ones(3))
    spectra = spectra.joined()
    vectors = spectra.vectors[0]
    want = np.cov(rows.T, bias=True) * 90
    assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-12
    assert np.abs(vectors * spectra.values[0] @ vectors.T - want).max() < 1e-3 * want.max()


def test_whitening_matches_a_direct_decomposition(spark):
    random_ = np.random.default_rng(3)
    rows = (random_.normal(size=(300, 20)) * np.linspace(0.05, 1, 20)).astype(np.float32).tolist()
    rows += [rows[0]] * 100 + [None, [], [1.0] * 3, [math.nan] * 20, [math.inf] * 20, [None, *rows[1][1:]]]
    table = spark.createDataFrame([(k, r, "x") for k, r in enumerate(rows)], "vec_id bigint, embedding array<float>, component string").repartition(7)
    got = whitening.whitened_embeddings(table).collect()
    grid = np.floor(np.array(rows[:400], np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(grid, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    white = (grid - sums / n) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    out = np.zeros((400, 16))
    for r in got:
        out[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == int(((n * grid[r.vec_id] - sums) ** 2).sum())
        assert abs(r.explained - values[::-1][r.component - 1] / values.sum()) < 1e-9 and r.identity_error < 1e-9
    assert len(got) == 400 * 16
    signs = np.sign((out * white[:, :16]).sum(0))
    assert np.abs(out * signs - white[:, :16]).max() < 1e-8
    assert whitening.whitened_embeddings(table.limit(0)).count() == 0
    assert whitening.whitened_embeddings(table.where("vec_id = 0")).count() == 0  # one vector has no variance


def test_languages_on_held_out_texts(spark):
    random.seed(6)
    words = {
        "en": "the of and to in that was for with his they this have from not", "de": "der die und das nicht ist ein mit auf für sich den dem auch werden",
        "fr": "le la les des est une que dans pour pas qui sur avec sont plus", "es": "el los las una que por con para del se su como más pero muy",
    }
    rows = [(lang, " ".join(random.choices(v.split(), k=random.randint(8, 60)))) for lang, v in words.items() for _ in range(80)]
    rows += [(None, "the of"), ("en", None), ("de", ""), ("fr", "12 + 3"), ("en", rows[0][1])]
    docs = spark.createDataFrame([(k, t, lang, 0.5) for k, (lang, t) in enumerate(rows)], "doc_id bigint, text string, lang string, score double")
    got = {r.doc_id: r for r in language_id.language_report(docs).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert [got[k].lang_pred for k in (321, 322, 323)] == ["und"] * 3
    tested = [got[k].lang_pred == lang for k, (lang, t) in enumerate(rows[:320]) if got[k].held_out]
    assert len(tested) > 30 and sum(tested) >= 0.97 * len(tested)
    untaught = language_id.language_report(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}
    assert language_id.language_report(docs.limit(0)).count() == 0


def test_close_relatives_share_a_family():
    assert language_id.family_of("pt-BR") == language_id.family_of("es") != language_id.family_of("de")
    assert language_id.family_of("xx") == "xx"
