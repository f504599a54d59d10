"""Quality rules with an isolation forest.

Rule statistics (length, symbols, repeated lines and passages, letter case ...) are computed
for every document. Documents that fail the fixed rules are rejected. For the rest, an
isolation forest measures how few random splits set a document's statistics apart from the
others; the share of labelled good documents that may be lost decides at which score a
document counts as anomalous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starvault.llm.frames import least_drawn, saved
from starvault.llm.words import Hasher, mixed, texts, windows

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echoes", "n_upper", "n_marks")
_COUNTED = ",".join(f"{c}:bigint" for c in COUNTS)
_BYTES = {
    "n_symbols": b"#*$%&|<>",
    "n_upper": bytes(range(ord("A"), ord("Z") + 1)),
    "n_marks": b"!?",
}
_REPEATED = 8  # words in a passage that counts as repeated


def _flags(of: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(of)] = True
    return table


def rule_statistics(text: Column | str) -> Column:
    """Counts over a whole text, as a struct; all 0 for a null or empty text.

    n_words and word_chars: words between ASCII white space and their code points; n_symbols:
    ``[#*$%&|<>]``; n_dup_lines: lines with a word that equal an earlier line; n_repeat_words:
    words in eight-word passages that occur twice or more in the text; n_echoes: words equal to
    the one before; n_upper and n_marks: A-Z and ``[!?]``.
    """
    return F.arrow_udf(_count, f"struct<{_COUNTED}>")(text)


def _count(column: pa.Array) -> pa.Array:
    tables = {name: _flags(of) for name, of in _BYTES.items()}
    space, later = _flags(b" \t\n\v\f\r"), np.arange(256) & 0xC0 == 0x80
    parts: list[list[np.ndarray]] = []
    for batch in texts(column):
        data, hashes = batch.data, Hasher(batch.data)
        starts, ends, first = batch.words()
        salt = mixed(np.arange(len(batch), dtype=np.uint64), 7)
        # lines
        breaks = np.flatnonzero(data == ord("\n"))
        line_starts = np.sort(np.concatenate([batch.offsets[:-1], breaks + 1]))
        line_ends = np.sort(np.concatenate([batch.offsets[1:], breaks]))
        full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends = line_starts[full], line_ends[full]
        owner = np.searchsorted(batch.offsets, line_starts, "right") - 1
        _, kept = np.unique(hashes.spans(line_starts, line_ends) ^ salt[owner], return_index=True)
        n_dup = np.bincount(owner, minlength=len(batch)) - np.bincount(owner[kept], minlength=len(batch))
        # repeated words and passages
        words = hashes.spans(starts, ends)
        echo = np.zeros(len(words) + 1, np.int64)
        echo[2:] = words[1:] == words[:-1]
        echo[np.minimum(first[:-1] + 1, len(words))] = 0
        echo = np.cumsum(echo)
        keys, at, of = windows(words, first, _REPEATED)
        keys ^= salt[of]
        ordered = np.sort(keys)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        cover = np.zeros(len(starts) + 1, np.int64)
        if len(twice):
            hit = at[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
            np.add.at(cover, hit, 1)
            np.add.at(cover, hit + _REPEATED, -1)
        covered = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
        parts.append([
            np.diff(first), batch.totals(~space[data] & ~later[data]), batch.totals(tables["n_symbols"][data]), n_dup,
            covered[first[1:]] - covered[first[:-1]], echo[first[1:]] - echo[first[:-1]], *(batch.totals(tables[c][data]) for c in COUNTS[6:]),
        ])
    columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], list(COUNTS))


def fails_rules() -> Column:
    """Under 20 words, or over 30 % of them in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _features(counts: np.ndarray) -> np.ndarray:
    """Of rows of COUNTS, shares that don't depend on a text's length; some ordinary words added to each keep short texts near the rest."""
    n = dict(zip(COUNTS, counts.T, strict=True))
    chars, words = n["word_chars"] + 250, n["n_words"] + 50
    return np.stack([n["n_symbols"] / chars, n["n_upper"] / chars, n["n_marks"] / chars, chars / words, n["n_echoes"] / words], axis=1)


@dataclass
class IsolationForest:
    """Random binary trees, stored level by level; a leaf's depth counts the rows it stands for."""

    feature: np.ndarray
    split: np.ndarray
    depth: np.ndarray
    typical: float

    @staticmethod
    def _path(n: np.ndarray | int) -> np.ndarray:
        """Mean depth at which a random tree isolates one of ``n`` rows."""
        n = np.maximum(np.asarray(n, float), 1)
        return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)

    @classmethod
    def grown(cls, rows: np.ndarray, trees: int, seed: int) -> IsolationForest:
        """Each tree splits its own share of ``rows`` at random until single rows remain."""
        random = np.random.default_rng(seed)
        size = max(1, len(rows) // trees)
        levels = max(1, int(np.ceil(np.log2(max(size, 2)))))
        nodes = 2 ** (levels + 1) - 1
        feature, split, depth = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
        order = random.permutation(len(rows))
        for t in range(trees):
            open_ = [(0, 0, rows[order[t * size : (t + 1) * size]])]
            while open_:
                node, level, part = open_.pop()
                low, high = (part.min(0), part.max(0)) if len(part) else (np.zeros(1), np.zeros(1))
                wide = np.flatnonzero(high > low)
                if level == levels or len(part) < 2 or not len(wide):
                    depth[t, node] = level + cls._path(len(part))
                    continue
                f = random.choice(wide)
                feature[t, node], split[t, node] = f, (s := random.uniform(low[f], high[f]))
                left = part[:, f] < s
                open_ += [(2 * node + 1, level + 1, part[left]), (2 * node + 2, level + 1, part[~left])]
        return cls(feature, split, depth, float(max(cls._path(size), 1e-9)))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; the shorter a row's mean path, the nearer to 1."""
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for feature, split, depth in zip(self.feature, self.split, self.depth, strict=True):
            node = np.zeros(len(rows), np.int64)
            while True:
                f = feature[node]
                if (f < 0).all():
                    break
                node = np.where(f < 0, node, 2 * node + 1 + (rows[each, f] >= split[node]))
            total += depth[node]
        return 2.0 ** (-total / len(self.feature) / self.typical)


@dataclass
class QualityModel:
    """A forest (None without documents to grow it from) and the highest anomaly score that passes."""

    forest: IsolationForest | None
    limit: float

    @classmethod
    def fitted(cls, stats: DataFrame, labels: DataFrame | None, trees: int = 64, tree_rows: int = 256, most_lost: float = 0.01, seed: int = 11) -> QualityModel:
        """From statistics by document (doc_id and COUNTS) and labels (doc_id, quality 0 or 1).

        The forest grows from ``trees * tree_rows`` documents, drawn by a hash (the bound is the
        method's own: each tree needs few rows). The limit is the lowest score that at most
        ``most_lost`` of all labelled good documents exceed; without any, only the fixed rules reject.
        """
        passing = stats.where(~fails_rules())
        drawn = least_drawn(passing, F.xxhash64("doc_id", F.lit(seed)), trees * tree_rows)
        sample = _features(np.array(drawn.select(*COUNTS).collect(), np.int64).reshape(-1, len(COUNTS)))
        model = cls(IsolationForest.grown(sample, min(trees, len(sample)), seed) if len(sample) else None, 1.0)
        if labels is not None:
            good = labels.where("quality = 1").select("doc_id").distinct()
            # Scores have three digits, so this histogram has a thousand rows at most.
            bins = passing.join(good, "doc_id", "left_semi").groupBy(model.anomaly().alias("anomaly")).count().collect()
            total, above = sum(b["count"] for b in bins), 0
            for b in sorted(bins, key=lambda b: -b.anomaly):
                if above + b["count"] > most_lost * total:
                    model.limit = b.anomaly
                    break
                above += b["count"]
        return model

    def _score(self, counts: pa.Array) -> pa.Array:
        if self.forest is None:
            return pa.array(np.zeros(len(counts)))
        return pa.array(self.forest.score(_features(np.stack([c.to_numpy(zero_copy_only=False) for c in counts.flatten()], axis=1))))

    def anomaly(self) -> Column:
        """The anomaly score of a row with COUNTS."""
        return F.round(F.arrow_udf(self._score, "double")(F.struct(*COUNTS)), 3)

    def looked_at(self, text: Column | str) -> Column:
        """COUNTS of a whole text and its ``score``, as a struct.

        Both come from one function, since a task keeps a Python process for each that it calls in turn.
        """

        def look(column: pa.Array) -> pa.Array:
            counts = _count(column)
            return pa.StructArray.from_arrays([*counts.flatten(), self._score(counts)], [*COUNTS, "score"])

        return F.arrow_udf(look, f"struct<{_COUNTED},score:double>")(text)

    def passes(self) -> Column:
        """Whether a row with COUNTS and ``score`` is good."""
        return ~fails_rules() & (F.round("score", 3) <= self.limit)


def _statistics(docs: DataFrame, text: str, key: str) -> DataFrame:
    return saved(docs.select(F.col(key).alias("doc_id"), rule_statistics(text).alias("s")).select("doc_id", "s.*"), "quality")


def judged(docs: DataFrame, labels: DataFrame | None, *, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each row's key, COUNTS, ``base_failed``, ``anomaly`` (0 to 1) and ``kept``.

    Null and empty texts have no words and fail the fixed rules. Repeated rows are judged alike.
    """
    stats = _statistics(docs, text, key)
    model = QualityModel.fitted(stats, labels)
    scored = stats.withColumns({"base_failed": fails_rules(), "anomaly": model.anomaly()})
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= model.limit))


def good_documents(docs: DataFrame, labels: DataFrame | None, *, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows that are kept, with all their columns; texts are looked at again instead of being moved."""
    model = QualityModel.fitted(_statistics(docs, text, key), labels)
    looked_at = docs.select(F.struct("*").alias("row"), model.looked_at(text).alias("s")).select("row", "s.*")
    return looked_at.where(model.passes()).select("row.*")


def quality_report(docs: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Per document: the fixed rules' statistics and verdict, the final verdict and the anomaly score."""
    return judged(docs, labels).select("doc_id", *COUNTS[:5], "base_failed", "kept", "anomaly")
