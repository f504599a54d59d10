"""Toxicity scores from weak supervision.

Several voters look at a text: lists of insults, and lists of words and word beginnings that
labelled toxic texts have in common. A generative label model estimates from the voters'
agreements alone how often each is right, and how far voters repeat each other, and turns
votes into the probability that a text is toxic. A linear classifier learns those
probabilities from the words themselves and scores every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starvault.llm.frames import saved
from starvault.llm.words import PUNCTUATION, Hasher, mixed, texts

# Insults in English, French, German and Spanish.
INSULTS = (
    "idiot moron stupid dumb loser clown trash garbage scum pathetic worthless disgusting retard imbecile bastard asshole "
    "idiote imbécile crétin débile abruti ordure connard salaud minable dégoûtant "
    "trottel dummkopf blödmann arschloch abschaum wertlos erbärmlich widerlich versager "
    "idiota imbécil estúpido basura escoria patético inútil asqueroso payaso"
).split()
BEGINNINGS = (3, 4, 5, 6)  # bytes of a word's beginning that make a feature
_BITS = 22
_WHOLE = len(BEGINNINGS)  # the kind of feature after the beginnings
_WORD_LISTS = 3  # voters among which the whole words are dealt
VOTERS = _WHOLE + _WORD_LISTS + 2  # beginnings by length, lists of whole words, one insult, two insults or more


def _features(column: pa.Array, wanted: np.ndarray | None = None) -> pa.Array:
    """The distinct features of each text: hashed words and beginnings, their kind in the lowest three bits."""
    parts: list[np.ndarray] = []
    sizes: list[np.ndarray] = []
    for batch in texts(column):
        batch = batch.lower()
        starts, ends, first = batch.words(PUNCTUATION)
        owner, hashes, found = np.repeat(np.arange(len(batch)), np.diff(first)), Hasher(batch.data), []
        for kind in range(_WHOLE + 1):
            stops = ends if kind == _WHOLE else np.minimum(starts + BEGINNINGS[kind], ends)
            code = (mixed(hashes.spans(starts, stops), kind) >> np.uint64(64 - _BITS)).astype(np.int64) * 8 + kind
            use = ends - starts > (0 if kind == _WHOLE else BEGINNINGS[kind])
            if wanted is not None:
                use &= wanted[code]
            found.append(owner[use] << (_BITS + 3) | code[use])
        distinct = np.unique(np.concatenate(found))
        parts.append((distinct & ((1 << (_BITS + 3)) - 1)).astype(np.int32))
        sizes.append(np.bincount(distinct >> (_BITS + 3), minlength=len(batch)))
    ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes) if sizes else [])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int32)))


def features(text: Column | str, wanted: np.ndarray | None = None) -> Column:
    """Ids of a text's features, or of those in ``wanted``; none for a null or empty text."""

    def find(column: pa.Array) -> pa.Array:
        if wanted is None:
            return _features(column)
        table = np.zeros(1 << (_BITS + 3), bool)
        table[wanted] = True
        return _features(column, table)

    return F.arrow_udf(find, "array<int>")(text)


def insult_features() -> np.ndarray:
    """The whole-word features of the insults."""
    ids = _features(pa.array(INSULTS)).flatten().to_numpy()
    return np.unique(ids[ids & 7 == _WHOLE])


@dataclass
class LabelModel:
    """How often each voter fires on toxic and on other texts, and what its vote is worth."""

    prior: float
    hit: np.ndarray
    false: np.ndarray
    worth: np.ndarray

    @classmethod
    def fitted(cls, votes: np.ndarray, counts: np.ndarray, rounds: int = 60) -> LabelModel:
        """Expectation-maximisation over the distinct vote patterns and how many texts have each.

        Voters that fire together on toxic texts beyond chance share one vote's worth.
        """
        given, votes = votes, cls._with_silence(votes)
        m = votes.shape[1]
        model = cls(0.1, np.r_[np.full(m - 1, 0.6), 0.05], np.r_[np.full(m - 1, 0.01), 0.9], np.full(m, 0.5))
        for _ in range(rounds):
            toxic = model.posterior(given) * counts
            other = counts - toxic
            hit = (toxic @ votes + 0.5) / (toxic.sum() + 1)
            false = (other @ votes + 0.01) / (other.sum() + 1)
            spread = (votes - hit) * np.sqrt(toxic / max(toxic.sum(), 1e-9))[:, None]
            joint = spread.T @ spread
            scale = np.sqrt(np.maximum(np.diag(joint), 1e-9))
            worth = 1 / np.maximum(np.clip(joint / np.outer(scale, scale), 0, 1).sum(1), 1)
            model = cls(float(np.clip(toxic.sum() / max(counts.sum(), 1), 1e-4, 0.5)), np.clip(hit, 0.02, 0.98), np.clip(false, 1e-4, 0.99), worth)
        return model

    @staticmethod
    def _with_silence(votes: np.ndarray) -> np.ndarray:
        """A voter that finds nothing abstains; that none finds anything is evidence of its own."""
        return np.column_stack([votes, votes.sum(1) == 0]).astype(float)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability that a text with these votes is toxic."""
        evidence = self._with_silence(votes) @ (self.worth * np.log(self.hit / self.false))
        return 1 / (1 + np.exp(-(np.log(self.prior / (1 - self.prior)) + evidence)))


def votes_of(marks: list[np.ndarray], insults: np.ndarray) -> np.ndarray:
    """A row of 0 and 1 for each text: which voters find something among its features."""
    out = np.zeros((len(marks), VOTERS))
    for row, ids in zip(out, marks, strict=True):
        named = np.isin(ids, insults)
        kind, dealt = ids[~named] & 7, (ids[~named] >> 3) % _WORD_LISTS
        row[np.where(kind == _WHOLE, _WHOLE + dealt, kind)] = 1
        row[-2], row[-1] = named.sum() > 0, named.sum() > 1
    return out


def _classifier(rows: list[np.ndarray], target: np.ndarray, wanted: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on which of the ``wanted`` features a text has; a weight for each and a constant."""
    size = np.array([len(r) for r in rows], np.int64)
    column, owner = np.searchsorted(wanted, np.concatenate([*rows, np.zeros(0, np.int32)])), np.repeat(np.arange(len(rows)), size)
    weights, constant = np.zeros(len(wanted)), -3.0
    # Each step is as long as the features that a text has at once allow.
    pace = 4 / np.maximum(np.bincount(column, size[owner].astype(float), len(wanted)), 1)
    for _ in range(steps):
        score = 1 / (1 + np.exp(-np.clip(np.bincount(owner, weights[column], len(rows)) + constant, -50, 50)))
        off = score - target
        weights -= pace * np.bincount(column, off[owner], len(wanted))
        constant -= off.sum() / max(len(rows), 1)
    return weights, constant


def toxicity(docs: DataFrame, labels: DataFrame, *, text: str = "text", key: str = "doc_id", fit_rows: int = 6000, most_features: int = 3000) -> DataFrame:
    """Each row's key and ``score``, from 0 to 1; a null or empty text has the score of a text without any sign.

    ``labels`` (key, toxic 0 or 1) is used to choose the voters' words only: from at most
    ``fit_rows`` toxic and as many other labelled texts, drawn by a hash of the key, the
    ``most_features`` features that set toxic texts apart best. The label model covers every
    document; the classifier learns from at most ``2 * fit_rows`` documents.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    known = labels.where("toxic is not null").groupBy(F.col(key).alias("doc_id")).agg(F.max("toxic").alias("toxic"))
    drawn = F.xxhash64("doc_id", F.lit(5))
    pick = lambda toxic: rows.join(known.where(F.col("toxic") == toxic).orderBy(drawn).limit(fit_rows), "doc_id")
    once = pick(1).unionByName(pick(0)).dropDuplicates(["toxic", "text"])  # copies say nothing new
    chosen = saved(once.select("toxic", features("text").alias("ids")), "toxicity-labelled")
    sizes = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    shares = chosen.select("toxic", F.explode("ids").alias("id")).groupBy("id").agg(*[(F.count_if(F.col("toxic") == t) / max(sizes.get(t, 0), 1)).alias(f"in_{t}") for t in (0, 1)])
    telling = shares.where("in_1 >= 0.015 and in_1 > 20 * in_0").orderBy(F.desc(F.col("in_1") - F.col("in_0")), "id").limit(most_features)
    insults = insult_features()
    wanted = np.union1d(np.array([r["id"] for r in telling.select("id").collect()], np.int64), insults)

    marked = saved(rows.select("doc_id", features("text", wanted).alias("ids")), "toxicity-marks")
    as_votes = F.arrow_udf(lambda ids: pa.array((votes_of([np.asarray(x, np.int64) for x in ids.to_pylist()], insults) @ (1 << np.arange(VOTERS))).astype(np.int32)), "int")
    patterns = marked.select(as_votes("ids").alias("votes")).groupBy("votes").count().collect()  # 2 ** VOTERS at most
    bits = lambda numbers: (np.array(numbers, np.int64).reshape(-1, 1) >> np.arange(VOTERS)) & 1
    model = LabelModel.fitted(bits([r["votes"] for r in patterns]), np.array([r["count"] for r in patterns], float))

    # Half of the classifier's texts have some sign, half are any.
    some = [marked.where(c).orderBy(drawn).limit(fit_rows).select("ids").collect() for c in (F.size("ids") > 0, F.lit(True))]
    sample = [np.array(r["ids"], np.int64) for part in some for r in part]
    weights, constant = _classifier(sample, model.posterior(votes_of(sample, insults)), wanted)

    def score(column: pa.Array) -> pa.Array:
        owner = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))
        total = np.bincount(owner, weights[np.searchsorted(wanted, column.flatten().to_numpy(zero_copy_only=False))], len(column)) + constant
        return pa.array(1 / (1 + np.exp(-np.clip(total, -50, 50))))

    return marked.select("doc_id", F.arrow_udf(score, "double")("ids").alias("score"))


def held_out(key: Column | str) -> Column:
    """The quarter of keys whose labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Scores of all documents, learned without the labels of the held-out quarter."""
    scored = toxicity(docs, labels.where(~held_out("doc_id")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
