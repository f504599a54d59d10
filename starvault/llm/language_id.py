"""Language identification in two steps: the language family, then the language within it.

A text is described by how often it has each (hashed) sequence of one to three letters and each
whole word. Linear support vector machines, one for every two families, vote on the family;
then those for every two languages of that family vote on the language, so that close
relatives are told apart by what sets just those two apart.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from starvault.llm.words import PUNCTUATION, Hasher, mixed, texts

# Families by ISO 639-1 code; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es pt it ro ca gl oc la",
    "slavic": "ru uk be pl cs sk bg mk sr hr bs sl",
    "indic": "hi ur bn pa gu mr ne",
    "turkic": "tr az kk uz ky tk",
    "uralic": "fi et hu",
    "semitic": "ar he mt am",
}
UNDETERMINED = "und"
_BITS = 14
_FEATURES = 1 << _BITS
_GRAMS = 3  # letters (bytes) in the longest sequence


def family_of(language: str) -> str:
    code = language.lower().replace("_", "-").split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), language)


def _codes(batch) -> tuple[np.ndarray, np.ndarray]:
    """Every feature of some texts with the byte at which it stands, sequences by length, then words."""
    batch = batch.lower()
    data = np.where(PUNCTUATION[batch.data], 0x20, batch.data).astype(np.uint32)
    inside = data != 0x20
    codes, places = [], []
    rolling = data
    for size in range(1, _GRAMS + 1):
        if size > 1:
            rolling = (rolling[:-1] << np.uint32(8)) | data[size - 1 :]
        # Sequences may begin or end at a word's edge, which counts as a letter.
        use = inside[: len(rolling)] if size == 1 else inside[: len(rolling)] | inside[size - 1 :]
        at = np.flatnonzero(use)
        codes.append(((rolling[at] * np.uint32(0x9E3779B1) + np.uint32(size * 0x85EBCA6B % (1 << 32))) >> np.uint32(32 - _BITS)).astype(np.int32))
        places.append(at)
    starts, ends, _ = batch.words(PUNCTUATION)
    codes.append((mixed(Hasher(batch.data).spans(starts, ends), 41) >> np.uint64(64 - _BITS)).astype(np.int32))
    places.append(starts)
    return codes, places


def _sums(batch, weights: np.ndarray) -> np.ndarray:
    """For each text and column of ``weights``, the mean weight of the text's features."""
    total, size = np.zeros((len(batch), weights.shape[1])), np.zeros(len(batch))
    for codes, places in zip(*_codes(batch), strict=True):
        owner = np.searchsorted(places, batch.offsets)
        size += np.diff(owner)
        for k in range(weights.shape[1]):
            sums = np.concatenate([[0], np.cumsum(weights[codes, k])])
            total[:, k] += sums[owner[1:]] - sums[owner[:-1]]
    return total / np.maximum(size, 1)[:, None]


def _frequencies(column: pa.Array) -> pa.Array:
    """Each text's distinct features and their shares."""
    ids, shares, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.float32)], [np.zeros(1, np.int64)]
    for batch in texts(column):
        codes, places = _codes(batch)
        owner = np.concatenate([np.searchsorted(batch.offsets, p, "right") - 1 for p in places])
        keys, counts = np.unique(owner.astype(np.int64) << _BITS | np.concatenate(codes), return_counts=True)
        text = keys >> _BITS
        ids.append((keys & (_FEATURES - 1)).astype(np.int32))
        shares.append((counts / np.bincount(owner, minlength=len(batch))[text]).astype(np.float32))
        sizes.append(np.bincount(text, minlength=len(batch)))
    features = pa.StructArray.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(shares))], ["id", "share"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), features)


@dataclass
class SparseRows:
    """Rows of features: row ``i`` has ``values`` at the columns ``ids`` from ``first[i]`` to ``first[i + 1]``."""

    ids: np.ndarray
    values: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def taken(self, rows: np.ndarray) -> SparseRows:
        size = np.diff(self.first)[rows]
        ends = np.cumsum(size)
        at = np.arange(int(size.sum())) + np.repeat(self.first[rows] - (ends - size), size)
        return SparseRows(self.ids[at], self.values[at], np.r_[0, ends])

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(self.values * weights[self.ids])]
        return sums[self.first[1:]] - sums[self.first[:-1]]

    def summed(self, of_row: np.ndarray) -> np.ndarray:
        """The rows' sum, each multiplied by its number."""
        return np.bincount(self.ids, self.values * np.repeat(of_row, np.diff(self.first)), _FEATURES)


def _separator(rows: SparseRows, side: np.ndarray, loss: float = 1e-4, steps: int = 80) -> tuple[np.ndarray, float]:
    """A linear support vector machine (squared hinge): a weight for each feature and a constant.

    ``side`` is 1 or -1; both sides weigh the same, however many rows they have. Accelerated
    gradient steps, each as long as the rows' spread allows.
    """
    share = np.where(side > 0, 0.5 / max((side > 0).sum(), 1), 0.5 / max((side < 0).sum(), 1))
    back = lambda v: np.r_[rows.summed(v), v.sum()]
    forth = lambda w: rows.times(w[:-1]) + w[-1]
    vector = np.ones(_FEATURES + 1)
    for _ in range(10):
        vector = back(share * forth(vector))
        steepest = float(np.linalg.norm(vector))
        vector /= max(steepest, 1e-12)
    pace, weights, ahead, t = 1 / (2.2 * steepest + loss), np.zeros(_FEATURES + 1), np.zeros(_FEATURES + 1), 1.0
    for _ in range(steps):
        short = np.maximum(1 - side * forth(ahead), 0)
        step = ahead - pace * (loss * ahead - 2 * back(share * side * short))
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, weights, t = step + (t - 1) / t_next * (step - weights), step, t_next
    return weights[:-1], float(weights[-1])


@dataclass
class LanguageModel:
    """Languages by family, and a column of weights for every two families and every two languages of one family."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    constants: np.ndarray

    @classmethod
    def fitted(cls, docs: DataFrame, *, text: str = "text", language: str = "lang", rows_per_language: int = 400) -> LanguageModel:
        """From rows with a text and a language; at most ``rows_per_language`` of each, drawn by a hash of the text.

        The driver holds the sample's features, some kilobytes a text, and learns from them. Rows
        without a text or language teach nothing, repeated texts count once.
        """
        known = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(F.col(text).alias("text"), F.col(language).alias("lang"))
        draw = F.xxhash64("text", F.lit(17))
        sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
        # About twice the bound passes a hash limit first, so that few rows are moved and sorted.
        limit = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(min(1.0, 2 * rows_per_language / n))) for lang, n in sizes.items()], F.lit(1.0))
        drawn = known.where(F.pmod(draw, F.lit(1 << 20)) < limit * (1 << 20)).withColumn("draw", draw) if sizes else known.withColumn("draw", draw)
        features = drawn.select("lang", "draw", F.arrow_udf(_frequencies, "array<struct<id:int,share:float>>")("text").alias("f")).dropDuplicates(["lang", "draw"])
        nth = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        sample = features.withColumn("nth", nth).where(F.col("nth") <= rows_per_language).orderBy("lang", "draw").select("lang", "f").toArrow()
        return cls.learned(sample["f"].combine_chunks(), sample["lang"].to_pylist())

    @classmethod
    def learned(cls, features: pa.Array, languages: list[str]) -> LanguageModel:
        """From texts' features and their languages."""
        features = pa.concat_arrays(features.chunks) if isinstance(features, pa.ChunkedArray) else features
        flat = features.flatten()
        rows = SparseRows(flat.field(0).to_numpy(), flat.field(1).to_numpy().astype(float), np.r_[0, np.cumsum(features.value_lengths().to_numpy())])
        names = np.array(languages, str)
        families: dict[str, list[str]] = {}
        for lang in sorted(set(names.tolist())):
            families.setdefault(family_of(lang), []).append(lang)
        # Frequent features would drown the others, so each is measured by its usual share.
        scale = 1 / np.sqrt(rows.summed(np.ones(len(rows))) / max(len(rows), 1) + 1e-5)
        rows.values *= scale[rows.ids]
        kin = np.array([family_of(n) for n in names.tolist()])
        pairs, weights, constants = [], [], []
        groups = [(sorted(families), kin), *((group, names) for group in families.values())]
        for members, of in groups:
            for a, b in combinations(members, 2):
                use = np.flatnonzero((of == a) | (of == b))
                found, constant = _separator(rows.taken(use), np.where(of[use] == a, 1.0, -1.0))
                pairs.append((a, b))
                weights.append(found * scale)
                constants.append(constant)
        return cls(families, pairs, np.array(weights).reshape(-1, _FEATURES).T.copy(), np.array(constants))

    def _winner(self, members: list[str], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``members`` wins most of its duels (ties: by margin), and how surely."""
        points = np.zeros((len(margins), len(members)))
        for k, (a, b) in enumerate(self.pairs):
            if a in members and b in members:
                sure = 1 / (1 + np.exp(-np.clip(4 * margins[:, k], -40, 40)))
                points[:, members.index(a)] += (margins[:, k] > 0) + sure / len(members)
                points[:, members.index(b)] += (margins[:, k] <= 0) + (1 - sure) / len(members)
        best = points.argmax(1)
        least = np.ones(len(margins))
        for k, (a, b) in enumerate(self.pairs):
            if a in members and b in members:
                sure = 1 / (1 + np.exp(-np.clip(4 * margins[:, k], -40, 40)))
                least = np.where(best == members.index(a), np.minimum(least, sure), np.where(best == members.index(b), np.minimum(least, 1 - sure), least))
        return best, least

    def identified(self, text: Column | str) -> Column:
        """``lang`` and ``score`` (0 to 1) of a text with letters; see :func:`with_language` for others."""

        def judge(column: pa.Array) -> pa.Array:
            margins = np.concatenate([np.zeros((0, len(self.pairs))), *(_sums(b, self.weights) for b in texts(column))]) + self.constants
            names = sorted(self.families)
            family, sure = self._winner(names, margins)
            lang, score = np.full(len(margins), UNDETERMINED, object), np.zeros(len(margins))
            for k, name in enumerate(names):
                here = np.flatnonzero(family == k)
                which, surer = self._winner(self.families[name], margins[here])
                lang[here], score[here] = np.array(self.families[name], object)[which], sure[here] * surer
            return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang", "score"])

        return F.arrow_udf(judge, "struct<lang:string,score:double>")(text)


def with_language(docs: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """All rows and columns with ``lang_pred`` and ``score``.

    A null text, one without any letter, and every text if the model has learned no language,
    is ``und`` with score 0.
    """
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.families))
    found = docs.withColumn("_found", model.identified(text) if model.families else F.lit(None).cast("struct<lang:string,score:double>"))
    return found.withColumns({
        "lang_pred": F.when(letters, F.col("_found.lang")).otherwise(UNDETERMINED),
        "score": F.when(letters, F.col("_found.score")).otherwise(0.0),
    }).drop("_found")


def held_out(key: Column | str) -> Column:
    """The fifth of keys whose languages are kept for measuring."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def language_report(docs: DataFrame) -> DataFrame:
    """The language of every document, learned without the held-out fifth."""
    model = LanguageModel.fitted(docs.where(~held_out("doc_id")))
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
