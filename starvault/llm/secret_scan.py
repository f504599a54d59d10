"""Secret scan with a trigram inverted index.

Each rule's regular expression is turned into a Boolean query over the trigrams that every
match must contain. A batch of documents is indexed by those trigrams (postings: trigram to
documents), the postings are intersected and united as the query says, and the regular
expression runs only on the documents that remain. A rule whose matches need no particular
trigram, such as a run of hexadecimal digits, scans every document. Postings are kept with
their documents' batch, so neither texts nor postings are shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starvault.llm.words import Texts, texts

_parse = re._parser.parse
_WIDEST = 64  # alternatives followed while literals are joined; beyond it a part asks for nothing


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),  # a run of 24 or more starts where the whole run does
)
# Formats that token issuers publish.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("hub_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
)
ALL_RULES = BASE_RULES + MORE_RULES

#: All of these must hold; each holds if the text has every trigram of one of its sets.
Query = list[set[frozenset[bytes]]]


def trigram_query(pattern: str) -> Query:
    """What the trigrams of a lower-cased text must satisfy for ``pattern`` to match in it."""
    query: Query = []

    def close(strings: set[str]) -> None:
        raw = {s.encode() for s in strings}
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in raw}
        if frozenset() not in sets:
            query.append({s for s in sets if not any(other < s for other in sets)})

    def literals(items) -> set[str] | None:
        """All strings that ``items`` match, if they are few."""
        found = {""}
        for op, value in items:
            more = choices(str(op), value)
            if more is None or len(found) * len(more) > _WIDEST:
                return None
            found = {a + b for a in found for b in more}
        return found

    def choices(op: str, value) -> set[str] | None:
        if op == "LITERAL":
            return {chr(value).lower()} if value < 128 else None
        if op == "IN" and all(str(o) == "LITERAL" and v < 128 for o, v in value):
            return {chr(v).lower() for _, v in value}
        if op == "SUBPATTERN":
            return literals(value[3])
        if op == "BRANCH":
            parts = [literals(x) for x in value[1]]
            return None if None in parts else set().union(*parts)
        if op == "MAX_REPEAT" and value[1] <= 4:
            one = literals(value[2])
            return None if one is None else set().union(*(reduce(lambda a, _: {x + y for x in a for y in one}, range(n), {""}) for n in range(value[0], value[1] + 1)))
        return None

    def walk(items, open_: set[str]) -> set[str]:
        for op, value in items:
            name, more = str(op), choices(str(op), value)
            if more is not None and len(open_) * len(more) <= _WIDEST:
                open_ = {a + b for a in open_ for b in more}
            elif name == "SUBPATTERN":
                open_ = walk(value[3], open_)
            else:
                close(open_)
                open_ = {""}
                if name == "MAX_REPEAT" and value[0]:
                    close(walk(value[2], {""}))
        return open_

    close(walk(_parse(pattern), {""}))
    return query


class TrigramIndex:
    """Postings of the trigrams that some rules ask for, over one slice of documents."""

    def __init__(self, batch: Texts, wanted: np.ndarray, grams: list[bytes]):
        data = batch.lower().data.astype(np.uint32)
        codes = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:] if len(data) > 2 else data[:0]
        at = np.flatnonzero(wanted[codes])
        owner = np.searchsorted(batch.offsets, at, "right") - 1
        whole = at + 3 <= batch.offsets[owner + 1]
        at, owner = at[whole], owner[whole]
        which = wanted[codes[at]]
        self.size, self.postings = len(batch), {g: np.unique(owner[which == k]) for k, g in enumerate(grams, 1)}

    def candidates(self, query: Query) -> np.ndarray:
        """The documents that satisfy the query, in order."""
        found = np.arange(self.size)
        for clause in query:
            any_of = [reduce(np.intersect1d, [self.postings[g] for g in sorted(s)]) for s in clause]
            found = np.intersect1d(found, reduce(np.union1d, any_of))
        return found


SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def secret_spans(text: Column | str, rules: tuple[Rule, ...] = ALL_RULES) -> Column:
    """The secrets in a text: kind, start and end (code points, end exclusive), by start.

    A rule's matches are leftmost and don't overlap; of equal starts the rule listed first
    comes first. A null or empty text has none.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    grams = sorted({g for q in queries for clause in q for s in clause for g in s})

    @F.arrow_udf(SPANS)
    def find(column: pa.Array) -> pa.Array:
        wanted = np.zeros(1 << 24, np.uint8 if len(grams) < 256 else np.uint16)
        for k, g in enumerate(grams, 1):
            wanted[int.from_bytes(g)] = k
        compiled = [re.compile(r.pattern) for r in rules]
        found: list[list[tuple[int, int, int]]] = []
        low = 0
        for batch in texts(column):
            index = TrigramIndex(batch, wanted, grams)
            here = column.slice(low, len(batch)).to_pylist()
            out: list[list[tuple[int, int, int]]] = [[] for _ in here]
            for k, (rule, query, search) in enumerate(zip(rules, queries, compiled, strict=True)):
                for i in index.candidates(query):
                    out[i] += [(m.start(), k, m.end()) for m in search.finditer(here[i] or "") if len(m[rule.group]) >= rule.least]
            found += out
            low += len(batch)
        return pa.array([[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(x)] for x in found], pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return find(text)


def redacted(text: Column | str, spans: Column | str, mask: str = "[secret]") -> Column:
    """The text with each stretch that spans cover replaced by ``mask``; a null text stays null."""

    @F.arrow_udf("string")
    def cut(column: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for value, cuts in zip(column.to_pylist(), found.to_pylist(), strict=True):
            parts, at = [], 0
            for span in cuts or []:
                if span["start"] >= at:
                    parts += [value[at : span["start"]], mask]
                at = max(at, span["end"])
            out.append("".join([*parts, value[at:]]) if parts else value)
        return pa.array(out, pa.string())

    return cut(text, spans)


def without_secrets(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """All rows and columns, secrets masked in ``text``; ``length``, if there is one, follows the new text."""
    out = docs.withColumn(text, redacted(text, secret_spans(text)))
    return out.withColumn(length, F.length(text).cast(docs.schema[length].dataType)) if length in docs.columns else out


def secret_report(docs: DataFrame, rules: tuple[Rule, ...] = ALL_RULES) -> DataFrame:
    """Per document: matches of each base kind, a digest of the base spans, and all spans as text."""
    named = {r.kind for r in BASE_RULES}
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*named))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", secret_spans("text", rules).alias("spans")).select(
        "doc_id", *(count(r.kind) for r in BASE_RULES), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
