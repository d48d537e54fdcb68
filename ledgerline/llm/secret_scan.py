"""Secrets in documents: fixed patterns, and values that look like hard-to-guess passwords."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Mapping
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.guess_cost import LONGEST_WORD, guess_cost, word_costs

KINDS = ("assign", "access", "hex", "password")
MASK = "[secret]"
SPANS = "array<struct<kind:string,start:int,end:int>>"
# Powers of ten of guesses from which a value after a credential word counts as a secret.
HARD_TO_GUESS = 11.0
# A word is common if it stands in this share of the documents, and in so many at least. The list
# then has at most 1,000 times as many words as a document has different ones on average.
COMMON_SHARE = 0.001
COMMON_DOCS = 5

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ASSIGN = re.compile(r"(?ai:password|passwd|secret|token|api_?key)" + _VALUE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Words that announce a credential, with values that may hold any visible character. They may end a
# longer name, as in DB_PASSWORD or authToken.
_CONTEXT = re.compile(
    r"(?ai:(?:password|passwd|passphrase|passcode|pass|pwd|secret|token|credentials?|auth|api_?key|access_?key|private_?key))"
    r"""["']?\x20*[:=]\x20*(?:"([^"\n]{6,}+)"|'([^'\n]{6,}+)'|([^\s"',;]{6,}+))"""
)

# The same values for Spark's regular expressions, short ones included.
_CREDENTIAL_VALUE = (
    r"(?i)(?:password|passwd|passphrase|passcode|pass|pwd|secret|token|credentials?|auth|api_?key|access_?key|private_?key)"
    r"""["']?\x20*[:=]\x20*(?:"[^"\n]*+"|'[^'\n]*+'|[^\s"',;]++)"""
)


def common_words(docs: DataFrame, text_col: str = "text") -> Broadcast:
    """Guessing costs of the words that are common in the documents, sent to every executor.

    Values after a credential word are not counted: a secret that was copied often is no word.
    """
    text = F.regexp_replace(F.coalesce(text_col, F.lit("")), _CREDENTIAL_VALUE, " ")
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))
    least = max(COMMON_DOCS, COMMON_SHARE * docs.count())
    found = (
        docs.select(F.explode(words).alias("word"))
        .where(F.col("word").rlike(rf"^\p{{L}}{{3,{LONGEST_WORD}}}$"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= least)
    )
    ranked = sorted(found.collect(), key=lambda r: (-r.n, r.word))
    return docs.sparkSession.sparkContext.broadcast(word_costs(r.word for r in ranked))


def find_secrets(text: str, words: Mapping[str, float] | None = None) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` of a text's secrets, by start and kind.

    ``assign``: a credential word with a value of at least 12 characters; ``access``: access key
    ids of at least 18 characters; ``hex``: at least 16 lower-case hexadecimal digits;
    ``password``: values after a credential word that take many guesses, unless one of the other
    spans covers the whole value.
    """
    cost = guess_cost if words is None else partial(guess_cost, words=words)
    found = [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    if ":" in text or "=" in text:
        assigned = [m.span() for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
        found += [("assign", *span) for span in assigned]
        known = sorted((start, end) for _, start, end in found)
        starts = [start for start, _ in known]
        reached = [0, *accumulate((end for _, end in known), max)]
        for m in _CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            covered = reached[bisect_right(starts, start)] >= end
            if not covered and cost(text[start:end]) >= HARD_TO_GUESS:
                found.append(("password", start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def mask_secrets(text: str, words: Mapping[str, float] | None = None) -> str:
    """The text with every secret replaced by ``MASK``; overlapping spans become one."""
    out, done = [], 0
    for _, start, end in find_secrets(text, words):
        if start >= done:
            out += [text[done:start], MASK]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def secret_spans(text: Column, words: Broadcast) -> Column:
    """Secrets of a text as an array of ``(kind, start, end)``: code points from 0, end exclusive.
    A null or empty text has none. ``words`` comes from ``common_words``."""

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        rows = ([dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t.as_py() or "", words.value)] for t in texts)
        return pa.array(list(rows), pa.list_(kind))

    return spans(text)


def masked(text: Column, words: Broadcast) -> Column:
    """A text without its secrets; null stays null."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([mask_secrets(t.as_py(), words.value) if t.is_valid else None for t in texts], pa.string())

    return clean(text)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
