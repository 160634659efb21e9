"""Finding secrets in texts: keyword prefilter, anchored patterns near hits, checksum validation.

One Aho-Corasick automaton runs over each text. It reads a folded copy in which letters are lower case
and every hexadecimal digit is a ``0``, so that a long hexadecimal run is a keyword as well. Regular
expressions are tried only where a keyword begins. Tokens that carry a checksum count only if it holds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("assign", "access", "hex")
CHECKED_KINDS = ("github", "npm")
KINDS = BASE_KINDS + CHECKED_KINDS

FOLD = bytes(48 if chr(b) in "0123456789abcdefABCDEF" else b + 32 if 65 <= b <= 90 else b for b in range(256))
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "hex": ("0" * 16,),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
PATTERNS = {
    "assign": re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I),
    "access": re.compile(rb"AKIA[A-Z0-9]+"),
    "hex": re.compile(rb"[0-9a-f]{16,}"),
    "github": re.compile(rb"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    "npm": re.compile(rb"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
REPLACEMENT = "[SECRET]"


def checksum_holds(body: bytes) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of those before."""
    value = 0
    for c in body[-6:].decode("ascii"):
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body[:-6])


def accepted(kind: str, match: re.Match[bytes]) -> bool:
    if kind == "assign":
        return len(match[1]) >= 12
    if kind == "access":
        return len(match[0]) >= 18
    return kind == "hex" or checksum_holds(match[1])


def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word.encode().translate(FOLD).decode(), (kind, len(word)))
    found.make_automaton()
    return found


def spans(text: str | None, keywords: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Secrets as (kind, start, end) in code points, end exclusive, by start and then kind.

    Matches of a kind are the leftmost that don't overlap; too short ones are dropped afterwards.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    found, ends = [], dict.fromkeys(KINDS, 0)
    for last, (kind, size) in keywords.iter(raw.translate(FOLD).decode("latin-1")):
        start = last + 1 - size
        if start >= ends[kind] and (match := PATTERNS[kind].match(raw, start)):
            ends[kind] = match.end()
            if accepted(kind, match):
                found.append((kind, start, match.end()))
    if found and not text.isascii():
        points, at, seen = {}, 0, 0
        for edge in sorted({x for _, a, b in found for x in (a, b)}):
            seen += len(raw[at:edge].decode("utf-8", "surrogatepass"))
            at, points[edge] = edge, seen
        found = [(kind, points[a], points[b]) for kind, a, b in found]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def secret_spans(text: Column) -> Column:
    """An array of (kind, start, end) for each text; empty for a null text."""

    @F.pandas_udf("array<struct<kind string, start long, end long>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        keywords = automaton()
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), x, strict=True)) for x in spans(t, keywords)] for t in texts], dtype=object)

    return scan(text)


def redact(text: str | None, keywords: ahocorasick.Automaton) -> str | None:
    """The text with each stretch of secrets replaced by a mark; null stays null."""
    kept, at = [], 0
    for _, start, end in spans(text, keywords):
        if start >= at:
            kept += [text[at:start], REPLACEMENT]
        at = max(at, end)
    return "".join([*kept, text[at:]]) if kept else text


def redacted(text: Column) -> Column:
    """Each text without its secrets."""

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        keywords = automaton()
        for texts in batches:
            yield pd.Series([redact(t, keywords) for t in texts], dtype=object)

    return clean(text)


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def scanned_documents(documents: DataFrame) -> DataFrame:
    """Secrets of every whole text: counts of the base kinds, a digest of their spans, and all spans.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256, spans. Repeated rows stay; a null text has
    no secrets, and its digest is that of the empty string.
    """
    found = documents.select("doc_id", secret_spans(F.col("text")).alias("found"))
    of_kind = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    base = F.filter("found", lambda x: x["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(F.encode(listed(base), "UTF-8"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
