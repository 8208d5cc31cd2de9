"""Secret scan with multipart credential linking.

Strong patterns are reported by themselves: a value assigned to a telling
name, an access key, a long run of hexadecimal digits.  Weak ones (a user
name, a random-looking string, an endpoint) mean little alone, so they are
reported only where a scope holds all three parts of a credential: an
identifier, a secret and an endpoint, each within ``SCOPE`` characters of the
secret.  Every identifier and endpoint in the scope is reported.  The parts are
sorted by position and joined as intervals by a sweep, in time linear in the
text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.llm.common import map_batches
from pumpline.tables import read_table

SCOPE = 200
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
#: A run of digits or capitals is taken whole, so asking for the least length at once finds the same matches.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
WEAK_IDENTIFIER = re.compile(r"\b(?:user(?:name)?|login|account|client_?id)[\"']?\x20*[:=]\x20*[\"']?[\w.@-]{3,}"
                             r"|\b(?:AKIA|ASIA)[A-Z0-9]{8,}", re.ASCII | re.IGNORECASE)
WEAK_SECRET = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[A-Z0-9+/_=-]*[a-z])(?=[a-z0-9+/_=-]*[A-Z])"
                         r"[A-Za-z0-9+/_=-]{20,}", re.ASCII)
ENDPOINT = re.compile(r"\b(?:https?|ftp|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]+"
                      r"|\b(?:host|server|endpoint)[\"']?\x20*[:=]\x20*[\"']?[\w.:-]{4,}", re.ASCII | re.IGNORECASE)

Span = tuple[int, int, int]


def base_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of the patterns that count by themselves, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def linked_spans(text: str, scope: int = SCOPE) -> list[Span]:
    """Weak parts of credentials whose complementary parts lie in the same scope, in order."""
    if not (endpoints := [(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)]):
        return []
    if not (identifiers := [(m.start(), 3, m.end()) for m in WEAK_IDENTIFIER.finditer(text)]):
        return []
    kept, firsts = set(), [0, 0]
    for m in WEAK_SECRET.finditer(text):
        near = []
        for side, parts in enumerate((identifiers, endpoints)):
            # Parts and secrets both come in order, so what ends before this scope is out of all later ones too.
            while firsts[side] < len(parts) and parts[firsts[side]][2] < m.start() - scope:
                firsts[side] += 1
            near.append(_within(parts, firsts[side], m.start(), m.end(), scope))
        if all(near):
            kept.update([(m.start(), 4, m.end()), *near[0], *near[1]])
    return sorted(kept)


def _within(parts: list[Span], first: int, start: int, end: int, scope: int) -> list[Span]:
    """All parts from ``first`` on that begin in a secret's scope and don't overlap the secret."""
    last = bisect_right(parts, (end + scope, len(KINDS)))
    return [p for p in parts[first:last] if p[2] <= start or p[0] >= end]


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redacted(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """``text`` with every reported span, or run of overlapping spans, replaced by ``mark``."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            few = batch.slice(at, 1000)
            rows = []
            for text in few.column("text").to_pylist():
                base = base_spans(text or "")
                spans = sorted({*base, *linked_spans(text or "")})
                rows.append((*(sum(kind == k for _, kind, _ in base) for k in range(3)),
                             sha256(joined(base).encode()).hexdigest(), joined(spans),
                             redacted(text, spans) if spans else text))
            columns = zip(*rows, strict=True)
            kinds = [pa.int64()] * 3 + [pa.string()] * 3
            yield pa.RecordBatch.from_arrays(
                [few.column("row"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["row", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "clean_text"])


def scan_secrets(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The secrets of every text, and the text without them.

    ``keep`` names the columns to carry along (``doc_id`` by default).  Added
    are ``n_assign``, ``n_access`` and ``n_hex``; ``spans``, all findings as
    ``kind:start:end`` in order of start, in code points with the end
    excluded; ``base_sha256``, the hash of the same list without linked
    parts; and ``clean_text``, where each finding is replaced by ``[secret]``.
    A null text counts as empty and stays null; repeated rows are scanned
    alike; an empty table gives an empty result.
    """
    row = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep or ["doc_id"]]).alias("row"), "text")
    schema = (f"row {row.schema['row'].dataType.simpleString()}, n_assign long, n_access long, n_hex long, "
              "base_sha256 string, spans string, clean_text string")
    return map_batches(row, _scan, schema).select("row.*", "n_assign", "n_access", "n_hex", "base_sha256", "spans",
                                                  "clean_text")


def run_scan_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a checksum of the strong ones."""
    return scan_secrets(read_table(spark, tables, "documents")).drop("clean_text")
