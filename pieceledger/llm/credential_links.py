"""Secret scanning with multipart credentials.

A credential often has several parts: an access identifier, a secret and an
endpoint.  Strong parts are reported wherever they stand.  Weak candidates
(short passwords, bare 40-character keys, key-like identifiers, host names)
are common in clean text, so they are reported only when a part that completes
them stands in the same scope: the same block of lines (no empty line between)
and at most ``REACH`` characters away.  Both sides are sorted by position and
joined by interval, so a text with thousands of parts costs no pairs.

Scopes never cross texts, so each text is handled where it lies, without a
shuffle.  A null text counts as empty and has no parts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from pieceledger.llm.stored import with_fields

REACH = 400

# In ASCII mode, ignoring case touches A to Z alone.
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")  # a longest run of 16 or more; shorter runs never match
KEY = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
IDENTIFIER = re.compile(r"""(?ai:\b(?:access_?key_?id|client_?id|user(?:name)?|login))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.@-]{3,})""")
ENDPOINT = re.compile(r"""\b(?:https?|s3|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""")
SCOPE_BREAK = re.compile(r"\n[ \t\r]*\n")

KINDS = ("assign", "access", "hex", "secret", "identifier", "endpoint")


class Part(NamedTuple):
    start: int
    end: int
    kind: str


def _strong(text: str) -> list[Part]:
    found = [Part(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [Part(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [Part(*m.span(), "hex") for m in HEX.finditer(text)]


def _weak(text: str) -> list[Part]:
    found = [Part(*m.span(), "secret") for m in ASSIGN.finditer(text) if 4 <= len(m[2]) < 12]
    found += [Part(*m.span(), "secret") for m in KEY.finditer(text) if not m[0].isalpha()]
    found += [Part(*m.span(), "identifier") for m in ACCESS.finditer(text) if 8 <= len(m[0]) < 18]
    found += [Part(*m.span(1), "identifier") for m in IDENTIFIER.finditer(text)]
    return found + [Part(*m.span(), "endpoint") for m in ENDPOINT.finditer(text)]


#: What completes a weak part.  An endpoint alone never completes another endpoint.
COMPLEMENTS = {
    "secret": ("access", "identifier", "endpoint"),
    "identifier": ("secret", "assign", "hex"),
    "endpoint": ("assign", "access", "secret"),
}


def linked_parts(text: str, reach: int = REACH) -> tuple[list[Part], list[Part]]:
    """The strong parts, and the weak parts completed by another part within their scope; both by position."""
    order = lambda p: (p.start, KINDS.index(p.kind), p.end)
    strong = sorted(_strong(text), key=order)
    weak = _weak(text) if "://" in text or "=" in text or ":" in text or strong else []
    if not weak:
        return strong, []
    breaks = [m.start() for m in SCOPE_BREAK.finditer(text)]
    scope = lambda p: bisect_left(breaks, p.start)
    by_kind: dict[tuple[str, int], list[Part]] = {}
    for p in sorted([*strong, *weak]):
        by_kind.setdefault((p.kind, scope(p)), []).append(p)
    starts = {k: [p.start for p in parts] for k, parts in by_kind.items()}

    def completed(p: Part) -> bool:
        for kind in COMPLEMENTS[p.kind]:
            key = (kind, scope(p))
            at = bisect_left(starts.get(key, ()), p.start)
            for other in by_kind.get(key, ())[max(0, at - 1) : at + 2]:  # the neighbours on either side are the nearest
                apart = max(other.start - p.end, p.start - other.end)
                if 0 <= apart <= reach:
                    return True
        return False

    return strong, sorted({p for p in weak if completed(p)}, key=order)


PARTS = "array<struct<start: bigint, `end`: bigint, kind: string>>"


def scan_credentials(docs: DataFrame, text_column: str = "text", reach: int = REACH) -> DataFrame:
    """``docs`` with its text replaced by the findings: ``strong`` and ``linked`` parts (start, end, kind), in code points.

    Other columns are kept; columns already named like the findings are replaced.
    """
    kept = [c for c in docs.columns if c not in (text_column, "strong", "linked")]
    part = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [linked_parts(text or "", reach) for text in batch.column(text_column).to_pylist()]
            columns = [pa.array([[p._asdict() for p in x[k]] for x in found], part) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], names=[*kept, "strong", "linked"])

    schema = with_fields(docs.select(kept).schema, f"strong {PARTS}, linked {PARTS}")
    return docs.select(*kept, text_column).mapInArrow(scan, schema)
