"""Secrets in texts, with the parts of multi-part credentials linked to each other.

Strong patterns stand on their own: a value assigned to a name such as ``token``, an
access key id, a long hexadecimal string.  A weak candidate (a short password, a
mixed 40-character string) is common in harmless text, so it is reported only when a
complementary part, an access identifier or an endpoint, lies in the same scope: the
block of text around it between blank lines, however long.
Parts and scopes are joined as intervals in one sweep over their sorted positions.

A NULL text is empty and has no secrets.  Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.arrow import mapped

MASK = "[secret]"

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ASSIGNED_NAMES = (b"passw", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Maps hexadecimal digits to one byte, so that a long run is found by a plain search.
HEX_RUNS = bytes(49 if chr(b) in "0123456789abcdef" else 48 for b in range(256))

IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|client_?id|account|access_?key_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{2,}""",
                        re.IGNORECASE | re.ASCII)
IDENTIFIER_NAMES = (b"akia", b"user", b"login", b"client", b"account", b"access")
ENDPOINT_NAMES = (b"host", b"server", b"endpoint", b"url", b"://")
BLANK_LINE = re.compile(r"\n[ \t\r]*\n")
ENDPOINT = re.compile(r"""\b(?:(?:host|server|endpoint|url)["']?\x20*[:=]\x20*["']?[\w.-]{4,}|[a-z][a-z0-9+]{1,9}://[\w.-]{4,})""",
                      re.IGNORECASE | re.ASCII)
WEAK = re.compile(r"""\b(?:pwd|pass|passphrase|passwd|password|secret|token|private_?key|auth)["']?\x20*[:=]\x20*["']?([^\s"',;]{4,})""",
                  re.IGNORECASE | re.ASCII)
BARE = re.compile(r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
MIXED = tuple(re.compile(kind) for kind in ("[a-z]", "[A-Z]", "[0-9]"))

#: Start, end, kind, and for weak spans the start of the identifier or endpoint they belong to.
Span = tuple[int, int, str, int | None]
ORDER = {kind: place for place, kind in enumerate(("assign", "access", "hex", "weak"))}


def strong_spans(text: str, raw: bytes) -> list[Span]:
    """Spans of the patterns that need no second part; ``raw`` is the text in UTF-8."""
    lower, found = raw.lower(), []
    if any(name in lower for name in ASSIGNED_NAMES):
        found += [(*m.span(), "assign", None) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if b"AKIA" in raw:
        found += [(*m.span(), "access", None) for m in ACCESS.finditer(text)]
    if b"1" * 32 in raw.translate(HEX_RUNS):
        found += [(*m.span(), "hex", None) for m in HEX.finditer(text)]
    return found


def first_within(starts: list[int], low: int, high: int) -> int | None:
    """The first of the sorted ``starts`` in [low, high)."""
    at = bisect_left(starts, low)
    return starts[at] if at < len(starts) and starts[at] < high else None


def linked_spans(text: str, raw: bytes, strong: list[Span]) -> list[Span]:
    """Weak candidates whose scope also holds their complementary parts.

    A value assigned to a name needs an access identifier or an endpoint.  A bare mixed
    string needs an access key id, or another identifier together with an endpoint.
    """
    lower = raw.lower()
    if not any(name in lower for name in IDENTIFIER_NAMES + ENDPOINT_NAMES):
        return []
    weak = [(*m.span(1), False) for m in WEAK.finditer(text)]
    weak += [(*m.span(), True) for m in BARE.finditer(text) if all(kind.search(m[0]) for kind in MIXED)]
    if not weak:
        return []
    keys = sorted(start for start, _, kind, _ in strong if kind == "access")
    names = sorted([*keys, *(m.start() for m in IDENTIFIER.finditer(text))])
    endpoints = [m.start() for m in ENDPOINT.finditer(text)]
    blanks = [0, *(m.start() for m in BLANK_LINE.finditer(text)), len(text)]
    taken, found = sorted(span[:2] for span in strong), []
    for start, end, bare in sorted(weak):
        before = bisect_left(taken, (end,))
        if before and taken[before - 1][1] > start:
            continue
        low, high = blanks[max(0, bisect_left(blanks, start) - 1)], blanks[bisect_left(blanks, end)]
        partner, endpoint = first_within(names, low, high), first_within(endpoints, low, start)
        if endpoint is None:
            endpoint = first_within(endpoints, end, high)
        if bare and endpoint is None:
            partner = first_within(keys, low, high)
        if partner is None and not bare:
            partner = endpoint
        if partner is not None:
            found.append((start, end, "weak", partner))
    return found


def secret_spans(text: str | None) -> list[Span]:
    """All reported spans of one text, by start and then kind."""
    if not text:
        return []
    raw = text.encode("utf-8", "surrogatepass")
    strong = strong_spans(text, raw)
    return sorted(strong + linked_spans(text, raw, strong), key=lambda span: (span[0], ORDER[span[2]]))


def masked(text: str | None, spans: list[Span]) -> str | None:
    """``text`` with every span replaced by a placeholder; overlapping spans become one."""
    if not spans:
        return text
    parts, at = [], 0
    for start, end, *_ in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: (id, spans), an array of (start, end, kind, partner).

    ``partner`` is where the identifier or endpoint linked to a weak span starts, else NULL.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("partner", pa.int64())]
        names = [name for name, _ in fields]
        for batch in batches:
            spans = [[dict(zip(names, span)) for span in secret_spans(text)]
                     for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(pa.struct(fields)))], ["id", "spans"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(scan, f"id {kind}, spans array<struct<start: bigint, end: bigint, kind: string, partner: bigint>>")
            .withColumnRenamed("id", id_col))


def without_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every reported secret masked in its text; other columns are unchanged."""
    at = docs.columns.index(text_col)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [masked(text, secret_spans(text)) for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return mapped(docs, mask)
