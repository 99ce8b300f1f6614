"""Secrets in text, confirmed by their structure where they have one.

Passwords, access keys and long hex strings are found by their looks. Encoded
candidates are decoded before they are reported: a base64 or hex string counts
as a private key only if its bytes parse as one with every nested length in
place, and as a signed token only if its header is JSON that names an algorithm.
A key states its own length, so it ends there whatever text follows, and its lines
may be indented or joined by a written-out "\\n".
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG_RUN = re.compile(r"[A-Za-z0-9+/_-]{40,}")
_SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
#: Between two lines of a key: line ends, also written out as in JSON, with any indentation.
_LINE_GAP = re.compile(r"[\x20\t]*(?:(?:[\r\n]|\\+[rn])[\x20\t]*)+")
_SSH_MAGIC = b"openssh-key-v1\0"
#: Digits of an OpenSSH key that are read at first; longer ones are read on.
SSH_DIGITS = 1 << 14


class _Encoding(NamedTuple):
    """How bytes are written as text: where a key can start, the digits, the bits of each, and the way back."""

    start: re.Pattern
    digits: re.Pattern
    bits: int
    decode: Callable[[str], bytes]


_ENCODINGS = (
    _Encoding(
        re.compile(r"M(?=[A-I][A-Za-z0-9+/]{38})|b3BlbnNzaC1rZXktdjEA(?=[A-Za-z0-9+/]{20})"),
        re.compile(r"[A-Za-z0-9+/]+"),
        6,
        lambda text: base64.b64decode(text + "A" * (-len(text) % 4)),
    ),
    _Encoding(
        re.compile(r"30(?=[0-9A-Fa-f]{46})|6[Ff]70656[Ee]7373682[Dd]6[Bb]65792[Dd]763100(?=[0-9A-Fa-f]{18})"),
        re.compile(r"[0-9A-Fa-f]+"),
        4,
        lambda text: bytes.fromhex(text + "0" * (len(text) % 2)),
    ),
)


def _der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, value) items that fill ``data`` exactly, or None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            n = length & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            length, at = int.from_bytes(data[at : at + n], "big"), at + n
        if at + length > len(data):
            return None
        items.append((tag, data[at : at + length]))
        at += length
    return items


def _is_der_key(data: bytes) -> bool:
    """Whether the bytes are one sequence laid out as an RSA, elliptic-curve or wrapped private key."""
    outer = _der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    items = _der_items(outer[0][1])
    if not items or items[0][0] != 0x02 or len(items[0][1]) != 1:
        return False
    tags = [tag for tag, _ in items]
    if tags[:3] == [0x02, 0x30, 0x04]:
        algorithm = _der_items(items[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    return len(tags) >= 9 and set(tags[:9]) == {0x02} or tags[:2] == [0x02, 0x04]


def _der_size(head: bytes) -> int:
    """Bytes of the sequence that starts with ``head``; 0 if no version number comes first in it."""
    n = head[1] & 0x7F if head[1] & 0x80 else 0
    if n > 4 or head[2 + n : 4 + n] != b"\x02\x01":
        return 0
    return 2 + n + (int.from_bytes(head[2 : 2 + n], "big") if n else head[1])


def _ssh_size(data: bytes) -> int:
    """Bytes of the OpenSSH key file at the start of ``data``, all of it if cut off after its header; 0 if it is none."""
    at, fields = len(_SSH_MAGIC), []

    def skip() -> bool:
        nonlocal at
        size = int.from_bytes(data[at : at + 4], "big")
        fields.append(data[at + 4 : at + 4 + size])
        at += 4 + size
        return at <= len(data)

    if not (skip() and skip() and skip()) or at + 4 > len(data):
        return 0
    keys = int.from_bytes(data[at : at + 4], "big")
    at += 4
    while keys >= 0:
        if at + 4 > len(data) or not skip():
            return len(data)
        keys -= 1
    sealed = fields[0].startswith((b"aes128-gcm", b"aes256-gcm", b"chacha20-poly1305"))
    return min(len(data), at + 16 * sealed)


def _digits(text: str, start: int, encoding: _Encoding, most: int) -> tuple[str, list[tuple[int, int]]]:
    """Up to ``most`` digits from ``start`` on, over line ends, and the (start, end) of each line's."""
    lines, count = [], 0
    line = encoding.digits.match(text, start, start + most)
    while line and count < most:
        lines.append(line.span())
        count += line.end() - line.start()
        gap = _LINE_GAP.match(text, line.end())
        line = gap and encoding.digits.match(text, gap.end(), gap.end() + most - count)
    return "".join(text[a:b] for a, b in lines), lines


def _key_end(text: str, start: int, encoding: _Encoding) -> int | None:
    """Where the private key that starts at ``start`` ends, with its padding; None if there is none."""
    head = encoding.decode(text[start : start + 40])
    if head.startswith(_SSH_MAGIC):
        most = SSH_DIGITS
        while True:
            found, lines = _digits(text, start, encoding, most)
            held = len(found) * encoding.bits // 8
            size = _ssh_size(encoding.decode(found)[:held])
            if size < held or len(found) < most:
                break
            most *= 8
    else:
        size = _der_size(head)
        found, lines = _digits(text, start, encoding, -(-size * 8 // encoding.bits))
        if len(found) * encoding.bits < size * 8 or not _is_der_key(encoding.decode(found)[:size]):
            return None
    if not size:
        return None
    left = -(-size * 8 // encoding.bits)
    for a, b in lines:
        if left <= b - a:
            break
        left -= b - a
    end = a + left
    padding = -size % 3 if encoding.bits == 6 else 0
    while padding and text[end : end + 1] == "=":
        end, padding = end + 1, padding - 1
    return end


def _private_keys(text: str, encoding: _Encoding) -> Iterator[tuple[int, int, str]]:
    at = 0
    while start := encoding.start.search(text, at):
        end = _key_end(text, start.start(), encoding)
        if end:
            yield start.start(), end, "private_key"
        at = end or start.start() + 1


def _is_signed_token(text: str) -> bool:
    header = text.split(".")[0]
    try:
        fields = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret in the text, in code points, by start and then kind."""
    found = []
    lowered = text.lower()
    if any(hint in lowered for hint in _ASSIGN_HINTS):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    if _LONG_RUN.search(text):
        found += [key for encoding in _ENCODINGS for key in _private_keys(text, encoding)]
    if "eyJ" in text:
        found += [(*m.span(), "signed_token") for m in _SIGNED.finditer(text) if _is_signed_token(m[0])]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) for each row; a span has its kind, start and end in code points.

    ``spans`` is empty, never null, for a clean, empty or null text. Kinds can overlap:
    a hex string given as a password is found as both.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            spans = [
                [{"kind": k, "start": a, "end": b} for a, b, k in find_spans(text.as_py() or "")] for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, pa.list_(kind))], names=["id", "spans"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(run, f"id {id_type}, spans array<struct<kind:string,start:int,end:int>>")
    return found.withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns as they are, with every secret in the text replaced by its kind in brackets.

    Overlapping secrets are replaced together, by the kind of the first. A null text stays null.
    """

    def redacted(text: str | None) -> str | None:
        if text is None:
            return None
        out, at, covered = [], 0, 0
        for start, end, kind in find_spans(text):
            if start >= covered:
                out += [text[at:start], f"[{kind}]"]
            covered = at = max(covered, end)
        return "".join([*out, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = pa.array([redacted(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(run, docs.schema)


def secret_report(spans: DataFrame) -> DataFrame:
    """Counts of the three plain kinds and digests of the spans, from ``secret_spans``."""
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    listed = lambda found: F.concat_ws(",", F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    return spans.select(
        *(c for c in spans.columns if c != "spans"),
        *(F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(of(*KINDS[:3])), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def secret_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of the whole ``documents`` table."""
    return secret_report(secret_spans(spark.read.parquet(os.path.join(base_dir, "documents.parquet"))))
