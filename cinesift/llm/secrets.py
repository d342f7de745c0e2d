"""Secrets in texts: pattern matches, and encoded keys and tokens confirmed by their structure.

Three patterns find plain secrets: values assigned to telling names, cloud
access keys and long hexadecimal strings.  Beyond those, runs of base64 or
hexadecimal text are decoded and reported only if the bytes parse as a private
key (nested lengths that fill each other exactly) or as a signed token whose
header names an algorithm.

Spans are (kind, start, end) in code points, end exclusive, sorted by start and
then in the order of ``KINDS``.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token")
REPLACEMENT = "[secret]"

_ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: A line break as JSON and source code write it: a backslash, or several, and a letter.
_ESCAPED_BREAK = re.compile(r"(?:\\+r)?\\+n")
#: What may stand before each line of a quoted or indented text.
_MARGIN = r"[ \t>|#*]*"
_NO_MARGIN = str.maketrans(">|#*", "    ")
_BREAK = rf"(?:\r?\n{_MARGIN}|{_ESCAPED_BREAK.pattern})"
_BASE64 = re.compile(
    r"(?:(?<=\\n)|(?<![A-Za-z0-9+/])(?!(?<=\\)n))"
    rf"[A-Za-z0-9+/]{{40,}}(?:{_BREAK}[A-Za-z0-9+/]{{40,}})*(?:{_BREAK}[A-Za-z0-9+/]+)?={{0,2}}"
)
_HEX_BYTES = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){40,}")
_TOKEN = re.compile(r"(?<![\w-])eyJ[\w-]+\.eyJ[\w-]+\.[\w-]*", re.ASCII)
_OPENSSH = b"openssh-key-v1\0"
_INTEGER, _OCTETS, _SEQUENCE = 0x02, 0x04, 0x30
#: How the names of password-based encryption methods (PKCS #5 and #12) begin.
_PASSWORD_BASED = (bytes.fromhex("06092a864886f70d0105"), bytes.fromhex("060a2a864886f70d010c01"))


def der_element(data: bytes | memoryview) -> tuple[int, int, int] | None:
    """Tag, start of content and end of the element that ``data`` begins with, if it fits."""
    if len(data) < 2:
        return None
    size, start = data[1], 2
    if size >= 0x80:
        start += size & 0x7F
        if not 2 < start <= 6 or len(data) < start:
            return None
        size = int.from_bytes(data[2:start])
    return (data[0], start, start + size) if start + size <= len(data) else None


def der_tags(content: bytes) -> list[int]:
    """Tags of the elements that fill ``content`` exactly; none if they do not."""
    tags, content = [], memoryview(content)  # whose slices are not copies
    while content:
        element = der_element(content)
        if element is None:
            return []
        tags.append(element[0])
        content = content[element[2] :]
    return tags


def private_key_size(data: bytes) -> int:
    """Bytes of the private key that ``data`` begins with, or 0.

    Knows RSA, elliptic-curve and wrapped (PKCS #8) keys, encrypted or not, and
    OpenSSH's format.
    """
    if data.startswith(_OPENSSH):
        at = len(_OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at : at + 4])
        return len(data) if at + 4 < len(data) else 0
    outer = der_element(data)
    if outer is None or outer[0] != _SEQUENCE:
        return 0
    content = data[outer[1] : outer[2]]
    tags = der_tags(content)
    rsa = len(tags) >= 9 and set(tags[:9]) == {_INTEGER}
    curve, wrapped = tags[:2] == [_INTEGER, _OCTETS], tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]
    encrypted = tags == [_SEQUENCE, _OCTETS] and content[der_element(content)[1] :].startswith(_PASSWORD_BASED)
    return outer[2] if rsa or curve or wrapped or encrypted else 0


def _base64_key_end(run: str) -> int:
    """Characters of an encoded private key at the start of ``run``, or 0."""
    run = _ESCAPED_BREAK.sub(lambda found: " " * len(found[0]), run).translate(_NO_MARGIN)
    packed = "".join(run.split()).rstrip("=")
    usable = len(packed) - (len(packed) % 4 == 1)
    size = private_key_size(base64.b64decode(packed[:usable] + "=" * (-usable % 4)))
    left, at = -(-size * 4 // 3), 0
    while left:
        left -= not run[at].isspace()
        at += 1
    return at + len(run[at:]) - len(run[at:].lstrip("=")) if size else 0


def _hex_key_end(run: str) -> int:
    return 2 * private_key_size(binascii.unhexlify(run))


def _token_end(run: str) -> int:
    """The whole run if its first part is a header that names an algorithm, else 0."""
    head = run.partition(".")[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return 0
    return len(run) if isinstance(header, dict) and isinstance(header.get("alg"), str) else 0


_CONFIRMED: tuple[tuple[str, re.Pattern, Callable[[str], int]], ...] = (
    ("private_key", _BASE64, _base64_key_end),
    ("private_key", _HEX_BYTES, _hex_key_end),
    ("signed_token", _TOKEN, _token_end),
)


def find(text: str | None) -> list[tuple[str, int, int]]:
    """All secret spans of one whole text; none for a null."""
    text = text or ""
    spans = {("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8}
    spans |= {("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16}
    spans |= {("hex", *m.span()) for m in _HEX.finditer(text)}
    for kind, pattern, end in _CONFIRMED:
        spans |= {(kind, m.start(), m.start() + n) for m in pattern.finditer(text) if (n := end(m[0]))}
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str | None) -> str | None:
    """The text with each secret, or overlapping group of them, replaced; null stays null."""
    spans = find(text)
    if not spans:
        return text
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], REPLACEMENT]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secret_spans(text: Column | str) -> Column:
    """An array of structs (kind, start, end) for each whole text."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind string, start long, end long>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end"), s)) for s in find(t.as_py())] for t in batch]
            yield pa.array(rows, kind)

    return spans(text)


def without_secrets(text: Column | str) -> Column:
    """Each whole text with its secrets replaced."""

    @F.arrow_udf("string")
    def redacted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((redact(t.as_py()) for t in batch), pa.string())

    return redacted(text)


def spans_text(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
