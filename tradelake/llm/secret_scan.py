"""Secret scan with structural confirmation.

Plain patterns report assignments, access keys and long hexadecimal values.
Beyond them, any base64 or hexadecimal run is decoded and reported only if
its structure is that of a secret: a key encoding whose nested lengths add up
to the whole value, or a signed token whose header names an algorithm. Random
text of the same look has no such structure.
"""

from __future__ import annotations

import base64
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.matches import Span, beyond, with_spans

_ASSIGN = re.compile(
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_.-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
_ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}")
_LINES = re.compile(r"[A-Za-z0-9+/_-]+(?:\r?\n[A-Za-z0-9+/_-]+)*")
_LINE = re.compile(r"[^\r\n]+")
_PADDING = re.compile("={0,2}")
_HEX_DIGITS = re.compile(r"[0-9a-fA-F]+")
_BLOCK = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----[^-]*-----END \1-----")
_OPENSSH = b"openssh-key-v1\0"
# A sequence that starts with version 0 or 1, or the name of the other format.
_KEY_START = re.compile(
    rb"\x30(?:[\x00-\x7f]|\x81.|\x82.{2}|\x83.{3}|\x84.{4})\x02\x01[\x00\x01]|" + re.escape(_OPENSSH), re.DOTALL
)

KINDS = ("assign", "access", "hex", "key", "signed")


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each element, or None unless their lengths fill
    ``data`` exactly."""
    out, i = [], 0
    while i < len(data):
        if i + 2 > len(data):
            return None
        tag, size = data[i], data[i + 1]
        i += 2
        if size >= 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or i + n > len(data):
                return None
            size, i = int.from_bytes(data[i : i + n]), i + n
        if i + size > len(data):
            return None
        out.append((tag, data[i : i + size]))
        i += size
    return out


def _is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: a sequence that starts with a version
    number and holds key numbers, or an algorithm and wrapped key bytes."""
    if data.startswith(_OPENSSH):
        size = int.from_bytes(data[len(_OPENSSH) : len(_OPENSSH) + 4])
        return 0 < size < 64 and data[len(_OPENSSH) + 4 :][:size].isascii()
    outer = _elements(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    parts = _elements(outer[0][1]) or []
    tags = [tag for tag, _ in parts]
    if len(parts) < 3 or tags[0] != 2 or parts[0][1] not in (b"\0", b"\1"):
        return False
    if tags[1] == 0x30:  # version, algorithm, wrapped key
        algorithm = _elements(parts[1][1])
        return bool(algorithm) and algorithm[0][0] == 6 and tags[2] == 4
    if tags[1] == 4:  # version, curve key, curve name
        return all(tag in (0xA0, 0xA1) for tag in tags[2:])
    return len(parts) >= 6 and set(tags) == {2}


def _key_size(data: bytes) -> int:
    """Bytes of the key that ``data`` starts with, by the lengths it states."""
    if not data.startswith(_OPENSSH):
        n = data[1] & 0x7F if data[1] >= 0x80 else 0
        return 2 + n + (int.from_bytes(data[2 : 2 + n]) if n else data[1])
    at = len(_OPENSSH)

    def number() -> int:
        return int.from_bytes(data[at : at + 4])

    for _ in range(3):  # cipher, key derivation and its options
        at += 4 + number()
    left, at = number() + 1, at + 4  # public keys and the private part
    while left and at < len(data):
        left, at = left - 1, at + 4 + number()
    return min(at, len(data))


def _from_base64(run: str) -> bytes:
    run = run[: len(run) - (len(run) % 4 == 1)]
    return base64.b64decode(run.translate({45: 43, 95: 47}) + "=" * (-len(run) % 4))


def _from_hex(run: str) -> bytes:
    digits = _HEX_DIGITS.match(run)
    return bytes.fromhex(run[: digits.end() // 2 * 2]) if digits else b""


def _encoded_keys(text: str) -> list[Span]:
    """Private keys in hexadecimal or base64, over one or more lines. Each
    ends where its own lengths say, whatever words follow it."""
    out, left = [], 0
    for m in _ENCODED.finditer(text):
        for decode, bits in ((_from_hex, 4), (_from_base64, 6)):
            if m.start() < left or not _KEY_START.match(decode(m[0][:40])):
                continue
            data = decode(re.sub(r"\s", "", _LINES.match(text, m.start())[0]))
            size = _key_size(data)
            if size > len(data) or not _is_private_key(data[:size]):
                continue
            chars = -(-8 * size // bits)
            for line in _LINE.finditer(text, m.start()):
                left = min(line.end(), line.start() + chars)
                chars -= left - line.start()
                if not chars:
                    break
            left = _PADDING.match(text, left).end()
            out.append(("key", m.start(), left))
    return out


def _is_signed_token(header: str, payload: str) -> bool:
    try:
        fields = [json.loads(_from_base64(part)) for part in (header, payload)]
    except (ValueError, RecursionError):
        return False
    return all(isinstance(x, dict) for x in fields) and isinstance(fields[0].get("alg"), str)


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Spans of plain patterns by start, then kind, and confirmed secrets
    that reach beyond them."""
    plain: list[Span] = []
    if "=" in text or ":" in text:
        plain += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    plain += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    plain += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    plain.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    added: list[Span] = []
    if "eyJ" in text:
        added += [("signed", m.start(), m.end()) for m in _TOKEN.finditer(text) if _is_signed_token(m[1], m[2])]
    if "-----BEGIN" in text:
        added += [("key", m.start(), m.end()) for m in _BLOCK.finditer(text)]
    return plain, beyond(added + _encoded_keys(text), plain)


def scan_secrets(docs: DataFrame, text: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` with a struct column ``name`` of found spans.

    Whole texts are scanned, repeated rows alike; null and empty texts hold
    nothing. All other columns pass through.
    """
    return with_spans(docs, find_secrets, text, name)


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found secret in ``text`` replaced by ``mark``;
    documents without one keep their text."""

    def hide(value: str | None) -> str | None:
        plain, added = find_secrets(value or "")
        if not plain and not added:
            return value
        out, left = [], 0
        for _, start, end in sorted(plain + added, key=lambda s: (s[1], -s[2])):
            if start >= left:
                out += [value[left:start], mark]
            left = max(left, end)
        return "".join([*out, value[left:]])

    def hide_all(texts: pa.Array) -> pa.Array:
        return pa.array(map(hide, texts.to_pylist()), pa.string())

    return docs.withColumn(text, F.arrow_udf(hide_all, "string")(F.col(text)))
