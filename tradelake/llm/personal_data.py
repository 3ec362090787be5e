"""Personal data with offset-preserving deobfuscation.

Plain patterns find email and IP addresses, card and phone numbers. Disguised
ones are found in a normalised copy of the text: look-alike characters become
ASCII, spelled digits become digits, and written or bracketed "at" and "dot"
become signs. Each character of the copy remembers which characters it came
from, so that every identifier found there maps back to the source text.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame

from tradelake.llm.matches import Span, beyond, with_spans

KINDS = ("email", "ip", "card", "phone")

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number can only start where its digits start, which keeps long digit runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Letters of other scripts that look like ASCII letters.
_LOOK_ALIKES = {
    **dict(zip("аеорсухіјѕһԁԛԝӏ", "aeopcyxijshdqwl", strict=True)),
    **dict(zip("АВЕКМНОРСТУХІЈЅ", "ABEKMHOPCTYXIJS", strict=True)),
    **dict(zip("οανικρυ", "oavikpu", strict=True)),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX", strict=True)),
}
_SPELLED = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
_WORD = "|".join(_SPELLED)
_REWRITE = re.compile(
    rf"(?P<digits>\b(?:{_WORD})(?:[\s-]+(?:{_WORD}))*\b)"
    r"|(?P<at>\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*|\s+@\s+"
    r"|\s+at\s+(?=[a-z0-9-]+(?:\s+dot\s+[a-z0-9]|\s*[\[({<]\s*(?:dot|\.)\s*[\])}>])))"
    r"|(?P<dot>\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"
    r"|(?P<plus>\bplus\s+(?=[0-9]|(?:" + _WORD + r")\b))",
    re.IGNORECASE | re.ASCII,
)
# Plain substrings to look for first: whatever is rewritten holds one of them.
_HINTS = (*_SPELLED, "dot", "plus", "@", "[", "(", "{", "<")


def _is_disguised(text: str, table: dict) -> bool:
    """Whether ``normalised`` changes anything in a text."""
    if not text.isascii():
        if text.translate(table) != text:
            return True
    low = text.lower()
    return any(hint in low for hint in _HINTS) and _REWRITE.search(text) is not None


class _ToAscii(dict):
    """Translation table that resolves each character when first met."""

    def __missing__(self, code: int) -> int:
        char = chr(code)
        plain = _LOOK_ALIKES.get(char) or (unicodedata.normalize("NFKC", char) if code > 0x7F else char)
        self[code] = ord(plain) if len(plain) == 1 and plain.isascii() else code
        return self[code]


def _emails(text: str) -> list[Span]:
    out, left = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > left and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            left = domain.end()
            out.append(("email", start, left))
        at = text.find("@", max(left, at + 1))
    return out


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        value = int(d) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_identifiers(text: str) -> list[Span]:
    """Undisguised identifiers by kind, then start."""
    out = _emails(text) if "@" in text else []
    if not _DIGIT.search(text):
        return out
    out += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            out.append(("card", m.start(), m.end()))
    out += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return out


def normalised(text: str, table: dict | None = None) -> tuple[str, list[int], list[int]]:
    """``text`` without disguises, and the first and the end source
    character of each of its characters."""
    text = text.translate(_ToAscii() if table is None else table)
    pieces, starts, ends, left = [], [], [], 0

    def keep(a: int, b: int) -> None:
        pieces.append(text[a:b])
        starts.extend(range(a, b))
        ends.extend(range(a + 1, b + 1))

    for m in _REWRITE.finditer(text):
        keep(left, m.start())
        left = m.end()
        if m.lastgroup == "digits":
            for word in re.finditer(_WORD, m[0], re.IGNORECASE):
                pieces.append(_SPELLED[word[0].lower()])
                starts.append(m.start() + word.start())
                ends.append(m.start() + word.end())
        else:
            pieces.append({"at": "@", "dot": ".", "plus": "+"}[m.lastgroup])
            starts.append(m.start())
            ends.append(m.end())
    keep(left, len(text))
    return "".join(pieces), starts, ends


def find_identifiers(text: str, table: dict | None = None) -> tuple[list[Span], list[Span]]:
    """Plain identifiers, and disguised ones that reach beyond them."""
    plain = plain_identifiers(text)
    table = _ToAscii() if table is None else table
    if not _is_disguised(text, table):
        return plain, []
    copy, starts, ends = normalised(text, table)
    found = [(kind, starts[a], ends[b - 1]) for kind, a, b in plain_identifiers(copy)]
    return plain, beyond(found, plain)


def scan_personal_data(docs: DataFrame, text: str = "text", name: str = "personal_data") -> DataFrame:
    """``docs`` with a struct column ``name`` of found spans, in characters
    of the source text.

    Whole texts are scanned, repeated rows alike; null and empty texts hold
    nothing. All other columns pass through.
    """
    table = _ToAscii()
    return with_spans(docs, lambda value: find_identifiers(value, table), text, name)
