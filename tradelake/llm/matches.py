"""Spans of characters found in texts, as columns."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]  # kind, first character, character after the last

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_FOUND = pa.struct([("plain", pa.list_(_SPAN)), ("added", pa.list_(_SPAN))])
SPAN_TYPE = "struct<kind:string,start:bigint,end:bigint>"


def with_spans(docs: DataFrame, find: Callable[[str], tuple[list[Span], list[Span]]], text: str, name: str) -> DataFrame:
    """``docs`` with a struct column ``name`` of two span lists: ``plain``,
    what plain patterns find, and ``added``, what only decoding finds."""

    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            plain, added = find(value.as_py() or "")
            rows.append({k: [dict(zip(("kind", "start", "end"), s)) for s in v] for k, v in (("plain", plain), ("added", added))})
        return pa.array(rows, _FOUND)

    return docs.withColumn(name, F.arrow_udf(scan, f"struct<plain:array<{SPAN_TYPE}>,added:array<{SPAN_TYPE}>>")(F.col(text)))


def beyond(found: list[Span], taken: list[Span]) -> list[Span]:
    """The spans of ``found`` that lie inside none of ``taken`` and inside no
    other one of their own kind. One that only touches a taken span stays, as
    its other part would be lost."""
    out: list[Span] = []
    taken, i, reach, own = sorted(taken, key=lambda s: s[1]), 0, 0, {}
    for kind, start, end in sorted(found, key=lambda s: (s[1], -s[2])):
        while i < len(taken) and taken[i][1] <= start:
            reach, i = max(reach, taken[i][2]), i + 1
        if end > max(reach, own.get(kind, 0)):
            out.append((kind, start, end))
            own[kind] = end
    return out


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
