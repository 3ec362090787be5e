"""Removal of passages that repeat an earlier document.

Every window of ``length`` words is hashed. Windows are dealt out by the
smallest hash of a short run inside them, so neighbouring windows of a text
and all their repeats meet in one bucket. A window that a smaller doc_id holds
too is a repeat; repeats that follow each other form one path, and a join by
document merges paths into removed spans.

Only the smallest doc_id of a window decides, so each block of texts settles
its own repeats first and sends a window on for that document alone. A bucket
is read piece by piece and remembers the same, so its memory follows the number
of different windows and not how often a text is copied. Windows are compared
by full 64-bit hashes, so a false match is not to be expected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.storage import stored
from tradelake.llm.words import Words, blocks, mix, run_hashes

BUCKET_BYTES = 6 << 20
_SEED_WORDS = 5
_BLOCK_BYTES = 4 << 20
_PATHS = "doc_id long, version int, start int, end int"


def _version(text: Column) -> Column:
    """Tells apart the texts of rows that share a doc_id."""
    return F.xxhash64(text).bitwiseAND(F.lit(0x7FFF)).cast("int")


def _smallest_inside(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each run of ``length`` words the smallest hash of a short run in it."""
    seed = min(_SEED_WORDS, length)
    least, width, want = run_hashes(hashes, seed), 1, length - seed + 1
    while width < want:
        step = min(width, want - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    return least


def _runs(doc: np.ndarray, version: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Neighbouring windows as rows of doc_id, version and number of windows
    in one value, and first word."""
    new = np.ones(len(doc), bool)
    new[1:] = (np.diff(start) != 1) | (np.diff(doc) != 0) | (np.diff(version) != 0)
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(doc)))
    return np.stack([doc[first], version[first] << 32 | sizes, start[first]], 1).astype(np.int64)


def _windows(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_id, version and first word of each window of ``_runs``."""
    sizes = runs[:, 1] & 0xFFFFFFFF
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.repeat(runs[:, 0], sizes), np.repeat(runs[:, 1] >> 32, sizes), np.repeat(runs[:, 2], sizes) + within


def _is_first(window: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether each window stands in the smallest of the documents that hold it."""
    order = np.lexsort((doc, window))
    new = np.ones(len(order), bool)
    new[1:] = window[order[1:]] != window[order[:-1]]
    least = np.empty(len(order), np.int64)
    least[order] = doc[order[np.flatnonzero(new)]][np.cumsum(new) - 1]
    return doc == least


def _deal(length: int, buckets: int):
    """Per block and bucket: the windows that no smaller doc_id of the block
    holds, and their runs. The block's repeats go along as runs without
    windows, to any bucket."""

    def deal(batches):
        for batch in batches:
            ids, versions = (np.asarray(batch.column(k), np.int64) for k in (0, 1))
            for first, part in blocks(batch.column(2), _BLOCK_BYTES):
                words = Words(part)
                hashes = words.hashes()
                window = run_hashes(hashes, length)
                text = words.text_of()[: len(window)]
                at = np.flatnonzero(np.arange(len(window)) + length <= words.firsts[1:][text])
                if not len(at):
                    continue
                window, text = window[at], text[at]
                bucket = (_smallest_inside(hashes, length)[at] % np.uint64(buckets)).astype(np.int64)
                start, doc, version = at - words.firsts[text], ids[first + text], versions[first + text]
                own = _is_first(window, doc)
                repeats = _runs(doc[~own], version[~own], start[~own])
                anywhere = int(mix(doc[:1].astype(np.uint64))[0] % np.uint64(buckets))
                rows = [(anywhere, b"", repeats.tobytes())] if len(repeats) else []
                own = np.flatnonzero(own)
                own = own[np.argsort(bucket[own], kind="stable")]
                cuts = np.flatnonzero(np.diff(bucket[own], prepend=-1, append=-1))
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    k = own[a:b]
                    rows.append((int(bucket[k[0]]), window[k].tobytes(), _runs(doc[k], version[k], start[k]).tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()), strict=True)],
                    ["bucket", "windows", "runs"],
                )

    return deal


def _repeats(length: int):
    """Paths of one bucket whose every window an earlier document holds too."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))]
        for batch in batches:
            windows, runs, found = [], [np.zeros((0, 3), np.int64)], [np.zeros((0, 3), np.int64)]
            for held, own in zip(batch.column("windows"), batch.column("runs"), strict=True):
                rows = np.frombuffer(own.as_buffer(), np.int64).reshape(-1, 3)
                if len(held.as_buffer()):
                    windows.append(np.frombuffer(held.as_buffer(), np.uint64))
                    runs.append(rows)
                else:
                    found.append(rows)
            if windows:
                more = [np.concatenate(windows), *_windows(np.concatenate(runs))]
                known = [np.concatenate(pair) for pair in zip(known, more, strict=True)]
                first = _is_first(known[0], known[1])
                found.append(_runs(*(x[~first] for x in known[1:])))
                known = [x[first] for x in known]
            paths = np.concatenate(found)
            size = paths[:, 1] & 0xFFFFFFFF
            columns = [paths[:, 0], (paths[:, 1] >> 32).astype(np.int32), paths[:, 2].astype(np.int32), (paths[:, 2] + size - 1 + length).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "version", "start", "end"])

    return settle


def repeated_paths(docs: DataFrame, length: int = 13) -> DataFrame:
    """Stretches of words that also stand in a document with a smaller
    doc_id: doc_id, version, start and end (word numbers). Paths of one
    document can touch and overlap."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, size // BUCKET_BYTES)
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", _version(F.col("text")).cast("long").alias("version"), "text")
    dealt = texts.mapInArrow(_deal(length, buckets), "bucket long, windows binary, runs binary")
    return dealt.groupBy("bucket").applyInArrow(_repeats(length), _PATHS)


def _keep(texts: pa.Array, paths: pa.Array) -> pa.Array:
    """Number of words, of removed words, and the kept words of each text."""
    rows = []
    for text, spans in zip(texts, paths, strict=True):
        words = (text.as_py() or "").encode().split()
        keep = np.ones(len(words), bool)
        for span in spans.as_py() or ():
            keep[span["start"] : span["end"]] = False
        kept = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
        rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode()})
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))


def without_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept, the words left,
    joined by single spaces.

    Removes each word inside a run of ``length`` words that also stands in a
    document with a smaller doc_id, as the input has it. Words are split at
    white space and compared as they are. Null and empty texts have no words.
    Rows without a doc_id are kept whole and are no source; rows that share
    a doc_id never remove each other's words.
    """
    paths = stored(repeated_paths(docs, length), "repeated-paths")
    spans = paths.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = spans.withColumnsRenamed({"doc_id": "_doc", "version": "_version"})
    texts = docs.select("doc_id", "text", _version(F.col("text")).alias("version"))
    own = (F.col("doc_id") == F.col("_doc")) & (F.col("version") == F.col("_version"))
    kept = F.arrow_udf(_keep, "struct<n_words:bigint,n_removed:bigint,kept:string>")
    return texts.join(spans, own, "left").select("doc_id", kept("text", "spans").alias("k")).select("doc_id", "k.*")
