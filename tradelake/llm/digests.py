"""Digests that stand for lists too long for one row."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.conversation_trie import Trie


def _hash_runs(batches):
    """One row for each run of equal nodes; no more than a part of a node's
    conversations is held at a time."""
    node, found = None, None
    for batch in batches:
        out = []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = ",".join(map(str, ids.values.to_pylist())).encode()
            if key == node:
                found.update(b"," + text)
                continue
            if found:
                out.append((node, found.hexdigest()))
            node, found = key, hashlib.sha256(text)
        yield _digest_batch(out)
    if found:
        yield _digest_batch([(node, found.hexdigest())])


def _digest_batch(rows: list[tuple[dict, str]]) -> pa.RecordBatch:
    key = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], key), pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"])


def with_ends(trie: Trie) -> DataFrame:
    """The nodes of ``trie`` with ends_sha256, the SHA-256 of the ids of the
    conversations that end there, ascending and comma-joined; that of an empty
    text where none ends."""
    parts = trie.ends.repartition("node").sortWithinPartitions("node", F.col("conv_ids")[0])
    found = parts.mapInArrow(_hash_runs, "node struct<a:bigint,b:bigint>, ends_sha256 string")
    joined = trie.nodes.join(found, "node", "left")
    return joined.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256))).drop("node")
