"""The conversation trie against one built from nested dictionaries."""

import hashlib
import random

import numpy as np
import pytest

from tradelake.llm import conversation_trie
from tradelake.llm.digests import with_ends

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(rows):
    turns, nodes, children = {}, {}, {}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(v, key=lambda t: t[:2])] for c, v in turns.items()}
    for conv, path in paths.items():
        for k in range(len(path) + 1):
            nodes.setdefault(tuple(path[:k]), []).append(conv)
    for path in nodes:
        if path:
            children.setdefault(path[:-1], []).append(path)
    leaves, saved, out = {}, {}, []
    for path in sorted(nodes, key=len, reverse=True):
        convs, below = nodes[path], children.get(path, [])
        leaves[path] = sum(leaves[p] for p in below) or 1
        saved[path] = sum(saved[p] for p in below) + ((len(convs) - 1) * len(path[-1][1]) if path else 0)
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(path))
        parent = min(nodes[path[:-1]]) if path else -1
        out.append((min(convs), len(path), parent, len(convs), len(below), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("shard_turns", [1, 30, 1 << 20])
def test_trie_equals_nested_dictionaries(spark, monkeypatch, shard_turns):
    r = random.Random(4)
    # Made-up chat turns, few enough that many conversations begin alike.
    said = ["", None, "hi", "hé", "how are you?", "fine"]
    rows = [(c, t if t else None, r.choice(["user", "bot", None]), r.choice(said)) for c in range(150) for t in range(r.randint(1, 6))]
    rows += [(c, t, "user", "again") for c in range(1000, 1080) for t in range(3)]  # many equal ones
    rows += [(5000, t, "user", str(t)) for t in range(300)] + [(None, 1, "user", "lost")]
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        table = spark.createDataFrame([(*row, 1, "x") for row in rows], "conv_id long, turn long, role string, text string, size long, node string")
        trie = conversation_trie.prefix_trie(conversation_trie.turn_paths(table))
        got = with_ends(trie).select(COLUMNS).fillna(-1).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got)) == plain(rows)


def test_no_conversations_and_none_with_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    paths = conversation_trie.turn_paths(empty)
    assert with_ends(conversation_trie.prefix_trie(paths)).count() == 0
    silent = spark.createDataFrame([(7, []), (3, [])], paths.schema)
    (root,) = with_ends(conversation_trie.prefix_trie(silent)).select(COLUMNS).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,7").hexdigest())


def test_closing_parentheses():
    r, bits, depth = random.Random(1), [1], 1
    while depth:
        step = r.choice([1, -1]) if len(bits) < 500 else -1
        bits.append(step)
        depth += step
        if depth == 0 and len(bits) < 500:
            bits[-1:], depth = [1, -1, 1], 2
    open_, close = [], {}
    for i, step in enumerate(bits):
        if step == 1:
            open_.append(i)
        else:
            close[open_.pop()] = i
    opens = np.flatnonzero(np.array(bits) == 1)
    assert conversation_trie.find_close(np.cumsum(bits), opens).tolist() == [close[i] for i in opens]
