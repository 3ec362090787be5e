"""Shared openings of conversations as a prefix trie.

Conversations that begin with the same turns share a path from the root, so
the trie shows what a prompt cache or a packed training batch would save.

Conversations are sorted by their turns over the whole cluster. Each shard of
the sorted row writes its trie as balanced parentheses, one pair a node, and
reads subtree sizes, leaves and savings off it with array operations. Only
the paths at a shard's two ends can reach into its neighbours; these spines,
two paths a shard, are merged at the end.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.storage import stored
from tradelake.llm.words import mix

SHARD_TURNS = 1 << 20
_BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class Trie(NamedTuple):
    """nodes: one row a node. ends: node and conv_ids, the conversations that
    end there, ascending; several rows for a node that many shards hold, whose
    conv_ids follow each other without overlap."""

    nodes: DataFrame
    ends: DataFrame


def turn_paths(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and turns, an array of 128-bit keys
    (a, b) of role and text with the text's size in code points.

    Turns are ordered by ``turn``, null first, equal ones by their keys. Null
    roles and texts count as empty. Rows without a conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.length(text).cast("long").alias("size"))
    turns = F.transform(F.array_sort(F.collect_list("t")), lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["size"].alias("size")))
    # array_sort puts null fields last, so their absence is a field of its own.
    known = F.struct(F.col("turn").isNotNull().alias("known"), *(turn[c].alias(c) for c in ("turn", "a", "b", "size")))
    return conversations.where("conv_id is not null").select("conv_id", known.alias("t")).groupBy("conv_id").agg(turns.alias("turns"))


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where each opening parenthesis is closed: the first later place whose
    excess is lower. Minima over blocks of 2, 4, 8 ... places lead there."""
    lows = [excess]
    while len(lows[-1]) > 1:
        low = lows[-1]
        if len(low) % 2:
            low = lows[-1] = np.append(low, np.iinfo(low.dtype).max)
        lows.append(np.minimum(low[::2], low[1::2]))
    below = excess[opens] - 1
    at, level = opens + 1, np.full(len(opens), -1)
    for k, low in enumerate(lows):
        for _ in range(2):  # this block and, before going up from an odd one, none but it
            open_ = np.flatnonzero(level < 0)
            here = open_[low[np.minimum(at[open_], len(low) - 1)] <= below[open_]]
            level[here] = k
            move = np.flatnonzero((level < 0) & (at % 2 == 0))
            at[move] += 1
        up = level < 0
        at[up] = (at[up] + 1) >> 1
    for k in range(len(lows) - 1, 0, -1):
        down = np.flatnonzero(level == k)
        at[down] *= 2
        at[down] += lows[k - 1][at[down]] > below[down]
        level[down] = k - 1
    return at


class Shard:
    """The trie of sorted conversations, nodes in preorder from the root.

    conv: their ids; firsts: where each one's turns begin, with the number of
    turns at the end; a, b, size: of each turn.
    """

    def __init__(self, conv: np.ndarray, firsts: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray):
        n, lengths = len(conv), np.diff(firsts)
        row = np.repeat(np.arange(n), lengths)
        depth = np.arange(len(a)) - firsts[row] + 1
        before = np.maximum(firsts[np.maximum(row - 1, 0)] + depth - 1, 0)
        same = (row > 0) & (depth <= lengths[row - 1])
        before = np.where(same, before, 0)
        same &= (a[before] == a) & (b[before] == b)
        differs = np.append(np.flatnonzero(~same), len(a))
        shared = np.minimum(differs[np.searchsorted(differs, firsts[:-1])] - firsts[:-1], lengths)
        new = depth > shared[row]

        # A conversation closes what it doesn't share with the last one, then opens its own nodes.
        steps = np.stack([np.append(0, lengths[:-1] - shared[1:]), lengths - shared], 1)
        bits = np.concatenate([[1], np.repeat(np.tile([-1, 1], n), steps.ravel()), np.full(lengths[-1] + 1, -1)])
        opens = np.flatnonzero(bits == 1)
        closes = find_close(np.cumsum(bits), opens)
        ends = 1 + np.cumsum(steps.sum(1))  # parentheses written when each conversation has ended

        self.depth = np.append(0, depth[new])
        self.size = np.append(0, size[new])
        self.key = np.stack([np.append(0, self._keys(k, base, firsts, row, depth)[new]) for k, base in zip((a, b), _BASES)])
        order = np.argsort(self.depth, kind="stable")
        place = self.depth * (len(opens) + 1) + np.arange(len(opens))
        above = np.searchsorted(place[order], place - len(opens) - 1) - 1
        self.parent = np.where(self.depth > 0, order[above], -1)
        first, last = np.searchsorted(ends, opens + 1), np.searchsorted(ends, closes, "right")
        self.members = last - first
        self.conv_id = np.minimum.reduceat(np.append(conv, np.iinfo(np.int64).max), np.stack([first, last], 1).ravel())[::2]
        self.children = np.bincount(self.parent[1:], minlength=len(opens))
        pairs = np.concatenate([[0], np.cumsum((bits[:-1] == 1) & (bits[1:] == -1))])
        self.leaves = pairs[closes] - pairs[opens]
        saved = np.concatenate([[0], np.cumsum((self.members - 1) * self.size)])
        inside = (closes - opens + 1) // 2
        self.saved = saved[np.arange(len(opens)) + inside] - saved[:-1]
        # The first conversation's path and what only the end of the shard closes.
        self.spine = (np.arange(len(opens)) <= lengths[0]) | (closes >= len(bits) - lengths[-1] - 1)
        self.end_of = np.cumsum(steps[:, 1])  # node that each conversation ends at

    @staticmethod
    def _keys(turns: np.ndarray, base: np.uint64, firsts: np.ndarray, row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """A hash of each conversation up to each of its turns."""
        powers = np.cumprod(np.full(int(depth.max(initial=0)) + 1, base, np.uint64), dtype=np.uint64)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(turns.view(np.uint64)) * powers[depth], dtype=np.uint64)])
        return mix(sums[1:] - sums[firsts[row]] + depth.astype(np.uint64)).view(np.int64)


_NODE = "struct<a:bigint,b:bigint>"
_PARTS = f"""node {_NODE}, parent {_NODE}, depth long, size long, conv_id long, parent_conv_id long, n_convs long, n_children long,
    n_leaves long, saved_tokens long, spine boolean, ends array<long>"""
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def _keys_column(keys: np.ndarray, known: np.ndarray | None = None) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(k) for k in keys], ["a", "b"], mask=None if known is None else pa.array(~known))


def _shard_rows(table: pa.Table) -> pa.RecordBatch:
    """The nodes of one shard. Those of its spine count only what hangs on
    them besides other nodes of the spine."""
    turns = table.column("turns").combine_chunks()
    turns = pa.concat_arrays(turns.chunks) if isinstance(turns, pa.ChunkedArray) else turns
    flat, firsts = turns.flatten(), np.concatenate([[0], np.cumsum(np.asarray(turns.value_lengths(), np.int64))])
    conv = np.asarray(table.column("conv_id"), np.int64)
    t = Shard(conv, firsts, *(np.asarray(column, np.int64) for column in flat.flatten()))
    up, inner = np.maximum(t.parent, 0), t.parent >= 0
    hangs = np.flatnonzero(~t.spine & t.spine[up])
    sums = [t.members, t.children.copy(), t.leaves.copy(), t.saved.copy()]
    for column, one in zip(sums[1:], (np.ones_like(up), t.leaves, t.saved)):
        column[t.spine] = 0
        np.add.at(column, up[hangs], one[hangs])
    counts = np.bincount(t.end_of, minlength=len(up))
    ends = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(conv))
    columns = [
        _keys_column(t.key), _keys_column(t.key[:, up], inner), pa.array(t.depth), pa.array(t.size), pa.array(t.conv_id),
        pa.array(t.conv_id[up], mask=t.spine[up]), *map(pa.array, sums), pa.array(t.spine), ends,
    ]
    return pa.RecordBatch.from_arrays(columns, ["node", "parent", "depth", "size", "conv_id", "parent_conv_id", *_SUMS, "spine", "ends"])


def _shards(batches):
    held, turns = [], 0
    for batch in batches:
        held.append(batch)
        turns += len(batch) + len(batch.column(1).flatten())
        if turns >= SHARD_TURNS:
            yield _shard_rows(pa.Table.from_batches(held))
            held, turns = [], 0
    if turns:
        yield _shard_rows(pa.Table.from_batches(held))


def _merge_spines(spines: DataFrame) -> DataFrame:
    """The spine nodes of all shards with the sums over their subtrees."""
    merged = spines.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("size").alias("size"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in _SUMS),
    )

    def add_up(batches):
        table = pa.Table.from_batches(list(batches), spines_schema)
        if not len(table):
            return
        key = [tuple(x.values()) for x in table.column("node").to_pylist()]
        index = {k: i for i, k in enumerate(key)}
        parent = np.array([index[tuple(p.values())] if p else -1 for p in table.column("parent").to_pylist()])
        depth, size, convs, children, leaves, saved = (table.column(c).to_numpy().copy() for c in ("depth", "size", *_SUMS))
        np.add.at(children, parent[parent >= 0], 1)
        leaves[children == 0] = 1
        saved += (convs - 1) * size
        order = np.argsort(-depth, kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[:-1]:
            np.add.at(leaves, parent[level], leaves[level])
            np.add.at(saved, parent[level], saved[level])
        for name, values in (("n_children", children), ("n_leaves", leaves), ("saved_tokens", saved)):
            table = table.set_column(table.schema.get_field_index(name), name, pa.array(values))
        yield from table.to_batches()

    key = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    spines_schema = pa.schema([("node", key), ("parent", key), *((c, pa.int64()) for c in ("depth", "size", "conv_id", *_SUMS))])
    return merged.repartition(1).mapInArrow(add_up, merged.schema)


def prefix_trie(paths: DataFrame) -> Trie:
    """The trie over ``paths`` (conv_id, turns), as ``turn_paths`` gives them.

    nodes has for each different sequence of first turns, from the root
    without any: node, its key; conv_id, the smallest of its conversations;
    depth; parent_conv_id, its parent's conv_id (null for the root); n_convs;
    n_children; n_leaves, nodes without children in its subtree, itself
    included; saved_tokens, summed over the subtree: each node's last text
    once for every conversation but the first. A conversation without turns
    ends at the root. No conversations give no nodes.
    """
    # Equal conversations are dealt by their ids, so however many there are,
    # they fill several shards.
    ordered = paths.select("conv_id", "turns").repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    parts = stored(ordered.mapInArrow(_shards, _PARTS), "trie-shards")
    spines = stored(_merge_spines(parts.where("spine")), "trie-spines")
    given = ["node", "conv_id", "depth", "parent_conv_id", *_SUMS]
    inner = parts.where("not spine and parent_conv_id is not null").select(given)
    border = parts.where("not spine and parent_conv_id is null").select("parent", *(c for c in given if c != "parent_conv_id"))
    border = border.unionByName(spines.select(border.columns))
    above = spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = inner.unionByName(border.join(above, "parent", "left").select(given))
    return Trie(nodes, parts.where("size(ends) > 0").select("node", F.col("ends").alias("conv_ids")))
