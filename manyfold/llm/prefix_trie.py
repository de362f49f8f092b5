"""Prefix trie of conversations: which opening turns conversations share, and how much text sharing them would save.

Conversations are sorted by their turns, so that those with common openings are neighbours. Within a partition of the
sorted table, the common openings of neighbours are edges, and a union-find takes them from the longest to the shortest:
every merge of two components makes their branching node. Nodes that go on in a neighbouring partition are few, at most the
openings of its first and last conversation. Their counts are partial, and are added up across partitions.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from manyfold.session import checkpoint_dir

#: Bytes of a turn's digest.
MARK = 16
NODE_SCHEMA = ("node binary, parent binary, conv_id long, parent_conv_id long, depth long, n_convs long, n_children long, "
               "n_leaves long, saved_bytes long, ends array<long>")


def packed_turns(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """(conv_id, turns): every conversation as the digests and text sizes of its turns, in order.

    Turns are ordered by ``turn_col``, null first; those with equal numbers by role, then digest. A null role or text is
    empty. Rows without an id belong to no conversation. Texts themselves are not gathered.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    mark = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), mark.alias("mark"), F.octet_length(text).alias("size"))
    return (rows.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv_id"), turn.alias("turn"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["mark"].alias("mark"), t["size"].alias("size"))).alias("turns")))


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths share at their start."""
    low, high = 0, min(len(a), len(b)) // MARK
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * MARK:middle * MARK] == b[low * MARK:middle * MARK]:
            low = middle
        else:
            high = middle - 1
    return low


def merge_openings(depths: np.ndarray, shared: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
    """The trie of distinct sorted paths: per node its last path, its smallest id and its parent; and where paths' nodes begin.

    ``shared[i]`` is the number of turns that paths i and i + 1 share. Node 0 is the root. Each path adds nodes for the
    turns that it does not share with the path before, so nodes are in depth-first order.
    """
    new_from = np.r_[0, shared]
    base = 1 + np.r_[0, np.cumsum(depths - new_from)]
    last, lowest = np.zeros(base[-1], np.int64), np.zeros(base[-1], np.int64)
    parent = np.arange(base[-1]) - 1
    group = np.arange(len(depths))
    first, end, low, done = group.copy(), group.copy(), least.copy(), depths + 1

    def find(i):
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    def finish(root, depth):
        """Nodes of a component deeper than ``depth`` get no more members."""
        at = base[first[root]] - new_from[first[root]] - 1
        nodes = slice(max(at + depth + 1, 0), at + done[root])
        last[nodes], lowest[nodes] = end[root], low[root]
        done[root] = min(done[root], depth + 1)

    for i in np.argsort(-shared, kind="stable"):
        a, b, depth = find(i), find(i + 1), shared[i]
        finish(a, depth)
        finish(b, depth)
        # The branching node, made by the first path of the component on the left.
        parent[base[first[b]]] = base[first[a]] - new_from[first[a]] - 1 + depth if depth else 0
        group[b], end[a], low[a] = a, end[b], min(low[a], low[b])
    root = find(0)
    finish(root, 0)
    last[0], lowest[0] = end[root], low[root]
    return last, lowest, parent, base


def opening_keys(path: bytes, depth: int) -> list[bytes]:
    """A digest for each of a path's openings of 0 to ``depth`` turns."""
    digest, keys = hashlib.blake2b(digest_size=16), []
    for at in range(depth + 1):
        keys.append(digest.digest())
        digest.update(path[at * MARK:(at + 1) * MARK])
    return keys


def partition_nodes(ids: np.ndarray, paths: list[bytes], sizes: list[np.ndarray], before: bytes | None,
                    after: bytes | None) -> pa.RecordBatch:
    """Trie nodes of one sorted partition. Those shared with the paths ``before`` or ``after`` it are partial and have a key.

    What is counted once per node is counted where the node first occurs, and leaves where it last occurs, so that partial
    counts add up to those of the whole trie.
    """
    fresh = np.array([True] + [a != b for a, b in zip(paths, paths[1:])])
    starts = np.flatnonzero(fresh)
    members = np.r_[starts, len(ids)]
    distinct = [paths[i] for i in starts]
    depths = np.array([len(p) // MARK for p in distinct], np.int64)
    shared = np.array([common_turns(a, b) for a, b in zip(distinct, distinct[1:])], np.int64)
    last, lowest, parent, base = merge_openings(depths, shared, np.minimum.reduceat(ids, starts))

    new_from = np.r_[0, shared]
    owner = np.r_[0, np.repeat(np.arange(len(depths)), depths - new_from)]
    depth = np.arange(base[-1]) - base[owner] + 1 + new_from[owner]
    depth[0] = 0
    size = np.concatenate([np.zeros(1, np.int64), *[sizes[i][k:] for i, k in zip(starts, new_from)]])
    left = -1 if before is None else common_turns(before, distinct[0])
    right = -1 if after is None else common_turns(distinct[-1], after)
    old, goes_on = (owner == 0) & (depth <= left), (last == len(depths) - 1) & (depth <= right)

    n_convs, stop = members[last + 1] - members[owner], base[last + 1]
    def below(x):
        total = np.r_[0, np.cumsum(x)]
        return total[stop] - total[np.arange(len(x))]
    leaf = (stop == np.arange(len(stop)) + 1) & ~goes_on
    children = np.bincount(parent[1:], ~old[1:], len(parent)).astype(np.int64)

    keys = np.full(len(depth), None, object)
    for some, path, deepest in ((old, distinct[0], left), (goes_on, distinct[-1], right)):
        if some.any():
            keys[some] = np.array(opening_keys(path, deepest), object)[depth[some]]
    above = np.where(np.arange(len(parent)) > 0, keys[parent], None)
    known = np.array([k is None for k in above]) & (np.arange(len(parent)) > 0)
    ending = np.zeros(len(depth) + 1, np.int32)
    ending[base[1:]] = np.diff(members)  # a path ends at the last node that it adds
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.binary()), pa.array(above, pa.binary()), pa.array(lowest), pa.array(lowest[parent], mask=~known),
         pa.array(depth), pa.array(n_convs), pa.array(children), pa.array(below(leaf)),
         pa.array(below(n_convs * size - np.where(old, 0, size))),
         pa.ListArray.from_arrays(pa.array(np.cumsum(ending).astype(np.int32)), pa.array(ids))],
        names=[c.split()[0] for c in NODE_SCHEMA.split(", ")])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node, that is, per distinct opening of conversations (conv_id, turns) as ``packed_turns`` gives them.

    conv_id is the smallest id of the conversations that start with the opening, ``depth`` its number of turns,
    ``parent_conv_id`` the parent's conv_id (null at the root, which has no turns), ``n_convs`` the number of conversations,
    ``n_children`` and ``n_leaves`` the nodes right below and the childless ones in its subtree. ``saved_bytes`` is the text
    that a store of shared turns saves in the subtree. ``ends`` are the ascending ids of conversations that end here.

    A conversation without turns, or with null ones, ends at the root. An empty table has no nodes. Ids must be distinct
    and not null; other columns are not read.
    """
    checkpoint_dir(conversations.sparkSession)
    turns = F.coalesce("turns", F.array())
    rows = conversations.select("conv_id", F.unhex(F.array_join(turns["mark"], "")).alias("path"), turns["size"].cast("array<long>").alias("sizes"))
    rows = rows.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    # Only the first and last path of each partition reach the driver.
    place = F.struct("path", "conv_id")
    bounds = sorted((tuple(r.first), bytes(r.last.path)) for r in rows.groupBy(F.spark_partition_id()).agg(
        F.min(place).alias("first"), F.max(place).alias("last")).collect())
    firsts = [(bytes(path), conv) for (path, conv), _ in bounds]
    lasts = [path for _, path in bounds]

    def build(batches):
        ids, paths, sizes = [], [], []
        for batch in batches:
            ids.append(batch.column(0).to_numpy())
            paths += batch.column(1).to_pylist()
            lists = batch.column(2)
            cuts, flat = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
            sizes += [flat[a:b] for a, b in zip(cuts, cuts[1:])]
        if paths:
            at = bisect_right(firsts, (paths[0], ids[0][0])) - 1
            yield partition_nodes(np.concatenate(ids), paths, sizes, lasts[at - 1] if at else None,
                                  firsts[at + 1][0] if at + 1 < len(firsts) else None)

    nodes = rows.mapInArrow(build, NODE_SCHEMA).checkpoint()
    partial = nodes.where("node is not null").groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")],
        F.flatten(F.sort_array(F.collect_list("ends"))).alias("ends"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends"]
    below_partial = nodes.where("node is null and parent is not null").drop("node", "parent_conv_id").unionByName(partial.drop("node"))
    parents = partial.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.where("node is null and parent is null").select(columns).union(
        below_partial.join(parents, "parent", "left").select(columns))
