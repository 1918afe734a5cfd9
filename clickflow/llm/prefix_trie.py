"""Prefix trie of conversations: which openings many conversations share, and what sharing saves.

A node is a distinct sequence of first turns. Conversations are sorted by their turns and dealt
into ranges, so nearly every node lies in one range. Within a range, turns are numbered by a
dictionary and the conversations are inserted into a ternary search tree, medians first, which
keeps it balanced. Only nodes on the first or the last path of a range can reach into another
one; these few are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.plans.workspace import store

#: Bytes that stand for a turn on a path: 16 of a hash, then 8 for the length of its text.
TURN_BYTES = 24

#: Turns and conversations in one range and its tree, which bounds a task's memory.
BLOCK = 250_000

_PARTS = ("block long, key binary, parent_key binary, conv_id long, parent_conv_id long, "
          "depth long, text_bytes long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ended array<long>")
_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


class TurnTree:
    """A ternary search tree over sequences of turn numbers.

    The children of a trie node are a binary tree of their own: ``middle`` leads from a node to
    its root, ``low`` and ``high`` to smaller and larger siblings. 0 is the trie's root, which
    nothing leads to, so it also stands for "none".
    """

    def __init__(self) -> None:
        self.turn, self.low, self.middle, self.high, self.parent = [-1], [0], [0], [0], [0]

    def insert(self, turns: Iterable[int]) -> int:
        """Add a sequence; the node where it ends."""
        node = 0
        for turn in turns:
            links, owner = self.middle, node
            at = links[owner]
            while at and self.turn[at] != turn:
                links, owner = (self.low if turn < self.turn[at] else self.high), at
                at = links[owner]
            if not at:
                at = links[owner] = len(self.turn)
                self.turn.append(turn)
                self.parent.append(node)
                for empty in (self.low, self.middle, self.high):
                    empty.append(0)
            node = at
        return node


def medians_first(count: int) -> Iterator[int]:
    """The numbers below ``count``, each range's middle before its halves."""
    ranges = [(0, count)]
    while ranges:
        first, end = ranges.pop()
        if first < end:
            middle = (first + end) // 2
            yield middle
            ranges += [(first, middle), (middle + 1, end)]


def _keys(path: bytes) -> list[bytes]:
    """A key for every beginning of a path, the empty one first."""
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.digest()]
    for at in range(0, len(path), TURN_BYTES):
        digest.update(path[at:at + TURN_BYTES])
        keys.append(digest.digest())
    return keys


def count_block(paths: list[bytes], ids: list[int], block: int) -> list[tuple]:
    """One row of ``_PARTS`` per trie node of sorted conversations.

    Nodes on the first and last path have a ``key``. Their children, leaves and savings leave
    out those of other such nodes below them, which may go on in other blocks.
    """
    starts = [i for i, path in enumerate(paths) if not i or path != paths[i - 1]]
    distinct = [paths[i] for i in starts]
    units, codes = np.unique(np.frombuffer(b"".join(distinct), f"S{TURN_BYTES}"), return_inverse=True)
    lengths, codes = np.frombuffer(units.tobytes(), ">u8")[2::3].tolist(), codes.tolist()
    ends = np.cumsum([len(path) // TURN_BYTES for path in distinct]).tolist()

    tree, ended = TurnTree(), {}
    for i in medians_first(len(distinct)):
        node = tree.insert(codes[ends[i - 1] if i else 0:ends[i]])
        ended[node] = ids[starts[i]:starts[i + 1] if i + 1 < len(starts) else len(ids)]

    parent, size = tree.parent, len(tree.parent)
    depth, keys = [0] * size, {}
    for node in range(1, size):
        depth[node] = depth[parent[node]] + 1
    for i in (0, len(distinct) - 1):
        node = tree.insert(codes[ends[i - 1] if i else 0:ends[i]])
        for key in reversed(_keys(distinct[i])):
            keys[node], node = key, parent[node]

    # Nodes are numbered from the root down, so going backwards meets children first.
    members, least = [0] * size, [0] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node, found in ended.items():
        members[node], least[node] = len(found), found[0]
    for node in range(size - 1, 0, -1):
        above = parent[node]
        least[above] = min(least[above], least[node]) if members[above] else least[node]
        members[above] += members[node]
        if node not in keys:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * lengths[tree.turn[node]]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    return [(block, keys.get(node), keys.get(parent[node]) if node else None, least[node],
             least[parent[node]] if node and parent[node] not in keys else None, depth[node],
             lengths[tree.turn[node]] if node else 0, members[node], children[node], leaves[node],
             saved[node], ended.get(node)) for node in range(size)]


def _grow(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in _PARTS.split(", ")]
    block, paths, ids, size = TaskContext.get().partitionId() << 33, [], [], 0
    for batch in batches:
        for path, conv_id in zip(batch["path"], batch["conv_id"].tolist()):
            paths.append(bytes(path))
            ids.append(conv_id)
            size += 1 + len(path) // TURN_BYTES
            if size >= most:
                yield pd.DataFrame(count_block(paths, ids, block), columns=names, dtype=object)
                block, paths, ids, size = block + 1, [], [], 0
    if paths:
        yield pd.DataFrame(count_block(paths, ids, block), columns=names, dtype=object)


def _merge(nodes: pd.DataFrame) -> pd.DataFrame:
    """Children, leaves and savings of nodes with a key, from the deepest up."""
    nodes = nodes.sort_values("depth", ascending=False).to_dict("records")
    by_key = {node["key"]: node for node in nodes}
    for node in nodes:
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["text_bytes"]
        above = by_key.get(node["parent_key"])
        node["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    return pd.DataFrame(nodes, columns=["key", *_NODE], dtype=object)


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has a row per node, named by its least member and its depth.

    Columns: ``conv_id``, ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes of the subtree) and ``saved_tokens`` (summed over the subtree:
    bytes of a node's last text, times its members but one).

    ``ended`` lists the conversations that end at a node: ``conv_id`` and ``depth`` of the node,
    and arrays ``ended`` of bounded length, in ascending order within and by ``block``.
    """

    nodes: DataFrame
    ended: DataFrame


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path)``: the turns of each conversation in order, ``TURN_BYTES`` bytes each."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    told_apart = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    unit = F.concat(F.substring(F.sha2(told_apart, 256), 1, 32),
                    F.lpad(F.hex(F.octet_length(text)), 16, "0"))
    units = F.transform(F.sort_array(F.collect_list(F.struct("turn", unit.alias("unit")))),
                        lambda turn: turn["unit"])
    paths = (turns.where("conv_id IS NOT NULL").groupBy("conv_id")
             .agg(F.unhex(F.array_join(units, "")).alias("path")))
    if conversations is None:
        return paths
    wanted = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
    return wanted.join(paths, "conv_id", "left").withColumn(
        "path", F.coalesce("path", F.lit(b"")))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None,
               block: int = BLOCK) -> PrefixTrie:
    """The prefix trie of all conversations in ``turns`` of ``(conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, NULL first; those of equal ``turn`` have a fixed order of
    their own. A NULL role or text counts as empty. ``conversations`` names the conversations
    that count, if they are not just those of ``turns``; one without turns ends at the root. Rows
    without a ``conv_id`` are left out, repeated rows are turns of their own, and further columns
    are ignored. Without conversations there are no nodes.

    Texts are hashed where they are read and not moved. A conversation takes 24 bytes a turn in
    one task. The nodes that ranges share are two paths per range, and one task merges them. ``block`` is the number of
    turns and conversations in a range, at most.
    """
    parts = store(conversation_paths(turns, conversations)
                  .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                  .mapInPandas(lambda batches: _grow(batches, block), _PARTS),
                  "prefix-trie")
    total = lambda name: F.sum(name).alias(name)
    shared = (parts.where("key IS NOT NULL").groupBy("key", "parent_key", "depth", "text_bytes")
              .agg(F.min("conv_id").alias("conv_id"),
                   *map(total, ("n_convs", "n_children", "n_leaves", "saved_tokens"))))
    shared = store(shared.groupBy().applyInPandas(
        _merge, "key binary, " + ", ".join(f"{c} long" for c in _NODE)), "prefix-trie-shared")

    inner = parts.where("key IS NULL")
    names = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    nodes = (inner.where("parent_key IS NULL").select(_NODE)
             .unionByName(inner.where("parent_key IS NOT NULL").join(names, "parent_key")
                          .withColumn("parent_conv_id", F.col("above")).select(_NODE))
             .unionByName(shared.select(_NODE)))
    columns = ["conv_id", "depth", "block", "ended"]
    ended = (inner.where("ended IS NOT NULL").select(columns)
             .unionByName(parts.where("key IS NOT NULL AND ended IS NOT NULL")
                          .select("key", "block", "ended")
                          .join(shared.select("key", "conv_id", "depth"), "key").select(columns)))
    return PrefixTrie(nodes, ended)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, comma-joined, for rows sorted by node and block."""
    node, digest = None, None
    for batch in batches:
        out = []
        for conv_id, depth, ids in zip(batch["conv_id"], batch["depth"], batch["ended"]):
            if (conv_id, depth) != node:
                if node:
                    out.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ids)).encode())
        yield pd.DataFrame(out, columns=["conv_id", "depth", "sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["conv_id", "depth", "sha256"])


def with_ended_digest(trie: PrefixTrie, name: str) -> DataFrame:
    """``trie.nodes`` with the SHA-256 of the ids that end at each node, in decimal.

    Ids are read in order and never held together, however many conversations are the same.
    """
    digests = (trie.ended.repartition("conv_id", "depth")
               .sortWithinPartitions("conv_id", "depth", "block")
               .mapInPandas(_digests, "conv_id long, depth long, sha256 string"))
    return (trie.nodes.join(digests, ["conv_id", "depth"], "left")
            .withColumn(name, F.coalesce("sha256", F.sha2(F.lit(b""), 256))).drop("sha256"))
