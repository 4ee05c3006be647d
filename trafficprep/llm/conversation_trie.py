"""The prefix tree of many conversations: which beginnings they share, and what that saves.

Every distinct beginning of a conversation is a node.  Tasks build tries of their own
conversations in memory, and Spark adds up the nodes that several tries have.  A beginning that a
third of all conversations share is so one row per trie before anything is shuffled.

The tries are z-fast.  They keep compacted nodes only: a run of turns without a branch or an end is
one node, found in a hash table under the key of its beginning at one depth, the two-fattest
number of its run.  A conversation's place is then found by a binary search over its depths, with
one look-up per step however long it is.  Finished tries spread their nodes out, one per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficprep.llm.digests import joined_digests
from trafficprep.session import stage

#: Turns that a task puts into one trie before it hands on the nodes.
TRIE_TURNS = 400_000
#: Bytes of a node's key, which names a whole beginning.
KEY_BYTES = 16
ROOT = b""


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the largest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Node:
    """A run of turns, from after ``start`` to ``end``, that all its conversations share.

    ``path`` is one of these conversations: the keys of its beginnings and the characters in them.
    """

    __slots__ = ("start", "end", "path", "parent", "children", "least", "sums")

    def __init__(self, start: int, end: int, path, parent: Node | None, width: int):
        self.start, self.end, self.path, self.parent = start, end, path, parent
        self.children: dict[bytes, Node] = {}
        self.least, self.sums = None, [0] * width

    @property
    def handle(self) -> bytes:
        return self.path[0][two_fattest(self.start, self.end)]


class Trie:
    """A z-fast trie of conversations, each given as (keys, characters) of all its beginnings.

    Both lists start with the empty beginning.  ``width`` numbers are added up over the
    conversations below each node.
    """

    def __init__(self, width: int):
        self.width = width
        self.root = Node(0, 0, ([ROOT], [0]), None, width)
        self.handles: dict[bytes, Node] = {}
        self.nodes = [self.root]

    def locate(self, keys: list[bytes]) -> tuple[Node, int]:
        """The node where a conversation leaves the trie, and the depth up to which they agree."""
        node, low, high = self.root, 0, len(keys) - 1
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(keys[middle])
            if found is None:
                high = middle - 1
            elif found.end < len(keys) and keys[found.end] == found.path[0][found.end]:
                node, low = found, found.end
            else:
                return found, self._agree(found, middle, keys)
        if low + 1 < len(keys) and (child := node.children.get(keys[low + 1])):
            return child, self._agree(child, low + 1, keys)
        return node, low

    @staticmethod
    def _agree(node: Node, low: int, keys: list[bytes]) -> int:
        """The last depth, from ``low`` on, at which the keys equal those of the node's run."""
        high = min(node.end, len(keys) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if keys[middle] == node.path[0][middle] else (low, middle - 1)
        return low

    def _add(self, start: int, end: int, path, parent: Node) -> Node:
        node = Node(start, end, path, parent, self.width)
        parent.children[path[0][start + 1]] = node
        self.handles[node.handle] = node
        self.nodes.append(node)
        return node

    def insert(self, name, keys: list[bytes], chars: list[int], numbers: Sequence[int]) -> None:
        node, depth = self.locate(keys)
        if depth < node.end:  # The conversation leaves or ends inside the node's run: cut it there.
            del self.handles[node.handle]
            upper = self._add(node.start, depth, node.path, node.parent)
            node.start, node.parent = depth, upper
            upper.children[node.path[0][depth + 1]] = node
            self.handles[node.handle] = node
            node = upper
        if depth < len(keys) - 1:
            node = self._add(depth, len(keys) - 1, (keys, chars), node)
        node.least = name if node.least is None else min(node.least, name)
        node.sums = [a + b for a, b in zip(node.sums, numbers)]

    def spread(self) -> Iterator[tuple]:
        """(depth, key, parent's key, least name, characters before, characters, *sums) per beginning."""
        for node in sorted(self.nodes, key=lambda node: -node.end):
            if (parent := node.parent) is not None:
                parent.least = node.least if parent.least is None else min(parent.least, node.least)
                parent.sums = [a + b for a, b in zip(parent.sums, node.sums)]
            keys, chars = node.path
            for depth in range(node.start + 1, node.end + 1):
                before = chars[depth - 1]
                yield depth, keys[depth], keys[depth - 1], node.least, before, chars[depth] - before, *node.sums
        yield 0, ROOT, None, self.root.least, 0, 0, *self.root.sums


def _shared_nodes(paths: DataFrame, numbers: Sequence[str]) -> DataFrame:
    """The nodes of all conversations, with the sums of some of their columns."""
    names = ["depth", "key", "parent_key", "id", "before", "chars", *numbers]
    id_type = paths.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, turns, kind = Trie(len(numbers)), 0, pa.null()

        def take() -> Iterator[pa.RecordBatch]:
            types = [pa.int64(), pa.binary(), pa.binary(), kind, *[pa.int64()] * (2 + len(numbers))]
            rows: list[tuple] = []
            for row in trie.spread():
                rows.append(row)
                if len(rows) == 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            kind = batch.schema.field("id").type
            for name, keys, chars, *values in zip(*(column.to_pylist() for column in batch.columns)):
                trie.insert(name, [ROOT, *keys], [0, *chars], values)
                turns += len(keys) + 1
                if turns >= TRIE_TURNS:
                    yield from take()
                    trie, turns = Trie(len(numbers)), 0
        if turns:
            yield from take()

    schema = f"depth long, key binary, parent_key binary, id {id_type}, before long, chars long"
    nodes = paths.select("id", "keys", "chars", *numbers).mapInArrow(run, ", ".join([schema, *(f"{n} long" for n in numbers)]))
    return nodes.groupBy("key").agg(
        *[F.first(name).alias(name) for name in ("depth", "parent_key", "before", "chars")],
        F.min("id").alias("id"),
        *[F.sum(name).alias(name) for name in numbers],
    )


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn digests and lengths of whole conversations into keys and characters of their beginnings."""
    for batch in batches:
        keys, chars = [], []
        for digests, lengths in zip(batch.column("digests").to_pylist(), batch.column("lengths").to_pylist()):
            key, total, path, counts = ROOT, 0, [], []
            for digest, length in zip(digests, lengths):
                key, total = hashlib.blake2b(key + digest, digest_size=KEY_BYTES).digest(), total + length
                path.append(key)
                counts.append(total)
            keys.append(path)
            chars.append(counts)
        arrays = [batch.column("id"), pa.array(keys, pa.list_(pa.binary())), pa.array(chars, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(arrays, ["id", "keys", "chars"])


def conversation_paths(turns: DataFrame, id_col: str = "conv_id", ids: DataFrame | None = None) -> DataFrame:
    """``id, keys, chars``: for each conversation, every beginning's key and characters.

    A task holds about 50 bytes per turn of a conversation, never its texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    slim = turns.select(
        F.col(id_col).alias("id"),
        F.struct(F.col("turn").alias("turn"), role.alias("role"), digest.alias("digest"), F.length(text).cast("long").alias("length")).alias("said"),
    )
    if ids is not None:
        slim = slim.unionByName(ids.select(F.col(id_col).alias("id")), allowMissingColumns=True)
    whole = slim.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    listed = whole.select("id", F.col("said.digest").alias("digests"), F.col("said.length").alias("lengths"))
    return listed.mapInArrow(_chain, f"id {slim.schema['id'].dataType.simpleString()}, keys array<binary>, chars array<long>")


def conversation_trie(turns: DataFrame, id_col: str = "conv_id", ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns`` has the columns ``turn``, ``role``, ``text`` and ``id_col``; others are ignored.
    Turns are ordered by number (nulls first); those of one number by role and a digest of the text.
    Null roles and texts are empty ones.  ``ids`` may list conversations that have no turns.  Turns
    without an id belong to no conversation.  An empty table gives an empty result.

    Returns ``key`` and ``parent_key``; ``depth``, the turns of the beginning; ``id`` and
    ``parent_id``, the least conversation that starts with it and with its parent; ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children below it or itself); ``saved``, the
    characters that sharing the nodes from it on saves; and ``ends_sha256``, the digest of the
    comma-joined ids of the conversations that end there.
    """
    paths = stage(conversation_paths(turns, id_col, ids), "conversation-paths")
    counted = paths.withColumns({"n_convs": F.lit(1).cast("long"), "total": F.coalesce(F.try_element_at("chars", F.lit(-1)), F.lit(0).cast("long"))})
    nodes = stage(_shared_nodes(counted, ["n_convs", "total"]), "trie-nodes")
    families = nodes.where("depth > 0").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = stage(nodes.join(families, "key", "left").fillna(0, ["n_children"]), "trie-nodes")

    # Each node is owned by its least conversation, which then owns all that follow on its path.
    # So sums over the nodes below one are sums over the conversations that pass it.
    owners = stage(
        nodes.groupBy("id").agg(
            F.sum("chars").alias("own"),
            F.sum(F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("n_leaves"),
            F.min("before").alias("since"),
        ),
        "trie-owners",
    )
    below = stage(_shared_nodes(paths.join(owners, "id"), ["own", "n_leaves"]).select("key", "own", "n_leaves"), "trie-sums")

    end = F.coalesce(F.try_element_at("keys", F.lit(-1)), F.lit(ROOT))
    ends = joined_digests(paths.select(end.alias("key"), "id", F.col("id").cast("string").alias("name")), "key", ["id"], "name", ",")
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("id").alias("parent_id"))
    kept_once = F.col("own") - (F.col("before") - F.col("since"))
    return (
        nodes.join(below, "key")
        .join(stage(ends, "trie-ends"), "key", "left")
        .join(owners.select("id", "since"), "id")
        .join(parents, "parent_key", "left")
        .select(
            "key",
            "parent_key",
            "id",
            "depth",
            "parent_id",
            "n_convs",
            "n_children",
            "n_leaves",
            (F.col("total") - F.col("n_convs") * F.col("before") - kept_once).alias("saved"),
            F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
