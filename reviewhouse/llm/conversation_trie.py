"""Prefix tree of conversations: which openings are shared, and what sharing them saves.

Every distinct sequence of first turns is a node.  Subtree totals come from
time-forward processing: nodes sorted from the deepest level up each pass
their totals to their parent through a priority queue, which holds them until
the parent's turn comes and spills to disk when it grows.

The tree is cut below the nodes that very many conversations share.  There are
at most ``TOP_NODES`` of those, whatever the input, as each of them stands for
more than that share of all turns.  The subtrees below are dealt to tasks and
processed side by side; what their roots pass on is then carried through the
small top part in the same way.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.session import new_work_dir

TOP_NODES = 10_000
# Subtrees of up to so many conversations are never cut.
SUBTREE_CONVERSATIONS = 1_000
# Messages that a queue keeps in memory.
QUEUE_LENGTH = 200_000
# Conversation ids joined to one piece of text before hashing.
IDS_PER_PIECE = 10_000

ROOT = b""
_PATH = "conv_id long, depth int, node binary, parent binary, chars long, ends boolean"
_NODE = "node binary, parent binary, conv_id long, depth int, n_convs long, n_children long, n_leaves long, saved_tokens long"


class SpillingQueue:
    """A priority queue of tuples that writes sorted runs to a temporary file when it outgrows memory."""

    def __init__(self, length: int = QUEUE_LENGTH):
        self.length = length
        self.heap: list[tuple] = []
        self.runs: list[tuple] = []  # the least item of every run, with the run's number and the rest of it

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.length:
            file = tempfile.TemporaryFile()
            self.heap.sort()
            for start in range(0, len(self.heap), 1000):
                pickle.dump(self.heap[start:start + 1000], file)
            self.heap = []
            file.seek(0)
            rest = self._read(file)
            heapq.heappush(self.runs, (next(rest), id(rest), rest))

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return

    def least(self) -> tuple | None:
        firsts = [items[0] for items in (self.heap, self.runs and self.runs[0]) if items]
        return min(firsts, default=None)

    def pop(self) -> tuple:
        if self.heap and (not self.runs or self.heap[0] <= self.runs[0][0]):
            return heapq.heappop(self.heap)
        item, number, rest = self.runs[0]
        following = next(rest, None)
        if following is None:
            heapq.heappop(self.runs)
        else:
            heapq.heapreplace(self.runs, (following, number, rest))
        return item


def _batches_of(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    some: list[tuple] = []
    for row in rows:
        some.append(row)
        if len(some) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)
            some = []
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


_ARROW = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}


def _arrow(schema: str) -> pa.Schema:
    return pa.schema([(name, _ARROW[kind]) for name, kind in (field.split() for field in schema.split(","))])


def _follow_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on every conversation's path, from its turns in order.

    A node is named by the hash of its last turn and its parent's name, so
    equal openings get equal names in every task.
    """

    def paths() -> Iterator[tuple]:
        last = None
        for conv_id, digest, chars in _rows_of(batches):
            if last is None or last[0] != conv_id:
                if last:
                    yield *last, True
                last = (conv_id, 0, ROOT, None, 0)
            if digest is not None:
                yield *last, False
                node = last[2]
                last = (conv_id, last[1] + 1, hashlib.md5(node + digest).digest(), node, chars)
        if last:
            yield *last, True

    return _batches_of(paths(), _arrow(_PATH))


def _pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up subtree totals over nodes that come sorted from the deepest level up, then by name.

    The totals that a node comes with are those of children processed elsewhere.
    A node is returned once its parent is reached, with the parent's
    conversation; nodes whose parent is not here are returned without it.
    """

    def finished() -> Iterator[tuple]:
        queue = SpillingQueue()
        for node, parent, conv_id, depth, n_convs, n_children, n_leaves, saved, own in _rows_of(batches):
            while (least := queue.least()) and least[:2] <= (-depth, node):
                _, to, *child = queue.pop()
                if to == node:
                    n_children, n_leaves, saved = n_children + 1, n_leaves + child[5], saved + child[6]
                yield child[0], to, *child[1:], conv_id if to == node else None
            done = (node, conv_id, depth, n_convs, n_children, max(n_leaves, 1), saved + own)
            if parent is None:
                yield node, None, *done[1:], None
            else:
                queue.push((1 - depth, parent, *done))
        while queue.least():
            _, to, *child = queue.pop()
            yield child[0], to, *child[1:], None

    return _batches_of(finished(), _arrow(f"{_NODE}, parent_conv_id long"))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces of text, which come in order, joined by commas."""

    def hashes() -> Iterator[tuple]:
        last, digest = None, None
        for node, text in _rows_of(batches):
            if digest and node == last:
                digest.update(b",")
            else:
                if digest:
                    yield last, digest.hexdigest()
                last, digest = node, hashlib.sha256()
            digest.update(text.encode())
        if digest:
            yield last, digest.hexdigest()

    return _batches_of(hashes(), _arrow("node binary, ends_sha256 string"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text) of the conversations.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name more
    ``conv_id`` that have no turns.  The members of a node are the conversations
    that start with its sequence; the root, at depth 0, is the empty sequence.

    * ``conv_id``: smallest member; with ``depth`` it names the node
    * ``parent_conv_id``: the parent's ``conv_id``, NULL for the root
    * ``n_convs``, ``n_children``: members and child nodes
    * ``n_leaves``: nodes without children in the subtree, itself included
    * ``saved_tokens``: characters that need not be stored or computed again,
      ``(n_convs - 1) * length of the last text`` over the subtree
    * ``ends_sha256``: hash of the ids, ascending and joined by commas, of the
      members that end at the node

    NULL turn numbers come first; turns with equal numbers are ordered by role
    and then by a hash, and repeated rows are turns of their own.  NULL roles and
    texts count as empty.  Rows without a ``conv_id`` are left out, and an empty
    table gives an empty result.  A conversation's turns pass through one task,
    as a stream of hashes.
    """
    spark = turns.sparkSession
    folder = new_work_dir(spark, "conversation-trie")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))).alias("digest"),
        F.length(text).cast("long").alias("chars"),
    )
    if conversations is not None:
        hashed = hashed.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    # Dealt by a hash of the id: Spark would take the union of two tables grouped by conversation
    # as grouped and leave out the exchange, though coalescing deals the two tables differently.
    in_order = hashed.where("conv_id IS NOT NULL").repartition(F.xxhash64("conv_id")).sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "digest"
    )
    paths = stored(in_order.select("conv_id", "digest", "chars").mapInArrow(_follow_paths, _PATH), "paths")

    nodes = stored(
        paths.groupBy("node", "parent", "depth", "chars").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).select(
            "node", "parent", "conv_id", "depth", "n_convs", *[F.lit(0).cast("long").alias(name) for name in ("n_children", "n_leaves", "saved_tokens")],
            ((F.col("n_convs") - 1) * F.col("chars")).alias("own"),
        ), "nodes",
    )
    # All n_convs add up to the length of all paths, so at most TOP_NODES nodes are above this.
    most = max(paths.count() // TOP_NODES, SUBTREE_CONVERSATIONS)
    top = nodes.where(F.col("n_convs") > most)
    top_names = F.broadcast(top.select("node"))

    # A node's smallest member leads through the root of its subtree.
    subtrees = paths.join(top_names, "node", "left_anti").groupBy("conv_id").agg(F.min_by("node", "depth").alias("subtree"))
    below = nodes.where(F.col("n_convs") <= most).join(subtrees, "conv_id").repartition("subtree")
    upward = [F.col("depth").desc(), F.col("node")]
    schema = f"{_NODE}, parent_conv_id long"
    done = stored(below.select(*nodes.columns).sortWithinPartitions(*upward).mapInArrow(_pass_up, schema), "subtrees")

    passed = done.where("parent_conv_id IS NULL AND parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    totals = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")]
    top = top.drop("n_children", "n_leaves", "saved_tokens").join(passed, "node", "left")
    top = top.select("node", "parent", "conv_id", "depth", "n_convs", *totals, "own").coalesce(1)
    top_done = stored(top.sortWithinPartitions(*upward).mapInArrow(_pass_up, schema), "top")

    parents = F.broadcast(top_done.select(F.col("node").alias("parent"), F.col("conv_id").alias("top_conv_id")))
    done = done.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id")).drop("top_conv_id")

    piece = F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    pieces = paths.where("ends").groupBy("node", piece).agg(ids.alias("ids"))
    ends = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(_hash_ends, "node binary, ends_sha256 string")
    return done.unionByName(top_done).join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
