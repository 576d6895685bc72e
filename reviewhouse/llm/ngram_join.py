"""Groups of near-duplicate documents, joined through prefix trees.

Two documents link when the Jaccard similarity of their word n-gram sets
reaches a threshold; a group is everything reachable by links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.batches import chain_hashes, mix, slices_by_size, word_hashes
from reviewhouse.operators.components import components

# A link stays unseen with at most this probability.
MISS = 1e-9
# N-grams in the same order along this many steps lead into the same subtree.
DEPTH = 5
# Sets of few n-grams seldom agree on so many steps, and some cannot; those of
# up to SHORT n-grams also follow paths of SHORT_DEPTH steps.
SHORT, SHORT_DEPTH = 14, 2
# N-grams of the documents that one task joins at a time, at most about twice this.
TREE_NGRAMS = 400_000


def ngram_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """The sorted, distinct n-gram hashes of each text; a shorter text is one n-gram."""
    for part in slices_by_size(texts, 400_000):
        hashes, first = word_hashes(texts[part], lower=True)
        for begin, end in zip(first[:-1], first[1:], strict=True):
            own = hashes[begin:end]
            yield np.unique(chain_hashes(own, min(words, len(own)))) if len(own) else own


def paths(ngrams: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """The set's path into each of several prefix trees, as hashes.

    Every tree orders all n-grams in its own way; the path is made of the
    first ``depth`` n-grams of the set in that order.
    """
    out = np.zeros(trees, np.uint64)
    orders = mix(np.arange(1, trees + 1, dtype=np.uint64)) | np.uint64(1)
    depth = min(depth, len(ngrams))
    for at in range(0, trees, 8):
        ranks = mix(ngrams[:, None] * orders[None, at:at + 8])
        top = np.sort(np.partition(ranks, depth - 1, axis=0)[:depth], axis=0)
        for step in top:
            out[at:at + 8] = mix(out[at:at + 8] * np.uint64(31) + step)
    return out


def n_trees(percent: int, depth: int, unions: range) -> int:
    """Trees needed so that two linked sets share a path in one of them.

    They share a path if the first ``depth`` n-grams of their union belong to
    both.  ``unions`` are the sizes that the union can have.
    """
    common = {union: -(-percent * union // 100) for union in unions}
    chances = [math.comb(n, depth) / math.comb(union, depth) for union, n in common.items() if n < union]
    if not chances:
        return 0
    chance = min(chances)
    return math.ceil(math.log(MISS) / math.log(1 - chance))


def linked_sets(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the smallest index of those it is linked with, directly or not.

    The sets stand in one prefix tree, most frequent n-grams first.  A search
    for a set's partners walks down the tree, shares the overlap counted so far
    between all sets below, and leaves a subtree once the n-grams missed there
    exceed what its longest useful set allows.  Sets leave the tree when they
    are found, so that a dense group is walked few times.
    """
    group = list(range(len(sets)))
    ngrams, frequency = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
    rank = np.empty(len(ngrams), np.int64)
    rank[np.argsort(-frequency, kind="stable")] = np.arange(len(ngrams))
    shared = int((frequency > 1).sum())
    rows = []
    for i, own in enumerate(sets):
        ranks = np.sort(rank[np.searchsorted(ngrams, own)])
        common = ranks[:np.searchsorted(ranks, shared)]
        # N-grams that no other set here has are missed for certain.
        if len(own) and 100 * len(common) >= percent * len(own):
            rows.append((common.tolist(), i))
    rows.sort()
    tree = _Tree([tokens for tokens, _ in rows], [len(sets[i]) for _, i in rows], percent)
    for start in range(len(rows)):
        if not tree.remove(start):
            continue
        found = [start]
        for at in found:
            found += tree.take_partners(at)
        least = min(rows[at][1] for at in found)
        for at in found:
            group[rows[at][1]] = least
    return group


class _Tree:
    """A path-compressed prefix tree over sorted token lists."""

    def __init__(self, rows: list[list[int]], sizes: list[int], percent: int) -> None:
        self.rows, self.sizes, self.percent = rows, sizes, percent
        # A node holds tokens [top, bottom) of one of its sets.
        self.top, self.bottom, self.example = [0], [0], [0]
        self.parent, self.children, self.ending = [-1], [[]], [[]]
        self.left, self.longest = [0], [0]
        self.home = []
        branch = [0]
        for i, row in enumerate(rows):
            before = rows[i - 1] if i else []
            common = next((k for k, (a, b) in enumerate(zip(before, row, strict=False)) if a != b), min(len(before), len(row)))
            last = -1
            while self.bottom[branch[-1]] > common:
                last = branch.pop()
            if self.bottom[branch[-1]] < common:
                node = self._node(self.top[last], common, i - 1, branch[-1])
                self.children[branch[-1]].remove(last)
                self.children[node].append(last)
                self.parent[last], self.top[last] = node, common
                branch.append(node)
            if common < len(row):
                branch.append(self._node(common, len(row), i, branch[-1]))
            self.ending[branch[-1]].append(i)
            self.home.append(branch[-1])
        for i, node in enumerate(self.home):
            while node >= 0:
                self.left[node] += 1
                self.longest[node] = max(self.longest[node], sizes[i])
                node = self.parent[node]

    def _node(self, top: int, bottom: int, example: int, parent: int) -> int:
        for column, value in ((self.top, top), (self.bottom, bottom), (self.example, example), (self.parent, parent),
                              (self.children, []), (self.ending, []), (self.left, 0), (self.longest, 0)):
            column.append(value)
        self.children[parent].append(len(self.top) - 1)
        return len(self.top) - 1

    def remove(self, i: int) -> bool:
        """Take a set out of the tree; false if it has left already."""
        node = self.home[i]
        if i not in self.ending[node]:
            return False
        self.ending[node].remove(i)
        while node >= 0:
            self.left[node] -= 1
            node = self.parent[node]
        return True

    def take_partners(self, i: int) -> list[int]:
        """Remove and return all sets that link with set ``i``."""
        own, size, percent = set(self.rows[i]), self.sizes[i], self.percent
        found, stack = [], [(0, 0)]
        while stack:
            node, overlap = stack.pop()
            bottom = self.bottom[node]
            overlap += len(own.intersection(self.rows[self.example[node]][self.top[node]:bottom]))
            longest = min(self.longest[node], 100 * size // percent)
            if (bottom - overlap) * (100 + percent) > 100 * longest - percent * size:
                continue
            found += [j for j in self.ending[node] if 100 * overlap >= percent * (size + self.sizes[j] - overlap)]
            stack += [(child, overlap) for child in self.children[node] if self.left[child]]
        for j in found:
            self.remove(j)
        return found


def first_blocks(members: DataFrame) -> DataFrame:
    """Where the sets of each component meet first: ``doc_id, n_ngrams, block``.

    Takes ``component, doc_id, n_ngrams``.  A large component is cut into
    parts; the first part goes to all others, so that about twice the
    component's n-grams are sent, however large it is.
    """
    parts = members.groupBy("component").agg(F.ceil(F.sum("n_ngrams") / TREE_NGRAMS).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    meets = F.when((part == 0) & (F.col("parts") > 1), F.sequence(F.lit(1).cast("long"), F.col("parts") - 1)).otherwise(F.array(part))
    return members.join(parts, "component").select("doc_id", "n_ngrams", "component", F.explode(meets).alias("part")).select(
        "doc_id", "n_ngrams", F.xxhash64("component", "part").alias("block"))


def open_blocks(inside: DataFrame) -> DataFrame:
    """Where sets of different groups meet that share a subtree: ``doc_id, n_ngrams, block``.

    Takes ``component, tree, path, doc_id, n_ngrams, group``.  The largest group
    of a subtree only has to meet the others there.  A component's sets meet
    subtree by subtree or all at once, whichever sends fewer n-grams.
    """

    def dealt(members: DataFrame, *unit: str) -> DataFrame:
        sizes = members.groupBy(*unit, "group").agg(F.sum("n_ngrams").alias("n")).groupBy(*unit).agg(
            F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("n")
        ).where("n > main.n").select(
            *unit, F.col("main.group").alias("main"), F.ceil(F.col("main.n") / TREE_NGRAMS).alias("n_main"),
            F.ceil((F.col("n") - F.col("main.n")) / TREE_NGRAMS).alias("n_other"),
        )
        # The parts of the other groups are numbered first.
        is_main, key = F.col("group") == F.col("main"), F.xxhash64("doc_id")
        part = F.when(is_main, F.col("n_other") + F.pmod(key, "n_main")).otherwise(F.pmod(key, "n_other"))
        partners = F.when(is_main, F.col("n_other")).otherwise(F.col("n_other") + F.col("n_main"))
        return members.join(sizes, [*unit]).select(
            "component", "doc_id", "n_ngrams", "group", F.xxhash64(*unit).alias("unit"), part.alias("part"), partners.alias("partners"))

    by_tree = dealt(inside, "component", "tree", "path")
    at_once = dealt(by_tree.select("component", "doc_id", "n_ngrams", "group").distinct(), "component")
    sent = F.sum(F.col("n_ngrams") * F.col("partners"))
    ways = by_tree.withColumn("way", F.lit(0)).union(at_once.withColumn("way", F.lit(1)))
    best = ways.groupBy("component", "way").agg(sent.alias("sent")).groupBy("component").agg(F.min_by("way", F.struct("sent", "way")).alias("way"))
    met = ways.join(best, ["component", "way"]).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("partners") - 1)))
    return met.where("part != other").select(
        "doc_id", "n_ngrams", F.xxhash64("unit", F.least("part", "other"), F.greatest("part", "other")).alias("block"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose ``words``-word n-gram sets are at least ``percent`` % alike (51 to 99).

    Takes ``doc_id`` and ``text`` and returns ``doc_id, n_ngrams,
    component_id``: the size of the set and the smallest ``doc_id`` reachable by
    links, which is its own for a document without links.  A-Z count as lower
    case.  A text with fewer words is one n-gram; a NULL or blank text has none
    and links with nothing.  Repeated rows are repeated in the result; a NULL
    ``doc_id`` stays alone; other columns are ignored.

    1. Equal sets collapse into the one with the smallest id.
    2. Each set follows its path into ``n_trees`` prefix trees with different
       global orders.  Sets that meet in some subtree, directly or through
       others, form a block; a link is missed with probability ``MISS``.
    3. Texts travel to their block, where ``linked_sets`` joins them exactly.
       Blocks above ``TREE_NGRAMS`` are cut into parts that all meet the first
       one, which already connects a large group of near copies.  Then only
       sets of different groups that share a subtree still have to meet.
    """
    if not 50 < percent < 100:
        raise ValueError(f"percent must be from 51 to 99, not {percent}")
    # Shares repeat with every hundred n-grams and only grow more favourable.
    trees = n_trees(percent, DEPTH, range(SHORT + 1, SHORT + 101))
    short_trees = n_trees(percent, SHORT_DEPTH, range(SHORT_DEPTH, SHORT + 1))
    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for doc_id, own in zip(frame["doc_id"], ngram_sets(frame["text"].tolist(), words), strict=True):
                digest = (np.bitwise_xor.reduce(own), mix(own).sum(dtype=np.uint64)) if len(own) else (0, 0)
                way = paths(own, trees, DEPTH).view(np.int64) if len(own) else None
                if 0 < len(own) <= SHORT:
                    way = np.append(way, paths(own, short_trees, SHORT_DEPTH).view(np.int64))
                found.append((doc_id, len(own), *(int(np.uint64(x).view(np.int64)) for x in digest), way))
            yield pd.DataFrame(found, columns=["doc_id", "n_ngrams", "digest", "digest2", "paths"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    filed = rows.mapInPandas(
        file, f"doc_id {id_type}, n_ngrams long, digest long, digest2 long, paths array<long>"
    ).checkpoint()
    same = ["n_ngrams", "digest", "digest2"]
    firsts = filed.where("n_ngrams > 0 AND doc_id IS NOT NULL").groupBy(same).agg(F.min("doc_id").alias("first"))
    # The paths are long: they move once, when it is known whose are needed.
    sets = filed.select("doc_id", *same).join(
        firsts.withColumnRenamed("first", "doc_id"), [*same, "doc_id"], "left_semi"
    ).dropDuplicates(["doc_id"]).checkpoint()
    steps = filed.join(sets, [*same, "doc_id"], "left_semi").select("doc_id", F.posexplode("paths").alias("tree", "path"))
    meeting = steps.groupBy("tree", "path").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    blocks = components(steps.join(meeting, ["tree", "path"]).select(F.col("doc_id").alias("a"), "b"))

    members = blocks.join(sets.select(F.col("doc_id").alias("id"), "n_ngrams"), "id").withColumnRenamed("id", "doc_id")

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        ids, sets = frame["doc_id"].tolist(), list(ngram_sets(frame["text"].tolist(), words))
        members: dict[int, list[int]] = {}
        for i, block in enumerate(frame["block"].tolist()):
            members.setdefault(block, []).append(i)
        links = []
        for own in members.values():
            own.sort(key=ids.__getitem__)
            links += [(ids[i], ids[own[j]]) for i, j in zip(own, linked_sets([sets[i] for i in own], percent), strict=True)]
        return pd.DataFrame(links, columns=["a", "b"])

    def links_in(placed: DataFrame) -> DataFrame:
        # A call joins many small blocks, or few large ones.
        calls = 1 + (placed.agg(F.sum("n_ngrams")).first()[0] or 0) // TREE_NGRAMS
        texts = rows.join(placed.select("doc_id", "block"), "doc_id").dropDuplicates(["doc_id", "block"])
        return texts.groupBy(F.pmod("block", F.lit(calls))).applyInPandas(join, f"a {id_type}, b {id_type}")

    links = links_in(first_blocks(members))
    # Up to two parts have met completely.
    large = members.groupBy("component").agg(F.sum("n_ngrams").alias("n")).where(F.col("n") > 2 * TREE_NGRAMS)
    if not large.isEmpty():
        known = components(links).select(F.col("id").alias("doc_id"), F.col("component").alias("group"))
        grouped = members.join(large.select("component"), "component").join(known, "doc_id", "left").withColumn(
            "group", F.coalesce("group", "doc_id"))
        inside = steps.join(meeting.select("tree", "path"), ["tree", "path"]).join(grouped, "doc_id")
        links = known.select(F.col("doc_id").alias("a"), F.col("group").alias("b")).union(links_in(open_blocks(inside).checkpoint()))
    linked = components(links).withColumnsRenamed({"id": "first"})
    groups = firsts.join(linked, "first", "left").select(*same, F.coalesce("component", "first").alias("_group"))
    return filed.join(groups, same, "left").select(
        "doc_id", "n_ngrams", F.when(F.col("doc_id").isNotNull(), F.coalesce("_group", "doc_id")).alias("component_id")
    )
