"""The conversation tree against a direct construction; all chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from reviewhouse.llm import conversation_trie

TURNS = "conv_id long, turn int, role string, text string, node string, depth int"


def expected_nodes(paths: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id in sorted(paths):
        for depth in range(len(paths[conv_id]) + 1):
            members.setdefault(tuple(paths[conv_id][:depth]), []).append(conv_id)
    found = set()
    for node, inside in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(n[:-1] == other for n in members if n)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ends = ",".join(str(c) for c in inside if len(paths[c]) == len(node))
        found.add((
            inside[0], len(node), members[node[:-1]][0] if node else None, len(inside), len(children), len(leaves), saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


@pytest.fixture(scope="module")
def chats() -> dict[int, list[tuple[str, str]]]:
    """Conversations that share openings, copies among them, one long and one without turns."""
    pick = random.Random(5)
    paths = {i: [("user", pick.choice(["hi", "hello", "hé"])) for _ in range(pick.randrange(6))] for i in range(-3, 60)}
    paths |= {100_000 * i: [("user", "hi"), ("assistant", "")] for i in range(1, 30)}
    paths[77] = [("user", str(i)) for i in range(150)]
    paths[78] = []
    return paths


@pytest.mark.parametrize(("subtree", "piece"), [(1000, 10_000), (2, 5)])
def test_tree_equals_a_direct_construction(spark, chats, monkeypatch, subtree, piece):
    monkeypatch.setattr(conversation_trie, "SUBTREE_CONVERSATIONS", subtree)
    monkeypatch.setattr(conversation_trie, "IDS_PER_PIECE", piece)
    rows = [(c, i, role, text, "x", 1) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = conversation_trie.prefix_nodes(spark.createDataFrame(rows, TURNS).repartition(5), ids).collect()
    expected = expected_nodes(chats)
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


def test_odd_turns(spark):
    """NULL numbers come first, NULL roles and texts are empty, repeated rows count, rows without an id do not."""
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (1, 3, "user", None), (2, 5, "", "a"), (2, 6, "user", "b"), (2, 6, "user", "b"), (None, 1, "user", "a")]
    got = conversation_trie.prefix_nodes(spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS)).collect()
    paths = {1: [("", "a"), ("user", "b"), ("user", "")], 2: [("", "a"), ("user", "b"), ("user", "b")]}
    assert {tuple(r) for r in got} == expected_nodes(paths)
    assert conversation_trie.prefix_nodes(spark.createDataFrame([], TURNS)).collect() == []


def test_queue_keeps_its_order_when_it_spills():
    pick = random.Random(1)
    queue, kept, taken = conversation_trie.SpillingQueue(length=50), [], []
    for _ in range(3000):
        item = (pick.randrange(500), pick.random())
        queue.push(item)
        kept.append(item)
        if pick.random() < 0.4:
            least = min(kept)
            kept.remove(least)
            assert queue.least() == least and queue.pop() == least
    while queue.least():
        taken.append(queue.pop())
    assert taken == sorted(kept)
