"""Near-duplicate groups and repeated passages against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from reviewhouse.llm import substring_dedup
from reviewhouse.llm.batches import word_hashes
from reviewhouse.operators.components import components
from reviewhouse.llm.ngram_join import linked_sets, near_duplicates, ngram_sets
from reviewhouse.llm.substring_dedup import cut_repeats, remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed: int, n: int) -> list[tuple[int, str | None]]:
    """Random texts with copies, edited copies, shared passages and repeated words."""
    pick = random.Random(seed)
    words = [f"W{i}" for i in range(300)] + ["the", "\xa0x", "é"]
    passage = pick.choices(words, k=40)
    texts = []
    for i in range(n):
        text = pick.choices(words, k=pick.randint(0, 120))
        kind = i % 6
        if kind == 1 and texts:
            text = list(pick.choice(texts))
        elif kind in (2, 3) and texts:
            text = list(pick.choice(texts))
            for _ in range(pick.randint(1, 3)):
                text[pick.randrange(len(text)):][:1] = []
                text.insert(pick.randint(0, len(text)), pick.choice(words))
        elif kind == 4:
            at = pick.randint(0, len(text))
            text[at:at] = passage[pick.randint(0, 10):pick.randint(20, 40)]
        elif kind == 5:
            text += ["the"] * pick.randint(0, 40) + text[:20]
        texts.append(text or ["one"])
    rows = [(doc_id, " ".join(text)) for doc_id, text in zip(pick.sample(range(5 * n), n), texts, strict=True)]
    return [*rows, (10_000, None), (10_001, ""), (10_002, " \n"), (10_003, "The END"), (10_004, "the\tend"), (-3, "the " * 3000)]


def sets_of(rows, words):
    out = {}
    for doc_id, text in rows:
        own = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        k = min(words, len(own))
        out[doc_id] = {tuple(own[i:i + k]) for i in range(len(own) - k + 1)} if own else set()
    return out


def reachable(nodes, links):
    group = {i: i for i in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_brute_force(documents, words, percent):
    rows = made_up_texts(5, 400)
    sets = sets_of(rows, words)
    ids = sorted(sets)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[:i] if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    assert len(links) > 50
    want = reachable(ids, links)
    got = {r["doc_id"]: r for r in near_duplicates(documents([*rows, rows[0]]), words, percent).collect()}
    assert {i: (r["n_ngrams"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), want[i]) for i in ids}


def test_large_blocks_are_joined_in_parts(documents, monkeypatch):
    rows = made_up_texts(6, 150)
    whole = {tuple(r) for r in near_duplicates(documents(rows), 3, 90).collect()}
    monkeypatch.setattr("reviewhouse.llm.ngram_join.TREE_NGRAMS", 150)
    assert {tuple(r) for r in near_duplicates(documents(rows), 3, 90).collect()} == whole


def test_many_near_copies_do_not_gather_in_a_task(documents, monkeypatch, tmp_path):
    text = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*text, f"end{i}"])) for i in range(600)]
    # Half of the passage with other words: in the same subtrees, but not alike.
    rows += [(1000 + i, " ".join([*text[:45], *(f"x{i}y{k}" for k in range(15))])) for i in range(5)]
    log, sets_of_texts = tmp_path / "sizes", ngram_sets

    def measured(texts, words):
        sets = list(sets_of_texts(texts, words))
        with log.open("a") as out:
            out.write(f"{sum(map(len, sets))}\n")
        return iter(sets)

    monkeypatch.setattr("reviewhouse.llm.ngram_join.TREE_NGRAMS", 1500)
    monkeypatch.setattr("reviewhouse.llm.ngram_join.ngram_sets", measured)
    found = near_duplicates(documents(rows, partitions=60), words=5, percent=80).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: 0 if i < 1000 else i for i, _ in rows}
    sizes = [int(line) for line in log.read_text().split()]
    assert max(sizes) < 12 * 1500
    assert sum(sizes) < 6 * 605 * 57


def test_prefix_tree_finds_all_links():
    pick = np.random.default_rng(3)
    for percent in (60, 80, 90):
        base = [pick.choice(60, 25, replace=False) for _ in range(4)]
        sets = [np.unique(np.append(pick.permutation(base[i % 4])[pick.integers(0, 6):], pick.integers(60, 80, 2))).astype(np.uint64)
                for i in range(120)]
        links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
                 if 100 * len(set(a) & set(b)) >= percent * len(set(a) | set(b))]
        assert linked_sets(sets, percent) == list(reachable(range(120), links).values())


def test_short_texts_link_at_the_threshold(spark, documents):
    rows = []
    for i in range(300):
        # Sets of n - 1 and n n-grams with n from 5 to 14.
        text = [f"w{i}x{k}" for k in range(9 + i % 10)]
        rows += [(2 * i, " ".join(text[:-1])), (2 * i + 1, " ".join(text))]
    found = near_duplicates(documents(rows), words=5, percent=80).collect()
    assert {row.doc_id: row.component_id for row in found} == {doc_id: doc_id // 2 * 2 for doc_id, _ in rows}


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 200), (200, 150), (300, 300)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 200: 100, 150: 100}


@pytest.mark.parametrize("window", [13, 50])
def test_passages_equal_brute_force(documents, window):
    rows = made_up_texts(8, 300)
    first = {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        own = WORD.findall(text or "")
        for i in range(len(own) - window + 1):
            first.setdefault(tuple(own[i:i + window]), doc_id)
    want = {}
    for doc_id, text in rows:
        own = WORD.findall(text or "")
        gone = {k for i in range(len(own) - window + 1) if first[tuple(own[i:i + window])] < doc_id for k in range(i, i + window)}
        want[doc_id] = (" ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone))
    assert sum(w[2] > 0 for w in want.values()) > 5
    got = {r["doc_id"]: tuple(r["cut"]) for r in cut_repeats(documents(rows), window).collect()}
    assert got == want


def test_common_passages_are_settled_within_a_task(monkeypatch):
    """Only a key's smallest document has to be sent on, and it always is."""
    monkeypatch.setattr(substring_dedup, "KNOWN_WINDOWS", 40)
    rng, passages = np.random.default_rng(4), substring_dedup._Passages()
    seen, sent = {}, 0
    for _ in range(200):
        doc, key = rng.integers(0, 1000, 30), rng.integers(0, 45, 30).astype(np.uint64)
        settled = passages.repeats(doc, key)
        for d, k in zip(doc.tolist(), key.tolist()):
            seen.setdefault(k, set()).add(d)
        assert all(d > min(seen[k]) for d, k in zip(doc[settled].tolist(), key[settled].tolist()))
        sent += (~settled).sum()
    assert sent < 200 * 30 / 2


def test_a_frequent_word_does_not_gather_windows(documents, monkeypatch, tmp_path):
    # The word with the least hash would draw every window that holds it.
    candidates = [f"the{i}" for i in range(500)]
    common = candidates[int(np.argmin(word_hashes(candidates)[0]))]
    pick = random.Random(2)
    texts = [[common if pick.random() < 0.2 else f"w{pick.randrange(20_000)}" for _ in range(300)] for _ in range(200)]
    texts.append(texts[0][100:140])
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    log, repeats = tmp_path / "sizes", substring_dedup._repeats

    def measured(doc, key):
        with log.open("a") as out:
            out.write(f"{len(doc)}\n")
        return repeats(doc, key)

    monkeypatch.setattr(substring_dedup, "GROUP_BYTES", sum(len(text) for _, text in rows) // 40)
    monkeypatch.setattr(substring_dedup, "_repeats", measured)
    found = substring_dedup.repeated_windows(documents(rows, partitions=100), 13).collect()
    assert {(r["doc_id"], r["start"] + k) for r in found for k in range(r["n"])} == {(200, k) for k in range(28)}
    assert max(int(line) for line in log.read_text().split()) < 200 * 300 // 8


def test_rows_and_columns_stay(documents):
    text = " ".join(f"w{i}" for i in range(60))
    docs = documents([(1, text), (2, text + "  end"), (2, "other\ttext"), (None, text), (3, None)])
    docs = docs.selectExpr("*", "9 AS cut")
    out = remove_repeats(docs)
    assert out.columns == docs.columns
    assert sorted(map(str, (r["text"] for r in out.collect()))) == sorted(map(str, [text, "end", "other\ttext", text, None]))
    assert remove_repeats(docs.limit(0)).count() == 0 and near_duplicates(docs.limit(0)).count() == 0


def test_pipeline_moves_texts_by_id_only(spark):
    docs = spark.createDataFrame(
        [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (None, "x"), (None, "x")], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"hashpartitioning\(doc_id#\d+L?, text", plan)
        assert {tuple(r) for r in kept.collect()} == {(1, "a b c d e f"), (None, "x")} and kept.count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
