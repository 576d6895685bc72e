"""Benchmark items in documents against a direct search."""

from __future__ import annotations

import random
import re
from collections import Counter

from reviewhouse.llm.decontamination import decontaminate, find_items


def shingles(words):
    k = min(5, len(words))
    return Counter(tuple(words[i:i + k]) for i in range(len(words) - k + 1)) if words else Counter()


def test_planted_items_are_found(spark, documents):
    pick = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    # Made-up benchmark items; some are copied into documents, whole, edited or in part.
    items = [(i, pick.choices(vocabulary, k=pick.randint(14, 60))) for i in range(30)]
    rows = []
    for doc_id in range(120):
        words = pick.choices(vocabulary, k=pick.randint(0, 300))
        if doc_id % 3 == 0:
            own = list(pick.choice(items)[1])
            for _ in range(doc_id % 2):
                own[pick.randrange(len(own))] = "changed"
            at = pick.randint(0, len(words))
            words[at:at] = own[:len(own) - doc_id % 4]
        rows.append((doc_id, " ".join(words)))
    text = lambda words: ", ".join(words).upper()
    table = [(i, text(w)) for i, w in items] + [(90, None), (91, ""), (92, "two words"), (0, text(items[0][1]))]
    rows += [(900, None), (901, ""), (902, "Two words!"), (903, "two words more"), (0, rows[0][1])]
    want = {}
    for doc_id, body in rows:
        words = re.findall(r"\w+", (body or "").lower())
        for item_id, item in table:
            own = re.findall(r"\w+", (item or "").lower())
            target = shingles(own)
            for start in range(max(1, len(words) - len(own) + 1)) if own else ():
                if len(own) < 5 and len(words) != len(own):
                    continue
                window = shingles(words[start:start + len(own)])
                likeness = (window & target).total() / (window | target).total()
                if likeness >= max(0.8, want.get((doc_id, item_id), 0)):
                    want[doc_id, item_id] = likeness
    benchmark = spark.createDataFrame(table, "item_id long, text string").selectExpr("*", "1 AS doc_id")
    docs = documents(rows)
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in find_items(docs, benchmark).collect()}
    assert len(want) > 15 and got == want
    clean = decontaminate(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {d for d, _ in rows} - {d for d, _ in want}
    assert find_items(docs.limit(0), benchmark).count() == 0 and decontaminate(docs, benchmark.limit(0)).count() == len(rows)


def test_items_in_another_order_are_found(spark, documents):
    # A made-up item whose two sentences are swapped inside a longer document.
    first, second = [f"a{i}" for i in range(30)], [f"b{i}" for i in range(29)]
    around = [f"c{i}" for i in range(100)]
    benchmark = spark.createDataFrame([(1, " ".join(first + second))], "item_id long, text string")
    docs = documents([(7, " ".join(around[:50] + second + first + around[50:])), (8, " ".join(around + first))])
    found = find_items(docs, benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["start_word"], round(r["similarity"], 3)) for r in found] == [(7, 1, 50, 0.864)]
