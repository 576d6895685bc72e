"""Embedding operators against direct computations over small, made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from reviewhouse.llm import vector_codes, vector_dedup

EMBEDDINGS = "vec_id long, embedding array<float>, label int, id long, n_links long, code string"
ODD_VECTORS = [None, [], [0.0] * 8, [1.0] * 7 + [None], [1.0] * 7 + [math.nan], [1.0] * 7 + [math.inf], [1.0] * 4]


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Random vectors with exact, scaled and near copies, NULL labels and unusable ones."""
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(8).tolist(), int(rng.integers(3))) for i in range(120)]
    for i in range(120, 200):
        vector, label = np.array(rows[i % 12][1]), rows[i % 12][2]
        near = vector * (1 + i % 3) + rng.standard_normal(8) * (i % 4) / 5
        rows.append((i, near.tolist(), label if i % 9 else None))
    rows += [(200 + i, vector, 1) for i, vector in enumerate(ODD_VECTORS)]
    return [(i, vector and [x if x is None else float(np.float32(x)) for x in vector], label) for i, vector, label in rows]


def table(spark, rows, partitions=4):
    return spark.createDataFrame([(*row, 9, 9, "x") for row in rows], EMBEDDINGS).repartition(partitions)


def finite(rows):
    return [r for r in rows if r[1] and len(r[1]) == 8 and all(x is not None and math.isfinite(x) for x in r[1])]


def expected_groups(rows, least_cosine):
    usable = [r for r in finite(rows) if any(r[1]) and r[2] is not None]
    links = {r[0]: set() for r in rows}
    for a in usable:
        for b in usable:
            dot = sum(x * y for x, y in zip(a[1], b[1]))
            if a[0] != b[0] and a[2] == b[2] and dot / math.hypot(*a[1]) / math.hypot(*b[1]) >= least_cosine:
                links[a[0]].add(b[0])
    found = set()
    for i, near in links.items():
        reached, new = {i}, {i}
        while new:
            new = set().union(*(links[j] for j in new)) - reached
            reached |= new
        found.add((i, len(near), min(reached), i == min(reached)))
    return found


@pytest.mark.parametrize("part_rows", [2048, 8])
def test_near_duplicate_vectors_equal_an_all_pairs_check(spark, vectors, monkeypatch, part_rows):
    monkeypatch.setattr(vector_dedup, "PART_ROWS", part_rows)
    got = vector_dedup.near_duplicates(table(spark, vectors), least_cosine=0.93).collect()
    assert len(got) == len(vectors)
    assert {tuple(r) for r in got} == expected_groups(vectors, 0.93)


def test_repeated_rows_and_missing_ids_of_vectors(spark):
    same = [0.5] * 8
    got = vector_dedup.near_duplicates(table(spark, [(1, same, 1), (1, same, 1), (2, same, 1), (None, same, 1), (3, same, 2)])).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (None, 0, None, False)]


def expected_codes(rows, parts, entries, rounds, scale):
    kept = sorted(finite(rows))
    width = 8 // parts
    cut = [[[math.floor(x * scale) for x in r[1][p * width:(p + 1) * width]] for p in range(parts)] for r in kept]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]

    def nearest(point, book):
        return min((sum((x - y) ** 2 for x, y in zip(point, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in cut:
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for i, points in members.items():
                book[i] = [sum(column) // len(points) for column in zip(*points)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    coded = [(r, [nearest(v[p], books[p]) for p in range(parts)]) for r, v in zip(kept, cut)]
    errors = [sum(distance for distance, _ in near) for _, near in coded]
    of_label = {}
    for (r, _), error in zip(coded, errors):
        of_label[r[2]] = of_label.get(r[2], 0) + error
    return {(r[0], "".join(f"{i:02x}" for _, i in near), error, of_label[r[2]], digest) for (r, near), error in zip(coded, errors)}


@pytest.mark.parametrize(("parts", "entries", "scale"), [(4, 16, 256), (2, 200, 3), (8, 5, 1)])
def test_vector_codes_equal_a_direct_search(spark, vectors, parts, entries, scale):
    """A small scale gives many ties between entries, and more entries than vectors give a small codebook."""
    got = vector_codes.encode(table(spark, vectors), parts=parts, entries=entries, rounds=2, scale=scale)
    assert {tuple(r) for r in got.collect()} == expected_codes(vectors, parts, entries, 2, scale)


def test_nearest_entry_search_keeps_ties_at_the_bound():
    """Sums far apart by exactly the best distance still have to be compared."""
    entries = np.array([[4, 4], [2, 2], [0, 0], [2, 2]])
    index, distance = vector_codes.nearest(np.array([[3, 3], [1, 1], [2, 2], [9, -9]]), entries)
    assert index.tolist() == [0, 1, 1, 2] and distance.tolist() == [2, 2, 0, 162]


def test_empty_tables_of_vectors(spark):
    empty = table(spark, [])
    assert vector_codes.encode(empty).collect() == []
    assert vector_dedup.near_duplicates(empty).collect() == []
    assert vector_codes.encode(table(spark, [(1, None, 1)])).collect() == []
