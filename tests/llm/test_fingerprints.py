"""Fingerprints of neighbouring documents."""

from __future__ import annotations

import hashlib

from reviewhouse.llm.fingerprints import COLUMNS, fingerprint, likeness, neighbour_fingerprints


def test_every_document_meets_the_next(documents, sample_texts):
    # Made-up extremes among real rows: NULL, empty, short and equal texts.
    rows = sorted([*sample_texts, (-5, None), (-4, ""), (-3, "ab"), (-2, "abcd" * 9000), (-1, "abcd" * 9000)])
    got = {row["doc_id"]: row for row in neighbour_fingerprints(documents(rows, 7)).collect()}
    assert len(got) == len(rows)
    for i, (doc_id, text) in enumerate(rows):
        text, following = text or "", rows[(i + 1) % len(rows)][1] or ""
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        own = fingerprint(text)
        row = got[doc_id]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["fingerprint"] == own.tobytes().hex()
        assert row["edited_fingerprint"] == fingerprint(edited).tobytes().hex()
        assert row["near_edited"] == likeness(own, fingerprint(edited))
        assert row["near_next"] == likeness(own, fingerprint(following))
    assert got[-2]["near_next"] == 1.0
    long = [row for row in got.values() if row["n_chars"] > 2000 and row["near_next"] < 1]
    assert sum(row["near_edited"] > row["near_next"] for row in long) > 0.95 * len(long)


def test_single_and_no_document(documents):
    (row,) = neighbour_fingerprints(documents([(1, "some words")])).collect()
    assert row["near_next"] == 1.0
    empty = neighbour_fingerprints(documents([]))
    assert empty.columns == COLUMNS and empty.count() == 0
