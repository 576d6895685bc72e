"""Estimated top words: exact for small groups, close for large ones."""

from __future__ import annotations

import datetime as dt

from reviewhouse import jobs
from reviewhouse.plans.business_facts import business_top_words_approx


def test_small_groups_are_exact(spark, small_dir):
    exact = {}
    for r in jobs.business_word_counts(spark, small_dir).where("word != ''").collect():
        exact.setdefault((r.business_id, r.year), {})[r.word] = r.word_count
    got = {}
    for r in jobs.business_top_words_approx(spark, small_dir).orderBy("rank").collect():
        got.setdefault((r.business_id, r.year), []).append((r.word, r.word_count))
        assert r.rank == len(got[r.business_id, r.year])
    assert got.keys() == exact.keys()
    for group, words in got.items():
        assert [n for _, n in words] == sorted(exact[group].values(), reverse=True)[:15]
        assert all(exact[group][word] == n for word, n in words)
        assert words == sorted(words, key=lambda w: (-w[1], w[0]))


def test_frequent_words_of_a_large_group_are_found(spark):
    """Three words stand out among 20,000 others, with room for 500."""
    phrases = [f"{word} {word}{i}" for word, n in (("warm", 10_000), ("cosy", 6_000), ("loud", 4_000)) for i in range(n)]
    rows = [(str(i), "b", "u", dt.datetime(2020, 1, 1), 5, phrases[i::40]) for i in range(40)]
    attached = spark.createDataFrame(
        rows, "review_id string, business_id string, user_id string, date timestamp, stars int, keywords array<string>"
    )
    location = spark.createDataFrame([("b", 1)], "business_id string, geolocation_id int")
    got = business_top_words_approx(attached, location, tracked=500).orderBy("rank").collect()
    assert [r.word for r in got[:3]] == ["warm", "cosy", "loud"]
    for row, n in zip(got, (10_000, 6_000, 4_000)):
        assert n <= row.word_count <= n + 3.5 / 500 * 40_000
