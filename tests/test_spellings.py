"""Spellings of cities and groups of reviewers, on small cases that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import random

from reviewhouse.plans import spellings


def main_spellings(spark, places):
    """The main location of each, from ``(state, city, businesses)`` numbered from 1."""
    rows = [(i, state, city) for i, (state, city, _) in enumerate(places, 1)]
    located = [(f"{i}-{n}", i) for i, (_, _, count) in enumerate(places, 1) for n in range(count)]
    got = spellings.location_spellings(
        spark.createDataFrame(rows, "geolocation_id int, state string, city string"),
        spark.createDataFrame(located, "business_id string, geolocation_id int"),
    ).collect()
    return {r.geolocation_id: r.main_geolocation_id for r in got}


def test_spellings_of_a_city_share_the_one_with_most_businesses(spark):
    places = [
        ("A", "Harrow Gate", 1), ("A", "Harrowgate", 3), ("A", "harrowgate ", 3), ("B", "Harrowgate", 5),
        ("A", "Harowgate", 1), ("A", "Harowgape", 1), ("A", "Harwgap", 9), (None, "Harrowgate", 7),
        ("A", "Köln", 1), ("A", "Koln", 2), ("A", "Kolnar", 1), ("A", " ", 1), ("A", "K", 1), ("A", "ab", 1), ("A", "bc", 2),
    ]
    assert main_spellings(spark, places) == {
        1: 2, 2: 2, 3: 2, 4: 4, 5: 2, 6: 2, 7: 7, 9: 10, 10: 10, 11: 11, 12: 12, 13: 12, 14: 14, 15: 15,
    }
