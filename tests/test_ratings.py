"""Fair ratings against a direct solution, and cases of bursts and refreshed facts that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest

from reviewhouse import jobs
from reviewhouse.plans import dimensions, fact_refresh, incremental, ratings
from reviewhouse.schemas import RAW_REVIEW
from reviewhouse.sources.store import TableStore

DAY = dt.datetime(2020, 12, 30)


def reviews(spark, rows):
    """Reviews from ``(review_id, user_id, business_id, date, stars)``."""
    return spark.createDataFrame([(*row, 0, 0, 0) for row in rows], RAW_REVIEW)


def solved(rows):
    """The exact ratings: the damped least-squares problem as one dense system."""
    rows = [r for r in rows if r.user_id is not None and r.business_id is not None and r.stars is not None]
    users, businesses = ({k: i for i, k in enumerate(sorted({r[c] for r in rows}))} for c in ("user_id", "business_id"))
    n = len(users)
    stars = np.array([r.stars for r in rows], float)
    system, right = np.eye(n + len(businesses)) * ratings.DAMPING, np.zeros(n + len(businesses))
    for r, above in zip(rows, stars - stars.mean()):
        u, b = users[r.user_id], n + businesses[r.business_id]
        system[u, u] += 1
        system[b, b] += 1
        system[u, b] += 1
        system[b, u] += 1
        right[[u, b]] += above
    solution = np.linalg.solve(system, right)
    return {k: stars.mean() + solution[n + i] for k, i in businesses.items()}


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_fair_ratings_equal_the_direct_solution(spark, data_root, data_set):
    folder = os.path.join(data_root, data_set)
    if not os.path.isdir(folder):
        pytest.skip(f"{data_set} not present")
    expected = solved(jobs.review_extract(spark, folder).collect())
    got = {r.business_id: r for r in jobs.business_fair_ratings(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for business_id, fair in expected.items():
        assert got[business_id].fair_stars == pytest.approx(fair, rel=1e-4)


def test_fair_ratings_settle_far_below_the_first_error(spark):
    draw = random.Random(5)
    rows = reviews(spark, [(str(i), f"u{draw.randrange(40)}", f"b{draw.randrange(15)}", DAY, draw.randint(1, 5)) for i in range(600)])
    got = {r.business_id: r.fair_stars for r in ratings.fair_ratings(rows, tolerance=1e-11, max_rounds=40).collect()}
    assert got == pytest.approx(solved(rows.collect()), abs=1e-10)


def test_fair_ratings_of_equal_or_no_reviews(spark):
    same = reviews(spark, [(str(i), f"u{i % 3}", f"b{i % 2}", None, 4) for i in range(9)])
    assert {(r.mean_stars, r.fair_stars) for r in ratings.fair_ratings(same).collect()} == {(4.0, 4.0)}
    assert ratings.fair_ratings(reviews(spark, [("1", None, "b", None, 4)])).collect() == []


def test_a_strict_reviewer_costs_a_business_less(spark):
    """Both businesses have the same mean, but only one of them was rated by somebody who is always strict."""
    rows = [(f"s{i}", "strict", f"other{i}", None, 1) for i in range(30)]
    rows += [(f"o{i}", f"u{i}", f"other{i}", None, 4) for i in range(30)]
    rows += [("1", "strict", "a", None, 2), ("2", "u1", "b", None, 2)]
    got = {r.business_id: r.fair_stars for r in ratings.fair_ratings(reviews(spark, rows)).collect()}
    assert got["a"] > got["b"]


def test_bursts_run_over_midnight_and_new_year(spark):
    hours = [0, 23, 47, 71, 71, 95.0003, 200, 210, 300]
    rows = [(str(i), "u", "b", DAY + dt.timedelta(hours=h), None if i == 1 else i % 5 + 1) for i, h in enumerate(hours)]
    got = ratings.review_bursts(reviews(spark, rows)).collect()
    assert [(r.first_review, r.last_review, r.review_count, r.mean_stars) for r in got] == [
        (DAY, DAY + dt.timedelta(hours=71), 5, (1 + 3 + 4 + 5) / 4)
    ]


def test_refreshing_facts_again_and_again_equals_a_rebuild(spark, small_dir, tmp_path):
    """Six deliveries with new, moved, corrected and unchanged reviews, folded together on the way."""
    pick = random.Random(2)
    raw = jobs.warehouse.RawInputs.from_folder(spark, small_dir)
    location, users = jobs._location(spark, small_dir), jobs._users(spark, small_dir)
    tips = jobs.activity.typed_kept_tips(raw.tip, location)
    known = {r.review_id: r for r in jobs.review_extract(spark, small_dir).orderBy("review_id").limit(400).collect()}
    store = TableStore(spark, str(tmp_path / "store"), fresh=True)

    def rebuilt():
        table = spark.createDataFrame(list(known.values()), RAW_REVIEW)
        return table, jobs.warehouse.fact_tables(table, tips, users, raw.keywords, location, loadable=True)

    table, facts = rebuilt()
    store.overwrite("reviews", table)
    for name, rows in facts.items():
        store.overwrite(name, jobs.conform(rows, jobs.TABLE_SCHEMAS[name]))
    ids = sorted(known)
    for delivery in range(6):
        changed = []
        for review_id in pick.sample(ids, 12):
            row = known[review_id].asDict()
            kind = pick.randrange(4)
            if kind == 0 and row["date"]:
                row["date"] = row["date"].replace(year=2005 + pick.randrange(3), day=1)
            elif kind == 1:
                row["business_id"] = known[pick.choice(ids)].business_id
            elif kind == 2:
                row["user_id"], row["stars"] = known[pick.choice(ids)].user_id, None
            changed.append(type(known[review_id])(**row))
        arriving = spark.createDataFrame(changed + changed[:2], RAW_REVIEW)
        known |= {r.review_id: r for r in changed}
        for _ in range(2):
            groups = fact_refresh.refresh_facts(store, arriving, raw.keywords, location, users, tips, compact_every=3)
        assert all(rows.isEmpty() for rows in groups.values()), "the repeated delivery changed something"
        if delivery % 2:
            table, facts = rebuilt()
            for name, rows in facts.items():
                got = fact_refresh.read_facts(store, name)
                assert sorted(map(str, got.collect())) == sorted(map(str, jobs.conform(rows, got.schema).collect()))
            assert sorted(map(str, incremental.read_reviews(store).collect())) == sorted(map(str, table.collect()))


def test_new_locations_keep_stored_ids(spark, tmp_path):
    place = "state string, city string"
    store = TableStore(spark, str(tmp_path / "store"), fresh=True)
    store.overwrite("geolocation", dimensions.geolocation_dimension(spark.createDataFrame([("B", "x"), (None, "x")], place)))
    arriving = spark.createDataFrame([("A", "x"), (None, "x"), ("B", "x "), ("B", None), ("B", ""), (None, "a"), ("A", "x")], place)
    assert [incremental.add_locations(store, arriving) for _ in range(2)] == [3, 0]
    assert sorted(map(tuple, store.read("geolocation").collect())) == [
        (1, None, "x"), (2, "B", "x"), (3, None, "a"), (4, "A", "x"), (5, "B", "x "),
    ]
    empty = TableStore(spark, str(tmp_path / "empty"), fresh=True)
    empty.overwrite("geolocation", store.read("geolocation").limit(0))
    assert incremental.add_locations(empty, arriving) == 4
    assert sorted(r.geolocation_id for r in empty.read("geolocation").collect()) == [1, 2, 3, 4]
