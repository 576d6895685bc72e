"""Erasing users leaves the warehouse as if they had never been delivered."""

from __future__ import annotations

from dataclasses import replace

from reviewhouse.plans import dimensions, erasure, fact_refresh, incremental
from reviewhouse.plans.warehouse import RawInputs, load_warehouse
from reviewhouse.sources.store import TableStore
from tests.helpers import rows_of


def contents(store):
    """The five tables that hold users, or facts from their reviews."""
    return {
        "users": rows_of(store.read("users")),
        "reviews": rows_of(incremental.read_reviews(store)),
        "tips": rows_of(store.read("tips").drop("tip_id")),
        **{name: rows_of(fact_refresh.read_facts(store, name)) for name in ("users_facts", "business_facts")},
    }


def test_erasure_equals_a_load_without_the_users(spark, small_dir, tmp_path):
    raw = RawInputs.from_folder(spark, small_dir)
    # A third of the users, one unknown id, a repeated one, and one in another case.
    gone = [r.user_id for r in raw.user.orderBy("user_id").collect()][::3]
    requests = spark.createDataFrame([(u,) for u in [*gone, gone[0], "nobody", gone[1].swapcase() + "x", None]], "user_id string")
    others = {
        name: getattr(raw, name).where(~getattr(raw, name).user_id.isin(gone) | getattr(raw, name).user_id.isNull())
        for name in ("user", "review", "tip")
    }
    location = dimensions.business_location(raw.business, dimensions.geolocation_dimension(raw.business))
    store, clean = (TableStore(spark, str(tmp_path / name), fresh=True) for name in ("store", "clean"))
    load_warehouse(raw, store)
    load_warehouse(replace(raw, **others), clean)
    before = {(r.business_id, r.year): r.review_count for r in fact_refresh.read_facts(store, "business_facts").collect()}

    corrected = erasure.erase_users(store, requests, raw.keywords, location).collect()
    after = {(r.business_id, r.year): r.review_count for r in fact_refresh.read_facts(store, "business_facts").collect()}
    assert contents(store) == contents(clean)
    assert {(r.business_id, r.year): r.reviews_removed for r in corrected} == {
        key: n - after.get(key, 0) for key, n in before.items() if n != after.get(key, 0)
    }
    assert {(r.review_count, r.stars, r.keywords) for r in corrected if r.review_count == 0} == {(0, None, None)}

    commits = len(store.log())
    assert erasure.erase_users(store, requests, raw.keywords, location).collect() == []
    assert len(store.log()) == commits
