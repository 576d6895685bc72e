"""Physical plans stay on Spark's fast paths."""

from __future__ import annotations

import re

import pytest

from reviewhouse import jobs
from reviewhouse.plans import activity, dimensions, incremental, warehouse
from reviewhouse.sources.store import TableStore

BATCH_JOBS = [
    "business_dimension", "geolocation_dimension", "business_location", "user_dimension", "review_extract",
    "daily_checkins", "daily_checkins_valid", "checkin_events", "checkin_token_quarantine",
    "business_monthly_checkins", "checkin_hour_profile", "tip_typed", "tip_content_key", "clean_tips",
    "tip_quarantine", "review_keywords_attached", "business_year", "business_word_counts",
    "business_top_words", "business_facts_table", "business_facts_drop_empty", "business_facts_with_checkins",
    "city_top_words", "user_review_year", "user_tip_year", "users_facts_table", "users_facts_all_years",
    "users_facts_loadable", "tip_only_user_years", "top_reviewers_by_year", "user_business_count_approx",
    "city_year_ratings", "category_year_ratings", "open_closed_ratings", "signup_cohort_activity",
    "business_reaction_totals", "business_cumulative_rating", "user_first_review_lag",
    "business_distinct_reviewers_approx", "location_rating_rollup", "business_rating_trend",
    "key_violations", "orphan_rows", "keyword_sidecar_violations", "keyphrase_gate", "first_n_reviews",
    "review_token_counts", "review_token_pairs",
]


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cartesian_products_or_row_at_a_time_python(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for slow in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert slow not in plan, f"{name} plans {slow}"


@pytest.mark.parametrize("name", ["business_top_words", "city_top_words", "top_reviewers_by_year"])
def test_top_k_is_cut_before_the_shuffle(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns_with_filters_pushed(spark, small_dir):
    plan = _plan(jobs.business_location(spark, small_dir))
    assert "ReadSchema: struct<business_id:string,city:string,state:string>" in plan
    assert "PushedFilters: [IsNotNull(state), IsNotNull(city), Not(EqualTo(city,))" in plan
    plan = _plan(jobs.keyword_sidecar_violations(spark, small_dir))
    assert "raw_review.parquet], PartitionFilters: [], PushedFilters: [IsNotNull(review_id)], ReadSchema: struct<review_id:string>" in plan


def _plan_without_broadcasts(spark, make) -> str:
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return make()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_the_busiest_business_is_spread_before_locations_join(spark, small_dir):
    """Phrases and words are counted on (business, year, phrase), not on the business alone."""
    plan = _plan_without_broadcasts(spark, lambda: jobs.business_facts_table(spark, small_dir))
    assert re.search(r"hashpartitioning\(business_id#\w+, year#\w+, phrase#\w+", plan)


def test_business_facts_join_reviews_and_phrases_once(spark, small_dir):
    plan = _plan_without_broadcasts(spark, lambda: jobs.business_facts_table(spark, small_dir))
    assert len(re.findall(r"hashpartitioning\(review_id#\w+, \d+\)", plan)) == 2


def test_stored_user_facts_do_not_move_reviews_by_business(spark, small_dir):
    raw = warehouse.RawInputs.from_folder(spark, small_dir)
    location = dimensions.business_location(raw.business, dimensions.geolocation_dimension(raw.business))
    tips, reviews = activity.typed_kept_tips(raw.tip, location), activity.review_extract(raw.review)
    facts = warehouse.fact_tables(reviews, tips, raw.user, raw.keywords, location, loadable=True)["users_facts"]
    plan = _plan_without_broadcasts(spark, lambda: facts)
    assert not re.search(r"hashpartitioning\(user_id#\w+, \w+#\w+, business_id", plan)


def test_reviews_in_a_single_version_are_read_as_stored(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), fresh=True)
    incremental.upsert_reviews(store, "reviews", jobs.review_extract(spark, small_dir))
    assert "Exchange" not in _plan(incremental.read_reviews(store))
