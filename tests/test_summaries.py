"""Summaries of one small warehouse, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from reviewhouse.plans import activity, business_facts, dimensions, insights, user_facts, warehouse
from reviewhouse.schemas import RAW_BUSINESS, RAW_CHECKIN, RAW_REVIEW, RAW_USER, REVIEW_KEYWORDS

from tests.helpers import norm


def rows(table):
    found = [norm(tuple(row)) for row in table.collect()]
    assert len(set(found)) == len(found)
    return set(found)


def expected(*wanted):
    return {norm(row) for row in wanted}


@pytest.fixture(scope="module")
def business(spark):
    return spark.createDataFrame([
        ("b1", None, None, "Mesa", "AZ", None, None, None, 1, "Food, Bars", None),
        ("b2", None, None, "Mesa", "AZ", None, None, None, 0, "Food", None),
        ("b3", None, None, "Reno", "NV", None, None, None, 1, "Bars,  Bars, ", None),
    ], RAW_BUSINESS)


@pytest.fixture(scope="module")
def geolocation(business):
    return dimensions.geolocation_dimension(business)


@pytest.fixture(scope="module")
def location(business, geolocation):
    return dimensions.business_location(business, geolocation)


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame([
        ("u1", "Ada", dt.datetime(2018, 6, 1, 12)), ("u2", "Bo", dt.datetime(2019, 5, 2)), ("u3", "Cy", dt.datetime(2018, 1, 1)),
    ], RAW_USER)


@pytest.fixture(scope="module")
def reviews(spark):
    return spark.createDataFrame([
        ("r1", "u1", "b1", dt.datetime(2019, 3, 1, 10), 5, 1, 0, 2),
        ("r2", "u2", "b1", dt.datetime(2019, 5, 1, 6), 2, None, 1, 1),
        ("r3", "u1", "b2", dt.datetime(2019, 6, 1), 4, 0, 0, 0),
        ("r4", "u1", "b1", dt.datetime(2021, 1, 1), None, 1, 1, 1),
        ("r5", "u2", "b3", dt.datetime(2021, 2, 1), 3, 0, 0, 4),
        ("r6", "u2", "b3", None, 1, 9, 9, 9),
    ], RAW_REVIEW)


@pytest.fixture(scope="module")
def checkins(spark):
    return spark.createDataFrame([
        ("b1", "2020-01-31 09:10:00, 2020-02-01 09:20:00, 2020-02-03 09:00:00, junk, 2019-07-01 10:00:00"),
        ("b2", "2020-02-03 09:59:59"),
    ], RAW_CHECKIN)


def test_ratings_by_city(reviews, location, geolocation):
    assert rows(insights.city_year_ratings(reviews, location, geolocation)) == expected(
        (1, "AZ", "Mesa", 2019, 2, 3, 11 / 3), (1, "AZ", "Mesa", 2021, 1, 1, None), (2, "NV", "Reno", 2021, 1, 1, 3.0),
    )


def test_ratings_by_category_count_a_review_once_in_each(business, reviews):
    assert rows(insights.category_year_ratings(business, reviews)) == expected(
        ("Food", 2019, 2, 3, 11 / 3), ("Food", 2021, 1, 1, None), ("Bars", 2019, 1, 2, 3.5), ("Bars", 2021, 2, 2, 3.0),
    )


def test_ratings_of_open_and_closed_businesses(business, reviews):
    assert rows(insights.open_closed_ratings(business, reviews)) == expected(
        (1, 2019, 1, 2, 3.5), (0, 2019, 1, 1, 4.0), (1, 2021, 2, 2, 3.0),
    )


def test_activity_by_sign_up_year(users, reviews):
    assert rows(insights.signup_cohort_activity(users, reviews)) == expected(
        (2018, 2019, 1, 2), (2018, 2021, 1, 1), (2019, 2019, 1, 1), (2019, 2021, 1, 1),
    )


def test_reaction_totals_keep_complete_reviews_apart(reviews):
    assert rows(insights.business_reaction_totals(reviews)) == expected(
        ("b1", 2019, 1, 1, 3, 3), ("b2", 2019, 0, 0, 0, 0), ("b1", 2021, 1, 1, 1, 3), ("b3", 2021, 0, 0, 4, 4),
    )


def test_cumulative_rating_carries_over_years_without_stars(reviews):
    assert rows(insights.business_cumulative_rating(reviews)) == expected(
        ("b1", 2019, 2, 2, 3.5), ("b1", 2021, 1, 3, 3.5), ("b2", 2019, 1, 1, 4.0), ("b3", 2021, 1, 1, 3.0),
    )


def test_days_to_the_first_review_round_down_also_before_sign_up(users, reviews):
    found = {row.user_id: row.lag_days for row in insights.user_first_review_lag(users, reviews).collect()}
    assert found == {"u1": 272, "u2": -1}


def test_rating_rollup_has_cities_states_and_totals(reviews, location, geolocation):
    assert rows(insights.location_rating_rollup(reviews, location, geolocation)) == expected(
        ("city", "AZ", "Mesa", 2019, 2, 3, 11 / 3), ("city", "AZ", "Mesa", 2021, 1, 1, None), ("city", "NV", "Reno", 2021, 1, 1, 3.0),
        ("state", "AZ", None, 2019, 2, 3, 11 / 3), ("state", "AZ", None, 2021, 1, 1, None), ("state", "NV", None, 2021, 1, 1, 3.0),
        ("all", None, None, 2019, 2, 3, 11 / 3), ("all", None, None, 2021, 2, 2, 3.0),
    )


def test_rating_trend_compares_with_the_last_reviewed_year(reviews):
    assert rows(insights.business_rating_trend(reviews.fillna({"stars": 1}))) == expected(
        ("b1", 2019, 2, 3.5, None, None, None), ("b1", 2021, 1, 1.0, 2019, 3.5, -2.5),
        ("b2", 2019, 1, 4.0, None, None, None), ("b3", 2021, 1, 3.0, None, None, None),
    )


def test_checkins_by_month_and_by_weekday_and_hour(checkins):
    monthly = activity.business_monthly_checkins(activity.daily_checkins_valid(checkins))
    assert rows(monthly) == expected(
        ("b1", dt.datetime(2019, 7, 1), 1), ("b1", dt.datetime(2020, 1, 1), 1),
        ("b1", dt.datetime(2020, 2, 1), 2), ("b2", dt.datetime(2020, 2, 1), 1),
    )
    # Mondays at nine and ten, a Friday and a Saturday.
    assert rows(activity.checkin_hour_profile(activity.checkin_events(checkins))) == expected(
        (1, 9, 2, 2), (1, 10, 1, 1), (5, 9, 1, 1), (6, 9, 1, 1),
    )


def test_facts_with_checkins_of_the_same_year(reviews, location, checkins):
    found = business_facts.business_facts_with_checkins(reviews, location, activity.daily_checkins_valid(checkins))
    assert rows(found) == expected(
        ("b1", 1, 2019, 2, 3.5, 1), ("b2", 1, 2019, 1, 4.0, 0), ("b1", 1, 2021, 1, None, 0), ("b3", 2, 2021, 1, 3.0, 0),
    )


def test_top_words_of_a_city_add_up_its_businesses(spark, location):
    counts = spark.createDataFrame([
        ("b1", 2019, "tea", 2), ("b2", 2019, "tea", 2), ("b1", 2019, "pie", 3), ("b2", 2019, "ale", 3),
        ("b1", 2019, "", 9), ("b3", 2019, "pie", 1), ("unknown", 2019, "pie", 8),
    ], "business_id string, year int, word string, word_count long")
    assert rows(business_facts.city_top_words(counts, location)) == expected(
        (1, 2019, 1, "tea", 4), (1, 2019, 2, "ale", 3), (1, 2019, 3, "pie", 3), (2, 2019, 1, "pie", 1),
    )


def test_top_reviewers_break_ties_by_user(spark):
    facts = spark.createDataFrame([
        ("u3", 2019, 4, 1.0), ("u1", 2019, 4, 2.0), ("u2", 2019, 7, 3.0), ("u1", 2020, 1, 5.0),
    ], "user_id string, year int, review_count long, average_stars double")
    assert rows(user_facts.top_reviewers_by_year(facts, k=2)) == expected(
        (2019, 1, "u2", 7, 3.0), (2019, 2, "u1", 4, 2.0), (2020, 1, "u1", 1, 5.0),
    )


def test_sidecar_violations_are_repeated_or_unknown_reviews(spark, reviews):
    sidecar = spark.createDataFrame([("r1", ["tea"]), ("r1", []), ("r2", None), ("r9", ["pie"])], REVIEW_KEYWORDS)
    assert rows(warehouse.keyword_sidecar_violations(sidecar, reviews)) == expected(("r1", 2, True), ("r9", 1, False))
