"""Named jobs: each reads the raw tables from a folder and returns a DataFrame.

Every function takes ``(spark, source_dir)``, where ``source_dir`` holds one
Parquet file per raw input (``raw_business.parquet`` and so on), and returns
the lazily planned result; nothing here runs an action unless the job has
to write (round trips, loads, merges and streams).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.constraints import conform
from reviewhouse.plans import (
    activity, business_facts, coordination, dimensions, fact_refresh, insights, keyphrases, opening_hours, ratings, spellings,
    user_facts, warehouse,
)
from reviewhouse.schemas import REVIEW_KEYWORDS, REVIEWS, TABLE_SCHEMAS
from reviewhouse.session import new_work_dir, shared_dir
from reviewhouse.sources import files, jdbc
from reviewhouse.sources.raw import read_raw
from reviewhouse.sources.store import TableStore


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_raw(spark, folder, name)


def _location(spark: SparkSession, folder: str) -> DataFrame:
    business = _raw(spark, folder, "raw_business")
    return dimensions.business_location(business, dimensions.geolocation_dimension(business))


def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    return activity.review_extract(_raw(spark, folder, "raw_review"))


def _attached(spark: SparkSession, folder: str) -> DataFrame:
    return business_facts.review_keywords_attached(
        _reviews(spark, folder), _raw(spark, folder, "review_keywords")
    )


def _review_year(spark: SparkSession, folder: str) -> DataFrame:
    return user_facts.user_review_year(_reviews(spark, folder))


def _tip_year(spark: SparkSession, folder: str) -> DataFrame:
    kept = activity.typed_kept_tips(_raw(spark, folder, "raw_tip"), _location(spark, folder))
    return user_facts.user_tip_year(kept)


def _users(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.user_dimension(_raw(spark, folder, "raw_user"))


# --- dimensions ----------------------------------------------------------------

def business_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The business table: one row per business, opening hours as seven weekday columns."""
    return dimensions.business_dimension(_raw(spark, folder, "raw_business"))


def geolocation_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The geolocation table: distinct (state, city) pairs numbered in sorted order."""
    return dimensions.geolocation_dimension(_raw(spark, folder, "raw_business"))


def business_location(spark: SparkSession, folder: str) -> DataFrame:
    """Location key of each business with a usable state and city."""
    return _location(spark, folder)


def user_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The users table, copied from the user source."""
    return _users(spark, folder)


# --- reviews, check-ins, tips -------------------------------------------------------

def review_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The reviews table (without text): one row per review id."""
    return _reviews(spark, folder)


def daily_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """Check-ins per business and day, with one NULL-day row per business with invalid tokens."""
    return activity.daily_checkins(_raw(spark, folder, "raw_checkin"))


def daily_checkins_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Check-ins per business and day over valid tokens only (the loadable checkins table)."""
    return activity.daily_checkins_valid(_raw(spark, folder, "raw_checkin"))


def checkin_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per packed check-in token with its parsed time."""
    return activity.checkin_events(_raw(spark, folder, "raw_checkin"))


def checkin_token_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid check-in tokens per business and how often they occur."""
    return activity.checkin_token_quarantine(_raw(spark, folder, "raw_checkin"))


def business_monthly_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """Valid check-ins per business and calendar month."""
    return activity.business_monthly_checkins(daily_checkins_valid(spark, folder))


def checkin_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Valid check-ins and distinct businesses per weekday and hour of day."""
    return activity.checkin_hour_profile(checkin_events(spark, folder))


def tip_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw tip with its count and date typed next to the original text."""
    return activity.tip_typed(_raw(spark, folder, "raw_tip"))


def tip_content_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw tip with a 64-bit key derived from its content."""
    return activity.tip_content_key(_raw(spark, folder, "raw_tip"))


def clean_tips(spark: SparkSession, folder: str) -> DataFrame:
    """The tips table: tips by non-empty users on located businesses, keyed and typed."""
    return activity.clean_tips(_raw(spark, folder, "raw_tip"), _location(spark, folder))


def tip_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tips the tips table rejects, with the reason."""
    return activity.tip_quarantine(_raw(spark, folder, "raw_tip"), _location(spark, folder))


# --- business facts ------------------------------------------------------------------

def review_keywords_attached(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with their sidecar phrase lists ([] when there is none)."""
    return _attached(spark, folder)


def business_year(spark: SparkSession, folder: str) -> DataFrame:
    """Review count, mean rating and distinct phrases per business and year."""
    return business_facts.business_year(_attached(spark, folder))


def business_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over the distinct phrases of each located business-year."""
    return business_facts.business_word_counts(_attached(spark, folder), _location(spark, folder))


def business_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen most frequent words of each located business-year."""
    return business_facts.business_top_words(business_word_counts(spark, folder))


def business_top_words_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen most frequent words of each located business-year, estimated in bounded memory."""
    return business_facts.business_top_words_approx(_attached(spark, folder), _location(spark, folder))


def business_facts_table(spark: SparkSession, folder: str) -> DataFrame:
    """The business_facts table: review count, mean rating and top keywords per located business-year."""
    return business_facts.business_facts(_attached(spark, folder), _location(spark, folder))


def business_facts_drop_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Business facts that never count the empty word; groups without words get []."""
    return business_facts.business_facts_drop_empty(_attached(spark, folder), _location(spark, folder))


def business_facts_with_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """Located business-years with review measures and valid check-ins."""
    return business_facts.business_facts_with_checkins(
        _reviews(spark, folder), _location(spark, folder), daily_checkins_valid(spark, folder)
    )


def city_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen most frequent keyphrase words of each location and year."""
    return business_facts.city_top_words(business_word_counts(spark, folder), _location(spark, folder))


# --- user facts --------------------------------------------------------------------------

def user_review_year(spark: SparkSession, folder: str) -> DataFrame:
    """Review count, rounded mean rating, distinct businesses and reactions per user and year."""
    return _review_year(spark, folder)


def user_tip_year(spark: SparkSession, folder: str) -> DataFrame:
    """Tip count and compliment total of kept tips per user and year."""
    return _tip_year(spark, folder)


def users_facts_table(spark: SparkSession, folder: str) -> DataFrame:
    """The users_facts table as built by default (tips only in review years)."""
    return user_facts.users_facts(_users(spark, folder), _review_year(spark, folder), _tip_year(spark, folder))


def users_facts_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """User facts over both review years and tip-only years."""
    return user_facts.users_facts_all_years(
        _users(spark, folder), _review_year(spark, folder), _tip_year(spark, folder)
    )


def users_facts_loadable(spark: SparkSession, folder: str) -> DataFrame:
    """User facts without NULL years (the loadable users_facts table)."""
    return user_facts.users_facts_loadable(users_facts_table(spark, folder))


def tip_only_user_years(spark: SparkSession, folder: str) -> DataFrame:
    """Tip groups of known users that the default user facts leave out."""
    return user_facts.tip_only_user_years(
        _users(spark, folder), _review_year(spark, folder), _tip_year(spark, folder)
    )


def top_reviewers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ten users with most reviews in each year."""
    return user_facts.top_reviewers_by_year(users_facts_loadable(spark, folder))


def user_business_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    """user_review_year with the distinct-business count estimated by a sketch."""
    return user_facts.user_business_count_approx(_reviews(spark, folder))


# --- summaries ----------------------------------------------------------------------------

def city_year_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewed businesses, reviews and mean rating per location and year."""
    business = _raw(spark, folder, "raw_business")
    geolocation = dimensions.geolocation_dimension(business)
    location = dimensions.business_location(business, geolocation)
    return insights.city_year_ratings(_reviews(spark, folder), location, geolocation)


def location_rating_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewed businesses, reviews and mean rating per year at city, state and overall level."""
    business = _raw(spark, folder, "raw_business")
    geolocation = dimensions.geolocation_dimension(business)
    location = dimensions.business_location(business, geolocation)
    return insights.location_rating_rollup(_reviews(spark, folder), location, geolocation)


def business_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each business's yearly mean rating next to its previous review year's."""
    return insights.business_rating_trend(_reviews(spark, folder))


def category_year_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewed businesses, reviews and mean rating per business category and year."""
    return insights.category_year_ratings(business_dimension(spark, folder), _reviews(spark, folder))


def open_closed_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Review volume and mean rating of open versus closed businesses per year."""
    return insights.open_closed_ratings(business_dimension(spark, folder), _reviews(spark, folder))


def signup_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Active users and reviews per sign-up year and review year."""
    return insights.signup_cohort_activity(_users(spark, folder), _reviews(spark, folder))


def business_reaction_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Cool, funny and useful totals per business and review year."""
    return insights.business_reaction_totals(_reviews(spark, folder))


def business_cumulative_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Running review count and running mean rating per business by year."""
    return insights.business_cumulative_rating(_reviews(spark, folder))


def user_first_review_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Whole days from each user's sign-up to their first dated review."""
    return insights.user_first_review_lag(_users(spark, folder), _reviews(spark, folder))


def business_distinct_reviewers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews and estimated distinct reviewers per business and year."""
    return insights.business_distinct_reviewers_approx(_reviews(spark, folder))


# --- checks -----------------------------------------------------------------------------------

def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate and NULL primary keys in the eight tables as built by default."""
    tables = warehouse.build_tables(warehouse.RawInputs.from_folder(spark, folder))
    return warehouse.table_key_violations(tables)


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose foreign key has no parent, for the eight references."""
    raw = warehouse.RawInputs.from_folder(spark, folder)
    tables = warehouse.build_tables(raw, key_tips=False)
    return warehouse.table_orphans(tables)


def keyword_sidecar_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Sidecar review ids listed more than once or naming no known review."""
    return warehouse.keyword_sidecar_violations(
        _raw(spark, folder, "review_keywords"), _raw(spark, folder, "raw_review")
    )


# --- ratings and data quality ---------------------------------------------------------------

def opening_hours_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check-ins per business, and those made while it is listed as closed."""
    return opening_hours.opening_hours_check(
        business_dimension(spark, folder), activity.checkin_events(_raw(spark, folder, "raw_checkin"))
    )


def business_fair_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating of every business, and what it would be with equally strict reviewers."""
    return ratings.fair_ratings(_reviews(spark, folder))


def category_word_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating of the reviews with each keyphrase word, per business category."""
    return ratings.category_word_ratings(
        business_dimension(spark, folder), _reviews(spark, folder), _raw(spark, folder, "review_keywords")
    )


def review_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of reviews of a business that follow each other within a day."""
    return ratings.review_bursts(_reviews(spark, folder))


def tips_after_review(spark: SparkSession, folder: str) -> DataFrame:
    """Every tip with its author's latest earlier review of the business."""
    tips = activity.typed_kept_tips(_raw(spark, folder, "raw_tip"), _location(spark, folder))
    return ratings.tips_after_review(tips, _reviews(spark, folder))


# --- review texts and keyphrases ------------------------------------------------------------

def keyphrase_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Word count of each review text and whether it is long enough for keyphrases."""
    return keyphrases.keyphrase_gate(_raw(spark, folder, "review_text"))


def first_n_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The first thousand distinct review texts by review id, for a trial run."""
    return keyphrases.first_n_reviews(_raw(spark, folder, "review_text"))


def review_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each lower-cased token per eligible review text."""
    return keyphrases.review_token_counts(_raw(spark, folder, "review_text"))


def review_token_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each ordered pair of neighbouring tokens per eligible review text."""
    return keyphrases.review_token_pairs(_raw(spark, folder, "review_text"))


def keyphrase_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of every word unit of every eligible review text."""
    return keyphrases.keyphrase_rank(_raw(spark, folder, "review_text"))


def keyphrase_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per review, the word overlap between the delivered sidecar and extracted keyphrases."""
    extracted = keyphrases.extract_keyphrases(_raw(spark, folder, "review_text"))
    return keyphrases.keyphrase_agreement(_raw(spark, folder, "review_keywords"), extracted)


def business_facts_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Business facts built from review texts through the keyphrase job instead of the sidecar."""
    # The extracted sidecar (one short list per review) feeds two branches of
    # the fact plan; it is checkpointed so the extraction runs once.
    # Reviews without extracted phrases get [] when phrases are attached, so
    # only the extracted lists are needed, not a row for every review id.
    shared_dir(spark)
    ranks = keyphrases.keyphrase_rank(_raw(spark, folder, "review_text"))
    sidecar = keyphrases.select_keyphrases(ranks).checkpoint()
    attached = business_facts.review_keywords_attached(_reviews(spark, folder), sidecar)
    return business_facts.business_facts(attached, _location(spark, folder))


def location_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every location with the main spelling of its city."""
    shared_dir(spark)
    business = _raw(spark, folder, "raw_business")
    geolocation = dimensions.geolocation_dimension(business).checkpoint()
    return spellings.location_spellings(geolocation, dimensions.business_location(business, geolocation))


def coordinated_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Users who keep reviewing the same businesses at about the same time as others."""
    return coordination.coordinated_reviewers(_reviews(spark, folder))


# --- sources, sinks and loads -----------------------------------------------------------------

def tip_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tips written as CSV with a header and read back by header name."""
    path = new_work_dir(spark, "tips-csv")
    raw = _raw(spark, folder, "raw_tip")
    # Written with the columns in a different order than read, to show the
    # reader goes by header names.
    files.write_csv(raw.select("text", "date", "compliment_count", "business_id", "user_id"), path)
    return files.read_csv(spark, path, activity.RAW_TIP_COLUMNS)


TIP_CSV_ROUNDTRIP_SQL = """
SELECT user_id, business_id, compliment_count, date, text FROM raw_tip
"""


def keyword_sidecar_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The keyphrase sidecar written as JSON Lines and as one JSON array, both read back."""
    sidecar = _raw(spark, folder, "review_keywords")
    base = new_work_dir(spark, "sidecar")
    files.write_json_lines(sidecar, f"{base}/lines")
    files.write_json_array(sidecar, f"{base}/array", single_file=True)
    lines = files.read_json_any(spark, f"{base}/lines", REVIEW_KEYWORDS)
    arrays = files.read_json_any(spark, f"{base}/array", REVIEW_KEYWORDS)
    return lines.select(F.lit("lines").alias("layout"), "review_id", "keywords").unionByName(
        arrays.select(F.lit("array").alias("layout"), "review_id", "keywords")
    )


KEYWORD_SIDECAR_ROUNDTRIP_SQL = """
SELECT 'lines' AS layout, review_id, keywords FROM review_keywords
UNION ALL
SELECT 'array' AS layout, review_id, keywords FROM review_keywords
"""


def review_jdbc_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The reviews table appended to a database and read back in parallel slices.

    Uses an in-memory Derby database inside the job's own JVM, so no server
    or port is involved; on a cluster point ``url`` at a real database.
    """
    reviews = conform(_reviews(spark, folder), REVIEWS)
    url = f"jdbc:derby:memory:reviews_{uuid.uuid4().hex[:12]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    jdbc.append_table(reviews, url, "reviews", props)
    back = jdbc.read_table_by_year(spark, url, "reviews", "date", props)
    return conform(back, REVIEWS)


REVIEW_JDBC_ROUNDTRIP_SQL = activity.REVIEW_EXTRACT_SQL


def keyphrase_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Keyphrases of every review text, written as the JSON Lines sidecar and read back."""
    sidecar = keyphrases.extract_keyphrases(_raw(spark, folder, "review_text"))
    path = new_work_dir(spark, "keyphrases")
    files.write_json_lines(sidecar, path)
    return files.read_json_lines(spark, path, REVIEW_KEYWORDS)


def warehouse_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """The full warehouse load into a fresh store, as its per-table row report."""
    store = TableStore(spark, new_work_dir(spark, "warehouse"), fresh=True)
    report, _ = warehouse.load_warehouse(warehouse.RawInputs.from_folder(spark, folder), store)
    return report


def warehouse_load_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """The full warehouse load for deliveries without a sidecar: keyphrases come from the review texts."""
    store = TableStore(spark, new_work_dir(spark, "warehouse"), fresh=True)
    raw = warehouse.RawInputs.from_folder(spark, folder, with_text=True, with_keywords=False)
    report, _ = warehouse.load_warehouse(raw, store)
    return report


def warehouse_incremental_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Both fact tables after a later review delivery, with the business-years and user-years that it refreshed."""
    store = TableStore(spark, new_work_dir(spark, "fact-refresh"), fresh=True)
    raw = warehouse.RawInputs.from_folder(spark, folder)
    location, users = _location(spark, folder), _users(spark, folder)
    tips = activity.typed_kept_tips(raw.tip, location)
    store.overwrite("reviews", conform(activity.review_extract(raw.review), REVIEWS))
    for name, facts in warehouse.fact_tables(store.read("reviews"), tips, users, raw.keywords, location, loadable=True).items():
        store.overwrite(name, conform(facts, TABLE_SCHEMAS[name]))
    delivery = _raw(spark, folder, "review_delivery")
    return fact_refresh.refreshed_facts(store, fact_refresh.refresh_facts(store, delivery, raw.keywords, location, users, tips))
