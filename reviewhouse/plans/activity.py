"""Event tables: reviews, daily check-ins and tips, with their side outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.parsing import day_of, month_of, parse_datetime, parse_whole_number
from reviewhouse.operators.keys import occurrence_keys
from reviewhouse.plans.dimensions import BUSINESS_LOCATION_SQL

RAW_TIP_COLUMNS = ["user_id", "business_id", "compliment_count", "date", "text"]

# DuckDB form of parse_datetime, applied to the text expression {x}.
DATETIME_SQL = (
    r"CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}}([ T]\d{{2}}:\d{{2}}(:\d{{2}})?)?') "
    r"THEN try_strptime({x}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M', "
    r"'%Y-%m-%dT%H:%M', '%Y-%m-%d']) END"
)
# DuckDB form of parse_whole_number, applied to the text expression {x}.
WHOLE_NUMBER_SQL = (
    r"CASE WHEN regexp_full_match(trim({x}, ' '), '[+-]?(\d+(\.\d*)?|\.\d+)') "
    r"THEN TRY_CAST((CASE WHEN starts_with(trim({x}, ' '), '-') THEN '-' ELSE '' END) || "
    r"coalesce(nullif(regexp_extract(trim({x}, ' '), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END"
)


# --- reviews -----------------------------------------------------------------

def review_extract(raw_review: DataFrame) -> DataFrame:
    """The reviews table: one row per review_id, all eight columns unchanged.

    Repeated deliveries of a review are copies, so removing duplicate rows
    leaves one row per id; nothing else is filtered.  ``distinct`` runs as a
    hash aggregate combined map-side; ``dropDuplicates`` on the key would
    prune unused columns from the shuffle but sorts every row twice (its
    ``first`` of a string forces a sort-based aggregate), and measured
    slower.
    """
    return raw_review.select(
        "review_id", "user_id", "business_id", "date", "stars", "cool", "funny", "useful"
    ).distinct()


REVIEW_EXTRACT_SQL = """
SELECT DISTINCT review_id, user_id, business_id, date, stars, cool, funny, useful FROM raw_review
"""


# --- check-ins ---------------------------------------------------------------

def checkin_tokens(raw_checkin: DataFrame) -> DataFrame:
    """One row per packed check-in token: split on every comma, leading spaces removed.

    A NULL list gives no rows and an empty list one empty token.  The lists
    are dealt out before they are unpacked: one piece of a file can hold so
    many check-ins that a single task would count most of the table.
    """
    dealt = raw_checkin.select(
        "business_id", "date", F.monotonically_increasing_id().alias("_list")
    ).repartition("_list")
    return dealt.select(
        "business_id", F.explode(F.split(F.col("date"), ",")).alias("token")
    ).select("business_id", F.ltrim(F.col("token")).alias("token"))


def checkin_events(raw_checkin: DataFrame) -> DataFrame:
    """Every check-in token with its parsed time (NULL when not a valid time)."""
    return checkin_tokens(raw_checkin).withColumn("checkin_time", parse_datetime("token"))


_TOKENS_SQL = """
SELECT business_id, ltrim(tok, ' ') AS token
FROM (SELECT business_id, unnest(string_split(date, ',')) AS tok FROM raw_checkin WHERE date IS NOT NULL) s
"""

CHECKIN_EVENTS_SQL = f"""
SELECT business_id, token, {DATETIME_SQL.format(x='token')} AS checkin_time
FROM ({_TOKENS_SQL}) t
"""


def daily_checkins(raw_checkin: DataFrame) -> DataFrame:
    """Check-ins per business and day, as the default checkins table.

    Each business with at least one invalid token also gets one row with a
    NULL date and a count of 0.  Tokens are counted map-side first, so a
    business with very long lists is reduced before the shuffle.
    """
    days = checkin_events(raw_checkin).select("business_id", day_of("checkin_time").alias("date"))
    return days.groupBy("business_id", "date").agg(F.count("date").cast("int").alias("checkins_count"))


DAILY_CHECKINS_SQL = f"""
SELECT business_id, CAST(CAST(checkin_time AS DATE) AS TIMESTAMP) AS date,
       CAST(count(checkin_time) AS INTEGER) AS checkins_count
FROM ({CHECKIN_EVENTS_SQL}) e
GROUP BY 1, 2
"""


def daily_checkins_valid(raw_checkin: DataFrame) -> DataFrame:
    """Daily check-ins of valid tokens only, so (business_id, date) is a key."""
    days = (
        checkin_events(raw_checkin)
        .where(F.col("checkin_time").isNotNull())
        .select("business_id", day_of("checkin_time").alias("date"))
    )
    return days.groupBy("business_id", "date").agg(F.count(F.lit(1)).cast("int").alias("checkins_count"))


DAILY_CHECKINS_VALID_SQL = f"""
SELECT * FROM ({DAILY_CHECKINS_SQL}) d WHERE date IS NOT NULL
"""


def checkin_token_quarantine(raw_checkin: DataFrame) -> DataFrame:
    """Invalid check-in tokens per business, with how often each occurs."""
    return (
        checkin_events(raw_checkin)
        .where(F.col("checkin_time").isNull())
        .groupBy("business_id", "token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


CHECKIN_TOKEN_QUARANTINE_SQL = f"""
SELECT business_id, token, count(*) AS occurrences
FROM ({CHECKIN_EVENTS_SQL}) e WHERE checkin_time IS NULL
GROUP BY 1, 2
"""


def business_monthly_checkins(daily_valid: DataFrame) -> DataFrame:
    """Valid check-ins per business and calendar month (month = its first day)."""
    return daily_valid.groupBy("business_id", month_of("date").alias("month")).agg(
        F.sum("checkins_count").cast("long").alias("checkins_count")
    )


BUSINESS_MONTHLY_CHECKINS_SQL = f"""
SELECT business_id, date_trunc('month', date) AS month, CAST(sum(checkins_count) AS BIGINT) AS checkins_count
FROM ({DAILY_CHECKINS_VALID_SQL}) d GROUP BY 1, 2
"""


def checkin_hour_profile(events: DataFrame) -> DataFrame:
    """Valid check-ins per weekday (1 = Monday) and hour, with distinct businesses."""
    valid = events.where(F.col("checkin_time").isNotNull()).select(
        (F.weekday("checkin_time") + 1).alias("weekday"),
        F.hour("checkin_time").alias("hour"),
        "business_id",
    )
    return valid.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("checkins_count"),
        F.count_distinct("business_id").alias("business_count"),
    )


CHECKIN_HOUR_PROFILE_SQL = f"""
SELECT CAST(isodow(checkin_time) AS INTEGER) AS weekday, CAST(hour(checkin_time) AS INTEGER) AS hour,
       count(*) AS checkins_count, count(DISTINCT business_id) AS business_count
FROM ({CHECKIN_EVENTS_SQL}) e WHERE checkin_time IS NOT NULL
GROUP BY 1, 2
"""


# --- tips --------------------------------------------------------------------

def tip_typed(raw_tip: DataFrame) -> DataFrame:
    """Every raw tip with its count and date typed, next to the original text."""
    return raw_tip.select(
        "user_id",
        "business_id",
        F.col("compliment_count").alias("compliment_text"),
        parse_whole_number("compliment_count").alias("compliment_count"),
        F.col("date").alias("date_text"),
        parse_datetime("date").alias("date"),
        "text",
    )


TIP_TYPED_SQL = f"""
SELECT user_id, business_id, compliment_count AS compliment_text,
       {WHOLE_NUMBER_SQL.format(x='compliment_count')} AS compliment_count,
       date AS date_text, {DATETIME_SQL.format(x='date')} AS date, text
FROM raw_tip
"""


def tip_content_key(raw_tip: DataFrame) -> DataFrame:
    """Every raw tip with ``tip_id``, a key that depends only on its content."""
    keyed = occurrence_keys(raw_tip.select(*RAW_TIP_COLUMNS), RAW_TIP_COLUMNS, "tip_id")
    return keyed.select("tip_id", *RAW_TIP_COLUMNS)


def _has_user() -> F.Column:
    return F.col("user_id").isNotNull() & (F.col("user_id") != "")


def kept_tips(raw_tip: DataFrame, business_location: DataFrame) -> DataFrame:
    """Raw tips by a non-empty user on a located business, still untyped."""
    located = business_location.select("business_id")
    return raw_tip.where(_has_user()).join(located, "business_id", "left_semi")


def typed_kept_tips(raw_tip: DataFrame, business_location: DataFrame) -> DataFrame:
    """Kept tips with typed count and date, without keys (enough for aggregates)."""
    return kept_tips(raw_tip, business_location).select(
        "business_id",
        parse_whole_number("compliment_count").alias("compliment_count"),
        parse_datetime("date").alias("date"),
        "text",
        "user_id",
    )


def clean_tips(raw_tip: DataFrame, business_location: DataFrame) -> DataFrame:
    """The tips table: kept tips, keyed by content, with typed count and date.

    Filtering comes before keying: identical tips are kept or dropped
    together, so their keys are the ones they would get before filtering,
    and the numbering shuffles only the kept rows.
    """
    kept = kept_tips(raw_tip, business_location).select(*RAW_TIP_COLUMNS)
    keyed = occurrence_keys(kept, RAW_TIP_COLUMNS, "tip_id")
    return keyed.select(
        "tip_id",
        "business_id",
        parse_whole_number("compliment_count").alias("compliment_count"),
        parse_datetime("date").alias("date"),
        "text",
        "user_id",
    )


def tip_quarantine(raw_tip: DataFrame, business_location: DataFrame) -> DataFrame:
    """Raw tips the tips table rejects, with the reason.

    'missing_user' for a NULL or empty user, else 'unlocated_business'.
    One pass: a left join against the (small, distinct) located business
    ids flags each tip.
    """
    located = business_location.select("business_id", F.lit(True).alias("_located"))
    flagged = raw_tip.join(located, "business_id", "left")
    reason = F.when(~_has_user() | F.col("user_id").isNull(), F.lit("missing_user")).when(
        F.col("_located").isNull(), F.lit("unlocated_business")
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*RAW_TIP_COLUMNS, "reason")
    )


TIP_QUARANTINE_SQL = f"""
WITH loc AS ({BUSINESS_LOCATION_SQL})
SELECT t.user_id, t.business_id, t.compliment_count, t.date, t.text,
       CASE WHEN t.user_id IS NULL OR t.user_id = '' THEN 'missing_user' ELSE 'unlocated_business' END AS reason
FROM raw_tip t
WHERE t.user_id IS NULL OR t.user_id = ''
   OR t.business_id IS NULL OR t.business_id NOT IN (SELECT business_id FROM loc)
"""
