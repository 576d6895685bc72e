"""Declared schemas of the raw inputs and the eight warehouse tables.

Raw inputs are read with these schemas instead of inferring them, which
saves a pass over JSON and CSV files and pins every type.  Warehouse tables
are conformed to the output schemas before they are written.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()
WORDS = T.ArrayType(T.StringType())

WEEKDAYS = ["Friday", "Monday", "Saturday", "Sunday", "Thursday", "Tuesday", "Wednesday"]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


HOURS = _struct(*[(day, S) for day in WEEKDAYS])

RAW_BUSINESS = _struct(
    ("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S),
    ("postal_code", S), ("latitude", D), ("longitude", D), ("is_open", L),
    ("categories", S), ("hours", HOURS),
)
RAW_USER = _struct(("user_id", S), ("name", S), ("member_since", TS))
RAW_REVIEW = _struct(
    ("review_id", S), ("user_id", S), ("business_id", S), ("date", TS),
    ("stars", I), ("cool", I), ("funny", I), ("useful", I),
)
RAW_CHECKIN = _struct(("business_id", S), ("date", S))
RAW_TIP = _struct(
    ("user_id", S), ("business_id", S), ("compliment_count", S), ("date", S), ("text", S),
)
REVIEW_TEXT = _struct(("review_id", S), ("text", S))
REVIEW_KEYWORDS = _struct(("review_id", S), ("keywords", WORDS))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_business": RAW_BUSINESS,
    "raw_user": RAW_USER,
    "raw_review": RAW_REVIEW,
    "raw_checkin": RAW_CHECKIN,
    "raw_tip": RAW_TIP,
    "review_delivery": RAW_REVIEW,
    "review_text": REVIEW_TEXT,
    "review_keywords": REVIEW_KEYWORDS,
}

BUSINESS = _struct(
    ("business_id", S), ("address", S), ("categories", S), ("is_open", L),
    ("latitude", D), ("longitude", D), ("name", S), ("postal_code", S),
    *[(day, S) for day in WEEKDAYS],
)
GEOLOCATION = _struct(("geolocation_id", I), ("state", S), ("city", S))
BUSINESS_FACTS = _struct(
    ("business_id", S), ("geolocation_id", I), ("year", I), ("review_count", L),
    ("stars", D), ("keywords", WORDS),
)
CHECKINS = _struct(("business_id", S), ("date", TS), ("checkins_count", I))
USERS = _struct(("user_id", S), ("name", S), ("member_since", TS))
REVIEWS = RAW_REVIEW
TIPS = _struct(
    ("tip_id", L), ("business_id", S), ("compliment_count", I), ("date", TS),
    ("text", S), ("user_id", S),
)
USERS_FACTS = _struct(
    ("user_id", S), ("year", I), ("review_count", L), ("average_stars", D),
    ("business_count", L), ("reactions_count", L), ("compliment_count", L), ("tip_count", L),
)

# Warehouse tables in load order (parents before children), with their
# primary keys and the foreign keys that point at a parent table.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "business": BUSINESS,
    "geolocation": GEOLOCATION,
    "checkins": CHECKINS,
    "users": USERS,
    "tips": TIPS,
    "reviews": REVIEWS,
    "business_facts": BUSINESS_FACTS,
    "users_facts": USERS_FACTS,
}
PRIMARY_KEYS: dict[str, list[str]] = {
    "business": ["business_id"],
    "geolocation": ["geolocation_id"],
    "checkins": ["business_id", "date"],
    "users": ["user_id"],
    "reviews": ["review_id"],
    "tips": ["tip_id"],
    "business_facts": ["business_id", "geolocation_id", "year"],
    "users_facts": ["user_id", "year"],
}
# (child table, child column, parent table, parent column)
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("business_facts", "business_id", "business", "business_id"),
    ("business_facts", "geolocation_id", "geolocation", "geolocation_id"),
    ("checkins", "business_id", "business", "business_id"),
    ("reviews", "business_id", "business", "business_id"),
    ("tips", "business_id", "business", "business_id"),
    ("reviews", "user_id", "users", "user_id"),
    ("tips", "user_id", "users", "user_id"),
    ("users_facts", "user_id", "users", "user_id"),
]


def ddl(schema: T.StructType) -> str:
    """Spark DDL string of a schema, for ``applyInPandas`` and readers."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
