"""Dimension tables: business, geolocation (locations) and users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.operators.ranking import dense_sequence
from reviewhouse.schemas import WEEKDAYS


def business_dimension(raw_business: DataFrame) -> DataFrame:
    """One row per business, opening hours flattened to seven weekday columns.

    Values are copied unchanged; a NULL ``hours`` gives NULL in all seven
    columns.  Repeated source rows of a business are copies, so removing
    duplicate rows leaves one row per ``business_id`` (a hash aggregate,
    combined map-side).
    """
    return raw_business.select(
        "business_id", "address", "categories", "is_open", "latitude", "longitude",
        "name", "postal_code",
        *[F.col("hours").getField(day).alias(day) for day in WEEKDAYS],
    ).distinct()


BUSINESS_DIMENSION_SQL = """
SELECT DISTINCT business_id, address, categories, is_open, latitude, longitude, name,
       postal_code, hours.Friday AS Friday, hours.Monday AS Monday, hours.Saturday AS Saturday,
       hours.Sunday AS Sunday, hours.Thursday AS Thursday, hours.Tuesday AS Tuesday,
       hours.Wednesday AS Wednesday
FROM raw_business
"""


def _usable_city(city_col: str = "city"):
    return F.col(city_col).isNotNull() & (F.col(city_col) != "")


def geolocation_dimension(raw_business: DataFrame) -> DataFrame:
    """Every distinct (state, city) pair with a non-empty city, numbered 1..n.

    Pairs sort by state (NULL first), then city, by code point; names are
    compared exactly as stored.  The distinct step runs distributed; only
    the distinct pairs, bounded by the number of places, are numbered in a
    single ordered pass.
    """
    pairs = raw_business.where(_usable_city()).select("state", "city").distinct()
    numbered = dense_sequence(
        pairs, [F.col("state").asc_nulls_first(), F.col("city").asc()], "geolocation_id"
    )
    return numbered.select("geolocation_id", "state", "city")


GEOLOCATION_DIMENSION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY state ASC NULLS FIRST, city ASC) AS INTEGER) AS geolocation_id,
       state, city
FROM (SELECT DISTINCT state, city FROM raw_business WHERE city IS NOT NULL AND city <> '') p
"""


def new_locations(raw_business: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Locations of newly delivered businesses that ``geolocation`` lacks, numbered on from its highest id.

    Stored ids stay as they are.  Pairs are compared exactly and a NULL state
    equals a NULL state; the new ones are numbered without gaps in the order
    of ``geolocation_dimension``, from 1 if nothing is stored.
    """
    pairs = raw_business.where(_usable_city()).select("state", "city").distinct()
    stored = geolocation.select(F.col("state").alias("_state"), F.col("city").alias("_city"))
    missing = pairs.join(stored, F.col("state").eqNullSafe(F.col("_state")) & (F.col("city") == F.col("_city")), "left_anti")
    highest = geolocation.agg(F.coalesce(F.max("geolocation_id"), F.lit(0)).alias("highest"))
    numbered = dense_sequence(missing, [F.col("state").asc_nulls_first(), F.col("city").asc()], "place")
    # One row, so the cross join only adds a column.
    return numbered.crossJoin(F.broadcast(highest)).select(
        (F.col("place") + F.col("highest")).cast("int").alias("geolocation_id"), "state", "city"
    )


def business_location(raw_business: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Location key of each business with a non-NULL state and a usable city.

    Businesses with a NULL state, or a NULL or empty city, get no row even
    though a NULL-state pair exists in ``geolocation``: the equi-join never
    matches NULL.  The location table is small; AQE turns this join into a
    broadcast join once it has measured it.
    """
    located = (
        raw_business.where(F.col("state").isNotNull() & _usable_city())
        .select("business_id", "state", "city")
        .distinct()
    )
    return located.join(geolocation, ["state", "city"]).select("business_id", "geolocation_id")


BUSINESS_LOCATION_SQL = f"""
WITH geolocation AS ({GEOLOCATION_DIMENSION_SQL})
SELECT DISTINCT b.business_id, g.geolocation_id
FROM raw_business b JOIN geolocation g ON b.state = g.state AND b.city = g.city
WHERE b.city <> ''
"""


def user_dimension(raw_user: DataFrame) -> DataFrame:
    """Users as delivered: id, name and sign-up time, copied unchanged."""
    return raw_user.select("user_id", "name", "member_since").distinct()


USER_DIMENSION_SQL = """
SELECT DISTINCT user_id, name, member_since FROM raw_user
"""
