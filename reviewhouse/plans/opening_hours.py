"""Opening hours checked against the times at which people check in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.plans.activity import CHECKIN_EVENTS_SQL
from reviewhouse.plans.dimensions import BUSINESS_DIMENSION_SQL

DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
DAY = 24 * 60
WEEK = 7 * DAY
_TIME = "([01]?[0-9]|2[0-3]):([0-5]?[0-9])"
HOURS_PATTERN = f"^{_TIME}-{_TIME}$"


def _openings() -> Column:
    """The readable openings of a week: first minute, counted from Monday 0:00, and length in minutes."""

    def opening(number: int, day: str) -> Column:
        hour, minute, end_hour, end_minute = (F.regexp_extract(day, HOURS_PATTERN, i).cast("int") for i in range(1, 5))
        start, end = hour * 60 + minute, end_hour * 60 + end_minute
        length = F.when(end > start, end - start).otherwise(end - start + DAY)
        # ``$`` also matches before a closing line break, which is not readable.
        readable = F.col(day).rlike(HOURS_PATTERN) & ~F.col(day).contains("\n")
        return F.when(readable, F.struct((start + number * DAY).alias("start"), length.alias("length")))

    return F.array_compact(F.array(*[opening(i, day) for i, day in enumerate(DAYS)]))


def opening_hours_check(business: DataFrame, events: DataFrame) -> DataFrame:
    """Check-ins of each business, and how many of them fall outside its listed opening hours.

    Hours read ``H:M-H:M``; an end that is not later than the start is on the
    next day, so ``0:0-0:0`` is a whole day and Sunday night runs into Monday.
    Days without readable hours have no opening.  Businesses without a readable
    day or without a check-in have no row.

    Opening times are whole minutes, so check-ins are first counted per minute
    of the week: however busy a business is, the join sees at most 10,080 rows
    of it.
    """
    time = F.col("checkin_time")
    minute = F.weekday(time) * DAY + F.hour(time) * 60 + F.minute(time)
    counted = events.where(time.isNotNull()).groupBy("business_id", minute.alias("minute")).agg(F.count("*").alias("checkins"))
    listed = business.select("business_id", "name", _openings().alias("openings")).where(F.size("openings") > 0)
    is_open = F.exists("openings", lambda o: F.pmod(F.col("minute") - o["start"], F.lit(WEEK)) < o["length"])
    return counted.join(listed, "business_id").groupBy("business_id", "name").agg(
        F.sum("checkins").alias("checkins_count"),
        F.sum(F.when(is_open, 0).otherwise(F.col("checkins"))).cast("long").alias("closed_count"),
    )


def _day_sql(number: int, day: str) -> str:
    return f"SELECT business_id, name, {number} AS day, {day} AS hours FROM b"


# Every check-in is compared with the openings of its own day and of the day before.
OPENING_HOURS_CHECK_SQL = f"""
WITH b AS ({BUSINESS_DIMENSION_SQL}),
listed AS ({" UNION ALL ".join(_day_sql(i, day) for i, day in enumerate(DAYS))}),
parts AS (SELECT business_id, name, day, regexp_extract_all(hours, '[0-9]+') AS n FROM listed
          WHERE regexp_full_match(hours, '{_TIME}-{_TIME}')),
opening AS (SELECT business_id, name, day, CAST(n[1] AS INT) * 60 + CAST(n[2] AS INT) AS a,
                   CAST(n[3] AS INT) * 60 + CAST(n[4] AS INT) AS z FROM parts),
e AS (SELECT business_id, isodow(checkin_time) - 1 AS day, hour(checkin_time) * 60 + minute(checkin_time) AS m
      FROM ({CHECKIN_EVENTS_SQL}) x WHERE checkin_time IS NOT NULL),
checked AS (SELECT e.business_id, EXISTS (
  SELECT 1 FROM opening o WHERE o.business_id = e.business_id AND (
    o.day = e.day AND e.m >= o.a AND (e.m < o.z OR o.z <= o.a)
    OR o.day = (e.day + 6) % 7 AND o.z <= o.a AND e.m < o.z)) AS is_open FROM e)
SELECT c.business_id, n.name, count(*) AS checkins_count, count(*) FILTER (WHERE NOT is_open) AS closed_count
FROM checked c JOIN (SELECT DISTINCT business_id, name FROM opening) n ON c.business_id = n.business_id
GROUP BY 1, 2
"""
