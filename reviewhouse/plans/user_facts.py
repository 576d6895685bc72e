"""Yearly user facts: review activity and tips per user and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.operators.ranking import top_k_per_group
from reviewhouse.plans.activity import (
    DATETIME_SQL,
    REVIEW_EXTRACT_SQL,
    WHOLE_NUMBER_SQL,
)
from reviewhouse.plans.dimensions import BUSINESS_LOCATION_SQL, USER_DIMENSION_SQL

KEY = ["user_id", "year"]
REVIEW_MEASURES = ["review_count", "average_stars", "business_count", "reactions_count"]
TIP_MEASURES = ["compliment_count", "tip_count"]
FACT_COLUMNS = ["user_id", "year", *REVIEW_MEASURES, *TIP_MEASURES]


def rounded_mean(total, n):
    """Mean of non-negative integers rounded half up to 2 places, exactly.

    ``floor((200 * total + n) / (2 * n)) / 100`` works on the exact
    fraction, so 40 ratings summing to 41 give 1.03 rather than the 1.02 a
    binary double would suggest.  NULL when ``n`` is 0.
    """
    return F.when(
        n > 0, F.floor((F.lit(200) * total + n) / (F.lit(2) * n)) / F.lit(100.0)
    )


def _reactions():
    return F.col("cool").cast("long") + F.col("funny").cast("long") + F.col("useful").cast("long")


def user_review_year(reviews: DataFrame) -> DataFrame:
    """Reviews per user and calendar year (NULL user and NULL year are groups).

    average_stars is rounded half up on the exact fraction; business_count
    counts distinct non-NULL businesses; reactions_count sums cool + funny +
    useful over reviews where all three are known.
    """
    grouped = reviews.groupBy("user_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("stars").cast("long").alias("_stars_total"),
        F.count("stars").alias("_stars_n"),
        F.count_distinct("business_id").alias("business_count"),
        F.sum(_reactions()).alias("reactions_count"),
    )
    return grouped.select(
        "user_id", "year", "review_count",
        rounded_mean(F.col("_stars_total"), F.col("_stars_n")).alias("average_stars"),
        "business_count", "reactions_count",
    )


USER_REVIEW_YEAR_SQL = f"""
SELECT user_id, CAST(year(date) AS INTEGER) AS year, count(*) AS review_count,
       CASE WHEN count(stars) > 0 THEN
         CAST(floor((200 * CAST(sum(stars) AS BIGINT) + count(stars)) / (2 * count(stars))) AS DOUBLE) / 100.0
       END AS average_stars,
       count(DISTINCT business_id) AS business_count,
       CAST(sum(CAST(cool AS BIGINT) + funny + useful) AS BIGINT) AS reactions_count
FROM ({REVIEW_EXTRACT_SQL}) r
GROUP BY 1, 2
"""


def user_tip_year(kept_tips: DataFrame) -> DataFrame:
    """Kept tips per user and calendar year: compliment total and tip count.

    Takes typed kept tips; tip keys are not needed to count tips, so the
    key numbering is skipped here.
    """
    return kept_tips.groupBy("user_id", F.year("date").alias("year")).agg(
        F.sum("compliment_count").cast("long").alias("compliment_count"),
        F.count(F.lit(1)).alias("tip_count"),
    )


_KEPT_TIPS_SQL = f"""
SELECT user_id, business_id, {WHOLE_NUMBER_SQL.format(x='compliment_count')} AS compliment_count,
       {DATETIME_SQL.format(x='date')} AS date, text
FROM raw_tip
WHERE user_id IS NOT NULL AND user_id <> ''
  AND business_id IN (SELECT business_id FROM ({BUSINESS_LOCATION_SQL}) loc)
"""

USER_TIP_YEAR_SQL = f"""
SELECT user_id, CAST(year(date) AS INTEGER) AS year, CAST(sum(compliment_count) AS BIGINT) AS compliment_count,
       count(*) AS tip_count
FROM ({_KEPT_TIPS_SQL}) t GROUP BY 1, 2
"""


def _zero(col: str, dtype: str = "long"):
    return F.coalesce(F.col(col), F.lit(0).cast(dtype)).alias(col)


def _fill(df: DataFrame) -> DataFrame:
    return df.select(
        "user_id", F.col("year").cast("int").alias("year"),
        _zero("review_count"), _zero("average_stars", "double"), _zero("business_count"),
        _zero("reactions_count"), _zero("compliment_count"), _zero("tip_count"),
    )


def users_facts(users: DataFrame, review_year: DataFrame, tip_year: DataFrame) -> DataFrame:
    """The users_facts table as built by default.

    Every user gets one row per review year (the NULL-year group included),
    or one NULL-year row without reviews.  Tips count only in a year in
    which the user also reviewed; tips in other years, or with no date, are
    not counted.  Missing measures are 0.
    """
    known = users.select("user_id")
    with_reviews = known.join(review_year, "user_id", "left")
    joined = with_reviews.join(tip_year, KEY, "left")
    return _fill(joined)


USERS_FACTS_SQL = f"""
WITH u AS ({USER_DIMENSION_SQL}), r AS ({USER_REVIEW_YEAR_SQL}), t AS ({USER_TIP_YEAR_SQL})
SELECT u.user_id, r.year,
       coalesce(r.review_count, 0) AS review_count, coalesce(r.average_stars, 0.0) AS average_stars,
       coalesce(r.business_count, 0) AS business_count, coalesce(r.reactions_count, 0) AS reactions_count,
       coalesce(t.compliment_count, 0) AS compliment_count, coalesce(t.tip_count, 0) AS tip_count
FROM u LEFT JOIN r ON u.user_id = r.user_id
LEFT JOIN t ON u.user_id = t.user_id AND r.year = t.year
"""


def users_facts_all_years(users: DataFrame, review_year: DataFrame, tip_year: DataFrame) -> DataFrame:
    """User facts over the union of review years and tip years.

    A NULL year matches a NULL year, so tips without a date meet the
    reviews without a date.  A user with neither gets one NULL-year row.
    """
    r = review_year.alias("r")
    t = tip_year.alias("t")
    both = r.join(
        t,
        (F.col("r.user_id") == F.col("t.user_id")) & F.col("r.year").eqNullSafe(F.col("t.year")),
        "full",
    ).select(
        F.coalesce(F.col("r.user_id"), F.col("t.user_id")).alias("user_id"),
        F.when(F.col("r.user_id").isNotNull(), F.col("r.year")).otherwise(F.col("t.year")).alias("year"),
        *[F.col(f"r.{m}") for m in REVIEW_MEASURES],
        *[F.col(f"t.{m}") for m in TIP_MEASURES],
    )
    return _fill(users.select("user_id").join(both, "user_id", "left"))


USERS_FACTS_ALL_YEARS_SQL = f"""
WITH u AS ({USER_DIMENSION_SQL}), r AS ({USER_REVIEW_YEAR_SQL}), t AS ({USER_TIP_YEAR_SQL}),
b AS (
  SELECT coalesce(r.user_id, t.user_id) AS user_id,
         CASE WHEN r.user_id IS NOT NULL THEN r.year ELSE t.year END AS year,
         r.review_count, r.average_stars, r.business_count, r.reactions_count, t.compliment_count, t.tip_count
  FROM r FULL OUTER JOIN t ON r.user_id = t.user_id AND r.year IS NOT DISTINCT FROM t.year
)
SELECT u.user_id, b.year,
       coalesce(b.review_count, 0) AS review_count, coalesce(b.average_stars, 0.0) AS average_stars,
       coalesce(b.business_count, 0) AS business_count, coalesce(b.reactions_count, 0) AS reactions_count,
       coalesce(b.compliment_count, 0) AS compliment_count, coalesce(b.tip_count, 0) AS tip_count
FROM u LEFT JOIN b ON u.user_id = b.user_id
"""


def users_facts_loadable(facts: DataFrame) -> DataFrame:
    """User facts without NULL years, so (user_id, year) can be a key."""
    return facts.where(F.col("year").isNotNull())


USERS_FACTS_LOADABLE_SQL = f"""
SELECT * FROM ({USERS_FACTS_SQL}) f WHERE year IS NOT NULL
"""


def tip_only_user_years(users: DataFrame, review_year: DataFrame, tip_year: DataFrame) -> DataFrame:
    """Tip groups of known users that the default user facts drop.

    Those are tip years without a review group of the same user and year,
    and tips without a readable date.
    """
    dropped = tip_year.join(review_year.select(*KEY).where(F.col("year").isNotNull()), KEY, "left_anti")
    return dropped.join(users.select("user_id"), "user_id", "left_semi").select(
        "user_id", "year", "tip_count", _zero("compliment_count")
    )


TIP_ONLY_USER_YEARS_SQL = f"""
WITH u AS ({USER_DIMENSION_SQL}), r AS ({USER_REVIEW_YEAR_SQL}), t AS ({USER_TIP_YEAR_SQL})
SELECT t.user_id, t.year, t.tip_count, coalesce(t.compliment_count, 0) AS compliment_count
FROM t
WHERE t.user_id IN (SELECT user_id FROM u)
  AND (t.year IS NULL OR NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = t.user_id AND r.year = t.year))
"""


def top_reviewers_by_year(loadable_facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most reviews in each year, ties by user_id.

    A year holds most users, so the partial top-k before the shuffle is what
    keeps this from funnelling a whole year into one task.
    """
    ranked = top_k_per_group(
        loadable_facts, ["year"], [F.col("review_count").desc(), F.col("user_id").asc()], k
    )
    return ranked.select("year", F.col("rank").cast("int"), "user_id", "review_count", "average_stars")


TOP_REVIEWERS_BY_YEAR_SQL = f"""
SELECT year, rank, user_id, review_count, average_stars FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY review_count DESC, user_id ASC) AS INTEGER) AS rank
  FROM ({USERS_FACTS_LOADABLE_SQL}) f
) x WHERE rank <= 10
"""


def approx_distinct(col: str, lg_k: int = 14):
    """Estimated number of distinct non-NULL values, from a DataSketches HLL sketch.

    With ``2 ** lg_k`` buckets the relative standard error is about
    ``1.04 / sqrt(2 ** lg_k)`` (0.8% at the default), and small groups are
    kept in a sparse form, so millions of tiny groups cost little memory.
    Sketches merge map-side, and could be stored and unioned later.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def user_business_count_approx(reviews: DataFrame, lg_k: int = 14) -> DataFrame:
    """user_review_year with the distinct-business count estimated by a sketch.

    No (user, year, business) shuffle is needed: each group's sketch is
    built map-side and merged.  At the default size the estimate stays
    within 5% of the exact count (within 1 for small groups).
    """
    grouped = reviews.groupBy("user_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("stars").cast("long").alias("_stars_total"),
        F.count("stars").alias("_stars_n"),
        approx_distinct("business_id", lg_k).alias("business_count_estimate"),
        F.sum(_reactions()).alias("reactions_count"),
    )
    return grouped.select(
        "user_id", "year", "review_count",
        rounded_mean(F.col("_stars_total"), F.col("_stars_n")).alias("average_stars"),
        "business_count_estimate", "reactions_count",
    )
