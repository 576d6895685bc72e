"""Analytical summaries over the warehouse tables.

Each summary that joins reviews to a dimension first reduces the reviews to
one row per (business or user, year) with additive partial measures (count,
sum and count of stars).  The join then sees one row per business-year,
however many reviews the busiest business holds, and the final aggregate
adds the partials up.  Means are ``sum / count`` of the exact integer
partials, which equals the mean over the original reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.functions.parsing import floor_days_between
from reviewhouse.plans.user_facts import approx_distinct
from reviewhouse.plans.activity import REVIEW_EXTRACT_SQL
from reviewhouse.plans.dimensions import (
    BUSINESS_DIMENSION_SQL,
    BUSINESS_LOCATION_SQL,
    GEOLOCATION_DIMENSION_SQL,
    USER_DIMENSION_SQL,
)


def _yearly_partials(reviews: DataFrame, key: str) -> DataFrame:
    """Per (key, year) of dated reviews: review count, star total and star count."""
    return (
        reviews.where(F.col("date").isNotNull())
        .groupBy(key, F.year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("stars").cast("long").alias("stars_total"),
            F.count("stars").alias("stars_n"),
        )
    )


def _mean(total: str = "stars_total", n: str = "stars_n"):
    return F.when(F.sum(n) > 0, F.sum(total).cast("double") / F.sum(n).cast("double"))


def _rollup(partials: DataFrame, group: list[str]) -> DataFrame:
    # Partials hold one row per business and year, and each business maps to
    # one row of the group dimension, so counting rows counts distinct
    # businesses without another shuffle.
    return partials.groupBy(*group).agg(
        F.count(F.lit(1)).alias("business_count"),
        F.sum("n").cast("long").alias("review_count"),
        _mean().alias("mean_stars"),
    )


def city_year_ratings(reviews: DataFrame, business_location: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Reviewed businesses, reviews and mean rating per location and year."""
    partials = _yearly_partials(reviews, "business_id").join(business_location, "business_id")
    rolled = _rollup(partials, ["geolocation_id", "year"])
    return rolled.join(geolocation, "geolocation_id").select(
        "geolocation_id", "state", "city", "year", "business_count", "review_count", "mean_stars"
    )


CITY_YEAR_RATINGS_SQL = f"""
WITH loc AS ({BUSINESS_LOCATION_SQL}), g AS ({GEOLOCATION_DIMENSION_SQL}), r AS ({REVIEW_EXTRACT_SQL})
SELECT loc.geolocation_id, g.state, g.city, CAST(year(r.date) AS INTEGER) AS year,
       count(DISTINCT r.business_id) AS business_count, count(*) AS review_count,
       avg(r.stars) AS mean_stars
FROM r JOIN loc ON r.business_id = loc.business_id JOIN g ON loc.geolocation_id = g.geolocation_id
WHERE r.date IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def business_categories(business: DataFrame) -> DataFrame:
    """Distinct (business_id, category): categories split on commas and trimmed."""
    pieces = business.select(
        "business_id", F.explode(F.split(F.col("categories"), ",")).alias("category")
    ).select("business_id", F.trim(F.col("category")).alias("category"))
    return pieces.where(F.col("category") != "").distinct()


def category_year_ratings(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewed businesses, reviews and mean rating per category and year.

    A review counts once in every category of its business.
    """
    partials = _yearly_partials(reviews, "business_id").join(business_categories(business), "business_id")
    return _rollup(partials, ["category", "year"]).select(
        "category", "year", "business_count", "review_count", "mean_stars"
    )


CATEGORY_YEAR_RATINGS_SQL = f"""
WITH b AS ({BUSINESS_DIMENSION_SQL}), r AS ({REVIEW_EXTRACT_SQL}),
c AS (SELECT DISTINCT business_id, category FROM (
        SELECT business_id, trim(unnest(string_split(categories, ',')), ' ') AS category FROM b
        WHERE categories IS NOT NULL) x WHERE category <> '')
SELECT c.category, CAST(year(r.date) AS INTEGER) AS year, count(DISTINCT r.business_id) AS business_count,
       count(*) AS review_count, avg(r.stars) AS mean_stars
FROM r JOIN c ON r.business_id = c.business_id
WHERE r.date IS NOT NULL
GROUP BY 1, 2
"""


def open_closed_ratings(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Yearly review volume and mean rating of open versus closed businesses."""
    partials = _yearly_partials(reviews, "business_id").join(
        business.select("business_id", "is_open"), "business_id"
    )
    return _rollup(partials, ["is_open", "year"]).select(
        "is_open", "year", "business_count", "review_count", "mean_stars"
    )


OPEN_CLOSED_RATINGS_SQL = f"""
WITH b AS ({BUSINESS_DIMENSION_SQL}), r AS ({REVIEW_EXTRACT_SQL})
SELECT b.is_open, CAST(year(r.date) AS INTEGER) AS year, count(DISTINCT r.business_id) AS business_count,
       count(*) AS review_count, avg(r.stars) AS mean_stars
FROM r JOIN b ON r.business_id = b.business_id
WHERE r.date IS NOT NULL
GROUP BY 1, 2
"""


def signup_cohort_activity(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Active users and reviews per sign-up year and review year."""
    partials = _yearly_partials(reviews, "user_id").join(
        users.select("user_id", F.year("member_since").alias("cohort_year")), "user_id"
    )
    return partials.groupBy("cohort_year", F.col("year").alias("review_year")).agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("n").cast("long").alias("review_count"),
    )


SIGNUP_COHORT_ACTIVITY_SQL = f"""
WITH u AS ({USER_DIMENSION_SQL}), r AS ({REVIEW_EXTRACT_SQL})
SELECT CAST(year(u.member_since) AS INTEGER) AS cohort_year, CAST(year(r.date) AS INTEGER) AS review_year,
       count(DISTINCT r.user_id) AS active_users, count(*) AS review_count
FROM r JOIN u ON r.user_id = u.user_id
WHERE r.date IS NOT NULL
GROUP BY 1, 2
"""


def business_reaction_totals(reviews: DataFrame) -> DataFrame:
    """Cool, funny and useful totals per business and review year."""
    complete = F.col("cool").isNotNull() & F.col("funny").isNotNull() & F.col("useful").isNotNull()
    total = F.col("cool").cast("long") + F.col("funny").cast("long") + F.col("useful").cast("long")

    def zero_sum(c):
        return F.coalesce(F.sum(c).cast("long"), F.lit(0).cast("long"))

    return (
        reviews.where(F.col("date").isNotNull())
        .groupBy("business_id", F.year("date").alias("year"))
        .agg(
            zero_sum(F.col("cool")).alias("cool_total"),
            zero_sum(F.col("funny")).alias("funny_total"),
            zero_sum(F.col("useful")).alias("useful_total"),
            zero_sum(F.when(complete, total)).alias("complete_reactions"),
        )
    )


BUSINESS_REACTION_TOTALS_SQL = f"""
SELECT business_id, CAST(year(date) AS INTEGER) AS year,
       CAST(coalesce(sum(cool), 0) AS BIGINT) AS cool_total, CAST(coalesce(sum(funny), 0) AS BIGINT) AS funny_total,
       CAST(coalesce(sum(useful), 0) AS BIGINT) AS useful_total,
       CAST(coalesce(sum(CAST(cool AS BIGINT) + funny + useful), 0) AS BIGINT) AS complete_reactions
FROM ({REVIEW_EXTRACT_SQL}) r WHERE date IS NOT NULL
GROUP BY 1, 2
"""


def business_cumulative_rating(reviews: DataFrame) -> DataFrame:
    """Running review count and running mean rating of each business by year.

    The running window covers at most one row per year of one business,
    because reviews are reduced to yearly partials first.
    """
    partials = _yearly_partials(reviews, "business_id")
    running = Window.partitionBy("business_id").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    stars_n = F.sum("stars_n").over(running)
    return partials.select(
        "business_id",
        "year",
        F.col("n").cast("long").alias("year_reviews"),
        F.sum("n").over(running).cast("long").alias("cumulative_reviews"),
        F.when(stars_n > 0, F.sum("stars_total").over(running).cast("double") / stars_n.cast("double")).alias(
            "cumulative_stars"
        ),
    )


BUSINESS_CUMULATIVE_RATING_SQL = f"""
WITH p AS (
  SELECT business_id, CAST(year(date) AS INTEGER) AS year, count(*) AS n,
         sum(stars) AS stars_total, count(stars) AS stars_n
  FROM ({REVIEW_EXTRACT_SQL}) r WHERE date IS NOT NULL GROUP BY 1, 2
)
SELECT business_id, year, n AS year_reviews,
       CAST(sum(n) OVER w AS BIGINT) AS cumulative_reviews,
       CASE WHEN sum(stars_n) OVER w > 0
            THEN CAST(sum(stars_total) OVER w AS DOUBLE) / CAST(sum(stars_n) OVER w AS DOUBLE) END AS cumulative_stars
FROM p
WINDOW w AS (PARTITION BY business_id ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def user_first_review_lag(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Days from sign-up to first dated review, per known user who reviewed."""
    first = (
        reviews.where(F.col("date").isNotNull())
        .groupBy("user_id")
        .agg(F.min("date").alias("first_review"))
    )
    joined = users.select("user_id", "member_since").join(first, "user_id")
    return joined.select(
        "user_id", "member_since", "first_review",
        floor_days_between(F.col("member_since"), F.col("first_review")).alias("lag_days"),
    )


USER_FIRST_REVIEW_LAG_SQL = f"""
WITH u AS ({USER_DIMENSION_SQL}),
f AS (SELECT user_id, min(date) AS first_review FROM ({REVIEW_EXTRACT_SQL}) r WHERE date IS NOT NULL GROUP BY 1)
SELECT u.user_id, u.member_since, f.first_review,
       CAST(floor((epoch_us(f.first_review) - epoch_us(u.member_since)) / 86400000000.0) AS BIGINT) AS lag_days
FROM u JOIN f ON u.user_id = f.user_id
"""


def business_distinct_reviewers_approx(reviews: DataFrame, lg_k: int = 14) -> DataFrame:
    """Reviews and estimated distinct reviewers per business and year.

    HLL sketches merge map-side, so the busiest business needs no
    (business, year, user) shuffle; at the default size the estimate stays
    within 5% of the exact count.
    """
    return (
        reviews.where(F.col("date").isNotNull())
        .groupBy("business_id", F.year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            approx_distinct("user_id", lg_k).alias("reviewers_estimate"),
        )
    )


def location_rating_rollup(reviews: DataFrame, business_location: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Reviewed businesses, reviews and mean rating per year at three levels.

    One row per (year, state, city), per (year, state) and per year, from
    grouping sets over the located yearly partials; ``level`` says which
    ('city', 'state' or 'all'), so a subtotal is never mistaken for a NULL
    name.  Reviews with NULL dates or of unlocated businesses are left out.
    """
    partials = (
        _yearly_partials(reviews, "business_id")
        .join(business_location, "business_id")
        .join(geolocation, "geolocation_id")
    )
    rolled = partials.groupingSets(
        [["year", "state", "city"], ["year", "state"], ["year"]], "year", "state", "city"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("business_count"),
        F.sum("n").cast("long").alias("review_count"),
        _mean().alias("mean_stars"),
    )
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "state").otherwise("all")
    return rolled.select(
        level.alias("level"), "state", "city", "year", "business_count", "review_count", "mean_stars"
    )


LOCATION_RATING_ROLLUP_SQL = f"""
WITH loc AS ({BUSINESS_LOCATION_SQL}), g AS ({GEOLOCATION_DIMENSION_SQL}), r AS ({REVIEW_EXTRACT_SQL})
SELECT CASE grouping(g.state, g.city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       g.state, g.city, CAST(year(r.date) AS INTEGER) AS year,
       count(DISTINCT r.business_id) AS business_count, count(*) AS review_count, avg(r.stars) AS mean_stars
FROM r JOIN loc ON r.business_id = loc.business_id JOIN g ON loc.geolocation_id = g.geolocation_id
WHERE r.date IS NOT NULL
GROUP BY GROUPING SETS ((year(r.date), g.state, g.city), (year(r.date), g.state), (year(r.date)))
"""


def business_rating_trend(reviews: DataFrame) -> DataFrame:
    """Each business's mean rating per review year next to its previous review year.

    ``previous_year`` is the latest earlier year in which the business had
    reviews; ``change`` is the difference of the two means (NULL for the
    first year, or when either mean is NULL).  The window covers one row per
    year of one business.
    """
    partials = _yearly_partials(reviews, "business_id").withColumn(
        "mean_stars", F.when(F.col("stars_n") > 0, F.col("stars_total").cast("double") / F.col("stars_n"))
    )
    by_year = Window.partitionBy("business_id").orderBy("year")
    return partials.select(
        "business_id", "year", F.col("n").cast("long").alias("review_count"), "mean_stars",
        F.lag("year").over(by_year).alias("previous_year"),
        F.lag("mean_stars").over(by_year).alias("previous_mean_stars"),
    ).withColumn("change", F.col("mean_stars") - F.col("previous_mean_stars"))


BUSINESS_RATING_TREND_SQL = f"""
WITH p AS (
  SELECT business_id, CAST(year(date) AS INTEGER) AS year, count(*) AS review_count,
         CASE WHEN count(stars) > 0 THEN CAST(sum(stars) AS DOUBLE) / count(stars) END AS mean_stars
  FROM ({REVIEW_EXTRACT_SQL}) r WHERE date IS NOT NULL GROUP BY 1, 2
)
SELECT business_id, year, review_count, mean_stars,
       lag(year) OVER w AS previous_year, lag(mean_stars) OVER w AS previous_mean_stars,
       mean_stars - lag(mean_stars) OVER w AS change
FROM p WINDOW w AS (PARTITION BY business_id ORDER BY year)
"""
