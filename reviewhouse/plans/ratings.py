"""Ratings put in context: strict reviewers, telling words, sudden bursts and earlier opinions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from reviewhouse.functions.parsing import day_of
from reviewhouse.plans.activity import REVIEW_EXTRACT_SQL
from reviewhouse.plans.dimensions import BUSINESS_DIMENSION_SQL
from reviewhouse.plans.insights import business_categories
from reviewhouse.plans.user_facts import _KEPT_TIPS_SQL
from reviewhouse.session import new_work_dir

# --- fair ratings --------------------------------------------------------------

DAMPING = 10.0


def _seen_by_reviewers(links: DataFrame, value: str) -> DataFrame:
    """Each user's damped mean of ``value``, summed over the reviews of every business: ``business_id, pull``.

    Both sums are combined map-side, so the busiest business is reduced before
    it is shuffled; a user's rows are at most as many as there are businesses.
    """
    by_user = links.groupBy("user_id").agg((F.sum(value) / (F.sum("n") + DAMPING)).alias("mean"))
    return links.join(by_user, "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("mean")).alias("pull"))


def fair_ratings(reviews: DataFrame, tolerance: float = 1e-5, max_rounds: int = 500) -> DataFrame:
    """Mean rating of each business, corrected for how strict or lenient its reviewers are.

    A rating is taken as the overall mean plus the user's leniency plus the
    business's quality plus noise.  Leniencies u and qualities b minimise the
    squared noise plus ``DAMPING`` times all u and b squared, which pulls users
    and businesses with few reviews towards the mean.  ``fair_stars`` is the
    overall mean plus b.

    With the leniencies eliminated, one linear equation per business is left,
    solved by conjugate gradients over the table of (user, business) pairs.
    No eigenvalue of the system is below ``DAMPING``, so the length of the
    residual over ``DAMPING`` bounds the error of every rating; the rounds end
    when that is below ``tolerance``.

    Reviews without stars, user or business are left out.
    """
    spark = reviews.sparkSession
    folder = new_work_dir(spark, "fair-ratings")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rated = reviews.where("stars IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL")
    links = stored(rated.groupBy("user_id", "business_id").agg(F.count("*").alias("n"), F.sum("stars").alias("stars")), "links")
    mean = links.agg(F.sum("stars") / F.sum("n")).first()[0]
    if mean is None:
        mean = 0.0
    links = links.withColumn("above", F.col("stars") - F.col("n") * mean)
    weight = F.col("n") + DAMPING
    own = links.groupBy("business_id").agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"), F.sum("above").alias("above"))
    start = own.join(_seen_by_reviewers(links, "above"), "business_id").withColumn("residual", F.col("above") - F.col("pull"))
    # quality: the solution so far; step: the direction of the next change.
    state = stored(start.select(
        "business_id", "n", "stars", F.lit(0.0).alias("quality"), "residual", (F.col("residual") / weight).alias("step")
    ), "start")
    squared, scaled = state.agg(F.sum(F.col("residual") ** 2), F.sum(F.col("residual") ** 2 / weight)).first()
    rounds = 0
    while squared and math.sqrt(squared) / DAMPING > tolerance:
        if rounds == max_rounds:
            raise RuntimeError(f"fair ratings did not settle within {max_rounds} rounds")
        moved = links.join(state.select("business_id", "step"), "business_id").withColumn("value", F.col("n") * F.col("step"))
        pull = _seen_by_reviewers(moved.select("user_id", "business_id", "n", "value"), "value")
        change = weight * F.col("step") - F.col("pull")
        sums = Observation()
        applied = state.join(pull, "business_id").withColumn("change", change).drop("pull").observe(
            sums, F.sum(F.col("step") * F.col("change")).alias("energy")
        )
        applied = stored(applied, f"round-{rounds}")
        length = scaled / sums.get["energy"]
        residual = F.col("residual") - length * F.col("change")
        # Added up anew from the stored rows: a sum carried on from round to round keeps the
        # rounding errors of the large first ones, and with many businesses never gets small.
        squared, rescaled = applied.agg(F.sum(residual ** 2), F.sum(residual ** 2 / weight)).first()
        state = applied.select(
            "business_id", "n", "stars", (F.col("quality") + length * F.col("step")).alias("quality"), residual.alias("residual"),
            (residual / weight + rescaled / scaled * F.col("step")).alias("step"),
        )
        scaled = rescaled
        rounds += 1
    return state.select(
        "business_id", F.col("n").alias("review_count"), (F.col("stars") / F.col("n")).alias("mean_stars"),
        (F.lit(mean) + F.col("quality")).alias("fair_stars"),
    )


# --- words and ratings ---------------------------------------------------------

def category_word_ratings(business: DataFrame, reviews: DataFrame, review_keywords: DataFrame) -> DataFrame:
    """Which keyphrase words go with good or bad ratings in each business category.

    A word counts once per review, whatever its case and however often the
    sidecar repeats it; a review counts in every category of its business.
    ``category_stars`` is the mean over the category's reviews with any word.

    Ratings are added up per business and word before categories multiply the
    rows, so no task holds a whole category.
    """
    phrases = F.filter("keywords", lambda phrase: phrase.isNotNull())
    words = F.filter(F.split(F.lower(F.array_join(phrases, " ")), " "), lambda word: word != "")
    by_review = review_keywords.select("review_id", words.alias("words")).groupBy("review_id").agg(
        F.array_distinct(F.flatten(F.collect_list("words"))).alias("words")
    )
    rated = reviews.where("stars IS NOT NULL").select("review_id", "business_id", "stars")
    worded = rated.join(by_review.where(F.size("words") > 0), "review_id")
    # NULL stands for any word, so both means come from one pass.
    each = worded.select("business_id", "stars", F.explode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("word"))
    per_business = each.groupBy("business_id", "word").agg(F.count("*").alias("n"), F.sum("stars").alias("total"))
    per_category = per_business.join(business_categories(business), "business_id").groupBy("category", "word").agg(
        F.sum("n").alias("review_count"), (F.sum("total") / F.sum("n")).alias("mean_stars")
    )
    overall = per_category.where("word IS NULL").select("category", F.col("mean_stars").alias("category_stars"))
    return per_category.where("word IS NOT NULL").join(overall, "category").select(
        "category", "word", "review_count", "mean_stars", "category_stars"
    )


CATEGORY_WORD_RATINGS_SQL = f"""
WITH b AS ({BUSINESS_DIMENSION_SQL}), r AS ({REVIEW_EXTRACT_SQL}),
c AS (SELECT DISTINCT business_id, category FROM (
        SELECT business_id, trim(unnest(string_split(categories, ',')), ' ') AS category FROM b
        WHERE categories IS NOT NULL) x WHERE category <> ''),
p AS (SELECT review_id, unnest(keywords) AS phrase FROM review_keywords),
w AS (SELECT DISTINCT review_id, word FROM (
        SELECT review_id, unnest(string_split(lower(phrase), ' ')) AS word FROM p WHERE phrase IS NOT NULL) x
      WHERE word <> ''),
t AS (SELECT c.category, avg(r.stars) AS category_stars FROM r JOIN c ON r.business_id = c.business_id
      WHERE r.stars IS NOT NULL AND r.review_id IN (SELECT review_id FROM w) GROUP BY 1)
SELECT c.category, w.word, count(*) AS review_count, avg(r.stars) AS mean_stars, any_value(t.category_stars) AS category_stars
FROM r JOIN c ON r.business_id = c.business_id JOIN w ON r.review_id = w.review_id JOIN t ON t.category = c.category
WHERE r.stars IS NOT NULL
GROUP BY 1, 2
"""


# --- bursts --------------------------------------------------------------------

BURST_REVIEWS = 3


def review_bursts(reviews: DataFrame) -> DataFrame:
    """Runs of three or more reviews of a business, each at most 24 hours after the one before.

    The reviews of one calendar day are never further apart than that, so they
    are first reduced to one row per business and day; a run is then put
    together from days, of which even the busiest business has few.
    """
    placed = reviews.where("business_id IS NOT NULL AND date IS NOT NULL")
    days = placed.groupBy("business_id", day_of("date").alias("day")).agg(
        F.min("date").alias("first"), F.max("date").alias("last"), F.count("*").alias("n"),
        F.sum("stars").alias("total"), F.count("stars").alias("rated"),
    )
    in_order = Window.partitionBy("business_id").orderBy("day")
    previous = F.lag("last").over(in_order)
    starts = F.when(F.col("first") <= previous + F.expr("INTERVAL 24 HOURS"), 0).otherwise(1)
    runs = days.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_order))
    whole = Window.partitionBy("business_id")
    runs = runs.withColumn("business_stars", F.sum("total").over(whole) / F.nullif(F.sum("rated").over(whole), F.lit(0)))
    return runs.groupBy("business_id", "run").agg(
        F.min("first").alias("first_review"), F.max("last").alias("last_review"), F.sum("n").alias("review_count"),
        (F.sum("total") / F.nullif(F.sum("rated"), F.lit(0))).alias("mean_stars"), F.first("business_stars").alias("business_stars"),
    ).where(F.col("review_count") >= BURST_REVIEWS).drop("run")


REVIEW_BURSTS_SQL = f"""
WITH r AS (SELECT * FROM ({REVIEW_EXTRACT_SQL}) x WHERE business_id IS NOT NULL AND date IS NOT NULL),
g AS (SELECT *, coalesce(date - lag(date) OVER w > INTERVAL 24 HOURS, true) AS starts FROM r
      WINDOW w AS (PARTITION BY business_id ORDER BY date, review_id)),
n AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY business_id ORDER BY date, review_id) AS run FROM g)
SELECT business_id, min(date) AS first_review, max(date) AS last_review, count(*) AS review_count, avg(stars) AS mean_stars,
       (SELECT avg(stars) FROM r WHERE r.business_id = n.business_id) AS business_stars
FROM n GROUP BY business_id, run HAVING count(*) >= {BURST_REVIEWS}
"""


# --- tips and earlier reviews ----------------------------------------------------

def tips_after_review(tips: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every tip with the latest review that its author had written of the business by then.

    A review at the very time of the tip counts; of several reviews at the
    latest time the smallest ``review_id`` is taken.  Tips without such a
    review or without a date keep their row with NULLs; repeated tips each keep
    theirs.  Tips and reviews of a user and business are read in order of time
    once, instead of pairing each tip with all of them.
    """
    review = F.struct("review_id", F.col("date").alias("review_date"), "stars")
    written = reviews.where("date IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL").select(
        "user_id", "business_id", "date", F.lit(None).cast("string").alias("text"), review.alias("review"), F.lit(False).alias("is_tip")
    )
    left = tips.select(
        "user_id", "business_id", "date", "text", F.lit(None).cast(written.schema["review"].dataType).alias("review"), F.lit(True).alias("is_tip")
    )
    so_far = Window.partitionBy("user_id", "business_id").orderBy(
        F.col("date").asc_nulls_first(), "is_tip", F.col("review.review_id").desc()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = left.unionByName(written).withColumn("latest", F.last("review", ignorenulls=True).over(so_far))
    return latest.where("is_tip").select("user_id", "business_id", F.col("date").alias("tip_date"), "text", "latest.*")


TIPS_AFTER_REVIEW_SQL = f"""
WITH t AS (SELECT *, row_number() OVER () AS tip FROM ({_KEPT_TIPS_SQL}) k), r AS ({REVIEW_EXTRACT_SQL}),
m AS (SELECT t.tip, r.review_id, r.date, r.stars,
             row_number() OVER (PARTITION BY t.tip ORDER BY r.date DESC, r.review_id) AS place
      FROM t JOIN r ON t.user_id = r.user_id AND t.business_id = r.business_id AND r.date <= t.date)
SELECT t.user_id, t.business_id, t.date AS tip_date, t.text, m.review_id, m.date AS review_date, m.stars
FROM t LEFT JOIN m ON t.tip = m.tip AND m.place = 1
"""
