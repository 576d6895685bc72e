"""Yearly business facts: review counts, mean ratings and top keywords.

The keyphrase lists of a business-year are never gathered into one array
to be split and counted.  Instead phrases are exploded and made distinct
per (business, year, phrase) with a shuffle keyed by the phrase too, so the
busiest business (a tenth of all reviews) is spread over many tasks; words
are then counted the same way and only the fifteen best per group survive
the partial top-k before the final shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.operators.ranking import ordered_array, top_k_per_group
from reviewhouse.plans.activity import DAILY_CHECKINS_VALID_SQL, REVIEW_EXTRACT_SQL
from reviewhouse.plans.dimensions import BUSINESS_LOCATION_SQL

GROUP = ["business_id", "year"]
TOP_WORDS = 15


def _no_words() -> Column:
    return F.array().cast("array<string>")


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def review_keywords_attached(reviews: DataFrame, review_keywords: DataFrame) -> DataFrame:
    """Each review with its sidecar phrase lists; no sidecar row gives [].

    A review with two sidecar rows gives two rows; sidecar rows of unknown
    reviews give nothing; a NULL list becomes [].
    """
    sidecar = review_keywords.select("review_id", "keywords")
    return (
        reviews.select("review_id", "business_id", "user_id", "date", "stars")
        .join(sidecar, "review_id", "left")
        .withColumn("keywords", F.coalesce(F.col("keywords"), _no_words()))
    )


REVIEW_KEYWORDS_ATTACHED_SQL = f"""
SELECT r.review_id, r.business_id, r.user_id, r.date, r.stars,
       coalesce(k.keywords, CAST([] AS VARCHAR[])) AS keywords
FROM ({REVIEW_EXTRACT_SQL}) r LEFT JOIN review_keywords k ON r.review_id = k.review_id
"""


def _dated(attached: DataFrame) -> DataFrame:
    return attached.where(F.col("date").isNotNull()).withColumn("year", F.year("date"))


def _measures(dated: DataFrame) -> DataFrame:
    return dated.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("stars").alias("stars")
    )


def _distinct_phrases(dated: DataFrame) -> DataFrame:
    """Distinct (business_id, year, phrase); a NULL phrase element is kept once."""
    return dated.select(*GROUP, F.explode("keywords").alias("phrase")).distinct()


def business_year(attached: DataFrame) -> DataFrame:
    """Reviews and phrases rolled up per business and calendar year.

    review_count counts attached rows (a review with two sidecar rows counts
    twice); stars is the unrounded mean; keywords holds the distinct phrases
    of the group, sorted with a NULL element last, or [] without phrases.
    """
    dated = _dated(attached)
    measures = _measures(dated)
    phrases = _distinct_phrases(dated).groupBy(*GROUP).agg(
        F.array_sort(F.transform(F.collect_list(F.struct("phrase")), lambda s: s["phrase"])).alias("keywords")
    )
    joined = measures.join(phrases, _null_safe_on(measures, phrases, GROUP), "left")
    return joined.select(
        measures["business_id"], measures["year"], "review_count", "stars",
        F.coalesce(phrases["keywords"], _no_words()).alias("keywords"),
    )


_DATED_SQL = f"""
SELECT *, CAST(year(date) AS INTEGER) AS year FROM ({REVIEW_KEYWORDS_ATTACHED_SQL}) a WHERE date IS NOT NULL
"""

BUSINESS_YEAR_SQL = f"""
WITH d AS ({_DATED_SQL}),
m AS (SELECT business_id, year, count(*) AS review_count, avg(stars) AS stars FROM d GROUP BY 1, 2),
p AS (SELECT DISTINCT * FROM (SELECT business_id, year, unnest(keywords) AS phrase FROM d) x),
pc AS (SELECT business_id, year, list_sort(list(phrase), 'ASC', 'NULLS LAST') AS keywords FROM p GROUP BY 1, 2)
SELECT m.business_id, m.year, m.review_count, m.stars, coalesce(pc.keywords, CAST([] AS VARCHAR[])) AS keywords
FROM m LEFT JOIN pc ON m.business_id IS NOT DISTINCT FROM pc.business_id AND m.year = pc.year
"""


def _phrase_words(dated: DataFrame) -> DataFrame:
    """One row per word occurrence among the non-NULL distinct phrases of each group."""
    present = _distinct_phrases(dated).where(F.col("phrase").isNotNull())
    return present.select(*GROUP, F.explode(F.split(F.col("phrase"), " ", -1)).alias("word"))


def _word_occurrences(dated: DataFrame) -> DataFrame:
    """Word occurrences, plus one empty word for each group without a phrase."""
    words = _phrase_words(dated)
    bare = (
        dated.select(*GROUP).distinct()
        .join(words.select(*GROUP).distinct(), GROUP, "left_anti")
        .withColumn("word", F.lit(""))
    )
    return words.unionByName(bare)


def _word_counts_of(dated: DataFrame) -> DataFrame:
    return _word_occurrences(dated).groupBy(*GROUP, "word").agg(F.count(F.lit(1)).alias("word_count"))


def business_word_counts(attached: DataFrame, business_location: DataFrame) -> DataFrame:
    """Single words of the distinct phrases of each located business-year.

    Phrases are split on every single space, so doubled or leading spaces
    give empty words; a group without phrases gives one empty word.
    Counts are occurrences among distinct phrases, not among reviews.
    """
    # Counted before the join, so that the busiest business is spread over tasks.
    return _word_counts_of(_dated(attached)).join(business_location.select("business_id"), "business_id", "left_semi")


_LOCATED_SQL = f"""
WITH loc AS ({BUSINESS_LOCATION_SQL}),
d AS ({_DATED_SQL})
SELECT * FROM d WHERE business_id IN (SELECT business_id FROM loc)
"""

BUSINESS_WORD_COUNTS_SQL = f"""
WITH ld AS ({_LOCATED_SQL}),
lp AS (SELECT DISTINCT * FROM (SELECT business_id, year, unnest(keywords) AS phrase FROM ld) x),
lg AS (SELECT DISTINCT business_id, year FROM ld),
w AS (
  SELECT business_id, year, unnest(string_split(phrase, ' ')) AS word FROM lp WHERE phrase IS NOT NULL
  UNION ALL
  SELECT business_id, year, '' AS word FROM lg
  WHERE NOT EXISTS (SELECT 1 FROM lp WHERE lp.business_id = lg.business_id AND lp.year = lg.year
                    AND lp.phrase IS NOT NULL)
)
SELECT business_id, year, word, count(*) AS word_count FROM w GROUP BY 1, 2, 3
"""


def _rank_words(word_counts: DataFrame, group: list[str]) -> DataFrame:
    ranked = top_k_per_group(
        word_counts, group, [F.col("word_count").desc(), F.col("word").asc()], TOP_WORDS
    )
    return ranked.select(*group, F.col("rank").cast("int"), "word", "word_count")


def business_top_words(word_counts: DataFrame) -> DataFrame:
    """The fifteen most frequent words of each business-year, ties by word."""
    return _rank_words(word_counts, GROUP)


BUSINESS_TOP_WORDS_SQL = f"""
SELECT business_id, year, rank, word, word_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY business_id, year ORDER BY word_count DESC, word ASC) AS INTEGER) AS rank
  FROM ({BUSINESS_WORD_COUNTS_SQL}) c
) r WHERE rank <= {TOP_WORDS}
"""


def business_top_words_approx(attached: DataFrame, business_location: DataFrame, tracked: int = 10_000) -> DataFrame:
    """The fifteen most frequent words of each located business-year, estimated in bounded memory.

    Words are those of ``business_word_counts`` without the empty one.  Each
    group keeps a sketch of at most ``tracked`` words instead of a row for every
    word, also while tasks combine their parts.  Counts are exact for groups
    with fewer than three quarters of that many words; beyond it they may be too high, by
    no more than about 3.5 / ``tracked`` of the group's word occurrences.  Which of several equally frequent
    words come last is left to the sketch.
    """
    words = _phrase_words(_dated(attached)).where(F.col("word") != "")
    top = words.groupBy(*GROUP).agg(F.expr(f"approx_top_k(word, {TOP_WORDS}, {tracked})").alias("top"))
    ordered = F.expr("array_sort(top, (a, b) -> CASE WHEN a.count != b.count THEN int(sign(b.count - a.count)) "
                     "WHEN a.item < b.item THEN -1 ELSE 1 END)")
    ranked = top.join(business_location.select("business_id"), "business_id", "left_semi")
    return ranked.select(*GROUP, F.posexplode(ordered).alias("at", "entry")).select(
        *GROUP, (F.col("at") + 1).alias("rank"), F.col("entry.item").alias("word"), F.col("entry.count").alias("word_count")
    )


def _facts(attached: DataFrame, business_location: DataFrame, counted: Column, default: Column) -> DataFrame:
    """Measures and top words of each located business-year, in one pass over the attached reviews.

    Reviews are joined with their phrases once, as measures and words are
    counted together: each review and each of its phrases becomes a row, a
    review with a NULL phrase and, in turn, a NULL word, whose row carries the
    measures of its business-year.  ``counted`` says which ``word`` counts.
    """
    own = ["review_count", "stars_total", "stars_n"]
    is_review = F.col("place") == 0
    phrases = (
        _dated(attached)
        .select(*GROUP, "stars", F.posexplode(F.concat(F.array(F.lit(None).cast("string")), "keywords")).alias("place", "phrase"))
        .where(is_review | F.col("phrase").isNotNull())
        .groupBy(*GROUP, "phrase").agg(
            F.count(F.when(is_review, 1)).alias("review_count"),
            F.sum(F.when(is_review, F.col("stars"))).alias("stars_total"),
            F.count(F.when(is_review, F.col("stars"))).alias("stars_n"),
        )
    )
    words = phrases.select(*GROUP, *own, F.explode_outer(F.split("phrase", " ", -1)).alias("word"))
    counts = words.where(F.col("word").isNull() | counted).groupBy(*GROUP, "word").agg(
        F.count(F.lit(1)).alias("word_count"), *[F.max(c).alias(c) for c in own]
    )
    # The NULL word comes first.
    order = [F.col("word").isNotNull().asc(), F.col("word_count").desc(), F.col("word").asc()]
    top = top_k_per_group(counts, GROUP, order, TOP_WORDS + 1)
    ranked = F.array_sort(F.collect_list(F.when(F.col("word").isNotNull(), F.struct("rank", "word"))))
    facts = top.groupBy(*GROUP).agg(
        *[F.max(F.when(F.col("word").isNull(), F.col(c))).alias(c) for c in own], ranked["word"].alias("keywords")
    )
    return facts.join(business_location, "business_id").select(
        "business_id", "geolocation_id", "year", "review_count", F.try_divide("stars_total", "stars_n").alias("stars"),
        F.when(F.size("keywords") > 0, F.col("keywords")).otherwise(default).alias("keywords"),
    )


def business_facts(attached: DataFrame, business_location: DataFrame, whole: bool = True) -> DataFrame:
    """The business_facts table: one row per located business and review year.

    keywords lists the group's top fifteen words in rank order; a group with
    no phrase gets [''] (its one empty word).  ``whole=False`` gives the same
    table for readers of a few columns: measures and keywords are planned
    apart, so that Spark leaves out what is not read.
    """
    no_phrase = F.array(F.lit(""))
    if whole:
        return _facts(attached, business_location, F.lit(True), no_phrase)
    dated = _dated(attached)
    counts = _phrase_words(dated).groupBy(*GROUP, "word").agg(F.count(F.lit(1)).alias("word_count"))
    keywords = ordered_array(business_top_words(counts), GROUP, "rank", "word", "keywords")
    return _measures(dated).join(business_location, "business_id").join(keywords, GROUP, "left").select(
        "business_id", "geolocation_id", "year", "review_count", "stars", F.coalesce("keywords", no_phrase).alias("keywords")
    )


BUSINESS_FACTS_SQL = f"""
WITH ld AS ({_LOCATED_SQL}),
loc AS ({BUSINESS_LOCATION_SQL}),
m AS (SELECT business_id, year, count(*) AS review_count, avg(stars) AS stars FROM ld GROUP BY 1, 2),
t AS ({BUSINESS_TOP_WORDS_SQL}),
k AS (SELECT business_id, year, list(word ORDER BY rank) AS keywords FROM t GROUP BY 1, 2)
SELECT m.business_id, loc.geolocation_id, m.year, m.review_count, m.stars,
       coalesce(k.keywords, ['']) AS keywords
FROM m JOIN loc ON m.business_id = loc.business_id
LEFT JOIN k ON m.business_id = k.business_id AND m.year = k.year
"""


def business_facts_drop_empty(attached: DataFrame, business_location: DataFrame) -> DataFrame:
    """Business facts where the empty word is never counted or ranked.

    A business-year whose phrases give no non-empty word keeps its row with
    keywords [].
    """
    return _facts(attached, business_location, F.col("word") != "", _no_words())


BUSINESS_FACTS_DROP_EMPTY_SQL = f"""
WITH ld AS ({_LOCATED_SQL}),
loc AS ({BUSINESS_LOCATION_SQL}),
m AS (SELECT business_id, year, count(*) AS review_count, avg(stars) AS stars FROM ld GROUP BY 1, 2),
t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id, year ORDER BY word_count DESC, word ASC) AS rank
    FROM ({BUSINESS_WORD_COUNTS_SQL}) c WHERE word <> ''
  ) r WHERE rank <= {TOP_WORDS}
),
k AS (SELECT business_id, year, list(word ORDER BY rank) AS keywords FROM t GROUP BY 1, 2)
SELECT m.business_id, loc.geolocation_id, m.year, m.review_count, m.stars,
       coalesce(k.keywords, CAST([] AS VARCHAR[])) AS keywords
FROM m JOIN loc ON m.business_id = loc.business_id
LEFT JOIN k ON m.business_id = k.business_id AND m.year = k.year
"""


def business_facts_with_checkins(
    reviews: DataFrame, business_location: DataFrame, daily_valid: DataFrame
) -> DataFrame:
    """Located business-years with review measures and their valid check-ins.

    Check-ins are summed per business and year before the join, so the
    join sees one row per business-year on both sides.
    """
    dated = reviews.where(F.col("date").isNotNull()).withColumn("year", F.year("date"))
    measures = _measures(dated).join(business_location, "business_id")
    checkins = daily_valid.groupBy("business_id", F.year("date").alias("year")).agg(
        F.sum("checkins_count").cast("long").alias("checkins_count")
    )
    return measures.join(checkins, GROUP, "left").select(
        "business_id", "geolocation_id", "year", "review_count", "stars",
        F.coalesce(F.col("checkins_count"), F.lit(0).cast("long")).alias("checkins_count"),
    )


BUSINESS_FACTS_WITH_CHECKINS_SQL = f"""
WITH loc AS ({BUSINESS_LOCATION_SQL}),
r AS ({REVIEW_EXTRACT_SQL}),
m AS (SELECT business_id, CAST(year(date) AS INTEGER) AS year, count(*) AS review_count, avg(stars) AS stars
      FROM r WHERE date IS NOT NULL AND business_id IN (SELECT business_id FROM loc) GROUP BY 1, 2),
c AS (SELECT business_id, CAST(year(date) AS INTEGER) AS year, CAST(sum(checkins_count) AS BIGINT) AS checkins_count
      FROM ({DAILY_CHECKINS_VALID_SQL}) d GROUP BY 1, 2)
SELECT m.business_id, loc.geolocation_id, m.year, m.review_count, m.stars,
       coalesce(c.checkins_count, 0) AS checkins_count
FROM m JOIN loc ON m.business_id = loc.business_id
LEFT JOIN c ON m.business_id = c.business_id AND m.year = c.year
"""


def city_top_words(word_counts: DataFrame, business_location: DataFrame) -> DataFrame:
    """The fifteen most frequent keyphrase words of each location and year.

    Business-level counts are summed per location; the empty word is left
    out.  Counts are pre-aggregated per business before the location join.
    """
    by_city = (
        word_counts.where(F.col("word") != "")
        .join(business_location, "business_id")
        .groupBy("geolocation_id", "year", "word")
        .agg(F.sum("word_count").cast("long").alias("word_count"))
    )
    return _rank_words(by_city, ["geolocation_id", "year"])


CITY_TOP_WORDS_SQL = f"""
WITH loc AS ({BUSINESS_LOCATION_SQL}),
c AS (SELECT loc.geolocation_id, w.year, w.word, CAST(sum(w.word_count) AS BIGINT) AS word_count
      FROM ({BUSINESS_WORD_COUNTS_SQL}) w JOIN loc ON w.business_id = loc.business_id
      WHERE w.word <> '' GROUP BY 1, 2, 3)
SELECT geolocation_id, year, rank, word, word_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY geolocation_id, year ORDER BY word_count DESC, word ASC) AS INTEGER) AS rank
  FROM c
) r WHERE rank <= {TOP_WORDS}
"""
