"""Refreshing the yearly facts for just the groups that a review delivery touches.

A delivery adds reviews and corrects known ones, which may move to another
year, business or user.  The groups a changed review was in and the groups it
is in now are computed again from their reviews; all other facts stay as
stored.  Stored tables are merged on read: a delivery appends its reviews and
the facts of the touched groups, and readers take the latest row of each key.
A group that lost its last review is appended with a review count of 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.operators.constraints import conform
from reviewhouse.plans.activity import REVIEW_EXTRACT_SQL, review_extract
from reviewhouse.plans.business_facts import BUSINESS_FACTS_SQL, business_facts, review_keywords_attached
from reviewhouse.plans.user_facts import USERS_FACTS_LOADABLE_SQL, user_review_year, user_tip_year, users_facts, users_facts_loadable
from reviewhouse.schemas import BUSINESS_FACTS, REVIEWS, USERS_FACTS
from reviewhouse.sources.store import TableStore

KEYS = {"reviews": ["review_id"], "business_facts": ["business_id", "year"], "users_facts": ["user_id", "year"]}
# Appended deliveries that a table collects before the next one folds them into a single version.
COMPACT_EVERY = 8


def _latest(store: TableStore, name: str) -> DataFrame:
    """The rows of a table that no later delivery replaced, removed facts included.

    Only what was appended is grouped; the rows of the first version, nearly
    the whole table, are just looked up in it.
    """
    pending = store.pending(name)
    if not pending:
        return store.read(name)
    versions = store.read_with_versions(name)
    appended = versions.where(F.col("commit_version") > store.commits(name)[-pending - 1].version)
    newest = appended.groupBy(*KEYS[name]).agg(F.max("commit_version").alias("newest"))
    current = F.col("newest").isNull() | (F.col("commit_version") == F.col("newest"))
    return versions.join(newest, KEYS[name], "left").where(current).drop("commit_version", "newest")


def read_facts(store: TableStore, name: str) -> DataFrame:
    """The current rows of ``business_facts`` or ``users_facts``."""
    schema = {"business_facts": BUSINESS_FACTS, "users_facts": USERS_FACTS}[name]
    return conform(_latest(store, name).where("review_count > 0"), schema)


def _touched(changes: DataFrame, key: str) -> DataFrame:
    """The (key, year) groups of changed reviews; reviews without either are in no group."""
    return changes.select(key, F.year("date").alias("year")).dropna().distinct()


def _in_groups(reviews: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    dated = reviews.withColumn("year", F.year("date"))
    return dated.join(groups, [key, "year"], "left_semi").select(*reviews.columns)


def refresh_facts(
    store: TableStore, delivery: DataFrame, review_keywords: DataFrame, business_location: DataFrame,
    users: DataFrame, tips: DataFrame, compact_every: int = COMPACT_EVERY,
) -> dict[str, DataFrame]:
    """Merge a delivery of raw reviews into the stored ``reviews``, ``business_facts`` and ``users_facts``.

    New review ids are added, known ones get the delivered row.  Returns the
    touched groups of both fact tables, as (id, year) rows.  The three tables
    change in one commit, so a run that stops can simply be repeated, and a
    delivery that changes no review leaves them as they are.
    """

    def stored(name: str, rows: DataFrame) -> DataFrame:
        return store.staged_rows(store.stage(name, rows))

    incoming = stored("delivered_reviews", conform(review_extract(delivery), REVIEWS))
    known = _latest(store, "reviews")
    replaced = conform(known.join(incoming.select("review_id"), "review_id", "left_semi"), REVIEWS)
    # Set difference compares NULLs as equal, so an unchanged review is in neither part.
    after = incoming.subtract(replaced).withColumn("is_new", F.lit(True))
    before = replaced.subtract(incoming).withColumn("is_new", F.lit(False))
    changed = stored("changed_reviews", after.unionByName(before))
    groups = {
        "business_facts": stored("touched_business_years", _touched(changed, "business_id")),
        "users_facts": stored("touched_user_years", _touched(changed, "user_id")),
    }
    if changed.isEmpty():
        return groups

    new = changed.where("is_new").drop("is_new")
    merged = known.join(new.select("review_id"), "review_id", "left_anti").unionByName(new)
    located = groups["business_facts"].join(business_location, "business_id")
    attached = review_keywords_attached(_in_groups(merged, groups["business_facts"], "business_id"), review_keywords)
    by_business = located.join(business_facts(attached, business_location).drop("geolocation_id"), ["business_id", "year"], "left")

    members = users.join(groups["users_facts"], "user_id", "left_semi")
    review_year = user_review_year(_in_groups(merged, groups["users_facts"], "user_id"))
    tip_year = user_tip_year(tips.join(groups["users_facts"], "user_id", "left_semi"))
    by_user = groups["users_facts"].join(members.select("user_id"), "user_id", "left_semi").join(
        users_facts_loadable(users_facts(members, review_year, tip_year)), ["user_id", "year"], "left"
    )

    fresh = {"reviews": (new, REVIEWS), "business_facts": (by_business, BUSINESS_FACTS), "users_facts": (by_user, USERS_FACTS)}
    staged = []
    for name, (rows, schema) in fresh.items():
        if "review_count" in rows.columns:
            rows = rows.fillna(0, "review_count")
        staged.append(store.stage(name, conform(rows, schema)))
    store.commit_all(staged, mode="append")
    if store.pending("reviews") >= compact_every:
        store.commit_all([
            store.stage("reviews", conform(_latest(store, "reviews"), REVIEWS)),
            *[store.stage(name, read_facts(store, name)) for name in ("business_facts", "users_facts")],
        ])
    return groups


def refreshed_facts(store: TableStore, groups: dict[str, DataFrame]) -> DataFrame:
    """All current rows of both fact tables in one shape, with whether the last delivery touched them."""

    def rows(name: str, key: str, stars: str) -> DataFrame:
        marked = read_facts(store, name).join(groups[name].withColumn("touched", F.lit(True)), [key, "year"], "left")
        return marked.select(
            F.lit(name).alias("table_name"), F.col(key).alias("id"), "year",
            *[
                (F.col(c) if c in marked.columns else F.lit(None).cast(kind)).alias(c)
                for c, kind in (("geolocation_id", "int"), ("review_count", "long"))
            ],
            F.col(stars).alias("stars"),
            *[
                (F.col(c) if c in marked.columns else F.lit(None).cast(kind)).alias(c)
                for c, kind in (
                    ("keywords", "array<string>"), ("business_count", "long"), ("reactions_count", "long"),
                    ("compliment_count", "long"), ("tip_count", "long"),
                )
            ],
            F.coalesce("touched", F.lit(False)).alias("refreshed"),
        )

    return rows("business_facts", "business_id", "stars").unionByName(rows("users_facts", "user_id", "average_stars"))


_MERGED_SQL = f"""
SELECT * FROM ({REVIEW_EXTRACT_SQL}) r WHERE review_id NOT IN (SELECT review_id FROM review_delivery)
UNION ALL SELECT DISTINCT * FROM review_delivery
"""
_CHANGED_SQL = f"""
(SELECT * FROM ({REVIEW_EXTRACT_SQL}) r EXCEPT SELECT * FROM ({_MERGED_SQL}) m)
UNION ALL (SELECT * FROM ({_MERGED_SQL}) m EXCEPT SELECT * FROM ({REVIEW_EXTRACT_SQL}) r)
"""

# Both tables built anew from the merged reviews, and the groups of all reviews that differ.
REFRESHED_FACTS_SQL = f"""
WITH merged AS MATERIALIZED ({_MERGED_SQL}),
changed AS MATERIALIZED ({_CHANGED_SQL}),
b AS ({BUSINESS_FACTS_SQL.replace("FROM raw_review", "FROM merged")}),
u AS ({USERS_FACTS_LOADABLE_SQL.replace("FROM raw_review", "FROM merged")})
SELECT 'business_facts' AS table_name, business_id AS id, year, geolocation_id, review_count, stars, keywords,
       CAST(NULL AS BIGINT) AS business_count, CAST(NULL AS BIGINT) AS reactions_count,
       CAST(NULL AS BIGINT) AS compliment_count, CAST(NULL AS BIGINT) AS tip_count,
       EXISTS (SELECT 1 FROM changed c WHERE c.business_id = b.business_id AND year(c.date) = b.year) AS refreshed
FROM b
UNION ALL
SELECT 'users_facts', user_id, year, NULL, review_count, average_stars, NULL, business_count, reactions_count,
       compliment_count, tip_count,
       EXISTS (SELECT 1 FROM changed c WHERE c.user_id = u.user_id AND year(c.date) = u.year)
FROM u
"""
