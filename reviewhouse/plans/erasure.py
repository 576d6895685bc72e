"""Erasing users from the stored warehouse, and from the facts that their reviews had entered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.operators.constraints import conform
from reviewhouse.plans.business_facts import business_facts, review_keywords_attached
from reviewhouse.plans.fact_refresh import read_facts
from reviewhouse.plans.incremental import read_reviews
from reviewhouse.schemas import BUSINESS_FACTS, TABLE_SCHEMAS
from reviewhouse.sources.store import TableStore


def erase_users(store: TableStore, requests: DataFrame, review_keywords: DataFrame, business_location: DataFrame) -> DataFrame:
    """Take the users of ``requests`` (``user_id``) out of the stored tables; returns the corrected business facts.

    All their rows leave ``users``, ``reviews``, ``tips`` and ``users_facts``.
    The ``business_facts`` of the business-years that they had reviewed are
    computed again from the other users' reviews, and go if none are left.
    All other rows stay as stored, rows without a user included; ids must be
    equal exactly.  The result has one row per business fact that changed,
    with ``reviews_removed`` and the values afterwards (0 reviews and NULLs
    for one that went).

    The five tables change in one commit, so a run that stops can be repeated.
    A repeated request finds nothing and changes nothing.  The store keeps the
    files of earlier versions: delete those older than the commit to remove
    the users' data from the disk as well.
    """
    erased = store.staged_rows(store.stage("erased_users", requests.select("user_id").dropna().distinct()))
    tables = {
        "users": store.read("users"), "reviews": read_reviews(store), "tips": store.read("tips"),
        "users_facts": read_facts(store, "users_facts"),
    }
    facts = read_facts(store, "business_facts")
    found = [rows.join(erased, "user_id", "left_semi") for rows in tables.values()]
    # Stored, because three later steps read it.
    touched = store.staged_rows(store.stage(
        "touched_business_years", found[1].select("business_id", F.year("date").alias("year")).dropna().distinct()
    ))

    kept = {
        name: store.stage(name, conform(rows.join(erased, "user_id", "left_anti"), TABLE_SCHEMAS[name]))
        for name, rows in tables.items()
    } if any(not rows.isEmpty() for rows in found) else {}
    reviews = store.staged_rows(kept["reviews"]) if kept else tables["reviews"]
    remaining = reviews.withColumn("year", F.year("date")).join(touched, ["business_id", "year"], "left_semi").drop("year")
    fresh = business_facts(review_keywords_attached(remaining, review_keywords), business_location)
    after = fresh.select("business_id", "year", *[F.col(c).alias(f"new_{c}") for c in ("review_count", "stars", "keywords")])
    review_count = F.coalesce("new_review_count", F.lit(0))
    corrected = store.staged_rows(store.stage("erasure_corrections", (
        facts.join(touched, ["business_id", "year"], "left_semi").join(after, ["business_id", "year"], "left").select(
            "business_id", "geolocation_id", "year", (F.col("review_count") - review_count).alias("reviews_removed"),
            review_count.alias("review_count"), F.col("new_stars").alias("stars"), F.col("new_keywords").alias("keywords"),
        )
    )))
    if kept:
        others = facts.join(corrected, ["business_id", "year"], "left_anti")
        rows = conform(others, BUSINESS_FACTS).union(conform(corrected.where("review_count > 0"), BUSINESS_FACTS))
        store.commit_all([*kept.values(), store.stage("business_facts", rows)])
    return corrected
