"""Incremental maintenance of stored tables, batch by batch.

Each batch is committed as a new version carrying the batch id, so a
replayed batch id is skipped and a stop in the middle of a merge leaves the
previous version in place.  Tables append each batch as a new version and
are merged on read (daily check-in counts are summed per key, reviews keep
the latest delivery of each id), with periodic compaction, so a batch costs
work in proportion to the batch rather than to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.operators.constraints import conform
from reviewhouse.plans.activity import daily_checkins_valid, review_extract
from reviewhouse.plans.dimensions import new_locations
from reviewhouse.schemas import CHECKINS, GEOLOCATION, REVIEWS
from reviewhouse.sources.store import TableStore


def read_reviews(store: TableStore, table: str = "reviews") -> DataFrame:
    """The stored reviews: for each review id, the row of the latest delivery.

    A single version holds every id once and is read as it is.
    """
    if not store.pending(table):
        return conform(store.read(table), REVIEWS)
    versioned = store.read_with_versions(table)
    latest = versioned.groupBy("review_id").agg(
        F.max_by(F.struct(*[c for c in REVIEWS.fieldNames() if c != "review_id"]), "commit_version").alias("row")
    )
    return conform(latest.select("review_id", "row.*"), REVIEWS)


def upsert_reviews(
    store: TableStore, table: str, batch: DataFrame, token: str | None = None, compact_every: int = 8
) -> int:
    """Merge a delivery of raw reviews into the stored reviews table by review_id.

    The delivery's rows (repeats inside it are copies and count once) are
    appended as a new version, so a delivery costs work in proportion to
    its size; readers (``read_reviews``) keep each review id's row from the
    latest version, which inserts new ids and replaces present ones.
    Merging the same delivery again leaves the result as it was.  Every
    ``compact_every`` deliveries the versions are folded into one.
    """
    if token is not None and token in store.tokens(table):
        return 0
    incoming = conform(review_extract(batch), REVIEWS)
    if store.exists(table) and store.pending(table) + 1 >= compact_every:
        versioned = store.read_with_versions(table)
        newest = F.lit(store.log()[-1].version + 1).cast("long")
        both = versioned.unionByName(incoming.withColumn("commit_version", newest))
        folded = both.groupBy("review_id").agg(
            F.max_by(F.struct(*[c for c in REVIEWS.fieldNames() if c != "review_id"]), "commit_version").alias("row")
        )
        return store.overwrite(table, conform(folded.select("review_id", "row.*"), REVIEWS), token=token)
    return store.append(table, incoming, token=token)


# Appended partial versions a merge-on-read table collects before the next
# batch folds them into one compacted version.
COMPACT_EVERY = 8


def _sum_by_key(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def read_daily_checkins(store: TableStore, table: str = "checkins") -> DataFrame:
    """The stored daily counts: partial counts of all batches summed per key."""
    merged = _sum_by_key(store.read(table), ["business_id", "date"], ["checkins_count"])
    return conform(merged, CHECKINS)


def add_checkin_batch(
    store: TableStore, table: str, batch: DataFrame, token: str, compact_every: int = COMPACT_EVERY
) -> int:
    """Add one batch of raw check-in rows into the stored daily counts.

    The batch's valid daily counts are appended as a partial version, so a
    batch costs work in proportion to the batch, not to the table; readers
    (``read_daily_checkins``) add the partials up per (business, day), which
    increases existing keys and inserts new ones.  Every ``compact_every``
    batches the partials are folded into one version.  The batch id is
    recorded with the commit; a batch id already applied is skipped.
    """
    if token in store.tokens(table):
        return 0
    counts = conform(daily_checkins_valid(batch), CHECKINS)
    if store.exists(table) and store.pending(table) + 1 >= compact_every:
        both = store.read(table).unionByName(counts)
        folded = conform(_sum_by_key(both, ["business_id", "date"], ["checkins_count"]), CHECKINS)
        return store.overwrite(table, folded, token=token)
    return store.append(table, counts, token=token)


def add_locations(store: TableStore, raw_business: DataFrame, table: str = "geolocation") -> int:
    """Add the locations of delivered businesses to the stored dimension; returns how many were new.

    Stored facts keep their location keys, and a repeated delivery adds nothing.
    """
    staged = store.stage(table, conform(new_locations(raw_business, store.read(table)), GEOLOCATION))
    return store.commit(staged, "append") if staged.rows else 0
