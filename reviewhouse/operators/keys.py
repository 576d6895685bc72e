"""Stable content keys for rows that carry no key of their own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.text import content_hash

# Copies of one row that a task numbers at a time.
CHUNK = 10_000


def occurrence_keys(
    df: DataFrame,
    content_cols: Sequence[str],
    out_col: str,
    salt: Column | None = None,
) -> DataFrame:
    """The rows' ``content_cols`` with a 64-bit key from content and occurrence number.

    Identical rows get the occurrence numbers 0..n-1 of their content, so
    the key is the same whatever the row order or partitioning, identical
    rows get different keys, and adding rows with other content leaves
    existing keys alone.  ``salt`` (for example a stream batch id, a constant)
    separates keys of identical rows delivered in different units.

    Identical rows are counted, map-side first, and each count is expanded
    into its occurrence numbers again.  Counts are dealt out in chunks, so a
    content that holds a third of all rows is expanded by many tasks.
    """
    counted = df.groupBy(*content_cols).agg(F.count(F.lit(1)).alias("_copies"))
    chunks = counted.select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(CHUNK).cast("long"))).alias("_from")
    ).withColumn("_content_hash", content_hash(*content_cols)).repartition("_content_hash", "_from")
    last = F.least(F.col("_from") + CHUNK, F.col("_copies")) - 1
    numbered = chunks.withColumn("_occurrence", F.explode(F.sequence("_from", last)))
    key_parts = [F.col("_content_hash"), F.col("_occurrence")] + ([salt] if salt is not None else [])
    return numbered.select(*content_cols, F.xxhash64(*key_parts).alias(out_col))
