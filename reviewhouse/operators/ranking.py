"""Top-k per group and dense sequence numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group under a total order.

    Written as ``row_number() <= k`` so that Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: each map task forwards at most
    ``k`` rows per group, which keeps even a group holding a third of all
    rows cheap.  ``order`` must break every tie for the result to be
    deterministic.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)


def ordered_array(
    df: DataFrame,
    group_cols: Sequence[str],
    rank_col: str,
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Collect ``value_col`` per group into an array ordered by ``rank_col``.

    Sorting happens inside each group's array, so no global sort is needed
    to fix the order.  Use it on already bounded groups, such as top-k.
    """
    collected = F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), F.col(value_col).alias("v"))))
    return df.groupBy(*group_cols).agg(F.transform(collected, lambda s: s["v"]).alias(out_col))


def dense_sequence(df: DataFrame, order: Sequence[Column], out_col: str) -> DataFrame:
    """Number rows 1..n in ``order``, with no gaps.

    The numbering is global, so it runs in one task; apply it only to a set
    whose size is bounded by the domain rather than the data volume, such as
    the distinct locations of the businesses.
    """
    return df.withColumn(out_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
