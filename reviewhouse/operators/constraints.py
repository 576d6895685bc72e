"""Table constraints: declared schemas, primary keys and foreign keys.

Files carry no constraints, so the warehouse checks its own keys before it
writes a table.  The checks are aggregations, never self-joins: duplicate
keys are found by counting per key, orphans by counting per child value and
anti-joining the (already distinct) counts against the parent keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def key_text(col: Column, dtype: T.DataType) -> Column:
    """A key value as text: timestamps as 'yyyy-MM-dd HH:mm:ss', numbers in decimal.

    Time-zone-free timestamps keep their wall-clock time in every session zone.
   """
    if isinstance(dtype, T.TimestampType):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return col.cast("string")


def key_violations(df: DataFrame, table_name: str, key_cols: Sequence[str]) -> DataFrame:
    """Key values that occur more than once or have a NULL key column.

    Columns: table_name, key_value (key columns as strings, NULLs kept),
    occurrences.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    counted = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("occurrences"))
    any_null = F.lit(False)
    for c in key_cols:
        any_null = any_null | F.col(c).isNull()
    return counted.where((F.col("occurrences") > 1) | any_null).select(
        F.lit(table_name).alias("table_name"),
        F.array(*[key_text(F.col(c), types[c]) for c in key_cols]).alias("key_value"),
        F.col("occurrences").cast("long").alias("occurrences"),
    )


def orphans(
    child: DataFrame,
    child_table: str,
    child_col: str,
    parent: DataFrame,
    parent_col: str,
) -> DataFrame:
    """Non-NULL child values with no equal parent key, with their row counts.

    Child rows are counted per value first, so a hot value (one business
    holding a tenth of all reviews) becomes a single row before any join.
    """
    dtype = child.schema[child_col].dataType
    counted = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(child_col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(parent_col).alias(child_col)).where(F.col(child_col).isNotNull())
    return counted.join(parents, child_col, "left_anti").select(
        F.lit(child_table).alias("table_name"),
        F.lit(child_col).alias("column_name"),
        key_text(F.col(child_col), dtype).alias("key_value"),
        F.col("rows").cast("long").alias("rows"),
    )
