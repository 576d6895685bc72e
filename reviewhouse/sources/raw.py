"""Reading the raw inputs from a folder that holds one Parquet file each.

``read_raw`` projects the declared columns only, so the Parquet scan reads
just those (``ReadSchema``) and later filters are pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.schemas import RAW_SCHEMAS


def raw_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw input table, with its declared columns and types."""
    schema = RAW_SCHEMAS[name]
    df = spark.read.parquet(raw_path(folder, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_in_order(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw table with ``row_position``: its row order, from 0, over all files of the table by name.

    Used where a job replays a table in delivery order, as a stream or in
    consecutive batches.  The position comes from the Parquet reader itself,
    which numbers the rows of each file, so it is the same on every read.
    """
    df = spark.read.parquet(raw_path(folder, name))
    path = F.col("_metadata.file_path")
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = df.groupBy(path.alias("_file")).agg(F.count(F.lit(1)).alias("_rows")).select(
        "_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    schema = RAW_SCHEMAS[name]
    rows = df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
        path.alias("_file"), F.col("_metadata.row_index").alias("_index"),
    )
    return rows.join(F.broadcast(files), "_file").select(
        *schema.fieldNames(), (F.col("_before") + F.col("_index")).alias("row_position")
    )
