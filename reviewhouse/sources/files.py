"""File sources and sinks: JSON Lines, JSON arrays and CSV.

Readers take a declared schema, so no inference pass runs over the data.
Multi-line CSV, and JSON arrays without a line for each element, cannot be
split inside a file, so their readers spread the rows over the cluster right
after the scan; writers
produce one file per partition so both sides stay parallel.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV settings that keep every value intact: quoted line breaks, quotes
# doubled inside quoted values, no trimming, and NULL kept apart from the
# empty string (NULL is written as nothing, the empty string as "").
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# On read, an unquoted empty field is NULL and a quoted "" the empty string.
# Spark maps a field to NULL when it equals nullValue, and a quoted empty
# field reads as "", so every read sets nullValue to a new random marker, which
# no file can hold, instead of "", which would turn "" into NULL too.


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON Lines files (one object per line) with a declared schema."""
    return spark.read.schema(schema).json(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write JSON Lines, one file per partition, into a new folder."""
    df.write.mode("errorifexists").json(path)


def write_json_array(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write rows as indented JSON arrays of objects.

    Each output file holds one complete array.  By default every partition
    writes its own file, so the write stays parallel; ``single_file`` makes
    one file for consumers that need exactly one, at the cost of one task.
    Objects are serialised by Spark (``to_json``); Python only frames them.
    """

    def frame_array(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Defined here so it ships to the Python workers by value.
        yield pd.DataFrame({"value": ["["]})
        first = True
        for batch in batches:
            lines = []
            for obj in batch["json"]:
                lines.append(("  " if first else "  ,") + obj)
                first = False
            if lines:
                yield pd.DataFrame({"value": lines})
        yield pd.DataFrame({"value": ["]"]})

    objects = df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("json"))
    if single_file:
        objects = objects.coalesce(1)
    framed = objects.mapInPandas(frame_array, "value string")
    framed.write.mode("errorifexists").text(path)


def _elements_by_line(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The elements of JSON arrays in which no element reaches over a line's end, else None.

    JSON has no line breaks inside strings, so if every line holds whole
    objects only, these are the elements.
    """
    # Read up to the first object only: the array may be one very long line.
    start = spark.read.option("lineSep", "{").text(path).first()
    if start is None or "\n" not in start["value"]:
        return None
    line = F.btrim("value", F.lit(" \t\r,"))
    lines = spark.read.text(path).select(line.alias("line")).where("line NOT IN ('', '[', ']')")
    elements = F.from_json(F.concat(F.lit("["), "line", F.lit("]")), T.ArrayType(schema))
    whole = F.col("line").startswith("{") & F.col("line").endswith("}") & elements.isNotNull()
    return lines.select(F.inline(elements)) if lines.where(~whole).isEmpty() else None


def read_json_array(
    spark: SparkSession, path: str, schema: T.StructType, partitions: int | None = None
) -> DataFrame:
    """Files that each hold one JSON array, one row per element.

    Arrays whose elements each stay within a line, as ``write_json_array``
    makes them, are read in parallel pieces.  Any other array is parsed by one
    task per file.  Rows that come from few tasks are spread by round-robin
    repartitioning, so later work runs in parallel.
    """
    rows = _elements_by_line(spark, path, schema)
    if rows is None:
        rows = spark.read.schema(schema).option("multiLine", "true").json(path)
    target = partitions or spark.sparkContext.defaultParallelism
    return rows if not partitions and rows.rdd.getNumPartitions() >= target else rows.repartition(target)


def detect_json_layout(spark: SparkSession, path: str) -> str:
    """'array' when the files start with '[', else 'lines'."""
    first = spark.read.text(path).where(F.trim(F.col("value")) != "").select("value").first()
    if first is not None and first["value"].lstrip().startswith("["):
        return "array"
    return "lines"


def read_json_any(spark: SparkSession, path: str, schema: T.StructType, layout: str = "auto") -> DataFrame:
    """Read a JSON sidecar in either layout, JSON Lines or JSON arrays."""
    if layout == "auto":
        layout = detect_json_layout(spark, path)
    if layout == "array":
        return read_json_array(spark, path, schema)
    return read_json_lines(spark, path, schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header line, one file per partition, every value intact."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV with a header, by header name, every column as a string.

    Column order in the files does not matter: the header names the
    columns and the result is projected to ``columns``.  Quoted line breaks
    make the files unsplittable, so rows are spread after the scan.
    """
    rows = spark.read.options(**CSV_OPTIONS, nullValue=uuid.uuid4().hex).csv(path)
    return rows.select(*[F.col(c).cast("string") for c in columns]).repartition(
        spark.sparkContext.defaultParallelism
    )
