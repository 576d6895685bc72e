"""Locations that are spellings of one city, each with its main spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.operators.components import components
from reviewhouse.plans.dimensions import BUSINESS_LOCATION_SQL, GEOLOCATION_DIMENSION_SQL


def _one_character_apart(names: DataFrame) -> DataFrame:
    """Edges (a, b) that connect the names (``id, state, plain``) of a state that differ by one character.

    No two names are compared.  Names that differ in one replaced character
    are equal once it is cut out, in front of it and after it; a name with one
    character more equals the other once it is cut out.  So all links follow
    from equal keys, and the members of a key are linked to the smallest one.
    """
    cut = names.where("plain != ''").select(
        "id", "state", F.explode(F.sequence(F.lit(1), F.length("plain"))).alias("at"), "plain"
    ).selectExpr("id", "state", "left(plain, at - 1) AS front", "substring(plain, at + 1) AS back")
    smallest = cut.groupBy("state", "front", "back").agg(F.min("id").alias("b"))
    replaced = cut.join(smallest, ["state", "front", "back"]).select(F.col("id").alias("a"), "b")
    shorter = names.select("state", F.col("plain").alias("rest"), F.col("id").alias("b"))
    removed = cut.withColumn("rest", F.concat("front", "back")).join(shorter, ["state", "rest"]).select(F.col("id").alias("a"), "b")
    return replaced.union(removed).where("a != b")


def location_spellings(geolocation: DataFrame, business_location: DataFrame) -> DataFrame:
    """Every location with a state, its businesses, and the main spelling of its city.

    Names are compared in lower case and without white space.  Two locations
    of a state belong together if these plain names are equal or one inserted,
    deleted or replaced character apart, directly or through other locations;
    accents count as differences.  The main spelling is that of the location
    with the most businesses, then the smallest id.
    """
    counts = business_location.groupBy("geolocation_id").agg(F.count(F.lit(1)).alias("business_count"))
    places = geolocation.where("state IS NOT NULL").join(counts, "geolocation_id", "left").fillna(0, "business_count")
    places = places.withColumn("plain", F.regexp_replace(F.lower("city"), r"\p{IsWhite_Space}", ""))
    names = places.groupBy("state", "plain").agg(F.min("geolocation_id").alias("id"))
    found = components(_one_character_apart(names))
    grouped = places.join(names, ["state", "plain"]).join(found, "id", "left").withColumn("group", F.coalesce("component", "id"))
    main = grouped.groupBy("group").agg(
        F.max_by(F.struct("geolocation_id", "city"), F.struct("business_count", -F.col("geolocation_id"))).alias("main")
    )
    return grouped.join(main, "group").select(
        "geolocation_id", "state", "city", "business_count",
        F.col("main.geolocation_id").alias("main_geolocation_id"), F.col("main.city").alias("main_city"),
    )


# Compares all names of a state with each other: after a common front, the rest must be equal with a character left out.
LOCATION_SPELLINGS_SQL = f"""
WITH RECURSIVE place AS MATERIALIZED (
  SELECT g.geolocation_id AS id, g.state, g.city, count(l.business_id) AS business_count,
         regexp_replace(lower(g.city), '[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]', '', 'g') AS plain
  FROM ({GEOLOCATION_DIMENSION_SQL}) g LEFT JOIN ({BUSINESS_LOCATION_SQL}) l USING (geolocation_id)
  WHERE g.state IS NOT NULL GROUP BY ALL
),
link AS MATERIALIZED (
  SELECT DISTINCT a.id AS a, b.id AS b FROM place a JOIN place b ON a.state = b.state, range(0, 200) r(i)
  WHERE a.plain = b.plain OR (i <= length(a.plain) AND left(a.plain, i) = left(b.plain, i) AND (
    substr(a.plain, i + 2) = substr(b.plain, i + 2) AND length(a.plain) = length(b.plain)
    OR substr(a.plain, i + 2) = substr(b.plain, i + 1) AND length(a.plain) = length(b.plain) + 1
    OR substr(a.plain, i + 1) = substr(b.plain, i + 2) AND length(a.plain) + 1 = length(b.plain)))
),
reach AS (SELECT a, b FROM link UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a),
main AS (SELECT a, first(b ORDER BY business_count DESC, b) AS main FROM reach JOIN place ON b = id GROUP BY a)
SELECT p.id AS geolocation_id, p.state, p.city, p.business_count, m.id AS main_geolocation_id, m.city AS main_city
FROM place p JOIN main ON p.id = a JOIN place m ON m.id = main
"""
