"""The whole warehouse: its eight tables from the raw inputs, and their checks.

``build_tables`` wires the dataflows together.  The default build keeps the
rows that the table keys reject (NULL-date check-ins, NULL-year user
facts), which is what the key checks are meant to find; the loadable build
drops them and is what the load writes.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.constraints import conform, key_violations, orphans
from reviewhouse.plans import activity, business_facts, dimensions, fact_refresh, incremental, keyphrases, user_facts
from reviewhouse.plans.activity import DAILY_CHECKINS_SQL, DAILY_CHECKINS_VALID_SQL, REVIEW_EXTRACT_SQL
from reviewhouse.plans.business_facts import BUSINESS_FACTS_SQL
from reviewhouse.plans.dimensions import (
    BUSINESS_DIMENSION_SQL,
    GEOLOCATION_DIMENSION_SQL,
    USER_DIMENSION_SQL,
)
from reviewhouse.plans.user_facts import USERS_FACTS_LOADABLE_SQL, USERS_FACTS_SQL, _KEPT_TIPS_SQL
from reviewhouse.schemas import FOREIGN_KEYS, PRIMARY_KEYS, RAW_SCHEMAS, TABLE_SCHEMAS
from reviewhouse.sources import files, jdbc
from reviewhouse.sources.raw import read_raw
from reviewhouse.sources.store import Staged, TableStore


@dataclass
class RawInputs:
    """The raw inputs of the warehouse.

    Without a keyphrase sidecar (``keywords``), the load extracts the phrases
    from the review texts.
    """

    business: DataFrame
    checkin: DataFrame
    user: DataFrame
    tip: DataFrame
    review: DataFrame
    keywords: DataFrame | None = None
    text: DataFrame | None = None

    @classmethod
    def from_sources(
        cls,
        spark: SparkSession,
        business_json: str,
        checkin_json: str,
        tip_csv: str,
        keywords_json: str | None = None,
        jdbc_url: str | None = None,
        jdbc_properties: dict[str, str] | None = None,
        users: DataFrame | None = None,
        reviews: DataFrame | None = None,
        review_text_json: str | None = None,
        user_table: str = '"user"',
        review_table: str = '"review"',
    ) -> "RawInputs":
        """The inputs in their delivery formats.

        Businesses and check-ins are JSON Lines, tips CSV with a header, the
        keyphrase sidecar JSON Lines or JSON arrays, review texts JSON
        arrays; users and reviews come from the database tables
        ``user_table`` and ``review_table`` at ``jdbc_url`` (or as DataFrames),
        read in parallel slices by year of sign-up and review date.  Every file source is
        read with its declared schema.
        """
        if users is None or reviews is None:
            if jdbc_url is None:
                raise ValueError("pass jdbc_url, or users and reviews as DataFrames")
            if users is None:
                users = jdbc.read_table_by_year(spark, jdbc_url, user_table, "member_since", jdbc_properties)
            if reviews is None:
                reviews = jdbc.read_table_by_year(spark, jdbc_url, review_table, "date", jdbc_properties)
        return cls(
            business=files.read_json_lines(spark, business_json, RAW_SCHEMAS["raw_business"]),
            checkin=files.read_json_lines(spark, checkin_json, RAW_SCHEMAS["raw_checkin"]),
            user=conform(users, RAW_SCHEMAS["raw_user"]),
            tip=files.read_csv(spark, tip_csv, [f.name for f in RAW_SCHEMAS["raw_tip"].fields]),
            review=conform(reviews, RAW_SCHEMAS["raw_review"]),
            keywords=(
                files.read_json_any(spark, keywords_json, RAW_SCHEMAS["review_keywords"]) if keywords_json else None
            ),
            text=(
                files.read_json_array(spark, review_text_json, RAW_SCHEMAS["review_text"])
                if review_text_json else None
            ),
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, with_text: bool = False, with_keywords: bool = True
    ) -> "RawInputs":
        """The inputs from a folder with one Parquet file each."""
        return cls(
            business=read_raw(spark, folder, "raw_business"),
            checkin=read_raw(spark, folder, "raw_checkin"),
            user=read_raw(spark, folder, "raw_user"),
            tip=read_raw(spark, folder, "raw_tip"),
            review=read_raw(spark, folder, "raw_review"),
            keywords=read_raw(spark, folder, "review_keywords") if with_keywords else None,
            text=read_raw(spark, folder, "review_text") if with_text else None,
        )


def parent_tables(raw: RawInputs) -> dict[str, DataFrame]:
    """The tables that refer to no other."""
    return {
        "business": dimensions.business_dimension(raw.business),
        "geolocation": dimensions.geolocation_dimension(raw.business),
        "users": dimensions.user_dimension(raw.user),
    }


def event_tables(raw: RawInputs, location: DataFrame, loadable: bool, key_tips: bool = True) -> dict[str, DataFrame]:
    """Check-ins, tips and reviews."""
    if key_tips:
        tips = activity.clean_tips(raw.tip, location)
    else:
        tips = activity.typed_kept_tips(raw.tip, location).withColumn("tip_id", F.lit(None).cast("long"))
    return {
        "checkins": (activity.daily_checkins_valid if loadable else activity.daily_checkins)(raw.checkin),
        "tips": tips,
        "reviews": activity.review_extract(raw.review),
    }


def fact_tables(
    reviews: DataFrame, tips: DataFrame, users: DataFrame, keywords: DataFrame, location: DataFrame, loadable: bool,
    whole: bool = True,
) -> dict[str, DataFrame]:
    """The yearly facts, from the tables that they summarise.

    With ``whole`` they are planned to be written.  Otherwise they are planned
    for checks, of which Spark then computes the keys only.
    """
    attached = business_facts.review_keywords_attached(reviews, keywords)
    # Counting distinct businesses would else move the reviews of a user twice.
    of_users = reviews.repartition("user_id") if whole else reviews
    by_user = user_facts.users_facts(users, user_facts.user_review_year(of_users), user_facts.user_tip_year(tips))
    return {
        "business_facts": business_facts.business_facts(attached, location, whole),
        "users_facts": user_facts.users_facts_loadable(by_user) if loadable else by_user,
    }


def build_tables(raw: RawInputs, loadable: bool = False, key_tips: bool = True) -> dict[str, DataFrame]:
    """The eight warehouse tables, planned from the raw inputs without writing any.

    ``key_tips=False`` leaves ``tip_id`` NULL, for checks that only look at
    the tips' references and need not pay for numbering them.
    """
    tables = parent_tables(raw)
    location = dimensions.business_location(raw.business, tables["geolocation"])
    tables |= event_tables(raw, location, loadable, key_tips)
    tips = activity.typed_kept_tips(raw.tip, location)
    keywords = raw.keywords if raw.keywords is not None else keyphrases.extract_keyphrases(raw.text)
    return tables | fact_tables(tables["reviews"], tips, tables["users"], keywords, location, loadable, whole=False)


def table_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate and NULL primary keys of every table, as one report."""
    parts = [key_violations(tables[name], name, PRIMARY_KEYS[name]) for name in TABLE_SCHEMAS]
    return reduce(DataFrame.unionByName, parts)


def table_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose foreign key has no parent, for the eight references."""
    parts = [
        orphans(tables[child], child, col, tables[parent], parent_col)
        for child, col, parent, parent_col in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, parts)


LOAD_ORDER = list(TABLE_SCHEMAS)
KEYWORDS_TABLE = "review_keywords"
VIOLATIONS_TABLE = "load_violations"


def _table_checks(name: str, table: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Key and reference violations of one table, in one report shape."""
    keys = key_violations(table, name, PRIMARY_KEYS[name]).select(
        "table_name",
        F.lit("primary_key").alias("check_name"),
        F.lit(",".join(PRIMARY_KEYS[name])).alias("column_name"),
        "key_value",
        F.col("occurrences").alias("rows"),
    )
    parts = [keys]
    for child, col, parent, parent_col in FOREIGN_KEYS:
        if child == name:
            refs = orphans(table, child, col, parents[parent], parent_col).select(
                "table_name",
                F.lit("foreign_key").alias("check_name"),
                "column_name",
                F.array("key_value").alias("key_value"),
                "rows",
            )
            parts.append(refs)
    return reduce(DataFrame.unionByName, parts)


def load_warehouse(raw: RawInputs, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Build and write all eight tables; return the load report and violations.

    Tables are built in waves: parents, then the tables that refer to them,
    then the facts, which read the tables of the earlier waves instead of the
    raw inputs.  Each table is conformed to its declared schema and written
    into a staged folder that readers do not see.  Before the next wave, the
    staged tables' keys and references are checked; findings go to
    ``load_violations`` rather than failing the load.

    At the end one commit replaces the contents of all targets: readers see
    the old warehouse or the new one, never a mix, and a load that stops
    half-way leaves the old one in place for a rerun to replace.

    Without a keyphrase sidecar the phrases are extracted from the review
    texts and stored as ``review_keywords``.  The report gives the rows stored
    per table.
    """
    staged: dict[str, Staged] = {}
    written: dict[str, DataFrame] = {}
    found: list[DataFrame] = []

    def write(tables: dict[str, DataFrame]) -> None:
        # Tables of one wave do not refer to each other, so they are written side by side.
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            stored = pool.map(lambda name: store.stage(name, conform(tables[name], TABLE_SCHEMAS[name])), tables)
            staged.update(zip(tables, stored, strict=True))
        written.update((name, store.staged_rows(staged[name])) for name in tables)
        checks = reduce(DataFrame.unionByName, [_table_checks(name, written[name], written) for name in tables])
        found.append(store.staged_rows(store.stage(VIOLATIONS_TABLE, checks)))

    if raw.keywords is None:
        phrases = conform(keyphrases.extract_keyphrases(raw.text), RAW_SCHEMAS[KEYWORDS_TABLE])
        staged[KEYWORDS_TABLE] = store.stage(KEYWORDS_TABLE, phrases)
        raw = replace(raw, keywords=store.staged_rows(staged[KEYWORDS_TABLE]))
    write(parent_tables(raw))
    location = dimensions.business_location(raw.business, written["geolocation"])
    write(event_tables(raw, location, loadable=True))
    write(fact_tables(written["reviews"], written["tips"], written["users"], raw.keywords, location, loadable=True))
    violations = store.stage(VIOLATIONS_TABLE, reduce(DataFrame.unionByName, found))
    rows = store.commit_all([*staged.values(), violations])
    report = raw.business.sparkSession.createDataFrame(
        [(name, rows[name]) for name in staged], "table_name string, rows_written bigint"
    )
    return report, store.read(VIOLATIONS_TABLE)


def register_views(store: TableStore, names: list[str] | None = None) -> list[str]:
    """Expose the stored warehouse tables to Spark SQL as temporary views.

    Tables that incremental loads keep as several versions are merged on read.
    Views are replaced if they exist, so registering twice is harmless.
    Returns the names registered.
    """
    readers = {
        "reviews": lambda name: incremental.read_reviews(store, name),
        "checkins": lambda name: incremental.read_daily_checkins(store, name),
        "business_facts": lambda name: fact_refresh.read_facts(store, name),
        "users_facts": lambda name: fact_refresh.read_facts(store, name),
    }
    registered = []
    for name in names or LOAD_ORDER:
        if store.exists(name):
            readers.get(name, store.read)(name).createOrReplaceTempView(name)
            registered.append(name)
    return registered


WAREHOUSE_LOAD_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_written FROM ({sql}) t"
    for name, sql in [
        ("business", BUSINESS_DIMENSION_SQL),
        ("geolocation", GEOLOCATION_DIMENSION_SQL),
        ("checkins", DAILY_CHECKINS_VALID_SQL),
        ("users", USER_DIMENSION_SQL),
        ("tips", _KEPT_TIPS_SQL),
        ("reviews", REVIEW_EXTRACT_SQL),
        ("business_facts", BUSINESS_FACTS_SQL),
        ("users_facts", USERS_FACTS_LOADABLE_SQL),
    ]
)


def keyword_sidecar_violations(review_keywords: DataFrame, raw_review: DataFrame) -> DataFrame:
    """Sidecar review ids listed more than once, or naming no known review."""
    counted = review_keywords.groupBy("review_id").agg(F.count(F.lit(1)).alias("sidecar_rows"))
    known = raw_review.select("review_id").distinct().withColumn("known", F.lit(True))
    flagged = counted.join(known, "review_id", "left").select(
        "review_id", "sidecar_rows", F.coalesce(F.col("known"), F.lit(False)).alias("known")
    )
    return flagged.where((F.col("sidecar_rows") > 1) | ~F.col("known"))


KEYWORD_SIDECAR_VIOLATIONS_SQL = """
SELECT review_id, count(*) AS sidecar_rows, review_id IN (SELECT review_id FROM raw_review) AS known
FROM review_keywords GROUP BY review_id
HAVING count(*) > 1 OR review_id NOT IN (SELECT review_id FROM raw_review)
"""

_TS = "strftime({c}, '%Y-%m-%d %H:%M:%S')"


def _kv(table: str, source: str, cols: list[str], texts: list[str]) -> str:
    keys = ", ".join(cols)
    nulls = " OR ".join(f"{c} IS NULL" for c in cols)
    return (
        f"SELECT '{table}' AS table_name, [{', '.join(texts)}] AS key_value, count(*) AS occurrences "
        f"FROM ({source}) s GROUP BY {keys} HAVING count(*) > 1 OR {nulls}"
    )


# Tip ids are content keys, unique by construction, so the tips table is
# expected to contribute no violation; the other seven are computed.
KEY_VIOLATIONS_SQL = " UNION ALL ".join([
    _kv("business", BUSINESS_DIMENSION_SQL, ["business_id"], ["business_id"]),
    _kv("geolocation", GEOLOCATION_DIMENSION_SQL, ["geolocation_id"], ["CAST(geolocation_id AS VARCHAR)"]),
    _kv("checkins", DAILY_CHECKINS_SQL, ["business_id", "date"], ["business_id", _TS.format(c="date")]),
    _kv("users", USER_DIMENSION_SQL, ["user_id"], ["user_id"]),
    _kv("reviews", REVIEW_EXTRACT_SQL, ["review_id"], ["review_id"]),
    _kv(
        "business_facts", BUSINESS_FACTS_SQL, ["business_id", "geolocation_id", "year"],
        ["business_id", "CAST(geolocation_id AS VARCHAR)", "CAST(year AS VARCHAR)"],
    ),
    _kv("users_facts", USERS_FACTS_SQL, ["user_id", "year"], ["user_id", "CAST(year AS VARCHAR)"]),
])


def _orphan_sql(table: str, col: str, child: str, parent: str, parent_col: str, text: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, {text} AS key_value, count(*) AS rows "
        f"FROM ({child}) c WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {parent_col} FROM ({parent}) p "
        f"WHERE {parent_col} IS NOT NULL) GROUP BY {col}"
    )


ORPHAN_ROWS_SQL = " UNION ALL ".join([
    _orphan_sql("business_facts", "business_id", BUSINESS_FACTS_SQL, BUSINESS_DIMENSION_SQL, "business_id", "business_id"),
    _orphan_sql(
        "business_facts", "geolocation_id", BUSINESS_FACTS_SQL, GEOLOCATION_DIMENSION_SQL, "geolocation_id",
        "CAST(geolocation_id AS VARCHAR)",
    ),
    _orphan_sql("checkins", "business_id", DAILY_CHECKINS_SQL, BUSINESS_DIMENSION_SQL, "business_id", "business_id"),
    _orphan_sql("reviews", "business_id", REVIEW_EXTRACT_SQL, BUSINESS_DIMENSION_SQL, "business_id", "business_id"),
    _orphan_sql("tips", "business_id", _KEPT_TIPS_SQL, BUSINESS_DIMENSION_SQL, "business_id", "business_id"),
    _orphan_sql("reviews", "user_id", REVIEW_EXTRACT_SQL, USER_DIMENSION_SQL, "user_id", "user_id"),
    _orphan_sql("tips", "user_id", _KEPT_TIPS_SQL, USER_DIMENSION_SQL, "user_id", "user_id"),
    _orphan_sql("users_facts", "user_id", USERS_FACTS_SQL, USER_DIMENSION_SQL, "user_id", "user_id"),
])
