"""The warehouse load on small, hand-written inputs."""

from __future__ import annotations

import datetime
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from reviewhouse.plans.warehouse import RawInputs, load_warehouse
from reviewhouse.schemas import RAW_SCHEMAS
from reviewhouse.sources.store import TableStore
from tests.helpers import rows_of

DAY = datetime.datetime(2020, 5, 1, 12)
# Made up for the test: forty words that repeat the same two.
TEXT = "harbour lantern " * 20


@pytest.fixture
def raw(spark):
    """One business, one user and two reviews, one of them of nobody and nothing known."""
    def table(name, *rows):
        return spark.createDataFrame(list(rows), RAW_SCHEMAS[name])

    return RawInputs(
        business=table("raw_business", ("b1", "Inn", None, "Leeds", "YK", None, None, None, 1, None, None)),
        checkin=table("raw_checkin", ("b1", "2020-05-01 10:00:00, n/a")),
        user=table("raw_user", ("u1", "Ann", DAY)),
        tip=table("raw_tip", ("u1", "b1", "2", "2020-05-02", "nice")),
        review=table("raw_review", ("r1", "u1", "b1", DAY, 4, 0, 1, 2), ("r2", "u9", "b9", DAY, 1, 0, 0, 0)),
        keywords=table("review_keywords", ("r1", ["warm room"])),
        text=table("review_text", ("r1", TEXT), ("r8", "too short")),
    )


def test_load_reports_planted_violations(spark, raw, tmp_path):
    report, violations = load_warehouse(raw, TableStore(spark, str(tmp_path / "wh"), fresh=True))
    assert {r.table_name: r.rows_written for r in report.collect()} == {
        "business": 1, "geolocation": 1, "users": 1, "checkins": 1, "tips": 1, "reviews": 2,
        "business_facts": 1, "users_facts": 1,
    }
    assert rows_of(violations) == [
        ("reviews", "foreign_key", "business_id", ("b9",), 1),
        ("reviews", "foreign_key", "user_id", ("u9",), 1),
    ]


def test_a_broken_load_leaves_the_old_warehouse_readable(spark, raw, tmp_path):
    root = str(tmp_path / "wh")
    load_warehouse(raw, TableStore(spark, root, fresh=True))
    before = {name: rows_of(TableStore(spark, root).read(name)) for name in ("users", "tips", "business_facts")}
    failing = F.when(F.col("review_id") == "r1", F.raise_error(F.lit("stopped"))).cast("array<string>")
    with pytest.raises(Exception, match="stopped"):
        load_warehouse(
            replace(raw, user=raw.user.limit(0), keywords=raw.keywords.withColumn("keywords", failing)),
            TableStore(spark, root),
        )
    assert {name: rows_of(TableStore(spark, root).read(name)) for name in before} == before
    # A rerun needs no clean-up and gives the same rows, tip ids included.
    load_warehouse(raw, TableStore(spark, root))
    assert {name: rows_of(TableStore(spark, root).read(name)) for name in before} == before


def test_load_without_a_sidecar_extracts_phrases_from_texts(spark, raw, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"), fresh=True)
    report, _ = load_warehouse(replace(raw, keywords=None), store)
    assert {r.table_name: r.rows_written for r in report.collect()}["review_keywords"] == 2
    assert dict(rows_of(store.read("review_keywords")))["r8"] == ()
    assert set(store.read("business_facts").first().keywords) == {"harbour", "lantern"}
