"""Hand-built inputs for the behaviours that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from reviewhouse.functions.parsing import parse_datetime, parse_whole_number
from reviewhouse.functions.text import word_count
from reviewhouse.operators.constraints import key_violations, orphans
from reviewhouse.plans import activity, business_facts, dimensions, keyphrases, user_facts
from reviewhouse.schemas import RAW_BUSINESS, RAW_CHECKIN, RAW_REVIEW, RAW_TIP, RAW_USER, REVIEW_KEYWORDS, REVIEW_TEXT
from reviewhouse.sources import files


def _business(spark, rows):
    full = [(bid, None, None, city, state, None, None, None, 1, None, None) for bid, state, city in rows]
    return spark.createDataFrame(full, RAW_BUSINESS)


def test_locations_keep_case_and_skip_unusable_cities(spark):
    business = _business(spark, [
        ("b1", "AZ", "Mesa"), ("b2", "AZ", "mesa"), ("b3", "AZ", ""), ("b4", None, "Reno"),
        ("b5", "AZ", None), ("b1", "AZ", "Mesa"),
    ])
    geo = dimensions.geolocation_dimension(business)
    assert [tuple(r) for r in geo.orderBy("geolocation_id").collect()] == [
        (1, None, "Reno"), (2, "AZ", "Mesa"), (3, "AZ", "mesa"),
    ]
    located = {r.business_id: r.geolocation_id for r in dimensions.business_location(business, geo).collect()}
    assert located == {"b1": 2, "b2": 3}


def test_checkin_tokens_days_and_invalid_rows(spark):
    raw = spark.createDataFrame([
        ("b1", "2020-01-01 09:00:00, 2020-01-01 23:59:59, 2020-01-02 00:00:00, junk"),
        ("b1", "2020-01-02T10:00:00,2020-01-02 10:00, 2019-02-30 10:00:00,  2020-01-03"),
        ("b2", None),
        ("b3", ""),
    ], RAW_CHECKIN)
    got = {(r.business_id, r.date): r.checkins_count for r in activity.daily_checkins(raw).collect()}
    assert got == {
        ("b1", dt.datetime(2020, 1, 1)): 2,
        ("b1", dt.datetime(2020, 1, 2)): 3,
        ("b1", dt.datetime(2020, 1, 3)): 1,
        ("b1", None): 0,
        ("b3", None): 0,
    }
    quarantined = {(r.business_id, r.token): r.occurrences for r in activity.checkin_token_quarantine(raw).collect()}
    assert quarantined == {("b1", "junk"): 1, ("b1", "2019-02-30 10:00:00"): 1, ("b3", ""): 1}


def test_parsing_never_fails_and_reads_what_it_should(spark):
    texts = ["2", "1.7", "n/a", " 2", "3.0", "-1.5", "", None, "99999999999", ".5", "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_whole_number("t").alias("v")).collect()]
    assert got == [2, 1, None, 2, 3, -1, None, None, None, 0, None]
    stamps = [
        "2020-01-02 03:04:05", "2020-01-02T03:04", "2020-01-02", "not a date", "2019-02-30",
        None, "2020-01-02 24:00:00", "2020-01-02 10:11:60", "2020/01/02", " 2020-01-02",
    ]
    df = spark.createDataFrame([(t,) for t in stamps], "t string")
    got = [r.v for r in df.select(parse_datetime("t").alias("v")).collect()]
    assert got == [
        dt.datetime(2020, 1, 2, 3, 4, 5), dt.datetime(2020, 1, 2, 3, 4), dt.datetime(2020, 1, 2),
        None, None, None, None, None, None, None,
    ]


def _reviews(spark, rows):
    return spark.createDataFrame(rows, RAW_REVIEW)


def test_words_count_distinct_phrases_and_rank_by_count_then_word(spark):
    day = dt.datetime(2020, 5, 1)
    reviews = _reviews(spark, [
        (f"r{i}", "u1", "b1", day, 4, 0, 0, 0) for i in range(4)
    ] + [("r9", "u1", "b2", day, 3, 0, 0, 0)])
    sidecar = spark.createDataFrame([
        ("r0", ["good food"]), ("r1", ["good food"]), ("r2", ["good food"]),
        ("r3", ["slow service", "rude service"]),
    ], REVIEW_KEYWORDS)
    location = spark.createDataFrame([("b1", 1), ("b2", 2)], "business_id string, geolocation_id int")
    attached = business_facts.review_keywords_attached(activity.review_extract(reviews), sidecar)
    facts = {r.business_id: r for r in business_facts.business_facts(attached, location).collect()}
    assert facts["b1"].keywords == ["service", "food", "good", "rude", "slow"]
    assert facts["b1"].review_count == 4
    # A business-year without phrases keeps its row through its one empty word.
    assert facts["b2"].keywords == [""]
    dropped = {r.business_id: r.keywords for r in business_facts.business_facts_drop_empty(attached, location).collect()}
    assert dropped["b2"] == []


def test_top_words_keep_fifteen_in_word_order_on_ties(spark):
    day = dt.datetime(2021, 1, 1)
    reviews = _reviews(spark, [("r1", "u1", "b1", day, 5, 0, 0, 0)])
    words = [f"w{i:02d}" for i in range(16)]
    sidecar = spark.createDataFrame([("r1", [" ".join(words)])], REVIEW_KEYWORDS)
    location = spark.createDataFrame([("b1", 1)], "business_id string, geolocation_id int")
    attached = business_facts.review_keywords_attached(reviews, sidecar)
    (row,) = business_facts.business_facts(attached, location).collect()
    assert row.keywords == words[:15]


def test_doubled_and_leading_spaces_give_empty_words(spark):
    day = dt.datetime(2021, 1, 1)
    reviews = _reviews(spark, [("r1", "u1", "b1", day, 5, 0, 0, 0), ("r2", "u1", "b1", day, 5, 0, 0, 0)])
    sidecar = spark.createDataFrame([("r1", ["a  b", " c", None]), ("r2", ["a  b"])], REVIEW_KEYWORDS)
    location = spark.createDataFrame([("b1", 1)], "business_id string, geolocation_id int")
    attached = business_facts.review_keywords_attached(reviews, sidecar)
    counts = {r.word: r.word_count for r in business_facts.business_word_counts(attached, location).collect()}
    assert counts == {"a": 1, "b": 1, "c": 1, "": 2}
    (year,) = business_facts.business_year(attached).collect()
    assert year.review_count == 2 and year.keywords == [" c", "a  b", None]


def test_user_facts_tip_years_rounding_and_reactions(spark):
    y2019 = dt.datetime(2019, 6, 1)
    users = spark.createDataFrame([("u1", "A", None), ("u2", "B", None)], RAW_USER)
    rows = [(f"r{i}", "u1", f"b{i % 3}", y2019, 1, 1, 1, 1) for i in range(39)]
    rows.append(("r39", "u1", "b0", y2019, 2, 5, None, 5))
    reviews = _reviews(spark, rows)
    tips = spark.createDataFrame([
        (1, "b1", 2, y2019, "t", "u1"), (2, "b1", 3, dt.datetime(2020, 1, 1), "t", "u1"),
        (3, "b1", 1, None, "t", "u2"),
    ], "tip_id long, business_id string, compliment_count int, date timestamp_ntz, text string, user_id string")
    review_year = user_facts.user_review_year(reviews)
    tip_year = user_facts.user_tip_year(tips)
    facts = {(r.user_id, r.year): r for r in user_facts.users_facts(users, review_year, tip_year).collect()}
    assert set(facts) == {("u1", 2019), ("u2", None)}
    u1 = facts[("u1", 2019)]
    assert u1.average_stars == 1.03 and u1.review_count == 40 and u1.business_count == 3
    assert u1.reactions_count == 39 * 3 and u1.tip_count == 1 and u1.compliment_count == 2
    u2 = facts[("u2", None)]
    assert (u2.review_count, u2.average_stars, u2.tip_count) == (0, 0.0, 0)
    every = {(r.user_id, r.year) for r in user_facts.users_facts_all_years(users, review_year, tip_year).collect()}
    assert every == {("u1", 2019), ("u1", 2020), ("u2", None)}
    lost = {(r.user_id, r.year) for r in user_facts.tip_only_user_years(users, review_year, tip_year).collect()}
    assert lost == {("u1", 2020), ("u2", None)}


def test_word_count_gate(spark):
    nbsp = "\u00a0"
    texts = [
        ("n", None), ("b", "  \n\t "), ("w29", " ".join(["w"] * 29)), ("w30", " ".join(["w"] * 30)),
        ("nb30", nbsp.join(["w"] * 30)), ("sep", "\x1c".join(["w"] * 30)),
    ]
    df = spark.createDataFrame(texts, REVIEW_TEXT)
    gate = {r.review_id: (r.word_count, r.eligible) for r in keyphrases.keyphrase_gate(df).collect()}
    assert gate == {
        "n": (0, False), "b": (0, False), "w29": (29, False), "w30": (30, True), "nb30": (30, True), "sep": (30, True),
    }
    assert df.select(word_count("text")).count() == 6


def test_orphans_skip_null_children(spark):
    users = spark.createDataFrame([("u1",)], "user_id string")
    reviews = spark.createDataFrame([("r1", "u9"), ("r2", None), ("r3", "u1"), ("r4", "u9")], "review_id string, user_id string")
    got = [tuple(r) for r in orphans(reviews, "reviews", "user_id", users, "user_id").collect()]
    assert got == [("reviews", "user_id", "u9", 2)]


def test_tip_quarantine_reasons_cover_every_dropped_row(spark):
    tips = spark.createDataFrame([
        ("u1", "b1", "1", "2020-01-01", "kept"), ("", "b1", "1", "2020-01-01", "empty user"),
        (None, "b9", "1", "2020-01-01", "both"), ("u1", "b9", "1", "2020-01-01", "unknown business"),
        ("u1", None, "1", "2020-01-01", "no business"),
    ], RAW_TIP)
    location = spark.createDataFrame([("b1", 1)], "business_id string, geolocation_id int")
    reasons = {r.text: r.reason for r in activity.tip_quarantine(tips, location).collect()}
    assert reasons == {
        "empty user": "missing_user", "both": "missing_user",
        "unknown business": "unlocated_business", "no business": "unlocated_business",
    }
    assert activity.clean_tips(tips, location).count() + len(reasons) == tips.count()


def test_business_dimension_flattens_hours(spark):
    hours = Row(Friday="9:0-17:0", Monday=None, Saturday="0:0-0:0", Sunday=None, Thursday=None, Tuesday=None, Wednesday=None)
    raw = spark.createDataFrame([
        ("b1", "N", "A", "C", "S", "P", 1.0, 2.0, 1, "x, y", hours),
        ("b2", "N", "A", "C", "S", "P", 1.0, 2.0, 0, None, None),
    ], RAW_BUSINESS)
    got = {r.business_id: r for r in dimensions.business_dimension(raw).collect()}
    assert got["b1"].Friday == "9:0-17:0" and got["b1"].Saturday == "0:0-0:0" and got["b1"].Monday is None
    assert got["b2"].Friday is None and got["b2"].categories is None


def test_trailing_line_breaks_are_not_part_of_values(spark):
    df = spark.createDataFrame([("2020-01-01\n", "3\n"), ("2020-01-01", "3")], "d string, n string")
    got = df.select(parse_datetime("d").alias("d"), parse_whole_number("n").alias("n")).collect()
    assert (got[0].d, got[0].n) == (None, None) and got[1].n == 3


def test_key_text_ignores_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        # Midnight did not exist in this zone on that day.
        rows = spark.sql("SELECT TIMESTAMP_NTZ'2017-10-15 00:00:00' AS k UNION ALL SELECT TIMESTAMP_NTZ'2017-10-15 00:00:00'")
        assert key_violations(rows, "t", ["k"]).first().key_value == ["2017-10-15 00:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_csv_keeps_a_lone_nul_character(spark, tmp_path):
    rows = [("\x00", "a"), ("", "b"), (None, "c")]
    files.write_csv(spark.createDataFrame(rows, "x string, y string"), str(tmp_path / "csv"))
    assert sorted(map(tuple, files.read_csv(spark, str(tmp_path / "csv"), ["x", "y"]).collect()), key=lambda r: r[1]) == rows


def test_packed_checkins_of_one_file_piece_are_unpacked_by_many_tasks(spark):
    lists = [(f"b{i}", "2020-01-01 10:00:00, 2020-01-02 11:00:00") for i in range(64)]
    packed = spark.createDataFrame(lists, RAW_CHECKIN).coalesce(1)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        tasks = activity.checkin_tokens(packed).groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set(coalesce, before)
    assert sum(t["count"] for t in tasks) == 128
    assert max(t["count"] for t in tasks) < 100
