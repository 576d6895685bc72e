"""Laws of the jobs whose exact output is open: keys, sketches, keyphrases, storage."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewhouse import jobs
from reviewhouse.operators.keys import occurrence_keys
from reviewhouse.plans import activity, keyphrases
from reviewhouse.schemas import RAW_TIP, REVIEW_TEXT
from reviewhouse.sources import files
from reviewhouse.sources.store import TableStore

COLS = activity.RAW_TIP_COLUMNS


def _pairs(df):
    return Counter((tuple(r[c] for c in COLS), r.tip_id) for r in df.collect())


def test_content_keys_are_unique_stable_and_partition_free(spark, small_dir):
    raw = jobs._raw(spark, small_dir, "raw_tip")
    keyed = activity.tip_content_key(raw)
    rows = keyed.collect()
    assert len(rows) == raw.count()
    assert all(r.tip_id is not None for r in rows)
    assert len({r.tip_id for r in rows}) == len(rows)
    shuffled = activity.tip_content_key(raw.repartition(7, F.rand(3)).orderBy(F.rand(5)))
    assert _pairs(shuffled) == _pairs(keyed)
    # Rows with other content leave existing keys alone.
    extra = spark.createDataFrame([("zz", "zz", "1", "2020-01-01", "made up for the test")], RAW_TIP)
    grown = _pairs(activity.tip_content_key(raw.unionByName(extra)))
    assert all(grown[p] == n for p, n in _pairs(keyed).items())


def test_hot_copies_get_distinct_keys_whatever_the_chunks(spark, monkeypatch):
    hot = [("u", "b", "1", "2020-01-01", "same tip")] * 300
    other = [(f"u{i}", "b", "1", "2020-01-01", f"tip {i}") for i in range(50)]
    df = spark.createDataFrame(hot + other, RAW_TIP)
    a = occurrence_keys(df.repartition(6), COLS, "tip_id").collect()
    monkeypatch.setattr("reviewhouse.operators.keys.CHUNK", 7)
    b = occurrence_keys(df.repartition(2), COLS, "tip_id").collect()
    assert len({r.tip_id for r in a}) == 350
    assert {r.tip_id for r in a} == {r.tip_id for r in b}


def test_approximate_distinct_counts_stay_within_tolerance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {(r.user_id, r.year): r.business_count for r in jobs.user_review_year(spark, folder).collect()}
    for r in jobs.user_business_count_approx(spark, folder).collect():
        truth = exact[(r.user_id, r.year)]
        assert abs(r.business_count_estimate - truth) <= max(1, 0.05 * truth)
    reviews = jobs.review_extract(spark, folder).where(F.col("date").isNotNull())
    truth = {
        (r.business_id, r.year): r.n
        for r in reviews.groupBy("business_id", F.year("date").alias("year"))
        .agg(F.count_distinct("user_id").alias("n")).collect()
    }
    for r in jobs.business_distinct_reviewers_approx(spark, folder).collect():
        t = truth.get((r.business_id, r.year), 0)
        assert abs(r.reviewers_estimate - t) <= max(1, 0.05 * t)


def _brute_units(text: str) -> list[str]:
    toks = [t for t in re.findall(r"[^\W_]+", text.lower()) if len(t) >= 3 and t not in keyphrases.STOP_WORDS]
    n = Counter(toks)
    pairs = Counter(zip(toks, toks[1:]))
    strong = [i < len(toks) - 1 and pairs[(toks[i], toks[i + 1])] >= 2
              and 4 * pairs[(toks[i], toks[i + 1])] > n[toks[i]] + n[toks[i + 1]] for i in range(len(toks))]
    units, i = [], 0
    for i, tok in enumerate(toks):
        prev1 = i >= 1 and strong[i - 1]
        prev2 = i >= 2 and strong[i - 2]
        if prev1 and not prev2:
            continue
        units.append(f"{tok} {toks[i + 1]}" if strong[i] and not prev1 else tok)
    return units


def test_keyphrase_units_match_a_direct_reading_of_the_rule(spark):
    # Invented review texts made up for this test.
    texts = [
        ("r1", "Great pizza crust. Great pizza sauce! The great pizza place, and friendly staff staff staff."),
        ("r2", "Café crème brûlée; café crème again: café crème. Naïve 42nd street ok"),
        ("r3", "alpha beta alpha beta alpha beta gamma"),
    ]
    df = spark.createDataFrame(texts, REVIEW_TEXT)
    got = {}
    for r in keyphrases.keyphrase_units(df).orderBy("review_id", "pos").collect():
        got.setdefault(r.review_id, []).append(r.unit)
    assert got == {rid: _brute_units(text) for rid, text in texts}


def _direct_ranks(units: list[str], rounds: int) -> dict[str, int]:
    """Ranks worked out unit by unit, with whole-number divisions as the job has them."""
    n, after = Counter(units), Counter(zip(units, units[1:]))
    out = Counter(units[:-1])
    prior = {unit: n[unit] * keyphrases.SCALE // len(units) for unit in n}
    ranks = prior
    for _ in range(rounds):
        ranks = {
            unit: (prior[unit] * 15 + 85 * sum(ranks[a] * w // out[a] for (a, b), w in after.items() if b == unit)) // 100
            for unit in n
        }
    return ranks


def test_keyphrase_rank_values_equal_a_direct_calculation(spark, small_dir):
    table = jobs._raw(spark, small_dir, "review_text").where("length(text) < 3000")
    eligible = {r.review_id: r.text for r in keyphrases.eligible_texts(table).collect()}
    # Invented text: one unit alone, which passes its rank to itself.
    extra = spark.createDataFrame([("same", "word " * 40)], REVIEW_TEXT)
    for rounds in (0, 1, keyphrases.ROUNDS):
        got = {}
        for r in keyphrases.keyphrase_rank(table.unionByName(extra), rounds=rounds).collect():
            got.setdefault(r.review_id, {})[r.unit] = r.rank
        expected = {review_id: _direct_ranks(_brute_units(text), rounds) for review_id, text in eligible.items()}
        expected["same"] = _direct_ranks(_brute_units("word " * 40), rounds)
        assert got == {review_id: ranks for review_id, ranks in expected.items() if ranks}


def test_keyphrase_extraction_is_deterministic_and_gated(spark, small_dir):
    text = jobs._raw(spark, small_dir, "review_text")
    a = {r.review_id: r.keywords for r in keyphrases.extract_keyphrases(text).collect()}
    b = {r.review_id: r.keywords for r in keyphrases.extract_keyphrases(text.repartition(5, F.rand(1))).collect()}
    assert a == b
    gate = {r.review_id: r.eligible for r in keyphrases.keyphrase_gate(text).collect()}
    assert set(a) == set(gate)
    for rid, words in a.items():
        assert len(words) <= 10
        if not gate[rid]:
            assert words == []


def test_token_pairs_match_a_direct_count(spark, small_dir):
    text = jobs._raw(spark, small_dir, "review_text")
    eligible = {r.review_id for r in keyphrases.keyphrase_gate(text).collect() if r.eligible}
    expected = Counter()
    for r in text.dropDuplicates(["review_id"]).collect():
        if r.review_id in eligible:
            toks = [t for t in re.findall(r"[^\W_]+", r.text.lower()) if len(t) >= 3]
            expected.update((r.review_id, a, b) for a, b in zip(toks, toks[1:]))
    got = Counter({(r.review_id, r.first_token, r.second_token): r.pair_count
                   for r in keyphrases.review_token_pairs(text).collect()})
    assert got == expected


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    # Made-up tips with the characters CSV tends to break on.
    rows = [
        ("u1", "b1", "1", "2020-01-01", 'comma, "quoted" and\na line break'),
        ("u2", "b2", "", None, "  padded  "),
        (None, "", "n/a", "x", "emoji 🍕 and accents éà"),
        ("u1", "b1", "1", "2020-01-01", 'comma, "quoted" and\na line break'),
    ]
    df = spark.createDataFrame(rows, RAW_TIP)
    path = str(tmp_path / "tips")
    files.write_csv(df.select("text", "user_id", "date", "business_id", "compliment_count"), path)
    back = files.read_csv(spark, path, COLS)
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)


@pytest.mark.parametrize("single_file", [False, True])
def test_json_array_round_trip(spark, tmp_path, single_file):
    rows = [("r1", ["a", None, "B c"]), ("r2", []), ("r3", None), ("r4", ["  x"])]
    df = spark.createDataFrame(rows, "review_id string, keywords array<string>").repartition(3)
    path = str(tmp_path / "arr")
    files.write_json_array(df, path, single_file=single_file)
    assert files.detect_json_layout(spark, path) == "array"
    back = files.read_json_any(spark, path, df.schema)
    assert sorted((r.review_id, r.keywords) for r in back.collect()) == sorted(rows, key=lambda r: r[0])


def test_one_json_array_is_read_in_pieces(spark, tmp_path):
    rows = [(f"r{i}", f'{{"a"}}, [\n{i}]\u2028' * 20) for i in range(500)]
    path = str(tmp_path / "array")
    files.write_json_array(spark.createDataFrame(rows, REVIEW_TEXT), path, single_file=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        back = files.read_json_array(spark, path, REVIEW_TEXT)
        assert back.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
        assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("text", [
    '[{"review_id": "a", "text": "x"}, {"review_id": "b", "text": null}]',
    '[\n  {\n    "review_id": "a",\n    "text": "x"\n  },\n  {"review_id": "b"}\n]\n',
    '[\n{"review_id": "a", "text": "x", "more": [{"review_id": "c"}\n,{"review_id": "d"}]}\n,{"review_id": "b"}]',
    '[\n{"review_id": "a", "text": "x"}, {"review_id": "b"}\n]',
])
def test_json_arrays_in_any_layout(spark, tmp_path, text):
    (tmp_path / "array.json").write_text(text)
    back = files.read_json_array(spark, str(tmp_path / "array.json"), REVIEW_TEXT)
    assert sorted(tuple(r) for r in back.collect()) == [("a", "x"), ("b", None)]


def test_store_replaces_appends_and_skips_replayed_tokens(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(3,)], "x int")
    assert store.overwrite("t", a) == 2
    assert store.append("t", b, token="batch-1") == 1
    assert store.append("t", b, token="batch-1") == 0
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2, 3]
    staged = store.stage("t", b)
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2, 3]
    store.commit(staged)
    assert [r.x for r in store.read("t").collect()] == [3]
    reopened = TableStore(spark, str(tmp_path / "store"))
    assert [r.x for r in reopened.read("t").collect()] == [3]
    reopened.reset({"t": a.schema})
    assert reopened.read("t").count() == 0 and reopened.tokens("t") == set()


def test_loading_from_delivery_formats_builds_the_same_warehouse(spark, small_dir, tmp_path):
    from reviewhouse.plans import warehouse
    from reviewhouse.schemas import REVIEW_TEXT

    raw = warehouse.RawInputs.from_folder(spark, small_dir, with_text=True)
    base = str(tmp_path)
    files.write_json_lines(raw.business, f"{base}/business")
    files.write_json_lines(raw.checkin, f"{base}/checkin")
    files.write_csv(raw.tip, f"{base}/tip")
    files.write_json_array(raw.keywords, f"{base}/keywords")
    files.write_json_array(raw.text, f"{base}/text", single_file=True)
    delivered = warehouse.RawInputs.from_sources(
        spark, f"{base}/business", f"{base}/checkin", f"{base}/tip", f"{base}/keywords",
        users=raw.user, reviews=raw.review, review_text_json=f"{base}/text",
    )
    assert Counter(tuple(r) for r in delivered.text.collect()) == Counter(tuple(r) for r in raw.text.collect())
    assert delivered.text.schema == REVIEW_TEXT
    want = warehouse.build_tables(raw)
    got = warehouse.build_tables(delivered)
    for name in ("business", "geolocation", "checkins", "tips", "business_facts", "users_facts"):
        assert Counter(str(tuple(r)) for r in got[name].collect()) == Counter(
            str(tuple(r)) for r in want[name].collect()
        ), name


def test_stored_tables_can_be_queried_with_sql(spark, tmp_path):
    from reviewhouse.plans import warehouse

    store = TableStore(spark, str(tmp_path / "wh"), fresh=True)
    store.overwrite("business", spark.createDataFrame([("b1",), ("b2",)], "business_id string"))
    assert warehouse.register_views(store) == ["business"]
    assert spark.sql("SELECT count(*) AS n FROM business").first().n == 2


def test_command_line_lists_every_job(capsys):
    from reviewhouse.__main__ import job_names, main

    names = job_names()
    assert "business_facts_table" in names and "warehouse_load_report" in names
    assert "_raw" not in names and "new_work_dir" not in names
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == names


def test_review_upserts_replace_rows_and_ignore_repeats(spark, tmp_path):
    import datetime as dt

    from reviewhouse.plans import incremental
    from reviewhouse.schemas import RAW_REVIEW

    day = dt.datetime(2020, 1, 1)
    first = spark.createDataFrame([("r1", "u1", "b1", day, 3, 0, 0, 0), ("r2", "u2", "b1", day, 4, 0, 0, 0)], RAW_REVIEW)
    second = spark.createDataFrame([("r1", "u1", "b1", day, 5, 1, 1, 1), ("r3", "u3", "b2", None, 2, 0, 0, 0)], RAW_REVIEW)
    store = TableStore(spark, str(tmp_path / "store"), fresh=True)
    deliveries = [second, second, first, first.where("review_id = 'r2'")] * 3
    for i, delivery in enumerate(deliveries):
        incremental.upsert_reviews(store, "reviews", delivery, token=f"d{i}", compact_every=4)
    got = {r.review_id: r.stars for r in incremental.read_reviews(store).collect()}
    assert got == {"r1": 3, "r2": 4, "r3": 2}
    incremental.upsert_reviews(store, "reviews", second, token="last")
    got = {r.review_id: r.stars for r in incremental.read_reviews(store).collect()}
    assert got == {"r1": 5, "r2": 4, "r3": 2}


def test_keyphrase_agreement_matches_word_sets(spark, small_dir):
    sidecar = jobs._raw(spark, small_dir, "review_keywords")
    extracted = keyphrases.extract_keyphrases(jobs._raw(spark, small_dir, "review_text"))

    def word_sets(df):
        sets = {}
        for r in df.collect():
            for phrase in r.keywords or []:
                if phrase is not None:
                    sets.setdefault(r.review_id, set()).update(w for w in phrase.lower().split(" ") if w)
        return sets

    a, b = word_sets(sidecar), word_sets(extracted)
    expected = {
        rid: (len(a[rid]), len(b[rid]), len(a[rid] & b[rid]), len(a[rid] & b[rid]) / len(a[rid] | b[rid]))
        for rid in set(a) & set(b) if a[rid] and b[rid]
    }
    got = {
        r.review_id: (r.sidecar_words, r.extracted_words, r.shared_words, r.jaccard)
        for r in keyphrases.keyphrase_agreement(sidecar, extracted).collect()
    }
    assert got == expected


def test_command_line_load_and_run(spark, small_dir, tmp_path, capsys):
    from reviewhouse.__main__ import main

    assert main(["--local", "load", small_dir, str(tmp_path / "store")]) == 0
    report = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    expected = {r.table_name: str(r.rows_written) for r in jobs.warehouse_load_report(spark, small_dir).collect()}
    assert {k: v for k, v in report.items() if k != "violations"} == expected
    assert main(["--local", "run", "business_year", small_dir, str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == jobs.business_year(spark, small_dir).count()


def test_command_line_replaces_single_tables(spark, small_dir, tmp_path, capsys):
    from reviewhouse.__main__ import main

    root = str(tmp_path / "store")
    tables = {
        "business_dimension": "business", "geolocation_dimension": "geolocation", "user_dimension": "users",
        "review_extract": "reviews", "daily_checkins": "checkins", "clean_tips": "tips",
        "business_facts_table": "business_facts", "users_facts_loadable": "users_facts",
        "tip_quarantine": "tip_quarantine", "checkin_token_quarantine": "checkin_token_quarantine",
    }
    # The last one replaces what the first one stored.
    for job, table in [*tables.items(), ("business_dimension", "business")]:
        assert main(["--local", "refresh", job, small_dir, root, "--table", table]) == 0
        rows = getattr(jobs, job)(spark, small_dir).count()
        assert capsys.readouterr().out == f"{table}\t{rows}\n"
        assert rows > 0
        assert TableStore(spark, root).read(table).count() == rows
