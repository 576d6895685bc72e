"""Web archives and address filters."""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
import re
from collections import Counter

import pytest

from reviewhouse.llm import warc
from reviewhouse.llm.url_filters import RULES, judge_urls, segmenter

PAGES = "page_id long, url string, html string, host string, refers_to long"


def make_pages(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], PAGES).repartition(3)


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages: equal, empty and large payloads, line breaks in an address.
    big = "".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(300_000))
    rows = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://b/ \r\nX: y", "same"), (4, "u", None), (5, "u", ""),
            (6, "u", "é\r\n\r\nWARC/1.1\r\n"), (7, "u", big)]
    warc.write_archives(make_pages(spark, rows), str(tmp_path / "w"))
    got = {int(row["page_id"]): row for row in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert set(got) == set(range(1, 8)) and all(row["problem"] is None for row in got.values())
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert got[page_id]["payload_bytes"] == len(payload)
        assert got[page_id]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if got[page_id]["record_type"] == "response":
            assert bytes(got[page_id]["payload"]) == payload
    assert {i: row["refers_to"] for i, row in got.items() if row["record_type"] == "revisit"} == {1: "3", 2: "3", 4: "5"}


@pytest.mark.parametrize("packed", [True, False])
def test_damage_costs_only_the_records_it_hits(packed):
    # Made-up records, then deliberately corrupted bytes.
    records = [warc.record(str(i), "http://x/", b"body %d" % i * 50, warc.payload_digest(b"body %d" % i * 50), None)
               for i in range(6)]
    parts = [warc.compress(r) if packed else r for r in records]
    damaged = bytearray(b"".join(parts))
    hit = len(parts[0]) + len(parts[1]) // 2
    damaged[hit:hit + 20] = b"?" * 20
    cut = bytes(damaged[:-30])
    found = list(warc.salvage(cut))
    assert [row["page_id"] for row in found if "page_id" in row] == ["0", "2", "3", "4"]
    gaps = [(row["position"], row["problem_bytes"]) for row in found if "problem" in row]
    assert gaps == [(len(parts[0]), len(parts[1])), (sum(map(len, parts[:5])), len(parts[5]) - 30)]


def test_damage_inside_a_shared_member_costs_one_record():
    # Made-up records in one gzip member, then deliberately corrupted or cut off.
    bodies = [hashlib.sha512(b"%d" % i).hexdigest().encode() * 20 for i in range(6)]
    records = [warc.record(str(i), "http://x/", body, warc.payload_digest(body), None) for i, body in enumerate(bodies)]
    damaged = [*records[:2], records[2].replace(bodies[2][:50], b"?" * 50, 1), *records[3:]]
    found = list(warc.salvage(warc.compress(b"".join(damaged))))
    assert [row["page_id"] for row in found if "page_id" in row] == ["0", "1", "3", "4", "5"]
    assert [row["problem_bytes"] for row in found if "problem" in row] == [len(records[2])]
    whole = warc.compress(b"".join(records))
    found = list(warc.salvage(whole[:-30] + warc.compress(records[0])))
    assert [row["page_id"] for row in found if "page_id" in row][:5] == ["0", "1", "2", "3", "4"]
    assert found[-1]["page_id"] == "0"
    found = list(warc.salvage(whole[:-30]))
    assert [row.get("page_id") for row in found] == ["0", "1", "2", "3", "4", None]


def test_rules_decide_before_the_model(spark):
    urls = ["https://A.Example.org/es/1?q", "http://example.org/en/12", "http://x.org", "http://x.org/", "http://notorg/",
            "http://a.com/fr/2#x", "http://a.com/de/2", "http://com/de/", "ftp://u@h:80?x/y", "no address", None, "://", "a://b\nc/d"]
    rows = [(i, url, "<p>the cat and the dog</p>") for i, url in enumerate(urls)]
    got = {row["page_id"]: row for row in judge_urls(make_pages(spark, rows)).collect()}
    for i, url in enumerate(urls):
        host = path = ""
        if url and "://" in url:
            host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
            host = host.lower()
        fits = [(len(r), r, v) for r, v in RULES if f".{host}".endswith("." + r.split("/")[0])
                and path.startswith(r[r.index("/"):])]
        assert (got[i]["host"], got[i]["path"]) == (host, path)
        assert got[i]["rule"] == (max(fits)[1] if fits else None)
        assert got[i]["verdict"] == max(fits)[2] if fits else got[i]["verdict"] in ("allow", "block")
    assert judge_urls(make_pages(spark, [])).count() == 0


def test_joined_words_are_split():
    split = segmenter({"red": 5, "fox": 5, "the": 50, "here": 9, "re": 3})
    assert split("theredfox") == ("the", "red", "fox")
    assert "".join(split("zzredzz")) == "zzredzz"


def test_rare_words_of_a_large_vocabulary_split_names(spark):
    common = " ".join(map("".join, itertools.product("cdfghijklmnopqs", repeat=4)))
    rules = (("yy/", "allow"), ("xx/", "block"))
    # "braze" has the letters of "zebra", so only whole words tell them apart.
    urls = ["http://brazebraze.yy/"] * 2 + ["http://zebra.xx/"] * 2 + ["http://zebra.net/"]
    rows = [(i, url, f"{common} {common} zebra braze" if i == 0 else None) for i, url in enumerate(urls)]
    got = {row["page_id"]: row["verdict"] for row in judge_urls(make_pages(spark, rows), rules).collect()}
    assert got == {0: "allow", 1: "allow", 2: "block", 3: "block", 4: "block"}


def direct_words(name: str, counts: Counter, total: int) -> list[str]:
    """The likeliest split of a name, found by trying all of them."""
    if not name:
        return []
    options = []
    for cuts in itertools.product([False, True], repeat=len(name) - 1):
        words, start = [], 0
        for end in [*(i + 1 for i, cut in enumerate(cuts) if cut), len(name)]:
            words.append(name[start:end])
            start = end
        if all(word in counts or len(word) == 1 for word in words):
            options.append((sum(math.log(total / counts[w]) if w in counts else 2 * math.log(total) + 2 for w in words), words))
    return ["0" if word[0].isdigit() else word for word in min(options)[1]]


def test_learned_verdicts_equal_a_direct_calculation(spark):
    """Made-up pages: addresses under rules teach the words, the others are judged by them."""
    html = "<p>red shoes and blue shoes, cheap cars; cheap red cars and news</p>"
    ruled = {"redshoes.org/": "allow", "news.org/": "allow", "bluenews.org/": "allow", "example.org/es/cheapcars": "block", "x.com/de/cheapshoes1": "block"}
    others = ["cheapcars.net", "rednews.net", "zzcheap.io/cars", "bluenews.io/red22"]
    urls = [f"http://{address}" for address in [*ruled, *others]]
    pages = spark.createDataFrame([(i, url, html) for i, url in enumerate(urls)], "page_id long, url string, html string")
    counts = Counter({word: n * len(urls) for word, n in Counter(re.findall(r"[a-z]+", html.replace("p>", ">"))).items()})
    total = sum(counts.values()) + 1

    def words(address: str) -> list[str]:
        host, _, path = address.partition("/")
        found = [word for name in re.findall(r"[a-z]+|\d+", host) for word in direct_words(name, counts, total)]
        return found + ["/" + word for name in re.findall(r"[a-z]+|\d+", path) for word in direct_words(name, counts, total)]

    seen = {says: Counter(w for address, s in ruled.items() if s == says for w in words(address)) for says in ("allow", "block")}
    known = set(seen["allow"]) | set(seen["block"])
    size = {says: sum(n.values()) + len(known) + 1 for says, n in seen.items()}
    got = {row["page_id"]: row for row in judge_urls(pages).collect()}
    for i, address in enumerate([*ruled, *others]):
        odds = math.log(3 / 4) + sum(
            math.log((seen["block"][w] + 1) / size["block"]) - math.log((seen["allow"][w] + 1) / size["allow"]) for w in words(address) if w in known
        )
        assert got[i]["block_score"] == pytest.approx(1 / (1 + math.exp(-odds)))
        assert got[i]["verdict"] == ruled.get(address, "block" if odds > 0 else "allow")


def test_very_long_names_of_addresses(spark):
    """A page may hold a word as long as a name; only parts as long as some word are tried."""
    pages = spark.createDataFrame([(1, f"http://{'ab' * 2500}.net/", f"<p>{'q' * 1500} ab ba</p>")], "page_id long, url string, html string")
    assert [row["verdict"] for row in judge_urls(pages).collect()] == ["allow"]
