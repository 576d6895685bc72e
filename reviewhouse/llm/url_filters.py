"""Allow or block web addresses, by host rules and by a learned word model."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.session import shared_dir

# Characters of names and their parts that a task passes on at a time.
FRAME_CHARACTERS = 10_000_000

# (rule, verdict); a rule is a host, then the start of a path.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule for a host, its subdomains and a path, and that rule's verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def lexicon(pages: DataFrame) -> DataFrame:
    """All words of the pages' visible text with their counts: ``piece, n``."""
    text = F.lower(F.regexp_replace(F.col("html"), r"<[^>]*>", " "))
    words = pages.select(F.explode(F.split(text, r"[^\p{L}]+")).alias("piece")).where("piece != ''")
    return words.groupBy("piece").agg(F.count("*").alias("n"))


def segmenter(counts: dict[str, int], total: int | None = None):
    """A function that splits joined words at the likeliest places.

    Viterbi search over unigram probabilities; an unknown stretch costs more
    with every character, so that it stays whole only if no words fit.
    ``total`` is the count of all words, if ``counts`` holds only some.
    """
    total = (sum(counts.values()) if total is None else total) + 1
    costs = {word: math.log(total / n) for word, n in counts.items()}
    lengths = sorted({len(word) for word in costs})
    unknown = math.log(total) + 1

    def split(name: str) -> tuple[str, ...]:
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            options = [(best[end - 1][0] + unknown * 2, end - 1)]
            for start in (end - length for length in lengths if length <= end):
                if (cost := costs.get(name[start:end])) is not None:
                    options.append((best[start][0] + cost, start))
            best.append(min(options))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1]:end])
            end = best[end][1]
        return tuple(reversed(words))

    return split


def url_names(host: str, path: str) -> list[tuple[str, str]]:
    """The names in a host and, marked with a slash, in a path: runs of letters or of digits."""
    name = re.compile(r"[^\W\d_]+|\d+")
    return [("", n) for n in name.findall(host)] + [("/", n) for n in name.findall(path.lower())]


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Judge every address of ``pages`` (``page_id, url, html``).

    Returns ``page_id, host, path, rule, verdict, block_score``.  The longest
    matching rule decides.  Addresses without a rule are judged by a
    multinomial naive Bayes model over their words, learned from all addresses
    that the rules decide; names are first split into words of the pages, and
    digits count as ``0``.  A NULL address or one without ``://`` has an empty
    host and path and gets the verdict that the rules give more often; with
    nothing to learn from, everything without a rule is allowed.  Repeated
    rows give repeated results and other columns are ignored.

    Words and weights stay in tables: a distinct name is split with just the
    words that it can hold.  What is looked up by a name, word or address is
    stored first, so that the rows of a frequent one can be split over tasks.
    """
    shared_dir(pages.sparkSession)
    url = F.col("url")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.select("*", rule.alias("rule"), verdict.alias("_verdict"))
    counts = lexicon(pages).checkpoint()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    lengths = sorted(row[0] for row in counts.select(F.length("piece")).distinct().collect())

    def names_in(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(*row, *name) for row in frame.itertuples(index=False) for name in url_names(row.host, row.path)]
            yield pd.DataFrame(found, columns=["host", "path", "says", "times", "mark", "name"])

    def pieces_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[str, str]] = []
        characters = 0
        for frame in frames:
            for name in frame["name"]:
                for length in lengths[:bisect_right(lengths, len(name))]:
                    found += [(name, piece) for piece in {name[i:i + length] for i in range(len(name) - length + 1)}]
                    characters += (len(name) - length + 1) * (len(name) + length)
                    if characters > FRAME_CHARACTERS:
                        yield pd.DataFrame(found, columns=["name", "piece"])
                        found, characters = [], 0
        yield pd.DataFrame(found, columns=["name", "piece"], dtype=object)

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words = []
            for name, pieces, n in zip(frame["name"], frame["pieces"], frame["n"], strict=True):
                known = {} if pieces is None else dict(zip(pieces, n, strict=True))
                words.append(["0" if word[0].isdigit() else word for word in segmenter(known, total)(name)])
            yield pd.DataFrame({"name": frame["name"], "words": words})

    addresses = ruled.groupBy("host", "path", F.col("_verdict").alias("says")).agg(F.count("*").alias("times")).checkpoint()
    names = addresses.mapInPandas(names_in, "host string, path string, says string, times long, mark string, name string")
    # A fixed number of partitions, as a name is far smaller than all that it can hold.
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = names.select("name").distinct().repartition(partitions, "name")
    known = distinct.mapInPandas(pieces_of, "name string, piece string").join(counts, "piece").groupBy("name").agg(
        F.collect_list(F.struct("piece", "n")).alias("known"))
    words = distinct.join(known, "name", "left").select(
        "name", F.col("known.piece").alias("pieces"), F.col("known.n").alias("n")
    ).mapInPandas(split, "name string, words array<string>").checkpoint()
    used = names.join(words, "name").select("host", "path", "says", "times", "mark", F.explode("words").alias("word")).select(
        "host", "path", "says", "times", F.concat("mark", "word").alias("word")).checkpoint()

    allow, block = (F.coalesce(F.sum(F.when(F.col("says") == says, F.col("times"))), F.lit(0)).alias(says) for says in ("allow", "block"))
    learned = used.where("says IS NOT NULL").groupBy("word").agg(allow, block)
    n_allow, n_block, n_words = learned.agg(F.coalesce(F.sum("allow"), F.lit(0)), F.coalesce(F.sum("block"), F.lit(0)), F.count("*")).first()
    urls_allow, urls_block = addresses.agg(allow, block).first()
    # With nothing to learn from, one allowed address is assumed.
    prior = math.log((urls_block + 1) / ((urls_allow or int(not urls_block)) + 1))
    weight = F.log((F.col("block") + 1) / (n_block + n_words + 1)) - F.log((F.col("allow") + 1) / (n_allow + n_words + 1))
    weights = learned.select("word", weight.alias("weight")).checkpoint()
    odds = used.join(weights, "word").groupBy("host", "path").agg(F.sum("weight").alias("odds")).checkpoint()
    own = F.lit(prior) + F.coalesce("odds", F.lit(0.0))
    return ruled.join(odds, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("_verdict", F.when(own > 0, "block").otherwise("allow")).alias("verdict"),
        (1 / (1 + F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), own))))).alias("block_score"),
    )
