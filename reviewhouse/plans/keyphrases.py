"""Keyphrase extraction from review texts, as a Spark job.

Each eligible review (at least 30 words) is turned into a small word graph
and its word units are ranked by repeated rank propagation:

1. **Tokens.** Lower-cased runs of letters and digits, at least three
   characters, stop words removed, in text order.
2. **Units.** Two neighbouring tokens form one two-word unit when the pair
   repeats in the text and is frequent relative to its words
   (``n_ab >= 2`` and ``4 * n_ab > n_a + n_b``), unless the pair before it
   already qualified; every other token is a unit of its own.
3. **Graph.** Consecutive units are linked; an edge's weight is how often
   that succession occurs.
4. **Rank.** A fixed number of rounds of
   ``rank = 0.15 * prior + 0.85 * inflow``, where the prior is the unit's
   share of the text and each unit passes its rank on in proportion to its
   edge weights.  Ranks are scaled integers and divisions are integer
   divisions, so the result does not depend on summation order.
5. **Select.** The top ``k`` units by ``rank * length(unit)``, ties by
   unit, as the review's ordered phrase list.

Every key starts with ``review_id`` and the texts are hash-partitioned by
it once at the start, so with
``spark.sql.requireAllClusterKeysForCoPartition=false`` every later
aggregate, join and window reuses that partitioning instead of shuffling
again.  Work grows linearly with the number of tokens: neighbours come from
zipping a token array with itself, never from pairing all tokens.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.functions.text import TOKEN_PATTERN, adjacent_pairs, tokens, word_count
from reviewhouse.operators.ranking import ordered_array, top_k_per_group

MIN_WORDS = 30
FIRST_N = 1000

# English function words left out of keyphrase units (words of one or two
# letters are dropped by the length rule anyway).
STOP_WORDS = (
    "about above after again against all also and any are because been before being below "
    "between both but can could did does doing down during each few for from further had has "
    "have having her here hers herself him himself his how into its itself just more most myself "
    "nor not now off once only other our ours ourselves out over own same she should some such "
    "than that the their theirs them themselves then there these they this those through too "
    "under until very was were what when where which while who whom why will with would you "
    "your yours yourself yourselves"
).split()

SCALE = 1_000_000_000
ROUNDS = 5


def distinct_texts(review_text: DataFrame) -> DataFrame:
    """One row per review_id (repeated deliveries of a text are copies).

    The texts are hash-partitioned by review_id before duplicates are
    removed, so the corpus is shuffled once and every later aggregate,
    window or join keyed by (review_id, ...) reuses that partitioning.  The
    number of partitions is fixed, because the rows made of a text are many
    times its size: partitions joined by the size of the texts would be few
    and slow.
    """
    partitions = int(review_text.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return review_text.select("review_id", "text").repartition(partitions, "review_id").distinct()


def keyphrase_gate(review_text: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Word count of each review text and whether it is long enough."""
    counted = distinct_texts(review_text).select("review_id", word_count("text").alias("word_count"))
    return counted.withColumn("eligible", F.col("word_count") >= min_words)


# DuckDB form of the word count: RE2 has no White_Space class, so the
# white-space characters are listed (separators, controls 9-13, U+0085)
# together with the information separators U+001C..U+001F.
_WORDS_SQL = r"[^\p{Z}\t\n\x0B\f\r\x{85}\x{1C}-\x{1F}]+"

KEYPHRASE_GATE_SQL = f"""
SELECT review_id, CAST(coalesce(len(regexp_extract_all(text, '{_WORDS_SQL}')), 0) AS INTEGER) AS word_count,
       coalesce(len(regexp_extract_all(text, '{_WORDS_SQL}')), 0) >= {MIN_WORDS} AS eligible
FROM (SELECT DISTINCT review_id, text FROM review_text) t
"""


def first_n_reviews(review_text: DataFrame, n: int = FIRST_N) -> DataFrame:
    """The first ``n`` distinct review texts by review_id; ``n = 0`` means all.

    The limit is the point of this job (a trial run); Spark runs it as a
    per-partition top-n followed by one small merge.
    """
    ordered = review_text.select("review_id", "text").distinct()
    return ordered.orderBy("review_id").limit(n) if n > 0 else ordered


FIRST_N_REVIEWS_SQL = f"""
SELECT review_id, text FROM (SELECT DISTINCT review_id, text FROM review_text) t
ORDER BY review_id LIMIT {FIRST_N}
"""


def eligible_texts(review_text: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Distinct review texts that pass the gate."""
    return distinct_texts(review_text).where(word_count("text") >= min_words)


def review_token_counts(review_text: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased token (3+ letters or digits) per eligible text."""
    exploded = eligible_texts(review_text).select("review_id", F.explode(tokens("text")).alias("token"))
    return exploded.groupBy("review_id", "token").agg(F.count(F.lit(1)).alias("token_count"))


_TOKENS_SQL = rf"""
SELECT review_id, list_filter(regexp_extract_all(lower(text), '{TOKEN_PATTERN}'), lambda t: length(t) >= 3) AS toks
FROM (SELECT DISTINCT review_id, text FROM review_text) d
WHERE coalesce(len(regexp_extract_all(text, '{_WORDS_SQL}')), 0) >= {MIN_WORDS}
"""

REVIEW_TOKEN_COUNTS_SQL = f"""
SELECT review_id, token, count(*) AS token_count
FROM (SELECT review_id, unnest(toks) AS token FROM ({_TOKENS_SQL}) s) x
GROUP BY 1, 2
"""


def review_token_pairs(review_text: DataFrame) -> DataFrame:
    """Occurrences of each ordered pair of neighbouring tokens per eligible text."""
    pairs = eligible_texts(review_text).select(
        "review_id", F.explode(adjacent_pairs(tokens("text"))).alias("pair")
    )
    return pairs.groupBy(
        "review_id",
        F.col("pair.first").alias("first_token"),
        F.col("pair.second").alias("second_token"),
    ).agg(F.count(F.lit(1)).alias("pair_count"))


REVIEW_TOKEN_PAIRS_SQL = f"""
SELECT review_id, first_token, second_token, count(*) AS pair_count FROM (
  SELECT review_id, toks[i] AS first_token, toks[i + 1] AS second_token
  FROM (SELECT review_id, toks, unnest(range(1, len(toks))) AS i FROM ({_TOKENS_SQL}) s) x
) p GROUP BY 1, 2, 3
"""


# --- ranking --------------------------------------------------------------------------


def _token_sequence(texts: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    stops = sorted(set(stop_words))
    kept = F.filter(tokens("text"), lambda t: ~t.isin(stops))
    return texts.select("review_id", kept.alias("seq"))


def keyphrase_units(texts: DataFrame, stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """Word units of each text in order: (review_id, pos, unit).

    Counts come from window functions partitioned by review_id first, so a
    text partitioned by review_id needs no join and no further shuffle: one
    sort per window order.
    """
    toks = _token_sequence(texts, stop_words).select("review_id", F.posexplode("seq").alias("pos", "token"))
    in_order = Window.partitionBy("review_id").orderBy("pos")
    counted = (
        toks.withColumn("n_token", F.count(F.lit(1)).over(Window.partitionBy("review_id", "token")))
        .withColumn("next_token", F.lead("token", 1).over(in_order))
        .withColumn("n_next", F.lead("n_token", 1).over(in_order))
        .withColumn("n_pair", F.count(F.lit(1)).over(Window.partitionBy("review_id", "token", "next_token")))
    )
    strong = (
        F.col("next_token").isNotNull()
        & (F.col("n_pair") >= 2)
        & (F.col("n_pair") * 4 > F.col("n_token") + F.col("n_next"))
    )
    flagged = (
        counted.withColumn("strong", strong)
        .withColumn("prev1", F.coalesce(F.lag("strong", 1).over(in_order), F.lit(False)))
        .withColumn("prev2", F.coalesce(F.lag("strong", 2).over(in_order), F.lit(False)))
    )
    merged = F.col("strong") & ~F.col("prev1")
    consumed = F.col("prev1") & ~F.col("prev2")
    return flagged.where(~consumed).select(
        "review_id",
        "pos",
        F.when(merged, F.concat_ws(" ", "token", "next_token")).otherwise(F.col("token")).alias("unit"),
    )


def keyphrase_rank(
    review_text: DataFrame,
    stop_words: Iterable[str] = STOP_WORDS,
    rounds: int = ROUNDS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Rank of every unit of every eligible text: (review_id, unit, unit_count, rank).

    ``rank`` is a scaled integer (``SCALE`` is one whole text's worth).  It
    starts at the unit's share of the text; in each round a unit keeps 15 % of
    that and gets 85 % of what the units before it pass on, each of which
    divides its rank among the units that follow it.

    A text's graph is gathered in one row, whose size is bounded by the text,
    so all rounds run inside that row and nothing is joined or shuffled.
    """
    units = keyphrase_units(eligible_texts(review_text, min_words), stop_words)
    in_order = Window.partitionBy("review_id").orderBy("pos")
    numbered = units.withColumn("number", F.dense_rank().over(Window.partitionBy("review_id").orderBy("unit")) - 1)
    links = numbered.withColumn("before", F.lag("number").over(in_order)).groupBy("review_id", "number", "unit", "before").agg(
        F.count("*").alias("times")
    ).withColumn("times_out", F.sum("times").over(Window.partitionBy("review_id", "before")))
    passed_on = F.when(F.col("before").isNotNull(), F.struct("before", "times", "times_out"))
    nodes = links.groupBy("review_id", "number", "unit").agg(
        F.sum("times").alias("unit_count"), F.collect_list(passed_on).alias("inflows")
    )
    total = F.sum("unit_count").over(Window.partitionBy("review_id"))
    nodes = nodes.withColumn("prior", ((F.col("unit_count") * F.lit(SCALE)) / total).cast("long"))
    graphs = nodes.groupBy("review_id").agg(
        F.array_sort(F.collect_list(F.struct("number", "unit", "unit_count", "prior", "inflows"))).alias("nodes")
    )

    def next_ranks(ranks: Column, _: Column) -> Column:
        def rank(node: Column) -> Column:
            inflow = F.aggregate(
                node["inflows"], F.lit(0).cast("long"),
                lambda sum_, link: sum_ + (F.get(ranks, link["before"]) * link["times"] / link["times_out"]).cast("long"),
            )
            return ((node["prior"] * 15 + inflow * 85) / 100).cast("long")

        return F.transform("nodes", rank)

    ranks = F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), F.col("nodes.prior"), next_ranks) if rounds else F.col("nodes.prior")
    ranked = F.zip_with("nodes", ranks, lambda node, rank: F.struct(node["unit"], node["unit_count"], rank.alias("rank")))
    return graphs.select("review_id", F.inline(ranked).alias("unit", "unit_count", "rank"))


def select_keyphrases(ranks: DataFrame, k: int = 10) -> DataFrame:
    """The top ``k`` units of each review, by rank times length, as an ordered list."""
    scored = ranks.withColumn("score", F.col("rank") * F.length("unit"))
    top = top_k_per_group(
        scored, ["review_id"], [F.col("score").desc(), F.col("unit").asc()], k, rank_col="position"
    )
    return ordered_array(top, ["review_id"], "position", "unit", "keywords")


def extract_keyphrases(
    review_text: DataFrame,
    k: int = 10,
    stop_words: Iterable[str] = STOP_WORDS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """The keyphrase sidecar: one ordered phrase list per distinct review_id.

    Texts below the gate (and NULL or blank texts) get [].
    """
    phrases = select_keyphrases(keyphrase_rank(review_text, stop_words, min_words=min_words), k)
    ids = review_text.select("review_id").distinct()
    return ids.join(phrases, "review_id", "left").select(
        "review_id", F.coalesce(F.col("keywords"), F.array().cast("array<string>")).alias("keywords")
    )


def _phrase_word_set(sidecar: DataFrame, flag: str) -> DataFrame:
    """Distinct lower-cased words of each review's phrases, with a presence flag."""
    words = sidecar.select("review_id", F.explode("keywords").alias("phrase")).select(
        "review_id", F.explode(F.split(F.lower(F.col("phrase")), " ")).alias("word")
    )
    return words.where(F.col("word") != "").distinct().withColumn(flag, F.lit(True))


def keyphrase_agreement(sidecar: DataFrame, extracted: DataFrame) -> DataFrame:
    """How far extracted keyphrases agree with a delivered sidecar, per review.

    Both sides are reduced to the distinct lower-cased words of their
    phrases (a review listed twice in the sidecar contributes both lists).
    One row per review with words on both sides: sidecar_words,
    extracted_words, shared_words and their Jaccard overlap
    ``shared / (sidecar + extracted - shared)``.
    """
    a = _phrase_word_set(sidecar, "in_sidecar")
    b = _phrase_word_set(extracted, "in_extracted")
    both = a.join(b, ["review_id", "word"], "full")
    counted = both.groupBy("review_id").agg(
        F.count("in_sidecar").alias("sidecar_words"),
        F.count("in_extracted").alias("extracted_words"),
        F.count(F.when(F.col("in_sidecar") & F.col("in_extracted"), 1)).alias("shared_words"),
    )
    union = F.col("sidecar_words") + F.col("extracted_words") - F.col("shared_words")
    return counted.where((F.col("sidecar_words") > 0) & (F.col("extracted_words") > 0)).withColumn(
        "jaccard", F.col("shared_words") / union
    )
