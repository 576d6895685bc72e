"""Find benchmark items inside documents, with Spark's own functions only.

Windows of a document that are as long as a benchmark item get a SimHash
fingerprint.  A multi-index over blocks of the fingerprint finds every item
within a Hamming radius, and the weighted similarity of word shingles decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BLOCKS = 8
BLOCK_BITS = 64 // BLOCKS
# Each block may differ in this many bits; all fingerprints within
# BLOCKS * (BLOCK_RADIUS + 1) - 1 = 23 bits are found.
BLOCK_RADIUS = 2
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
# Item shingles (24 bytes each) that may be broadcast; more are joined by shuffling.
MAX_BROADCAST_SHINGLES = 500_000


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def shingles_of(words: str) -> Column:
    """Hashes of every ``SHINGLE_WORDS`` consecutive words; of all words if there are fewer."""
    array, size = F.col(words), F.size(words)
    return F.when(size >= SHINGLE_WORDS, F.transform(
        F.sequence(F.lit(0), F.greatest(size - SHINGLE_WORDS, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(array, i + k) for k in range(SHINGLE_WORDS))),
    )).when(size > 0, F.array(F.xxhash64(array))).otherwise(F.array().cast("array<long>"))


def simhash(shingles: str) -> Column:
    """The bits that most of the shingle hashes have set."""
    array = F.col(shingles)

    def majority(bit: Column) -> Column:
        votes = F.aggregate(array, F.lit(0), lambda n, h: n + F.when(h.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bit)) != 0, 1).otherwise(-1))
        return F.when(votes > 0, F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda all_, bit: all_.bitwiseOR(majority(bit)))


def block_values(fingerprint: str) -> list[Column]:
    """The fingerprint's blocks, each with its number in the bits above it."""
    return [
        F.shiftrightunsigned(F.col(fingerprint), k * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)) + (k << BLOCK_BITS)
        for k in range(BLOCKS)
    ]


def numbered(shingles: Column) -> Column:
    """Shingle hashes that tell apart the first, second, ... occurrence of a shingle.

    The overlap of two such lists weighs each shingle by how often both texts
    hold it.
    """
    return F.transform(shingles, lambda h, i: F.xxhash64(h, F.size(F.filter(F.slice(shingles, 1, i + 1), lambda other: other == h))))


def find_items(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item, or a passage nearly like one.

    Takes ``doc_id, text`` and ``item_id, text``; returns for each document and
    item the most similar window: ``doc_id, item_id, start_word, n_words,
    similarity``.  A window starts with a shingle of some item, at whatever place
    the item has it, or ends with the document.  It is fingerprinted if it holds
    enough item shingles to reach ``min_similarity``; no other window is more
    similar to an item.

    A document shorter than the item is one window.  An item of fewer than ``SHINGLE_WORDS`` words is one shingle and only
    matches a text of just these words.  NULL or wordless texts and items match
    nothing.  Repeated items count once; repeated rows of a document are judged
    once, and rows that share an id are judged together.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).select(
        "item_id", F.size("words").alias("n_words"), shingles_of("words").alias("shingles")
    ).where("n_words > 0").distinct()
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words")).select("doc_id", shingles_of("words").alias("shingles"))

    wanted_shingles = items.select(F.explode_outer("shingles").alias("shingle"), F.size("shingles").alias("length")).distinct()
    if wanted_shingles.count() <= MAX_BROADCAST_SHINGLES:
        wanted_shingles = F.broadcast(wanted_shingles)
    # The outer form keeps Spark from computing the shingles twice, in a filter for empty arrays.
    hits = texts.select("doc_id", F.size("shingles").alias("size"), F.posexplode_outer("shingles").alias("position", "shingle")).join(wanted_shingles, "shingle")
    # So many shingles must be shared to reach the similarity; a short document is one window.
    width = F.least("size", "length")
    need = F.greatest(F.lit(1), F.ceil((width + F.col("length")) * min_similarity / (1 + min_similarity) - 1e-9).cast("int"))
    found = hits.groupBy("doc_id", "size", "length").agg(F.sort_array(F.collect_set("position")).alias("positions")).select(
        "doc_id", "length", "positions", width.alias("width"), need.alias("need"), (F.col("size") - width).alias("last"))
    full = F.filter("positions", lambda at, i: F.get(F.col("positions"), i + F.col("need") - 1) < at + F.col("width"))
    # A window stays inside its document, even if the item's passage is cut off there.
    starts = found.select("doc_id", "length", F.explode(full).alias("at"), "last").select("doc_id", F.least("at", "last").alias("start"), "length")
    wanted = starts.groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("windows"))

    windows = texts.join(wanted, "doc_id").select("doc_id", "shingles", F.explode("windows").alias("at")).select(
        "doc_id", "at.start", F.slice("shingles", F.col("at.start") + 1, F.col("at.length")).alias("shingles"))
    # As results of an aggregation, fingerprints are computed once and not again in filters.
    printed = windows.groupBy("doc_id", "start", "shingles").agg(F.max(simhash("shingles")).alias("fingerprint"))
    flips = [sum(1 << b for b in bits) for n in range(BLOCK_RADIUS + 1) for bits in combinations(range(BLOCK_BITS), n)]
    index = items.groupBy("item_id", "n_words", F.col("shingles").alias("item_shingles")).agg(
        F.max(simhash("shingles")).alias("item_fingerprint")
    ).withColumn(
        "block", F.explode(F.array(*block_values("item_fingerprint")))
    ).withColumn("flip", F.explode(F.array(*map(F.lit, flips)))).withColumn("block", F.col("block").bitwiseXOR(F.col("flip")))
    near = printed.withColumn("block", F.explode(F.array(*block_values("fingerprint")))).join(index, "block").where(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS
    ).groupBy("doc_id", "start", "fingerprint", "item_id", "n_words", "item_fingerprint").agg(
        F.first("shingles").alias("shingles"), F.first("item_shingles").alias("item_shingles")
    )

    both = near.select(
        "doc_id", "item_id", "start", "n_words", numbered(F.col("shingles")).alias("a"), numbered(F.col("item_shingles")).alias("b")
    )
    similarity = F.size(F.array_intersect("a", "b")) / F.size(F.array_union("a", "b"))
    best = both.withColumn("similarity", similarity).where(F.col("similarity") >= min_similarity)
    return best.groupBy("doc_id", "item_id").agg(
        F.max_by(F.struct("start", "n_words", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")
    ).select("doc_id", "item_id", F.col("best.start").alias("start_word"), "best.n_words", "best.similarity")


def decontaminate(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; see ``find_items``."""
    return docs.join(find_items(docs, benchmark, min_similarity).select("doc_id"), "doc_id", "left_anti").select(docs.columns)
