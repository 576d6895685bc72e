"""Near-duplicate embeddings by random-hyperplane signs.

The signs of a vector's projections on random directions agree more often the
smaller the angle between two vectors.  Several tables each take a few signs as
a bucket number, so that near copies meet in at least one table.

Buckets are read twice.  The first reading moves only ids and sign bits and
finds the vectors that have a likely partner; the second fetches just their
vectors and checks every likely pair by its exact cosine.  A pair counts only
in the first table where it meets, so links can be added up without ever
listing pairs.  Large buckets are cut into parts that meet pairwise in tasks of
bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.vectors import is_finite, matrix, vector_length
from reviewhouse.operators.components import components
from reviewhouse.session import new_work_dir

# Vectors of one bucket that a task compares with each other, or with as many others.
PART_ROWS = 2048
# Vectors that share a bucket by chance, on average.
BUCKET_ROWS = 256
# Probability of missing a pair right at the threshold.
MISS = 1e-3


class _Signs:
    """Sign tables for ``n`` vectors: enough bits to keep buckets small, enough tables to miss few pairs."""

    def __init__(self, length: int, n: int, least_cosine: float, seed: int = 7):
        differ = math.acos(least_cosine) / math.pi  # for one sign, at the threshold
        self.bits = min(max(round(math.log2(max(n, 1) / BUCKET_ROWS)), 2), 30)
        self.tables = math.ceil(math.log(MISS) / math.log1p(-((1 - differ) ** self.bits)))
        n_signs = -(-max(self.bits * self.tables, 128) // 64) * 64
        self.directions = np.random.default_rng(seed).standard_normal((length, n_signs))
        # Four and a half standard deviations above the mean: rarer than MISS by far.
        self.most_differing = n_signs * differ + 4.5 * math.sqrt(n_signs * differ * (1 - differ))

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.directions > 0, axis=1)

    def buckets(self, signs: np.ndarray) -> np.ndarray:
        """The bucket of every vector in every table."""
        bits = np.unpackbits(signs, axis=1)[:, :self.bits * self.tables].reshape(len(signs), self.tables, self.bits)
        return bits @ (1 << np.arange(self.bits))


def _rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _bucket_parts(members: DataFrame, folder: str) -> DataFrame:
    """Members of buckets with the parts that meet: ``part <= other`` name a meeting, ``own`` the member's part.

    Buckets above ``PART_ROWS`` are cut into parts, and each part meets itself
    and every other one.
    """
    key = ["label", "table_no", "bucket"]
    members.write.parquet(f"{folder}/members")
    members = members.sparkSession.read.parquet(f"{folder}/members")
    large = members.groupBy(*key).count().where(F.col("count") > PART_ROWS)
    large.select(*key, F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts")).write.parquet(f"{folder}/large")
    large = members.sparkSession.read.parquet(f"{folder}/large")
    cut = members.join(large, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    cut = cut.withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    met = cut.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return met.select("*", F.least("own", "with").alias("part"), F.greatest("own", "with").alias("other")).drop("with", "parts")


def _links(group: pa.Table, signs: _Signs, least_cosine: float | None) -> tuple[pa.Table, np.ndarray]:
    """The members of a meeting by ascending id, and a symmetric matrix of the links between them.

    Pairs link by their cosine or, without ``least_cosine``, if enough signs
    agree.  Pairs that share a bucket in an earlier table are left to that one.
    """
    _, first = np.unique(group["id"].to_numpy(), return_index=True)
    group = group.take(first).combine_chunks()
    bits, own = _rows(group["signs"]), group["own"].to_numpy()
    across = group["part"][0].as_py() != group["other"][0].as_py()
    earlier = signs.buckets(bits).T[:group["table_no"][0].as_py()]
    if least_cosine is None:
        words = bits.view(np.uint64).T
    else:
        vectors = matrix(group["vector"].combine_chunks())
        norms = np.sqrt((vectors * vectors).sum(1))
    linked = np.zeros((len(first), len(first)), bool)
    for start in range(0, len(first), 256):
        rows = slice(start, start + 256)
        if least_cosine is None:
            differing = sum(np.bitwise_count(word[rows, None] ^ word).astype(np.uint16) for word in words)
            close = differing <= signs.most_differing
        else:
            close = vectors[rows] @ vectors.T / (norms[rows, None] * norms) >= least_cosine
        if across:
            close &= own[rows, None] != own
        a, b = np.nonzero(close)
        a += start
        new = a != b
        for bucket in earlier:
            new &= bucket[a] != bucket[b]
        linked[a[new], b[new]] = True
    return group, linked


def _roots(linked: np.ndarray) -> np.ndarray:
    """The smallest index that each index reaches through links."""
    root = np.arange(len(linked))
    while True:
        least = np.minimum(root, np.where(linked, root, len(root)).min(1, initial=len(root)))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def near_duplicates(
    table: DataFrame, least_cosine: float = 0.93, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Links and groups of near-duplicate vectors: ``vec_id, n_links, component_id, kept``.

    Two vectors link if their labels are equal and their cosine, in double
    precision, is at least ``least_cosine``.  ``n_links`` counts the vectors
    linked directly, ``component_id`` is the smallest id reachable by links and
    ``kept`` marks the vector that has it.  A pair at the threshold is missed
    with a probability of about one in a thousand, closer pairs less often;
    nothing below the threshold is linked.

    Every row of the table has one in the result.  Rows without an id or a
    label link with nothing, nor do vectors that are NULL, empty or zero, hold
    NULL or non-finite components, or have another length than the smallest
    id's vector.  Equal vectors are compared once and linked with each other;
    rows that repeat an id and its vector count as such copies.
    """
    spark = table.sparkSession
    folder = new_work_dir(spark, "vector-groups")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    length = vector_length(table, vector, vec_id)
    usable = is_finite(vector) & (F.size(vector) == length) & F.exists(vector, lambda x: x != 0)
    rows = table.select(
        F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"),
        # Two hashes with different starts name a vector by 128 bits.
        F.when(usable & F.col(vec_id).isNotNull() & F.col(label).isNotNull(), F.xxhash64(vector)).alias("hash_1"),
        F.xxhash64(F.lit(1), vector).alias("hash_2"),
    )
    linkable = rows.where("hash_1 IS NOT NULL")
    largest = linkable.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    signs = _Signs(length, largest, least_cosine)

    def add_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([row.tobytes() for row in signs.of(matrix(batch["vector"]))], pa.binary())
            yield batch.drop_columns("vector").append_column("signs", packed)

    def enter_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table_no, bucket in enumerate(signs.buckets(_rows(batch["signs"])).T):
                number = pa.array(np.full(len(batch), table_no, np.int32))
                yield batch.append_column("table_no", number).append_column("bucket", pa.array(bucket.astype(np.int32)))

    types = {field.name: field.dataType.simpleString() for field in rows.schema}
    member = f"id {types['id']}, label {types['label']}"
    content = ["label", "hash_1", "hash_2"]
    signed = linkable.mapInArrow(add_signs, f"{member}, hash_1 long, hash_2 long, signs binary")
    copies = stored(signed.groupBy(*content).agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("signs").alias("signs")), "copies")

    entry = f"{member}, signs binary, table_no int, bucket int"
    meeting = ["label", "table_no", "bucket", "part", "other"]
    members = _bucket_parts(copies.select("id", "label", "signs").mapInArrow(enter_buckets, entry), f"{folder}/all")

    def find_likely(group: pa.Table) -> pa.Table:
        group, linked = _links(group, signs, None)
        return group.select(["id", "label", "signs", "table_no", "bucket"]).filter(pa.array(linked.any(1)))

    likely = stored(members.groupBy(*meeting).applyInArrow(find_likely, entry).distinct(), "likely")

    def count_links(group: pa.Table) -> pa.Table:
        group, linked = _links(group, signs, least_cosine)
        some = np.flatnonzero(linked.any(1))
        ids, linked = group["id"].take(some), linked[np.ix_(some, some)]
        n_links = linked @ group["copies"].to_numpy()[some]
        return pa.table([ids, ids.take(pa.array(_roots(linked))), pa.array(n_links, pa.int64())], ["id", "root", "n_links"])

    wanted = copies.drop("signs").join(likely.select("id").distinct(), "id", "left_semi")
    vectors = linkable.join(wanted, ["id", *content]).select("id", "vector", "copies").dropDuplicates(["id"])
    checked = _bucket_parts(likely.join(vectors, "id"), f"{folder}/likely_with_vectors")
    links = stored(checked.groupBy(*meeting).applyInArrow(count_links, f"id {types['id']}, root {types['id']}, n_links long"), "links")

    groups = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = copies.join(links.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left").join(groups, "id", "left")
    # Stored, so that the rows of a frequent vector can be split over tasks in the join.
    classes = stored(classes.select(
        *content, (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    ), "classes")
    found = rows.drop("vector").join(classes, content, "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
