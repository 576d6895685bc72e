"""Product codes of embeddings: every vector as one byte per part.

Vectors are turned into whole numbers and cut into equal parts; each part
position learns its own small codebook (k-means rounds in exact integer
arithmetic, so results do not depend on the order of rows).  The nearest entry
is found by the equal-average search: by the Cauchy-Schwarz inequality the
squared distance of two parts is at least the squared gap of their component
sums over their dimension, so entries sorted by sum are tried outward from the
part's own sum until that bound exceeds the best distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.vectors import is_finite, matrix, vector_length
from reviewhouse.session import new_work_dir

# Whole-number components are held within this bound, so that squared sums fit 64 bits.
LARGEST = 1 << 23


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(vectors * scale), -LARGEST, LARGEST).astype(np.int64)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest entry to every point; ties go to the lower index."""
    width = entries.shape[1]
    order = np.argsort(entries.sum(1), kind="stable")
    entries = entries[order]
    entry_sums, sums = entries.sum(1), points.sum(1)
    start = np.searchsorted(entry_sums, sums)
    best = np.full(len(points), np.iinfo(np.int64).max)
    found = np.full(len(points), len(entries))
    # Points that still look further down and up, with the place they have reached.
    open_ends = [(np.arange(len(points)), start - 1, -1), (np.arange(len(points)), start, 1)]
    while open_ends:
        still_open = []
        for rows, place, step in open_ends:
            inside = (place >= 0) & (place < len(entries))
            rows, place = rows[inside], place[inside]
            gap = sums[rows] - entry_sums[place]
            near = (gap * gap + width - 1) // width <= best[rows]
            rows, place = rows[near], place[near]
            if not len(rows):
                continue
            distance = ((points[rows] - entries[place]) ** 2).sum(1)
            index = order[place]
            better = (distance < best[rows]) | ((distance == best[rows]) & (index < found[rows]))
            best[rows[better]], found[rows[better]] = distance[better], index[better]
            still_open.append((rows, place + step, step))
        open_ends = still_open
    return found, best


def _assigned(column: pa.Array, codebooks: np.ndarray, scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Each part position with its parts, their entries and their squared distances."""
    numbers = whole_numbers(matrix(column), scale).reshape(len(column), *codebooks.shape[::2])
    for part, entries in enumerate(codebooks):
        points = np.ascontiguousarray(numbers[:, part])
        yield part, points, *nearest(points, entries)


def _refined(vectors: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """Codebooks with every entry moved to the mean of its parts, rounded down; unused entries stay.

    Each task adds up its own rows, so one row per entry and task is shuffled
    and only the sums of the codebooks' own size reach the driver.
    """
    parts, n_entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, n_entries, width + 1), np.int64)
        for batch in batches:
            for part, points, entry, _ in _assigned(batch["vector"], codebooks, scale):
                totals[part, :, width] += np.bincount(entry, minlength=n_entries)
                for i in range(width):
                    # Whole numbers below 2**53 add up exactly in double precision.
                    totals[part, :, i] += np.bincount(entry, points[:, i], n_entries).astype(np.int64)
        used = np.flatnonzero(totals[:, :, width])
        rows = totals.reshape(-1, width + 1)[used]
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, rows.T)], ["entry", *names])

    names = [f"total_{i}" for i in range(width)] + ["n"]
    sums = vectors.select("vector").mapInArrow(add_up, "entry long, " + ", ".join(f"{name} long" for name in names))
    refined = codebooks.reshape(-1, width).copy()
    for entry, *totals, n in sums.groupBy("entry").agg(*[F.sum(name) for name in names]).collect():
        refined[entry] = [total // n for total in totals]
    return refined.reshape(codebooks.shape)


def encode(
    table: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
    vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Code and error of every vector: ``vec_id, code, error, label_error, codebooks_sha256``.

    ``code`` has two hex digits per part, so there are at most 256 entries.
    ``error`` is the squared distance to the coded vector, ``label_error`` its
    sum over the vectors of a label (NULL is a label too), ``codebooks_sha256``
    the hash of all entries.  The codebooks start from the vectors of the
    smallest ids.

    Vectors that are NULL or empty or hold NULL or non-finite components have
    no row, nor have those of another length than the smallest id's vector.
    With fewer vectors than ``entries``, codebooks are that small; repeated
    rows each count; an empty table gives an empty result.  Components are
    held within 2**23 / ``scale``.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code byte names 1 to 256 entries")
    length = vector_length(table, vector, vec_id) or parts
    if length % parts:
        raise ValueError(f"vectors of length {length} cannot be cut into {parts} equal parts")
    vectors = table.where(is_finite(vector) & (F.size(vector) == length)).select(
        F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), F.col(label).alias("label")
    )
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    seeds = np.array([row.vector for row in first], np.float64).reshape(-1, length)
    codebooks = whole_numbers(seeds, scale).reshape(-1, parts, length // parts).swapaxes(0, 1)
    for _ in range(rounds if first else 0):
        codebooks = _refined(vectors, codebooks, scale)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = np.zeros((len(batch), parts), np.uint8), np.zeros(len(batch), np.int64)
            for part, _, entry, distance in _assigned(batch["vector"], codebooks, scale):
                codes[:, part] = entry
                errors += distance
            digits = codes.tobytes().hex()
            texts = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(texts, pa.string()), pa.array(errors)], ["vec_id", "label", "code", "error"])

    types = {field.name: field.dataType.simpleString() for field in vectors.schema}
    coded = vectors.mapInArrow(code, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")
    # Stored, so that vectors are coded once and a frequent label's rows can be split over tasks in the join.
    folder = new_work_dir(table.sparkSession, "vector-codes")
    coded.write.parquet(f"{folder}/codes")
    coded = table.sparkSession.read.parquet(f"{folder}/codes")
    coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")).write.parquet(f"{folder}/labels")
    errors = table.sparkSession.read.parquet(f"{folder}/labels")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
