"""Compression-like fingerprints of documents, and how alike neighbours are.

A text is parsed into Lempel-Ziv phrases, each the shortest stretch not seen
before in that text.  Texts that would compress well together share phrases;
minimum hashes of the phrase sets estimate how many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.batches import span_hashes
from reviewhouse.session import shared_dir

N_HASHES = 64
_random = np.random.default_rng(20)
_FACTORS = _random.integers(1, 1 << 63, N_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, N_HASHES, dtype=np.uint64)


class PhraseParser:
    """Parses a text piece by piece into the ends of its phrases."""

    def __init__(self) -> None:
        self.seen: set[str] = set()
        self.added: list[str] = []
        self.ends: list[int] = [0]

    def feed(self, text: str, start: int) -> None:
        """Parse on to the end of ``text``, whose first ``start`` characters are done."""
        seen, ends, added = self.seen, self.ends, self.added
        begin = ends[-1]
        for end in range(start + 1, len(text) + 1):
            phrase = text[begin:end]
            if phrase not in seen:
                seen.add(phrase)
                added.append(phrase)
                ends.append(end)
                begin = end

    def back_to(self, n_phrases: int) -> None:
        """Forget all but the first ``n_phrases`` phrases."""
        self.seen.difference_update(self.added[n_phrases:])
        del self.added[n_phrases:], self.ends[n_phrases + 1:]


def signature(text: str, ends: list[int]) -> np.ndarray:
    """The minimum of every hash function over the text's phrases, in 16 bits each."""
    cuts = np.array(ends if ends[-1] == len(text) else [*ends, len(text)])
    if len(cuts) < 2:
        return np.zeros(N_HASHES, np.uint16)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    phrases = span_hashes(codes, cuts[:-1], cuts[1:])
    least = np.full(N_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(phrases), 4096):
        np.minimum(least, (phrases[at:at + 4096, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return ((least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def fingerprint(text: str) -> np.ndarray:
    parser = PhraseParser()
    parser.feed(text, 0)
    return signature(text, parser.ends)


def compare(doc_id, text: str, following: str) -> tuple:
    """A document against its edited text, for which it borrows from the ``following`` text.

    The edit keeps the first three quarters, so both texts share their parse
    up to there.
    """
    kept = len(text) - len(text) // 4
    edited = text[:kept] + following[:len(text) // 4]
    parser = PhraseParser()
    parser.feed(text[:kept], 0)
    n_shared = len(parser.added)
    parser.feed(text, kept)
    own = signature(text, parser.ends)
    parser.back_to(n_shared)
    parser.feed(edited, kept)
    other = signature(edited, parser.ends)
    digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
    return doc_id, len(text), digest, own, other, likeness(own, other)


COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def result(row: tuple, following: np.ndarray) -> tuple:
    """A finished result row, once the next document's signature is known."""
    *known, own, other, near_edited = row
    return (*known, own.tobytes().hex(), other.tobytes().hex(), near_edited, likeness(own, following))


def neighbour_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, an edited copy of it, and compare with the next document.

    The next document is the one with the next larger ``doc_id``, and the
    first one after the last.  In the edited text the last quarter of the
    characters gives way to as many from the start of the next document.
    Returns the columns of ``COLUMNS``; fingerprints are hexadecimal, and equal
    for equal texts.  A NULL text counts as empty, empty texts are alike (1.0),
    a single document is its own neighbour, repeated ids stand next to each
    other (as do NULL ids, first) and other columns are ignored.

    Texts are sorted across the cluster once.  Each range of ids is handled by
    one task in a single pass; only the first and last document of each range
    are paired up afterwards.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )

    def in_range(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = last = waiting = None
        for frame in frames:
            done = []
            for doc in zip(frame["doc_id"], frame["text"], strict=True):
                if last is None:
                    first = doc
                else:
                    row = compare(*last, doc[1])
                    if waiting:
                        done.append((*result(waiting, row[3]), None, None))
                    waiting = row
                last = doc
            yield pd.DataFrame(done, columns=[*COLUMNS, "edge", "edge_text"], dtype=object)
        if first is not None:
            done = [(*result(waiting, fingerprint(last[1])), None, None)] if waiting else []
            done += [(doc_id, *[None] * 6, edge, text) for edge, (doc_id, text) in (("first", first), ("last", last))]
            yield pd.DataFrame(done, columns=[*COLUMNS, "edge", "edge_text"], dtype=object)

    def across(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edges = [doc for frame in frames for doc in zip(frame["doc_id"], frame["edge_text"], strict=True)]
        done = []
        for i in range(1, len(edges), 2):
            following = edges[(i + 1) % len(edges)][1]
            done.append(result(compare(*edges[i], following), fingerprint(following)))
        yield pd.DataFrame(done, columns=COLUMNS, dtype=object)

    ranged = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parsed = ranged.mapInPandas(in_range, f"{schema}, edge string, edge_text string").withColumn(
        "range", F.spark_partition_id()
    ).checkpoint()
    # Two documents for each range of ids, however many documents there are.
    edges = parsed.where("edge IS NOT NULL").select("doc_id", "edge_text", "range", "edge").repartition(1)
    joined = edges.sortWithinPartitions("range", "edge").mapInPandas(across, schema)
    return parsed.where("edge IS NULL").select(COLUMNS).unionByName(joined)
