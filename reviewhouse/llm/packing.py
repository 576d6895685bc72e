"""Pack tokenized documents into fixed-length training sequences.

The packing plan depends only on how many pieces there are of each length, so
it is worked out on a table of at most ``capacity`` lengths whatever the size
of the collection; pieces then look up their places in parallel.
"""

from __future__ import annotations

import re
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reviewhouse.llm.batches import WHITE_SPACE, slices_by_size
from reviewhouse.llm.token_counts import load_tokenizer, read_tokenizer
from reviewhouse.session import shared_dir

WORD = re.compile(f"[^{WHITE_SPACE}]+")
KNOWN_WORDS = 400_000
# Punctuation that can end a word, apart from the apostrophe, which some tokenizers join to letters.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# Words whose ids show whether a tokenizer ignores case, works on bytes and parts letters from punctuation.
PROBES = ["The", "tokens,", "\u00c9t\u00e9", "na\u00efve?!", "\u0436\u0443\u043a."]
# Pieces of one length are numbered in this many independent groups.
NUMBERING_GROUPS = 256


def words_of(text: str) -> list[str]:
    """The runs of ``text`` between white space."""
    # str.split is faster, but also splits at these four, which tokenizers keep.
    if any(separator in text for separator in "\x1c\x1d\x1e\x1f"):
        return WORD.findall(text)
    return text.split()


def id_bytes(ids: list[int]) -> bytes:
    """Token ids as little-endian 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def stem_and_marks(word: str) -> tuple[str, str]:
    """A word's letters in lower case and the punctuation after them; or nothing and nothing, if it is made otherwise.

    Only letters up to the Cyrillic ones count: which signs are letters is
    settled there in every version of Unicode.
    """
    stem = word.rstrip(MARKS)
    if stem.isascii():
        return (stem.lower(), word[len(stem):]) if stem.isalpha() else ("", "")
    # Capital sigma has two small forms, and the dotted capital I becomes a letter and a sign.
    plain = stem.isalpha() and max(stem) < "\u0500" and "\u03a3" not in stem and "\u0130" not in stem
    return (stem.lower(), word[len(stem):]) if plain and is_normalized("NFC", stem) else ("", "")


class _Stems(dict):
    """Token ids, as bytes, of lower-case letters, straight from the tokenizer's model."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.model, self.as_bytes = tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, stem: str) -> bytes:
        text = stem if stem.isascii() else self.as_bytes.pre_tokenize_str(stem)[0][0]
        ids = self[stem] = id_bytes([token.id for token in self.model.tokenize(text)])
        return ids


class WordIds(dict):
    """Token ids, as bytes, of words, worked out when a word is first asked for.

    A tokenizer spends most of its time on finding out what a word is made of.
    Where it ignores case and parts letters from punctuation, as ``PROBES``
    tell, "The", "the" and "the," share the ids of their letters; other words
    are encoded as a whole.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.stems, self.marks = tokenizer, _Stems(tokenizer), {"": b""}
        self.apart = all(self._in_parts(*stem_and_marks(word)) == self._whole(word) for word in PROBES)

    def _whole(self, word: str) -> bytes:
        return id_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _in_parts(self, stem: str, marks: str) -> bytes:
        if marks not in self.marks:
            self.marks[marks] = self._whole(marks)
        return self.stems[stem] + self.marks[marks]

    def __missing__(self, word: str) -> bytes:
        stem, marks = stem_and_marks(word) if self.apart else ("", "")
        ids = self[word] = self._in_parts(stem, marks) if stem else self._whole(word)
        return ids

    def shrink(self) -> None:
        """Forget everything once more than ``KNOWN_WORDS`` words are known."""
        if len(self) > KNOWN_WORDS:
            self.clear()
            self.stems.clear()
            self.marks = {"": b""}


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenize every whole text, end it with ``end_id`` and cut it at ``capacity``.

    The tokenizer must drop white space, so that words can be encoded apart:
    each distinct word is encoded once per task, as long as it is among the
    last ``KNOWN_WORDS``.  One row per piece: ``doc_id,
    piece, start, length, ids_crc32``.
    """
    tokenizer_text = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = WordIds(load_tokenizer(tokenizer_text.value))
        end = id_bytes([end_id])
        for frame in frames:
            texts, doc_ids = frame["text"].tolist(), frame["doc_id"].tolist()
            for part in slices_by_size(texts, 2_000_000):
                ids_of.shrink()
                rows = []
                for doc_id, text in zip(doc_ids[part], texts[part], strict=True):
                    ids = b"".join(map(ids_of.__getitem__, words_of(text))) + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        body = ids[at:at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(body) // 4, zlib.crc32(body)))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length, in few sequences.

    Pieces above a third of the capacity go at most two to a sequence: the
    longest is matched with the longest that still fits beside it.  Shorter
    pieces, longest first, each take the smallest gap that holds them.
    Sequences of equal content are planned together, with their number.

    One row per place and run of equal sequences: pieces ``first`` to
    ``first + n - 1`` of ``length`` stand at ``offset`` in the sequences from
    ``sequence`` on.
    """
    left = {length: n for length, n in counts.items() if n}
    runs: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    gaps: list[int] = []

    def put(gap: int, n: int, content: tuple[int, ...]) -> None:
        if gap not in runs:
            runs[gap] = []
            insort(gaps, gap)
        runs[gap].append((n, content))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        if at < 0 or (large[at] == longest and left[longest] == 1):
            at -= 1
        if at < 0:
            n, content = left[longest], (longest,)
        elif large[at] == longest:
            n, content = left[longest] // 2, (longest, longest)
        else:
            n, content = min(left[longest], left[large[at]]), (longest, large[at])
        put(capacity - sum(content), n, content)
        for length in content:
            left[length] -= n
            if not left[length]:
                del left[length]
                large.remove(length)
    for length in sorted(left, reverse=True):
        remaining = left[length]
        while remaining:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                gap, n, content = capacity, remaining, ()
            else:
                gap = gaps[at]
                n, content = runs[gap].pop()
                if not runs[gap]:
                    del runs[gap]
                    gaps.pop(at)
            each = min(gap // length, remaining)
            filled = min(n, remaining // each)
            put(gap - each * length, filled, content + (length,) * each)
            remaining -= filled * each
            if content and n > filled:
                put(gap, n - filled, content)
    rows, sequence, numbered = [], 0, dict.fromkeys(counts, 0)
    for gap in gaps:
        for n, content in runs[gap]:
            offset = 0
            for length in content:
                rows.append((length, numbered[length], n, sequence, offset))
                numbered[length] += n
                offset += length
            sequence += n
    places = pd.DataFrame(rows, columns=["length", "first", "n", "sequence", "offset"], dtype="int64")
    return places.sort_values(["length", "first"], ignore_index=True)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as the plan finds.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``,
    one row per piece.  Only documents longer than a sequence are cut.  A NULL
    or empty text is one piece holding just ``end_id``; repeated rows are
    packed as often as they occur; no documents give no rows.

    Texts are tokenized once; the small piece table is checkpointed, counted
    by length and numbered within each length in ``NUMBERING_GROUPS`` groups,
    so that a length shared by a third of all pieces is spread over tasks.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_GROUPS)).cast("int")
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id).withColumn("_group", group).checkpoint()
    # At most NUMBERING_GROUPS x capacity rows.
    counts = pieces.groupBy("length", "_group").count().toPandas().sort_values(["length", "_group"])
    counts["before"] = counts.groupby("length")["count"].cumsum() - counts["count"]
    places = plan_sequences(counts.groupby("length")["count"].sum().to_dict(), capacity)
    shared = spark.sparkContext.broadcast((
        (counts["length"] * NUMBERING_GROUPS + counts["_group"]).to_numpy(np.int64), counts["before"].to_numpy(np.int64),
        *(places[c].to_numpy(np.int64) for c in ("length", "first", "sequence", "offset")),
    ))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group_key, before, length, first, sequence, offset = shared.value
        order = np.int64(1 << 48)
        place_key = length * order + first
        for frame in frames:
            own_group = frame["length"].to_numpy() * NUMBERING_GROUPS + frame.pop("_group").to_numpy()
            number = before[np.searchsorted(group_key, own_group)] + frame.pop("_number").to_numpy() - 1
            at = np.searchsorted(place_key, frame["length"].to_numpy() * order + number, side="right") - 1
            yield frame.assign(sequence_id=sequence[at] + number - first[at], offset=offset[at])

    numbered = pieces.withColumn(
        "_number", F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece"))
    )
    id_type = pieces.schema["doc_id"].dataType.simpleString()
    return numbered.mapInPandas(
        place,
        f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
