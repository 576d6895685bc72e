"""Remove long passages that an earlier document holds already.

Recompression gives equal stretches of text equal names: each round names
runs of one symbol and then pairs of symbols, by a hash of their content, so
that all tasks agree on the names without talking to each other.  Windows of
words that hold the same symbol are brought together and compared.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.batches import chain_hashes, mix, slices_by_size, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Text bytes whose windows one task compares at a time.
GROUP_BYTES = 5_000_000
# Repeated windows that a task remembers.
KNOWN_WINDOWS = 500_000
# Text bytes, and the least share of all texts, in which frequent symbols are looked for.
SAMPLE_BYTES, SAMPLE_SHARE = 20_000_000, 0.01


def recompress(words: np.ndarray, begins: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of some texts after ``rounds`` rounds of naming runs and pairs.

    ``begins`` marks each text's first word.  For every symbol there is its
    name and the range of words that decided on it: wherever the same words
    stand, the same symbol arises.  The ends of a text count as words.
    """
    name, low, high, begin = words, np.arange(len(words)), np.arange(1, len(words) + 1), begins

    def regroup(first: np.ndarray, last: np.ndarray, names: np.ndarray) -> tuple:
        """New symbols from symbols ``first`` to ``last``; their neighbours had a say, too."""
        at_end = np.append(begin[1:], True)[last]
        return (
            names, np.where(begin[first], low[first] - 1, low[first - 1]),
            np.where(at_end, high[last] + 1, high[np.minimum(last + 1, len(high) - 1)]), begin[first],
        )

    for turn in range(rounds):
        if not len(name):
            break
        first = np.flatnonzero(begin | (name != np.roll(name, 1)))
        last = np.append(first[1:], len(name)) - 1
        length = (last - first + 1).astype(np.uint64)
        name, low, high, begin = regroup(first, last, np.where(length > 1, mix(name[first] + length), name[first]))
        right = (name >> np.uint64(turn)) & np.uint64(1) == 1
        pair = np.append(~right[:-1] & right[1:] & ~begin[1:], False)
        first = np.flatnonzero(~np.roll(pair, 1))
        last = first + pair[first]
        name, low, high, begin = regroup(
            first, last, np.where(pair[first], mix(name[first] * np.uint64(31) + name[last]), name[first])
        )
    return name, low, high


def _rounds(window: int) -> int:
    return max(1, window.bit_length() - 3)


def window_symbols(words: np.ndarray, begins: np.ndarray, window: int, frequent: np.ndarray) -> np.ndarray:
    """For the window at every word, its least symbol that no word outside had a say in.

    Symbols in ``frequent`` are passed over.  Windows without another get 0.
    """
    name, low, high = recompress(words, begins, _rounds(window))
    name = np.where(np.isin(name, frequent), np.iinfo(np.uint64).max, name)
    starts = np.arange(max(len(words) - window + 1, 0))
    at, end = np.searchsorted(low, starts), np.searchsorted(high, starts + window, side="right")
    least = np.full(len(starts), np.iinfo(np.uint64).max, np.uint64)
    while (more := np.flatnonzero(at < end)).size:
        least[more] = np.minimum(least[more], name[at[more]])
        at[more] += 1
    return np.where(least == np.iinfo(np.uint64).max, np.uint64(0), least)


def _stretches(position: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Where runs of consecutive positions with equal keys begin."""
    if not len(position):
        return np.zeros(0, np.int64)
    new = np.append(True, np.diff(position) != 1)
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _repeats(doc: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same key."""
    order = np.argsort(key, kind="stable")
    if not len(order):
        return np.zeros(0, bool)
    first = np.append(True, np.diff(key[order]) != 0)
    least = np.minimum.reduceat(doc[order], np.flatnonzero(first))
    out = np.zeros(len(doc), bool)
    out[order] = doc[order] > least[np.cumsum(first) - 1]
    return out


class _Passages:
    """Windows that a task has met in several documents, with the smallest of these.

    They spare it from sending a common passage again with every slice of text.
    Once there are more than ``KNOWN_WINDOWS``, it starts anew, which only means
    that more is sent.
    """

    def __init__(self) -> None:
        self.keys, self.docs = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def repeats(self, doc: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Whether a smaller document, here or earlier, has the same key."""
        if not len(key):
            return np.zeros(0, bool)
        found = _repeats(doc, key)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            found |= known & (self.docs[at] < doc)
            np.minimum.at(self.docs, at[known], doc[known])
        else:
            known = np.zeros(len(key), bool)
        shared = np.unique(key[found & ~known])
        if len(shared):
            at = np.minimum(np.searchsorted(shared, key), len(shared) - 1)
            own = shared[at] == key
            least = np.full(len(shared), np.iinfo(np.int64).max)
            np.minimum.at(least, at[own], doc[own])
            if len(self.keys) + len(shared) > KNOWN_WINDOWS:
                self.keys, self.docs = shared, least
            else:
                place = np.searchsorted(self.keys, shared)
                self.keys, self.docs = np.insert(self.keys, place, shared), np.insert(self.docs, place, least)
        return found


def frequent_symbols(docs: DataFrame, window: int, n_bytes: int, groups: int) -> np.ndarray:
    """Symbols that could draw the windows of several of ``groups`` equal groups to themselves.

    They are estimated from a sample of the texts.  They only decide where
    windows meet, not which windows are equal.
    """
    if groups == 1:
        return np.zeros(0, np.uint64)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for part in slices_by_size(texts, 400_000):
                words, first = word_hashes(texts[part])
                begins = np.zeros(len(words) + 1, bool)
                begins[first] = True
                symbols, n = np.unique(recompress(words, begins[:-1], _rounds(window))[0], return_counts=True)
                # The row without a symbol counts the words.
                yield pd.DataFrame({"symbol": pd.array([*symbols.view(np.int64), None], "Int64"), "n": np.append(n, len(words))})

    share = min(1.0, max(SAMPLE_SHARE, SAMPLE_BYTES / n_bytes))
    counts = docs.select("text").dropna().sample(share, seed=1).mapInPandas(count, "symbol long, n long").groupBy("symbol").agg(
        F.sum("n").alias("n")).persist()
    n_words = counts.where("symbol IS NULL").agg(F.sum("n")).first()[0] or 0
    # A symbol draws at most the windows around its places.
    found = counts.where("symbol IS NOT NULL").where(F.col("n") * window * groups > 4 * n_words).select("symbol").collect()
    counts.unpersist()
    return np.array([row["symbol"] for row in found], np.int64).view(np.uint64)


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Windows of ``window`` words that also start in a document with a smaller ``doc_id``.

    Takes ``doc_id`` (a whole number) and ``text``; returns rows of ``doc_id,
    text_check, start, n``: ``n`` consecutive windows from word ``start`` on.

    Tasks settle repeats among their own documents first and send on only the
    first document's windows, so that a passage that a third of all documents
    share does not gather anywhere.  Windows meet by a symbol that is not
    frequent, or else by their own hash.  A window is sent as 40 bits of a second
    hash beside those 64 bits.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, n_bytes // GROUP_BYTES)
    frequent = frequent_symbols(docs, window, n_bytes, groups)
    schema = "part int, doc binary, text_check binary, start binary, n binary, symbol binary, windows binary"
    fields = [("doc", np.int64), ("text_check", np.uint32), ("start", np.int32), ("n", np.int32), ("symbol", np.uint64)]

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        passages = _Passages()
        for frame in frames:
            texts, ids = frame["text"].tolist(), frame["doc_id"].to_numpy(np.int64)
            for part in slices_by_size(texts, 400_000):
                words, first = word_hashes(texts[part])
                begins = np.zeros(len(words) + 1, bool)
                begins[first] = True
                symbol = window_symbols(words, begins[:-1], window, frequent)
                hashes, second = chain_hashes(words, window), chain_hashes(words ^ np.uint64(1), window)
                owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
                at = np.flatnonzero(owner[:len(hashes)] == owner[window - 1:])
                symbol, hashes, second, owner = symbol[at], hashes[at], second[at], owner[at]
                symbol = np.where(symbol == 0, hashes, symbol)
                doc, start = ids[part][owner], at - first[owner]
                check = np.array([zlib.crc32(t.encode("utf-8", "replace")) for t in texts[part]], np.uint32)[owner]
                settled = passages.repeats(doc, hashes)
                rows = []
                for known in (True, False):
                    own = np.flatnonzero(settled == known)
                    cut = _stretches(at[own], owner[own], *([] if known else [symbol[own]]))
                    n = np.diff(np.append(cut, len(own)))
                    head = own[cut]
                    # Settled repeats only pass through; any group will do.
                    group = (doc if known else symbol)[head].astype(np.uint64) % np.uint64(groups)
                    order = np.argsort(group, kind="stable")
                    low = (second[own] & np.uint64((1 << 40) - 1)).view(np.uint8).reshape(-1, 8)[:, :5]
                    for these in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []:
                        values = (doc[head], check[head], start[head], n, symbol[head])
                        packed = [v[these].astype(t).tobytes() for v, (_, t) in zip(values, fields, strict=True)]
                        every = np.repeat(cut[these] - np.append(0, np.cumsum(n[these])[:-1]), n[these]) + np.arange(n[these].sum())
                        rows.append((int(group[these[0]]), *packed, None if known else low[every].tobytes()))
                yield pd.DataFrame(rows, columns=["part", *(name for name, _ in fields), "windows"], dtype=object)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        known = frame["windows"].isna().to_numpy()
        passed, open_ = frame[known], frame[~known]
        read = lambda rows: {name: np.frombuffer(b"".join(rows[name]), kind) for name, kind in fields}
        done, own = read(passed), read(open_)
        windows = np.frombuffer(b"".join(open_["windows"]), np.uint8).reshape(-1, 5)
        # Only symbols that several documents share can hold a repeat.
        _, number = np.unique(own["symbol"], return_inverse=True)
        of = np.repeat(np.arange(len(number)), own["n"])
        shared = (_repeats(own["doc"], number) | _repeats(-own["doc"], number))[of]
        offset = np.arange(len(of)) - np.repeat(np.cumsum(own["n"]) - own["n"], own["n"])
        of, offset = of[shared], offset[shared]
        key = np.zeros((len(of), 8), np.uint8)
        key[:, :5] = windows[shared]
        key = key.reshape(-1).view(np.uint64) | (number[of].astype(np.uint64) << np.uint64(40))
        repeat = _repeats(own["doc"][of], key)
        of, offset = of[repeat], offset[repeat]
        cut = _stretches(offset, of)
        head = of[cut]
        return pd.DataFrame({
            "doc_id": np.append(done["doc"], own["doc"][head]),
            "text_check": np.append(done["text_check"], own["text_check"][head]).astype(np.int64),
            "start": np.append(done["start"], own["start"][head] + offset[cut].astype(np.int32)),
            "n": np.append(done["n"], np.diff(np.append(cut, len(of))).astype(np.int32)),
        })

    rows = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    return rows.mapInPandas(send, schema).groupBy("part").applyInPandas(
        compare, "doc_id long, text_check long, start int, n int"
    )


def cut_repeats(docs: DataFrame, window: int) -> DataFrame:
    """Add what is left of every text as a column ``cut`` (``kept, n_words, n_removed``).

    ``kept`` holds the words outside all repeated windows, joined by single
    blanks.
    """

    @F.pandas_udf("kept string, n_words long, n_removed long")
    def cut(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, repeats, strict=True):
            words = WORD.findall(text) if text else []
            removed = 0
            if own is not None and len(own):
                own = np.asarray(own, np.int64)
                start, n = own >> 32, own & 0xFFFFFFFF
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + n + window - 1, -1)
                kept = np.cumsum(change[:-1]) == 0
                removed = len(words) - int(kept.sum())
                words = list(compress(words, kept))
            rows.append((" ".join(words), len(words) + removed, removed))
        return pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"])

    place = F.shiftleft(F.col("start").cast("long"), 32) + F.col("n")
    repeats = repeated_windows(docs, window).groupBy("doc_id", "text_check").agg(F.collect_list(place).alias("_repeats"))
    repeats = repeats.withColumnsRenamed({"doc_id": "_doc", "text_check": "_check"})
    # The checksum keeps different texts under one id apart.
    same = (F.col("doc_id") == F.col("_doc")) & (F.crc32("text") == F.col("_check"))
    return docs.join(repeats, same, "left").withColumn("cut", cut("text", "_repeats")).drop("_doc", "_check", "_repeats")


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut from every text the passages that a document with a smaller ``doc_id`` holds, too.

    A passage is any run of at least ``window`` words (runs of characters other
    than ASCII white space).  Rows and columns stay as they are, apart from
    texts with a cut, which become their other words, joined by single blanks.

    Texts are judged as they come in, not by what is left of others.  NULL
    texts stay NULL.  Rows with equal ids do not hide each other's passages,
    and a row without an id stays whole.
    """
    text = F.when(F.col("_cut.n_removed") > 0, F.col("_cut.kept")).otherwise(F.col("text"))
    found = cut_repeats(docs.withColumnRenamed("cut", "_own_cut"), window).withColumnRenamed("cut", "_cut")
    return found.withColumn("text", text).drop("_cut").withColumnRenamed("_own_cut", "cut").select(docs.columns)
