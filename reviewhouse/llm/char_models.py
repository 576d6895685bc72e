"""Interpolated Kneser-Ney character models of words, one for each label.

N-grams are counted in parallel over the labelled texts, of which a stated
number per label is enough; the counts make a model, stored as sorted arrays of
n-gram hashes, that tasks use to price words under every label at once.
"""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.batches import mix, slices_by_size, span_hashes

WORD = re.compile(r"[^\W\d_]+")
DISCOUNT = 0.75
KNOWN_WORDS = 200_000
_BASE = np.uint64(0x9E3779B97F4A7C55)


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def ngram_counts(docs: DataFrame, order: int, once_per_text: bool = False) -> DataFrame:
    """How often each label's words hold each run of ``order`` characters.

    ``docs`` has ``label`` (string) and ``text``.  Words start after
    ``order - 1`` blanks and end with one.  With ``once_per_text``, a word
    that a text repeats counts once.
    """
    blank = " " * (order - 1)

    def grams(counts: dict[str, Counter]) -> pa.RecordBatch:
        labels, found_grams, numbers = [], [], []
        for label, words in counts.items():
            found: Counter = Counter()
            for word, n in words.items():
                padded = f"{blank}{word} "
                for i in range(len(word) + 1):
                    found[padded[i:i + order]] += n
            labels += [label] * len(found)
            found_grams += found.keys()
            numbers += found.values()
        counts.clear()
        columns = [pa.array(labels, pa.string()), pa.array(found_grams, pa.string()), pa.array(numbers, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["label", "gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"], strict=True):
                # One text at a time becomes a Python string.
                words = words_of(text.as_py())
                counts[label].update(set(words) if once_per_text else words)
                if len(counts[label]) > KNOWN_WORDS:
                    yield grams(counts)
        yield grams(counts)

    rows = docs.select("label", "text").dropna()
    return rows.mapInArrow(count, "label string, gram string, n long").groupBy("label", "gram").agg(
        F.sum("n").alias("n")
    )


def _codes(texts: Iterable[str]) -> np.ndarray:
    """The code points of some texts, one after another."""
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")


def _row_hashes(grams: np.ndarray) -> np.ndarray:
    """A hash for every row of codes; rows without any have hash 0."""
    n, length = grams.shape
    starts = np.arange(n) * length
    return span_hashes(grams.ravel(), starts, starts + length) if length else np.zeros(n, np.uint64)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` stand in sorted ``keys``, and whether they do."""
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


class CharModel:
    """Costs of words, in nats, under each of ``labels``.

    ``counts`` has columns ``label, gram, n`` for n-grams of length ``order``.
    Shorter n-grams are counted by how many characters they follow.  Below the
    length ``own_from`` these counts are shared by all labels, so that what one
    label never saw costs the same under all.  ``prior`` is the weight, in
    characters, of the shorter n-grams beside what a label has seen itself; it
    keeps rare contexts from counting as evidence.
    """

    def __init__(self, counts: pd.DataFrame, order: int, own_from: int = 1, prior: float = 0.0) -> None:
        self.order = order
        self.labels = sorted(counts["label"].unique())
        table = counts.pivot(index="gram", columns="label", values="n").reindex(columns=self.labels).fillna(0)
        self.n_characters = len({gram[-1] for gram in table.index}) + 1
        self.levels = []
        steps = []
        for length in range(order, 0, -1):
            contexts, context = np.unique([gram[:-1] for gram in table.index], return_inverse=True)
            n = table.to_numpy(float)
            total = np.zeros((len(contexts), len(self.labels)))
            kinds = np.zeros_like(total)
            np.add.at(total, context, n)
            np.add.at(kinds, context, n > 0)
            seen = np.maximum(total, 1) + prior
            share = np.maximum(n - DISCOUNT, 0) / seen[context]
            rest = np.where(total > 0, (DISCOUNT * kinds + prior) / seen, 1.0)
            keys = _row_hashes(_codes(table.index).reshape(-1, length))
            context_keys = _row_hashes(_codes(contexts).reshape(len(contexts), length - 1))
            by_key, by_context = np.argsort(keys), np.argsort(context_keys)
            share, rest = share.astype(np.float32), rest.astype(np.float32)
            steps.append((table.index, share, rest[context], by_key))
            self.levels.append((keys[by_key], context_keys[by_context], rest[by_context]))
            follows = (table > 0).groupby([gram[1:] for gram in table.index]).sum()
            if length - 1 < own_from:
                shared = (table > 0).any(axis=1).groupby([gram[1:] for gram in table.index]).sum()
                follows = pd.DataFrame({label: shared for label in self.labels})
            table = follows
        self.levels.reverse()
        # An n-gram's probability builds on that of the n-gram without its first character.
        chance, shorter = np.full((1, len(self.labels)), 1 / self.n_characters), pd.Index([""])
        for length, (grams, share, rest, by_key) in enumerate(reversed(steps)):
            chance = chance[shorter.get_indexer([gram[1:] for gram in grams])] * rest + share
            shorter = grams
            self.levels[length] = (*self.levels[length], chance[by_key])

    def costs(self, words: list[str]) -> np.ndarray:
        """Each word's cost under each label; the end of the word counts as a character."""
        return self.costs_of(_codes(words), np.fromiter(map(len, words), np.int64, len(words)))

    def costs_of(self, letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Costs of the words that ``letters`` holds one after another, each of ``lengths`` characters.

        A character costs the same wherever it follows the same characters, so
        each distinct n-gram is priced once.
        """
        if not len(lengths):
            return np.zeros((0, len(self.labels)))
        sizes = lengths + 1
        first = np.cumsum(sizes) - sizes
        # The blank that ends a word is the first of those before the next one.
        gap = max(self.order - 1, 1)
        at = np.arange(sizes.sum()) + np.repeat(gap + (gap - 1) * np.arange(len(sizes)), sizes)
        codes = np.full(at[-1] + 1, ord(" "), np.uint32)
        inside = np.ones(len(at), bool)
        inside[first + lengths] = False
        codes[at[inside]] = letters
        keys = np.zeros(len(codes), np.uint64)
        for back in range(self.order):
            keys[back:] = keys[back:] * _BASE + codes[:len(codes) - back]
        place, distinct = pd.factorize(mix(keys[at]))
        example = np.empty(len(distinct), np.int64)
        example[place] = at
        grams = codes[example[:, None] + np.arange(1 - self.order, 1)]
        return np.add.reduceat(-np.log(self._chances(grams))[place], first)

    def _chances(self, grams: np.ndarray) -> np.ndarray:
        """The probability under each label of the last character of every n-gram, a row of codes each.

        It is stored for the n-grams that were seen; others go by the longest
        end of theirs that was.
        """
        chance = np.full((len(grams), len(self.labels)), 1 / self.n_characters)
        left, unseen = np.arange(len(grams)), []
        for length in range(self.order, 0, -1):
            keys, _, _, seen = self.levels[length - 1]
            place, known = _find(keys, _row_hashes(grams[left, self.order - length:]))
            chance[left[known]] = seen[place[known]]
            left = left[~known]
            unseen.append(left)
        for length, left in enumerate(reversed(unseen), 1):
            _, context_keys, rest, _ = self.levels[length - 1]
            place, known = _find(context_keys, _row_hashes(grams[left, self.order - length:-1]))
            chance[left[known]] *= rest[place[known]]
        return chance


@cache
def _in_words() -> np.ndarray:
    """Whether each code point can be part of a word."""
    found = np.zeros(sys.maxunicode + 1, bool)
    found[_codes(WORD.findall("".join(map(chr, range(len(found))))))] = True
    return found


def word_costs(model: CharModel, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every text the sizes of its words, their ends included, and their costs under each label."""
    for part in slices_by_size(texts, 500_000):
        lower = [f"{text.lower()} " for text in texts[part]]
        codes = _codes(lower)
        inside = _in_words()[codes]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, lengths = edges[0::2], edges[1::2] - edges[0::2]
        costs = model.costs_of(codes[inside], lengths).astype(np.float32)
        last = np.searchsorted(starts, np.cumsum(np.fromiter(map(len, lower), np.int64, len(lower))))
        for begin, end in zip([0, *last[:-1]], last, strict=True):
            yield lengths[begin:end] + 1, costs[begin:end]


def labels_of(rows: DataFrame) -> dict[str, int]:
    """How many rows each ``label`` has; NULL is none."""
    return {row["label"]: row["count"] for row in rows.where("label IS NOT NULL").groupBy("label").count().collect()}


def sampled(counts: dict[str, int], docs_per_label: int) -> Column:
    """Whether a row is in the training sample: about ``docs_per_label`` rows of each label, by the hash of ``doc_id``.

    Labels with fewer rows keep all of them.
    """
    if not counts:
        return F.lit(False)
    shares = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, min(docs_per_label / n, 1.0))])
    # The hash spread over 0 to 1.
    place = F.xxhash64("doc_id") / 2.0 ** 64 + 0.5
    return F.coalesce(place <= shares[F.col("label")], F.lit(False))


def fit(docs: DataFrame, order: int, once_per_text: bool = False, **options) -> CharModel | None:
    """Train on all of ``docs`` (``label, text``); None if there is nothing to learn.

    The model holds every n-gram of the texts, so its size, which every task
    receives, is bounded by how many documents are passed in.  ``options`` go
    to ``CharModel``.
    """
    table = ngram_counts(docs, order, once_per_text).toPandas()
    return CharModel(table, order, **options) if len(table) else None
