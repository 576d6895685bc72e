"""Small helpers shared by the operators that work on Arrow batches in Python."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode white space, the characters that no tokenizer joins to a word.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def slices_by_size(texts: Sequence[str], max_chars: int) -> Iterator[slice]:
    """Consecutive slices of about ``max_chars`` characters, one text at least.

    They bound the working memory of a task whatever the Arrow batch size is.
    """
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > max_chars:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def few_at_a_time(texts: pa.Array, n_bytes: int = 1_000_000) -> Iterator[list[str]]:
    """The texts of an Arrow array as lists of Python strings, of about ``n_bytes`` each or one text.

    Strings can take several times the memory of the array, so a task that
    needs each text once should not hold them all.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // n_bytes, prepend=-1, append=-1))
    for start, end in pairwise(edges.tolist()):
        yield texts.slice(start, end - start).to_pylist()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (the splitmix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BASE = np.uint64(0x9E3779B97F4A7C55)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        factors = np.full(max(n, 1 << 16), base)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:n]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``codes[start:end]`` for every span, equal for equal content.

    One pass of prefix sums serves all spans, however they overlap.
    """
    prefix = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(codes)), out=prefix[1:])
    spans = (prefix[ends] - prefix[starts]) * _powers_of(_INVERSE, len(codes) + 1)[starts]
    return mix(spans + (ends - starts).astype(np.uint64))


_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def word_hashes(texts: Sequence[str], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, and each text's first index in them.

    Words are runs of characters other than ASCII white space; ``lower``
    folds A-Z first.  The second array has one entry more than there are texts.
    """
    data = np.frombuffer(("\n".join(texts) + "\n").encode("utf-8", "replace"), np.uint8)
    gap = _SEPARATOR[data]
    edges = np.flatnonzero(np.diff(gap, prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    hashes = span_hashes(_LOWER[data] if lower else data, starts, ends)
    sizes = np.fromiter((len(t.encode("utf-8", "replace")) + 1 for t in texts), np.int64, len(texts))
    return hashes, np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))


def chain_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive values (none if there are fewer)."""
    n = max(len(values) - width + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = mix(out * _BASE + values[i:i + n])
    return out
