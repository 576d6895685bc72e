"""Column expressions over free text: word counts, tokens, content hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters that are neither Unicode white space
# (no-break space included) nor the information separators U+001C..U+001F.
WORD_PATTERN = r"[^\p{IsWhite_Space}\x{1C}-\x{1F}]+"

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_count(text: Column | str) -> Column:
    """Number of white-space separated words; NULL, empty or blank text is 0."""
    return F.coalesce(F.regexp_count(_col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("int")


def tokens(text: Column | str, min_length: int = 3) -> Column:
    """Lower-cased letter-and-digit tokens of a text, in text order.

    Tokens shorter than ``min_length`` characters are dropped; NULL text
    gives an empty array.
    """
    found = F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)
    kept = F.filter(found, lambda t: F.length(t) >= min_length)
    return F.coalesce(kept, F.array().cast("array<string>"))


def adjacent_pairs(sequence: Column | str) -> Column:
    """Array of (first, second) structs for neighbouring array elements.

    Linear in the array length: the array is zipped with itself shifted by
    one, so even a 20,000-word text stays a single cheap row expression.
    """
    arr = _col(sequence)
    n = F.size(arr)
    firsts = F.slice(arr, F.lit(1), F.greatest(n - 1, F.lit(0)))
    seconds = F.slice(arr, F.lit(2), F.greatest(n - 1, F.lit(0)))
    return F.when(n >= 2, F.arrays_zip(firsts.alias("first"), seconds.alias("second"))).otherwise(
        F.array().cast("array<struct<first:string,second:string>>")
    )


def content_hash(*cols: str) -> Column:
    """64-bit hash of a row's values that tells NULL apart from any value.

    Each value is preceded by its NULL flag, so ('a', NULL) and (NULL, 'a')
    hash differently even though the hash itself skips NULL inputs.
    """
    parts: list[Column] = []
    for name in cols:
        parts.append(F.col(name).isNull())
        parts.append(F.col(name))
    return F.xxhash64(*parts)
