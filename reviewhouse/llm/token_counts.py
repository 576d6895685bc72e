"""Exact token counts of documents without building their token ids."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.batches import WHITE_SPACE, slices_by_size

# White space joins the word after it, as in byte-level tokenizers; no
# tokenizer piece crosses the end of such a pre-token.
PRE_TOKEN = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
KNOWN_PRE_TOKENS = 400_000


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, to be broadcast to the tasks (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def load_tokenizer(text: str):
    """A tokenizer that uses the one core of its task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(text)


def token_counts(docs: DataFrame, tokenizer_path: str, max_tokens: int = 512) -> DataFrame:
    """Count the tokens of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; the result has ``doc_id``,
    ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more than
    ``max_tokens``) and ``n_pre_tokens``.

    A task finds each text's pre-token frequencies, counts the pieces of each
    distinct pre-token once, and adds frequency times pieces.  Texts stay
    where they are read: nothing is shuffled.  A NULL text counts as empty,
    an empty text has no tokens, repeated rows give repeated results, and
    other columns of ``docs`` are ignored.
    """
    tokenizer_text = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_text.value)
        pieces: dict[str, int] = {}
        for frame in frames:
            texts = frame["text"].tolist()
            n_tokens, n_pre_tokens = [], []
            for part in slices_by_size(texts, 2_000_000):
                frequencies = [Counter(PRE_TOKEN.findall(text)) for text in texts[part]]
                if len(pieces) > KNOWN_PRE_TOKENS:
                    pieces.clear()
                new = list(set().union(*frequencies) - pieces.keys())
                encoded = tokenizer.encode_batch_fast(new, add_special_tokens=False)
                pieces.update(zip(new, map(len, encoded), strict=True))
                for words in frequencies:
                    n_tokens.append(sum(n * pieces[word] for word, n in words.items()))
                    n_pre_tokens.append(words.total())
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "n_bytes": frame["n_bytes"],
                "n_tokens": n_tokens, "over_limit": [n > max_tokens for n in n_tokens],
                "n_pre_tokens": n_pre_tokens,
            })

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(
        count, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean, n_pre_tokens long"
    )
