"""Token counts and packing against the tokenizer library on whole texts."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from reviewhouse.llm.packing import WordIds, id_bytes, pack, plan_sequences
from reviewhouse.llm.token_counts import token_counts

# Made-up texts with odd white space, special strings, marks and emoji.
ODD = [
    None, "", " ", "  \n\n  a", "a  b\t c\r\n", "a\xa0 \n b c\x1cd\x85e", "it's IT'S ' s'", "é e\u0301 \u0301x ſ İ Σς",
    "x<|endoftext|>y  <|endoftext|> \n z<|startoftext|>", "漢字かな 😀👍🏽  ٣٤ ½", "\u2003a\u3000\u3000b\u200b c", "a" * 3000,
    "word " * 5000, "!!??  ...\n\n\n", "\x00\x01 \x1f",
]


@pytest.fixture(scope="module")
def texts(sample_texts):
    return [*sample_texts, *((10_000 + i, t) for i, t in enumerate(ODD)), (10_001, ""), (10_001, "")]


def test_token_counts_equal_the_library(documents, texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = Counter(map(tuple, token_counts(documents(texts), path).drop("n_pre_tokens").collect()))
    want = Counter()
    for doc_id, text in texts:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        want[(doc_id, len((text or "").encode()), n, n > 512)] += 1
    assert got == want


def test_packing_is_complete_and_gapless(documents, texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack(documents(texts), path).collect()
    want = Counter()
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            body = ids[start:start + 2048]
            want[(doc_id, piece, start, len(body), zlib.crc32(np.array(body, "<u4").tobytes()))] += 1
    assert Counter(tuple(row)[:5] for row in rows) == want
    sequences: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(row["length"] for row in rows)
    assert len(sequences) <= 1.02 * total / 2048 + 1


@pytest.mark.parametrize(("name", "apart"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_word_ids_equal_the_library(tokenizers_dir, name, apart):
    """Made-up words of letters, marks and digits that are easy to take apart wrongly."""
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers_dir, name))
    pick, signs = random.Random(1), "aAst\u00e9\u00c9\u00df\u03a3\u03c3\u03c2\u0130\u0131K\u212a\u01c5\u0416\u0436\u0374\ufb01\u0301'\u2019.,!<|>#_-%0\u0661\u00b2\u00bd"
    words = {"".join(pick.choices(signs, k=pick.randrange(1, 7))) for _ in range(20_000)}
    words |= {"don't", "DON'T,", "<|endoftext|>", "a<|ENDOFTEXT|>", "x's.", "a'S"}
    ids_of = WordIds(tokenizer)
    assert ids_of.apart == apart
    assert [w for w in words if ids_of[w] != id_bytes(tokenizer.encode(w, add_special_tokens=False).ids)] == []


def test_large_pieces_are_matched_in_pairs():
    places = plan_sequences({6: 2, 5: 1, 4: 3}, 10)
    # Both sixes take a four each, the five takes the last four.
    assert int((places["sequence"] + places["n"]).max()) == 3


def test_no_documents(documents, tokenizers_dir):
    assert token_counts(documents([]), os.path.join(tokenizers_dir, "byte_bpe_50k.json")).count() == 0
    assert pack(documents([]), os.path.join(tokenizers_dir, "word_bpe_49k.json")).count() == 0
