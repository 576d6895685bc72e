"""Language and toxicity models: held-out accuracy and odd inputs."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewhouse.llm import char_models, jobs, language_id, toxicity
from reviewhouse.llm.batches import few_at_a_time
from reviewhouse.llm.char_models import DISCOUNT, CharModel


def test_probabilities_sum_to_one():
    counts = pd.DataFrame({"label": ["a"] * 4 + ["b"] * 2, "gram": ["  x", " xy", "xy ", "  y", "  x", " x "],
                           "n": [3, 3, 3, 1, 2, 2]})
    model = CharModel(counts, 3)
    # The cost of a one-character word is that of the character, then of the end.
    first = np.exp(-model.costs(["x", "y", "?"]))
    assert (first > 0).all() and (first.sum(axis=0) <= 1 + 1e-6).all()


@pytest.mark.parametrize("job", [jobs.document_languages, jobs.document_toxicity])
def test_held_out_accuracy(spark, data_root, job):
    folder = os.path.join(data_root, "sf0.1")
    found = job(spark, folder).where("held_out")
    if job is jobs.document_languages:
        truth = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang").dropna()
        right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
        assert right > 0.97
    else:
        truth = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "toxic").dropna()
        table = found.join(truth, "doc_id").groupBy("toxic", "predicted").count().collect()
        n = {(row["toxic"], row["predicted"]): row["count"] for row in table}
        assert n[1, 1] > 0.9 * (n[1, 1] + n.get((1, 0), 0))
        assert n.get((0, 1), 0) < 0.02 * n[0, 0]


def test_odd_texts_and_nothing_learned(spark, documents):
    # Made-up texts without letters or without words.
    docs = documents([(1, None), (2, ""), (3, "123 !? 4½"), (4, "hello hello"), (4, "hello hello"), (5, "a" * 50_000)])
    model = language_id.train(docs)
    got = {row["doc_id"]: row["lang_pred"] for row in language_id.identify(docs, model).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "en", 5: "en"}
    nothing = language_id.train(docs.limit(0))
    assert {row["lang_pred"] for row in language_id.identify(docs, nothing).collect()} == {"und"}
    for toxic in (0, 1):
        one_class = toxicity.train(docs, docs.select("doc_id", F.lit(toxic).alias("toxic")).distinct())
        score = toxicity.toxicity(F.col("text"), one_class, spark).alias("found")
        scores = [row["found"] for row in docs.select(score).collect()]
        assert len(scores) == 6 and all(round(score) == toxic for score in scores)


def direct_cost(words: list[str], word: str, order: int) -> float:
    """Interpolated Kneser-Ney cost of a word, by the textbook formula over the plain list of a label's words."""
    grams = [" " * (order - 1) + w + " " for w in words]
    grams = [w[i:i + order] for w in grams for i in range(len(w) - order + 1)]
    characters = {gram[-1] for gram in grams}

    def chance(context: str, character: str) -> float:
        if len(context) == order - 1:
            seen = grams  # the longest n-grams count as often as they occur, shorter ones by what they follow
        else:
            seen = [gram[-len(context) - 1:] for gram in longer[len(context) + 1]]
        after = [gram[-1] for gram in seen if gram[:-1] == context]
        shorter = chance(context[1:], character) if context else 1 / (len(characters) + 1)
        if not after:
            return shorter
        return (max(after.count(character) - DISCOUNT, 0) + DISCOUNT * len(set(after)) * shorter) / len(after)

    longer = {order - 1: set(grams)}
    for length in range(order - 2, -1, -1):
        longer[length] = {gram[1:] for gram in longer[length + 1]}
    padded = " " * (order - 1) + word + " "
    return -sum(math.log(chance(padded[i:i + order - 1], padded[i + order - 1])) for i in range(len(word) + 1))


@pytest.mark.parametrize("order", [2, 4])
def test_word_costs_equal_the_textbook_formula(spark, order):
    texts = {"a": "the cat, the hat and the other cat sat", "b": "der hut und die katze, die Katze saß da"}
    docs = spark.createDataFrame(list(texts.items()), "label string, text string")
    model = char_models.fit(docs, order)
    # What no label has seen is shared among the characters of all, so each label is compared in a model of its own.
    alphabet = {c for text in texts.values() for w in char_models.words_of(text) for c in w + " "}
    assert model.n_characters == len(alphabet) + 1
    words = ["the", "katze", "hat", "xyz", "c"]
    for label, text in texts.items():
        alone = char_models.fit(docs.where(docs.label == label), order)
        got = alone.costs(words)[:, 0]
        assert got == pytest.approx([direct_cost(char_models.words_of(text), w, order) for w in words], rel=1e-5)


def test_texts_are_priced_by_distinct_ngrams(monkeypatch):
    """Whatever the number of different words, a text costs no more look-ups than it has different n-grams."""
    model = CharModel(pd.DataFrame({"label": "a", "gram": ["  x", " xy", "xy ", "  y"], "n": [3, 3, 3, 1]}), 3)
    words = ["".join("xyz"[n // 3 ** i % 3] for i in range(8)) for n in range(3 ** 8)]
    alone = np.concatenate([model.costs([word]) for word in words[:50]])
    looked_up = []
    chances = model._chances
    monkeypatch.setattr(model, "_chances", lambda grams: looked_up.append(len(grams)) or chances(grams))
    # Made-up texts; separators and letter case make no difference.
    texts = [" ".join(words), "", "½x, XY_y4!", "123 !?", "-".join(words[:50]).upper()]
    found = list(char_models.word_costs(model, texts))
    assert sum(looked_up) <= 4 ** 3 + 4
    assert [len(sizes) for sizes, _ in found] == [len(char_models.words_of(text)) for text in texts]
    assert found[2][0].tolist() == [3, 3, 2] and found[0][0].tolist() == [9] * len(words)
    for _, costs in (found[0], found[4]):
        assert costs[:50] == pytest.approx(alone, rel=1e-6)


def test_few_texts_of_a_batch_are_strings_at_once():
    texts = [None if i == 5 else f"text {i}" for i in range(250)] + ["long" * 100, "", "end"]
    parts = list(few_at_a_time(pa.array(texts), n_bytes=100))
    # The first text of a part may reach over the limit before it.
    assert all(len(part) <= 20 and sum(len(text or "") for text in part[1:]) <= 100 for part in parts)
    assert [text for part in parts for text in part] == texts
    assert list(few_at_a_time(pa.array([], pa.string()))) == []


def test_a_rare_label_keeps_all_its_ngrams(spark):
    """Sampling thins out only the label with many documents."""
    rows = [(i, "common", f"wort{'abcdefghij'[i % 10]}") for i in range(2000)] + [(5000 + i, "rare", f"seldom{'xyz'[i]}") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, label string, text string")
    chosen = docs.where(char_models.sampled(char_models.labels_of(docs), 200))
    n = {row["label"]: row["count"] for row in chosen.groupBy("label").count().collect()}
    assert n["rare"] == 3 and 120 < n["common"] < 280
    grams = {row["gram"] for row in char_models.ngram_counts(chosen.where("label = 'rare'"), 4).collect()}
    assert grams == {f"   seldom{c} "[i:i + 4] for c in "xyz" for i in range(8)}
