"""Toxicity scores from character models of toxic and of ordinary documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm.batches import few_at_a_time
from reviewhouse.llm.char_models import CharModel, fit, labels_of, sampled, word_costs

ORDINARY, TOXIC = "0", "1"


@dataclass
class ToxicityModel:
    """Character models of both classes, and the weights that turn evidence into a probability."""

    characters: CharModel | None
    weights: np.ndarray


EVIDENCE = ["whole", "worst", "three", "size"]


def evidence(sizes: np.ndarray, costs: np.ndarray) -> tuple[float, float, float, float]:
    """How much better the toxic model explains a text than the ordinary one, from its words' sizes and costs.

    Differences of log-likelihoods: per character, of the whole text and of
    its most toxic word; and in sum, of its three most toxic words.  Last
    comes the logarithm of the text's length, as long texts hold more words
    that look toxic by chance.
    """
    gain = np.append((costs[:, 0] - costs[:, 1]).astype(float), [0.0] * 3)
    per_character = gain[:len(sizes)] / sizes
    return (
        gain.sum() / max(sizes.sum(), 1), per_character.max() if len(sizes) else 0.0, np.partition(gain, -3)[-3:].sum(),
        np.log1p(len(sizes)),
    )


def _evidence(text: Column, characters: Broadcast) -> Column:
    """The evidence of a text column as a struct."""

    @F.arrow_udf(", ".join(f"{name} double" for name in EVIDENCE))
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            priced = (found for part in few_at_a_time(texts) for found in word_costs(characters.value, part))
            rows = [evidence(sizes, costs) for sizes, costs in priced]
            columns = np.array(rows, float).reshape(-1, len(EVIDENCE)).T
            yield pa.StructArray.from_arrays([pa.array(column) for column in columns], EVIDENCE)

    return weigh(F.coalesce(text, F.lit("")))


def _fit_weights(found: pd.DataFrame, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method with a weak pull to zero."""
    x = np.column_stack([np.ones(len(found)), found[EVIDENCE].to_numpy(float)])
    y = (found["label"] == TOXIC).to_numpy(float)
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        pull = 0.1 * np.eye(len(weights))
        weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + pull, x.T @ (y - p) - pull @ weights)
    return weights


def train(
    docs: DataFrame, labels: DataFrame, order: int = 5, docs_per_label: int = 200_000, calibration_docs: int = 20_000,
) -> ToxicityModel:
    """Learn from the ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) calls toxic (1) or ordinary (0).

    At most about ``docs_per_label`` documents of each class are read, chosen
    by the hash of their id.  That bounds the list of ids, so it is broadcast
    and no text is shuffled.

    A tenth of the texts, by their hash, is kept from the character models;
    at most ``calibration_docs`` of these, those with the smallest hash, fit
    the final weights.  Without documents of both classes every score is the
    share of toxic ones, or 0.
    """
    classes = labels.select("doc_id", F.col("toxic").cast("int").cast("string").alias("label")).dropna()
    chosen = classes.where(sampled(labels_of(classes), docs_per_label))
    labelled = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    held = F.pmod(F.xxhash64("text"), F.lit(10)) == 0
    characters = fit(labelled.where(~held), order, once_per_text=True, own_from=3, prior=10)
    if characters is None or characters.labels != [ORDINARY, TOXIC]:
        share = 1.0 if characters and characters.labels == [TOXIC] else 0.0
        return ToxicityModel(None, np.array([30.0 if share else -30.0]))
    sample = labelled.where(held).orderBy(F.xxhash64("text"), "label").limit(calibration_docs)
    shared = docs.sparkSession.sparkContext.broadcast(characters)
    found = sample.select("label", _evidence(F.col("text"), shared).alias("found")).select("label", "found.*")
    return ToxicityModel(characters, _fit_weights(found.toPandas()))


def toxicity(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """The probability that a whole text is toxic.

    A NULL text, or one without words, gets the score of a text without any
    evidence.
    """
    logit = F.lit(float(model.weights[0]))
    if model.characters:
        found = _evidence(text, spark.sparkContext.broadcast(model.characters))
        terms = F.array(*(found[name] * float(weight) for name, weight in zip(EVIDENCE, model.weights[1:], strict=True)))
        logit += F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    return 1 / (1 + F.exp(-logit))
