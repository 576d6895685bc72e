"""Language identification with character models trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.char_models import CharModel, fit, labels_of, sampled, word_costs

UNKNOWN = "und"
# Characters of evidence that the confidence counts at most.
EVIDENCE = 20
FEW_DOCS = 100


@dataclass
class LanguageModel:
    """A character model per language, and the highest cost per character that still fits it."""

    characters: CharModel | None
    limits: dict[str, float] = field(default_factory=dict)


def train(docs: DataFrame, order: int = 4, docs_per_label: int = 200_000, calibration_docs: int = 5_000) -> LanguageModel:
    """Learn languages from ``docs`` (``doc_id, text, lang``) with both a text and a language.

    At most about ``docs_per_label`` documents of a language are read, chosen
    by the hash of their id, and all of a rarer one.

    The limit for rejection is the cost that 99.5 % of a language's own
    documents stay below.  It is measured on documents that the models did not
    learn from: a tenth of each language, of which ``calibration_docs`` in all
    are used.  Languages with fewer than ``FEW_DOCS`` documents keep none back
    and reject nothing.
    """
    labelled = docs.select("doc_id", F.col("lang").cast("string").alias("label"), "text").where("text IS NOT NULL")
    counts = labels_of(labelled)
    chosen = labelled.where(sampled(counts, docs_per_label))
    common = [label for label, n in counts.items() if n >= FEW_DOCS]
    kept_back = F.col("label").isin(common) & (F.pmod(F.xxhash64("text"), F.lit(10)) == 0)
    model = LanguageModel(fit(chosen.where(~kept_back), order))
    if model.characters:
        sample = chosen.where(kept_back).orderBy(F.xxhash64("text"), "label").limit(calibration_docs)
        found = identify(sample.select(F.col("label").alias("doc_id"), "text"), model).where("doc_id = lang_pred")
        limits = found.groupBy("lang_pred").agg(F.percentile("cost", 0.995).alias("limit")).collect()
        model.limits = {row["lang_pred"]: row["limit"] for row in limits}
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language whose model finds each whole text least surprising.

    Takes ``doc_id`` and ``text`` and returns ``doc_id, lang_pred, score, cost,
    accepted``: ``cost`` is the cross-entropy in nats per character, ``score``
    the probability of the language against the others, and ``accepted`` is
    false for texts that fit even their best language badly.  A text that is
    NULL or has no letter, or any text if no language was learned, is ``und``
    with score 0.  Ties go to the first language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for frame in frames:
            texts, rows = frame["text"].tolist(), []
            priced = word_costs(model.characters, texts) if model.characters else [(None, None)] * len(texts)
            for text, (sizes, costs) in zip(texts, priced, strict=True):
                if sizes is None or not any(map(str.isalpha, text)):
                    rows.append((UNKNOWN, 0.0, None, False))
                    continue
                n = int(sizes.sum())
                mean = costs.sum(axis=0, dtype=float) / n
                best = int(mean.argmin())
                lang = model.characters.labels[best]
                score = 1 / np.exp(-(mean - mean[best]) * min(n, EVIDENCE)).sum()
                rows.append((lang, float(score), float(mean[best]), bool(mean[best] <= model.limits.get(lang, np.inf))))
            found = pd.DataFrame(rows, columns=["lang_pred", "score", "cost", "accepted"])
            found.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield found

    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(
        predict, f"doc_id {id_type}, lang_pred string, score double, cost double, accepted boolean"
    )
