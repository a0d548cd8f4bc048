"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int, id_col: str, text_col: str) -> DataFrame:
    """(doc, text, label) for at most ``most`` labelled rows, chosen by a hash of their ids.

    Rows with a null id or label are left out.  Only ids and labels are sorted; the chosen
    ones number ``most`` at the largest, so they are sent to the texts.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull())
    chosen = known.select(F.col(id_col).alias("doc"), F.col(label).cast("int").alias("label")).orderBy(
        F.xxhash64("doc"), "doc", "label"
    )
    texts = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen.limit(most)), "doc")


def held_out(id_col: str = "doc_id"):
    """A fifth of all ids, kept from training."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def descend(gradient, weights: dict[str, np.ndarray], steps: int, rate: float) -> dict[str, np.ndarray]:
    """Minimise with Adam; ``gradient`` maps weights to their gradients."""
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    for t in range(1, steps + 1):
        for k, g in gradient(weights).items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            weights[k] = weights[k] - rate * (first[k] / (1 - 0.9**t)) / (np.sqrt(second[k] / (1 - 0.999**t)) + 1e-8)
    return weights
