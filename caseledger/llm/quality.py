"""Quality scores by attention over passages.

A text is a bag of passages of ``PASSAGE`` words, each encoded by surface measures (letter
case, symbols, repetition, word length) and by its words, hashed into ``BUCKETS``.  Labels
exist for whole documents only, so a network with gated attention learns which passages
matter: each passage gets a hidden representation and a weight, and the weighted mean
representation is scored.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructField

from caseledger.llm.labelled import descend, labelled_texts, sigmoid
from caseledger.llm.texts import per_text
from caseledger.session import materialize

PASSAGE = 64
BUCKETS = 512
HIDDEN, GATE = 12, 6
UPPER, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
SENTENCE, HIGH = b".,;:?'\"()-", bytes(range(128, 256))
SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in SENTENCE)
N_MEASURES = 9
WORD_DECAY = 1e-3  # keeps words from explaining what the measures do


def passages(text: str | None) -> np.ndarray:
    """One row of measures per passage of the whole text; a single row of zeros without words."""
    found = (text or "").encode("utf-8", "replace").split()
    rows = []
    for i in range(0, len(found), PASSAGE):
        part = found[i : i + PASSAGE]
        flat, n = b"".join(part), len(part)
        size = len(flat)
        share = lambda kind, flat=flat, size=size: 1 - len(flat.translate(None, kind)) / size
        rows.append(
            (
                np.log1p(n) / 4,
                len(set(part)) / n,
                sum(map(operator.eq, part, part[1:])) / n,
                min(size / n, 40) / 10,
                share(UPPER),
                share(DIGITS),
                share(SENTENCE),
                share(SYMBOLS),
                share(HIGH),
            )
        )
    return np.array(rows or [(0.0,) * N_MEASURES])


def word_buckets(text: str | None) -> np.ndarray:
    """The bucket of every word, without letter case and punctuation around it."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter((crc32(w.strip(SENTENCE)) % BUCKETS for w in found), np.int32, len(found))


def wording(buckets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What the words of each passage add to its encoding; zeros for a text without words."""
    if not len(buckets):
        return np.zeros((1, weights.shape[1]))
    starts = np.arange(0, len(buckets), PASSAGE)
    return np.add.reduceat(weights[buckets], starts) / np.sqrt(np.diff([*starts, len(buckets)]))[:, None]


def word_shares(buckets: np.ndarray) -> np.ndarray:
    """Per passage the weight of each bucket, so that ``wording`` is its product with the weights."""
    shares = np.zeros((max(1, -(-len(buckets) // PASSAGE)), BUCKETS), np.float32)
    for row, start in zip(shares, range(0, len(buckets), PASSAGE)):
        part = buckets[start : start + PASSAGE]
        row += np.bincount(part, minlength=BUCKETS) / np.sqrt(len(part))
    return shares


def bags(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All passages of several texts, and where each text's begin."""
    return np.concatenate(texts), np.cumsum([0, *map(len, texts)])[:-1]


@dataclass
class QualityModel:
    """Weights of the network, with the measures' means and spreads."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    spread: np.ndarray

    def forward(self, measures: np.ndarray, worded: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = (measures - self.mean) / self.spread
        owner = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
        hidden = np.tanh(x @ w["encode"] + worded + w["shift"])
        signal, gate = np.tanh(hidden @ w["signal"]), sigmoid(hidden @ w["gate"])
        energy = (signal * gate) @ w["attend"]
        raised = np.exp(energy - np.maximum.reduceat(energy, starts)[owner])
        attention = raised / np.add.reduceat(raised, starts)[owner]
        pooled = np.add.reduceat(attention[:, None] * hidden, starts)
        return locals() | {"score": sigmoid(pooled @ w["score"] + w["bias"])}

    def scores(self, texts: list[str | None]) -> np.ndarray:
        measures, starts = bags([passages(t) for t in texts])
        worded = np.concatenate([wording(word_buckets(t), self.weights["words"]) for t in texts])
        return self.forward(measures, worded, starts)["score"]


def fit_network(
    measures: np.ndarray, shares: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 250
) -> QualityModel:
    rng = np.random.default_rng(7)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    weights = {
        "encode": draw(N_MEASURES, HIDDEN),
        "words": np.zeros((BUCKETS, HIDDEN), np.float32),
        "shift": np.zeros(HIDDEN),
        "signal": draw(HIDDEN, GATE),
        "gate": draw(HIDDEN, GATE),
        "attend": draw(GATE),
        "score": draw(HIDDEN),
        "bias": np.zeros(1),
    }
    model = QualityModel(weights, measures.mean(axis=0), measures.std(axis=0) + 1e-3)

    def gradient(w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        model.weights = w
        f = model.forward(measures, shares @ w["words"], starts)
        hidden, attention, owner, signal, gate = (f[k] for k in ("hidden", "attention", "owner", "signal", "gate"))
        miss = (f["score"] - labels) / len(labels)
        pooled = np.outer(miss, w["score"])[owner]
        pull = (hidden * pooled).sum(axis=1)
        energy = attention * (pull - np.add.reduceat(attention * pull, starts)[owner])
        inner = np.outer(energy, w["attend"])
        by_signal, by_gate = inner * gate * (1 - signal**2), inner * signal * gate * (1 - gate)
        back = attention[:, None] * pooled + by_signal @ w["signal"].T + by_gate @ w["gate"].T
        back *= 1 - hidden**2
        found = {
            "encode": f["x"].T @ back,
            "words": shares.T @ back.astype(np.float32) + WORD_DECAY * w["words"],
            "shift": back.sum(axis=0),
            "signal": hidden.T @ by_signal,
            "gate": hidden.T @ by_gate,
            "attend": (signal * gate).T @ energy,
            "score": f["pooled"].T @ miss,
            "bias": np.array([miss.sum()]),
        }
        return {k: g + 1e-4 * w[k] for k, g in found.items()}

    model.weights = descend(gradient, weights, steps, 0.03)
    return model


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    most: int = 4000,
    most_passages: int = 40_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Learn from at most ``most`` labelled documents (1: good, 0: poor), encoded by Spark.

    They have at most ``most_passages`` passages together: a document that would exceed this
    is left out of the sample.  Without any labelled document every text scores one half.
    """
    sample = labelled_texts(docs, labels, label, most, id_col, text_col)
    fields = [StructField("measures", ArrayType(FloatType())), StructField("buckets", ArrayType(IntegerType()))]
    encode = lambda texts: [(passages(t).ravel(), word_buckets(t)) for t in texts]
    encoded = per_text(sample, fields, lambda: encode, None, "text")
    known = materialize(
        encoded.select("row.doc", "row.label", "measures", "buckets").withColumn("key", F.xxhash64("doc", "label", "measures", "buckets")), "passages"
    )
    chosen, room = [], most_passages
    for key, n in known.select("key", F.size("measures") / N_MEASURES).orderBy("key").collect():
        if n <= room:
            chosen.append((key,))
            room -= n
    keys = known.sparkSession.createDataFrame(chosen, "key long").distinct()
    rows = known.join(F.broadcast(keys), "key").orderBy("doc", "label", "key").collect()
    if not rows:
        empty = fit_network(np.zeros((2, N_MEASURES)), np.zeros((2, BUCKETS), np.float32), np.array([0, 1]), np.array([0, 1]), 0)
        empty.weights = {k: 0 * v for k, v in empty.weights.items()}
        return empty
    measures, starts = bags([np.array(r.measures).reshape(-1, N_MEASURES) for r in rows])
    shares = np.concatenate([word_shares(np.array(r.buckets, np.int32)) for r in rows])
    return fit_network(measures, shares, starts, np.array([float(r.label) for r in rows]))


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str | None = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id and a ``score`` from 0 to 1, higher where good quality is likelier.

    Without an id column the whole row comes back as ``row``.  The
    whole text counts.  Null and empty texts are scored too, as a passage without words.
    """
    fields = [StructField("score", DoubleType())]
    return per_text(docs, fields, lambda: lambda texts: list(zip(model.scores(texts).tolist())), id_col, text_col)
