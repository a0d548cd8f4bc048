"""Toxic words tagged by a linear-chain conditional random field.

Labels exist for whole documents.  They are turned into labelled tokens: words and word
beginnings (for inflected forms) found far more often in toxic than in clean documents form
a lexicon, and words it covers count as toxic tokens where the document is toxic.  A
two-state chain learns from these tokens how toxic each entry is and how toxic words
follow each other.

Scoring runs forward-backward over the whole text.  All words outside the lexicon share one
potential, so a stretch of them is one matrix power, whatever its length.  The marginals
give the offending words, and their sum and maximum the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, StructField, StructType

from caseledger.llm.labelled import descend, labelled_texts, sigmoid
from caseledger.llm.near_copies import near_copy_groups
from caseledger.llm.texts import per_text, word_bounds, words
from caseledger.session import materialize

REACH = 3  # words on either side of a lexicon word that training looks at
STEMS = range(4, 9)  # lengths of word beginnings, in bytes; shorter words are entries only as a whole
FIELDS = [
    StructField("score", DoubleType()),
    StructField("toxic_words", DoubleType()),
    StructField(
        "spans",
        ArrayType(
            StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("marginal", DoubleType())])
        ),
    ),
]


class Lexicon(dict):
    """Whole words (ending in a dot) and beginnings of words, numbered from 1."""

    def __init__(self, entries: list[bytes]):
        super().__init__((entry, i) for i, entry in enumerate(entries, 1))
        self.heads = {entry.rstrip(b".")[: STEMS[0]] for entry in entries}

    def __reduce__(self):
        return Lexicon, (list(self),)

    def number(self, word: bytes) -> int:
        """The entry of a word: itself, else its longest beginning, else 0."""
        if word[: STEMS[0]] not in self.heads:
            return 0
        return self.get(word + b".") or next((self[word[:n]] for n in reversed(STEMS) if word[:n] in self), 0)


def beginnings(text: str) -> set[bytes]:
    """Everything in a text that could be a lexicon entry."""
    found = set(words(text))
    return {w + b"." for w in found} | {w[:n] for w in found for n in STEMS if n < len(w)}


@dataclass
class ToxicityModel:
    """``emit`` has a weight for each lexicon entry and, first, one for all other words."""

    lexicon: Lexicon
    emit: np.ndarray  # log-weight of the toxic state per word number
    move: np.ndarray  # log-weight of going from one state to the next
    document: np.ndarray = field(default_factory=lambda: np.array([-3.0, 0.0, 0.0]))

    def __post_init__(self):
        step = np.exp(self.move)
        plain = step * np.array([1.0, np.exp(self.emit[0])])  # one step onto a word outside the lexicon
        values, vectors = np.linalg.eig(plain)
        order = np.argsort(-np.abs(values))
        self._ratio = float((values[order[1]] / values[order[0]]).real)
        inverse = np.linalg.inv(vectors)
        self._lasting, self._fading = (np.outer(vectors[:, i], inverse[i]).real for i in order)
        self._step = step

    def stretches(self, lengths: np.ndarray) -> np.ndarray:
        """The matrices of stretches of plain words, up to a factor."""
        return self._lasting + self._fading * (self._ratio ** lengths.astype(float))[:, None, None]

    def marginals(self, numbers: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
        """Probability of the toxic state at each lexicon word of a text of ``length`` words."""
        gaps = self.stretches(np.diff(at, prepend=-1, append=length) - 1)
        weight = np.exp(self.emit[numbers])
        into = gaps[:-1] @ self._step  # from one lexicon word to the next, before its own weight
        forward, state = np.empty((len(at), 2)), np.array([1.0, 0.0])
        for i in range(len(at)):
            state = state @ into[i]
            state[1] *= weight[i]
            state = forward[i] = state / state.sum()
        backward, state = np.empty((len(at), 2)), gaps[-1].sum(axis=1)
        for i in range(len(at) - 1, -1, -1):
            backward[i] = state = state / state.sum()
            if i:
                state = into[i] @ (state * (1.0, weight[i]))
        both = forward * backward
        return both[:, 1] / both.sum(axis=1)

    def tag(self, text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
        """Word count, positions of lexicon words, and their marginals."""
        found, heads, cut = words(text or ""), self.lexicon.heads, STEMS[0]
        hits = [(i, n) for i, w in enumerate(found) if w[:cut] in heads and (n := self.lexicon.number(w))]
        if not hits:
            return len(found), np.empty(0, int), np.empty(0)
        at, numbers = (np.array(x) for x in zip(*hits, strict=True))
        return len(found), np.array(at), self.marginals(numbers, at, len(found))

    def analyse(self, text: str | None) -> tuple:
        _, at, marginals = self.tag(text)
        score = float(sigmoid(np.array([1.0, *summary(marginals)]) @ self.document))
        spans = []
        if len(worst := np.flatnonzero(marginals >= 0.5)):
            starts, ends = word_bounds(text)
            spans = [{"start": int(starts[at[i]]), "end": int(ends[at[i]]), "marginal": float(marginals[i])} for i in worst]
        return score, float(marginals.sum()), spans


def summary(marginals: np.ndarray) -> tuple[float, float]:
    """Expected number of toxic words (as a logarithm) and the surest of them."""
    return float(np.log1p(marginals.sum())), float(marginals.max(initial=0.0))


def fit_chain(numbers: np.ndarray, tags: np.ndarray, counts: np.ndarray, size: int, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Likeliest weights for labelled stretches (rows), each seen ``counts`` times."""
    share = counts / counts.sum()
    seen = np.zeros(size)
    np.add.at(seen, numbers, share[:, None] * tags)
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (tags[:, :-1], tags[:, 1:]), share[:, None])
    length = numbers.shape[1]

    def gradient(w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        step = np.exp(w["move"])
        weight = np.stack([np.ones(numbers.shape), np.exp(w["emit"][numbers])], axis=2)
        ahead, behind = [weight[:, 0]], [np.ones((len(numbers), 2))]
        for t in range(1, length):
            ahead.append((ahead[-1] @ step) * weight[:, t])
            behind.insert(0, (behind[0] * weight[:, length - t]) @ step.T)
        total = ahead[-1].sum(axis=1)
        toxic = np.stack([a[:, 1] * b[:, 1] / total for a, b in zip(ahead, behind, strict=True)], axis=1)
        expected = np.zeros(size)
        np.add.at(expected, numbers, share[:, None] * toxic)
        both = sum(
            np.einsum("n,ni,ij,nj->ij", share / total, ahead[t - 1], step, behind[t] * weight[:, t]) for t in range(1, length)
        )
        return {"emit": expected - seen + 1e-5 * w["emit"], "move": both - pairs + 1e-5 * w["move"]}

    start = {"emit": np.zeros(size), "move": np.zeros((2, 2))}
    start["emit"][0] = -2.0
    fitted = descend(gradient, start, steps, 0.1)
    return fitted["emit"], fitted["move"]


def toxic_lexicon(sample: DataFrame, evidence: float) -> Lexicon:
    """All entries whose documents are toxic far beyond chance, however rare each entry is.

    ``evidence`` is the least log-likelihood ratio of an entry.  Near copies count once, so
    that the words of a much copied document prove nothing.  Of entries where one begins the
    other only the stronger stays, of equals the longer.
    """
    groups = near_copy_groups(sample, id_col="doc").select("doc", "component_id")
    first = materialize(sample.join(groups.where("doc = component_id").select("doc"), "doc", "left_semi"), "distinct-labelled")
    entries = [StructField("entries", ArrayType(BinaryType())), StructField("toxic", LongType())]
    toxic_rows = {r.label: r["n"] for r in first.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = toxic_rows.get(1, 0), toxic_rows.get(0, 0)
    if not toxic or not clean:
        return Lexicon([])
    held = [
        per_text(first.where(F.col("label") == y), entries, lambda y=y: lambda texts: [(list(beginnings(t)), y) for t in texts], "doc")
        for y in (0, 1)
    ]
    a, b = F.col("a"), F.col("n") - F.col("a")
    part = lambda count, share: F.when(count > 0, count * F.log(count / (F.col("n") * share))).otherwise(0.0)
    ratio = 2 * (part(a, toxic / (toxic + clean)) + part(b, clean / (toxic + clean)))
    ranked = (
        held[0].unionByName(held[1])
        .select(F.explode("entries").alias("entry"), "toxic")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("a"), F.count(F.lit(1)).alias("n"))
        .where((a / toxic > b / clean) & (ratio >= evidence))
        .orderBy(ratio.desc(), F.octet_length("entry").desc(), "entry")
    )
    chosen: dict[bytes, None] = {}
    begun: set[bytes] = set()  # every beginning of a chosen entry
    for entry in (bytes(r.entry) for r in ranked.collect()):
        heads = [entry[:n] for n in range(1, len(entry) + 1)]
        if entry not in begun and not any(h in chosen for h in heads):
            chosen[entry] = None
            begun.update(heads)
    return Lexicon(list(chosen))


def stretches(text: str, toxic: int, lexicon: Lexicon) -> list[tuple[list[int], list[int]]]:
    """Word numbers and tags around every lexicon word; one plain stretch if there is none."""
    numbers = [0] * REACH + [lexicon.number(w) for w in words(text)] + [0] * REACH
    at = [i for i, n in enumerate(numbers) if n] or [REACH]
    cut = [(numbers[i - REACH : i + REACH + 1] + [0])[: 2 * REACH + 1] for i in at]
    return [(part, [int(bool(toxic and n)) for n in part]) for part in cut]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    most: int = 5000,
    evidence: float = 30.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Learn from at most ``most`` labelled documents (1: toxic, 0: clean).

    Without toxic examples the lexicon is empty and every text gets the same low score.
    """
    sample = materialize(labelled_texts(docs, labels, label, most, id_col, text_col), "labelled")
    lexicon = toxic_lexicon(sample, evidence)
    if not lexicon:
        return ToxicityModel(lexicon, np.array([-3.0]), np.zeros((2, 2)))
    part = StructType([StructField("numbers", ArrayType(IntegerType())), StructField("tags", ArrayType(IntegerType()))])

    def cut(toxic: int):
        rows = lambda texts: [([dict(zip(("numbers", "tags"), s, strict=True)) for s in stretches(t, toxic, lexicon)],) for t in texts]
        return per_text(sample.where(F.col("label") == toxic), [StructField("parts", ArrayType(part))], lambda: rows, "doc", "text")

    seen = cut(1).unionByName(cut(0)).select(F.explode("parts").alias("part")).groupBy("part").count().collect()
    grid = lambda name: np.array([r.part[name] for r in seen])
    emit, move = fit_chain(grid("numbers"), grid("tags"), np.array([float(r["count"]) for r in seen]), len(lexicon) + 1)
    model = ToxicityModel(lexicon, emit, move)
    fields = [StructField("total", DoubleType()), StructField("surest", DoubleType())]
    measured = per_text(sample, fields, lambda: lambda texts: [summary(model.tag(t)[2]) for t in texts], "doc", "text")
    rows = measured.join(sample.select("doc", "label"), "doc").collect()
    x = np.array([(1.0, r.total, r.surest) for r in rows])
    y = np.array([float(r.label) for r in rows])
    slope = lambda w: {"document": x.T @ (sigmoid(x @ w["document"]) - y) / len(y) + 1e-4 * w["document"] * (0, 1, 1)}
    model.document = descend(slope, {"document": np.array([-2.0, 1.0, 1.0])}, 500, 0.05)["document"]
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``score`` from 0 to 1, expected number of ``toxic_words``, and their ``spans``.

    Spans are characters of the whole text, ends exclusive, of words that are toxic with a
    probability of one half or more.  Null and empty texts get the score of a clean text.
    """
    return per_text(docs, FIELDS, lambda: lambda texts: [model.analyse(t) for t in texts], id_col, text_col)
