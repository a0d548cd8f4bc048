"""Classifiers by held-out accuracy, and parts of them against brute force."""

import itertools
import os

import numpy as np
import pytest

from caseledger.llm import queries
from caseledger.llm.quality import PASSAGE, fit_quality, passages, quality_scores, word_buckets
from caseledger.llm.toxicity import Lexicon, ToxicityModel, fit_toxicity, toxicity_scores

ROWS = "doc_id long, text string, score string, label int"
LABELS = "doc_id long, quality int, toxic int"


def area(scores: np.ndarray, labels: np.ndarray) -> float:
    good, bad = scores[labels == 1], scores[labels == 0]
    return float((good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2)


@pytest.mark.parametrize(("report", "label", "least"), [(queries.quality, "quality", 0.97), (queries.toxicity, "toxic", 0.9)])
def test_held_out_documents_are_ranked_well(spark, report, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = report(spark, folder).where("held_out").select("doc_id", "score", "predicted")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(f"{label} is not null")
    rows = scores.join(labels, "doc_id").collect()
    wanted = np.array([r[label] for r in rows])
    assert area(np.array([r.score for r in rows]), wanted) >= least
    assert (np.array([r.predicted for r in rows]) == wanted).mean() >= 0.94


def test_marginals_equal_the_sum_over_all_taggings():
    model = ToxicityModel(Lexicon([b"evil.", b"wors"]), np.array([-1.0, 2.0, 1.0]), np.array([[0.3, -0.2], [0.1, 0.6]]))
    text = "Evil and worse, a very evil ending worsens"
    numbers = [1, 0, 2, 0, 0, 1, 0, 2]
    total, toxic = 0.0, np.zeros(len(numbers))
    for tags in itertools.product((0, 1), repeat=len(numbers)):
        # Every text starts from the clean state.
        steps = sum(model.move[a, b] for a, b in zip((0, *tags), tags))
        weight = np.exp(steps + sum(model.emit[n] for n, t in zip(numbers, tags, strict=True) if t))
        total += weight
        toxic += weight * np.array(tags)
    length, at, marginals = model.tag(text)
    assert length == len(numbers) and at.tolist() == [0, 2, 5, 7]
    assert marginals == pytest.approx((toxic / total)[at])


@pytest.mark.parametrize("insult", ["Grumbo", "Zug"])
def test_toxic_words_are_found_where_they_stand(spark, insult):
    # Made-up texts: every toxic one holds an invented insult.
    rows = [(i, f"plain words number {i} é " + (f"such {insult}! " if i % 4 == 0 else "") + "end", "x", 1) for i in range(200)]
    docs = spark.createDataFrame(rows, ROWS)
    labels = spark.createDataFrame([(i, None, int(i % 4 == 0)) for i in range(200)] + [(7, None, None)], LABELS)
    model = fit_toxicity(docs, labels)
    odd = spark.createDataFrame([(1, None, "", 1), (1, "", "", 1), (None, f"ça: {insult.upper()}", "", 1), (2, "fine " * 90_000, "", 1)], ROWS)
    got = sorted((r.score > 0.5, [(s.start, s.end) for s in r.spans]) for r in toxicity_scores(odd, model).collect())
    assert got == [(False, []), (False, []), (False, []), (True, [(4, 4 + len(insult))])]
    untrained = fit_toxicity(docs, labels.limit(0))
    assert all(r.score < 0.5 for r in toxicity_scores(odd, untrained).collect())
    assert toxicity_scores(odd.limit(0), model).count() == 0


def test_passages_cover_the_whole_text():
    assert len(passages("w " * (3 * PASSAGE + 1))) == 4
    assert passages(None).tolist() == passages(" \n").tolist() == [[0.0] * passages("x").shape[1]]


def test_one_poor_passage_is_noticed(spark):
    # Made-up texts: poor ones carry a stretch of symbols among ordinary words.
    plain = " ".join(f"word{i % 17} and" for i in range(150))
    rows = [(i, f"{plain} {i} " + ("$$$ %%% &&& " * 25 if i % 2 else "some more words here " * 10) + plain, "x", 1) for i in range(120)]
    docs = spark.createDataFrame(rows, ROWS)
    labels = spark.createDataFrame([(i, int(i % 2 == 0), None) for i in range(90)] + [(91, None, 0)], LABELS)
    scores = {r.doc_id: r.score for r in quality_scores(docs, fit_quality(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(90, 120))
    odd = spark.createDataFrame([(1, None, "", 1), (1, "", "", 1), (None, "x" * 300_000, "", 1)], ROWS)
    model = fit_quality(docs, labels.limit(0))
    assert [r.score for r in quality_scores(odd, model).collect()] == [0.5] * 3
    assert quality_scores(odd.limit(0), model).count() == 0


def test_wording_alone_tells_classes_apart_and_scores_equal_a_plain_loop(spark):
    # Made-up texts: both classes look alike, but half their words are from lists of their own.
    rng = np.random.default_rng(8)
    lists = [[f"{a}{b}{c}{d}" for b in "aeiou" for c in "klmnr" for d in "ao"] for a in "bdg"]
    texts = [" ".join(w for _ in range(60) for w in (rng.choice(lists[i % 2]), rng.choice(lists[2]))) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate([*texts, "", None])], ROWS)
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(300)], LABELS)
    model = fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality_scores(docs, model).collect()}
    assert area(np.array([scores[i] for i in range(300, 400)]), np.arange(300, 400) % 2) >= 0.9
    w = model.weights
    for i in (300, 301, 400, 401):
        text, hidden, pull = docs.where(f"doc_id = {i}").first().text, [], []
        buckets = word_buckets(text)
        for k, measures in enumerate(passages(text)):
            part = buckets[k * PASSAGE : (k + 1) * PASSAGE]
            words = sum(w["words"][b] for b in part) / max(1, len(part)) ** 0.5
            hidden.append(np.tanh((measures - model.mean) / model.spread @ w["encode"] + words + w["shift"]))
            gate = 1 / (1 + np.exp(-hidden[-1] @ w["gate"]))
            pull.append(np.exp((np.tanh(hidden[-1] @ w["signal"]) * gate) @ w["attend"]))
        pooled = sum(p * h for p, h in zip(pull, hidden, strict=True)) / sum(pull)
        assert scores[i] == pytest.approx(1 / (1 + np.exp(-pooled @ w["score"] - w["bias"][0])), abs=1e-5)


def test_documents_beyond_the_sample_s_passages_are_left_out(spark):
    docs = spark.createDataFrame([(1, "a " * (9 * PASSAGE), "x", 1), (2, "b", "x", 1), (3, "c", "x", 1)], ROWS)
    labels = spark.createDataFrame([(1, 1, None), (2, 0, None), (3, 0, None)], LABELS)
    scores = quality_scores(docs, fit_quality(docs, labels, most_passages=8)).collect()
    assert all(r.score < 0.5 for r in scores)


def test_many_rare_insults_are_all_learned(spark):
    # Made-up texts and insults: each insult stands in 25 of 1000 toxic texts.
    rng = np.random.default_rng(5)
    plain = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choice(plain, 12)) + (f" {'abcdefgh'[i % 8]}{'klmno'[i % 5]}zzu" if i < 1000 else "") for i in range(2000)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], ROWS)
    labels = spark.createDataFrame([(i, None, int(i < 1000)) for i in range(2000)], LABELS)
    scores = toxicity_scores(docs, fit_toxicity(docs, labels)).collect()
    assert sum(r.score >= 0.5 for r in scores if r.doc_id < 1000) >= 900
    assert sum(r.score >= 0.5 for r in scores if r.doc_id >= 1000) <= 10
