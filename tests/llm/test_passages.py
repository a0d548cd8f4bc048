import hashlib
import os
import random
import re

import pyarrow.parquet as pq
import pytest

from caseledger.llm import passages
from caseledger.llm.queries import repeated_passage_removal

SCHEMA = "doc_id long, text string, doc string, version int, spans string, n_words string"
SIZE = 13


def expected(rows) -> list[tuple]:
    """Every window of every document looked up in one table of first holders."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    windows = lambda words: [tuple(words[k : k + SIZE]) for k in range(len(words) - SIZE + 1)]
    first = {}
    for i, words in split:
        if i is not None:
            for w in windows(words):
                first[w] = min(first.get(w, i), i)
    result = []
    for i, words in split:
        gone = {k + j for k, w in enumerate(windows(words)) if i is not None and first[w] < i for j in range(SIZE)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        result.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(result, key=str)


def check(spark, folder, rows):
    got = repeated_passage_removal(spark, str(folder)).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got], key=str) == expected(rows)
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    for r in got:
        for s in r.spans or []:
            assert s.source < r.doc_id and s.end - s.start >= SIZE
            if len(texts) == len(rows):
                found = " ".join(texts[r.doc_id][s.start : s.end])
                assert f" {found} " in f" {' '.join(texts[s.source])} "


def stored(spark, tmp_path, rows):
    made = [(i, t, "own", 1, "own", "own") for i, t in rows]
    spark.createDataFrame(made, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    check(spark, tmp_path, rows)


def shuffled_texts(seed: int, n: int) -> list[tuple[int, str]]:
    """Texts over few words, with pieces of other texts, some of them with a word changed."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        words = [rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3) if texts else 0):
            other = rng.choice(texts)
            a = rng.randint(0, len(other))
            piece = other[a : a + rng.randint(5, 40)]
            if piece and rng.random() < 0.4:
                piece = piece[:]
                piece[rng.randrange(len(piece))] = "changed"
            at = rng.randint(0, len(words))
            words = words[:at] + piece + words[at:]
        texts.append(words)
    ids = rng.sample(range(-5, 10 * n), n)
    return [(i, rng.choice([" ", "\n", "\t "]).join(words)) for i, words in zip(ids, texts)]


@pytest.mark.parametrize("block", [1_000_000, 300])
def test_equals_every_window_compared(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(passages, "BLOCK_WINDOWS", block)
    stored(spark, tmp_path, shuffled_texts(block, 250))


def test_odd_rows(spark, tmp_path):
    common = " ".join(f"w{k}" for k in range(30))
    rows = [(5, common), (5, common), (5, f"new {common}"), (None, common), (9, None), (10, ""), (11, " \n"), (12, "short text")]
    rows += [(13, f"{common} tail é"), (14, f"{common.upper()}"), (20, "same " * 50_000), (21, "same " * 13), (3, "same " * 12)]
    stored(spark, tmp_path, rows)


def test_one_passage_in_most_documents(spark, tmp_path):
    """The first holder lacks a word in the middle, so that the others must find each other."""
    passage = [f"p{k}" for k in range(40)]
    rows = [(0, " ".join(passage[:20] + passage[21:]))]
    stored(spark, tmp_path, rows + [(i, f"{i} a{i} " + " ".join(passage) + f" b{i} c{i}") for i in range(1, 120)])


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert repeated_passage_removal(spark, str(tmp_path)).collect() == []


def test_given_documents(spark, sf0001):
    found = pq.read_table(os.path.join(sf0001, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    check(spark, sf0001, [(r["doc_id"], r["text"]) for r in found])
