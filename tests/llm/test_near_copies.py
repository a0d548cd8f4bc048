"""Near-copy groups against all pairs of exact sets."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseledger.llm import near_copies, queries
from caseledger.llm.near_copies import near_copy_groups

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text, size):
    found = [w for w in (text or "").translate(LOW).replace("\x0b", " ").replace("\x0c", " ").replace("\n", " ").replace("\r", " ").replace("\t", " ").split(" ") if w]
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def components(texts, size, percent=80):
    sets = {d: shingle_set(t, size) for d, t in sorted(texts.items())}
    low = {d: d for d in sets}

    def top(d):
        while low[d] != d:
            d = low[d]
        return d

    ids = [d for d in sets if sets[d]]
    for i, a in enumerate(ids):
        for b in ids[:i]:
            x, y = sets[a], sets[b]
            if min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= percent * (len(x) + len(y) - both):
                    p, q = sorted((top(a), top(b)))
                    low[q] = p
    return {d: (len(s), top(d)) for d, s in sets.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_groups_match_all_pairs(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.near_copies(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == components(texts, 2)
    assert len(rows) == len(texts) and all(r.kept == (r.doc_id == r.component_id) for r in rows)


@pytest.mark.parametrize("block", [1_000_000, 3000])
def test_large_groups_are_linked_across_blocks(spark, block, monkeypatch):
    # Made-up texts: copies of one text with more and more words replaced.
    monkeypatch.setattr(near_copies, "BLOCK_VALUES", block)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for i in range(150):
        words = list(base)
        for at in rng.sample(range(120), rng.randrange(9)):
            words[at] = f"x{rng.randrange(10**6)}"
        texts[i * 3] = " ".join(words)
    texts |= {1: None, 2: "", 4: "One", 5: " one\n", 7: "one two", 8: "ONE\ttwo", 10: "é " * 50_000, 11: texts[0]}
    docs = spark.createDataFrame([(d, t, "x") for d, t in texts.items()], "doc_id long, text string, same string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(docs, size=2).collect()}
    assert got == components(texts, 2)
    assert len({c for _, c in got.values()}) > 5
    assert near_copy_groups(docs.limit(0)).count() == 0


def test_blocks_of_the_largest_part_never_meet(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_VALUES", 100)
    part = F.when(F.col("id") < 950, 0).otherwise(F.col("id"))
    grouped = spark.range(1000).select("id", F.lit(0).alias("group"), part.cast("long").alias("part"), F.lit(1).alias("n_shingles"))
    tiles = {}
    for r in near_copies.between_parts(grouped).collect():
        tiles.setdefault((r.a, r.b), {})[r.id] = r.side
    assert len(tiles) == 11
    met = {(i, j) for (a, b), t in tiles.items() for i in t if i >= 950 for j in t if a == b or t[i] != t[j]}
    assert met >= {(i, j) for i in range(950, 1000) for j in range(1000)}


def test_rows_without_or_with_repeated_ids(spark):
    docs = spark.createDataFrame([(3, "a b c"), (3, "a b c"), (None, "a b c"), (1, "A B C")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_copy_groups(docs).collect())
    assert got == [(0, 0), (1, 1), (3, 1), (3, 1)]


def test_every_text_of_a_repeated_id_is_compared(spark):
    # Made-up texts: id 5 copies id 1 and also has a text of its own, which id 7 nearly repeats.
    one, other = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = [(1, one), (5, one), (5, other), (7, f"{other} more"), (8, "something else entirely")]
    got = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (5, 1), (5, 1), (7, 1), (8, 8)]


def test_sketches_estimate_high_similarities():
    rng = np.random.default_rng(5)
    for shared in (300, 360, 390):
        values = rng.integers(0, 2**63, 800 - shared, dtype=np.uint64)
        one, two = values[:400], values[400 - shared :]
        sketches = np.stack([near_copies.sketch(near_copies.samples(s)) for s in (one, two)]).view(np.uint64)
        real = 1 - shared / (800 - shared)
        assert near_copies.differing(sketches[:1], sketches[1])[0] == pytest.approx(real, abs=5 * (real / 216) ** 0.5 + 0.02)
