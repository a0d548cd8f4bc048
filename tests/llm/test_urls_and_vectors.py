"""URL verdicts and nearest neighbours against brute force."""

import os
import re

import numpy as np
import pytest

from caseledger.llm import neighbours, queries
from caseledger.llm.url_rules import HOST_RULES, PATTERN_RULES, judge_urls

# Made-up addresses for odd cases.
URLS = [
    None,
    "",
    "no scheme/org/",
    "HTTP://WWW.Example.ORG/es/1?x#y",
    "http://example.org",
    "http://badexample.org/es/",
    "http://org/",
    "http://a.com/fr/x",
    "http://cheap-pills.example.net/en/1",
    "http://a.net/login.php?next=http://b.org/",
    "http://a.net/LOGIN.PHP",
    "http://ex\nample.org/en/12",
    "http://ÉX.example.org/en/2://x.com/de/",
]


def verdict(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    low = lambda s: "".join(c.lower() if "A" <= c <= "Z" else c for c in s)
    host, path = (low(found[1]), found[2]) if found else ("", "")
    fits = []
    for word, rule in HOST_RULES:
        h, _, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fits.append((len(rule), rule, word))
    if fits:
        return host, path, max(fits)[1], max(fits)[2]
    return host, path, None, "block" if any(re.search(r, host + low(path)) for _, r, _ in PATTERN_RULES) else "allow"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_url_verdicts_match_brute_force(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()}
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.url_verdicts(spark, folder).collect()}
    assert got == {k: verdict(u) for k, u in urls.items()}


def test_odd_urls(spark):
    rows = [(i % 10, u, "x", "x") for i, u in enumerate(URLS)] + [(None, URLS[3], "x", "x")] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    got = sorted(map(str, judge_urls(pages).collect()))
    assert len(got) == len(rows)
    want = sorted(str((i, *verdict(u))) for i, u, *_ in rows)
    assert sorted(str(tuple(r)) for r in judge_urls(pages).collect()) == want
    assert judge_urls(pages.limit(0)).count() == 0


def test_host_rules_with_hyphens_apply(spark):
    # Made-up addresses.
    urls = ["http://my-site.org/x", "http://www.My-Site.org", "http://my.site.org/", "http://site.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(pages, host_rules=[("block", "my-site.org/")], pattern_rules=[]).collect()
    assert {r.page_id: r.verdict for r in got} == {0: "block", 1: "allow", 2: "allow", 3: "allow"}


def brute(rows, k=5):
    """Nearest by cosine over valid (id, vector) rows, for ids divisible by 50."""
    good = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    out = {}
    for i, q in good:
        if i % 50 == 0:
            scores = [(-float((q * c).sum() / np.sqrt((q * q).sum() * (c * c).sum())), j) for j, c in good if j != i and len(c) == len(q)]
            out[i] = [(j, -s) for s, j in sorted((round(s, 12), j) for s, j in scores)[:k]]
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("tile", [2**20, 2**12])
def test_neighbours_match_brute_force(spark, name, tile, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_VALUES", tile)
    monkeypatch.setattr(neighbours, "QUERY_VALUES", tile // 8)
    monkeypatch.setattr(neighbours, "PRODUCTS", tile // 1024)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    want, got = brute(rows), {}
    for r in queries.nearest_embeddings(spark, folder).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.keys() == want.keys()
    for i in want:
        assert [v for v, _ in got[i]] == [v for v, _ in want[i]]
        assert [s for _, s in got[i]] == pytest.approx([s for _, s in want[i]], abs=1e-11)


def test_neighbours_of_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [1e-200, 1e-200]),
        (4, [0.0, 0.0]),
        (5, [inf, 1.0]),
        (6, [nan, 1.0]),
        (7, [None, 1.0]),
        (8, None),
        (9, []),
        (10, [1.0, 0.0, 0.0]),
        (50, [-1e200, 0.0]),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    asked = frame.where("vec_id % 50 = 0")
    got = {(r.query_id, r.rank): (r.vec_id, round(r.score, 9)) for r in neighbours.nearest(frame, asked).collect()}
    half = round(0.5**0.5, 9)
    assert got == {
        (0, 1): (1, 1.0),
        (0, 2): (2, 1.0),
        (0, 3): (3, half),
        (0, 4): (50, -1.0),
        (50, 1): (3, -half),
        (50, 2): (0, -1.0),
        (50, 3): (1, -1.0),
        (50, 4): (2, -1.0),
    }
    assert neighbours.nearest(frame.limit(0), asked).count() == 0 and neighbours.nearest(frame, asked.limit(0)).count() == 0


@pytest.mark.parametrize("tile", [2**20, 4])
def test_neighbours_of_repeated_ids(spark, tile, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_VALUES", tile)
    monkeypatch.setattr(neighbours, "QUERY_VALUES", tile)
    at = lambda degrees: [float(np.cos(np.radians(degrees))), float(np.sin(np.radians(degrees)))]
    # Id 0 asks with two vectors; id 1 has a near and several farther ones.
    rows = [(0, at(0)), (0, at(0)), (0, at(90)), *[(1, at(d)) for d in (1, 1, 2, 3, 4, 5, 6)], *[(i, at(5 * i)) for i in range(2, 9)], (9, at(88)), (9, at(88))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(frame, frame.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in got] == [(1, 1), (2, 9), (3, 2), (4, 3), (5, 4)]
    assert [r.score for r in got] == pytest.approx([np.cos(np.radians(d)) for d in (1, 2, 10, 15, 20)])
