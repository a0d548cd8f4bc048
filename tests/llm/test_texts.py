"""Text operators against brute force on made-up rows and on whole documents."""

import hashlib
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from caseledger.llm import queries
from caseledger.llm.decontaminate import benchmark_hits
from caseledger.llm.licenses import PHRASES, TEMPLATES, compiled, license_notices, scan
from caseledger.llm.line_dedup import drop_shared_lines
from caseledger.llm.personal_data import find, personal_spans
from caseledger.llm.texts import words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SHARED = "A line that many documents share"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tokens(text):
    return WORD.findall((text or "").translate(LOW))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_shared_lines_match_brute_force(spark, folder, texts):
    key = lambda line: line.strip("\x20\t\n\x0b\x0c\r").translate(LOW)
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    rows = queries.shared_line_removal(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        lines = (texts[row.doc_id] or "").split("\n")
        gone = lambda k: len(k) >= 20 and len(holders[k]) >= 3 and max(holders[k]) != row.doc_id
        kept = [x for x in lines if not gone(key(x))]
        assert (row.n_lines, row.n_dropped, row.kept_sha256) == (len(lines), len(lines) - len(kept), sha("\n".join(kept)))


def test_benchmark_overlap_matches_brute_force(spark, folder, texts):
    owners = defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        found = tokens(item.text)
        for i in range(max(1, len(found) - 9) if found else 0):
            owners[tuple(found[i : i + 10])].add(str(item.item_id))
    sizes = {len(w) for w in owners}
    hits = 0
    for row in queries.benchmark_overlap(spark, folder).collect():
        found, covered, items = tokens(texts[row.doc_id]), set(), set()
        for n in sizes:
            for i in range(len(found) - n + 1):
                if ids := owners.get(tuple(found[i : i + n])):
                    covered.update(range(i, i + n))
                    items |= ids
        assert (row.n_words, row.n_hit, row.n_items) == (len(found), len(covered), len(items))
        assert row.items_sha256 == sha(",".join(sorted(items))) and row.contaminated == bool(covered)
        inside = [w for s in row.spans for w in tokens(texts[row.doc_id][s.start : s.end])]
        assert inside == [found[i] for i in sorted(covered)]
        hits += bool(covered)
    assert hits > 0


def test_license_places_match_brute_force(spark, folder, texts):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    seen = set()
    for row in queries.license_labels(spark, folder).collect():
        found = tokens(texts[row.doc_id])
        places = [
            (i, label)
            for phrase, label in phrases.items()
            for i in range(len(found))
            if found[i : i + len(phrase.split())] == phrase.split()
        ]
        at = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(found),
            len(places),
            min(at, default=None),
            max(at, default=None),
        )
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""}
        seen |= set(row.labels.split(","))
    assert {"apache-2.0-notice", "gpl-notice", "cc-by-nc", "mit-notice"} <= seen


def test_personal_data_matches_plain_patterns(spark, folder, texts):
    def checked(kind, match):
        digits = re.sub("[^0-9]", "", match[0])
        if kind == "ip":
            return all(int(p) <= 255 for p in match[0].split("."))
        if kind == "card":
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for row in queries.personal_data_spans(spark, folder).collect():
        spans = [
            f"{k}:{m.start()}:{m.end()}" for k, p in patterns.items() for m in re.finditer(p, texts[row.doc_id] or "") if checked(k, m)
        ]
        assert row.base_sha256 == sha(",".join(spans)) and set(spans) <= set(row.spans.split(",")) | {""}
        assert row.n_email == sum(s.startswith("email") for s in spans)
        assert row.n_secret == row.spans.count("secret:")


def test_disguised_personal_data_maps_back_to_source():
    # Addresses and numbers below are made up for this test.
    cases = {
        "write to jane.roe [at] mail [dot] example [dot] com soon": ("email", "jane.roe [at] mail [dot] example [dot] com"),
        "write jane at example dot com": ("email", "jane at example dot com"),
        "écrire à jаne@example.com": ("email", "jаne@example.com"),
        "call +1 five five five zero one two three four now": ("phone", "+1 five five five zero one two three four"),
        "call +1 five five five 867 5309 now": ("phone", "+1 five five five 867 5309"),
        "call +1 (five five five) one two three four now": ("phone", "+1 (five five five) one two three four"),
        "call +one (555) eight six seven-5309 now": ("phone", "+one (555) eight six seven-5309"),
        "card four one one one 1111 one one 11 1111": ("card", "four one one one 1111 one one 11 1111"),
        "host 10 dot 20 dot 30 dot 40 is down": ("ip", "10 dot 20 dot 30 dot 40"),
        "to ja\u200bne@exam\u00adple.com now": ("email", "ja\u200bne@exam\u00adple.com"),
        "to 𝐣𝐚𝐧𝐞@𝚎𝚡𝚊𝚖𝚙𝚕𝚎.com now": ("email", "𝐣𝐚𝐧𝐞@𝚎𝚡𝚊𝚖𝚙𝚕𝚎.com"),
        "to jane&#64;example&period;com now": ("email", "jane&#64;example&period;com"),
        "call +٤٤ ٢٠ ٧٩٤٦ ٠٠٠٠ now": ("phone", "+٤٤ ٢٠ ٧٩٤٦ ٠٠٠٠"),
        "call plus one five five five, zero one two three four": ("phone", "plus one five five five, zero one two three four"),
    }
    for text, (kind, part) in cases.items():
        hidden = [s for s in find(text) if s["disguised"]]
        assert [(s["kind"], text[s["start"] : s["end"]]) for s in hidden] == [(kind, part)], text
    for clean in ["we met at noon (at last)", "one two many", "one of 3 (two) left", "+1 one two", "meet me at example.com", "the dot is red", "", None]:
        assert find(clean) == []
    assert find("a" * 200_000 + "1" * 200_000) == []
    assert find("one " + "- " * 200_000 + "of two") == []
    # Characters that don't show change nothing in what is found as written.
    assert [s["disguised"] for s in find("\u200bjane@example.com\u200b, a\u00adb")] == [False]


def test_secrets_are_found_where_a_text_assigns_them():
    # All values below are made up for this test.
    key = "-----BEGIN RSA PRIVATE KEY-----\nMIIBmadeup+made/up==\n-----END RSA PRIVATE KEY-----"
    cases = {
        'TOKEN = "2abc3ff29d0e11aa"': "2abc3ff29d0e11aa",
        "{'api_key': 'made-up-value'}": "made-up-value",
        "export SECRET_KEY_BASE=0a1b2c3d4e5f": "0a1b2c3d4e5f",
        "Password: hunter2hunter2 for all": "hunter2hunter2",
        f"keep {key} safe": key,
    }
    for text, value in cases.items():
        assert [(s["kind"], text[s["start"] : s["end"]]) for s in find(text)] == [("secret", value)], text
    clean = ["token = next(tokens)", "token = items[12345]", "The password: never write it down", "secret: 12345678", 'the token "abcdefgh1"', "token = read_line2(source)"]
    for text in [*clean, "token = " + "a" * 200_000, "token" * 40_000, "token=" * 40_000]:
        assert find(text) == [], text[:40]


ODD = "doc_id long, text string, n_words string, n_lines int, spans int"


def test_operators_define_odd_rows(spark):
    rows = [
        (1, None, "x", 1, 1),
        (2, "", None, None, None),
        (3, SHARED, "x", 1, 1),
        (3, SHARED, "x", 1, 1),
        (4, f"  {SHARED.upper()}\t\nown", "x", 1, 1),
        (5, f"{SHARED}\r\n{SHARED}", "x", 1, 1),
        (None, SHARED, "x", 1, 1),
        (6, "word " * 100_000, "x", 1, 1),
    ]
    docs = spark.createDataFrame(rows, ODD)
    kept = drop_shared_lines(docs).orderBy("doc_id").collect()
    by_id = defaultdict(list)
    for r in kept:
        by_id[r.doc_id].append((r.text, r.n_lines, r.n_dropped))
    assert by_id[1] == [(None, 1, 0)] and by_id[2] == [("", 1, 0)]
    assert by_id[3] == [("", 1, 1)] * 2 and by_id[4] == [("own", 2, 1)]
    assert by_id[5] == [(f"{SHARED}\r\n{SHARED}", 2, 0)] and by_id[None] == [(SHARED, 1, 0)]
    # Two documents are too few, however often the line stands in them.
    assert all(r.n_dropped == 0 for r in drop_shared_lines(docs.where("doc_id in (3, 5)")).collect())
    items = spark.createDataFrame([(1, "many documents share"), (None, "own"), (2, None), (2, "")], "item_id int, text string")
    whole = benchmark_hits(docs, items).collect()
    found = {(r.doc_id, tuple(r["items"])) for r in whole}
    assert found == {(1, ()), (2, ()), (3, ("1",)), (4, ("1",)), (5, ("1",)), (None, ("1",)), (6, ())}
    in_blocks = benchmark_hits(docs, items, block_chars=8)
    assert {(r.doc_id, tuple(r["items"])) for r in in_blocks.collect()} == found
    assert sorted(map(str, in_blocks.collect())) == sorted(map(str, whole))
    for operator in (license_notices, personal_spans):
        assert operator(docs).count() == len(rows) and operator(docs.limit(0)).count() == 0
    assert drop_shared_lines(docs.limit(0)).count() == 0 and benchmark_hits(docs, items.limit(0)).count() == len(rows)


@pytest.mark.parametrize("id_col", ["doc_id", None])
def test_benchmark_blocks_judge_each_row_alone(spark, id_col):
    # Made-up rows: repeated ids, rows without an id, repeated rows, and passages that touch.
    rows = [(None, "a b c d"), (None, "none"), (1, "x a b, c d y"), (1, "e f"), (1, "e f"), (2, "no item"), (2, "a b g h c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b"), (2, "c d"), (None, "g h"), (3, "b, c"), (None, "e f")], "item_id int, text string")
    one, many = (sorted(map(str, benchmark_hits(docs, items, block_chars=n, id_col=id_col).collect())) for n in (10**6, 3))
    assert one == many and len(one) == len(rows)
    hits = benchmark_hits(docs.where("text = 'e f'"), items).collect()
    assert [(r["items"], [tuple(s) for s in r.spans]) for r in hits] == [([], [(0, 3)])] * 2


def test_license_templates_need_their_mandatory_wording(spark):
    rows = [
        (1, "Licensed under the GNU General Public License, version 3."),
        (2, "licensed under the terms of the general public license"),
        (3, "Licensed under the very General Public License"),
        (4, "Released under the MIT License. Licensed under CC BY 4.0"),
        (5, "Apache License"),
    ]
    found = license_notices(spark.createDataFrame(rows, "doc_id int, text string")).select(
        "doc_id", F.array_distinct(F.transform("accepted", lambda a: a["label"])).alias("labels"), "score"
    )
    got = {r.doc_id: (sorted(r.labels), r.score) for r in found.collect()}
    assert got == {1: (["gpl-notice"], 1.0), 2: (["gpl-notice"], 1.0), 3: ([], 0.5), 4: (["cc-by", "mit-notice"], 1.0), 5: ([], 0.5)}


def test_whole_licenses_need_all_their_terms():
    automaton, phrases = compiled(tuple(TEMPLATES.items())), [(words(p), label) for p, label in PHRASES.items()]

    def judged(text):
        *_, accepted, score = scan(text, phrases, automaton)
        return {a["label"] for a in accepted}, score

    for label in ("mit", "isc", "bsd-2-clause", "bsd-3-clause", "gpl-3.0", "apache-2.0", "gpl-header", "lgpl-header", "apache-2.0-header"):
        text = re.sub("<<var;match=.https.*?>>|<<var;match=https.*?>>", "https", TEMPLATES[label])
        text = re.sub("<<var;match=[^>]*>>", "2", text).replace("<<var;max=", "the holders <<")
        text = re.sub("<<[^>]*>>", " ", text)
        assert label in judged(text)[0], label
        found = text.split()
        changed = " ".join([*found[:-12], "unless used for profit", *found[-12:]])  # a made-up term
        assert label not in judged(changed)[0], label
        if label in ("mit", "isc", "bsd-2-clause", "bsd-3-clause"):
            assert judged(text)[1] == 1.0 and judged(changed)[1] == 0.5
    header = "redistribute it and/or modify it under the terms of the GNU General Public License"
    assert judged(header) == ({"gpl-terms-notice"}, 1.0)
