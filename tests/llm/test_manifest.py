import hashlib
import zlib

import pytest

from caseledger.llm.queries import manifest_proofs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, row int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over all nodes, and each node's siblings from its own level up."""
    found, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 8 * 8
            found[i] += nodes[first:place] + nodes[place + 1 : first + 8]
            at[i] = place // 8
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], found


def expected(rows) -> list[tuple]:
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault((row[2] is not None, (row[2] or "").encode()), []).append(row)
    climbed = [climb([leaf(r) for r in trees[t]]) for t in sorted(trees)]
    root, above = climb([subroot for subroot, _ in climbed])
    result = []
    for t, (subroot, inner), outer in zip(sorted(trees), climbed, above):
        for row, path in zip(trees[t], inner):
            chosen = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0
            changed = chosen and row[1] is not None and any("A" <= c <= "Z" for c in row[1])
            result.append((row[0], leaf(row), subroot, root, sha("".join(path + outer)), not changed))
    return result


def check(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest_proofs(spark, str(tmp_path)).collect()
    order = lambda r: tuple(str(x) for x in r)
    same = [(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got]
    assert sorted(same, key=order) == sorted(expected(rows), key=order)
    assert all(r.verified == (r.folded_root == r.root) for r in got)


def row(doc_id, text, lang):
    return (doc_id, text, lang, None if (doc_id or 0) % 5 == 0 else "web", len(text or ""), "own", 7)


def test_trees_of_all_sizes(spark, tmp_path):
    """One tree reaches over two stored levels; one has a single leaf, others a run or two."""
    rows = [row(i * 3, f"Text {i}", "en") for i in range(1100)]
    rows += [row(i, f"text {i}é", "de") for i in range(9)] + [row(5000 + i, "T", f"x{i}") for i in range(12)]
    check(spark, tmp_path, rows)


def test_nulls_repeats_and_long_texts(spark, tmp_path):
    rows = [row(None, "A", None), row(None, None, "en"), row(3, None, "en"), row(3, "B", "en"), row(3, "B", "en")]
    rows += [row(4, "", ""), row(6, "Word " * 60_000, "en"), row(7, "ÅÄÖ", None)]
    check(spark, tmp_path, rows)


@pytest.mark.parametrize("rows", [[], [row(1, "Only", "en")]])
def test_empty_table_and_single_row(spark, tmp_path, rows):
    if rows:
        check(spark, tmp_path, rows)
    else:
        spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
        assert manifest_proofs(spark, str(tmp_path)).collect() == []
