"""The stages in their order: what goes, what stays, and that columns are kept."""

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stages_keep_columns_and_drop_only_what_they_name(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    poor = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 0").collect()}
    sizes = []
    for label, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, docs, folder), "test")
        assert kept.dtypes == docs.dtypes, label
        before, after = ({r.doc_id for r in df.select("doc_id").collect()} for df in (docs, kept))
        assert after <= before and kept.count() == len(after)
        if label == "quality classifier":
            assert len(after & poor) <= 0.05 * len(poor) and len(after) > 0.7 * len(before)
        if label == "line dedup":
            assert after == before
        docs, sizes = kept, [*sizes, len(after)]
    assert sizes[2] < sizes[1] and sizes[3] < sizes[2]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert encoded.where("exact").count() == sizes[-1]


def test_near_copies_without_or_with_repeated_ids(spark):
    # Made-up texts.
    one, other = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = [(None, "clean"), (None, one), (2, one), (2, one), (2, other), (3, f"{one} more"), (4, None), (4, None), (4, ""), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    want = [(None, "clean"), (None, one), (2, one), (2, other), (4, None), (4, ""), (5, None)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, want))


CLASHING = "n_lines int, n_dropped string, _row string, SCORE string, id long, row string, keep long, n_words int"


def odd_documents(spark, rows):
    """Documents with further columns named like those the operators add, in any case, and without n_chars."""
    own = (77, "own", "own", "own", 5, "own", 6, 7)
    return spark.createDataFrame([(i, t, *own) for i, t in rows], f"doc_id long, text string, {CLASHING}")


@pytest.mark.parametrize("number", range(4))
def test_a_stage_leaves_other_columns_alone(spark, sf0001, number):
    # Made-up texts; the good ones are taken from the labelled documents.
    good = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").where("length(text) > 400").limit(6).collect()]
    shared = "a line of well over twenty characters"
    rows = [(None, None), (None, ""), (1, None), (2, ""), (3, good[0]), (3, good[0]), (4, f"{good[1]}\n{shared}")]
    rows += [(5, f"{good[2]}\n{shared}"), (6, f"{good[3]}\n{shared}"), (None, f"{good[4]}\n{shared}"), (8, "word " * 60_000)]
    docs = odd_documents(spark, rows)
    kept = corpus_pipeline.STAGES[number][1](spark, docs, sf0001)
    assert kept.dtypes == docs.dtypes
    found = kept.collect()
    assert found and all(tuple(r)[2:] == (77, "own", "own", "own", 5, "own", 6, 7) for r in found)
    if number == 1:
        texts = [(r.doc_id, r.text) for r in found]
        assert len(found) == len(rows) and sum(shared in (t or "") for _, t in texts) == 2 and (1, None) in texts


def test_stages_take_empty_tables(spark, sf0001):
    docs = odd_documents(spark, [(1, "x")]).limit(0)
    for label, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0, label
