"""The versioned table store: newest committed version wins, partitions merge."""

import os

from pyspark.sql import functions as F

from caseledger.sources.storage import TableStore
from caseledger.streaming.ingest import KeyedWinners


def test_newest_committed_version_is_read(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write(spark.createDataFrame([(1,)], "x int"), "t")
    store.write(spark.createDataFrame([(2,)], "x int"), "t")
    # A folder left by a writer that died before committing is ignored.
    os.makedirs(tmp_path / "store" / "t" / "v000099-deadbeef")
    assert [r.x for r in store.read("t").collect()] == [2]


def test_partition_versions_rewrite_only_touched_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    schema = "m string, v int"
    store.write_parts(spark.createDataFrame([("a", 1), ("b", 1)], schema), "p", "m")
    store.write_parts(spark.createDataFrame([("b", 2)], schema), "p", "m")
    got = sorted(tuple(r) for r in store.read_parts("p", schema).collect())
    assert got == [("a", 1), ("b", 2)]
    only_a = store.read_parts("p", schema, ["a"]).collect()
    assert [tuple(r) for r in only_a] == [("a", 1)]


def test_stream_versions_are_replaced_on_replay(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write_version(spark.createDataFrame([(1,)], "x int"), "s", 1)
    store.write_version(spark.createDataFrame([(1,), (1,)], "x int").where(F.lit(False)), "s", 2)
    store.write_version(spark.createDataFrame([(3,)], "x int"), "s", 2)
    assert sorted(r.x for r in store.read_all_versions("s").collect()) == [1, 3]
    assert store.latest_before("s", 2) == 1


def test_versions_beyond_six_digits_are_read(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    for number in (999_999, 1_000_000):
        store.write_version(spark.createDataFrame([(number,)], "x int"), "s", number)
    assert store.committed_versions("s") == [999_999, 1_000_000]
    assert sorted(r.x for r in store.read_all_versions("s").collect()) == [999_999, 1_000_000]


def test_the_last_attempt_at_a_version_counts(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    for attempt in range(4):
        store.write(spark.createDataFrame([(attempt,)], "x int"), "t", 7)
        assert store.read("t").first().x == attempt


def test_recording_a_batch_of_winners_again_changes_nothing(spark, tmp_path):
    winners = KeyedWinners(TableStore(spark, str(tmp_path / "store")), "changes", ["k"], ["at"])
    schema = "k string, at int, v string"
    batches = [[("a", 3, "x"), ("b", 1, "y")], [("a", 2, "z"), ("a", 9, "w")], [("c", None, "u")]]
    for number in range(len(batches)):
        # The state store hands over the best of all rows so far, for the keys of this batch.
        seen = spark.createDataFrame(sum(batches[: number + 1], []), schema).where(F.col("k").isin([r[0] for r in batches[number]]))
        for _ in range(2):
            winners.record(winners.best_of(seen), number)
            current = sorted(tuple(r) for r in winners.current().select("k", "v").collect())
            assert current == [[("a", "x"), ("b", "y")], [("a", "z"), ("b", "y")], [("a", "z"), ("b", "y"), ("c", "u")]][number]
