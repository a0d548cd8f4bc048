"""Removal of passages that earlier documents hold, by relative Lempel-Ziv parsing.

A window is a run of ``size`` words.  The smallest hash among its word groups is its anchor,
so equal windows have equal anchors, and neighbouring windows mostly share one.  The document
with the smallest id that holds an anchor is the reference for all windows of that anchor.

1. One aggregation finds the reference of each anchor that several documents hold.
2. Each document's runs of windows go to the index of their reference.  The indexes lie in
   blocks of bounded size; one that very many documents ask for is repeated in several blocks.
3. There each run is parsed greedily into factors that stand in the reference as they are.
   Factors of at least one window are repeated passages.
4. At the boundaries between factors stand windows that the reference lacks, though another
   document may hold them.  One aggregation over these windows alone finds out.

Each step reads all documents and works alike at every size.  Words and windows are compared
by 64-bit hashes, and only within one reference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from caseledger.llm.near_copies import mixed
from caseledger.llm.texts import per_text
from caseledger.session import materialize

GROUP = 4  # words hashed together for an anchor
BLOCK_WINDOWS = 1_000_000  # compared in one task at a time
RUN = "doc long, version long, first long, copies int, start long, windows binary"
FOUND = "doc long, version long, first long, start long, end long, window long"


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs, in which order counts."""
    return mixed(left * np.uint64(0x9E3779B97F4A7C15) + right)


def hashed_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` word hashes, put together from runs of 1, 2, 4, ... words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    run, length, part, width = None, 0, words, 1
    while True:
        if size & width:
            piece = part[length : length + n]
            run = piece if run is None else joined(run, piece)
            length += width
        if length == size:
            return run
        part = joined(part[:-width], part[width:])
        width *= 2


def word_hashes(text: str | None) -> np.ndarray:
    found = (text or "").encode("utf-8", "replace").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def window_anchors(words: np.ndarray, size: int) -> np.ndarray:
    """The anchor of every window; none for shorter texts."""
    group = min(GROUP, size)
    if len(words) < size:
        return np.empty(0, np.int64)
    low = hashed_runs(words, group)
    n = len(words) - size + 1
    # The smallest of each window's groups, from the smallest of 1, 2, 4, ... neighbours.
    wide, left = 1, size - group + 1
    while wide * 2 <= left:
        low = np.minimum(low[:-wide], low[wide:])
        wide *= 2
    return np.minimum(low[:n], low[left - wide : left - wide + n]).view(np.int64)


def held_anchors(texts: DataFrame, size: int) -> DataFrame:
    """``doc``, ``version``, each ``anchor`` of the text, and the number ``n`` of its windows."""

    def counted(text: str | None) -> tuple:
        anchors, n = np.unique(window_anchors(word_hashes(text), size), return_counts=True)
        return anchors.tolist(), n.tolist()

    fields = [StructField(c, ArrayType(LongType())) for c in ("anchor", "n")]
    held = per_text(texts.select(F.struct("doc", "version").alias("key"), "text"), fields, lambda: lambda found: [counted(t) for t in found], "key")
    return held.select("key.*", F.explode(F.arrays_zip("anchor", "n")).alias("held")).select("doc", "version", "held.*")


def runs_by_reference(texts: DataFrame, size: int) -> DataFrame:
    """The windows of each text as runs that have one reference; ``texts`` has ``anchors`` with theirs."""
    schema = to_arrow_schema(StructType.fromDDL(RUN))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, version, text, anchors in zip(*(batch.column(i) for i in range(4)), strict=True):
                known, first, copies = (anchors.values.field(i).to_numpy() for i in range(3))
                order = np.argsort(known)
                words = word_hashes(text.as_py())
                windows, own = hashed_runs(words, size), window_anchors(words, size)
                place = order[np.minimum(np.searchsorted(known, own, sorter=order), len(known) - 1)]
                shared = known[place] == own
                breaks = np.flatnonzero(np.diff(first[place]) | np.diff(shared)) + 1
                for a, b in zip([0, *breaks], [*breaks, len(own)], strict=True):
                    if shared[a]:
                        at = place[a]
                        rows.append((doc.as_py(), version.as_py(), int(first[at]), int(copies[at]), int(a), windows[a:b].tobytes()))
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return texts.select("doc", "version", "text", "anchors").mapInArrow(run, RUN)


def factors(block: pa.Table, size: int) -> pa.Table:
    """Factors of the block's runs in their references, and the windows that these lack.

    A factor has no ``window``.
    """
    doc, version, first, start = (block[c].to_numpy() for c in ("doc", "version", "first", "start"))
    runs = [np.frombuffer(w, np.uint64) for w in block["windows"].to_pylist()]
    lengths = np.array([len(r) for r in runs])
    row = np.repeat(np.arange(len(runs)), lengths)
    windows = np.concatenate(runs)
    at = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keys = mixed(windows ^ mixed(first.astype(np.uint64))[row])  # equal only within one reference
    known = doc[row] == first[row]
    order = np.argsort(keys[known], kind="stable")
    reference, places = keys[known][order], at[known][order]
    row, at, keys, windows = (x[~known] for x in (row, at, keys, windows))
    place = np.minimum(np.searchsorted(reference, keys), max(len(reference) - 1, 0))
    hit = reference[place] == keys if len(reference) else np.zeros(len(keys), bool)
    source = np.where(hit, places[place], -1) if len(reference) else np.full(len(keys), -1)
    # A factor goes on while the next window follows in the reference too.
    goes_on = hit[1:] & hit[:-1] & (row[1:] == row[:-1]) & (source[1:] == source[:-1] + 1)
    begin = np.flatnonzero(np.concatenate((np.ones(min(len(row), 1), bool), ~goes_on)))
    end = np.append(begin[1:], len(row)).astype(int) - 1 if len(begin) else begin
    return pa.table(
        {
            "doc": doc[row[begin]],
            "version": version[row[begin]],
            "first": first[row[begin]],
            "start": at[begin],
            "end": at[end] + size,
            "window": pa.array(windows[begin].view(np.int64), mask=hit[begin]),
        }
    )


def repeated_spans(texts: DataFrame, size: int) -> DataFrame:
    """``doc``, ``version`` and ``spans``: word ranges that stand in the document ``source``, whose id is smaller."""
    held = held_anchors(texts, size)
    shared = held.groupBy("anchor").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.sum("n").alias("n")).where("first < last")
    shared = materialize(shared.drop("last"), "shared-anchors")
    crowds = shared.groupBy("first").agg(F.ceil(F.sum("n") / BLOCK_WINDOWS).cast("int").alias("copies"))
    known = held.select("doc", "version", "anchor").join(shared.join(crowds, "first").select("anchor", "first", "copies"), "anchor")
    anchors = known.groupBy("doc", "version").agg(F.collect_set(F.struct("anchor", "first", "copies")).alias("anchors"))

    blocks = 1 + (shared.agg(F.sum("n")).first()[0] or 0) // BLOCK_WINDOWS
    own = F.col("doc") == F.col("first")
    # The reference itself goes to each of its copies, any other document to one.
    copy = F.when(own, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array(F.pmod(F.xxhash64("doc"), "copies").cast("int")))
    runs = runs_by_reference(texts.join(anchors, ["doc", "version"]), size).withColumn("copy", F.explode(copy))
    placed = runs.withColumn("block", F.pmod(F.xxhash64("first", "copy"), F.lit(blocks)))
    found = materialize(placed.groupBy("block").applyInArrow(lambda block: factors(block, size), FOUND), "factors")

    lacking = found.where(F.col("window").isNotNull())
    lowest = lacking.groupBy("first", "window").agg(F.min("doc").alias("source"), F.max("doc").alias("last")).where("source < last").drop("last")
    elsewhere = lacking.join(lowest, ["first", "window"]).where("doc > source")
    spans = found.where(F.col("window").isNull()).withColumnRenamed("first", "source").select("doc", "version", "start", "end", "source")
    spans = spans.unionByName(elsewhere.select(spans.columns))
    return materialize(spans.groupBy("doc", "version").agg(F.collect_set(F.struct("start", "end", "source")).alias("spans")), "repeated-spans")


def drop_repeated_passages(docs: DataFrame, size: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_words``, ``n_removed``, ``spans`` and the ``text`` of the words kept, joined by spaces.

    A word goes where a run of ``size`` words around it also stands in a document with a
    smaller id, whatever is removed there.  ``spans`` are such runs in words, ends exclusive,
    each with the smaller id as ``source``; they may overlap.  Words end at ASCII white space.
    Null, empty and shorter texts lose nothing.  Rows that share an id are not compared with
    each other, and rows without an id with none.  Ids are whole numbers.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))  # keeps apart different texts under one id
    spans = repeated_spans(texts.where(F.col("doc").isNotNull() & F.col("text").isNotNull()).drop("id"), size)
    joined = texts.join(spans, ["doc", "version"], "left").select("id", "text", "spans")
    schema = StructType([joined.schema["id"], *StructType.fromDDL("n_words long, n_removed long, text string"), joined.schema["spans"]])
    arrow = to_arrow_schema(schema)

    def kept(text: str | None, spans: pa.Scalar) -> tuple[int, int, str]:
        words = (text or "").encode("utf-8", "replace").split()
        if not spans.is_valid:
            return len(words), 0, b" ".join(words).decode()
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, spans.values.field(0).to_numpy(), 1)
        np.add.at(change, spans.values.field(1).to_numpy(), -1)
        stay = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        return len(words), len(words) - len(stay), b" ".join([words[i] for i in stay]).decode()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                columns = zip(*(kept(t.as_py(), s) for t, s in zip(batch.column(1), batch.column(2), strict=True)), strict=True)
                arrays = [pa.array(c, f.type) for c, f in zip(columns, list(arrow)[1:4], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *arrays, batch.column(2)], schema=arrow)

    return joined.mapInArrow(cut, schema).withColumnRenamed("id", id_col)
