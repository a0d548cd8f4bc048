"""Detection of benchmark passages in training texts.

Test items are cut into windows of consecutive normalised words.  One Aho-Corasick
automaton holds all windows and reads each normalised text once; where a window ends, its
words are marked and mapped back to character offsets of the original text.

The items form a query set: they reach the tasks in blocks of about ``block_chars``
characters, one automaton per block, which takes about 200 MB when full.  A block's hits are
written before the next block is read, so memory stays bounded for item sets of any size.
Benchmarks usually fit one block.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache, reduce
from itertools import repeat

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from caseledger.llm.texts import per_text, word_bounds, words
from caseledger.session import materialize

SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
FIELDS = [
    StructField("n_words", LongType()),
    StructField("items", ArrayType(StringType())),
    StructField("hit_words", ArrayType(SPAN)),
    StructField("spans", ArrayType(SPAN)),
]


class Windows:
    """An automaton over whole words that holds every window of the items.

    A window is ``size`` consecutive words of an item, or all its words if it has fewer.
    """

    def __init__(self, items: Iterable[tuple[str | None, str]], size: int):
        self.numbers: dict[bytes, int] = {}
        self.found = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        number = lambda word: self.numbers.setdefault(word, len(self.numbers) + 1)
        for item, text in items:
            known = tuple(map(number, words(text)))
            n = min(size, len(known))
            own = n, () if item is None else (item,)
            for i in range(len(known) - n + 1 if known else 0):
                window = known[i : i + n]
                before = self.found.get(window, None)
                same = before is None or set(own[1]) <= set(before[1])
                self.found.add_word(window, before if before and same else own if same else (n, (*before[1], *own[1])))
        if len(self.found):
            self.found.make_automaton()

    def find(self, text: str | None) -> tuple:
        """Word count, items found, runs of hit words and their character spans."""
        known = tuple(map(self.numbers.get, found := words(text or ""), repeat(0)))
        hits = list(self.found.iter(known)) if known and len(self.found) else []
        if not hits:
            return len(found), [], [], []
        ends = np.array([end + 1 for end, _ in hits])
        change = np.zeros(len(found) + 1, np.int64)
        np.add.at(change, ends - [n for _, (n, _) in hits], 1)
        np.add.at(change, ends, -1)
        inside = np.concatenate(([False], np.cumsum(change)[:-1] > 0, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        runs = [(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        starts, stops = word_bounds(text)
        as_span = lambda a, b: {"start": int(a), "end": int(b)}
        return (
            len(found),
            sorted({item for _, (_, ids) in hits for item in ids}),
            [as_span(a, b) for a, b in runs],
            [as_span(starts[a], stops[b - 1]) for a, b in runs],
        )


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = 10,
    block_chars: int = 3_000_000,
    id_col: str | None = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Per document: ``n_words``, ``items`` found, and where their words stand.

    ``hit_words`` are runs of word positions and ``spans`` the same runs in characters of
    the original text, ends exclusive.  A window is ``size`` consecutive words of an item,
    or all its words if it has fewer.  Null and empty texts have no words and no hits; items
    without words are ignored, and those without an id mark words but are not listed in
    ``items``; repeated items count once.  Each row is judged on its own, whatever its id.
    Without an id column the whole row comes back as ``row``.
    """
    items = benchmark.where(F.col(item_text).isNotNull()).select(
        F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")
    ).distinct()
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars

    def search(texts: DataFrame, block: int, key: str | None, column: str) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        part = tuple((r.item, r.text) for r in rows)
        return per_text(texts, FIELDS, lambda: _finder(part, size), key, column)

    if blocks == 1:
        return search(docs, 0, id_col, text_col)
    # Stored, since a row must keep its number in every job that reads it.
    carried = F.struct(*[F.col(c) for c in ([id_col, text_col] if id_col else docs.columns)]).alias("row")
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("key"), carried), "numbered-rows")
    texts = rows.select("key", F.col("row")[text_col].alias("text"))
    # The first block also gives the word counts of rows without hits.
    wanted = lambda block: F.lit(block == 0) | (F.size("hit_words") > 0)
    parts = [materialize(search(texts, block, "key", "text").where(wanted(block)), "benchmark-hits") for block in range(blocks)]
    gathered = lambda c: F.flatten(F.collect_list(c))
    found = reduce(DataFrame.unionByName, parts).groupBy("key").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(gathered("items"))).alias("items"),
        _joined(gathered(F.arrays_zip("hit_words", "spans"))).alias("runs"),
    )
    row = F.col("row")[id_col].alias(id_col) if id_col else F.col("row")
    return rows.join(found, "key").select(row, "n_words", "items", "runs.hit_words", "runs.spans")


@F.udf(StructType(FIELDS[2:]))
def _joined(runs):
    """Runs of hit words and their spans, where those that overlap or touch become one."""
    joined: list[list[list[int]]] = []
    for hit, span in sorted(runs):
        if joined and hit[0] <= joined[-1][0][1]:
            for last, new in zip(joined[-1], (hit, span), strict=True):
                last[1] = max(last[1], new[1])
        else:
            joined.append([list(hit), list(span)])
    return [hit for hit, _ in joined], [span for _, span in joined]


def covered(runs: Column) -> Column:
    """How many positions sorted, possibly overlapping runs cover."""
    zero = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))

    def add(state, run):
        new = F.greatest(F.lit(0).cast("bigint"), run["end"] - F.greatest(run["start"], state["end"]))
        return F.struct(F.greatest(state["end"], run["end"]).alias("end"), (state["n"] + new).alias("n"))

    return F.aggregate(runs, zero, add, lambda state: state["n"])


@lru_cache(maxsize=1)
def _windows(items: tuple[tuple[str | None, str], ...], size: int) -> Windows:
    return Windows(items, size)


def _finder(items: tuple[tuple[str | None, str], ...], size: int):
    built = _windows(items, size)
    return lambda texts: [built.find(t) for t in texts]
