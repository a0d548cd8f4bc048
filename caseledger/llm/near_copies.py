"""Near-duplicate texts by MinHash bands, odd sketches and exact confirmation.

Each text is the set of its distinct word shingles.  Texts with equal sets form one class,
and only the class's smallest id goes on.  Its MinHash samples serve twice: bands of them
give buckets where similar sets meet, and all of them are folded into a bitmap by parity.
The exclusive or of two such bitmaps counts the samples that differ, which estimates high
similarities closely.

Texts that share buckets, directly or through others, form a candidate group.  It is worked
through in tiles of bounded size, where the sketches pick the pairs worth confirming and the
full sets confirm them:

1. Every text meets the smallest id it shares a bucket with.  This joins most groups of
   copies with one comparison a text, whatever their size.
2. In candidate groups that still fall into several parts, all pairs are compared but those
   within one part.  Blocks of the largest part never meet each other.

Pairs known to be connected are skipped, so only links that join two parts leave a task, and
no link between parts is lost.

A pair at exactly the least similarity misses all its buckets with a probability of
(1 - 0.8**6)**36, about 2 in 100,000; a sketch hides a true link only beyond five standard
deviations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from caseledger.llm.texts import per_text
from caseledger.operators.graph import component_stars
from caseledger.session import materialize

BANDS, ROWS = 36, 6
SAMPLES = BANDS * ROWS
BITS = 1024  # of a sketch
BLOCK_VALUES = 1_000_000  # shingles in one block of a candidate group
SALTS = 8
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_FACTORS = np.random.default_rng(20).integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.arange(SAMPLES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; of all words if there are fewer."""
    found = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not found:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    run = np.zeros(max(1, len(one) - size + 1), np.uint64)
    for i in range(min(size, len(one))):
        run = mixed(run + one[i : i + len(run)])
    return np.unique(run)


def samples(values: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``SAMPLES`` hash functions."""
    low = np.full(SAMPLES, np.iinfo(np.uint64).max)
    for i in range(0, len(values), 512):
        low = np.minimum(low, (values[i : i + 512, None] * _FACTORS).min(axis=0))
    return low


def sketch(low: np.ndarray) -> np.ndarray:
    """Each bit tells whether an odd number of samples falls on it."""
    return np.packbits((np.bincount((mixed(low ^ _PLACES) % np.uint64(BITS)).astype(int), minlength=BITS) & 1).astype(np.uint8))


def signature(text: str | None, size: int) -> tuple:
    values = shingles(text, size)
    if not len(values):
        return 0, None, []
    bands = samples(values).reshape(BANDS, ROWS) * _FACTORS[:ROWS]
    buckets = mixed(mixed(bands).sum(axis=1) + _PLACES[:BANDS])
    return len(values), xxhash.xxh3_128_digest(values.tobytes()), buckets.view(np.int64).tolist()


def differing(sketches: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Estimated share of samples in which each sketched set differs from one of them."""
    odd = np.bitwise_count(sketches ^ one).sum(axis=1) / BITS
    return -BITS / 4 * np.log(np.maximum(1 - 2 * odd, 1e-3)) / SAMPLES


def join_parts(
    ids: np.ndarray, sides: np.ndarray, parts: np.ndarray, sets: list[np.ndarray], percent: int
) -> list[tuple[int, int]]:
    """Links that connect the texts of a tile as far as similar pairs do.

    Texts of equal ``parts`` are connected already.  With two blocks (``sides`` 0 and 1) only
    pairs across them count; with one, all pairs.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum([0, *sizes[:-1]])
    values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    sketches = np.stack([sketch(samples(s)) for s in sets]).view(np.uint64)
    # Five standard deviations of the estimate beyond the largest difference allowed.
    allowed = 1 - percent / 100
    bound = allowed + 5 * np.sqrt((allowed * (1 - allowed) + 0.05) / SAMPLES)
    part, links, marked = np.unique(parts, return_inverse=True)[1], [], np.zeros(len(values), bool)
    across = bool(sides.min() != sides.max())
    for i in range(len(ids)):
        open_pairs = part != part[i]
        if across:
            open_pairs &= sides != sides[i]
        open_pairs = np.flatnonzero(open_pairs)
        near = open_pairs[differing(sketches[open_pairs], sketches[i]) <= bound]
        near = near[np.minimum(sizes[near], sizes[i]) * 100 >= percent * np.maximum(sizes[near], sizes[i])]
        if not len(near):
            continue
        own = numbers[starts[i] : starts[i] + sizes[i]]
        marked[own] = True
        shared = np.array([np.count_nonzero(marked[numbers[starts[j] : starts[j] + sizes[j]]]) for j in near])
        marked[own] = False
        for j in near[100 * shared >= percent * (sizes[near] + sizes[i] - shared)]:
            if part[j] != part[i]:
                links.append((int(ids[i]), int(ids[j])))
                part[part == part[j]] = part[i]
    return links


def confirm(tile: pa.Table, percent: int) -> pa.Table:
    sets = [np.frombuffer(x, np.uint64) for x in tile["values"].to_pylist()]
    links = join_parts(*(tile[c].to_numpy() for c in ("id", "side", "part")), sets, percent)
    columns = zip(*links, strict=True) if links else ([], [])
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["src", "dst"])


def blocks_of(values: Column) -> Column:
    """How many blocks hold texts with so many shingles; none for null."""
    return F.coalesce(F.ceil(values / BLOCK_VALUES), F.lit(0)).cast("int")


def block_numbers(count: Column | int, first: Column | int = 0) -> Column:
    """Each of ``count`` block numbers from ``first`` on, as an array; empty without any."""
    count, first = (F.lit(x) if isinstance(x, int) else x for x in (count, first))
    return F.when(count > 0, F.sequence(first, first + count - 1)).otherwise(F.array().cast("array<int>"))


def beside_lowest(lowest: DataFrame, sizes: DataFrame) -> DataFrame:
    """Tiles in which each text (``src``) meets the smallest id it shares a bucket with (``dst``).

    A text that very many others point to is repeated in several tiles.
    """
    met = lowest.join(sizes.withColumnRenamed("id", "src"), "src")
    blocks = met.groupBy("dst").agg(blocks_of(F.sum("n_shingles")).alias("blocks"))
    spread = F.pmod(F.xxhash64("src"), F.col("blocks")).cast("int")
    own = met.join(blocks, "dst").select(F.col("src").alias("id"), F.col("dst").alias("group"), spread.alias("a"), F.lit(1).alias("side"))
    shared = blocks.select(F.col("dst").alias("id"), F.col("dst").alias("group"), F.explode(block_numbers(F.col("blocks"))).alias("a"), F.lit(0).alias("side"))
    return own.unionByName(shared).select("id", "group", "a", F.lit(0).alias("b"), "side", F.col("id").alias("part"))


def between_parts(grouped: DataFrame) -> DataFrame:
    """Tiles that bring together all texts of a candidate group but those of one ``part``.

    Texts outside the largest part fill the first blocks and meet every block; texts of the
    largest part meet only those.  A group that fits one block is a single tile.
    """
    parts = grouped.groupBy("group", "part").agg(F.sum("n_shingles").alias("n"))
    groups = parts.groupBy("group").agg(
        F.max_by("part", F.struct("n", "part")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("parts")
    )
    one = F.col("n") <= BLOCK_VALUES
    open_groups = groups.where("parts > 1").select(
        "group",
        F.when(~one, F.col("main")).alias("main"),
        F.when(one, 1).otherwise(blocks_of(F.col("n") - F.col("most"))).alias("loose_blocks"),
        F.when(one, 0).otherwise(blocks_of(F.col("most"))).alias("main_blocks"),
    )
    loose, in_main = F.col("loose_blocks"), F.coalesce(F.col("part") == F.col("main"), F.lit(False))
    within = lambda n: F.pmod(F.xxhash64("id"), F.greatest(n, F.lit(1))).cast("int")
    block = F.when(in_main, loose + within(F.col("main_blocks"))).otherwise(within(loose))
    others = block_numbers(F.when(in_main, loose).otherwise(loose + F.col("main_blocks")))
    placed = grouped.join(open_groups, "group").select("id", "group", "part", block.alias("block"), F.explode(others).alias("other"))
    return placed.select(
        "id",
        "group",
        F.least("block", "other").alias("a"),
        F.greatest("block", "other").alias("b"),
        (F.col("block") > F.col("other")).cast("int").alias("side"),
        "part",
    )


def near_copy_groups(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: id, ``n_shingles`` and ``component_id``, the smallest id it is linked to.

    Two texts are linked where 100 times their common shingles reach ``percent`` times all
    their shingles; links join into components.  Texts without words have no shingles and no
    links.  Rows without an id get no component.  Ids are whole numbers; rows that repeat an
    id count as one text each, all of which are compared, but share its component.
    """
    fields = [StructField("n_shingles", LongType()), StructField("same", BinaryType()), StructField("buckets", ArrayType(LongType()))]
    signed = materialize(
        per_text(docs, fields, lambda: lambda texts: [signature(t, size) for t in texts], id_col, text_col)
        .withColumnRenamed(id_col, "id"),
        "signatures",
    )
    known = signed.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0)).select(F.col("id").cast("long"), "same", "buckets", "n_shingles")

    # Equal sets: link each to the smallest id of its class, in several tasks where it is large.
    classes = known.groupBy("same").agg(F.min("id").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1")
    salted = classes.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    by_salt = known.select("id", "same", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int").alias("salt"))
    copies = materialize(
        by_salt.join(salted, ["same", "salt"]).where(F.col("id") != F.col("low")).select(F.col("id").alias("src"), F.col("low").alias("dst"), "same"),
        "copies",
    )
    # An id may have other texts besides the copy, so only the copied set leaves the search.
    firsts = known.join(copies.select(F.col("src").alias("id"), "same"), ["id", "same"], "left_anti")
    sizes = known.groupBy("id").agg(F.sum("n_shingles").alias("n_shingles"))

    # Texts that share a bucket, each with the smallest id of the bucket.
    met = firsts.select("id", F.explode("buckets").alias("bucket"))
    lowest = met.groupBy("bucket").agg(F.min("id").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = materialize(
        met.join(lowest, "bucket").where(F.col("id") != F.col("low")).select(F.col("id").alias("src"), F.col("low").alias("dst")).distinct(),
        "shared-buckets",
    )

    texts = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col))

    def confirmed(placed: DataFrame, name: str) -> DataFrame:
        """The links (``src``, ``dst``) found in tiles of texts."""
        placed = materialize(placed.withColumnRenamed("id", id_col), f"{name}-tiles")
        needed = texts.join(placed.select(id_col).distinct(), id_col, "left_semi")
        sets = per_text(needed, [StructField("values", BinaryType())], lambda: lambda found: [(shingles(t, size).tobytes(),) for t in found], id_col, text_col)
        tiles = sets.join(placed, id_col).withColumnRenamed(id_col, "id")
        found = tiles.groupBy("group", "a", "b").applyInArrow(lambda tile: confirm(tile, percent), "src long, dst long")
        return materialize(found, f"{name}-links")

    near = component_stars(confirmed(beside_lowest(shared.groupBy("src").agg(F.min("dst").alias("dst")), sizes), "lowest"))

    stars = component_stars(shared).select(F.col("src").alias("id"), F.col("dst").alias("group"))
    grouped = stars.unionByName(stars.select(F.col("group").alias("id"), "group").distinct()).join(sizes, "id")
    grouped = grouped.join(near.select(F.col("src").alias("id"), F.col("dst").alias("part")), "id", "left")
    links = confirmed(between_parts(grouped.withColumn("part", F.coalesce("part", "id"))), "remaining")

    found = component_stars(near.unionByName(links).unionByName(copies.select("src", "dst"))).select(F.col("src").alias("id"), F.col("dst").alias("low"))
    labelled = signed.join(found, "id", "left")
    return labelled.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("low", F.col("id").cast("long")).alias("component_id"))
