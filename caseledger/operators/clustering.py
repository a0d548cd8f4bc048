"""One stored copy of a table in which lookups by several keys all skip most files.

Each key's distinct values are cut into slices of equal size.  A row's slices, one per key, give
its cell, numbered by interleaving their bits; every file holds rows of one cell.  With four
slices a key, a lookup by any key meets about a quarter of the files.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.operators.ordering import with_positions

SLICE_BITS = 6  # 64 slices of each key at most
LEAST_BITS = 2
FILE_ROWS = 2_000_000
CELL = "cell"


def slice_of(df: DataFrame, key: Sequence[str]) -> Column:
    """Number of the slice that holds a row's key, from 0; also 0 where part of the key is null."""
    fields = [df.schema[c] for c in key]
    values = with_positions(df.select(*key).dropna().distinct(), [F.col(c) for c in key], "at")
    count = max(1, values.count())
    part = lambda at: F.floor(at * 2**SLICE_BITS / count)
    firsts = values.where((F.col("at") > 1) & (part(F.col("at") - 1) > part(F.col("at") - 2))).select(*key, part(F.col("at") - 1).cast("int").alias("slice")).orderBy("slice").collect()
    null = F.greatest(*[F.col(c).isNull() for c in key], F.lit(False))
    numbers = [0, *[r.slice for r in firsts]]
    bounds = [[F.lit(v).cast(f.dataType) for v, f in zip(r[:-1], fields, strict=True)] for r in firsts]

    def halved(low: int, high: int) -> Column:
        """The slice of a key known to reach between ``low`` and ``high`` bounds: few comparisons a row."""
        if low == high:
            return F.lit(numbers[low])
        middle = (low + high) // 2
        return F.when(_below(key, bounds[middle]), halved(low, middle)).otherwise(halved(middle + 1, high))

    return F.when(null, 0).otherwise(halved(0, len(firsts)))


def _below(key: Sequence[str], bound: Sequence[Column]) -> Column:
    """Whether the key comes before the bound; earlier parts count first."""
    first, *others = key
    less = F.col(first) < bound[0]
    return less | ((F.col(first) == bound[0]) & _below(others, bound[1:])) if others else less


def interleaved(widths: dict[str, int]) -> Column:
    """The first bits of all slice numbers in turn, as one number; ``widths`` says how many of each."""
    place, out = sum(widths.values()), F.lit(0).cast("long")
    for bit in range(SLICE_BITS):
        for c, width in widths.items():
            if bit < width:
                place -= 1
                out = out + F.shiftleft(F.shiftright(F.col(c), SLICE_BITS - 1 - bit).bitwiseAND(1).cast("long"), place)
    return out


def clustered_layout(df: DataFrame, keys: Sequence[Sequence[str]], path: str) -> None:
    """Write ``df`` so that lookups by each of ``keys`` skip most files, whatever their number."""
    bits = math.ceil(math.log2(max(1, df.count()) / FILE_ROWS) / len(keys))
    slices = {f"_slice{i}": slice_of(df, key) for i, key in enumerate(keys)}
    # Files know the range of each part of a key alone, so slices of several parts overlap at their ends.
    widths = {name: min(SLICE_BITS, max(LEAST_BITS, bits) + len(key) - 1) for name, key in zip(slices, keys, strict=True)}
    placed = df.withColumns(slices).withColumn(CELL, interleaved(widths))
    order = [F.col(CELL), interleaved(dict.fromkeys(slices, SLICE_BITS)), *[F.col(c) for c in df.columns]]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = placed.repartitionByRange(tasks, *order).sortWithinPartitions(*order).drop(*slices)
    laid_out.write.partitionBy(CELL).option("maxRecordsPerFile", FILE_ROWS).parquet(path)


def with_file_numbers(stored: DataFrame) -> DataFrame:
    """The rows of a clustered copy, each with ``file_nr``, the number of its file from 1."""
    tail = lambda path: "/".join(path.split("/")[-2:])
    names = sorted({tail(f) for f in stored.inputFiles()})
    numbers = stored.sparkSession.createDataFrame([(tail, i) for i, tail in enumerate(names, 1)], "file string, file_nr int")
    columns = [c for c in stored.columns if c != CELL]
    file = F.substring_index(F.col("_metadata.file_path"), "/", -2).alias("file")
    return stored.select(*columns, file).join(numbers, "file").select(*columns, "file_nr")
