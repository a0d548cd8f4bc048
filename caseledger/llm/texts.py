"""Shared helpers: running a function over whole texts in tasks, and splitting words."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

BATCH_CHARS = 8_000_000  # texts handed to one call of an analysis together

# ASCII letters lower-cased; every other ASCII character but digits becomes a space.
# Bytes from 128 on belong to non-ASCII characters, which all count as word characters.
_FOLD = bytes(
    b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)


def folded(text: str) -> bytes:
    """The UTF-8 text with ASCII letters lower-cased and separators as spaces, byte for byte."""
    return text.encode("utf-8", "replace").translate(_FOLD)


def words(text: str) -> list[bytes]:
    """Runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return folded(text).split()


def word_bounds(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word of ``words(text)``, in characters of ``text``."""
    flat = np.frombuffer(folded(text), np.uint8)
    inside = np.concatenate(([False], flat != 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    # Every character has exactly one byte that does not continue another.
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    chars = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    return chars[edges[::2]], chars[edges[1::2]]


def per_text(
    docs: DataFrame,
    fields: Sequence[StructField],
    prepare: Callable[[], Callable[[list[str | None]], list[tuple]]],
    id_col: str | None = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: its id and the ``fields`` an analysis gives for its text.

    Without an id column the whole row is carried along, as a struct named ``row``, so that
    rows can be judged without joining them again.

    ``prepare`` runs once per task and returns the analysis, which takes a list of whole
    texts and returns one tuple for each.  Only the two named columns are read, so other
    columns may have any name.
    """
    carried = F.col(id_col) if id_col else F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    within = None if id_col or docs.schema[text_col].dataType != StringType() else docs.columns.index(text_col)
    # A text that travels with its row is not sent a second time.
    source = docs.select(carried, *([F.col(text_col).cast("string")] if within is None else []))
    schema = StructType([source.schema[0], *fields])
    arrow = to_arrow_schema(schema)

    def run(batches):
        analyse = prepare()
        for batch in batches:
            ids = batch.column(0)
            texts = batch.column(1) if within is None else ids.field(within)
            lengths = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            start = 0
            while start < len(texts):
                reached = (lengths[start - 1] if start else 0) + BATCH_CHARS
                stop = max(start + 1, int(np.searchsorted(lengths, reached, "right")))
                rows = analyse(texts.slice(start, stop - start).to_pylist())
                columns = zip(*rows, strict=True)
                arrays = [pa.array(c, f.type) for c, f in zip(columns, list(arrow)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([ids.slice(start, stop - start), *arrays], schema=arrow)
                start = stop

    return source.mapInArrow(run, schema)
