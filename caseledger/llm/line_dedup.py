"""Removal of lines that many documents share.

Every line is normalised (ASCII white space stripped, ASCII letters lower-cased) and
hashed to 128 bits.  One aggregation counts the distinct documents of each hash; lines of
frequent hashes go from every document except the one with the largest id, and each text
is put together again from its remaining lines by their positions.

Only hashes, ids and positions of long enough lines are shuffled for counting; a text
moves once, to meet the positions it loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\f\r"
SALTS = 8


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; texts that are wholly ASCII take the fast built-in."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER)
    )


def line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def drop_shared_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with shared lines removed from the text, plus ``n_lines`` and ``n_dropped``.

    A line goes when its key has at least ``min_chars`` characters and occurs in at least
    ``min_docs`` documents, unless this is the document with the largest id holding it.
    A null or empty text is one empty line.  Rows without an id lose nothing and do not
    count as documents; rows sharing an id count as one document.  All other columns stay
    as they are, whatever their names.
    """
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
    version = F.xxhash64(F.col(text_col))  # keeps apart different texts under one id
    keyed = (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("doc"), version.alias("version"), F.posexplode(lines).alias("pos", "line"))
        .select("doc", "version", "pos", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    shared = (
        keyed.groupBy("h1", "h2")
        .agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("keeper"))
        .where(F.col("docs") >= min_docs)
        .select("h1", "h2", "keeper")
    )
    # A line of very many documents is met in SALTS tasks, whose rows Spark may split further.
    salted = keyed.withColumn("salt", F.pmod(F.xxhash64("doc"), F.lit(SALTS)).cast("int"))
    lost = (
        salted.join(shared.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), ["h1", "h2", "salt"])
        .where(F.col("doc") != F.col("keeper"))
        .groupBy("doc", "version")
        .agg(F.collect_set("pos").alias("lost"))
    )
    row, gone = F.struct(*[F.col(c) for c in docs.columns]).alias("row"), F.coalesce("lost", F.array().cast("array<int>"))
    joined = docs.select(row, F.col(id_col).alias("doc"), version.alias("version")).join(lost, ["doc", "version"], "left")
    text = F.coalesce(F.col(f"row.`{text_col}`"), F.lit(""))
    parts = joined.select("row", F.split(text, "\n", -1).alias("lines"), gone.alias("gone"))
    # Without lost lines the text stays untouched; else positions are taken away as a set.
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    kept = F.when(F.size("gone") == 0, F.col(f"row.`{text_col}`")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    )
    added = {"n_lines": F.size("lines").cast("bigint"), "n_dropped": F.size("gone").cast("bigint")}
    columns = [kept.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in added]
    return parts.select(*columns, *[e.alias(n) for n, e in added.items()])
