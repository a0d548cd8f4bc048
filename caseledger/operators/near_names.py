"""Pairs of names that lie a few typing errors apart, without comparing all pairs.

Two names within ``n`` errors become equal when up to ``n`` letters are deleted from each.
So every name is indexed under all texts that deletions leave of it, and only names that
share such a text are compared.  A name of 20 letters has about 200 of them for two errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.functions.text import fold_case_rtrim


def one_letter_less(text: Column) -> Column:
    """The text without its first letter, without its second, and so on."""
    n = F.char_length(text)
    places = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, n)))


def letters_deleted(text: Column, errors: int) -> Column:
    """All texts left when up to ``errors`` letters are deleted."""
    found = [F.array(text)]
    for _ in range(errors):
        found.append(F.array_distinct(F.flatten(F.transform(found[-1], one_letter_less))))
    return F.array_distinct(F.concat(*found))


def names_within(left: DataFrame, right: DataFrame, errors: int = 2) -> DataFrame:
    """``left_name``, ``right_name`` and their ``distance`` for all pairs at most ``errors`` apart.

    Both inputs have one column ``name`` of distinct names.  An error is one letter inserted,
    deleted or replaced; case and trailing spaces are ignored.
    """
    longest = right.agg(F.max(F.char_length(fold_case_rtrim("name")))).first()[0] or 0

    def indexed(names: DataFrame, side: str) -> DataFrame:
        folded = fold_case_rtrim("name")
        possible = names.where(F.char_length(folded) <= longest + errors)
        keys = F.transform(letters_deleted(folded, errors), lambda t: F.xxhash64(t))
        return possible.select(F.col("name").alias(f"{side}_name"), F.explode(keys).alias("key"))

    distance = F.levenshtein(fold_case_rtrim("left_name"), fold_case_rtrim("right_name"), errors)
    # An index is hundreds of times larger than its names, by whose size the planner would broadcast it.
    met = indexed(left, "left").hint("merge").join(indexed(right, "right"), "key").withColumn("distance", distance)
    return met.where("distance >= 0").select("left_name", "right_name", "distance").distinct()
