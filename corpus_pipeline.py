"""From raw documents to token ids for training: five stages, each over all the last one kept.

1. documents of poor quality go,
2. lines that many documents share go, but for one copy,
3. of each group of near copies one document stays,
4. documents with benchmark passages go,
5. texts become SentencePiece ids.

``run`` writes each stage's result as Parquet under the session's shared checkpoint folder
and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.llm.decontaminate import benchmark_hits
from caseledger.llm.labelled import held_out
from caseledger.llm.line_dedup import drop_shared_lines
from caseledger.llm.near_copies import near_copy_groups
from caseledger.llm.quality import fit_quality, quality_scores
from caseledger.llm.queries import piece_model, table
from caseledger.llm.subwords import encode_texts
from caseledger.session import materialize

LEAST_QUALITY = 0.3


def neutral(docs: DataFrame) -> DataFrame:
    """``docs`` with other columns than id and text named by position, so that none clashes with an operator's."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)])


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose quality score reaches ``LEAST_QUALITY``.

    Each row is judged by its own text: repeated rows stay or go together, rows without an id
    are judged like others, and null and empty texts get the score of a text without passages.
    """
    model = fit_quality(docs, table(spark, source_dir, "labels").where(~held_out()))
    return quality_scores(docs, model, id_col=None).where(F.col("score") >= LEAST_QUALITY).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without lines that at least three of them share; ``n_chars``, if there is one, follows.

    No row goes.  Null texts stay null, and rows without an id keep all their lines.  Rows that
    share an id count as one document.
    """
    plain = neutral(docs)
    kept = drop_shared_lines(plain).select(plain.columns).toDF(*docs.columns)
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and all without an id.

    Each row is compared by its own text, also where rows share an id: copies under one id
    leave one row, and its other texts are judged apart.  Texts without words are copies only
    where id and text repeat.
    """
    # Stored, since a row must keep its number in every job that reads it.
    rows = materialize(neutral(docs).withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    named = rows.where(F.col("doc_id").isNotNull())
    worded = F.col("n_shingles") > 0
    first = (
        near_copy_groups(named, id_col="_row")
        .join(named.select("_row", "doc_id", F.sha2("text", 256).alias("digest")), "_row")
        .groupBy(F.when(worded, F.col("component_id")), F.when(~worded, F.struct("doc_id", "digest")))
        .agg(F.min(F.struct("doc_id", "_row"))["_row"].alias("_row"))
    )
    kept = first.select("_row").unionByName(rows.where(F.col("doc_id").isNull()).select("_row"))
    return rows.join(kept, "_row", "left_semi").drop("_row").toDF(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item.

    Each row is judged by its own text, whatever its id; null and empty texts stay.
    """
    found = benchmark_hits(docs, table(spark, source_dir, "benchmark"), id_col=None)
    return found.where(F.size("hit_words") == 0).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Id, SentencePiece ids, and whether they spell the text again; null and empty texts have no pieces."""
    return encode_texts(docs, piece_model())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), name.replace(" ", "-").lower())
    return docs
