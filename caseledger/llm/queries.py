"""Reports of the text operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.llm.decontaminate import benchmark_hits, covered
from caseledger.llm.labelled import held_out
from caseledger.llm.licenses import license_notices
from caseledger.llm.line_dedup import ascii_lower, drop_shared_lines
from caseledger.llm.manifest import folded, merkle_proofs, row_digest
from caseledger.llm.near_copies import near_copy_groups
from caseledger.llm.neighbours import nearest
from caseledger.llm.passages import drop_repeated_passages
from caseledger.llm.personal_data import KINDS, personal_spans
from caseledger.llm.quality import fit_quality, quality_scores
from caseledger.llm.subwords import encode_texts, read_model
from caseledger.llm.toxicity import fit_toxicity, toxicity_scores
from caseledger.llm.url_rules import judge_urls
from caseledger.llm.whitening import whitened


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = benchmark_hits(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    n_hit = covered(F.col("hit_words"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "spans",
    )


def shared_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per document, how many are dropped as shared, and a digest of the rest."""
    kept = drop_shared_lines(table(spark, source_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices of each document."""
    found = license_notices(table(spark, source_dir, "documents"))
    at = F.transform("places", lambda p: p["word"])
    labels = lambda *c: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.transform(x, lambda p: p["label"]) for x in c]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"),
        labels("places").alias("base_labels"),
        labels("places", "accepted").alias("labels"),
        "score",
    )


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data and secrets of each document: counts by kind as written, and all spans.

    The digest covers personal data as written, so it stays the same where more kinds of
    secrets or disguises become known.
    """
    found = personal_spans(table(spark, source_dir, "documents"))
    plain = F.filter("found", lambda s: ~s["disguised"])
    text = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(text(F.filter(plain, lambda s: s["kind"] != "secret")), 256).alias("base_sha256"),
        text(F.col("found")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth embedding."""
    vectors = table(spark, source_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return judge_urls(table(spark, source_dir, "pages"))


def judged(threshold: float) -> list:
    return ["doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")]


def toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How toxic each document is, learned from labels that are not held out."""
    docs = table(spark, source_dir, "documents")
    model = fit_toxicity(docs, table(spark, source_dir, "labels").where(~held_out()))
    return toxicity_scores(docs, model).select(*judged(0.5), "spans")


def quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How good each document is, learned from labels that are not held out."""
    docs = table(spark, source_dir, "documents")
    model = fit_quality(docs, table(spark, source_dir, "labels").where(~held_out()))
    return quality_scores(docs, model).select(*judged(0.3))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that are near copies by word pairs, and the one to keep of each."""
    groups = near_copy_groups(table(spark, source_dir, "documents"), size=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in a folder of tokenizers, by default the one TOKENIZER_DIR names."""
    return read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def subword_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document as SentencePiece ids, and whether they spell its text again."""
    encoded = encode_texts(table(spark, source_dir, "documents"), piece_model())
    return encoded.select("doc_id", F.size("pieces").cast("bigint").alias("n_pieces"), "pieces", "exact")


def manifest_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's place in the corpus manifest, and whether a changed copy of it is noticed.

    As a drill, every third document (by checksum) is handed over with its text lower-cased.
    """
    docs = table(spark, source_dir, "documents")
    columns = lambda text: [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text]
    chosen = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    received = row_digest(columns(F.when(chosen, ascii_lower(F.col("text"))).otherwise(F.col("text"))))
    carried = F.struct("doc_id", received.alias("received"))
    proven = merkle_proofs(docs, row_digest(columns(F.col("text"))), carried, "lang", "doc_id")
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    found = proven.select(
        "row.doc_id",
        "leaf",
        F.col("roots")[0].alias("subroot"),
        F.col("roots")[1].alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.col("row.received"), F.col("proof")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each embedding along the eight leading components, scaled to unit variance; one row for each component."""
    found, fit = whitened(table(spark, source_dir, "embeddings"))
    shares = [] if fit is None else (fit.values / fit.trace).tolist() if fit.trace else []
    one_each = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return one_each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n if fit else 0).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(fit.identity_error if fit else 0.0).alias("identity_error"),
    )


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words per document, how many go as repeats of earlier documents, and a digest of the rest."""
    kept = drop_repeated_passages(table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "spans")
