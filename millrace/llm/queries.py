"""Predefined corpus jobs over a directory's ``documents``, ``labels`` and ``benchmark`` tables.

Each job applies one operator to all documents, and most return one row per document.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.decontamination import find_contamination
from millrace.llm.frames import settle, text_bytes
from millrace.llm.language_model import score_documents
from millrace.llm.line_dedup import build_line_index, drop_repeated_lines
from millrace.llm.mixing import MixPlan, mixed_blocks, plan_mix, round_robin_weights
from millrace.llm.near_dedup import near_duplicate_classes
from millrace.llm.quality import fit_quality_model, score_quality
from millrace.llm.sharding import shard_documents
from millrace.llm.simhash import hamming_classes, with_fingerprints
from millrace.llm.substring_dedup import remove_repeated_passages
from millrace.llm.toxicity import fit_toxicity_model, score_toxicity
from millrace.sources.tables import table_path

GOOD_FROM, TOXIC_FROM = 0.3, 0.7
SHARDS = 8


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def corpus_sql(name: str) -> str:
    """Return a job's DuckDB query, covering the output columns that can be expressed in SQL."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string mod ``n_folds`` is ``fold``; false for null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(5, 0)
    model = fit_quality_model(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return score_quality(docs, model).select(
        *_prediction_columns(held_out, GOOD_FROM),
        "focus_start",
        "focus_end",
        "focus_weight",
    )


def with_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Score ``docs`` with a toxicity model trained on two thirds of the labels in ``data_dir``."""
    labels = _read_labels(spark, data_dir, "toxic").filter(~_toxicity_held_out())
    return score_toxicity(docs, fit_toxicity_model(docs, labels))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity and locate its offending sentences."""
    scored = with_toxicity(spark, read_corpus_table(spark, data_dir), data_dir)
    return scored.select(
        *_prediction_columns(_toxicity_held_out(), TOXIC_FROM), "offending"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, keeping identical texts together.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard moves every
    split point.
    """
    docs = read_corpus_table(spark, data_dir)
    with_checksums = docs.select(
        "doc_id", "text", F.crc32(text_bytes()).alias("text_crc32")
    )
    return shard_documents(with_checksums, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus: round-robin source weights 5, 2, 1; at most two epochs."""
    return plan_mix(docs, round_robin_weights([5, 2, 1]), total_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the training mix."""
    allocations = training_mix(read_corpus_table(spark, data_dir)).shares
    return allocations.select(
        "key.doc_id", "size", "source_size", "target", "taken", "first_slot"
    )


def training_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the training mix into text blocks of equal word count, numbered in reading order."""
    docs = read_corpus_table(spark, data_dir)
    return mixed_blocks(docs, training_mix(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", "removed_spans", "earlier_ids", "text"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines that occur in five or more documents, and hash the remaining text."""
    docs = read_corpus_table(spark, data_dir)
    return drop_repeated_lines(docs, build_line_index(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and cluster the fingerprints with a Hamming radius of 3."""
    fingerprinted = with_fingerprints(read_corpus_table(spark, data_dir))
    return hamming_classes(settle(fingerprinted.select("doc_id", "fingerprint")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    clustered = near_duplicate_classes(read_corpus_table(spark, data_dir))
    return clustered.select("doc_id", "class_id", "class_size", "is_kept")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document log probabilities under a trigram model trained on 6/7 of the corpus."""
    scores = score_documents(
        read_corpus_table(spark, data_dir), training=~in_fold(7, 2)
    )
    return scores.documents.select(
        "doc_id",
        (~F.col("trained_on")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _toxicity_held_out() -> Column:
    return in_fold(3, 1)


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]
