"""Five-stage pipeline that turns raw documents into a sharded training corpus.

Each stage consumes the full output of the previous one. Stage outputs are materialized in the
session's shared directory, so losing an executor recomputes at most part of one stage. All stages
except the last return only the document columns; extra input columns are ignored. Empty input
produces empty output at every stage, and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.decontamination import find_contamination
from millrace.llm.frames import settle
from millrace.llm.mixing import mixed_documents
from millrace.llm.near_dedup import drop_near_duplicates
from millrace.llm.queries import (
    SHARDS,
    TOXIC_FROM,
    read_corpus_table,
    training_mix,
    with_toxicity,
)
from millrace.llm.sharding import shard_documents

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null and
    empty texts are kept unless most labelled texts are toxic with no features to explain the label.
    """
    return _select_document_columns(
        with_toxicity(spark, docs, sf_dir).filter(F.col("score") < TOXIC_FROM)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Null ids sort first, duplicate rows are reduced to one, and null and empty texts form a single
    cluster.
    """
    return drop_near_duplicates(_select_document_columns(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark``.

    The result depends only on the text; null and empty texts are kept.
    """
    contamination_df = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _select_document_columns(contamination_df.filter(~F.col("contaminated")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving document ids.

    Null is treated as a separate source, duplicate rows count individually, and texts with no words
    are dropped.
    """
    return mixed_documents(_select_document_columns(docs), training_mix(docs))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to shards, adding the ``size``, ``shard`` and ``slot`` columns.

    Duplicate rows get adjacent slots, and null text is treated as empty.
    """
    return shard_documents(_select_document_columns(docs), SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*[name for name in DOCUMENT_COLUMNS if name in df.columns])
