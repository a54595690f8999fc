"""End-to-end tests for the corpus pipeline. The toxic documents use a made-up insult."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from millrace.llm.frames import settle
from millrace.llm.queries import read_corpus_table
from millrace.sources.tables import table_path
from tests.building import make_df
from tests.llm.corpus import edited, generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
QUESTION = generate_text("question", 20)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 30)}. You grumblewort!"
    for doc_id in range(100, 130)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: edited(CLEAN_DOCS[1], 1, 2)}
CONTAMINATED_DOCS = {300: f"{generate_text(300, 90)} {QUESTION}"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    tables = {
        "documents": (
            SCHEMA,
            [(doc_id, texts[doc_id], "en", "abc"[doc_id % 3], 0) for doc_id in texts],
        ),
        "labels": (
            "doc_id bigint, toxic int",
            [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in texts],
        ),
        "benchmark": ("item_id bigint, text string", [(1, QUESTION)]),
    }
    for name, (schema, rows) in tables.items():
        make_df(spark, schema, rows).write.parquet(table_path(path, name))
    return path


def run_pipeline_stages(spark, docs, data_dir: str) -> list[list]:
    """Return the output rows of each stage, adding conflicting columns to each stage's input."""
    results = []
    for _, stage in STAGES:
        assert docs.columns == list(DOCUMENT_COLUMNS)
        conflicting_cols = dict.fromkeys(
            ["score", "key", "contaminated", "size", "slot"], F.lit("mine")
        )
        docs = settle(stage(spark, docs.withColumns(conflicting_cols), data_dir))
        results.append(docs.collect())
    return results


def ids(rows: list) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_each_stage_removes_only_expected_documents(spark, folder):
    stage_outputs = run_pipeline_stages(spark, read_corpus_table(spark, folder), folder)
    non_toxic, deduplicated, decontaminated, mixed, sharded = map(ids, stage_outputs)
    assert non_toxic == Counter([*CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS])
    assert deduplicated == Counter([*CLEAN_DOCS, *CONTAMINATED_DOCS])
    assert decontaminated == Counter(list(CLEAN_DOCS))
    assert Counter(row.source for row in stage_outputs[3]) == {
        "a": 40,
        "b": 33,
        "c": 17,
    }
    assert sharded == mixed
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(
        stage_outputs[-1]
    )


def test_pipeline_handles_edge_case_rows(spark, table, folder):
    duplicate_row = (403, generate_text("twin", 40), None, None, None)
    edge_case_rows = [
        (None, generate_text("no id", 9)),
        (400, None),
        (401, ""),
        (402, generate_text("long", 100_000)),
    ]
    docs = read_corpus_table(spark, folder).union(
        table(SCHEMA, *edge_case_rows, duplicate_row, duplicate_row)
    )
    stage_outputs = run_pipeline_stages(spark, docs, folder)
    non_toxic, deduplicated, decontaminated, mixed, _ = (
        ids([row for row in rows if row.source is None]) for rows in stage_outputs
    )
    assert non_toxic == Counter([None, 400, 401, 402, 403, 403])
    assert deduplicated == decontaminated == Counter([None, 400, 402, 403])
    assert set(mixed) == {None, 402, 403}
    assert len({(row.shard, row.slot) for row in stage_outputs[-1]}) == len(
        stage_outputs[-2]
    )


def test_every_stage_handles_empty_input(spark, table, folder):
    assert run_pipeline_stages(spark, table(SCHEMA), folder) == [[]] * len(STAGES)
