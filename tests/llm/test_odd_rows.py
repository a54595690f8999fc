"""Test every operator on nulls, empty and long texts, duplicates, column conflicts and no rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.llm.decontamination import find_contamination
from millrace.llm.language_model import score_documents
from millrace.llm.line_dedup import build_line_index, drop_repeated_lines
from millrace.llm.mixing import mixed_documents, plan_mix, round_robin_weights
from millrace.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from millrace.llm.quality import fit_quality_model, score_quality
from millrace.llm.sharding import shard_documents
from millrace.llm.simhash import hamming_classes, with_fingerprints
from millrace.llm.substring_dedup import remove_repeated_passages
from millrace.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.building import make_df
from tests.llm.corpus import generate_text, tokenize

SHARED_TEXT = generate_text("shared", 60)
LONG_TEXT = f"{generate_text('long', 150_000)} {'x' * 300_000}\n{SHARED_TEXT}"
EDGE_CASE_ROWS = {
    "no id": (None, SHARED_TEXT, "a"),
    "nothing": (None, None, None),
    "null": (1, None, "a"),
    "empty": (2, "", None),
    "blank": (3, " \n\t", "b"),
    "twin": (4, SHARED_TEXT, "a"),
    "other twin": (4, SHARED_TEXT, "a"),
    "same id": (4, "a text of its own \x00 😀", "b"),
    "long": (2**62, LONG_TEXT, "b"),
}

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    key _key _facts node count Score size shard slot class_id fingerprint n_words n_lines row
    repeat_no _repeat_no _copies _class label draw text_hash role origin end a.b
""".split()


def make_labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))


def make_benchmark(docs):
    return make_df(
        docs.sparkSession,
        "item_id string, text string",
        [("q", SHARED_TEXT), (None, None)],
    )


def mixed_twice(docs):
    return mixed_documents(
        docs, plan_mix(docs, round_robin_weights([1]), total_share=2, max_epochs=2)
    )


OPERATORS = {
    "quality": lambda docs: score_quality(
        docs, fit_quality_model(docs, make_labels(docs))
    ),
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity_model(docs, make_labels(docs))
    ),
    "sharding": lambda docs: shard_documents(docs, 3),
    "decontamination": lambda docs: find_contamination(docs, make_benchmark(docs)),
    "mixing": mixed_twice,
    "passages": remove_repeated_passages,
    "lines": lambda docs: drop_repeated_lines(docs, build_line_index(docs), 4),
    "routed lines": lambda docs: drop_repeated_lines(
        docs, build_line_index(docs), 4, -1
    ),
    "fingerprints": lambda docs: hamming_classes(with_fingerprints(docs)),
    "classes": near_duplicate_classes,
    "one of each": drop_near_duplicates,
    "language model": lambda docs: score_documents(docs, F.col("doc_id") > 3).documents,
}


@pytest.fixture
def odd_docs(table):
    schema = "name string, doc_id bigint, text string, source string"
    docs = table(
        schema, *[(name, *row) for name, row in EDGE_CASE_ROWS.items()]
    ).repartition(3)
    return docs.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    )


@pytest.fixture
def apply(odd_docs):
    """Run an operator, check it overwrites only ``replaced_cols``, and return its rows by name."""

    def run_operator(operator: str, *replaced_cols: str) -> dict:
        rows = OPERATORS[operator](odd_docs).collect()
        assert sorted(row.name for row in rows) == sorted(EDGE_CASE_ROWS)
        preserved_cols = [
            name for name in CONFLICTING_COLUMNS if name.lower() not in replaced_cols
        ]
        assert all(list(row).count("mine") == len(preserved_cols) for row in rows)
        assert all(row[name] == "mine" for row in rows for name in preserved_cols)
        return {row.name: row for row in rows}

    return run_operator


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_returns_no_rows(odd_docs, operator):
    assert OPERATORS[operator](odd_docs.filter("name = 'absent'")).collect() == []


@pytest.mark.parametrize("operator", ["quality", "toxicity"])
def test_scores_are_in_range_and_depend_only_on_text(apply, operator):
    scores = {name: row.score for name, row in apply(operator, "score").items()}
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores["null"] == scores["empty"] == scores["blank"]
    assert scores["twin"] == scores["other twin"] == scores["no id"]


def test_sharding_assigns_unique_slot_to_every_row(apply):
    rows = apply("sharding", "size", "shard", "slot")
    assert sorted(row.slot for row in rows.values() if row.shard == 0) == list(range(8))
    assert (rows["long"].shard, rows["long"].slot, rows["null"].size) == (1, 0, 1)
    assert abs(rows["twin"].slot - rows["other twin"].slot) == 1


def test_decontamination_finds_match_at_end_of_long_text(apply):
    rows = apply("decontamination", "n_words")
    assert (rows["long"].n_hit, rows["null"].n_words) == (60, 0)
    assert {name for name in rows if rows[name].contaminated} == {
        "no id",
        "twin",
        "other twin",
    }


def test_mix_includes_every_row_with_words(odd_docs):
    mixed = mixed_twice(odd_docs)
    assert mixed.columns == odd_docs.columns
    expected = {
        name: 2 for name, (_, text, _) in EDGE_CASE_ROWS.items() if tokenize(text)
    }
    assert Counter(row.name for row in mixed.collect()) == expected


def test_substring_dedup_keeps_passage_in_rows_with_min_id(apply):
    rows = apply("passages", "n_words")
    assert {name: row.n_removed for name, row in rows.items() if row.n_removed} == {
        "no id": 60,
        "long": 60,
    }
    assert (rows["null"].text, rows["long"].text) == (
        "",
        LONG_TEXT.removesuffix(SHARED_TEXT),
    )


@pytest.mark.parametrize("operator", ["lines", "routed lines"])
def test_line_dedup_keeps_line_only_in_row_with_max_id(apply, operator):
    rows = apply(operator, "n_lines")
    assert {name for name in rows if rows[name].n_dropped} == {
        "no id",
        "twin",
        "other twin",
    }
    assert (rows["null"].text, rows["null"].n_lines, rows["long"].text) == (
        "",
        1,
        LONG_TEXT,
    )


def test_texts_without_words_share_a_fingerprint(apply):
    rows = apply("fingerprints", "fingerprint", "class_id")
    blank = rows["blank"]
    assert (blank.fingerprint, blank.class_id, blank.class_size) == (0, 1, 4)
    assert (rows["no id"].class_id, rows["no id"].class_size) == (4, 3)


def test_near_dedup_keeps_one_row_per_cluster(apply, odd_docs):
    rows = apply("classes", "class_id")
    expected_names = ["blank", "long", "no id", "nothing", "same id"]
    assert sorted(name for name in rows if rows[name].is_kept) == expected_names
    assert rows["twin"].class_id is None
    assert rows["twin"].class_size == rows["empty"].class_size == 3
    deduplicated = drop_near_duplicates(odd_docs.filter("doc_id IS NOT NULL"))
    assert deduplicated.columns == odd_docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 3, 4, 4, 2**62]


def test_language_model_scores_every_row(odd_docs):
    rows = OPERATORS["language model"](odd_docs).collect()
    expected = Counter(
        (doc_id, len(tokenize(text)) + 1) for doc_id, text, _ in EDGE_CASE_ROWS.values()
    )
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == expected
    assert all(-20 * row.n_tokens < row.score < 0 for row in rows)
