from pyspark.sql import functions as F

from millrace.llm import decontamination
from millrace.llm.decontamination import find_contamination
from millrace.llm.frames import settle
from millrace.llm.queries import benchmark_contamination
from tests.comparing import assert_same_rows, get_final_plan
from tests.llm.corpus import generate_text

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text("question", 20)


def collect_contamination(docs, benchmark) -> list:
    return find_contamination(docs, benchmark).orderBy("doc_id").collect()


def test_contamination_matches_reference_sql(
    spark, corpus_dir, assert_matches_corpus_sql
):
    result = benchmark_contamination(spark, corpus_dir)
    assert_matches_corpus_sql(result, "benchmark_contamination")
    assert not result.filter("contaminated").isEmpty()


def test_documents_are_scanned_once_and_not_shuffled(spark, corpus_dir):
    plan = get_final_plan(benchmark_contamination(spark, corpus_dir))
    assert "Exchange" not in plan and plan.count("on_batch(") == 1


def test_matching_ignores_case_and_punctuation_and_reports_original_offsets(
    documents, table
):
    quoted = ",\n ".join(QUESTION.replace("w", "W").split()[2:17])
    too_short = " ".join(QUESTION.split()[:12])
    hit, clean = collect_contamination(
        documents(f"é😀 «ü» {quoted}!", too_short),
        table(BENCHMARK_SCHEMA, (7, QUESTION)),
    )
    assert (hit.n_words, hit.n_hit, hit.item_ids, hit.contaminated) == (
        17,
        15,
        ["7"],
        True,
    )
    assert [hit.text[start:end] for start, end in hit.hit_spans] == [quoted]
    assert (clean.n_hit, clean.hit_spans, clean.contaminated) == (0, [], False)


def test_handles_short_overlapping_duplicate_and_null_items(documents, table):
    items = [
        (10, "a b"),
        (9, "B, c"),
        (9, "B, c"),
        (2, "a b"),
        (3, "?"),
        (4, None),
        (None, "zz"),
    ]
    rows = collect_contamination(
        documents("a b c x a b", "a", "b", "ab zz"), table(BENCHMARK_SCHEMA, *items)
    )
    expected = [(5, ["10", "2", "9"]), (0, []), (0, []), (1, [])]
    assert [(row.n_hit, row.item_ids) for row in rows] == expected


def test_ignores_symbol_collisions_and_flags_five_percent_overlap(documents, table):
    texts = [f"needle {generate_text(1, n_words - 1)}" for n_words in (20, 21, 5_000)]
    rows = collect_contamination(
        documents(*texts), table(BENCHMARK_SCHEMA, (1, "needle"))
    )
    assert [(row.n_hit, row.contaminated) for row in rows] == [
        (1, True),
        (1, False),
        (1, False),
    ]


def test_empty_benchmark_flags_no_documents(documents, table):
    assert not collect_contamination(documents(QUESTION), table(BENCHMARK_SCHEMA))[
        0
    ].contaminated


def test_chunked_benchmark_matches_single_automaton_result(documents, table):
    docs = documents(f"😀 é b, c! {QUESTION} é b", "b c", "nothing", None)
    benchmark = table(BENCHMARK_SCHEMA, (1, "é b"), (2, QUESTION), (3, "b c"))
    chunked_result = find_contamination(docs, benchmark, max_benchmark_bytes=8)
    assert_same_rows(chunked_result, find_contamination(docs, benchmark))


def test_chunked_benchmark_does_not_materialize_or_shuffle_text(
    documents, table, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        decontamination, "settle", lambda df: materialized_dfs.append(df) or settle(df)
    )
    docs = settle(
        documents("a b", "a b", "b c d", "e").withColumn("_digest", F.lit("mine"))
    )
    benchmark = table(BENCHMARK_SCHEMA, (1, "a b"), (2, "b c"), (3, "c d"))
    chunked_result = find_contamination(docs, benchmark, max_benchmark_bytes=4)
    assert_same_rows(chunked_result, find_contamination(docs, benchmark))
    assert materialized_dfs and not any("text" in df.columns for df in materialized_dfs)
    assert "Exchange hashpartitioning" not in get_final_plan(chunked_result)
