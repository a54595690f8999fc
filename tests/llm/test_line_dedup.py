import numpy as np
import pytest

from millrace.llm import line_dedup
from millrace.llm.line_dedup import build_line_index, drop_repeated_lines
from millrace.llm.perfect_hash import PerfectHash
from millrace.llm.queries import read_corpus_table, repeated_lines
from tests.comparing import assert_same_rows, get_final_plan

FOOTER = "All rights are reserved by an invented firm"


@pytest.mark.parametrize("n_keys", [0, 1, 63, 50_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.random.default_rng(n_keys).integers(
        2**64, size=(n_keys, 2), dtype=np.uint64
    )
    keys[: n_keys // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.numbers(keys)) == list(range(n_keys))
    assert perfect_hash.numbers(keys + 1).max(initial=-1) < n_keys
    assert 8 * len(perfect_hash.bits) <= 4 * n_keys + 256


def test_line_dedup_matches_reference_sql_without_join(
    spark, corpus_dir, assert_matches_corpus_sql
):
    result = repeated_lines(spark, corpus_dir)
    assert_matches_corpus_sql(result, "repeated_lines")
    assert not result.filter("n_dropped > 0").isEmpty()
    assert "Exchange" not in get_final_plan(result)


def test_sharded_index_lookup_matches_broadcast_result(spark, corpus_dir, monkeypatch):
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 300)
    docs = read_corpus_table(spark, corpus_dir)
    index = build_line_index(docs, lines_per_shard=100)
    sharded_result = drop_repeated_lines(docs, index, max_broadcast_bytes=0)
    assert_same_rows(sharded_result, drop_repeated_lines(docs, index))


def test_drops_only_long_lines_shared_by_five_documents_except_from_max_id(documents):
    short_line, rare_line = "é" * 39, "r" * 40
    docs = documents(
        f"{rare_line}\n{rare_line}\n\t{FOOTER.upper()} \r\n{short_line}\n{FOOTER}",
        *[f"{FOOTER}\n{rare_line}\n{short_line}\n"] * 3,
        FOOTER,
        f"{FOOTER}\n{short_line}\n{FOOTER}",
    )
    expected = [
        (0, f"{rare_line}\n{rare_line}\n{short_line}", 5, 2),
        *[(doc_id, f"{rare_line}\n{short_line}\n", 4, 1) for doc_id in (1, 2, 3)],
        (4, "", 1, 1),
        (5, f"{FOOTER}\n{short_line}\n{FOOTER}", 3, 0),
    ]
    assert_same_rows(drop_repeated_lines(docs, build_line_index(docs)), expected)
