import pytest
from pyspark.sql import functions as F

from millrace.plans.sql import load_sql
from millrace.plans.words.counts import (
    corpus_word_count_sharded,
    start_running_word_count,
    start_word_count,
    start_word_snapshots,
    read_snapshots,
)
from millrace.plans.words.streams import (
    COUNTS_TOPIC,
    SENTENCES,
    start_word_branches,
    start_word_temporal_join,
)
from tests.building import make_record
from tests.comparing import assert_matches_sql, assert_same_rows


def run_with_crash_recovery(start_job, inbox):
    inbox.send(make_record(SENTENCES, "A big apple"))
    start_job(inbox.run).finish()
    inbox.lose_last_commit()
    inbox.send(make_record(SENTENCES, "a big, BIG cat", at=1))
    return start_job(inbox.run).finish()


@pytest.mark.parametrize("start", [start_word_count, start_word_snapshots])
def test_words_are_counted_exactly_once_after_crash(inbox, start):
    totals = run_with_crash_recovery(start, inbox).select("word", "occurrences")
    assert_same_rows(totals, [("a", 2), ("big", 3), ("apple", 1), ("cat", 1)])


def test_snapshots_are_retained_and_include_unchanged_counts(inbox):
    run_with_crash_recovery(start_word_snapshots, inbox)
    first_snapshot = [(1, word, 1) for word in ("a", "big", "apple")]
    second_snapshot = [(2, "a", 2), (2, "big", 3), (2, "apple", 1), (2, "cat", 1)]
    assert_same_rows(read_snapshots(inbox.run), first_snapshot + second_snapshot)


def test_temporal_join_uses_count_as_of_word_arrival(inbox):
    def update(word: str, count: str | None, ts_ms: int) -> dict:
        return make_record(COUNTS_TOPIC, count, word, at=ts_ms)

    lines = [make_record(SENTENCES, "a b", at=ts_ms) for ts_ms in range(4)]
    inbox.send(
        *lines[:2], update("a", "1", 1), update("a", "2", 1), update("b", "3", 1)
    )
    start_word_temporal_join(inbox.run).finish()
    inbox.lose_last_commit()
    inbox.send(
        *lines[2:], update("a", None, 3), update("b", "junk", 3), update("b", "4", 4)
    )
    words = (
        start_word_temporal_join(inbox.run).finish().orderBy("source", "pos").collect()
    )
    assert [row.table_count for row in words] == [None, None, 2, 3, 2, 3, None, 3]


def test_running_counts_resume_after_crash(inbox):
    counts = (
        run_with_crash_recovery(start_running_word_count, inbox)
        .orderBy("record_ts", "pos")
        .collect()
    )
    assert [row.count_so_far for row in counts] == [1, 1, 1, 2, 2, 3, 1]
    assert counts[-2].msg_body == "big             ->    3"


def test_words_are_routed_to_one_branch_exactly_once(inbox):
    expected = [
        ("words-a", "a", 7),
        *[("words-b", "big", 1)] * 3,
        ("words-c", "cat", 1),
    ]
    assert_same_rows(run_with_crash_recovery(start_word_branches, inbox), expected)


def test_sharding_preserves_counts_and_is_balanced(spark, data_dir):
    counts = corpus_word_count_sharded(spark, data_dir)
    assert_matches_sql(counts.drop("shard"), load_sql("corpus_word_counts"), data_dir)
    sizes = dict(counts.groupBy("shard").agg(F.count("*")).collect())
    assert sorted(sizes) == [0, 1, 2, 3] and max(sizes.values()) < 0.3 * sum(
        sizes.values()
    )
