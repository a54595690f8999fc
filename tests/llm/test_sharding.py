import random
from collections import Counter
from itertools import accumulate, combinations_with_replacement, pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millrace.llm import sharding
from millrace.llm.queries import balanced_shards
from millrace.llm.sharding import shard_documents, write_shards
from tests.comparing import get_final_plan


def find_optimal_max_shard_size(sizes: list[int], n_shards: int) -> int:
    """Return the smallest possible maximum shard size by trying every contiguous split."""
    offsets = list(accumulate(sizes, initial=0))
    return min(
        max(end - start for start, end in pairwise([0, *boundaries, offsets[-1]]))
        for boundaries in combinations_with_replacement(offsets, n_shards - 1)
    )


def get_shard_sizes(rows: list) -> Counter:
    return sum((Counter({row.shard: row.size}) for row in rows), Counter())


def assert_contiguous_slots(rows: list) -> None:
    for shard in get_shard_sizes(rows):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize(("shards", "hot_copies"), [(1, 0), (4, 2), (5, 40)])
def test_minimises_max_shard_size_over_contiguous_splits(
    documents, monkeypatch, shards, hot_copies
):
    monkeypatch.setattr(sharding, "PAGE_BYTES", 32)
    rng = random.Random(shards)
    texts = ["é" * rng.randrange(40) for _ in range(24)] + [
        "hot text " * 3
    ] * hot_copies
    rng.shuffle(texts)
    rows = shard_documents(documents(*texts), shards).orderBy("shard", "slot").collect()
    group_sizes = {text: (len(text.encode()) + 1) * texts.count(text) for text in texts}
    assert max(get_shard_sizes(rows).values()) == find_optimal_max_shard_size(
        list(group_sizes.values()), shards
    )
    assert len({(row.text, row.shard) for row in rows}) == len(group_sizes)
    ids_by_first_occurrence = sorted(
        range(len(texts)), key=lambda doc_id: texts.index(texts[doc_id])
    )
    assert [row.doc_id for row in rows] == ids_by_first_occurrence
    assert_contiguous_slots(rows)


def test_balances_corpus_shards_without_python_udfs(spark, corpus_dir):
    sharded = balanced_shards(spark, corpus_dir)
    rows = sharded.collect()
    assert sorted(get_shard_sizes(rows)) == list(range(8))
    assert max(get_shard_sizes(rows).values()) < 1.1 * get_shard_sizes(rows).total() / 8
    assert_contiguous_slots(rows)
    assert "Python" not in get_final_plan(sharded)


def test_shard_files_are_sorted_by_slot(documents, output):
    write_shards(shard_documents(documents(*[f"{n:03}" for n in range(30)]), 2), output)
    files = sorted(Path(output).glob("shard=1/*.parquet"))
    assert pq.read_table(files)["doc_id"].to_pylist() == list(range(15, 30))
