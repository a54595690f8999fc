"""Tests for iterative operators: sigma clipping, connected components, clustering and folds."""

import random

import pytest

from millrace.operators.clustering import cluster_points
from millrace.operators.folds import Fold, fold_by_key, make_rowwise_step
from millrace.operators.graphs import connected_members
from millrace.operators.outliers import clip_outliers
from millrace.session import session_defaults
from tests import brute_force
from tests.comparing import assert_same_rows

SIGMA_CLIP_COLUMNS = ("readings", "kept", "passes", "mean", "lowest", "highest")


def test_clip_outliers_matches_brute_force(table):
    noise = random.Random(4).gauss
    groups = {
        "never settles": [noise() for _ in range(100)]
        + [10.0**power for power in range(2, 9)],
        "one spike": [1.0, 2.0] * 20 + [-50.0],
        "exactly at the limit": [0.0] * 9 + [10.0],
        "all equal": [0.1] * 7,
        "alone": [3.0],
    }
    df = table(
        "key string, x double", *[(key, x) for key in groups for x in groups[key]]
    )
    clipped_df = clip_outliers(df, ["key"], "x", 3, 3).select(
        "key", *SIGMA_CLIP_COLUMNS
    )
    assert_same_rows(
        clipped_df,
        [(key, *brute_force.sigma_clip(groups[key], 3, 3)) for key in groups],
    )


def test_connected_components_handle_long_chains_and_hubs(table):
    chain = random.Random(5).sample(range(60), 60)
    edges = [
        (member, index + offset)
        for index, member in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(member, 100) for member in range(100, 150)] + [(200, 200)]
    components_df = connected_members(
        table("member bigint, club bigint", *edges), "member", "club"
    )
    labels = brute_force.connected_components(edges)
    assert_same_rows(
        components_df,
        [(member, label) for member, label in labels.items() if member != label],
    )


def test_cluster_count_does_not_exceed_distinct_points(table):
    points_df = table("x double", (1.0,), (1.0,), (5.0,))
    assert_same_rows(
        cluster_points(points_df, ["x"], 4), [(1.0, 0), (1.0, 0), (5.0, 1)]
    )
    assert cluster_points(points_df.limit(0), ["x"], 4).isEmpty()


def test_extreme_outliers_do_not_cause_empty_clusters(table):
    points_df = table(
        "x double", *[(x,) for x in [0.0] * 50 + [0.001, 0.002, 1.0, 1e6]]
    )
    assert {
        row.cluster_no for row in cluster_points(points_df, ["x"], 4).collect()
    } == {0, 1, 2, 3}


@pytest.mark.parametrize(
    ("window", "expected"),
    [
        (None, [("k", ">abcd"), (None, ">z")]),
        (("ms", 10), [("k", -10, ">a"), ("k", 0, ">bcd"), (None, 0, ">z")]),
    ],
)
def test_fold_processes_each_group_in_order_across_arrow_batches(
    spark, table, window, expected
):
    rows = [("k", 2, "c"), ("k", -1, "a"), (None, 0, "z"), ("k", 3, "d"), ("k", 1, "b")]
    letters_df = table("key string, ms bigint, letter string", *rows)
    append = make_rowwise_step(lambda state, letter: (state[0] + letter,))
    concat_fold = Fold(["letter"], (">",), append, "word string")
    folded_df = fold_by_key(letters_df, ["key"], ["ms"], concat_fold, window)
    with session_defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert_same_rows(folded_df, expected)
