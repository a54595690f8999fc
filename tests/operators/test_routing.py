import pytest

from millrace.operators.routing import (
    TARGET_PARTITION_COLUMN,
    route_by_ordinal,
    route_hot_keys,
)


@pytest.fixture
def listed(table):
    return lambda *names: table("list_pos int, name string", *enumerate(names))


def collect_targets(routed_df) -> dict:
    return {row[0]: row[TARGET_PARTITION_COLUMN] for row in routed_df.collect()}


def test_route_by_ordinal_uses_last_list_position(table, listed):
    keys_df = table("key string", ("a",), ("b",), ("new",), (None,))
    lookup_df = listed(*"abcda")
    expected = {"a": 1, "b": 1, "new": None, None: None}
    assert collect_targets(route_by_ordinal(keys_df, "key", lookup_df, 3)) == expected
    assert (
        collect_targets(route_by_ordinal(keys_df, "key", lookup_df, 3, unknown=0))[
            "new"
        ]
        == 0
    )


def test_route_hot_keys_reserves_three_partitions_per_hot_sender(table, listed):
    df = table(
        "sender string, key string",
        ("h0", "abc"),
        ("h1", "21"),
        ("d", "x"),
        ("new", "x"),
    )
    lookup_dfs = listed("h0", "h1", "new"), listed(*"abcdd")
    routed_df = route_hot_keys(
        df, "key", "sender", *lookup_dfs, partitions=12, hot_senders=2
    )
    assert collect_targets(routed_df) == {"h0": 0, "h1": 5, "d": 9, "new": 11}
    with pytest.raises(ValueError, match="more than 6 partitions"):
        route_hot_keys(df, "key", "sender", *lookup_dfs, partitions=6, hot_senders=2)
