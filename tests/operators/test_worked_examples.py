"""Operator tests on small synthetic inputs with hand-computed expected results."""

from decimal import Decimal

from pyspark.sql import functions as F

from millrace.operators.changes import decode_changes, row_changes, build_row_versions
from millrace.operators.joins import nest_children
from millrace.operators.logs import global_table
from millrace.operators.ordered import sort_by_enum
from millrace.operators.regression import fit_lines
from millrace.operators.routing import route_by_key, route_by_key_hash, route_by_suffix
from millrace.operators.words import periodic_snapshot
from millrace.plans.catalog.views import aggregate_author_books, author_stats
from millrace.plans.sensors.timing import compute_grace_losses
from millrace.plans.topics.producers import get_latest_metrics
from millrace.sources.tables import SCHEMAS
from millrace.sources.topics import RECORD_SCHEMA
from tests.building import change, assign_offsets, from_epoch_ms, reading, make_record
from tests.comparing import assert_same_rows

USER_SCHEMA = "id bigint, username string, age int"


def test_route_by_key_uses_integer_value_or_falls_back_to_string_hash(table):
    expected = [
        ("7", 3),
        ("-1", 3),
        ("+8", 0),
        ("a", 1),
        ("ab", 1),
        ("b", 2),
        (None, None),
    ]
    assert_same_rows(route_by_key(table("key string", *expected), "key", 4), expected)


def test_route_by_key_hash_matches_client_hash(table):
    expected = [("abc", 479_470_107 % 1_000), (None, None)]
    assert_same_rows(
        route_by_key_hash(table("key string", *expected), "key", 1_000), expected
    )


def test_route_by_suffix_uses_trailing_number(table):
    expected = [
        ("10.0.0.6", 2),
        ("a.-1", 3),
        ("plain", 0),
        (".7", 0),
        ("a.b", None),
        (None, None),
    ]
    assert_same_rows(
        route_by_suffix(table("key string", *expected), "key", 4), expected
    )


def test_snapshots_repeat_unchanged_counts_and_skip_empty_periods(table):
    lines = [
        ("a b a", from_epoch_ms(0)),
        ("b", from_epoch_ms(10)),
        ("c", from_epoch_ms(39)),
    ]
    snapshots_df = periodic_snapshot(
        table("line string, at timestamp", *lines), "line", "at", 10
    )
    counts = {10: {"a": 2, "b": 1}, 20: {"a": 2, "b": 2}, 40: {"a": 2, "b": 2, "c": 1}}
    expected = [
        (from_epoch_ms(end), *entry) for end in counts for entry in counts[end].items()
    ]
    assert_same_rows(snapshots_df, expected)


def test_returns_latest_valid_sample_per_requested_metric(table):
    samples = [
        ("rate", 1.5),
        ("rate", 2.5),
        ("rate", 0),
        ("rate", "NaN"),
        ("lag", 7),
        ("other", 1),
    ]
    records = [
        make_record(
            "m", {"group": "g", "name": name, "value": value}, "client", at=ts_ms
        )
        for ts_ms, (name, value) in enumerate(samples)
    ]
    latest_df = get_latest_metrics(
        table(RECORD_SCHEMA, *assign_offsets(records)), ["rate", "lag"]
    )
    expected = [
        ("client", "g.lag", 7.0, from_epoch_ms(4), 1),
        ("client", "g.rate", 2.5, from_epoch_ms(1), 2),
    ]
    assert_same_rows(latest_df, expected)


def test_row_versions_close_on_delete_and_ignore_duplicate_changes(table):
    changes = [
        ("c", "one", 1),
        ("u", "two", 2),
        ("d", None, 3),
        ("c", "three", 4),
        ("u", "two", 2),
    ]
    bodies = [change(op, {"id": 1, "title": title}, pos) for op, title, pos in changes]
    for body, (*_, pos) in zip(bodies, changes):
        body["payload"]["ts_ms"] = 10 * pos
    log_df = table(
        RECORD_SCHEMA, *assign_offsets(make_record("t", body) for body in bodies)
    )
    versions_df = build_row_versions(
        row_changes(decode_changes(log_df, "title string", ["blog"]))
    )
    assert_same_rows(
        versions_df.select(
            "version_no", "title", "changed_ms", "valid_to_ms", "is_current"
        ),
        [
            (1, "one", 10, 20, False),
            (2, "two", 20, 30, False),
            (3, "three", 40, None, True),
        ],
    )


def test_fit_lines_uses_least_squares(table):
    points = [
        ("k", 0, 0),
        ("k", 0, 2),
        ("k", 2, 4),
        ("k", 2, 6),
        ("flat", 1, 1),
        ("flat", 1, 2),
    ]
    fits_df = fit_lines(
        table("key string, x double, y double", *points), ["key"], "x", "y"
    )
    assert_same_rows(
        fits_df, [("k", 2.0, 1.0, 4, 2.0, 1.0), ("flat", None, None, 2, 0.0, None)]
    )


def test_longer_grace_period_drops_fewer_readings(table):
    log_df = table(
        RECORD_SCHEMA, *assign_offsets(map(reading, (11_000, 1_000, 2_000, 9_000)))
    )
    losses_df = compute_grace_losses(log_df, [0, 1_001, 6_001]).drop("topic")
    assert_same_rows(
        losses_df, [(0, 4, 3, 0.75, 2), (1_001, 4, 2, 0.5, 1), (6_001, 4, 0, 0.0, 0)]
    )


def test_nest_children_sorts_children_and_keeps_unmatched_parents(table):
    children_df = table("id int, name string", (1, "b"), (1, "a"), (3, "orphan"))
    nested_df = nest_children(
        table("id int", (1,), (2,)), children_df, "id", [F.col("name")], "names"
    )
    assert_same_rows(nested_df.select("id", "names.name"), [(1, ["a", "b"]), (2, [])])


def test_sort_by_enum_sorts_descending_with_unknown_values_last(table):
    expected = [
        ("HIGH", "z", 1),
        ("LOW", "a", 2),
        ("LOW", "b", 3),
        (None, "a", 4),
        ("ODD", "b", 5),
    ]
    df = table("role string, name string", *reversed(expected))
    assert_same_rows(sort_by_enum(df, "role", ["LOW", "HIGH"], ["name"]), expected)


def test_global_table_uses_latest_record_across_partitions(table):
    updates = [("a", "2", 1, 9), ("a", "1", 0, 5), ("b", "1", 0, 1), ("b", None, 1, 2)]
    records = [
        make_record("t", body, key, partition, ts_ms)
        for key, body, partition, ts_ms in updates
    ]
    log_df = table(RECORD_SCHEMA, *assign_offsets([*records, make_record("t", "7")]))
    assert_same_rows(global_table(log_df, "word", "total", "int"), [("a", 2)])


def test_author_grouping_ignores_case_and_accents_only_with_collation(table):
    authors_df = table(
        SCHEMAS["authors"], (1, "Zoë", "Émile"), (2, "ZOE", "emile"), (3, "A", "B")
    )
    books_df = table(
        "book_id bigint, price decimal(5,2)", (1, Decimal(10)), (2, Decimal(20)), (3,)
    )
    author_books_df = aggregate_author_books(
        authors_df, table(SCHEMAS["book_authors"], (1, 1), (2, 2), (3, 2)), books_df
    )
    merged_df = author_stats(author_books_df, "UNICODE_CI_AI").drop(
        "first_name", "last_name"
    )
    assert_same_rows(merged_df, [(1, 2, 3, 15.0)])
    assert author_stats(author_books_df).count() == 2
