import pytest
from pyspark.sql import functions as F

from millrace.operators.rows import branch, fill_defaults, merge_streams, tag_filter
from millrace.operators.validation import length, positive, required, violation_report
from millrace.operators.words import line_split
from tests.comparing import assert_same_rows


def test_branch_uses_first_matching_condition(table):
    numbers_df = table("n int", (6,), (3,), (1,), (None,))
    n = F.col("n")
    branched_df = branch(
        numbers_df, {"even": n % 2 == 0, "triple": n % 3 == 0}, default="other"
    )
    assert_same_rows(
        branched_df, [(6, "even"), (3, "triple"), (1, "other"), (None, "other")]
    )


def test_merge_streams_keeps_duplicates(table):
    assert merge_streams(*[table("n int", (1,))] * 3).count() == 3


def test_chained_defaults_fill_nulls_and_empty_arrays(table):
    df = table("a int, b int, roles array<string>", (None, None, []), (1, None, ["x"]))
    filled_df = fill_defaults(
        df, {"a": F.lit(7), "b": F.col("a"), "roles": F.lit(["default"])}
    )
    assert_same_rows(filled_df, [(7, 7, ["default"]), (1, 1, ["x"])])


def test_tag_filter_modes_are_complementary(table):
    df = table(
        "n int, tags array<string>", (1, ["b", "a", "a"]), (2, [None, "A"]), (3, None)
    )
    assert_same_rows(
        tag_filter(df, "tags", ["a"]).select("n", "shared_tags"), [(1, ["a"])]
    )
    assert_same_rows(tag_filter(df, "tags", ["a"], "none").select("n"), [(2,), (3,)])
    with pytest.raises(ValueError, match="mode"):
        tag_filter(df, "tags", ["a"], "all")


def test_line_split_accepts_custom_pattern(table):
    words_df = line_split(
        table("line string", (" Café au lait!",)), "line", pattern=r"\p{L}+"
    )
    assert_same_rows(words_df, [(0, "café"), (1, "au"), (2, "lait")])


def test_violation_report_lists_all_violations_and_redacts_secrets(table):
    # The password is a dummy test value.
    df = table("n int, name string, age int, password string", (1, None, -1, "short"))
    rules = [
        required("name"),
        length("name", 2, 9),
        positive("age"),
        length("password", 8, 20),
    ]
    assert_same_rows(
        violation_report(df, rules, "n").drop("n", "message"),
        [
            ("name", "required", None),
            ("age", "range", "-1"),
            ("password", "length", None),
        ],
    )
