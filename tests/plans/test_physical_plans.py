"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest

from millrace.plans import index
from millrace.session import session_defaults
from tests.comparing import get_final_plan


@pytest.fixture
def plan(spark, samples):
    return lambda name: get_final_plan(
        index.queries()[name](spark, str(samples / "sf0.001"))
    )


def test_json_body_is_parsed_once_across_filters(plan):
    assert (
        plan("approx_temperature_quantiles").count("from_json(StructField(value") == 1
    )


def test_partition_scan_filters_are_pushed_down(plan):
    plan_text = plan("reading_partition_scan")
    assert (
        "EqualTo(topic,temperature)" in plan_text
        and "EqualTo(partition_no,0)" in plan_text
    )


def test_consumer_offset_filters_are_pushed_down(spark, plan):
    with session_defaults(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        pushed_filters = [
            line for line in plan("resume_from_ledger").splitlines() if "Pushed" in line
        ]
    assert re.search(
        r"partition_no,\d+\)+,GreaterThanOrEqual\(offset_no,[1-9]",
        "".join(pushed_filters),
    )


@pytest.mark.parametrize(
    "name", ["partition_skew_report", "resume_from_ledger", "approx_hot_keys"]
)
def test_unused_body_column_is_pruned(plan, name):
    assert "msg_body" not in plan(name)


def test_heating_bill_scans_each_topic_once_and_joins_windows_once(plan):
    plan_tree = plan("heating_bill").partition("\n\n")[0]
    assert plan_tree.count("Scan parquet") == 2
    assert plan_tree.count("Generate") == 1


@pytest.mark.parametrize(
    "name",
    [
        "consumer_lag",
        "heating_bill",
        "reading_outdoor_match",
        "record_numbering",
        "time_weighted_price",
        "word_count_snapshots",
    ],
)
def test_plans_avoid_single_partitions_cross_joins_and_python_udfs(plan, name):
    plan_text = plan(name)
    for forbidden in (
        "SinglePartition",
        "CartesianProduct",
        "NestedLoopJoin",
        "EvalPython",
    ):
        assert forbidden not in plan_text
