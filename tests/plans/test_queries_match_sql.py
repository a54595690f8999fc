"""Check that every query expressible in plain SQL matches its reference SQL exactly."""

import pytest

from millrace.plans import index
from millrace.plans.sql import load_sql, has_sql
from tests.comparing import assert_matches_sql

QUERIES = index.queries()

# These are tested separately using a brute-force reference, bounds checks or held-out accuracy.
QUERIES_WITHOUT_SQL = {
    "aggregate_update_feed",
    "approx_distinct_keys",
    "approx_hot_keys",
    "approx_temperature_quantiles",
    "coauthor_groups",
    "corpus_word_count_sharded",
    "marketplace_request_replay",
    "offer_price_model",
    "price_publish",
    "reading_dedupe_stream",
    "readings_publish_atomic",
    "sensor_outlier_clipping",
    "sensor_profile_clusters",
}


def test_every_query_has_reference_sql_or_is_exempt():
    assert {name for name in QUERIES if not has_sql(name)} == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), load_sql(name), data_dir)
