import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from millrace.plans.prices.exports import price_publish, write_price_report
from millrace.plans.sql import load_sql
from millrace.sources.tables import SCHEMAS
from millrace.sources.topics import QUARANTINE, scan_topics
from tests.building import from_epoch_ms
from tests.comparing import assert_matches_sql


def quarantined(spark, inbox) -> list[int]:
    rejects_df = scan_topics(spark, f"{inbox.run.output}/rejects", [QUARANTINE])
    return sorted(row.offset_no for row in rejects_df.collect())


def test_published_quotes_decode_to_stored_values(spark, data_dir):
    published_df = price_publish(spark, data_dir)
    assert_matches_sql(
        published_df.drop("msg_body"), load_sql("published_quotes"), data_dir
    )
    for row in published_df.filter(F.col("status") == "published").collect():
        assert json.loads(row.msg_body) == {
            "id": row.price_id,
            "symbol": row.msg_key,
            "name": row.body_name,
            "price": row.body_price,
            "timestamp": row.body_ms,
        }


def test_price_report_is_written_as_text(spark, table, output):
    prices_df = table(
        SCHEMAS["stock_prices"], (7, "ABCDEF", "Abc", 0.125, from_epoch_ms(0))
    )
    write_price_report(prices_df, output)
    expected_line = (
        "|          7 | ABCDE |                  Abc |       0.13 | 01.01.70 00:00:00 |"
    )
    assert [row.value for row in spark.read.text(output).collect()] == [expected_line]
