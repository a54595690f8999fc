"""Exports of stored quotes as topic records and as a fixed-width text report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import is_finite
from millrace.functions.times import format_utc_date, format_utc_time
from millrace.operators.codecs import json_encode
from millrace.operators.routing import (
    TARGET_PARTITION_COLUMN,
    route_by_ordinal,
    to_target_partitions,
    with_target_partition,
)
from millrace.operators.rows import format_report
from millrace.plans.prices.quotes import (
    PRICES_TOPIC,
    QUOTE_COLUMNS,
    decode_quotes,
    read_finite_prices,
)
from millrace.scratch import new_scratch_path
from millrace.sources.tables import get_code_list, read_tables
from millrace.sources.text_files import write_lines
from millrace.sources.topics import atomic_publish

# Format strings for a report line and its date field.
REPORT_LINE_FORMAT = "| %10d | %s | %s | %10.2f | %s %s |"
REPORT_DATE_FORMAT = "dd.MM.yy"
SYMBOL_WIDTH, NAME_WIDTH = 5, 20


def publish_prices(
    prices: DataFrame, code_lists: DataFrame, log_path: str, num_partitions: int = 4
) -> DataFrame:
    """Publish quotes as JSON in time order, keyed by symbol and partitioned by its code list ordinal.

    Quotes with an unlisted symbol or a non-finite price, which JSON cannot represent, are
    quarantined with a ``refusal`` reason. Returns the published and quarantined records as written.
    """
    json_fields = {
        "id": F.col("price_id"),
        "symbol": F.col("symbol"),
        "name": F.col("name"),
        "price": F.col("price"),
        "timestamp": F.unix_millis("quoted_at"),
    }
    has_finite_price = is_finite(F.col("price"))
    routed = route_by_ordinal(
        prices, "symbol", get_code_list(code_lists, "symbol"), num_partitions
    )
    records = json_encode(routed, json_fields).withColumns(
        {
            "topic": F.lit(PRICES_TOPIC),
            "record_ts": F.col("quoted_at"),
            "msg_key": F.col("symbol"),
            TARGET_PARTITION_COLUMN: F.when(
                has_finite_price, F.col(TARGET_PARTITION_COLUMN)
            ),
        }
    )
    partitioned = to_target_partitions(
        records, F.when(has_finite_price, "unlisted").otherwise("not_finite")
    )
    return atomic_publish(
        partitioned.drop(*QUOTE_COLUMNS), log_path, order=["record_ts", "price_id"]
    )


def write_price_report(prices: DataFrame, output: str) -> DataFrame:
    """Write one fixed-width ``line`` per quote to text files, and return the lines with their ids."""
    lines = format_report(
        prices,
        REPORT_LINE_FORMAT,
        "price_id",
        F.lpad("symbol", SYMBOL_WIDTH, " "),
        F.lpad("name", NAME_WIDTH, " "),
        "price",
        format_utc_date(F.col("quoted_at"), REPORT_DATE_FORMAT),
        format_utc_time(F.col("quoted_at")),
    ).select("price_id", "line")
    write_lines(lines, "line", output)
    return lines


def price_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the stored quotes and return each one's status, with its decoded body if published."""
    prices, code_lists = read_tables(spark, data_dir, "stock_prices", "code_lists")
    log_path = output or new_scratch_path(spark)
    written = with_target_partition(publish_prices(prices, code_lists, log_path))
    is_published = F.col(TARGET_PARTITION_COLUMN).isNotNull()
    records = written.withColumn("msg_body", F.when(is_published, F.col("msg_body")))
    return decode_quotes(records).select(
        "price_id",
        F.when(is_published, "published").otherwise("refused").alias("status"),
        "msg_key",
        TARGET_PARTITION_COLUMN,
        "msg_body",
        F.col("name").alias("body_name"),
        F.col("price").alias("body_price"),
        F.col("quoted_ms").alias("body_ms"),
    )


def price_table_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored quotes as a fixed-width report and return its lines."""
    return write_price_report(
        read_finite_prices(spark, data_dir), output or new_scratch_path(spark)
    )
