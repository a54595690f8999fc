"""Price trends: hourly OHLC bars and time-weighted averages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import HOUR_MS
from millrace.operators.ordered import time_weighted_sum
from millrace.operators.windows import (
    EVENT_TIME,
    WINDOW_START,
    tumbling,
    with_watermark,
)
from millrace.plans.prices.quotes import PRICES_TOPIC, priced_quotes, read_finite_prices
from millrace.sources.tables import TOPIC_LOG
from millrace.sources.topics import POSITION_COLUMNS
from millrace.streaming.run import StreamJob, StreamRun
from millrace.streaming.sinks import upsert_sink


def start_price_bars(
    run: StreamRun,
    bar_ms: int = HOUR_MS,
    grace_ms: int | None = None,
    topic: str = PRICES_TOPIC,
) -> StreamJob:
    """Start a stream that maintains a table of OHLC bars per symbol, upserting changed bars.

    Late quotes are always included, unless ``grace_ms`` sets a watermark to bound the job's state.
    """
    sort_key = F.struct("quoted_ms", *POSITION_COLUMNS)
    bars = tumbling(
        with_watermark(priced_quotes(run.records(topic)), "quoted_ms", grace_ms),
        ["symbol"],
        "quoted_ms",
        bar_ms,
        F.count("*").alias("quotes"),
        F.min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", sort_key).alias("close_price"),
    )
    return upsert_sink(bars.drop(EVENT_TIME), run, ["symbol", WINDOW_START])


def price_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly open, high, low and close of every symbol on the quote topic."""
    bars = start_price_bars(StreamRun.over_table(spark, data_dir, TOPIC_LOG)).finish()
    return bars.withColumnRenamed(WINDOW_START, "hour_start_ms")


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running time-weighted sum and average price (TWAP) per symbol.

    Each price is weighted by the time elapsed since the previous quote.
    """
    quoted_ms = F.unix_millis("quoted_at").alias("now")
    quotes = read_finite_prices(spark, data_dir).select(
        "price_id", "symbol", "price", quoted_ms
    )
    weighted_sums = time_weighted_sum(
        quotes, ["symbol"], "price", "now", ties=["price_id"]
    )
    mean = F.try_divide("total", F.col("now") - F.col("first_time"))
    return weighted_sums.select(
        "price_id", "symbol", "total", mean.alias("weighted_mean")
    )
