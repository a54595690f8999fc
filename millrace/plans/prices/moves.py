"""Counts of significant price moves per symbol and day: an example of a user-defined ordered fold."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json_values import to_json_string
from millrace.functions.times import (
    DAY_MS,
    MIN_EPOCH_MS,
    MAX_EPOCH_MS,
    utc_date,
    window_start,
)
from millrace.operators.folds import Fold, fold_by_key
from millrace.operators.logs import latest_by_key
from millrace.operators.rows import as_records
from millrace.operators.windows import WINDOW_START
from millrace.plans.prices.quotes import PRICES_TOPIC, priced_quotes, read_finite_prices
from millrace.sources.tables import TOPIC_LOG
from millrace.sources.topics import ARRIVAL_ORDER
from millrace.streaming.carry import KeyedState, StepResult, Tables, carry_sink
from millrace.streaming.run import StreamJob, StreamRun

MOVES_TOPIC = "price-moves"
MOVE_THRESHOLD = 0.01

_DAY_KEY = ("symbol", WINDOW_START)
_CHUNK_SIZE = 64


def count_moves(state: tuple, prices: pa.Array) -> tuple:
    """Update the fold state, counting prices that differ from the anchor price by more than 1%.

    The anchor starts at the first price and resets to the current price on each move. A chunk whose
    minimum and maximum are both within the threshold contains no moves and is skipped.
    """
    quote_count, rises, falls, anchor = state
    values = prices.to_numpy()
    anchor = float(values[0]) if anchor is None else anchor
    chunk_starts = np.arange(0, len(values), _CHUNK_SIZE)
    lows, highs = (
        ufunc.reduceat(values, chunk_starts).tolist()
        for ufunc in (np.minimum, np.maximum)
    )
    for start, low, high in zip(chunk_starts.tolist(), lows, highs):
        if _is_within_threshold(low, anchor) and _is_within_threshold(high, anchor):
            continue
        for price in values[start : start + _CHUNK_SIZE].tolist():
            if not _is_within_threshold(price, anchor):
                rises = rises + (price > anchor)
                falls = falls + (price < anchor)
                anchor = price
    return quote_count + len(values), rises, falls, anchor


def _is_within_threshold(price: float, anchor: float) -> bool:
    return abs(price - anchor) <= MOVE_THRESHOLD * abs(anchor)


MOVES_FOLD = Fold(
    values=["price"],
    start=(0, 0, 0, None),
    step=count_moves,
    state_schema="quotes bigint, rises bigint, falls bigint, anchor double",
)


def start_price_moves(run: StreamRun, topic: str = PRICES_TOPIC) -> StreamJob:
    """Start a stream that counts moves per symbol and UTC day and publishes the updated counts.

    The job's result is the latest state for each symbol and day.
    """

    def process_batch(quotes: DataFrame, state: Tables) -> StepResult:
        day_start = window_start(F.col("quoted_ms"), DAY_MS).alias(WINDOW_START)
        batch_keys = quotes.select("symbol", day_start).distinct()
        previous_state = state["days"].join(batch_keys, list(_DAY_KEY), "left_semi")
        daily_moves = fold_by_key(
            quotes,
            ["symbol"],
            ARRIVAL_ORDER,
            MOVES_FOLD,
            ("quoted_ms", DAY_MS),
            previous_state,
        )
        key = F.concat_ws("@", *_DAY_KEY)
        body = to_json_string(F.struct(*daily_moves.columns))
        return StepResult(
            as_records(daily_moves, MOVES_TOPIC, key, body),
            {"days": daily_moves},
            shared=[daily_moves],
        )

    valid_quotes = priced_quotes(run.records(topic)).filter(
        F.col("quoted_ms").between(MIN_EPOCH_MS, MAX_EPOCH_MS)
    )
    quotes = valid_quotes.select(*ARRIVAL_ORDER, "symbol", "price", "quoted_ms")
    schema = f"symbol string, {WINDOW_START} bigint, {MOVES_FOLD.state_schema}"
    job = carry_sink(
        quotes, run, process_batch, schema, {"days": KeyedState(schema, _DAY_KEY)}
    )
    return job.viewed(
        lambda updates: _select_daily_moves(
            latest_by_key(updates, _DAY_KEY, ["quotes"])
        )
    )


def price_move_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price rises and falls of more than 1% in the stored quotes, per symbol and UTC day."""
    prices = read_finite_prices(spark, data_dir).withColumn(
        "quoted_ms", F.unix_millis("quoted_at")
    )
    order_by = ["quoted_at", "price_id"]
    window = ("quoted_ms", DAY_MS)
    return _select_daily_moves(
        fold_by_key(prices, ["symbol"], order_by, MOVES_FOLD, window)
    )


def price_move_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves per symbol and UTC day on the quote topic, processing quotes in arrival order."""
    return start_price_moves(StreamRun.over_table(spark, data_dir, TOPIC_LOG)).finish()


def _select_daily_moves(daily_moves: DataFrame) -> DataFrame:
    quote_day = utc_date(F.col(WINDOW_START)).alias("quote_day")
    return daily_moves.select("symbol", quote_day, "quotes", "rises", "falls", "anchor")
