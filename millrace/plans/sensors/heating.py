"""Heating bills, computed as the time-weighted sum of indoor minus outdoor temperature.

Indoor and outdoor readings are averaged per sensor and window. Windows are paired by an interval
join on their latest event times. Each pair's charge is its temperature difference multiplied by
the milliseconds since the sensor's previous pair.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.times import HOUR_MS, floor_div, utc_date, window_start
from millrace.operators.joins import interval_join, interval_summary, lookup
from millrace.operators.lateness import drop_late
from millrace.operators.ordered import time_weighted_sum
from millrace.operators.rows import as_records, format_report
from millrace.operators.windows import (
    WINDOW_START,
    combine_stats,
    split_closed_windows,
    tumbling_stats,
)
from millrace.plans.sensors.readings import (
    DEFAULTS,
    INDOOR,
    OUTDOOR,
    SensorSettings,
    decode_readings,
    decode_with_rejects,
    to_late_records,
    read_records,
    create_replay_run,
)
from millrace.plans.sensors.windows import WINDOW_SCHEMA
from millrace.scratch import materialize_table, new_scratch_path
from millrace.sources.store import Store
from millrace.sources.tables import TEMPERATURE_LOG, table_path
from millrace.sources.topics import (
    POSITION_COLUMNS,
    QUARANTINE,
    Log,
    filter_topics,
    scan_topics,
    with_source,
)
from millrace.streaming.carry import KeyedState, StepResult, Tables, carry_sink
from millrace.streaming.publishing import OutputLog
from millrace.streaming.run import StreamJob, StreamRun

BILLS_TOPIC = "heating-bills"
BILL_SCHEMA = """
    sensor string, indoor_start_ms bigint, outdoor_start_ms bigint, ts_ms bigint,
    difference double, bill double
"""

# Downstream consumers depend on this message format.
BILL_LINE_FORMAT = "SENSOR-ID: %12s -> CONSUMED HEATING POWER:%9.5f, Time: %d"

_WINDOW_STARTS = ("indoor_start_ms", "outdoor_start_ms")
_WINDOWS_SCHEMA = f"topic string, {WINDOW_SCHEMA}"
_BALANCE_SCHEMA = "sensor string, ts_ms bigint, bill double"


def build_window_pairs(
    indoor: DataFrame,
    outdoor: DataFrame,
    settings: SensorSettings = DEFAULTS,
    signed: bool = False,
) -> DataFrame:
    """Aggregate indoor and outdoor readings into windows and interval-join them per sensor.

    Each pair has the later of its two timestamps and the ``difference`` of its means. Negative
    differences (colder indoors than outdoors) are clamped to 0 unless ``signed`` is set.
    """
    return _join_windows(
        _aggregate_windows(indoor, settings),
        _aggregate_windows(outdoor, settings),
        settings,
        signed,
    )


def compute_running_bills(
    pairs: DataFrame, keys: Sequence[str] = ("sensor",)
) -> DataFrame:
    """Add each pair's ``charge`` and the cumulative ``bill`` per ``keys``, in degree-milliseconds.

    Hourly buckets stay small because a sensor's windows per hour are bounded at any input volume.
    """
    hour_bucket = floor_div(F.col("ts_ms"), HOUR_MS)
    totals = time_weighted_sum(
        pairs, keys, "difference", "ts_ms", _WINDOW_STARTS, hour_bucket
    )
    return totals.withColumnsRenamed({"amount": "charge", "total": "bill"}).drop(
        "first_time"
    )


def build_heating_pairs(
    records: DataFrame, settings: SensorSettings = DEFAULTS
) -> DataFrame:
    """Build window pairs from stored records, including all windows and late readings."""
    sides = [
        decode_readings(filter_topics(records, topic), settings)
        for topic in (INDOOR, OUTDOOR)
    ]
    return build_window_pairs(*sides, settings)


def heating_bills(records: DataFrame, settings: SensorSettings = DEFAULTS) -> DataFrame:
    """Compute running bills for all pairs from :func:`build_heating_pairs`."""
    return compute_running_bills(build_heating_pairs(records, settings))


def start_heating_bills(
    run: StreamRun, settings: SensorSettings = DEFAULTS, signed: bool = False
) -> StreamJob:
    """Publish a bill exactly once per window pair, after both topics' watermarks have passed it.

    State holds open windows and those that may still match in the join. A sensor's latest bill is
    stored when it changes. Each body is parsed once. Malformed records and late readings for
    closed windows are written to separate topics in the same output log.
    """
    job = carry_sink(
        decode_with_rejects(run.records(INDOOR, OUTDOOR), settings),
        run,
        partial(_bill_batch, settings, signed),
        f"topic string, {BILL_SCHEMA}",
        {
            "windows": _WINDOWS_SCHEMA,
            "balances": KeyedState(_BALANCE_SCHEMA, ["sensor"]),
        },
        output=OutputLog(run, ["ts_ms", *_WINDOW_STARTS, "source"]),
    )
    return job.viewed(lambda output: filter_topics(output, BILLS_TOPIC).drop("topic"))


def replay_signed_bills(
    spark: SparkSession, source: Log, output: str, settings: SensorSettings = DEFAULTS
) -> DataFrame:
    """Compute bills from a log in arrival order, dropping late readings and allowing credits.

    Negative temperature differences reduce the bill. The result replaces the table at ``output``.
    """
    records = scan_topics(spark, source, [INDOOR, OUTDOOR])
    readings = materialize_table(decode_readings(records, settings))
    sides = [
        drop_late(
            filter_topics(readings, topic),
            "ts_ms",
            settings.window_ms,
            settings.grace_ms,
        )
        for topic in (INDOOR, OUTDOOR)
    ]
    bills = compute_running_bills(build_window_pairs(*sides, settings, signed=True))
    return Store(spark, output).replace(bills.drop("charge"))


def write_daily_statements(
    records: DataFrame, output: str, settings: SensorSettings = DEFAULTS
) -> DataFrame:
    """Write each sensor's degree-hours and balance per UTC day, and return all stored days.

    Overwrites the date partitions covered by ``records``. Each day stores its first and last pair,
    so gaps between days are charged and balances carry forward across runs. Partitions after an
    overwritten one are recomputed; earlier ones are unchanged.
    """
    store = Store(records.sparkSession, output)
    new_days = materialize_table(
        _aggregate_daily(build_heating_pairs(records, settings))
    )
    dates = [
        date
        for (date,) in new_days.select(F.unix_date("bill_day")).distinct().collect()
    ]
    stored = store.read_partitions(new_days.schema, "bill_day")
    days = new_days.unionByName(stored.filter(~F.unix_date("bill_day").isin(dates)))

    sensor_window = Window.partitionBy("sensor").orderBy("first_ms")
    gap_ms = F.col("first_ms").cast("double") - F.lag("last_ms").over(sensor_window)
    gap_charge = F.coalesce(F.col("first_difference") * gap_ms, F.lit(0.0))
    days = days.withColumn(
        "degree_hours", (gap_charge + F.col("later_charges")) / HOUR_MS
    )
    days = days.withColumn("balance", F.sum("degree_hours").over(sensor_window))
    first_date = F.lit(min((date for date in dates if date is not None), default=None))
    is_unchanged = F.coalesce(F.unix_date("bill_day") < first_date, F.lit(not dates))
    written = store.replace_partitions(days.filter(~is_unchanged), "bill_day")
    return written.select("sensor", "bill_day", "pairs", "degree_hours", "balance")


def match_outdoor_readings(
    records: DataFrame, settings: SensorSettings = DEFAULTS
) -> DataFrame:
    """Interval-join indoor to outdoor readings by sensor, adding the match count and mean."""
    indoor, outdoor = (
        decode_readings(filter_topics(records, t), settings) for t in (INDOOR, OUTDOOR)
    )
    indoor = indoor.select(
        *POSITION_COLUMNS, "sensor", "ts_ms", F.col("value").alias("indoor_value")
    )
    matched = interval_summary(
        materialize_table(indoor),
        outdoor,
        ["sensor"],
        "ts_ms",
        "value",
        settings.within_ms,
    )
    outdoor_mean = F.col("match_total") / F.col("matches")
    return matched.select(
        *indoor.columns, "matches", outdoor_mean.alias("outdoor_mean")
    )


def heating_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's cumulative heat consumption over the entire stored log."""
    return heating_bills(read_records(spark, data_dir)).drop("charge")


def heating_bill_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's cumulative heat consumption as streamed for closed windows."""
    return start_heating_bills(create_replay_run(spark, data_dir)).finish()


def heating_bill_signed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each sensor's signed running heat total, with no grace period for late readings."""
    log = table_path(data_dir, TEMPERATURE_LOG)
    return replay_signed_bills(spark, log, output or new_scratch_path(spark))


def heating_daily_statement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return degree-hours and the running balance per sensor and day."""
    return write_daily_statements(
        read_records(spark, data_dir), output or new_scratch_path(spark)
    )


def reading_outdoor_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indoor readings with the count and mean of same-sensor outdoor readings within 1 s."""
    return match_outdoor_readings(read_records(spark, data_dir))


def _aggregate_windows(
    readings: DataFrame, settings: SensorSettings, *extra_keys: str
) -> DataFrame:
    return tumbling_stats(
        readings, ["sensor", *extra_keys], "value", "ts_ms", settings.window_ms
    )


def _join_windows(
    indoor: DataFrame, outdoor: DataFrame, settings: SensorSettings, signed: bool
) -> DataFrame:
    sides = [
        windows.select("sensor", WINDOW_START, "mean", "last_ms").toDF(
            "sensor", f"{side}_start_ms", f"{side}_mean", f"{side}_ms"
        )
        for side, windows in {"indoor": indoor, "outdoor": outdoor}.items()
    ]
    pairs = interval_join(
        *sides, ["sensor"], "indoor_ms", "outdoor_ms", settings.within_ms
    )
    difference = F.col("indoor_mean") - F.col("outdoor_mean")
    return pairs.select(
        "sensor",
        *_WINDOW_STARTS,
        F.greatest("indoor_ms", "outdoor_ms").alias("ts_ms"),
        (difference if signed else F.greatest(difference, F.lit(0.0))).alias(
            "difference"
        ),
    )


def _aggregate_daily(pairs: DataFrame) -> DataFrame:
    """Summarize the first pair, last pair and intraday charges per sensor and day."""
    keys = ["sensor", "bill_day"]
    bills = compute_running_bills(
        pairs.withColumn("bill_day", utc_date(F.col("ts_ms"))), keys
    )
    return bills.groupBy(*keys).agg(
        F.count("*").alias("pairs"),
        F.min("ts_ms").alias("first_ms"),
        F.min_by("difference", F.struct("ts_ms", *_WINDOW_STARTS)).alias(
            "first_difference"
        ),
        F.max("ts_ms").alias("last_ms"),
        F.sum("charge").alias("later_charges"),
    )


def _bill_batch(
    settings: SensorSettings, signed: bool, batch: DataFrame, carried: Tables
) -> StepResult:
    """Bill pairs whose later window closes in this batch; they sort after all billed pairs."""
    size_ms = settings.window_ms
    readings = batch.filter(F.col("reject").isNull())
    prev_watermark, watermark = _compute_watermarks(
        readings, carried["windows"], settings.grace_ms
    )
    readings = readings.withColumn(WINDOW_START, window_start(F.col("ts_ms"), size_ms))
    late, on_time = split_closed_windows(readings, size_ms, prev_watermark)
    partial_stats = _aggregate_windows(on_time, settings, "topic").unionByName(
        carried["windows"]
    )
    windows = combine_stats(partial_stats, ["sensor", "topic"])

    closed, _ = split_closed_windows(windows, size_ms, watermark)
    pairs = _join_windows(
        filter_topics(closed, INDOOR), filter_topics(closed, OUTDOOR), settings, signed
    )
    pairs = pairs.withColumn(WINDOW_START, F.greatest(*_WINDOW_STARTS))
    _, unbilled = split_closed_windows(pairs, size_ms, prev_watermark)
    balances = carried["balances"].join(
        closed.select("sensor").distinct(), "sensor", "left_semi"
    )
    bills = _bill_from_balances(unbilled.drop(WINDOW_START), balances)
    lines = format_report(bills, BILL_LINE_FORMAT, "sensor", "bill", "ts_ms")
    updates = as_records(lines, BILLS_TOPIC, F.col("sensor"), F.col("line")).drop(
        "line"
    )

    rejects = with_source(batch.filter(F.col("reject").isNotNull()))
    rejects = as_records(rejects, QUARANTINE, F.col("sensor"), F.col("reject.msg_body"))
    side_output = to_late_records(late)
    side_output = side_output.unionByName(rejects.select(*side_output.columns))
    balance_aggs = F.max("ts_ms").alias("ts_ms"), F.max_by("bill", "ts_ms").alias(
        "bill"
    )
    _, retained = split_closed_windows(
        windows, 2 * size_ms + settings.within_ms, watermark
    )
    return StepResult(
        updates.unionByName(side_output, allowMissingColumns=True),
        {"windows": retained, "balances": bills.groupBy("sensor").agg(*balance_aggs)},
        shared=[windows, bills],
    )


def _compute_watermarks(
    readings: DataFrame, windows: DataFrame, grace_ms: int
) -> list[int | None]:
    """Return the minimum watermark across both topics, before and after ``readings``.

    A topic's watermark is its maximum event time minus the grace period. Its latest window is
    always open, so the previous maximum can be read from the window state.
    """
    by_topic = readings.unionByName(windows, allowMissingColumns=True).groupBy("topic")
    rows = by_topic.agg(
        F.max("last_ms"), F.greatest(F.max("last_ms"), F.max("ts_ms"))
    ).collect()
    max_times = [
        [row[index] for row in rows if row[index] is not None] for index in (1, 2)
    ]
    return [min(times) - grace_ms if len(times) == 2 else None for times in max_times]


def _bill_from_balances(pairs: DataFrame, balances: DataFrame) -> DataFrame:
    """Compute running bills for new pairs, starting from each sensor's previous balance.

    Each balance is unioned in as a seed row with a null difference, which supplies the start time
    for the first new charge.
    """
    rows = pairs.unionByName(balances.drop("bill"), allowMissingColumns=True)
    opening = balances.select("sensor", F.col("bill").alias("_opening"))
    bills = lookup(compute_running_bills(rows), opening, "sensor").dropna(
        subset="difference"
    )
    bill = F.coalesce("_opening", F.lit(0.0)) + F.col("bill")
    return bills.select(*pairs.columns, bill.alias("bill"))
