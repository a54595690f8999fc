from bisect import bisect_left, bisect_right
from itertools import combinations

import numpy as np

from millrace.functions.times import DAY_MS, HOUR_MS
from millrace.plans.sensors.health import (
    QUANTILES,
    approx_temperature_quantiles,
    sensor_outlier_clipping,
)
from millrace.plans.sensors.heating import replay_signed_bills, write_daily_statements
from millrace.plans.sensors.ingest import reading_dedupe_stream
from millrace.plans.sensors.publishing import readings_publish_atomic
from millrace.plans.sensors.readings import OUTDOOR
from millrace.plans.sensors.rooms import sensor_profile_clusters
from millrace.plans.sensors.updates import aggregate_update_feed
from millrace.sources.store import Store
from millrace.sources.topics import RECORD_SCHEMA
from tests import brute_force
from tests.building import assign_offsets, reading
from tests.comparing import assert_same_rows


def test_outlier_clipping_matches_brute_force(spark, data_dir, sql):
    groups = sql("SELECT topic, sensor, list(value) FROM {{readings}} GROUP BY ALL")
    expected = [
        (topic, sensor, *brute_force.sigma_clip(values))
        for topic, sensor, values in groups
    ]
    assert_same_rows(sensor_outlier_clipping(spark, data_dir), expected)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir, sql):
    readings = sql("SELECT topic, ts_ms, value FROM {{readings}} ORDER BY value")
    by_hour = brute_force.group_by_key(
        ((t, ms - ms % HOUR_MS), value) for t, ms, value in readings
    )
    for row in approx_temperature_quantiles(spark, data_dir).collect():
        values = by_hour.pop((row.topic, row.hour_start_ms))
        assert row.readings == len(values)
        for name, prob in QUANTILES.items():
            ranks = range(
                bisect_left(values, row[name]) + 1, bisect_right(values, row[name]) + 1
            )
            assert any(
                abs(rank - prob * len(values)) <= 0.01 * len(values) + 1
                for rank in ranks
            )
    assert not by_hour


def test_clusters_converge_with_cost_no_worse_than_best_medoids(spark, data_dir):
    rooms = sensor_profile_clusters(spark, data_dir).toPandas()
    points = rooms[["indoor_mean", "outdoor_mean"]].to_numpy()
    centroids = np.array(
        [points[rooms.cluster_no == cluster].mean(0) for cluster in range(4)]
    )

    def squared_distances(centres) -> np.ndarray:
        return ((points[:, None] - np.array(centres)) ** 2).sum(2)

    assert np.allclose(
        rooms[["centre_indoor", "centre_outdoor"]], centroids[rooms.cluster_no]
    )
    assert (squared_distances(centroids).argmin(1) == rooms.cluster_no).all()
    best_cost = min(
        squared_distances(medoids).min(1).sum() for medoids in combinations(points, 4)
    )
    assert squared_distances(centroids).min(1).sum() <= best_cost


def test_dedupe_keeps_one_record_per_duplicate_group(spark, data_dir, sql):
    readings = sql(
        "SELECT topic, msg_key, msg_body, partition_no, offset_no FROM {{readings}}"
    )
    deduplicated = reading_dedupe_stream(spark, data_dir).collect()
    assert set(deduplicated) <= set(readings)
    assert sorted(row[:3] for row in deduplicated) == sorted(
        {row[:3] for row in readings}
    )


def test_readings_are_partitioned_by_sensor(spark, data_dir, sql):
    query = "SELECT name, min(list_pos) FROM code_lists WHERE list_name = '{}' GROUP BY name"
    hot, known = (
        dict(sql(query.format(name))) for name in ("hot_sensor", "known_sensor")
    )

    def get_expected_partition(key: str, sensor: str) -> int:
        if hot.get(sensor) in (0, 1):
            return 3 * hot[sensor] + brute_force.murmur2(key) % 3
        return 6 + known[sensor] % 6 if sensor in known else 11

    readings_with_ids = sql("""
        SELECT partition_no, offset_no, reading_id, sensor_id FROM {{temperature_members}}
        WHERE topic = 'temperature' AND reading_id IS NOT NULL AND sensor_id IS NOT NULL
    """)
    expected = [(*row, get_expected_partition(*row[2:])) for row in readings_with_ids]
    assert_same_rows(readings_publish_atomic(spark, data_dir), expected)


def test_update_feed_contains_all_updates_per_key(spark, data_dir, sql):
    expected = sql("""
        SELECT 'running-word-counts', word, count_so_far FROM {{running_word_count_stream}}
        UNION ALL
        SELECT 'window-updates', sensor || '@' || window_start_ms, unnest(range(readings)) + 1
        FROM {{window_stats_stream}}
    """)
    assert_same_rows(
        aggregate_update_feed(spark, data_dir).drop("record_ts", "msg_body"), expected
    )


def make_heated_room_readings(start_ms: int, degrees: float) -> list[dict]:
    """Build readings for a room that is ``degrees`` warmer than outdoors for one hour."""
    timestamps = (start_ms, start_ms + HOUR_MS)
    return [
        row
        for ms in timestamps
        for row in (reading(ms, degrees), reading(ms, 0.0, OUTDOOR))
    ]


def test_rerun_overwrites_affected_days_and_carries_balance_forward(
    spark, table, output
):
    def write(records: list[dict]) -> list[tuple]:
        statements = write_daily_statements(
            table(RECORD_SCHEMA, *assign_offsets(records)), output
        )
        assert_same_rows(
            spark.read.parquet(output).select(*statements.columns), statements
        )
        return [row[-2:] for row in statements.orderBy("bill_day").collect()]

    three_days = write(
        make_heated_room_readings(0, 1.0)
        + make_heated_room_readings(DAY_MS, 2.0)
        + make_heated_room_readings(2 * DAY_MS, 1.0)
    )
    assert three_days == [(1.0, 1.0), (48.0, 49.0), (24.0, 73.0)]
    assert write(make_heated_room_readings(DAY_MS, 2.0)) == write([]) == three_days
    assert write(make_heated_room_readings(DAY_MS + HOUR_MS, 3.0)) == [
        (1.0, 1.0),
        (75.0, 76.0),
        (23.0, 99.0),
    ]


def test_rerun_overwrites_signed_bills(spark, inbox, output):
    for start_ms in (0, DAY_MS):
        inbox.send(*make_heated_room_readings(start_ms, -1.0))
        replay_signed_bills(spark, inbox.run.source, output)
    expected = [(-1.0 * HOUR_MS * hours,) for hours in (0, 1, 24, 25)]
    assert_same_rows(spark.read.parquet(output).select("bill"), expected)
    assert_same_rows(
        Store(spark, f"{output}/_history").read("bill double"), expected[:2]
    )
