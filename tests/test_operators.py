"""Test the generic operators against brute-force implementations on random data."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airstrata.operators import graph, ranking, spatial
from airstrata.operators.history import with_validity
from airstrata.operators.timeline import Timeline
from tests.samples import local_datetime, collect_multiset, make_df, collect_rows

TIMELINE = Timeline(["key"], "time")
SERIES_SCHEMA = "key string, time timestamp_ntz, value int"


def random_time(rng: random.Random):
    """Return a random timestamp within a second of the hour, on one of a few unevenly spaced days."""
    day = rng.choice([0, 1, 2, 5, 40])
    hour = rng.randrange(24)
    return local_datetime("03-09 00:00") + timedelta(
        days=day, hours=hour, seconds=rng.choice([-1, 0, 1])
    )


@pytest.fixture(scope="module")
def series() -> list[tuple]:
    rng = random.Random(1)
    samples_per_key = {"busy": 200, "quiet": 6, "single": 1, "constant": 30}
    key_time_pairs = sorted(
        {
            (key, random_time(rng))
            for key, size in samples_per_key.items()
            for _ in range(size)
        }
    )
    return [
        (key, time, 1 if key == "constant" else rng.choice([1, 1, 2]))
        for key, time in key_time_pairs
    ]


def test_with_neighbours_finds_adjacent_rows_across_empty_days(spark, series):
    expected = []
    for _, rows in itertools.groupby(series, key=lambda row: row[0]):
        keys, times, _ = zip(*rows)
        expected += zip(
            keys, times, itertools.count(1), (None, *times), (*times[1:], None)
        )
    result_df = TIMELINE.with_neighbours(
        make_df(spark, SERIES_SCHEMA, series), ["time"]
    )
    assert (
        sorted(
            collect_rows(
                result_df, "key", "time", "position", "previous.time", "next.time"
            )
        )
        == expected
    )


def test_as_of_join_returns_one_row_per_event(spark, series):
    rng = random.Random(2)
    events = [
        (rng.choice(["busy", "quiet", "unknown"]), random_time(rng)) for _ in range(300)
    ]
    events += [
        ("quiet", local_datetime("03-20 12:00")),
        ("quiet", local_datetime("01-01 00:00")),
    ] * 2

    def get_latest_state_time(key, time):
        return max(
            (row[1] for row in series if row[0] == key and row[1] <= time), default=None
        )

    events_with_nulls = [(None, local_datetime("03-20 12:00")), ("busy", None)]
    states_df = make_df(spark, SERIES_SCHEMA, series).select(
        "key", "time", col("time").alias("since")
    )
    result_df = TIMELINE.as_of_join(
        make_df(spark, "key string, time timestamp_ntz", events + events_with_nulls),
        states_df,
    )
    expected = [(*event, get_latest_state_time(*event)) for event in events] + [
        (*event, None) for event in events_with_nulls
    ]
    assert collect_multiset(result_df) == Counter(expected)


@pytest.mark.parametrize("before, after", [(3 * 3600, 0), (30 * 3600, 3599)])
def test_sliding_windows_cross_midnight(spark, series, before, after):
    def sum_window(key, time):
        return sum(
            v
            for k, t, v in series
            if k == key and -before <= (t - time).total_seconds() <= after
        )

    result_df = TIMELINE.sliding(
        make_df(spark, SERIES_SCHEMA, series), {"value": F.sum("value")}, before, after
    )
    assert sorted(collect_rows(result_df)) == [
        (key, time, sum_window(key, time)) for key, time, _ in series
    ]


def test_runs_are_merged_across_days(spark, series):
    expected = []
    for (key, value), rows in itertools.groupby(
        series, key=lambda row: (row[0], row[2])
    ):
        times = [time for _, time, _ in rows]
        expected.append((key, times[0], times[-1], len(times), len(times) * value))
    runs_df = TIMELINE.merge_runs(
        make_df(spark, SERIES_SCHEMA, series),
        lambda previous, current: previous["value"] == current["value"],
        ["value"],
    )
    assert (
        sorted(
            collect_rows(runs_df, "key", "first.time", "last.time", "length", "value")
        )
        == expected
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.sets(
        st.tuples(
            st.sampled_from("ab"),
            st.sampled_from(
                [
                    local_datetime("01-31 23:59:59"),
                    local_datetime("02-01 00:00"),
                    local_datetime("03-10 02:30"),
                ]
            ),
            st.none() | st.integers(0, 500),
        ),
        min_size=1,
    )
)
def test_each_version_ends_one_millisecond_before_next_starts(spark, rows):
    expected = set()
    sorted_rows = sorted(rows, key=lambda row: (*row[:2], row[2] is None, row[2]))
    for _, group in itertools.groupby(sorted_rows, key=lambda row: row[0]):
        versions = list(group)
        next_starts = [time for _, time, _ in versions[1:]] + [datetime(5999, 1, 1)]
        expected |= {
            (*row, end - timedelta(milliseconds=1))
            for row, end in zip(versions, next_starts)
        }
    readings_df = make_df(spark, SERIES_SCHEMA, rows)
    assert collect_multiset(
        with_validity(readings_df, TIMELINE, ["value"], "valid_to")
    ) == Counter(expected)


def test_exact_percentiles_use_nearest_rank(spark):
    groups = {size: [i // 2 for i in range(size)] for size in (1, 2, 10, 11, 100, 101)}
    df = make_df(
        spark, "key int, value int", [(key, v) for key in groups for v in groups[key]]
    )
    result_df = ranking.exact_percentiles(df, ["key"], "value", {"p50": 50, "p99": 99})
    assert sorted(collect_rows(result_df)) == [
        (
            n,
            n,
            *(values[-(-percentile * n // 100) - 1] for percentile in (50, 99)),
        )
        for n, values in groups.items()
    ]


def test_top_n_includes_ties_at_last_rank(spark):
    df = make_df(
        spark, "key int, value int", [(1, value) for value in (9, 9, 7, 7, 7, 5)]
    )
    assert collect_multiset(
        ranking.top_n_with_ties(df, ["key"], "value", 3), "value", "rank"
    ) == {
        (9, 1): 2,
        (7, 3): 3,
    }


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    components_df = graph.connected_components(
        make_df(spark, "source int, target int", edges)
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (n, 500) for n in (*range(501, 600), 999)
    ]
    assert sorted(collect_rows(components_df)) == expected


def test_page_rank_redistributes_dangling_node_scores(spark):
    weights = np.random.default_rng(4).integers(0, 3, (8, 8))
    weights[[2, 5]] = 0
    weights[:, 0] = 0
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 8
    )
    expected = np.full(8, 1 / 8)
    for _ in range(5):
        expected = 0.85 * expected @ transition_matrix + 0.15 / 8
    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]
    scores_df = graph.page_rank(
        make_df(spark, "source int, target int, weight int", edges), 5, 0.85
    )
    assert [score for _, score in sorted(collect_rows(scores_df))] == pytest.approx(
        expected, abs=1e-12
    )


def test_nearest_site_handles_dense_clusters_pole_and_antimeridian(spark):
    rng = random.Random(5)

    def sample_coordinates(count: int, spread_deg: float) -> list[tuple[float, float]]:
        def jitter(centre: float) -> float:
            return centre + rng.uniform(-spread_deg, spread_deg)

        mid_latitude_points = [(jitter(45), jitter(10)) for _ in range(count)]
        antimeridian_points = [
            (jitter(0), jitter(360) % 360 - 180) for _ in range(count)
        ]
        polar_points = [
            (90 - abs(jitter(0)), rng.uniform(-180, 180)) for _ in range(count)
        ]
        return mid_latitude_points + antimeridian_points + polar_points

    def to_unit_vector(latitude: float, longitude: float) -> list[float]:
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return [
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        ]

    sites = [
        (*position, site_id)
        for site_id, position in enumerate(
            sample_coordinates(150, 0.01) + sample_coordinates(9, 0.5)
        )
    ]
    query_points = sample_coordinates(30, 0.02) + sample_coordinates(60, 2)
    result_df = spatial.with_nearest_site(
        make_df(spark, "latitude double, longitude double", query_points),
        make_df(spark, "latitude double, longitude double, site int", sites),
        reach_km=100,
    )
    actual = {row[:2]: row[2:] for row in collect_rows(result_df)}
    assert len(actual) == len(query_points)
    for point in query_points:
        chord, site = min(
            (math.dist(to_unit_vector(*point), to_unit_vector(*site[:2])), site[2])
            for site in sites
        )
        distance_km = 2 * spatial.EARTH_RADIUS_KM * math.asin(chord / 2)
        assert actual[point] == (
            (site, pytest.approx(distance_km, abs=1e-6))
            if distance_km <= 100
            else (None, None)
        )
