"""Test reports that have no SQL equivalent against brute-force or exact results."""

from __future__ import annotations

import math
from itertools import groupby

from pyspark.sql import functions as F

from doorstep.dataset import Dataset
from doorstep.operators import proximity
from doorstep.reports import estimates, sql, trips
from tests.comparing import assert_matches_sql, assert_same_rows, exact, collect_rows


def simplify_route_reference(route: list[tuple]) -> list[tuple]:
    """Simplify a route with recursive Douglas-Peucker. Each row must end with lat and lon."""
    start = complex(*route[0][-2:])
    end = complex(*route[-1][-2:])

    def distance_to_segment(row: tuple) -> float:
        offset = complex(*row[-2:]) - start
        projection = (offset / (end - start)).real if end != start else 0
        return abs(offset - min(max(projection, 0), 1) * (end - start))

    farthest_idx = max(
        range(1, len(route) - 1), key=lambda i: distance_to_segment(route[i]), default=0
    )
    if (
        not farthest_idx
        or distance_to_segment(route[farthest_idx]) <= trips.SIMPLIFY_TOLERANCE_DEGREES
    ):
        return [route[0], route[-1]][: len(route)]
    return (
        simplify_route_reference(route[: farthest_idx + 1])
        + simplify_route_reference(route[farthest_idx:])[1:]
    )


def test_simplified_routes(spark, data_dir):
    route_points = exact(
        data_dir,
        """SELECT order_id, event_time, lat, lon FROM trips JOIN points USING (courier_id)
        WHERE event_time BETWEEN picked_up_at AND delivered_at""",
    )
    points_by_trip = groupby(sorted(route_points), key=lambda row: row[0])
    expected = [
        row
        for _, route in points_by_trip
        for row in simplify_route_reference(list(route))
    ]
    assert 0 < len(expected) < len(route_points)
    assert_same_rows(trips.route_simplify(spark, data_dir), expected)


def test_expanding_radius_search_in_dense_area_matches_sql(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(proximity, "CROWDED_BUCKET", 0.1)
    data = Dataset(spark, awkward_dir)
    radii = proximity.compute_search_radii(data.pings, trips.DISPATCH_RADIUS_M)
    assert len(radii) == 3
    nearest_df = trips.find_nearest_couriers(data.located_trips, data.points, radii)
    assert_matches_sql(nearest_df, awkward_dir, sql.NEAREST_COURIERS_AT_PICKUP_SQL)


def test_approx_active_couriers_are_within_tolerance(spark, data_dir):
    expected = exact(
        data_dir,
        """SELECT day, count(*) FILTER (event_time::DATE = day),
            count(DISTINCT courier_id) FILTER (event_time::DATE = day), count(DISTINCT courier_id)
        FROM (SELECT DISTINCT event_time::DATE AS day FROM pings)
            JOIN pings ON event_time::DATE BETWEEN day - 6 AND day GROUP BY day""",
    )
    actual = collect_rows(estimates.approx_active_couriers(spark, data_dir))
    for actual_row, expected_row in zip(sorted(actual), sorted(expected), strict=True):
        assert actual_row[:2] == expected_row[:2]
        assert all(
            abs(a - e) <= max(2, 0.05 * e)
            for a, e in zip(actual_row[2:], expected_row[2:])
        )


def test_approx_speed_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    query = """SELECT hour(event_time), list(speed ORDER BY speed) FROM legs
        WHERE good AND speed >= 1 GROUP BY ALL"""
    speeds_by_hour = dict(exact(data_dir, query))
    actual = collect_rows(estimates.approx_speed_quantiles(spark, data_dir))
    assert {hour: leg_count for hour, leg_count, *_ in actual} == {
        h: len(s) for h, s in speeds_by_hour.items()
    }
    for hour, leg_count, *quantiles in actual:
        for probability, speed in zip((0.1, 0.5, 0.9), quantiles):
            lower_bound = speeds_by_hour[hour][
                max(math.floor((probability - 0.01) * leg_count), 1) - 1
            ]
            upper_bound = speeds_by_hour[hour][
                min(math.ceil((probability + 0.01) * leg_count), leg_count - 1)
            ]
            assert lower_bound - 1e-9 <= speed <= upper_bound + 1e-9


def assert_heavy_senders(actual: list[tuple], exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    reported_couriers = {courier for courier, _, _ in actual}
    assert reported_couriers >= {
        courier for courier, count in exact_counts.items() if count >= 0.002 * total
    }
    for courier, estimate, reported_total in actual:
        assert reported_total == total
        assert exact_counts[courier] >= 0.001 * total
        assert abs(estimate - exact_counts[courier]) <= math.ceil(0.001 * total)


def test_heavy_senders(spark, data_dir):
    query = "SELECT courier_id, count(*) FROM gps_rows WHERE courier_id IS NOT NULL GROUP BY ALL"
    actual = collect_rows(estimates.approx_heavy_senders(spark, data_dir))
    assert_heavy_senders(actual, dict(exact(data_dir, query)))


def test_heavy_hitters_with_high_cardinality_ids(spark):
    row_id = F.col("id")
    courier_id = (
        F.when(row_id % 3 == 0, 0).when(row_id % 7 == 0, row_id % 329).otherwise(row_id)
    )
    pings_df = spark.range(200_000, numPartitions=4).select(
        courier_id.cast("string").alias("courier_id")
    )
    actual = collect_rows(estimates.estimate_heavy_hitters(pings_df))
    assert len(actual) == 47
    assert_heavy_senders(
        actual, dict(collect_rows(pings_df.groupBy("courier_id").count()))
    )
