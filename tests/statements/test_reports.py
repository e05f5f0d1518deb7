"""Tests that each report expressible in SQL matches its reference query."""

import pytest

from doorstep.reports import areas, deliveries, sales, sql, stock, tracks, trips
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    areas.busy_zones: sql.BUSY_ZONES_SQL,
    areas.courier_density_grid: sql.COURIER_DENSITY_GRID_SQL,
    areas.travel_time_from_pickups: sql.TRAVEL_TIME_FROM_PICKUPS_SQL,
    deliveries.courier_daily_scorecard: sql.COURIER_DAILY_SCORECARD_SQL,
    deliveries.delivery_time_by_warehouse: sql.DELIVERY_TIME_BY_WAREHOUSE_SQL,
    deliveries.open_order_peaks: sql.OPEN_ORDER_PEAKS_SQL,
    deliveries.order_timeline: sql.ORDER_TIMELINE_SQL,
    deliveries.status_transitions: sql.STATUS_TRANSITIONS_SQL,
    deliveries.warehouse_courier_pools: sql.WAREHOUSE_COURIER_POOLS_SQL,
    sales.customer_cohort_retention: sql.CUSTOMER_COHORT_RETENTION_SQL,
    sales.daily_order_summary: sql.DAILY_ORDER_SUMMARY_SQL,
    sales.items_also_bought: sql.ITEMS_ALSO_BOUGHT_SQL,
    sales.revenue_rollup: sql.REVENUE_ROLLUP_SQL,
    sales.top_items_per_warehouse: sql.TOP_ITEMS_PER_WAREHOUSE_SQL,
    stock.pending_order_allocation: sql.PENDING_ORDER_ALLOCATION_SQL,
    stock.stock_alert_summary: sql.STOCK_ALERT_SUMMARY_SQL,
    stock.stock_at_order_time: sql.STOCK_AT_ORDER_TIME_SQL,
    stock.stock_days_of_cover: sql.STOCK_DAYS_OF_COVER_SQL,
    stock.stock_movements: sql.STOCK_MOVEMENTS_SQL,
    stock.stockout_spells: sql.STOCKOUT_SPELLS_SQL,
    tracks.courier_daily_distance: sql.COURIER_DAILY_DISTANCE_SQL,
    tracks.courier_encounters: sql.COURIER_ENCOUNTERS_SQL,
    tracks.courier_shifts: sql.COURIER_SHIFTS_SQL,
    tracks.courier_stops: sql.COURIER_STOPS_SQL,
    tracks.courier_utilisation: sql.COURIER_UTILISATION_SQL,
    tracks.gps_status_asof: sql.GPS_STATUS_ASOF_SQL,
    tracks.track_resample: sql.TRACK_RESAMPLE_SQL,
    trips.delivery_routes: sql.DELIVERY_ROUTES_SQL,
    trips.nearest_couriers_at_pickup: sql.NEAREST_COURIERS_AT_PICKUP_SQL,
    trips.origin_destination_flows: sql.ORIGIN_DESTINATION_FLOWS_SQL,
    trips.trip_endpoints: sql.TRIP_ENDPOINTS_SQL,
    trips.warehouse_locations: sql.WAREHOUSE_LOCATIONS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])
