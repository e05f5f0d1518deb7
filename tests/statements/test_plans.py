"""Tests that each batch job expressible in SQL matches its reference query."""

import pytest

from doorstep.plans import (
    compaction,
    end_to_end,
    exports,
    item_versions,
    replay,
    reporting,
    sql,
    status_history,
    upserts,
)
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    compaction.compact_gps_files: sql.COMPACT_GPS_FILES_SQL,
    end_to_end.orders_inferred_refresh: sql.ORDERS_INFERRED_REFRESH_SQL,
    end_to_end.sources_to_curated: sql.SOURCES_TO_CURATED_SQL,
    exports.inventory_export: sql.INVENTORY_EXPORT_SQL,
    exports.orders_export: sql.ORDERS_EXPORT_SQL,
    item_versions.inventory_history: sql.INVENTORY_HISTORY_SQL,
    replay.publish_and_land_events: sql.PUBLISH_AND_LAND_EVENTS_SQL,
    reporting.sources_to_reports: sql.SOURCES_TO_REPORTS_SQL,
    status_history.status_history_backfill: sql.STATUS_HISTORY_BACKFILL_SQL,
    upserts.inventory_upsert: sql.INVENTORY_UPSERT_SQL,
    upserts.orders_upsert: sql.ORDERS_UPSERT_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])
