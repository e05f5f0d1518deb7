"""Tests that each data quality check expressible in SQL matches its reference query."""

import pytest

from doorstep.quality import events, files, gps, orders, profiles, sql
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    events.courier_id_variants: sql.COURIER_ID_VARIANTS_SQL,
    events.landed_batch_timeliness: sql.LANDED_BATCH_TIMELINESS_SQL,
    files.csv_declared_read: sql.CSV_DECLARED_READ_SQL,
    files.csv_header_drift: sql.CSV_HEADER_DRIFT_SQL,
    files.csv_inferred_types: sql.CSV_INFERRED_TYPES_SQL,
    files.newest_file_per_folder: sql.NEWEST_FILE_PER_FOLDER_SQL,
    gps.gps_fanout_check: sql.GPS_FANOUT_CHECK_SQL,
    gps.gps_jumps: sql.GPS_JUMPS_SQL,
    gps.gps_quality_by_courier: sql.GPS_QUALITY_BY_COURIER_SQL,
    orders.order_status_reconciliation: sql.ORDER_STATUS_RECONCILIATION_SQL,
    orders.orders_quarantine: sql.ORDERS_QUARANTINE_SQL,
    orders.orders_snapshot_diff: sql.ORDERS_SNAPSHOT_DIFF_SQL,
    orders.status_orphans: sql.STATUS_ORPHANS_SQL,
    profiles.document_field_profile: sql.DOCUMENT_FIELD_PROFILE_SQL,
    profiles.feed_column_profile: sql.FEED_COLUMN_PROFILE_SQL,
    profiles.message_delay_profile: sql.MESSAGE_DELAY_PROFILE_SQL,
    profiles.status_vocabulary_audit: sql.STATUS_VOCABULARY_AUDIT_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])
