"""DuckDB reference queries used in tests to verify the output of the batch jobs."""

from doorstep.cleaning.sql import (
    clean_gps_sql,
    clean_inventory_sql,
    clean_status_sql,
    parse_double_sql,
    event_status_sql,
    legs_sql,
    deduplicate_items_sql,
    deduplicate_pings_sql,
    rank_orders_sql,
    parse_timestamp_sql,
    build_statement,
    order_timeline_sql,
)
from doorstep.quality.sql import PARSED_FILES_SQL, csv_field_sql

ORDERS_EXPORT_SQL = build_statement("SELECT * FROM live_order_rows")

INVENTORY_EXPORT_SQL = build_statement("SELECT * FROM live_inventory_rows")

PUBLISH_AND_LAND_EVENTS_SQL = build_statement(f"""
    SELECT feed, ({parse_timestamp_sql("ts")})::DATE AS event_date, count(*) AS published, count(*) AS landed
    FROM (SELECT 'status' AS feed, ts FROM status_rows UNION ALL SELECT 'gps', ts FROM gps_rows)
    GROUP BY ALL
""")

ORDERS_INFERRED_REFRESH_SQL = build_statement("SELECT * FROM live_orders")

SOURCES_TO_CURATED_SQL = build_statement(f"""
    WITH live_status AS {clean_status_sql("live_status_rows", "live_orders")}
    SELECT table_name, label, count(*) AS row_count
    FROM (SELECT 'orders' AS table_name, status AS label FROM live_orders
          UNION ALL
          SELECT 'inventory', CASE WHEN stock_alert_flag THEN 'alert' ELSE 'no_alert' END
          FROM {clean_inventory_sql("live_inventory_rows")}
          UNION ALL
          SELECT 'status', status FROM live_status
          UNION ALL
          SELECT 'gps', coalesce(status, 'none') FROM {clean_gps_sql("live_gps_rows", "live_status")})
    GROUP BY ALL
""")

SOURCES_TO_REPORTS_SQL = build_statement(f"""
    SELECT report, label, count(*) AS row_count, coalesce(fsum(amount), 0) AS total
    FROM (SELECT 'daily_order_summary' AS report, status AS label,
              sum(total_order_value)::DOUBLE AS amount
          FROM live_orders GROUP BY order_ts::DATE, status
          UNION ALL
          SELECT 'order_timeline', coalesce(last_status, 'none'), event_count
          FROM {order_timeline_sql("live_orders", "live_events")}
          UNION ALL
          SELECT 'courier_daily_distance', event_time::DATE::VARCHAR, sum(length) FILTER (good)
          FROM {legs_sql(deduplicate_pings_sql("live_pings"))} GROUP BY courier_id, event_time::DATE
          UNION ALL
          SELECT 'orders_quarantine', CASE WHEN place > 1 THEN 'duplicate'
              WHEN status IS NULL THEN 'null_status'
              WHEN lower(trim(status, ' ')) = 'test' THEN 'test' END, quantity
          FROM {rank_orders_sql("live_order_rows")}
          UNION ALL
          SELECT 'stream_stock_alerts', 'raised', stock_level
          FROM {deduplicate_items_sql(clean_inventory_sql("live_inventory_rows"))} WHERE stock_alert_flag)
    WHERE label IS NOT NULL GROUP BY ALL
""")

ORDERS_UPSERT_SQL = build_statement("""
    SELECT b.*, CASE WHEN a.order_id IS NULL THEN 'inserted'
        WHEN a IS NOT DISTINCT FROM b THEN 'unchanged' ELSE 'updated' END AS action
    FROM live_orders b LEFT JOIN curated_orders a ON a.order_id = b.order_id
    WHERE b.order_id IS NOT NULL
    UNION ALL
    SELECT *, 'retained' FROM curated_orders ANTI JOIN live_order_rows USING (order_id)
    WHERE order_id IS NOT NULL
""")

INVENTORY_UPSERT_SQL = build_statement(f"""
    SELECT * EXCLUDE (offered),
        CASE WHEN NOT offered THEN 'kept' WHEN count(*) OVER (PARTITION BY item_id) = 1
            THEN 'inserted' ELSE 'updated' END AS action
    FROM (SELECT *, false AS offered FROM items
          UNION ALL SELECT *, true FROM {deduplicate_items_sql(clean_inventory_sql("live_inventory_rows"))})
    QUALIFY row_number() OVER (PARTITION BY item_id
        ORDER BY last_update DESC NULLS LAST, offered) = 1
""")

INVENTORY_HISTORY_SQL = build_statement("""
    WITH calendar AS (
        SELECT snapshot_at, rank() OVER (ORDER BY snapshot_at) AS number,
            lead(snapshot_at) OVER (ORDER BY snapshot_at) AS next_at
        FROM snapshot_rows GROUP BY snapshot_at)
    SELECT item_id, min(snapshot_at) AS valid_from, last(next_at ORDER BY snapshot_at) AS valid_to,
        name, category, warehouse, stock_level
    FROM (SELECT *, number - row_number() OVER (PARTITION BY item_id, name, category, warehouse,
              stock_level ORDER BY snapshot_at) AS run
          FROM appearances JOIN calendar USING (snapshot_at))
    GROUP BY item_id, name, category, warehouse, stock_level, run
""")

STATUS_HISTORY_BACKFILL_SQL = build_statement(f"""
    SELECT order_id, courier_id, status, event_time, event_time::DATE AS event_date,
        count(*) AS copies, min(file_name) AS first_file
    FROM (SELECT * REPLACE ({event_status_sql("status")} AS status), {parse_timestamp_sql("ts")} AS event_time
          FROM status_rows SEMI JOIN curated_orders USING (order_id))
    WHERE event_time IS NOT NULL GROUP BY ALL
""")

COMPACT_GPS_FILES_SQL = build_statement(f"""
    SELECT {csv_field_sql("courier_id")} AS courier_id, {parse_double_sql(csv_field_sql("lat"))} AS lat,
        {parse_double_sql(csv_field_sql("lon"))} AS lon, {parse_timestamp_sql(csv_field_sql("ts"))} AS event_time,
        event_time::DATE AS event_date, path AS source_path
    FROM (SELECT path, header, unnest(records) AS record FROM {PARSED_FILES_SQL} WHERE feed = 'gps')
""")
