"""DuckDB reference queries used to test each streaming job's output once its input is drained."""

from doorstep.cleaning.sql import (
    LIFECYCLE_STEP_SQL,
    parse_double_sql,
    json_field_sql,
    seconds_between_sql,
    build_statement,
)

LAND_STATUS_EVENTS_SQL = build_statement("SELECT * FROM live_status_rows")

LAND_GPS_EVENTS_SQL = build_statement(
    "SELECT courier_id, lat, lon, ts FROM live_gps_rows"
)

GPS_SCHEMA_EVOLUTION_SQL = build_statement(f"""
    SELECT *
    FROM (SELECT {json_field_sql("courier_id")} AS courier_id, {parse_double_sql(json_field_sql("lat"))} AS lat,
              {parse_double_sql(json_field_sql("lon"))} AS lon, {json_field_sql("ts")} AS ts, unnest(json_keys(doc)) AS field,
              unnest(json_extract_string(doc, '$.*')) AS value
          FROM gps_deliveries WHERE reason IS NULL)
    WHERE field NOT IN ('', 'courier_id', 'lat', 'lon', 'ts') AND value <> ''
""")

MESSAGE_DEAD_LETTERS_SQL = build_statement("""
    SELECT feed, message_id, publish_time, reason, count(*) AS deliveries,
        hex(payload) AS payload_hex
    FROM (SELECT 'status' AS feed, * FROM status_deliveries
          UNION ALL SELECT 'gps', * FROM gps_deliveries)
    WHERE reason IS NOT NULL GROUP BY ALL
""")

STREAM_CURATED_STATUS_SQL = build_statement("""
    SELECT * FROM live_events SEMI JOIN live_orders USING (order_id)
""")

STREAM_ORDER_STATE_SQL = build_statement(f"""
    SELECT order_id, status, courier_id, event_time AS status_time,
        min(event_time) OVER (PARTITION BY order_id) AS first_time
    FROM live_events WHERE status <> 'unknown'
    QUALIFY row_number() OVER (PARTITION BY order_id
        ORDER BY event_time DESC, {LIFECYCLE_STEP_SQL} DESC, courier_id) = 1
""")

STREAM_OVERDUE_DELIVERIES_SQL = build_statement("""
    SELECT order_id, min(event_time) FILTER (status = 'picked_up') AS picked_up_at,
        picked_up_at + INTERVAL 1200 SECOND AS due_at,
        min(event_time) FILTER (status IN ('delivered', 'cancelled')) AS closed_at
    FROM live_events GROUP BY order_id
    HAVING due_at < (SELECT max(publish_time) FROM status_deliveries)
        AND (closed_at IS NULL OR closed_at > due_at)
""")

STREAM_COURIER_POSITION_SQL = build_statement("""
    SELECT courier_id, event_time, lat, lon FROM live_pings
    QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY event_time DESC, lat, lon) = 1
""")

STREAM_FLEET_WINDOWS_SQL = build_statement(f"""
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        floor(lat)::INTEGER AS area_lat, floor(lon)::INTEGER AS area_lon,
        count(DISTINCT message_id) FILTER (NOT late) AS pings,
        count(DISTINCT courier_id) FILTER (NOT late) AS couriers,
        count(DISTINCT message_id) FILTER (late) AS late_pings
    FROM (SELECT *, {seconds_between_sql("event_time", "publish_time")} > 600 AS late FROM live_pings)
    GROUP BY ALL
""")

STREAM_SIGNAL_LOSS_SQL = build_statement("""
    SELECT *
    FROM (SELECT courier_id, event_time AS lost_at,
              lead(event_time) OVER (PARTITION BY courier_id ORDER BY event_time) AS resumed_at
          FROM live_pings)
    WHERE coalesce(resumed_at, (SELECT max(publish_time) FROM gps_deliveries))
        > lost_at + INTERVAL 300 SECOND
""")

STREAM_GPS_STATUS_JOIN_SQL = build_statement(f"""
    SELECT e.*, ping_time, lat, lon
    FROM live_events e LEFT JOIN (
        SELECT DISTINCT courier_id, event_time AS ping_time, lat, lon FROM live_pings) p
        ON p.courier_id = e.courier_id AND abs({seconds_between_sql("event_time", "ping_time")}) <= 120
    WHERE status IN ('picked_up', 'delivered')
""")

STREAM_STOCK_ALERTS_SQL = build_statement("""
    SELECT item_id, snapshot_at,
        CASE WHEN stock_alert_flag THEN 'raised' ELSE 'cleared' END AS notice, warehouse,
        stock_level
    FROM appearances
    QUALIFY stock_alert_flag
        <> lag(stock_alert_flag, 1, false) OVER (PARTITION BY item_id ORDER BY snapshot_at)
""")
