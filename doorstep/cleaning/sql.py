"""Reference implementation of the cleaning rules in DuckDB SQL.

Each package has a ``sql`` module that defines its expected query results as simply as possible,
without regard for scale. The tests compare the Spark jobs against these statements, which expect
the raw tables to be registered as views. This module holds their shared definitions.
"""

from __future__ import annotations


def parse_timestamp_sql(expr: str) -> str:
    expr = f"trim({expr}, ' ')"
    pattern = (
        r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    )
    offset = rf"regexp_extract({expr}, ':.*([+-]\d\d:\d\d)$', 1)"
    return rf"""CASE WHEN regexp_full_match({expr}, '{pattern}') THEN
        try_cast(regexp_extract({expr}, '^.{{10}}[T \d:.]*') AS TIMESTAMP)
        - coalesce(try_cast(ltrim(nullif({offset}, ''), '+') AS INTERVAL), INTERVAL 0 SECOND) END"""


def file_timestamp_sql(file_name: str) -> str:
    return rf"try_strptime(regexp_extract({file_name}, '\d{{8}}_\d{{6}}'), '%Y%m%d_%H%M%S')"


def parse_integer_sql(expr: str, data_type: str = "BIGINT") -> str:
    return rf"try_cast(regexp_extract({expr}, '^([+-]?\d+)(\.0)?$', 1) AS {data_type})"


def parse_double_sql(expr: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def seconds_between_sql(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def distance_m_sql(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    return f"""(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians({other_lat} - {lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians({other_lat}))
        * pow(sin(radians({other_lon} - {lon}) / 2), 2)))) + 0 * ({lat} + {other_lat}))"""


def order_status(raw_status: str) -> str:
    normalised = f"lower(trim({raw_status}, ' '))"
    return f"""CASE WHEN {normalised} IN ('delivered', 'complete') THEN 'delivered'
        WHEN {normalised} IN ('cancelled', 'canceled') THEN 'cancelled'
        WHEN {normalised} IN ('pending', 'in progress', 'processing') THEN 'pending' ELSE 'unknown' END"""


def event_status_sql(raw_status: str) -> str:
    normalised = f"lower(trim({raw_status}, ' '))"
    return f"""CASE WHEN {normalised} IN ('picked_up', 'pickup', 'collected') THEN 'picked_up'
        WHEN {normalised} IN ('in_transit', 'on_the_way', 'shipped') THEN 'in_transit'
        WHEN {normalised} IN ('delivered', 'completed') THEN 'delivered'
        WHEN {normalised} IN ('cancelled', 'canceled') THEN 'cancelled' ELSE 'unknown' END"""


LIFECYCLE_STEP_SQL = "list_position(['unknown', 'picked_up', 'in_transit', 'delivered', 'cancelled'], status)"
VALID_POSITION_SQL = "(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)"


def file_rows_sql(relation: str, offset: int = 0) -> str:
    """Build a subquery for the rows of the latest file (``offset`` 0) or the previous one (1)."""
    return f"""(SELECT * EXCLUDE (file_name) FROM {relation} WHERE file_name = (
        SELECT file_name FROM {relation} GROUP BY file_name
        ORDER BY {file_timestamp_sql("file_name")} DESC NULLS LAST, file_name LIMIT 1 OFFSET {offset}))"""


def rank_orders_sql(relation: str) -> str:
    return f"""(SELECT *, row_number() OVER (PARTITION BY order_id
        ORDER BY {parse_timestamp_sql("order_ts")} DESC NULLS LAST, customer_id, item_id, quantity, price,
        status, note, order_ts) AS place FROM {relation})"""


def clean_orders_sql(relation: str) -> str:
    return f"""(SELECT order_id, customer_id, item_id, quantity, price,
        {order_status("r.status")} AS status, {parse_timestamp_sql("r.order_ts")} AS order_ts, note,
        (quantity::DECIMAL(19, 0) * try_cast(price::VARCHAR AS DECIMAL(10, 2)))::DECIMAL(21, 2)
            AS total_order_value
        FROM {rank_orders_sql(relation)} r WHERE place = 1 AND lower(trim(r.status, ' ')) <> 'test')"""


def clean_inventory_sql(relation: str) -> str:
    def initcap_sql(expr: str) -> str:
        words = f"string_split(trim({expr}, ' '), ' ')"
        return f"array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN {words}], ' ')"

    return rf"""(SELECT * REPLACE ({initcap_sql("name")} AS name, {initcap_sql("category")} AS category,
        coalesce(stock_level, 0) AS stock_level,
        CASE WHEN regexp_full_match(last_update, '\d\d-\d\d-\d{{4}} \d\d:\d\d')
            THEN try_strptime(last_update, '%d-%m-%Y %H:%M') END AS last_update),
        coalesce(stock_level, 0) = 0 AS stock_alert_flag FROM {relation})"""


def deduplicate_items_sql(relation: str, keys: str = "item_id") -> str:
    return f"""(SELECT * FROM {relation} WHERE item_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {keys}
            ORDER BY last_update DESC NULLS LAST, stock_level, name, category, warehouse) = 1)"""


def clean_status_sql(relation: str, orders: str) -> str:
    return f"""(SELECT order_id, courier_id, {event_status_sql("s.status")} AS status,
        {parse_timestamp_sql("s.ts")} AS ts FROM {relation} s WHERE order_id IN (SELECT order_id FROM {orders}))"""


def clean_gps_sql(relation: str, status_events: str) -> str:
    return f"""(SELECT g.courier_id, lat, lon, {parse_timestamp_sql("g.ts")} AS event_time, s.status
        FROM {relation} g LEFT JOIN {status_events} s ON s.courier_id = g.courier_id WHERE {VALID_POSITION_SQL})"""


def _distinct_events_sql(relation: str) -> str:
    return f"""(SELECT DISTINCT order_id, courier_id, {event_status_sql("s.status")} AS status,
        {parse_timestamp_sql("ts")} AS event_time
        FROM {relation} s WHERE order_id IS NOT NULL AND event_time IS NOT NULL)"""


def _usable_pings_sql(relation: str) -> str:
    return f"""(SELECT *, {parse_timestamp_sql("ts")} AS event_time FROM {relation}
        WHERE courier_id IS NOT NULL AND event_time IS NOT NULL AND {VALID_POSITION_SQL})"""


def deduplicate_pings_sql(pings: str) -> str:
    return f"""(SELECT courier_id, event_time, lat, lon FROM {pings}
        QUALIFY row_number() OVER (PARTITION BY courier_id, event_time ORDER BY lat, lon) = 1)"""


def legs_sql(points: str) -> str:
    return f"""(SELECT *, {seconds_between_sql("from_time", "event_time")} AS duration,
        {distance_m_sql("from_lat", "from_lon", "lat", "lon")} AS length, length / duration AS speed,
        duration <= 300 AND speed <= 40 AS good
        FROM (SELECT *, lag(event_time) OVER w AS from_time, lag(lat) OVER w AS from_lat,
                  lag(lon) OVER w AS from_lon
              FROM {points} WINDOW w AS (PARTITION BY courier_id ORDER BY event_time)))"""


def order_timeline_sql(orders: str, events: str) -> str:
    return f"""(SELECT o.order_id, item_id, order_ts, o.status AS order_status, courier_id,
        picked_up_at, delivered_at, cancelled_at, coalesce(event_count, 0) AS event_count,
        last_status
        FROM {orders} o LEFT JOIN (
            SELECT order_id, count(*) AS event_count,
                first(courier_id ORDER BY event_time, courier_id) FILTER (status = 'picked_up')
                    AS courier_id,
                min(event_time) FILTER (status = 'picked_up') AS picked_up_at,
                min(event_time) FILTER (status = 'delivered') AS delivered_at,
                min(event_time) FILTER (status = 'cancelled') AS cancelled_at,
                last(status ORDER BY event_time, {LIFECYCLE_STEP_SQL}) FILTER (status <> 'unknown') AS last_status
            FROM {events} GROUP BY order_id) e ON e.order_id = o.order_id
        WHERE o.order_id IS NOT NULL)"""


def _messages(table: str) -> str:
    return f"""(SELECT message_id, make_timestamp(epoch_us(publish_time)) AS publish_time, payload,
        CASE WHEN octet_length(payload) = 0 THEN 'empty' WHEN body IS NULL THEN 'not_utf8'
            WHEN NOT json_valid(body) THEN 'not_json'
            WHEN json_type(body) <> 'OBJECT' THEN 'not_object' END AS reason,
        CASE WHEN reason IS NULL THEN body END AS doc
        FROM (SELECT *, try(decode(payload)) AS body FROM {table}))"""


def json_field_sql(name: str) -> str:
    return f"nullif(json_extract_string(doc, '$.{name}'), '')"


def _blanks_to_null_sql(table: str, *columns: str) -> str:
    replacements = ", ".join(f"nullif({name}, '') AS {name}" for name in columns)
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


DEFINITIONS_SQL = f"""
order_rows AS {_blanks_to_null_sql("orders_landed", "status", "order_ts", "note")},
live_order_rows AS {_blanks_to_null_sql("orders_source", "status", "order_ts", "note")},
inventory_rows AS
    {_blanks_to_null_sql("inventory_landed", "name", "category", "warehouse", "last_update")},
status_rows AS {_blanks_to_null_sql("status_landed", "courier_id", "status", "ts")},
gps_rows AS {_blanks_to_null_sql("gps_landed", "courier_id", "ts")},
status_deliveries AS {_messages("status_messages")},
gps_deliveries AS {_messages("gps_messages")},
live_status_rows AS (
    SELECT {parse_integer_sql(json_field_sql("order_id"))} AS order_id, {json_field_sql("courier_id")} AS courier_id,
        {json_field_sql("status")} AS status, {json_field_sql("ts")} AS ts
    FROM status_deliveries WHERE reason IS NULL),
live_gps_rows AS (
    SELECT {json_field_sql("courier_id")} AS courier_id, {parse_double_sql(json_field_sql("lat"))} AS lat,
        {parse_double_sql(json_field_sql("lon"))} AS lon, {json_field_sql("ts")} AS ts, message_id, publish_time
    FROM gps_deliveries WHERE reason IS NULL),
item_documents AS MATERIALIZED (
    SELECT doc FROM inventory_docs
    WHERE CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' END),
live_inventory_rows AS (
    SELECT {parse_integer_sql(json_field_sql("item_id"))} AS item_id, {json_field_sql("name")} AS name,
        {json_field_sql("category")} AS category, {json_field_sql("warehouse")} AS warehouse,
        {parse_integer_sql(json_field_sql("stock_level"), "INTEGER")} AS stock_level,
        {json_field_sql("last_update")} AS last_update
    FROM item_documents),
curated_orders AS {clean_orders_sql(file_rows_sql("order_rows"))},
live_orders AS {clean_orders_sql("live_order_rows")},
curated_inventory AS {clean_inventory_sql(file_rows_sql("inventory_rows"))},
curated_status AS {clean_status_sql(file_rows_sql("status_rows"), "curated_orders")},
items AS {deduplicate_items_sql("curated_inventory")},
snapshot_rows AS (
    SELECT *, {file_timestamp_sql("file_name")} AS snapshot_at FROM inventory_rows
    WHERE snapshot_at IS NOT NULL),
appearances AS {deduplicate_items_sql(clean_inventory_sql("snapshot_rows"), "item_id, snapshot_at")},
reported_events AS {_distinct_events_sql("status_rows")},
live_events AS {_distinct_events_sql("live_status_rows")},
pings AS {_usable_pings_sql("gps_rows")},
live_pings AS {_usable_pings_sql("live_gps_rows")},
points AS {deduplicate_pings_sql("pings")},
legs AS {legs_sql("points")},
timeline AS {order_timeline_sql("curated_orders", "reported_events")},
trips AS (
    SELECT * FROM timeline
    WHERE courier_id IS NOT NULL
        AND {seconds_between_sql("picked_up_at", "delivered_at")} BETWEEN 0 AND 14400),
trip_ends AS (
    SELECT order_id, side, lat, lon
    FROM (SELECT *, unnest(['pickup', 'drop']) AS side,
              unnest([picked_up_at, delivered_at]) AS reported_at FROM trips) t
    JOIN points p ON p.courier_id = t.courier_id
        AND abs({seconds_between_sql("reported_at", "event_time")}) <= 120
    QUALIFY row_number() OVER (PARTITION BY order_id, side
        ORDER BY abs({seconds_between_sql("reported_at", "event_time")}), event_time) = 1),
located_trips AS (
    SELECT t.*, a.lat AS pickup_lat, a.lon AS pickup_lon, b.lat AS drop_lat, b.lon AS drop_lon,
        {distance_m_sql("a.lat", "a.lon", "b.lat", "b.lon")} AS straight_m
    FROM trips t LEFT JOIN trip_ends a ON a.order_id = t.order_id AND a.side = 'pickup'
        LEFT JOIN trip_ends b ON b.order_id = t.order_id AND b.side = 'drop')
"""


def build_statement(query: str) -> str:
    """Wrap ``query`` in a complete statement with the shared CTEs in scope."""
    return f"WITH {DEFINITIONS_SQL} SELECT * FROM ({query})"
