"""DuckDB reference queries that produce the expected results for the quality check tests."""

from doorstep.cleaning.sql import (
    VALID_POSITION_SQL,
    clean_orders_sql,
    event_status_sql,
    json_field_sql,
    file_rows_sql,
    parse_integer_sql,
    order_status,
    rank_orders_sql,
    parse_timestamp_sql,
    seconds_between_sql,
    file_timestamp_sql,
    build_statement,
)
from doorstep.feeds import FEEDS, ORDERS

# One row per CSV file, with the header and each data record parsed into a list of fields.
PARSED_FILES_SQL = r"""(
    SELECT path, feed, coalesce(lines[1], []) AS header, lines[2:] AS records
    FROM (SELECT *, [[CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END
              FOR c IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
              FOR line IN regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')] AS lines
          FROM csv_files WHERE path LIKE '%.csv'))"""


def csv_field_sql(name: str) -> str:
    return f"nullif(record[list_position(header, '{name}')], '')"


NEWEST_FILE_PER_FOLDER_SQL = build_statement(f"""
    SELECT folder, count(*) FILTER (is_csv) AS csv_count,
        first(path ORDER BY stamped DESC NULLS LAST, path) FILTER (is_csv) AS newest_path,
        max(stamped) FILTER (is_csv) AS stamp
    FROM (SELECT path, regexp_extract(path, '(?s)^(.*)/', 1) AS folder, path LIKE '%.csv' AS is_csv,
              {file_timestamp_sql("split_part(path, '/', -1)")} AS stamped FROM csv_files)
    GROUP BY folder
""")

CSV_DECLARED_READ_SQL = build_statement(f"""
    SELECT path, {parse_integer_sql(csv_field_sql("item_id"))} AS item_id, {csv_field_sql("name")} AS name,
        {csv_field_sql("category")} AS category, {csv_field_sql("warehouse")} AS warehouse,
        {parse_integer_sql(csv_field_sql("stock_level"), "INTEGER")} AS stock_level,
        {csv_field_sql("last_update")} AS last_update,
        (item_id IS NULL AND {csv_field_sql("item_id")} IS NOT NULL)::INTEGER
            + (stock_level IS NULL AND {csv_field_sql("stock_level")} IS NOT NULL)::INTEGER AS bad_cells
    FROM (SELECT path, header, unnest(records) AS record FROM {PARSED_FILES_SQL}
          WHERE feed = 'inventory')
""")

CSV_INFERRED_TYPES_SQL = build_statement(rf"""
    SELECT path, place::INTEGER AS position, column_name, count(c) AS filled_cells,
        CASE WHEN count(c) = 0 THEN 'string'
            WHEN count(c) = count(try_cast(whole AS INTEGER)) THEN 'int'
            WHEN count(c) = count(try_cast(whole AS BIGINT)) THEN 'bigint'
            WHEN bool_and(regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                THEN 'double'
            WHEN count(c) = count({parse_timestamp_sql("c")}) THEN 'timestamp' ELSE 'string'
        END AS inferred_type
    FROM (SELECT path, place, header[place] AS column_name, nullif(record[place], '') AS c,
              regexp_extract(c, '^[+-]?\d+$') AS whole
          FROM (SELECT *, unnest(range(1, len(header) + 1)) AS place
                FROM (SELECT path, header, unnest(records || [[]]) AS record
                      FROM {PARSED_FILES_SQL} WHERE feed = 'orders')))
    GROUP BY path, place, column_name
""")

_EXPECTED_HEADERS = ", ".join(
    f"('{feed.name}', {list(feed.columns)})" for feed in FEEDS
)

CSV_HEADER_DRIFT_SQL = build_statement(f"""
    SELECT path, feed,
        CASE WHEN header = [] THEN 'empty' WHEN missing <> [] THEN 'missing'
            WHEN extra <> [] THEN 'extra' WHEN header <> expected THEN 'reordered' ELSE 'ok'
        END AS verdict,
        coalesce(array_to_string(missing, ','), '') AS missing_columns,
        coalesce(array_to_string(extra, ','), '') AS extra_columns, len(records) AS record_count,
        len([r FOR r IN records IF len(r) <> len(header)]) AS ragged_count
    FROM (SELECT *, [c FOR c IN expected IF NOT list_contains(header, c)] AS missing,
              [c FOR c IN header IF NOT list_contains(expected, c)] AS extra
          FROM {PARSED_FILES_SQL} JOIN (VALUES {_EXPECTED_HEADERS}) f(feed, expected) USING (feed))
""")

DOCUMENT_FIELD_PROFILE_SQL = build_statement("""
    WITH typed AS (
        SELECT key AS field,
            CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(type)
            END AS json_type
        FROM item_documents, json_each(doc))
    SELECT field, json_type, count(*) AS doc_count FROM typed GROUP BY ALL
    UNION ALL
    SELECT field, 'absent', (SELECT count(*) FROM item_documents) - count(*) AS lacking
    FROM typed GROUP BY field HAVING lacking > 0
""")

_FEED_TABLES = {
    "orders": "order_rows",
    "inventory": "inventory_rows",
    "status": "status_rows",
    "gps": "gps_rows",
}

FEED_COLUMN_PROFILE_SQL = build_statement(
    " UNION ALL ".join(
        f"""SELECT '{feed.name}' AS feed, file_name, '{name}' AS column_name,
            count(*) AS row_count, count(*) - count({name}) AS null_count,
            count(DISTINCT {name}) AS distinct_count,
            rank() OVER (ORDER BY {file_timestamp_sql("file_name")} DESC NULLS LAST, file_name) = 1 AS is_newest
        FROM {_FEED_TABLES[feed.name]} GROUP BY file_name"""
        for feed in FEEDS
        for name in feed.columns
    )
)

STATUS_VOCABULARY_AUDIT_SQL = build_statement(f"""
    SELECT 'orders' AS feed, status AS raw_status,
        CASE WHEN lower(trim(status, ' ')) <> 'test' THEN {order_status("status")}
            ELSE 'dropped' END AS mapped_status,
        mapped_status = 'unknown' AND {event_status_sql("status")} <> 'unknown' AS known_elsewhere,
        count(*) AS row_count
    FROM order_rows GROUP BY status
    UNION ALL
    SELECT 'status', status, {event_status_sql("status")} AS mapped_status,
        mapped_status = 'unknown' AND {order_status("status")} <> 'unknown', count(*)
    FROM status_rows GROUP BY status
""")

MESSAGE_DELAY_PROFILE_SQL = build_statement(f"""
    SELECT feed, date_trunc('hour', publish_time) AS hour_start,
        sum(copies)::BIGINT AS deliveries, count(*) AS messages, count(reason) AS rejected,
        count(delay) AS timed, count(*) FILTER (delay > 600) AS late,
        count(*) FILTER (delay < 0) AS early,
        list(delay ORDER BY delay)[(timed * 50 + 99) // 100] AS median_delay,
        list(delay ORDER BY delay)[(timed * 99 + 99) // 100] AS p99_delay
    FROM (SELECT feed, message_id, publish_time, reason, count(*) AS copies,
              {seconds_between_sql(parse_timestamp_sql(json_field_sql("ts")), "publish_time")} AS delay
          FROM (SELECT 'status' AS feed, * FROM status_deliveries
                UNION ALL SELECT 'gps', * FROM gps_deliveries)
          GROUP BY ALL)
    GROUP BY feed, hour_start
""")

ORDERS_QUARANTINE_SQL = build_statement(f"""
    SELECT * EXCLUDE (place),
        CASE WHEN place > 1 THEN 'duplicate' WHEN status IS NULL THEN 'null_status'
            WHEN lower(trim(status, ' ')) = 'test' THEN 'test' END AS reason
    FROM {rank_orders_sql(file_rows_sql("order_rows"))} WHERE reason IS NOT NULL
""")

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in ORDERS.columns
    if name != "order_id"
)

ORDERS_SNAPSHOT_DIFF_SQL = build_statement(f"""
    SELECT coalesce(a.order_id, b.order_id) AS order_id,
        CASE WHEN a.order_id IS NULL THEN 'added' WHEN b.order_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        CASE WHEN change = 'changed' THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns,
        a.status AS old_status, b.status AS new_status, a.total_order_value AS old_value,
        b.total_order_value AS new_value
    FROM {clean_orders_sql(file_rows_sql("order_rows", 1))} a
        FULL JOIN curated_orders b ON a.order_id = b.order_id
    WHERE coalesce(a.order_id, b.order_id) IS NOT NULL AND changed_columns IS DISTINCT FROM ''
""")

STATUS_ORPHANS_SQL = build_statement(f"""
    SELECT order_id,
        CASE WHEN order_id IS NULL THEN 'no_id'
            WHEN order_id IN (SELECT order_id FROM {file_rows_sql("order_rows")}) THEN 'removed'
            WHEN order_id IN (SELECT order_id FROM order_rows) THEN 'purged' ELSE 'unknown'
        END AS reason,
        count(*) AS event_rows, min({parse_timestamp_sql("ts")}) AS first_time,
        max({parse_timestamp_sql("ts")}) AS last_time
    FROM status_rows ANTI JOIN curated_orders USING (order_id) GROUP BY order_id
""")

ORDER_STATUS_RECONCILIATION_SQL = build_statement("""
    SELECT order_id, order_status, last_status,
        CASE WHEN booked AND reported THEN 'conflict' WHEN reported THEN 'order_behind'
            WHEN last_status IS NULL THEN 'no_events' ELSE 'events_behind' END AS finding,
        total_order_value
    FROM (SELECT *, order_status IN ('delivered', 'cancelled') AS booked,
              last_status IN ('delivered', 'cancelled') AS reported FROM timeline)
        JOIN curated_orders USING (order_id)
    WHERE (booked OR reported) AND order_status IS DISTINCT FROM last_status
""")

GPS_QUALITY_BY_COURIER_SQL = build_statement(f"""
    SELECT courier_id, count(*) AS pings, count(*) FILTER {VALID_POSITION_SQL} AS valid_position,
        count(*) FILTER (lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon))
            AS missing_position,
        count(*) - valid_position - missing_position AS out_of_range,
        count(*) FILTER (lat = 0 AND lon = 0) AS zero_position,
        count(*) - count({parse_timestamp_sql("ts")}) AS unreadable_time,
        count(*) - count(DISTINCT (lat, lon, ts)) AS repeats
    FROM gps_rows GROUP BY courier_id
""")

GPS_FANOUT_CHECK_SQL = build_statement(f"""
    SELECT *, output_rows / sum(output_rows) OVER () AS output_share
    FROM (SELECT courier_id, pings, coalesce(reports, 0) AS status_events,
              pings * coalesce(reports, 1) AS output_rows
          FROM (SELECT courier_id, count(*) AS pings FROM {file_rows_sql("gps_rows")}
                WHERE {VALID_POSITION_SQL} GROUP BY ALL)
          LEFT JOIN (SELECT courier_id, count(*) AS reports FROM curated_status GROUP BY ALL)
              USING (courier_id))
""")

GPS_JUMPS_SQL = build_statement("""
    SELECT courier_id, event_time, lat, lon, speed AS speed_in,
        lead(speed) OVER (PARTITION BY courier_id ORDER BY event_time) AS speed_out
    FROM legs QUALIFY speed_in > 40 AND speed_out > 40
""")

_EVENT_ROWS = """(SELECT 'status' AS feed, file_name, courier_id, ts FROM status_rows
    UNION ALL SELECT 'gps', file_name, courier_id, ts FROM gps_rows)"""

LANDED_BATCH_TIMELINESS_SQL = build_statement(f"""
    WITH flushes AS (
        SELECT DISTINCT feed, file_name, {file_timestamp_sql("file_name")} AS flushed_at FROM {_EVENT_ROWS})
    SELECT feed, file_name, flushed_at, previous_flush, count(*) AS row_count,
        count(*) - count(event_time) AS untimed_rows,
        count(*) FILTER (event_time <= previous_flush) AS late_rows,
        count(*) FILTER (event_time > flushed_at) AS future_rows
    FROM (SELECT *, {parse_timestamp_sql("ts")} AS event_time FROM {_EVENT_ROWS})
    JOIN (SELECT *, (SELECT max(flushed_at) FROM flushes b
              WHERE b.feed = a.feed AND b.flushed_at < a.flushed_at) AS previous_flush
          FROM flushes a) USING (feed, file_name)
    GROUP BY ALL
""")

COURIER_ID_VARIANTS_SQL = build_statement(f"""
    SELECT courier_id,
        first(courier_id) OVER (PARTITION BY lower(trim(courier_id, ' '))
            ORDER BY count(*) DESC, courier_id) AS usual_id,
        count(*) FILTER (feed = 'status') AS status_rows, count(*) FILTER (feed = 'gps') AS gps_rows
    FROM {_EVENT_ROWS} GROUP BY courier_id QUALIFY courier_id <> usual_id
""")
