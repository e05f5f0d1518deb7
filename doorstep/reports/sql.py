"""DuckDB reference queries that produce the expected report results for the tests."""

from doorstep.cleaning.sql import (
    LIFECYCLE_STEP_SQL,
    VALID_POSITION_SQL,
    distance_m_sql,
    parse_timestamp_sql,
    seconds_between_sql,
    build_statement,
)

DAILY_ORDER_SUMMARY_SQL = build_statement("""
    SELECT order_ts::DATE AS order_date, status, count(*) AS order_count,
        count(DISTINCT customer_id) AS customers, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(total_order_value), 0)::DECIMAL(31, 2) AS order_value,
        count(*) - count(total_order_value) AS unvalued_orders
    FROM curated_orders GROUP BY ALL
""")

REVENUE_ROLLUP_SQL = build_statement("""
    SELECT CASE grouping(warehouse, category) WHEN 0 THEN 'category' WHEN 1 THEN 'warehouse'
            ELSE 'total' END AS level,
        warehouse, category, count(*) AS order_count,
        coalesce(sum(total_order_value) FILTER (status = 'delivered'), 0)::DECIMAL(31, 2)
            AS revenue,
        coalesce(sum(total_order_value) FILTER (status = 'cancelled'), 0)::DECIMAL(31, 2)
            AS cancelled_value
    FROM curated_orders LEFT JOIN items USING (item_id) GROUP BY ROLLUP (warehouse, category)
""")

TOP_ITEMS_PER_WAREHOUSE_SQL = build_statement("""
    SELECT warehouse,
        row_number() OVER (PARTITION BY warehouse ORDER BY sum(quantity) DESC, item_id)::INTEGER
            AS place,
        item_id, name, sum(quantity)::BIGINT AS units, stock_alert_flag
    FROM curated_orders JOIN items USING (item_id)
    WHERE status = 'delivered' AND quantity > 0 AND warehouse IS NOT NULL
    GROUP BY warehouse, item_id, name, stock_alert_flag QUALIFY place <= 10
""")

CUSTOMER_COHORT_RETENTION_SQL = build_statement("""
    WITH visits AS (
        SELECT customer_id, date_trunc('week', order_ts)::DATE AS monday,
            min(monday) OVER (PARTITION BY customer_id) AS cohort_week
        FROM curated_orders
        WHERE status = 'delivered' AND customer_id IS NOT NULL AND order_ts IS NOT NULL),
    cohorts AS (
        SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL)
    SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_later,
        count(DISTINCT customer_id) AS customers, cohort_size,
        count(DISTINCT customer_id) / cohort_size AS retention
    FROM visits JOIN cohorts USING (cohort_week) GROUP BY cohort_week, weeks_later, cohort_size
""")

_LATEST_SNAPSHOT_AT = "(SELECT max(snapshot_at) FROM snapshot_rows)"

STOCK_ALERT_SUMMARY_SQL = build_statement(f"""
    SELECT warehouse, category, count(*) AS item_count,
        count(*) FILTER (stock_alert_flag) AS alerts, alerts / item_count AS alert_share,
        count(*) FILTER (stock_level < 0) AS negative_stock,
        coalesce(sum(stock_level) FILTER (stock_level > 0), 0)::BIGINT AS units,
        count(*) FILTER (last_update IS NULL OR last_update < as_of - INTERVAL 7 DAY) AS stale
    FROM (SELECT *, {_LATEST_SNAPSHOT_AT} AS as_of FROM items) GROUP BY warehouse, category
""")

PENDING_ORDER_ALLOCATION_SQL = build_statement("""
    SELECT order_id, item_id, quantity,
        (least(wanted, supply) - least(wanted - quantity, supply))::BIGINT AS allocated,
        quantity - allocated AS shortfall
    FROM (SELECT *, greatest(coalesce(stock_level, 0), 0) AS supply,
              sum(quantity) OVER (PARTITION BY item_id ORDER BY order_ts, order_id) AS wanted
          FROM curated_orders LEFT JOIN items USING (item_id)
          WHERE status = 'pending' AND order_id IS NOT NULL AND quantity > 0)
""")

STOCK_DAYS_OF_COVER_SQL = build_statement(f"""
    SELECT item_id, warehouse, stock_level, coalesce(sum(quantity), 0)::BIGINT AS units_14d,
        greatest(stock_level, 0)::BIGINT * 14 / nullif(units_14d, 0) AS days_of_cover
    FROM items LEFT JOIN (
        SELECT * FROM curated_orders
        WHERE status <> 'cancelled' AND quantity > 0 AND order_ts < {_LATEST_SNAPSHOT_AT}
            AND order_ts >= {_LATEST_SNAPSHOT_AT} - INTERVAL 14 DAY) USING (item_id)
    GROUP BY item_id, warehouse, stock_level
""")

STOCKOUT_SPELLS_SQL = build_statement("""
    SELECT item_id, min(snapshot_at) AS started_at, ended_at,
        first(warehouse ORDER BY snapshot_at) AS warehouse, count(*) AS snapshots
    FROM (SELECT *, (SELECT min(b.snapshot_at) FROM appearances b WHERE b.item_id = a.item_id
              AND b.snapshot_at > a.snapshot_at AND NOT b.stock_alert_flag) AS ended_at
          FROM appearances a WHERE stock_alert_flag)
    GROUP BY item_id, ended_at
""")

STOCK_AT_ORDER_TIME_SQL = build_statement("""
    SELECT order_id, o.item_id, status, snapshot_at, warehouse, stock_level,
        quantity > stock_level AS oversold
    FROM curated_orders o LEFT JOIN appearances a
        ON a.item_id = o.item_id AND snapshot_at <= order_ts
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY snapshot_at DESC) = 1
""")

STOCK_MOVEMENTS_SQL = build_statement("""
    SELECT p.*, coalesce(sum(quantity), 0)::BIGINT AS units_ordered,
        units_ordered + closing_stock - opening_stock AS unexplained_units
    FROM (SELECT item_id, lag(snapshot_at) OVER w AS period_start, snapshot_at AS period_end,
              warehouse, lag(stock_level) OVER w AS opening_stock, stock_level AS closing_stock
          FROM appearances WINDOW w AS (PARTITION BY item_id ORDER BY snapshot_at)) p
    LEFT JOIN (SELECT * FROM curated_orders WHERE status <> 'cancelled' AND quantity > 0) o
        ON o.item_id = p.item_id AND order_ts >= period_start AND order_ts < period_end
    WHERE period_start IS NOT NULL
    GROUP BY p.item_id, period_start, period_end, warehouse, opening_stock, closing_stock
""")

ITEMS_ALSO_BOUGHT_SQL = build_statement("""
    WITH purchases AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS buyers,
            count(DISTINCT customer_id) OVER () AS customers
        FROM (SELECT DISTINCT customer_id, item_id FROM curated_orders
              WHERE status = 'delivered' AND customer_id <> 3000000000 AND item_id IS NOT NULL))
    SELECT a.item_id, b.item_id AS other_item_id,
        row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id)::INTEGER
            AS rank,
        count(*) AS shared_customers, count(*) / a.buyers AS confidence,
        confidence / (b.buyers / b.customers) AS lift
    FROM purchases a JOIN purchases b ON a.customer_id = b.customer_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.buyers, b.buyers, b.customers QUALIFY rank <= 10
""")

ORDER_TIMELINE_SQL = build_statement("SELECT * FROM timeline")

DELIVERY_TIME_BY_WAREHOUSE_SQL = build_statement(f"""
    SELECT warehouse, order_ts::DATE AS order_date, count(*) AS deliveries,
        count(*) FILTER (taken <= 1800) AS on_time, avg(taken) AS mean_seconds,
        list(taken ORDER BY taken)[(count(*) * 50 + 99) // 100] AS median_seconds,
        list(taken ORDER BY taken)[(count(*) * 95 + 99) // 100] AS p95_seconds
    FROM (SELECT *, {seconds_between_sql("order_ts", "delivered_at")} AS taken FROM timeline)
        LEFT JOIN items USING (item_id)
    WHERE taken >= 0 GROUP BY warehouse, order_date
""")

COURIER_DAILY_SCORECARD_SQL = build_statement("""
    SELECT courier_id, work_date, count(*) FILTER (status = 'picked_up') AS picked_up,
        count(*) FILTER (status = 'delivered') AS delivered,
        count(*) FILTER (status = 'cancelled') AS cancelled,
        coalesce(sum(total_order_value) FILTER (status = 'delivered'), 0)::DECIMAL(31, 2)
            AS delivered_value,
        min(earliest) AS first_event, max(latest) AS last_event
    FROM (SELECT courier_id, event_time::DATE AS work_date, order_id, e.status, total_order_value,
              min(event_time) AS earliest, max(event_time) AS latest
          FROM reported_events e JOIN curated_orders USING (order_id)
          WHERE courier_id IS NOT NULL GROUP BY ALL)
    GROUP BY courier_id, work_date
""")

OPEN_ORDER_PEAKS_SQL = build_statement("""
    WITH periods AS (
        SELECT order_id, warehouse, order_ts,
            least(delivered_at, cancelled_at, order_ts + INTERVAL 4 HOUR) AS closed_at
        FROM timeline LEFT JOIN items USING (item_id) WHERE closed_at > order_ts),
    levels AS (
        SELECT a.order_id, a.warehouse, a.order_ts, count(*) AS open_orders
        FROM periods a JOIN periods b ON a.warehouse IS NOT DISTINCT FROM b.warehouse
            AND b.order_ts <= a.order_ts AND a.order_ts < b.closed_at
        GROUP BY ALL)
    SELECT warehouse, order_ts::DATE AS order_date, count(*) AS opened,
        max(open_orders) AS peak_open,
        first(order_ts ORDER BY open_orders DESC, order_ts) AS peak_at
    FROM levels GROUP BY warehouse, order_date
""")

STATUS_TRANSITIONS_SQL = build_statement(f"""
    SELECT from_status, to_status, count(*) AS transitions,
        count(DISTINCT order_id) AS order_count, avg(taken) AS mean_seconds,
        CASE WHEN from_status = 'start' THEN to_status IN ('picked_up', 'cancelled')
            ELSE from_status IN ('picked_up', 'in_transit') AND to_status <> 'picked_up'
        END AS allowed
    FROM (SELECT order_id, lag(status, 1, 'start') OVER w AS from_status, status AS to_status,
              {seconds_between_sql("lag(event_time) OVER w", "event_time")} AS taken
          FROM reported_events WHERE status <> 'unknown'
          WINDOW w AS (PARTITION BY order_id ORDER BY event_time, {LIFECYCLE_STEP_SQL}))
    GROUP BY from_status, to_status
""")

WAREHOUSE_COURIER_POOLS_SQL = build_statement("""
    WITH RECURSIVE served AS MATERIALIZED (
        SELECT DISTINCT courier_id, warehouse FROM timeline JOIN items USING (item_id)
        WHERE courier_id IS NOT NULL AND warehouse IS NOT NULL),
    linked(warehouse, other) AS (
        SELECT warehouse, warehouse FROM served
        UNION
        SELECT l.warehouse, b.warehouse FROM linked l JOIN served a ON a.warehouse = l.other
            JOIN served b ON b.courier_id = a.courier_id)
    SELECT l.warehouse, min(other) AS pool, count(DISTINCT other) AS pool_warehouses,
        count(DISTINCT courier_id) AS pool_couriers
    FROM linked l JOIN served s ON s.warehouse = l.other GROUP BY l.warehouse
""")

TRIP_ENDPOINTS_SQL = build_statement("""
    SELECT order_id, courier_id, pickup_lat, pickup_lon, drop_lat, drop_lon, straight_m
    FROM located_trips
""")

ORIGIN_DESTINATION_FLOWS_SQL = build_statement(f"""
    SELECT floor(pickup_lat * 256)::INTEGER AS from_lat,
        floor(pickup_lon * 256)::INTEGER AS from_lon, floor(drop_lat * 256)::INTEGER AS to_lat,
        floor(drop_lon * 256)::INTEGER AS to_lon, count(*) AS trips,
        count(DISTINCT courier_id) AS couriers,
        avg({seconds_between_sql("picked_up_at", "delivered_at")}) AS mean_seconds
    FROM located_trips WHERE straight_m IS NOT NULL GROUP BY ALL
""")

WAREHOUSE_LOCATIONS_SQL = build_statement("""
    SELECT warehouse, count(*) AS pickups, quantile_disc(pickup_lat, 0.5) AS lat,
        quantile_disc(pickup_lon, 0.5) AS lon
    FROM located_trips JOIN items USING (item_id)
    WHERE warehouse IS NOT NULL AND pickup_lat IS NOT NULL GROUP BY warehouse
""")

DELIVERY_ROUTES_SQL = build_statement("""
    SELECT order_id, t.courier_id, count(event_time) AS point_count,
        coalesce(sum(length) FILTER (good AND from_time >= picked_up_at), 0) AS distance_m,
        max(duration) FILTER (from_time >= picked_up_at) AS longest_gap_seconds
    FROM trips t LEFT JOIN legs l
        ON l.courier_id = t.courier_id AND event_time BETWEEN picked_up_at AND delivered_at
    GROUP BY order_id, t.courier_id
""")

NEAREST_COURIERS_AT_PICKUP_SQL = build_statement(f"""
    SELECT order_id,
        row_number() OVER (PARTITION BY order_id ORDER BY distance_m, courier_id)::INTEGER AS place,
        courier_id, distance_m, seen_at
    FROM (SELECT order_id, p.courier_id, event_time AS seen_at,
              {distance_m_sql("pickup_lat", "pickup_lon", "lat", "lon")} AS distance_m
          FROM located_trips t JOIN points p ON p.courier_id <> t.courier_id
              AND event_time BETWEEN picked_up_at - INTERVAL 300 SECOND AND picked_up_at
          QUALIFY event_time = max(event_time) OVER (PARTITION BY order_id, p.courier_id))
    WHERE distance_m <= 3000 QUALIFY place <= 3
""")

GPS_STATUS_ASOF_SQL = build_statement(f"""
    SELECT g.courier_id, lat, lon, g.event_time, status, order_id, e.event_time AS status_time
    FROM (SELECT *, {parse_timestamp_sql("ts")} AS event_time FROM gps_rows WHERE {VALID_POSITION_SQL}) g
    ASOF LEFT JOIN (
        SELECT * FROM reported_events WHERE order_id IN (SELECT order_id FROM curated_orders)
        QUALIFY row_number() OVER (PARTITION BY courier_id, event_time
            ORDER BY {LIFECYCLE_STEP_SQL} DESC, order_id DESC) = 1) e
        ON e.courier_id = g.courier_id AND g.event_time >= e.event_time
""")

COURIER_DAILY_DISTANCE_SQL = build_statement("""
    SELECT courier_id, event_time::DATE AS work_date, count(*) AS point_count,
        coalesce(sum(length) FILTER (good), 0) AS distance_m,
        coalesce(sum(duration) FILTER (good), 0) AS tracked_seconds,
        count(*) FILTER (NOT good) AS skipped_legs
    FROM legs GROUP BY courier_id, work_date
""")

COURIER_SHIFTS_SQL = build_statement("""
    SELECT s.courier_id, shift_start, shift_end, point_count, count(DISTINCT order_id) AS delivered
    FROM (SELECT courier_id, min(event_time) AS shift_start, max(event_time) AS shift_end,
              count(*) AS point_count
          FROM (SELECT *, count(*) FILTER (duration > 1800)
                    OVER (PARTITION BY courier_id ORDER BY event_time) AS shift FROM legs)
          GROUP BY courier_id, shift) s
    LEFT JOIN reported_events e ON e.courier_id = s.courier_id AND status = 'delivered'
        AND event_time BETWEEN shift_start AND shift_end
    GROUP BY ALL
""")

COURIER_UTILISATION_SQL = build_statement("""
    SELECT courier_id, minute::DATE AS work_date, count(DISTINCT minute) AS worked_minutes,
        count(DISTINCT minute) FILTER (busy) AS busy_minutes,
        busy_minutes / worked_minutes AS utilisation
    FROM (SELECT courier_id, date_trunc('minute', event_time) AS minute, false AS busy FROM pings
          UNION ALL
          SELECT courier_id, unnest(generate_series(date_trunc('minute', picked_up_at),
              delivered_at, INTERVAL 1 MINUTE)), true FROM trips)
    GROUP BY courier_id, work_date
""")

COURIER_STOPS_SQL = build_statement(f"""
    SELECT courier_id, min(event_time) AS started_at, max(event_time) AS ended_at,
        count(*) AS point_count, arg_min(lat, event_time) AS lat, arg_min(lon, event_time) AS lon
    FROM (SELECT *, count(*) FILTER (length > 30 OR duration > 300)
              OVER (PARTITION BY courier_id ORDER BY event_time) AS run FROM legs)
    GROUP BY courier_id, run HAVING {seconds_between_sql("started_at", "ended_at")} >= 300
""")

TRACK_RESAMPLE_SQL = build_statement(f"""
    SELECT courier_id, event_time AS minute_at, lat, lon, false AS interpolated
    FROM points WHERE event_time = date_trunc('minute', event_time)
    UNION ALL
    SELECT courier_id, minute_at,
        from_lat + (lat - from_lat) * ({seconds_between_sql("from_time", "minute_at")} / duration),
        from_lon + (lon - from_lon) * ({seconds_between_sql("from_time", "minute_at")} / duration), true
    FROM (SELECT *, unnest(range(date_trunc('minute', from_time), event_time, INTERVAL 1 MINUTE))
              AS minute_at FROM legs WHERE good)
    WHERE minute_at > from_time
""")

COURIER_ENCOUNTERS_SQL = build_statement(f"""
    WITH located AS (SELECT * FROM points WHERE lat <> 0 OR lon <> 0)
    SELECT a.courier_id AS courier_a, b.courier_id AS courier_b,
        least(a.event_time, b.event_time)::DATE AS contact_date, count(*) AS contacts,
        min(least(a.event_time, b.event_time)) AS first_contact,
        max(least(a.event_time, b.event_time)) AS last_contact
    FROM located a JOIN located b ON b.event_time >= a.event_time - INTERVAL 60 SECOND
        AND b.event_time <= a.event_time + INTERVAL 60 SECOND
    WHERE CASE WHEN a.courier_id < b.courier_id
        THEN {distance_m_sql("a.lat", "a.lon", "b.lat", "b.lon")} <= 50 END
    GROUP BY courier_a, courier_b, contact_date
""")

_CELL = "floor(lat * 256)::INTEGER AS cell_lat, floor(lon * 256)::INTEGER AS cell_lon"

COURIER_DENSITY_GRID_SQL = build_statement(f"""
    SELECT {_CELL}, hour(event_time)::INTEGER AS hour_of_day, count(*) AS point_count,
        count(DISTINCT courier_id) AS couriers, count(DISTINCT event_time::DATE) AS active_days
    FROM points GROUP BY ALL
""")

BUSY_ZONES_SQL = build_statement(f"""
    WITH RECURSIVE busy AS MATERIALIZED (
        SELECT {_CELL}, count(DISTINCT courier_id) AS couriers
        FROM points GROUP BY ALL HAVING couriers >= 3),
    touching AS MATERIALIZED (
        SELECT [a.cell_lat, a.cell_lon] AS cell, [b.cell_lat, b.cell_lon] AS other
        FROM busy a JOIN busy b
            ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1),
    linked AS (
        SELECT cell, other FROM touching
        UNION
        SELECT l.cell, t.other FROM linked l JOIN touching t ON t.cell = l.other)
    SELECT cell_lat, cell_lon, couriers, min(other)[1] AS zone_lat, min(other)[2] AS zone_lon,
        count(*) AS zone_cells
    FROM busy JOIN linked ON cell = [cell_lat, cell_lon] GROUP BY cell_lat, cell_lon, couriers
""")

TRAVEL_TIME_FROM_PICKUPS_SQL = build_statement(f"""
    WITH RECURSIVE visits AS (
        SELECT courier_id, event_time, [cell_lat, cell_lon] AS cell
        FROM (SELECT *, {_CELL} FROM points)
        QUALIFY cell IS DISTINCT FROM lag(cell) OVER (PARTITION BY courier_id ORDER BY event_time)),
    hops AS MATERIALIZED (
        SELECT origin, cell AS target, min(taken) AS cost
        FROM (SELECT cell, lag(cell) OVER w AS origin,
                  epoch_us(event_time) - epoch_us(lag(event_time) OVER w) AS taken
              FROM visits WINDOW w AS (PARTITION BY courier_id ORDER BY event_time))
        WHERE taken <= 600e6 AND abs(cell[1] - origin[1]) <= 1 AND abs(cell[2] - origin[2]) <= 1
        GROUP BY ALL),
    best(cell, cost) USING KEY (cell) AS (
        SELECT [floor(pickup_lat * 256)::INTEGER, floor(pickup_lon * 256)::INTEGER], 0::BIGINT
        FROM located_trips WHERE pickup_lat IS NOT NULL GROUP BY 1 HAVING count(*) >= 5
        UNION ALL
        (SELECT target, min(b.cost + h.cost) FROM best b JOIN hops h ON origin = b.cell
             LEFT JOIN recurring.best known ON known.cell = target
         WHERE known.cost IS NULL OR b.cost + h.cost < known.cost GROUP BY target))
    SELECT cell[1] AS cell_lat, cell[2] AS cell_lon, cost / 1e6 AS travel_seconds FROM best
""")
