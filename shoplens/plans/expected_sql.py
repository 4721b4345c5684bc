"""Expected results in SQL (DuckDB dialect): what each query returns.

Each ``*_SQL`` constant is a complete query over the raw feeds registered as views
under their own names (``customer_feed``, ``order_feed`` ...). The tests run them
in DuckDB and compare with the Spark jobs. They restate the rules plainly, with
global windows and recursive CTEs where that is the clearest statement; they are
specifications, not the way the Spark jobs compute.

The cleaning steps are shared CTE fragments, joined by ``_with``.
"""

from __future__ import annotations

AS_OF_SQL = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"

# Money: a double rounded half up to cents on its shortest decimal text.
_MONEY = "CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))"


def money(x: str) -> str:
    return _MONEY.format(x=x)


CLEAN_PRODUCTS = f"""
clean_products AS (
  SELECT product_id,
         regexp_replace(coalesce(name, 'Product ' || product_id), '\\s+\\d+$', '') AS name,
         coalesce(category, 'Uncategorized') AS category,
         coalesce({money('price_usd')}, CAST(0 AS DECIMAL(18,2))) AS unit_price,
         1000 AS stock_quantity
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY line_no) AS rn
        FROM product_feed) WHERE rn = 1
)"""

CLEAN_CUSTOMERS = """
clean_customers AS (
  SELECT CAST(customer_id AS VARCHAR) AS customer_id,
         'user_' || customer_id AS username,
         coalesce(email, 'user' || customer_id || '@example.com') AS email,
         coalesce(name, 'User ' || customer_id) AS display_name,
         CASE WHEN country IS NULL OR country = '' THEN 'XX' ELSE substr(country, 1, 3) END AS country_code,
         coalesce(lower(marketing_opt_in) = 'true', false) AS opt_in_status,
         'customer' AS role
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY line_no) AS rn
        FROM customer_feed) WHERE rn = 1
)"""

RESOLVED_CUSTOMERS = """
resolved_customers AS (
  SELECT *, false AS is_placeholder FROM clean_customers
  UNION ALL
  SELECT b.customer_id, 'user_' || b.customer_id, 'user' || b.customer_id || '@ecommerce.local',
         'Customer ' || b.customer_id, 'XX', true, 'customer', true
  FROM (SELECT DISTINCT CAST(customer_id AS VARCHAR) AS customer_id FROM order_feed) b
  WHERE b.customer_id NOT IN (SELECT customer_id FROM clean_customers)
)"""

CLEAN_ORDERS = f"""
clean_orders AS (
  SELECT order_id, CAST(customer_id AS VARCHAR) AS customer_id,
         CASE WHEN regexp_full_match(order_time,
                   '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?')
              THEN CAST(TRY_CAST(replace(order_time, 'T', ' ') AS TIMESTAMP) AS TIMESTAMPTZ) END
           AS order_date,
         coalesce({money('total_usd')}, CAST(0 AS DECIMAL(18,2))) AS total_amount,
         'confirmed' AS status
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS rn FROM order_feed) WHERE rn = 1
)"""

CLEAN_ITEMS = """
clean_items AS (
  SELECT item_id, order_id, CAST(product_id AS VARCHAR) AS product_id,
         CAST(coalesce(quantity, 1) AS INTEGER) AS quantity
  FROM order_line_feed WHERE order_id IN (SELECT order_id FROM order_feed)
)"""

# Sequential replay of the load-time allocation, product by product (recursive CTE).
ALLOCATION = """
alloc_lines AS (
  SELECT i.item_id, i.order_id, i.product_id, i.quantity, o.order_date,
         p.stock_quantity AS stock,
         row_number() OVER (PARTITION BY i.product_id
                            ORDER BY o.order_date ASC NULLS LAST, i.order_id, i.item_id) AS seq
  FROM clean_items i JOIN clean_orders o USING (order_id)
  JOIN clean_products p ON p.product_id = i.product_id
),
alloc_walk AS (
  WITH RECURSIVE walk(product_id, seq, item_id, remaining, accepted) AS (
    SELECT product_id, CAST(0 AS BIGINT), CAST(NULL AS BIGINT), stock_quantity, CAST(NULL AS BOOLEAN)
    FROM clean_products
    UNION ALL
    SELECT l.product_id, l.seq, l.item_id,
           CASE WHEN l.quantity >= 1 AND l.quantity <= w.remaining
                THEN w.remaining - l.quantity ELSE w.remaining END,
           l.quantity >= 1 AND l.quantity <= w.remaining
    FROM walk w JOIN alloc_lines l ON l.product_id = w.product_id AND l.seq = w.seq + 1
  )
  SELECT item_id, remaining AS stock_after, accepted FROM walk WHERE seq > 0
),
allocation AS (
  SELECT i.item_id, i.order_id, i.product_id, i.quantity,
         coalesce(a.accepted, false) AS accepted, a.stock_after
  FROM clean_items i LEFT JOIN alloc_walk a USING (item_id)
),
sold AS (SELECT item_id, order_id, product_id, quantity FROM allocation WHERE accepted)"""

CLEAN_EVENTS = f"""
session_owner AS (
  SELECT session_id, arg_min(customer_id, CAST(customer_id AS DECIMAL(38,0))) AS owner
  FROM session_feed WHERE customer_id IS NOT NULL GROUP BY session_id
),
clean_events AS (
  SELECT c.event_id AS event_seq, coalesce(s.owner, 'unknown') AS customer_id, c.session_id,
         CASE WHEN lower(c.event_type) IN ('page_view', 'add_to_cart', 'checkout', 'purchase')
              THEN lower(c.event_type) ELSE 'page_view' END AS action_type,
         CAST(CAST(c.product_id AS DECIMAL(38,0)) AS VARCHAR) AS product_id,
         coalesce(c.event_time, {AS_OF_SQL}) AS event_time
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM click_feed) c
  LEFT JOIN session_owner s USING (session_id)
  WHERE c.rn = 1
)"""


def _with(*fragments: str) -> str:
    return "WITH " + ",".join(fragments) + "\n"


RFM_BASE = f"""
rfm_base AS (
  SELECT customer_id, max(order_date) AS last_date, count(*) AS frequency,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS monetary
  FROM clean_orders GROUP BY customer_id
),
rfm AS (
  SELECT customer_id,
         CAST(coalesce(floor(date_diff('microsecond', last_date, {AS_OF_SQL}) / 86400000000.0), 0) AS INTEGER)
           AS recency_days,
         frequency, monetary, last_date IS NULL AS undated
  FROM rfm_base
),
scored AS (
  SELECT customer_id, recency_days, frequency, monetary,
         CAST(ntile(4) OVER (ORDER BY undated DESC, recency_days DESC, customer_id) AS INTEGER) AS r_score,
         CAST(ntile(4) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
         CAST(ntile(4) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
  FROM rfm
),
rfm_segments AS (
  SELECT *, r_score + f_score + m_score AS total_score,
         CASE WHEN r_score + f_score + m_score >= 10 THEN 'Champions'
              WHEN r_score + f_score + m_score >= 8 THEN 'Loyal Customers'
              WHEN r_score + f_score + m_score >= 6 THEN 'Potential Loyalists'
              WHEN r_score + f_score + m_score >= 4 THEN 'At Risk'
              ELSE 'Lost' END AS segment
  FROM scored
)"""

RFM_SEGMENTS_SQL = _with(CLEAN_ORDERS, RFM_BASE) + "SELECT * FROM rfm_segments"

SEGMENT_COUNTS_SQL = _with(CLEAN_ORDERS, RFM_BASE) + \
    "SELECT segment, count(*) AS customers FROM rfm_segments GROUP BY segment"

TOP_CUSTOMERS_SQL = _with(CLEAN_ORDERS, RFM_BASE) + \
    "SELECT * FROM rfm_segments ORDER BY total_score DESC, customer_id LIMIT 15"

NORMALIZE_CUSTOMERS_SQL = _with(CLEAN_CUSTOMERS) + "SELECT * FROM clean_customers"
RESOLVE_CUSTOMERS_SQL = _with(CLEAN_CUSTOMERS, RESOLVED_CUSTOMERS) + "SELECT * FROM resolved_customers"
NORMALIZE_PRODUCTS_SQL = _with(CLEAN_PRODUCTS) + "SELECT * FROM clean_products"
NORMALIZE_ORDERS_SQL = _with(CLEAN_ORDERS) + "SELECT * FROM clean_orders"
NORMALIZE_ORDER_ITEMS_SQL = _with(CLEAN_ITEMS) + "SELECT * FROM clean_items"
HEAD_SAMPLE_SQL = "SELECT * FROM customer_feed ORDER BY line_no LIMIT 2000"

ALLOCATE_LINES_SQL = _with(CLEAN_PRODUCTS, CLEAN_ORDERS, CLEAN_ITEMS, ALLOCATION) + \
    "SELECT * FROM allocation"

STOCK_BANDS_SQL = _with(CLEAN_PRODUCTS, CLEAN_ORDERS, CLEAN_ITEMS, ALLOCATION) + """
SELECT p.product_id, CAST(p.stock_quantity - coalesce(t.taken, 0) AS INTEGER) AS stock_quantity,
       CASE WHEN p.stock_quantity - coalesce(t.taken, 0) >= 100 THEN 'high'
            WHEN p.stock_quantity - coalesce(t.taken, 0) >= 20 THEN 'medium' ELSE 'low' END AS band
FROM clean_products p
LEFT JOIN (SELECT product_id, sum(quantity) AS taken FROM sold GROUP BY product_id) t USING (product_id)"""

MARKET_BASKET_SQL = _with(CLEAN_PRODUCTS, CLEAN_ORDERS, CLEAN_ITEMS, ALLOCATION) + """
SELECT a.product_id AS product_a, pa.name AS name_a, b.product_id AS product_b, pb.name AS name_b,
       count(*) AS pair_count
FROM sold a JOIN sold b ON a.order_id = b.order_id AND a.product_id < b.product_id
LEFT JOIN clean_products pa ON pa.product_id = a.product_id
LEFT JOIN clean_products pb ON pb.product_id = b.product_id
GROUP BY ALL ORDER BY pair_count DESC, product_a, product_b LIMIT 10"""

TOP_PRODUCTS_SQL = _with(CLEAN_PRODUCTS, CLEAN_ORDERS, CLEAN_ITEMS, ALLOCATION) + """
SELECT p.product_id, p.name, p.category, p.unit_price,
       CAST(sum(s.quantity) AS BIGINT) AS total_sold,
       CAST(sum(s.quantity * p.unit_price) AS DECIMAL(18,2)) AS total_revenue
FROM sold s JOIN clean_products p USING (product_id)
GROUP BY ALL ORDER BY total_sold DESC, product_id LIMIT 10"""

SALES_BY_CATEGORY_SQL = _with(CLEAN_PRODUCTS, CLEAN_ORDERS, CLEAN_ITEMS, ALLOCATION) + """
SELECT p.category, count(DISTINCT s.order_id) AS order_count,
       CAST(sum(s.quantity) AS BIGINT) AS total_units,
       CAST(sum(s.quantity * p.unit_price) AS DECIMAL(18,2)) AS total_revenue
FROM sold s JOIN clean_products p USING (product_id) GROUP BY p.category"""

ORDER_LINES_SQL = _with(CLEAN_PRODUCTS, CLEAN_CUSTOMERS, RESOLVED_CUSTOMERS, CLEAN_ORDERS,
                        CLEAN_ITEMS, ALLOCATION) + """
SELECT s.item_id, s.order_id, o.customer_id, c.country_code, s.product_id, p.category,
       p.unit_price, s.quantity, o.total_amount, o.order_date
FROM sold s JOIN clean_orders o USING (order_id)
JOIN resolved_customers c ON c.customer_id = o.customer_id
JOIN clean_products p ON p.product_id = s.product_id
ORDER BY o.order_date DESC NULLS FIRST, s.order_id, s.item_id LIMIT 1000"""

NORMALIZE_EVENTS_SQL = _with(CLEAN_EVENTS) + "SELECT * FROM clean_events"

VALIDATE_EVENTS_SQL = """
SELECT event_id AS event_seq,
       CASE WHEN session_id IS NULL OR session_id = '' THEN 'sess-gen-' || event_id
            ELSE session_id END AS session_id,
       event_type AS action_type,
       coalesce(event_type IN ('page_view', 'add_to_cart', 'checkout', 'purchase'), false) AS accepted,
       CASE WHEN event_type IS NULL THEN 'missing_action'
            WHEN event_type NOT IN ('page_view', 'add_to_cart', 'checkout', 'purchase')
            THEN 'invalid_action' END AS reject_reason
FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM click_feed) WHERE rn = 1"""

LIVE_EVENTS = """
session_owner AS (
  SELECT session_id, arg_min(customer_id, CAST(customer_id AS DECIMAL(38,0))) AS owner
  FROM session_feed WHERE customer_id IS NOT NULL GROUP BY session_id
),
live_events AS (
  SELECT c.event_id AS event_seq, coalesce(s.owner, 'unknown') AS customer_id, c.session_id,
         c.event_type AS action_type,
         CAST(CAST(c.product_id AS DECIMAL(38,0)) AS VARCHAR) AS product_id,
         coalesce(c.event_time, c.received_at) AS event_time, c.received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM click_feed) c
  LEFT JOIN session_owner s USING (session_id)
  WHERE c.rn = 1 AND c.event_type IN ('page_view', 'add_to_cart', 'checkout', 'purchase')
)"""

LIVE_EVENTS_SQL = _with(LIVE_EVENTS) + "SELECT * FROM live_events"


def session_stats_sql(events: str) -> str:
    return f"""
SELECT session_id, arg_min(customer_id, (event_time, event_seq)) AS customer_id,
       count(*) AS total_events, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time,
       map_from_entries(list_filter([
         ('page_view', count(*) FILTER (WHERE action_type = 'page_view')),
         ('add_to_cart', count(*) FILTER (WHERE action_type = 'add_to_cart')),
         ('checkout', count(*) FILTER (WHERE action_type = 'checkout')),
         ('purchase', count(*) FILTER (WHERE action_type = 'purchase'))], lambda x: x[2] > 0))
         AS event_counts
FROM {events} GROUP BY session_id"""


SESSION_STATS_SQL = _with(CLEAN_EVENTS) + session_stats_sql("clean_events")

LOOKUP_SESSION_STATS_SQL = _with(CLEAN_EVENTS) + \
    f"SELECT * FROM ({session_stats_sql('clean_events')}) WHERE session_id = 'sess-bot-0001'"

FUNNEL_SQL = _with(CLEAN_EVENTS) + """
, stages AS (
  SELECT count(DISTINCT session_id) FILTER (WHERE action_type = 'page_view') AS page_view,
         count(DISTINCT session_id) FILTER (WHERE action_type = 'add_to_cart') AS add_to_cart,
         count(DISTINCT session_id) FILTER (WHERE action_type = 'checkout') AS checkout,
         count(DISTINCT session_id) FILTER (WHERE action_type = 'purchase') AS purchase
  FROM clean_events
)
SELECT stage, n AS count,
       CAST(round(CAST(n AS DECIMAL(20,0)) * 100 / CASE WHEN page_view = 0 THEN 1 ELSE page_view END, 2)
            AS DOUBLE) AS conversion_rate
FROM stages, LATERAL (VALUES ('page_view', stages.page_view), ('add_to_cart', stages.add_to_cart),
                             ('checkout', stages.checkout), ('purchase', stages.purchase)) v(stage, n)"""

CART_ABANDONMENT_SQL = _with(CLEAN_EVENTS) + """
SELECT session_id, arg_min(customer_id, (event_time, event_seq)) AS customer_id,
       count(*) AS event_count, max(event_time) AS last_activity
FROM clean_events GROUP BY session_id
HAVING bool_or(action_type = 'add_to_cart') AND NOT bool_or(action_type = 'checkout')
ORDER BY last_activity DESC, session_id LIMIT 20"""

SESSION_CART_PRODUCTS_SQL = _with(CLEAN_EVENTS) + """
SELECT session_id, arg_min(customer_id, (event_time, event_seq)) AS customer_id,
       list_sort(list(DISTINCT product_id) FILTER (WHERE action_type = 'add_to_cart'), 'ASC', 'NULLS FIRST')
         AS products,
       count(*) AS event_count
FROM clean_events GROUP BY session_id HAVING bool_or(action_type = 'add_to_cart')
ORDER BY event_count DESC, session_id LIMIT 1000"""

def velocity_sql(events: str, threshold: int = 10, window_seconds: int = 60) -> str:
    """Velocity hits over an events relation, by a self-join on the session."""
    return f"""
velocity_hits AS (
  SELECT e.event_seq, e.customer_id, e.session_id, e.event_time, count(*) AS event_count,
         CAST({window_seconds} AS INTEGER) AS window_seconds,
         'Rapid cart activity: ' || count(*) || ' events in {window_seconds}s with no purchase.' AS reason
  FROM {events} e JOIN {events} w
    ON w.customer_id = e.customer_id AND w.session_id = e.session_id
   AND w.event_time >= e.event_time - INTERVAL {window_seconds} SECOND
   AND (w.event_time < e.event_time OR (w.event_time = e.event_time AND w.event_seq <= e.event_seq))
  WHERE e.action_type = 'add_to_cart'
  GROUP BY ALL
  HAVING count(*) >= {threshold} AND NOT bool_or(w.action_type = 'purchase')
)"""


VELOCITY_HITS = velocity_sql("clean_events")

VELOCITY_HITS_SQL = _with(CLEAN_EVENTS, VELOCITY_HITS) + "SELECT * FROM velocity_hits"

ALERT_RECORDS = """
alert_records AS (
  SELECT substr(sha256('fraud:' || event_seq), 1, 32) AS alert_id, event_seq, customer_id,
         'Fraud Alert: ' || reason AS message, 'fraud' AS alert_type, event_time AS created_at,
         false AS acknowledged
  FROM velocity_hits
)"""

ALERT_RECORDS_SQL = _with(CLEAN_EVENTS, VELOCITY_HITS, ALERT_RECORDS) + "SELECT * FROM alert_records"

RECENT_ALERTS_SQL = _with(CLEAN_EVENTS, VELOCITY_HITS, ALERT_RECORDS) + """
SELECT event_seq, customer_id, message, alert_type, created_at, acknowledged
FROM alert_records ORDER BY created_at DESC, event_seq LIMIT 20"""

BUCKETS = """
seeded AS (
  SELECT DISTINCT coalesce(customer_id, 'unknown') AS customer_id, session_id FROM session_feed
),
nested AS (
  SELECT customer_id, session_id,
         list({'action_type': action_type, 'product_id': product_id, 'timestamp': event_time}
              ORDER BY event_time, event_seq) AS events,
         count(*) AS event_count, min(event_time) AS start_time, max(event_time) AS end_time
  FROM clean_events GROUP BY customer_id, session_id
),
buckets AS (
  SELECT *, false AS flagged FROM nested
  UNION ALL
  SELECT s.customer_id, s.session_id, [], 0, NULL, NULL, false FROM seeded s
  WHERE NOT EXISTS (SELECT 1 FROM nested n
                    WHERE n.customer_id = s.customer_id AND n.session_id = s.session_id)
)"""

BUCKET_SESSIONS_SQL = _with(CLEAN_EVENTS, BUCKETS) + "SELECT * FROM buckets"

SEED_SESSIONS_SQL = """
SELECT DISTINCT coalesce(customer_id, 'unknown') AS customer_id, session_id,
       [] AS events, 0 AS event_count, NULL AS start_time, NULL AS end_time, false AS flagged
FROM session_feed"""

FLATTEN_SESSIONS_SQL = _with(CLEAN_EVENTS) + """
SELECT customer_id, session_id,
       CAST(row_number() OVER (PARTITION BY customer_id, session_id ORDER BY event_time, event_seq) - 1
            AS INTEGER) AS pos,
       action_type, product_id, event_time
FROM clean_events"""

EXPIRE_SESSIONS_SQL = _with(CLEAN_EVENTS, BUCKETS) + f"""
SELECT * FROM buckets
WHERE end_time IS NULL OR end_time >= {AS_OF_SQL} - INTERVAL 2592000 SECOND"""

LOOKUP_SESSION_SQL = _with(CLEAN_EVENTS, BUCKETS) + """
SELECT * FROM buckets WHERE customer_id = '23' AND session_id = 'sess-bot-0001'"""

FLAG_SESSIONS_SQL = _with(CLEAN_EVENTS, BUCKETS, VELOCITY_HITS) + """
SELECT b.customer_id, b.session_id, b.event_count,
       b.flagged OR EXISTS (SELECT 1 FROM velocity_hits h
                            WHERE h.customer_id = b.customer_id AND h.session_id = b.session_id)
         AS flagged
FROM buckets b"""

CART_TOTALS_SQL = _with(CLEAN_EVENTS, CLEAN_PRODUCTS) + """
, per_product AS (
  SELECT e.session_id, e.product_id, least(count(*), max(p.stock_quantity)) AS qty,
         max(p.unit_price) AS unit_price
  FROM clean_events e JOIN clean_products p USING (product_id)
  WHERE e.action_type = 'add_to_cart'
  GROUP BY e.session_id, e.product_id
)
SELECT session_id, count(*) AS distinct_products, CAST(sum(qty) AS BIGINT) AS item_count,
       CAST(sum(qty * unit_price) AS DECIMAL(18,2)) AS subtotal
FROM per_product GROUP BY session_id"""


def parse_time_sql(x: str) -> str:
    """A ``YYYY-MM-DD[ T]HH:MM:SS[.f{1,6}]`` text as a UTC instant, else NULL."""
    return (f"CASE WHEN regexp_full_match({x}, "
            "'\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?') "
            f"THEN CAST(TRY_CAST(replace({x}, 'T', ' ') AS TIMESTAMP) AS TIMESTAMPTZ) END")


VALIDATE_ORDERS = """
v_lines AS (
  SELECT i.*, p.stock_quantity AS stock FROM clean_items i LEFT JOIN clean_products p USING (product_id)
),
v_request AS (
  SELECT order_id,
         arg_min(CASE WHEN stock IS NULL THEN 'unknown_product' ELSE 'insufficient_stock' END, item_id) AS r
  FROM v_lines WHERE stock IS NULL OR quantity > stock GROUP BY order_id
),
v_store_candidates AS (
  SELECT order_id, item_id AS i, 'bad_quantity' AS r FROM v_lines WHERE quantity < 1
  UNION ALL
  SELECT order_id, min(item_id), 'insufficient_stock' FROM v_lines WHERE stock IS NOT NULL
  GROUP BY order_id, product_id HAVING sum(quantity) > max(stock)
),
v_store AS (SELECT order_id, arg_min(r, (i, r)) AS r FROM v_store_candidates GROUP BY order_id),
validated AS (
  SELECT o.order_id,
         CASE WHEN NOT EXISTS (SELECT 1 FROM clean_items x WHERE x.order_id = o.order_id) THEN 'empty'
              ELSE coalesce(q.r, s.r) END AS reason
  FROM clean_orders o LEFT JOIN v_request q USING (order_id) LEFT JOIN v_store s USING (order_id)
)"""

VALIDATE_ORDERS_SQL = _with(CLEAN_PRODUCTS, CLEAN_ORDERS, CLEAN_ITEMS, VALIDATE_ORDERS) + \
    "SELECT order_id, reason IS NULL AS valid, reason FROM validated"

PRICE_ORDERS_SQL = _with(CLEAN_PRODUCTS, CLEAN_ORDERS, CLEAN_ITEMS, VALIDATE_ORDERS) + """
SELECT i.order_id, count(*) AS line_count, CAST(sum(i.quantity) AS BIGINT) AS total_units,
       CAST(round(sum(p.unit_price * i.quantity), 2) AS DECIMAL(18,2)) AS total_amount
FROM clean_items i JOIN clean_products p USING (product_id)
WHERE i.order_id IN (SELECT order_id FROM validated WHERE reason IS NULL)
GROUP BY i.order_id"""

RECENT_ORDERS_SQL = _with(CLEAN_ORDERS) + """
SELECT *, count(*) OVER () AS total_count FROM clean_orders
ORDER BY order_date DESC NULLS FIRST, order_id LIMIT 20"""

UPDATES = """
upd AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY update_id) AS rn FROM order_updates)
  WHERE rn = 1 AND order_id IN (SELECT order_id FROM clean_orders)
)"""

APPLY_ORDER_UPDATES_SQL = _with(CLEAN_ORDERS, UPDATES) + f"""
, latest AS (
  SELECT order_id,
         arg_max(status, (updated_at, update_id)) FILTER (WHERE status IS NOT NULL) AS st,
         arg_max({money('total_usd')}, (updated_at, update_id)) FILTER (WHERE total_usd IS NOT NULL) AS tot,
         max(updated_at) AS last_updated_at
  FROM upd GROUP BY order_id
)
SELECT o.order_id, o.customer_id, o.order_date, coalesce(l.tot, o.total_amount) AS total_amount,
       coalesce(l.st, o.status) AS status, l.last_updated_at
FROM clean_orders o LEFT JOIN latest l USING (order_id)"""

AUDIT = f"""
steps AS (
  SELECT u.update_id, u.order_id, u.updated_at, u.status, {money('u.total_usd')} AS amt,
         coalesce(last_value(u.status IGNORE NULLS) OVER w, o.status) AS old_status,
         coalesce(last_value({money('u.total_usd')} IGNORE NULLS) OVER w, o.total_amount) AS old_total
  FROM upd u JOIN clean_orders o USING (order_id)
  WINDOW w AS (PARTITION BY u.order_id ORDER BY u.updated_at, u.update_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
changed AS (
  SELECT *, coalesce(status, old_status) AS new_status, coalesce(amt, old_total) AS new_total FROM steps
),
audit AS (
  SELECT update_id, order_id, 'status' AS field_name, old_status AS old_value, new_status AS new_value,
         'system' AS changed_by, updated_at AS changed_at
  FROM changed WHERE old_status IS DISTINCT FROM new_status
  UNION ALL
  SELECT update_id, order_id, 'total_amount', CAST(old_total AS VARCHAR), CAST(new_total AS VARCHAR),
         'system', updated_at
  FROM changed WHERE old_status IS DISTINCT FROM new_status AND old_total IS DISTINCT FROM new_total
)"""

AUDIT_ORDER_CHANGES_SQL = _with(CLEAN_ORDERS, UPDATES, AUDIT) + "SELECT * FROM audit"

AUDIT_TRAIL_SQL = _with(CLEAN_ORDERS, UPDATES, AUDIT) + """
SELECT update_id, field_name, old_value, new_value, changed_at FROM audit
WHERE order_id = (SELECT order_id FROM audit GROUP BY order_id ORDER BY count(*) DESC, order_id LIMIT 1)
ORDER BY changed_at, update_id, field_name"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM outbox_feed)
  WHERE rn = 1 AND event_type = 'order_created' AND payload IS NOT NULL
    AND json_valid(payload) AND json_type(payload) = 'OBJECT'
),
facts AS (
  SELECT json_extract_string(payload, '$.customer_id') AS customer_id,
         coalesce(CAST(round(TRY_CAST(json_extract_string(payload, '$.total_amount') AS DECIMAL(38,10)), 2)
                       AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS amount,
         {parse_time_sql("json_extract_string(payload, '$.order_date')")} AS order_date,
         created_at
  FROM ev
)
SELECT customer_id, count(*) AS total_orders, CAST(sum(amount) AS DECIMAL(18,2)) AS total_spent,
       max(order_date) AS last_order_date, max(created_at) AS last_updated
FROM facts WHERE customer_id IS NOT NULL GROUP BY customer_id"""

CLAIM_OUTBOX_SQL = """
SELECT event_id, aggregate_id, event_type, payload, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM outbox_feed)
WHERE rn = 1 AND NOT processed ORDER BY created_at, event_id LIMIT 50"""

CHECK_CONSTRAINTS_SQL = """
SELECT 'customer_feed' AS table_name, 'primary_key:customer_id' AS rule,
       count(*) - count(DISTINCT customer_id) AS violations FROM customer_feed
UNION ALL SELECT 'customer_feed', 'not_null:email', count(*) FILTER (WHERE email IS NULL) FROM customer_feed
UNION ALL SELECT 'customer_feed', 'max_length_3:country', count(*) FILTER (WHERE length(country) > 3)
  FROM customer_feed
UNION ALL SELECT 'product_feed', 'primary_key:product_id', count(*) - count(DISTINCT product_id) FROM product_feed
UNION ALL SELECT 'order_feed', 'primary_key:order_id', count(*) - count(DISTINCT order_id) FROM order_feed
UNION ALL SELECT 'order_feed', 'not_null:order_time', count(*) FILTER (WHERE order_time IS NULL) FROM order_feed
UNION ALL SELECT 'order_feed', 'foreign_key:customer_id', count(*) FROM order_feed
  WHERE customer_id NOT IN (SELECT customer_id FROM customer_feed)
UNION ALL SELECT 'order_line_feed', 'foreign_key:order_id', count(*) FROM order_line_feed
  WHERE order_id NOT IN (SELECT order_id FROM order_feed)
UNION ALL SELECT 'order_line_feed', 'foreign_key:product_id', count(*) FROM order_line_feed
  WHERE product_id IS NOT NULL AND CAST(product_id AS VARCHAR) NOT IN (SELECT product_id FROM product_feed)
UNION ALL SELECT 'order_line_feed', 'not_null:product_id', count(*) FILTER (WHERE product_id IS NULL)
  FROM order_line_feed
UNION ALL SELECT 'order_line_feed', 'not_null:quantity', count(*) FILTER (WHERE quantity IS NULL)
  FROM order_line_feed
UNION ALL SELECT 'order_line_feed', 'positive:quantity', count(*) FILTER (WHERE quantity <= 0)
  FROM order_line_feed
UNION ALL SELECT 'session_feed', 'unique:session_id+customer_id',
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT session_id, customer_id FROM session_feed)) FROM session_feed
UNION ALL SELECT 'click_feed', 'primary_key:event_id', count(*) - count(DISTINCT event_id) FROM click_feed"""

SEARCH_PRODUCTS_SQL = _with(CLEAN_PRODUCTS) + """
SELECT * FROM clean_products
WHERE lower(category) LIKE '%electronics%' AND (lower(product_id) LIKE '%smart%' OR lower(name) LIKE '%smart%')"""

LOOKUP_PRODUCTS_SQL = _with(CLEAN_PRODUCTS) + \
    "SELECT * FROM clean_products WHERE product_id IN ('7', '1', '99999')"

PAGE_PRODUCTS_SQL = _with(CLEAN_PRODUCTS) + """
SELECT *, count(*) OVER () AS total_count, CAST(ceil(count(*) OVER () / 20) AS BIGINT) AS total_pages
FROM clean_products ORDER BY product_id LIMIT 20 OFFSET 20"""

LIST_CATEGORIES_SQL = _with(CLEAN_PRODUCTS) + \
    "SELECT DISTINCT category FROM clean_products ORDER BY category"

LOAD_COUNTS = """
SELECT 'users' AS table_name, (SELECT count(*) FROM resolved_customers) AS rows_written
UNION ALL SELECT 'products', (SELECT count(*) FROM clean_products)
UNION ALL SELECT 'orders', (SELECT count(*) FROM clean_orders)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM sold)
UNION ALL SELECT 'user_sessions', (SELECT count(*) FROM buckets)
UNION ALL SELECT 'session_stats', (SELECT count(DISTINCT session_id) FROM clean_events)
UNION ALL SELECT 'events', (SELECT count(*) FROM clean_events)"""

_LOAD_CTES = (CLEAN_PRODUCTS, CLEAN_CUSTOMERS, RESOLVED_CUSTOMERS, CLEAN_ORDERS, CLEAN_ITEMS,
              ALLOCATION, CLEAN_EVENTS, BUCKETS)

INGEST_SQL = _with(*_LOAD_CTES) + LOAD_COUNTS
REBUILD_STORE_SQL = INGEST_SQL
REINGEST_SQL = _with(*_LOAD_CTES) + \
    "SELECT table_name, rows_written AS rows_before, rows_written AS rows_after FROM (" + LOAD_COUNTS + ")"

_DEMO_FEEDS = """
demo_customer_feed AS (SELECT * FROM customer_feed ORDER BY line_no LIMIT 2000),
demo_order_feed AS (SELECT * FROM order_feed ORDER BY order_id LIMIT 3000),
demo_session_feed AS (SELECT * FROM session_feed ORDER BY line_no LIMIT 10000),
demo_click_feed AS (SELECT * FROM click_feed ORDER BY event_id LIMIT 40000),
demo_order_line_feed AS (
  SELECT * FROM order_line_feed WHERE order_id IN (SELECT order_id FROM demo_order_feed)
)"""


def _on_demo_feeds(fragment: str) -> str:
    import re
    return re.sub(r"\b(customer_feed|order_feed|session_feed|click_feed|order_line_feed)\b",
                  r"demo_\1", fragment)


INGEST_DEMO_SQL = _with(_DEMO_FEEDS, *[_on_demo_feeds(f) for f in _LOAD_CTES]) + LOAD_COUNTS


def _count_of(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


REFRESH_ANALYTICS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS snapshot, {_count_of(sql)} AS rows_written" for name, sql in [
        ("rfm_segments", RFM_SEGMENTS_SQL), ("segment_counts", SEGMENT_COUNTS_SQL),
        ("market_basket", MARKET_BASKET_SQL), ("top_products", TOP_PRODUCTS_SQL),
        ("sales_by_category", SALES_BY_CATEGORY_SQL), ("funnel_snapshot", FUNNEL_SQL),
        ("cart_abandonment", CART_ABANDONMENT_SQL), ("session_stats", SESSION_STATS_SQL)])

DASHBOARD_KPIS_SQL = f"""
SELECT {_count_of(RFM_SEGMENTS_SQL)} AS customers_analysed,
       (SELECT count FROM ({FUNNEL_SQL}) WHERE stage = 'page_view') AS page_view_sessions,
       {_count_of(RECENT_ALERTS_SQL)} AS alerts_shown,
       {_count_of(MARKET_BASKET_SQL)} AS pairs_shown"""

FUNNEL_SNAPSHOT_SQL = f"SELECT *, {AS_OF_SQL} AS computed_at FROM ({FUNNEL_SQL})"

ORDER_DETAIL_SQL = _with(CLEAN_PRODUCTS, CLEAN_ORDERS, CLEAN_ITEMS, ALLOCATION) + """
SELECT o.*,
       coalesce((SELECT list({'item_id': s.item_id, 'product_id': s.product_id, 'quantity': s.quantity,
                              'unit_price': coalesce(p.unit_price, CAST(0 AS DECIMAL(18,2)))}
                             ORDER BY s.item_id)
                 FROM sold s LEFT JOIN clean_products p USING (product_id)
                 WHERE s.order_id = o.order_id), []) AS items
FROM clean_orders o"""

CASCADE_DELETE_SQL = _with(CLEAN_PRODUCTS, CLEAN_CUSTOMERS, RESOLVED_CUSTOMERS, CLEAN_ORDERS,
                           CLEAN_ITEMS, ALLOCATION, UPDATES, AUDIT) + """
SELECT 'customers' AS table_name, (SELECT count(*) FROM resolved_customers) AS rows_before,
       (SELECT count(*) FROM resolved_customers WHERE customer_id <> '17') AS rows_after
UNION ALL SELECT 'orders', (SELECT count(*) FROM clean_orders),
       (SELECT count(*) FROM clean_orders WHERE customer_id IS DISTINCT FROM '17')
UNION ALL SELECT 'order_items', (SELECT count(*) FROM sold),
       (SELECT count(*) FROM sold WHERE order_id NOT IN
          (SELECT order_id FROM clean_orders WHERE customer_id = '17'))
UNION ALL SELECT 'order_audit_log', (SELECT count(*) FROM audit), (SELECT count(*) FROM audit)"""

EXTEND_SESSION_BUCKETS_SQL = _with(CLEAN_EVENTS) + """
, arrival AS (SELECT DISTINCT event_id AS event_seq, received_at FROM click_feed),
timed AS (SELECT e.*, a.received_at FROM clean_events e JOIN arrival a USING (event_seq)),
seeded AS (SELECT DISTINCT coalesce(customer_id, 'unknown') AS customer_id, session_id FROM session_feed),
old_nested AS (
  SELECT customer_id, session_id,
         list({'action_type': action_type, 'product_id': product_id, 'timestamp': event_time}
              ORDER BY event_time, event_seq) AS events,
         count(*) AS event_count, min(event_time) AS start_time, max(event_time) AS end_time
  FROM timed WHERE received_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY ALL
),
stored AS (
  SELECT *, false AS flagged FROM old_nested
  UNION ALL
  SELECT s.customer_id, s.session_id, [], 0, NULL, NULL, false FROM seeded s
  WHERE NOT EXISTS (SELECT 1 FROM old_nested n WHERE n.customer_id = s.customer_id AND n.session_id = s.session_id)
),
fresh AS (
  SELECT customer_id, session_id,
         list({'action_type': action_type, 'product_id': product_id, 'timestamp': event_time}
              ORDER BY event_time, event_seq) AS events,
         count(*) AS event_count, min(event_time) AS start_time, max(event_time) AS end_time
  FROM timed WHERE received_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY ALL
)
SELECT coalesce(s.customer_id, f.customer_id) AS customer_id, coalesce(s.session_id, f.session_id) AS session_id,
       list_concat(coalesce(s.events, []), coalesce(f.events, [])) AS events,
       coalesce(s.event_count, 0) + coalesce(f.event_count, 0) AS event_count,
       coalesce(s.start_time, f.start_time) AS start_time,
       greatest(s.end_time, f.end_time) AS end_time,
       coalesce(s.flagged, false) AS flagged
FROM stored s FULL OUTER JOIN fresh f ON s.customer_id = f.customer_id AND s.session_id = f.session_id"""

LIVE_VELOCITY = velocity_sql("live_events")

STREAM_SESSION_BUCKETS_SQL = _with(LIVE_EVENTS) + """
SELECT customer_id, session_id,
       list({'action_type': action_type, 'product_id': product_id, 'timestamp': event_time}
            ORDER BY event_time, event_seq) AS events,
       count(*) AS event_count, min(event_time) AS start_time, max(event_time) AS end_time,
       false AS flagged
FROM live_events GROUP BY customer_id, session_id"""

STREAM_SESSION_STATS_SQL = _with(LIVE_EVENTS) + session_stats_sql("live_events")

STREAM_VELOCITY_HITS_SQL = _with(LIVE_EVENTS, LIVE_VELOCITY) + "SELECT * FROM velocity_hits"

STREAM_ALERTS_SQL = _with(LIVE_EVENTS, LIVE_VELOCITY, ALERT_RECORDS) + "SELECT * FROM alert_records"

LIVE_CLICKSTREAM_SQL = _with(LIVE_EVENTS, LIVE_VELOCITY) + """
SELECT 'quarantine' AS sink,
       (SELECT count(*) FROM (SELECT DISTINCT event_id, event_type FROM click_feed)
        WHERE event_type IS NULL OR event_type NOT IN ('page_view', 'add_to_cart', 'checkout', 'purchase'))
         AS row_count
UNION ALL SELECT 'user_sessions', (SELECT count(*) FROM (SELECT DISTINCT customer_id, session_id FROM live_events))
UNION ALL SELECT 'session_stats', (SELECT count(DISTINCT session_id) FROM live_events)
UNION ALL SELECT 'alerts', (SELECT count(*) FROM velocity_hits)"""

STREAM_CUSTOMER_SUMMARY_SQL = CUSTOMER_ORDER_SUMMARY_SQL
STREAM_AUDIT_LOG_SQL = AUDIT_ORDER_CHANGES_SQL.replace("FROM order_updates", "FROM live_order_updates")

# Batch admission replayed order by order: the stock of every product is carried
# as a list through a recursive walk over the valid orders in sequence.
ADMISSION = """
prod_idx AS (
  SELECT product_id, stock_quantity, CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS idx
  FROM clean_products
),
need AS (
  SELECT d.order_id, list({'i': p.idx, 'q': d.q}) AS need
  FROM (SELECT order_id, product_id, CAST(sum(quantity) AS BIGINT) AS q FROM clean_items GROUP BY ALL) d
  JOIN prod_idx p USING (product_id)
  WHERE d.order_id IN (SELECT order_id FROM validated WHERE reason IS NULL)
  GROUP BY d.order_id
),
admit_seq AS (
  SELECT n.order_id, n.need,
         row_number() OVER (ORDER BY o.order_date ASC NULLS LAST, o.order_id) AS step
  FROM need n JOIN clean_orders o USING (order_id)
),
admit_walk AS (
  WITH RECURSIVE w(step, stock, order_id, ok) AS (
    SELECT CAST(0 AS BIGINT), (SELECT list(CAST(stock_quantity AS BIGINT) ORDER BY idx) FROM prod_idx),
           CAST(NULL AS VARCHAR), CAST(NULL AS BOOLEAN)
    UNION ALL
    SELECT s.step,
           CASE WHEN list_bool_and(list_transform(s.need, lambda x: w.stock[x.i] >= x.q))
                THEN list_transform(w.stock, lambda v, j: v - coalesce(list_sum(
                       list_transform(list_filter(s.need, lambda x: x.i = j), lambda x: x.q)), 0))
                ELSE w.stock END,
           s.order_id,
           list_bool_and(list_transform(s.need, lambda x: w.stock[x.i] >= x.q))
    FROM w JOIN admit_seq s ON s.step = w.step + 1
  )
  SELECT step, stock, order_id, ok FROM w
),
admission AS (
  SELECT o.order_id, o.customer_id,
         v.reason IS NULL AND coalesce(a.ok, false) AS accepted,
         CASE WHEN v.reason IS NOT NULL THEN v.reason
              WHEN NOT coalesce(a.ok, false) THEN 'insufficient_stock' END AS reject_reason
  FROM clean_orders o JOIN validated v USING (order_id) LEFT JOIN admit_walk a USING (order_id)
)"""

_ADMISSION_CTES = (CLEAN_PRODUCTS, CLEAN_ORDERS, CLEAN_ITEMS, VALIDATE_ORDERS, ADMISSION)

PLACE_ORDERS_SQL = _with(*_ADMISSION_CTES) + """
, priced AS (
  SELECT i.order_id, CAST(round(sum(p.unit_price * i.quantity), 2) AS DECIMAL(18,2)) AS total
  FROM clean_items i JOIN clean_products p USING (product_id) GROUP BY i.order_id
)
SELECT a.order_id, a.customer_id, a.accepted,
       CASE WHEN a.accepted THEN 'confirmed' ELSE 'rejected' END AS status,
       a.reject_reason, CASE WHEN a.accepted THEN p.total END AS total_amount
FROM admission a LEFT JOIN priced p USING (order_id)"""

DEDUCT_INVENTORY_SQL = _with(*_ADMISSION_CTES) + """
SELECT p.product_id,
       CAST(coalesce((SELECT stock FROM admit_walk ORDER BY step DESC LIMIT 1)[p.idx], p.stock_quantity)
            AS INTEGER) AS stock_quantity
FROM prod_idx p"""

# Sign-up screening replayed request by request, carrying the taken usernames and
# emails as lists.
SCREENING = """
req AS (SELECT *, row_number() OVER (ORDER BY submitted_at, signup_id) AS step FROM signup_feed),
screen_walk AS (
  WITH RECURSIVE w(step, names, mails, signup_id, reason) AS (
    SELECT CAST(0 AS BIGINT), (SELECT list(DISTINCT username) FROM resolved_customers),
           (SELECT list(DISTINCT email) FROM resolved_customers), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR)
    UNION ALL
    SELECT r.step,
           CASE WHEN x.reason IS NULL THEN list_append(w.names, r.username) ELSE w.names END,
           CASE WHEN x.reason IS NULL THEN list_append(w.mails, r.email) ELSE w.mails END,
           r.signup_id, x.reason
    FROM w JOIN req r ON r.step = w.step + 1,
    LATERAL (SELECT CASE
        WHEN length(r.username) < 3 THEN 'username_too_short'
        WHEN NOT contains(r.email, '@') OR NOT contains(string_split(r.email, '@')[-1], '.') THEN 'invalid_email'
        WHEN list_contains(w.names, r.username) THEN 'username_taken'
        WHEN list_contains(w.mails, r.email) THEN 'email_taken' END AS reason) x
  )
  SELECT signup_id, reason FROM w WHERE step > 0
),
screened AS (
  SELECT r.signup_id, r.username, r.email, coalesce(r.display_name, r.username) AS display_name,
         s.reason IS NULL AS accepted, s.reason AS reject_reason
  FROM req r JOIN screen_walk s USING (signup_id)
),
registered AS (
  SELECT username, email, display_name, role,
         CASE WHEN is_placeholder THEN 'placeholder' ELSE 'export' END AS source
  FROM resolved_customers
  UNION ALL
  SELECT username, email, display_name, 'customer', 'signup' FROM screened WHERE accepted
)"""

_SCREENING_CTES = (CLEAN_CUSTOMERS, RESOLVED_CUSTOMERS, SCREENING)

VALIDATE_ACCOUNTS_SQL = _with(*_SCREENING_CTES) + "SELECT * FROM screened"
REGISTER_ACCOUNTS_SQL = _with(*_SCREENING_CTES) + "SELECT * FROM registered"
PROMOTE_ADMIN_SQL = _with(*_SCREENING_CTES) + """
SELECT username, email, display_name, CASE WHEN username = 'user_1' THEN 'admin' ELSE role END AS role
FROM registered"""

ORDER_EVENTS_SQL = _with(*_ADMISSION_CTES) + f"""
, priced AS (
  SELECT i.order_id, CAST(round(sum(p.unit_price * i.quantity), 2) AS DECIMAL(18,2)) AS total
  FROM clean_items i JOIN clean_products p USING (product_id) GROUP BY i.order_id
)
SELECT a.order_id AS aggregate_id, 'order_created' AS event_type,
       '{{"order_id":' || to_json(a.order_id) || ',"customer_id":' || to_json(a.customer_id)
         || ',"total_amount":' || CAST(p.total AS VARCHAR)
         || ',"order_date":' || coalesce('"' || strftime(o.order_date, '%Y-%m-%dT%H:%M:%S.%f') || '"', 'null')
         || ',"status":"confirmed"}}' AS payload,
       {AS_OF_SQL} AS created_at, false AS processed
FROM admission a JOIN priced p USING (order_id) JOIN clean_orders o USING (order_id)
WHERE a.accepted"""

PRODUCT_PERFORMANCE_SQL = _with(CLEAN_PRODUCTS, CLEAN_ORDERS, CLEAN_ITEMS, ALLOCATION, CLEAN_EVENTS) + """
SELECT p.product_id, p.name, p.category,
       coalesce(view_sessions, 0) AS view_sessions, coalesce(cart_sessions, 0) AS cart_sessions,
       coalesce(purchase_sessions, 0) AS purchase_sessions, coalesce(sold, 0)::BIGINT AS units_sold,
       (coalesce(sold, 0) * p.unit_price)::DECIMAL(18,2) AS revenue, coalesce(refused, 0)::BIGINT AS units_refused,
       (1000 - coalesce(sold, 0))::INT AS stock_quantity
FROM clean_products p
LEFT JOIN (SELECT product_id,
                  count(DISTINCT session_id) FILTER (action_type = 'page_view') AS view_sessions,
                  count(DISTINCT session_id) FILTER (action_type = 'add_to_cart') AS cart_sessions,
                  count(DISTINCT session_id) FILTER (action_type = 'purchase') AS purchase_sessions
           FROM clean_events GROUP BY product_id) e USING (product_id)
LEFT JOIN (SELECT product_id, sum(quantity) FILTER (accepted) AS sold,
                  sum(quantity) FILTER (NOT accepted AND quantity >= 1) AS refused
           FROM allocation GROUP BY product_id) l USING (product_id)"""

CUSTOMER_PROFILE_SQL = _with(CLEAN_CUSTOMERS, RESOLVED_CUSTOMERS, CLEAN_ORDERS, RFM_BASE, CLEAN_EVENTS, VELOCITY_HITS) + """
SELECT u.customer_id, u.country_code, r.segment, coalesce(r.frequency, 0)::BIGINT AS total_orders,
       coalesce(r.monetary, 0)::DECIMAL(18,2) AS total_spent, coalesce(e.sessions, 0) AS sessions,
       coalesce(e.cart_adds, 0)::BIGINT AS cart_adds, coalesce(c.carts, 0) AS abandoned_carts,
       coalesce(h.hits, 0) AS fraud_hits, e.last_seen
FROM resolved_customers u
LEFT JOIN rfm_segments r USING (customer_id)
LEFT JOIN (SELECT customer_id, count(DISTINCT session_id) AS sessions, max(event_time) AS last_seen,
                  count(*) FILTER (action_type = 'add_to_cart') AS cart_adds
           FROM clean_events GROUP BY customer_id) e USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS carts
           FROM (SELECT session_id, arg_min(customer_id, (event_time, event_seq)) AS customer_id
                 FROM clean_events GROUP BY session_id
                 HAVING bool_or(action_type = 'add_to_cart') AND NOT bool_or(action_type = 'checkout'))
           GROUP BY customer_id) c USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS hits FROM velocity_hits GROUP BY customer_id) h USING (customer_id)"""


RECOMMEND_PRODUCTS_SQL = _with(CLEAN_PRODUCTS, CLEAN_ORDERS, CLEAN_ITEMS, ALLOCATION) + """
, pairs AS (
  SELECT a.product_id AS owned, b.product_id, count(*) AS n
  FROM sold a JOIN sold b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
),
owned AS (SELECT DISTINCT customer_id, product_id FROM sold JOIN clean_orders USING (order_id)),
scores AS (
  SELECT o.customer_id, p.product_id, sum(n)::BIGINT AS score
  FROM owned o JOIN pairs p ON p.owned = o.product_id GROUP BY ALL
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS rank,
       product_id, name, score
FROM scores ANTI JOIN owned USING (customer_id, product_id) LEFT JOIN clean_products USING (product_id)
QUALIFY rank <= 10"""

ATTRIBUTE_ORDERS_SQL = _with(CLEAN_PRODUCTS, CLEAN_ORDERS, CLEAN_ITEMS, ALLOCATION, CLEAN_EVENTS) + """
, traced AS (
  SELECT o.order_id, o.order_date, e.session_id, e.event_time
  FROM clean_orders o JOIN clean_events e ON e.customer_id = o.customer_id
   AND e.event_time BETWEEN o.order_date - INTERVAL 2592000 SECOND AND o.order_date
  QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY e.event_time DESC, e.event_seq DESC) = 1
),
counted AS (
  SELECT t.order_id, count(*) AS n,
         count(DISTINCT s.product_id) AS carted
  FROM traced t JOIN clean_events e ON e.session_id = t.session_id AND e.event_time <= t.order_date
  LEFT JOIN (SELECT DISTINCT order_id, product_id FROM sold) s
    ON s.order_id = t.order_id AND s.product_id = e.product_id AND e.action_type = 'add_to_cart'
  GROUP BY t.order_id
)
SELECT o.order_id, o.customer_id, o.order_date, t.session_id, t.event_time AS last_event_time,
       coalesce(n, 0) AS session_events, coalesce(carted, 0) AS carted_products
FROM clean_orders o LEFT JOIN traced t USING (order_id) LEFT JOIN counted USING (order_id)"""

CART_REMINDERS_SQL = _with(CLEAN_PRODUCTS, CLEAN_CUSTOMERS, RESOLVED_CUSTOMERS, CLEAN_ORDERS, CLEAN_ITEMS, ALLOCATION,
                           CLEAN_EVENTS) + """
, carts AS (
  SELECT * FROM (
    SELECT session_id, arg_min(customer_id, (event_time, event_seq)) AS customer_id, max(event_time) AS last_activity
    FROM clean_events GROUP BY session_id
    HAVING bool_or(action_type = 'add_to_cart') AND NOT bool_or(action_type = 'checkout'))
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_activity DESC, session_id) = 1
),
stock AS (
  SELECT p.*, 1000 - coalesce((SELECT sum(quantity) FROM sold s WHERE s.product_id = p.product_id), 0) AS units_left
  FROM clean_products p
),
held AS (
  SELECT c.customer_id, u.email, c.session_id, c.last_activity, p.product_id, p.name, p.unit_price,
         least(count(*), any_value(p.units_left))::INT AS quantity
  FROM carts c JOIN resolved_customers u ON u.customer_id = c.customer_id AND u.opt_in_status
  JOIN clean_events e ON e.session_id = c.session_id AND e.action_type = 'add_to_cart'
  JOIN stock p ON p.product_id = e.product_id AND p.units_left > 0
  WHERE NOT EXISTS (SELECT 1 FROM sold s JOIN clean_orders o USING (order_id)
                    WHERE o.customer_id = c.customer_id AND s.product_id = p.product_id AND o.order_date > c.last_activity)
  GROUP BY ALL
)
SELECT customer_id, email, session_id, last_activity,
       list({'product_id': product_id, 'name': name, 'unit_price': unit_price, 'quantity': quantity} ORDER BY product_id) AS items,
       sum(unit_price * quantity)::DECIMAL(18,2) AS cart_value
FROM held GROUP BY ALL"""

# Exact counts; the job's estimates are near them.
FUNNEL_TREND_SQL = _with(CLEAN_EVENTS) + """
, days AS (SELECT unnest(range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 DAY))::DATE AS day),
stages AS (SELECT unnest(['page_view', 'add_to_cart', 'checkout', 'purchase']) AS stage),
seen AS (SELECT DISTINCT (event_time AT TIME ZONE 'UTC')::DATE AS event_day, action_type, session_id, customer_id FROM clean_events)
SELECT day, stage, count(DISTINCT session_id) AS sessions,
       count(DISTINCT customer_id) FILTER (customer_id <> 'unknown') AS customers
FROM days CROSS JOIN stages
LEFT JOIN seen ON action_type = stage AND event_day BETWEEN day - 29 AND day GROUP BY ALL"""
