"""DuckDB reference queries for the sales jobs."""

REVENUE_BY_NATION_AND_PRIORITY = """
SELECT n_name, o_orderpriority, count(*) AS n_lines, sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN supplier ON l_suppkey = s_suppkey
JOIN nation ON s_nationkey = n_nationkey
GROUP BY 1, 2
"""

BUCKETED_CUSTOMER_ORDERS = """
SELECT c_custkey, c_name, count(o_orderkey) AS n_orders,
       CAST(min(o_orderdate) AS DATE) AS first_order, CAST(max(o_orderdate) AS DATE) AS last_order
FROM customer LEFT JOIN orders ON c_custkey = o_custkey GROUP BY 1, 2
"""

SHIPPING_DELAY_BY_PRIORITY = """
SELECT o_orderpriority, count(*) AS n_lines, avg(date_diff('day', o_orderdate, l_shipdate)) AS mean_days,
       CAST(max(date_diff('day', o_orderdate, l_shipdate)) AS INT) AS max_days
FROM lineitem JOIN orders ON l_orderkey = o_orderkey GROUP BY 1
"""

ORDER_STATUS_PIVOT = """
PIVOT (
    SELECT CAST(year(o_orderdate) AS INT) AS order_year, o_orderstatus, o_totalprice FROM orders
    WHERE o_orderstatus IS NOT NULL
) ON o_orderstatus USING sum(o_totalprice)
"""

VIEW_CLICK_STREAM_ATTRIBUTION = """
SELECT v.user_id, v.event_id AS view_id, v.ts AS view_ts, c.event_id AS click_id, c.ts AS click_ts
FROM events v JOIN events c ON v.user_id = c.user_id AND c.ts BETWEEN v.ts AND v.ts + INTERVAL 1 HOUR
WHERE v.event_type = 'view' AND c.event_type = 'click'
"""
