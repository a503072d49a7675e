, conv AS (SELECT DISTINCT session_id FROM c_orders WHERE session_id IS NOT NULL),
s AS (
    SELECT CAST(date_trunc('week', session_ts) AS DATE) AS week_start, count(*) AS sessions,
           count(*) FILTER (WHERE session_id IN (SELECT session_id FROM conv)) AS converting_sessions
    FROM c_sessions WHERE session_ts IS NOT NULL GROUP BY 1
),
o AS (
    SELECT CAST(date_trunc('week', order_ts) AS DATE) AS week_start, count(*) AS orders, sum(gross_amount) AS gross_revenue
    FROM c_orders WHERE order_ts IS NOT NULL GROUP BY 1
)
SELECT coalesce(s.week_start, o.week_start) AS week_start, CAST(coalesce(s.sessions, 0) AS BIGINT) AS sessions,
       CAST(coalesce(s.converting_sessions, 0) AS BIGINT) AS converting_sessions,
       CASE WHEN coalesce(s.sessions, 0) > 0 THEN s.converting_sessions / s.sessions END AS conversion_rate,
       CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(o.gross_revenue, 0) AS DECIMAL(28, 2)) AS gross_revenue
FROM s FULL OUTER JOIN o ON s.week_start = o.week_start
