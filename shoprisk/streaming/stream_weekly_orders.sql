SELECT CAST(date_trunc('week', order_ts) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(net_amount) AS DECIMAL(28, 2)) AS net_revenue
FROM c_orders WHERE order_ts IS NOT NULL GROUP BY 1
