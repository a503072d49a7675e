SELECT shipping_city_tier, CAST(sum(net_amount) AS DECIMAL(28, 2)) AS net_amount,
       CAST(coalesce(sum(net_amount) FILTER (WHERE refund_flag = 1), 0) AS DECIMAL(28, 2)) AS refunded_net_amount
FROM fact_out GROUP BY shipping_city_tier ORDER BY net_amount DESC, shipping_city_tier LIMIT 3
