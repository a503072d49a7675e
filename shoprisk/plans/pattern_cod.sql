SELECT shipping_city_tier, CAST(count(*) AS BIGINT) AS orders, CAST(sum(net_amount) AS DECIMAL(28, 2)) AS loss_proxy
FROM fact_out WHERE cod_flag = 1 GROUP BY shipping_city_tier
UNION ALL
SELECT 'All', CAST(count(*) AS BIGINT), CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28, 2))
FROM fact_out WHERE cod_flag = 1
