, pin AS (SELECT shipping_pincode, rto_flag FROM fact_out WHERE shipping_pincode IS NOT NULL),
overall AS (SELECT sum(rto_flag) / count(*) AS r FROM pin),
hotspots AS (
    SELECT shipping_pincode, CAST(count(*) AS BIGINT) AS orders, CAST(sum(rto_flag) AS BIGINT) AS rto_orders,
           sum(rto_flag) / count(*) AS rto_rate, (SELECT r FROM overall) AS overall_rto_rate
    FROM pin GROUP BY shipping_pincode
    HAVING count(*) >= 10 AND sum(rto_flag) >= 1 AND sum(rto_flag) / count(*) >= 2 * (SELECT r FROM overall)
)
SELECT shipping_city_tier, CAST(count(*) AS BIGINT) AS orders, CAST(sum(net_amount) AS DECIMAL(28, 2)) AS loss_proxy
FROM fact_out WHERE cod_flag = 1 AND shipping_pincode IN (SELECT shipping_pincode FROM hotspots) GROUP BY 1
UNION ALL
SELECT 'All', CAST(count(*) AS BIGINT), CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28, 2))
FROM fact_out WHERE cod_flag = 1 AND shipping_pincode IN (SELECT shipping_pincode FROM hotspots)
