, patterns(pattern, pos) AS (VALUES ('High discount + new users', 1), ('Multiple payment failures', 2)),
matched AS (
    SELECT 'High discount + new users' AS pattern, shipping_city_tier, net_amount FROM fact_out
    WHERE high_discount_flag = 1 AND new_user_flag = 1
    UNION ALL
    SELECT 'Multiple payment failures', shipping_city_tier, net_amount FROM fact_out WHERE payment_failure_flag = 1
),
tiers AS (
    SELECT pattern, shipping_city_tier FROM (SELECT pattern, shipping_city_tier, count(*) AS n FROM matched GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY pattern ORDER BY n DESC, shipping_city_tier) = 1
)
SELECT p.pattern,
       CAST((SELECT count(*) FROM matched m WHERE m.pattern = p.pattern) AS BIGINT) AS orders,
       CAST(coalesce((SELECT sum(net_amount) FROM matched m WHERE m.pattern = p.pattern), 0) AS DECIMAL(28, 2)) AS loss_proxy,
       coalesce((SELECT shipping_city_tier FROM tiers t WHERE t.pattern = p.pattern), 'No Data') AS main_segment
FROM patterns p ORDER BY p.pos
