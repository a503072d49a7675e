SELECT shipping_city_tier, avg(risk_score) AS avg_risk_score, CAST(count(*) AS BIGINT) AS orders
FROM fact_out  GROUP BY shipping_city_tier ORDER BY avg_risk_score DESC, shipping_city_tier LIMIT 3
