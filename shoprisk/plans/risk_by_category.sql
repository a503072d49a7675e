SELECT top_category, avg(risk_score) AS avg_risk_score, CAST(count(*) AS BIGINT) AS orders
FROM fact_out WHERE top_category IS NOT NULL GROUP BY top_category ORDER BY avg_risk_score DESC, top_category LIMIT 3
