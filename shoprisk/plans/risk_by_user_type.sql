SELECT new_user_flag, avg(risk_score) AS avg_risk_score, CAST(count(*) AS BIGINT) AS orders
FROM fact_out  GROUP BY new_user_flag ORDER BY avg_risk_score DESC, new_user_flag 
