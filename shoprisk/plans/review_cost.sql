SELECT CAST(count(*) FILTER (WHERE risk_band = 'High') AS BIGINT) AS high_risk_orders,
       CAST(20 AS BIGINT) AS unit_cost,
       CAST(20 * count(*) FILTER (WHERE risk_band = 'High') AS BIGINT) AS review_cost
FROM fact_out
