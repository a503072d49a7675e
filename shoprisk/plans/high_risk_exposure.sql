SELECT CAST(coalesce(sum(net_amount) FILTER (WHERE risk_band = 'High'), 0) AS DECIMAL(28, 2)) AS high_risk_exposure,
       CAST(count(*) FILTER (WHERE risk_band = 'High') AS BIGINT) AS high_risk_orders
FROM fact_out
