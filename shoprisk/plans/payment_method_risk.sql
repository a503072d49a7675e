, a AS (SELECT payment_method, count(*) AS attempts, count(*) FILTER (WHERE payment_status = 'failed') AS failed
        FROM c_payments GROUP BY 1),
o AS (SELECT payment_method, count(*) AS orders, avg(risk_score) AS avg_risk_score FROM fact_out
      WHERE payment_method IS NOT NULL GROUP BY 1)
SELECT a.payment_method, CAST(a.attempts AS BIGINT) AS attempts, CAST(a.failed AS BIGINT) AS failed_attempts,
       a.failed / a.attempts AS failure_rate, CAST(coalesce(o.orders, 0) AS BIGINT) AS orders, o.avg_risk_score
FROM a LEFT JOIN o ON a.payment_method = o.payment_method
