-- standalone
WITH failed AS (SELECT DISTINCT * FROM payments WHERE lower(payment_status) = 'failed'),
numbered AS (
    SELECT order_id, attempt_ts,
           row_number() OVER (PARTITION BY order_id ORDER BY attempt_ts NULLS LAST, payment_id, payment_status,
                                                             payment_method NULLS LAST, amount NULLS LAST) AS n,
           count(*) OVER (PARTITION BY order_id) AS c
    FROM failed
)
SELECT order_id, CAST(c AS BIGINT) AS failed_attempts, max(CASE WHEN n = 3 THEN attempt_ts END) AS alert_ts
FROM numbered WHERE c >= 3 GROUP BY order_id, c
