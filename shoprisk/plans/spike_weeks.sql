, weekly AS (
    SELECT week_start, CAST(sum(refund_flag) AS DOUBLE) AS refunds, CAST(sum(rto_flag) AS DOUBLE) AS rto_orders,
           CAST(count(*) FILTER (WHERE coupon_id <> 'NO_COUPON') AS DOUBLE) AS coupon_orders,
           CAST(coalesce(sum(payment_fail_count_before_success), 0) AS DOUBLE) AS payment_failures,
           avg(risk_score) AS avg_risk_score
    FROM fact_out WHERE order_ts IS NOT NULL GROUP BY week_start
),
long AS (UNPIVOT weekly ON refunds, rto_orders, coupon_orders, payment_failures, avg_risk_score INTO NAME metric VALUE value),
stats AS (SELECT metric, avg(value) AS mu, stddev_samp(value) AS sd FROM long GROUP BY metric)
SELECT l.week_start, l.metric, l.value, (l.value - s.mu) / s.sd AS z
FROM long l JOIN stats s ON l.metric = s.metric
WHERE s.sd > 0 AND (l.value - s.mu) / s.sd > 2
