SELECT week_start, CAST(count(*) AS BIGINT) AS orders, CAST(sum(refund_flag) AS BIGINT) AS refunds,
       CAST(sum(high_discount_flag) AS BIGINT) AS coupon_usage,
       CAST(count(*) FILTER (WHERE coupon_id <> 'NO_COUPON') AS BIGINT) AS coupon_orders,
       CAST(coalesce(sum(payment_fail_count_before_success), 0) AS BIGINT) AS payment_failures,
       avg(risk_score) AS avg_risk_score,
       sum(refund_flag) / count(*) AS refund_rate
FROM fact_out WHERE order_ts IS NOT NULL GROUP BY week_start
