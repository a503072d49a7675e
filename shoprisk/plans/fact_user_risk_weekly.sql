SELECT user_id, week_start,
       CAST(count(*) AS BIGINT) AS orders_count,
       CAST(sum(net_amount) AS DECIMAL(28, 2)) AS net_revenue,
       CAST(sum(refund_flag) AS BIGINT) AS refunds_count,
       CAST(sum(refund_amount) AS DECIMAL(28, 2)) AS refund_amount,
       CAST(sum(discount_amount) AS DECIMAL(28, 2)) AS discount_total,
       CAST(count(*) FILTER (WHERE coupon_id <> 'NO_COUPON') AS BIGINT) AS coupon_orders_count,
       avg(coupon_discount_pct) AS avg_discount_pct,
       CAST(sum(cod_flag) AS BIGINT) AS cod_orders_count,
       CAST(coalesce(sum(payment_fail_count_before_success), 0) AS BIGINT) AS payment_failures_count,
       avg(risk_score_v1) AS risk_score_avg,
       CAST(sum(rto_flag) AS BIGINT) AS rto_count
FROM fact_out
WHERE order_ts IS NOT NULL
GROUP BY user_id, week_start
