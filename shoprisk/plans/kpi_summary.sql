, outcomes AS (SELECT *, CASE WHEN refund_flag = 1 OR rto_flag = 1 THEN 1 ELSE 0 END AS is_bad, CAST(refund_amount + CASE WHEN rto_flag = 1 AND refund_flag = 0 THEN net_amount ELSE 0 END AS DECIMAL(28, 2)) AS order_loss FROM fact_out)
SELECT CAST(count(*) AS BIGINT) AS orders,
       (count(*) FILTER (WHERE refund_flag = 1)) / count(*) AS refund_rate,
       CAST(sum(refund_amount) AS DECIMAL(28, 2)) AS refund_amount,
       CASE WHEN count(*) FILTER (WHERE cod_flag = 1) > 0 THEN (count(*) FILTER (WHERE cod_flag = 1 AND rto_flag = 1)) / (count(*) FILTER (WHERE cod_flag = 1)) END AS cod_rto_rate,
       (count(*) FILTER (WHERE coupon_id <> 'NO_COUPON')) / count(*) AS coupon_usage_rate,
       avg(coupon_discount_pct) AS avg_discount_pct,
       coalesce(sum(payment_fail_count_before_success), 0) / count(*) AS payment_failures_per_order,
       (count(*) FILTER (WHERE risk_band = 'High')) / count(*) AS flagged_rate,
       CASE WHEN count(*) FILTER (WHERE risk_band = 'High') > 0 THEN (count(*) FILTER (WHERE risk_band = 'High' AND is_bad = 1)) / (count(*) FILTER (WHERE risk_band = 'High')) END AS flagged_bad_share,
       CASE WHEN count(*) FILTER (WHERE new_user_flag = 1) > 0 THEN (count(*) FILTER (WHERE new_user_flag = 1 AND is_bad = 1)) / (count(*) FILTER (WHERE new_user_flag = 1)) END AS new_user_bad_share,
       (count(*) FILTER (WHERE device_reuse_flag = 1)) / count(*) AS shared_device_share,
       (count(*) FILTER (WHERE late_night_order_flag = 1)) / count(*) AS late_night_share,
       avg(CAST(net_amount AS DOUBLE)) AS avg_order_value
FROM outcomes
