SELECT coupon_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE refund_flag = 1) AS BIGINT) AS refunded_orders,
       (count(*) FILTER (WHERE refund_flag = 1)) / count(*) AS refund_rate,
       CAST(count(*) FILTER (WHERE risk_band = 'High') AS BIGINT) AS flagged_orders,
       (count(*) FILTER (WHERE risk_band = 'High')) / count(*) AS flagged_rate,
       coupon_id IN (SELECT coupon_id FROM coupons) AS in_coupon_list
FROM fact_out WHERE coupon_id <> 'NO_COUPON' GROUP BY coupon_id
ORDER BY refund_rate DESC, coupon_id
