SELECT user_id, CAST(count(*) AS BIGINT) AS orders, min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts,
       CAST(sum(net_amount) AS DECIMAL(28, 2)) AS net_amount, CAST(sum(refund_flag) AS BIGINT) AS refunded_orders,
       CAST(sum(rto_flag) AS BIGINT) AS rto_orders,
       CAST(coalesce(sum(payment_fail_count_before_success), 0) AS BIGINT) AS payment_failures,
       CAST(count(DISTINCT device_id) AS BIGINT) AS distinct_devices,
       CAST(count(DISTINCT shipping_pincode) AS BIGINT) AS distinct_pincodes,
       CAST(count(DISTINCT coupon_id) AS BIGINT) AS coupon_variety,
       max(risk_score) AS max_risk_score,
       CAST(count(*) FILTER (WHERE risk_band = 'High') AS BIGINT) AS high_band_orders
FROM fact_out GROUP BY user_id
