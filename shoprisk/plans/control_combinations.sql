, outcomes AS (SELECT *, CASE WHEN refund_flag = 1 OR rto_flag = 1 THEN 1 ELSE 0 END AS is_bad, CAST(refund_amount + CASE WHEN rto_flag = 1 AND refund_flag = 0 THEN net_amount ELSE 0 END AS DECIMAL(28, 2)) AS order_loss FROM fact_out),
numbered AS (
    SELECT order_id,
           CASE WHEN device_id IS NOT NULL THEN row_number() OVER (PARTITION BY coupon_id, device_id ORDER BY order_ts NULLS LAST, order_id) END AS n_dev,
           CASE WHEN shipping_pincode IS NOT NULL THEN row_number() OVER (PARTITION BY coupon_id, shipping_pincode ORDER BY order_ts NULLS LAST, order_id) END AS n_pin
    FROM fact_out WHERE coupon_id <> 'NO_COUPON'
),
capped AS (SELECT order_id FROM numbered WHERE n_dev >= 3 OR n_pin >= 3),
runs AS (
    SELECT order_id,
           sum(CASE WHEN payment_status = 'failed' THEN 1 ELSE 0 END)
               OVER (PARTITION BY order_id ORDER BY attempt_ts NULLS LAST, payment_id, payment_status NULLS LAST, payment_method NULLS LAST, amount NULLS LAST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS last3
    FROM c_payments
),
blocked AS (SELECT DISTINCT order_id FROM runs WHERE last3 = 3),
hits AS (
    SELECT order_id, 0 AS c FROM fact_out WHERE risk_band = 'High'
    UNION ALL SELECT order_id, 1 FROM fact_out WHERE cod_flag = 1 AND net_amount > 2000
    UNION ALL SELECT order_id, 2 FROM capped
    UNION ALL SELECT order_id, 3 FROM blocked
    UNION ALL SELECT order_id, 4 FROM fact_out WHERE device_reuse_flag = 1
),
sets AS (SELECT unnest(range(1, 32)) AS s),
touched AS (SELECT DISTINCT s, order_id FROM sets JOIN hits ON (s >> c) & 1 = 1),
summed AS (
    SELECT s, count(*) AS n, count(*) FILTER (WHERE is_bad = 0) AS good, sum(order_loss) AS loss
    FROM touched JOIN outcomes USING (order_id) GROUP BY s
),
overall AS (SELECT count(*) FILTER (WHERE is_bad = 0) AS good, sum(order_loss) AS loss FROM outcomes)
SELECT array_to_string([x FOR x, i IN ['manual_hold', 'cod_otp', 'coupon_cap', 'failure_block', 'device_verification'] IF (sets.s >> (i - 1)) & 1 = 1], '+') AS controls,
       coalesce(n, 0) AS touched_orders, coalesce(summed.good, 0) AS good_orders,
       CASE WHEN overall.good > 0 THEN coalesce(summed.good, 0) / overall.good END AS good_share,
       CAST(coalesce(summed.loss, 0) AS DECIMAL(28, 2)) AS touched_loss,
       CASE WHEN overall.loss <> 0 THEN CAST(coalesce(summed.loss, 0) AS DOUBLE) / CAST(overall.loss AS DOUBLE) END AS loss_share
FROM sets LEFT JOIN summed ON sets.s = summed.s CROSS JOIN overall
