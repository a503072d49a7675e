, outcomes AS (SELECT *, CASE WHEN refund_flag = 1 OR rto_flag = 1 THEN 1 ELSE 0 END AS is_bad, CAST(refund_amount + CASE WHEN rto_flag = 1 AND refund_flag = 0 THEN net_amount ELSE 0 END AS DECIMAL(28, 2)) AS order_loss FROM fact_out),
lift AS (
    SELECT 'high_discount_flag' AS signal, count(*) FILTER (WHERE high_discount_flag = 1) AS w, count(*) FILTER (WHERE high_discount_flag = 1 AND is_bad = 1) AS bw,
           count(*) FILTER (WHERE high_discount_flag = 0) AS o, count(*) FILTER (WHERE high_discount_flag = 0 AND is_bad = 1) AS bo FROM outcomes
    UNION ALL
    SELECT 'new_user_flag' AS signal, count(*) FILTER (WHERE new_user_flag = 1) AS w, count(*) FILTER (WHERE new_user_flag = 1 AND is_bad = 1) AS bw,
           count(*) FILTER (WHERE new_user_flag = 0) AS o, count(*) FILTER (WHERE new_user_flag = 0 AND is_bad = 1) AS bo FROM outcomes
    UNION ALL
    SELECT 'cod_flag' AS signal, count(*) FILTER (WHERE cod_flag = 1) AS w, count(*) FILTER (WHERE cod_flag = 1 AND is_bad = 1) AS bw,
           count(*) FILTER (WHERE cod_flag = 0) AS o, count(*) FILTER (WHERE cod_flag = 0 AND is_bad = 1) AS bo FROM outcomes
    UNION ALL
    SELECT 'late_night_order_flag' AS signal, count(*) FILTER (WHERE late_night_order_flag = 1) AS w, count(*) FILTER (WHERE late_night_order_flag = 1 AND is_bad = 1) AS bw,
           count(*) FILTER (WHERE late_night_order_flag = 0) AS o, count(*) FILTER (WHERE late_night_order_flag = 0 AND is_bad = 1) AS bo FROM outcomes
    UNION ALL
    SELECT 'qty_outlier_flag' AS signal, count(*) FILTER (WHERE qty_outlier_flag = 1) AS w, count(*) FILTER (WHERE qty_outlier_flag = 1 AND is_bad = 1) AS bw,
           count(*) FILTER (WHERE qty_outlier_flag = 0) AS o, count(*) FILTER (WHERE qty_outlier_flag = 0 AND is_bad = 1) AS bo FROM outcomes
    UNION ALL
    SELECT 'multi_coupon_user_flag' AS signal, count(*) FILTER (WHERE multi_coupon_user_flag = 1) AS w, count(*) FILTER (WHERE multi_coupon_user_flag = 1 AND is_bad = 1) AS bw,
           count(*) FILTER (WHERE multi_coupon_user_flag = 0) AS o, count(*) FILTER (WHERE multi_coupon_user_flag = 0 AND is_bad = 1) AS bo FROM outcomes
    UNION ALL
    SELECT 'payment_failure_flag' AS signal, count(*) FILTER (WHERE payment_failure_flag = 1) AS w, count(*) FILTER (WHERE payment_failure_flag = 1 AND is_bad = 1) AS bw,
           count(*) FILTER (WHERE payment_failure_flag = 0) AS o, count(*) FILTER (WHERE payment_failure_flag = 0 AND is_bad = 1) AS bo FROM outcomes
    UNION ALL
    SELECT 'device_reuse_flag' AS signal, count(*) FILTER (WHERE device_reuse_flag = 1) AS w, count(*) FILTER (WHERE device_reuse_flag = 1 AND is_bad = 1) AS bw,
           count(*) FILTER (WHERE device_reuse_flag = 0) AS o, count(*) FILTER (WHERE device_reuse_flag = 0 AND is_bad = 1) AS bo FROM outcomes
    UNION ALL
    SELECT 'value_anomaly_flag' AS signal, count(*) FILTER (WHERE value_anomaly_flag = 1) AS w, count(*) FILTER (WHERE value_anomaly_flag = 1 AND is_bad = 1) AS bw,
           count(*) FILTER (WHERE value_anomaly_flag = 0) AS o, count(*) FILTER (WHERE value_anomaly_flag = 0 AND is_bad = 1) AS bo FROM outcomes
    UNION ALL
    SELECT 'pincode_reuse_flag' AS signal, count(*) FILTER (WHERE pincode_reuse_flag = 1) AS w, count(*) FILTER (WHERE pincode_reuse_flag = 1 AND is_bad = 1) AS bw,
           count(*) FILTER (WHERE pincode_reuse_flag = 0) AS o, count(*) FILTER (WHERE pincode_reuse_flag = 0 AND is_bad = 1) AS bo FROM outcomes
)
SELECT signal, CAST(w AS BIGINT) AS orders_with, CASE WHEN w > 0 THEN bw / w END AS bad_rate_with,
       CAST(o AS BIGINT) AS orders_without, CASE WHEN o > 0 THEN bo / o END AS bad_rate_without,
       CASE WHEN w > 0 AND o > 0 AND bo > 0 THEN (bw / w) / (bo / o) END AS lift
FROM lift
