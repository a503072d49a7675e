SELECT order_id, high_discount_flag, new_user_flag, cod_flag, late_night_order_flag, qty_outlier_flag,
       multi_coupon_user_flag, payment_failure_flag, device_reuse_flag, value_anomaly_flag, pincode_reuse_flag
FROM flags
