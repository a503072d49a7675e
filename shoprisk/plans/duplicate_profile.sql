-- standalone
SELECT 'users' AS table_name, CAST((SELECT count(*) FROM users) AS BIGINT) AS n_rows,
       CAST(sum(v) AS BIGINT) AS n_distinct_rows, CAST((SELECT count(*) FROM users) - sum(v) AS BIGINT) AS n_exact_copies,
       CAST(count(*) FILTER (WHERE user_id IS NOT NULL) AS BIGINT) AS n_keys,
       CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND v >= 2) AS BIGINT) AS n_conflicting_keys
FROM (SELECT user_id, count(*) AS v FROM (SELECT DISTINCT * FROM users) GROUP BY user_id)
UNION ALL
SELECT 'sessions' AS table_name, CAST((SELECT count(*) FROM sessions) AS BIGINT) AS n_rows,
       CAST(sum(v) AS BIGINT) AS n_distinct_rows, CAST((SELECT count(*) FROM sessions) - sum(v) AS BIGINT) AS n_exact_copies,
       CAST(count(*) FILTER (WHERE session_id IS NOT NULL) AS BIGINT) AS n_keys,
       CAST(count(*) FILTER (WHERE session_id IS NOT NULL AND v >= 2) AS BIGINT) AS n_conflicting_keys
FROM (SELECT session_id, count(*) AS v FROM (SELECT DISTINCT * FROM sessions) GROUP BY session_id)
UNION ALL
SELECT 'shop_orders' AS table_name, CAST((SELECT count(*) FROM shop_orders) AS BIGINT) AS n_rows,
       CAST(sum(v) AS BIGINT) AS n_distinct_rows, CAST((SELECT count(*) FROM shop_orders) - sum(v) AS BIGINT) AS n_exact_copies,
       CAST(count(*) FILTER (WHERE order_id IS NOT NULL) AS BIGINT) AS n_keys,
       CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND v >= 2) AS BIGINT) AS n_conflicting_keys
FROM (SELECT order_id, count(*) AS v FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY order_id)
UNION ALL
SELECT 'order_items' AS table_name, CAST((SELECT count(*) FROM order_items) AS BIGINT) AS n_rows,
       CAST(sum(v) AS BIGINT) AS n_distinct_rows, CAST((SELECT count(*) FROM order_items) - sum(v) AS BIGINT) AS n_exact_copies,
       CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND line_no IS NOT NULL) AS BIGINT) AS n_keys,
       CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND line_no IS NOT NULL AND v >= 2) AS BIGINT) AS n_conflicting_keys
FROM (SELECT order_id, line_no, count(*) AS v FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id, line_no)
UNION ALL
SELECT 'payments' AS table_name, CAST((SELECT count(*) FROM payments) AS BIGINT) AS n_rows,
       CAST(sum(v) AS BIGINT) AS n_distinct_rows, CAST((SELECT count(*) FROM payments) - sum(v) AS BIGINT) AS n_exact_copies,
       CAST(count(*) FILTER (WHERE payment_id IS NOT NULL) AS BIGINT) AS n_keys,
       CAST(count(*) FILTER (WHERE payment_id IS NOT NULL AND v >= 2) AS BIGINT) AS n_conflicting_keys
FROM (SELECT payment_id, count(*) AS v FROM (SELECT DISTINCT * FROM payments) GROUP BY payment_id)
UNION ALL
SELECT 'shipments' AS table_name, CAST((SELECT count(*) FROM shipments) AS BIGINT) AS n_rows,
       CAST(sum(v) AS BIGINT) AS n_distinct_rows, CAST((SELECT count(*) FROM shipments) - sum(v) AS BIGINT) AS n_exact_copies,
       CAST(count(*) FILTER (WHERE shipment_id IS NOT NULL) AS BIGINT) AS n_keys,
       CAST(count(*) FILTER (WHERE shipment_id IS NOT NULL AND v >= 2) AS BIGINT) AS n_conflicting_keys
FROM (SELECT shipment_id, count(*) AS v FROM (SELECT DISTINCT * FROM shipments) GROUP BY shipment_id)
UNION ALL
SELECT 'refunds' AS table_name, CAST((SELECT count(*) FROM refunds) AS BIGINT) AS n_rows,
       CAST(sum(v) AS BIGINT) AS n_distinct_rows, CAST((SELECT count(*) FROM refunds) - sum(v) AS BIGINT) AS n_exact_copies,
       CAST(count(*) FILTER (WHERE refund_id IS NOT NULL) AS BIGINT) AS n_keys,
       CAST(count(*) FILTER (WHERE refund_id IS NOT NULL AND v >= 2) AS BIGINT) AS n_conflicting_keys
FROM (SELECT refund_id, count(*) AS v FROM (SELECT DISTINCT * FROM refunds) GROUP BY refund_id)
UNION ALL
SELECT 'coupons' AS table_name, CAST((SELECT count(*) FROM coupons) AS BIGINT) AS n_rows,
       CAST(sum(v) AS BIGINT) AS n_distinct_rows, CAST((SELECT count(*) FROM coupons) - sum(v) AS BIGINT) AS n_exact_copies,
       CAST(count(*) FILTER (WHERE coupon_id IS NOT NULL) AS BIGINT) AS n_keys,
       CAST(count(*) FILTER (WHERE coupon_id IS NOT NULL AND v >= 2) AS BIGINT) AS n_conflicting_keys
FROM (SELECT coupon_id, count(*) AS v FROM (SELECT DISTINCT * FROM coupons) GROUP BY coupon_id)
UNION ALL
SELECT 'products' AS table_name, CAST((SELECT count(*) FROM products) AS BIGINT) AS n_rows,
       CAST(sum(v) AS BIGINT) AS n_distinct_rows, CAST((SELECT count(*) FROM products) - sum(v) AS BIGINT) AS n_exact_copies,
       CAST(count(*) FILTER (WHERE product_id IS NOT NULL) AS BIGINT) AS n_keys,
       CAST(count(*) FILTER (WHERE product_id IS NOT NULL AND v >= 2) AS BIGINT) AS n_conflicting_keys
FROM (SELECT product_id, count(*) AS v FROM (SELECT DISTINCT * FROM products) GROUP BY product_id)
